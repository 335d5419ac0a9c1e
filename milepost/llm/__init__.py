"""Text corpus preparation for language model training.

Operators take a DataFrame of *documents*: an integer ``doc_id``, a string ``text`` and any other
columns. Unless documented otherwise, all operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is a valid id and sorts last.
- Each input row produces one output row, so duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual output schema.
- An output column overwrites an input column of the same name. Other columns are unchanged.
"""
