"""Schema definitions for dimension and fact tables.

Builds, validation, DDL and reports are all derived from these definitions, so a new warehouse
column only needs to be declared once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from milepost.functions.casting import cast_text


@dataclass(frozen=True)
class Field:
    """A gold column, cast from the string column ``source`` or computed by ``formula``.

    Surrogate keys have neither.
    """

    name: str
    data_type: str
    source: str | None = None
    formula: Callable[[], Column] | None = None
    max_length: int | None = None

    def value(self) -> Column:
        expr = (
            self.formula() if self.formula else cast_text(self.source, self.data_type)
        )
        return expr.alias(self.name)

    @property
    def declared_type(self) -> str:
        """The SQL type with its length limit, for stores that enforce one."""
        return f"varchar({self.max_length})" if self.max_length else self.data_type


def text(name: str, max_length: int, source: str | None = None) -> Field:
    return Field(name, "string", source or name, max_length=max_length)


def integer(name: str, source: str | None = None) -> Field:
    return Field(name, "int", source or name)


def big_integer(name: str, source: str | None = None) -> Field:
    return Field(name, "bigint", source or name)


@dataclass(frozen=True)
class Table:
    """A gold table with a surrogate ``key``, built from the rows of one ``domain``."""

    name: str
    key: str
    domain: str

    @property
    def fields(self) -> tuple[Field, ...]:
        raise NotImplementedError

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension with one member per distinct combination of ``attributes``, keyed in sort order.

    ``derived`` columns are computed from the attributes. Facts join on all attributes, or only on
    ``matched_on`` if it is set. In that case several versions can share a natural key, and a fact
    row fans out to one row per version.
    """

    attributes: tuple[Field, ...]
    derived: tuple[Field, ...] = ()
    matched_on: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[Field, ...]:
        return (Field(self.key, "int"), *self.attributes, *self.derived)

    @property
    def natural_key(self) -> list[str]:
        return list(self.matched_on) or [field.name for field in self.attributes]

    @property
    def is_versioned(self) -> bool:
        return len(self.natural_key) < len(self.attributes)


@dataclass(frozen=True)
class Parent:
    """A parent domain that supplies the natural keys of ``dimensions`` that a fact's rows lack.

    They come from the first row of ``domain`` with the same raw string in the join key ``on``.
    """

    domain: str
    on: str
    dimensions: tuple[Dimension, ...]


@dataclass(frozen=True)
class Fact(Table):
    """A fact with one row per source row and matching dimension version, keyed in source order."""

    business_key: Field
    dimensions: tuple[Dimension, ...]
    measures: tuple[Field, ...]
    parent: Parent | None = None

    @property
    def foreign_keys(self) -> list[str]:
        return [dimension.key for dimension in self.dimensions]

    @property
    def fields(self) -> tuple[Field, ...]:
        key_fields = (Field(name, "int") for name in self.foreign_keys)
        return (
            Field(self.key, "bigint"),
            self.business_key,
            *key_fields,
            *self.measures,
        )
