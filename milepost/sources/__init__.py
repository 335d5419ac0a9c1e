"""Readers for landed CSV files, ad hoc extracts, silver datasets and consolidated deliveries."""
