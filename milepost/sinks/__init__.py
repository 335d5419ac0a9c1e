"""Writers for plain files, silver datasets, the table store, catalog tables and databases."""
