"""Reading and writing tables: Parquet layers, CSV landing and export, catalog tables."""
