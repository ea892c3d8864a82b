"""Writers for catalog-registered Parquet tables, row-level changes, table maintenance and file exports."""
