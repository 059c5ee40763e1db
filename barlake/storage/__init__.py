"""The lake's storage layer: partitioned Parquet tables, the catalog and completion markers."""
