"""Reading and writing tables: declared schemas, parquet and text sources, snapshots."""
