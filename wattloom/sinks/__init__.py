"""Output sinks: Parquet tables, plain files and relational databases."""
