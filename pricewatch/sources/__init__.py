"""Sources and sinks: file directories, Parquet tables, the warehouse and relational databases."""
