"""End-to-end jobs over a folder of Parquet tables. Each takes (spark, data_dir) and returns a
DataFrame; the .sql files beside them state the same results for DuckDB, as test oracles."""
