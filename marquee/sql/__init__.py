"""SQL statements of the catalog model and reports (DuckDB dialect), used to check the Spark jobs."""
