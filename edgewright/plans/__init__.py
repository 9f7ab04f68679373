"""Queries and jobs, each a function of a Spark session and the folder holding the source tables
(jobs also take output locations), with DuckDB reference SQL beside them."""
