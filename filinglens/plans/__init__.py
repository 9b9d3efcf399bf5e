"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output take the destination as a third argument, defaulting to a new directory
under `spark.checkpoint.dir`. Where a result can be expressed in SQL, a `.sql` file of the same name
next to the query provides an independent reference implementation in the DuckDB dialect.
"""
