"""Predefined queries. Each takes a SparkSession and the path of a Parquet warehouse, and returns a DataFrame.

Queries run the operators and jobs with the parameters in :mod:`kinscore.queries.standard` and write any output
under the session's shared folder. Where a result can be expressed in SQL, the adjacent ``*_sql`` module holds
the DuckDB reference query, and the tests compare the two.
"""
