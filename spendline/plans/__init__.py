"""Predefined queries that take a SparkSession and a folder of input tables and return a result.

They only pass tables to the functions in ``operators``, ``analytics`` and ``models``. Call those
directly for more options or to use DataFrames from another source. Where a query can be expressed
in SQL, ``sql/<query>.sql`` contains the DuckDB equivalent, and the tests compare the two.
"""
