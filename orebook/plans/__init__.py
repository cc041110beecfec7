"""Jobs and reports for the mining register, with one package per topic.

In each package, `queries` defines `(spark, data_dir) -> DataFrame` entry points that read a
directory of Parquet tables. The other modules take and return DataFrames. Each `.sql` file is a
DuckDB reference implementation of the query with the same name; tests check that the two match.
"""
