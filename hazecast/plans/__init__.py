"""Named queries over a directory of Parquet tables.

Every public query function takes ``(spark, data_dir)`` and returns a DataFrame; any other
arguments have defaults. Queries write only to a scratch workspace, so the input directory is
never modified. Each ``<area>_sql`` module holds DuckDB reference SQL for the same results,
written for clarity rather than scale; the tests compare the two implementations.
"""
