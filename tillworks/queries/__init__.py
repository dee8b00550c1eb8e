"""Predefined reports and job runners over a directory of shop tables, each a function of ``(spark, data_dir)``.

Each ``<topic>_sql`` module holds the DuckDB reference SQL for ``<topic>``, written for readability rather than
scale. The tests compare the results of the two implementations.
"""
