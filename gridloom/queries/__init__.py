"""Predefined queries over a data folder; each is a function of ``(spark, data_dir)``.

Each ``*_sql`` module holds cell-level DuckDB reference SQL for the matching query module, and the
tests compare their results. Queries that write output do so in a new folder under
``spark.checkpoint.dir``.
"""
