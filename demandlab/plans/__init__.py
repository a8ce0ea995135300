"""Jobs: each reads the sales tables from a data folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``report_lines``,
``report_files``, ``report_cells``, ``item_aliases`` and ``forecast_exclusions``
as ``<name>.parquet``.  Jobs with an exact definition carry a DuckDB statement
of the same result as a module constant ending in ``_SQL``; the test-suite runs
both and compares them.
"""
