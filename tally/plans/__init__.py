"""Whole jobs over a folder of tables.

Each ``(spark, tables_dir)`` function reads the tables it needs from
``tables_dir`` (``<name>.parquet``) with declared schemas and returns the result
DataFrame; the ``*_job`` functions take file locations and also write their
outputs.
"""
