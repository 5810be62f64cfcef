"""End-to-end jobs over a folder of topic tables: one function of ``(spark, data_dir)`` per result.

Each reads the Parquet tables it needs from ``data_dir`` (``<name>.parquet``), applies the
operators and returns the result as a DataFrame; nothing is collected.
"""
