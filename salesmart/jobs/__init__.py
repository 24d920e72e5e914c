"""Runnable jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the exported tables as ``<name>.parquet``.
Jobs that write do so in a warehouse under the session's shared folder.
"""
