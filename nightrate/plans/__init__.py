"""Jobs and reports.

Functions that take ``(spark, data_dir)`` are complete reports over the ``<name>.parquet`` tables
in that directory. The other functions take DataFrames or paths and are used to build the reports.
"""
