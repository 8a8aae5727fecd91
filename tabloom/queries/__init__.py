"""Predefined queries that run the jobs on a directory of landing tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Landing tables are read-only:
outputs and working copies of target tables go to a new directory under the shared directory.
"""
