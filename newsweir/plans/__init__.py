"""Jobs and reports, organized into one package per domain.

Each has two entry points. The function named with a verb takes DataFrames and parameters. The function named after the
output takes ``(spark, data_dir)`` and runs the same logic on a directory of Parquet tables. If the output can be
expressed in SQL, a ``.sql`` file with the same name is stored next to the code.
"""
