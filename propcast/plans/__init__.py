"""Ready-made jobs over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<name>.parquet`` and returns the job's result DataFrame.
"""
