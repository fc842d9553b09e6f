"""Jobs: each reads the tables it needs from a folder of Parquet tables and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``.
"""
