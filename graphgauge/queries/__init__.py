"""Built-in queries over a folder of Parquet tables; see ``tables`` for the folder's contents.

Every query is a function of ``(spark, tables_path)`` that returns a DataFrame. Where equivalent
DuckDB SQL exists, it is defined next to the function, and the tests compare the two. Queries that
run a file-writing job give it a new output folder under ``spark.checkpoint.dir``.
"""
