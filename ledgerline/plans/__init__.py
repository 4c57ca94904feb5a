"""Named end-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``<name>.parquet``) and returns a DataFrame; jobs that write
(archives, indexes, audit tables) write under the session's checkpoint
folder and return what a reader sees afterwards.
"""
