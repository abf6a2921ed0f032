"""Named queries over a folder of tables, and batch jobs that write outputs.

Every query function takes ``(spark, tables_dir)``, where ``tables_dir``
holds one ``<table>.parquet`` per table, and returns a DataFrame.
"""
