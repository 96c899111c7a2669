"""Ready-to-run jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame. Jobs
that write (tables, files, databases) write under the session's shared folder
(``spark.checkpoint.dir``).
"""
