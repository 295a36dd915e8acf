"""End-to-end jobs over the raw tables.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
persist tables or models write them below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote.
"""
