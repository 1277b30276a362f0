"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface and a job
`(spark, data_dir) -> DataFrame` that applies it to a whole table.
"""
