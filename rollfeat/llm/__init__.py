"""Text operators for preparing language-model training data.

Each module holds one operator as a function from DataFrame to DataFrame and, below it, the job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table. Nothing outside this
subpackage imports it.
"""
