"""Operations that prepare text corpora for training language models.

Each module holds one operation as a function over DataFrames, and a job
``(spark, folder) -> DataFrame`` that applies it to a whole table of the folder.
Nothing else in the library imports this package.
"""
