"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and, at its end, the
job ``(spark, table_folder) -> DataFrame`` that applies it to a whole table.
"""
