"""Operators that prepare a text corpus for training a language model.

Each module holds one operator with its own interface, and the ready job
``job(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
