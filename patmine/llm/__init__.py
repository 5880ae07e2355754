"""Operators that prepare text corpora for training language models.

Every module holds one operator with its own general interface, and a query
function ``(spark, folder_of_tables)`` that applies it to a whole table.
"""
