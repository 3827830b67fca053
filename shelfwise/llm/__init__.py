"""Operators that prepare text, page and vector tables for training language models.

Each module holds one operator: a function of DataFrames with a general
interface, and a thin named query ``(spark, root) -> DataFrame`` that applies
it to a whole stored table.  Modules without a query are the helpers they
share (word hashing, repeat filter, numbering, components).
"""
