"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator with a general interface and a query that applies it to the
landed tables. Nothing else in the library imports this package.
"""
