"""Operators that turn a crawl into training data: cleaning, deduplication, scoring, mixing and packing.

Nothing else in the library imports this package. Each module holds one
operator with its own interface, and a job of ``(spark, tables_dir)`` that
applies it to a stored table.
"""
