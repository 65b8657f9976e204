"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame and the names of the columns it reads, works
on whole texts, and leaves partitioning to Spark. ``jobs`` applies them to the
tables of a folder. Nothing else in the library imports this package.
"""
