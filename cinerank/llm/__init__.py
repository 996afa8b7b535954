"""Operators for preparing language-model training data from document tables.

Nothing else in the library imports this package. Every module holds one operator and the
job that applies it to the ``documents`` or ``pages`` table of a data folder.
"""
