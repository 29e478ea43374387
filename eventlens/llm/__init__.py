"""Preparation of text, pages, vectors and conversations for language-model training.

Nothing else in the library imports this package.  Each module holds one
operator as functions from DataFrames to DataFrames; `queries` applies them to
the tables of one folder.
"""
