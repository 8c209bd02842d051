"""Preparation of text corpora for language-model training.

Each module holds one operator on plain DataFrames.  ``queries`` applies the
operators to the tables of one folder.  Nothing else in the library imports
this subpackage.
"""
