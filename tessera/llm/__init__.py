"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it.  ``queries`` applies each operator to a data folder.
"""
