"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (any DataFrame, column names as
arguments); ``queries`` applies them to whole tables with production settings. Nothing else in
the package imports this subpackage.
"""
