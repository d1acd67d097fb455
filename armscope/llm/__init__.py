"""Operators that prepare text for training language models.

Each module holds one operator: it takes DataFrames and parameters and returns a
DataFrame. ``queries`` applies them to a folder of tables. Nothing else in the library
imports this subpackage.
"""
