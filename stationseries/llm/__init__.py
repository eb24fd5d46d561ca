"""Preparing text documents as training data: dedup, filters, mixing, output.

Every operator takes DataFrames and returns DataFrames; the ``jobs`` module
applies them to the tables of a folder.  Nothing else in the library imports
this subpackage.
"""
