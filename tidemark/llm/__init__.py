"""Operators for preparing large text corpora as training data.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies each of them to the whole ``documents`` table of a folder.
"""
