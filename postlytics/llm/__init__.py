"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the
named tables of a folder. Shared parts: ``words`` (texts as numpy arrays) and ``stored``
(intermediate tables in the cluster's shared folder).
"""
