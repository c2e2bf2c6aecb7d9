"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames and
parameters in, DataFrame out); ``queries`` applies them to the ``documents``
and ``embeddings`` tables of a data folder.
"""
