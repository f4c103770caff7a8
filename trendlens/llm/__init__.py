"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames, and a
``run_<name>(spark, folder)`` query that applies it with production parameters
to the ``documents`` (or ``embeddings``) table of a folder.
"""
