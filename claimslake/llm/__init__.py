"""Operators that prepare text and vectors for training language models.

Each module is one operator over DataFrames; ``queries`` applies them to the
tables ``documents``, ``labels`` and ``embeddings`` of a folder.
"""
