"""Preparation of text and vectors for training language models, as Spark jobs.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables ``documents``, ``pages``, ``labels`` and ``embeddings``.
"""
