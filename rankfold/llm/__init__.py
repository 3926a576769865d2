"""Preparation of text and vectors for language-model training.

Each module holds one operator that works on any DataFrame; ``queries`` applies
the operators to the ``documents`` and ``embeddings`` tables.
"""
