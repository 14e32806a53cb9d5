"""Operators that prepare large document collections for language-model training.

Each module holds one operator with a general interface; ``jobs`` binds them
to the stored ``documents``, ``labels`` and ``embeddings`` tables.
"""
