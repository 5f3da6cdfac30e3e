"""Preparing text corpora for training language models.

Each module holds one operation over a ``documents`` table (``doc_id, text, lang, source,
n_chars``) or an ``embeddings`` table; ``queries`` applies them to a folder of tables.
"""
