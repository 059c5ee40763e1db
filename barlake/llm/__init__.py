"""Operators that turn a corpus of documents and embeddings into language-model training data.

Document operators read the ``doc_id`` and ``text`` columns; vector operators read ``vec_id`` and
``embedding``. Operators that add columns to their input overwrite existing columns with the same
name and preserve all others.
"""
