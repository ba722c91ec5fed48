"""Operators that prepare a text corpus and its embeddings for language model training.

Operators read ``doc_id`` and ``text``, or ``vec_id`` and ``embedding``, and ignore all other input
columns regardless of their names. Filters preserve the input columns. The portfolio jobs do not
depend on this package.
"""
