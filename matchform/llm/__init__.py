"""Operators that turn raw pages, texts and embeddings into training data for language models.

Nothing else in the library depends on this package.
"""
