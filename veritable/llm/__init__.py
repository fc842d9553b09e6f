"""Operators for preparing language-model training data: text, pages, vectors and token files."""
