"""Operators that turn raw text, pages and vectors into training data.

Each module holds one operator with its own parameters and, at its end, a
job that applies it to a folder of tables (``documents``, ``pages``,
``labels``, ``embeddings``) with production settings.
"""
