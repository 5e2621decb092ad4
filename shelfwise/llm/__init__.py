"""Preparing text for language-model training: filtering, cleaning, near-duplicate
removal, scoring and packing of documents, web pages and embeddings.

Each module holds one operator with a general DataFrame interface; ``queries``
applies each operator to its whole table with production settings.
"""
