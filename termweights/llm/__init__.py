"""Preparation of language-model training data on Spark: duplicates, mixing, secrets, search,
tokens and quality.

Each module holds one operator with its own general interface; ``runs`` applies them to the tables
of a corpus folder. Nothing else in the library imports this subpackage.
"""
