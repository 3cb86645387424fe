"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

``quality``, ``url_filter``, ``simhash`` and ``decontamination`` filter and deduplicate documents, and ``pii`` redacts
them. ``language_model``, ``fingerprints`` and ``token_counts`` profile them, and ``bpe`` and ``sharding`` tokenize and
shard them for training. ``queries`` applies these operators to a directory of tables.
"""
