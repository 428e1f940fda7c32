"""Text corpus preparation for language-model training: filter, deduplicate, redact, mix, tokenize, pack and shard.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. A word is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return, and null text is treated as an empty string.
Nothing else in the library depends on this package.
"""
