"""Corpus preparation for language-model training: scanning, filtering, deduplication, scoring, mixing and sharding.

Every operator takes a table of documents with an integer ``doc_id`` and a string ``text``. Nothing else in the
library depends on this subpackage.
"""
