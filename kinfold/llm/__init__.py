"""Prepare text corpora for language-model training: extract, filter, deduplicate, redact, tokenize and pack.

Nothing else in Kinfold depends on this subpackage.
"""
