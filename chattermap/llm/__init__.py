"""Prepare a text corpus for training a language model: filter, deduplicate, tokenize and pack.

Nothing else in the library depends on this package. Its operators take a DataFrame with ``doc_id``
and ``text``. They all treat null text as empty, drop rows with a null ``doc_id``, and process texts
in full. Other columns are ignored or passed through, regardless of their names.
"""
