"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenization and packing.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Null text is
treated as an empty string. Nothing else in the library depends on this package.
"""
