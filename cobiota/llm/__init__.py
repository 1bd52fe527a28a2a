"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Operators read the specified id and text columns and ignore all others, regardless of name.
Reporting operators return ``doc_id`` plus their own output columns; filtering and rewriting operators return the
input columns. Null text is treated as empty, and text is never truncated.
"""
