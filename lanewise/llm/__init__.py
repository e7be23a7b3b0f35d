"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Nothing else in the library depends on this package. ``queries`` applies each operator to stored
tables.
"""
