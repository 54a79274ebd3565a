"""Text corpus preparation for language model training.

The operators filter, deduplicate, search, format, tokenise and shard. Most take a DataFrame of
documents with ``doc_id`` and ``text`` columns; :mod:`tierwise.llm.queries` applies each of them to
a directory of tables. Nothing else in the library depends on this package.
"""
