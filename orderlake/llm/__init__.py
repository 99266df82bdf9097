"""Corpus preparation for LLM training: filtering, deduplication, tokenization and sharding.

Operators take *documents*: a DataFrame with ``doc_id`` and ``text``. They read no other columns
unless documented, so additional columns may have any name. Texts are never truncated, null text is
treated as empty, and empty input produces empty output. Nothing else in the library depends on this
package.
"""
