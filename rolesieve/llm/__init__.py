"""Prepare training data from a text corpus: filter, deduplicate, format, pack and shard.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text`` column.
"""
