"""Prepare text for language-model training: filter, deduplicate, score, tokenise, pack and shard.

Documents are passed as DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing
else in the library depends on this package.
"""
