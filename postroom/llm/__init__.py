"""Prepare text for language model training: filter, deduplicate, mix, encode and shard.

*Documents* are rows with an integer `doc_id`, a `text` column and, where needed, a `source` column.
A *word* is a sequence of characters other than ASCII whitespace. Operators that return their input
rows preserve any extra columns, but a column they add overwrites one with the same name.

Nothing else in the library depends on this package.
"""
