"""Operators for preparing text corpora: filtering, deduplication, mixing, counting and archiving.

Every operator takes and returns DataFrames. Texts are always processed
whole; null texts count as empty. ``jobs`` binds the operators to a folder of
input tables. Nothing else in the library imports this package.
"""
