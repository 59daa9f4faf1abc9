"""Prepare text corpora for language model training: filtering, deduplication, mixing, search and packing.

Text operators take a DataFrame with a long ``doc_id`` and a string ``text``; vector operators take a long
``vec_id`` and a numeric array ``embedding``. Operators that return their input rows pass other columns through
and overwrite any that share a name with an output column. Nothing else in the library depends on this package.
"""
