"""Prepare language model training data from a raw text corpus.

Operators accept any DataFrame with a text column. Those that cross-reference documents also require
an integer id column. Other columns pass through unchanged, unless they share a name with an output
column, in which case they are overwritten.
"""
