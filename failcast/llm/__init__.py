"""Operators for preparing text corpora: filtering, deduplication, scanning, scoring and packing.

Each module holds one operator. ``jobs`` applies the operators to a folder of
tables. Nothing outside this subpackage depends on it.
"""
