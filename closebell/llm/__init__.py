"""Text corpus preparation for language-model training: filtering, scoring, deduplication, packing and sharding.

The operators take and return DataFrames. ``queries`` applies each of them to the tables of a data folder. Nothing else
in the library depends on this subpackage.
"""
