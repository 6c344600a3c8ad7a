"""Lazy DataFrame transformations that perform no I/O and trigger no Spark jobs.

The number of raw records per stock or log is unbounded, so they are always reduced to one row per day first, using
partial aggregation before the shuffle. Window and grouped functions operate only on these daily series, which are
bounded at about 250 rows per year regardless of table size.
"""
