"""Frequency analytics over text and sparse keyed tables, built on Spark DataFrames.

The library counts words in files and table columns, ranks web domains by how often they
appear in search-result slots, and reads, filters, versions and upserts keyed (row key,
family, qualifier) tables. Every operator is a function from DataFrame to DataFrame made of
Spark built-ins, so Catalyst plans, prunes and pushes filters as it would for hand-written SQL.
"""

__version__ = "0.1.0"
