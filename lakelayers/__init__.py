"""Layered batch analytics for a paged brewery directory, built on Spark DataFrames.

Bronze lands the raw records of a paged HTTP API as dated snapshots, silver turns
them into a cleaned, country-split table, and gold publishes ranked counts by
location and type. Every step is a DataFrame operator, so reads, transforms and
writes run on executors.
"""

from lakelayers.schema import BREWERY_TYPES, GOLD_KEYS, RECORD_FIELDS, record_schema

__all__ = ["BREWERY_TYPES", "GOLD_KEYS", "RECORD_FIELDS", "record_schema"]
