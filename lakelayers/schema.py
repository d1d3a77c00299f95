"""The fixed record schema shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of a directory record, in storage order. Every one is a string.
RECORD_FIELDS: tuple[str, ...] = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# The fields a cleaned row must carry (NULL drops the row; '' passes).
REQUIRED_FIELDS: tuple[str, ...] = ("name", "brewery_type", "country")

# The known brewery types, in the order used for pivots and for breaking ties.
BREWERY_TYPES: tuple[str, ...] = (
    "micro",
    "brewpub",
    "planning",
    "closed",
    "regional",
    "large",
    "contract",
    "proprietor",
    "nano",
    "bar",
)

# The group keys of the gold table.
GOLD_KEYS: tuple[str, ...] = ("country", "state", "city", "brewery_type")

# The fields that describe one version of a brewery (all but its id).
VERSION_FIELDS: tuple[str, ...] = tuple(f for f in RECORD_FIELDS if f != "id")

LANDING_COLUMNS: tuple[str, ...] = ("feed", "run_date", "page", "pos", "record")


def record_schema() -> T.StructType:
    """The 16 nullable string fields of a record."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])


def gold_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType(), True) for k in GOLD_KEYS]
        + [T.StructField("brewery_count", T.LongType(), False)]
    )


def landing_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("feed", T.StringType(), True),
            T.StructField("run_date", T.DateType(), True),
            T.StructField("page", T.IntegerType(), True),
            T.StructField("pos", T.IntegerType(), True),
            T.StructField("record", T.StringType(), True),
        ]
    )
