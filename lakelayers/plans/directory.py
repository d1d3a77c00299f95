"""Reports over the stored silver table (the cleaned, country-split directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.scalars import coordinates_valid, json_number_text, url_host
from lakelayers.operators.aggregates import (
    count_by,
    gold_counts,
    location_rollup,
    order_by_count,
    share_within,
    top_k,
    top_per_group,
    type_pivot,
)
from lakelayers.schema import GOLD_KEYS, RECORD_FIELDS
from lakelayers.sources.tables import silver_breweries


def _silver(spark: SparkSession, base: str) -> DataFrame:
    return silver_breweries(spark, base).select(*RECORD_FIELDS)


def gold_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows per (country, state, city, brewery_type), ranked from the largest."""
    return gold_counts(_silver(spark, base))


GOLD_AGGREGATE_SQL = """
SELECT country, state, city, brewery_type, count(*) AS brewery_count
FROM silver_breweries
GROUP BY country, state, city, brewery_type
ORDER BY brewery_count DESC, country NULLS LAST, state NULLS LAST, city NULLS LAST,
         brewery_type NULLS LAST
"""


def top_locations(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k largest location-and-type groups, with rank 1..k."""
    counts = count_by(_silver(spark, base), GOLD_KEYS)
    return top_k(counts, "brewery_count", GOLD_KEYS, k)


TOP_LOCATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY brewery_count DESC, country NULLS LAST, state NULLS LAST,
       city NULLS LAST, brewery_type NULLS LAST) AS INTEGER) AS rank,
       country, state, city, brewery_type, brewery_count
FROM (SELECT country, state, city, brewery_type, count(*) AS brewery_count
      FROM silver_breweries GROUP BY ALL)
QUALIFY rank <= 5
ORDER BY rank
"""


def distribution_by_state_type(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (country, state, brewery_type): the data behind a distribution dashboard."""
    keys = ["country", "state", "brewery_type"]
    return order_by_count(count_by(_silver(spark, base), keys), "brewery_count", keys)


DISTRIBUTION_BY_STATE_TYPE_SQL = """
SELECT country, state, brewery_type, count(*) AS brewery_count
FROM silver_breweries GROUP BY country, state, brewery_type
"""


def distribution_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Rows per state within each country."""
    keys = ["country", "state"]
    return order_by_count(count_by(_silver(spark, base), keys), "brewery_count", keys)


DISTRIBUTION_BY_STATE_SQL = """
SELECT country, state, count(*) AS brewery_count FROM silver_breweries GROUP BY country, state
"""


def distribution_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Rows per brewery type, exact values ('micro' and 'Micro' apart)."""
    keys = ["brewery_type"]
    return order_by_count(count_by(_silver(spark, base), keys), "brewery_count", keys)


DISTRIBUTION_BY_TYPE_SQL = """
SELECT brewery_type, count(*) AS brewery_count FROM silver_breweries GROUP BY brewery_type
"""


def state_type_pivot(spark: SparkSession, base: str) -> DataFrame:
    """One row per (country, state) and one count column per known brewery type."""
    return type_pivot(_silver(spark, base), ["country", "state"])


STATE_TYPE_PIVOT_SQL = """
SELECT country, state,
  count(*) FILTER (WHERE brewery_type = 'micro') AS micro,
  count(*) FILTER (WHERE brewery_type = 'brewpub') AS brewpub,
  count(*) FILTER (WHERE brewery_type = 'planning') AS planning,
  count(*) FILTER (WHERE brewery_type = 'closed') AS closed,
  count(*) FILTER (WHERE brewery_type = 'regional') AS regional,
  count(*) FILTER (WHERE brewery_type = 'large') AS large,
  count(*) FILTER (WHERE brewery_type = 'contract') AS contract,
  count(*) FILTER (WHERE brewery_type = 'proprietor') AS proprietor,
  count(*) FILTER (WHERE brewery_type = 'nano') AS nano,
  count(*) FILTER (WHERE brewery_type = 'bar') AS bar,
  count(*) FILTER (WHERE brewery_type IS NULL OR brewery_type NOT IN
    ('micro','brewpub','planning','closed','regional','large','contract','proprietor','nano','bar')) AS other,
  count(*) AS total
FROM silver_breweries GROUP BY country, state
"""


def location_rollup_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts at every location level: all, country, state, city."""
    return location_rollup(_silver(spark, base))


LOCATION_ROLLUP_COUNTS_SQL = """
SELECT CASE grouping(country, state, city) WHEN 7 THEN 'all' WHEN 3 THEN 'country'
            WHEN 1 THEN 'state' ELSE 'city' END AS level,
       country, state, city, count(*) AS brewery_count
FROM silver_breweries GROUP BY ROLLUP (country, state, city)
"""


def top_cities_per_state(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k largest cities of every (country, state)."""
    counts = count_by(_silver(spark, base), ["country", "state", "city"])
    return top_per_group(counts, ["country", "state"], "city", "brewery_count", k)


TOP_CITIES_PER_STATE_SQL = """
SELECT country, state, rank, city, brewery_count FROM (
  SELECT country, state, city, brewery_count,
         CAST(row_number() OVER (PARTITION BY country, state
              ORDER BY brewery_count DESC, city NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT country, state, city, count(*) AS brewery_count
        FROM silver_breweries GROUP BY ALL))
WHERE rank <= 3
"""


def type_share_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Each brewery type's share of its country's rows."""
    counts = count_by(_silver(spark, base), ["country", "brewery_type"])
    return share_within(counts, ["country"], "brewery_count")


TYPE_SHARE_BY_COUNTRY_SQL = """
SELECT country, brewery_type, count(*) AS brewery_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM silver_breweries GROUP BY country, brewery_type
"""


def country_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Countries of the table with their row and distinct-id counts."""
    return _silver(spark, base).groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")
    )


COUNTRY_PARTITIONS_SQL = """
SELECT country, count(*) AS rows, count(DISTINCT id) AS ids FROM silver_breweries GROUP BY country
"""


def export_json_records(spark: SparkSession, base: str) -> DataFrame:
    """Every silver row as one JSON object with all 16 keys and explicit nulls."""
    from lakelayers.functions.records import record_to_json

    return _silver(spark, base).select(record_to_json().alias("record"))


def chain_names(spark: SparkSession, base: str) -> DataFrame:
    """Names shared by at least two brewery ids: the likely chains."""
    return (
        _silver(spark, base)
        .groupBy("name")
        .agg(
            F.count_distinct("id").alias("ids"),
            F.count_distinct("city").alias("cities"),
            F.count_distinct("state").alias("states"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("ids") >= 2)
    )


CHAIN_NAMES_SQL = """
SELECT name, count(DISTINCT id) AS ids, count(DISTINCT city) AS cities,
       count(DISTINCT state) AS states, count(*) AS rows
FROM silver_breweries GROUP BY name HAVING count(DISTINCT id) >= 2
"""


def city_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Cities spelled several ways within a state, differing only in case or edge spaces."""
    key = F.lower(F.translate(F.btrim("city", F.lit(" ")), "İΣ", "iσ"))
    return (
        _silver(spark, base)
        .where(F.col("city").isNotNull())
        .groupBy("country", "state", key.alias("city_key"))
        .agg(F.count_distinct("city").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") >= 2)
    )


CITY_SPELLING_VARIANTS_SQL = """
SELECT country, state, lower(trim(city, ' ')) AS city_key, count(DISTINCT city) AS spellings,
       count(*) AS rows
FROM silver_breweries WHERE city IS NOT NULL
GROUP BY country, state, lower(trim(city, ' ')) HAVING count(DISTINCT city) >= 2
"""


def shared_phone_groups(spark: SparkSession, base: str) -> DataFrame:
    """Phone numbers held by at least two brewery ids."""
    return (
        _silver(spark, base)
        .where(F.col("phone").isNotNull() & (F.col("phone") != ""))
        .groupBy("phone")
        .agg(F.count_distinct("id").alias("ids"), F.count_distinct("name").alias("names"))
        .where(F.col("ids") >= 2)
    )


SHARED_PHONE_GROUPS_SQL = """
SELECT phone, count(DISTINCT id) AS ids, count(DISTINCT name) AS names
FROM silver_breweries WHERE phone IS NOT NULL AND phone <> ''
GROUP BY phone HAVING count(DISTINCT id) >= 2
"""


def website_host_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct ids per website host of the kept web addresses."""
    return (
        _silver(spark, base)
        .where(F.col("website_url").isNotNull())
        .groupBy(url_host("website_url").alias("host"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
    )


WEBSITE_HOST_COUNTS_SQL = """
SELECT lower(regexp_extract(substr(website_url, strpos(website_url, '://') + 3), '^[^/?#:]*')) AS host,
       count(*) AS rows, count(DISTINCT id) AS ids
FROM silver_breweries WHERE website_url IS NOT NULL GROUP BY 1
"""


def postal_prefix_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per country and first three characters of the postal code."""
    prefix = F.substring("postal_code", 1, 3)
    return _silver(spark, base).groupBy("country", prefix.alias("prefix")).agg(
        F.count(F.lit(1)).alias("rows")
    )


POSTAL_PREFIX_COUNTS_SQL = """
SELECT country, substr(postal_code, 1, 3) AS prefix, count(*) AS rows
FROM silver_breweries GROUP BY 1, 2
"""


def coordinate_grade() -> F.Column:
    """'missing', 'unparsable', 'out_of_range' or 'valid' for a row's coordinate texts."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull() | (lat == "") | (lon == "")
    syntax = json_number_text(lat) & json_number_text(lon)
    return (
        F.when(missing, "missing")
        .when(~syntax, "unparsable")
        .when(~coordinates_valid(lat, lon), "out_of_range")
        .otherwise("valid")
    )


def coordinate_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per country: rows and how many have missing, unparsable, out-of-range or valid coordinates."""
    grade = coordinate_grade()
    return (
        _silver(spark, base)
        .select("country", grade.alias("grade"))
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col("grade") == g).alias(g) for g in ("missing", "unparsable", "out_of_range", "valid")],
        )
    )


_VALID_COORDS_SQL = (
    "regexp_full_match(latitude, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "AND regexp_full_match(longitude, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
)

COORDINATE_QUALITY_SQL = f"""
WITH g AS (
  SELECT country, CASE
    WHEN latitude IS NULL OR longitude IS NULL OR latitude = '' OR longitude = '' THEN 'missing'
    WHEN NOT ({_VALID_COORDS_SQL}) THEN 'unparsable'
    WHEN abs(CAST(latitude AS DOUBLE)) > 90 OR abs(CAST(longitude AS DOUBLE)) > 180 THEN 'out_of_range'
    ELSE 'valid' END AS grade
  FROM silver_breweries)
SELECT country, count(*) AS rows,
  count(*) FILTER (WHERE grade = 'missing') AS missing,
  count(*) FILTER (WHERE grade = 'unparsable') AS unparsable,
  count(*) FILTER (WHERE grade = 'out_of_range') AS out_of_range,
  count(*) FILTER (WHERE grade = 'valid') AS valid
FROM g GROUP BY country
"""

_LOCATED_SQL = f"""
  SELECT *, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM silver_breweries
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND {_VALID_COORDS_SQL}
    AND abs(CAST(latitude AS DOUBLE)) <= 90 AND abs(CAST(longitude AS DOUBLE)) <= 180
"""


def geo_grid_density(spark: SparkSession, base: str) -> DataFrame:
    """Validly located rows per one-degree grid cell."""
    located = _silver(spark, base).where(coordinates_valid("latitude", "longitude"))
    return located.groupBy(
        F.floor(F.col("latitude").cast("double")).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude").cast("double")).cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("breweries"))


GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       count(*) AS breweries
FROM ({_LOCATED_SQL}) GROUP BY 1, 2
"""


def city_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Per city: located and unlocated rows and the mean position of the located ones."""
    ok = coordinates_valid("latitude", "longitude")
    return (
        _silver(spark, base)
        .groupBy("country", "state", "city")
        .agg(
            F.count_if(ok).alias("located"),
            F.count_if(~ok).alias("unlocated"),
            F.avg(F.when(ok, F.col("latitude").cast("double"))).alias("mean_lat"),
            F.avg(F.when(ok, F.col("longitude").cast("double"))).alias("mean_lon"),
        )
    )


CITY_CENTROIDS_SQL = f"""
WITH s AS (
  SELECT country, state, city,
    (latitude IS NOT NULL AND longitude IS NOT NULL AND {_VALID_COORDS_SQL}
     AND abs(TRY_CAST(latitude AS DOUBLE)) <= 90 AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180) AS ok,
    TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
  FROM silver_breweries)
SELECT country, state, city,
  count(*) FILTER (WHERE coalesce(ok, false)) AS located,
  count(*) FILTER (WHERE NOT coalesce(ok, false)) AS unlocated,
  avg(lat) FILTER (WHERE coalesce(ok, false)) AS mean_lat,
  avg(lon) FILTER (WHERE coalesce(ok, false)) AS mean_lon
FROM s GROUP BY country, state, city
"""


def approx_city_size_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per country: number of city groups and approximate median and 90th percentile of their sizes.

    `percentile_approx` keeps a bounded sketch per country, so a country with
    millions of cities never gathers them in one task.
    """
    sizes = count_by(_silver(spark, base), ["country", "state", "city"], "n")
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return (
        sizes.groupBy("country")
        .agg(F.count(F.lit(1)).alias("cities"), q.alias("_q"))
        .select(
            "country",
            "cities",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
        )
    )


def country_slice(spark: SparkSession, base: str, country: str | None = None) -> DataFrame:
    """The silver rows of one country, compared exactly.

    Without a country, the one with the most rows is taken (ties: smallest name),
    as a lazy scalar subquery.
    """
    silver = _silver(spark, base)
    if country is not None:
        return silver.where(F.col("country") == F.lit(country))
    busiest = (
        silver.groupBy("country")
        .count()
        .orderBy(F.col("count").desc(), F.col("country").asc())
        .limit(1)
        .select("country")
    )
    return silver.where(F.col("country") == busiest.scalar())


COUNTRY_SLICE_SQL = """
SELECT * FROM silver_breweries WHERE country = (
  SELECT country FROM silver_breweries GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)
"""


def _spelling_key(c: str) -> F.Column:
    """A value without edge spaces, lower-cased character by character."""
    return F.lower(F.translate(F.btrim(c, F.lit(" ")), "İΣ", "iσ"))


def conformed_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts by location and type, every value in its prevailing spelling.

    Spellings that differ only in case or edge spaces become the one found on
    most rows (ties: the smaller text). States are settled within a country and
    cities within a state. All work after the first count is on distinct groups.
    """
    keys = {c: f"{c}_key" for c in GOLD_KEYS}
    counts = count_by(_silver(spark, base), GOLD_KEYS, "n").withColumns({k: _spelling_key(c) for c, k in keys.items()})
    settled = counts.groupBy(*keys.values()).agg(F.sum("n").alias("brewery_count"))
    for value, within in {"country": ["country"], "brewery_type": ["brewery_type"], "state": ["country", "state"], "city": ["country", "state", "city"]}.items():
        spelled = counts.groupBy(*[F.col(keys[c]).alias(f"_{c}") for c in within], F.btrim(value, F.lit(" ")).alias(value)).agg(F.sum("n").alias("n"))
        best = spelled.groupBy(*[f"_{c}" for c in within]).agg(F.min_by(value, F.struct(-F.col("n"), F.col(value))).alias(value))
        on = [F.col(keys[c]).eqNullSafe(F.col(f"_{c}")) for c in within]
        settled = settled.join(best, on).drop(*[f"_{c}" for c in within])
    return settled.select(*GOLD_KEYS, "brewery_count")


CONFORMED_COUNTS_SQL = """
WITH r AS (
  SELECT trim(country, ' ') AS country, trim(state, ' ') AS state, trim(city, ' ') AS city, trim(brewery_type, ' ') AS brewery_type
  FROM silver_breweries),
k AS (SELECT *, lower(country) AS ck, lower(state) AS sk, lower(city) AS tk, lower(brewery_type) AS bk FROM r),
n AS (
  SELECT *, count(*) OVER (PARTITION BY ck, country) AS cn, count(*) OVER (PARTITION BY ck, sk, state) AS sn,
    count(*) OVER (PARTITION BY ck, sk, tk, city) AS tn, count(*) OVER (PARTITION BY bk, brewery_type) AS bn
  FROM k),
s AS (
  SELECT first_value(country) OVER (PARTITION BY ck ORDER BY cn DESC, country) AS country,
    first_value(state) OVER (PARTITION BY ck, sk ORDER BY sn DESC, state) AS state,
    first_value(city) OVER (PARTITION BY ck, sk, tk ORDER BY tn DESC, city) AS city,
    first_value(brewery_type) OVER (PARTITION BY bk ORDER BY bn DESC, brewery_type) AS brewery_type
  FROM n)
SELECT country, state, city, brewery_type, count(*) AS brewery_count FROM s GROUP BY ALL
"""


def map_positions(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row with a position: its own, else the mean of its city's or its state's located rows."""
    silver = _silver(spark, base)
    valid = coordinates_valid("latitude", "longitude")
    lat, lon = (F.when(valid, F.col(c).try_cast("double")) for c in ("latitude", "longitude"))
    rows = silver.select("id", "name", "brewery_type", "country", "state", "city", lat.alias("lat"), lon.alias("lon"))
    cities = rows.where("lat IS NOT NULL").groupBy(F.col("country").alias("_country"), F.col("state").alias("_state"), F.col("city").alias("_city")).agg(
        F.sum("lat").alias("lat_sum"), F.sum("lon").alias("lon_sum"), F.count(F.lit(1)).alias("n")
    )
    states = cities.where("_state IS NOT NULL").groupBy("_country", "_state").agg(
        (F.sum("lat_sum") / F.sum("n")).alias("state_lat"), (F.sum("lon_sum") / F.sum("n")).alias("state_lon")
    )
    cities = cities.where("_city IS NOT NULL").select(
        "_country", "_state", "_city", (F.col("lat_sum") / F.col("n")).alias("city_lat"), (F.col("lon_sum") / F.col("n")).alias("city_lon")
    )
    in_country = F.col("country").eqNullSafe(F.col("_country"))
    placed = rows.join(cities, in_country & F.col("state").eqNullSafe(F.col("_state")) & (F.col("city") == F.col("_city")), "left").drop("_country", "_state", "_city")
    placed = placed.join(states, in_country & (F.col("state") == F.col("_state")), "left")
    source = F.when(F.col("lat").isNotNull(), "own").when(F.col("city_lat").isNotNull(), "city").when(F.col("state_lat").isNotNull(), "state").otherwise("none")
    return placed.select(
        "id", "name", "brewery_type", "country", "state", "city",
        F.coalesce("lat", "city_lat", "state_lat").alias("lat"), F.coalesce("lon", "city_lon", "state_lon").alias("lon"), source.alias("source"),
    )


MAP_POSITIONS_SQL = """
WITH r AS (
  SELECT *, regexp_full_match(latitude, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?')
    AND regexp_full_match(longitude, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?')
    AND abs(TRY_CAST(latitude AS DOUBLE)) <= 90 AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180 AS ok
  FROM silver_breweries),
p AS (SELECT * EXCLUDE (ok), CASE WHEN ok THEN CAST(latitude AS DOUBLE) END AS y, CASE WHEN ok THEN CAST(longitude AS DOUBLE) END AS x FROM r),
m AS (
  SELECT *, CASE WHEN city IS NOT NULL THEN avg(y) OVER (PARTITION BY country, state, city) END AS cy,
    avg(x) OVER (PARTITION BY country, state, city) AS cx,
    CASE WHEN state IS NOT NULL THEN avg(y) OVER (PARTITION BY country, state) END AS sy, avg(x) OVER (PARTITION BY country, state) AS sx
  FROM p)
SELECT id, name, brewery_type, country, state, city, coalesce(y, cy, sy) AS lat,
  CASE WHEN y IS NOT NULL THEN x WHEN cy IS NOT NULL THEN cx WHEN sy IS NOT NULL THEN sx END AS lon,
  CASE WHEN y IS NOT NULL THEN 'own' WHEN cy IS NOT NULL THEN 'city' WHEN sy IS NOT NULL THEN 'state' ELSE 'none' END AS source
FROM m
"""
