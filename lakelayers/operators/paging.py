"""Walking recorded pages of the paged directory API, as Spark aggregates and joins.

A fetch is one (feed, run_date). Per page number the response with the latest
requested_at counts (ties: larger response_id). The walk over pages 1, 2, ...
ends at the first page whose body is an empty JSON array; it fails at the first
page that is missing, not status 200, not JSON, or not an array of objects.

Bodies are parsed once, in a narrow step; only small per-page facts cross the
shuffles that decide each fetch's outcome, and bodies are only moved again for
the pages whose records are landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.records import object_array, one_value

FETCH_KEYS = ("feed", "run_date")

# Kinds of a chosen page, in the order a failing page is checked.
MISSING, STATUS, MALFORMED, NOT_ARRAY = "missing", "status", "malformed", "not_array"
EMPTY, DATA = "empty", "data"


def classify_responses(pages: DataFrame) -> DataFrame:
    """Per response: its kind and number of records (no body in the output)."""
    # A column of its own, so that each body is parsed once and not for every condition.
    pages = pages.select(*FETCH_KEYS, "page", "response_id", "requested_at", "status", "body", F.size(object_array(F.col("body"))).alias("_records"))
    records = F.col("_records")
    kind = (
        F.when(F.col("status") != 200, STATUS)
        .when(records == 0, EMPTY)
        .when(records > 0, DATA)
        .when(F.col("body").isNull() | ~one_value(F.col("body")), MALFORMED)
        .otherwise(NOT_ARRAY)
    )
    n = F.when(kind == DATA, records).otherwise(0)
    return pages.select(*FETCH_KEYS, "page", "response_id", "requested_at", kind.alias("kind"), n.alias("n"))


def choose_responses(classified: DataFrame) -> DataFrame:
    """Per page: the response that counts, its kind and size, and how many distinct responses there were."""
    latest = F.max_by(F.struct("response_id", "kind", "n"), F.struct("requested_at", "response_id"))
    return (
        classified.groupBy(*FETCH_KEYS, "page")
        .agg(latest.alias("c"), F.count_distinct("response_id").alias("responses"))
        .select(*FETCH_KEYS, "page", "c.response_id", "c.kind", "c.n", "responses")
    )


def first_missing_page(chosen: DataFrame) -> DataFrame:
    """Per fetch, the smallest page number >= 1 with no response.

    Found with anti-joins (a page whose successor is absent, or an absent page 1)
    rather than by ordering a fetch's pages in one task.
    """
    present = chosen.select(*FETCH_KEYS, "page")
    after = present.select(*FETCH_KEYS, (F.col("page") + 1).alias("page"))
    first = present.select(*FETCH_KEYS).distinct().withColumn("page", F.lit(1))
    holes = after.unionByName(first).join(present, [*FETCH_KEYS, "page"], "left_anti")
    return holes.groupBy(*FETCH_KEYS).agg(F.min("page").alias("first_missing"))


def fetch_outcomes(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Per fetch: ok, end_page, bad_page, reason, records and retried_pages.

    `chosen` (from `choose_responses`) can be passed in when it is already at hand.
    """
    chosen = choose_responses(classify_responses(pages)) if chosen is None else chosen
    stops = chosen.where(F.col("kind") != DATA).groupBy(*FETCH_KEYS).agg(
        F.min(F.struct("page", "kind")).alias("s")
    )
    gaps = first_missing_page(chosen)
    walk = gaps.join(stops, list(FETCH_KEYS), "left")
    missing_first = F.col("s").isNull() | (F.col("first_missing") < F.col("s.page"))
    walk = walk.select(
        *FETCH_KEYS,
        F.when(missing_first, F.col("first_missing")).otherwise(F.col("s.page")).alias("stop"),
        F.when(missing_first, F.lit(MISSING)).otherwise(F.col("s.kind")).alias("stop_kind"),
    )
    per_page = chosen.join(walk, list(FETCH_KEYS)).where(F.col("page") <= F.col("stop"))
    ok = F.col("stop_kind") == EMPTY
    summary = per_page.groupBy(*FETCH_KEYS, "stop", "stop_kind").agg(
        F.sum(F.when(F.col("page") < F.col("stop"), F.col("n")).otherwise(0)).alias("n"),
        F.count_if(F.col("responses") > 1).alias("retried_pages"),
    )
    # A fetch whose first page is missing has no chosen page at or before its stop.
    summary = walk.join(summary.drop("stop_kind"), [*FETCH_KEYS, "stop"], "left")
    return summary.select(
        *FETCH_KEYS,
        ok.alias("ok"),
        F.when(ok, F.col("stop")).cast("int").alias("end_page"),
        F.when(~ok, F.col("stop")).cast("int").alias("bad_page"),
        F.when(~ok, F.col("stop_kind")).alias("reason"),
        F.when(ok, F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("records"),
        F.coalesce("retried_pages", F.lit(0)).cast("int").alias("retried_pages"),
    )


def data_pages(pages: DataFrame) -> DataFrame:
    """Per fetch: the number of data pages before the ending empty page, NULL on failure."""
    out = fetch_outcomes(pages)
    return out.select(*FETCH_KEYS, (F.col("end_page") - 1).cast("int").alias("data_pages"))


def landed_pages(pages: DataFrame, outcomes: DataFrame | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """The chosen responses of successful fetches that carry records: feed, run_date, page, response_id.

    The outcome walk and the selection share one per-page choice plan, whose
    shuffle Spark reuses.
    """
    chosen = choose_responses(classify_responses(pages)) if chosen is None else chosen
    outcomes = fetch_outcomes(pages, chosen) if outcomes is None else outcomes
    good = outcomes.where("ok").select(*FETCH_KEYS, "end_page")
    return (
        chosen.join(good, list(FETCH_KEYS))
        .where((F.col("page") < F.col("end_page")) & (F.col("kind") == DATA))
        .select(*FETCH_KEYS, "page", "response_id")
    )


def land_records(pages: DataFrame, which: DataFrame | None = None) -> DataFrame:
    """One row per record of every successful fetch: feed, run_date, page, pos (1-based), record.

    `which` (feed, run_date, page, response_id) selects the responses to land;
    by default every data page of every successful fetch.
    """
    which = landed_pages(pages) if which is None else which
    bodies = pages.select("response_id", "body").join(which.select("response_id"), "response_id", "left_semi")
    # Repeated log rows of one response carry the same body; keep one.
    bodies = bodies.dropDuplicates(["response_id"])
    recs = which.join(bodies, "response_id").select(
        *FETCH_KEYS, "page", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "record")
    )
    return recs.select(
        "feed", "run_date", F.col("page").cast("int"), (F.col("pos") + 1).cast("int").alias("pos"), "record"
    )


def page_ranges(data_pages: DataFrame, pages_per_range: int = 8) -> DataFrame:
    """Landing plan: per successful fetch, consecutive page ranges of at most `pages_per_range`.

    Input is `data_pages` output (feed, run_date, data_pages); each range becomes
    one unit of fetch work, so a long feed spreads over many tasks.
    """
    n = F.col("data_pages")
    starts = F.sequence(F.lit(1), n, F.lit(pages_per_range))
    return (
        data_pages.where(n > 0)
        .select(*FETCH_KEYS, n.alias("n"), F.explode(starts).alias("first_page"))
        .select(
            *FETCH_KEYS,
            F.col("first_page").cast("int"),
            F.least(F.col("first_page") + pages_per_range - 1, F.col("n")).cast("int").alias("last_page"),
        )
    )
