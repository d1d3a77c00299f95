"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from lakelayers.plans import analytics, directory, fetching, layers, restatements, snapshots, steps, stored, versions
from lakelayers.testing import diff, duckdb_rows

CASES = [
    (directory.gold_aggregate, directory.GOLD_AGGREGATE_SQL),
    (directory.top_locations, directory.TOP_LOCATIONS_SQL),
    (directory.distribution_by_state_type, directory.DISTRIBUTION_BY_STATE_TYPE_SQL),
    (directory.distribution_by_state, directory.DISTRIBUTION_BY_STATE_SQL),
    (directory.distribution_by_type, directory.DISTRIBUTION_BY_TYPE_SQL),
    (directory.state_type_pivot, directory.STATE_TYPE_PIVOT_SQL),
    (directory.location_rollup_counts, directory.LOCATION_ROLLUP_COUNTS_SQL),
    (directory.top_cities_per_state, directory.TOP_CITIES_PER_STATE_SQL),
    (directory.type_share_by_country, directory.TYPE_SHARE_BY_COUNTRY_SQL),
    (directory.country_partitions, directory.COUNTRY_PARTITIONS_SQL),
    (directory.chain_names, directory.CHAIN_NAMES_SQL),
    (directory.city_spelling_variants, directory.CITY_SPELLING_VARIANTS_SQL),
    (directory.shared_phone_groups, directory.SHARED_PHONE_GROUPS_SQL),
    (directory.website_host_counts, directory.WEBSITE_HOST_COUNTS_SQL),
    (directory.postal_prefix_counts, directory.POSTAL_PREFIX_COUNTS_SQL),
    (directory.coordinate_quality, directory.COORDINATE_QUALITY_SQL),
    (directory.geo_grid_density, directory.GEO_GRID_DENSITY_SQL),
    (directory.city_centroids, directory.CITY_CENTROIDS_SQL),
    (directory.conformed_counts, directory.CONFORMED_COUNTS_SQL),
    (directory.map_positions, directory.MAP_POSITIONS_SQL),
    (directory.country_slice, directory.COUNTRY_SLICE_SQL),
    (snapshots.silver_clean, snapshots.SILVER_CLEAN_SQL),
    (snapshots.quarantine_bad_lines, snapshots.QUARANTINE_BAD_LINES_SQL),
    (snapshots.typed_raw_records, snapshots.TYPED_RAW_RECORDS_SQL),
    (snapshots.validation_report, snapshots.VALIDATION_REPORT_SQL),
    (snapshots.late_lines_report, snapshots.LATE_LINES_REPORT_SQL),
    (snapshots.daily_gold_history, snapshots.DAILY_GOLD_HISTORY_SQL),
    (snapshots.daily_type_trend, snapshots.DAILY_TYPE_TREND_SQL),
    (snapshots.feed_day_volume, snapshots.FEED_DAY_VOLUME_SQL),
    (snapshots.duplicate_id_report, snapshots.DUPLICATE_ID_REPORT_SQL),
    (snapshots.gold_delta, snapshots.GOLD_DELTA_SQL),
    (snapshots.heavy_hitter_cities, snapshots.HEAVY_HITTER_CITIES_SQL),
    (snapshots.type_spellings, snapshots.TYPE_SPELLINGS_SQL),
    (versions.current_directory, versions.CURRENT_DIRECTORY_SQL),
    (versions.snapshot_diff, versions.SNAPSHOT_DIFF_SQL),
    (versions.brewery_history, versions.BREWERY_HISTORY_SQL),
    (versions.type_transitions, versions.TYPE_TRANSITIONS_SQL),
    (versions.closures_by_state, versions.CLOSURES_BY_STATE_SQL),
    (versions.silver_upsert_by_id, versions.SILVER_UPSERT_BY_ID_SQL),
    (fetching.fetch_outcomes, fetching.FETCH_OUTCOMES_SQL),
    (fetching.page_count_discovery, fetching.PAGE_COUNT_DISCOVERY_SQL),
    (layers.silver_publish, layers.SILVER_PUBLISH_SQL),
    (layers.gold_after_publish, layers.GOLD_AFTER_PUBLISH_SQL),
    (layers.silver_replay_history, layers.SILVER_REPLAY_HISTORY_SQL),
    (layers.stale_countries, layers.STALE_COUNTRIES_SQL),
    (snapshots.schema_drift_report, snapshots.SCHEMA_DRIFT_REPORT_SQL),
    (snapshots.type_drift_report, snapshots.TYPE_DRIFT_REPORT_SQL),
    (stored.clean_day, snapshots.SILVER_CLEAN_SQL),
    (stored.quarantine, snapshots.QUARANTINE_BAD_LINES_SQL),
    (stored.replay, layers.SILVER_REPLAY_HISTORY_SQL),
    (stored.count_locations, directory.GOLD_AGGREGATE_SQL),
    (stored.country_slice, directory.COUNTRY_SLICE_SQL),
    (stored.current_directory, versions.CURRENT_DIRECTORY_SQL),
    (stored.upsert_by_id, versions.SILVER_UPSERT_BY_ID_SQL),
    (restatements.late_restatements, restatements.LATE_RESTATEMENTS_SQL),
    (steps.snapshot_scan, steps.SNAPSHOT_SCAN_SQL),
    (steps.apply_schema, steps.APPLY_SCHEMA_SQL),
    (steps.parquet_scan, steps.PARQUET_SCAN_SQL),
    (steps.partitioned_sink, steps.PARTITIONED_SINK_SQL),
    (steps.aggregate_sink, steps.AGGREGATE_SINK_SQL),
    (steps.require_name, steps.REQUIRE_NAME_SQL),
    (steps.require_type, steps.REQUIRE_TYPE_SQL),
    (steps.partition_slice, steps.PARTITION_SLICE_SQL),
    (steps.normalize_columns, steps.NORMALIZE_COLUMNS_SQL),
    (steps.project_columns, steps.PROJECT_COLUMNS_SQL),
    (steps.digits_only_phones, steps.DIGITS_ONLY_PHONES_SQL),
    (steps.trimmed_postal_codes, steps.TRIMMED_POSTAL_CODES_SQL),
    (steps.http_urls, steps.HTTP_URLS_SQL),
    (steps.date_partitions, steps.DATE_PARTITIONS_SQL),
    (steps.dedup_rows, steps.DEDUP_ROWS_SQL),
    (steps.distinct_countries, steps.DISTINCT_COUNTRIES_SQL),
    (steps.count_by_location, steps.COUNT_BY_LOCATION_SQL),
    (steps.order_by_count, steps.ORDER_BY_COUNT_SQL),
    (steps.union_by_name, steps.UNION_BY_NAME_SQL),
    (steps.repartition_by_key, steps.REPARTITION_BY_KEY_SQL),
    (analytics.business_groups, analytics.BUSINESS_GROUPS_SQL),
    (analytics.near_duplicate_names, analytics.NEAR_DUPLICATE_NAMES_SQL),
    (analytics.nearest_brewery, analytics.NEAREST_BREWERY_SQL),
    (analytics.radius_neighbor_counts, analytics.RADIUS_NEIGHBOR_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, scale, query, sql):
    base = f"{data_dir}/{scale}"
    df = query(spark, base)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(base, sql)
    assert df.columns == cols
    only_spark, only_sql = diff(rows, ref)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])


def test_gold_order_is_total(spark, data_dir):
    """Ranked from the largest group, ties on the keys ascending with NULLs last."""
    rows = directory.gold_aggregate(spark, f"{data_dir}/sf0.01").collect()
    _, ref = duckdb_rows(f"{data_dir}/sf0.01", directory.GOLD_AGGREGATE_SQL)
    assert [tuple(r) for r in rows] == ref
