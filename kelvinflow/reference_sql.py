"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside their operators.

Each statement reads the source tables as views named after them; tests run
the statement and the Spark job over the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "operators"

# Jobs with a reference statement, by the name of the .sql file next to their operator.
REFERENCE_QUERIES = ("storage_quota_check", "storage_usage_by_prefix", "fetch_outcome_per_request",
                     "redelivery_report", "check_table_constraints", "retry_exhaustion_report",
                     "land_raw_messages", "stream_reject_counts", "stream_dedup_messages",
                     "feed_availability_daily", "payload_field_profile", "read_observations_from_jdbc",
                     "default_observation_time", "poll_current_feed", "poll_forecast_feed",
                     "poll_failure_log", "free_mirror_space", "load_full_forecasts")
# Jobs over curated observations: their statements read ``observations``, defined by the
# common table expression in ``curated_observations.sql``.
OBSERVATION_QUERIES = ("daily_temperature_trend", "hourly_city_resample", "humidity_histogram",
                       "partition_row_counts", "unlisted_city_discovery", "monthly_city_rollup",
                       "city_type_day_cube", "first_last_reading_per_day", "wind_pressure_correlation",
                       "exact_temperature_percentiles", "daily_range_rank", "description_frequency_top_k",
                       "temperature_extremes_top_k", "day_over_day_change", "rolling_24h_temperature",
                       "poll_gap_report", "temperature_anomaly_zscore", "forecast_vs_actual_asof",
                       "legacy_curated_reconcile", "approx_top_descriptions", "clean_observations",
                       "parse_observation_time", "normalize_city_name", "dedup_first_per_key",
                       "reject_reason_report", "cold_spell_detection", "weather_description_runs",
                       "insert_if_absent", "gap_fill_interpolation", "export_observations_to_jdbc",
                       "pruned_city_type_scan", "run_parameterized_sql", "forecast_skill_by_lead_time",
                       "correct_forecast_bias", "neighbour_consistency_check")


# Jobs over flattened topic records: their statements read ``flat``, defined by the common
# table expression in ``flattened_messages.sql``.
MESSAGE_QUERIES = ("late_arrival_report", "stream_latest_reading_per_city", "stream_hourly_city_windows",
                   "stream_temperature_drop_alerts", "stream_forecast_miss_alerts")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``, self-contained over the source tables."""
    shared = ("curated_observations" if name in OBSERVATION_QUERIES
              else "flattened_messages" if name in MESSAGE_QUERIES else None)
    if shared is None:
        return _read(name)
    body = "\n".join(line for line in _read(name).splitlines() if not line.startswith("--")).strip()
    if body.upper().startswith("WITH "):
        # The statement's own common table expressions extend the shared list.
        return _read(shared).rstrip() + ",\n" + body[5:]
    return _read(shared) + "\n" + body
