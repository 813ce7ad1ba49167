"""Jobs over curated observations, each taking ``(spark, data_dir)``.

Every job reads the curated table that the session setting ``CURATED_TABLE``
names.  Without one it starts from the rows a load stores when all readable
landed files form one round into an empty table (Celsius, UTC), derived from
the ``landed_rows`` and ``locations`` tables in ``data_dir``; jobs about
current readings keep only feed type ``weather_current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinflow.functions.labels import OTHER_PARTITION
from kelvinflow.operators import distributions, forecasts, keys, models, neighbours, rankings, sequences, trends
from kelvinflow.operators.cleaning import (clean_observations as clean_rows, dedup_first_per_key as dedup_rows,
                                           normalize_city_names, parse_observation_times)
from kelvinflow.operators.curated import current_readings, curated_observations
from kelvinflow.operators.curated import reject_reason_report as reject_reasons
from kelvinflow.session import use_utc
from kelvinflow.sinks.curated_table import read_curated
from kelvinflow.sources import tables

#: Session setting that names an existing curated table for the reports to read.
CURATED_TABLE = "spark.kelvinflow.curatedTable"


def landed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated observations from all landed rows loaded as one round into an empty table."""
    return curated_observations(tables.landed_rows(spark, data_dir), tables.locations(spark, data_dir))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored observations if the session names a curated table, else those that the landed rows give."""
    table = spark.conf.get(CURATED_TABLE, None)
    if not table:
        return landed_observations(spark, data_dir)
    use_utc(spark)
    return read_curated(spark, table).drop("id").withColumn("listed", F.col("city_part") != OTHER_PARTITION)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated current readings."""
    return current_readings(observations(spark, data_dir))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readable landed rows as one batch, with the file and line of each kept row."""
    return clean_rows(tables.landed_rows(spark, data_dir))


def parse_observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row's raw time text with its parsed UTC timestamp."""
    return parse_observation_times(tables.landed_rows(spark, data_dir))


def normalize_city_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw place spelling with its normalised name and row count."""
    return normalize_city_names(tables.landed_rows(spark, data_dir))


def dedup_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning landed line per observation key and how many lines it beat."""
    return dedup_rows(tables.landed_rows(spark, data_dir))


def forecast_skill_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the temperature error of forecasts grows with their lead time."""
    return forecasts.forecast_skill_by_lead_time(tables.feed_messages(spark, data_dir), observations(spark, data_dir))


def correct_forecast_bias(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Every forecast step, corrected by the mean error that the place's forecasts had shown when it was issued."""
    return forecasts.correct_forecast_bias(tables.feed_messages(spark, data_dir), observations(spark, data_dir),
                                           window_days)


def neighbour_consistency_check(spark: SparkSession, data_dir: str, radius_km: float = 300.0,
                                max_diff: float = 10.0) -> DataFrame:
    """Every current reading beside what nearby places measured at that time."""
    return neighbours.neighbour_consistency_check(current(spark, data_dir), tables.locations(spark, data_dir),
                                                  radius_km, max_diff)


def daily_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum, maximum and mean temperature per place and feed."""
    return trends.daily_temperature_trend(observations(spark, data_dir))


def monthly_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature statistics per place, with place subtotals and a grand total."""
    return trends.monthly_city_rollup(current(spark, data_dir))


def city_type_day_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean temperature over every grouping of place, feed and day."""
    return trends.city_type_day_cube(observations(spark, data_dir))


def hourly_city_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count, mean temperature, mean humidity and maximum wind per place."""
    return trends.hourly_city_resample(current(spark, data_dir))


def first_last_reading_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's first and last reading of every day."""
    return trends.first_last_reading_per_day(current(spark, data_dir))


def humidity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative-humidity histogram per place in ten-point buckets."""
    return trends.humidity_histogram(current(spark, data_dir))


def wind_pressure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of wind speed and pressure per place."""
    return trends.wind_pressure_correlation(current(spark, data_dir))


def exact_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 10th, 50th and 90th temperature percentiles per place and month."""
    return trends.exact_temperature_percentiles(current(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per place."""
    return trends.approx_temperature_quantiles(current(spark, data_dir))


def approx_distinct_cities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct places reporting each day."""
    return trends.approx_distinct_cities_per_day(observations(spark, data_dir))


def approx_top_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions making up at least five percent of observations."""
    return rankings.approx_top_descriptions(observations(spark, data_dir))


def temperature_extremes_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each place's k warmest and k coldest current readings."""
    return rankings.temperature_extremes_top_k(current(spark, data_dir), k)


def description_frequency_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each place's k most frequent descriptions."""
    return rankings.description_frequency_top_k(current(spark, data_dir), k)


def daily_range_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places ranked each day by their temperature spread."""
    return rankings.daily_range_rank(current(spark, data_dir))


def rolling_24h_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean temperature at every current reading."""
    return sequences.rolling_24h_temperature(current(spark, data_dir))


def forecast_vs_actual_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored forecast against the latest current reading at most three hours before it."""
    return sequences.forecast_vs_actual_asof(observations(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each place's daily mean from its previous day with readings."""
    return sequences.day_over_day_change(current(spark, data_dir))


def poll_gap_report(spark: SparkSession, data_dir: str, threshold_minutes: float = 30.0) -> DataFrame:
    """Stretches without a current reading longer than the threshold."""
    return sequences.poll_gap_report(current(spark, data_dir), threshold_minutes)


def cold_spell_detection(spark: SparkSession, data_dir: str, threshold_c: float = -5.0,
                         min_days: int = 3) -> DataFrame:
    """Runs of cold days per place."""
    return sequences.cold_spell_detection(current(spark, data_dir), threshold_c, min_days)


def weather_description_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive same-description readings per place."""
    return sequences.weather_description_runs(current(spark, data_dir))


def gap_fill_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature grid per place, interpolated between readings."""
    return sequences.gap_fill_interpolation(current(spark, data_dir))


def temperature_anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly z-scores of current readings, flagging anomalies."""
    return distributions.temperature_anomaly_zscore(current(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust per-place temperature baseline by repeated three-sigma trimming."""
    return distributions.iterative_outlier_trim(current(spark, data_dir))


def feels_like_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of feels-like temperature."""
    return models.feels_like_regression(current(spark, data_dir))


def precipitation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic precipitation classifier weights and training accuracy."""
    return models.precipitation_classifier(current(spark, data_dir))


def climate_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Places clustered by monthly climate profile."""
    return models.climate_kmeans_clusters(current(spark, data_dir), k)


def unlisted_city_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored place names missing from the location list."""
    return keys.unlisted_city_discovery(observations(spark, data_dir), tables.locations(spark, data_dir))


def legacy_curated_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys present in the legacy table, the new load, or both."""
    return keys.legacy_curated_reconcile(tables.legacy_observations(spark, data_dir), observations(spark, data_dir))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per curated partition label."""
    return keys.partition_row_counts(observations(spark, data_dir))


def reject_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row accounted for: loaded, or the first reason it was not."""
    return reject_reasons(tables.landed_rows(spark, data_dir), tables.locations(spark, data_dir))
