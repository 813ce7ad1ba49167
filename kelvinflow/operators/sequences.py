"""Ordered, per-place computations over time: lags, gaps, runs, rolling windows.

A window partitioned by place alone would put all readings of a busy place in
one task.  These operators partition their windows by place *and* UTC day, and
carry what crosses midnight through small per-(place, day) summaries, which are
then ordered per place (one row per day, so even a busy place has few).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvinflow.functions.stats import mean_2dp, mean_from_hundredths, hundredths
from kelvinflow.operators.joins import shared
from kelvinflow.functions.timebuckets import (MICROS_PER_SECOND, SECONDS_PER_HOUR,
                                              ceil_hour, epoch_micros, utc_day)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day(F.col("timestamp")))


def previous_reading(readings: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Add ``prev_timestamp`` and ``prev_<c>`` from the same place's previous reading.

    Within a day the previous reading comes from a window over (city, day);
    the first reading of a day takes the last reading of the latest earlier
    day with readings, found over one summary row per (city, day).
    """
    df = shared(_with_day(readings))
    w = Window.partitionBy("city", "day").orderBy("timestamp")
    inner = df.select("*", F.lag("timestamp").over(w).alias("prev_timestamp"),
                      *[F.lag(c).over(w).alias("prev_" + c) for c in cols])
    last_of_day = df.groupBy("city", "day").agg(
        F.max("timestamp").alias("last_ts"), *[F.max_by(c, "timestamp").alias("last_" + c) for c in cols])
    wd = Window.partitionBy("city").orderBy("day")
    carried = last_of_day.select(
        "city", "day", F.lag("last_ts").over(wd).alias("carry_ts"),
        *[F.lag("last_" + c).over(wd).alias("carry_" + c) for c in cols])
    joined = inner.join(carried, ["city", "day"], "left")
    first_in_day = F.col("prev_timestamp").isNull()
    picked = [F.when(first_in_day, F.col("carry_ts")).otherwise(F.col("prev_timestamp")).alias("prev_timestamp")]
    picked += [F.when(first_in_day, F.col("carry_" + c)).otherwise(F.col("prev_" + c)).alias("prev_" + c) for c in cols]
    return joined.select(*df.columns, *picked)


def poll_gap_report(current: DataFrame, threshold_minutes: float = 30.0) -> DataFrame:
    """Consecutive readings of a place more than ``threshold_minutes`` apart."""
    pairs = previous_reading(current.select("city", "timestamp"), ())
    gap_min = (epoch_micros(F.col("timestamp")) - epoch_micros(F.col("prev_timestamp"))) / F.lit(60.0 * MICROS_PER_SECOND)
    return (pairs.where(F.col("prev_timestamp").isNotNull())
            .select("city", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                    gap_min.alias("gap_minutes"))
            .where(F.col("gap_minutes") > F.lit(threshold_minutes)))


def day_over_day_change(current: DataFrame) -> DataFrame:
    """Each place's daily mean temperature and its change from the previous day with readings."""
    daily = current.groupBy("city", utc_day(F.col("timestamp")).alias("day")).agg(
        mean_2dp(F.col("temperature")).alias("avg_temp_c"))
    w = Window.partitionBy("city").orderBy("day")
    out = daily.select("city", "day", "avg_temp_c", F.lag("day").over(w).alias("prev_day"),
                       F.lag("avg_temp_c").over(w).alias("prev_avg_c"))
    return out.withColumn("change_c", F.col("avg_temp_c") - F.col("prev_avg_c"))


def cold_spell_detection(current: DataFrame, threshold_c: float = -5.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose highest temperature stayed below ``threshold_c``.

    Works on one row per (city, day); a day without readings ends a run.
    """
    daily = current.groupBy("city", utc_day(F.col("timestamp")).alias("day")).agg(
        F.max("temperature").alias("day_max"))
    cold = daily.where(F.col("day_max") < F.lit(threshold_c))
    w = Window.partitionBy("city").orderBy("day")
    # Consecutive dates share (day - row number); a missing or warm date breaks the sequence.
    islands = cold.withColumn("grp", F.date_sub(F.col("day"), F.row_number().over(w)))
    spells = islands.groupBy("city", "grp").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"), F.min("day_max").alias("coldest_max_c"))
    return spells.where(F.col("days") >= min_days).select("city", "start_day", "end_day", "days", "coldest_max_c")


def weather_description_runs(current: DataFrame, max_gap_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Runs of consecutive same-description readings per place, broken by gaps over ``max_gap_seconds``."""
    described = current.where(F.col("description").isNotNull()).select("city", "timestamp", "description")
    prev = previous_reading(described, ("description",))
    gap_ok = (epoch_micros(F.col("timestamp")) - epoch_micros(F.col("prev_timestamp"))
              <= F.lit(max_gap_seconds * MICROS_PER_SECOND))
    starts = shared(prev.withColumn("brk", F.when(
        F.col("prev_timestamp").isNotNull() & (F.col("description") == F.col("prev_description")) & gap_ok,
        F.lit(0)).otherwise(F.lit(1))))
    # Run number = breaks so far: a running sum within the day plus all breaks of earlier days.
    w_in = Window.partitionBy("city", "day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    numbered = starts.withColumn("in_day", F.sum("brk").over(w_in))
    per_day = starts.groupBy("city", "day").agg(F.sum("brk").alias("day_brk"))
    w_days = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("city", "day", F.coalesce(F.sum("day_brk").over(w_days), F.lit(0)).alias("before"))
    runs = numbered.join(offsets, ["city", "day"]).withColumn("run", F.col("in_day") + F.col("before"))
    return (runs.groupBy("city", "run").agg(
                F.min_by("description", "timestamp").alias("description"),
                F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
                F.count(F.lit(1)).alias("n"))
            .select("city", "description", "run_start", "run_end", "n"))


def rolling_24h_temperature(current: DataFrame, hours: int = 24) -> DataFrame:
    """For each reading, count and mean of the place's readings in (t - hours, t], itself included.

    Each reading joins the window when it is taken and leaves it ``hours`` later, so a running sum over both gives
    every window in one pass, however many readings it holds.  Each reading is placed in its own day's window partition
    and, as context, in the following day(s) the look-back reaches, so windows stay bounded to a few days of one place.
    """
    span_days = -(-hours // 24)  # days the look-back can reach back
    lookback = F.lit(hours * SECONDS_PER_HOUR * MICROS_PER_SECOND)
    at, value = epoch_micros(F.col("timestamp")), hundredths(F.col("temperature"))
    base = current.select("city", "timestamp", "temperature", utc_day(F.col("timestamp")).alias("day"), at.alias("at"),
                          value.alias("h"), F.explode(F.sequence(F.lit(0), F.lit(span_days))).alias("shift"))
    joins = F.struct(F.col("at"), F.lit(1).alias("n"), "h", F.col("h").isNotNull().cast("int").alias("n_h"),
                     (F.col("shift") == 0).alias("own"))
    leaves = F.struct((F.col("at") + lookback).alias("at"), F.lit(-1).alias("n"), (-F.col("h")).alias("h"),
                      (-F.col("h").isNotNull().cast("int")).alias("n_h"), F.lit(False).alias("own"))
    changes = base.select("city", "timestamp", "temperature", F.date_add("day", F.col("shift")).alias("bucket"),
                          F.inline(F.array(joins, leaves)))
    # a reading that leaves after the bucket's day is over changes nothing there
    changes = changes.where(utc_day(F.timestamp_micros("at")) <= F.col("bucket"))
    so_far = (Window.partitionBy("city", "bucket").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    scored = changes.select("city", "timestamp", "temperature", "own", F.sum("n").over(so_far).alias("n_window"),
                            F.sum("h").over(so_far).alias("sum_h"), F.sum("n_h").over(so_far).alias("n_h"))
    total = F.when(F.col("n_h") > 0, F.col("sum_h"))
    return scored.where("own").select("city", "timestamp", "temperature", "n_window",
                                      mean_from_hundredths(total, F.col("n_window")).alias("avg_24h"))


def gap_fill_interpolation(current: DataFrame) -> DataFrame:
    """Temperatures on an hourly grid per place, linearly interpolated between neighbouring readings.

    Grid hours run from the first reading rounded up to the hour through the
    last reading.  Neighbours are found with windows over (city, day) and
    stitched across days through one summary row per (city, day).  Later neighbours are looked up in falling order of
    time: a frame that reaches to the end of its partition would be read anew for every row.
    """
    readings = shared(current.select("city", "timestamp", "temperature"))
    span = readings.groupBy("city").agg(F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    start = ceil_hour(F.col("t0"))
    hours = F.when(start <= F.col("t1"), F.sequence(start, F.col("t1"), F.expr("INTERVAL 1 HOUR")))
    grid = span.select("city", F.explode(hours).alias("timestamp"))
    events = (readings.select("city", "timestamp", F.lit(0).alias("kind"), "temperature")
              .unionByName(grid.select("city", "timestamp", F.lit(1).alias("kind"),
                                       F.lit(None).cast("double").alias("temperature"))))
    events = shared(_with_day(events))
    reading_ts = F.when(F.col("kind") == 0, F.col("timestamp"))
    reading_t = F.when(F.col("kind") == 0, F.col("temperature"))
    rising = [F.col("timestamp"), F.col("kind")]
    falling = [c.desc() for c in rising]
    back, ahead = (Window.partitionBy("city", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
                   for order in (rising, falling))
    marked = events.select(
        "city", "day", "timestamp", "kind",
        F.last(reading_ts, True).over(back).alias("p_ts"), F.last(reading_t, True).over(back).alias("p_t"),
        F.last(reading_ts, True).over(ahead).alias("n_ts"), F.last(reading_t, True).over(ahead).alias("n_t"))
    days = events.groupBy("city", "day").agg(
        F.max(reading_ts).alias("d_last_ts"), F.max_by(reading_t, reading_ts).alias("d_last_t"),
        F.min(reading_ts).alias("d_first_ts"), F.min_by(reading_t, reading_ts).alias("d_first_t"))
    before, after = (Window.partitionBy("city").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                     for order in (F.col("day"), F.col("day").desc()))
    carried = days.select(
        "city", "day",
        F.last("d_last_ts", True).over(before).alias("c_p_ts"), F.last("d_last_t", True).over(before).alias("c_p_t"),
        F.last("d_first_ts", True).over(after).alias("c_n_ts"), F.last("d_first_t", True).over(after).alias("c_n_t"))
    pts = marked.where(F.col("kind") == 1).join(carried, ["city", "day"], "left")
    p_ts = F.coalesce(F.col("p_ts"), F.col("c_p_ts"))
    p_t = F.when(F.col("p_ts").isNotNull(), F.col("p_t")).otherwise(F.col("c_p_t"))
    n_ts = F.coalesce(F.col("n_ts"), F.col("c_n_ts"))
    n_t = F.when(F.col("n_ts").isNotNull(), F.col("n_t")).otherwise(F.col("c_n_t"))
    frac = ((epoch_micros(F.col("timestamp")) - epoch_micros(p_ts)).cast("double")
            / (epoch_micros(n_ts) - epoch_micros(p_ts)).cast("double"))
    exact = p_ts == F.col("timestamp")
    temp = F.when(exact, p_t).otherwise(p_t + (n_t - p_t) * frac)
    return pts.select("city", F.col("timestamp").alias("hour"), temp.alias("temperature"),
                      (~exact).alias("interpolated"))


def latest_readings(forecasts: DataFrame, readings: DataFrame, window_hours: int) -> DataFrame:
    """Add ``actual_time`` and ``actual_temp``: the place's latest reading in [forecast time - window, forecast time].

    An as-of join without pairing rows: forecasts (``city``, ``timestamp`` and any other columns) and readings are
    merged into one time-ordered sequence per place and day, each forecast takes the last reading at or before it (a
    reading at the same instant counts), and the first forecasts of a day take the last reading of the latest earlier
    day from one summary row per (city, day).  A match older than the window is dropped.
    """
    read = readings.select("city", "timestamp", F.lit(0).alias("kind"),
                           F.struct("timestamp", "temperature").alias("reading"))
    events = shared(_with_day(forecasts.withColumn("kind", F.lit(1)).unionByName(read, allowMissingColumns=True)))
    back = (Window.partitionBy("city", "day").orderBy("timestamp", "kind")
            .rowsBetween(Window.unboundedPreceding, 0))
    marked = events.withColumn("same_day", F.last("reading", True).over(back)).where(F.col("kind") == 1)
    days = events.groupBy("city", "day").agg(F.max("reading").alias("reading"))
    before = Window.partitionBy("city").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("city", "day", F.last("reading", True).over(before).alias("earlier"))
    found = F.coalesce("same_day", "earlier")
    recent = found["timestamp"] >= F.col("timestamp") - F.expr(f"INTERVAL {window_hours} HOURS")
    return marked.join(carried, ["city", "day"], "left").select(
        *forecasts.columns, F.when(recent, found["timestamp"]).alias("actual_time"),
        F.when(recent, found["temperature"]).alias("actual_temp"))


def forecast_vs_actual_asof(obs: DataFrame, window_hours: int = 3) -> DataFrame:
    """Match each stored forecast to the place's latest current reading up to ``window_hours`` before its time."""
    obs = shared(obs.select("type", "city", "timestamp", "temperature"))
    forecasts, readings = (obs.where(F.col("type") == t).drop("type") for t in ("weather_forecast", "weather_current"))
    return latest_readings(forecasts, readings, window_hours).select(
        "city", F.col("timestamp").alias("forecast_time"), F.col("temperature").alias("forecast_temp"), "actual_time",
        "actual_temp", (F.col("temperature") - F.col("actual_temp")).alias("error_c"))


def with_recent_peak(readings: DataFrame, hours: int = 3) -> DataFrame:
    """Add ``peak_time`` and ``peak``: the place's highest temperature in the ``hours`` up to each reading.

    Of equal peaks the latest counts; a reading can be its own.  Each reading is seen by its own stretch of ``hours``
    and by the next, so a busy place is spread over its stretches.
    """
    span = hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    at = epoch_micros(F.col("timestamp"))
    stretch = F.floor(at / F.lit(span))
    seen = readings.withColumn("_own", stretch).withColumn("_stretch", F.explode(F.array(stretch, stretch + 1)))
    before = Window.partitionBy("city", "_stretch").orderBy(at).rangeBetween(-span, 0)
    peak = F.max(F.struct("temperature", "timestamp")).over(before)
    return (seen.withColumn("_peak", peak).where("_own = _stretch")
            .withColumn("peak_time", F.col("_peak.timestamp")).withColumn("peak", F.col("_peak.temperature"))
            .drop("_own", "_stretch", "_peak"))
