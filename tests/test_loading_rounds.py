"""Loads of many waiting days at once.  The landed rows are made up for the test."""

from __future__ import annotations

import time

import pytest

from kelvinflow.functions.payload import RAW_COLUMNS
from kelvinflow.plans import loading
from kelvinflow.sinks import curated_table
from kelvinflow.sources import filesystem

PLACES = "city string, listed boolean"


def land(folder, days):
    """One file a day; each repeats the first day's reading, warmer, and adds one of its own."""
    folder.mkdir()
    for day in range(1, days + 1):
        lines = [f"weather_current,Oslo,snow,{270 + day},270,80,1,1000,2026-01-01T00:00:00",
                 f"weather_current,Oslo,snow,{270 + day},270,80,1,1000,2026-01-{day:02d}T06:00:00",
                 f"odd_type,Oslo,snow,{270 + day},270,80,1,1000,2026-01-{day:02d}T06:00:00"]
        (folder / f"weather_raw_data_202601{day:02d}_0.csv").write_text("\n".join([",".join(RAW_COLUMNS), *lines, ""]))


def test_a_backlog_of_days_takes_as_many_jobs_as_one_day(spark, tmp_path):
    places, jobs = spark.createDataFrame([("Oslo", True)], PLACES), {}
    for days in (1, 9):
        work = tmp_path / str(days)
        work.mkdir()
        land(work / "landing", days)
        table = curated_table.create_curated_table(spark, str(work / "table"))
        spark.sparkContext.setJobGroup(f"load-{days}", "")
        reports = loading.load_curated_incremental(spark, str(work / "landing"), str(work / "archive"), table, places,
                                                   str(work / "rejects"))
        jobs[days] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"load-{days}"))
        assert [(r.day, r.written, r.rejected) for r in reports] == [
            (f"202601{d:02d}", 2 if d == 1 else 1, 1) for d in range(1, days + 1)]
    assert 0 < jobs[9] <= jobs[1] + 3
    stored = curated_table.read_curated(spark, table).orderBy("id").collect()
    assert [r["id"] for r in stored] == list(range(1, 11))
    assert [r["temperature"] for r in stored] == pytest.approx([-2.15, -2.15] + [d - 3.15 for d in range(2, 10)])
    assert len({p.name for p in (work / "archive").iterdir() if p.suffix == ".csv"}) == 9


def test_many_files_move_fast_and_none_replaces_another(spark, tmp_path):
    def files(folder):
        (tmp_path / folder).mkdir()
        for i in range(300):
            (tmp_path / folder / f"{i}.csv").write_text(folder)
        return filesystem.list_files(spark, str(tmp_path / folder))

    one_by_one, at_once, again = files("a"), files("b"), files("c")
    begun = time.perf_counter()
    for path in one_by_one:
        filesystem.move(spark, path, str(tmp_path / "singly"))
    halfway = time.perf_counter()
    loading.archive_files(spark, at_once, str(tmp_path / "archive"))
    assert time.perf_counter() - halfway < (halfway - begun) / 2
    loading.archive_files(spark, again, str(tmp_path / "archive"))
    assert (tmp_path / "archive" / "7.csv").read_text() == "b" and (tmp_path / "archive" / "7.csv.1").read_text() == "c"
