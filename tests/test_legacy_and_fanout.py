"""Legacy migration and request fan-out against straightforward Python versions."""

from __future__ import annotations

import os

import pandas as pd

from kelvinflow.plans import legacy, messages


def _form_encode(text: str) -> str:
    out = []
    for ch in text:
        if ch == " ":
            out.append("+")
        elif (ch.isascii() and ch.isalnum()) or ch in "-._*":
            out.append(ch)
        else:
            out.extend(f"%{b:02X}" for b in ch.encode("utf-8"))
    return "".join(out)


def test_request_fanout_encoding(spark, sf001):
    got = {(r.location_id, r.feed): r.url for r in messages.request_fanout(spark, sf001, "http://api.test/v1/").collect()}
    locs = pd.read_parquet(os.path.join(sf001, "locations.parquet"))
    want = {(r.location_id, f): f"http://api.test/v1/{f}?q={_form_encode(r.city)}"
            for r in locs.itertuples() for f in ("weather", "forecast")}
    assert got == want


def test_migration_copies_each_valid_key_once(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        got = legacy.migrate_legacy_observations(spark, path).collect()
        src = pd.read_parquet(os.path.join(path, "legacy_observations.parquet"))
        locs = pd.read_parquet(os.path.join(path, "locations.parquet"))
        listed = set(locs.loc[locs["listed"], "city"])
        ok = src["city"].notna() & src["type"].notna() & src["timestamp"].notna()
        ok &= ~(src["city"].isin(listed) & ~src["type"].isin(["weather_current", "weather_forecast"]))
        keys = {(r.city, r.type, pd.Timestamp(r.timestamp).tz_localize(None)) for r in src[ok].itertuples()}
        assert len(got) == len(keys)
        assert {(r.city, r.type, pd.Timestamp(r.timestamp)) for r in got} == keys
        assert len({r.id for r in got}) == len(got)
        assert all(r.city_part == (r.city.lower() if r.city in listed else "other") for r in got)
