"""JSON payloads of the weather topics.

Payloads are parsed once into Spark's ``VARIANT`` type (``try_parse_json``),
so every field is read by path without re-parsing and without a fixed schema:
numbers sent as text, unknown extra fields and forecast step lists of any
length all parse.  Routing uses the payload's own ``type`` field, never the
topic a message came from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kelvinflow.functions.labels import CURRENT_TYPE, FORECAST_TYPE
from kelvinflow.functions.numbers import parse_double, parse_rounded_int

# Raw observation columns, in the order of the landed CSV header.
RAW_COLUMNS = ("type", "city", "description", "temperature", "feels_like", "humidity", "wind",
               "pressure", "timestamp")

# Reasons a message yields no landed row.
NOT_JSON = "not_json"
UNROUTED = "unrouted"
MALFORMED = "malformed"
LANDED = "landed"


def value_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


# A time with a fraction or an exponent, which the parser would write in other digits.
_FRACTIONAL_TIME = r'(?<!\\)"dt"(\s*:\s*)(-?(?:0|[1-9][0-9]*)(?=[.eE])(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null unless it is one JSON object and nothing else.

    Observation times (``dt``) keep the digits they were sent with: those that are not whole numbers become text.
    The parser stops at the end of the first value, so the text is parsed inside an outer object whose last member
    is only reached when nothing else follows the payload.
    """
    text = F.regexp_replace(text, _FRACTIONAL_TIME, '"dt"$1"$2"')
    outer = F.try_parse_json(F.concat(F.lit('{"v":['), text, F.lit('],"end":1}')))
    alone = present(outer, "$.end") & ~present(outer, "$.v[1]")
    return F.when(text.rlike(r"^\s*\{") & alone, F.try_variant_get(outer, "$.v[0]", "variant"))


def field(payload: Column, path: str) -> Column:
    """Text of the value at ``path`` (numbers as their digits, strings unquoted); null if absent."""
    return F.try_variant_get(payload, path, "string")


def present(payload: Column, path: str) -> Column:
    """True when ``path`` exists in the payload (a JSON null counts as present)."""
    return F.try_variant_get(payload, path, "variant").isNotNull()


def payload_type(payload: Column) -> Column:
    """The payload's own ``type`` field."""
    return field(payload, "$.type")


def reject_reason(payload: Column) -> Column:
    """Why a message lands no row (``not_json``, ``unrouted``, ``malformed``), or ``landed``."""
    t = payload_type(payload)
    current_ok = present(payload, "$.weather[0]")
    forecast_ok = present(payload, "$.list[0]") & present(payload, "$.list[0].weather[0]")
    return (F.when(payload.isNull(), F.lit(NOT_JSON))
            .when(~F.coalesce(t.isin(CURRENT_TYPE, FORECAST_TYPE), F.lit(False)), F.lit(UNROUTED))
            .when((t == CURRENT_TYPE) & ~current_ok, F.lit(MALFORMED))
            .when((t == FORECAST_TYPE) & ~forecast_ok, F.lit(MALFORMED))
            .otherwise(F.lit(LANDED)))


def _pick(payload: Column, current_path: str, forecast_path: str) -> Column:
    t = payload_type(payload)
    return (F.when(t == CURRENT_TYPE, field(payload, current_path))
            .when(t == FORECAST_TYPE, field(payload, forecast_path)))


def flatten_columns(payload: Column) -> list[Column]:
    """The nine raw observation columns of a routed payload (current, or forecast step 0).

    Numbers sent as text are parsed; humidity and pressure round to integers;
    ``timestamp`` stays the text of ``dt`` and ``city`` keeps its raw spelling.
    """
    def reading(rel: str) -> Column:
        return _pick(payload, "$." + rel, "$.list[0]." + rel)
    return [
        payload_type(payload).alias("type"),
        _pick(payload, "$.name", "$.city.name").alias("city"),
        reading("weather[0].description").alias("description"),
        parse_double(reading("main.temp")).alias("temperature"),
        parse_double(reading("main.feels_like")).alias("feels_like"),
        parse_rounded_int(reading("main.humidity")).alias("humidity"),
        parse_double(reading("wind.speed")).alias("wind"),
        parse_rounded_int(reading("main.pressure")).alias("pressure"),
        reading("dt").alias("timestamp"),
    ]


def tag_with_topic(body_text: Column, topic: Column) -> Column:
    """JSON text of a payload object with top-level ``type`` set to ``topic``, all else kept.

    Members are read as VARIANT values, so nested values, nulls and numbers
    are written back unchanged; only ``type`` is replaced or added.
    """
    members = F.from_json(body_text, "map<string,variant>")
    kept = F.map_filter(members, lambda k, v: k != F.lit("type"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("type"), topic.cast("variant"))))
