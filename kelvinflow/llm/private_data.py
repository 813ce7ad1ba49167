"""Personal data in whole texts, and the terms around it that give it away.

Addresses, numbers and cards are found by their form.  A person or account that comes up in several texts can also be
recognised by the words that keep standing next to it: the share of an entity's information that a term reveals is
their pointwise mutual information over the corpus, divided by the entity's own information.  Terms that reveal more
than a threshold are marked too, and can be generalised or removed.  All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinflow.llm.groups import unused_name, written
from kelvinflow.llm.spans import SPAN, counted, joined, masked, matches, no_spans

KINDS = ("email", "ip", "card", "phone")
#: A match begins where the one before it ended, or where no character of the same run stands before it; this keeps
#: long runs from being tried again at each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
#: Words of three letters or more, whatever punctuation touches them; whole addresses match too, so that their parts
#: are not taken for words.
_WORDS = (r"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)++"
          r"|(?<![\p{L}\p{M}\p{N}])[\p{L}\p{M}]{3,}+(?!\p{N})")
_BLANK_LINE = r"\r?\n[\x20\t]*+\r?\n"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    total = F.aggregate(places, F.lit(0), lambda acc, i: acc + _doubled(F.substring(F.reverse(digits), i, F.lit(1)), i))
    return total % 10 == 0


def _doubled(digit: Column, place: Column) -> Column:
    value = digit.cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
    return F.when(value > 9, value - 9).otherwise(value)


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of ``kind`` passes its check."""
    size = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(
            "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return size.between(14, 19) & _luhn(_digits(value))
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def _kept(text: Column, kind: str) -> Column:
    return F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))


def _terms(text: Column) -> Column:
    """The different words of a text, in lower case."""
    found = F.filter(F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0)), lambda w: ~F.contains(w, F.lit("@")))
    return F.array_distinct(F.transform(found, F.lower))


def _paragraphs(text: Column, entities: Column) -> Column:
    """Paragraphs that hold entities, as (low: where it begins, paragraph, near: its entities)."""
    breaks, size = matches(text, _BLANK_LINE), F.char_length(text)
    bounds = F.zip_with(F.concat(F.array(F.lit(0)), breaks["end"]), F.concat(breaks["start"], F.array(size)),
                        lambda low, high: F.struct(low.alias("low"), high.alias("high")))
    with_own = F.transform(bounds, lambda p: F.struct(
        p["low"].alias("low"), F.substring(text, p["low"] + 1, p["high"] - p["low"]).alias("paragraph"),
        F.array_distinct(F.transform(F.filter(entities, lambda e: (e["start"] >= p["low"]) & (e["start"] < p["high"])),
                                     lambda e: e["entity"])).alias("near")))
    return F.filter(with_own, lambda p: F.size(p["near"]) > 0)


def with_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text", column: str = "private",
                      disclosure: float = 0.8, least_texts: int = 3) -> DataFrame:
    """``docs`` with a column of personal data in each text: spans (start, rank, end, kind), by start and kind.

    The kinds are email, ip, card and phone, and "term" for words in an entity's paragraph that reveal at least
    ``disclosure`` of its information; only entities and pairs seen in ``least_texts`` different texts are judged.
    A null or empty text has none.  Null and repeated keys are allowed.  A column already called ``column`` is
    replaced; others stay as they are.
    """
    docs = docs.drop(column)
    own = unused_name(docs, "text_hash")
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.xxhash64(F.col(text)).alias("hash"), whole.alias("whole"))
    found = F.concat(*[F.transform(F.when(F.rlike("whole", F.lit(PATTERNS[k])), _kept(F.col("whole"), k)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>")), _entity(k, rank))
        for rank, k in enumerate(KINDS)])
    some = rows.where(F.rlike("whole", F.lit(r"[0-9@]"))).dropDuplicates(["hash"]).withColumn("found", found)
    holders = written(some.where(F.size("found") > 0), "texts-with-entities")
    entities = holders.select("hash", F.explode("found").alias("e"))

    # entities, terms and texts are counted once for each different text
    value = F.lower(F.when(F.col("e.kind") == "email", F.col("e.value")).otherwise(_digits(F.col("e.value"))))
    places = entities.select("hash", value.alias("entity"), "e.start")
    often = written(places.select("hash", "entity").distinct().groupBy("entity").agg(
        F.count("*").alias("n_entity")).where(F.col("n_entity") >= least_texts), "frequent-entities")
    judged = places.join(often.select("entity"), "entity").groupBy("hash").agg(
        F.collect_list(F.struct("entity", "start")).alias("judged"))
    around = written(holders.join(judged, "hash").select(
        "hash", F.inline(_paragraphs(F.col("whole"), F.col("judged")))), "paragraphs")
    both = written(around.select("hash", F.explode("near").alias("entity"), _terms(F.col("paragraph")).alias("terms"))
                   .select("hash", "entity", F.explode("terms").alias("term")).distinct().groupBy("entity", "term").agg(
        F.count("*").alias("n_both")).where(F.col("n_both") >= least_texts).join(often, "entity"), "pairs")
    # copies are dropped first, so that terms are added up within each task before they are shuffled
    terms = written(rows.dropDuplicates(["hash"]).select(F.explode(_terms(F.col("whole"))).alias("term"))
                    .groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") >= least_texts), "terms")
    n = F.lit(float(max(rows.select("hash").distinct().count(), 2)))
    revealed = F.log(n * F.col("n_both") / (F.col("n_entity") * F.col("n_term"))) / F.log(n / F.col("n_entity"))
    telling = (both.join(terms, "term").where(revealed >= disclosure)
               .groupBy("entity").agg(F.collect_list("term").alias("telling")))
    marked = (around.select("hash", "low", "paragraph", F.explode("near").alias("entity")).join(telling, "entity")
              .groupBy("hash", "low", "paragraph").agg(F.array_distinct(F.flatten(F.collect_list("telling"))).alias("telling")))
    told = marked.select("hash", "low", "telling", F.explode(matches(F.col("paragraph"), _WORDS)).alias("w")).where(
        F.array_contains("telling", F.lower("w.value"))).select("hash", F.struct(
            (F.col("w.start") + F.col("low")).alias("start"), F.lit(len(KINDS)).alias("rank"),
            (F.col("w.end") + F.col("low")).alias("end"), F.lit(TERM).alias("kind")).alias("span"))
    spans = (entities.select("hash", F.struct("e.start", "e.rank", "e.end", "e.kind").alias("span")).unionByName(told)
             .groupBy("hash").agg(F.array_sort(F.collect_list("span")).alias(column)).withColumnRenamed("hash", own))
    return (docs.withColumn(own, F.xxhash64(F.col(text))).join(spans, own, "left").drop(own)
            .withColumn(column, F.coalesce(F.col(column).cast(SPAN), no_spans())))


def _entity(kind: str, rank: int):
    return lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                              F.lit(kind).alias("kind"), m["value"].alias("value"))


def private_digest(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds for each text, a digest of their spans, and all spans as text."""
    found = with_private_data(docs.select("doc_id", "text"))
    base = F.filter("private", lambda s: s["rank"] < len(KINDS))
    return found.select("doc_id", *[counted("private", k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("private")).alias("spans"))


def without_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and telling terms replaced by their kind in brackets; null texts stay null."""
    name = unused_name(docs, "_private")
    return with_private_data(docs, key, text, name).withColumn(text, masked(F.col(text), F.col(name))).drop(name)
