"""Lines that many documents share, dropped from all documents but one.

Lines are exploded and hashed; the distinct documents of every hash are counted, lines over the threshold are dropped
and the rest is put together again by position.  Only hashes, keys and positions are shuffled to find the lines; each
text moves once, to meet the positions it loses.  All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinflow.llm.groups import written

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines on more than this share of all repeated lines are split over several join keys; so at most as many are hot.
HOT_LINES = 20_000


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted places ``dropped``, from the runs between them: linear in both."""
    start, end = F.concat(F.array(F.lit(-1)), dropped), F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(start, end, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def with_kept_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", column: str = "lines",
                    least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``docs`` with a struct ``column`` of (kept: the text without repeated lines, n_lines, n_dropped).

    Lines end at \\n.  They are equal if they differ only in white space at their ends and in the case of A-Z.  A line
    of ``least_chars`` or more code points that stands in ``least_docs`` or more documents stays only in the document
    with the largest key, there every time.  A null or empty text is one empty line.  Texts may be of any length.
    Rows with the same key are one document; a null key is a document too, and comes before all others.  A column
    already called ``column`` is replaced; all others stay as they are.
    """
    docs = docs.drop(column)
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    line = F.btrim("line", F.lit(SPACE))
    lines = (rows.select("doc", "row", F.translate("text", UPPER, LOWER).alias("text"))
             .select("doc", "row", F.posexplode(_lines("text")).alias("place", "line"))
             .select("doc", "row", "place", line.alias("line")).where(F.char_length("line") >= least_chars)
             .select("doc", "row", "place", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("h2")))
    each = lines.groupBy("h", "h2", "doc").agg(F.count(F.lit(1)).alias("n"))
    repeated = written(each.groupBy("h", "h2").agg(
        F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last"), F.sum("n").alias("n"))
        .where(F.col("docs") >= least_docs).drop("docs"), "repeated-lines")

    # a line on very many rows is met by several keys, dealt by document
    share = max((repeated.agg(F.sum("n")).first()[0] or 0) // HOT_LINES, 1_000)
    parts = F.ceil(F.col("n") / share).cast("int")
    hot = F.broadcast(repeated.where(F.col("n") > share).select("h", "h2", parts.alias("parts")))
    part = F.coalesce(F.pmod(F.col("row"), F.col("parts")), F.lit(0)).cast("int")
    met = repeated.select("h", "h2", "last", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    lost = (lines.join(hot, ["h", "h2"], "left").withColumn("part", part).join(met, ["h", "h2", "part"])
            .where(~F.col("doc").eqNullSafe(F.col("last")))
            .groupBy("doc", "row").agg(F.array_sort(F.collect_set("place")).alias("lost")))

    whole = docs.select(F.struct("*").alias("all"), F.col(key).alias("d"), F.xxhash64(key, text).alias("r"),
                        _lines(text).alias("lines"))
    found = whole.join(lost, F.col("d").eqNullSafe(F.col("doc")) & (F.col("r") == F.col("row")), "left")
    kept = F.when(F.col("lost").isNull(), F.col("lines")).otherwise(_without(F.col("lines"), F.col("lost")))
    return found.select("all.*", F.struct(
        F.array_join(kept, "\n").alias("kept"), F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped")).alias(column))


def line_digest(docs: DataFrame) -> DataFrame:
    """Lines and dropped lines of each text, and a digest of what is kept of it."""
    found = with_kept_lines(docs.select("doc_id", "text"))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))
