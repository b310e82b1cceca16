"""Passages of benchmark items inside training documents.

An item is cut into windows of consecutive words; a document is contaminated
where a whole window occurs in it. The search is a set join with prefixes: a
window can only occur where all its shingles (runs of a few words) occur, so it
is enough to look for its rarest one.

1. Every shingle of every document is tried against a bit table of the items'
   shingles. The table has a fixed size; the few shingles that pass keep their
   place and the words around them.
2. Their counts order the shingles of each window by rarity, and documents and
   windows are joined on the rarest.
3. The shingle's place in the window gives the only place where the window can
   start. It must fit between the ends of the document, and the words there
   must equal the window's, one by one.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.stored import document_key, stored, text_mark

#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a shingle, unless a whole item is shorter.
SHINGLE = 5
#: The bit table has this many 64-bit numbers for any benchmark.
TABLE = 1 << 15


def _words(column: str) -> Column:
    """Words with A-Z in lower case and all other characters unchanged."""
    lower = F.translate(F.coalesce(F.col(column), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _shingle_at(size: int) -> str:
    """SQL hash of the ``size`` words from position i of ``words`` (from 0)."""
    return f"xxhash64({size}, {', '.join(f'words[i + {k}]' if k else 'words[i]' for k in range(size))})"


def _windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Windows of all items: item, words, and hash and place of each shingle."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             _words("text").alias("all_words")).where("size(all_words) > 0")
    windows = items.select("item", F.explode(F.expr(
        f"transform(sequence(0, greatest(size(all_words) - {length}, 0)), i -> slice(all_words, i + 1, {length}))")).alias("words"))
    by_size = "CASE " + " ".join(
        f"WHEN size(words) = {k} THEN transform(sequence(0, 0), i -> {_shingle_at(k)})" for k in range(1, SHINGLE)) + (
        f" ELSE transform(sequence(0, size(words) - {SHINGLE}), i -> {_shingle_at(SHINGLE)}) END")
    return (windows.groupBy("words").agg(F.collect_set("item").alias("items"))
            .select("words", "items", F.expr("xxhash64(words)").alias("window"), F.expr(by_size).alias("shingles")))


def _bit_table(shingles: DataFrame) -> str:
    """The table as a JSON list; at most TABLE numbers reach the driver."""
    place = F.expr(f"cast(shiftright(shingle, 6) & {TABLE - 1} as int)")
    rows = (shingles.groupBy(place.alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(shingle & 63 as int))")).alias("bits")).collect())
    table = [0] * TABLE
    for row in rows:
        table[row["at"]] = row["bits"]
    return json.dumps(table)


def contaminated_words(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the windows of ``benchmark (item_id, text)`` in all documents.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window, an item without words none. Returns a row per input row:
    doc_id, ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``items`` (sorted ids, as strings, of the items found) and ``spans``
    (``first`` and ``last`` word of every hit stretch, from 0).

    A null text has no words. An item without an id has the id "". Rows equal in
    id and text are one document and share their result. Empty tables give an
    empty result or one without hits.
    """
    windows = stored(_windows(benchmark, window), "benchmark-windows")
    shingles = windows.select("window", F.posexplode("shingles").alias("place", "shingle"))
    table = _bit_table(shingles)
    lengths = {r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()}

    found = ", ".join(
        f"""transform(filter(transform(if(size(words) >= {k}, sequence(0, size(words) - {k}), array()),
              i -> struct(i as at, {_shingle_at(k)} as shingle)),
              s -> (shiftright(seen[cast(shiftright(s.shingle, 6) & {TABLE - 1} as int)], cast(s.shingle & 63 as int)) & 1) = 1),
            s -> struct(s.at, s.shingle, greatest(s.at - {window}, 0) as around_at,
                        slice(words, greatest(s.at - {window}, 0) + 1, {2 * window + SHINGLE}) as around))"""
        for k in sorted(lengths)) or "array()"
    documents = documents.select("doc_id", document_key().alias("doc"), text_mark().alias("mark"), "text")
    seen = (documents.withColumn("words", _words("text"))
            .withColumn("seen", F.from_json(F.lit(table), "array<bigint>"))
            .select("doc_id", "doc", "mark", F.size("words").alias("n_words"),
                    F.expr(f"concat({found})" if lengths else "cast(null as array<struct<at:int,shingle:bigint,around_at:int,around:array<string>>>)").alias("hits")))
    seen = stored(seen, "shingles-seen")
    hits = seen.where("size(hits) > 0").select("doc", "mark", "n_words", F.explode("hits").alias("hit")).select(
        "doc", "mark", "n_words", "hit.*")

    common = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (shingles.join(common, "shingle", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest"))
              .where("rarest.n > 0").select("window", "rarest.shingle", "rarest.place"))
    wanted = rarest.join(windows.select("window", F.col("words").alias("wanted"), "items"), "window")
    matches = (hits.join(wanted, "shingle")
               .withColumn("first", F.expr("at - place")).withColumn("last", F.expr("first + size(wanted) - 1"))
               .where("first >= 0 and last < n_words")
               .where("slice(around, first - around_at + 1, size(wanted)) = wanted")
               .select("doc", "mark", "first", "last", "items"))
    matches = stored(matches, "benchmark-matches")

    by_place = Window.partitionBy("doc", "mark").orderBy("first", "last")
    spans = (matches.groupBy("doc", "mark", "first").agg(F.max("last").alias("last"))
             .withColumn("before", F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("span", F.sum(F.expr("if(first <= before + 1, 0, 1)")).over(by_place))
             .groupBy("doc", "mark", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .groupBy("doc", "mark").agg(F.sum(F.expr("last - first + 1")).alias("n_hit"),
                                         F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))
    items = (matches.select("doc", "mark", F.explode("items").alias("item"))
             .groupBy("doc", "mark").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (seen.select("doc_id", "doc", "mark", "n_words")
            .join(spans.join(items, ["doc", "mark"]), ["doc", "mark"], "left")
            .select("doc_id", "doc", "mark", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.expr("coalesce(items, cast(array() as array<string>))").alias("items"), "spans"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no window of the benchmark occurs, unchanged."""
    hit = contaminated_words(documents, benchmark, window).where("n_hit > 0").select(
        F.col("doc").alias("_doc"), F.col("mark").alias("_mark")).distinct()
    return documents.join(hit, (document_key() == F.col("_doc")) & (text_mark() == F.col("_mark")), "left_anti")
