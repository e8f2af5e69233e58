"""Finds passages of benchmark items in documents.

A passage counts as a leak if its shingles of five words, weighted by their length, agree
with an item's to at least ``similarity``. Such a passage shares a shingle with the item,
so windows as long as the item are laid wherever a document has one of its shingles, in
the same alignment. A window that is similar enough lacks at most ``1 - similarity`` of an
item's weight. So it holds at least one of any shingles that weigh more than that together;
the item's rarest ones are taken. A join on these finds every such pair, and the exact
similarity decides.

Words are compared in lower case without punctuation. Null and empty texts have no
windows; items of fewer than five words are found where they stand word for word.
Repeated documents are reported each, repeated items once per item id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast
from aqmart.llm.columns import free_name
from aqmart.llm.license_scan import word_array

SHINGLE = 5


def _shingle_hash(words: str, pos: str) -> Column:
    return F.xxhash64(*(F.get(words, F.col(pos) + k) for k in range(SHINGLE)))


def _shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _telling_shingles(items: DataFrame, similarity: float) -> DataFrame:
    """The items, once for each of the rarest shingles that no similar window lacks all of."""
    single = items.select("item", "item_id", "there", F.explode("there").alias("telling"))
    single = single.withColumn("holders", F.count("*").over(Window.partitionBy("telling")))
    before = Window.partitionBy("item").orderBy("holders", "telling").rowsBetween(Window.unboundedPreceding, -1)
    single = single.withColumn("lighter", F.coalesce(F.sum(F.length("telling")).over(before), F.lit(0)))
    # The margin keeps rounding from leaving out a shingle.
    return single.where(F.col("lighter") <= (1 - similarity) * _weight(F.col("there")) + 1e-6).select("item_id", "there", "telling")


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(s))


def _short_items(words: DataFrame, items: DataFrame) -> DataFrame:
    """Where items of fewer than ``SHINGLE`` words stand word for word; the first place in each document."""
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # SHINGLE - 1 at most
    phrase = lambda n: F.struct(F.lit(n).alias("length"), F.array_join(F.slice("words", F.col("pos") + 1, n), " ").alias("phrase"))
    placed = words.select("row", "carried", "words", F.posexplode("words").alias("pos", "word"))
    return (
        placed.select("row", "carried", "pos", F.inline(F.array(*map(phrase, lengths))))
        .join(sized_broadcast(items), ["length", "phrase"])
        .groupBy("row", "carried", "item_id", "length")
        .agg(F.min("pos").alias("start"))
        .select("carried.*", "item_id", F.lit(1.0).cast("double").alias("similarity"), "start", "length")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns, ``item_id``, ``similarity``, ``start`` (in words, from 0) and
    ``length`` of the best matching window per document and item.

    ``benchmark`` has ``item_id`` and ``text``.
    """
    items = benchmark.select("item_id", word_array(F.col("text")).alias("item_words"))
    size = F.size("item_words")
    short = items.where(size.between(1, SHINGLE - 1)).select("item_id", size.alias("length"), F.array_join("item_words", " ").alias("phrase"))
    short = short.distinct().checkpoint()
    items = items.where(size >= SHINGLE).distinct()
    items = items.withColumn("item", F.monotonically_increasing_id()).withColumn("there", _shingles(F.col("item_words"))).checkpoint()
    anchors = items.select("item_words", F.size("item_words").alias("length"), F.posexplode("item_words").alias("at", "word"))
    anchors = anchors.where(F.col("at") <= F.col("length") - SHINGLE)
    anchors = anchors.select(_shingle_hash("item_words", "at").alias("shingle"), "at", "length").distinct()

    words = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*carry).alias("carried"), word_array(F.col("text")).alias("words"))
    placed = words.select("row", "carried", "words", F.posexplode("words").alias("pos", "word"))
    placed = placed.where(F.col("pos") <= F.size("words") - SHINGLE)
    start = F.greatest(F.col("pos") - F.col("at"), F.lit(0))
    windows = (
        placed.withColumn("shingle", _shingle_hash("words", "pos"))
        .join(sized_broadcast(anchors), "shingle")
        .select("row", "carried", start.alias("start"), "length", F.slice("words", start + 1, F.col("length")).alias("window"))
        .distinct()
        # Stored, as conditions on what follows would otherwise be checked for every word.
        .checkpoint()
        .where(F.size("window") >= SHINGLE)
        .select("row", "carried", "start", "length", _shingles(F.col("window")).alias("here"))
        .withColumn("shingle", F.explode("here"))
    )
    telling = _telling_shingles(items, similarity).checkpoint()
    shared = _weight(F.array_intersect("here", "there")) / _weight(F.array_union("here", "there"))
    similar = (
        windows.join(sized_broadcast(telling), F.col("shingle") == F.col("telling"))
        .withColumn("similarity", shared)
        .where(F.col("similarity") >= similarity)
        .groupBy("row", "carried", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "length")).alias("best"))
        .select("carried.*", "item_id", "best.similarity", (-F.col("best.back")).alias("start"), "best.length")
    )
    return similar if short.isEmpty() else similar.union(_short_items(words, short))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no passage of a benchmark item, columns as they are."""
    key, name = F.xxhash64("text"), free_name(docs, "text_key")
    leaks = find_leaks(docs.select("text", key.alias(name)), benchmark, similarity, (name,))
    leaks = sized_broadcast(leaks.select(name).distinct().checkpoint())
    return docs.join(leaks, key == F.col(name), "left_anti")
