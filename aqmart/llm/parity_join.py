"""Links documents whose sets of word shingles are nearly equal, by parity sketches.

The hashes of a set's shingles are split into blocks by value, and each block keeps the
XOR of its hashes. A shingle that only one of two sets has changes one block, so two sets
that differ in at most r shingles agree in at least one of r + 1 blocks. How many
shingles two sets of a given similarity may differ in depends on their size; sets are
therefore joined per size band, each in its own band and, as the larger partner, in the
band below. Every pair that is similar enough meets in some block; none is left out.

Equal sets are one set from the start. Each set is first compared with a few others that
it meets in several blocks, and linked sets are joined into components. After that only pairs
from different components are compared, so a large group of near copies does not turn into
all its pairs. Before two sets are compared exactly, most others are ruled out: similar
sets share as many blocks as there are spare ones, so they also meet outside the most common
ones, and the Hamming distance of their 256-bit parity sketches never exceeds the number of
shingles by which they differ.

Words are runs without ASCII white space, A-Z in lower case. A text with fewer words than
a shingle is one shingle; null and empty texts have none and are linked with nothing.
Sets are told apart by 64-bit fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast
from aqmart.llm.columns import free_name
from aqmart.llm.components import connected_components
from aqmart.llm.words import as_bytes, find_words, groups, mix

SKETCH = ["s0", "s1", "s2", "s3"]
#: With about how many others one set is compared in one place.
PARTNERS = 1000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = find_words(column)
    hashes = words.hashes(fold_case=True)

    def combined(parts) -> np.ndarray:
        total = np.zeros(1, np.uint64)
        for part in parts:
            total = (total + part) * _FACTOR
        return mix(total)

    n = len(hashes) - size + 1
    rolling = combined(hashes[k : k + n] for k in range(size)) if n > 0 else hashes[:0]
    out = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        if end - start >= size:
            found = np.sort(rolling[start : end - size + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            out.append(combined(hashes[start:end, None]) if end > start else hashes[:0])
    return out


def fingerprint(found: np.ndarray) -> np.uint64:
    return mix(np.array([mix(found ^ _FACTOR).sum(dtype=np.uint64) + np.uint64(len(found))], np.uint64))[0]


class Bands:
    """Size bands: partners of a set lie in its band or the next."""

    def __init__(self, percent: int):
        self.percent, self.first = percent, [1]

    def band(self, n: int) -> int:
        while self.first[-1] <= n:
            self.first.append(max(self.first[-1] + 1, -(-self.first[-1] * 100 // self.percent)))
        return int(np.searchsorted(self.first, n, side="right")) - 1

    def differing(self, band: int) -> int:
        """The most shingles in which two similar sets differ if the smaller is of this band."""
        self.band(self.first[band])
        return (self.first[band + 1] - 1) * (100 - self.percent) // self.percent


def block_keys(found: np.ndarray, band: int, differing: int) -> np.ndarray:
    """One key for each block. Empty blocks agree by chance: more blocks than needed are
    made, and the first that many empty ones are left out. Two sets that agree only in
    empty blocks still share the last of these, so the guarantee stays; small sets get
    more spare blocks, as more of theirs are empty."""
    spare = 4 + differing // (3 if differing < 32 else 8)
    n = differing + 1 + spare
    edges = np.arange(1, n, dtype=np.uint64) * np.uint64((2**64 - 1) // n)
    at = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
    parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(found + _FACTOR))])
    keys = mix((parity[at[1:]] ^ parity[at[:-1]]) + mix(np.arange(n, dtype=np.uint64) + np.uint64(band << 32)))
    return np.delete(keys, np.flatnonzero(at[1:] == at[:-1])[:spare])


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n`` (shingles), ``print`` (fingerprint, null without shingles) and the sketch."""

    def describe(batches):
        for batch in groups(batches, "content"):
            sets = shingle_sets(batch.column("content"), size)
            n = np.array([len(x) for x in sets])
            prints = np.array([fingerprint(x) for x in sets], np.uint64).view(np.int64)
            bits = np.array([np.bincount((x >> np.uint64(56)).astype(np.int64), minlength=256) & 1 for x in sets], np.uint8)
            sketch = np.packbits(bits, axis=1).view(np.int64)
            columns = [pa.array(n), pa.array(prints, mask=n == 0), *(pa.array(np.ascontiguousarray(c)) for c in sketch.T)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "print", *SKETCH])

    source = as_bytes(docs, "doc_id")
    kind = dict(source.dtypes)["doc_id"]
    return source.mapInArrow(describe, f"doc_id {kind}, n long, print long, " + ", ".join(f"{s} long" for s in SKETCH))


def meeting_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``key``, ``print`` and ``need`` for blocks that several sets share, with the smallest and
    largest fingerprint there and the number of sets (``held``). ``need`` is the number of blocks
    that a similar set shares; it is negative where the set stands in the band below its own, as
    the larger partner."""

    def emit(batches):
        bands, seen = Bands(percent), set()
        for batch in groups(batches, "content"):
            rows = []
            for found in shingle_sets(batch.column("content"), size):
                # Copies within a task say nothing new.
                if not len(found) or (name := int(fingerprint(found).view(np.int64))) in seen:
                    continue
                seen.add(name)
                band = bands.band(len(found))
                for larger in range(min(band, 1) + 1):
                    differing = bands.differing(band - larger)
                    keys = block_keys(found, band - larger, differing)
                    need = len(keys) - differing
                    rows.append((name, -need if larger else need, keys.view(np.int64)))
            if rows:
                names, need, keys = zip(*rows)
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys))
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(need, pa.int32()), lists], ["print", "need", "keys"])

    keyed = as_bytes(docs).mapInArrow(emit, "print long, need int, keys array<long>")
    block = Window.partitionBy("key")
    return (
        keyed.select(F.explode("keys").alias("key"), "print", "need")
        .withColumn("low", F.min("print").over(block))
        .withColumn("high", F.max("print").over(block))
        .where("low != high")
        # Copies of a text in several tasks are one set.
        .distinct()
        .withColumn("held", F.count("*").over(block))
    )


def first_partners(met: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b``: each set with the smallest, largest and most central set of its
    blocks, if it meets them in several.

    The most central set is the one whose blocks most others have as well. Copies that were each
    changed elsewhere may be too different from one another, but not from what they were copied from.
    """
    central = met.groupBy("print").agg(F.sum("held").alias("shared"))
    central = met.select("key", "print").join(central, "print").groupBy("key").agg(F.max(F.struct("shared", "print")).alias("central"))
    ends = met.select(F.col("print").alias("b"), F.explode(F.array("low", "high")).alias("a"))
    ends = ends.union(met.join(central, "key").select("print", "central.print"))
    return ends.where("a != b").groupBy("a", "b").agg(F.count("*").alias("blocks")).where("blocks > 2").select("a", "b")


def sketches_allow(percent: int) -> Column:
    """Whether the sketches of the sets ``a`` and ``b`` (columns ``a_n``, ``a_s0`` and so on) allow for enough similarity."""
    distance = sum(F.bit_count(F.col(f"a_{s}").bitwiseXOR(F.col(f"b_{s}"))) for s in SKETCH)
    return distance * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)


def may_link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sketches allow for enough similarity."""
    for name in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("print").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ["n", *SKETCH])), name)
    return pairs.where(sketches_allow(percent)).select("a", "b")


def pairs_apart(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``group`` that may be similar enough.

    Similar sets share at least ``need`` blocks. So each set leaves out all but one of these,
    those that most sets have (``held``): the rarest block that two similar sets share stays in both.
    The sketches are compared where two sets meet: of a large group of texts that resemble one
    another too little, hardly any pair leaves its block.
    """
    common_first = Window.partitionBy("print", "need").orderBy(F.desc("held"), "key")
    rare = placed.withColumn("nth", F.row_number().over(common_first)).where(F.col("nth") >= F.abs("need"))
    side = lambda name: rare.select("key", F.col("print").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ["need", "group", "n", *SKETCH]))
    apart = (F.col("a") < F.col("b")) & (F.col("a_group") != F.col("b_group")) & (F.greatest("a_need", "b_need") > 0)
    return side("a").join(side("b"), "key").where(apart & sketches_allow(percent)).select("a", "b").distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct pairs ``a``, ``b`` whose sets are similar enough, compared exactly.

    The shingles of ``b`` travel once, to where those of ``a`` are. A set that many others
    are compared with is copied to several places, each taking a share of them.
    """
    pairs = pairs.checkpoint()
    places = pairs.groupBy("a").agg((F.count("*") / PARTNERS).cast("int").alias("more"))
    place = F.pmod(F.xxhash64("b"), F.col("more") + 1).cast("int").alias("place")
    pairs = pairs.join(places, "a").select("a", "b", place).checkpoint()
    leads = pairs.select("a", "place", F.lit(0).alias("nth"), F.col("a").alias("print")).distinct()
    routes = leads.union(pairs.select("a", "place", F.lit(1), "b")).checkpoint()
    holders = sets.join(routes.select("print").distinct(), "print").select("holder").distinct()

    def collect(batches):
        for batch in groups(batches, "content"):
            found = shingle_sets(batch.column("content"), size)
            prints = [int(fingerprint(x).view(np.int64)) for x in found]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(prints), lists], ["print", "shingles"])

    texts = docs.join(sized_broadcast(holders.checkpoint()), F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    held = as_bytes(texts).mapInArrow(collect, "print long, shingles array<long>").join(sized_broadcast(routes), "print")
    # The first row of each place is the set that the others are compared with.
    together = Window.partitionBy("a", "place").orderBy("nth")
    held = held.withColumn("there", F.first("shingles").over(together)).where("nth = 1")
    shared = F.size(F.array_intersect("there", "shingles"))
    either = F.size("there") + F.size("shingles") - F.col("shared")
    alike = held.withColumn("shared", shared).where(100 * F.col("shared") >= percent * either)
    return alike.select("a", F.col("print").alias("b")).distinct()


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that links lead to.

    Two documents link if their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    described = describe_sets(docs, size).checkpoint()
    sets = described.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("holder"), *(F.first(c).alias(c) for c in ["n", *SKETCH]))
    sets = sets.checkpoint()
    met = meeting_sets(docs, size, percent).checkpoint()

    links = similar_pairs(may_link(first_partners(met), sets, percent), sets, docs, size, percent).checkpoint()
    known = connected_components(links)

    placed = met.select("key", "print", "need").join(known, F.col("print") == F.col("node"), "left")
    placed = placed.select("key", "print", "need", F.coalesce("component", "print").alias("group"))
    # Blocks whose sets are all linked by now have nothing left to compare.
    block = Window.partitionBy("key")
    placed = placed.withColumn("least", F.min("group").over(block)).withColumn("most", F.max("group").over(block))
    placed = placed.withColumn("held", F.count("*").over(block)).where("least != most")
    placed = placed.drop("least", "most").join(sets.drop("holder"), "print").checkpoint()
    links = links.union(similar_pairs(pairs_apart(placed, percent), sets, docs, size, percent))

    groups_ = connected_components(links)
    named = sets.join(groups_, F.col("print") == F.col("node"), "left").select("print", "holder", F.coalesce("component", "print").alias("component"))
    least = named.groupBy("component").agg(F.min("holder").alias("component_id"))
    named = named.join(least, "component").select(F.col("print").alias("p"), "component_id")
    return described.join(named, F.col("print") == F.col("p"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies of smaller id, columns as they are.

    Rows are told apart by id and text, as ids may be null, repeated or shared by different
    texts. Of rows that agree in both, one stays; texts without words all stay.
    """
    key = F.xxhash64("doc_id", "text")
    linked = link_documents(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "text"), size, percent)
    rows = linked.where("n_shingles > 0").groupBy(F.col("doc_id.key").alias("row_key"))
    found = rows.agg(F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count("*").alias("n"))
    found = found.where("copy or n > 1").select("row_key", "copy").checkpoint()
    name = free_name(docs, "row_key")
    found = found.withColumnRenamed("row_key", name)
    single = docs.join(sized_broadcast(found.select(name)), key == F.col(name), "left_anti")
    repeated = found.where("not copy").select(name)
    if repeated.isEmpty():
        return single
    repeated = docs.join(sized_broadcast(repeated), key == F.col(name)).dropDuplicates([name]).drop(name)
    return single.unionByName(repeated)
