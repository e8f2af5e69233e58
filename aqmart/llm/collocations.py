"""Finds phrases whose words belong together, per language.

Only the longest windows are counted: each word with the ones after it, padded where its
piece of text ends. Words alone are counted as such. A ROLLUP over the windows' columns then sums them to all shorter
phrases, as every occurrence of a phrase begins exactly one window.

Most windows hold rare words, and every part of a frequent phrase is frequent. So words are
counted first, then pairs of frequent words, then triples of frequent pairs. Few triples are
frequent even where most pairs are, and windows are padded from the first one on that is too
rare, so most of them are equal. Workers look words, pairs and triples up in bit tables of
bounded size. A false hit there keeps a window longer than needed and changes no frequent
phrase's count.

A phrase is as strong as its weakest cut: how much more often both sides occur together than
they would by chance. Words are told apart by 64-bit hashes. A null text is empty, a null
language is ``und``. Repeated rows count each. An empty table gives no rows, further columns
are ignored, and texts may be of any length that fits in a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast
from aqmart.llm.words import Words, as_bytes, find_words, groups, mix

_BREAKS, _BLANKS = b".,;:!?\x0a\x0b\x0c\x0d", b"\x20\x09"
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(_BREAKS)] = True
_IN_WORD = ~_IS_BREAK
_IN_WORD[list(_BLANKS)] = False
#: Bits of a lookup table: 32 for each entry, up to 32 MB in all.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 28
#: Phrases of up to this many words are counted before the windows are laid.
COUNTED_FIRST = 3
#: Up to this many phrases or words are sent whole to every task.
SENT_WHOLE = 200_000
#: Rows that a task gathers before it merges equal ones, and passes them on if many are left.
GATHERED = 400_000
#: Rows that a task passes on at a time.
PASSED = 50_000


class Tally:
    """Counts of equal rows, which ``key`` tells apart."""

    def __init__(self, names: list[str]):
        self.names, self.parts, self.held = names, [], 0

    def add(self, key: np.ndarray, *columns: np.ndarray, n: np.ndarray | None = None) -> Iterator[dict[str, np.ndarray]]:
        """Count rows, ``n`` times each if given; yields what no longer fits."""
        self._append(*self._merged(key, np.ones(len(key), np.int64) if n is None else n, *columns))
        if self.held > GATHERED:
            merged = self._all()
            self.parts, self.held = [], 0
            if len(merged[0]) > GATHERED // 2:
                yield from self._rows(merged)
            else:
                self._append(*merged)

    def rest(self) -> Iterator[dict[str, np.ndarray]]:
        if self.parts:
            yield from self._rows(self._all())

    def _append(self, *part: np.ndarray) -> None:
        self.parts.append(part)
        self.held += len(part[0])

    def _all(self) -> tuple[np.ndarray, ...]:
        return self._merged(*map(np.concatenate, zip(*self.parts)))

    @staticmethod
    def _merged(key, n, *columns):
        key, first, at = np.unique(key, return_index=True, return_inverse=True)
        return key, np.bincount(at, n, len(key)).astype(np.int64), *(c[first] for c in columns)

    def _rows(self, merged) -> Iterator[dict[str, np.ndarray]]:
        columns = merged[0].view(np.int64), *merged[1:]
        for start in range(0, len(columns[0]), PASSED):
            yield dict(zip(["key", "n", *self.names], (c[start : start + PASSED] for c in columns)))


class Texts:
    """The words of a batch: hashes, the language of each, and which are followed by another in their piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.words: Words = find_words(batch.column("content"), _IN_WORD)
        self.hashes = self.words.hashes()
        named = batch.column("lang").dictionary_encode()
        self.langs = np.array(named.dictionary.to_pylist(), object)
        salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs]
        owner = self.words.texts_of_words()
        self.lang = named.indices.to_numpy()[owner]
        self.keys = mix(self.hashes + np.array(salts, np.uint64)[self.lang]) if len(owner) else self.hashes
        piece = np.cumsum(_IS_BREAK[self.words.data])[self.words.starts]
        self.followed = np.zeros(len(owner), bool)
        self.followed[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])

    def phrase_keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """A key for each phrase of ``length`` words that begins at the words ``at``."""
        keys = self.keys[at]
        for k in range(1, length):
            keys = mix(keys + self.hashes[at + k] * np.uint64(0x9E3779B97F4A7C15))
        return keys

    def starts(self, tables: list[np.ndarray], length: int) -> Iterator[np.ndarray]:
        """For phrases of two to ``length`` words: where one begins whose parts may all be frequent.

        ``tables`` hold the frequent words, pairs and so on, as far as they are known.
        """
        fits = has_bit(tables[0], self.keys)
        for size in range(2, length + 1):
            at = np.flatnonzero(fits[:-1] & fits[1:] & self.followed[:-1])
            if size <= len(tables):
                at = at[has_bit(tables[size - 1], self.phrase_keys(at, size))]
            yield at
            fits = np.zeros(len(fits), bool)
            fits[at] = True


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table with the bit of every ``key`` set, put together from 64-bit parts."""
    bits = 1 << int(np.clip(32 * keys.count(), LEAST_BITS, MOST_BITS) - 1).bit_length()
    at = F.pmod("key", F.lit(bits))
    parts = keys.groupBy(F.shiftright(at, 6).alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(key, 64) as int))")).alias("held"))
    table, found = np.zeros(bits // 64, np.int64), parts.toArrow()
    table[found["part"].to_numpy()] = found["held"].to_numpy()
    return table.view(np.uint64)


def has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(64 * len(table) - 1)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _arrow(rows: dict[str, np.ndarray], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[c], k) for c, k in kinds.items()], list(kinds))


def count_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times (``lang``, ``words``
    as hashes, ``f``), and words (``lang``, ``hash``, ``word``, ``key``, ``f``, and ``n``: all words of the language)."""
    source = as_bytes(docs.withColumn("lang", F.coalesce(F.col("lang").cast("string"), F.lit("und"))), "lang")
    context = docs.sparkSession.sparkContext

    def words(batches):
        kinds = {"lang": pa.string(), "word": pa.binary(), "hash": pa.int64(), "key": pa.int64(), "n": pa.int64()}
        tally = Tally(["lang", "hash", "word"])
        for batch in groups(batches, "content"):
            found = Texts(batch)
            keys, first, n = np.unique(found.keys, return_index=True, return_counts=True)
            data = found.words.data.tobytes()
            held = np.empty(len(first), object)
            held[:] = [data[a:b].lower() for a, b in zip(found.words.starts[first].tolist(), found.words.ends[first].tolist())]
            names = found.langs[found.lang[first]] if len(first) else held
            yield from (_arrow(rows, kinds) for rows in tally.add(keys, names, found.hashes[first].view(np.int64), held, n=n))
        yield from (_arrow(rows, kinds) for rows in tally.rest())

    counted = source.mapInArrow(words, "lang string, word binary, hash long, key long, n long")
    counted = counted.groupBy("lang", "word").agg(F.sum("n").alias("f"), *(F.first(c).alias(c) for c in ("hash", "key"))).checkpoint()
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = counted.where(F.col("f") >= least).join(F.broadcast(totals), "lang").checkpoint()

    def frequent_keys(length: int) -> DataFrame:
        """Keys of the frequent phrases of ``length`` words, given the tables of all shorter ones."""
        shorter = list(tables)

        def candidates(batches):
            kinds, tally, held = {"key": pa.int64(), "n": pa.int64()}, Tally([]), [t.value for t in shorter]
            for batch in groups(batches, "content"):
                found = Texts(batch)
                *_, at = found.starts(held, length)
                yield from (_arrow(rows, kinds) for rows in tally.add(found.phrase_keys(at, length)))
            yield from (_arrow(rows, kinds) for rows in tally.rest())

        counts = source.mapInArrow(candidates, "key long, n long").groupBy("key").agg(F.sum("n").alias("f"))
        return counts.where(F.col("f") >= least).select("key").checkpoint()

    tables = [context.broadcast(bit_table(frequent.select("key")))]
    for length in range(2, min(longest, COUNTED_FIRST) + 1):
        tables.append(context.broadcast(bit_table(frequent_keys(length))))
    columns = [f"w{k}" for k in range(1, longest + 1)]

    def windows(batches):
        kinds = {"lang": pa.string(), **dict.fromkeys(columns, pa.int64()), "n": pa.int64()}
        tally, held = Tally(["lang", "length", *columns]), [t.value for t in tables]

        def padded(rows):
            length = rows.pop("length")
            arrays = [pa.array(rows[c], pa.int64(), mask=length <= k) if c in columns else pa.array(rows[c], kinds[c]) for k, c in enumerate(kinds, -1)]
            return pa.RecordBatch.from_arrays(arrays, list(kinds))

        for batch in groups(batches, "content"):
            found = Texts(batch)
            lengths = np.ones(len(found.keys), np.int64)
            for at in found.starts(held, longest):
                lengths[at] += 1
            at = np.flatnonzero(lengths > 1)
            length, key, lead = lengths[at], found.keys[at], [found.hashes[at]]
            for k in range(1, longest):
                inside = length > k
                lead.append(np.where(inside, found.hashes[np.where(inside, at + k, at)], np.uint64(0)))
                key = np.where(inside, mix(key * np.uint64(31) + lead[-1] + np.uint64(k)), key)
            names = found.langs[found.lang[at]] if len(at) else np.empty(0, object)
            yield from map(padded, tally.add(key, names, length, *(x.view(np.int64) for x in lead)))
        yield from map(padded, tally.rest())

    schema = "lang string, " + ", ".join(f"{c} long" for c in columns) + ", n long"
    # Equal windows of all tasks become one before each is counted at every length.
    laid = source.mapInArrow(windows, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    summed = laid.rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # At each level only phrases that fill its columns count; shorter ones have a level of their own.
    full = F.lit(False)
    for k, column in enumerate(columns[1:], 2):
        full = full | ((F.col("level") == 2 ** (longest - k) - 1) & F.col(column).isNotNull())
    phrases = summed.where(full & (F.col("f") >= least)).select("lang", F.array_compact(F.array(*columns)).alias("words"), "f")
    phrases = phrases.union(frequent.select("lang", F.array("hash"), "f"))
    return phrases.checkpoint(), frequent


def cut_score(a: str, n: str, l: str, r: str) -> Column:
    """``floor(1000 * a * n / (l * r))``, exact for products beyond 64 bits."""
    wide = lambda x, digits: f"cast({x} as decimal({digits},0))"
    return F.expr(f"(1000 * {wide(a, 15)} * {wide(n, 16)}) div ({wide(l, 18)} * {wide(r, 18)})")


def find_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, absorbed: int = 100) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of the
    sides of its weakest cut), ``n`` (words of the language) and ``score``.

    A phrase is left out if a longer frequent one contains it at least ``absorbed`` hundredths as often.
    """
    phrases, words = count_phrases(docs, longest, least)
    key = lambda found: F.xxhash64("lang", found)
    long = phrases.where(F.size("words") > 1)
    side = lambda name: sized_broadcast(phrases.select(key(F.col("words")).alias(f"{name}_key"), F.col("f").alias(name)), SENT_WHOLE)
    part = lambda start, length: key(F.slice("words", start, length))
    totals = words.groupBy("lang").agg(F.first("n").alias("n"))
    cuts = long.join(F.broadcast(totals), "lang").select("lang", "words", "n", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", key(F.col("words")).alias("key"), "a", "n", "k", part(1, F.col("k")).alias("l_key"), part(F.col("k") + 1, F.size("words")).alias("r_key"))
    scored = (
        cuts.join(side("l"), "l_key")
        .join(side("r"), "r_key")
        .groupBy("key", "lang", "a", "n")
        .agg(F.min(F.struct(cut_score("a", "n", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))
    )
    # Every part of a longer phrase, with the most occurrences of a phrase that holds it.
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    inner = long.where(F.size("words") > 2).select("lang", "words", "f", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("f", F.explode(F.transform(starts, lambda i: part(i, F.col("size")))).alias("key"))
    inner = inner.groupBy("key").agg(F.max("f").alias("around"))
    free = scored.join(inner, "key", "left").where(F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True)))

    # Only phrases that may be among the first are spelled out; their text decides between equal ones.
    strongest = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    first = free.withColumn("place", F.rank().over(strongest)).where(F.col("place") <= top).select("key", "a", "n", "cut")
    spelled = first.join(long.select("lang", "words", key(F.col("words")).alias("key")), "key")
    spelled = spelled.select("lang", "a", "n", "cut", "words", F.posexplode("words").alias("pos", "hash"))
    names = words.select("lang", "hash", F.col("word").cast("string").alias("word"))
    spelled = spelled.join(sized_broadcast(names, SENT_WHOLE), ["lang", "hash"]).groupBy("lang", "words", "a", "n", "cut")
    spelled = spelled.agg(F.array_join(F.sort_array(F.collect_list(F.struct("pos", "word")))["word"], " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
