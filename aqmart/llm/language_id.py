"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of character n-grams. All
languages share one sorted array of n-gram keys per order, with one row of log
probabilities per key, so a text is scored against every language by the same
binary searches. The language with the lowest cross-entropy per character wins.

Documents whose cross-entropy is far above what labelled documents of that
language show, or that have no letter, are rejected (``accepted`` false). A null
text, or one without letters, is ``und`` with score 0; without any labelled text
every document is. Rows are judged one by one.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast
from aqmart.llm.columns import free_name
from aqmart.llm.words import as_bytes, groups, per_text

DISCOUNT = 0.75
#: Characters known to the models; others share one code. Four codes fit in 64 bits.
CODES = 1 << 16
_LETTER = None


def letter_table() -> np.ndarray:
    """For each code point whether it is a letter."""
    global _LETTER
    if _LETTER is None:
        _LETTER = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _LETTER


def character_codes(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all texts in a row, where each starts, and its number of letters.

    Letters count in lower case; everything else is one separator, runs joined.
    Each text is preceded by ``order - 1`` separators.
    """
    texts = [x.decode("utf-8", "replace").lower() for x in column.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    letter = letter_table()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.where(letter, np.minimum(points, CODES - 1), 0)[keep].astype(np.uint64)
    sizes = per_text(keep, bounds)
    starts = np.concatenate([[0], np.cumsum(sizes + order - 1)])
    out = np.zeros(starts[-1], np.uint64)
    out[np.arange(len(codes)) + np.repeat(np.arange(1, len(sizes) + 1) * (order - 1), sizes)] = codes
    return out, starts, per_text(letter, bounds)


def gram_keys(codes: np.ndarray, order: int) -> np.ndarray:
    """Key of the n-gram that ends at each position from ``order - 1`` on."""
    n = len(codes) - order + 1
    keys = np.zeros(max(n, 0), np.uint64)
    for k in range(order):
        keys = keys * np.uint64(CODES) + codes[k : k + n]
    return keys


def scored_positions(starts: np.ndarray, order: int) -> np.ndarray:
    """Positions (of keys of the highest order) whose n-gram lies within one text."""
    inside = np.ones(starts[-1], bool)
    for k in range(order - 1):
        inside[np.minimum(starts[:-1] + k, starts[-1] - 1)] = False
    return np.flatnonzero(inside) - order + 1


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """How often each n-gram of the highest order occurs per language (``lang``)."""

    def count(batches):
        for batch in groups(batches, "content"):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                part = batch.column("content").filter(pa.array(langs == lang))
                codes, starts, _ = character_codes(part, order)
                keys, n = np.unique(gram_keys(codes, order)[scored_positions(starts, order)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"],
                )

    return as_bytes(docs, "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class CharacterModels:
    """``keys[k]``: sorted n-grams of order k + 1; ``logs[k]``: their log probability per
    language; ``contexts[k]``, ``weights[k]``: log weight that a context of k characters
    leaves to the next lower order."""

    order: int
    langs: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, order: int, langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> CharacterModels:
        """From the counts of the highest order; lower orders count distinct left neighbours."""
        model = cls(order, langs, [], [], [], [])
        tables = []
        for size in range(order, 0, -1):
            keys, at = np.unique(gram, return_inverse=True)
            counts = np.zeros((len(keys), len(langs)))
            np.add.at(counts, (at, lang), n)
            tables.append((keys, counts))
            at, lang = np.nonzero(counts)
            gram, n = keys[at] % np.uint64(CODES ** (size - 1)), np.ones(len(at))
        below = np.full((1, len(langs)), 1 / 256)  # over all characters alike
        for size, (keys, counts) in enumerate(reversed(tables), 1):
            contexts, at = np.unique(keys // np.uint64(CODES), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(langs)))
            np.add.at(total, at, counts)
            np.add.at(kinds, at, counts > 0)
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            if size > 1:
                below = np.exp(model.log_probabilities(keys % np.uint64(CODES ** (size - 1)), size - 1))
            share = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[at] + weight[at] * below
            model.keys.append(keys)
            model.logs.append(np.log(share).astype(np.float32))
            model.contexts.append(contexts)
            model.weights.append(np.log(weight).astype(np.float32))
        return model

    def log_probabilities(self, grams: np.ndarray, size: int) -> np.ndarray:
        """Log probability, per language, of the last character given those before it."""
        if size == 0:
            return np.full((len(grams), len(self.langs)), np.log(1 / 256), np.float32)
        keys = self.keys[size - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = self.logs[size - 1][at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            rest = grams[missing]
            lower = self.log_probabilities(rest % np.uint64(CODES ** (size - 1)), size - 1)
            contexts, context = self.contexts[size - 1], rest // np.uint64(CODES)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = (contexts[at] == context)[:, None]
            out[missing] = lower + np.where(known, self.weights[size - 1][at], 0)
        return out

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean cross-entropy of each text in each language, and its scored characters."""
        codes, starts, letters = character_codes(column, self.order)
        n = np.diff(starts) - self.order + 1
        positions = scored_positions(starts, self.order)
        # Equal n-grams of a group of texts are looked up once.
        grams, at = np.unique(gram_keys(codes, self.order)[positions], return_inverse=True)
        logs = self.log_probabilities(grams, self.order)
        bounds = np.concatenate([[0], np.cumsum(n)])
        total = np.column_stack([per_text(logs[:, k].astype(float)[at], bounds) for k in range(len(self.langs))])
        return -total / np.maximum(n, 1)[:, None], np.where(letters > 0, n, 0)


def sample_labelled(labelled: DataFrame, docs_per_language: int) -> tuple[DataFrame, DataFrame]:
    """About ``docs_per_language`` whole documents of each language, chosen by hash, to fit models on, and
    up to a quarter as many others to test them. Languages of fewer than 20 documents have none to test."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy(F.col("lang").alias("counted")).agg(F.count("*").alias("held")).checkpoint()
    labelled = labelled.join(sized_broadcast(sizes), F.col("lang") == F.col("counted"))
    drawn = F.pmod(F.xxhash64("text", "doc_id"), F.lit(10**9)) / 1e9 < 1.25 * docs_per_language / F.col("held")
    # Equal texts fall on the same side.
    apart = (F.pmod(F.xxhash64(F.lit("test"), "text"), F.lit(5)) == 0) & (F.col("held") >= 20)
    return labelled.where(drawn & ~apart), labelled.where(drawn & apart)


def fit_models(chosen: DataFrame, order: int = 4) -> CharacterModels:
    """Models of the languages in ``lang``."""
    counts = count_grams(chosen, order).toArrow()
    lang = np.array(counts["lang"].to_pylist(), object)
    langs = sorted(set(lang))
    return CharacterModels.fit(
        order,
        langs,
        np.searchsorted(langs, lang) if langs else np.zeros(0, int),
        counts["gram"].to_numpy().view(np.uint64),
        counts["n"].to_numpy(),
    )


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    order: int = 4,
    docs_per_language: int = 2000,
    tolerance: float = 1.35,
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The ``carry`` columns, ``lang_pred``, ``score`` (0 to 1: certainty against the other languages),
    ``entropy`` (nats per character) and ``accepted``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. A document is accepted if its
    entropy is at most ``tolerance`` times the 99th percentile of labelled documents of that
    language, short texts being allowed more. These are predicted as what their label says,
    and no model was fitted on them. A language without any has the highest limit of the others.
    """
    spark = docs.sparkSession
    fitted, tested = sample_labelled(labelled, docs_per_language)
    models = spark.sparkContext.broadcast(fit_models(fitted, order))

    def predict(batches, carried):
        model = models.value
        for batch in groups(batches, "content"):
            if model.langs:
                entropy, n = model.entropies(batch.column("content"))
                best = entropy.argmin(axis=1)
                lowest = entropy[np.arange(len(best)), best]
                # The other languages' likelihoods against the best one's, tempered for long texts.
                odds = np.exp(-(entropy - lowest[:, None]) * np.minimum(n, 50)[:, None])
                score = np.where(n > 0, 1 / odds.sum(axis=1), 0.0)
                names = np.where(n > 0, np.array(model.langs, object)[best], "und")
            else:
                n = score = lowest = np.zeros(batch.num_rows)
                names = ["und"] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(names, pa.string()), pa.array(score), pa.array(lowest), pa.array(n.astype(np.int64))],
                [*carried, "lang_pred", "score", "entropy", "n_scored"],
            )

    def predicted(texts: DataFrame, *carried: str) -> DataFrame:
        source = as_bytes(texts, *carried)
        schema = "".join(f"{c} {dict(source.dtypes)[c]}, " for c in carried)
        return source.mapInArrow(lambda batches: predict(batches, carried), schema + "lang_pred string, score double, entropy double, n_scored long")

    found = predicted(docs, *carry)
    usual = predicted(tested, "lang").where("n_scored >= 50 and lang = lang_pred").groupBy("lang_pred").agg(F.percentile_approx("entropy", 0.99, 1000).alias("usual"))
    limits = {r["lang_pred"]: r["usual"] for r in usual.collect()}  # one row per language
    limit = F.lit(max(limits.values(), default=float("inf")) * tolerance)
    for lang, usual_entropy in limits.items():
        limit = F.when(F.col("lang_pred") == lang, F.lit(usual_entropy * tolerance)).otherwise(limit)
    allowed = limit + 20 / F.greatest("n_scored", F.lit(1))
    return found.withColumn("accepted", (F.col("n_scored") > 0) & (F.col("entropy") <= allowed)).drop("n_scored")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is accepted, columns as they are; learns from their ``lang``."""
    key = free_name(docs, "text_key")
    named = docs.select("text", F.xxhash64("text").alias(key))
    found = identify_languages(named, docs, carry=(key,))
    rejected = found.where("not accepted").select(key).distinct().checkpoint()
    return docs.join(sized_broadcast(rejected), F.xxhash64("text") == F.col(key), "left_anti")
