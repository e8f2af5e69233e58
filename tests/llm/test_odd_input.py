"""Tables that are empty, hold long texts or have columns named like an operator's own."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aqmart.llm import chat_format, decontaminate, language_id, parity_join, secret_scan
from aqmart.llm.words import BATCH_BYTES, as_bytes

NAMES = ["text_key", "secret_spans", "row_key", "holder", "back", "t", "i", "n", "key", "print", "row", "found", "item", "shingle"]
PROSE = " ".join(f"word{i}" for i in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts, one with a made-up password."""
    rows = [(1, PROSE, "en", "a"), (2, PROSE + " more", "en", "b"), (3, "password = hunter2hunter2 " + " ".join(PROSE.split()[::-1]), "en", "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.select("*", *(F.lit("own").alias(name) for name in NAMES)).checkpoint()


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, " ".join(PROSE.split()[5:35]))], "item_id long, text string")


STAGES = {
    "languages": lambda docs, _: language_id.keep_known_languages(docs),
    "copies": lambda docs, _: parity_join.keep_one_of_each(docs),
    "benchmark": decontaminate.remove_leaks,
    "secrets": lambda docs, _: secret_scan.redact_secrets(docs),
}


@pytest.mark.parametrize("name, kept", [("languages", {1, 2, 3}), ("copies", {1, 3}), ("benchmark", {3}), ("secrets", {1, 2, 3})])
def test_stages_keep_columns_that_are_named_like_theirs(docs, benchmark, name, kept):
    out = STAGES[name](docs, benchmark)
    assert out.columns == docs.columns
    rows = out.collect()
    assert {r.doc_id for r in rows} == kept and all(r[c] == "own" for r in rows for c in NAMES)


@pytest.mark.parametrize("name", STAGES)
def test_stages_accept_an_empty_table(docs, benchmark, name):
    out = STAGES[name](docs.limit(0), benchmark)
    assert out.columns == docs.columns and out.count() == 0


def test_links_and_conversations_ignore_other_columns(spark, docs):
    groups = {r.doc_id: r.component_id for r in parity_join.link_documents(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 3}
    messages = docs.select(F.lit(1).alias("tree"), F.col("doc_id").alias("id"), F.lit(None).cast("long").alias("parent"), F.lit("user").alias("role"), "text", F.lit(0.0).alias("score"), *NAMES)
    assert chat_format.format_conversations(messages).count() == 1


def test_long_tokens_count_wherever_their_first_digit_stands(spark):
    """Made-up tokens with 50 letters before the first digit, and the other way round."""
    tokens = ["Q" * 50 + "7" + "zZ" * 5, "7" * 50 + "Q"]
    texts = spark.createDataFrame(list(enumerate(f"see {x} here" for x in tokens)), "doc_id long, text string").withColumn("source", F.lit("a"))
    spans = {r.doc_id: [(s.kind, s.end - s.start) for s in r.spans] for r in secret_scan.scan_secrets(texts).collect()}
    assert spans == {i: [("mixed", len(x))] for i, x in enumerate(tokens) if i == 0} | {1: [("hex", 50)]}


def test_long_texts_reach_python_in_small_batches(spark):
    """Otherwise ten thousand long texts lie in memory at once, several times over."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    docs = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 10_000).alias("text"))
    held = [r["size"] for r in as_bytes(docs).mapInArrow(sizes, "size long").collect()]
    assert sum(held) >= 400 * 50_000 and max(held) < 2 * BATCH_BYTES
