"""One query per operator over a folder of tables, with its results in comparable form."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqmart.llm import (
    chat_format,
    collocations,
    decontaminate,
    language_id,
    license_scan,
    packing,
    parity_join,
    prefix_tree,
    rule_forest,
    secret_scan,
    source_quality,
    token_files,
    word_lm,
)
from aqmart.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _slice_of(n: int) -> Column:
    """Deals documents into n parts that do not change as the table grows."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: numbers by kind, a digest of the certain ones, and all spans."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secret_scan.spans_as_text(spans, *secret_scan.CERTAIN), 256).alias("base_sha256"),
        secret_scan.spans_as_text(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["example"])).cast("long").alias("n_examples"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether quality rules keep it."""
    judged = rule_forest.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", *rule_forest.COUNTS, "base_failed", "kept", "anomaly")


def source_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How clean each document looks, given its text and what is known of its source."""
    return source_quality.classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them."""
    held_out = _slice_of(10) == 0
    scored = word_lm.score_documents(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and passages in each document."""
    passages = F.col("passages")
    exact = F.filter(passages, lambda p: p["exact"])
    starts = F.transform(exact, lambda p: p["start"].cast("long"))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")
    return license_scan.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(passages).alias("labels"),
        F.coalesce(F.array_max(F.transform(passages, lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs, held_out = read_table(spark, folder, "documents"), _slice_of(4) == 2
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted", "entropy")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 90 % equal three-word shingles."""
    return parity_join.link_documents(read_table(spark, folder, "documents"), size=3, percent=90)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids stand in files sorted by document, and their checksum, read back from the files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer, path)
    return token_files.id_checksums(token_files.read_token_files(spark, path), "doc_id", "start", "n_tokens")


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Digests of all turns and of the learned text, both read back from the formatted best path of each tree."""
    formatted = F.col("formatted")
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        chat_format.format_conversations(messages)
        .select("tree", "formatted", chat_format.read_turns(formatted).alias("turns"), chat_format.learned_text(formatted, F.col("loss_spans")).alias("learned"))
        .select(
            F.col("tree").alias("conv_id"),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix of the conversations, how many share it, what lies below it, and a digest of those that end there."""
    nodes, ends = prefix_tree.prefix_tree(turns, conversations)
    nodes = nodes.checkpoint()
    several = nodes.where("n_ends > 0 and n_convs > 1")
    digests = prefix_tree.list_digests(ends.join(several.select("node"), "node", "left_semi"))
    only = F.when(F.col("n_ends") > 0, F.col("conv_id").cast("string")).otherwise("")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens")]
    listed = several.join(digests, F.col("node") == F.col("of")).select(*columns, "ends_sha256")
    return listed.unionByName(nodes.where("n_ends = 0 or n_convs = 1").select(*columns, F.sha2(only, 256).alias("ends_sha256")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))
