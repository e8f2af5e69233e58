"""Finds licence texts by letting matching word pairs vote for an alignment.

Every pair of neighbouring words of a document is joined to the places where the pair
stands in a licence template. A match votes for the diagonal ``document position -
template position``: all words of one quoted passage share a diagonal, and a word that
was added or left out moves the rest to a neighbouring one. Neighbouring diagonals are
merged, and a passage counts if its pairs cover enough of the template, and among them
are those that tell the licence from its relatives: its name and version.

Null and empty texts have no words and no labels. Rows are scanned one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: (label, words); phrases that count only where they stand word for word.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
#: (label, words, part of the name, version); each version is also looked for as "v...".
VERSIONS = [
    ("agpl-3.0", "gnu affero general public license", "gnu affero", "3"),
    ("apache-1.1", "apache license", "apache license", "1 1"),
    ("apache-2.0", "apache license", "apache license", "2"),
    ("gpl-1.0", "gnu general public license", "gnu general", "1"),
    ("gpl-2.0", "gnu general public license", "gnu general", "2"),
    ("gpl-3.0", "gnu general public license", "gnu general", "3"),
    ("lgpl-2.0", "gnu library general public license", "gnu library", "2"),
    ("lgpl-2.1", "gnu lesser general public license", "gnu lesser", "2 1"),
    ("lgpl-3.0", "gnu lesser general public license", "gnu lesser", "3"),
]
#: (label, words, parts that must stand word for word); longer passages that may differ a little
#: elsewhere. At most 64 words each.
TEMPLATES = [
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", []),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software", ["or organization"]),
    *((f"cc-{kind.replace(' ', '-')}-4.0", f"licensed under cc {kind} 4 0", [f"cc {kind} 4"]) for kind in ("by", "by nc", "by nc nd", "by nc sa", "by nd", "by sa")),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ["person obtaining", "this software"]),
    ("mit", "released under the mit license", []),
    *((label, f"licensed under the {name} version {version}", [part, f"version {version}"]) for label, name, part, version in VERSIONS),
    *((label, f"licensed under the {name} v{version}", [part, f"license v{version}"]) for label, name, part, version in VERSIONS),
    ("apache-2.0", "licensed under the apache license 2 0", ["apache license 2 0"]),
]
#: Diagonals this far apart belong to one passage.
NEIGHBOURS = 2
COVERED = 0.7


def word_array(text: Column) -> Column:
    """Lower-case runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _needed(words: list[str], parts: list[str]) -> int:
    """One bit for each word pair of the parts, by its place in the template."""
    bits = 0
    for part in map(str.split, parts):
        at = next(k for k in range(len(words)) if words[k : k + len(part)] == part)
        bits |= ((1 << (len(part) - 1)) - 1) << at
    return bits


def _template_pairs(spark) -> DataFrame:
    """One row per word pair of each phrase and template; as many rows as the lists above give."""
    rows = [
        (number, label, exact, _needed(words, parts), k, len(words) - 2, words[k], words[k + 1])
        for number, (label, text, parts, exact) in enumerate([(*p, [], True) for p in PHRASES] + [(*t, False) for t in TEMPLATES])
        for words in [text.split()]
        for k in range(len(words) - 1)
    ]
    pairs = spark.createDataFrame(rows, "template int, label string, exact boolean, needed long, at int, last int, first string, second string")
    return pairs.withColumn("pair", F.xxhash64("first", "second")).drop("first", "second")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``passages``: structs (label, exact, start, share), where
    ``start`` counts words from 0 and ``share`` is the part of the template that was found."""
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), word_array(F.col(text_col)).alias("words")
    )
    placed = words.select("row", "doc_id", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "word"))
    placed = placed.withColumn("pair", F.xxhash64("word", F.get("words", F.col("pos") + 1))).drop("words", "word")
    votes = (
        placed.join(F.broadcast(_template_pairs(docs.sparkSession)), "pair", "left")
        # The first word's row stays in any case, for documents without a match.
        .where(F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "needed", "last", (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("found"))
    )
    # Exact phrases keep every diagonal apart.
    line = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(line) > NEIGHBOURS)
    passages = (
        votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(line))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "needed", "last", "passage")
        .agg(F.min("diagonal").alias("start"), F.bit_or("found").alias("found"))
        .withColumn("share", F.bit_count("found") / (F.col("last") + 1))
    )
    enough = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(COVERED)
    told_apart = F.col("found").bitwiseAND(F.col("needed")) == F.col("needed")
    entry = F.when(enough & told_apart, F.struct("label", "exact", F.greatest("start", F.lit(0)).alias("start"), "share"))
    return passages.groupBy("row", "doc_id", "n_words").agg(F.sort_array(F.collect_list(entry)).alias("passages")).drop("row")
