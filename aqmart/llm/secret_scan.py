"""Finds credentials in texts and tells live ones from copied examples.

Candidates are spans that look like credentials: assignments to a secret's name, cloud
access keys, long hexadecimal runs, and other long tokens that mix letters and digits.
For every candidate value the scan counts over the whole corpus in how many
repositories and for how many owners it occurs. A value that many owners hold is an
example copied from documentation; one that stays with a single owner looks live.

Null and empty texts have no spans. Rows are scanned one by one, so repeated rows and
null ids stay apart; a null owner or repository counts as one of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast
from aqmart.llm.columns import free_name

#: In the order in which spans that start at the same place are listed. The second
#: number is the group that holds the value, the third the value's least length.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "mixed": (r"(?<![A-Za-z0-9+/_-])(?!AKIA|[0-9a-f]{16})(?=[0-9+/_-]*+[A-Za-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}", 0, 20),
}
#: Kinds that count whatever their ownership; other kinds only where they look live.
CERTAIN = ("assign", "access", "hex")
SLICES = 32


def _matches(text: Column, order: int, kind: str) -> Column:
    """All matches of one kind, as structs with code point offsets.

    The pieces between matches give the positions: match i starts after the first
    i + 1 pieces and the i matches before it.
    """
    pattern, group, least = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    zipped = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.split(text, pattern, -1).alias("gap"))
    entry = lambda at, x: F.struct(
        at.alias("start"),
        F.lit(order).alias("rank"),
        (at + F.length(x["whole"])).alias("end"),
        F.lit(kind).alias("kind"),
        x["value"].alias("value"),
    )
    step = lambda acc, x: F.struct(
        (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["whole"]), F.lit(0))).alias("at"),
        F.when(
            F.length(x["value"]) >= least, F.concat(acc["found"], F.array(entry(acc["at"] + F.length(x["gap"]), x)))
        )
        .otherwise(acc["found"])
        .alias("found"),
    )
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(zipped, start, step, lambda acc: acc["found"])).otherwise(none)


def ownership(candidates: DataFrame) -> DataFrame:
    """How many repositories and owners hold each ``hash``.

    Copies within one repository are merged before anything is shuffled by hash alone.
    """
    return (
        candidates.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("n"))
        .groupBy("hash")
        .agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    )


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    text_col: str = "text",
    example_owners: int = 3,
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """The ``carry`` columns and ``spans``: structs (start, rank, end, kind, value, example).

    ``start`` and ``end`` count code points; ``example`` is true for values that at least
    ``example_owners`` owners hold. Spans are sorted by start, then kind.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*(_matches(text, i, kind) for i, kind in enumerate(KINDS)))
    # The row numbers are frozen by the checkpoint before anything is joined on them.
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*carry).alias("carried"),
        F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
        found.alias("found"),
    ).checkpoint()
    candidates = scanned.select("row", "owner", "repository", F.explode("found").alias("span"))
    candidates = candidates.withColumn("hash", F.xxhash64("span.value"))
    copied = ownership(candidates).where(F.col("owners") >= example_owners)
    # An example may stand in a large share of all rows: its rows are joined in slices.
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    copied = copied.select(F.col("hash").alias("copied_hash"), slices.alias("copied_slice"))
    here = (F.col("hash") == F.col("copied_hash")) & (F.pmod("row", F.lit(SLICES)) == F.col("copied_slice"))
    example = F.col("copied_hash").isNotNull()
    judged = (
        candidates.join(copied, here, "left")
        .where(F.col("span.kind").isin(*CERTAIN) | ~example)
        .groupBy(F.col("row").alias("found_row"))
        .agg(F.sort_array(F.collect_list(F.struct("span.*", example.alias("example")))).alias("spans"))
    )
    return scanned.join(judged, F.col("row") == F.col("found_row"), "left").select(
        "carried.*", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans")
    )


def spans_as_text(spans: Column, *kinds: str) -> Column:
    """``kind:start:end`` of the spans, comma-joined; of the given kinds or of all."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, owner_col: str = "source", repository_col: str = "doc_id") -> DataFrame:
    """The documents with each secret replaced by ``[secret]``, or ``[example]`` if widely copied.

    Columns stay as they are. Of overlapping spans the first is replaced, to its end.
    Only documents with secrets travel: their spans are joined back by a hash of the text.
    """
    named = docs.select(
        F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"), "text", F.xxhash64("text").alias("text_key")
    )
    found = scan_secrets(named, "owner", "repository", carry=("text_key",)).where(F.size("spans") > 0)
    key, spans = free_name(docs, "text_key"), free_name(docs, "secret_spans")
    found = found.select(F.col("text_key").alias(key), F.transform("spans", lambda s: s.dropFields("kind", "value")).alias(spans))
    found = sized_broadcast(found.dropDuplicates([key]).checkpoint(), row_limit=200_000)
    text = F.col("text")
    step = lambda acc, s: F.struct(
        F.when(s["start"] < acc["at"], acc["out"])
        .otherwise(
            F.concat(
                acc["out"],
                F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                F.when(s["example"], F.lit("[example]")).otherwise(F.lit("[secret]")),
            )
        )
        .alias("out"),
        F.greatest(acc["at"], s["end"]).alias("at"),
    )
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    clean = F.when(F.col(spans).isNull(), text).otherwise(F.aggregate(spans, start, step, rest))
    joined = docs.join(found, F.xxhash64("text") == F.col(key), "left")
    return joined.select(*(clean.alias("text") if c == "text" else docs[c] for c in docs.columns))
