"""Token files hold the tokenizer's ids in document order, and can be read in parts."""

from __future__ import annotations

import glob
import os
import tempfile
import zlib

import numpy as np
from tokenizers import Tokenizer

from aqmart.llm.token_files import id_checksums, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: white space longer than a splitting pattern can match, wide blanks, marks.
TEXTS = {5: "two words", 1: None, 9: "", 3: "a\n" + " " * 1_100_000 + "b", 12: "é, ü. x\xa0 　y", 7: "tail\n\n", None: "no id", 2: "word " * 300_000}


def documents(spark):
    rows = [(i, t, i) for i, t in TEXTS.items()] + [(5, "two words", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, file long").repartition(3)


def test_ids_come_back_in_order(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_token_files(documents(spark), PATH, path)
    tokenizer, start, want = Tokenizer.from_file(PATH), 0, []
    order = [(None, TEXTS[None]), *sorted((i, t) for i, t in [*TEXTS.items(), (5, TEXTS[5])] if i is not None)]
    for doc_id, text in order:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = read_token_files(spark, path)
    assert sorted(map(tuple, id_checksums(found, "doc_id", "start", "n_tokens").collect()), key=lambda r: r[1]) == want


def test_conditions_on_ids_reach_the_files(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_token_files(documents(spark), PATH, path)
    one = read_token_files(spark, path).where("doc_id = 7").select("doc_id", "n_tokens")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and [r.doc_id for r in one.collect()] == [7]

    jvm, kinds = spark._jvm, set()
    for file in glob.glob(path + "/*.orc"):
        reader = jvm.org.apache.orc.OrcFile.createReader(
            jvm.org.apache.hadoop.fs.Path(file), jvm.org.apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
        )
        for stripe in reader.getStripes():
            kinds |= {s.getKind().toString() for s in reader.rows().readStripeFooter(stripe).getStreamsList()}
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= kinds


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_token_files(documents(spark).limit(0), PATH, path)
    assert read_token_files(spark, path).count() == 0
