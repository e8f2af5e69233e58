"""Token ids, the bin packing and the placed pieces."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from aqmart.llm.packing import WordEncoder, pack_documents, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: odd white space, control strings, other scripts.
TEXTS = ["", " ", "a", "two words", "  lead", "trail  ", "a  b\n\n c\t d", "x \n y", "don't 12 3½ ²x", "naïve  über  z", "a <|endoftext|> b", "日本 語 🙂 x", "q\x1c r \x85s", "end\n", "\n \n"]


def test_ids_are_those_of_the_tokenizer():
    want = [x.ids for x in Tokenizer.from_file(PATH).encode_batch(TEXTS, add_special_tokens=False)]
    encoder = WordEncoder(PATH)
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(TEXTS)] == want


def test_plan_uses_each_piece_once_and_few_sequences():
    counts = {10: 3, 7: 4, 5: 5, 3: 9, 2: 1, 1: 2}
    plan = plan_sequences(counts, 10)
    used = dict.fromkeys(counts, 0)
    for lengths, times in plan:
        assert sum(lengths) <= 10 and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts
    assert sum(times for _, times in plan) == -(-sum(k * n for k, n in counts.items()) // 10)


def test_pieces_cover_documents_and_fill_sequences_without_gaps(spark):
    texts = {i: t for i, t in enumerate(TEXTS)} | {50: "word " * 700, 51: None}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()] + [(7, TEXTS[7], 1)], "doc_id long, text string, length int")
    rows = pack_documents(docs, PATH, 256).toPandas()
    tokenizer = Tokenizer.from_file(PATH)
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = rows[rows.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 256).all()
        for r in own.itertuples():
            assert zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    for _, held in rows.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum().iloc[:-1]] and held.length.sum() <= 256
    assert pack_documents(docs.limit(0), PATH).count() == 0
