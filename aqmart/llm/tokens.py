"""Token ids of many texts at once, remembering the words seen before.

A byte-level vocabulary splits a text before it merges bytes, and always splits where white
space follows something else, or a mark a letter. Texts can therefore be cut there, and each
piece (a word with the white space before it, say) has the same ids wherever it stands. Pieces are hashed over a whole
batch with numpy; only distinct ones are looked up, and only new ones are encoded.

A text may be of any length: very long runs of white space, which the splitting pattern
cannot match, are encoded apart. Null texts count as empty and have no ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from aqmart.llm.words import WHITE_SPACE, byte_view, text_hashes

#: Distinct pieces whose ids a worker remembers; a full memory starts anew.
REMEMBERED = 500_000
#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII. Texts that hold any are encoded whole.
_WIDE_SPACE = r"\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WIDE_BYTES = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_LONG_SPACE = re.compile(f"[\\t-\\r {_WIDE_SPACE}]{{50000,}}")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_IS_LETTER, _IS_MARK = np.zeros(256, bool), np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_IS_MARK[list(b".,;:!?")] = True


class WordEncoder:
    """``path`` names a byte-level vocabulary in the JSON form of the ``tokenizers`` library;
    the ids are the same as that library's."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # The file writes each byte as one printable character.
        plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, x)): i for x, i in spec["model"]["vocab"].items() if x not in self.special}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.line_end = self.encoding.encode("\n")[0]
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.flat, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last character of a run goes with the word that follows, if any does.
            follows = run.end() < len(text) and not text.startswith(tuple(self.special), run.end())
            end = run.end() - follows
            parts.append(self.encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            parts.append(np.array(self.encoding._encode_single_piece(text[run.start() : end]), np.uint32))
            at = end
        parts.append(self.encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def _remember(self, keys: list[int], pieces: list[str]) -> None:
        """Encode new pieces; ordinary words as the lines of one text."""
        found: list[np.ndarray | None] = [None] * len(pieces)
        # Pieces with other white space would blur where their line ends.
        body = [x[1:] if x[:1] in (" ", "\n") else x for x in pieces]
        plain = [i for i, x in enumerate(body) if x.split() == [x]]
        ids = self._ids("".join(f"{' ' * (pieces[i][0] == ' ')}{body[i]}\n" for i in plain))
        ends = np.flatnonzero(ids == self.line_end)
        for i, start, end in zip(plain, np.concatenate([[0], ends[:-1] + 1]).tolist(), ends.tolist()):
            found[i] = ids[start:end] if pieces[i][0] != "\n" else np.concatenate([ids[end : end + 1], ids[start:end]])
        found = [self._ids(pieces[i]) if x is None else x for i, x in enumerate(found)]
        lengths = np.array([len(x) for x in found], np.int64)
        new, first = np.concatenate(found), len(self.slots)
        while len(self.flat) < self.used + len(new):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while len(self.starts) < first + len(found):
            self.starts, self.lengths = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.lengths))
        self.flat[self.used : self.used + len(new)] = new
        self.starts[first : first + len(found)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(found)] = lengths
        self.slots.update(zip(keys, range(first, first + len(found))))
        self.used += len(new)

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a binary column in a row, and where each text's begin and end."""
        data, offsets = byte_view(column)
        space = _IS_SPACE[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        # Marks after a plain or accented Latin letter stand apart as well.
        letter = _IS_LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:] |= _IS_MARK[data[1:]] & letter[:-1]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        cut[filled] = True
        odd = sorted({int(np.searchsorted(offsets, m.start(), side="right")) - 1 for m in _WIDE_BYTES.finditer(data)})
        for i in odd:
            cut[offsets[i] + 1 : offsets[i + 1]] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, first, at = np.unique(text_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) > REMEMBERED:
            self._forget()
        keys = keys.tolist()
        new = [i for i, x in enumerate(keys) if x not in self.slots]
        if new:
            held = data.tobytes()
            bounds = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._remember([keys[i] for i in new], [held[a:b].decode("utf-8", "replace") for a, b in bounds])
        slot = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[at]
        lengths = self.lengths[slot]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat[np.repeat(self.starts[slot] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        ids, bounds = self.encode_column(pa.array([x.encode() for x in texts], pa.binary()))
        held = ids.astype("<u4").tobytes()
        return [held[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)
