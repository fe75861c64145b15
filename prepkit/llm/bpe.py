"""Exact byte-level BPE encoding in linear time, and decoding through an offset table.

Merging by rank never needs to be replayed: a token sequence is the merge result
exactly when each neighbouring pair of tokens is compatible, that is, when merging
the pair's joined bytes gives the pair back.  The encoder takes the longest token at
each position (found by one Aho-Corasick pass), checks it against its left
neighbour, and steps back to shorter tokens when they are not compatible.
"""

from __future__ import annotations

import hashlib
import json
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits text into the pieces that are merged on their own; the pattern of byte-level vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A coarser split at white space only: pieces never reach over the ends of these chunks.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Chunks, pieces and token pairs that a worker remembers in each of two generations.
REMEMBERED = 200_000


class _Memory(dict):
    """A dict that computes missing values and forgets those not used for a generation."""

    def __init__(self, compute):
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte, back to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _OffsetTable:
    """Byte strings end to end in one array, with the place and length of each."""

    def __init__(self, strings: list[bytes]):
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(string) for string in strings])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def joined(self, indices: np.ndarray) -> bytes:
        """The strings with these indices, joined; works in blocks, so memory beside the result is bounded."""
        found = []
        for at in range(0, len(indices), 1 << 16):
            chosen = indices[at:at + (1 << 16)]
            lengths = self.lengths[chosen]
            ends = np.cumsum(lengths)
            places = np.repeat(self.starts[chosen] - ends + lengths, lengths) + np.arange(ends[-1])
            found.append(self.bytes[places].tobytes())
        return b"".join(found)


class ByteBpe:
    """Encoder and decoder for the content of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = _byte_letters()
        raw = {name: bytes(letters[c] for c in name) for name in spec["model"]["vocab"]}
        self.ids = {raw[name]: i for name, i in spec["model"]["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: token for token, i in self.ids.items()} | {i: text.encode() for text, i in self.specials.items()}
        in_order = range(max(tokens) + 1)
        self.token_bytes = _OffsetTable([tokens.get(i, b"") for i in in_order])
        self.token_numbers = _OffsetTable([b",%d" % i for i in in_order])
        self._load_merges([pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]], raw)
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        self.shorter = {i: next(((self.ids[token[:n]], n) for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)
                        for token, i in self.ids.items()}
        self.compatible = _Memory(self._are_compatible)
        self.pieces = _Memory(lambda piece: np.array(self.encode_piece(piece.encode()), np.int32).tobytes())
        self.chunks = _Memory(lambda chunk: b"".join([self.pieces[piece] for piece in PIECES.findall(chunk)]))
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.specials else None

    def _load_merges(self, merges, raw) -> None:
        self.merge_rank = {}
        self.halves = {}
        for rank, (a, b) in enumerate(merges):
            left, right = self.ids[raw[a]], self.ids[raw[b]]
            self.merge_rank[left, right] = rank
            self.halves.setdefault(self.ids[raw[a] + raw[b]], (left, right, rank))

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one end of ``token`` while it is built, each with the rank that absorbs it."""
        edge, absorbed = [], float("inf")
        while True:
            edge.append((token, absorbed))
            if token not in self.halves:
                return edge
            *halves, absorbed = self.halves[token]
            token = halves[side]

    def _are_compatible(self, pair: tuple[int, int]) -> bool:
        """Whether no merge crosses the border of two tokens while both are being built.

        Of merges with one rank the leftmost goes first, so the left token's own
        merge wins a tie and the right token's loses it.
        """
        none = float("inf")
        for left, left_absorbed in self._edge(pair[0], 1):
            for right, right_absorbed in self._edge(pair[1], 0):
                rank = self.merge_rank.get((left, right), none)
                if rank < left_absorbed and rank <= right_absorbed and rank != none:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text."""
        longest = [None] * (len(piece) + 1)
        for last, match in self.automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - match[1]] = match
        ids, lengths, at, dead, following = [], [], 0, set(), longest[0]
        compatible, shorter = self.compatible, self.shorter
        while at < len(piece):
            token, length = following
            if at + length not in dead and (not ids or compatible[ids[-1], token]):
                ids.append(token)
                lengths.append(length)
                at += length
                following = longest[at]
            else:
                following = shorter[token]
                while following is None:
                    dead.add(at)
                    at -= lengths.pop()
                    following = shorter[ids.pop()]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids (int32) of a whole text; the strings of special tokens become their ids."""
        parts = self.special.split(text) if self.special else [text]
        chunks, found = self.chunks, []
        for part in parts:
            if part in self.specials:
                found.append(np.int32(self.specials[part]).tobytes())
            else:
                found.extend([chunks[chunk] for chunk in CHUNKS.findall(part)])
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return self.token_bytes.joined(ids).decode("utf-8", "replace")

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids in decimal digits, joined by commas."""
        return self.token_numbers.joined(ids)[1:]


_loaded: dict[str, ByteBpe] = {}


def _codec(content: str) -> ByteBpe:
    """One codec for each vocabulary and Python worker."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = ByteBpe(content)
    return _loaded[key]


def round_trip(docs: DataFrame, tokenizer_json: str, with_ids: bool = True, digests: bool = False) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text).

    Returns doc_id and n_tokens; ``with_ids`` adds token_ids array<int> and decoded
    string, ``digests`` adds ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256.  A null text encodes like an empty one, to no tokens.  Repeated
    rows repeat in the result; other columns are ignored.  ``tokenizer_json`` is the
    content of the vocabulary file; it is broadcast, and its size does not depend on
    the documents.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    fields = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "n_tokens": "bigint"}
    fields |= {"token_ids": "array<int>", "decoded": "string"} if with_ids else {}
    fields |= {"ids_sha256": "string", "decoded_sha256": "string"} if digests else {}

    def coded(batches):
        codec = _codec(vocabulary.value)
        for batch in batches:
            rows = {name: [] for name in list(fields)[1:]}
            for text in batch.column("text"):
                ids = codec.encode(text.as_py() or "")
                decoded = codec.decode(ids)
                rows["n_tokens"].append(len(ids))
                if with_ids:
                    rows["token_ids"].append(ids)
                    rows["decoded"].append(decoded)
                if digests:
                    rows["ids_sha256"].append(hashlib.sha256(codec.decimal(ids)).hexdigest())
                    rows["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
            kinds = {"n_tokens": pa.int64(), "token_ids": pa.list_(pa.int32())}
            columns = [pa.array(values, kinds.get(name, pa.string())) for name, values in rows.items()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], list(fields))

    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(coded, schema)
