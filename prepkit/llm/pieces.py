"""SentencePiece encoding with merge-type vocabularies, and decoding.

A text starts as single characters.  An agenda holds every pair of neighbouring symbols
that a vocabulary piece joins; the pair with the best score, leftmost of equals, is
merged first, and the pairs around the new symbol join the agenda.  No piece reaches
over the start of a word, so words are encoded on their own and remembered.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from prepkit.llm.bpe import _Memory, _OffsetTable

# What vocabularies write for a space.
SPACE = "▁"
# No piece and no normalised text holds a plain space.
GONE = " "
# Characters up to which a plain list is the faster agenda, and the rank of pairs that no piece joins.
SHORT_WORD, NEVER = 48, 1 << 60


class PieceCodec:
    """Encoder and decoder for the content of a merge-type ``.model`` file with byte fallback.

    Every word is also encoded by the sentencepiece library when it is first met;
    ``check`` compares, so a model with settings that this class lacks raises an
    error instead of giving other ids.
    """

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        everything = range(library.get_piece_size())
        names = [library.id_to_piece(i) for i in everything]
        self.byte_ids = {int(names[i][3:5], 16): i for i in everything if library.is_byte(i)}
        if len(self.byte_ids) < 256 or library.normalize("a") != f"{SPACE}a":
            raise ValueError("the vocabulary needs byte fallback and a space before every text")
        reserved = {i for i in everything if library.is_byte(i) or library.is_control(i) or library.is_unknown(i)}
        self.ids = {names[i]: i for i in everything if i not in reserved}
        order = {score: n for n, score in enumerate(sorted({library.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.urgency = {name: order[library.get_score(i)] for name, i in self.ids.items() if len(name) > 1}
        surface = {i: name.replace(SPACE, " ").encode() for name, i in self.ids.items()}
        surface |= {i: bytes([byte]) for byte, i in self.byte_ids.items()} | {library.unk_id(): " ⁇ ".encode()}
        self.surfaces = _OffsetTable([surface.get(i, b"") for i in everything])
        self.numbers = _OffsetTable([b",%d" % i for i in everything])
        self.alone = self._standing_alone()
        self.words = self._word_pattern()
        self.unchecked: dict[str, bytes] = {}
        self.known = _Memory(self._first_met)

    def _standing_alone(self) -> str:
        """ASCII characters that no longer piece holds."""
        joined = set("".join(name for name in self.ids if len(name) > 1))
        return "".join(chr(i) for i in range(128) if chr(i) not in joined)

    def _word_pattern(self) -> re.Pattern:
        """Cuts a text where no piece can join it.

        Pieces never hold a space after another character, and usually no letter beside
        another sign; ``alone`` are characters that only stand by themselves.
        """
        bare = [name.lstrip(SPACE) for name in self.ids]
        if any(SPACE in name for name in bare):
            return re.compile("(?s).+")
        # Letters that some piece joins with other signs, like a raised two, count as such signs.
        signs = set("".join(name for name in bare if re.search(r"[\W\d_]", name)))
        signs = "".join(map(re.escape, sorted(sign for sign in signs if re.match(r"[^\W\d_]", sign))))
        alone, letters = re.escape(self.alone), rf"[^\W\d_{signs}]+"
        mixed = any(re.search(letters, name) and not re.fullmatch(letters, name) for name in bare)
        runs = f"{SPACE}*[^{SPACE}{alone}]+" if mixed else rf"{SPACE}*{letters}|{SPACE}*(?:(?![{SPACE}{alone}])[\W\d_{signs}])+"
        return re.compile(f"{runs}|{SPACE}+" + (f"|[{alone}]" if alone else ""))

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, its spaces written as in the vocabulary."""
        found, ids = [], self.ids
        for symbol in self._merged_short(word) if len(word) <= SHORT_WORD else self._merged_long(word):
            found += [ids[symbol]] if symbol in ids else [self.byte_ids[byte] for byte in symbol.encode()]
        return found

    def _merged_short(self, word: str) -> list[str]:
        """Symbols left after all merges; the agenda is a list in text order, so its first minimum is due."""
        get, symbols = self.urgency.get, list(word)
        agenda = [get(pair, NEVER) for pair in map(add, word, word[1:])]
        while agenda and (due := min(agenda)) < NEVER:
            i = agenda.index(due)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = get(symbols[i - 1] + symbols[i], NEVER)
            if i < len(agenda):
                agenda[i] = get(symbols[i] + symbols[i + 1], NEVER)
        return symbols

    def _merged_long(self, word: str) -> list[str]:
        """The same with a heap of (rank, place) and links between neighbours, for words of any length."""
        get, end = self.urgency.get, len(word)
        # GONE marks symbols that were merged away, and the end.
        symbols, following, before = [*word, GONE], list(range(1, end + 2)), list(range(-1, end))
        agenda = [(rank, i) for i, pair in enumerate(map(add, word, word[1:])) if (rank := get(pair)) is not None]
        heapify(agenda)
        while agenda:
            rank, left = heappop(agenda)
            right = following[left]
            joined = symbols[left] + symbols[right]
            # A pair is out of date when one of its symbols has grown or is gone.
            if get(joined) != rank:
                continue
            symbols[left], symbols[right] = joined, GONE
            after = following[left] = following[right]
            before[after] = left
            if (rank := get(joined + symbols[after])) is not None:
                heappush(agenda, (rank, left))
            if left and (rank := get(symbols[before[left]] + joined)) is not None:
                heappush(agenda, (rank, before[left]))
        return [symbol for symbol in symbols if symbol != GONE]

    def _first_met(self, word: str) -> bytes:
        ids = self.unchecked[word] = array("i", self.merge(word)).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids (int32) of a whole text."""
        known = self.known
        return np.frombuffer(b"".join([known[word] for word in self.words.findall(self.library.normalize(text))]), np.int32)

    def check(self) -> None:
        """Compare all words met since the last check with the library, in one call."""
        # The library puts a space before every text: characters that stand alone keep it off words without one.
        edge = self.alone[:1]
        texts = [(word[1:] if word[0] == SPACE else edge + word) + edge for word in self.unchecked]
        before = len(self.library.encode(edge))
        for (word, ids), expected in zip(self.unchecked.items(), self.library.encode(texts, num_threads=1)):
            if ids != array("i", expected[0 if word[0] == SPACE else before:len(expected) - len(edge)]).tobytes():
                raise ValueError(f"the sentencepiece library encodes {word[:80]!r} differently")
        self.unchecked.clear()

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, without the space that encoding puts first."""
        return self.surfaces.joined(ids).removeprefix(b" ").decode("utf-8", "replace")

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids in decimal digits, joined by commas."""
        return self.numbers.joined(ids)[1:]


_loaded: dict[str, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """One codec for each vocabulary and Python worker."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _loaded:
        _loaded[key] = PieceCodec(model)
    return _loaded[key]


def round_trip(docs: DataFrame, model: bytes, with_ids: bool = True, digests: bool = False) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text).

    Returns doc_id and n_tokens; ``with_ids`` adds token_ids array<int> and decoded
    string, ``digests`` adds ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256.  A null text encodes like an empty one, to no tokens.  Repeated
    rows repeat in the result; other columns are ignored.  ``model`` is the content of
    the vocabulary file; it is broadcast, and its size does not depend on the documents.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(model)
    fields = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "n_tokens": "bigint"}
    fields |= {"token_ids": "array<int>", "decoded": "string"} if with_ids else {}
    fields |= {"ids_sha256": "string", "decoded_sha256": "string"} if digests else {}
    kinds = {"n_tokens": pa.int64(), "token_ids": pa.list_(pa.int32())}

    def described(codec: PieceCodec, text: str) -> dict:
        ids = codec.encode(text)
        row = {"n_tokens": len(ids), "token_ids": ids, "decoded": codec.decode(ids)}
        if digests:
            row["ids_sha256"] = hashlib.sha256(codec.decimal(ids)).hexdigest()
            row["decoded_sha256"] = hashlib.sha256(row["decoded"].encode()).hexdigest()
        return row if with_ids else {name: row[name] for name in list(fields)[1:]}

    def coded(batches):
        codec = _codec(vocabulary.value)
        for batch in batches:
            rows = [described(codec, text.as_py() or "") for text in batch.column("text")]
            codec.check()
            columns = [pa.array([row[name] for row in rows], kinds.get(name, pa.string())) for name in list(fields)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], list(fields))

    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(coded, schema)
