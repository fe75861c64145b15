"""Benchmark items inside training documents, found with spelling errors.

An item that occurs with at most k edits leaves at least one of any k + 1 pieces of
it untouched.  One Aho-Corasick pass finds every exact piece, and the text around a
hit is compared with the whole item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from prepkit.llm.storage import stored

# Edits allowed for each character of an item.
ERROR_SHARE = 0.08
# Shorter items are searched without edits, between word boundaries, and only if they have so many words:
# a document can hold fewer by chance.
LEAST_CHARACTERS, LEAST_WORDS = 32, 3
# Characters of scripts without blanks between words: Thai, Lao, Burmese, Khmer, kana and Han.  Two count as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
WORD = rf"[{UNSPACED}]{{2}}|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+"
JOINED = re.compile(rf"[^\W{UNSPACED}]{{2}}")
# Items are searched in blocks of at most about so many characters, each its own broadcast and scan.
# A worker's search structures take about 50 bytes for each.
BLOCK_CHARACTERS = 4_000_000


def folded(text: str) -> str:
    """Lower case with one character for each character of ``text``, white space as blanks."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.translate(_BLANKS)


_BLANKS = {ord(c): " " for c in "\t\n\v\f\r\x85\xa0  　"}


class Pattern:
    """One item: its error budget, its pieces, and its character masks for bit-parallel comparison."""

    def __init__(self, item_id, text: str, error_share: float, least_characters: int):
        self.item_id, self.text = item_id, text
        self.is_short = len(text) < least_characters
        self.budget = 0 if self.is_short else int(len(text) * error_share)
        self.masks: dict[str, int] = defaultdict(int)
        for i, character in enumerate(text):
            self.masks[character] |= 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        """(offset, piece): budget + 1 pieces of nearly equal length that make up the item."""
        n = self.budget + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def best_end(self, window: str) -> tuple[int, int]:
        """(distance, end) of the substring of ``window`` nearest to the item; the first of equals."""
        size, masks = len(self.text), self.masks
        full, top = (1 << size) - 1, 1 << (size - 1)
        rises, falls, distance, best = full, 0, size, (size, 0)
        for end, character in enumerate(window, 1):
            equal = masks.get(character, 0)
            vertical = equal | falls
            horizontal = (((equal & rises) + rises) ^ rises) | equal
            up, down = falls | ~(horizontal | rises) & full, rises & horizontal
            if up & top:
                distance += 1
            elif down & top:
                distance -= 1
                if distance < best[0]:
                    best = distance, end
            up, down = up << 1 & full, down << 1 & full
            rises, falls = down | ~(vertical | up) & full, up & vertical
        return best


class Matcher:
    """Finds all items of one block in a text."""

    def __init__(self, items, error_share: float, least_characters: int = LEAST_CHARACTERS):
        folds = [(item_id, folded(text if len(text) >= least_characters else text.strip())) for item_id, text in items]
        self.patterns = [Pattern(item_id, text, error_share, least_characters) for item_id, text in folds]
        self.backwards = [Pattern(item_id, text[::-1], error_share, least_characters) for item_id, text in folds]
        places = defaultdict(list)
        for i, pattern in enumerate(self.patterns):
            for offset, piece in pattern.pieces():
                places[piece].append((i, offset + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple]:
        """(item_id, start, end, distance) of every occurrence within its budget, in code points."""
        if not text or not self.patterns:
            return []
        text = folded(text)
        found, covered, tried = [], defaultdict(int), set()
        for last, places in self.automaton.iter(text):
            for i, end_in_item in places:
                start = last + 1 - end_in_item
                pattern = self.patterns[i]
                # Missing characters before the piece put its start up to a budget too early.
                if start + pattern.budget < covered[i] or (i, start) in tried:
                    continue
                tried.add((i, start))
                if pattern.is_short and any(JOINED.fullmatch(text[max(0, at - 1):at + 1]) for at in (start, last + 1)):
                    continue
                first = max(0, start - pattern.budget, covered[i])
                window = text[first:start + len(pattern.text) + pattern.budget]
                distance, end = pattern.best_end(window)
                if distance <= pattern.budget:
                    length = self.backwards[i].best_end(window[:end][::-1])[1]
                    found.append((pattern.item_id, first + end - length, first + end, distance))
                    covered[i] = first + end
        return found


def _is_searched(least_characters: int, least_words: int):
    text = F.col("text").cast("string")
    return (F.trim(text) != "") & ((F.length(text) >= least_characters) | (F.regexp_count(text, F.lit(WORD)) >= least_words))


def items_left_out(items: DataFrame, least_characters: int = LEAST_CHARACTERS, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``items`` that a search with these limits ignores: null and blank texts, and those with too few words."""
    return items.filter(~F.coalesce(_is_searched(least_characters, least_words), F.lit(False)))


def _blocks(items: DataFrame, least_characters: int, least_words: int) -> list[DataFrame]:
    """(item_id, text) of all items to search for, in blocks that are each small enough to broadcast."""
    searched = items.filter(_is_searched(least_characters, least_words)).select("item_id", F.col("text").cast("string").alias("text")).distinct()
    n = ceil((searched.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARACTERS)
    part = F.pmod(F.xxhash64("text"), F.lit(max(1, n)))
    return [searched.filter(part == i).orderBy("item_id", "text") for i in range(n)]


def find_items(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE, least_characters: int = LEAST_CHARACTERS, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, item_id, start, end, distance): every occurrence of a benchmark item in a document.

    ``docs`` has doc_id and text, ``items`` item_id and text.  An occurrence differs
    by at most ``error_share`` edits for each character of the item; case and the kind
    of white space don't count.  Items under ``least_characters`` must occur as they are
    and as whole words, and are ignored if they have fewer than ``least_words`` words; with
    0 words all are searched for.  ``items_left_out`` lists what is ignored.  Null texts
    hold nothing, repeated rows repeat in the result.

    A benchmark of many blocks is searched for block by block, each result stored before the next block is loaded.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, "
              "start bigint, end bigint, distance int")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    result = docs.sparkSession.createDataFrame([], schema)
    fields = to_arrow_schema(result.schema)
    blocks = _blocks(items, least_characters, least_words)
    for block in blocks:
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in block.collect()])

        def located(batches, shared=shared):
            matcher = Matcher(shared.value, error_share, least_characters)
            for batch in batches:
                rows = [(doc_id.as_py(), *found) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                        for found in matcher.find(text.as_py())]
                yield pa.RecordBatch.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)

        found = docs.mapInArrow(located, schema)
        if len(blocks) > 1:
            found = stored(found, "benchmark-items")
            shared.unpersist()
        result = result.unionByName(found)
    return result


def without_items(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE, least_characters: int = LEAST_CHARACTERS, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; all columns stay, and no row is moved.

    The limits are those of ``find_items``, and so is the treatment of odd rows.
    """
    blocks = _blocks(items, least_characters, least_words)
    for block in blocks:
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in block.collect()])
        docs = docs.filter(_holds_none(shared, error_share, least_characters)(F.col("text").cast("string")))
        if len(blocks) > 1:
            docs = stored(docs, "clean-documents")
            shared.unpersist()
    return docs


def _holds_none(block, error_share: float, least_characters: int):
    """Arrow function of a text: whether it holds no item of the broadcast ``block``."""

    @F.arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(block.value, error_share, least_characters)
        for texts in batches:
            yield pa.array([not matcher.find(text.as_py()) for text in texts], pa.bool_())

    return is_clean
