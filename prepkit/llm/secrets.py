"""Secrets in text: known forms by pattern, and unknown ones by how random they look.

First-order character Markov models tell them apart: some learned from random strings,
one for each alphabet that keys are written in, and two from ordinary ones, the text at
hand and long identifiers.  A long run is reported when the best random model explains it
far better than the best ordinary one.
"""

from __future__ import annotations

import random
import re
from functools import cache
from importlib import import_module
from inspect import getdoc

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# What every assignment contains, in lower case: texts without any are not searched for one.
ASSIGNMENT_HINTS = ("passw", "secret", "token", "api")
# Runs that can hold an access key, hexadecimal digits or an unknown secret.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Least length of an assigned value, an access key and hexadecimal digits.
LEAST_VALUE, LEAST_ACCESS_KEY, LEAST_HEX = 6, 20, 24
KINDS = ("assign", "access", "hex", "random")

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Code of each byte: 0 is everything between identifiers.
CODES = np.zeros(256, np.int64)
CODES[list(SYMBOLS.encode())] = range(1, len(SYMBOLS) + 1)
STATES = len(SYMBOLS) + 1
# Weight, in transitions, of a character's overall share where it rarely follows another.
BACKOFF = 10
# Alphabets of random strings.  Long numbers are ordinary.
LETTERS = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"
ALPHABETS = (SYMBOLS, LETTERS + LETTERS.upper() + DIGITS, LETTERS + LETTERS.upper(), LETTERS + DIGITS, LETTERS.upper() + DIGITS, LETTERS, LETTERS.upper(), "abcdef" + DIGITS)
# Labelled strings for each model, and their length or number of words.
SAMPLE_STRINGS, RANDOM_LENGTH, IDENTIFIER_WORDS = 4_000, 40, (2, 7)
# Modules whose names and descriptions supply the words of ordinary identifiers.
WORD_MODULES = ("argparse", "ast", "asyncio", "calendar", "collections", "concurrent.futures", "configparser", "csv", "datetime", "decimal", "difflib", "email.message",
                "functools", "http.client", "http.server", "inspect", "io", "json", "logging.handlers", "mailbox", "optparse", "os", "pathlib", "pickle", "shutil",
                "smtplib", "socket", "statistics", "string", "subprocess", "tarfile", "tempfile", "threading", "typing", "unittest.mock", "urllib.request", "xml.dom.minidom", "zipfile")
# Prior odds that a long run is ordinary.
ORDINARY_ODDS = 1e8


@cache
def identifier_words() -> tuple[str, ...]:
    """Words of names and descriptions in Python's standard library, repeats included."""
    found = []
    for module in map(import_module, WORD_MODULES):
        for name, value in sorted(vars(module).items()):
            members = [name, *(vars(value) if isinstance(value, type) else ())]
            found += re.findall("[A-Z]?[a-z]{2,}", " ".join(members)) + re.findall("[A-Za-z]{2,}", getdoc(value) or "")
    return tuple(word.lower() for word in found)


def ordinary_identifiers(count: int, seed: int = 1) -> list[str]:
    """Names, constants, paths and links made of ordinary words."""
    rng, words = random.Random(seed), identifier_words()
    styles = (
        lambda w: w[0] + "".join(map(str.title, w[1:])), lambda w: "".join(map(str.title, w)), "_".join, lambda w: "_".join(w).upper(), "-".join,
        lambda w: "/" + "/".join(w), lambda w: "/".join(w[:-1]) + "/" + w[-1].title(), lambda w: "/" + "-".join(w[:3]) + "/" + "_".join(w[3:]),
    )
    return [rng.choice(styles)(rng.choices(words, k=rng.randint(*IDENTIFIER_WORDS))) + rng.choice(("", "", "", str(rng.randint(0, 2050)))) for _ in range(count)]


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of assigned secrets, access keys and long hexadecimal digits, in code points."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGNMENT_HINTS):
        found += [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    for run in LONG_RUN.finditer(text):
        for pattern, least, kind in ((ACCESS_KEY, LEAST_ACCESS_KEY, "access"), (HEX, LEAST_HEX, "hex")):
            found += [(*m.span(), kind) for m in pattern.finditer(text, *run.span()) if m.end() - m.start() >= least]
    return _ordered(found)


def _ordered(spans):
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _transitions(text: str) -> np.ndarray:
    """Counts of (character, next character) pairs, as one flat array."""
    codes = CODES[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    return np.bincount(codes[:-1] * STATES + codes[1:], minlength=STATES * STATES)


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each next character after each character, from flat counts of pairs."""
    counts = counts.reshape(STATES, STATES)[:, 1:].astype(float)
    single = counts.sum(axis=0) + 0.5
    counts = counts + BACKOFF * single / single.sum()
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def fit(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of character transitions in random and in ordinary strings: (model, character, next character) each.

    All text of ``docs`` (text) is an ordinary sample, but for what the patterns find and
    for long runs with letters, which can be secrets of unknown form.
    """

    def counted(batches):
        totals = np.zeros(STATES * STATES, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                unclear = " ".join(run[0] for run in LONG_RUN.finditer(text) if any(c.isalpha() for c in run[0]))
                totals += np.maximum(_transitions(f" {text} ") - _transitions(f" {unclear} "), 0)
        pairs = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"pair": pairs, "n": totals[pairs]})

    sums = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(counted, "pair bigint, n bigint")
            .groupBy("pair").agg(F.sum("n").alias("n")).collect())
    text = np.zeros(STATES * STATES)
    for row in sums:
        text[row.pair] = row.n
    rng = random.Random(1)
    keys = [" ".join("".join(rng.choices(alphabet, k=RANDOM_LENGTH)) for _ in range(SAMPLE_STRINGS)) for alphabet in ALPHABETS]
    names = " ".join(ordinary_identifiers(SAMPLE_STRINGS * len(ALPHABETS)))
    return np.array([_log_shares(_transitions(sample)) for sample in keys]), np.array([_log_shares(text), _log_shares(_transitions(names))])


def looks_random(run: str, models: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether the random models explain a run so much better that it is no ordinary one."""
    codes = CODES[np.frombuffer(run.encode(), np.uint8)]
    keys, ordinary = (model[:, codes[:-1], codes[1:] - 1].sum(axis=1).max() for model in models)
    return keys - ordinary > np.log(ORDINARY_ODDS)


def random_spans(text: str, known: list[tuple[int, int, str]], models: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, str]]:
    """Long runs outside ``known`` spans that look random, whatever characters they hold."""
    found = []
    for run in LONG_RUN.finditer(text):
        start, end = run.span()
        if not any(a < end and start < b for a, b, _ in known) and looks_random(run[0], models):
            found.append((start, end, "random"))
    return found


def scan(docs: DataFrame, models: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, known, spans) of every row of ``docs`` (doc_id, text).

    Both are arrays of (start, end, kind) in order of start, then kind: ``known``
    holds what the patterns find, ``spans`` adds what the models find.  A null text
    has none; repeated rows repeat in the result; other columns are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scanned(batches):
        for batch in batches:
            both = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = known_spans(text)
                both.append((known, _ordered(known + random_spans(text, known, models))))
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row[i]] for row in both], pa.list_(span)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "known", "spans"])

    kind = "array<struct<start: bigint, end: bigint, kind: string>>"
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(scanned, f"doc_id {ids}, known {kind}, spans {kind}")
