"""Licence texts and notices in documents, by digest of their canonical form.

Case, punctuation, copyright lines and equivalent spellings don't change a licence, so
they are normalised away before hashing.  A whole document, paragraph or line whose
digest is that of a known licence is a match; all of it runs as one join on digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.licence_texts import DIGESTS, NAMES, TEXTS, TITLES

# Words that follow "copyright" inside a licence, where a line may happen to begin with it.
TERMS = (r"(licen[cs]e|notice|holders?|owners?|laws?|interest|statement|disclaimer|permission|"
         r"on|and|or|in|treaty|status|resulting|doctrine|to)")
COPYRIGHT_LINES = rf"(?im)^[\s*#/;-]*(copyright\b(?!\s+{TERMS}\b|[,.;])|\(c\)|©|all rights reserved).*$"
# Patterns over lower-case words, and what they are replaced by.
EQUIVALENTS = [
    (r"\bhttps\b", "http"),
    (r"\blicence", "license"),
    (r"\bsub license", "sublicense"),
    (r"\bnon commercial", "noncommercial"),
    (r"\b(v|ver|version) ?(?=\d)", ""),
    (r"\b(the|a|an) ", ""),
    (r"^(this|these) \w+ (is|are) ", ""),
    (r"^(released|distributed|published|made available|available|provided) under ", "licensed under "),
    (r"^(licensed under .*?) (license|public license)$", "$1"),
    (r"^(licensed under .*?) license (?=\d)", "$1 "),
]
# Every spelling of a text or notice listed in this package holds one of these; other text need not be normalised.
MARKERS = ("licen", "under", "permission", "redistribution")


def canonical(text: Column) -> Column:
    """Lower-case words of a licence without copyright lines, in one spelling."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINES, " ")), r"[^\p{L}\p{N}]+", " "))
    for pattern, spelling in EQUIVALENTS:
        words = F.regexp_replace(words, pattern, spelling)
    return words


def _digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """(digest, licence): full texts with and without title, and the notice "licensed under" with each name of a licence."""
    notices = [(licence, f"Licensed under {name}") for licence, names in NAMES.items() for name in names]
    titled = [(licence, f"{title}\n\n{TEXTS[licence]}") for licence, titles in TITLES.items() for title in titles]
    rows = spark.createDataFrame([*TEXTS.items(), *titled, *notices], "licence string, known string")
    long = spark.createDataFrame([(digest, licence) for licence, digests in DIGESTS.items() for digest in digests], "digest string, licence string")
    return rows.select(_digest(F.col("known")).alias("digest"), "licence").unionByName(long).distinct()


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, licence, scope, place): licences that make up a whole text, paragraph or line of ``docs``.

    ``scope`` is text, paragraph or line, ``place`` counts paragraphs or lines from 0; a
    text of one paragraph or line is reported at the widest scope only.  ``known``
    (digest, licence) defaults to the licences listed in this package.  Null and empty
    texts hold none; repeated rows repeat in the result; other columns are ignored.
    """
    marked = "true" if known is not None else " OR ".join(f"contains(lower({{0}}), '{marker}')" for marker in MARKERS)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter(marked.format("text"))
    paragraphs = r"split(trim(BOTH '\n' FROM text), '\n[ \t\r]*\n\s*')"
    units = texts.select("doc_id", F.expr(f"""inline(concat(
        array(struct('text' AS scope, 0 AS place, text AS unit)),
        IF(size({paragraphs}) > 1, transform({paragraphs}, (p, i) -> struct('paragraph' AS scope, i AS place, p AS unit)), array()),
        IF(contains(trim(BOTH '\n' FROM text), '\n'), transform(split(text, '\n'), (l, i) -> struct('line' AS scope, i AS place, l AS unit)), array())))"""))
    digests = units.filter(marked.format("unit")).select("doc_id", "scope", "place", _digest(F.col("unit")).alias("digest"))
    return digests.join(known or known_licences(docs.sparkSession), "digest").select("doc_id", "licence", "scope", "place")
