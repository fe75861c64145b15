"""Lines of stored files, path globs, literal grep, import names and package prefixes.

Files are rows (id, path, content); a file becomes its lines with one
``posexplode`` of the split content, numbered within the file, so order is
data and no single partition is needed.  Matching, extraction and prefix
expansion are column expressions; counting is a partially aggregated
``groupBy`` whose map-side combine absorbs hot prefixes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space stripped from import names: space, tab, LF, CR, form feed, vertical tab.
WHITESPACE = "[ \\t\\n\\r\\f\\x0B]"


def glob_regex(glob: str) -> str:
    """Anchored regular expression of a path glob.

    ``*`` matches within one path segment, ``**`` any number of segments,
    ``?`` one character other than ``/``; matching is case-sensitive.
    """
    out, i = [], 0
    while i < len(glob):
        if glob.startswith("**/", i):
            out.append("(?:[^/]*/)*")
            i += 3
        elif glob.startswith("**", i):
            out.append(".*")
            i += 2
        elif glob[i] == "*":
            out.append("[^/]*")
            i += 1
        elif glob[i] == "?":
            out.append("[^/]")
            i += 1
        else:
            out.append(re.escape(glob[i]))
            i += 1
    return "^" + "".join(out) + "$"


def matching_files(files: DataFrame, glob: str, path: str = "path") -> DataFrame:
    if glob == "**":
        return files
    return files.filter(F.col(path).rlike(glob_regex(glob)))


def file_lines(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ("file_id", "path")) -> DataFrame:
    """One row per line: split at LF, one trailing CR removed, no empty piece after a final newline.

    line_no counts from 1 within each file; an empty file gives no row.
    """
    pieces = files.select(*keep, F.split(F.col(content), "\n", -1).alias("_pieces"))
    exploded = pieces.select(*keep, F.size("_pieces").alias("_n"),
                             F.posexplode("_pieces").alias("_pos", "_piece"))
    last_empty = (F.col("_pos") == F.col("_n") - 1) & (F.col("_piece") == "")
    return exploded.filter(~last_empty).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("_piece"), r"\r\z", "").alias("line"),
    )


def starts_with(line: Column, term: str) -> Column:
    """Case-sensitive, untrimmed literal prefix test; an empty term keeps every line."""
    if term == "":
        return F.lit(True)
    return line.startswith(term)


def contains(line: Column, term: str) -> Column:
    """Case-sensitive literal substring test."""
    return line.contains(term)


def strip(text: Column) -> Column:
    return F.regexp_replace(text, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def import_name(line: Column, keyword: str = "import") -> Column:
    """Stripped text between the keyword and the next ';', NULL when there is none or nothing between.

    The caller keeps only lines that start with the keyword.
    """
    s = len(keyword) + 1
    e = F.locate(";", line, s)
    return F.when((e > F.lit(s)), strip(F.substring(line, F.lit(s), e - F.lit(s))))


def extract_imports(lines: DataFrame, keyword: str = "import") -> DataFrame:
    """Imported names of the lines that start with the keyword."""
    hits = lines.filter(starts_with(F.col("line"), keyword))
    return hits.withColumn("name", import_name(F.col("line"), keyword)).filter(F.col("name").isNotNull())


def prefixes(name: Column) -> Column:
    """The text before each '.' plus the whole name; only the name when it starts with '.'."""
    dots = F.length(name) - F.length(F.regexp_replace(name, "\\.", ""))
    before = F.transform(F.sequence(F.lit(1), F.greatest(dots, F.lit(1))),
                         lambda i: F.call_function("substring_index", name, F.lit("."), i))
    expanded = F.when(dots > 0, F.concat(before, F.array(name))).otherwise(F.array(name))
    return F.when(name.startswith("."), F.array(name)).otherwise(expanded)


def explode_prefixes(names: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    return names.select(*keep, F.explode(prefixes(F.col("name"))).alias("prefix"))


def count_prefixes(prefix_rows: DataFrame) -> DataFrame:
    """prefix, n: rows per distinct prefix (partial aggregation, then one shuffle)."""
    return prefix_rows.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))


def ranked_order() -> list[Column]:
    return [F.col("n").desc(), F.col("prefix").asc()]
