"""Source-text queries agree with their expected-result SQL."""

from __future__ import annotations

import pytest

from prepkit.plans import code as q
from prepkit.plans import code_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (q.read_text_lines, sql.FILE_LINES_SQL),
    (q.grep_prefix, sql.PREFIX_LINES_SQL),
    (q.grep_contains, sql.CONTAINING_LINES_SQL),
    (q.grep_files, sql.JAVA_IMPORT_LINES_SQL),
    (q.extract_imports, sql.IMPORT_NAMES_SQL),
    (q.explode_prefixes, sql.IMPORT_PREFIXES_SQL),
    (q.package_use_counts, sql.PREFIX_COUNTS_SQL),
    (q.top_k, sql.TOP_PREFIXES_SQL),
    (q.popular_packages, sql.POPULAR_PACKAGES_SQL),
    (q.write_text, sql.PREFIX_COUNT_LINES_SQL),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, expected_sql):
    assert assert_same(query(spark, sf001), duck(sf001), expected_sql) > 0


def test_grep_files_single_file_round_trip(spark, sf001, tmp_path):
    import os

    out = str(tmp_path / "grep")
    kept = q.grep_files(spark, sf001, output=out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as f:
        written = f.read().split("\n")[:-1]
    assert written == [r["line"] for r in kept.orderBy("file_id", "line_no").collect()]


def test_write_text_round_trip(spark, sf001):
    back = q.write_text(spark, sf001).orderBy("line_no").collect()
    counts = {r["prefix"]: r["n"] for r in q.package_use_counts(spark, sf001).collect()}
    parsed = {line.rsplit(",", 1)[0]: int(line.rsplit(",", 1)[1]) for line in (r["line"] for r in back)}
    assert parsed == counts and [r["line_no"] for r in back] == list(range(1, len(back) + 1))
