"""Line dedup, shards, licences, benchmark items and neighbours against plain Python versions."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepkit.llm import decontamination, jobs, licences, line_dedup, neighbours, sharding

LICENCE_FILES = Path("/usr/share/common-licenses")


def plain_line_dedup(rows):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        filled = [(i, line.strip(" \t\r")) for i, line in enumerate(lines) if line.strip(" \t\r")]
        cut = set()
        for window in zip(filled, filled[1:], filled[2:]):
            key = tuple(line for _, line in window)
            if key in seen:
                cut |= set(range(window[0][0], window[2][0] + 1))
            seen.add(key)
        result[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in cut)
    return result


def test_line_dedup_matches_plain_version(documents):
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choices(["a", "b", " a", "c d", "", " "], k=rng.randint(0, 14)))) for i in range(60)]
    docs = documents(rows).withColumn("row", F.lit(1)).withColumn("text_hash", F.lit("clash")).withColumn("removed_lines", F.lit("clash"))
    got = line_dedup.without_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == plain_line_dedup(rows)
    assert len(got[0]) == len(docs.columns) and sum(r.removed_lines for r in got) > 0


def test_line_dedup_of_odd_rows(documents):
    three, long = "x\ny\nz", "\n".join(map(str, range(30_000)))
    rows = [(1, three), (1, three), (2, f"new\n{three}\nend"), (None, three), (3, None), (4, ""), (5, long), (6, long), (7, "x\nx\nx\nx\nx")]
    got = Counter((r.doc_id, r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(documents(rows)).collect())
    assert got == Counter([(1, three, 0), (1, three, 0), (2, "new\nend", 3), (None, three, 0), (3, None, 0), (4, "", 0), (5, long, 0), (6, "", 30_000), (7, "x", 4)])
    assert line_dedup.without_repeated_lines(documents(["x"]).filter("false")).count() == 0


def test_line_dedup_of_passages_on_one_or_two_lines(documents):
    one, two = "many words " * 12, "many words " * 6 + "\n\n" + "more words " * 6
    rows = [(1, one), (2, f" {one}"), (3, two), (4, two), (5, "short"), (6, "short"), (7, one + "end")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert got == {i: (text, 0) for i, text in rows} | {2: ("", 1), 4: ("", 3)}
    every = line_dedup.without_repeated_lines(documents(rows).withColumn("a.b", F.lit(1)), least_characters=0)
    assert {r.doc_id: r.text for r in every.collect()} == {i: text for i, text in rows} | {2: "", 4: "", 6: ""} and "a.b" in every.columns


def test_shards_are_balanced_and_gapless(documents):
    rows = [(i, "é" * (i % 7)) for i in range(503)] + [(None, None), (None, None), (7, "again")]
    got = sharding.assign_shards(documents(rows).withColumn("cell", F.lit(1)).withColumn("shard", F.lit(1)), 16).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) and set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert all((r.size, r.text_crc32) == (2 * (r.doc_id % 7) + 1, zlib.crc32("é".encode() * (r.doc_id % 7))) for r in got if r.doc_id not in (None, 7))
    assert sharding.assign_shards(documents(["x"]).filter("false"), 16).count() == 0


def test_rows_without_id_spread_over_cells(documents, monkeypatch):
    seen, plan = {}, sharding.plan
    monkeypatch.setattr(sharding, "plan", lambda counts, *rest: seen.update(counts) or plan(counts, *rest))
    got = sharding.assign_shards(documents([(None, f"text {i}") for i in range(200)] + [(7, f"text {i}") for i in range(200)]), 16).collect()
    assert len(got) == sum(seen.values()) == 400 and max(seen.values()) <= 4


def test_one_more_shard_moves_few_keys():
    counts = {cell: 3 for cell in range(0, 1 << 16, 16)}
    total = sum(counts.values())

    def owners(shards):
        return {(cell, i): shard for cell, first, past, shard, _ in sharding.plan(counts, shards, slack=0.25) for i in range(first, past)}

    before, after = owners(16), owners(17)
    assert max(Counter(before.values()).values()) <= 1.25 * total / 16 + 1
    assert sum(before[k] != after[k] for k in before) < 0.25 * total


def test_licences_in_other_spellings(documents):
    text = licences.TEXTS["MIT"]
    rows = [(1, "MIT Licence\n\nCopyright (c) 2020 Somebody"), (2, "Copyright (c) 2020 Somebody\n\n" + text.upper().replace(",", " ,")), (3, text[:-20]),
            (4, "words\nThis work is licensed under the GNU General Public Licence, version 3.\nwords"), (4, "Released under the MIT License."),
            (5, None), (6, ""), (7, f"intro\n\n{licences.TEXTS['0BSD'].split(chr(10) * 2)[0]}"), (None, "licensed under Apache License 2.0!"),
            (8, "Licensed under CC BY-NC 4.0."), (9, "word " * 200_000 + "license")]
    got = {(r.doc_id, r.licence, r.scope, r.place) for r in licences.find_licences(documents(rows).withColumn("digest", F.lit(1))).collect()}
    assert got == {(2, "MIT", "text", 0), (4, "GPL-3.0-only", "line", 1), (4, "MIT", "text", 0), (None, "Apache-2.0", "text", 0), (8, "CC-BY-NC-4.0", "text", 0)}
    assert all(any(marker in known.lower() for marker in licences.MARKERS) for known in licences.TEXTS.values())
    assert licences.find_licences(documents(["x"]).filter("false")).count() == 0


def test_licence_notices_with_every_verb_and_name(documents):
    verbs = ["Licensed", "Released", "Distributed", "Published", "Made available", "Available", "This work is provided"]
    notices = [(f"{verb}{blank}under {name}.", licence) for verb, blank in zip(verbs, " \t " * 3) for licence, names in licences.NAMES.items() for name in names]
    found = licences.find_licences(documents([text for text, _ in notices])).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, licence) for i, (_, licence) in enumerate(notices)]


def test_licence_files_with_titles(documents):
    texts = licences.TEXTS
    rows = [f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{texts['MIT']}\n", f"The MIT License (MIT)\n\n{texts['MIT'].replace(' OR COPYRIGHT', ' OR' + chr(10) + 'COPYRIGHT')}",
            f"ISC License\n\nCopyright 2020, Somebody\n\n{texts['ISC']}", f"BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n{texts['BSD-3-Clause']}"]
    found = licences.find_licences(documents(rows)).filter("scope = 'text'").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(0, "MIT"), (1, "MIT"), (2, "ISC"), (3, "BSD-3-Clause")]


@pytest.mark.skipif(not LICENCE_FILES.is_dir(), reason="this system has no folder of licence texts")
def test_long_licence_files(documents):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = [(LICENCE_FILES / name).read_text(encoding="utf-8") for name in files]
    end = "END OF TERMS AND CONDITIONS"
    docs = documents([*texts, texts[0].split(end)[0] + end])
    found = licences.find_licences(docs).filter("scope = 'text'").collect()
    assert [r.licence for r in sorted(found, key=lambda r: r.doc_id)] == [*files.values(), "Apache-2.0"]


def test_licences_of_a_table_of_ones_own(documents):
    docs = documents(["Do as you like!", "Do as I like!"])
    known = docs.filter("doc_id = 0").select(F.sha2(licences.canonical(F.col("text")), 256).alias("digest"), F.lit("own").alias("licence"))
    assert [(r.doc_id, r.licence) for r in licences.find_licences(docs, known).collect()] == [(0, "own")]


def edit_distance_anywhere(item, text):
    """Least edits between ``item`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for a in item:
        new = [row[0] + 1]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_benchmark_items_with_edits(documents, spark):
    rng = random.Random(8)
    items = [(i, "".join(rng.choices("abcdefgh ", k=rng.randint(40, 120)))) for i in range(12)] + [(90, None), (91, ""), (92, "short")]
    rows = []
    for i in range(120):
        text = list(items[i % 12][1])
        for _ in range(i // 12):
            text[rng.randrange(len(text))] = rng.choice(["", "x", "A", "zz"])
        rows.append((i, "".join(rng.choices("abcdefgh ", k=60)) + "".join(text) + "".join(rng.choices("abcdefgh ", k=60))))
    docs, table = documents([*rows, (500, None), (501, "")]).withColumn("item_id", F.lit("clash")), spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontamination.find_items(docs, table).collect()}
    plain = {(d, i, edit_distance_anywhere(item, text.lower())) for d, text in rows for i, item in items[:12]}
    expected = {(d, i, n) for d, i, n in plain if n <= int(len(dict(items)[i]) * decontamination.ERROR_SHARE)}
    assert {f[:2] for f in found} == {e[:2] for e in expected} and len(expected) > 40
    kept = decontamination.without_items(docs, table)
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in rows} - {e[0] for e in expected} | {500, 501} and kept.columns == docs.columns
    assert decontamination.find_items(docs, table.filter("false")).count() == 0


def test_benchmark_items_without_their_first_characters(documents, spark):
    item = "The quick brown fox jumps over the lazy dog, and then it sleeps under the old oak until noon."
    rows = [item[1:], item[4:], item + item[2:], item[5:] + item[5:] + " end", item[9:]]
    docs, table = documents(rows), spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = sorted((r.doc_id, r.start, r.end, r.distance) for r in decontamination.find_items(docs, table).collect())
    n = len(item)
    assert found == [(0, 0, n - 1, 1), (1, 0, n - 4, 4), (2, 0, n, 0), (2, n, 2 * n - 2, 2), (3, 0, n - 5, 5), (3, n - 5, 2 * n - 10, 5)]
    assert [r.doc_id for r in decontamination.without_items(docs, table).collect()] == [4]


def test_short_benchmark_items_as_whole_words(documents, spark):
    items = spark.createDataFrame([(1, "Who was Plato?"), (2, "is it so"), (3, "Plato"), (4, "谁是柏拉图吗"), (5, "\u4f60\u597d")], "item_id bigint, text string")
    docs = documents(["who was\tplato? A thinker. Who was Plato?", "this it so", "is it sound", "Is it so", "who was plate? Plato", "请问谁是柏拉图吗？是", "\u4f60\u597d"])
    found = sorted((r.doc_id, r.item_id, r.start, r.end, r.distance) for r in decontamination.find_items(docs, items).collect())
    assert found == [(0, 1, 0, 14, 0), (0, 1, 26, 40, 0), (3, 2, 0, 8, 0), (5, 4, 2, 8, 0)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, items).collect()) == [1, 2, 4, 6]
    left_out = decontamination.items_left_out(items.unionByName(spark.createDataFrame([(6, None), (7, " ")], "item_id bigint, text string")))
    assert sorted(r.item_id for r in left_out.collect()) == [3, 5, 6, 7]
    every = decontamination.find_items(docs, items, least_words=0).select("doc_id", "item_id").distinct().collect()
    assert sorted(map(tuple, every)) == [(0, 1), (0, 3), (3, 2), (4, 3), (5, 4), (6, 5)]


def test_a_benchmark_in_many_blocks(documents, spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 60)
    texts = [f"Question number {i}: how many apples did the gardener number {i * 7} pick before noon?" for i in range(6)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")
    docs = documents([f"Intro. {text} End." for text in texts] + ["nothing of that kind", None])
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).filter("distance = 0").collect()) == [(i, i) for i in range(6)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, items).collect()) == [6, 7]


def test_neighbours_recall_and_order(spark, sf001):
    table = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    ids, matrix = np.array(list(table)), np.array(list(table.values()))
    got = {}
    for r in jobs.search_embeddings(spark, sf001).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    met = 0
    for query, found in got.items():
        distance = np.sqrt(((matrix - table[query]) ** 2).sum(axis=1))
        nearest = [int(ids[i]) for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        met += len(set(nearest) & {i for i, _ in found})
        assert len(found) == 10 and found == sorted(found, key=lambda f: (f[1], f[0]))
    assert set(got) == {i for i in table if i % 100 == 0} and met / 10 / len(got) >= 0.9


def test_neighbours_of_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 8)
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(40)] + [(i, rng.normal(size=3).tolist()) for i in range(40, 90)]
    rows += [(100, None), (200, [0.0, 0.0, 0.0]), (300, [1.0, None, 2.0]), (400, [float("nan"), 1.0, 1.0]), (500, [1.0, 1.0]), (None, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("query", F.lit(1))
    got = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, confidence=0.999999).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 20] == list(range(10))
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == list(range(1, 11))
    points = {i: np.array(v, np.float32).astype(float) for i, v in rows[:90]}
    order = sorted((float(np.linalg.norm(points[i] - points[60])), i) for i in points if i != 60)[:10]
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 60] == [i for _, i in order]
    assert {r.query_id for r in got} == {0, 20, 40, 60, 80}
    repeated = neighbours.nearest(vectors.unionByName(vectors), F.col("vec_id") % 20 == 0, confidence=0.999999).collect()
    assert sorted(map(tuple, repeated)) == sorted(map(tuple, got))
    short = vectors.unionByName(spark.createDataFrame([(520, [1.0, 4.0]), (521, [1.0, 2.0])], "vec_id bigint, embedding array<float>").withColumn("query", F.lit(1)))
    lengths = neighbours.nearest(short, F.col("vec_id") % 20 == 0, confidence=0.999999).filter("query_id >= 500").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in lengths] == [(500, 1, 521, 1.0), (500, 2, 520, 3.0), (520, 1, 521, 2.0), (520, 2, 500, 3.0)]
    few = neighbours.nearest(vectors.filter("vec_id IN (40, 41, 42)"), F.col("vec_id") == 40).collect()
    assert len(few) == 2 and neighbours.nearest(vectors.filter("false"), F.col("vec_id") == 1).count() == 0
