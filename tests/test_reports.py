"""Request drift, held-out line scores and the folder search against plain Python versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from prepkit.plans import code, features, sequences

NUMBERS = ["pickuplon", "pickuplat", "dropofflon", "dropofflat", "passengers"]


def test_request_drift_counts_every_instance(spark, sf001):
    train = features.split_feature_rows(spark, sf001).filter("split = 'train'").select(*NUMBERS, "hourofday", "dayofweek").collect()
    known = {name: sorted({row[name] for row in train}) for name in [*NUMBERS, "dayofweek", "hourofday"]}
    want = {name: [0, 0, 0] for name in [*NUMBERS, "dayofweek", "hourofday"]}
    for (body,) in spark.read.parquet(f"{sf001}/fare_requests.parquet").select("body").collect():
        try:
            instances = json.loads(body).get("instances") or []
        except ValueError:
            continue
        for instance in instances:
            for name, counts in want.items():
                value, kind = instance.get(name), str if name == "dayofweek" else int if name == "hourofday" else (int, float)
                counts[0] += 1
                counts[1] += not isinstance(value, kind)
                seen = known[name]
                if isinstance(value, kind):
                    counts[2] += value not in seen if name == "dayofweek" else not seen[0] <= value <= seen[-1]
    got = {r["feature"]: [r["instances"], r["missing"], r["outside"]] for r in features.request_drift_report(spark, sf001).collect()}
    assert got == want and got["dayofweek"][2] > 0 and got["passengers"][1] > 0


def test_held_out_lines_match_plain_ranking(spark, sf0001, tmp_path):
    out = str(tmp_path / "scores")
    got = {(r["book_id"], r["line_no"]): r for r in sequences.score_held_out_lines(spark, sf0001, out).collect()}
    pairs = sequences.line_pair_rows(spark, sf0001).collect()
    follow = defaultdict(Counter)
    for p in pairs:
        if p["split"] == "train":
            seq = ["<s>", *p["inputs"].split(), "<sep>", *p["targets"].split(), "</s>"]
            for context, token in zip(seq, seq[1:]):
                follow[context][token] += 1
    ranking = {c: sorted((t for t in n if t != "<sep>"), key=lambda t: (-n[t], t)) for c, n in follow.items()}
    held = [p for p in pairs if p["split"] != "train"]
    assert len(held) == len(got) > 0
    first = top5 = places = whole = 0
    for p in held:
        row, tokens = got[p["book_id"], p["line_no"]], [*p["targets"].split(), "</s>"]
        assert row["target_tokens"] == tokens
        for context, token, best, rank, prob in zip(["<sep>", *tokens], tokens, row["predicted_tokens"], row["target_rank"], row["target_prob"]):
            ranked = ranking.get(context, [])
            assert best == (ranked[0] if ranked else None)
            assert rank == (ranked.index(token) + 1 if token in ranked else None)
            assert abs(prob - (follow[context][token] / follow[context].total() if rank else 0)) < 1e-12
        first, places = first + row["target_rank"].count(1), places + len(tokens)
        top5, whole = top5 + sum(r is not None and r <= 5 for r in row["target_rank"]), whole + (set(row["target_rank"]) == {1})
    report = spark.read.parquet(f"{out}/report").first()
    assert [round(v, 9) for v in report] == [round(v, 9) for v in (first / places, top5 / places, whole / len(held))]


def test_folder_search_reads_matching_files_only(spark, tmp_path):
    folder = tmp_path / "src"
    folder.mkdir()
    (folder / "A +b%.java").write_bytes("import a.b;\r\nclass X {}\n import c;\nimport a.c;".encode())
    (folder / "Ü.java").write_bytes("import a.b;\r\r\n\n".encode())
    (folder / "empty.java").write_bytes(b"")
    (folder / "notes.txt").write_bytes(b"import z;\n")
    got = code.search_source_folder(spark, str(folder), output=str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [("A +b%.java", 1, "import a.b;"), ("A +b%.java", 4, "import a.c;"), ("Ü.java", 1, "import a.b;\r")]
    packages = [r[0] for r in spark.read.text(str(tmp_path / "out" / "packages")).collect()]
    assert packages == ["a,3", "a.b,2", "a.c,1"]
    assert spark.read.option("lineSep", "\n").text(str(tmp_path / "out" / "lines")).filter(F.col("value").startswith("import")).count() == 3
