"""Hard negatives and vector codes against plain versions over all pairs."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepkit.llm import hard_negatives, jobs, vector_codes


def usable(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def whole(vector, scale, width):
    return np.array([math.floor(scale * x) for x in vector] + [0] * (width - len(vector)), np.int64)


def plain_negatives(rows, is_anchor):
    rows = [(i, whole(v, 256, 64), label) for i, v, label in usable(rows) if label is not None and i is not None]
    found = set()
    for anchor, vector, label in rows:
        if is_anchor(anchor):
            scored = sorted((-int(v @ vector), i, own) for i, v, own in rows if i != anchor)
            for score, positive, _ in [s for s in scored if s[2] == label][:5]:
                inside = [(s, i) for s, i, own in scored if own != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
                found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("cell_rows", [65_536, 40])
def test_hard_negatives_of_the_whole_table(spark, sf0001, monkeypatch, cell_rows):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(hard_negatives, "TASK_ANCHORS", cell_rows // 20)
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 and r.label is not None else r.label)
            for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    got = [tuple(r) for r in jobs.mine_hard_negatives(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, lambda i: i % 100 == 0) and got


def odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, 2.0, 0.5], i % 2) for i in range(60)] + [(i, rng.normal(size=3 + i % 9).tolist(), i % 3) for i in range(60, 140)]
    rows += [(200, None, 1), (201, [1.0, None], 1), (202, [float("nan")], 1), (203, [float("inf")], 1), (204, [], 2), (205, [0.0, 0.0], 1), (206, [-3.0, -1.0], None), (207, [5.0], 7)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumn("planes", F.lit("clash")).withColumn("vector", F.lit("clash")), rows


def test_hard_negatives_of_odd_rows(spark):
    vectors, rows = odd_vectors(spark)
    repeated = vectors.unionByName(vectors.filter("vec_id < 80")).unionByName(vectors.limit(5).withColumn("vec_id", F.lit(None).cast("bigint")))
    got = [tuple(r) for r in hard_negatives.mine(repeated, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, lambda i: i % 20 == 0) and got
    assert hard_negatives.mine(vectors.filter("false"), F.col("vec_id") == 1).count() == 0
    with pytest.raises(ValueError, match="too large"):
        hard_negatives.mine(vectors.withColumn("embedding", F.array(F.lit(1e12))), F.col("vec_id") == 1)


def test_subset_sums_give_inner_products():
    rng = np.random.default_rng(5)
    values = rng.integers(-300, 300, (70, 24))
    planes = hard_negatives.bit_planes(values, 10)
    assert (hard_negatives.from_planes(planes) == values).all()
    assert (hard_negatives.scores(hard_negatives.subset_sums(values[:9]), planes) == values[:9] @ values.T).all()


def plain_codes(rows, width):
    """Every part compared with every entry in every round."""
    rows = sorted(usable(rows), key=lambda r: r[0])
    values = np.array([whole(v, 4096, width) for _, v, _ in rows]).reshape(len(rows), 8, -1)
    books = values[:16].transpose(1, 0, 2).copy()
    for last in range(7):
        distance = ((values[:, :, None] - books) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if last < 6 else ():
            members = values[codes[:, part] == entry, part]
            if len(members):
                books[part, entry] = [math.floor(sum(column) / len(column)) for column in members.T.tolist()]
    errors = distance.min(axis=2).sum(axis=1)
    return {(r[0], "".join(f"{c:02x}" for c in code), int(error)) for r, code, error in zip(rows, codes, errors)}, books, dict(zip([r[0] for r in rows], errors.tolist()))


def test_vector_codes_of_the_whole_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    expected, books, errors = plain_codes(rows, 64)
    got = jobs.compress_embeddings(spark, sf0001).collect()
    assert len(got) == len(expected) and {(r.vec_id, r.code, r.error) for r in got} == expected
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    labels = {i: label for i, _, label in rows}
    assert {r.codebooks_sha256 for r in got} == {digest}
    assert all(r.label_error == sum(error for i, error in errors.items() if labels[i] == labels[r.vec_id]) for r in got[:40])


def test_vector_codes_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 7)
    vectors, rows = odd_vectors(spark)
    coded, books = vector_codes.compress(vectors)
    expected, plain_books, errors = plain_codes(rows, 16)
    got = vector_codes.with_label_errors(coded).collect()
    assert {(r.vec_id, r.code, r.error) for r in got} == expected and len(got) == len(expected) and (books == plain_books).all()
    assert [r.label_error for r in got if r.vec_id == 206] == [errors[206]]
    twice = vector_codes.compress(vectors.unionByName(vectors))[0]
    assert twice.count() == 2 * len(expected)
    few, books = vector_codes.compress(vectors.filter("vec_id IN (1, 70, 206)"))
    assert books.shape[1] == 3 and {r.error for r in few.collect()} == {0}
    assert vector_codes.with_label_errors(vector_codes.compress(vectors.filter("false"))[0]).count() == 0
    with pytest.raises(ValueError, match="too large"):
        vector_codes.compress(vectors.withColumn("embedding", F.array(F.lit(1e12))))
