"""Whole jobs against plain Python versions of what they promise."""

from __future__ import annotations

import csv
import json
import math
from collections import Counter, defaultdict

import pytest

from prepkit.functions.columns import DAY_NAMES
from prepkit.operators import subword
from prepkit.plans import features, sequences, trips
from prepkit.plans.verse import normalize_prompts

COORDINATES = ["pickuplon", "pickuplat", "dropofflon", "dropofflat"]


@pytest.fixture(scope="module")
def dataset(spark, sf0001):
    return trips.trip_dataset_rows(spark, sf0001).collect()


def test_day_ids_are_list_positions(spark, sf0001):
    got = features.encode_vocabulary_list(spark, sf0001).collect()
    assert got and all(r["day_id"] == (DAY_NAMES.index(r["dayofweek"]) if r["dayofweek"] in DAY_NAMES else -1) for r in got)


def test_epochs_hold_every_train_trip_in_another_order(spark, sf0001, dataset):
    want = sorted(r["trip_id"] for r in dataset if r["split"] == "train")
    orders = [[r["trip_id"] for r in trips.shuffle_rows(spark, sf0001, epoch=e).orderBy("position").collect()] for e in (1, 2, 1)]
    assert all(sorted(order) == want for order in orders) and orders[0] == orders[2] != orders[1]
    batches = trips.assign_batches(spark, sf0001, size=100).orderBy("position").collect()
    assert [r["trip_id"] for r in batches] == orders[0]
    assert [r["batch"] for r in batches] == [i // 100 for i in range(len(want))]


def test_equal_cells_share_a_cross(spark, sf001):
    cells = {r["trip_id"]: tuple(r)[1:] for r in trips.bucketize(spark, sf001).collect()}
    slots, rows = defaultdict(set), trips.cross_features(spark, sf001).collect()
    for r in rows:
        assert 0 <= r["pickup_cell"] < 100 and 0 <= r["trip_cross"] < 10_000 and 0 <= r["day_hour"] < 168
        slots[cells[r["trip_id"]]].add((r["pickup_cell"], r["dropoff_cell"], r["trip_cross"]))
    assert all(len(found) == 1 for found in slots.values())
    assert len(set.union(*slots.values())) > len(slots) * 0.9


def test_encoded_pairs_decode_to_their_lines(spark, sf0001, tmp_path):
    rows = sequences.subword_dataset(spark, sf0001, target=600, output=str(tmp_path / "subwords")).collect()
    tokens = [r["token"] for r in spark.read.parquet(str(tmp_path / "subwords" / "vocabulary")).orderBy("id").collect()]
    pairs = {(r["book_id"], r["line_no"]): r for r in sequences.line_pair_rows(spark, sf0001).collect()}
    assert len(rows) == len(pairs) > 0
    for r in rows:
        pair = pairs[r["book_id"], r["line_no"]]
        assert (r["shard"], r["split"]) == (pair["shard"], pair["split"])
        for side in ("inputs", "targets"):
            assert subword.decode(r[f"{side}_ids"], tokens) == " ".join(pair[side].split())


def test_decoded_prompts_are_the_normalised_prompts(spark, sf0001, tmp_path):
    want = {r["prompt_id"]: r["prompt"] for r in normalize_prompts(spark, sf0001).collect()}
    rows = sequences.decode_prompts(spark, sf0001, output=str(tmp_path / "decoded")).collect()
    assert {r["prompt_id"]: r["prompt"] for r in rows} == want
    assert len({r["completion"] for r in rows}) > 1
    written = spark.read.csv(str(tmp_path / "decoded"), schema="prompt string, completion string, set_name string", sep="\t")
    assert Counter(r["prompt"] or "" for r in written.collect()) == Counter(want.values())
    assert any(prompt != prompt.strip() for prompt in want.values())
