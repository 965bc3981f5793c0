"""Hard negatives against a search in plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from spokeline.llm import hard_negatives as module
from spokeline.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def brute_force(rows, every: int, positives: int = 5, negatives: int = 10) -> list[tuple]:
    usable = {}
    for id, vector, label, _ in rows:
        if None in (id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[id] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for a, (label, v) in usable.items():
        if a % every:
            continue
        order = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in usable.items() if i != a)
        for p, positive in [(-s, i) for s, i in order if usable[i][0] == label][:positives]:
            inside = [(-s, i) for s, i in order if usable[i][0] != label and 30 * p <= -100 * s <= 90 * p][:negatives]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(inside, 1)]
    return sorted(out)


def some_rows(n: int, width: int, labels: int, seed: int) -> list[tuple]:
    """Rows with many equal scores, one label with most rows, and vectors that don't count."""
    rng = random.Random(seed)
    steps = [-0.25, -0.0039, 0.0, 0.1, 0.125, 0.5]
    rows = [(i, [rng.choice(steps) for _ in range(width)], rng.choice([0] * 3 + list(range(labels))), "") for i in range(n)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [], [0.5]]
    return rows + [(n + i, v, i % labels, "") for i, v in enumerate(odd)] + [(None, [0.5] * width, 0, ""), (n + 50, [0.5] * width, None, "")]


@pytest.mark.parametrize("block", [2, 4096])
def test_matches_plain_python_over_several_cells(spark, monkeypatch, block):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(module, "ROW_BLOCK", 17)
    monkeypatch.setattr(module, "PART_ROOTS", 4)
    rows = some_rows(300, 4, 5, 3)
    # floats as the table stores them
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect())
    stored = [tuple(r) for r in vectors.collect()]
    assert got and got == brute_force(stored, 20)


def test_fewer_rows_than_asked_for(spark):
    rows = [(0, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.5], 2, ""), (3, [0.95], 2, ""), (4, [1.0], 3, "")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768)]


def test_empty_table_and_single_labels(spark):
    rows = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 2, "")], SCHEMA)
    assert mine_hard_negatives(rows, F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(rows.where("false"), F.col("vec_id") == 0).count() == 0
