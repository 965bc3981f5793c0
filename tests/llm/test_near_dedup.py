"""Classes of near duplicates against exact multiset similarity of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from spokeline.llm import near_dedup as module
from spokeline.llm.near_dedup import near_duplicates


def exact_classes(texts: dict[int, str], similarity: float = 0.8) -> dict[int, int]:
    """The smallest id of each id's class, by comparing all pairs."""
    bags = {}
    for id, text in texts.items():
        words = text.split()
        bags[id] = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and (texts[a] == texts[b] or bags[a] and bags[b]):
                shared, joined = (bags[a] & bags[b]).total(), (bags[a] | bags[b]).total()
                share = shared / joined if joined else 1.0
                if share >= similarity:
                    root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in texts}


@pytest.mark.parametrize("block", [5, 1024])
def test_classes_equal_those_of_exact_similarity(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_MEMBERS", block)
    rng = random.Random(8)
    vocabulary = [f"word{i}" for i in range(500)]
    texts = {}
    for base in range(4):
        words = [rng.choice(vocabulary) for _ in range(240)] * (1 + base % 2)
        for copy in range(25):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 2, 5, 8, 10, 12]) * (1 + base % 2)):
                changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts[base * 100 + copy] = " ".join(changed)
    texts |= {900: "", 901: "", 902: "one two", 903: "one  two", 904: "x " * 30_000}
    rows = [(i, t, "another column") for i, t in texts.items()]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bucket string")).collect()
    want = exact_classes(texts)
    assert len(set(want.values())) > 8
    assert {r.doc_id: r.class_id for r in got} == want
    assert {r.doc_id for r in got if r.kept} == set(want.values())


def test_unlike_texts_of_a_bucket_are_not_moved(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(module, "new_work_dir", lambda spark, job: str(tmp_path))
    rng = random.Random(3)
    common = " ".join(f"word{i}" for i in range(60))
    rows = [(i, common + " " + " ".join(f"own{rng.randrange(10**6)}" for _ in range(90))) for i in range(12)]
    # one component makes a band, so that texts with a quarter of their windows in common share buckets
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), band_rows=1).collect()
    assert all(r.kept and r.class_id == r.doc_id for r in got) and len(got) == 12
    assert spark.read.parquet(f"{tmp_path}/mixed").count() > 12
    assert spark.read.parquet(f"{tmp_path}/windows").count() == 0


def test_texts_with_unlike_signatures_are_not_moved(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(module, "new_work_dir", lambda spark, job: str(tmp_path))
    # all pairs have two thirds of their windows in common: too few for a link, enough for most outlines
    common = " ".join(f"word{i}" for i in range(324))
    rows = [(i, common + " " + " ".join(f"own{i}x{k}" for k in range(80))) for i in range(12)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.kept and r.class_id == r.doc_id for r in got) and len(got) == 12
    assert spark.read.parquet(f"{tmp_path}/partners").count() > 12
    assert spark.read.parquet(f"{tmp_path}/windows").count() == 0
