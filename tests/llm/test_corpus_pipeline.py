"""Each stage of the corpus pipeline on a small corpus with odd rows. Texts and credentials are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline
from spokeline.llm.secret_scan import MASK
from spokeline.session import conf_override

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"
GOOD = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "ra", "vel", "dis", "to")]
BAD = [a + b for a in ("xx", "qz", "zz", "jj") for b in ("win", "cash", "click")]


def prose(seed: int, n: int, words: list[str] = GOOD) -> list[str]:
    return np.random.default_rng(seed).choice(words, n).tolist()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(documents, folder with their labels)"""
    copy = prose(1, 120)
    texts = {i: " ".join(prose(i, 80 + i)) for i in range(40)} | {i: " ".join(prose(i, 90, BAD)) for i in range(40, 60)}
    texts |= {60: " ".join(copy), 61: " ".join(copy[:60] + ["other"] + copy[61:]), 62: " ".join(copy), 63: None, 64: ""}
    texts[65] = texts[3] + " password=Zx81kLmQ77pRt2 end"
    rows = [(i, t, "en", None if i == 5 else "ab"[i % 2], len(t or ""), "x") for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i < 40), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.createDataFrame([*rows, rows[7]], SCHEMA), folder


def test_quality_rejects_bad_documents_only(spark, corpus):
    kept = {r.doc_id for r in pipeline.select_quality(spark, *corpus).collect()}
    assert set(range(40)) <= kept and not kept & set(range(40, 60))


def test_one_document_of_each_group_stays(spark, corpus):
    kept = [r.doc_id for r in pipeline.drop_near_duplicates(spark, *corpus).collect()]
    assert len(kept) == len(set(kept))
    # the repeated row once, one of the three copies, and one of the two texts without words
    assert set(range(60)) - {3} <= set(kept) and len(set(kept) & {60, 61, 62}) == 1 and len(set(kept) & {63, 64}) == 1


def test_texts_are_not_shuffled_to_drop_their_copies(spark, corpus):
    docs, folder = corpus
    with conf_override(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        kept = pipeline.drop_near_duplicates(spark, docs.dropDuplicates(["doc_id"]), folder)
        plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_secrets_are_masked_and_the_rest_is_kept(spark, corpus):
    docs, _ = corpus
    before = sorted((r for r in docs.collect()), key=str)
    after = {r.doc_id: r for r in pipeline.mask_secrets(spark, *corpus).collect()}
    for r in before:
        if r.doc_id == 65:
            assert "Zx81kLmQ77pRt2" not in after[65].text and MASK in after[65].text and after[65].n_chars == len(after[65].text)
        else:
            assert (after[r.doc_id].text or "") == (r.text or "")


def test_mix_takes_whole_documents(spark, corpus):
    docs, _ = corpus
    texts = {r.doc_id: r.text for r in docs.collect()}
    mixed = pipeline.mix_to_targets(spark, *corpus).collect()
    assert mixed and all(r.text == texts[r.doc_id] for r in mixed)
    words = sum(len(r.text.split()) for r in mixed)
    assert words == pytest.approx(1.5 * sum(len((r.text or "").split()) for r in docs.collect()), rel=0.1)


def test_stages_keep_the_columns_and_accept_empty_tables(spark, corpus):
    docs, folder = corpus
    for name, stage in pipeline.STAGES:
        result = stage(spark, docs.where("false"), folder)
        assert result.count() == 0, name
        assert name == "packing" or result.schema.simpleString() == docs.schema.simpleString(), name
