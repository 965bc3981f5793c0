"""Training-data operators on small rows built here, against brute force and exact round trips.

Texts, credentials and labels are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokeline.llm.importance import resample
from spokeline.llm.mixing import mix_sources
from spokeline.llm.near_dedup import near_duplicates
from spokeline.llm.packing import best_fit, pack_documents
from spokeline.llm.quality_rules import judge_quality
from spokeline.llm.secret_scan import MASK, _pair_logs, count_kind, find_secrets, mask_spans, spans_text
from spokeline.llm.token_counts import TokenCounter, count_tokens
from spokeline.llm.token_files import KeyIndex, read_token_files, write_token_files
from spokeline.llm.vector_dedup import link_vectors
from spokeline.llm.web_archive import read_archives, record_starts, write_archives
from spokeline.llm.word_tokens import WordEncoder
from spokeline.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, row string, bucket int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "ra", "vel", "dis", "to")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 3000)
    near = prose(2, 200).split()
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, "one", "a"),
        (3, "one", "a"),
        (None, "no id", "b"),
        (4, long, "b"),
        (5, " ".join(near), "a"),
        (6, " ".join(near[:100] + ["other"] + near[101:]), "a"),
        (7, "a  b \n c\t　d <|endoftext|> \U0001f600 " + "x" * 300, "c"),
        (8, prose(3, 50), "c"),
    ]
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return {k: os.path.join(folder, f"{k}.json") for k in ("word_bpe_49k", "byte_bpe_50k")}


def ids_of(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_packing_round_trip(docs, tokenizers):
    path = tokenizers["word_bpe_49k"]
    rows = pack_documents(docs, path, tokens=512).toPandas()
    want = Counter()
    for r in docs.collect():
        ids = np.array([*ids_of(path, r.text), 0], "<u4")
        for start in range(0, len(ids), 512):
            part = ids[start : start + 512]
            want[(r.doc_id, start, len(part), zlib.crc32(part.tobytes()))] += 1
    got = Counter(
        (None if np.isnan(r.doc_id) else int(r.doc_id), r.start, r.length, r.ids_crc32) for r in rows.itertuples()
    )
    assert got == want
    for _, held in rows.sort_values("offset").groupby("sequence_id"):
        assert list(held.offset) == list(np.cumsum(held.length) - held.length)
        assert held.length.sum() <= 512


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    counts = np.bincount(np.random.default_rng(0).integers(1, 70, 5000), minlength=101)
    held: dict[int, list[int]] = {}
    for length, number, first, sequences, _ in best_fit(counts, 100, 3, 6000, rule):
        assert number == sequences
        for k in range(first, first + sequences):
            held.setdefault(k, []).append(length)
    assert np.array_equal(np.bincount(sum(held.values(), []), minlength=101), counts)
    for lengths in held.values():
        assert sum(lengths) <= 100 and len(lengths) <= 3 and sum(x * x for x in lengths) <= 6000


def test_token_files_round_trip(spark, docs, tokenizers):
    path = new_work_dir(spark, "test_token_files")
    write_token_files(docs, tokenizers["byte_bpe_50k"], path, shard_bytes=4000)
    got = read_token_files(spark, path).toPandas().sort_values("start")
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    at = 0
    for r, g in zip(rows, got.itertuples(), strict=True):
        ids = np.array([*ids_of(tokenizers["byte_bpe_50k"], r.text), 0], "<u4")
        assert (g.start, g.n_tokens, g.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_key_index_is_minimal_and_rejects_foreign_keys():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 20_000)).astype(np.uint64)
    index, slots = KeyIndex.build(keys)
    assert sorted(slots) == list(range(len(keys)))
    assert np.array_equal(index.find(keys), slots)
    assert (index.find(keys + np.uint64(2**63)) == -1).all()


def test_token_counts_equal_the_library(docs, tokenizers):
    path = tokenizers["byte_bpe_50k"]
    got = Counter((r.doc_id, r.n_tokens) for r in count_tokens(docs, path).collect())
    assert got == Counter((r.doc_id, len(ids_of(path, r.text))) for r in docs.collect())


def test_chunk_maps_compose_at_any_cut(tokenizers):
    counter = TokenCounter(tokenizers["byte_bpe_50k"])
    text = " lead a  b\n c \n\n d\te   fgh ijk  "
    for cut in range(1, len(text)):
        whole = counter.compose(counter.read(text[:cut]), counter.read(text[cut:]))
        assert whole == counter.read(text)


def test_quality_counts_and_verdict(spark, docs):
    noisy = spark.createDataFrame(
        [(100 + k, " ".join(f"{w} | ###" for w in prose(k, 60).split()), "a", "", 0) for k in range(8)]
        + [(200 + k, prose(50 + k, 80) + ".", "a", "", 0) for k in range(30)],
        SCHEMA,
    )
    rows = {r.doc_id: r for r in judge_quality(docs.unionByName(noisy)).collect()}
    assert not any(rows[100 + k].kept for k in range(8))
    assert all(rows[200 + k].kept for k in range(30))
    assert rows[1].base_failed and rows[1].counts.n_words == 0


def test_importance_sample_sheds_noise(spark):
    rows = [(k, prose(k, 80), "a", "", 0) for k in range(200)]
    rows += [(1000 + k, " ".join(f"{w.upper()}!!" for w in prose(k, 80).split()), "a", "", 0) for k in range(40)]
    labels = spark.createDataFrame([(k, 1) for k in range(0, 200, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in resample(spark.createDataFrame(rows, SCHEMA), labels).where("kept").select("row.doc_id").collect()}
    assert not any(k >= 1000 for k in kept) and len(kept) >= 190


@pytest.mark.parametrize("bad", [0, 40])
def test_importance_sample_keeps_every_clean_document(spark, bad):
    rows = [(k, prose(k, 80), "a", "", 0) for k in range(3000)]
    rows += [(9000 + k, " ".join(f"{w.upper()}!!" for w in prose(k, 80).split()), "a", "", 0) for k in range(bad)]
    labels = [(k, 1) for k in range(3000)] + [(9000 + k, 0) for k in range(bad // 2)]
    sample = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {r.doc_id for r in sample.where("kept").select("row.doc_id").collect()} == set(range(3000))


def test_secrets(spark):
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    key = "".join(np.random.default_rng(5).choice(letters, 40))
    texts = [
        "\U0001f600 my Password = 'abcdef123456' and deadbeefdeadbeef00 end",
        f"see {key} there",
        "secret=short token: alsoshort AKIAABC",
        None,
    ]
    docs = spark.createDataFrame([(k, t, "a", "", 0) for k, t in enumerate(texts)], SCHEMA)
    found = find_secrets(docs).select(
        "row.doc_id", spans_text(F.col("spans")).alias("s"), mask_spans(F.col("row.text"), F.col("spans")).alias("m")
    )
    counts = find_secrets(docs).select("row.doc_id", *[count_kind(F.col("spans"), k).alias(f"n{k}") for k in range(4)])
    assert sorted(map(tuple, counts.collect())) == [(0, 1, 0, 1, 0), (1, 0, 0, 0, 1), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    rows = {r.doc_id: r for r in found.collect()}
    hexes = re.search("deadbeef[0-9a-f]+", texts[0])
    assert rows[0].s == f"assign:5:29,hex:{hexes.start()}:{hexes.end()}"
    assert rows[0].m == f"\U0001f600 my {MASK}' and {MASK} end"
    assert rows[1].s == f"random:4:{4 + len(key)}"
    assert rows[2].s == "" and rows[2].m == texts[2] and rows[3].m is None


def test_secret_after_an_equals_sign(spark):
    # The keys are random characters made up for the test.
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    names = ["AWS_SECRET_ACCESS_KEY=", "export PRIVATE_KEY=", "http://host/file?sig="]
    keys = ["".join(np.random.default_rng(k).choice(letters, 40)) for k in range(len(names))]
    rows = [(k, f"{name}{key} end", "a", "", 0) for k, (name, key) in enumerate(zip(names, keys))]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA))
    masked = found.select("row.doc_id", mask_spans(F.col("row.text"), F.col("spans"))).collect()
    assert dict(map(tuple, masked)) == {k: f"{name}{MASK} end" for k, name in enumerate(names)}


def test_rare_keys_of_every_encoding_among_ordinary_tokens(spark):
    # The keys are random characters made up for the test.
    rng = np.random.default_rng(11)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [digits + "ABCDEF", lower.upper() + "234567", digits + lower, lower, lower + lower.upper() + digits + "+/"]
    keys = ["".join(rng.choice(list(a), 32)) for a in alphabets for _ in range(3)]
    parts = ["b c d f g h k l m n p r s t v w br ch st tr th".split(), "a e i o u ea ou".split(), "n r l s t nd ck ng m".split()]
    syllables = ["".join(rng.choice(p) for p in parts) for _ in range(2000)]
    words = [a + b for a, b in zip(syllables, syllables[::-1])]
    joined = [sep.join(rng.choice(words, 4)) for sep in ("", "_", "/", "-") for _ in range(1500)]
    joined += [t.upper() for t in joined[:2000]] + ["".join(w.title() for w in rng.choice(words, 4)) for _ in range(1000)]
    texts = [f"{' '.join(rng.choice(words, 10))} {t} end" for t in joined] + [f"see {k} there" for k in keys]
    docs = spark.createDataFrame([(k, t, "a", "", 0) for k, t in enumerate(texts)], SCHEMA)
    found = find_secrets(docs).where(count_kind(F.col("spans"), 3) > 0).select("row.doc_id").collect()
    assert {r.doc_id for r in found} == set(range(len(joined), len(texts)))


def test_ordinary_pairs_are_counted_in_whole_texts(spark):
    short = prose(4, 60)
    long = f"{short} {'. ' * 3000} quartz"
    texts = [[(1, short), (2, "quartz"), (3, None)], [(1, long)]]
    apart, together = (_pair_logs(spark.createDataFrame(t, "doc_id long, text string")) for t in texts)
    assert all(np.array_equal(a, b) for a, b in zip(apart, together))


def test_web_archive_round_trip(spark):
    fake = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    big = "é" * 600
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "u", fake + "x" * 2000), (4, "u", None), (5, "u", "tiny"), (6, "u", "tiny")]
    path = new_work_dir(spark, "test_archive")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(rows) == 6
    assert (rows[1].record_type, rows[1].refers_to, rows[1].payload_bytes) == ("revisit", 2, 1200)
    assert [rows[k].record_type for k in (2, 3, 4, 5, 6)] == ["response"] * 5
    with pytest.raises(ValueError):
        record_starts(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")


def test_mix_reaches_targets(docs):
    rows = mix_sources(docs).select("row.source", "size", "source_size", "target", "taken").toPandas()
    assert (rows.taken <= 2 * rows["size"]).all()
    for _, part in rows.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.max()) <= 0.5
    assert rows.drop_duplicates("source").target.sum() == pytest.approx(1.5 * rows["size"].sum())


def test_near_duplicates(docs):
    rows = near_duplicates(docs).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == docs.count()
    assert classes[5] == classes[6] == 5 and classes[1] == classes[2] == 1 and classes[8] == 8
    assert not next(r for r in rows if r.doc_id == 6).kept


def test_near_duplicates_with_null_and_repeated_ids(spark):
    def near(seed: int) -> tuple[str, str]:
        words = prose(seed, 200).split()
        return " ".join(words), " ".join(words[:100] + ["other"] + words[101:])

    (a, a2), (b, b2), (c, c2), alone = near(20), near(21), near(22), prose(23, 200)
    rows = [(1, a), (None, a2), (2, b), (7, b2), (7, alone), (None, c), (None, c2), (9, alone + " end"), (2, b)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {}
    for r in found:
        classes.setdefault(r.class_id, []).append((r.doc_id, r.kept))
    assert {k: sorted(v, key=str) for k, v in classes.items()} == {
        1: [(1, True), (None, False)],
        2: [(2, False), (2, True), (7, False)],
        7: [(7, True), (9, False)],
        None: [(None, False), (None, True)],
    }


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    points = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 16)), base[:5]])
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[k].n_links for k in range(len(points))] == want.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in (900, 901, 902, 903))


def test_vector_links_across_cells_in_few_directions(spark):
    # Vectors of 256 values that differ in six of them only, enough for several cells.
    rng = np.random.default_rng(4)
    base = rng.normal(size=(4000, 6))
    unit = np.concatenate([base, base[:2000] + 0.15 * rng.normal(size=(2000, 6))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    full = np.zeros((len(unit), 256))
    full[:, [0, 1, 2, 128, 129, 130]] = unit
    rows = [(k, p.tolist()) for k, p in enumerate(full)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert got.n_links.sort_index().tolist() == want.tolist()


def test_empty_tables(spark, docs, tokenizers):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        pack_documents(none, tokenizers["word_bpe_49k"]),
        judge_quality(none),
        resample(none, labels),
        find_secrets(none),
        mix_sources(none),
        near_duplicates(none),
        link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_words_encoded_together_keep_their_ids(tokenizers, name):
    encoder = WordEncoder(tokenizers[name])
    texts = ["", " ", "a  b", " a", "a \nb c", "a\n b", "x<|endoftext|> y <|endoftext|>", "1 2  3 don't \u0120z", f"a {'z' * 100} b"]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
    # a long word doesn't make a copy of the table
    assert encoder._learn(encoder.later, {"y" * 100, "new"}, " ") is encoder.later


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_pieces_of_any_text_keep_their_ids(tokenizers, name):
    encoder, rng = WordEncoder(tokenizers[name]), np.random.default_rng(5)
    # made up: white space, marks, accents and digits in any order
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85", "\u0301", "\u0338", "\u0130", "\u00d7", "\u201c", "\u00ab"]
    parts += ["a", "The", "\u00e9", "\u00df", "'s", "'", "=", ".", ",", "_", "7", "\u4e2d", "\u0416", "\u00b2", "<|", "|>", "endoftext", "\U0001f600"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(4000)] + ["x<|endoftext|>.", None]
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for low in range(0, len(texts), 500):
        got = encoder.encode(texts[low : low + 500])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want[low : low + 500]


def test_marks_after_known_words_are_all_that_is_encoded(tokenizers, monkeypatch):
    encoder, encoded = WordEncoder(tokenizers["word_bpe_49k"]), []
    encoder.encode(["the river bends"])
    whole = encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda pieces, lead: encoded.extend(pieces) or whole(pieces, lead))
    encoder.encode(["the river, bends.", "the river. bends"])
    assert sorted(encoded) == [",", "."]
