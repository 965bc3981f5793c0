"""Quality rules combined by weak supervision.

Each rule looks at a few counts of a text and votes good (1), bad (-1) or abstains (0). No rule decides
alone: expectation-maximisation over all documents estimates how often each rule is right about good and
about bad texts, and the posterior probability that a text is good decides. Documents with equal votes are
equal to the model, so it is fitted on the number of documents per vote pattern, of which there
are at most three to the power of the number of rules.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.llm.text_words import SPACE, find_words, mix, row_slices, shingles, text_buffers
from spokeline.session import new_work_dir

WINDOW = 5
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LETTER = UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122))
FOLLOWING = (np.arange(256) & 0xC0) == 0x80
ASCII_SPACE = " \t\n\v\f\r"

DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
# Characters that seldom end a word of prose.
ODD_END = ~(LETTER | DIGIT | SPACE | (np.arange(256) >= 128)) & ~np.isin(
    np.arange(256), np.frombuffer(b".,;:?!)]'\"", np.uint8)
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct",
    "n_upper",
    "n_letters",
    "n_shouts",
    "n_plain_chars",
    "n_odd_ends",
)
COUNT_TYPE = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">"


def _by_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_words(words, rows: int) -> np.ndarray:
    """Words of each row that lie in a window of five words which the row holds twice or more."""
    full = np.bincount(words.row, minlength=rows) >= WINDOW
    row, value = shingles(words, rows, WINDOW)
    key = mix(value + mix(row.astype(np.uint64)))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= full[row]
    # Windows start at every word but the last four of a row, in order.
    count = np.bincount(words.row, minlength=rows)
    first = np.cumsum(count) - count
    start = first[row] + np.arange(len(row)) - np.searchsorted(row, row)
    cover = np.zeros(len(words.row) + WINDOW + 1, np.int64)
    np.add.at(cover, start[again], 1)
    np.add.at(cover, start[again] + WINDOW, -1)
    covered = np.cumsum(cover)[: len(words.row)] > 0
    return np.bincount(words.row[covered], minlength=rows)


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return len(lines) - len(set(lines))


def text_counts(text: Column) -> Column:
    """The counts that the rules use, as a struct; all are 0 for a null or empty text."""

    @F.arrow_udf(COUNT_TYPE)
    def count(texts: pa.Array) -> pa.Array:
        columns = []
        for low, high in row_slices(texts):
            part, n = texts.slice(low, high - low), high - low
            data, bounds = text_buffers(part)
            words = find_words(part)
            _, kinds = np.unique(words.hash + mix(words.row.astype(np.uint64)), return_index=True)
            columns.append(
                [
                    np.bincount(words.row, minlength=n),
                    _by_row(~SPACE[data] & ~FOLLOWING[data], bounds),
                    _by_row(SYMBOLS[data], bounds),
                    np.array([_repeated_lines(t) for t in part.to_pylist()], np.int64),
                    _repeated_words(words, n),
                    np.bincount(words.row[kinds], minlength=n),
                    _by_row(UPPER[data], bounds),
                    _by_row(LETTER[data], bounds),
                    _by_row(data == ord("!"), bounds),
                    _by_row(LETTER[data] | DIGIT[data] | (data >= 0xC0), bounds),
                    np.bincount(words.row[ODD_END[data[words.end - 1]]], minlength=n),
                ]
            )
        merged = [np.concatenate(c) for c in zip(*columns)] if columns else [np.zeros(0, np.int64)] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in merged], names=list(COUNTS))

    return count(text)


def votes(counts: Column) -> dict[str, Column]:
    """Each rule's vote on a text with these counts.

    Rules that look for one defect abstain when they don't find it; only rules about prose as a whole vote good.
    """

    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))

    def defect(found: Column) -> Column:
        return F.when(found, -1).otherwise(0)

    def prose(good: Column, bad: Column, least_words: int) -> Column:
        return F.when(counts["n_words"] < least_words, 0).when(good, 1).when(bad, -1).otherwise(0)

    return {
        "symbols": defect(per("n_symbols", "n_words") > 0.2),
        "odd_word_ends": defect(per("n_odd_ends", "n_words") > 0.2),
        "plain_characters": prose(
            per("n_plain_chars", "word_chars") > 0.94, per("n_plain_chars", "word_chars") < 0.9, 5
        ),
        "repeated_passages": defect(per("n_repeat_words", "n_words") > 0.2),
        "repeated_lines": defect(counts["n_dup_lines"] >= 3),
        "word_variety": prose(per("n_distinct", "n_words") > 0.35, per("n_distinct", "n_words") < 0.2, 20),
        "capitals": defect(per("n_upper", "n_letters") > 0.5),
        "shouting": defect(per("n_shouts", "n_words") > 0.3),
    }


def fit_posteriors(patterns: np.ndarray, weights: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of "good" for each vote pattern (patterns x rules in -1, 0, 1).

    The model has one prior and, for each rule and class, the chance of each of its three votes. It starts
    from the majority vote, and rules that never vote or always vote alike carry no weight.
    """
    good = 1 / (1 + np.exp(-2.0 * patterns.sum(axis=1)))
    onehot = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        log = []
        for share in (good, 1 - good):
            mass = weights * share
            chance = np.einsum("p,prv->rv", mass, onehot) + 0.5
            chance /= chance.sum(axis=1, keepdims=True)
            log.append(np.log((mass.sum() + 1) / (weights.sum() + 2)) + np.einsum("prv,rv->p", onehot, np.log(chance)))
        new = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, counts, good_probability, base_failed, kept) for every row of ``docs``.

    ``base_failed`` marks texts of fewer than ten words and those with over a fifth of their words in repeated
    passages; they are never kept. Of the rest, a text is kept when its posterior probability reaches
    ``threshold``. Null texts count as empty. Repeated rows and null ids are judged like any other; other
    columns are ignored; an empty table gives an empty result.
    """
    counted = docs.select("doc_id", text_counts(F.col("text")).alias("counts"))
    rules = votes(F.col("counts"))
    counted = stored(
        counted.withColumns({f"vote_{k}": v for k, v in rules.items()}),
        new_work_dir(docs.sparkSession, "quality_rules") + "/votes",
    )
    names = [f"vote_{k}" for k in rules]
    table = counted.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).toPandas()  # one row for each pattern
    posterior = F.lit(None).cast("double")
    if len(table):
        good = fit_posteriors(table[names].to_numpy(), table["n"].to_numpy(float))
        code = sum(((table[n].to_numpy() + 1) * 3**k for k, n in enumerate(names)), np.zeros(len(table), int))
        known = np.zeros(3 ** len(names))
        known[code] = good
        pattern = sum(((F.col(n) + 1) * 3**k for k, n in enumerate(names)), F.lit(0))
        posterior = F.element_at(F.lit(known.tolist()), pattern + 1)
    c = F.col("counts")
    failed = (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])
    return counted.select(
        "doc_id", "counts", posterior.alias("good_probability"), failed.alias("base_failed")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold))
