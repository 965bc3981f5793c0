"""Secrets in texts: known patterns, and a test battery for strings that look random.

Everything is a DataFrame expression; no Python runs on the executors.

Patterns find assignments to names such as ``password``, access keys and long hexadecimal strings. Beyond them,
every long unbroken token is a candidate. Its encoding is inferred from its characters, and three tests
ask whether it could be a random string in that encoding: the chi-squared statistic of its characters, the
number of runs above and below the middle of the alphabet, and the correlation of neighbours. A token that
passes is a discovery only if ordinary text would hardly give its pairs of neighbouring characters. How often
ordinary text has each pair is counted in all of the corpus's own short words. The Benjamini-Hochberg rule bounds the
share of false discoveries among the candidates of each encoding and length, so that many ordinary
tokens of one form don't hide a key of another.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.session import new_work_dir


class Pattern(NamedTuple):
    """A kind of secret: its expression, the group whose length counts, and the least length."""

    kind: str
    regex: str
    group: int
    least: int


PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Runs of hexadecimal digits shorter than the least length are left out by the expression itself.
    Pattern("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"
KINDS = [p.kind for p in PATTERNS] + [RANDOM]
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "+/-_"
#: Encodings from the narrowest.
ENCODINGS = (
    DIGITS,
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    LOWER,
    UPPER,
    UPPER + "234567",
    DIGITS + LOWER,
    DIGITS + UPPER,
    UPPER + LOWER + DIGITS + SYMBOLS,
)
#: Words of ordinary text are shorter than candidates.
WORD = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{2,19}(?![A-Za-z0-9+/_-])"
#: Chance that the case changes between two letters, as in names joined by capitals.
CASE_CHANGE = 0.25
#: Candidates of at least this length are one group.
LONG = 64
#: Largest accepted score of the randomness tests, in standard errors (two-sided chance of 0.001).
LIMIT = 3.29
#: Bound on the share of false discoveries.
FALSE_DISCOVERIES = 0.01
#: Steps of the natural logarithm in which chances are counted.
STEP = 0.25
#: Chances are counted down to this logarithm.
LEAST_LOG = -250
MASK = "[SECRET]"

SPAN = "struct<start: int, kind: int, end: int>"
TOKEN = "struct<start: int, end: int, group: int, log_chance: double>"


def _positions(text: Column, regex: str, group: int) -> Column:
    """Start, end, length of ``group`` and text of every match, leftmost first and not overlapping.

    The texts between matches and the matches themselves, added up in order, give the positions; lengths
    are in code points.
    """
    between = F.split(text, regex, -1)
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(regex), F.lit(group)) if group else found
    steps = F.zip_with(between, found, lambda b, f: F.struct(F.length(b).alias("gap"), f.alias("text")))
    steps = F.zip_with(steps, value, lambda s, v: F.struct(s.gap.alias("gap"), s.text.alias("text"), F.length(v).alias("value")))
    kind = "array<struct<start: int, end: int, value: int, text: string>>"
    return F.aggregate(
        F.filter(steps, lambda s: s.text.isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")),
        lambda acc, s: F.struct(
            (acc.at + s.gap + F.length(s.text)).alias("at"),
            F.concat(
                acc.found,
                F.array(
                    F.struct(
                        (acc.at + s.gap).alias("start"),
                        (acc.at + s.gap + F.length(s.text)).alias("end"),
                        s.value.alias("value"),
                        s.text.alias("text"),
                    )
                ),
            ).alias("found"),
        ),
        lambda acc: acc.found,
    )


def _pattern_spans(text: Column, number: int) -> Column:
    p = PATTERNS[number]
    spans = F.transform(
        F.filter(_positions(text, p.regex, p.group), lambda m: m.value >= p.least),
        lambda m: F.struct(m.start.alias("start"), F.lit(number).alias("kind"), m.end.alias("end")),
    )
    return F.when(text.rlike(p.regex), spans).otherwise(F.array()).cast(f"array<{SPAN}>")


def _total(items: Column, value: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + value(x))


def _pair_logs(docs: DataFrame) -> list[np.ndarray]:
    """For each encoding, the log chance of a character (column) after another (row) in ordinary text.

    Letters are counted without their case and all digits as one, so that capitals and numbers are ordinary
    even where the words have few of them.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).distinct()
    word = F.translate("word", DIGITS, "0" * 10)
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substring(word, k, F.lit(2)))
    # At most one row for each pair of characters.
    counts = words.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).collect()

    signs = LOWER + "0" + SYMBOLS
    kind = np.array([0] * 26 + [1] + [2] * len(SYMBOLS))
    # Before anything is counted, nine of ten characters are of the same kind as the one before.
    same = kind[:, None] == kind
    seen = len(signs) * np.where(same, 0.9 / same.sum(axis=1, keepdims=True), 0.1 / (~same).sum(axis=1, keepdims=True))
    for r in counts:
        a, b = r.pair
        seen[signs.index(a.lower()), signs.index(b.lower())] += r.n
    chance = seen / seen.sum(axis=1, keepdims=True)

    def table(alphabet: str) -> np.ndarray:
        place = [signs.index("0" if c.isdigit() else c.lower()) for c in alphabet]
        letter, upper, digit = (np.array([f(c) for c in alphabet]) for f in (str.isalpha, str.isupper, str.isdigit))
        case = np.where(letter[:, None], np.where(upper[:, None] != upper, CASE_CHANGE, 1 - CASE_CHANGE), 0.5)
        out = chance[np.ix_(place, place)] * np.where(letter, case, 1.0) * np.where(digit, 0.1, 1.0)
        # Among tokens of an encoding, only its characters can follow.
        return np.log(out / out.sum(axis=1, keepdims=True))

    return [table(alphabet) for alphabet in ENCODINGS]


def _log_chance(places: Column, size: int, pair_logs: np.ndarray) -> Column:
    """Log of the chance that ordinary text looks as random as this token, or null if it isn't random.

    ``places`` are the characters' places in an alphabet of ``size`` characters, from 1.
    """
    n = F.size(places).cast("double")
    squares = F.aggregate(
        F.array_distinct(places),
        F.lit(0.0),
        lambda acc, x: acc + F.pow(F.size(F.filter(places, lambda y: y == x)).cast("double"), F.lit(2.0)),
    )
    chi = squares * size / n - n
    even = (chi - (size - 1)) / math.sqrt(2 * (size - 1))
    pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    half = size / 2
    high = _total(places, lambda x: (x > half).cast("double"))
    changes = _total(pairs, lambda p: ((p.a > half) != (p.b > half)).cast("double"))
    mean_runs = 2 * high * (n - high) / n
    runs = F.try_divide(changes - mean_runs, F.sqrt(F.greatest(mean_runs * (mean_runs - 1) / (n - 1), F.lit(0.0))))
    middle = (size + 1) / 2
    serial = F.sqrt(n) * F.try_divide(
        _total(pairs, lambda p: (p.a - middle) * (p.b - middle)), _total(places, lambda x: (x - middle) * (x - middle))
    )
    passes = (even <= LIMIT) & (F.abs(runs) <= LIMIT) & (F.abs(serial) <= LIMIT)
    # Ordinary text is x times less likely than random characters to give a token with a chance of at most 1 / x.
    ratios = F.split(F.lit(",".join(f"{x:.6g}" for x in (pair_logs + math.log(size)).reshape(-1))), ",").cast("array<double>")
    ratio = _total(pairs, lambda p: F.get(ratios, (p.a - 1) * size + p.b - 1))
    return F.when(passes, F.least(ratio, F.lit(0.0)))


def _token_chance(token: Column, pair_logs: list[np.ndarray]) -> Column:
    """The group of the token, by its narrowest encoding and its length, and its chance in that encoding."""

    def places_in(alphabet: str) -> Column:
        return F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c))

    out = None
    for number, (alphabet, logs) in enumerate(zip(ENCODINGS, pair_logs)):
        fits = token.rlike("^[" + alphabet.replace("-", r"\-") + "]+$")
        group = number * (LONG + 1) + F.least(F.length(token), F.lit(LONG))
        chance = _log_chance(places_in(alphabet), len(alphabet), logs)
        result = F.struct(group.alias("group"), chance.alias("log_chance"))
        out = F.when(fits, result) if out is None else out.when(fits, result)
    return out


def _candidates(text: Column, pair_logs: list[np.ndarray]) -> Column:
    tokens = F.transform(
        _positions(text, CANDIDATE, 0),
        lambda m: F.struct(m.start.alias("start"), m.end.alias("end"), _token_chance(m.text, pair_logs).alias("chance")),
    )
    tokens = F.transform(tokens, lambda t: F.struct(t.start, t.end, t.chance.group, t.chance.log_chance))
    return F.when(text.rlike(CANDIDATE), tokens).otherwise(F.array()).cast(f"array<{TOKEN}>")


def _largest_chances(tokens: DataFrame) -> list[float]:
    """The Benjamini-Hochberg limit on ``log_chance`` for each group, from the number of tokens per step of the logarithm."""
    counts = (
        tokens.groupBy("group", F.floor(-F.greatest("log_chance", F.lit(float(LEAST_LOG))) / STEP).alias("step"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()  # at most one row for each group and step
    )
    groups: dict[int, dict[int | None, int]] = {}
    for r in counts:
        groups.setdefault(r.group, {})[r.step] = r.n
    limits = [-math.inf] * (len(ENCODINGS) * (LONG + 1))
    for group, steps in groups.items():
        total, below = sum(steps.values()), 0
        for step in sorted((s for s in steps if s is not None), reverse=True):
            below += steps[step]
            if -step * STEP <= math.log(FALSE_DISCOVERIES * below / total):
                limits[group] = -step * STEP
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``row``, with ``spans``: an array of (start, kind, end), in order.

    Positions are code points of the text, the end exclusive; ``kind`` is a place in ``KINDS``. Spans of different
    patterns may overlap; random tokens that overlap a pattern's span are left out. A null text is an empty one
    and has no spans. Repeated rows have equal spans, an empty table gives an empty result, and columns of any
    name pass through inside ``row``.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    known = F.concat(*[_pattern_spans(text, k) for k in range(len(PATTERNS))])
    tokens = _candidates(text, _pair_logs(docs))
    found = docs.select(F.struct("*").alias("row")).select("row", known.alias("known"), tokens.alias("tokens"))
    found = stored(found, new_work_dir(docs.sparkSession, "secrets") + "/found")
    limits = _largest_chances(found.select(F.explode("tokens").alias("t")).select("t.group", "t.log_chance"))
    limits = F.split(F.lit(",".join(map(str, limits)).replace("inf", "Infinity")), ",").cast("array<double>")
    random = F.filter(
        "tokens",
        lambda t: (t.log_chance <= F.get(limits, t.group))
        & ~F.exists("known", lambda k: (k.start < t.end) & (t.start < k.end)),
    )
    random = F.transform(
        random, lambda t: F.struct(t.start.alias("start"), F.lit(len(PATTERNS)).alias("kind"), t.end.alias("end"))
    )
    return found.select("row", F.array_sort(F.concat("known", random)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ","
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span, or group of overlapping spans, replaced by a mark; null stays null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(acc: Column, s: Column) -> Column:
        before = F.concat(acc.done, F.substring(text, acc.at + 1, s.start - acc.at), F.lit(MASK))
        return F.struct(
            F.greatest(acc.at, s.end).alias("at"), F.when(s.start >= acc.at, before).otherwise(acc.done).alias("done")
        )

    masked = F.aggregate(spans, start, step, lambda acc: F.concat(acc.done, F.substring(text, acc.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def count_kind(spans: Column, kind: int) -> Column:
    """The number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
