"""Model functions over text columns: backends and the once-per-distinct-input runner.

A *backend* is a picklable callable from a list of inputs to a list of outputs. It also gets those of the call's
arguments (``model``, ``labels``, ``entities``, ``source``, ``target``) that its signature names. It is shipped to the
executors, called on Arrow batches in ``mapInPandas``, and sees each distinct input once per job:
:func:`apply_per_distinct` deduplicates the input column, runs the backend, optionally writes the
outputs to a store folder (so a retried or repeated downstream stage reuses them instead of calling
the model again), then joins them back. A failing batch is retried and then split into single rows;
a row that still fails gets a NULL output and its message in an ``error`` column, and the job goes on.

The default backends here are offline and deterministic (lexicons, a glossary, feature hashing); they
keep every job runnable in tests and are not meant to match a language model in quality.
"""

from __future__ import annotations

import hashlib
import importlib
import inspect
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.operators import lexicons as lex
from spokeline.operators.joins import broadcast_if_small
from spokeline.session import new_work_dir

Backend = Callable[[list], list]

_TOKEN = re.compile(r"[A-Za-z][A-Za-z0-9']*|[0-9]+|[぀-ヿ㐀-鿿ｦ-ﾟ]")
# Latin words of three letters or more, and runs of kanji or katakana.
_TERM = re.compile(r"[a-z][a-z']{2,}|[㐀-鿿゠-ヿー]{2,}")


def tokens(text: str) -> list[str]:
    """Lower-cased words for Latin text; single characters and their bigrams for Japanese text."""
    out: list[str] = []
    chars: list[str] = []
    for m in _TOKEN.finditer(text or ""):
        t = m.group(0)
        if len(t) == 1 and ord(t) > 0x3000:
            chars.append(t)
            continue
        out.append(t.lower())
    out.extend(chars)
    out.extend(a + b for a, b in zip(chars, chars[1:]))
    return out


@lru_cache(maxsize=4096)
def _term_pattern(term: str) -> re.Pattern:
    # Latin terms are whole words, with a plural ending or not; Japanese has no spaces to go by.
    word = re.escape(term.lower())
    return re.compile(rf"(?<![a-z0-9]){word}(?:e?s)?(?![a-z0-9])" if term.isascii() else word)


def _count_terms(text: str, terms: list[str]) -> int:
    low = (text or "").lower()
    return sum(len(_term_pattern(t).findall(low)) for t in terms)


class HashingEmbedder:
    """Feature-hashing embedding: signed md5 buckets of the tokens, L2-normalised.

    A text without any known token is hashed by its characters, so only blank texts get a zero vector.
    """

    def __init__(self, dim: int = 256):
        self.dim = dim
        self.name = f"hashing-{dim}"

    def __call__(self, texts: list) -> list:
        out = []
        for text in texts:
            v = np.zeros(self.dim, dtype=np.float64)
            for tok in tokens(text) or "".join((text or "").split()):
                h = int.from_bytes(hashlib.md5(tok.encode("utf-8")).digest()[:8], "little")
                v[h % self.dim] += 1.0 if (h >> 63) & 1 == 0 else -1.0
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).astype(np.float32).tolist())
        return out


class GlossaryTranslator:
    """Japanese to English by longest-match glossary substitution; other text passes through."""

    name = "glossary-ja-en"

    def __init__(self, glossary: dict[str, str] | None = None):
        g = glossary or lex.JA_EN_GLOSSARY
        self._pattern = re.compile("|".join(re.escape(k) for k in sorted(g, key=len, reverse=True)))
        self._glossary = g

    def __call__(self, texts: list) -> list:
        out = []
        for text in texts:
            t = self._pattern.sub(lambda m: " " + self._glossary[m.group(0)] + " ", text)
            out.append(re.sub(r"\s+", " ", t).strip())
        return out


class LexiconSentiment:
    """(positive - negative) / (positive + negative) over lexicon hits, in [-1, 1]; 0 without hits."""

    name = "lexicon-sentiment"

    def __call__(self, texts: list) -> list:
        out = []
        for text in texts:
            p, n = _count_terms(text, lex.POSITIVE_TERMS), _count_terms(text, lex.NEGATIVE_TERMS)
            out.append(0.0 if p + n == 0 else (p - n) / (p + n))
        return out


class TermClassifier:
    """Labels ranked by term hits (ties in label order); the fallback label when nothing matches.

    A label without terms of its own is looked for by name. If the labels lack the fallback, their last one serves.
    """

    name = "term-classifier"

    def __init__(self, label_terms: dict[str, list[str]] | None = None, fallback: str = lex.FALLBACK_CATEGORY):
        self.label_terms = label_terms or lex.CATEGORY_TERMS
        self.fallback = fallback

    def __call__(self, texts: list, labels: list[str] | None = None) -> list:
        labels = labels or [*self.label_terms, self.fallback]
        fallback = self.fallback if self.fallback in labels else labels[-1]
        named = {label: self.label_terms.get(label, [label]) for label in labels if label != self.fallback}
        out = []
        for text in texts:
            scores = [(label, _count_terms(text, terms)) for label, terms in named.items()]
            ranked = [label for label, s in sorted(scores, key=lambda x: -x[1]) if s > 0]
            out.append(ranked if fallback in ranked else [*ranked, fallback])
        return out


class AspectSentiment:
    """Per aspect: the sentiment label of the sentences that mention it, or 'unknown'."""

    name = "aspect-sentiment"

    def __init__(self, aspect_terms: dict[str, list[str]] | None = None):
        self.aspect_terms = aspect_terms or lex.ASPECT_TERMS

    def __call__(self, texts: list, entities: list[str] | None = None) -> list:
        named = {e: self.aspect_terms.get(e, [e]) for e in entities or self.aspect_terms}
        out = []
        for text in texts:
            sentences = [s for s in re.split(r"(?<=[.!?。！？])\s*", text) if s.strip()]
            row = []
            for aspect, terms in named.items():
                hits = [s for s in sentences if _count_terms(s, terms) > 0]
                if not hits:
                    row.append({"entity": aspect, "sentiment": "unknown"})
                    continue
                pos = sum(_count_terms(s, lex.POSITIVE_TERMS) for s in hits)
                neg = sum(_count_terms(s, lex.NEGATIVE_TERMS) for s in hits)
                label = "mixed" if pos and neg else "positive" if pos else "negative" if neg else "neutral"
                row.append({"entity": aspect, "sentiment": label})
            out.append(row)
        return out


class TermFilter:
    """True when the text mentions any of the given terms.

    ``ignore`` lists fixed prompt wording (the template's literal parts) that is removed before
    matching, so only the filled-in text decides.
    """

    name = "term-filter"

    def __init__(self, terms: list[str], ignore: list[str] | None = None):
        self.terms = terms
        self.ignore = [p for p in (ignore or []) if p]

    def __call__(self, texts: list) -> list:
        out = []
        for t in texts:
            for part in self.ignore:
                t = t.replace(part, " ")
            out.append(_count_terms(t, self.terms) > 0)
        return out


class KeywordPicker:
    """The three terms that a text after the prompt's first colon uses most, longer ones first where that ties."""

    name = "keyword-picker"

    def __call__(self, prompts: list) -> list:
        out = []
        for prompt in prompts:
            text = re.split(": ?", prompt, maxsplit=1)[-1]
            terms = [t for t in _TERM.findall(text.lower()) if t not in lex.STOP_WORDS]
            first = {t: i for i, t in reversed(list(enumerate(terms)))}
            out.append(", ".join(sorted(first, key=lambda t: (-terms.count(t), -len(t), first[t]))[:3]))
        return out


class ReplyWriter:
    """A reply of fixed sentences for the category and tone that the prompt names."""

    name = "reply-writer"

    def __call__(self, prompts: list) -> list:
        out = []
        for prompt in prompts:
            named = dict(re.findall(r"^(Category|Tone): (.*)$", prompt, re.M))
            middle = lex.REPLY_APOLOGY if named.get("Tone") == "apologise" else lex.REPLY_THANKS
            step = lex.REPLY_IMPROVEMENT.get(named.get("Category"), lex.REPLY_IMPROVEMENT["other"])
            out.append(f"{lex.REPLY_GREETING} {middle} {step}")
        return out


class ExtractiveCompleter:
    """Answers from the prompt itself: the ``sentences`` sentences that share most words with what is asked.

    The first section with "question" in its heading is what is asked, and all other sections are the source. A
    prompt without one is an instruction up to its first colon and the source after it. Stands in for a
    language model; deterministic."""

    name = "extractive"

    def __init__(self, sentences: int = 3):
        self.sentences = sentences

    def _parts(self, prompt: str) -> tuple[str, str]:
        """What is asked, and the text to answer from."""
        _, *sections = re.split(r"\n(?=#+ )", "\n" + prompt if prompt.startswith("#") else prompt)
        for i, section in enumerate(sections):
            if "question" in section.partition("\n")[0].lower():
                return section.partition("\n")[2], "\n".join(sections[:i] + sections[i + 1 :])
        ask, source = re.split("[:：]", prompt, maxsplit=1) if re.search("[:：]", prompt) else ("", prompt)
        return ask, source

    def __call__(self, prompts: list) -> list:
        out = []
        for prompt in prompts:
            question, source = self._parts(prompt)
            ask = set(tokens(question))
            sentences = [s.strip() for s in re.split(r"(?<=[.!?。！？])\s+|\n+", source) if s.strip()]
            sentences = [s for s in sentences if not s.startswith(("#", "[", "---"))]
            scored = sorted(
                enumerate(sentences), key=lambda x: (-len(ask & set(tokens(x[1]))), x[0])
            )
            picked = sorted(i for i, _ in scored[: self.sentences])
            out.append(" ".join(sentences[i] for i in picked))
        return out


# Session settings that name a backend factory as ``module:attribute`` (called with no arguments).
MODEL_SETTINGS = {
    "embedding": "spokeline.model.embedding",
    "completion": "spokeline.model.completion",
    "translation": "spokeline.model.translation",
    "sentiment": "spokeline.model.sentiment",
    "classification": "spokeline.model.classification",
    "aspects": "spokeline.model.aspects",
    "filter": "spokeline.model.filter",
    "keywords": "spokeline.model.keywords",
    "reply": "spokeline.model.reply",
}
# Roles that a configured completion model fills unless they have a model of their own.
COMPLETION_ROLES = {"keywords", "reply"}
# Names a folder to which every distinct request is appended: function, model, arguments, prompt and error.
REQUEST_LOG_SETTING = "spokeline.model.requests"
REQUEST_SCHEMA = "function string, model string, arguments array<string>, prompt string, error string"

DEFAULT_BACKENDS: dict[str, Callable[[], Backend]] = {
    "embedding": lambda: HashingEmbedder(256),
    "completion": ExtractiveCompleter,
    "translation": GlossaryTranslator,
    "sentiment": LexiconSentiment,
    "classification": TermClassifier,
    "aspects": AspectSentiment,
    "filter": lambda: None,  # the filter knows its own terms
    "keywords": KeywordPicker,
    "reply": ReplyWriter,
}


def configured_backend(spark, role: str) -> Backend | None:
    """The backend for ``role``: the factory named in the session setting, else the default."""
    spec = spark.conf.get(MODEL_SETTINGS[role], None)
    if not spec and role in COMPLETION_ROLES:
        spec = spark.conf.get(MODEL_SETTINGS["completion"], None)
    if not spec:
        return DEFAULT_BACKENDS[role]()
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)()


def with_arguments(backend: Backend, arguments: dict) -> Backend:
    """``backend`` bound to those of ``arguments`` that its signature names (all, if it takes ``**``)."""
    taken = inspect.signature(backend).parameters
    if not any(p.kind is inspect.Parameter.VAR_KEYWORD for p in taken.values()):
        arguments = {k: v for k, v in arguments.items() if k in taken}
    return partial(backend, **arguments) if arguments else backend


def _run_backend(backend: Backend, retries: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def call(inputs: list) -> list:
        last = None
        for _ in range(retries + 1):
            try:
                outs = list(backend(inputs))
                if len(outs) != len(inputs):
                    raise ValueError(f"backend returned {len(outs)} outputs for {len(inputs)} inputs")
                return outs
            except Exception as e:  # retried, then reported per row
                last = e
        raise last

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            inputs = pdf["_in"].tolist()
            try:
                outs, errs = call(inputs), [None] * len(inputs)
            except Exception:
                outs, errs = [], []
                for x in inputs:
                    try:
                        outs.append(call([x])[0])
                        errs.append(None)
                    except Exception as e:
                        outs.append(None)
                        errs.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"_in": inputs, "_out": outs, "_error": errs})

    return run


def _log_requests(results: DataFrame, function: str, arguments: dict) -> None:
    """Append the requests behind ``results`` to the session's request log, if it has one."""
    folder = results.sparkSession.conf.get(REQUEST_LOG_SETTING, None)
    if folder:
        values = [x for k, v in arguments.items() if k != "model" for x in (v if isinstance(v, list) else [v])]
        results.select(
            F.lit(function).alias("function"),
            F.lit(arguments.get("model")).cast("string").alias("model"),
            F.lit(values).cast("array<string>").alias("arguments"),
            F.col("_in").alias("prompt"),
            F.col("_error").alias("error"),
        ).write.mode("append").parquet(folder)


def apply_per_distinct(
    df: DataFrame,
    input_col: Column | str,
    backend: Backend,
    out_type: T.DataType,
    out_col: str,
    error_col: str | None = "error",
    store_path: str | None = None,
    retries: int = 2,
    arguments: dict | None = None,
    function: str | None = None,
) -> DataFrame:
    """``df`` with the backend's output for ``input_col`` as ``out_col`` (and ``error_col``).

    NULL inputs are not sent and give NULL output and NULL error. The outputs are written to
    ``store_path`` (default: a fresh folder below the checkpoint root) before they are joined back,
    so every distinct input reaches the model once per call of this function. ``arguments`` go to the
    backend as :func:`with_arguments` says. ``function`` is the name under which the session's request log
    (``spokeline.model.requests``) lists the requests.
    """
    inp = F.col(input_col) if isinstance(input_col, str) else input_col
    keyed = df.withColumn("_in_key", inp)
    distinct = keyed.select(F.col("_in_key").alias("_in")).where(F.col("_in").isNotNull()).distinct()
    # Each row may be a slow call: an explicit number of tasks keeps adaptive execution from merging them.
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    distinct = distinct.repartition(tasks)
    schema = T.StructType(
        [
            T.StructField("_in", T.StringType()),
            T.StructField("_out", out_type),
            T.StructField("_error", T.StringType()),
        ]
    )
    results = distinct.mapInPandas(_run_backend(with_arguments(backend, arguments or {}), retries), schema)
    store = store_path or new_work_dir(df.sparkSession, "model_outputs")
    results.write.mode("overwrite").parquet(store)
    results = df.sparkSession.read.schema(schema).parquet(store)
    if function:
        _log_requests(results, function, arguments or {})
    joined = keyed.join(broadcast_if_small(results), keyed["_in_key"] == results["_in"], "left")
    out = joined.drop("_in", "_in_key").withColumnRenamed("_out", out_col)
    if error_col is None:
        return out.drop("_error")
    return out.withColumnRenamed("_error", error_col)
