"""Text enrichment operators: completion, translation, sentiment, classification, aspects, filters,
keywords and reply drafts. Each sends every distinct non-blank text to its backend once.

NULL, empty and blank texts (ASCII or ideographic spaces) are never sent; their outputs are NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions import fill_prompt, is_blank
from spokeline.operators.models import (
    AspectSentiment,
    Backend,
    ExtractiveCompleter,
    GlossaryTranslator,
    KeywordPicker,
    LexiconSentiment,
    ReplyWriter,
    TermClassifier,
    TermFilter,
    apply_per_distinct,
)


def _nonblank(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~is_blank(col), col)


def complete(
    df: DataFrame,
    prompt_col: str,
    out_col: str = "response",
    model: str = "extractive",
    backend: Backend | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """``COMPLETE(model, prompt)``: one response per row, one backend call per distinct prompt."""
    backend = backend or ExtractiveCompleter()
    out = apply_per_distinct(
        df, _nonblank(prompt_col), backend, T.StringType(), out_col, f"{out_col}_error", store_path,
        arguments={"model": model}, function="complete",
    )
    return out.withColumn("model", F.lit(model))


def translate(
    df: DataFrame, text_col: str, out_col: str = "translation", backend: Backend | None = None,
    source: str = "ja", target: str = "en", store_path: str | None = None,
) -> DataFrame:
    """``TRANSLATE(text, source, target)`` with a translation backend (default: glossary ja to en)."""
    backend = backend or GlossaryTranslator()
    return apply_per_distinct(
        df, _nonblank(text_col), backend, T.StringType(), out_col, f"{out_col}_error", store_path,
        arguments={"source": source, "target": target}, function="translate",
    )


def sentiment(
    df: DataFrame, text_col: str, out_col: str = "sentiment_score", backend: Backend | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """``SENTIMENT(text)``: a score in [-1, 1], clipped to that range whatever the backend returns."""
    backend = backend or LexiconSentiment()
    out = apply_per_distinct(
        df, _nonblank(text_col), backend, T.DoubleType(), out_col, f"{out_col}_error", store_path, function="sentiment"
    )
    score = F.col(out_col)
    # explicit bounds: least/greatest would turn a NULL score into a bound
    return out.withColumn(
        out_col, F.when(score > 1, F.lit(1.0)).when(score < -1, F.lit(-1.0)).otherwise(score)
    )


def classify(
    df: DataFrame, text_col: str, labels: list[str], out_col: str = "category",
    backend: Backend | None = None, store_path: str | None = None,
) -> DataFrame:
    """``AI_CLASSIFY(text, labels)``: the first-ranked label; a label outside ``labels`` is an error."""
    backend = backend or TermClassifier()
    out = apply_per_distinct(
        df, _nonblank(text_col), backend, T.ArrayType(T.StringType()), "_labels", "error", store_path,
        arguments={"labels": labels}, function="classify",
    )
    first = F.get(F.col("_labels"), 0)
    allowed = F.array(*[F.lit(x) for x in labels])
    return out.withColumn(
        "error",
        F.when(F.col("error").isNotNull(), F.col("error")).when(
            first.isNotNull() & ~F.array_contains(allowed, first),
            F.concat(F.lit("label outside the label set: "), first),
        ),
    ).withColumn(out_col, F.when(F.array_contains(allowed, first), first)).drop("_labels")


ASPECT_SCHEMA = T.ArrayType(
    T.StructType([T.StructField("entity", T.StringType()), T.StructField("sentiment", T.StringType())])
)
SENTIMENT_LABELS = ["positive", "negative", "neutral", "mixed", "unknown"]


def entity_sentiment(
    df: DataFrame, text_col: str, entities: list[str], backend: Backend | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """``ENTITY_SENTIMENT(text, entities)``: one row per input row and entity with its label.

    Blank texts are not sent and get 'unknown' for every entity, as does an entity the backend
    leaves out; callers drop the rows they do not want before calling.
    """
    backend = backend or AspectSentiment()
    out = apply_per_distinct(
        df, _nonblank(text_col), backend, ASPECT_SCHEMA, "_aspects", "error", store_path,
        arguments={"entities": entities}, function="entity_sentiment",
    )
    ents = F.array(*[F.lit(e) for e in entities])
    return out.select(
        "*", F.explode(ents).alias("entity")
    ).withColumn(
        "sentiment",
        F.coalesce(
            F.get(
                F.transform(
                    F.filter("_aspects", lambda a: a["entity"] == F.col("entity")), lambda a: a["sentiment"]
                ),
                0,
            ),
            F.lit("unknown"),
        ),
    ).withColumn(
        "sentiment",
        F.when(F.array_contains(F.array(*[F.lit(x) for x in SENTIMENT_LABELS]), F.col("sentiment")),
               F.col("sentiment")).otherwise("unknown"),
    ).drop("_aspects")


def ai_filter(
    df: DataFrame, template: str, text_col: str, backend: Backend | None = None,
    terms: list[str] | None = None, store_path: str | None = None,
) -> DataFrame:
    """``WHERE AI_FILTER(PROMPT(template, text))``: keep rows the backend answers true for.

    The default backend answers by term match, on the filled prompt's text part only.
    """
    out = ai_flag(df, template, text_col, "_keep", backend, terms, store_path)
    return out.where(F.col("_keep")).drop("_keep", "_keep_error")


def ai_flag(
    df: DataFrame, template: str, text_col: str, out_col: str, backend: Backend | None = None,
    terms: list[str] | None = None, store_path: str | None = None,
) -> DataFrame:
    """``df`` with the answer of :func:`ai_filter` as a column, and ``<out_col>_error``."""
    backend = backend or TermFilter(terms or [], ignore=re.split(r"\{\d+\}", template))
    prompted = df.withColumn("_prompt", F.when(~is_blank(text_col), fill_prompt(template, text_col)))
    return apply_per_distinct(prompted, "_prompt", backend, T.BooleanType(), out_col, f"{out_col}_error", store_path,
                              function="filter").drop("_prompt")


def extract_keywords(
    df: DataFrame, text_col: str, instruction: str, out_col: str = "extracted_word", model: str | None = None,
    backend: Backend | None = None, store_path: str | None = None,
) -> DataFrame:
    """``df`` with a model's keywords for each text, comma separated, and ``<out_col>_error``.

    The prompt is ``instruction`` followed by the text. Of the answer only terms that occur in the text are kept; an answer without
    any is an error.
    """
    prompted = df.withColumn("_prompt", F.when(~is_blank(text_col), F.concat(F.lit(instruction), F.col(text_col))))
    error = f"{out_col}_error"
    out = apply_per_distinct(prompted, "_prompt", backend or KeywordPicker(), T.StringType(), "_answer", error, store_path,
                             arguments={"model": model}, function="keywords")
    terms = F.array_distinct(F.transform(F.split("_answer", r"[,、\n]"), lambda t: F.trim(t)))
    kept = F.filter(terms, lambda t: (t != "") & F.contains(F.lower(text_col), F.lower(t)))
    missing = F.col("_answer").isNotNull() & (F.size(kept) == 0)
    return out.withColumns({
        out_col: F.when(F.size(kept) > 0, F.array_join(kept, ", ")),
        error: F.when(missing, F.concat(F.lit("no keyword is in the text: "), F.col("_answer"))).otherwise(F.col(error)),
    }).drop("_prompt", "_answer")


def reply_prompt(template: str, text: Column, category: Column, score: Column) -> Column:
    """``template`` filled with the text, its category and the tone that its sentiment score asks for."""
    tone = F.when(score < 0, "apologise").otherwise("thank")
    return fill_prompt(template, text, F.coalesce(category, F.lit("unknown")), tone)


def draft_reply(
    df: DataFrame, template: str, text_col: str, category_col: str, sentiment_col: str, out_col: str = "auto_reply",
    model: str | None = None, backend: Backend | None = None, store_path: str | None = None,
) -> DataFrame:
    """``df`` with a model's reply to each text, asked for with the text's category and tone, and ``<out_col>_error``."""
    prompt = reply_prompt(template, F.col(text_col), F.col(category_col), F.col(sentiment_col))
    prompted = df.withColumn("_prompt", F.when(~is_blank(text_col), prompt))
    return apply_per_distinct(prompted, "_prompt", backend or ReplyWriter(), T.StringType(), out_col, f"{out_col}_error", store_path,
                              arguments={"model": model}, function="reply").drop("_prompt")
