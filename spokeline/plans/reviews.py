"""Customer review jobs: display text, translation, sentiment, categories, aspects, pricing filter,
keywords, reply drafts, prompt completion and the combined enrichment table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import fill_prompt, is_blank, normalize_escapes
from spokeline.operators import lexicons as lex
from spokeline.operators import text_ai
from spokeline.operators.chunking import fixed_windows
from spokeline.operators.models import REQUEST_LOG_SETTING, REQUEST_SCHEMA, Backend, configured_backend
from spokeline.operators.prompt_tree import answer_groups
from spokeline.session import conf_override, configure, new_work_dir
from spokeline.tables import read_table

CATEGORIES = ["support", "bike upkeep", "app", "price", "other"]
ASPECTS = ["Support Service", "Bicycle", "Application", "Pricing"]
# The filter prompt of the pricing job; {0} is the review's English translation.
PRICING_PROMPT = "The review from a customer is mentioned about pricing. the review：{0}"
# The model that completes prompts, unless the caller names another.
COMPLETION_MODEL = "claude-3-7-sonnet"
KEYWORD_INSTRUCTION = "Pick up to three keywords from this customer review, comma separated: "
# {0} is the review text, {1} its category and {2} the tone to take.
REPLY_PROMPT = (
    "Write a reply to this customer review. Start with a greeting, thank the customer or apologise as the tone says, "
    "and name one concrete improvement for the category.\nCategory: {1}\nTone: {2}\nReview: {0}"
)
DIGEST_INSTRUCTION = "Say in a few sentences what these customers praise and what they complain about:\n"


def _model(spark: SparkSession, role: str):
    return configured_backend(spark, role)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "user_reviews")


def _store(spark: SparkSession, job: str, name: str) -> str:
    return f"{new_work_dir(spark, job)}/{name}"


def normalize_display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with literal backslash escapes turned into line breaks and tabs."""
    return _reviews(spark, data_dir).select("review_id", normalize_escapes("review_text").alias("display_text"))


def split_text_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """300-character windows overlapping by 30 of every non-empty review text."""
    r = _reviews(spark, data_dir).where(F.col("review_text").isNotNull() & (F.length("review_text") > 0))
    return r.select("review_id", F.posexplode(fixed_windows(F.col("review_text"), 300, 30)).alias("chunk_index", "chunk_text")).select(
        "review_id",
        F.col("chunk_index").cast("bigint"),
        "chunk_text",
        F.length("chunk_text").cast("bigint").alias("chunk_char_len"),
    )


def review_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review translated from Japanese to English."""
    out = text_ai.translate(_reviews(spark, data_dir), "review_text", "translation", _model(spark, "translation"),
                            store_path=_store(spark, "review_translation", "translations"))
    return out.select("review_id", "review_text", "translation", F.col("translation_error").alias("error"))


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment in [-1, 1] of each review's English translation."""
    store = new_work_dir(spark, "review_sentiment")
    t = text_ai.translate(_reviews(spark, data_dir), "review_text", "_en", _model(spark, "translation"), store_path=f"{store}/translations")
    s = text_ai.sentiment(t, "_en", "sentiment_score", _model(spark, "sentiment"), store_path=f"{store}/sentiment")
    return s.select("review_id", "sentiment_score")


def review_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of five categories per review (NULL for blank text), with a per-row error."""
    out = text_ai.classify(_reviews(spark, data_dir), "review_text", CATEGORIES, "category",
                           _model(spark, "classification"), store_path=_store(spark, "review_category", "labels"))
    return out.select("review_id", "category", "error")


def review_aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment toward four aspects for every review with text, on its English translation."""
    store = new_work_dir(spark, "review_aspect_sentiment")
    reviews = _reviews(spark, data_dir).where(~is_blank("review_text"))
    t = text_ai.translate(reviews, "review_text", "_en", _model(spark, "translation"), store_path=f"{store}/translations")
    out = text_ai.entity_sentiment(t, "_en", ASPECTS, _model(spark, "aspects"), store_path=f"{store}/aspects")
    return out.select("review_id", "entity", "sentiment")


def pricing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews a model judges to talk about pricing, asked on the English translation."""
    store = new_work_dir(spark, "pricing_reviews")
    reviews = _reviews(spark, data_dir)
    t = text_ai.translate(reviews, "review_text", "_en", _model(spark, "translation"), store_path=f"{store}/translations")
    kept = text_ai.ai_filter(t, PRICING_PROMPT, "_en", _model(spark, "filter"), terms=lex.CATEGORY_TERMS["price"],
                             store_path=f"{store}/filter")
    return kept.select(*reviews.columns)


def extract_keywords(spark: SparkSession, data_dir: str, model: str = COMPLETION_MODEL) -> DataFrame:
    """A few keywords per review as ``extracted_word``, picked by a model."""
    return text_ai.extract_keywords(_reviews(spark, data_dir), "review_text", KEYWORD_INSTRUCTION, "extracted_word", model,
                                    _model(spark, "keywords"), _store(spark, "extract_keywords", "answers"))


def draft_reply(spark: SparkSession, data_dir: str, model: str = COMPLETION_MODEL) -> DataFrame:
    """A model's reply draft per review as ``auto_reply``, asked for with the review's category and tone."""
    store = new_work_dir(spark, "draft_reply")
    r = _reviews(spark, data_dir)
    c = text_ai.classify(r, "review_text", CATEGORIES, "_category", _model(spark, "classification"), store_path=f"{store}/labels")
    t = text_ai.translate(c.drop("error"), "review_text", "_en", _model(spark, "translation"), store_path=f"{store}/translations")
    s = text_ai.sentiment(t, "_en", "_score", _model(spark, "sentiment"), store_path=f"{store}/sentiment")
    out = text_ai.draft_reply(s, REPLY_PROMPT, "review_text", "_category", "_score", "auto_reply", model, _model(spark, "reply"), f"{store}/replies")
    return out.select(*r.columns, "auto_reply", F.col("auto_reply_error").alias("error"))


def ai_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword prompt completed per review, one model call per distinct prompt."""
    r = _reviews(spark, data_dir).withColumn(
        "prompt", F.when(~is_blank("review_text"), F.concat(F.lit(KEYWORD_INSTRUCTION), "review_text"))
    )
    out = text_ai.complete(r, "prompt", "response", backend=_model(spark, "completion"), store_path=_store(spark, "ai_complete", "responses"))
    return out.select("review_id", "prompt", "response", "model", F.col("response_error").alias("error"))


def enrich(r: DataFrame, store: str, backend: Callable[[str], Backend | None], model: str = COMPLETION_MODEL) -> DataFrame:
    """Every review with what all model functions say about it; ``backend`` gives the backend for a role.

    All requests are sent, and their answers stored below ``store``, before this returns.
    """
    kw = text_ai.extract_keywords(r, "review_text", KEYWORD_INSTRUCTION, "extracted_word", model, backend("keywords"), f"{store}/keywords")
    c = text_ai.classify(kw, "review_text", CATEGORIES, "category", backend("classification"), store_path=f"{store}/labels")
    c = c.withColumnRenamed("error", "category_error")
    t = text_ai.translate(c, "review_text", "translation", backend("translation"), store_path=f"{store}/translations")
    s = text_ai.sentiment(t, "translation", "sentiment_score", backend("sentiment"), store_path=f"{store}/sentiment")
    p = text_ai.ai_flag(s, PRICING_PROMPT, "translation", "mentions_pricing", backend("filter"), lex.CATEGORY_TERMS["price"], f"{store}/filter")
    replied = text_ai.draft_reply(p, REPLY_PROMPT, "review_text", "category", "sentiment_score", "auto_reply", model, backend("reply"), f"{store}/replies")
    aspects = text_ai.entity_sentiment(
        t.where(~is_blank("review_text")).select("review_id", "translation"), "translation", ASPECTS,
        backend("aspects"), store_path=f"{store}/aspects",
    )
    per_review = aspects.groupBy("review_id").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "sentiment"))).alias("aspect_sentiment")
    )
    return replied.join(per_review, "review_id", "left").select(
        *r.columns, "extracted_word", "auto_reply", "category", "sentiment_score", "aspect_sentiment", "mentions_pricing",
        "translation",
    )


def review_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table with keywords, reply, category, sentiment and aspects for every review."""
    store = new_work_dir(spark, "review_enrichment")
    table = enrich(_reviews(spark, data_dir), store, partial(configured_backend, spark))
    table.write.mode("overwrite").parquet(f"{store}/enriched_reviews")
    return spark.read.parquet(f"{store}/enriched_reviews")


def _echo(texts: list) -> list:
    return texts


def _silent(texts: list) -> list:
    return [None] * len(texts)


def review_model_requests(spark: SparkSession, data_dir: str, model: str = COMPLETION_MODEL) -> DataFrame:
    """Every distinct request that the review functions would send, without asking a real model.

    A stand-in that repeats texts answers, so a translation equals its original. The requests are read from the request log.
    """
    store = new_work_dir(spark, "review_model_requests")
    reviews = _reviews(spark, data_dir)
    with conf_override(spark, {REQUEST_LOG_SETTING: f"{store}/requests"}):
        enrich(reviews, store, lambda role: _echo if role in ("translation", "keywords", "reply") else _silent, model)
    text = F.col("review_text")
    prompts = {function: text for function in ("translate", "classify", "entity_sentiment", "sentiment")}
    prompts["filter"] = fill_prompt(PRICING_PROMPT, text)
    prompts["keywords"] = F.concat(F.lit(KEYWORD_INSTRUCTION), text)
    prompts["reply"] = text_ai.reply_prompt(REPLY_PROMPT, text, F.lit(None), F.lit(None))
    texts = reviews.where(~is_blank(text)).groupBy(text).agg(F.count(F.lit(1)).alias("n_reviews"))
    sent = texts.select("*", F.explode(F.create_map(*[c for f, p in prompts.items() for c in (F.lit(f), p)])).alias("function", "prompt"))
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(f"{store}/requests")
    return requests.join(sent, ["function", "prompt"]).select("function", "review_text", "model", "arguments", "prompt", "n_reviews")


def review_theme_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and category: how many reviews, their mean rating, and what they praise and complain about."""
    store = new_work_dir(spark, "review_theme_digest")
    r = _reviews(spark, data_dir).where(~is_blank("review_text"))
    c = text_ai.classify(r, "review_text", CATEGORIES, "category", _model(spark, "classification"), store_path=f"{store}/labels")
    c = c.withColumn("month", F.trunc("review_date", "month"))
    group = ["month", "category"]
    numbers = c.groupBy(*group).agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"))
    digests = answer_groups(c, group, "review_text", DIGEST_INSTRUCTION, _model(spark, "completion"), "digest", function="complete")
    same = [F.col(f"n.{x}").eqNullSafe(F.col(f"d.{x}")) for x in group]
    return numbers.alias("n").join(digests.alias("d"), same, "left").select("n.*", "digest")


NORMALIZE_DISPLAY_TEXT_SQL = r"""
SELECT review_id,
       replace(replace(replace(coalesce(review_text, ''), '\r\n', chr(10)), '\n', chr(10)), '\t', chr(9))
         AS display_text
FROM user_reviews
"""

SPLIT_TEXT_WINDOWS_SQL = """
WITH r AS (SELECT review_id, review_text AS t, length(review_text) AS n FROM user_reviews
           WHERE review_text IS NOT NULL AND length(review_text) > 0),
w AS (SELECT review_id, t, unnest(range(0, CASE WHEN n <= 300 THEN 1
                                            ELSE CAST(ceil((n - 30) / 270.0) AS BIGINT) END)) AS k FROM r)
SELECT review_id, k AS chunk_index, substring(t, 270 * k + 1, 300) AS chunk_text,
       length(substring(t, 270 * k + 1, 300)) AS chunk_char_len
FROM w
"""
