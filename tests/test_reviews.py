"""Review enrichment jobs: exact text transforms against SQL, and the laws of the model jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions import is_blank
from spokeline.operators import text_ai
from spokeline.operators.models import ExtractiveCompleter, HashingEmbedder, TermClassifier, apply_per_distinct
from spokeline.plans import reviews
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [(reviews.normalize_display_text, reviews.NORMALIZE_DISPLAY_TEXT_SQL),
     (reviews.split_text_windows, reviews.SPLIT_TEXT_WINDOWS_SQL)],
    ids=["normalize_display_text", "split_text_windows"],
)
def test_text_transforms_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def _reviews_odd(spark, odd):
    return spark.read.parquet(f"{odd}/user_reviews.parquet")


def test_category_laws(spark, odd):
    out = reviews.review_category(spark, odd)
    src = _reviews_odd(spark, odd)
    assert out.count() == src.count()
    joined = out.join(src, "review_id")
    labels = {r.category for r in out.select("category").distinct().collect()}
    assert labels <= set(reviews.CATEGORIES) | {None}
    assert joined.where(is_blank("review_text") & F.col("category").isNotNull()).count() == 0
    per_text = joined.where(~is_blank("review_text")).groupBy("review_text").agg(F.countDistinct("category").alias("n"))
    assert per_text.where("n > 1").count() == 0


def test_sentiment_range_and_nulls(spark, odd):
    out = reviews.review_sentiment(spark, odd).join(_reviews_odd(spark, odd), "review_id")
    assert out.where((F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1)).count() == 0
    assert out.where(is_blank("review_text") & F.col("sentiment_score").isNotNull()).count() == 0


def test_aspects_four_rows_per_review(spark, odd):
    out = reviews.review_aspect_sentiment(spark, odd)
    n = _reviews_odd(spark, odd).where(~is_blank("review_text")).count()
    assert out.count() == 4 * n
    assert {r.sentiment for r in out.select("sentiment").distinct().collect()} <= set(text_ai.SENTIMENT_LABELS)


def test_pricing_is_subset_and_keeps_identical_texts_together(spark, odd):
    kept = reviews.pricing_reviews(spark, odd)
    src = _reviews_odd(spark, odd)
    assert kept.columns == src.columns
    assert kept.join(src, "review_id", "left_anti").count() == 0
    kept_texts = kept.select("review_text").distinct()
    same_text = src.join(kept_texts, "review_text")
    assert same_text.count() == kept.count()
    assert kept.where(is_blank("review_text")).count() == 0


def test_failing_backend_reports_errors_and_continues(spark):
    # made-up texts for the test; the backend fails on one of them
    def flaky(texts):
        if "boom" in texts:
            raise RuntimeError("model unavailable")
        return [[t.upper()] for t in texts]

    df = spark.createDataFrame([(1, "ok"), (2, "boom"), (3, "ok"), (4, None)], "id long, t string")
    out = apply_per_distinct(df, "t", flaky, T.ArrayType(T.StringType()), "out").orderBy("id").collect()
    assert [r.out for r in out] == [["OK"], None, ["OK"], None]
    assert out[1].error.startswith("RuntimeError") and out[0].error is None and out[3].error is None


def test_backend_sees_each_distinct_text_once(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def counting(texts):
        calls.add(len(texts))
        return [len(t) for t in texts]

    df = spark.createDataFrame([(i, "same" if i % 2 else "other") for i in range(100)], "id long, t string")
    out = apply_per_distinct(df, "t", counting, T.LongType(), "n")
    assert out.count() == 100 and out.where("n is null").count() == 0
    out.collect()
    assert calls.value == 2


def test_keywords_and_replies(spark, odd):
    kw = reviews.extract_keywords(spark, odd)
    assert kw.count() == _reviews_odd(spark, odd).count()
    rep = reviews.draft_reply(spark, odd)
    rows = rep.where(~is_blank("review_text")).select("auto_reply").collect()
    assert rows and all(r.auto_reply and r.auto_reply.startswith("Dear customer") for r in rows)


def test_default_filter_judges_the_text_not_the_prompt(spark):
    # made-up reviews for the test
    df = spark.createDataFrame([(1, "The fee was too high"), (2, "Nice ride by the river")], "id long, t string")
    kept = text_ai.ai_filter(df, reviews.PRICING_PROMPT, "t", terms=["fee", "price"])
    assert [r.id for r in kept.collect()] == [1]


def upper_backend():
    """A made-up translation backend for the test: upper-cases the text."""
    return lambda texts: [t.upper() for t in texts]


def test_backend_is_configured_by_session_setting(spark, odd):
    spark.conf.set("spokeline.model.translation", "tests.test_reviews:upper_backend")
    try:
        out = reviews.review_translation(spark, odd).where("translation is not null").first()
    finally:
        spark.conf.unset("spokeline.model.translation")
    assert out.translation == out.review_text.upper()


class ArgumentEcho:
    """A made-up backend for the test: answers with the arguments that it was called with."""

    def __init__(self, wrap):
        self.wrap = wrap

    def __call__(self, texts, **arguments):
        return [self.wrap(str(sorted(arguments.items()))) for _ in texts]


def test_backends_receive_the_arguments(spark):
    # a made-up review for the test
    df = spark.createDataFrame([("The parcel came late",)], "t string")
    done = text_ai.complete(df, "t", model="large", backend=ArgumentEcho(str)).first()
    assert (done.response, done.model) == ("[('model', 'large')]", "large")
    there = text_ai.translate(df, "t", backend=ArgumentEcho(str), source="fr", target="de").first()
    assert there.translation == "[('source', 'fr'), ('target', 'de')]"
    labelled = text_ai.classify(df, "t", ["delivery", "billing"], backend=ArgumentEcho(lambda a: [a])).first()
    assert labelled.error.endswith("[('labels', ['delivery', 'billing'])]")
    assert text_ai.classify(df, "t", ["parcel", "billing"]).first().category == "parcel"
    assert text_ai.entity_sentiment(df, "t", ["parcel"]).first().sentiment == "negative"


def test_default_backends_match_whole_words_and_do_not_echo():
    # made-up reviews and prompts for the test
    category = TermClassifier()
    assert category(["I feel great", "very happy", "the fees are high"]) == [["other"], ["other"], ["price", "other"]]
    answer = ExtractiveCompleter()
    assert answer(["Name the keywords: Brakes squeak."]) == ["Brakes squeak."]
    prompt = (
        "Answer from the excerpts.\n\n## Customer question\nHow much is the overtime fee?\n\n## Terms excerpts\n"
        "The overtime fee is 3 dollars.\n# Weather\nRides stop in storms."
    )
    assert answer([prompt])[0].startswith("The overtime fee is 3 dollars.")


def test_texts_without_known_words_still_get_a_vector():
    # made-up questions for the test
    korean, marks, blank = HashingEmbedder(64)(["요금은 얼마입니까", "???", " "])
    assert any(korean) and any(marks) and not any(blank)
