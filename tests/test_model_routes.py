"""What reaches the models: requests, prompts over whole groups of texts, and ride figures of every hour."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from spokeline.operators import text_ai
from spokeline.operators.prompt_tree import answer_groups
from spokeline.operators.ride_figures import figures_text, hourly_totals
from spokeline.plans import dashboard, reviews


def test_each_distinct_request_is_logged_once(spark, odd):
    texts = spark.read.parquet(f"{odd}/user_reviews.parquet").select("review_text").toPandas()["review_text"]
    counts = Counter(t for t in texts if t is not None and t.strip())
    got = reviews.review_model_requests(spark, odd, model="large").collect()
    assert len(got) == 7 * len(counts) == len({(r.function, r.review_text) for r in got})
    for r in got:
        assert r.n_reviews == counts[r.review_text] and r.prompt.endswith(r.review_text)
        assert r.model == ("large" if r.function in ("keywords", "reply") else None)
    arguments = {r.function: r.arguments for r in got}
    assert arguments["translate"] == ["ja", "en"] and arguments["classify"] == reviews.CATEGORIES
    assert arguments["entity_sentiment"] == reviews.ASPECTS and arguments["reply"] == []


def test_keywords_must_occur_in_the_text(spark):
    # made-up reviews for the test
    df = spark.createDataFrame([(1, "Brakes squeak loudly"), (2, "Fine ride"), (3, "  ")], "id long, t string")
    out = text_ai.extract_keywords(df, "t", "Keywords: ", backend=lambda ps: ["brakes, engine、 squeak"] * len(ps))
    got = {r.id: (r.extracted_word, r.extracted_word_error) for r in out.collect()}
    assert got[1] == ("brakes, squeak", None) and got[3] == (None, None)
    assert got[2][0] is None and "no keyword" in got[2][1]


def test_reply_is_asked_for_with_category_and_tone(spark):
    # a made-up review for the test
    df = spark.createDataFrame([("Flat tires", "bike upkeep", -0.5), ("", None, None)], "t string, c string, s double")
    out = text_ai.draft_reply(df, reviews.REPLY_PROMPT, "t", "c", "s", backend=lambda ps: ps).collect()
    assert {"Category: bike upkeep", "Tone: apologise", "Review: Flat tires"} <= set(out[0].auto_reply.split("\n"))
    assert out[1].auto_reply is None


def test_filter_model_is_a_session_setting(spark, odd):
    spark.conf.set("spokeline.model.filter", "tests.test_model_routes:keep_all")
    try:
        kept = reviews.pricing_reviews(spark, odd).count()
    finally:
        spark.conf.unset("spokeline.model.filter")
    texts = spark.read.parquet(f"{odd}/user_reviews.parquet").toPandas()["review_text"]
    assert kept == sum(t is not None and bool(t.strip()) for t in texts)


def keep_all():
    """A filter backend for the test: true for every text."""
    return lambda texts: [True] * len(texts)


def collect_marks(prompts):
    """Answers with the marks <n> in the prompt, and fails on a made-up bad text. No prompt may be over 1,010 characters."""
    assert all(len(p) <= 1010 for p in prompts) and not any("bad" in p for p in prompts)
    return [" ".join(sorted(set(re.findall(r"<\d>", p)))) for p in prompts]


def test_every_text_reaches_its_groups_answer(spark):
    rows = [("a", f"{'x' * (i * 37 % 400)} <{i % 10}> {i}") for i in range(300)] + [(None, "<1>"), (None, None), (None, "")]
    rows += [("long", "y" * 5000 + "<7>"), ("fails", "bad")] + [("fails", f"{'z' * 300} {i}") for i in range(20)]
    got = answer_groups(spark.createDataFrame(rows, "g string, t string"), ["g"], "t", "Marks: ", collect_marks, budget=1000).collect()
    answers = {r.g: r.answer for r in got}
    assert answers == {"a": " ".join(f"<{i}>" for i in range(10)), None: "<1>", "long": "<7>", "fails": None}
    assert len(got) == 4 and [r.error is not None for r in got if r.g == "fails"] == [True]


def test_digests_add_up(spark, odd):
    out = reviews.review_theme_digest(spark, odd).collect()
    texts = spark.read.parquet(f"{odd}/user_reviews.parquet").toPandas()
    texts = texts[[t is not None and bool(t.strip()) for t in texts["review_text"]]]
    assert sum(r.n_reviews for r in out) == len(texts) and len({(r.month, r.category) for r in out}) == len(out)
    assert all(r.digest for r in out)


def test_figures_count_every_hour(spark):
    start = dt.datetime(2019, 1, 1)
    rows = [(start + dt.timedelta(hours=i), 600) for i in range(3000)]
    rows += [(dt.datetime(2019, 12, 31, 13, m), None) for m in range(9)] + [(None, 60)]
    trips = spark.createDataFrame(rows, "starttime timestamp_ntz, tripduration bigint")
    text = figures_text(hourly_totals(trips))
    assert "busiest hour, 利用が一番多い時間帯: hour 13 of the day (13時), 134 rides" in text
    assert text.startswith("Rides in total 合計: 3010, 10.0 minutes on average")
    assert figures_text(hourly_totals(trips.where(F.lit(False)))).startswith("Rides in total 合計: 0\n")


def test_questions_get_one_answer_per_text(spark, odd):
    rows = dashboard.hourly_question_answers(spark, odd).collect()
    trips = spark.read.parquet(f"{odd}/bike_trips.parquet")
    busiest = trips.where("starttime is not null").groupBy(F.hour("starttime").alias("h")).count().orderBy(F.desc("count"), "h").first().h
    answers = {}
    for r in rows:
        assert r.question_text.strip() and answers.setdefault(r.question_text, r.answer) == r.answer
    assert f"hour {busiest} of" in answers["利用が一番多い時間帯はいつですか？"]
