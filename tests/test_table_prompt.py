"""The table prompt budget: whole table up to the budget, first rows and a marker beyond it."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokeline.operators.table_prompt import TRUNCATION_MARKER, table_text
from spokeline.plans import dashboard


def _table(spark, n, width):
    return spark.createDataFrame([(i, "x" * width) for i in range(n)], "k long, v string")


def test_exact_budget_is_not_truncated(spark):
    # header "k | v" is 5 characters; each row "i | xxxx" plus its line end
    df = _table(spark, 10, 1)
    total = 5 + sum(len(f"{i} | x") + 1 for i in range(10))
    t = table_text(df, [F.col("k")], budget=total)
    assert not t.truncated and t.total_chars == total and t.text.count("\n") == 10
    t2 = table_text(df, [F.col("k")], budget=total - 1, max_rows=3)
    assert t2.truncated and t2.text.splitlines() == ["k | v", "0 | x", "1 | x", "2 | x", TRUNCATION_MARKER]


def test_table_question_answers_hourly_questions(spark, sf001):
    out = dashboard.table_question(spark, sf001)
    q = spark.read.parquet(f"{sf001}/search_questions.parquet").where("channel = 'hourly'")
    assert out.count() == q.count()
    row = out.first()
    assert row.truncated and "## Hourly trip summary" in row.prompt and row.question_text in row.prompt
