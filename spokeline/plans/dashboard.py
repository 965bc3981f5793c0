"""Dashboard questions answered from the hourly trip figures.

:func:`table_question` puts the hourly summary itself into the prompt and cuts it where it is too long.
:func:`hourly_question_answers` puts figures rolled up from every hour there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions import is_blank
from spokeline.operators import text_ai
from spokeline.operators.models import MODEL_SETTINGS, Backend, ExtractiveCompleter, configured_backend
from spokeline.operators.ride_figures import figures_text, hourly_totals
from spokeline.operators.table_prompt import table_text
from spokeline.operators.trips import hourly_stats
from spokeline.session import configure, new_work_dir
from spokeline.tables import read_table

# The question prompt; {table} is the hourly summary as text and {question} the user's question.
TABLE_QUESTION_PROMPT = (
    "You analyse bike-share usage. Answer the question using only the hourly trip summary below.\n"
    "## Hourly trip summary\n{table}\n\n## Question\n{question}"
)

FIGURES_PROMPT = (
    "You analyse bike-share usage. Answer the question briefly, using only the figures below.\n"
    "## Figures\n{figures}\n\n## Question\n"
)


def _hourly_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_questions").where((F.col("channel") == "hourly") & ~is_blank("question_text"))


def hourly_question_answers(spark: SparkSession, data_dir: str, backend: Backend | None = None, model: str = "extractive") -> DataFrame:
    """Answer every 'hourly' question from the figures of all hours.

    A failed model call leaves no answer; its error stays with the stored answers.
    """
    spark = configure(spark)
    figures = figures_text(hourly_totals(read_table(spark, data_dir, "bike_trips")))
    if backend is None:
        # without a model, the one fact that fits the question best
        configured = spark.conf.get(MODEL_SETTINGS["completion"], None)
        backend = configured_backend(spark, "completion") if configured else ExtractiveCompleter(sentences=1)
    prompt = F.concat(F.lit(FIGURES_PROMPT.format(figures=figures)), F.col("question_text"))
    questions = _hourly_questions(spark, data_dir).withColumn("prompt", prompt)
    store = f"{new_work_dir(spark, 'hourly_question_answers')}/answers"
    answered = text_ai.complete(questions, "prompt", "answer", model, backend, store)
    return answered.select("question_id", "question_text", "answer")


def table_question(spark: SparkSession, data_dir: str, backend: Backend | None = None, model: str = "extractive") -> DataFrame:
    """Answer every 'hourly' question from the hourly summary placed in the prompt."""
    spark = configure(spark)
    summary = hourly_stats(read_table(spark, data_dir, "bike_trips"), with_distance=False)
    table = table_text(summary, [F.col("hour").asc_nulls_last()])
    before, after = TABLE_QUESTION_PROMPT.split("{table}")
    q_before, q_after = after.split("{question}")
    prompts = _hourly_questions(spark, data_dir).withColumn(
        "prompt", F.concat(F.lit(before + table.text + q_before), F.col("question_text"), F.lit(q_after))
    )
    store = f"{new_work_dir(spark, 'table_question')}/answers"
    answered = text_ai.complete(prompts, "prompt", "answer", model, backend, store)
    return answered.select(
        "question_id", "question_text", "prompt", "answer", "model",
        F.lit(table.truncated).alias("truncated"), F.col("answer_error").alias("error"),
    )
