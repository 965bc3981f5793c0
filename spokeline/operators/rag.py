"""Retrieval-augmented answering over tables of questions: context, prompt and answer.

All steps are per question: hits are at most ``k`` rows per question, so gathering them into one
context string is a small group; questions without hits keep their row through left joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default wording of the answer prompt: system instructions and section headings.
SYSTEM_PROMPT = (
    "You answer questions from customers of a bike-share service. Thank the customer for the "
    "question, answer only from the terms excerpts below, and say plainly when the excerpts are not "
    "enough to answer."
)
QUESTION_HEADING = "## Customer question"
EXCERPTS_HEADING = "## Terms excerpts"
NOTHING_FOUND = "No relevant terms excerpts were found."
HIT_SEPARATOR = "\n\n---\n\n"


def render_hit(page_col: str | None = "page_index", text_col: str = "chunk_text", keyword_col: str | None = None) -> Column:
    """A header line ``[page_index=N | keyword=K]`` and the chunk text.

    A header part is left out when its value is NULL (or an empty keyword); page 0 is shown. With no
    header part the hit is the text alone.
    """
    parts = []
    if page_col is not None:
        parts.append(F.when(F.col(page_col).isNotNull(), F.concat(F.lit("page_index="), F.col(page_col).cast("string"))))
    if keyword_col is not None:
        parts.append(
            F.when(F.coalesce(F.length(keyword_col), F.lit(0)) > 0, F.concat(F.lit("keyword="), F.col(keyword_col)))
        )
    header = F.concat_ws(" | ", *parts) if parts else F.lit("")
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.when(header != "", F.concat(F.lit("["), header, F.lit("]\n"), text)).otherwise(text)


def contexts(questions: DataFrame, hits: DataFrame, key: str = "question_id", rank_col: str = "rank",
             keyword_col: str | None = None) -> DataFrame:
    """``key, context, n_hits``: the rendered hits joined in rank order; '' for a question without hits."""
    rendered = hits.select(key, F.struct(F.col(rank_col).alias("r"), render_hit(keyword_col=keyword_col).alias("t")).alias("_h"))
    per_q = rendered.groupBy(key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_h")), lambda h: h["t"]), HIT_SEPARATOR).alias("context"),
        F.count(F.lit(1)).alias("n_hits"),
    )
    return questions.select(key).join(per_q, key, "left").select(
        key, F.coalesce("context", F.lit("")).alias("context"), F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits")
    )


def final_prompt(
    question: Column,
    context: Column,
    system_prompt: str = SYSTEM_PROMPT,
    question_heading: str = QUESTION_HEADING,
    excerpts_heading: str = EXCERPTS_HEADING,
    nothing_found: str = NOTHING_FOUND,
) -> Column:
    """System prompt, the question section and the excerpts section (or the nothing-found line)."""
    excerpts = F.when(F.coalesce(context, F.lit("")).rlike(r"^\s*$"), F.lit(nothing_found)).otherwise(context)
    return F.concat(
        F.lit(system_prompt + "\n\n" + question_heading + "\n"),
        F.coalesce(question, F.lit("")),
        F.lit("\n\n" + excerpts_heading + "\n"),
        excerpts,
    )
