"""One answer drawn from more text than a prompt holds.

Each group's texts are dealt to prompts within a character budget, and the answers are dealt again until a group has
one. A level shortens its input at least fourfold, so the number of levels grows with the logarithm of the longest group. No
task holds a group: prompts are filled within parts of a group, each of about ``PROMPTS_PER_PART`` prompts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.operators.models import Backend, apply_per_distinct
from spokeline.session import new_work_dir

PROMPTS_PER_PART = 64
BUDGET_CHARS = 15_000


def _prompts(texts: DataFrame, group: list[str], instruction: str, budget: int) -> DataFrame:
    """(*group, _prompt, _error): prompts that hold every text of their group once, each within ``budget``."""
    half = budget // 2
    # a text over half a prompt is cut, so that what starts within the first half of a prompt also ends in it
    pieces = texts.select(
        *group, "_error",
        F.explode(F.transform(F.sequence(F.lit(0), F.ceil(F.length("_text") / half).cast("int") - 1),
                              lambda i: F.substr(F.col("_text"), i * half + 1, F.lit(half)))).alias("_text"),
    ).where("_text != ''")
    size = F.length("_text") + 1
    sizes = pieces.groupBy(*group).agg(F.ceil(F.sum(size) / (half * PROMPTS_PER_PART)).alias("_parts"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in group]
    dealt = pieces.alias("p").join(sizes.alias("s"), same).select("p.*", F.pmod(F.xxhash64("_text"), "_parts").alias("_part"))
    before = Window.partitionBy(*group, "_part").orderBy("_text").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn("_number", F.floor(F.coalesce(F.sum(size).over(before), F.lit(0)) / half))
    joined = dealt.groupBy(*group, "_part", "_number").agg(
        F.array_join(F.sort_array(F.collect_list("_text")), "\n").alias("_texts"), F.max("_error").alias("_error")
    )
    return joined.select(*group, F.concat(F.lit(instruction), F.col("_texts")).alias("_prompt"), "_error")


def answer_groups(
    texts: DataFrame, group: list[str], text_col: str, instruction: str, backend: Backend, out_col: str = "answer",
    budget: int = BUDGET_CHARS, function: str | None = None, arguments: dict | None = None,
) -> DataFrame:
    """(*group, out_col, error): the backend's answer to ``instruction``, drawn from every distinct text of each group.

    ``budget`` limits the characters of text in a prompt. Answers are cut at an eighth of it before they are
    combined. Null and empty texts don't count. If a call fails for good, its group has no answer but the error.
    """
    path = new_work_dir(texts.sparkSession, "prompt_tree")
    found = texts.select(*group, F.col(text_col).alias("_text"), F.lit(None).cast("string").alias("_error"))
    found = found.where("_text != ''").distinct()
    done, level = None, 0
    while True:
        prompts = _prompts(found, group, instruction, budget)
        prompts.write.parquet(f"{path}/{level}/prompts")
        prompts = texts.sparkSession.read.parquet(f"{path}/{level}/prompts")
        answers = apply_per_distinct(prompts.withColumnRenamed("_error", "_before"), "_prompt", backend, T.StringType(), "_text",
                                     "_error", f"{path}/{level}/answers", function=function, arguments=arguments)
        # a failed part still takes part, as a blank, so that its error reaches the whole group's answer
        answers = answers.select(*group, F.coalesce("_before", "_error").alias("_error"),
                                 F.coalesce(F.when(F.length("_text") > 0, F.left("_text", F.lit(budget // 8))), F.lit(" ")).alias("_text"))
        counts = answers.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"n.{c}")) for c in group]
        answers.alias("a").join(counts.alias("n"), same).select("a.*", "_n").write.parquet(f"{path}/{level}/combined")
        answers = texts.sparkSession.read.parquet(f"{path}/{level}/combined")
        whole = answers.where("_n = 1").select(*group, F.when(F.col("_error").isNull(), F.trim("_text")).alias(out_col), F.col("_error").alias("error"))
        done = whole if done is None else done.unionByName(whole)
        found = answers.where("_n > 1").drop("_n")
        if found.isEmpty():
            return done
        level += 1
