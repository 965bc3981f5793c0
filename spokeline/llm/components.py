"""Connected components of a link table, computed by repeated contraction in Spark.

Every vertex hooks to its smallest neighbour, pointer jumping finds the root of each hook tree, and
the links between roots form the next, smaller graph. All tables are written to the
shared work folder, so a lost executor costs one step and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.session import conf_override, new_work_dir

#: Rows that a Python worker gets at once; a row may hold one or two long texts.
BATCH_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` in the shared work folder and read back, which cuts its lineage."""
    with conf_override(df.sparkSession, BATCH_ROWS):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _tree_roots(hooks: DataFrame, path: str) -> DataFrame:
    """(id, root) for hooks (id, root) whose trees may be deep, by pointer jumping."""
    step = 0
    while True:
        above = hooks.select(F.col("id").alias("root"), F.col("root").alias("next"))
        jumped = hooks.join(above, "root", "left").select(
            "id",
            F.coalesce("next", "root").alias("root"),
            (F.coalesce("next", "root") != F.col("root")).alias("moved"),
        )
        jumped = stored(jumped, f"{path}/jump{step}")
        hooks = jumped.select("id", "root")
        if jumped.where("moved").isEmpty():
            return hooks
        step += 1


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id of its group.

    Links may repeat and point either way; a link from an id to itself or to null is ignored. Ids without
    links are absent from the result. An empty link table gives an empty result.
    """
    path = new_work_dir(links.sparkSession, "components")
    links = links.select("a", "b").where("a != b")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), f"{path}/links")
    labels = None
    step = 0
    while True:
        hooks = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
        hooks = hooks.select("id", F.least("id", "root").alias("root"))
        roots = _tree_roots(stored(hooks, f"{path}/{step}/hooks"), f"{path}/{step}")
        if labels is None:
            labels = roots.withColumnRenamed("root", "component")
        else:
            higher = roots.select(F.col("id").alias("component"), "root")
            labels = labels.join(higher, "component", "left").select(
                "id", F.coalesce("root", "component").alias("component")
            )
            labels = stored(labels, f"{path}/{step}/labels")
        a = roots.select(F.col("id").alias("a"), F.col("root").alias("ra"))
        b = roots.select(F.col("id").alias("b"), F.col("root").alias("rb"))
        both = both.join(a, "a").join(b, "b").where("ra != rb")
        both = both.select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()
        both = stored(both, f"{path}/{step}/links")
        if both.isEmpty():
            return labels
        step += 1
