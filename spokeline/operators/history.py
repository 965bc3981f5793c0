"""Versioned tables: every change is a new version and earlier versions stay readable.

A version is a list of immutable Parquet *parts* (folders written once by Spark). A small log, one
Parquet row per commit, records for each version its statement id and text, the action, the commit
time and its parts. Data is always written before its log row, so a failed job never becomes
visible, and a retried task only rewrites files inside its own uncommitted part.

* ``append`` adds a part (earlier parts are shared, not copied);
* ``update`` writes one new part holding the changed rows of the whole table;
* ``replace_partitions`` writes the rows of some values of a partition column and shares all other parts;
* ``truncate`` commits a version with no parts; ``drop`` hides the table until ``undrop``;
* ``restore`` commits an earlier version's parts as the newest version, so history is kept and no
  data is copied;
* ``clone`` copies the current rows into a new table of its own, with its own log;
* ``changes`` gives the row changes between two versions, reading only the parts that differ.

There is one writer per table; the log is metadata (one row per commit) and is read on the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("statement_id", T.StringType()),
        T.StructField("statement_text", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
        T.StructField("dropped", T.BooleanType()),
        T.StructField("schema_json", T.StringType()),
    ]
)


class TableDroppedError(RuntimeError):
    """Raised when a dropped table is read."""


class VersionNotFoundError(LookupError):
    """Raised for an unknown statement id or a time before the first version."""


@dataclass(frozen=True)
class Commit:
    version: int
    statement_id: str
    statement_text: str
    action: str
    committed_at: dt.datetime
    parts: tuple[str, ...]
    dropped: bool
    schema: T.StructType


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


class VersionedTable:
    """A named table below ``root`` with a version log. ``clock`` gives commit times.

    With a ``schema`` the table exists from the start: version 0 is empty and has no log row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        clock: Callable[[], dt.datetime] = _now,
        schema: T.StructType | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"
        self.root = root.rstrip("/")
        self.clock = clock
        self._declared = [Commit(0, "", f"create table {name}", "create", dt.datetime.min, (), False, schema)] if schema else []
        self._log: list[Commit] | None = None

    # -- log ---------------------------------------------------------------------------------
    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def history(self) -> DataFrame:
        """The log as a DataFrame, one row per version; empty only if there is no log folder."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def commits(self) -> list[Commit]:
        """The log, oldest first. Read once per instance; this instance's own commits are added
        as they are written (there is one writer per table)."""
        if self._log is None:
            self._log = self._read_log()
        return list(self._log)

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another process committed."""
        self._log = None

    def _read_log(self) -> list[Commit]:
        rows = self.history().orderBy("version").collect()
        return self._declared + [
            Commit(
                r.version,
                r.statement_id,
                r.statement_text,
                r.action,
                r.committed_at,
                tuple(r.parts or ()),
                bool(r.dropped),
                T.StructType.fromJson(json.loads(r.schema_json)),
            )
            for r in rows
        ]

    def latest(self) -> Commit:
        commits = self.commits()
        if not commits:
            raise VersionNotFoundError(f"table {self.name} has no versions")
        return commits[-1]

    def _commit(
        self, action: str, statement_text: str, parts, schema: T.StructType, dropped=False
    ) -> Commit:
        commits = self.commits()
        version = commits[-1].version + 1 if commits else 0
        row = (
            self.name,
            version,
            str(uuid.uuid4()),
            statement_text,
            action,
            self.clock(),
            list(parts),
            dropped,
            schema.json(),
        )
        # literals over one row: no Python rows to convert
        columns = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, LOG_SCHEMA.fields)]
        self.spark.range(1, numPartitions=1).select(*columns).write.mode("append").parquet(self.log_path)
        commit = Commit(version, row[2], statement_text, action, row[5], tuple(parts), dropped, schema)
        self._log = [*commits, commit]
        return commit

    def _write_part(self, df: DataFrame) -> str:
        part = f"{self.path}/parts/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(part)
        return part

    # -- reads -------------------------------------------------------------------------------
    def _read(self, commit: Commit) -> DataFrame:
        if commit.dropped:
            raise TableDroppedError(f"table {self.name} does not exist (dropped)")
        return self._read_parts(commit.parts, commit.schema)

    def _read_parts(self, parts, schema: T.StructType) -> DataFrame:
        """Rows of ``parts`` as a multiset: a part listed twice contributes its rows twice."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        counts = Counter(parts)
        df = self.spark.read.schema(schema).parquet(*counts)
        for part, n in counts.items():
            for _ in range(n - 1):
                df = df.unionByName(self.spark.read.schema(schema).parquet(part))
        return df

    def current(self) -> DataFrame:
        """Rows of the newest version; fails if the table is dropped."""
        return self._read(self.latest())

    def commit_of(self, version: int) -> Commit:
        for c in self.commits():
            if c.version == version:
                return c
        raise VersionNotFoundError(f"table {self.name} has no version {version}")

    def at_version(self, version: int) -> DataFrame:
        return self._read(self.commit_of(version))

    def changes(self, from_version: int, to_version: int | None = None, columns: list[str] | None = None) -> DataFrame:
        """Row changes from ``from_version`` to ``to_version`` (default: the newest), as in
        :func:`row_changes`, on ``columns`` (default: all).

        Parts are immutable, so a part in both versions contributes the same rows to both and cancels
        exactly; only the parts that differ are read. After an append that is the new part alone,
        however large the table.
        """
        old = self.commit_of(from_version)
        new = self.latest() if to_version is None else self.commit_of(to_version)
        for c in (old, new):
            if c.dropped:
                raise TableDroppedError(f"table {self.name} does not exist at version {c.version} (dropped)")
        removed = list((Counter(old.parts) - Counter(new.parts)).elements())
        added = list((Counter(new.parts) - Counter(old.parts)).elements())
        cols = columns or [f.name for f in new.schema.fields]
        return row_changes(
            self._read_parts(removed, old.schema).select(*cols), self._read_parts(added, new.schema).select(*cols)
        )

    def added_rows(self, from_version: int, to_version: int | None = None) -> DataFrame:
        """Rows of the parts in ``to_version`` (default: the newest) that ``from_version`` lacks.

        When only inserts happened in between, these are exactly the inserted rows.
        """
        old = self.commit_of(from_version)
        new = self.latest() if to_version is None else self.commit_of(to_version)
        return self._read_parts(list((Counter(new.parts) - Counter(old.parts)).elements()), new.schema)

    def version_before_statement(self, statement_id: str) -> Commit:
        """The version in effect just before ``statement_id`` ran."""
        commits = self.commits()
        for i, c in enumerate(commits):
            if c.statement_id == statement_id:
                if i == 0:
                    raise VersionNotFoundError(f"statement {statement_id} created the table")
                return commits[i - 1]
        raise VersionNotFoundError(f"unknown statement id {statement_id}")

    def version_at(self, when: dt.datetime) -> Commit:
        """The latest version committed at or before ``when``."""
        eligible = [c for c in self.commits() if c.committed_at <= when]
        if not eligible:
            raise VersionNotFoundError(f"table {self.name} has no version at or before {when}")
        return eligible[-1]

    def version_at_offset(self, seconds: float) -> Commit:
        """The version as of ``seconds`` before now (``seconds`` > 0 looks back)."""
        return self.version_at(self.clock() - dt.timedelta(seconds=seconds))

    # -- changes -----------------------------------------------------------------------------
    def create(self, df: DataFrame, statement_text: str | None = None) -> Commit:
        """Create (or replace) the table with the rows of ``df``."""
        part = self._write_part(df)
        text = statement_text or f"create or replace table {self.name}"
        return self._commit("create", text, [part], df.schema)

    def create_empty(self, schema: T.StructType, statement_text: str | None = None) -> Commit:
        return self._commit("create", statement_text or f"create table {self.name}", [], schema)

    def append(self, df: DataFrame, statement_text: str | None = None) -> Commit:
        """Insert rows; columns are matched by name and missing ones are NULL."""
        base = self.latest()
        if base.dropped:
            raise TableDroppedError(f"table {self.name} does not exist (dropped)")
        present = set(df.columns)
        aligned = df.select(
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in base.schema.fields
            ]
        )
        part = self._write_part(aligned)
        text = statement_text or f"insert into {self.name}"
        return self._commit("insert", text, [*base.parts, part], base.schema)

    def append_files(self, path: str, statement_text: str | None = None) -> Commit:
        """Insert the rows of an already written Parquet folder without copying them.

        The folder becomes one more part of the table (it must hold at least the table's columns;
        extra columns are not read). Nothing happens when ``path`` does not exist (an empty load).
        """
        base = self.latest()
        if base.dropped:
            raise TableDroppedError(f"table {self.name} does not exist (dropped)")
        if not path_exists(self.spark, path):
            return base
        text = statement_text or f"insert into {self.name} from files"
        return self._commit("insert", text, [*base.parts, path], base.schema)

    def update(self, assignments: dict[str, Column], statement_text: str | None = None) -> Commit:
        """``UPDATE t SET c = expr, ...`` on every row, as one new part."""
        base = self.latest()
        new = self._read(base).withColumns(
            {c: e.cast(base.schema[c].dataType) for c, e in assignments.items()}
        )
        part = self._write_part(new)
        text = statement_text or (
            f"update {self.name} set " + ", ".join(f"{c} = ..." for c in assignments)
        )
        return self._commit("update", text, [part], base.schema)

    def partitions(self, column: str, values: list) -> DataFrame:
        """Current rows of the partitions that :meth:`replace_partitions` wrote for ``values``."""
        base = self.latest()
        return self._read_parts(_parts_of(base.parts, column, values), base.schema)

    def replace_partitions(self, df: DataFrame, column: str, values: list, statement_text: str | None = None) -> Commit:
        """Replace the partitions for ``values`` of ``column`` by the rows of ``df``, which has no other values there.

        ``column`` is a column of ``df`` only: it names the folders of the parts and isn't part of the table. All rows
        must have been written by this method.
        """
        base = self.latest()
        part = f"{self.path}/parts/{uuid.uuid4().hex}"
        df.select(column, *base.schema.names).hint("rebalance", column).write.partitionBy(column).parquet(part)
        written = [p for p in list_paths(self.spark, part) if f"/{column}=" in p]
        replaced = set(_parts_of(base.parts, column, values))
        text = statement_text or f"insert overwrite {self.name} partition ({column})"
        return self._commit("insert", text, [*(p for p in base.parts if p not in replaced), *written], base.schema)

    def truncate(self, statement_text: str | None = None) -> Commit:
        base = self.latest()
        return self._commit("truncate", statement_text or f"truncate table {self.name}", [], base.schema)

    def restore(self, commit: Commit, statement_text: str | None = None) -> Commit:
        """Make ``commit``'s rows the newest version."""
        text = statement_text or f"restore table {self.name} to version {commit.version}"
        return self._commit("restore", text, commit.parts, commit.schema)

    def drop(self) -> Commit:
        base = self.latest()
        return self._commit("drop", f"drop table {self.name}", base.parts, base.schema, dropped=True)

    def undrop(self) -> Commit:
        """Bring back the rows the table had when it was dropped."""
        base = self.latest()
        if not base.dropped:
            raise RuntimeError(f"table {self.name} is not dropped")
        return self._commit("undrop", f"undrop table {self.name}", base.parts, base.schema)

    def clone(self, name: str) -> VersionedTable:
        """A new table ``name`` next to this one holding a copy of the current rows."""
        other = VersionedTable(self.spark, self.root, name, self.clock)
        other.create(self.current(), f"create table {name} clone {self.name}")
        return other


def _parts_of(parts, column: str, values: list) -> list[str]:
    names = {f"{column}={v}" for v in values}
    return [p for p in parts if p.rsplit("/", 1)[-1] in names]


def list_paths(spark: SparkSession, path: str) -> list[str]:
    """The files and folders directly below ``path``, on any file system that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [f"{path}/{f.getPath().getName()}" for f in found]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_statement_like(history: DataFrame, prefix: str = "update") -> DataFrame:
    """The most recent log row whose statement text starts with ``prefix`` (case-insensitive)."""
    return (
        history.where(F.lower(F.col("statement_text")).startswith(prefix.lower()))
        .orderBy(F.col("committed_at").desc(), F.col("version").desc())
        .limit(1)
        .select("statement_id", "version", "statement_text", "committed_at")
    )


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Multiset difference of two versions: ``insert`` rows (new minus old), ``delete`` rows.

    Both sides are tagged +1 (new) and -1 (old) and grouped on every column once, so equal rows
    cancel in the partial aggregation before the shuffle; NULLs group together. Rows are repeated
    by their net multiplicity. Variant columns cannot be grouped and are compared as JSON text.
    """
    cols = old.columns

    def comparable(df: DataFrame) -> DataFrame:
        return df.select(
            *[
                (F.to_json(F.col(c)) if isinstance(df.schema[c].dataType, T.VariantType) else F.col(c)).alias(c)
                for c in cols
            ]
        )

    tagged = comparable(new.select(*cols)).withColumn("_n", F.lit(1)).unionByName(
        comparable(old.select(*cols)).withColumn("_n", F.lit(-1))
    )
    net = tagged.groupBy(*cols).agg(F.sum("_n").alias("_net")).where(F.col("_net") != 0)
    net = net.select(
        F.when(F.col("_net") > 0, "insert").otherwise("delete").alias("change_type"),
        *cols,
        F.abs(F.col("_net")).alias("_copies"),
    )
    return repeat_rows(net, "_copies")


# Copies one task emits for one row; rows repeated more often are spread over several tasks.
COPIES_PER_TASK = 100_000


def repeat_rows(df: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Each row repeated ``count_col`` times (the column itself is dropped).

    A row repeated more than ``per_task`` times is first cut into pieces of at most ``per_task``
    copies, the pieces are spread round-robin over the cluster, and each task repeats its pieces,
    so one heavily duplicated row does not land on a single task.
    """
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    small = df.where(n <= per_task).select(*cols, F.explode(F.sequence(F.lit(1), n)).alias("_copy"))
    pieces = df.where(n > per_task).select(
        *cols,
        F.explode(
            F.transform(
                F.sequence(F.lit(0), ((n - 1) / per_task).cast("bigint")),
                lambda i: F.least(F.lit(per_task).cast("bigint"), n - i * per_task),
            )
        ).alias("_piece"),
    )
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = pieces.repartition(partitions).select(*cols, F.explode(F.sequence(F.lit(1), F.col("_piece"))).alias("_copy"))
    return small.unionByName(large).drop("_copy")
