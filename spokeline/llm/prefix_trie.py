"""The trie of shared beginnings of conversations, to train on each shared turn once.

A node stands for a distinct sequence of first turns. Conversations are cut into shards by ranges of their ids. A shard
keeps a vertical index: for each (position, turn) a bitmap of the conversations that have this turn there. A node's bitmap
meets the postings of the next position to give its children's, depth first; the number of set bits is the number of
members, and the members without a next turn form the node's end list. Nodes of different shards are one when
their chained hashes agree. Sums over subtrees are taken shard by shard, each node counted only by the first shard that has it.

Only hashes and lengths of turns are shuffled, never their texts. A shard is bounded in conversations and in turns, but
holds each conversation whole (about 200 bytes a turn).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.session import new_work_dir

#: A shard ends at the conversation that fills one of these.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 16
#: Turns that one task of the range partitioning gets.
TASK_TURNS = 1 << 18

NODE = pa.schema(
    [
        ("shard", pa.int64()),
        ("place", pa.int32()),
        ("parent", pa.int32()),
        ("node", pa.binary()),
        ("depth", pa.int64()),
        ("chars", pa.int64()),
        ("conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_next", pa.int32()),
        ("ends", pa.string()),
    ]
)
NODE_DDL = "shard bigint, place int, parent int, node binary, depth bigint, chars bigint, conv_id bigint, n_convs bigint, n_next int, ends string"
SUM_DDL = "node binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
ROWS_AT_ONCE = 4096


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Rows of ``NODE`` for conversations in ascending order of ids, each a list of (hash, length) turns; parents come first."""
    index: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for c, own in enumerate(turns):
        for position, (turn, _) in enumerate(own):
            index[position, turn] = index.get((position, turn), 0) | 1 << c
        ended[len(own)] = ended.get(len(own), 0) | 1 << c
    pending = [((1 << len(ids)) - 1, 0, -1, b"", 0)]
    place = 0
    while pending:
        members, depth, parent, node, chars = pending.pop()
        ends = members & ended.get(depth, 0)
        rest, n_next = members ^ ends, 0
        while rest:
            turn, length = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & index[depth, turn]
            pending.append((child, depth + 1, place, blake2b(node + turn, digest_size=16).digest(), length))
            rest ^= child
            n_next += 1
        first = ids[(members & -members).bit_length() - 1]
        yield (
            ids[0], place, parent, node, depth, chars, first, members.bit_count(), n_next, ",".join(str(ids[c]) for c in _bits(ends)),
        )
        place += 1


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _local_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def shards():
        ids, turns, size = [], [], 0
        for batch in batches:
            for id, turn, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if not ids or id != ids[-1]:
                    if len(ids) >= SHARD_CONVERSATIONS or size >= SHARD_TURNS:
                        yield ids, turns
                        ids, turns, size = [], [], 0
                    ids.append(id)
                    turns.append([])
                if turn is not None:
                    turns[-1].append((turn, chars))
                    size += 1
        if ids:
            yield ids, turns

    return _batches((row for shard in shards() for row in shard_nodes(*shard)), NODE)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """The shard's part of each node's sums, from the last node to the first, as parents come before their children."""
    shard = shard.sort_by("place")
    columns = {c: shard.column(c).to_pylist() for c in shard.column_names}
    n = shard.num_rows
    parent, owned, leaf = columns["parent"], columns["owned"], columns["leaf"]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for i in range(n - 1, -1, -1):
        if owned[i]:
            leaves[i] += leaf[i]
            saved[i] += (columns["n_convs"][i] - 1) * columns["chars"][i]
        if parent[i] >= 0:
            children[parent[i]] += owned[i]
            leaves[parent[i]] += leaves[i]
            saved[parent[i]] += saved[i]
    above = [columns["conv_id"][p] if p >= 0 else None for p in parent]
    numbers = [columns["conv_id"], columns["depth"], above, columns["n_convs"], children, leaves, saved]
    names = [c.split()[0] for c in SUM_DDL.split(", ")]
    return pa.Table.from_arrays([pa.array(columns["node"], pa.binary()), *(pa.array(c, pa.int64()) for c in numbers)], names=names)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its end lists, which arrive in the order of their ids."""

    def rows():
        node, digest = None, None
        for batch in batches:
            for key, _, ends in zip(*(c.to_pylist() for c in batch.columns)):
                if key != node:
                    if digest:
                        yield node, digest.hexdigest()
                    node, digest = key, sha256(ends.encode())
                else:
                    digest.update(b"," + ends.encode())
        if digest:
            yield node, digest.hexdigest()

    return _batches(rows(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, order: tuple[Column | str, ...] = ("turn",)) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id`` (the smallest member), ``depth`` (0 for the root), ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (characters that need not be
    repeated: over its subtree, the length of a node's last text for each member but one) and ``ends_sha256`` (of the comma-joined ids
    of the conversations that end there, in ascending order). (conv_id, depth) identifies a node.

    Turns are ordered by ``order``, nulls first, and by a hash of role and text where that ties, so repeated rows are
    repeated turns. Null role or text is empty. Rows without conv_id are ignored. ``conversations`` (conv_id) names
    conversations that may have no turn; they end at the root. Without any conversation the result is empty.
    Other columns aren't read.
    """
    path = new_work_dir(turns.sparkSession, "prefix_trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # the length keeps (role, text) pairs apart that read the same when joined
    turn = F.unhex(F.md5(F.concat_ws(" ", F.length(role), role, text)))
    keys = [f"o{i}" for i in range(len(order))]
    rows = turns.select(F.col("conv_id").cast("bigint"), turn.alias("hash"), F.length(text).alias("chars"), *[
        (F.col(o) if isinstance(o, str) else o).alias(k) for o, k in zip(order, keys)
    ])
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    rows = stored(rows.where("conv_id is not null"), f"{path}/turns")
    tasks = rows.count() // TASK_TURNS + rows.sparkSession.sparkContext.defaultParallelism
    ordered = rows.repartitionByRange(tasks, "conv_id").sortWithinPartitions("conv_id", *keys, "hash").select("conv_id", "hash", "chars")
    local = stored(ordered.mapInArrow(_local_tries, NODE_DDL), f"{path}/local")

    whole = local.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.min("shard").alias("owner"),
        (F.max("n_next") == 0).alias("leaf"),
    )
    known = local.select("shard", "place", "parent", "node", "depth", "chars").join(whole, "node")
    known = known.withColumn("owned", (F.col("shard") == F.col("owner")).cast("int")).withColumn("leaf", F.col("leaf").cast("int"))
    sums = known.drop("owner").groupBy("shard").applyInArrow(_subtree_sums, SUM_DDL)
    same = ["node", "conv_id", "depth", "parent_conv_id", "n_convs"]
    nodes = sums.groupBy(*same).agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    ends = local.where("ends != ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = stored(ends.mapInArrow(_hash_ends, "node binary, ends_sha256 string"), f"{path}/ends")
    return nodes.join(ends, "node", "left").select(
        *same[1:], "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
