"""Prefix trie of conversations: which of them start alike, and how many characters that shares.

Conversations become rows of turn ids, dealt into shards by their order. A shard lays its rows out
as padded matrices, one row a conversation, and sorts them. A row starts a node at every depth from
the first column in which it differs from the row before it, so that change masks, OR-accumulated
along the columns, mark the nodes of all depths, and one segmented reduction a depth sums them up. Each
shard knows how many turns its first and last rows share with the shards beside it. Nodes on these
shared paths are parts, which are added up at the end; all others are whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.tables import small, stored

#: Turns, and conversations besides, that one task sorts at once.
SHARD_TURNS = 400_000
#: Turns in one padded matrix. Rows with more go on in the next one.
WIDTH = 8
#: Ids in one text of a part's members that end there.
ENDS_CHUNK = 1000

_NOTHING = hashlib.sha256().hexdigest()
_PARTS = (
    "depth int, conv_id bigint, parent_conv_id bigint, key binary, parent_key binary, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, each as an id of 126 bits and its length.

    ``conversations`` has conv_id, turn, role and text. A null turn comes first, ties go by role and text ids.
    A null role or text counts as empty. Rows without a conv_id take no part, repeated rows are turns of
    their own, other columns are ignored and an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        "turn",
        F.shiftrightunsigned(F.xxhash64(role, text), 1).alias("one"),
        F.shiftrightunsigned(F.xxhash64(F.lit(1), text, role), 1).alias("two"),
        F.length(text).alias("length"),
    )
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["one"].alias("one"), t["two"].alias("two"), t["length"].alias("length")))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def sorted_rows(conv: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The order of all rows, and for every depth from 1 the places with that many turns and which of them start a node.

    ``ids`` holds the turns of all rows one after another, two numbers each. Shorter rows come before those that go on
    from them, equal ones by ``conv``.
    """
    first = np.cumsum(sizes) - sizes
    order = np.lexsort((conv, sizes > 0))
    group = np.zeros(len(conv), dtype=np.int64)
    depths = []
    for at in range(0, int(sizes.max(initial=0)), WIDTH):
        places = np.flatnonzero(sizes[order] > at)
        rows = order[places]
        column = np.arange(at, at + WIDTH)
        present = column < sizes[rows, None]
        matrix = np.full((len(rows), WIDTH, 2), -1, dtype=np.int64)
        matrix[present] = ids[(first[rows, None] + column)[present]]
        keys = matrix.reshape(len(rows), -1)
        by = np.lexsort((conv[rows], *keys.T[::-1], group[places]))
        order[places], matrix, present, groups = rows[by], matrix[by], present[by], group[places]
        changed = np.ones((len(rows), WIDTH + 1), dtype=bool)
        changed[1:, 0] = groups[1:] != groups[:-1]
        changed[1:, 1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        changed = np.logical_or.accumulate(changed, axis=1)
        group[places] = np.cumsum(changed[:, -1])
        for k in range(WIDTH):
            if present[:, k].any():
                depths.append((places[present[:, k]], changed[present[:, k], k + 1]))
    return order, depths


def path_keys(ids: np.ndarray, depth: int) -> list[bytes]:
    """Digests of the first 0 to ``depth`` turns."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in ids[:depth]:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def shard_nodes(conv: np.ndarray, ids: np.ndarray, sizes: np.ndarray, chars: np.ndarray, before: int, after: int) -> Iterator[pa.Table]:
    """All nodes of one shard, from the deepest to the root.

    ``before`` and ``after`` say how many turns the first and last row share with the neighbouring shards.
    Nodes that also have members there, and the root, carry a key. Their ends come in rows of their own.
    """
    order, depths = sorted_rows(conv, ids, sizes)
    first = np.cumsum(sizes) - sizes
    conv, sizes, first = conv[order], sizes[order], first[order]
    shared = np.zeros(len(conv) + 1, dtype=np.int64)
    for places, starts in depths:
        shared[places] += ~starts
    shared[0], shared[-1] = before, after
    leaf = shared[1:] < sizes  # the next row neither equals this one nor goes on from it
    keys = [path_keys(ids[first[row] : first[row] + sizes[row]], depth) for row, depth in ((0, before), (-1, after))]

    repeated = np.zeros(len(conv), dtype=np.int64)  # characters of turns that an earlier row has too
    child = np.zeros(len(conv), dtype=np.int64)
    depths.insert(0, (np.arange(len(conv)), np.arange(len(conv)) == 0))
    for depth in range(len(depths) - 1, -1, -1):
        places, starts = depths[depth]
        own = starts.copy()  # without the first row's nodes that began in a shard before
        own[0] = depth > before
        if depth:
            repeated[places] += np.where(own, 0, chars[first[places] + depth - 1])
        at = np.flatnonzero(starts)
        nodes = len(at)
        sums = [np.add.reduceat(values[places], at) for values in (child, leaf.astype(np.int64), repeated)]
        key = np.full(nodes, None)
        if depth <= after:
            key[-1] = keys[1][depth]
        if depth <= before:
            key[0] = keys[0][depth]
        parents, parent_key = np.full(nodes, None), np.full(nodes, None)
        if depth:
            above, above_starts = depths[depth - 1]
            above_at = np.flatnonzero(above_starts)
            parent = np.searchsorted(above[above_at], places[at], side="right") - 1
            parents = np.minimum.reduceat(conv[above], above_at)[parent]
            if depth - 1 <= after:
                parent_key[parent == len(above_at) - 1] = keys[1][depth - 1]
            if depth - 1 <= before:
                parent_key[parent == 0] = keys[0][depth - 1]
        ending = sizes[places] == depth
        enders = conv[places[ending]].tolist()
        cuts = np.r_[0, np.cumsum(np.add.reduceat(ending.astype(np.int64), at))]
        ends = [
            None if key[n] else hashlib.sha256(",".join(map(str, enders[cuts[n] : cuts[n + 1]])).encode()).hexdigest() if cuts[n] < cuts[n + 1] else _NOTHING
            for n in range(nodes)
        ]
        found = [np.full(nodes, depth), np.minimum.reduceat(conv[places], at), parents, key, parent_key, np.diff(np.r_[at, len(places)]), *sums, ends]
        yield _table(found)
        chunks = [(key[n], enders[a : min(a + ENDS_CHUNK, cuts[n + 1])]) for n in range(nodes) if key[n] for a in range(cuts[n], cuts[n + 1], ENDS_CHUNK)]
        if chunks:
            none = [None] * len(chunks)
            texts = [",".join(map(str, part)) for _, part in chunks]
            yield _table([none, [part[0] for _, part in chunks], none, [k for k, _ in chunks], none, none, none, none, none, texts])
        child[:] = 0
        child[places[own]] = 1


def _table(columns: list) -> pa.Table:
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    names = [field.split()[0] for field in _PARTS.split(", ")]
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names=names)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined texts of each key, whose rows follow one another in order."""
    last, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key == last:
                digest.update(b",")
            else:
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256()
            digest.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done, strict=True)], names=["key", "ends_sha256"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def trie_nodes(sequences: DataFrame) -> DataFrame:
    """All nodes of the prefix trie of ``sequences`` (conv_id, turns) as ``turn_sequences`` gives them.

    A node stands for one sequence of first turns, the root for none; its members are the
    conversations that start with it. Returns conv_id (the smallest member), depth,
    parent_conv_id (the parent's conv_id), n_convs (members), n_children, n_leaves (nodes without children in
    its subtree, itself included), saved_tokens (characters that the subtree's members repeat from
    one another) and ends_sha256 (SHA-256 of the comma-joined ids of members that end there, in ascending order).
    The text of a node's last turn is turn number ``depth`` of conversation ``conv_id``. Conversations without turns belong to the
    root alone, those without a conv_id take no part, and an empty table has no nodes. A conv_id must not repeat.
    """
    rows = sequences.where("conv_id is not null").select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(t["one"], t["two"]))).alias("ids"),
        F.transform("turns", lambda t: t["length"]).alias("lengths"),
    )
    rows = stored(rows, "trie-sequences")
    count = rows.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    shards = rows.repartitionByRange(max(1, -(-count // SHARD_TURNS)), "ids", "conv_id").withColumn("shard", F.spark_partition_id())
    shards = stored(shards, "trie-shards")

    # Turns that each shard's last row shares with the next one's first: one row a shard.
    edges = shards.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    beside = Window.orderBy("shard")

    def common(one, other):
        differs = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False)
        same = F.when(differs > 0, differs - 1).when(differs == 0, F.size(one)).otherwise(0)  # no neighbour: nothing shared
        return F.floor(same / 2).cast("int")

    edges = edges.select(
        "shard",
        common(F.lag("last").over(beside), F.col("first")).alias("before"),
        common(F.col("last"), F.lead("first").over(beside)).alias("after"),
    )
    shards = shards.join(small(stored(edges, "trie-edges")), "shard")

    def run(key: tuple, group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(group).combine_chunks()
        conv = group.column("conv_id").to_numpy()
        lengths = group.column("lengths").combine_chunks()
        sizes = lengths.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ids = group.column("ids").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        chars = lengths.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        for found in shard_nodes(conv, ids, sizes, chars, group.column("before")[0].as_py(), group.column("after")[0].as_py()):
            yield from found.to_batches()

    parts = stored(shards.groupBy("shard").applyInArrow(run, _PARTS), "trie-parts")

    chunks = parts.where("depth is null").select("key", "ends", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    ends = chunks.select("key", "ends").mapInArrow(_joined_digests, "key binary, ends_sha256 string")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    across = parts.where("depth is not null and key is not null").groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.min("parent_key").alias("parent_key"), *sums)
    across = small(stored(across.join(ends, "key", "left"), "trie-paths"))
    whole = parts.where("depth is not null and key is null").withColumnRenamed("ends", "ends_sha256")
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("across_conv_id"))
    nodes = whole.drop("key").unionByName(across.drop("key").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        F.coalesce("across_conv_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of a table of turns; see ``turn_sequences`` and ``trie_nodes``."""
    return trie_nodes(turn_sequences(conversations))
