"""Near-duplicate documents by MinHash with tensored banding.

Instead of one long row of minhashes per table, each set of shingles gets two small collections of
band keys. A table's key combines one key of the first collection with one of the second, so that
n * n tables need only 2 * n bands of minhashes. Sets that meet in a table are candidates, and
their whole sets of shingles decide whether they are linked.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import small, stored, text_or_empty, tidy
from eventlake.operators.graph import connected_components

#: Words of a shingle.
SHINGLE = 5
#: Minhashes in a band.
BAND = 3
#: Least part of equal minhashes for which a set is grouped with the first or last one in its table.
#: Far below the similarity of links: groups only decide which sets are compared.
GROUPING = 0.4
#: Shingles that one task compares at once; larger groups are compared in blocks.
BLOCK_SHINGLES = 1_500_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, kept between documents."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 100_000:
            self[word] = value
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _PRIME
    return values ^ (values >> np.uint64(29))


def shingles(text: str, hashes: dict[bytes, int]) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are runs without ASCII white space, with A-Z in lower case. Fewer words than a shingle
    count as one shingle; without words there is none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(values))
    total = np.full(len(values) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = _mixed(total + values[k : k + len(total)])
    return np.unique(total)


def keys_for(percent: int) -> int:
    """Band keys in each of the two collections, for links from ``percent`` on.

    Two sets that share just that much and nothing with others meet in no table with a chance of 0.1 % at
    85 %, where 8 keys are enough, and of 0.05 % or less below.
    """
    return 8 if percent >= 85 else math.ceil(math.log(0.00025) / math.log(1 - (max(percent, 1) / 100) ** BAND))


def multipliers(keys: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, 2 * keys * BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of a set of shingles under each factor, in steps that bound memory."""
    least = np.full(len(factors), 2**32 - 1, dtype=np.uint64)
    for at in range(0, len(found), 2048):
        least = np.minimum(least, ((found[at : at + 2048] * factors[:, None]) >> np.uint64(32)).min(axis=1))
    return least


def band_keys(least: list[np.ndarray]) -> np.ndarray:
    """The band keys of each row of minhashes, those of the first collection before those of the second."""
    bands = np.array(least).reshape(len(least), -1, BAND)
    keys = np.zeros(bands.shape[:2], dtype=np.uint64)
    for k in range(BAND):
        keys = _mixed(keys + bands[:, :, k])
    return keys


def signatures(docs: DataFrame, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, same (a digest of the set), first and second (band keys), minhashes."""

    n = keys_for(percent)
    factors = multipliers(n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, digests, least = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), hashes)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                least.append(minhashes(found, factors))
            keys = band_keys(least)
            first, second = (pa.array(list(half.view(np.int64)), pa.list_(pa.int64())) for half in (keys[:, :n].copy(), keys[:, n:].copy()))
            lows = [(row & np.uint64(0xFFFF)).astype(np.uint16).tobytes() for row in least]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), first, second, pa.array(lows, pa.binary())],
                names=["doc_id", "n_shingles", "same", "first", "second", "minhashes"],
            )

    schema = "doc_id bigint, n_shingles bigint, same binary, first array<bigint>, second array<bigint>, minhashes binary"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(tidy(run), schema)


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Groups of sets that may be linked: rows of (node, component), from one row of band keys per set.

    In every table, sets are tied to the one with the smallest and the one with the largest id if
    their minhashes agree often enough. Two similar sets meet in many tables, so that some chain of
    such ties joins them, while sets that share little fall apart again.
    """
    table_keys = F.flatten(
        F.transform("first", lambda a, i: F.transform("second", lambda b, j: F.xxhash64(a, b, i, j)))
    )
    keys = sets.select("doc_id", F.explode(table_keys).alias("key"))
    ends = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    ends = stored(ends, "near-tables")
    ties = (
        keys.join(ends, "key")
        .select("doc_id", F.explode(F.array("low", "high")).alias("end"))
        .where("doc_id != end")
        .distinct()
    )
    lows = sets.select("doc_id", "minhashes")

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(len(batch), -1) for i in (2, 3))
            near = pa.array((one == two).mean(axis=1) >= GROUPING)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], names=["doc_id", "end"])

    ties = ties.join(lows, "doc_id").join(lows.select(F.col("doc_id").alias("end"), F.col("minhashes").alias("end_minhashes")), "end")
    ties = ties.select("doc_id", "end", "minhashes", "end_minhashes").mapInArrow(agreeing, "doc_id bigint, end bigint")
    return connected_components(stored(ties, "near-ties"), "doc_id", "end")  # which reads them more than once


def linked_sets(found: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the position of the first one that links lead to.

    Sets are linked if 100 * intersection >= percent * union. A search goes from set to set and
    counts the shared shingles with all sets not reached yet, through an inverted index. Sets that
    were reached leave the index as soon as they are half of it, so a large group of near copies
    is not compared with itself again and again.
    """
    lengths = np.array([len(s) for s in found])
    root = np.full(len(found), -1)
    distinct, shingle = np.unique(np.concatenate(found), return_inverse=True)
    parts = np.split(shingle, np.cumsum(lengths)[:-1])
    order = np.argsort(shingle, kind="stable")
    shingle, owners = shingle[order], np.repeat(np.arange(len(found)), lengths)[order]
    starts = np.r_[0, np.cumsum(np.bincount(shingle))]
    left = indexed = len(found)
    for first in range(len(found)):
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        left -= 1
        while waiting and left:
            at = waiting.pop()
            shared = np.bincount(np.concatenate([owners[starts[s] : starts[s + 1]] for s in parts[at]]), minlength=len(found))
            near = np.flatnonzero((root < 0) & (100 * shared >= percent * (lengths + lengths[at] - shared)))
            root[near] = first
            waiting += near.tolist()
            left -= len(near)
            if 2 * left < indexed:
                kept = root[owners] < 0
                shingle, owners, indexed = shingle[kept], owners[kept], left
                starts = np.r_[0, np.cumsum(np.bincount(shingle, minlength=len(distinct)))]
    return root


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are linked, directly or through others.

    Two documents are linked if their sets share ``percent`` of their union or more. Returns one row per
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable, itself included) and
    kept, true for that one. A text without words, or a null one, is linked with nothing. Rows that
    repeat a doc_id are treated alike, an empty table gives no rows, and other columns are ignored.
    """
    rows = stored(signatures(docs, percent), "near-signatures")
    # Equal sets are one: only the smallest doc_id of each goes on.
    sets = rows.where("n_shingles > 0 and doc_id is not null")
    same = stored(sets.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "equal-sets")
    single = stored(sets.join(same.select(F.col("first_id").alias("doc_id"), "same"), ["doc_id", "same"], "left_semi").dropDuplicates(["doc_id"]), "distinct-sets")
    groups = stored(candidate_groups(single), "near-groups")
    sized = groups.join(single.select(F.col("doc_id").alias("node"), "n_shingles"), "node").groupBy("component").agg(F.sum("n_shingles").alias("size"))

    # A group is one block, or so many blocks of which every two are compared.
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")
    members = groups.join(sized, "component").select("node", "component", blocks.alias("blocks"))
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = stored(
        members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("node").alias("doc_id"), "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")),
        "near-members",
    )

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        hashes = _WordHashes()
        group = group.sort_by("doc_id")
        ids = group.column("doc_id").to_numpy()
        root = linked_sets([shingles(text.as_py(), hashes) for text in group.column("text")], percent)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"doc_id": ids[linked], "root": ids[root[linked]]})

    texts = docs.select("doc_id", "text").where("text is not null").join(small(members), "doc_id")
    links = texts.groupBy("component", "one", "two").applyInArrow(compare, "doc_id bigint, root bigint")
    components = stored(connected_components(stored(links, "near-links"), "doc_id", "root"), "near-components")

    several = same.where("copies > 1").select("same", "first_id")
    component = F.coalesce("component", "first_id", "doc_id")
    return (
        rows.select("doc_id", "n_shingles", "same")
        .join(several, "same", "left")
        .withColumn("node", F.coalesce("first_id", "doc_id"))
        .join(components, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
    )
