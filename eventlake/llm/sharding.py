"""Sharding of documents by longest-processing-time scheduling.

Documents with equal texts stay together. Groups are placed from the largest to the smallest,
each on the shard with the least bytes so far. Only large groups are placed one by one: there
can be few of them. The many small ones are first bundled by hash, and the bundles are placed.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.tables import stored, text_or_empty

#: Bundles that the small groups are dealt into.
BUNDLES = 4096

#: A group is placed by itself if it holds at least this part of all bytes; so at most 1 / LARGE are.
LARGE = 1 / 16_384

#: Rows that one task numbers.
SLOT_ROWS = 200_000


def schedule(sizes: dict, shards: int) -> dict:
    """The shard of every item: the largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    heapify(loads)
    placed = {}
    for item in sorted(sizes, key=lambda item: (-sizes[item], str(item))):
        load, shard = loads[0]
        placed[item] = shard
        heapreplace(loads, (load + sizes[item], shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Puts all documents into shards of nearly equal bytes, equal texts together.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot, the row's
    place in its shard without gaps from 0. A null text has no bytes and goes with the empty ones.
    Repeated rows each get a slot, an empty table gives no rows, and other columns are ignored.
    A group larger than a fair share makes its shard larger than the others.
    """
    spark = docs.sparkSession
    text = text_or_empty()
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("text_group"),
        ),
        "shard-rows",
    )
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    groups = rows.groupBy("text_group").agg(F.sum("size").alias("size"))
    alone = F.col("size") >= F.lit(total * LARGE)
    bundle = F.conv(F.substring("text_group", 1, 8), 16, 10).cast("bigint") % BUNDLES
    items = (
        groups.withColumn("item", F.when(alone, F.col("text_group")).otherwise(bundle.cast("string")))
        .groupBy("item")
        .agg(F.sum("size").alias("size"))
    )
    placed = schedule({r["item"]: r["size"] for r in items.toLocalIterator()}, shards)  # 1 / LARGE + BUNDLES at most
    places = F.broadcast(spark.createDataFrame(list(placed.items()), "item string, shard int"))
    rows = (
        rows.withColumn("bundle", bundle.cast("string"))
        .join(places.select(F.col("item").alias("text_group"), F.col("shard").alias("own_shard")), "text_group", "left")
        .join(places.select(F.col("item").alias("bundle"), F.col("shard").alias("bundle_shard")), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    )

    # Slots: rows are numbered within parts of a shard, after the rows of the parts before.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n_rows // SLOT_ROWS) * 8))
    rows = rows.withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (
        rows.withColumn("within", within)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).cast("bigint").alias("slot"))
    )
