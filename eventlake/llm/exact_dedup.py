"""Exact deduplication of documents through merged counting quotient filters.

Every partition counts the fingerprints of its texts in a quotient filter: the leading bits of a
fingerprint (its quotient) name a slot run, and the run keeps the sorted remainders with their
counts. Filters of the same quotient range merge without loss, as sorted lists do. Only
fingerprints with a merged count above one can belong to equal texts; those texts are compared
byte by byte, everything else is unique at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import small, stored, text_or_empty

#: Distinct fingerprints that one quotient range should hold, which sets how many there are.
RANGE_SIZE = 250_000
#: Leading bits of a fingerprint that name its range at least.
LEAST_QUOTIENT_BITS = 4


class QuotientFilter:
    """Counts of the fingerprints in one quotient range, as sorted remainders with their counts."""

    def __init__(self, remainders: np.ndarray, counts: np.ndarray):
        self.remainders, self.counts = remainders, counts

    @classmethod
    def of(cls, remainders: np.ndarray) -> QuotientFilter:
        return cls(*np.unique(remainders, return_counts=True))

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        remainders = np.concatenate([f.remainders for f in filters])
        order = np.argsort(remainders, kind="stable")  # a merge of sorted runs
        remainders, counts = remainders[order], np.concatenate([f.counts for f in filters])[order]
        first = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]]) if len(remainders) else np.array([], int)
        return cls(remainders[first], np.add.reduceat(counts, first) if len(first) else counts)

    def repeated(self) -> np.ndarray:
        return self.remainders[self.counts > 1]


def repeated_fingerprints(prints: DataFrame, column: str, quotient_bits: int) -> DataFrame:
    """The values of a bigint column that occur more than once, each once, as column ``fingerprint``.

    ``quotient_bits`` is 1 or more. Each partition gives one filter, as a row for each of its quotient ranges.
    """
    shift = np.uint64(64 - quotient_bits)
    mask = np.uint64((1 << (64 - quotient_bits)) - 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column(0).to_numpy(zero_copy_only=False) for batch in batches]  # 8 bytes a document
        values = np.sort(np.concatenate([np.zeros(0, np.int64), *parts]).view(np.uint64))
        found, first = np.unique(values >> shift, return_index=True)
        filters = [QuotientFilter.of(part & mask) for part in np.split(values, first[1:])] if len(found) else []
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(found.astype(np.int64)),
                pa.array([f.remainders.tobytes() for f in filters], pa.binary()),
                pa.array([f.counts.astype(np.int64).tobytes() for f in filters], pa.binary()),
            ],
            names=["quotient", "remainders", "counts"],
        )

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge(
            [
                QuotientFilter(np.frombuffer(r, np.uint64), np.frombuffer(c, np.int64))
                for r, c in zip(group.column("remainders").to_pylist(), group.column("counts").to_pylist(), strict=True)
            ]
        )
        values = merged.repeated() | (np.uint64(key[0].as_py()) << shift)
        return pa.table({"fingerprint": pa.array(values.view(np.int64))})

    filters = prints.select(column).mapInArrow(build, "quotient bigint, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint bigint")


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Groups of documents with identical texts; the row with the largest doc_id stays.

    Returns one row per document: doc_id, keep_id (the doc_id that stays), group_size, kept and
    text_sha256. A null text equals an empty one. Rows that repeat a doc_id count as rows of their
    group. An empty table gives no rows, and other columns are ignored. Fewer ``fingerprint_bits``
    make more texts share a fingerprint and change nothing else.
    """
    text = text_or_empty()
    fingerprint = F.shiftleft(F.xxhash64(text), 64 - fingerprint_bits) if fingerprint_bits < 64 else F.xxhash64(text)
    prints = stored(docs.select("doc_id", fingerprint.alias("fingerprint"), F.sha2(text, 256).alias("text_sha256")), "text-prints")
    quotient_bits = max(LEAST_QUOTIENT_BITS, (prints.count() // RANGE_SIZE).bit_length())
    repeated = small(stored(repeated_fingerprints(prints, "fingerprint", quotient_bits), "repeated-prints"))

    # Byte verification: grouping by the text itself compares whole texts, and every task combines
    # its copies before the shuffle, so that a text with very many copies moves few times.
    suspects = docs.select("doc_id", text.alias("text"), fingerprint.alias("fingerprint")).join(repeated, "fingerprint", "left_semi")
    groups = (
        suspects.groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keep = F.coalesce("keep_id", "doc_id")
    return prints.join(small(stored(groups, "equal-texts")), "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
