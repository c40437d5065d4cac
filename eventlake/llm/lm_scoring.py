"""Cross-entropy difference of documents between a target and a background language model.

Both models are bigram models of the same form over one shared vocabulary, all words of the corpus.
The target model counts the documents of the target set, the background model counts all documents.
A document scores the mean difference of the two losses per token: below zero, it reads more like the
target set than like the corpus.

Every word and every word pair has its own count, so the counts grow with the corpus and never meet in
one place. Documents are dealt into parts. Each part sends its distinct words and pairs, with their
counts in the part, to ranges of hashes; each range adds them up and sends every part the sums for what
it asked. However common a word is, a range meets it once from each part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import BROADCAST_ROWS, stored, text_or_empty

#: Weight of the word model in a pair's chance, in tokens.
PRIOR = 5.0
#: Bytes of text for each part of the documents and for each range of hashes.
PART_BYTES, RANGE_BYTES = 1 << 24, 1 << 25
#: Parts that smaller tables are dealt into, if each still has SMALL_PART_BYTES.
LEAST_PARTS, SMALL_PART_BYTES = 64, 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Stands before the first word of a document.
_START = np.uint64(0)


def word_hashes(text):
    """The 64-bit hashes of a text's words: runs without white space, in lower case."""
    return F.transform(F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit integers in few bytes: their bytes of equal weight stand together and are compressed."""
    planes = np.ascontiguousarray(numbers.reshape(-1).view(np.uint8).reshape(-1, 8).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    data = data.as_py()
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).reshape(-1).view(dtype)


class _Part:
    """The distinct words and pairs of some documents in order of their hashes, and where each token has its own."""

    def __init__(self, docs: pa.Table):
        column = docs.column("words").combine_chunks()
        offsets = column.offsets.to_numpy()
        tokens = column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]].view(np.uint64)
        starts = offsets[:-1] - offsets[0]
        starts = starts[starts < len(tokens)]
        self.lengths = np.diff(offsets).astype(np.int64)
        before = np.roll(tokens, 1)
        before[starts] = _START
        pairs = (before * _MIX) ^ tokens
        pairs = (pairs ^ (pairs >> np.uint64(29))) * _MIX
        self.words, places = np.unique(np.append(tokens, _START), return_inverse=True)
        self.word_of = places[:-1]
        self.context_of = np.roll(self.word_of, 1)
        self.context_of[starts] = places[-1]
        self.pairs, self.pair_of = np.unique(pairs, return_inverse=True)

    def counts(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of words: how often each occurs and how often a word follows it. Of pairs: how often each occurs.

        Each is counted in all documents and then in those of the target set.
        """
        chosen = np.repeat(target, self.lengths)
        words = [np.bincount(at, minlength=len(self.words)) for of in (self.word_of, self.context_of) for at in (of, of[chosen])]
        pairs = [np.bincount(at, minlength=len(self.pairs)) for at in (self.pair_of, self.pair_of[chosen])]
        return np.stack(words), np.stack(pairs)


def _count_part(ranges: int):
    """A function that gives one row for each range of hashes, also for ranges in which the part has nothing."""
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], dtype=np.uint64)

    def count(key: tuple, docs: pa.Table) -> pa.Table:
        part = _Part(docs)
        columns = {"part": pa.array([key[0].as_py()] * ranges, pa.int32()), "range": pa.array(range(ranges), pa.int32())}
        counts = part.counts(docs.column("target").to_numpy())
        for name, hashes, numbers in zip(("word", "pair"), (part.words, part.pairs), counts, strict=True):
            cuts = np.searchsorted(hashes, edges)
            steps = [np.diff(some, prepend=np.uint64(0)) for some in np.split(hashes, cuts)]
            columns[f"{name}s"] = pa.array([_packed(some) for some in steps], pa.binary())
            columns[f"{name}_counts"] = pa.array([_packed(some) for some in np.split(numbers, cuts, axis=1)], pa.binary())
        return pa.table(columns)

    return count


def _add_range(key: tuple, rows: pa.Table) -> pa.Table:
    """The sums over all parts for the words and pairs of each part, and the range's number of words and tokens."""
    columns = {"part": rows.column("part"), "range": rows.column("range")}
    for name, kinds in (("word", 4), ("pair", 2)):
        hashes = [np.cumsum(_unpacked(steps, np.uint64), dtype=np.uint64) for steps in rows.column(f"{name}s")]
        cuts = np.cumsum([len(some) for some in hashes])[:-1]
        known, places = np.unique(np.concatenate(hashes), return_inverse=True)
        sums = np.zeros((kinds, len(known)), dtype=np.int64)
        at = 0
        for counts in rows.column(f"{name}_counts"):
            numbers = _unpacked(counts).reshape(kinds, -1)
            sums[:, places[at : at + numbers.shape[1]]] += numbers  # a part has each hash once
            at += numbers.shape[1]
        columns[f"{name}_counts"] = pa.array([_packed(sums[:, some]) for some in np.split(places, cuts)], pa.binary())
        if name == "word":
            sizes = np.count_nonzero(sums[0]), sums[0].sum(), sums[1].sum()
    for name, size in zip(("vocabulary", "tokens", "target_tokens"), sizes, strict=True):
        columns[name] = pa.array([int(size)] * len(rows), pa.int64())
    return pa.table(columns)


def _score_part(key: tuple, docs: pa.Table, sums: pa.Table) -> pa.Table:
    """Mean losses with P(word | previous) = (pairs + PRIOR * P(word)) / (contexts + PRIOR), P(word) smoothed by one."""
    part, sums = _Part(docs), sums.sort_by("range")
    words, pairs = (
        np.concatenate([_unpacked(counts).reshape(kinds, -1) for counts in sums.column(name)], axis=1)
        for name, kinds in (("word_counts", 4), ("pair_counts", 2))
    )
    vocabulary, *sizes = (sum(sums.column(name).to_pylist()) for name in ("vocabulary", "tokens", "target_tokens"))
    owner = np.repeat(np.arange(len(part.lengths)), part.lengths)
    losses = []
    for model, size in enumerate(sizes):
        chance = (words[model] + 1) / max(1, size + vocabulary)
        loss = np.log(words[2 + model] + PRIOR)[part.context_of] - np.log(pairs[model][part.pair_of] + PRIOR * chance[part.word_of])
        total = np.bincount(owner, loss, len(part.lengths))
        losses.append(pa.array(total / np.maximum(part.lengths, 1), mask=part.lengths == 0))
    background, target = losses
    return pa.table({"doc_id": docs.column("doc_id"), "n_tokens": part.lengths, "target_loss": target, "background_loss": background})


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Cross-entropy difference of every document, the documents in ``target_ids`` being the target set.

    Returns doc_id, n_tokens, target_loss, background_loss (nats per token) and score, their
    difference. All whole texts are counted. A text without words has no tokens and null losses, as
    has a null text. Repeated rows stay, an empty table gives no rows, other columns are ignored.
    """
    target_ids = stored(target_ids.select("doc_id").where("doc_id is not null").distinct(), "target-ids").withColumn("target", F.lit(True))
    if target_ids.count() <= BROADCAST_ROWS:
        target_ids = F.broadcast(target_ids)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(size // PART_BYTES, min(size // SMALL_PART_BYTES, LEAST_PARTS)) + 1
    # The part follows from the row alone: both uses of a part then hold the same documents, also if one is computed again.
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part")
    dealt = docs.select("doc_id", "text").join(target_ids, "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"), part)
    dealt = dealt.repartition("part").select("part", "doc_id", "target", word_hashes(text_or_empty()).alias("words")).groupBy("part")

    counts = "part int, range int, words binary, word_counts binary, pairs binary, pair_counts binary"
    sums = "part int, range int, word_counts binary, pair_counts binary, vocabulary bigint, tokens bigint, target_tokens bigint"
    counted = dealt.applyInArrow(_count_part(size // RANGE_BYTES + 1), counts).groupBy("range").applyInArrow(_add_range, sums)
    scored = dealt.cogroup(counted.groupBy("part")).applyInArrow(_score_part, "doc_id bigint, n_tokens bigint, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
