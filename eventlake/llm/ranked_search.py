"""Ranked search for many items at once over bit-sliced Bloom signatures of the documents.

Every document gets a Bloom filter of its terms, and one entry more for each frequency step that a
term reaches. The filters of documents of like size are stored as bitmaps, one bit a document, one bitmap for
each position of the filters. The bitmaps of a term's positions, AND-ed, cover at least the documents that
hold it, so weighted sums over an item's terms never lie below the true scores. Some documents with high sums
are scored exactly, which gives each item a score to reach. All others whose sum reaches it are then scored exactly too, and only documents
that provably fall short are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.tables import small, stored

#: Bits of a filter for each of its entries, and how many of them an entry sets.
BITS, SET = 12, 4
#: Characters of documents whose filters are built together.
CHUNK_CHARS = 8_000_000
#: Terms, repeats included, of the items that are searched for together.
ITEM_TERMS = 200_000
#: Documents scored exactly at first, as a multiple of the results asked for.
TRIED = 5

#: Frequencies from which a term has one more entry.
STEPS = np.array([1, 2, 3, *(2**n + 1 for n in range(2, 40))])
_STEP_SALTS = np.random.default_rng(5).integers(0, 2**63, len(STEPS), dtype=np.uint64)
_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: ASCII characters but letters and digits become spaces, capital letters small ones.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_PLAIN).split()


def length_norm(n_terms: int, documents: int, all_terms: int) -> int:
    return 75 + 25 * n_terms * documents // all_terms


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def frequency_part(frequency, norm):
    """How much of a term's weight its occurrences give, in millionths."""
    return 1_000_000_000 * frequency // (1000 * frequency + 12 * norm)


def _positions(hashes: np.ndarray, steps: np.ndarray | int, rows: int) -> np.ndarray:
    """The filter positions of entries: one row of SET numbers each."""
    mixed = (hashes ^ _STEP_SALTS[steps]) * _PRIME
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _PRIME
    start, stride = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return ((start[:, None] + np.arange(SET, dtype=np.uint64) * stride[:, None]) % np.uint64(rows)).astype(np.int64)


def _hash(term: bytes) -> int:
    return xxhash.xxh3_64_intdigest(term)


def signatures(docs: DataFrame) -> DataFrame:
    """Bit-sliced filters of all documents with terms, in blocks of like size.

    Returns doc_ids and lengths (terms with repeats) of a block's documents, steps (the most that a term reaches),
    rows (positions of a filter) and bits (``rows`` bitmaps, one after another).
    """

    def block(doc_ids: np.ndarray, lengths: np.ndarray, entries: np.ndarray, owner: np.ndarray, hashes: np.ndarray, steps: np.ndarray) -> tuple:
        rows = int(BITS * entries.max())
        bits = np.zeros((rows, len(doc_ids)), dtype=bool)
        bits[_positions(hashes, steps, rows), owner[:, None]] = True
        return doc_ids, lengths, int(steps.max()) + 1, rows, np.packbits(bits, axis=1).tobytes()

    def blocks(doc_ids: list[int], texts: list[str]) -> Iterator[tuple]:
        counts = [Counter(terms(text)) for text in texts]
        sizes = np.array([len(c) for c in counts])
        hashes = np.fromiter((_hash(term) for c in counts for term in c), dtype=np.uint64, count=sizes.sum())
        frequency = np.fromiter((n for c in counts for n in c.values()), dtype=np.int64, count=sizes.sum())
        owner = np.repeat(np.arange(len(counts)), sizes)
        lengths = np.bincount(owner, weights=frequency, minlength=len(counts)).astype(np.int64)
        parts = [(owner, hashes, np.zeros(len(owner), dtype=np.int64))]
        for step in range(1, len(STEPS)):
            reached = frequency >= STEPS[step]
            if not reached.any():
                break
            parts.append((owner[reached], hashes[reached], np.full(reached.sum(), step)))
        owner, hashes, steps = (np.concatenate(column) for column in zip(*parts, strict=True))
        entries = np.bincount(owner, minlength=len(counts))
        scale = np.where(entries > 0, np.ceil(2 * np.log2(np.maximum(entries, 1))), -1)  # sizes in one block differ by 1.4 times at most
        for size in np.unique(scale[scale >= 0]):
            members = np.flatnonzero(scale == size)
            place = np.full(len(counts), -1)
            place[members] = np.arange(len(members))
            mine = place[owner] >= 0
            yield block(np.array(doc_ids)[members], lengths[members], entries[members], place[owner[mine]], hashes[mine], steps[mine])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count in _chunks(batch.column(2).to_numpy()):
                part = batch.slice(start, count)
                found = list(blocks(part.column(0).to_pylist(), part.column(1).to_pylist()))
                if found:
                    columns = zip(*found, strict=True)
                    kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                        names=["doc_ids", "lengths", "steps", "rows", "bits"],
                    )

    rows = docs.select("doc_id", "text", F.length("text").alias("size"))
    return rows.mapInArrow(run, "doc_ids array<bigint>, lengths array<bigint>, steps int, rows bigint, bits binary")


def _chunks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, count) of runs with at most CHUNK_CHARS characters, or one longer text."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        count = max(1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_CHARS, side="right")) - at)
        yield at, count
        at += count


def holding_documents(docs: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the wanted terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(wanted.intersection(terms(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["term", "held"])

    counts = docs.select("text").mapInArrow(run, "term binary, held bigint").groupBy("term").agg(F.sum("held").alias("held"))
    return {bytes(row["term"]): row["held"] for row in counts.toLocalIterator()}


@dataclass
class Search:
    """Items to search for, as arrays: their distinct terms, and (item, term, weight) sorted by item."""

    hashes: np.ndarray
    item: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    documents: int
    all_terms: int

    def bounds(self, block: dict) -> tuple[np.ndarray, np.ndarray]:
        """The items with terms, and for each of them a sum per document that its score cannot exceed."""
        norms = np.array([length_norm(n, self.documents, self.all_terms) for n in block["lengths"]])
        slices = np.frombuffer(block["bits"], dtype=np.uint8).reshape(block["rows"], -1)
        starts = np.flatnonzero(np.r_[True, self.item[1:] != self.item[:-1]])
        total = np.zeros((len(starts), len(norms)), dtype=np.int64)
        held, before = None, 0
        for step in range(block["steps"]):
            found = np.bitwise_and.reduce(slices[_positions(self.hashes, step, block["rows"])], axis=1)
            held = found if held is None else held & found
            part = frequency_part(STEPS[step + 1] - 1, norms)
            some = held.any(axis=1)[self.term]  # entries of terms that any document may hold so often
            if not some.any():
                break
            item = self.item[some]
            firsts = np.flatnonzero(np.r_[True, item[1:] != item[:-1]])
            present = np.unpackbits(held[self.term[some]], axis=1, count=len(norms))
            sums = np.add.reduceat(present * self.weight[some, None], firsts, axis=0)
            total[np.searchsorted(self.item[starts], item[firsts])] += sums * (part - before)
            before = part
        return self.item[starts], total


def _promising(blocks: DataFrame, search: Search, count: int) -> DataFrame:
    """The documents with the highest sums for each item: rows of item, doc_id and bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for block in batch.to_pylist():
                items, sums = search.bounds(block)
                ids = np.broadcast_to(np.array(block["doc_ids"]), sums.shape)
                if best is not None:
                    sums, ids = np.hstack([best[0], sums]), np.hstack([best[1], ids])
                if sums.shape[1] > count:
                    top = np.argpartition(-sums, count - 1, axis=1)[:, :count]
                    sums, ids = np.take_along_axis(sums, top, axis=1), np.take_along_axis(ids, top, axis=1)
                best = sums, ids
        if best is not None:
            item = np.broadcast_to(items[:, None], best[0].shape)
            yield pa.RecordBatch.from_arrays([pa.array(x[best[0] > 0]) for x in (item, best[1], best[0])], names=["item", "doc_id", "bound"])

    found = blocks.mapInArrow(run, "item bigint, doc_id bigint, bound bigint")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id"))
    return found.withColumn("place", place).where(F.col("place") <= count).select("item", "doc_id")


def _reaching(blocks: DataFrame, search: Search, least: np.ndarray) -> DataFrame:
    """All documents whose sum reaches the score that each item needs: rows of item and doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                items, sums = search.bounds(block)
                item, doc = np.nonzero(sums >= least[items, None])
                yield pa.RecordBatch.from_arrays([pa.array(items[item]), pa.array(np.array(block["doc_ids"])[doc])], names=["item", "doc_id"])

    return blocks.mapInArrow(run, "item bigint, doc_id bigint")


def _scores(docs: DataFrame, pairs: DataFrame, search: Search, words: list[bytes]) -> DataFrame:
    """The exact scores of the given pairs of item and doc_id that are above 0."""
    pairs = stored(pairs, "search-pairs")
    asked = pairs.groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    asked = F.broadcast(asked) if small(pairs) is not pairs else asked
    starts = np.searchsorted(search.item, np.arange(search.item.max() + 2))
    number = {word: n for n, word in enumerate(words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            frequency = np.zeros(len(words), dtype=np.int64)
            for doc_id, text, items in zip(*(batch.column(n) for n in range(3)), strict=True):
                counts = Counter(terms(text.as_py()))
                norm = length_norm(counts.total(), search.documents, search.all_terms)
                held = [(number[word], counts[word]) for word in counts.keys() & number.keys()]
                at, times = np.array(held, dtype=np.int64).reshape(-1, 2).T
                frequency[at] = times
                for item in items.as_py():
                    mine = slice(starts[item], starts[item + 1])
                    score = int((search.weight[mine] * frequency_part(frequency[search.term[mine]], norm)).sum())
                    if score > 0:
                        found.append((item, doc_id.as_py(), score))
                frequency[at] = 0
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["item", "doc_id", "score"])

    texts = docs.select("doc_id", "text").join(asked, "doc_id").select("doc_id", "text", "items")
    return texts.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) for each item (item_id, text).

    Of N documents with terms, df hold a term; a term's weight is floor(1000 ln((2N + 2) / (2df + 1))). It counts in full
    at endless occurrences and with less at few ones, the less the longer the document is. Returns item_id, rank (from 1), doc_id
    and score; equal scores are ranked by doc_id, documents with a score of 0 are left out. Texts
    that are null or hold no terms match nothing. Rows without an id take no part. Documents that repeat a doc_id are ranked
    one by one, items repeated in full are searched for once. Other columns are ignored, empty tables give no rows.
    """
    spark, result = docs.sparkSession, "item_id bigint, rank int, doc_id bigint, score bigint"
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = stored(signatures(docs), "search-signatures")
    documents, all_terms = blocks.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    size = items.agg(F.sum(F.length("text"))).first()[0]
    found = None
    rounds = -(-size // (5 * ITEM_TERMS)) if documents and size else 0
    for part in range(rounds):  # as many as the items need, however many documents there are
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == part).collect()
        asked = [(row["item_id"], Counter(terms(row["text"]))) for row in rows]
        asked = [(item_id, counts) for item_id, counts in asked if counts]
        if not asked:
            continue
        words = sorted({word for _, counts in asked for word in counts})
        number = {word: n for n, word in enumerate(words)}
        held = holding_documents(docs, frozenset(words))
        weights = [term_weight(documents, held.get(word, 0)) for word in words]
        entries = [(item, number[word], weights[number[word]] * times) for item, (_, counts) in enumerate(asked) for word, times in counts.items()]
        item, term, weight = np.array(entries, dtype=np.int64).T
        search = Search(np.array([_hash(word) for word in words], dtype=np.uint64), item, term, weight, documents, all_terms)

        first = _ranked(_scores(docs, _promising(blocks, search, TRIED * k), search, words), k)
        least = np.ones(len(asked), dtype=np.int64)
        for row in first.where(F.col("rank") == k).collect():  # one row an item
            least[row["item"]] = row["score"]
        names = F.element_at(F.lit([item_id for item_id, _ in asked]), F.col("item").cast("int") + 1)
        best = _ranked(_scores(docs, _reaching(blocks, search, least), search, words), k).select(names.alias("item_id"), "rank", "doc_id", "score")
        found = best if found is None else found.union(best)
    return spark.createDataFrame([], result) if found is None else found
