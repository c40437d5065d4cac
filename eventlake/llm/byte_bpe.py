"""Byte-level BPE encoding and decoding by replaying the merges over a whole vocabulary of words.

Instead of encoding word by word, the distinct words of a batch of documents are laid out
one after another as one array of tokens. An inverted index lists, for every rank, the
positions whose token pair merges into it. Merges are applied in rank order; each touches only
the listed positions and their neighbours, whose new pairs enter the index. Every distinct word
is merged once, however often it occurs.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the rank file's vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Space characters as the tokenizer library counts them (Unicode White_Space).
_SPACE = r"\t-\r \x85\xa0  -     　"

#: Words whose ids a Python worker keeps between batches.
CACHED_WORDS = 500_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class ByteBPE:
    """Encodes and decodes texts by a table of byte-string ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        spaces = pattern.replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]")
        self._split = regex.compile(spaces)
        self._touching_spaces = re.compile(f"[{_SPACE}] | [{_SPACE}]")
        self._cache: dict[str, bytes] = {}
        pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs = np.array([*sorted(pairs), 2**62], dtype=np.int64)
        self._pair_ranks = np.array([*(pairs[pair] for pair in sorted(pairs)), -1], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that pairs of tokens merge into, -1 where they don't merge."""
        wanted = left << 32 | right
        at = np.searchsorted(self._pairs, wanted)
        return np.where(self._pairs[at] == wanted, self._pair_ranks[at], -1)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of every word, by one replay of all merges over all words.

        Of several places of one word with the same rank, only the first merges at a time; the
        others wait, since the merge may have made a pair of lower rank, which comes first.
        """
        lengths = np.array([len(word) for word in words], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        single = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        token = single[np.frombuffer(b"".join(words), dtype=np.uint8)]
        if not len(token):
            return [token] * len(words)
        following = np.arange(1, len(token) + 1)
        following[np.cumsum(lengths[lengths > 0]) - 1] = -1
        before = np.arange(-1, len(token) - 1)
        before[1:][owner[1:] != owner[:-1]] = -1

        # rank[i]: what the token at i and its follower merge into; index: the places of each rank
        rank = np.where(following >= 0, self._rank(token, np.roll(token, -1)), -1)
        order = np.argsort(rank, kind="stable")
        found, first = np.unique(rank[order], return_index=True)
        index = {r: places.tolist() for r, places in zip(found.tolist(), np.split(order, first[1:]), strict=True) if r >= 0}
        ranks = sorted(index)

        def enter(places: np.ndarray) -> None:
            for r, i in zip(rank[places].tolist(), places.tolist(), strict=True):
                if r in index:
                    index[r].append(i)
                elif r >= 0:
                    index[r] = [i]
                    heappush(ranks, r)

        while ranks:
            r = heappop(ranks)
            places = np.array(index.pop(r))
            places = np.unique(places[rank[places] == r])  # without those whose pair has changed
            if not len(places):
                continue
            again = np.zeros(len(places), dtype=bool)
            again[1:] = owner[places[1:]] == owner[places[:-1]]
            waiting, places = places[again], places[~again]
            taken = following[places]
            after = following[taken]
            token[places], token[taken], rank[taken] = r, -1, -1
            following[places] = after
            inner = after >= 0
            before[after[inner]] = places[inner]
            rank[places] = np.where(inner, self._rank(token[places], token[after]), -1)
            left = before[places]
            left = left[left >= 0]
            rank[left] = self._rank(token[left], token[following[left]])
            enter(np.concatenate([places, left, waiting]))
        alive = token >= 0
        ends = np.cumsum(np.bincount(owner[alive], minlength=len(words)))
        return np.split(token[alive], ends[:-1])

    def _chunks(self, text: str) -> list[str]:
        """The text cut before single spaces between two words, where the pattern always cuts too.

        A text in which a space touches other white space is split by the pattern alone.
        """
        if self._touching_spaces.search(text):
            return self._split.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def learn(self, texts: list[str]) -> None:
        """Encodes every chunk of the texts that is not known yet, all in one replay."""
        if len(self._cache) > CACHED_WORDS:
            self._cache.clear()
        new: set[str] = set()
        for text in texts:
            new.update(self._chunks(text))
        split = {chunk: [piece.encode() for piece in self._split.findall(chunk)] for chunk in new.difference(self._cache)}
        pieces = {piece for found in split.values() for piece in found}
        ids = {piece: self.ranks[piece].to_bytes(4, "little") for piece in pieces if piece in self.ranks}
        rest = [piece for piece in pieces if piece not in ids]
        ids.update((piece, merged.astype("<u4").tobytes()) for piece, merged in zip(rest, self.merge(rest), strict=True))
        self._cache.update((chunk, b"".join([ids[piece] for piece in found])) for chunk, found in split.items())

    def encode(self, text: str) -> bytes:
        """The ids of a text that was learned, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._cache.__getitem__, self._chunks(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def _codec(data: bytes, pattern: str) -> ByteBPE:
    return ByteBPE(read_ranks(data), pattern)


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Each document's token ids and the bytes they decode to: doc_id, ids, decoded (both binary).

    ids holds little-endian unsigned 32-bit integers. A null text counts as empty and has no ids.
    Rows stay as they are given: repeated rows are encoded again, an empty table gives no rows,
    and other columns are ignored. No row is shuffled.
    """
    with open(rank_file, "rb") as file:
        data = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data, pattern)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            codec.learn(texts)
            for at in range(0, len(texts), 500):
                ids = [codec.encode(text) for text in texts[at : at + 500]]
                decoded = [codec.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, 500), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    names=["doc_id", "ids", "decoded"],
                )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary, decoded binary")


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the decoded bytes."""
    return encode_documents(docs, rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
