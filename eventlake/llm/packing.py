"""Packing of tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest pieces that still fit. If a gap
remains, its smallest piece is put back when two unpacked pieces together fill the widened gap
more tightly. Pieces of equal length are interchangeable, so the choice works on counts per
length, and a bit set of the lengths at hand finds each best fit in a few machine operations.
"""

from __future__ import annotations

import functools
import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from eventlake.llm.tables import tidy

#: Pieces that one task packs together. A group leaves about one sequence partly filled.
GROUP_PIECES = 20_000

#: Bytes of texts whose distinct words are encoded together.
BATCH_BYTES = 12_000_000


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of indexes into ``lengths``, which lie between 1 and ``capacity``."""
    at_hand: dict[int, list[int]] = defaultdict(list)
    for i, length in enumerate(lengths):
        at_hand[length].append(i)
    present = sum(1 << length for length in at_hand)  # bit n: a piece of length n is unpacked
    mirrored = sum(1 << (capacity - length) for length in at_hand)

    def take(length: int) -> int:
        nonlocal present, mirrored
        index = at_hand[length].pop()
        if not at_hand[length]:
            present ^= 1 << length
            mirrored ^= 1 << (capacity - length)
        return index

    def put_back(index: int) -> None:
        nonlocal present, mirrored
        length = lengths[index]
        at_hand[length].append(index)
        present |= 1 << length
        mirrored |= 1 << (capacity - length)

    def two_for(total: int) -> tuple[int, int] | None:
        """Two unpacked lengths that add up to ``total``."""
        both = present & (mirrored >> (capacity - total))
        while both:
            longer = both.bit_length() - 1
            if longer * 2 != total or len(at_hand[longer]) > 1:
                return longer, total - longer
            both ^= 1 << longer
        return None

    sequences = []
    while present:
        sequence, gap = [], capacity
        while fitting := present & ((2 << gap) - 1):
            length = fitting.bit_length() - 1
            sequence.append(take(length))
            gap -= length
        if gap and len(sequence) > 1:
            smallest = lengths[sequence[-1]]
            for total in range(smallest + gap, smallest, -1):
                if pair := two_for(total):
                    put_back(sequence.pop())
                    sequence += [take(pair[0]), take(pair[1])]
                    break
        sequences.append(sequence)
    return sequences


def _gathered(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen parts of ``values``, one after another, and their ends. Part n lies between ends[n - 1] and ends[n]."""
    starts = np.r_[0, ends[:-1]]
    sizes = (ends - starts)[chosen]
    new_ends = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(starts[chosen] - new_ends + sizes, sizes)], new_ends


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that drops white space.

    Such a tokenizer never merges across a space, so each distinct word of some texts is encoded once. Nothing
    is kept between calls.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        in_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        rules |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, in_bytes]}}
        self._letters_only = Tokenizer.from_str(json.dumps(rules))
        for tokenizer in (self._tokenizer, self._letters_only):
            tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary, suffix = self._tokenizer.get_vocab(), rules["model"]["end_of_word_suffix"]
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` after it, and the end of each text among them."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids, ends = self._of_words(words.dictionary)
        last_words = np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))
        chosen = np.insert(words.indices.to_numpy(), last_words, len(ends))
        found, word_ends = _gathered(np.r_[ids, np.uint32(end_id)], np.r_[ends, len(ids) + 1], chosen)
        return found, word_ends[last_words + np.arange(len(texts))]

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and ends of distinct words, from those of their stems and of the punctuation after them.

        Punctuation after a letter or digit is tokenised by itself, so that many words share a stem.
        """
        stems = pc.utf8_rtrim(words, characters=".,;:!?*&$%#|")
        last = pc.utf8_slice_codeunits(stems, -1)
        # Composing characters and lower case, which come first, can leave a mark after a letter.
        whole = pc.invert(pc.and_(pc.utf8_is_alnum(pc.utf8_normalize(last, "NFC")), pc.not_equal(last, "İ")))
        stems = pc.if_else(whole, words, stems)
        after = self._rests(words, stems)
        stems = pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems)
        parts = pa.concat_arrays([stems, after]).dictionary_encode()
        ids, ends = self._of_parts(parts.dictionary)
        pairs = parts.indices.to_numpy().reshape(2, -1).T
        found, part_ends = _gathered(ids, ends, pairs.ravel())
        return found, part_ends[1::2]

    @staticmethod
    def _rests(words: pa.Array, stems: pa.Array) -> pa.Array:
        """What follows the stem in each word."""
        data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
        offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        ends = np.ravel(np.column_stack([offsets[:-1] + pc.binary_length(stems).to_numpy(), offsets[1:]]))
        found, new_ends = _gathered(data, ends, np.arange(1, len(ends), 2))
        return pa.StringArray.from_buffers(len(words), pa.py_buffer(np.r_[0, new_ends].astype(np.int32)), pa.py_buffer(found))

    def _of_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and ends of distinct stems and punctuation, encoded many to a text."""
        same = pc.and_(pc.equal(pc.utf8_normalize(parts, "NFC"), parts), pc.equal(pc.utf8_lower(parts), parts))
        plain = pc.and_(pc.utf8_is_alpha(parts), same)
        letters, others = parts.filter(plain), parts.filter(pc.invert(plain))
        found, sizes = [np.zeros(0, np.uint32)], []
        for encoding in self._encoded(self._letters_only, letters)[1]:  # one end of a word in each
            ids = np.array(encoding.ids, dtype=np.uint32)
            found.append(ids)
            sizes.append(np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1))
        for group, encoding in zip(*self._encoded(self._tokenizer, others), strict=True):
            found.append(np.array(encoding.ids, dtype=np.uint32))
            ends = np.cumsum([len(part) + 1 for part in group.split(" ")])  # no part holds a space
            sizes.append(np.diff(np.searchsorted([start for start, _ in encoding.offsets], ends), prepend=0))
        ends = np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))
        place = np.empty(len(parts), dtype=np.int64)
        known = plain.to_numpy(zero_copy_only=False)
        place[known], place[~known] = np.arange(len(letters)), np.arange(len(letters), len(parts))
        return _gathered(np.concatenate(found), ends, place)

    @staticmethod
    def _encoded(tokenizer: Tokenizer, parts: pa.Array) -> tuple[list[str], list[Encoding]]:
        cuts = np.r_[np.arange(0, len(parts), 100), len(parts)].astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(cuts, parts), " ").to_pylist()
        return texts, tokenizer.encode_batch(texts, add_special_tokens=False)


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Documents as token ids with ``end_id`` after the last, cut every ``capacity`` ids.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and ids
    (little-endian unsigned 32-bit integers).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def pieces(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        ids, ends = _tokenizer(definition).encode(texts, end_id)
        sizes = np.diff(ends, prepend=0)
        counts = -(-sizes // capacity)
        owner = np.repeat(np.arange(len(sizes)), counts)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        length = np.minimum(capacity, sizes[owner] - piece * capacity)
        cuts = pa.py_buffer((4 * np.r_[0, np.cumsum(length)]).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array(owner)),
                pa.array(piece.astype(np.int32)),
                pa.array(piece * capacity),
                pa.array(length),
                pa.Array.from_buffers(pa.binary(), len(owner), [None, cuts, pa.py_buffer(ids.astype("<u4"))]),
            ],
            names=["doc_id", "piece", "start", "length", "ids"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, at = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()), 0
            while at < len(batch):  # texts of BATCH_BYTES together, or one longer one
                end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_BYTES, side="right")))
                yield pieces(batch.column(0).slice(at, end - at), batch.column(1).slice(at, end - at))
                at = end

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(tidy(run), "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int, n_pieces: int) -> DataFrame:
    """Adds sequence_id and offset to rows of doc_id, piece and length, at most ``n_pieces`` of them.

    Pieces are dealt by hash into groups of about GROUP_PIECES or fewer, and each group is packed by itself,
    so no task holds more than one group, and the result does not depend on how rows arrive.
    """
    groups = max(1, -(-n_pieces // GROUP_PIECES))
    columns = pieces.columns
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema

    def run(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = group.column("length").to_pylist()
        sequence_ids, offsets = [0] * len(lengths), [0] * len(lengths)
        for n, sequence in enumerate(pack(lengths, capacity)):
            offset = 0
            for i in sequence:
                sequence_ids[i], offsets[i] = (key[0].as_py() << 32) + n, offset
                offset += lengths[i]
        group = group.select(columns)
        return group.append_column("sequence_id", pa.array(sequence_ids, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))

    deal = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("packing_group", deal).groupBy("packing_group").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Packs all documents into as few sequences of at most ``capacity`` tokens as it can.

    Only documents longer than a sequence are cut. Returns one row per piece: doc_id, piece, start,
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers), sequence_id and the
    piece's offset in its sequence; sequences have no gaps. A null text counts as empty and is
    packed as its end token alone. Repeated rows are packed once each, an empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    # No token is shorter than a byte, so there are no more pieces than one a document and one for each full sequence of bytes.
    count, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    return pack_pieces(pieces, capacity, count + (size or 0) // capacity)
