"""SentencePiece BPE encoding and decoding through the last piece of every prefix.

Whatever follows, each prefix of a text has one encoding, so it has one last piece. An automaton
lists the pieces that end at a character; the right one is that which BPE leaves standing beside the last piece of
the prefix before it. Whether two pieces can stand side by side follows from the merges that
made them, and is looked up once per pair. The ids are then read backwards from the end, piece by piece.

No piece holds a space between other characters, so a text is cut before its spaces and each
distinct word is encoded once per task. Pieces of spaces alone merge after all others.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from eventlake.llm.tables import tidy

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Words, and pairs of pieces, that one task remembers at most before it starts anew.
KNOWN_WORDS, KNOWN_PAIRS = 300_000, 500_000
#: Characters of texts that are encoded together.
BATCH_CHARS = 2_000_000


class PieceBPE:
    """Encodes and decodes texts by a serialised SentencePiece model of type BPE with byte fallback.

    The model must take texts as they are, but for the space that it puts before them.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must only put a space before texts, and fall back to bytes")
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        ranked = sorted(ids, key=lambda piece: (-scores[piece], ids[piece]))
        words = [piece for piece in ranked if len(piece) > 1 and piece.strip(SPACE)]
        self._space_runs = {len(piece): ids[piece] for piece in ranked if not piece.strip(SPACE)}
        runs = {scores[SPACE * n] for n in self._space_runs if n > 1}
        if any(SPACE in piece.lstrip(SPACE) or piece.startswith(SPACE * 2) for piece in words) or (runs and (len(runs) > 1 or words and max(runs) >= scores[words[-1]])):
            raise ValueError("pieces must not hold spaces after other characters, and pieces of spaces must merge last")
        self.begin, self.end = (next(i for i, p in enumerate(proto.pieces) if p.piece == name) for name in ("<s>", "</s>"))

        in_bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self._byte_ids = [in_bytes[b].to_bytes(4, "little") for b in range(256)]
        self._texts = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in proto.pieces]
        for b, i in in_bytes.items():
            self._texts[i] = bytes([b])

        # Characters come first, then pieces by rank: a piece's number tells when it is made.
        characters = sorted({c for piece in ranked for c in piece})
        self._piece = [*characters, *words]
        self._number = {piece: n for n, piece in enumerate(self._piece)}
        self._characters = len(characters)
        self._halves: list[tuple[int, int] | None] = [None] * len(self._piece)
        self._ids = [ids[piece].to_bytes(4, "little") if piece in ids else self._in_bytes(piece) for piece in self._piece]
        self._lengths = [len(piece) for piece in self._piece]
        self._opens = [piece.startswith(SPACE) for piece in self._piece]
        self._automaton = ahocorasick.Automaton()
        made: dict[str, int] = {}  # without pieces that merging their characters never ends in
        for number, piece in enumerate(self._piece):
            if number >= self._characters:
                halves = ((made.get(piece[:cut]), made.get(piece[cut:])) for cut in range(1, len(piece)))
                self._halves[number] = next((pair for pair in halves if None not in pair and self._side_by_side(*pair, number)), None)
                if not self._halves[number]:
                    continue
            made[piece] = number
            self._automaton.add_word(piece, number)
        self._automaton.make_automaton()
        self._pairs: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}

    def _in_bytes(self, text: str) -> bytes:
        return b"".join([self._byte_ids[b] for b in text.encode()])

    def _side_by_side(self, left: int, right: int, until: int) -> bool:
        """Whether no merge made before piece ``until`` joins the ends of two neighbouring pieces.

        Goes back through the merges next to the border, latest first. A part can be joined across it only until it is merged on its own side. Of equal merges
        the left one comes first.
        """
        while True:
            across = self._number.get(self._piece[left] + self._piece[right])
            if across is not None and across < until:
                return False
            if left > right:
                if left < self._characters:
                    return True
                until, left = left, self._halves[left][1]
            else:
                if right < self._characters:
                    return True
                until, right = right + 1, self._halves[right][0]

    def forget(self) -> None:
        """Drops all words and pairs met so far."""
        self._known, self._pairs = {}, {}

    def _learn(self, words: list[str]) -> None:
        """Encodes words, each with a space before it."""
        text = SPACE + SPACE.join(words)
        last = [-1] * len(text)  # the last piece of the prefix that ends here; -1: no piece has this character
        lengths, opens, pairs, size = self._lengths, self._opens, self._pairs, len(self._piece)
        if len(pairs) > KNOWN_PAIRS:
            pairs.clear()
        for end, piece in self._automaton.iter(text):
            if last[end] >= 0:
                continue
            if not opens[piece]:
                before = last[end - lengths[piece]]
                if before >= 0:
                    pair = before * size + piece
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self._side_by_side(before, piece, size)
                    if not fits:
                        continue
            last[end] = piece
        ids, start = self._ids, 0
        for word in words:
            at, found = start + len(word), []
            while at >= start:
                piece = last[at]
                if piece >= 0:
                    found.append(ids[piece])
                    at -= lengths[piece]
                else:
                    found.append(self._in_bytes(text[at]))
                    at -= 1
            found.reverse()
            self._known[word] = b"".join(found)
            start += len(word) + 1

    @functools.lru_cache(maxsize=1000)
    def _spaces(self, count: int) -> bytes:
        """The ids of so many spaces in a row: the leftmost two that fit merge first."""
        done: list[int] = []
        longest = max(self._space_runs)
        full = max(0, count // longest - 1)  # nothing joins a longest one
        left = count - full * longest
        parts = [1] * left
        while (at := next((i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in self._space_runs), None)) is not None:
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        done = [longest] * full + parts
        return np.array([self._space_runs[n] for n in done], dtype="<u4").tobytes()

    def _merge_spaces(self, ids: bytes) -> bytes:
        """Joins neighbouring single spaces, which stand at the ends of words."""
        numbers = np.frombuffer(ids, dtype="<u4")
        single = np.r_[False, numbers == self._space_runs[1], False]
        edges = np.flatnonzero(single[1:] != single[:-1]).tolist()
        found, done = [], 0
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            if end - start > 1:
                found += [ids[4 * done : 4 * start], self._spaces(end - start)]
                done = end
        return b"".join([*found, ids[4 * done :]])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text with begin and end, as little-endian unsigned 32-bit integers."""
        split = [text.replace(SPACE, " ").split(" ") if text else [] for text in texts]
        if len(self._known) > KNOWN_WORDS:
            self._known = {}
        new = set().union(*split).difference(self._known)
        if new:
            self._learn(list(new))
        begin, end = (i.to_bytes(4, "little") for i in (self.begin, self.end))
        found = []
        for words in split:
            ids = b"".join(map(self._known.__getitem__, words))
            found.append(begin + (self._merge_spaces(ids) if "" in words else ids) + end)
        return found

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space before it. Bytes that are no UTF-8 give replacement characters."""
        text = b"".join(map(self._texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceBPE:
    return PieceBPE(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Each document's piece ids and the text they decode to: doc_id, ids (binary), decoded.

    ids holds little-endian unsigned 32-bit integers, the model's begin and end ids included. A null text counts as empty
    and has only those two. Rows stay as they are given: repeated rows are encoded again, an empty table gives no rows,
    and other columns are ignored. No row is shuffled.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            ends = np.cumsum(batch.column(2).to_numpy())
            at = 0
            while at < len(batch):
                size = max(1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_CHARS)) - at)
                ids = codec.encode(batch.column(1).slice(at, size).to_pylist())
                decoded = [codec.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, size), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )
                at += size
        codec.forget()

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.length(text).alias("size")).mapInArrow(tidy(run), "doc_id bigint, ids binary, decoded string")


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of them and of the decoded text."""
    return encode_documents(docs, model_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
