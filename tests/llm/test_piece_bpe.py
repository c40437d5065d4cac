"""SentencePiece BPE against the library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from odd_rows import TEXTS, documents

from eventlake.llm import piece_bpe


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec(model_file):
    with open(model_file, "rb") as file:
        return piece_bpe.PieceBPE(file.read())


def _texts(codec) -> dict[str, list[str]]:
    rng = random.Random(3)
    some = [rng.choice([(32, 127), (0x20, 0x500), (0x4E00, 0x9FFF), (32, 33), (0x10000, 0x10FFFF)]) for _ in range(40_000)]
    return {
        "characters": ["".join(chr(rng.randrange(*some.pop())) for _ in range(rng.randrange(30))) for _ in range(2000)],
        "pieces": ["".join(rng.choice(codec._piece) for _ in range(rng.randrange(12))) for _ in range(5000)],
        "repeats": ["".join(rng.choice("a=-/.0 ▁\n") * rng.randrange(9) for _ in range(rng.randrange(10))) for _ in range(3000)],
        "spaces": [f"{a}{' ' * n}{b}" for n in range(80) for a in ("", "x") for b in ("", "x", "界")],
        "odd": ["", "\0", "<s> </s> <unk> <0x0A>", "�", "a" * 3000, "\U0010ffff" * 20],
    }


@pytest.mark.parametrize("kind", ["characters", "pieces", "repeats", "spaces", "odd"])
def test_ids_and_texts_equal_the_library(codec, model_file, kind):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = _texts(codec)[kind]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert codec.decode(ids) == library.decode(expected)


def test_few_known_words_and_pairs_change_nothing(codec, monkeypatch):
    texts = _texts(codec)["pieces"][:600]
    expected = codec.encode(texts)
    monkeypatch.setattr(piece_bpe, "KNOWN_WORDS", 10)
    monkeypatch.setattr(piece_bpe, "KNOWN_PAIRS", 10)
    assert [codec.encode([text])[0] for text in texts] == expected


def test_documents(spark, model_file, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    monkeypatch.setattr(piece_bpe, "BATCH_CHARS", 3000)
    rows = [*TEXTS, TEXTS[0]]
    got = piece_bpe.encoding_digests(documents(spark, rows).repartition(2), model_file).collect()
    texts = dict(TEXTS)
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _ in rows)
    for r in got:
        ids = library.encode(texts[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_bpe.encoding_digests(documents(spark, []), model_file).count() == 0
