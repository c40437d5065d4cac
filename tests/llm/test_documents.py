"""Operators on documents against plain versions of what they compute, on small and odd rows."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from odd_rows import TEXTS, documents, prose
from tokenizers import Tokenizer

from eventlake.llm import byte_bpe, exact_dedup, lm_scoring, near_dedup, packing, sharding, toxicity


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


# --- byte-level BPE


def test_byte_bpe_equals_the_tokenizer_library(docs, empty):
    rank_file = _tokenizer_file("byte_bpe_50k.tiktoken")
    with open(rank_file, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: r for r in byte_bpe.encode_documents(docs, rank_file).collect()}
    for doc_id, text in TEXTS:
        assert np.frombuffer(got[doc_id]["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[doc_id]["decoded"]) == (text or "").encode()
    assert byte_bpe.encoding_digests(empty, rank_file).count() == 0


def test_merges_that_make_a_lower_rank_come_first():
    # "aba" outranks "ab", so the second "ab" of a word must wait for it.
    ranks = {b"a": 0, b"b": 1, b"aba": 2, b"ab": 3, b"abab": 4}
    library = tiktoken.Encoding("test", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    words = ["abab", "ababab", "aab", "babab", "abaab"]
    merged = byte_bpe.ByteBPE(ranks).merge([word.encode() for word in words])
    for word, ids in zip(words, merged, strict=True):
        if word.encode() not in ranks:
            assert ids.tolist() == library.encode_ordinary(word)


# --- packing


def test_packing_is_whole_and_gapless(docs, empty):
    path, capacity = _tokenizer_file("word_bpe_49k.json"), 256
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, path, capacity).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows)
    for doc_id, text in TEXTS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            row = pieces.pop((doc_id, piece))
            part = ids[start : start + capacity]
            assert (row["start"], row["length"], row["ids_crc32"]) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // capacity) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_pieces_of_few_long_texts_are_spread(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 200)
    rows = packing.pack_documents(documents(spark, [(i, prose(i, 30_000)) for i in range(3)]), _tokenizer_file("word_bpe_49k.json"), 64).collect()
    groups = Counter(r["sequence_id"] >> 32 for r in rows)
    assert len(rows) > 1000 and max(groups.values()) <= 200


def test_two_pieces_replace_the_smallest():
    # Greedy gives 6 + 2 and leaves 2 free; 3 + 1 instead of 2 fill the sequence.
    lengths = [6, 2, 3, 1]
    first = packing.pack(lengths, 10)[0]
    assert sum(lengths[i] for i in first) == 10


# --- exact duplicates


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_duplicates(docs, empty, bits):
    groups = defaultdict(list)
    for doc_id, text in TEXTS:
        groups[text or ""].append(doc_id)
    rows = exact_dedup.exact_duplicates(docs, fingerprint_bits=bits).collect()
    assert len(rows) == len(TEXTS)
    texts = dict(TEXTS)
    for r in rows:
        group = groups[texts[r["doc_id"]] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
        assert r["text_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_filters_with_shared_and_distinct_remainders_merge():
    one, other, empty = (exact_dedup.QuotientFilter.of(np.array(values, np.uint64)) for values in ([3, 3, 7], [1, 7, 9], []))
    merged = exact_dedup.QuotientFilter.merge([one, other, empty])
    assert (merged.remainders.tolist(), merged.counts.tolist()) == ([1, 3, 7, 9], [1, 2, 2, 1])
    assert merged.repeated().tolist() == [3, 7]


@pytest.mark.parametrize("quotient_bits", [1, 4, 9])
def test_merged_filters_count_as_one(spark, quotient_bits):
    values = [v * 0x0123456789ABCDEF % 2**63 - 2**62 for v in [*range(300), *range(0, 300, 7), *range(0, 300, 21)]]
    prints = spark.createDataFrame([(v,) for v in values], "p bigint").repartition(5)
    found = [r[0] for r in exact_dedup.repeated_fingerprints(prints, "p", quotient_bits).collect()]
    assert sorted(found) == sorted(v for v, n in Counter(values).items() if n > 1)


# --- shards


def test_shards_are_even_and_keep_groups(spark, docs, empty):
    rows = [(i, prose(i % 400, 5 + i % 90)) for i in range(1200)]
    found = sharding.shard_documents(documents(spark, rows), 8).collect()
    loads, slots, where = Counter(), defaultdict(list), defaultdict(set)
    texts = dict(rows)
    for r in found:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        where[text].add(r["shard"])
    assert len(found) == len(rows) and all(len(shards) == 1 for shards in where.values())
    assert max(loads.values()) - min(loads.values()) <= 0.01 * sum(loads.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = {r["doc_id"]: r for r in sharding.shard_documents(docs, 3).collect()}
    assert len(odd) == len(TEXTS) and odd[2]["size"] == 1 and odd[2]["shard"] == odd[3]["shard"]
    assert sharding.shard_documents(empty).count() == 0


# --- near duplicates


def _components(rows, percent):
    """Every pair of sets compared, groups by repeated relabelling."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(spark, docs, empty, percent):
    rows = list(TEXTS)
    for base in range(12):  # copies of copies, each with one more word changed
        words = prose(100 + base, 60 + 10 * base).split()
        for copy in range(9):
            rows.append((1000 + 20 * base + copy, " ".join(words)))
            words[(7 * copy + 3) % len(words)] = f"changed{copy}"
    expected = _components(rows, percent)
    got = near_dedup.near_duplicates(documents(spark, rows), percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_pairs_at_the_threshold_meet_in_a_table():
    rng = np.random.default_rng(5)
    keys = near_dedup.keys_for(80)
    factors = near_dedup.multipliers(keys)
    missed = 0
    for _ in range(5000):  # each two sets share 80 of 100 shingles
        values = rng.integers(0, 2**63, 100, dtype=np.uint64)
        one, two = near_dedup.band_keys([near_dedup.minhashes(part, factors) for part in (values[:90], values[10:])])
        same = (one == two).reshape(2, keys).any(axis=1)
        missed += not same.all()
    assert missed <= 7


def test_groups_in_blocks_give_the_same_components(spark, monkeypatch):
    rows = [(i, prose(5, 80) + f" end{i % 30}") for i in range(60)] + [(100, prose(6, 80))]
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(documents(spark, rows), 85).collect()}
    assert got == {i: label for i, (_, label) in _components(rows, 85).items()}


# --- language models


def _check_losses(spark, rows, target):
    """Scores against chances counted word by word."""
    got = {r["doc_id"]: r for r in lm_scoring.score_documents(documents(spark, rows), documents(spark, rows[:target])).collect()}
    texts = {i: (text or "").split() for i, text in rows}
    vocabulary = len({w for words in texts.values() for w in words})

    def losses(corpus):
        single = Counter(w for text in corpus for w in text)
        before = Counter(v for text in corpus for v in [None, *text[:-1]] if text)
        pairs = Counter(p for text in corpus for p in zip([None, *text[:-1]], text, strict=False))
        tokens = sum(single.values())

        def loss(words):
            total = 0.0
            for v, w in zip([None, *words[:-1]], words, strict=False):
                chance = (single[w] + 1) / (tokens + vocabulary)
                total -= np.log((pairs[v, w] + lm_scoring.PRIOR * chance) / (before[v] + lm_scoring.PRIOR))
            return total / len(words)

        return loss

    target_loss, background_loss = losses([texts[i] for i, _ in rows[:target]]), losses(texts.values())
    assert len(got) == len(rows)
    for i, words in texts.items():
        assert got[i]["n_tokens"] == len(words)
        if words:
            assert got[i]["target_loss"] == pytest.approx(target_loss(words), rel=1e-9)
            assert got[i]["background_loss"] == pytest.approx(background_loss(words), rel=1e-9)
            assert got[i]["score"] == pytest.approx(got[i]["target_loss"] - got[i]["background_loss"])
        else:
            assert got[i]["score"] is None


def test_losses_equal_counted_chances(spark, docs, empty):
    _check_losses(spark, [(1, "a b a b c"), (2, "a b"), (3, "c c a"), (4, None), (5, "zz")], 2)
    assert lm_scoring.score_documents(docs, empty).count() == len(TEXTS)
    assert lm_scoring.score_documents(empty, docs).count() == 0


def test_every_word_and_pair_has_its_own_count(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "PART_BYTES", 1 << 18)
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", 1 << 19)
    rows = [(i, " ".join(f"w{i * 7000 + k}" for k in range(10_000))) for i in range(30)]
    _check_losses(spark, [*rows, (100, prose(1, 500)), (101, "")], 9)


# --- toxicity


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = data_dir / "sf0.01"
    docs, labels = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = labels.where("doc_id % 3 = 0")
    scored = toxicity.grade_documents(docs, labels.where("doc_id % 3 != 0")).join(held_out.withColumnRenamed("toxic", "label"), "doc_id")
    counts = Counter((r["label"], r["toxic"]) for r in scored.collect())
    assert counts[0, True] <= 0.02 * (counts[0, True] + counts[0, False])
    assert counts[1, True] >= 0.6 * (counts[1, True] + counts[1, False])


def test_ordinal_grades_share_weights_and_rise():
    # Made up: grade 2 texts hold two bad words, grade 1 texts one.
    texts = [prose(i, 30) + " " + " ".join(["awful", "horrid"][: i % 3]) for i in range(300)]
    model = toxicity.fit(texts, [i % 3 for i in range(300)])
    chances = model.reached(model.scores(["green stone", "green awful stone", "green awful horrid stone"]))
    assert model.thresholds == sorted(model.thresholds)
    assert ((chances >= 0.5).sum(axis=1) == [0, 1, 2]).all()


def test_toxicity_without_labels(docs, empty):
    labels = docs.selectExpr("doc_id", "0 toxic")
    assert toxicity.grade_documents(docs, labels).where("toxic").count() == 0
    assert toxicity.grade_documents(docs, labels.limit(0)).count() == len(TEXTS)
    assert toxicity.grade_documents(empty, labels).count() == 0


def test_word_ids_equal_the_tokenizer_library():
    # Made up for the test: characters whose lower case or composed form ends in a mark, and random ones.
    path = _tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    rng = np.random.default_rng(9)
    spans = np.array([(32, 127), (32, 34), (0x20, 0x500), (0x300, 0x400), (0x900, 0xA00), (0x1E00, 0x2C00), (0x4E00, 0xD000), (0xF900, 0x20000)])
    texts = ["BELEDİYESİ. İ, aİ!", "क़. क़x", "ΟΔΟΣ. ΣΑΣ", "é. é́", "it's 't. don't ½. ².", "ǅ. ẞ. ŉ. ﬁ."]
    texts += ["".join(map(chr, rng.integers(*spans[rng.integers(0, len(spans), 30)].T))) for _ in range(5000)]
    ids, ends = tokenizer.encode(pa.array(texts), 7)
    for text, found in zip(texts, np.split(ids, ends[:-1]), strict=True):
        assert found.tolist() == [*library.encode(text, add_special_tokens=False).ids, 7], ascii(text)
