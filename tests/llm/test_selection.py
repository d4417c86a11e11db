"""Packing, the filter audit and importance resampling against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from domusflow.llm import filter_audit, packing, resampling, word_ids

DDL = "doc_id long, text string, source string, sequence_id int, `rank` string"
RNG = np.random.default_rng(11)


def prose(n: int, kinds: int = 400) -> str:
    """Random words, made up for the tests."""
    return " ".join(f"{'A' if k % 17 == 0 else ''}w{k}" for k in RNG.integers(0, kinds, n))


# Texts made up for the tests: null, empty, odd characters, repeats, long ones.
TEXTS = [None, "", " \n\t ", "it's 12,5 Ünï ÇÖDÉ İstanbul ΣΊΣΥΦΟΣ 日本語 🙂 é × ÷ <|endoftext|> a\x1fb", "alone | here", "LOUD " * 70, *[prose(n) for n in (19, 20, 49, 50, 60, 60, 300, 5000)]]
ROWS = [(k, t, ("a", "b", None)[k % 3]) for k, t in enumerate(TEXTS)]
ROWS += [(100 + k, TEXTS[12], "a") for k in range(5)] + [(200, "", "b"), (None, TEXTS[11], "b"), (None, TEXTS[11], "b")]
LABELS = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 110, 2)] + [(12, 1, 1), (None, 1, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, "own") for r in ROWS], DDL).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json") as file:
        return file.read()


def plain_tokenizer(description):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(description)
    plain.encode_special_tokens = True
    return lambda text: plain.encode(text or "", add_special_tokens=False).ids


def test_words_encoded_once_equal_whole_texts(tokenizer_json, mid_dir):
    import pyarrow.parquet as pq

    texts = [t or "" for t in TEXTS] + pq.read_table(f"{mid_dir}/documents.parquet")["text"].to_pylist()[:300]
    plain, encoder = plain_tokenizer(tokenizer_json), word_ids.WordIds(tokenizer_json)
    want = [plain(t) for t in texts]
    for part, block in ((slice(None), 1 << 25), (slice(5, None), 30_000)):
        assert [x.tolist() for x in encoder.encode(pa.array(texts)[part], block)] == want[part]


def test_a_tokenizer_without_word_ends_is_refused():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json") as file:
        encoder = word_ids.WordIds(file.read())
    with pytest.raises(ValueError):
        list(encoder.encode(pa.array(["one two"])))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9))
def test_best_fit_and_its_bound_enclose_the_optimum(lengths):
    def fits(order, capacity=30):
        used, room = 0, 0
        for n in order:
            used, room = (used, room - n) if n <= room else (used + 1, capacity - n)
        return used

    sizes = np.array(lengths, np.int64)
    sequence, offset = packing.best_fit(sizes, 30)
    fill = np.bincount(sequence, weights=sizes).astype(int)
    assert all(fill <= 30)
    for k in range(len(fill)):  # gapless from 0
        own = sorted(zip(offset[sequence == k], sizes[sequence == k]))
        assert [o for o, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist()
    bound = packing.lower_bound(np.bincount(sizes, minlength=31), 30)
    assert bound <= len(fill)
    if len(lengths) <= 6:
        best = min(map(fits, permutations(lengths))) if lengths else 0
        assert bound <= best <= len(fill)


@pytest.mark.parametrize("group_pieces", [10_000, 7])
def test_packed_sequences_hold_every_id_once(docs, tokenizer_json, group_pieces):
    plain, want = plain_tokenizer(tokenizer_json), []
    for doc_id, text, _ in ROWS:
        ids = np.array([*plain(text), 0], "<u4")
        want += [(doc_id, at // 256, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())) for at in range(0, len(ids), 256)]
    packed = packing.pack(packing.token_pieces(docs, tokenizer_json, 256), 256, group_pieces)
    rows = packed.collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(want, key=str)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in by_sequence.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist() and sum(own[-1]) <= 256
    made, bound = packing.certificate(packed, 256)
    assert made == len(by_sequence) and bound <= made <= bound + 1


def test_pieces_carry_their_ids(docs, tokenizer_json):
    rows = packing.pack(packing.token_pieces(docs, tokenizer_json, with_ids=True)).where("doc_id = 13").orderBy("piece").collect()
    assert [i for r in rows for i in r["ids"]] == [*plain_tokenizer(tokenizer_json)(TEXTS[13]), 0] and len(rows) > 1


def test_filter_audit_equals_running_every_order(docs, spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    good, toxic = ({i for i, *x in LABELS if x[k] == 1 and i is not None} for k in (0, 1))
    rank = lambda i: (i is None, i)
    first, seen = {}, set()
    for i, text, _ in ROWS:
        first[text or ""] = min(first.get(text or "", i), i, key=rank)
    cases = []
    for i, text, part in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        repeat = i != first[text] or (i, text) in seen
        seen.add((i, text))
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), repeat)
        cases.append((part or "", i, dict(zip("ABCDE", fails))))
    want, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {c[0] for c in cases}:
            left = [c for c in cases if c[0] == part]
            for step, name in enumerate(order, 1):
                gone, failing = [c for c in left if c[2][name]], [c for c in cases if c[0] == part and c[2][name]]
                left = [c for c in left if not c[2][name]]
                want[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(c[2].values()) == 1 for c in failing), sum(c[1] in good for c in gone), sum(c[1] in toxic for c in gone)]
                shapley[part, name] += len(gone)
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_resampling_equals_its_definition(docs, spark):
    target = spark.createDataFrame([(1, prose(200, 60)), (2, None)], "item_id long, text string")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for x in texts for b in features(x)[1]) for texts in ([r[1] for r in ROWS], [r["text"] for r in target.collect()]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = []
    for i, text, _ in ROWS:
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(able[: 40 * len(able) // 100], 1):
        row[4] = place
    got = resampling.resample(docs, target, percent=40)
    assert sorted((list(r) for r in got.collect()), key=str) == sorted(want, key=str)
    assert resampling.drawn_documents(docs, got).columns == docs.columns
    assert {r["doc_id"] for r in resampling.drawn_documents(docs, got).collect()} == {r[0] for r in want if r[4]}


@pytest.mark.parametrize("block", [1, 3, 50_000])
def test_features_do_not_depend_on_the_block(monkeypatch, block):
    want = sorted(resampling.feature_buckets("one Two three, four's 5 ünï\x00x")[1].tolist())
    monkeypatch.setattr(resampling, "_BLOCK", block)
    assert sorted(resampling.feature_buckets("one Two three, four's 5 ünï\x00x")[1].tolist()) == want and len(want) == 8 + 7 + 6


def test_selection_finds_the_key_at_every_place(spark):
    keys = sorted((int(c), int(i)) for c, i in zip(RNG.integers(-5, 5, 200), RNG.integers(0, 30, 200)))
    frame = spark.createDataFrame(keys, "cost long, id long").repartition(5).cache()
    for place in (1, 2, 77, 100, 199, 200):
        assert resampling.cutoff_key(frame, place) == keys[place - 1]


def test_empty_tables(spark, docs, tokenizer_json):
    nothing = spark.createDataFrame([], DDL)
    labels, target = spark.createDataFrame([], "doc_id long, quality int, toxic int"), spark.createDataFrame([], "item_id long, text string")
    assert packing.pack(packing.token_pieces(nothing, tokenizer_json)).count() == 0
    assert filter_audit.audit_filters(nothing, labels).count() == 0
    assert resampling.resample(nothing, target).count() == 0
    assert resampling.resample(docs, target).count() == len(ROWS)
    assert filter_audit.audit_filters(docs, labels).count() == 3 * 600
