"""Corpus operators against brute force on small, odd tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from domusflow import session
from domusflow.llm import byte_bpe, components, decontaminate, exact_dedup, near_copies, passage_dedup, quality, queries, suffix_dedup, token_shards, toxicity

RNG = np.random.default_rng(3)
LETTERS = np.array(list("abcdefghij"))
DDL = "doc_id long, text string, `row` string, key int"


def prose(n: int) -> str:
    """Random words, made up for the tests."""
    return " ".join("".join(RNG.choice(LETTERS, RNG.integers(2, 8))) for _ in range(n))


PASSAGE, ITEM = prose(60), prose(30)
ROWS = [
    (1, None), (2, ""), (None, "Alone Or Not"), (4, "alone or not"), (4, "alone or not"), (5, "ALONE or not"),
    (6, prose(50) + "\n" + PASSAGE), (7, PASSAGE + "  \t" + prose(40)), (8, "ab " * 300), (9, prose(5000)),
    (10, prose(20) + " " + ITEM + " " + prose(20)), (11, "Ünï ÇÖDÉ  \n\n   x   y 123's <|endoftext|>  "), (12, "a" * 3000),
]
NEAR = prose(120).split()
ROWS += [(20 + k, " ".join(w if i != 7 * k else "changed" for i, w in enumerate(NEAR))) for k in range(5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own", 1) for i, t in ROWS], DDL).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def by_id(frame, *columns):
    return sorted((tuple(r[c] for c in ("doc_id", *columns)) for r in frame.collect()), key=str)


def text_bytes(text):
    return (text or "").encode()


@pytest.mark.parametrize("table_bytes", [1 << 20, 200])
def test_exact_copies(docs, table_bytes):
    lower = lambda t: text_bytes(t).lower()
    groups = {}
    for i, t in ROWS:
        groups.setdefault(lower(t), []).append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = sorted(((i, largest[lower(t)], len(groups[lower(t)]), hashlib.sha256(lower(t)).hexdigest()) for i, t in ROWS), key=str)
    marked = exact_dedup.mark_copies(docs, table_bytes)
    assert by_id(marked, "keep_id", "group_size", "text_sha256") == want
    assert marked.where("kept").count() == len(groups)
    kept = exact_dedup.drop_copies(docs, table_bytes)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    twice = docs.where("doc_id = 4")
    assert exact_dedup.drop_copies(twice).count() == exact_dedup.mark_copies(twice).where("kept").count() == 1


def test_four_times_the_texts_are_dealt_no_more_often(spark, monkeypatch):
    deals = []
    monkeypatch.setattr(exact_dedup, "cut_lineage", lambda df, name: deals.append(name) or session.cut_lineage(df, name))
    often = []
    for n in (300, 1200):
        texts = spark.range(n).selectExpr("id AS doc_id", "repeat(sha2(string(id), 256), 5) AS text")
        assert exact_dedup.content_groups(texts, table_bytes=25_000).count() == n
        often.append(len(deals))
        deals.clear()
    assert max(often) <= 2


def covered(sequences, length):
    times = Counter(x[i : i + length] for x in sequences for i in range(len(x) - length + 1))
    for x in sequences:
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if times[x[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield x, gone


def test_repeated_passages(docs):
    want = [(i, len(x), sum(g), hashlib.sha256(b" ".join(w for w, out in zip(x, g) if not out)).hexdigest()) for (i, _), (x, g) in zip(ROWS, covered([tuple(text_bytes(t).split()) for _, t in ROWS], 35))]
    assert by_id(passage_dedup.drop_passages(docs), "n_words", "n_removed", "kept_sha256") == sorted(want, key=str)


def test_repeated_strings(docs):
    want = [(i, len(x), sum(g), len(re.findall(b"\1+", g)), hashlib.sha256(bytes(b for b, out in zip(x, g) if not out)).hexdigest()) for (i, _), (x, g) in zip(ROWS, covered([text_bytes(t) for _, t in ROWS], 200))]
    assert by_id(suffix_dedup.drop_repeated_strings(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want, key=str)


def test_encoding_equals_the_library_and_decodes(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(docs, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = [(i, plain.encode_ordinary(t or ""), hashlib.sha256(text_bytes(t)).hexdigest()) for i, t in ROWS]
    got = byte_bpe.encode_corpus(docs, ranks, vocabulary=300, with_ids=True)
    assert by_id(got, "ids", "decoded_sha256") == sorted(want, key=str)


def test_merges_by_higher_order_functions(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(docs, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = byte_bpe.common_words(docs, ranks, 500)
    assert len(words) == 500 and all(ids == plain.encode_ordinary(" " + word) for word, ids in words.items())


def test_token_files_decode_to_the_same_ids(docs):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    shards = token_shards.write_shards(docs, token_shards.read_tokenizer(docs, f"file://{path}"), shard_tokens=3000)
    start, want = 0, []
    for i, t in sorted(ROWS, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert by_id(token_shards.read_shards(shards), "start", "n_tokens", "ids_crc32") == sorted(want, key=str)
    shard = shards.where("array_contains(doc_ids, 8L)").first().asDict()
    ids = token_shards.read_document(shard, shard["doc_ids"].index(8))
    assert ids.tolist() == [*plain.encode("ab " * 300, add_special_tokens=False).ids, 2]


def test_near_copies_link_as_brute_force(docs):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in ROWS]
    alike = lambda a, b, s, t: text_bytes(s) == text_bytes(t) or (bool(a | b) and len(a & b) >= 0.8 * len(a | b))
    want = [(i, sum(alike(a, b, t, u) for k, ((_, u), b) in enumerate(zip(ROWS, sets)) if k != n)) for n, ((i, t), a) in enumerate(zip(ROWS, sets))]
    marked = near_copies.mark_near_copies(docs)
    assert by_id(marked, "n_links") == sorted(want, key=str)
    assert {r["class_id"] for r in marked.where("doc_id >= 20").collect()} == {20}
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == marked.select("class_id").distinct().count()


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    want = by_id(near_copies.mark_near_copies(docs), "class_id", "n_links")
    monkeypatch.setattr(near_copies, "BLOCK", 2)
    assert by_id(near_copies.mark_near_copies(docs), "class_id", "n_links") == want


def test_components_of_a_chain_and_a_hub(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(k, 100) for k in range(101, 130)], "u int, v int")
    assert sorted((r["root"], r["node"]) for r in components.components(edges).collect()) == [(0, k) for k in range(1, 41)] + [(100, k) for k in range(101, 130)]


def test_benchmark_items_are_found(spark, docs):
    changed = ITEM.split()
    changed[0] = "other"
    benchmark = spark.createDataFrame([(1, ITEM.upper()), (2, prose(30)), (3, "alone or not"), (4, None), (5, " ".join(changed))], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark)
    assert by_id(found, "item_id", "first_word") == [(10, 1, 20), (10, 5, 20)]
    assert decontaminate.drop_leaks(docs, benchmark).count() == len(ROWS) - 1


def test_a_leak_is_found_where_no_shingle_lines_up_with_the_best_window():
    item = [f"w{k}" for k in range(100)]
    leak = ["x1", "x2", "x3", *item[3:50], "y1", "y2", "y3", "y4", "y5", *item[50:97], "z1", "z2", "z3"]
    text = [f"a{k}" for k in range(40)] + leak + [f"b{k}" for k in range(40)]
    pieces = lambda words: {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    alike = [len(pieces(item) & (w := pieces(text[k : k + 100]))) / len(pieces(item) | w) for k in range(len(text) - 99)]
    least = max(alike) - 1e-9
    assert alike[40] < least and alike[45] < least
    found = list(decontaminate.Items([(7, " ".join(item))]).leaks(["", " ".join(text)], least))
    assert [(t, i, s) for t, i, s, _ in found] == [(1, 7, alike.index(max(alike)))] and np.isclose(found[0][3], max(alike))


def test_words_encoded_together_equal_words_encoded_alone():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, k in tokenizer.get_vocab().items():
        sizes[k] = len(token)
    encode = lambda texts: [np.array(x.ids, np.uint32).tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    plain = [*prose(150).split(), "Ünï", "日本語", "🙂🙃", "it's", "a\nb", "", "12,5"]
    for words in (plain, plain + ["x\n", "\ny", "\n", "\t\t"], []):
        assert list(token_shards.encode_words(words, encode, sizes)) == encode([" " + w for w in words])


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_each_piece_of_a_block_is_encoded_once(block_bytes):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json") as file:
        encoder = token_shards.ByteIds(file.read())
    # Made up for the test: every kind of character and white space next to every other.
    parts = [" ", " ", " ", "  ", "   ", "\n", "\n\n", "\t", "\x85", "\xa0", "\u3000", "\x1c", "\0", "'s", "'", "a", "The", "é", "Ö", "×", "ª", "²", "9", "12", "_", "!!", "日本", "🙂", "<|endoftext|>"]
    texts = ["", " ", "  ", " a", "a ", *["".join(RNG.choice(parts, 12)) for _ in range(3000)]]
    want = [x.ids for x in encoder.whole.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts), block_bytes)] == want
    met, encode = [], encoder.bare.encode_batch_fast
    encoder.bare = SimpleNamespace(encode_batch_fast=lambda texts, **options: met.extend(" ".join(texts).split()) or encode(texts, **options))
    list(encoder.encode(pa.array(["one two, two. Two", "x two\ntwo one"] * 50)))
    assert sorted(met) == sorted(["two", "Ġone", "Ġtwo", "ĠTwo", "Ġx", ",", ".", "Ċ"])


@pytest.mark.parametrize("others", [0, 10, 400])
def test_the_commonest_word_is_found_among_any_number(others):
    words = [f"w{k}" for k in range(others)] + ["middle"] * 50 + [f"a{k}" for k in range(others + 1)]
    common = quality.statistics(" ".join(words))[quality.STATISTICS.index("common_word")]
    assert np.isclose(common, np.log(50 / len(words) + 0.003))


def test_held_out_quality_and_toxicity(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = queries.quality_scores(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9
    texts = spark.read.parquet(f"{mid_dir}/documents.parquet")
    chain = toxicity.fit_toxicity(texts, labels.where("doc_id % 4 != 0"))
    unseen = toxicity.score_toxicity(texts, chain).join(labels.where("doc_id % 4 = 0").withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert np.mean([r["rejected"] == (r["label"] == 1) for r in unseen]) > 0.9


def test_toxicity_and_quality_of_odd_rows(spark, docs):
    ids = [i for i, _ in ROWS if i is not None]
    labels = spark.createDataFrame([(i, i % 2, int(i >= 20)) for i in sorted(set(ids))] + [(None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    chain = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, chain)
    assert by_id(scored, "rejected") == sorted(((i, i is not None and i >= 20) for i, _ in ROWS), key=str)
    kept = toxicity.drop_toxic(docs, chain)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 5
    scores = by_id(quality.held_out_quality(docs, labels), "score", "predicted")
    assert sorted((r[0] for r in scores), key=str) == sorted((i for i, _ in ROWS), key=str)
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in scores)
    assert len({r[1] for r in scores if r[0] == 4}) == 1


def test_short_words_are_features():
    assert len(toxicity.word_features("ab,")) == 1 and len(toxicity.word_features("abcde")) == 3 and toxicity.word_features("--") == []


def test_the_pipeline_and_token_files_of_empty_tables(spark, empty, tmp_path):
    for name, columns in (("documents", DDL), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == queries.token_files(spark, str(tmp_path)).count() == 0


def test_pipeline_keeps_clean_documents(spark, small_dir):
    tokens = corpus_pipeline.run(spark, small_dir)
    every = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert 0.5 * every.count() < tokens.count() < every.count()
    assert tokens.select("doc_id").distinct().count() == tokens.count()


def test_rules_hold_other_rules_and_always_pay():
    phrase = np.random.default_rng(8).integers(0, 900, 40)
    parts = [x for k in range(60) for x in (phrase, np.random.default_rng(k).integers(0, 900, 25))]
    ids, starts = np.concatenate(parts).astype(np.uint32), np.cumsum([0] + [len(p) for p in parts])[:-1]
    c = token_shards.compress(ids, starts)
    assert token_shards.expand(c["symbols"], c["rules"], c["rounds"]).tolist() == ids.tolist()
    assert c["lengths"].max() == 40 and len(c["rounds"]) > 4
    uses = np.bincount(np.concatenate([c["symbols"], c["rules"].ravel()]))[c["rounds"][0] :]
    assert len(c["symbols"]) + 3 * len(c["rules"]) < 0.6 * len(ids) and len(uses) == len(c["rules"])
