"""Line removal, SimHash groups, decontamination and token files against plain versions on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from clickpulse.llm import decontaminate, line_dedup, queries, simhash_dedup, token_files
from clickpulse.llm.components import connected_components
from tests.llm import brute


def texts() -> list[tuple]:
    """Made-up texts: odd ones, exact and near copies, shared lines, quotations, and a long one."""
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "Epsilon", "zeta", "eta", "theta", "ünï", "x1"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = [text(400) for _ in range(12)]
    near = [t + f" end{k}" for k, t in enumerate(base)]
    shared = [f"{text(6)}\n  Shared LINE \x0b\n\n{text(4)}\nshared line" for _ in range(11)]
    odd = [None, "", " ", "\n\n", "one", "Two words", "a\tb\x0cc", " x ", text(30_000)]
    quotes = [f"{text(5)} {q} {text(n)}" for q in (QUOTE, SHORT) for n in (3, 600)]
    return list(enumerate(base + base[:3] + near + shared + odd + quotes))


QUOTE = "The quick, brown fox jumps over the lazy dog while twenty other foxes watch it happen again."
SHORT = "short item text"
ITEMS = [(1, QUOTE), (2, SHORT), (3, None), (4, "--"), (5, QUOTE + " And more."), (5, SHORT), (6, "alpha beta gamma " * 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), "doc_id bigint, text string").repartition(5)


def test_common_lines_go_everywhere(docs):
    out = line_dedup.drop_common_lines(docs).collect()
    got = {(r.doc_id, r.n_lines, r.n_dropped, brute.sha(r.text)) for r in out}
    assert len(out) == docs.count() and got == brute.without_common_lines(texts())


def test_counts_come_back_from_the_minimal_perfect_hash():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 63, 50_000).astype(np.uint64))
    counts = rng.integers(1, 3000, len(keys))
    index = line_dedup.CountIndex.from_bytes(line_dedup.CountIndex.build(keys, counts).to_bytes())
    assert (index.count(keys) == counts).all() and len(index.counts) == len(keys)
    assert not index.count(rng.integers(1 << 63, (1 << 64) - 1, 1000, dtype=np.uint64)).any()


def test_simhash_groups_equal_all_pairs_compared(docs):
    out = simhash_dedup.near_duplicate_groups(docs)
    got = {tuple(r) for r in out.select("doc_id", simhash_dedup.hex_fingerprint(), "component_id").collect()}
    want = brute.near_duplicates(texts())
    assert got == want
    assert len({p for _, p, _ in want}) > len({c for _, _, c in want})  # some texts are linked, not equal


@pytest.mark.parametrize("shared_bits", [0, 24])
def test_every_link_is_found(spark, monkeypatch, shared_bits):
    """Also where nearly all fingerprints share a block of bits, so that trees split them."""
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << (64 - shared_bits), 400, dtype=np.uint64) << np.uint64(shared_bits)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 6)).astype(np.uint64)
    values = np.unique(np.concatenate([seeds, *(seeds ^ np.bitwise_xor.reduce(flips[:, :k], axis=1) for k in range(1, 7))]))
    monkeypatch.setattr(simhash_dedup, "SHARD_SIZE", 150)
    monkeypatch.setattr(simhash_dedup, "_PAIRS_AT_ONCE", 5000)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    found = {r.node: r.component for r in connected_components(simhash_dedup.near_links(prints)).collect()}
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    label = simhash_dedup._joined(len(values), *np.nonzero(near))
    groups: dict[int, set[int]] = {}
    for value, at in zip(values.view(np.int64).tolist(), label.tolist()):
        groups.setdefault(at, set()).add(found.get(value, value))
    assert all(len(g) == 1 for g in groups.values()) and len({min(g) for g in groups.values()}) == len(groups)


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("id * 7 % 307 as a", "(id + 1) * 7 % 307 as b").union(spark.sql("select 900L, 901L"))
    found = connected_components(edges).collect()
    assert len(found) == 303 and len({r.component for r in found}) == 2


def test_one_document_of_each_group_stays(docs):
    kept = [r.doc_id for r in simhash_dedup.drop_near_duplicates(docs.union(docs)).collect()]
    assert sorted(kept) == sorted({c for _, _, c in brute.near_duplicates(texts())})


@pytest.mark.parametrize("words_per_automaton", [200_000, 20])
def test_benchmark_windows_are_found(spark, docs, monkeypatch, words_per_automaton):
    monkeypatch.setattr(decontaminate, "WORDS_PER_AUTOMATON", words_per_automaton)
    monkeypatch.setattr(decontaminate, "WORDS_PER_PIECE", words_per_automaton // 5)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    out = decontaminate.match_items(docs, items).collect()
    got = {(r.doc_id, r.n_words, r.n_hit, len(r["items"]), brute.sha(",".join(sorted(r["items"]))), r.contaminated) for r in out}
    assert got == brute.benchmark_matches(texts(), ITEMS)
    for row in out:
        if row.n_hit and "fox" in (row.text or ""):
            assert "lazy dog" not in row.clean_text and len(row.clean_text) > 5


@pytest.mark.parametrize("words_per_automaton", [200_000, 10])
def test_only_contaminated_documents_go(spark, docs, monkeypatch, words_per_automaton):
    monkeypatch.setattr(decontaminate, "WORDS_PER_AUTOMATON", words_per_automaton)
    items = spark.createDataFrame(ITEMS[:2], "item_id bigint, text string")
    wide = docs.selectExpr("*", "'mine' as n_words", "doc_id as contaminated", "doc_id as _passages", "text as digest")
    kept = decontaminate.drop_contaminated(wide, items)
    gone = {d for d, *_, bad in brute.benchmark_matches(texts(), ITEMS[:2]) if bad}
    assert gone and kept.columns == wide.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in texts()} - gone


def test_tokens_read_back_from_files(docs):
    assert {tuple(r) for r in queries.written_tokens(docs).collect()} == brute.token_index(texts())


def test_texts_are_encoded_in_slices_and_shards_end_with_the_document_that_fills_them(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "_BYTES_AT_ONCE", 50)
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 20)
    token_files.write_token_files(docs, str(tmp_path / "files"), queries.tokenizer_path())
    shards = [r.sizes for r in spark.read.parquet(str(tmp_path / "files")).collect()]
    assert len(shards) > 3 and all(sum(sizes[:-1]) < 20 for sizes in shards)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).selectExpr(
        "doc_id", "start", "cast(length(tokens) / 4 as bigint)", "crc32(tokens)"
    )
    assert {tuple(r) for r in found.collect()} == brute.token_index(texts())


def test_wavelet_matrix_answers_without_unpacking():
    ids = np.random.default_rng(2).integers(0, 300, 1000)
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.tokens() == ids).all() and [matrix[i] for i in range(0, 1000, 37)] == ids[::37].tolist()
    for token in (0, 17, 255, 299, 5000):
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(places) and matrix.count(token, 500) == sum(p < 500 for p in places)
        assert [matrix.find(token, k) for k in range(len(places) + 1)] == [*places, -1]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for out in (
        line_dedup.drop_common_lines(none),
        simhash_dedup.drop_near_duplicates(none),
        decontaminate.match_items(none, items),
        queries.written_tokens(none),
    ):
        assert out.count() == 0
