"""Hard negatives, near-duplicate vectors and source divergence against brute force, on vectors and texts made up for the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stratus.llm import hard_negatives, similar_vectors, source_divergence

VECTORS = "vec_id bigint, embedding array<float>, label int, slice string, links string, parts string"


def _table(spark, rows):
    """Rows (vec_id, embedding, label) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], VECTORS)


def _random_rows(seed, n, dims=12, labels=3):
    random = np.random.default_rng(seed)
    vectors = random.standard_normal((n, dims)) / 4
    return [(i, vectors[i].astype(np.float32).tolist(), int(random.integers(labels))) for i in range(n)]


ODD_VECTORS = [(900, None, 1), (901, [0.1, None], 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1), (904, [0.5] * 12, None), (905, [], 1), (906, [0.0] * 12, 2)]


def _hard_negatives(rows, every, positives=5, negatives=5, least=80):
    numbers = {i: (np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = max(len(v) for v, _ in numbers.values())
    numbers = {i: (np.pad(v, (0, width - len(v))), label) for i, (v, label) in numbers.items()}
    out = set()
    for a, (vector, label) in numbers.items():
        if a % every:
            continue
        scores = sorted((-int(vector @ v), i, other == label) for i, (v, other) in numbers.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:positives]:
            fits = [(n, i) for n, i, same in scores if not same and least * -p <= 100 * -n <= 100 * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("blocks", [(4096, 8192), (3, 16)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROWS_IN_BLOCK", blocks[1])
    rows = _random_rows(1, 60) + [(200 + i, [0.25] * 12, i % 2) for i in range(8)] + ODD_VECTORS  # the equal ones tie
    got = hard_negatives.hard_negatives(_table(spark, rows), hard_negatives.F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == _hard_negatives(rows, 10)


def test_hard_negatives_of_repeated_rows_and_empty_tables(spark):
    rows = _random_rows(2, 30)
    anchors = hard_negatives.F.col("vec_id") % 10 == 0
    assert sorted(hard_negatives.hard_negatives(_table(spark, rows * 2), anchors).collect()) == sorted(hard_negatives.hard_negatives(_table(spark, rows), anchors).collect())
    assert hard_negatives.hard_negatives(_table(spark, []), anchors).collect() == []
    assert hard_negatives.hard_negatives(_table(spark, ODD_VECTORS[:4]), anchors).collect() == []


def test_subset_sums_give_exact_inner_products():
    random = np.random.default_rng(3)
    anchors, rows = random.integers(-(2**19), 2**19, (5, 24)), random.integers(-(2**19), 2**19, (7, 24))
    scores = hard_negatives.exact_scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
    assert (scores == rows @ anchors.T).all()


def _linked(rows, least=0.95):
    """(n_links, component_id) of every row, by comparing all with all."""
    usable = {i: np.array(v, float) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    near = {a: {b for b in usable if b != a and usable[a] @ usable[b] >= least * np.linalg.norm(usable[a]) * np.linalg.norm(usable[b])} for a in usable}
    out = {}
    for i, _, _ in rows:
        reached, ahead = {i}, [i]
        while ahead:
            new = near.get(ahead.pop(), set()) - reached
            reached |= new
            ahead += new
        out[i] = (len(near.get(i, ())), min(reached))
    return out


@pytest.mark.parametrize("block", [4096, 5])
def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "ROWS_IN_BLOCK", block)
    random = np.random.default_rng(4)
    rows = _random_rows(5, 40)
    rows += [(100 + i, rows[0][1], 0) for i in range(6)]  # copies
    rows += [(200 + i, (np.array(rows[1][1]) + random.standard_normal(12) * 0.01).astype(np.float32).tolist(), 0) for i in range(25)]  # a dense group
    rows += [(300, [x * 3 for x in rows[2][1]], 0)]
    got = similar_vectors.near_duplicate_vectors(_table(spark, rows + [r for r in ODD_VECTORS if r[0] != 904]))
    expected = _linked(rows + [r for r in ODD_VECTORS if r[0] != 904])
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.collect())


def test_near_duplicate_vectors_of_an_empty_table(spark):
    assert similar_vectors.near_duplicate_vectors(_table(spark, [])).collect() == []


def test_pairs_at_the_least_cosine_are_found():
    """The number of collisions asked for keeps the recall it is calibrated for, on pairs of real vectors."""
    random = np.random.default_rng(6)
    one, other = random.standard_normal((2, 1500, 64))
    one = similar_vectors._units(one)
    apart = similar_vectors._units(other - (one * other).sum(1, keepdims=True) * one)
    pairs = np.vstack([one, 0.95 * one + np.sqrt(1 - 0.95**2) * apart])
    window = similar_vectors.WINDOW * np.sqrt(0.1)
    values, places = similar_vectors.furthest_directions(pairs, 2048)
    counts = similar_vectors._collisions(values, places, np.arange(1500), np.arange(1500, 3000), window).sum(axis=(1, 2))
    assert (counts >= similar_vectors.least_collisions(2048, 0.95, window)).mean() >= 0.97


DOCUMENTS = "doc_id bigint, lang string, source string, text string, run bigint, term string"


def _documents(rows):
    return [(i, *row, 1, "x") for i, row in enumerate(rows)]


def _made_up_documents():
    random = np.random.default_rng(7)
    names = ["ab", "Cd", "éf", "g1h", "日本", "zz", "ÄB"]
    rows = [(["en", "de", None][i % 3], ["a", "b", "c", "B"][i % 4], " ".join(random.choice(names, random.integers(1, 40)))) for i in range(120)]
    return rows + [("en", None, None), ("xx", "a", ""), ("xx", "b", "once"), (None, "a", "  ab\tab\n-- "), ("en", "a", "ab " * 50_000)]


@pytest.mark.parametrize("size", [(256, 500_000), (3, 20)])
def test_source_divergence_equals_sql(spark, monkeypatch, size):
    monkeypatch.setattr(source_divergence, "RUNS_IN_MERGE", size[0])
    monkeypatch.setattr(source_divergence, "SHARD_POSTINGS", size[1])
    documents = spark.createDataFrame(_documents(_made_up_documents()), DOCUMENTS).repartition(10)
    got = {tuple(r) for r in source_divergence.source_divergence(documents).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, lang VARCHAR, source VARCHAR, text VARCHAR, run BIGINT, term VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?, ?, ?)", _documents(_made_up_documents()))
    expected = con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert len(expected) > 50
    assert got == set(expected)


def test_blocks_hold_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", 10)
    texts = ["aaaa", "", "bbbbbbbbbbbbbbbbbbbbbbbb", "c", "", "dddddddd", "e", "f", ""]
    batches = [pa.RecordBatch.from_pydict({"text": texts[:4]}), pa.RecordBatch.from_pydict({"text": texts[4:]})]
    blocks = [b["text"].to_pylist() for b in source_divergence._blocks(iter(batches))]
    assert [t for b in blocks for t in b] == texts
    assert len(blocks) > 2 and all(sum(map(len, b[:-1])) < 10 for b in blocks)


def test_source_divergence_without_words(spark):
    rows = source_divergence.source_divergence(spark.createDataFrame(_documents([("en", "a", None), ("en", "b", "!")]), DOCUMENTS)).collect()
    assert sorted(tuple(r) for r in rows) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCUMENTS)).collect() == []
