"""The filter audit and the operators on embeddings against plain versions of themselves.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adshelf.llm.embedding_links import link_embeddings
from adshelf.llm.filter_audit import audit_filters, text_failures
from adshelf.llm.vectors import usable
from adshelf.llm.whitening import eigenvectors, fit_whitening, identity_error, whiten

FILTERS = {"short": "A", "repetitive": "B", "shouting": "C", "symbols": "D", "copied": "E"}


def plain_failures(rows):
    failed = []
    for key, text, part in rows:
        text = text or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        failed.append(
            "".join(
                letter
                for letter, fails in {
                    "A": len(words) < 50,
                    "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                    "D": any(c in "#$%&*|" for c in text),
                    "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in rows),
                }.items()
                if fails
            )
        )
    return failed


def texts():
    draw = random.Random(1)
    words = [f"w{i}é" for i in range(200)]
    rows = [(None, None, None), (None, "a", "x"), (7, "a", "x"), (7, "a", "x"), (3, "", ""), (2, None, "x")]
    for i in range(10, 120):
        own = draw.choices(words[: draw.choice([20, 200])], k=draw.choice([10, 60, 80]))
        own += draw.choices(["#", "ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGH", "plain"], k=draw.choice([0, 1, 2]))
        rows.append((i, draw.choice(["\n", " ", "\t "]).join(own), draw.choice(["x", "y", None])))
        if draw.random() < 0.3:
            rows.append((draw.choice([i + 500, 1, None]), rows[-1][1], draw.choice(["x", "y"])))
    return rows


def test_filter_audit_equals_running_every_order(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, source string, short string, first int, a int")
    judged = text_failures(docs).withColumn("good", F.col("doc_id") % 3 == 0)
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(judged, FILTERS, "source", ["good"]).collect()}
    failed = plain_failures(rows)
    assert len(got) == 3 * 120 * 5
    for part in ("", "x", "y"):
        own = [(f, k) for f, (k, _, p) in zip(failed, rows) if (p or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                removed_by[letter] += len(gone)
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed) == (len(left), len(gone))
                assert r.redundant == sum(letter in f for f, _ in own) - len(gone)
                assert r.unique_fails == sum(f == letter for f, _ in own)
                assert r.good_lost == sum(k is not None and k % 3 == 0 for _, k in gone)
        assert all(r.shapley == removed_by[r.filter_order[r.step - 1]] for (p, _, _), r in got.items() if p == part)


def test_filter_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(text_failures(docs), FILTERS, "source", []).collect() == []


def test_eigenvectors_with_clusters():
    draw = np.random.default_rng(2)
    q = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    values = np.sort(np.concatenate([[9, 9, 9, 5, 5 - 1e-9, 5 - 3e-9], np.linspace(1, 2, 30), 1 + np.arange(4) * 1e-7]))[::-1]
    a = (q * values) @ q.T
    found, x = eigenvectors((a + a.T) / 2)
    assert np.abs(found - values).max() < 1e-13
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-13
    assert np.abs(a @ x - x * found).max() < 1e-13
    for only in (np.zeros((3, 3)), np.eye(3), np.full((2, 2), 4.0), np.diag([1e30, 1.0])):
        found, x = eigenvectors(only)
        assert np.allclose((x * found) @ x.T, only) and np.allclose(x.T @ x, np.eye(len(only)))


def test_whitened_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(0, 1000, (300, 6)) @ draw.integers(0, 9, (6, 8))  # rank 6 of 8
    vectors[:, 0] += 10**9
    rows = [(i % 290, v, "x") for i, v in enumerate(vectors.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, x array<long>, whitened string").repartition(5)
    fit = fit_whitening(table, "x")
    assert fit.n == 300 and fit.sums.tolist() == vectors.sum(axis=0).tolist()
    want = np.linalg.eigvalsh(np.cov(vectors.T.astype(float), bias=True))[::-1]
    assert len(fit.values) == 6 and np.allclose(fit.values, want[:6], rtol=1e-10)
    whitened = whiten(table, "x", fit)
    assert whitened.columns == ["vec_id", "x", "whitened"]
    for r in whitened.collect():
        assert np.allclose(r.whitened, (np.array(r.x) - vectors.mean(axis=0)) @ fit.axes / np.sqrt(fit.values), atol=1e-9)
    assert identity_error(whitened) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])], [(1, [3, 4]), (2, [3, 4])]])
def test_whitening_without_variance(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, x array<long>")
    whitened = whiten(table, "x", fit_whitening(table, "x"))
    assert [r.whitened for r in whitened.collect()] == [[]] * len(rows)
    assert identity_error(whitened) == 0


NAN = float("nan")
ODD = [None, [], [0.0] * 8, [NAN] * 8, [None] * 8, [float("inf")] * 8, [1.0] * 7]


def test_usable_vectors(spark):
    rows = spark.createDataFrame([(v,) for v in ODD], "v array<float>").select(usable("v").alias("u")).collect()
    assert [r.u for r in rows] == [False, False, True, False, False, False, True]


@pytest.mark.parametrize("block_bytes", [1 << 24, 64 * 50])
def test_embedding_links_equal_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("adshelf.llm.embedding_links.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("adshelf.llm.embedding_links.LEAF", 16)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] + draw.normal(size=8) * draw.choice([0.02, 0.2, 0.5])).tolist() for i in range(300)]
    vectors += [centres[0].tolist()] * 100 + [(3 * centres[0]).tolist()]
    rows = [(1000 - i, v, None if i % 50 == 7 else i % 3) for i, v in enumerate(vectors)]
    rows += [(2000 + i, v, 1) for i, v in enumerate(ODD)] + [(5, vectors[0], 0), (5, vectors[0], 0), (None, vectors[0], 0)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, label int, id int, root string")

    keep = [i for i, (_, v, label) in enumerate(rows) if label is not None and v not in ODD[:6] and len(v) == 8]
    unit = np.array([rows[i][1] for i in keep], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([rows[i][2] for i in keep])
    linked = (unit @ unit.T >= 0.93) & (labels == labels[:, None])
    np.fill_diagonal(linked, False)
    reach = np.arange(len(keep))
    while True:
        lower = np.where(linked, reach, len(keep)).min(axis=1)
        if (np.minimum(lower, reach) == reach).all():
            break
        reach = np.minimum(lower, reach)
    want = [(r[0], 0, r[0]) for i, r in enumerate(rows) if i not in set(keep)]
    ids = [rows[i][0] for i in keep]
    for k in range(len(keep)):
        own = [ids[m] for m in np.flatnonzero(reach == reach[k]) if ids[m] is not None]
        want.append((ids[k], int(linked[k].sum()), min(own, default=None)))
    got = [(r.vec_id, r.n_links, r.component_id) for r in link_embeddings(table).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert all(r.kept == (r.vec_id == r.component_id) for r in link_embeddings(table).collect())


def test_embedding_links_of_an_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
