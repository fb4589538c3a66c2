"""The whole corpus pipeline over a few made-up documents."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n))


def test_what_each_stage_drops_is_gone_and_the_rest_is_packed(spark, tmp_path):
    item = prose(900, 40)
    texts = {i: f"{prose(i, 60)}\nAll rights reserved\n{prose(i + 300, 60)}" for i in range(40)}
    texts |= {100: texts[3], 101: texts[4].replace("a", "b", 1), 102: f"{prose(7000, 60)} {item}", 103: "too short", 104: None}
    rows = [(i, t, "en", "site", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(40))
    assert all(len(r.ids) == 4 * r.length for r in pieces)
    for i in range(40):
        own = sorted((r.start, r.length) for r in pieces if r.doc_id == i)
        assert [s for s, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist()
