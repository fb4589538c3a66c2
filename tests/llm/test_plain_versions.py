"""Near copies, languages and shards against plain versions that look at every pair, word and byte.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from adshelf.llm.language import detect_language, train
from adshelf.llm.near_duplicates import near_duplicate_groups
from adshelf.llm.shards import balanced_shards


def word(draw: random.Random, letters: str = "abcdefghijklmnop") -> str:
    return "".join(draw.choices(letters, k=draw.randint(3, 8)))


def similarity(a: Counter, b: Counter) -> float:
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def test_every_near_copy_is_found_and_no_other(spark):
    draw, texts = random.Random(1), []
    for _ in range(30):
        words = [word(draw) for _ in range(draw.randint(30, 150))]
        words += words[:20] * draw.randint(0, 2)  # some shingles count twice or more
        for edits in (0, 0, 1, 2, 3, 5):
            own = list(words)
            for at in draw.sample(range(len(own)), edits):
                own[at] = word(draw)
            texts.append(own)
    draw.shuffle(texts)
    bags = [Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4)) for t in texts]
    group = list(range(len(texts)))
    links = 0
    for a, b in combinations(range(len(texts)), 2):
        if similarity(bags[a], bags[b]) >= 0.8:
            links += 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 60 < links and 30 < len(set(group)) < len(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.group for r in near_duplicate_groups(docs).collect()} == dict(enumerate(group))


def test_shards_equal_a_plain_byte_line(spark):
    draw = random.Random(2)
    texts = {i: draw.choice([None, "", "é" * draw.randint(0, 900), "x" * draw.randint(0, 300)]) for i in range(400)}
    rows = list(texts.items())
    draw.shuffle(rows)
    sizes = {i: len((text or "").encode()) + 16 for i, text in texts.items()}
    want, before, slots = {}, 0, Counter()
    for i, size in sizes.items():
        shard = min(int((before + size / 2) * 7 / sum(sizes.values())), 6)
        want[i] = size, shard, slots[shard]
        slots[shard] += 1
        before += size
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7)
    assert {r.doc_id: (r.size, r.shard, r.slot) for r in got.collect()} == want


def test_languages_equal_plain_sums_of_votes(spark):
    draw = random.Random(3)
    known = {lang: [word(draw, letters) for _ in range(60)] for lang, letters in (("one", "abcdefgh"), ("two", "efghijkl"))}
    learned = [(i, " ".join(draw.choices(known[lang], k=40)), lang) for i, lang in enumerate(["one", "two"] * 20)]
    counts = {lang: Counter(w for _, text, own in learned if own == lang for w in text.split()) for lang in known}

    def grams(w: str, size: int) -> list[str]:
        return [f"<{w}>"[i : i + size] for i in range(len(w) + 3 - size)]

    def logs(times: dict[str, Counter]) -> dict[str, list[float]]:
        names = set().union(*times.values())
        totals = {lang: n.total() + len(names) / 2 for lang, n in times.items()}
        return {name: [math.log((times[lang][name] + 0.5) / totals[lang]) for lang in known] for name in names}

    tables = {0: logs(counts)}
    for size in range(1, 5):
        times = {lang: Counter() for lang in known}
        for lang, own in counts.items():
            for w, n in own.items():
                for gram in grams(w, size):
                    times[lang][gram] += n
        tables[size] = logs(times)

    def votes(w: str) -> list[float]:
        if w in tables[0]:
            return tables[0][w]
        for size in (4, 3, 2, 1):
            found = [tables[size][g] for g in grams(w, size) if g in tables[size]]
            if found:
                return [sum(column) / len(found) for column in zip(*found)]
        return [0.0, 0.0]

    # Short texts of known, unseen and foreign words.
    texts = [[draw.choice([*known["one"], *known["two"], word(draw, "abcdefghijkl"), "zzz"]) for _ in range(2)] for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    model = train(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    for r in detect_language(docs, model).collect():
        one, two = (sum(column) for column in zip(*map(votes, texts[r.doc_id])))
        certain = 1 / (1 + math.exp(-abs(one - two)))
        assert r.score == pytest.approx(certain, abs=1e-4)
        assert r.lang_pred == ("one" if one >= two else "two") or certain < 0.5001
