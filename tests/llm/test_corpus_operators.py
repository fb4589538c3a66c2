"""Every corpus operator against a plain version of itself, on small made-up texts.

The secrets, languages and near copies below are invented for these tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adshelf.llm import subjects
from adshelf.llm.common import read_corpus
from adshelf.llm.language import LETTERS, detect_language, letter_words, train
from adshelf.llm.leaks import drop_leaked, find_leaks
from adshelf.llm.lines import drop_site_lines
from adshelf.llm.near_duplicates import bag_min_hash, keep_one_of_each, near_duplicate_groups
from adshelf.llm.packing import pack_documents
from adshelf.llm.quality import quality_rules
from adshelf.llm.repeats import drop_repeated_passages
from adshelf.llm.secrets import scan_secrets
from adshelf.llm.shards import balanced_shards
from adshelf.llm.token_scan import count_document_tokens
from adshelf.llm.tokens import WordTokenizer
from adshelf.llm.words import GOLDEN, mix, word_hashes
from conftest import data_dir

# Extra columns carry names that the operators use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, kept string, row int, words int, id int, n_words string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, rows):
    """Documents from (doc_id, text[, lang, source])."""
    full = [(*r, *(None, None)[len(r) - 2 :], "x", 1, 2, 3, "y") for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "a b"), (None, None), (4, "é" * 30_000), (5, "w " * 20_000), (5, "w " * 20_000)]

OPERATORS = {
    "secrets": scan_secrets,
    "quality": quality_rules,
    "lines": drop_site_lines,
    "repeats": lambda d: drop_repeated_passages(d, sketch_bits=20),
    "shards": lambda d: balanced_shards(d, 4),
    "near": near_duplicate_groups,
    "one of each": keep_one_of_each,
    "leaks": lambda d: drop_leaked(d, d.filter("doc_id < 5").select(d.doc_id.alias("item_id"), "text")),
    "language": lambda d: detect_language(d, train(d)),
    "packing": lambda d: pack_documents(d, VOCABULARY),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    result = OPERATORS[name](table(spark, ODD)).collect()
    assert len(result) >= len({i for i, _ in ODD})
    assert OPERATORS[name](table(spark, [])).collect() == []


def test_secret_spans(spark):
    key = "AKIA" + "Q7" * 8
    texts = [
        f"é token = abcdefgh1 and {key}, token: short; password=secret=abcdefgh",
        "user = alice\npassword: pa55",
        "password: pa55",
        "see https://example.com/a " + "x " * 300 + "user: bob",
        " ".join(f"token={i:08d}" for i in range(700)),
    ]
    got = {r.doc_id: r for r in scan_secrets(table(spark, list(enumerate(texts)))).collect()}
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer(r"AKIA[A-Z0-9]{12,}", text)]
        assert got[i].base_spans == ",".join(s for _, _, s in sorted(spans))
    assert got[1].spans == "identifier:0:12,secret:13:27"
    assert got[2].spans == got[3].spans == ""


def test_secrets_inside_urls_link_their_neighbours(spark):
    url = "https://db.example.com/?token=Abcd1234efgh"
    texts = [f"login=alice {url}", f"{url} login=alice", url, f"login=alice {'x ' * 150}{url}", "account=" + "0a" * 16]
    got = {r.doc_id: r.spans for r in scan_secrets(table(spark, list(enumerate(texts)))).collect()}
    assert got[0] == "identifier:0:11,endpoint:12:54,assign:36:54"
    assert got[1] == "endpoint:0:42,assign:24:42,identifier:43:54"
    assert got[2] == "assign:24:42"
    assert got[3] == "assign:336:354"
    assert got[4] == "hex:8:40"


def test_quality_counts_and_group_limits(spark):
    texts = [prose(i, 40) for i in range(30)] + ["a b c d e " * 5, "x", prose(50, 30).replace(" ", " $## ")]
    rows = quality_rules(table(spark, [(i, t, "en", "s") for i, t in enumerate(texts)]), carry=["doc_id"]).collect()
    for r in rows:
        words = texts[r.doc_id].split()
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
    assert {r.doc_id for r in rows if not r.kept} == {30, 31, 32}


def test_repeats_unusual_for_their_group_are_rejected(spark):
    some = [f"{prose(i, 27)} {prose(i + 500, 5)} {prose(i + 600, 3)} {prose(i + 500, 5)} {prose(i + 700, 20)}" for i in range(30)]
    rows = [(i, prose(i, 60), "en", "s") for i in range(30)] + [(99, some[0], "en", "s")]
    rows += [(i + 100, t, "en", "t") for i, t in enumerate(some)]
    got = {r.doc_id: r for r in quality_rules(table(spark, rows), carry=["doc_id"]).collect()}
    assert 0.15 < got[99].repeat_share < 0.2
    assert {i for i, r in got.items() if not r.kept} == {99}


def test_texts_of_many_lines(spark):
    menu = [f"entry {i}" for i in range(20)]
    own = {i: [f"line {i} {k}" for k in range(40_000)] for i in range(6)}
    rows = [(i, "\n".join(own[i] + menu), None, "a") for i in own]
    assert {r.doc_id: r.text for r in drop_site_lines(table(spark, rows)).collect()} == {i: "\n".join(own[i]) for i in own}


def test_site_lines_go_and_others_stay(spark):
    rows = [(i, f"{prose(i, 5)}\nMenu \n\n{prose(i + 100, 5)}", None, "a") for i in range(20)] + [(99, "Menu\nb", None, "b")]
    got = {r.doc_id: r.text for r in drop_site_lines(table(spark, rows)).collect()}
    assert got[0] == f"{prose(0, 5)}\n\n{prose(100, 5)}"
    assert got[99] == "Menu\nb"


def test_repeated_passages_equal_the_plain_version(spark):
    shared = prose(1, 60)
    rows = [(i, f"{prose(i + 10, 20)} {shared if i % 3 else shared[:90]} {prose(i + 50, 20)}") for i in range(12)]
    rows += [(20, shared), (21, shared), (22, prose(3, 13)), (23, prose(3, 13)), (24, prose(3, 12))]
    got = {r.doc_id: r.text for r in drop_repeated_passages(table(spark, rows), sketch_bits=18).collect()}
    seen = {}
    for i, text in rows:
        words, gone = text.split(), set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        assert got[i] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_hashing_words_takes_little_memory():
    texts = pa.array(["some words of a text " * 50_000])
    tracemalloc.start()
    hashes, first = word_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first.tolist() == [0, 250_000] and len(set(hashes.tolist())) == 5
    assert peak < 24 << 20


def test_distinct_texts_with_the_same_first_words_lose_nothing(spark):
    texts = spark.range(30_000).selectExpr("id AS doc_id", "concat('a b c d e f g h i j k l m', id) AS text")
    assert drop_repeated_passages(texts, sketch_bits=20).filter("n_removed > 0").count() == 0


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    a, b = draw.integers(1, 9, 200), draw.integers(1, 9, 200)
    shingles = np.tile(mix(np.arange(200, dtype=np.uint64) * GOLDEN) >> np.uint64(20), 2)
    one, two = bag_min_hash(np.repeat([0, 1], 200), shingles, np.concatenate([a, b]), 2, 4096)
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_near_duplicate_groups(spark):
    """A crowd whose members are close to one original but not to each other, in both routes."""
    words = prose(7, 400).split()

    def edited(i: int) -> str:
        own = list(words)
        for k in (i * 31 + 5, i * 57 + 90, i * 91 + 200, i * 13 + 300, i * 7 + 17):
            own[k % 400] = f"edit{i}"
        return " ".join(own)

    rows = [(1000, " ".join(words)), *((i, edited(i)) for i in range(1, 40)), (2000, prose(8, 400)), (2001, prose(8, 400))]
    got = {r.doc_id: r.group for r in near_duplicate_groups(table(spark, rows)).collect()}
    assert {got[i] for i in (1000, *range(1, 40))} == {1}
    assert got[2000] == got[2001] == 2000
    assert sorted(r.doc_id for r in keep_one_of_each(table(spark, rows)).collect()) == [1, 2000]


def test_leaks_found_in_spite_of_edits(spark):
    item = prose(9, 40)
    edited = item.replace(item[60:62], "zz", 1).upper().replace(" ", ",\n")
    part = " ".join(item.split()[:6])
    rows = [(1, f"{prose(1, 50)} {item} {prose(2, 50)}"), (2, prose(3, 90)), (3, f"{edited} tail"), (4, part), (5, item[:90])]
    benchmark = spark.createDataFrame([(5, item), (6, "short"), (7, None)], "item_id long, text string")
    found = {(r.doc.doc_id, r.item) for r in find_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(1, 5), (3, 5), (5, 5)}
    assert sorted(r.doc_id for r in drop_leaked(table(spark, rows), benchmark).collect()) == [2, 4]


def test_short_items_are_found_as_a_whole(spark):
    items = [(1, "Who was the 3rd king?"), (2, "is it so"), (3, "who was the 3rd king"), (4, "a b c d e f")]
    rows = [(1, "So: who  was the 3RD\nking, then?"), (2, "who was the 3rd kingdom"), (3, prose(1, 500)), (4, "who was"), (5, "the 3rd king")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc.doc_id, r.item, r.edits) for r in find_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(1, 1, 0), (1, 3, 0)}


def test_tables_may_have_any_other_columns(spark):
    rows = [(i, prose(i, 30), "en", "s") for i in range(6)]
    docs = table(spark, rows).withColumnsRenamed({"row": "copy", "words": "gone", "id": "value", "n_words": "n"})
    docs = docs.withColumn("leaked_row", docs.copy).withColumn("doc", docs.copy)
    assert keep_one_of_each(docs).count() == 6
    assert drop_leaked(docs, docs.limit(1).select(docs.doc_id.alias("item_id"), "text")).columns == docs.columns
    assert train(docs.withColumnRenamed("lang", "language"), language="language").languages == ["en"]


def test_signs_that_are_no_letters_have_no_language(spark):
    docs = table(spark, [(1, "ab ac", "en", None), (2, "½ ² ③ 12 _", None, None), (3, "½ab", None, None)])
    got = {r.doc_id: r.lang_pred for r in detect_language(docs, train(docs)).collect()}
    assert got == {1: "en", 2: "und", 3: "en"}


def test_words_of_plain_texts_are_found_fast():
    for text in ["", "x²y ½ a一b ⅷ", "it's 3 o_clock, señor", "²", "no numbers\nhere"]:
        assert letter_words(text) == LETTERS.findall(text)
    seconds = []
    for find in (letter_words, LETTERS.findall):
        begin = time.process_time()
        find("some plain words " * 20_000)
        seconds.append(time.process_time() - begin)
    assert seconds[0] < seconds[1] / 2


def test_every_13_words_of_a_long_item_are_found(spark):
    words = prose(9, 120).split()
    rows = [(i, f"{prose(i + 10, 30)} {' '.join(words[i : i + 13])} {prose(i + 200, 30)}") for i in range(108)]
    rows += [(i + 500, r[1].replace(words[i + 6], words[i + 6][:-1] + "zz")) for i, r in enumerate(rows)]
    benchmark = spark.createDataFrame([(5, " ".join(words)), (6, prose(8, 120))], "item_id long, text string")
    found = {(r.doc.doc_id, r.item) for r in find_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(i, 5) for i, _ in rows}


def test_language_of_held_out_documents(spark):
    docs = read_corpus(spark, data_dir("sf0.01"))
    model = train(docs.filter("doc_id % 3 <> 1"))
    rows = detect_language(docs.filter("doc_id % 3 = 1"), model).select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_packing_keeps_every_id_once(spark):
    texts = [prose(i, n) for i, n in enumerate([5, 3000, 400, 90, 1, 700])] + ["", "a   b \n c"]
    pieces = pack_documents(table(spark, list(enumerate(texts))), VOCABULARY, size=256).collect()
    plain = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        own = sorted((r.start, r.ids) for r in pieces if r.doc_id == i)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == plain.encode(text).ids + [0]
    filled = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sorted(filled.values())[1:] == [256] * (len(filled) - 1)


def test_sequences_stay_on_one_subject_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr("adshelf.llm.packing.SHARD_BYTES", 20_000)
    common, draw = prose(1000, 100).split(), random.Random(4)
    subjects = [prose(k, 60).split() for k in range(20)]
    texts = [" ".join(draw.choices(common, k=40) + draw.choices(subjects[i % 20], k=40)) for i in range(1000)]
    pieces = pack_documents(table(spark, list(enumerate(texts))), VOCABULARY, size=1024).collect()
    assert len({r.sequence_id >> 32 for r in pieces}) >= 20
    held = {}
    for r in pieces:
        held.setdefault(r.sequence_id, Counter())[r.doc_id % 20] += r.length
    assert sum(max(c.values()) for c in held.values()) > 0.7 * sum(r.length for r in pieces)


def test_subjects_are_learned_from_every_document(spark, monkeypatch):
    n = 30_000
    rows = spark.range(n).selectExpr("concat('all w', id % 9000, ' v', id % 700) AS text", "xxhash64(id) AS order")
    texts = pa.array([f"all w{i % 9000} v{i % 700}" for i in range(n)])
    slots, first = subjects.word_slots(texts)
    holders = np.zeros(subjects.SLOTS, int)
    for a, b in zip(first, first[1:]):
        holders[np.unique(slots[a:b])] += 1
    monkeypatch.setattr(subjects, "STEPS", 0)
    start = subjects.learn_subjects(rows, n, 8)
    assert np.allclose(np.abs(start.weight), np.where(holders > 1, np.log(n / np.maximum(holders, 1)), 0))
    monkeypatch.setattr(subjects, "STEPS", 1)
    moved = subjects.learn_subjects(rows, n, 8)
    vectors = start.vectors(slots, first)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    best = (vectors @ start.centres.T).argmax(axis=1)
    for k in range(8):
        total = vectors[best == k].sum(axis=0)
        assert moved.centres[k] @ total > 0.999 * np.linalg.norm(total)


def test_word_tokenizer_on_letters_and_signs():
    draw = random.Random(5)
    parts = [*"aZéßʯ×÷.,!_'#1 ", "don't", "一", "Ā", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    words, plain = WordTokenizer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    ids, first = words.encode(texts)
    assert all(ids[a:b].tolist() == plain.encode(t).ids for t, a, b in zip(texts, first, first[1:]))


def test_word_tokenizer_equals_whole_texts():
    draw = random.Random(3)
    parts = [*" \n\tab1'.é\x1c,s", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    words, plain = WordTokenizer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    ids, first = words.encode(texts)
    assert all(ids[a:b].tolist() == plain.encode(t).ids for t, a, b in zip(texts, first, first[1:]))


def test_word_tokenizer_remembers_words_but_no_texts():
    words = WordTokenizer(VOCABULARY)
    words.encode(["a whole text  with two spaces", "one, two three\nfour two", "one"])
    assert set(words.words) == {"two", "three\nfour"}


def test_word_tokenizer_merges_each_run_of_letters_once(monkeypatch):
    words, merged = WordTokenizer(VOCABULARY), []
    merger = words.merger

    class Merger:
        def encode_batch_fast(self, texts, **options):
            merged.extend(texts)
            return merger.encode_batch_fast(texts, **options)

    monkeypatch.setattr(words, "merger", Merger())
    ids, _ = words.encode(["x house house, house. (house) house\nhouse"])
    assert ids.tolist() == Tokenizer.from_file(VOCABULARY).encode("x house house, house. (house) house\nhouse").ids
    assert "".join(merged).count("house") == 2  # with a space in front and without


def test_token_counts_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("adshelf.llm.token_scan.BLOCK_TOKENS", 7)
    lengths = [3, 0, 25, 1, 6, 0]
    ids = [x for n in lengths for x in [5] * n + [9]] + [5, 5]
    np.array(ids, "<u2").tofile(tmp_path / "a.bin")
    (tmp_path / "empty.bin").touch()
    rows = sorted(count_document_tokens(spark, str(tmp_path), 9).collect(), key=lambda r: r.doc_no)
    assert [(r.doc_no, r.tokens, r.finished) for r in rows] == [*((i, n, True) for i, n in enumerate(lengths)), (6, 2, False)]


def test_shards_are_contiguous_and_balanced(spark):
    texts = [prose(i, 5 + i % 50) for i in range(400)]
    rows = sorted(balanced_shards(table(spark, list(enumerate(texts))), 7).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes, slots = Counter(), Counter()
    for r in rows:
        assert r.slot == slots[r.shard]
        slots[r.shard] += 1
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)


