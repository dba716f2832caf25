"""Filter audit, resampling and similar sets against plain versions of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedside.llm import filter_audit, resampling, similar_sets
from bedside.llm.queries import FILTERS


def audited(table):
    measured = filter_audit.mark_copies(filter_audit.measure_texts(table))
    filters = {name: F.expr(condition) for name, condition in FILTERS.items()}
    return filter_audit.audit(measured, filters, F.coalesce("lang", F.lit("")), {"first": F.col("source") == "s0"})


def test_filter_audit(documents, rows):
    first = {}
    for row in rows:
        first.setdefault(row[1] or "", row[0])
    parts = {}
    for doc, text, lang, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] != doc,
        }
        parts.setdefault(lang or "", []).append(({k for k in fails if fails[k]}, source == "s0"))
    want, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in docs)
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(d[0] == {name} for d in docs), sum(d[1] for d in gone))
                shapley[part, name] += len(gone)
    found = {(r.part, r.filter_order, r.step): r for r in audited(documents).collect()}
    assert {k: (r.kept, r.removed, r.redundant, r.unique_fails, r.first_lost) for k, r in found.items()} == want
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found.values())


def test_galloping_merges():
    draw = random.Random(3)
    for _ in range(200):
        lists = [sorted(draw.sample(range(60), draw.randint(0, 40))) for _ in range(draw.randint(1, 5))]
        assert filter_audit.union(lists) == sorted(set().union(*lists))
        assert filter_audit.difference(lists[0], lists[-1]) == sorted(set(lists[0]) - set(lists[-1]))


def test_copies_of_rows_without_an_id(spark):
    table = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (None, "b"), (9, None), (5, "")], "doc_id long, text string")
    found = filter_audit.mark_copies(filter_audit.measure_texts(table)).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.is_copy) for r in found) == [(0, "a", False), (0, "a", False), (0, "b", True), (3, "b", False), (3, "b", False), (5, "", False), (9, "", True)]


def test_resampling(spark, documents, rows):
    target = ["ka to mikato ruka", None, "ru ru mi"]

    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return words, [zlib.crc32(run) % 10_000 for run in [*words, *map(b" ".join, zip(words, words[1:]))]]

    own, other = Counter(), Counter()
    for row in rows:
        own.update(features(row[1])[1])
    for text in target:
        other.update(features(text)[1])
    size, target_size = own.total() + 10_000, other.total() + 10_000
    want, eligible = {}, []
    for doc, text, *_ in rows:
        words, found = features(text)
        gain = sum(math.floor(1000 * math.log((other[b] + 1) * size / ((own[b] + 1) * target_size))) for b in found)
        weight = gain // len(found) if found else 0
        part = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        want[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32))), None]
        if len(words) >= 20:
            eligible.append((-want[doc][2], doc))
    for rank, (_, doc) in enumerate(sorted(eligible)[: len(eligible) // 4], 1):
        want[doc][3] = rank
    found = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == want
    assert {r.n_words for r in found} == {"old"}


def test_ties_are_drawn_by_id(spark):
    """Half of the rows share an id and so a score: just as many as asked for are drawn."""
    table = spark.createDataFrame([(5, "same words " * 20)] * 20 + [(None, "same words " * 20)] * 20, "doc_id long, text string").repartition(3)
    found = resampling.resample(table, table.limit(0), percent=30).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 13)) and len(found) == 40
    assert len({r.doc_id for r in found if r["rank"]}) == 1


def components(sets, percent):
    """Component of each document by comparing all pairs; empty sets stay alone."""
    low = {doc: doc for doc in sets}
    linked = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents(documents, rows):
    sets = {row[0]: shingle_set(row[1]) for row in rows}
    low = components(sets, 85)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in similar_sets.similar_documents(documents).collect()}
    assert found == {doc: (len(sets[doc]), low[doc], low[doc] == doc) for doc in sets}
    assert low[65] == 5 and low[73] == 6


@pytest.mark.parametrize("node_pairs", [similar_sets.NODE_PAIRS, 500])
def test_crowded_groups_lose_no_link(spark, monkeypatch, node_pairs):
    """Copies of one text with few to many changed words fill nodes that no token can split."""
    monkeypatch.setattr(similar_sets, "NODE_PAIRS", node_pairs)
    draw = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    texts = {}
    for doc in range(150):
        words = list(base)
        for place in draw.sample(range(120), draw.choice([0, 1, 1, 2, 3, 6])):
            words[place] = f"x{doc}"
        texts[doc] = " ".join(words)
    low = components({doc: shingle_set(text) for doc, text in texts.items()}, 85)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.component_id for r in similar_sets.similar_documents(table, node_size=20).collect()}
    assert 1 < len(set(low.values())) < 150 and found == low


def test_shared_counts():
    sets = [np.array(each, dtype=np.uint64) for each in ([1, 2, 3], [2, 3, 4], [9], [])]
    assert similar_sets.shared_counts(sets)[:2, :2].tolist()[0][1] == 2 and similar_sets.shared_counts(sets)[2, 0] == 0


def test_similar_rows_without_an_id(spark):
    table = spark.createDataFrame([(None, "a b c"), (None, "A b c"), (4, "d e"), (None, "d e"), (None, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in similar_sets.similar_documents(table).collect())
    assert found == [(0, 0, 0, True), (0, 1, 0, True), (0, 1, 0, True), (0, 1, 4, False), (4, 1, 4, True)]


def test_empty_tables(spark, nothing):
    assert audited(nothing).collect() == []
    assert resampling.resample(nothing, nothing).collect() == []
    assert similar_sets.similar_documents(nothing).collect() == []
