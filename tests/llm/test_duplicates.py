"""Near duplicates, repeated passages and repeated lines against plain versions of the same rules."""

import hashlib
import random
import struct

import pytest
import xxhash

from bedside.llm import simhash
from bedside.llm.components import connected_components
from bedside.llm.lines import CUTS, remove_repeated_chunks
from bedside.llm.simhash import link_fingerprints, near_duplicates
from bedside.llm.substrings import remove_repeated_passages


def smallest_reachable(nodes, linked):
    """Node -> smallest node of its component, by repeated passes over all pairs."""
    low = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if low[b] < low[a] and linked(a, b):
                    low[a], changed = low[b], True
    return low


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_near_duplicates(documents, rows):
    prints = {row[0]: plain_fingerprint(row[1]) for row in rows}
    groups = smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents).collect()}
    assert found == {k: (f"{prints[k]:016x}", groups[k]) for k in prints}
    assert groups[67] == 5


@pytest.mark.parametrize("pairwise", [simhash.PAIRWISE, 1])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, pairwise):
    """Also in crowded cells, which are refined instead of compared in pairs."""
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    base = 0x0123456789ABCDEF
    values = [base, *(base ^ (1 << a) for a in range(0, 60, 3)), *(base ^ (7 << a) for a in range(0, 60, 5)), ~base, ~base ^ (1 << 62), 0, -1]
    want = smallest_reachable(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "simhash long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == want


def test_cells_are_not_broadcast(spark, monkeypatch):
    """Cells are many times as many as their fingerprints, so that the driver can't hold them where it holds those."""
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(simhash, "stored", stored)
    stored(link_fingerprints(spark.range(50).withColumnRenamed("id", "simhash")), "links")
    assert len(plans) == 2 and not any("BroadcastHashJoin" in plan for plan in plans)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    found = connected_components(chain).collect()
    assert {r.node for r in found} == set(range(1, 300)) and {r.root for r in found} == {0}


def test_repeated_passages(documents, rows):
    words = {row[0]: (row[1] or "").encode().split() for row in rows}
    first, want = {}, {}
    for doc in sorted(words):
        for k in range(len(words[doc]) - 19):
            first.setdefault(tuple(words[doc][k : k + 20]), (doc, k))
    for doc, own in words.items():
        gone = set()
        for k in range(len(own) - 19):
            if first[tuple(own[k : k + 20])] != (doc, k):
                gone.update(range(k, k + 20))
        kept = b" ".join(word for k, word in enumerate(own) if k not in gone)
        want[doc] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(documents).collect()}
    assert found == want
    assert want[13][1] >= 60


def test_repeated_passages_of_rows_that_repeat_or_lack_an_id(spark):
    """One row keeps a passage, whatever ids the others have."""
    shared, other = (" ".join(f"{name}{k}" for k in range(30)) for name in "ab")
    rows = [(None, f"{shared} x"), (None, f"{shared} y"), (None, f"{shared} y"), (None, other), (7, other), (7, other), (7, f"z {other}"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(table).collect()))
    assert [r[2] for r in found if r[0] == 0 and r[1] == 30] == [30]
    assert sorted(r[2] for r in found if r[0] == 0 and r[1] == 31) == [0, 30, 31]
    assert sorted(r[2] for r in found if r[0] == 7) == [0, 30, 30] and len(found) == len(rows)


def test_repeated_lines(documents, rows):
    texts = {row[0]: row[1] for row in rows}
    found = {r.doc_id: r for r in remove_repeated_chunks(documents).collect()}
    assert set(found) == set(texts)
    for doc, row in found.items():
        assert row.n_lines == (0 if texts[doc] is None else texts[doc].count("\n") + 1)
        if not row.n_removed_lines:
            assert row.text == texts[doc]
        elif row.n_removed_lines < row.n_lines:
            assert row.n_lines - row.n_removed_lines == row.text.count("\n") + 1
    # The shared lines stay where they are first and go, but for their edges, elsewhere.
    assert found[5].n_removed_lines == 0 and found[67].n_removed_lines > 0.5 * found[67].n_lines - 2
    assert all(found[k].n_removed_lines >= 15 for k in (14, 24, 34, 44, 54))


def signed_hash(value, seed=42):
    data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
    return struct.unpack("<q", xxhash.xxh64(data, seed & (2**64 - 1)).digest()[::-1])[0]


def plain_chunks(lines):
    """(first line from 0, end) of every chunk of two or more lines, or of the whole text."""
    found = set()
    for seed in range(CUTS):
        cut = struct.pack("<i", seed)
        own = [struct.unpack("<q", xxhash.xxh64(cut, signed_hash(signed_hash(line)) & (2**64 - 1)).digest()[::-1])[0] for line in lines]
        rolled = [signed_hash(b, signed_hash(a)) for a, b in zip(own, own[1:])]
        lowest = [k for k, low in enumerate(rolled) if (k == 0 or low < rolled[k - 1]) and low <= min(rolled[k + 1 : k + 2], default=low)]
        ends = sorted({end for k in lowest for end in (k, k + 2) if 1 < end < len(lines) - 1} | {len(lines)})
        ends = [end for end, following in zip(ends, [*ends[1:], None]) if following is None or following > end + 1]
        found |= {(a, b) for a, b in zip([0, *ends], ends) if b - a > 1 or b - a == len(lines)}
    return found


def test_repeated_passages_of_documents_with_text_ids(spark):
    shared = " ".join(f"w{k}" for k in range(30))
    table = spark.createDataFrame([("b", f"{shared} y"), ("a", f"x {shared}"), ("c/1", "else")], "doc_id string, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(table).collect()} == {"a": 0, "b": 30, "c/1": 0}


def test_lines_that_go_are_those_of_chunks_seen_before(spark):
    """Against a plain version, on made-up texts that share passages, repeat lines and equal each other."""
    draw = random.Random(11)
    passages = [[f"shared {k} {j}" for j in range(draw.randint(2, 12))] for k in range(20)]
    texts = {}
    for doc in range(150):
        parts = [[f"own {doc} {part} {j}" for j in range(draw.randint(0, 5))] + draw.choice(passages) for part in range(draw.randint(1, 3))]
        texts[doc] = "\n".join(line for part in parts for line in part)
    texts |= {200: texts[3], 201: "\n".join(["same"] * 30), 202: "\n".join(["same"] * 9), 203: "", 204: "\n\n", 205: "\n\n"}
    seen, want = set(), {}
    for doc, text in texts.items():
        lines, gone = text.split("\n"), set()
        for a, b in sorted(plain_chunks(lines)) if text else ():
            chunk = "\n".join(lines[a:b])
            if (b - a, chunk) in seen:
                gone.update(range(a, b))
            seen.add((b - a, chunk))
        want[doc] = ("\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_chunks(table).collect()} == want


@pytest.mark.parametrize(("lines", "least"), [(4, 34), (6, 39), (20, 40)])
def test_passages_are_cut_alike_wherever_they_stand(spark, lines, least):
    """Nearly all short passages, and all longer ones, have a chunk of their own. The lines around them stay."""
    passages = ["\n".join(f"shared {k} {j}" for j in range(lines)) for k in range(40)]
    rows = [(100 * copy + k, f"before {copy} {k}\nand more {copy}\n{passage}\nafter {copy} {k}\nthe end {copy}") for copy in (0, 1) for k, passage in enumerate(passages)]
    found = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[k].text == text for k, text in rows if k < 100)
    assert sum(found[100 + k].n_removed_lines > 1 for k in range(40)) >= least
    assert all(f"before 1 {k}\nand more 1" in found[100 + k].text and f"after 1 {k}\nthe end 1" in found[100 + k].text for k in range(40))


def test_rows_that_repeat_keep_their_lines(spark):
    text = "\n".join(f"line {k}" for k in range(40))
    twice = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed_lines > 0) for r in remove_repeated_chunks(twice).collect()) == [(1, False), (1, False), (2, True)]


def test_a_repeated_text_of_one_line_goes(spark):
    table = spark.createDataFrame([(1, "one line"), (2, "one line"), (3, "one line\nand more"), (4, ""), (5, "")], "doc_id long, text string")
    found = sorted((r.doc_id, r.text, r.n_removed_lines) for r in remove_repeated_chunks(table).collect())
    assert found == [(1, "one line", 0), (2, "", 1), (3, "one line\nand more", 0), (4, "", 0), (5, "", 0)]


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, remove_repeated_chunks])
def test_empty_table(nothing, operator):
    assert operator(nothing).collect() == []
