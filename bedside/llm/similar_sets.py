"""Near-duplicate documents by the similarity of their word shingles, found on chosen paths.

Each document's set of shingles is summed up by minwise tokens: the least shingle under each of
several hash functions. Two sets agree in a token with a probability equal to their similarity.
A tree starts with all documents. Each of its nodes chooses a token, at times two, and the
documents move on to the child for the value that they have there, so similar ones stay
together. Branching ends at small nodes, whose documents are compared with each other. One tree
can part a similar pair, so several are grown, each with choices of its own.

Nodes are compared so that groups of near copies cost little. First every document of a node is
compared with one of them. Then those left outside of the node's largest group are compared with
all the others, a few at a time where a node is crowded, until none is left. Sketches of the tokens
sort out pairs that are far apart, and links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from bedside.llm.components import connected_components
from bedside.llm.tables import join_unevenly, map_texts, ship_package, stored, without

SHINGLE_WORDS = 5
#: Least similarity of linked sets in a hundred: shared shingles to all shingles.
MIN_PERCENT = 85
TREES = 10
#: Minwise tokens of a set.
TOKENS = 64
#: A node with more documents branches, up to ``MAX_DEPTH`` times.
NODE_SIZE = 64
MAX_DEPTH = 4
#: Pairs of a crowded node that are looked at in one go, and documents on each side of a block of them.
NODE_PAIRS = 2**22
CROWD_BLOCK = 512
#: Documents on each side of a block of pairs, and pairs that are compared in one call of Python.
BLOCK = 128
PAIRS_PER_CALL = 5_000
#: Size of the bitmap that picks texts for comparison.
MAX_BITS = 2**28
#: Sketches of linked sets differ in no more of 256 bits: the mean at a similarity of 85 % is 19, with a deviation of 7.
MAX_SKETCH_BITS = 64

_FACTORS = np.random.default_rng(1).integers(0, 2**63, (TOKENS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9FB21C651E98DF25)
#: Shingles that are hashed at a time.
_STRETCH = 4096


def shingles(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text with fewer words is one shingle."""
    words = text.lower().split() if text else []
    if not words:
        return np.array([], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(shingle_words, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k : k + len(total)]
    return np.unique(total ^ (total >> np.uint64(29)))


def minwise_tokens(found: np.ndarray) -> np.ndarray:
    """The least hash of the set under each hash function."""
    least = np.full(TOKENS, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(found), _STRETCH):
        least = np.minimum(least, (found[start : start + _STRETCH] * _FACTORS).min(axis=1))
    return least


def _summed_up(documents: DataFrame, shingle_words: int, keep: Sequence[str]) -> DataFrame:
    """Add each set's size, digest, tokens and sketch (four bits of each token)."""

    def compute(texts: Sequence[bytes | None]) -> list[list]:
        rows = []
        for text in texts:
            found = shingles(text, shingle_words)
            tokens = minwise_tokens(found)
            bits = (tokens >> np.uint64(20)).astype(np.uint8) & 15
            sketch = (bits[::2] << 4 | bits[1::2]).view(np.int64)
            rows.append((len(found), hashlib.md5(found.tobytes()).digest(), (tokens >> np.uint64(8)).astype(np.uint32).view(np.int32), sketch))
        return list(map(list, zip(*rows, strict=True))) if rows else [[]] * 4

    return map_texts(documents, "_size long, _set binary, _tokens array<int>, _sketch array<long>", compute, keep)


def _children(min_percent: int) -> Column:
    """The nodes that a document of a node moves on to: 100 / ``min_percent`` on average.

    So a pair as similar as that stays together in one child on average, however deep the tree is.
    """

    def child(choice: int) -> Column:
        place = F.pmod(F.xxhash64("node", F.lit(choice)), F.lit(TOKENS)).cast("int")
        return F.xxhash64("node", F.lit(choice), F.get("_tokens", place))

    second = F.pmod("node", F.lit(1000)) < 100_000 // min_percent - 1000
    return F.array_compact(F.array(child(0), F.when(second, child(1))))


def _leaves(sets: DataFrame, trees: int, node_size: int, min_percent: int) -> DataFrame:
    """Where branching ends: ``node``, ``id`` and the ``leader``, the smallest id of the node."""
    inner = sets.select("id", "_tokens", F.explode(F.transform(F.sequence(F.lit(1), F.lit(trees)), lambda tree: F.xxhash64(tree))).alias("node"))
    leaves = None
    for depth in range(1, MAX_DEPTH + 1):
        members = inner.select("id", F.explode(_children(min_percent)).alias("node"))
        if depth > 1:
            members = stored(members, "similar-members")
        nodes = stored(members.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("leader")).where("n > 1"), "similar-nodes")
        placed = stored(join_unevenly(members, nodes, "node", "n"), "similar-placed")
        ends = placed if depth == MAX_DEPTH else placed.where(F.col("n") <= node_size)
        leaves = ends if leaves is None else leaves.unionByName(ends)
        crowded = placed.where(F.col("n") > node_size)
        if depth == MAX_DEPTH or crowded.isEmpty():
            return leaves
        inner = crowded.select("node", "id").join(sets.select("id", "_tokens"), "id")
    return leaves


def _may_link(min_percent: int) -> Column:
    """Whether sizes and sketches of the sets ``a`` and ``b`` allow a link."""
    sizes = F.least("a._size", "b._size") * 100 >= F.greatest("a._size", "b._size") * min_percent
    bits = sum((F.bit_count(F.col("a._sketch")[k].bitwiseXOR(F.col("b._sketch")[k])) for k in range(TOKENS // 16)), F.lit(0))
    return sizes & (bits <= MAX_SKETCH_BITS)


def _texts(documents: DataFrame, sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``text`` of each ``id`` of ``ids``, once.

    A bitmap of at most ``MAX_BITS`` sorts out most other documents before the texts are shuffled.
    """
    named = stored(sets.join(ids, "id").select("id", F.col("doc_id").alias("_doc"), F.col("_text").alias("_hash")), "similar-named")
    bits = min(MAX_BITS, 1 << (16 * named.count()).bit_length())

    def place(key: str) -> Column:
        return F.pmod(key, F.lit(bits))

    bitmap = named.groupBy(F.bitmap_bucket_number(place("_hash")).alias("_part"))
    bitmap = F.broadcast(bitmap.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place("_hash"))).alias("_bits")))
    bit = F.bitmap_bit_position(place("_key"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("_key"))
    likely = keyed.join(bitmap, F.bitmap_bucket_number(place("_key")) == F.col("_part")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("_hash"))
    # Rows that share id and text hold the same set.
    return likely.join(named, same).select("id", "text").dropDuplicates(["id"])


def shared_counts(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share, as a matrix; its diagonal has no meaning."""
    hashes = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(found) for found in sets])
    _, number, times = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated = times[number] > 1
    owner, number = owner[repeated], np.unique(number[repeated], return_inverse=True)[1]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    total = np.zeros((len(sets), len(sets)))
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, _STRETCH):
        begin, end = np.searchsorted(number, [start, start + _STRETCH])
        holds = np.zeros((len(sets), _STRETCH), dtype=np.float32)
        holds[owner[begin:end], number[begin:end] - start] = 1
        total += holds @ holds.T
    return total


def _confirmed(pairs: DataFrame, sets: DataFrame, documents: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough.

    Pairs with the same ``leader`` are cut into blocks of few documents, so that each text is sent
    and split up once for all pairs of a block.
    """
    ship_package(pairs.sparkSession)
    pairs = stored(pairs.groupBy("a", "b").agg(F.min("leader").alias("leader")), "similar-pairs")
    widths = [F.ceil(F.approx_count_distinct(side) / BLOCK).alias(f"blocks_{side}") for side in "ab"]
    groups = stored(pairs.groupBy("leader").agg(F.count("*").alias("times"), *widths), "similar-groups")
    blocks = [F.pmod(F.xxhash64(side), F.col(f"blocks_{side}")) for side in "ab"]
    cut = join_unevenly(pairs, groups, "leader", "times").select("a", "b", F.xxhash64("leader", *blocks).alias("block"))
    # Small blocks share a task's call.
    calls = max(1, pairs.count() // PAIRS_PER_CALL)
    cut = stored(cut.withColumn("call", F.pmod("block", F.lit(calls))), "similar-blocks")
    needed = cut.select("call", F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = needed.join(_texts(documents, sets, needed.select("id").distinct()), "id").select(F.col("call").alias("to_call"), "id", F.col("text").cast("binary"))

    def compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        found = {id: shingles(text, shingle_words) for id, text in zip(texts["id"].to_pylist(), texts["text"].to_pylist(), strict=True)}
        a, b, block = (pairs[c].to_numpy() for c in ("a", "b", "block"))
        order = np.argsort(block, kind="stable")
        linked = []
        for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            ids, places = np.unique(np.concatenate([a[part], b[part]]), return_inverse=True)
            own = [found[id] for id in ids.tolist()]
            sizes = np.array([len(each) for each in own])
            left, right = places[: len(part)], places[len(part) :]
            shared = shared_counts(own)[left, right]
            linked.append(part[100 * shared >= min_percent * (sizes[left] + sizes[right] - shared)])
        chosen = np.concatenate(linked) if len(order) else order
        return pa.table({"a": a[chosen], "b": b[chosen]})

    return stored(cut.groupBy("call").cogroup(texts.groupBy("to_call")).applyInArrow(compare, "a long, b long"), "similar-links")


def _crowd_links(members: DataFrame, sets: DataFrame, documents: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links between the documents of crowded nodes that ``ask`` and all others there.

    Both sides are cut into blocks, and each two blocks are compared as a whole, so that no pair becomes
    a row. Nodes of different trees with the same leader hold much the same documents and are joined. Of the
    links in two blocks, only as many are returned as connect the same documents.
    """
    ship_package(members.sparkSession)
    people = stored(members.groupBy("leader", "id").agg(F.bool_or("ask").alias("ask")), "similar-crowds")
    sizes = people.groupBy("leader").agg(
        F.ceil(F.count("*") / CROWD_BLOCK).alias("blocks"), F.ceil(F.count_if("ask") / CROWD_BLOCK).alias("asking")
    )
    placed = people.join(sizes.where("asking > 0"), "leader")

    def side(blocks: str, others: str) -> Column:
        own = F.pmod(F.xxhash64("id"), F.col(blocks))
        cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col(others) - 1), lambda k: F.struct(own.alias(blocks), k.alias(others)))
        return F.explode(cells).alias("cell")

    cells = placed.select("leader", "id", side("blocks", "asking"))
    cells = cells.unionByName(placed.where("ask").select("leader", "id", side("asking", "blocks")).select("leader", "id", F.struct("cell.blocks", "cell.asking").alias("cell")))
    cells = cells.select(F.xxhash64("leader", "cell.blocks", "cell.asking").alias("cell"), "id").distinct()
    texts = cells.join(_texts(documents, sets, people.select("id").distinct()), "id").select("cell", "id", F.col("text").cast("binary"))

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        own = [shingles(text, shingle_words) for text in rows["text"].to_pylist()]
        sizes = np.array([len(each) for each in own])
        shared = shared_counts(own)
        linked = 100 * shared >= min_percent * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(linked, True)
        low, last = ids, None
        while last is None or (low != last).any():
            last, low = low, np.where(linked, low[None, :], ids.max()).min(axis=1)
        return pa.table({"a": low[low != ids], "b": ids[low != ids]})

    return stored(texts.groupBy("cell").applyInArrow(compare, "a long, b long"), "similar-crowd-links")


def _links(sets: DataFrame, documents: DataFrame, shingle_words: int, min_percent: int, trees: int, node_size: int) -> DataFrame:
    """Links that connect all sets which are linked by any pair in a leaf."""
    leaves = _leaves(sets, trees, node_size, min_percent)
    facts = sets.select("id", F.struct("id", "_size", "_sketch").alias("facts"))
    left, right = (facts.select(F.col("id").alias(f"_{side}"), F.col("facts").alias(side)) for side in "ab")
    stars = leaves.where("id != leader").select(F.col("leader").alias("_a"), F.col("id").alias("_b")).distinct()
    close = stars.join(right, "_b").join(left, "_a").where(_may_link(min_percent))
    close = close.select(F.col("_a").alias("a"), F.col("_b").alias("b"), F.col("_a").alias("leader"))
    links = _confirmed(close, sets, documents, shingle_words, min_percent)

    # Documents of a node that stay outside of its largest group are compared with all others there.
    open_leaves = leaves.where("n > 2")
    pairs_at_once = NODE_PAIRS
    while True:
        roots = connected_components(links).withColumnRenamed("node", "id")
        grouped = open_leaves.select("node", "id", "leader").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        groups = grouped.groupBy("node", "root").agg(F.count("*").alias("n"))
        nodes = groups.groupBy("node").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).where("main.n < n")
        nodes = nodes.select("node", "n", F.col("main.root").alias("main"), ((F.col("n") - F.col("main.n")) * F.col("n")).alias("open_pairs"))
        members = stored(join_unevenly(grouped, stored(nodes, "similar-open-nodes"), "node", "n").join(facts, "id"), "similar-open")
        if members.isEmpty():
            return links
        small = members.where(F.col("n") <= node_size)
        asking = small.where((F.col("root") != F.col("main")) & (F.col("id") != F.col("leader")))
        asking = asking.select("node", F.col("root").alias("_root"), F.col("facts").alias("a"))
        others = small.where("id != leader").select("node", "root", "leader", F.col("facts").alias("b"))
        close = asking.join(others, "node").where((F.col("root") != F.col("_root")) & _may_link(min_percent))
        close = close.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"), "leader")
        links = links.unionByName(_confirmed(close, sets, documents, shingle_words, min_percent))

        crowds = members.where(F.col("n") > node_size)
        if crowds.isEmpty():
            return links
        # The share of a node's outsiders that are compared now, the same ones in all trees.
        chance = F.pmod(F.xxhash64("id"), F.lit(2**20)) / 2**20
        ask = (F.col("root") != F.col("main")) & (chance < pairs_at_once / F.col("open_pairs"))
        links = links.unionByName(_crowd_links(crowds.withColumn("ask", ask), sets, documents, shingle_words, min_percent))
        open_leaves = crowds.where(F.col("open_pairs") > pairs_at_once)
        if open_leaves.isEmpty():
            return links
        pairs_at_once *= 16


def similar_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    trees: int = TREES,
    node_size: int = NODE_SIZE,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of shingles share ``min_percent`` or more of a
    hundred; ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` tells whether that is the
    document itself. Each of ``trees`` misses some pairs near the limit, all together hardly any.
    Documents without words are linked with nothing. Rows that share an id are compared one by
    one. A null id counts as the largest: alone or among its like it is kept, with a null component.
    """
    new = ["n_shingles", "component_id", "kept"]
    kept = without(documents.select(*(documents.columns if keep is None else keep)), new)
    carried = documents.select("doc_id", "text", F.xxhash64("text").alias("_text"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_kept"))
    rows = _summed_up(carried, shingle_words, ["doc_id", "_text", "_kept"])
    rows = stored(rows.withColumn("id", F.monotonically_increasing_id()), "similar-rows")

    # Equal sets are looked at once, under the smallest row number among them.
    filled = rows.where("_size > 0")
    classes = filled.groupBy("_set").agg(F.min("id").alias("id"), F.min("doc_id").alias("first"), F.count("*").alias("times"))
    classes = stored(classes, "similar-classes")
    sets = stored(rows.select("id", "doc_id", "_text", "_size", "_tokens", "_sketch").join(classes.select("id"), "id"), "similar-sets")
    links = _links(sets, documents.select("doc_id", "text"), shingle_words, min_percent, trees, node_size)

    roots = connected_components(links).withColumnRenamed("node", "id")
    rooted = classes.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = stored(rooted.join(components, "root").select("_set", "times", "component_id"), "similar-components")
    named = join_unevenly(filled.select("_kept", "doc_id", "_size", "_set"), found, "_set", "times").drop("_set", "times")
    alone = rows.where("_size = 0").select("_kept", "doc_id", "_size", F.col("doc_id").alias("component_id"))
    return named.unionByName(alone).select(
        *[F.col(f"_kept.`{c}`") for c in kept],
        F.col("_size").alias("n_shingles"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
