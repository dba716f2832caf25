"""WARC archives, the mixture of sources, and the pipeline of stages."""

import base64
import hashlib
import random
from collections import Counter
from datetime import datetime, timezone

import corpus_pipeline
from bedside.llm import mixture, queries, warc

DAY = datetime(2026, 5, 1, tzinfo=timezone.utc)


def test_archives_read_back(spark, scratch):
    pages = [(k, f"http://www.h{k % 4}.org/{k}?q#f", f"<p>{k % 9}</p>\r\n\r\nWARC/1.1\r\n{'é' * k}" if k % 5 else "same") for k in range(60)]
    pages += [(60, None, None), (61, "no url\nat all", ""), (62, "http://x.org", "x" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    warc.write_archives(table, f"{scratch}/warc", DAY, archive_bytes=20_000)
    index = warc.merge_index(warc.read_captures(spark, f"{scratch}/warc"), range_captures=10)
    found = index.collect()
    newest = {(html or ""): max(p for p, _, h in pages if (h or "") == (html or "")) for _, _, html in pages}
    for row in found:
        payload = (pages[row.page_id][2] or "").encode()
        last = newest[payload.decode()]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if last == row.page_id else ("revisit", last))
    order = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert order == sorted(order) and len(order) == len(pages)


def test_small_payloads_are_never_revisits(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc", DAY, min_revisit_bytes=5)
    found = {r.page_id: r.record_type for r in warc.read_captures(spark, f"{scratch}/warc").collect()}
    assert found == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_pages_without_or_with_a_repeated_id(spark, scratch):
    rows = [(None, "u", "a"), (None, "u", "a"), (5, "u", "a"), (5, "u", "b"), (8, "u", "b"), (9, "u", "a"), (9, "u", "a")]
    pages = spark.createDataFrame([(*row, "extra") for row in rows], "page_id long, url string, html string, refers_to string")
    warc.write_archives(pages, f"{scratch}/warc", DAY)
    found = [(r.page_id, r.record_type, r.refers_to) for r in warc.merge_index(warc.read_captures(spark, f"{scratch}/warc")).collect()]
    assert found[:2] == [(None, "response", None)] * 2
    assert sorted(found[2:]) == [(5, "revisit", 8), (5, "revisit", 9), (8, "response", None), (9, "response", None), (9, "response", None)]


def test_loser_tree_merges():
    draw = random.Random(1)
    for count in range(9):
        runs = [sorted((draw.randint(0, 20),) for _ in range(draw.randint(0, 15))) for _ in range(count)]
        assert list(warc.LoserTree([iter(run) for run in runs])) == sorted(x for run in runs for x in run)


def test_mixture_meets_its_targets(documents, rows):
    weights = queries.source_weights(documents)
    first, again = (sorted(map(tuple, mixture.words_taken(documents, weights, keep=["doc_id", "source"]).collect()), key=lambda r: r[0]) for _ in range(2))
    assert first == again and len(first) == len(rows)
    sizes = {row[0]: len((row[1] or "").encode().split()) for row in rows}
    by_source = {}
    for doc, source, size, source_size, target, taken in first:
        assert size == sizes[doc] and 0 <= taken <= 3 * size
        total = by_source.setdefault(source, [0, source_size, target, 0])
        total[0] += size
        total[3] += taken
    # Shares by weight; what a source can't take at three times its size goes to the others.
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, (5, 2, 1) * 9))
    want, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * by_source[s][0] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        want = {s: 3 * by_source[s][0] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if want[s] > 3 * by_source[s][0]}
        if not over:
            break
        full |= over
    for source, (size, source_size, target, taken) in by_source.items():
        assert size == source_size and abs(target - want[source]) < 1e-6 * max(1, want[source])
        assert abs(taken - target) <= 4 * mixture.BLOCK_WORDS


def test_mix_holds_the_words_of_its_slots(documents, rows):
    weights = queries.source_weights(documents)
    found = sorted(mixture.mix(documents, weights).collect(), key=lambda r: (r.slot, r.slot_word))
    texts, taken, filled = {row[0]: row[1] for row in rows}, Counter(), Counter()
    for row in found:
        assert row.text.encode().split() == texts[row.doc_id].encode().split()[row.first_word : row.first_word + row.n_words]
        assert row.text in texts[row.doc_id] and row.slot_word == filled[row.slot] and row.extra == 1
        filled[row.slot] += row.n_words
        taken[row.doc_id] += row.n_words
    assert max(filled.values()) == mixture.BLOCK_WORDS
    counted = {r.doc_id: r.taken for r in mixture.words_taken(documents, weights).collect()}
    assert counted == {doc: taken[doc] for doc in texts} and max(taken[k] / len(texts[k].split()) for k in taken) == 3


def test_slots_of_every_stretch_are_spread_by_target(spark):
    sources = spark.createDataFrame([(1, 60_000, 64_000.0), (2, 60_000, 32_000.0), (3, 60_000, 32_000.0)], "source_no int, source_size long, target double")
    slots = sorted((r.slot, r.source_no) for r in mixture.schedule(sources).collect())
    for start in range(0, len(slots) - 100, 100):
        assert abs(sum(source == 1 for _, source in slots[start : start + 100]) - 50) <= 5


def test_pipeline_keeps_one_of_each_group_and_drops_contaminated(spark, documents, scratch, rows):
    passage = " ".join(rows[13][1].split()[:15])
    documents.drop("extra").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in mixed}
    assert all(len(r.text.encode().split()) == r.n_words <= mixture.BLOCK_WORDS for r in mixed)
    assert not kept & {13, 80, 81, 82, 83, *range(60, 68)}
    assert {0, 5, 20, 85} <= kept
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "lines", "near_duplicates", "benchmark", "mixture"]


def test_near_duplicates_of_rows_that_repeat_or_lack_an_id(spark):
    text = "a made up text that is long enough to be told from others"
    rows = [(1, text), (1, text), (1, "quite another one"), (2, text), (None, text), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_mixture_of_nothing(nothing):
    weights = queries.source_weights(nothing)
    assert mixture.mix(nothing, weights).collect() == mixture.words_taken(nothing, weights).collect() == []
