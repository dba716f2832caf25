"""Write crawled pages as WARC archives and index the captures of many archives as one.

Every archive yields a run: its captures sorted by URL key and time. The runs are merged into
one index, cut into ranges of keys so that each task merges its stretch of all runs. A loser
tree picks the next capture of ``k`` runs with about log2(k) comparisons.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bedside.llm.tables import ROWS_PER_BATCH, ship_package, stored

#: Payload bytes of an archive, about. Archives are read whole, so tasks must hold one.
ARCHIVE_BYTES = 32 << 20
#: Captures that one task merges, about.
RANGE_CAPTURES = 250_000
RECORD_END = "\r\n\r\n"

CAPTURES = (
    "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long"
)
_ID = "urn:capture:"
_ID_LINE = re.compile(rb"<urn:capture:(-?\d+)>")
_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.I | re.M)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, five bytes at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """A key that sorts the pages of a host and its subdomains together: ``com,example)/path?query``."""
    plain = F.lower(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", ""))
    host = F.regexp_replace(F.regexp_extract(plain, r"^([^/?]*)", 1), r"^.*@|:\d*$|^www\d*\.", "")
    rest = F.regexp_extract(plain, r"^[^/?]*(.*)$", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest)), F.lit(""))


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of the pages with equal payloads of ``min_revisit_bytes`` or more, the one with the largest
    ``page_id`` becomes a response record; the others are revisits that refer to it and leave the
    payload out. Null html is an empty payload; a null url is left out of the record. Rows that
    repeat a ``page_id`` are records of their own. A page without an id is a response that no other
    page refers to. Each archive is one gzip stream.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    size = F.octet_length(payload)
    content = F.xxhash64(payload)
    hashed = pages.select("page_id", size.alias("size"), F.sha2(payload, 256).alias("content"), content.alias("payload_hash"))
    total = hashed.agg(F.sum("size")).first()[0] or 0
    large = hashed.where(F.col("size") >= min_revisit_bytes).select("page_id", "content", "payload_hash")
    newest = large.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    revisits = large.join(newest, "content").where("page_id != refers_to").select("page_id", F.struct("payload_hash", "refers_to").alias("seen"))
    # One row for each id, so that rows that repeat it with other payloads aren't multiplied.
    revisits = revisits.groupBy("page_id").agg(F.map_from_entries(F.collect_set("seen")).alias("seen"))

    # Pages are dealt out evenly by id, so that archives are of equal size and copies don't gather in one.
    # With fewer archives than the session's partitions, Spark would shuffle the pages twice.
    archives = max(-(-int(total) // archive_bytes), int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    records = pages.repartition(archives, "page_id").join(revisits.repartition(archives, "page_id"), "page_id", "left")
    records = records.withColumn("refers_to", F.try_element_at("seen", content))
    revisit = F.col("refers_to").isNotNull()
    stamp = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(RECORD_END))
    html = F.when(revisit, "").otherwise(F.coalesce("html", F.lit("")))
    identity = lambda page: F.concat(F.lit(f"<{_ID}"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    safe_url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), identity(F.col("page_id"))),
        F.lit(f"WARC-Date: {stamp}"),
        F.concat(F.lit("WARC-Target-URI: "), safe_url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(payload)),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), identity(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(html)).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(RECORD_END), http, html)
    records.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path, compression="gzip")


def parse_archive(content: bytes) -> Iterator[tuple[int, dict[bytes, bytes], bytes, bytes]]:
    """Offset (in the unpacked archive), header fields, HTTP header and payload of each record."""
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(b": ", 1) for line in content[at:end].split(b"\r\n")[1:])
        start = end + 4
        block_end = start + int(fields[b"Content-Length"])
        http_end = content.index(b"\r\n\r\n", start, block_end)
        yield at, fields, content[start:http_end], content[http_end + 4 : block_end]
        at = block_end + 4


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives below ``path``, with digests worked out from the payloads read.

    A revisit has no payload of its own; its size and digest are those that its record states.
    A payload that doesn't match its record's digest raises an error.
    """
    ship_package(spark)
    # Archives are handed over one at a time.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    names = ["page_id", "url", "captured_at", "record_type", "payload_bytes", "payload_digest", "refers_to", "archive", "offset"]
    schema = "page_id long, url string, captured_at string, record_type string, payload_bytes long, payload_digest string, refers_to long, archive string, offset long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = [(*_capture(archive, *record), archive, record[0]) for record in parse_archive(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, _ARROW.get(name, pa.string())) for name, column in zip(names, zip(*rows, strict=True), strict=True)], names=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


_ARROW = dict.fromkeys(("page_id", "payload_bytes", "refers_to", "offset"), pa.int64())


def _capture(archive: str, offset: int, fields: dict, http: bytes, payload: bytes) -> tuple:
    stated = fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
    refers_to = None
    if fields[b"WARC-Type"] == b"revisit":
        refers_to = int(_ID_LINE.fullmatch(fields[b"WARC-Refers-To"])[1])
        size = int(_LENGTH.search(http)[1])
    else:
        size = len(payload)
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != stated:
            raise ValueError(f"{archive}: the payload at {offset} doesn't match its digest")
    url = fields.get(b"WARC-Target-URI")
    page = _ID_LINE.fullmatch(fields[b"WARC-Record-ID"])
    return page and int(page[1]), url and url.decode(), fields[b"WARC-Date"].decode(), fields[b"WARC-Type"].decode(), size, stated, refers_to


class LoserTree:
    """Merges sorted iterators. Inner nodes hold the loser of their match, so a new value plays one path only."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [0] * len(runs)
        self.winner = self._play(1) if runs else None

    def _wins(self, a: int, b: int) -> bool:
        """Whether run ``a`` comes first; an exhausted run comes last, and equal heads go by run."""
        first, second = self.heads[a], self.heads[b]
        return second is None or first is not None and (first, a) < (second, b)

    def _play(self, node: int) -> int:
        count = len(self.runs)
        if node >= count:
            return node - count
        left, right = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (left, right) if self._wins(left, right) else (right, left)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if not self._wins(run, self.losers[node]):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merge_index(captures: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """Merge the captures of all archives into one index ordered by URL key, time and page.

    Partitions follow each other in key order and are sorted within. A URL with very many
    captures is spread over ranges by time and page.
    """
    spark = captures.sparkSession
    order = ["url_key", "captured_at", "page_id"]
    keyed = captures.withColumn("url_key", url_key(F.col("url"))).select(*[c.split()[0] for c in CAPTURES.split(", ")])
    runs = stored(keyed.sortWithinPartitions("archive", *order), "capture-runs")
    ranges = max(1, -(-runs.count() // range_captures))
    # A shuffle mixes rows of several runs; sorting by archive first puts each run's stretch in one piece again.
    dealt = runs.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    names = runs.columns
    key_at, run_at = [names.index(c) for c in order], names.index("archive")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        # A missing page id comes first, as Spark sorts it.
        keys = list(zip(*([-inf if v is None else v for v in table.column(k).to_pylist()] for k in key_at), range(len(table)), strict=True))
        archives = table.column(run_at).to_pylist()
        starts = [0, *(k for k in range(1, len(keys)) if archives[k] != archives[k - 1]), len(keys)]
        tree = LoserTree([iter(keys[a:b]) for a, b in zip(starts, starts[1:])])
        yield from table.take([key[-1] for key in tree]).to_batches(max_chunksize=int(ROWS_PER_BATCH))

    return dealt.mapInArrow(merge, runs.schema)
