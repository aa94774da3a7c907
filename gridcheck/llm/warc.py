"""WARC archives of web pages, and one ordered index of all captures.

Pages become records of compressed archives, one gzip member per record. A page
whose payload equals that of an earlier one is stored as a revisit without the
payload. Indexing reads every archive once and leaves a run of captures per
archive, sorted by URL key and time. The runs are then merged: a range of the key
goes to one task, which merges its part of all runs with a loser tree, so the
parts in order are the capture history of the whole collection.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcheck.llm.blobs import read_blobs, write_blobs
from gridcheck.llm.workers import ship_library

#: An empty gzip member; it stands between the members of an archive and adds nothing to its content.
_BETWEEN = gzip.compress(b"", mtime=0).decode("latin-1")
_LINE, _URN = "\r\n", "urn:capture:"
ARCHIVE_BYTES = 64 << 20
ENTRY = (
    "url_key string, captured string, record_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, archive string, offset long, length long"
)
_ORDER = ["url_key", "captured", "record_id"]


def _record() -> Column:
    """The uncompressed record from columns id, url, captured, payload, digest, size and refers_to."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
        F.col("size").cast("string"),
        F.lit(_LINE * 2),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit(""))
    return F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit(f"<{_URN}"), F.col("id").cast("string"), F.lit(">"))),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        field("WARC-Date", F.col("captured")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Refers-To", F.concat(F.lit(f"<{_URN}"), F.col("refers_to").cast("string"), F.lit(">"))),
        field(
            "WARC-Profile",
            F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
        F.lit(f"Content-Type: application/http;msgtype=response{_LINE}Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(_LINE * 2),
        block,
        F.lit(_LINE * 2),
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            records = batch.column(0).slice(at, 200)
            yield pa.record_batch({"blob": pa.array([gzip.compress(x.as_buffer(), 6, mtime=0) for x in records], pa.binary())})


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured: Column | None = None,
    revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Writes one record per page.

    Of pages with equal payloads of at least ``revisit_bytes`` that with the
    smallest key holds the payload, and the others revisit it. A null payload is
    empty; a null URL leaves its field out. ``captured`` is the time of capture,
    by default the time of this run. Rows without a key are left out. An archive
    takes about ``archive_bytes`` of payload at most.
    """
    when = F.date_format(F.current_timestamp() if captured is None else captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(url).alias("url"), when.alias("captured"), body.alias("payload")
    )
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = rows.where(F.col("size") >= revisit_bytes).select("id", "digest")
    first = large.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(first, "digest").where("id > refers_to").select("id", "refers_to").distinct()
    # With fewer parts than a join has by default, Spark would deal the payloads a second time.
    parts = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // archive_bytes))
    dealt = rows.repartition(parts, "id").join(revisits.repartition(parts, "id"), "id", "left")
    records = dealt.select(_record().cast("binary").alias("record"))
    write_blobs(records.mapInArrow(_compress, "blob binary"), path, _BETWEEN)


def url_key(url: str) -> str:
    """The URL's sort key: host labels from the top domain down, then path and query in lower case."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}".lower()


def _members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member that isn't empty."""
    at = 0
    while at < len(content):
        member = zlib.decompressobj(31)
        record, start, fed = [], at, at
        while not member.eof and fed < len(content):
            record.append(member.decompress(content[fed : fed + (1 << 16)]))
            fed = min(fed + (1 << 16), len(content))
        at = fed - len(member.unused_data)
        if not member.eof:
            raise ValueError(f"the archive ends within the record at byte {start}")
        if any(record):
            yield start, at - start, b"".join(record)


def _entry(archive: str, offset: int, length: int, record: bytes) -> tuple:
    """A capture from its stored record; the digest and size of a response come from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split(_LINE)[1:])
    http, _, payload = rest[: int(field["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(field[name][len(_URN) + 1 : -1]) if name in field else None
    if field["WARC-Type"] == "response":
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    else:
        digest, size = field["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rsplit(b" ", 1)[1])
    url = field.get("WARC-Target-URI")
    return (
        url_key(url or ""),
        field["WARC-Date"],
        number("WARC-Record-ID"),
        url,
        field["WARC-Type"],
        number("WARC-Refers-To"),
        digest,
        size,
        archive,
        offset,
        length,
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema)


def _arrow(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ") for x in fields.split(", "))])


def write_runs(spark: SparkSession, archives: str, path: str) -> None:
    """Reads all archives and writes one sorted run of captures per archive."""
    schema = _arrow(f"run string, place long, {ENTRY}")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                name = archive.rsplit("/", 1)[1]
                run = sorted((_entry(name, *x) for x in _members(memoryview(content.as_buffer()))), key=lambda x: x[:3])
                for at in range(0, len(run), 10_000):
                    yield _batch([(name, at + k, *x) for k, x in enumerate(run[at : at + 10_000])], schema)

    files = read_blobs(spark, archives).select("path", "content")
    files.mapInArrow(index, f"run string, place long, {ENTRY}").write.parquet(path)


def merge_runs(runs: list[list]) -> Iterator:
    """Merges sorted runs with a loser tree: one comparison per level for each item.

    Inner node i holds the run that lost the match there, node 0 the winner. An
    exhausted run loses every match.
    """
    count = len(runs)
    if not count:
        return
    places = [0] * count
    beats = lambda a, b: places[b] >= len(runs[b]) or (
        places[a] < len(runs[a]) and (runs[a][places[a]], a) < (runs[b][places[b]], b)
    )
    winners, losers = [*[0] * count, *range(count)], [0] * count
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while places[best] < len(runs[best]):
        yield runs[best][places[best]]
        places[best] += 1
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """The capture history in global order of URL key, time and record.

    Partition after partition and row after row, the result is sorted. A range of
    the order goes to one task; the record number is part of the order, so a URL
    with very many captures is split among tasks too.
    """
    schema = _arrow(ENTRY)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        held = []
        for batch in batches:
            held.append(batch.drop_columns(["run", "place"]))
            columns = (batch.column(x).to_pylist() for x in ("run", *_ORDER))
            for row, (run, *order) in enumerate(zip(*columns, strict=True)):
                parts.setdefault(run, []).append((*order, len(held) - 1, row))
        if held:
            starts = [0]
            for batch in held:
                starts.append(starts[-1] + len(batch))
            order = pa.array([starts[x[-2]] + x[-1] for x in merge_runs(list(parts.values()))], pa.int64())
            yield from pa.Table.from_batches(held).take(order).cast(schema).to_batches(max_chunksize=10_000)

    return runs.repartitionByRange(*_ORDER).sortWithinPartitions("run", "place").mapInArrow(merge, ENTRY)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes archives and index runs below ``folder``, a new one, and returns the merged capture history."""
    spark = pages.sparkSession
    ship_library(spark)
    write_archives(pages, f"{folder}/archives")
    write_runs(spark, f"{folder}/archives", f"{folder}/runs")
    return merge_index(spark.read.parquet(f"{folder}/runs"))
