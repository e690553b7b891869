"""Web pages as WARC files, found again by URL through a two-level index.

`write_archive` writes a record for each page into compressed WARC files and then sorts the records' index
lines by a key that begins with the reversed host, so that pages of a site lie together. The lines
go into compressed blocks; a sparse directory holds the first key of each block. To find a URL,
binary search picks its blocks from the directory and its lines from a block, and only the bytes of
its records are read.

In a folder: `archive/*.warc.gz`, `index/*.cdxj.gz` and `directory`, a Parquet table. Files have names
of their own, and the directory names only those of finished tasks; others are of no account.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridelake.llm.links import saved
from ridelake.llm.parcels import shuffle_partitions
from ridelake.sources.fs import LakeFileSystem
from ridelake.sources.inventory import _arrow_location

#: Captures in a block of the index.
BLOCK_CAPTURES = 3000

#: Bytes of payloads that a reading task hands on at a time.
READ_BYTES = 16_000_000

# The profile by which a revisit record says that it repeats an earlier payload (WARC 1.1).
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE = "key string, id bigint, line string"
_BLOCK = "first_key string, file string, offset bigint, length bigint"
_CAPTURE = "id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def clean_url(url: Column) -> Column:
    """The URL as browsers read it: without white space around it, line ends, tabs and other control
    characters, and with %20 for a space inside it."""
    plain = F.trim(F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x1F\x7F]+", ""))
    return F.replace(plain, F.lit(" "), F.lit("%20"))


def url_key(url: Column) -> Column:
    """What a URL is sorted by: `com,example,www)/path?query` for `http://www.example.com/path?query#part`.

    Scheme, user and fragment play no part, and the host is read in lower case. Text that is no such URL is
    its own key; null is the empty one.
    """
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]*)?([^#]*)"
    url = clean_url(url)
    host, port, rest = (F.regexp_extract(url, pattern, i) for i in (1, 2, 3))
    reverse = F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")
    return F.when(url.rlike(pattern), F.concat(reverse, port, F.lit(")"), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))).otherwise(url)


def _record(row: dict, date: str) -> bytes:
    """A WARC record: a response with its payload, or a revisit with the head of the response it had."""
    payload, first = row["payload"], row["first"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if row["revisit"] else head + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Target-URI": row["url"] or None,
        "WARC-Date": date,
        "WARC-Record-ID": name(row["id"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Refers-To": name(first) if row["revisit"] else None,
        "WARC-Profile": _SAME_PAYLOAD if row["revisit"] else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{k}: {v}\r\n" for k, v in fields.items() if v is not None]
    return b"".join(["WARC/1.1\r\n".encode(), *(line.encode() for line in lines), b"\r\n", block, b"\r\n\r\n"])


def _archiver(root: str, date: str, locate: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    stamp = re.sub("[^0-9]", "", date)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a task's captures into an archive file; return their index lines."""
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        fs, path = locate(root, {})
        fs.create_dir(f"{path}/archive", recursive=True)
        with fs.open_output_stream(f"{path}/archive/{name}", compression=None) as file:
            for batch in batches:
                lines = []
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    data = gzip.compress(_record(row, date), 6, mtime=0)
                    file.write(data)
                    found = json.dumps({"url": row["url"], "filename": name, "offset": at, "length": len(data)}, ensure_ascii=False)
                    lines.append(f"{row['key']} {stamp} {found}\n")
                    at += len(data)
                yield pa.RecordBatch.from_arrays([batch["key"], batch["id"], pa.array(lines, pa.string())], ["key", "id", "line"])

    return archive


def _indexer(root: str, size: int, locate: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a task's lines, in order, into blocks of an index file; return the blocks."""
        name, at, blocks, lines = f"{uuid.uuid4().hex}.cdxj.gz", 0, [], []
        fs, path = locate(root, {})
        fs.create_dir(f"{path}/index", recursive=True)
        rows = (row for batch in batches for row in zip(batch["key"].to_pylist(), batch["line"].to_pylist(), strict=True))
        with fs.open_output_stream(f"{path}/index/{name}", compression=None) as file:
            while lines := list(islice(rows, size)):
                data = gzip.compress("".join(line for _, line in lines).encode(), mtime=0)
                file.write(data)
                blocks.append({"first_key": lines[0][0], "file": name, "offset": at, "length": len(data)})
                at += len(data)
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)

    return index


def write_archive(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0, date: datetime | None = None) -> None:
    """Write a record for every page into a new archive at `folder`, which every executor must reach.

    Of pages with equal payloads of at least `least_bytes`, the one with the smallest id is a response with
    the payload; the others are revisits, which refer to it. Shorter payloads are always written out.
    A null payload is an empty one. A page without an id revisits one that has an id; rows that
    repeat the smallest id are responses too. All records carry `date`, by default the time now.
    """
    content = F.coalesce(F.col(f"`{payload}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id}`").cast("bigint").alias("id"), clean_url(F.col(f"`{url}`")).alias("url"), url_key(F.col(f"`{url}`")).alias("key"), F.sha1(content).alias("digest"), content.alias("payload"))
    long = F.octet_length("payload") >= least_bytes
    # Stored, so that Spark can split a payload with very many copies in the join.
    repeated = saved(rows.where(long).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n"))
    revisit = F.col("first").isNotNull() & long & F.coalesce(F.col("id") > F.col("first"), F.lit(True))
    captures = rows.join(repeated, "digest", "left").withColumn("revisit", revisit)
    root, locate = LakeFileSystem(pages.sparkSession).qualify(folder.rstrip("/")), _arrow_location()
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = saved(captures.mapInArrow(_archiver(root, stamp, locate), _LINE))
    in_order = lines.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    in_order.mapInArrow(_indexer(root, BLOCK_CAPTURES, locate), _BLOCK).write.parquet(f"{root}/directory")


def _parsed(data: bytes) -> dict:
    """A record's capture, with its payload if it has one."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    found = {"id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To"))}
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if found["record_type"] == "revisit":
        length = re.search(rb"Content-Length: (\d+)", http)[1]
        return {**found, "payload_digest": digest, "payload_bytes": int(length), "payload": None}
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {**found, "payload_digest": digest, "payload_bytes": len(payload), "payload": payload}


def _finder(root: str, locate: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The index blocks that may hold each key, by binary search in the directory."""
        import pyarrow.parquet as pq

        fs, path = locate(f"{root}/directory", {})
        directory = pq.read_table(path, filesystem=fs).sort_by("first_key")
        firsts = [k.encode() for k in directory["first_key"].to_pylist()]
        for batch in batches:
            keys, rows = [], []
            for key in batch["key"].to_pylist():
                # The last block that begins before the key may end with it; all that begin with it do hold it.
                blocks = range(max(0, bisect_left(firsts, key.encode()) - 1), bisect_right(firsts, key.encode()))
                rows += blocks
                keys += [key] * len(blocks)
            found = directory.select(["file", "offset", "length"]).take(pa.array(rows, pa.int64())).append_column("key", pa.array(keys, pa.string()))
            yield from found.to_batches()

    return find


def _reader(root: str, locate: Callable, payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    number, text = pa.int64(), pa.string()
    schema = pa.schema({"id": number, "url": text, "record_type": text, "refers_to": number, "payload_digest": text, "payload_bytes": number, "payload": pa.binary()})

    def wanted(fs: pafs.FileSystem, path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Where the captures of each block's keys lie, found by binary search in the block."""
        for batch in batches:
            for (file, offset, length), rows in groupby(batch.to_pylist(), itemgetter("file", "offset", "length")):
                with fs.open_input_file(f"{path}/index/{file}") as index:
                    index.seek(offset)
                    lines = gzip.decompress(index.read(length)).splitlines()
                keys = [line.split(b" ", 1)[0] for line in lines]
                found = (line for row in rows for line in lines[bisect_left(keys, row["key"].encode()) : bisect_right(keys, row["key"].encode())])
                yield from sorted((json.loads(line.split(b" ", 2)[2]) for line in found), key=itemgetter("filename", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The captures of keys, each by a range read."""
        fs, path = locate(root, {})
        found, size = [], 0
        for name, places in groupby(wanted(fs, path, batches), itemgetter("filename")):
            with fs.open_input_file(f"{path}/archive/{name}") as archive:
                for place in places:
                    archive.seek(place["offset"])
                    capture = _parsed(archive.read(place["length"]))
                    size += len(capture["payload"] or b"") if payloads else 100
                    found.append(capture if payloads else {**capture, "payload": None})
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    return read


def read_captures(spark: SparkSession, folder: str, urls: DataFrame, payloads: bool = True) -> DataFrame:
    """Every capture of the URLs in the only column of `urls`, from the archive at `folder`.

    Returns `id`, `url` (null if the page had none), `record_type` (response or revisit), `refers_to`
    (the response a revisit repeats), and `payload_digest` (SHA-1 in base32), `payload_bytes` and
    `payload` of the full payload; `payload` itself is null for revisits and without `payloads`. URLs
    are the same if their keys are (see `url_key`); a repeated one counts once, one without captures gives
    no row. A damaged payload fails the read.

    A URL with very many captures lies in many blocks of the index, which are read by as many tasks.
    """
    root, locate = LakeFileSystem(spark).qualify(folder.rstrip("/")), _arrow_location()
    keys = urls.select(url_key(F.col(f"`{urls.columns[0]}`")).alias("key")).distinct()
    blocks = keys.mapInArrow(_finder(root, locate), "file string, offset bigint, length bigint, key string")
    # A few bytes of a key stand for many of its pages, so the number of tasks is not left to the size of the keys.
    in_order = blocks.repartition(shuffle_partitions(blocks), "file", "offset").sortWithinPartitions("file", "offset", "key")
    return in_order.mapInArrow(_reader(root, locate, payloads), _CAPTURE)
