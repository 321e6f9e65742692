"""WARC archives: one gzip stream per file in, one gzip member per record and an offset index out.

Some crawlers compress a whole archive as one stream, which can only be read
from its start.  The normaliser inflates such a stream once, rewrites every
record as a member of its own, and lists where each member lies.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm import block_filter
from barforge.llm.steps import join_group_facts, kept

GZIP = 31  # zlib's window bits for gzip members
BLOCK = 1 << 20
LEVEL = 1
# Records that one task reads back at a time.
RUN = 64
INDEX = "file string, offset long, size long, record_id string, run long"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _record(page) -> bytes:
    """A response with its payload, or a revisit that names the response with the same payload."""
    payload = (page.html or "").encode("utf-8", "surrogatepass")
    revisit = page.refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = " ".join((page.url or "about:blank").split())
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page.page_id}>",
        f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
    ]
    if revisit:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{page.refers_to}>"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def mark_revisits(pages: DataFrame, least: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to``: of pages with equal payloads, all but the smallest id refer to that one.

    Payloads under ``least`` bytes never refer to others.  NULL html counts
    as empty.  A row that repeats a ``page_id`` counts as the same page.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("html", 256)))
    groups = kept(
        rows.where(F.octet_length("html") >= least).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("members")).where("members > 1")
    )
    slim = rows.select("page_id", "digest")
    others = kept(join_group_facts(slim, groups, "digest", "members", max(1, slim.count())).where("page_id != first").select("page_id", "first").distinct())
    # Only pages that may refer to another one are shuffled with their html.
    blocks = block_filter.blocks_for(others.count())
    rows = block_filter.flag_members(rows, "page_id", kept(block_filter.filter_of(others, "page_id", blocks)), blocks, "suspect")
    alone = rows.where("not suspect").withColumn("first", F.lit(None).cast("long"))
    found = alone.unionByName(rows.where("suspect").join(others, "page_id", "left"))
    return found.select("page_id", "url", "html", F.col("first").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as WARC files, each one gzip stream; returns ``file``, one row per archive.

    Every attempt of a task writes a file of its own, and only finished files are returned.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        name, out, packer = f"{root}/whole-{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
        for batch in batches:
            for page in batch.itertuples():
                out = out or store.open_output_stream(name, compression=None)
                out.write(packer.compress(_record(page)))
        if out:
            out.write(packer.flush())
            out.close()
            yield pd.DataFrame({"file": [name]})

    # As text, ids stay exact next to missing ones.
    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    return pages.select(*ids, "url", "html").mapInPandas(write, "file string")


def _records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from an inflated stream, holding one record at a time."""
    data = bytearray()
    need = None
    for chunk in chunks:
        data += chunk
        while True:
            if need is None:
                end = data.find(b"\r\n\r\n")
                if end < 0:
                    break
                head = bytes(data[:end]).lower()
                need = end + 4 + int(head.split(b"\r\ncontent-length:")[1].split(b"\r\n")[0]) + 4
            if len(data) < need:
                break
            yield bytes(data[:need])
            del data[:need]
            need = None
    if data:
        raise ValueError(f"the archive ends inside a record: {len(data)} bytes left")


def _inflate(source) -> Iterator[bytes]:
    """The content of a gzip file, whether it is one member or several."""
    unpacker = None
    while block := source.read(BLOCK):
        while block:
            unpacker = unpacker or zlib.decompressobj(GZIP)
            yield unpacker.decompress(block)
            block = unpacker.unused_data
            if unpacker.eof:
                unpacker = None
    if unpacker:
        raise ValueError("the gzip stream is cut off")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record, and index it.

    Returns ``file, offset, size, record_id, run``; ``run`` numbers stretches
    of neighbouring records.  The same index lies beside each archive as a
    ``.cdx`` text file.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        for batch in batches:
            for source in batch["file"]:
                name, offset, rows = f"{root}/records-{uuid.uuid4().hex}.warc.gz", 0, []
                with store.open_input_stream(source, compression=None) as read, store.open_output_stream(name, compression=None) as out:
                    for record in _records(_inflate(read)):
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        rows.append((name, offset, len(member), _field(record, b"WARC-Record-ID"), len(rows) // RUN))
                        offset += len(member)
                index = pd.DataFrame(rows, columns=["file", "offset", "size", "record_id", "run"])
                with store.open_output_stream(name + ".cdx", compression=None) as out:
                    out.write(index[["record_id", "offset", "size"]].to_csv(sep=" ", index=False, header=False).encode())
                yield index

    return files.mapInPandas(rewrite, INDEX)


def _field(record: bytes, name: bytes) -> str | None:
    head = record[: record.index(b"\r\n\r\n")]
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower():
            return value.strip().decode()
    return None


def _page(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read records through their index: ``page_id, record_type, refers_to, payload_bytes, payload_digest, payload``.

    The digest of a response is computed from the payload read; a revisit
    has no payload and states the size and digest of the response it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = _store(folder)
        for batch in batches:
            for file, wanted in batch.groupby("file", sort=False):
                rows = []
                with store.open_input_file(file) as source:
                    for offset, size in zip(wanted["offset"], wanted["size"], strict=True):
                        record = zlib.decompress(source.read_at(size, offset), GZIP)
                        http, _, payload = record[record.index(b"\r\n\r\n") + 4 : -4].partition(b"\r\n\r\n")
                        kind = _field(record, b"WARC-Type")
                        stated = _field(record, b"WARC-Payload-Digest").removeprefix("sha1:")
                        length = int(http.lower().split(b"content-length:")[1].split(b"\r\n")[0])
                        if kind == "response" and (len(payload), _digest(payload)) != (length, stated):
                            raise ValueError(f"{file} at {offset}: the payload differs from its digest")
                        rows.append((_page(_field(record, b"WARC-Record-ID")), kind, _page(_field(record, b"WARC-Refers-To")), length, stated, payload))
                out = pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return index.mapInPandas(read, schema)
