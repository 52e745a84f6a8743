"""Web archives (WARC): written from a table of pages, read back through a Python data source.

``write_pages`` makes one record per page with Spark's text sink. Pages whose payload another page has
too become revisit records, which hold headers only. The ``warc`` data source plans one partition per group of
files, parses a record's headers first, and reads past the payloads that its predicates rule out.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxrecon.llm.frames import broadcast_if_small, checkpointed

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"
SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, headers map<string,string>, payload binary"
)
# Columns that predicates can be pushed down to, and the headers they come from.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
PARTITION_BYTES = 32 << 20
BATCH_BYTES = 8 << 20


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, in four parts of 40 bits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(page_id.cast("string")), F.lit("")), F.lit(">"))


def page_of(record_id: Column) -> Column:
    """The page id, as text, in a record id that ``write_pages`` made; null for a page without one."""
    return F.url_decode(F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1), F.lit("")))


def write_pages(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    crawled: datetime | None = None,
) -> None:
    """Write a gzipped WARC file per partition of ``pages`` to the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id becomes a response and the
    others revisits of it; equal rows with that id are all responses. Smaller payloads are always responses. A null payload
    is empty, a null URL too, and white space in a URL is escaped. Pages without an id are
    revisits if another page has their payload.
    """
    payload = F.coalesce(pages[payload_col].cast("string"), F.lit(""))
    rows = pages.select(
        pages[id_col].alias("id"),
        F.regexp_replace(F.coalesce(pages[url_col].cast("string"), F.lit("")), r"[\x00-\x20\x7F]+", "%20").alias("url"),
        payload.alias("payload"),
        sha1_base32(payload.cast("binary")).alias("digest"),
    )
    copies = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n"))
    copies = broadcast_if_small(checkpointed(copies.where("n > 1 and original is not null").select("digest", "original")))
    rows = rows.join(copies, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("id")) & (F.octet_length("payload") >= least_bytes)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(END + END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    date = (crawled or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    record = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: "), _urn(F.col("id")),
        F.lit(f"{END}WARC-Date: {date}{END}WARC-Target-URI: "), "url",
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit(f"{END}WARC-Refers-To: "), _urn(F.col("original")), F.lit(f"{END}WARC-Profile: {profile}"))).otherwise(""),
        F.lit(f"{END}Content-Type: application/http; msgtype=response{END}Content-Length: "), F.octet_length("http_block").cast("string"),
        F.lit(END + END), "http_block", F.lit(END + "\r"),  # the sink ends the line
    )
    rows.withColumn("http_block", block).select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def _open(path: str) -> io.BufferedReader:
    from pyarrow import fs

    system, inside = fs.FileSystem.from_uri(path)
    raw = io.BufferedReader(system.open_input_stream(inside, compression=None))
    return io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) if raw.peek(2)[:2] == b"\x1f\x8b" else raw


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found: dict[str, str] = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _skip(stream: io.BufferedReader, size: int) -> None:
    while size > 0 and (got := len(stream.read(min(size, 1 << 20)))):
        size -= got


def records(stream: io.BufferedReader, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[dict]:
    """The records of one archive whose headers have the ``wanted`` values, as rows of SCHEMA.

    A payload is read only for such a record, and only if asked for; otherwise its length comes from its HTTP header.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = _headers(stream)
        left = int(headers["content-length"])
        if any(headers.get(name) not in values for name, values in wanted.items()):
            _skip(stream, left)
            continue
        http: dict[str, str] = {}
        if headers.get("content-type", "").startswith("application/http"):
            start = io.BytesIO()
            while (part := stream.readline(left - start.tell())) not in (b"\r\n", b"\n", b""):
                start.write(part)
            start.write(part)
            left -= start.tell()
            start.seek(0)
            http = _headers(io.BufferedReader(start))
        body = headers["warc-type"] != "revisit"
        payload = stream.read(left) if with_payload and body else None
        if payload is None:
            _skip(stream, left)
        size = len(payload) if payload is not None else left if body else int(http.get("content-length", 0))
        yield {**{column: headers.get(name) for column, name in HEADERS.items()}, "payload_bytes": size, "headers": list(headers.items()), "payload": payload}


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema, self.path = schema, options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        types = options.get("recordtypes")
        self.wanted = {"warc-type": set(types.split(","))} if types else {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality with, or membership in, literal header values; Spark applies the rest."""
        for f in filters:
            name = HEADERS.get(f.attribute[0]) if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        system, folder = fs.FileSystem.from_uri(self.path)
        listed = system.get_file_info(fs.FileSelector(folder)) if system.get_file_info(folder).type == fs.FileType.Directory else [system.get_file_info(folder)]
        base, groups, size = self.path.removesuffix("/"), [[]], 0
        for file in sorted((f for f in listed if f.is_file and not f.base_name.startswith(("_", "."))), key=lambda f: f.path):
            if groups[-1] and size + file.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(base if file.path == folder else f"{base}/{file.base_name}")
            size += file.size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        arrow, rows, size = to_arrow_schema(self.schema), [], 0
        for path in partition.paths:
            with _open(path) as stream:
                for record in records(stream, self.wanted, self.with_payload):
                    rows.append(record)
                    size += 1000 + len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``: one row per record of the archives in a folder.

    Options: ``payload`` ("false" leaves payloads unread), ``recordTypes`` (a comma-separated list). Filters on header
    columns are pushed down, which needs ``spark.sql.python.filterPushdown.enabled``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, {k.lower(): v for k, v in self.options.items()})


def read_warc(spark: SparkSession, path: str, payload: bool = True, record_types: list[str] | None = None) -> DataFrame:
    """The records of the archives in ``path``, with columns as in SCHEMA; turns filter push-down on in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format("warc").option("payload", str(payload).lower())
    return (reader.option("recordTypes", ",".join(record_types)) if record_types else reader).load(path)
