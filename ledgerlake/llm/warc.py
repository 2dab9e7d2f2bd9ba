"""WARC archives of payloads, written and read piece by piece.

A payload of more than one piece is written as HTTP chunks: rows of record and
chunk number, each with one piece of it.  Spark's text writer joins the rows with
the line break that ends every HTTP chunk and header, so no task puts a whole
record together.  Reading follows the lines of an archive in order and carries
each payload's digest from piece to piece.

Of records with equal payloads one is a response with the payload; the others
revisit it and have headers only.  An archive is one gzip stream, which one task
reads from start to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
PIECE_BYTES = 16 * 1024
LEAST_REVISITED = 1000
RECORD_PREFIX = "urn:record:"
RECORD = (
    "record_id string, url string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, intact boolean"
)
CHUNK = "record_id string, chunk long, data binary, payload_bytes long, payload_digest string"


def _lines(*parts: Column | str) -> Column:
    """Header lines, each a text with columns in it; NULL ones are left out."""
    return F.concat_ws(LINE, *[F.lit(part) if isinstance(part, str) else part for part in parts])


def _field(name: str, *value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), *[F.lit(part) if isinstance(part, str) else part for part in value])


def _record_name(record_id: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_PREFIX}"), F.coalesce(F.url_encode(record_id.cast("string")), F.lit("")), F.lit(">"))


def repeated_payloads(payloads: DataFrame, least_bytes: int) -> DataFrame:
    """(digest, original): of payloads that occur more than once, the greatest id."""
    long_enough = payloads.where(F.octet_length("payload") >= least_bytes)
    groups = long_enough.groupBy(F.sha1("payload").alias("digest")).agg(F.max("id").alias("original"), F.count("*").alias("n"))
    return groups.where("n > 1").select("digest", "original")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    content_type: str = "text/html; charset=utf-8",
    least_revisited: int = LEAST_REVISITED,
    piece_bytes: int = PIECE_BYTES,
) -> None:
    """Write one record for each row to ``folder``/records.

    A missing payload is empty, a missing url or id is left out of the headers, and
    control characters are dropped from urls.  Payloads of at least
    ``least_revisited`` bytes are stored once, with the greatest id that has them;
    rows that repeat that id are responses too.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    given = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    # A stored table has a known size, so Spark broadcasts it only while it is small.
    repeated_payloads(given, least_revisited).write.parquet(f"{folder}/repeated")
    repeated = pages.sparkSession.read.parquet(f"{folder}/repeated")
    size = F.octet_length("payload")
    records = (
        given.withColumn("digest", F.sha1("payload"))
        .join(repeated, "digest", "left")
        .withColumn("revisits", F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original")))
        .withColumn("pieces", F.when(F.col("revisits") | (size <= piece_bytes), 0).otherwise(F.ceil(size / piece_bytes)))
        # Number 0 holds the headers; a payload in pieces ends with a number more.
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.when(F.col("pieces") > 0, F.col("pieces") + 1).otherwise(0))))
    )
    lines = records.select(_row(content_type, piece_bytes).alias("value"))
    # A limit of rows for each file could part a record.
    lines.write.options(lineSep=LINE, compression="gzip", maxRecordsPerFile=0).text(f"{folder}/records")


def _row(content_type: str, piece_bytes: int) -> Column:
    """The text of a record's row, without the line break after it."""
    size, pieces, number = F.octet_length("payload"), F.col("pieces"), F.col("number")
    in_pieces = pieces > 0
    last_size = size - (pieces - 1) * piece_bytes

    def framed(length: Column) -> Column:
        return F.length(F.hex(length)) + length + 2 * len(LINE)

    http = _lines(
        "HTTP/1.1 200 OK",
        f"Content-Type: {content_type}",
        F.when(in_pieces, "Transfer-Encoding: chunked").otherwise(_field("Content-Length", size.cast("string"))),
        "",
    )
    body_size = F.when(in_pieces, (pieces - 1) * framed(F.lit(piece_bytes)) + framed(last_size) + len("0" + 2 * LINE))
    block_size = F.octet_length(http) + len(LINE) + body_size.when(F.col("revisits"), 0).otherwise(size)
    head = _lines(
        "WARC/1.1",
        F.when(F.col("revisits"), "WARC-Type: revisit").otherwise("WARC-Type: response"),
        _field("WARC-Record-ID", _record_name(F.col("id"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.regexp_replace("url", r"\p{Cntrl}", "")),
        _field("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(F.col("revisits"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(F.col("revisits"), _field("WARC-Refers-To", _record_name(F.col("original")))),
        "Content-Type: application/http; msgtype=response",
        _field("Content-Length", block_size.cast("string")),
        "",
        http,
    )
    piece = F.substring("payload", (number - 1) * piece_bytes + 1, F.lit(piece_bytes))
    return (
        F.when(in_pieces & (number == 0), head)
        .when(in_pieces & (number <= pieces), F.concat(F.hex(F.octet_length(piece)), F.lit(LINE), piece.cast("string")))
        .when(in_pieces, F.lit("0" + 3 * LINE))
        .when(F.col("revisits"), F.concat(head, F.lit(2 * LINE)))
        .otherwise(F.concat(head, F.lit(LINE), F.col("payload").cast("string"), F.lit(LINE)))
    )


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line after them."""
    fields = {}
    for line in iter(lambda: next(lines), b""):
        name, _, value = line.partition(b":")
        fields[name.decode("latin-1").lower()] = value.strip().decode("utf-8", "replace")
    return fields


def _taken(lines: Iterator[bytes], size: int) -> Iterator[bytes]:
    """The next ``size`` bytes in pieces; the line break after them goes too."""
    while size > 0:
        line = next(lines)
        yield line[:size]
        if len(line) >= size:
            return
        yield LINE.encode()
        size -= len(line) + len(LINE)
    next(lines)


def _body(lines: Iterator[bytes], http: dict[str, str]) -> Iterator[bytes]:
    if http.get("transfer-encoding", "").lower() != "chunked":
        yield from _taken(lines, int(http.get("content-length", 0)))
        return
    while size := int(next(lines).partition(b";")[0], 16):
        yield from _taken(lines, size)
    next(lines)


def _record_id(name: str) -> str | None:
    from urllib.parse import unquote_plus

    return unquote_plus(name.strip("<>").removeprefix(RECORD_PREFIX)) or None


def _responses(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], dict[str, str], Iterator[bytes]]]:
    """(WARC fields, HTTP fields, payload in pieces) of the responses and revisits."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        warc = _fields(lines)
        if warc["warc-type"] in ("response", "revisit"):
            next(lines)
            http = _fields(lines)
            payload = _body(lines, http) if warc["warc-type"] == "response" else iter(())
            yield warc, http, payload
            for _ in payload:  # what the caller left
                pass
        else:
            for _ in _taken(lines, int(warc["content-length"])):
                pass


def _record_rows(lines: Iterator[bytes]) -> Iterator[tuple]:
    for warc, http, payload in _responses(lines):
        declared = warc.get("warc-payload-digest", "").removeprefix("sha1:")
        size, digest = int(http.get("content-length", 0)), declared
        if warc["warc-type"] == "response":
            size, state = 0, hashlib.sha1()
            for piece in payload:
                size += len(piece)
                state.update(piece)
            digest = state.hexdigest()
        refers_to = warc.get("warc-refers-to")
        yield (
            _record_id(warc["warc-record-id"]),
            warc.get("warc-target-uri"),
            warc["warc-type"],
            refers_to and _record_id(refers_to),
            size,
            digest,
            digest == declared,
        )


def _chunk_rows(lines: Iterator[bytes]) -> Iterator[tuple]:
    for warc, _, payload in _responses(lines):
        if warc["warc-type"] == "revisit":
            continue
        name, number, size, state, held = _record_id(warc["warc-record-id"]), 0, 0, hashlib.sha1(), bytearray()
        for piece in chain(payload, [None]):
            held += piece or b""
            if len(held) >= PIECE_BYTES or piece is None and (held or not number):
                size += len(held)
                state.update(held)
                yield name, number, bytes(held), size, state.hexdigest()
                number += 1
                held.clear()


def _read(spark: SparkSession, folder: str, rows, schema: str, rows_at_once: int) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), types)], names)

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, found = chain.from_iterable(b.column(0).to_pylist() for b in batches), []
        for row in rows(lines):
            found.append(row)
            if len(found) == rows_at_once:
                yield batch(found)
                found = []
        if found:
            yield batch(found)

    lines = spark.read.option("lineSep", LINE).text(f"{folder}/records").select(F.col("value").cast("binary"))
    return lines.mapInArrow(parsed, schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each response and revisit in the archives, without the payload.

    Size and digest of a response are those of the payload as read, and ``intact``
    tells whether that is the digest in its headers.  A revisit has those of the
    payload that it stands for.
    """
    return _read(spark, folder, _record_rows, RECORD, 2000)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The payloads of the responses in numbered pieces.

    Size and digest run from the first piece to the row's own, so those of the last
    one are the payload's.  An empty payload has one empty piece.
    """
    return _read(spark, folder, _chunk_rows, CHUNK, 256)
