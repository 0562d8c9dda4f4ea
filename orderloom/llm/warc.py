"""Write pages to WARC archives, and read archives that may contain segmented records."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.functions.rows import exprs
from orderloom.llm import warc_format
from orderloom.llm.cluster import Batches, map_batches, settle, materialize_with_cleanup
from orderloom.llm.documents import with_columns_evaluated_once
from orderloom.llm.warc_format import Record
from orderloom.operators.joins import INPUT_PARTITION_ID, Lookup, look_up
from orderloom.storage import files

PAGE_ID_FIELD = "Page-ID"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\s\x00-\x1f]")
_BYTES_PER_BATCH = 4 * 2**20

_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "head": pa.string(),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "segments": pa.int32(),
        "problem": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    # Blocks above this size are split across continuation records.
    segment_bytes: int = 8192
    chunk_bytes: int = 2048
    # Payloads below this size are stored in full instead of being deduplicated as revisits.
    min_revisit_bytes: int = 100
    gzip_level: int = 3


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among duplicate payloads, the
    row with the smallest id becomes a response and the rest become revisits. Null ids sort last and
    ties are broken by record id. Exact duplicate rows are all written, as identical records. A null URL
    becomes `about:blank`, and whitespace in URLs is percent-encoded. Other columns are ignored, and
    empty input produces no records.
    """
    spark = pages.sparkSession
    payload_expr = "binary(coalesce(html, '')) AS payload"
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", payload_expr
    )
    captures = captures.selectExpr("*", "sha2(payload, 256) AS digest")
    captures = captures.selectExpr(
        "*", "md5(to_json(struct(page_id, url, digest))) AS capture"
    )
    revisits = materialize_with_cleanup(spark, lambda: _find_revisits(captures, layout))
    serialize = partial(
        _serialize_batches,
        date=f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        layout=layout,
    )
    members = map_batches(
        captures.join(revisits, "capture", "left"),
        serialize,
        from_arrow_schema(_MEMBER_SCHEMA),
    )
    # Spark's text writer supports any file system and discards the output of failed tasks. It appends
    # a line separator to each value, which here supplies the last byte of every gzip member.
    members.selectExpr("string(member)").write.text(output_dir, lineSep="\0")
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            files.rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files into one row per record, reassembling segments.

    Columns: `record_id`, `record_type`, `url`, `refers_to`, all `fields` keyed by lower-cased name, the
    number of `segments`, the `payload` without HTTP headers or chunked encoding, and `problem`. Corrupt
    records are kept, with `problem` set and a null payload. Segments may be spread across files in any
    order. Duplicate segments are deduplicated, but a record stored twice is returned twice.

    Only segments are shuffled, at the cost of reading the files twice. Each task holds one compressed
    file in memory at a time, and each group holds one record.
    """
    archives = (
        spark.read.format("binaryFile")
        .load(input_dir, pathGlobFilter="*.{warc,warc.gz}")
        .select("content")
    )
    unsegmented = map_batches(
        archives, _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = map_batches(archives, _read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    reassembled = map_batches(
        reassemble_segments(segments),
        _decode_reassembled,
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return unsegmented.unionByName(reassembled).selectExpr(
        "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id']) AS record_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS url",
        "fields['warc-refers-to'] AS refers_to",
        "fields",
        "segments",
        "payload",
        "problem",
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by `origin`, collect their blocks in `number` order and validate the sequence and `total` length."""
    grouped = segments.groupBy("origin").agg(
        *exprs(
            "sort_array(collect_set(struct(number, total, head, block))) AS parts",
            "count_if(number = 1) AS copies",
        )
    )
    problem_expr = """CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
        WHEN NOT parts.number <=> sequence(1L, size(parts)) OR element_at(parts, -1).total IS NULL
            THEN 'missing_segment'
        WHEN aggregate(parts.block, 0L, (sum, block) -> sum + length(block)) <> element_at(parts, -1).total
            THEN 'wrong_total_length' END"""
    validated = with_columns_evaluated_once(grouped, problem=problem_expr)
    exploded = validated.selectExpr("*", "explode(sequence(1L, greatest(copies, 1)))")
    return exploded.selectExpr(
        "parts[0].head AS head", "parts.block AS blocks", "problem"
    )


def _find_revisits(captures: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Map each capture with a duplicate payload to the capture that stores it. Shuffles digests, not payloads."""
    candidates = captures.where(f"length(payload) >= {layout.min_revisit_bytes}")
    candidates = settle(candidates.select("page_id", "capture", "digest"))
    groups = candidates.groupBy("digest").agg(
        *exprs(
            "min(struct(page_id IS NULL, page_id, capture)).capture AS stored_by",
            "count(*) AS copies",
        )
    )
    duplicates = look_up(
        candidates,
        Lookup(groups.where("copies > 1"), ["digest"]),
        spread_by=["capture", INPUT_PARTITION_ID],
    )
    return (
        duplicates.where("capture <> stored_by")
        .select("capture", "stored_by")
        .distinct()
    )


def _record_id(capture: str, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.UUID(capture), str(segment)).urn}>"


def _serialize_capture(row: dict, date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    url = _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), row["url"] or "about:blank")
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "revisit" if row["stored_by"] else "response",
        "WARC-Record-ID": _record_id(row["capture"]),
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: row["page_id"],
    }
    if row["stored_by"]:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(row["stored_by"]),
        }
        yield warc_format.serialize_record(fields | revisit_fields, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + warc_format.chunked(row["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    yield warc_format.serialize_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > size else None}, block[:size]
    )
    for segment_number, start in enumerate(range(size, len(block), size), start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(row["capture"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield warc_format.serialize_record(
            continuation_fields, block[start : start + size]
        )


def _serialize_batches(batches: Batches, date: str, layout: ArchiveLayout) -> Batches:
    def compress_record(record: bytes) -> tuple[bytes]:
        compressed = gzip.compress(record, layout.gzip_level, mtime=0)
        # The writer's NUL separator replaces the last byte, the high byte of the record's size.
        # If that byte is nonzero, append an empty gzip member first.
        return (
            (
                compressed + gzip.compress(b"", mtime=0)
                if compressed[-1]
                else compressed
            )[:-1],
        )

    return _to_batches(
        (
            compress_record(record)
            for row in _rows(batches)
            for record in _serialize_capture(row, date, layout)
        ),
        _MEMBER_SCHEMA,
    )


def _segment_origin_id(fields: dict[str, str], record: Record) -> str | None:
    """Return a segment's origin record id, or None if the record is unsegmented or corrupt."""
    if "warc-segment-number" not in fields or record.problem:
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _stored(batches: Batches) -> Iterator[tuple[dict[str, str], Record]]:
    return (
        entry
        for row in _rows(batches)
        for entry in warc_format.read_records(row["content"])
    )


def _read_unsegmented_records(batches: Batches) -> Batches:
    decoded = (
        _decode_record(fields, record, 1)
        for fields, record in _stored(batches)
        if not _segment_origin_id(fields, record)
    )
    return _to_batches(decoded, _RECORD_SCHEMA)


def _read_segments(batches: Batches) -> Batches:
    def parse_segment(fields: dict[str, str], record: Record) -> tuple:
        segment_number = warc_format.parse_non_negative_int(
            fields["warc-segment-number"]
        )
        total_length = warc_format.parse_non_negative_int(
            fields.get("warc-segment-total-length")
        )
        return (
            _segment_origin_id(fields, record),
            segment_number,
            total_length,
            record.head,
            record.block,
        )

    return _to_batches(
        (
            parse_segment(*entry)
            for entry in _stored(batches)
            if _segment_origin_id(*entry)
        ),
        _SEGMENT_SCHEMA,
    )


def _decode_reassembled(batches: Batches) -> Batches:
    def decode_row(head: str, blocks: list[bytes], problem: str | None) -> tuple:
        return _decode_record(
            warc_format.parse_fields(head),
            Record(head, b"".join(blocks), problem),
            len(blocks),
        )

    return _to_batches((decode_row(**row) for row in _rows(batches)), _RECORD_SCHEMA)


def _decode_record(fields: dict[str, str], record: Record, num_segments: int) -> tuple:
    payload, problem = (
        (None, record.problem) if record.problem else (record.block, None)
    )
    if not problem and fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        payload, problem = warc_format.extract_http_payload(record.block)
    return list(fields.items()), num_segments, problem, payload


def _rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as Python dicts, converting one at a time because each may be large."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield {
                name: value.as_py() for name, value in zip(batch.schema.names, values)
            }


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into batches of a few megabytes, estimating each row's size from its last (binary) value."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"") + 1024
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
