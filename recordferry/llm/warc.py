"""Write WARC archives, make whole-file gzip archives splittable, and read records by offset.

An archive compressed as a single gzip stream must be read sequentially by one task. ``normalise_archives``
decompresses each such file once, rewrites every record as a separate gzip member and writes a sidecar index
of their offsets. ``read_archives`` then parallelises over index entries, regardless of file size.

Tasks access the files directly through Arrow's file systems and hold one record in memory at a time.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordferry.llm import warc_records as records
from recordferry.llm.arrays import SLICE_BYTES, text_slices
from recordferry.llm.parcels import save_and_clean_shuffle
from recordferry.operators.bloom import build_bloom_filter
from recordferry.operators.frames import is_broadcastable
from recordferry.operators.skew import salted_join
from recordferry.sources.files import new_file, create_folder, open_file, qualify_path
from recordferry.workspace import materialize_with_metric, save

ARCHIVE_BYTES = 2**30
CORRUPTION_ERRORS = (
    records.CorruptArchiveError,
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
)
# The standard WARC profile for revisits detected by an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Map output columns to their WARC header fields.
INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
RECORD_FIELDS = INDEXED_FIELDS | {"date": "warc-date", "refers_to_id": "warc-refers-to"}

INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
WRITE_RESULT_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
NORMALISE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*RECORD_FIELDS, "page_id", "payload_digest"], pa.string())
    | {"payload": pa.binary()}
)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for revisits, the id of the ``original`` page with that payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # A struct join key is null-safe in its fields, so pages with a null id still match.
    join_key = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.sha1(payload).alias("digest"),
    ).alias("key")
    keyed = pages.select(
        join_key, F.make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    digests = save(
        keyed.where(F.length("payload") >= min_revisit_bytes).select("key.*").distinct()
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = salted_join(
        digests, groups.where("pages > 1"), ["digest"], "inner", ["page_id"]
    )
    revisits = duplicates.where("page_id IS DISTINCT FROM original").selectExpr(
        "(page_id, digest) AS key", "original"
    )
    revisits, count = materialize_with_metric(save, revisits, F.count("*"))
    if is_broadcastable(revisits):
        joined = keyed.join(revisits, "key", "left")
    else:
        # Apply a Bloom filter so that only candidate revisits are shuffled.
        is_candidate = build_bloom_filter(revisits.select("key.page_id"), count)
        keyed = keyed.withColumn("page_id", F.col("key.page_id"))
        joined = (
            keyed.where(is_candidate)
            .join(revisits, "key", "left")
            .unionByName(keyed.where(~is_candidate), True)
        )
    return joined.select("key.page_id", "url", "payload", "original")


def _serialise_page(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    digest = records.payload_digest(payload)

    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page} {digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return records.serialise(fields, HTTP_HEADER_TEMPLATE % len(payload) + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
    }
    return records.serialise(fields, HTTP_HEADER_TEMPLATE % len(payload))


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in text_slices(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    for file_index, first_page in enumerate(pages):
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
        count = 0
        with new_file(path) as file, gzip.GzipFile(
            "", "wb", zlib.Z_BEST_SPEED, file, mtime=0
        ) as stream:
            for page in chain([first_page], pages):
                stream.write(_serialise_page(**page, date=date))
                count += 1
                if file.tell() >= archive_bytes:
                    break
        yield pa.record_batch([[path], [count]], WRITE_RESULT_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Returns each file's ``path`` and number of ``records``. Each file is a single gzip stream of up to about
    ``archive_bytes``. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    is written as the response and the others as revisits without a payload.

    Null html is treated as empty, a null or empty url becomes ``about:blank``, and null ids sort first.
    Spaces, control and non-ASCII characters in a url are percent-encoded. Rows with the same id and payload each
    get a record, with the same record id. Payloads are never truncated, other columns are ignored, and empty
    input produces an empty folder.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write,
        folder=create_folder(pages.sparkSession, folder),
        date=date,
        archive_bytes=archive_bytes,
    )
    return save_and_clean_shuffle(
        _mark_revisits(pages, min_revisit_bytes).mapInArrow(
            write, from_arrow_schema(WRITE_RESULT_SCHEMA)
        )
    )


def _write_members(
    warc_records: Iterable[records.Record], folder: str, name: str, level: int
) -> int:
    count = 0
    # The index is committed last, so it never references a missing archive.
    with new_file(f"{folder}/{name}.idx") as index, new_file(
        f"{folder}/{name}"
    ) as archive:
        for count, record in enumerate(warc_records, 1):
            member = zlib.compress(
                record.head + record.block + records.BLANK_LINE,
                level,
                records.GZIP_MEMBER,
            )
            entry = {"archive": name, "offset": archive.tell(), "length": len(member)}
            entry |= {
                column: record.fields.get(field)
                for column, field in INDEXED_FIELDS.items()
            }
            archive.write(member)
            index.write(f"{json.dumps(entry)}\n".encode())
    return count


def _recover_records(file: pa.NativeFile) -> Iterator[records.Record]:
    """Yield the complete records in valid gzip members, resuming at the next line after malformed data."""
    for byte_range in records.find_valid_member_ranges(file):
        stream = gzip.GzipFile(
            mode="rb", fileobj=file.get_stream(byte_range.start, len(byte_range))
        )
        while True:
            try:
                yield from records.read_records(stream)
                break
            except records.CorruptArchiveError:
                continue
            except CORRUPTION_ERRORS:
                break


def _normalise_file(source: str, folder: str, level: int) -> dict:
    """Normalise one archive, decompressing it only once if it is valid.

    On corruption, discard the partial output and restart in recovery mode, because a gzip checksum follows its data.
    """
    stem = re.sub(r"(\.warc)?(\.gz)?$", "", source.rpartition("/")[2])
    name = f"{xxhash.xxh3_64_hexdigest(source.encode())}-{stem}.warc.gz"
    error_message = None
    with open_file(source) as file:
        try:
            count = _write_members(
                records.read_records(gzip.GzipFile(mode="rb", fileobj=file)),
                folder,
                name,
                level,
            )
        except CORRUPTION_ERRORS as error:
            count, error_message = _write_members(
                _recover_records(file), folder, name, level
            ), str(error)
    return {
        "source": source,
        "path": f"{folder}/{name}",
        "records": count,
        "damage": error_message,
    }


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the gzip archive at each ``path`` to a new folder, with one member per record and a sidecar index.

    Headers and blocks are preserved byte for byte. The sidecar ``<archive>.idx`` has one JSON line per record.
    Returns each ``source`` with its new ``path`` and number of ``records``. Multi-member sources are supported.
    For a corrupt source, ``damage`` holds the first error. All records in a member that fails its checksum are
    dropped, even if that member is the whole file. Every other complete record is kept, including those in a
    truncated file. There is no limit on header length.

    Null paths are skipped, duplicate paths are read once, and an empty file has no records.
    """
    folder = create_folder(archives.sparkSession, folder)
    sources, count = materialize_with_metric(
        save, archives.select("path").dropna().distinct(), F.count("*")
    )

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalise_file(source, folder, level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, NORMALISE_RESULT_SCHEMA)

    return save(
        sources.repartition(max(count, 1)).mapInArrow(
            normalise, from_arrow_schema(NORMALISE_RESULT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes with full ``archive`` paths. Filter the result to skip records."""
    index = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter="*.idx", mode="FAILFAST"
    )
    return index.withColumn(
        "archive", F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "archive")
    )


def _read_members(entries: pa.RecordBatch) -> Iterator[records.Record]:
    for archive, group in groupby(
        entries.to_pylist(), key=lambda entry: entry["archive"]
    ):
        with io.BufferedReader(open_file(archive), records.BUFFER_BYTES) as file:
            for entry in group:
                file.seek(entry["offset"])
                yield from records.read_records(
                    io.BytesIO(
                        zlib.decompress(file.read(entry["length"]), records.GZIP_MEMBER)
                    )
                )


def _read_indexed_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in chain.from_iterable(map(_read_members, batches)):
        row = {
            column: record.fields.get(field) for column, field in RECORD_FIELDS.items()
        }
        payload = record.payload
        row |= {
            "page_id": record.fields.get("page-id"),
            "payload_digest": records.payload_digest(payload),
        }
        rows.append(row | {"payload": payload})
        buffered_bytes += len(record.head) + len(payload)
        if buffered_bytes >= 4 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` entries, each with its stored ``payload`` and payload digest."""
    warc_records = index.select("archive", "offset", "length").mapInArrow(
        _read_indexed_records, from_arrow_schema(RECORD_SCHEMA)
    )
    return warc_records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(warc_records: DataFrame) -> DataFrame:
    """Return metadata for the records from ``read_archives``, with revisits resolved and payloads dropped.

    A revisit takes ``payload_bytes`` and ``payload_digest`` from the response it references, and ``refers_to`` is
    that response's page id. All three are null if the response is missing from the input.
    """
    metadata = save(
        warc_records.withColumn(
            "payload_bytes", F.length("payload").cast("bigint")
        ).drop("payload")
    )
    payload_info = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    responses = metadata.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to_id")
    )
    joined = salted_join(
        metadata,
        responses.agg(F.max(payload_info).alias("response")),
        ["refers_to_id"],
        "left",
        ["record_id"],
    )
    default_info = payload_info.withField("refers_to", F.lit(None).cast("bigint"))
    resolved = joined.withColumn(
        "facts",
        F.when(F.col("record_type") == "revisit", F.col("response")).otherwise(
            default_info
        ),
    )
    return resolved.select(
        "page_id", "url", "date", "record_id", "record_type", "facts.*"
    )
