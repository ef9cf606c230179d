"""WARC archive tests. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
from collections import defaultdict
from pathlib import Path

import pytest

from recordferry.llm import queries, warc
from recordferry.operators.frames import create_local_dataframe
from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, count_shuffled_rows


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def round_trip(pages_df, folder, **options):
    archives_df = warc.write_archives(pages_df, str(folder / "whole files"), **options)
    assert (
        warc.normalise_archives(archives_df, str(folder / "members"))
        .filter("damage IS NOT NULL")
        .isEmpty()
    )
    return warc.read_archives(
        warc.read_index(pages_df.sparkSession, str(folder / "members"))
    )


def brute_force(rows, min_revisit_bytes=0):
    page_ids_by_payload = defaultdict(list)
    for page_id, _, html in rows:
        page_ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in page_ids_by_payload.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        canonical_id = max(set(ids) - {None}, default=None)
        for page_id in ids:
            is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
            yield page_id, len(payload), digest, *(
                ("revisit", canonical_id) if is_revisit else ("response", None)
            )


def resource(number):
    block = generate_text(number, 2000).encode()
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <id:{number}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_round_trip_preserves_edge_case_and_skewed_pages(
    spark, large_inputs, tmp_path, min_revisit_bytes
):
    injected_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(n, f"http://example.org/{n}", "<p>hot</p>") for n in range(10, 200)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "http://example.org/é \r\nPage-ID: 9", injected_record),
        (None, "u", injected_record),
    ]
    rows += [
        (4, "u", generate_text(0, 500_000)),
        rows[0],
        rows[189],
        (3, "u", "same id"),
    ]
    pages_df = with_conflicting_columns(make_pages_df(spark, rows))
    records_df = round_trip(
        pages_df, tmp_path, min_revisit_bytes=min_revisit_bytes, archive_bytes=10_000
    )
    resolved_df = warc.resolve_revisits(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_rows(resolved_df, brute_force(rows, min_revisit_bytes))
    injection_df = records_df.filter("page_id = 3 AND url != 'u'").select(
        "url", "payload"
    )
    assert_rows(
        injection_df,
        [("http://example.org/%C3%A9%20%0D%0APage-ID:%209", injected_record.encode())],
    )


def test_each_record_becomes_gzip_member_at_indexed_offset(spark, tmp_path):
    records = [resource(n) for n in range(5)]
    stream = b"".join(records)
    source = tmp_path / "_crawl #1.warc.gz"
    source.write_bytes(gzip.compress(stream[:30]) + gzip.compress(stream[30:]))
    paths_df = create_local_dataframe(
        spark, [(str(source),), (str(source),), (None,)], "path string"
    )
    assert_rows(
        warc.normalise_archives(paths_df, str(tmp_path / "out")).select(
            "records", "damage"
        ),
        [(5, None)],
    )

    (sidecar,) = (tmp_path / "out").glob("*.idx")
    data = sidecar.with_suffix("").read_bytes()
    entries = map(json.loads, sidecar.read_text().splitlines())
    assert [
        gzip.decompress(data[entry["offset"] :][: entry["length"]]) for entry in entries
    ] == records
    assert gzip.decompress(data) == stream
    record_df = warc.read_archives(
        warc.read_index(spark, str(tmp_path / "out")).filter("record_id = '<id:3>'")
    )
    assert_rows(
        record_df.select("record_type", "payload"),
        [("resource", generate_text(3, 2000).encode())],
    )


def test_reports_corruption_and_preserves_preceding_records(spark, tmp_path):
    stream = b"".join(map(resource, range(3)))
    files = {
        "cut_gzip": (gzip.compress(stream)[:-200], 2, True),
        "cut_record": (gzip.compress(stream[:-200]), 2, True),
        "huge_length": (
            gzip.compress(
                stream + b"WARC/1.1\r\nContent-Length: 99999999999999\r\n\r\n"
            ),
            3,
            True,
        ),
        "not_gzip": (b"plain text", 0, True),
        "not_warc": (gzip.compress(b"plain text"), 0, True),
        "empty": (b"", 0, False),
    }
    for name, (content, _, _) in files.items():
        (tmp_path / name).write_bytes(content)
    paths_df = create_local_dataframe(
        spark, [(str(tmp_path / name),) for name in files], "path string"
    )
    report_df = warc.normalise_archives(paths_df, str(tmp_path / "out")).selectExpr(
        "source", "records", "damage IS NOT NULL"
    )
    assert_rows(
        report_df,
        [(str(tmp_path / name), *expected) for name, (_, *expected) in files.items()],
    )
    assert (
        warc.read_archives(warc.read_index(spark, str(tmp_path / "out"))).count() == 7
    )


def run_normalisation(spark, tmp_path, files):
    """Normalise the files and return a (corruption reported, decompressed output) tuple for each."""
    for name, content in files.items():
        (tmp_path / str(name)).write_bytes(content)
    paths_df = create_local_dataframe(
        spark, [(str(tmp_path / str(name)),) for name in files], "path string"
    )
    report_by_source = {
        row.source: row
        for row in warc.normalise_archives(paths_df, str(tmp_path / "out")).collect()
    }
    assert not list((tmp_path / "out").glob(".*"))
    rows = [report_by_source[str(tmp_path / str(name))] for name in files]
    return [
        (
            bool(row.damage),
            gzip.decompress(Path(row.path.removeprefix("file:")).read_bytes()),
        )
        for row in rows
    ]


def test_drops_only_the_record_in_corrupt_gzip_member(spark, tmp_path):
    records = [resource(n) for n in range(100)]
    members = [gzip.compress(record) for record in records]
    files = {}
    for offset in (0, 11, 40, len(members[2]) // 2, -20, -6, -1):
        corrupt_member = bytearray(members[2])
        corrupt_member[offset] ^= 0x10
        files[offset] = b"".join([*members[:2], corrupt_member, *members[3:]])
    assert run_normalisation(spark, tmp_path, files) == [
        (True, b"".join(records[:2] + records[3:]))
    ] * len(files)


def test_recovers_from_partial_records_and_truncated_members(spark, tmp_path):
    first, second, third = map(resource, range(3))
    uncompressed_member = gzip.compress(second, compresslevel=0)
    files = {
        "inside": gzip.compress(first + second[:50])
        + b"lost"
        + gzip.compress(second[-500:] + third),
        "endless": gzip.compress(first)
        + uncompressed_member[:-6000]
        + gzip.compress(third),
        "whole": uncompressed_member.replace(b"ka", b"ko", 1),
    }
    assert run_normalisation(spark, tmp_path, files) == [
        (True, first + third),
        (True, first + third),
        (True, b""),
    ]


def test_very_long_header_does_not_drop_records(spark, tmp_path):
    rows = [(n, "u" * (2**24 + 1 if n == 2 else 1), f"page {n}") for n in range(5)]
    records_df = round_trip(make_pages_df(spark, rows).coalesce(1), tmp_path)
    assert_rows(
        records_df.selectExpr("page_id", "length(url)"),
        [(n, len(url)) for n, url, _ in rows],
    )


def test_shuffles_payloads_only_for_revisit_candidates(spark, large_inputs):
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id", "'u' AS url", "string(least(id, 19900)) AS html"
    )
    assert count_shuffled_rows(warc._mark_revisits(pages_df, 0)) < 1000


def test_accepts_empty_input_and_rejects_nonempty_output_dir(spark, tmp_path):
    assert (
        warc.resolve_revisits(round_trip(make_pages_df(spark, []), tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, []), str(tmp_path))


def test_round_trip_query_matches_brute_force(spark, data_dir):
    expected = brute_force(
        read_sample_rows(data_dir, "pages", "page_id", "url", "html")
    )
    assert_rows(queries.warc_round_trip(spark, data_dir), expected)
