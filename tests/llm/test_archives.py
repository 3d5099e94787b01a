"""Round-trip tests for WARC archives, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.revisits import (
    deduplicate,
    deduplicate_archives,
    build_response_records,
    resolve_revisits,
)
from ledgerlake.llm.warc import (
    locate_records,
    read_archives,
    rewrite_archives,
    write_archives,
)
from ledgerlake.storage.scratch import materialize
from tests.llm.support import with_colliding_columns
from tests.support import create_df, collect_sorted_rows, utc

EDGE_CASE_PAYLOAD = "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://a.example/1", EDGE_CASE_PAYLOAD),
    (9, "http://a.example/9", EDGE_CASE_PAYLOAD),
    (5, "http://a.example/a b\r\nWARC-Type: forged", EDGE_CASE_PAYLOAD),
    (None, "http://a.example/none", EDGE_CASE_PAYLOAD),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/long", "x" * 9_000_000),
    (6, "http://a.example/twice", "twice"),
    (6, "http://a.example/twice", "twice"),
]


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "crawl [1] 100% März")


def make_records(spark, pages):
    pages_df = with_colliding_columns(
        create_df(spark, pages, "page_id long, url string, html string")
    )
    return build_response_records(pages_df, utc("2026-01-02T03:04:05"))


def make_raw_record(record_type: str, block: str, *extra_headers: str) -> str:
    """Build a raw WARC record formatted as a third-party writer might emit it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *extra_headers,
        f"Content-Length:{len(block)}",
    ]
    return "\r\n".join([*lines, "", block, "", ""])


def response(name: str, body: str, *extra_headers: str) -> str:
    return make_raw_record(
        "response",
        f"HTTP/1.0 200 OK\r\n\r\n{body}",
        f"WARC-Record-ID: <{name}>",
        *extra_headers,
    )


def run_deduplication(spark, tmp_path, *archives: str) -> list[str]:
    """Deduplicate the archives and return a sorted list of their decompressed contents."""
    for index, archive in enumerate(archives):
        (tmp_path / f"{index}.warc").write_bytes(archive.encode())
    filenames = collect_sorted_rows(
        deduplicate_archives(spark, str(tmp_path), str(tmp_path / "new")), "file"
    )
    return sorted(
        gzip.decompress((tmp_path / "new" / name).read_bytes()).decode()
        for (name,) in filenames
    )


def read_resolved_records(spark, folder: str):
    records = resolve_revisits(materialize(read_archives(spark, folder)))
    return records.withColumn("refers_to", F.col("original.page_id"))


def test_deduplicated_round_trip_preserves_all_payloads(spark, folder):
    write_archives(deduplicate(make_records(spark, PAGES)), folder)
    records = materialize(read_resolved_records(spark, folder))
    assert collect_sorted_rows(
        records, "page_id", "record_type", "refers_to", "refers_to_url"
    ) == [
        (None, "revisit", 9, "http://a.example/9"),
        (1, "revisit", 9, "http://a.example/9"),
        (2, "revisit", 3, "about:blank"),
        (3, "response", None, None),
        (4, "response", None, None),
        (5, "revisit", 9, "http://a.example/9"),
        (6, "response", None, None),
        (6, "response", None, None),
        (9, "response", None, None),
    ]
    expected_payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    rows = collect_sorted_rows(
        records, "page_id", "payload", "payload_bytes", "payload_digest"
    )
    for page_id, payload, size, digest in rows:
        assert (payload, size) == (
            expected_payloads[page_id],
            len(expected_payloads[page_id]),
        )
        assert base64.b32decode(digest) == hashlib.sha1(payload).digest()
    assert collect_sorted_rows(records.filter("page_id = 5"), "url") == [
        ("http://a.example/a%20b%0D%0AWARC-Type:%20forged",)
    ]


def test_each_record_is_a_gzip_member_with_correct_headers(spark, tmp_path):
    records = (
        deduplicate(make_records(spark, PAGES[:2]))
        .coalesce(1)
        .sortWithinPartitions("page_id")
    )
    ((filename, record_count),) = collect_sorted_rows(
        write_archives(records, str(tmp_path))
    )
    assert ([file.name for file in tmp_path.iterdir()], record_count) == ([filename], 2)

    decompressor = zlib.decompressobj(wbits=31)
    raw_headers, _, rest = decompressor.decompress(
        (tmp_path / filename).read_bytes()
    ).partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ") for line in lines)
    block = rest.removesuffix(b"\r\n\r\n")
    assert (version, headers["WARC-Type"]) == ("WARC/1.1", "revisit")
    assert (
        headers["WARC-Date"] == headers["WARC-Refers-To-Date"] == "2026-01-02T03:04:05Z"
    )
    assert headers["WARC-Profile"].endswith("/revisit/identical-payload-digest")
    assert (
        int(headers["Content-Length"]) == len(block)
        and EDGE_CASE_PAYLOAD.encode() not in block
    )
    assert (
        base64.b32decode(headers["WARC-Block-Digest"][5:])
        == hashlib.sha1(block).digest()
    )
    response_text = gzip.decompress(decompressor.unused_data).decode()
    assert (
        f"WARC-Record-ID: {headers['WARC-Refers-To']}" in response_text
        and EDGE_CASE_PAYLOAD in response_text
    )


def test_rewrite_points_existing_and_new_revisits_to_same_response(
    spark, tmp_path, as_if_huge
):
    def make_deduplicated_crawl(page_ids):
        return deduplicate(
            make_records(spark, [(n, f"http://{n}.example", "same") for n in page_ids])
        )

    write_archives(
        make_deduplicated_crawl(range(40)).union(
            make_deduplicated_crawl(range(40, 80))
        ),
        str(tmp_path / "old"),
    )
    deduplicate_archives(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    records = read_resolved_records(spark, str(tmp_path / "new"))
    refers_to_original = (F.col("refers_to_id") == F.col("original.record_id")).alias(
        "names_it"
    )
    assert collect_sorted_rows(
        records.groupBy("refers_to", refers_to_original, "payload").count()
    ) == [
        (None, None, b"same", 1),
        (79, True, b"same", 79),
    ]


def test_rewrite_preserves_other_records_headers_and_references(spark, tmp_path):
    leading_records = make_raw_record("warcinfo", "software: other") + make_raw_record(
        "request", "GET / HTTP/1.0"
    )
    extra_headers = (
        "WARC-IP-Address: 192.0.2.1\r\nX-Note: folded\r\n\tWARC-Type: resource"
    )
    duplicate = response("a", "same", extra_headers) + make_raw_record(
        "metadata", "m", "WARC-Concurrent-To: <a>"
    )
    unchanged = response("b", "same") + response("c", "same", "WARC-Truncated: length")
    copied, rewritten = run_deduplication(
        spark, tmp_path, leading_records + duplicate, unchanged
    )

    revisits = read_resolved_records(spark, str(tmp_path / "new")).filter(
        "record_type = 'revisit'"
    )
    ((new_id, refers_to_id, payload),) = collect_sorted_rows(
        revisits, "record_id", "refers_to_id", "payload"
    )
    assert (copied, refers_to_id, payload) == (unchanged, "<b>", b"same")
    assert (
        rewritten.startswith(leading_records)
        and extra_headers in rewritten
        and "same" not in rewritten
    )
    assert rewritten.endswith(
        make_raw_record("metadata", "m", f"WARC-Concurrent-To: {new_id}")
    )


def test_rewrite_updates_reference_for_revisit_with_different_digest_algorithm(
    spark, tmp_path
):
    headers = (
        "WARC-Record-ID: <r>",
        "WARC-Refers-To: <a>",
        "WARC-Payload-Digest: md5:00",
    )
    revisit = make_raw_record("revisit", "", *headers)
    run_deduplication(spark, tmp_path, response("a", "x"), response("b", "x"), revisit)
    assert collect_sorted_rows(
        read_resolved_records(spark, str(tmp_path / "new")), "refers_to_id", "payload"
    ) == [
        (None, b"x"),
        ("<b>", b"x"),
        ("<b>", b"x"),
    ]


def test_rewrite_matches_direct_deduplication_without_shuffling_payloads(
    spark, folder, as_if_huge
):
    raw_dir, direct_dir, first_run_dir, second_run_dir = (
        f"{folder}/{name}" for name in "abcd"
    )
    write_archives(make_records(spark, PAGES).repartition(3), raw_dir)
    write_archives(deduplicate(make_records(spark, PAGES)), direct_dir)
    deduplicate_archives(spark, raw_dir, first_run_dir)
    deduplicate_archives(spark, first_run_dir, second_run_dir)
    expected, *rewritten = (
        collect_sorted_rows(read_archives(spark, path))
        for path in (direct_dir, first_run_dir, second_run_dir)
    )
    assert rewritten == [expected, expected]
    assert set(collect_sorted_rows(locate_records(spark, raw_dir), "payload")) == {
        (None,)
    }


def test_rewrite_rejects_archive_modified_between_passes(spark, tmp_path):
    (tmp_path / "a.warc").write_text(response("a", "x"))
    record_locations = materialize(locate_records(spark, str(tmp_path)))
    (tmp_path / "a.warc").write_text(response("b", "y"))
    replacements = record_locations.withColumn("replaced_id", F.col("record_id"))
    with pytest.raises(Exception, match="a.warc: it has changed"):
        rewrite_archives(str(tmp_path), replacements, str(tmp_path / "new"))


def test_deduplicate_skips_small_payloads_and_digest_collisions(spark):
    records = make_records(
        spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "ab"), (4, "u", "ab")]
    )
    is_revisit = F.col("record_type") == "revisit"
    assert collect_sorted_rows(
        deduplicate(records, min_bytes=3).filter(is_revisit), "page_id"
    ) == [(1,)]
    colliding_records = records.withColumn("payload_digest", F.lit("SAME"))
    assert deduplicate(colliding_records).filter(is_revisit).isEmpty()


def test_reads_uncompressed_third_party_archive_with_orphaned_revisit(spark, tmp_path):
    (tmp_path / "other.warc").write_text(
        make_raw_record("warcinfo", "software: other")
        + make_raw_record("response", "HTTP/1.0 200 OK\n\nbody\n\nmore")
        + make_raw_record("revisit", "", "WARC-Payload-Digest: sha1:GONE")
    )
    assert collect_sorted_rows(
        read_resolved_records(spark, str(tmp_path)),
        "record_type",
        "payload",
        "original",
    ) == [
        ("response", b"body\n\nmore", None),
        ("revisit", None, None),
    ]


def test_read_reports_truncated_archive_and_write_rejects_non_empty_directory(
    spark, tmp_path
):
    records = make_records(spark, PAGES[:1])
    ((filename, _),) = collect_sorted_rows(write_archives(records, str(tmp_path)))
    (tmp_path / filename).write_bytes((tmp_path / filename).read_bytes()[:-20])
    with pytest.raises(Exception, match=f"DamagedArchive.*{filename}"):
        read_archives(spark, str(tmp_path)).count()
    with pytest.raises(FileExistsError):
        write_archives(records, str(tmp_path))


def test_empty_input_produces_empty_output(spark, folder):
    assert write_archives(deduplicate(make_records(spark, [])), folder).isEmpty()
    assert read_resolved_records(spark, folder).isEmpty()
    assert deduplicate_archives(spark, folder, f"{folder} again").isEmpty()
