"""Tests for WARC archives: round trips, determinism, file rollover and commits."""

import base64
import email
import gzip
import hashlib
import re
import shutil
from collections import Counter

import duckdb
import pytest

from tests.llm.samples import write_data_dir, generate_text, table
from zonecast.llm import queries, warc

LAYOUT = warc.ArchiveLayout(min_shards=3, file_bytes=6000, min_revisit_bytes=1)
PAGES = [
    (id, f"https://example.org/{id * 37 % 101}", f"<p>{generate_text(id % 70, 90)}</p>")
    for id in range(100)
]
EDGE_CASE_PAGES = [
    (200, None, None),
    (201, "", ""),
    (202, "https://example.org/é \r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n😀"),
    (203, "https://example.org/long", generate_text(203, 50_000)),
    (204, "https://example.org/twice", "twice"),
    (204, "https://example.org/twice", "twice"),
    (None, "https://example.org/unnumbered", "twice"),
    (None, None, "alone"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    manifest = warc.write_warc(
        table(spark, "pages", PAGES + EDGE_CASE_PAGES), str(archive_dir), LAYOUT
    )
    return archive_dir, sorted(manifest.collect())


def test_records_match_reference_sql(spark, tmp_path, stored_plans):
    pages = table(spark, "pages", PAGES + EDGE_CASE_PAGES)
    actual = queries.archived_pages(
        spark, write_data_dir(tmp_path, pages=pages)
    ).collect()
    with duckdb.connect() as conn:
        conn.register("pages", pages.select("page_id", "html").toArrow())
        assert Counter(map(tuple, actual)) == Counter(
            conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
        )


def test_all_pages_round_trip_and_small_payloads_are_not_revisits(spark, archive):
    restored = warc.restore_pages(spark, str(archive[0])).collect()
    assert Counter((row.page_id, row.html) for row in restored) == Counter(
        (id, html or "") for id, _, html in PAGES + EDGE_CASE_PAGES
    )
    assert set(PAGES) <= set(map(tuple, restored))
    revisits = warc.read_warc(spark, str(archive[0])).filter(
        "record_type = 'revisit' AND payload IS NULL"
    )
    assert dict(revisits.select("page_id", "refers_to").collect()) == {
        id: id + 70 for id in range(30)
    } | {None: 204}


def test_files_are_sorted_rolled_over_and_listed_in_manifest(archive):
    archive_dir, manifest = archive
    target_uris = []
    for entry in manifest:
        content = (archive_dir / entry.file_name).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        assert entry.bytes <= LAYOUT.file_bytes or entry.records == 1
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        target_uris += re.findall(
            rb"\nWARC-Target-URI: (\S+/\d+)\r", gzip.decompress(content)
        )
    assert target_uris == sorted(url.encode() for _, url, _ in PAGES)
    assert {entry.shard for entry in manifest} == {0, 1, 2}
    assert max(entry.serial for entry in manifest) > 1
    assert not list(archive_dir.glob("*.tmp"))


def test_reference_parser_reads_all_pages_and_digests(archive):
    def compute_digest(content: bytes) -> str:
        return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"

    records = []
    for entry in archive[1]:
        content = gzip.decompress((archive[0] / entry.file_name).read_bytes())
        while content:
            head, _, rest = content.partition(b"\r\n\r\n")
            headers = email.message_from_bytes(head.removeprefix(b"WARC/1.1\r\n"))
            size = int(headers["Content-Length"])
            assert (headers["WARC-Block-Digest"], rest[size : size + 4]) == (
                compute_digest(rest[:size]),
                b"\r\n\r\n",
            )
            records.append((headers, rest[:size].partition(b"\r\n\r\n")[2]))
            content = rest[size + 4 :]
    bodies = {
        headers["WARC-Record-ID"]: body
        for headers, body in records
        if headers["WARC-Type"] == "response"
    }
    actual = Counter(
        (
            headers["Page-Id"],
            bodies[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]],
            payload_digest,
        )
        for headers, _ in records
        if (payload_digest := headers["WARC-Payload-Digest"])
    )
    payloads = [
        (None if id is None else str(id), (html or "").encode())
        for id, _, html in PAGES + EDGE_CASE_PAGES
    ]
    assert actual == Counter(
        (id, payload, compute_digest(payload)) for id, payload in payloads
    )


def test_urls_with_long_common_prefix_are_distributed_across_all_shards(
    spark, tmp_path
):
    pages = [
        (id, f"https://example.org/{'deep/' * 100}{id}", str(id)) for id in range(2000)
    ]
    manifest = warc.write_warc(table(spark, "pages", pages), str(tmp_path)).collect()
    assert sorted(entry.shard for entry in manifest) == list(range(12))
    assert max(entry.records for entry in manifest) < 300


def test_interrupted_run_commits_nothing_and_rerun_is_byte_identical(
    spark, archive, tmp_path, stop_before_commit
):
    pages = table(spark, "pages", (PAGES + EDGE_CASE_PAGES)[::-1]).repartition(5)
    with stop_before_commit():
        warc.write_warc(pages, str(tmp_path), LAYOUT)
    assert not (tmp_path / "manifest").exists()
    assert sorted(warc.write_warc(pages, str(tmp_path), LAYOUT).collect()) == archive[1]
    assert len(list(tmp_path.glob("*.warc.gz"))) == len(archive[1])
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, str(tmp_path), LAYOUT)


def test_corrupt_record_is_detected(spark, archive, tmp_path):
    shutil.copytree(archive[0], tmp_path, dirs_exist_ok=True)
    file = tmp_path / archive[1][0].file_name
    # Alter the HTTP status line to simulate corruption.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"200 OK", b"200 KO"))
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert warc.write_warc(table(spark, "pages", []), str(tmp_path)).count() == 0
    assert warc.read_warc(spark, str(tmp_path)).count() == 0
