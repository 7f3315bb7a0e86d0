"""Tests for WARC I/O and the Merkle tree audit of replicas. All corruption here is synthetic."""

import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import fixity, warc
from tallyhouse.llm.byte_streams import ByteStream
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, collect_dicts

PAGE_SCHEMA = "page_id long, url string, html string, record string, text string"
CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)
RANGE_SIZES = (1024, 16_384)


def record(number, body=None):
    block = (body or generate_text(number, 40)).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:x:{number}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def member(number, body=None):
    return gzip.compress(record(number, body), mtime=0)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def make_byte_stream(data, chunk_size=7):
    return ByteStream(
        (data[i : i + chunk_size] for i in range(0, len(data), chunk_size)), len(data)
    )


def build_replica_trees(
    spark, tmp_path, output_dir=None, range_sizes=RANGE_SIZES, **replicas
):
    for name, files in replicas.items():
        (tmp_path / name).mkdir()
        for file, records in files.items():
            (tmp_path / name / file).parent.mkdir(exist_ok=True)
            (tmp_path / name / file).write_bytes(b"".join(records))
    replica_dirs = {name: str(tmp_path / name) for name in replicas}
    return fixity.build_trees(spark, replica_dirs, range_sizes, keep_in=output_dir)


def test_warc_round_trip_preserves_pages(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, record(1).decode(), "x" * (17 << 20), "twice", "twice"]
    pages = [{"page_id": 1, "url": "http://a/é b\n", "html": body} for body in bodies]
    pages[0], output_dir = {}, tmp_path / "with space"
    warc.write_warc(
        warc.build_page_records(
            create_literal_df(spark, pages, PAGE_SCHEMA), CAPTURED_AT
        ),
        str(output_dir),
    )
    rows = collect_dicts(warc.read_warc(spark, str(output_dir)))
    assert sorted(row["block"].decode() for row in rows) == sorted(
        body or "" for body in bodies
    )
    assert {row["target_uri"] for row in rows} == {"about:blank", "http://a/é%20b%0A"}
    for file in output_dir.glob("*.warc.gz"):
        assert (
            sum(row["length"] for row in rows if row["file"] == file.name)
            == file.stat().st_size
        )
        assert gzip.decompress(file.read_bytes()).endswith(b"\r\n\r\n")


@pytest.mark.parametrize("make, compressed", [(member, True), (record, False)])
def test_scan_resumes_at_next_valid_record(make, compressed):
    parts = [
        b"junk",
        make(1),
        flip_bit(make(2), 0),
        make(3),
        make(4)[:-9],
        make(5),
        make(6)[:50],
    ]
    extents = list(warc.scan_extents(make_byte_stream(b"".join(parts)), compressed))
    assert [extent.digest for extent in extents] == [
        hashlib.sha256(p).digest() for p in parts
    ]
    assert [extent.length for extent in extents] == [len(part) for part in parts]
    assert [bool(extent.fields) for extent in extents] == [False, True] * 3 + [False]


@pytest.mark.parametrize("make, compressed", [(member, True), (record, False)])
def test_scan_finds_record_after_long_corrupt_ranges(make, compressed):
    for length in range(16_370, 16_390):
        extents = warc.scan_extents(
            make_byte_stream(bytes(length) + make(1), 1000), compressed
        )
        assert [extent[:2] for extent in extents] == [
            (0, length),
            (length, len(make(1))),
        ]


@pytest.mark.parametrize("make, compressed", [(member, True), (record, False)])
def test_scan_reads_large_file_lazily(make, compressed):
    record_bytes = make(1)
    counter = iter(range(10**9))
    stream = ByteStream((record_bytes for _ in counter), 10**9 * len(record_bytes))
    assert next(warc.scan_extents(stream, compressed)).length == len(record_bytes)
    assert next(counter) * len(record_bytes) < 2 << 20


def test_reader_preserves_raw_bytes(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    noise = bytes(random.Random(1).choices(b"\xef\xbb\xbf\r\n\0\xffa", k=150_000))
    contents = [
        b"\xef",
        b"\xef\xef",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbfa\r\n",
        b"a\xef",
        b"a",
        noise,
    ]
    files = {
        f"{number} %41+é{suffix}": content
        for number, content in enumerate(contents)
        for suffix in (".warc", ".warc.gz")
    }
    for name, content in {**files, "empty.warc.gz": b"", "notes.txt": b"other"}.items():
        (tmp_path / name).write_bytes(content)
    rows = warc.read_warc(spark, str(tmp_path)).select("file", "digest").collect()
    assert sorted(rows) == sorted(
        (name, hashlib.sha256(c).digest()) for name, c in files.items()
    )


def test_block_digest_mismatch_invalidates_record():
    digest_header = b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
    valid = record(1, "abc").replace(b"Content", digest_header + b"Content")
    extents = warc.scan_extents(
        make_byte_stream(valid + valid.replace(b"abc", b"abd")), compressed=False
    )
    assert [extent.block for extent in extents] == [b"abc", None]


def test_audit_locates_bit_flip_by_scanning_one_range(spark, tmp_path):
    files = {
        f"{n}/crawl.warc.gz": [member(100 * n + i) for i in range(100)]
        for n in range(4)
    }
    members = files["2/crawl.warc.gz"]
    corrupt_files = files | {
        "2/crawl.warc.gz": [*members[:60], flip_bit(members[60], 70), *members[61:]]
    }
    trees = build_replica_trees(spark, tmp_path, a=files, b=corrupt_files, c=files)
    roots = dict(trees.roots().collect())
    assert roots["a"] == roots["c"] != roots["b"]
    suspects_df = fixity.find_suspect_records(trees)
    assert suspects_df.select("parent").distinct().count() == 1
    assert (
        "EqualTo(parent,2/crawl"
        in suspects_df._jdf.queryExecution().executedPlan().toString()
    )
    location = ("2/crawl.warc.gz", sum(map(len, members[:60])), len(members[60]))
    assert sorted(map(tuple, fixity.audit_replicas(trees).collect())) == [
        ("b", "missing", *location, "<urn:x:260>", None, "a"),
        ("b", "unreadable", *location, None, None, None),
    ]


def test_audit_compares_replica_with_previously_saved_trees(spark, tmp_path):
    earlier_dir, later_dir, coarse_dir = (
        str(tmp_path / f"trees-{n}") for n in range(3)
    )
    build_replica_trees(
        spark, tmp_path, earlier_dir, then={"a.warc": [record(1), record(2)]}
    )
    build_replica_trees(spark, tmp_path, later_dir, now={"a.warc": [record(1)]})
    build_replica_trees(spark, tmp_path, coarse_dir, (4096,), other={})
    (tmp_path / "then" / "a.warc").write_bytes(b"")
    (row,) = fixity.audit_replicas(
        fixity.load_trees(spark, earlier_dir, later_dir)
    ).collect()
    assert (row.replica, row.finding, row.record_id) == ("now", "missing", "<urn:x:2>")
    for other_dir, expected_error in (
        (earlier_dir, "name of its own"),
        (coarse_dir, "range sizes"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            fixity.load_trees(spark, earlier_dir, other_dir)


@pytest.mark.parametrize("named", [1, 1000])
def test_audit_distinguishes_altered_missing_and_moved_records(
    spark, tmp_path, monkeypatch, named
):
    monkeypatch.setattr(fixity, "NAMED_NODES", named)
    files = {
        "altered.warc": [record(1, "abc"), record(2)],
        "cut.warc": [record(3), record(4), record(4)],
        "swapped.warc": [record(5), record(6), record(7)],
        "lost.warc": [record(8)],
    }
    modified_files = {
        "altered.warc": [record(1, "abd"), record(2)],
        "cut.warc": [record(3), record(4)],
        "swapped.warc": [record(6), record(5), record(7)],
    }
    findings = fixity.audit_replicas(
        build_replica_trees(spark, tmp_path, a=modified_files, b=files, c=files)
    ).collect()
    assert {row.replica for row in findings} == {"a"}
    assert sorted(
        (row.record_id, row.finding, row.repair_from) for row in findings
    ) == [
        ("<urn:x:1>", "altered", "b"),
        ("<urn:x:4>", "missing", "b"),
        ("<urn:x:5>", "moved", "a"),
        ("<urn:x:6>", "moved", "a"),
        ("<urn:x:8>", "missing", "b"),
    ]


def test_empty_replicas_have_no_findings(spark, tmp_path):
    replicas = {name: str(tmp_path / name) for name in "ab"}
    for replica_dir in replicas.values():
        warc.write_warc(
            warc.build_page_records(
                create_literal_df(spark, [], PAGE_SCHEMA), CAPTURED_AT
            ),
            replica_dir,
        )
    trees = fixity.build_trees(spark, replicas)
    assert dict(trees.roots().collect()) == {"a": None, "b": None}
    assert fixity.audit_replicas(trees).collect() == []
