import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from snagmill.llm import queries, warc
from snagmill.llm.warc_records import Gap, Record, encode_record, recover_records
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import to_multiset, documents

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_record(
    record_id: int, compression: int | None, block: bytes | None = None
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:n:{record_id}>",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    return encode_record(fields, block or b"page %d " % record_id * 30, compression)


def read(data: bytes, limit: int = 1 << 22) -> tuple[list[int], list[Gap]]:
    entries = list(recover_records(io.BytesIO(data), len(data), limit))
    byte_ranges = list(
        dict.fromkeys((entry.offset, entry.offset + entry.length) for entry in entries)
    )
    assert [start for start, _ in byte_ranges] + [len(data)] == [0] + [
        end for _, end in byte_ranges
    ]
    record_ids = [
        int(entry.fields["warc-record-id"][7:-1])
        for entry in entries
        if isinstance(entry, Record)
    ]
    return record_ids, [entry for entry in entries if isinstance(entry, Gap)]


# The corruption in these tests is synthetic.
@pytest.mark.parametrize(
    ("compression", "spoil", "reason"),
    [
        (6, lambda data: data[:-8] + bytes(8), "bad_gzip_member"),
        (6, lambda data: b"\0" + data[1:], "no_version_line"),
        (6, lambda data: gzip.compress(b"no record"), "no_version_line"),
        (6, lambda data: gzip.compress(bytes(5_000_000)), "too_large"),
        (None, lambda data: data.replace(b"page 1", b"pagE 1"), "wrong_block_digest"),
        (
            None,
            lambda data: data.replace(b"Length: 210", b"Length: 410"),
            "wrong_length",
        ),
        (
            None,
            lambda data: data.replace(b"Length: 210", b"Length: 99999"),
            "truncated",
        ),
        (None, lambda data: data.replace(b"Length: 210", b"Length: -21"), "bad_header"),
        (None, lambda data: data[:45], "bad_header"),
        (
            None,
            lambda data: b"WARC/1.0\r\n" * 3 + b"\x1f\x8b\x08" * 9_000,
            "bad_header",
        ),
    ],
)
def test_corrupt_record_is_quarantined_and_later_records_are_recovered(
    compression, spoil, reason
):
    first = make_record(0, compression)
    corrupted = spoil(make_record(1, compression))
    record_ids, gaps = read(
        first + corrupted + make_record(2, compression) + make_record(3, compression)
    )
    assert (record_ids, gaps) == ([0, 2, 3], [Gap(len(first), len(corrupted), reason)])


@pytest.mark.parametrize("compression", [None, 6])
def test_recovers_all_intact_records_after_random_corruption(compression):
    for seed in range(150):
        rng = random.Random(seed)
        parts = []
        intact_ids = set()
        for record_id in range(12):
            data = make_record(record_id, compression)
            num_bytes = rng.randrange(1, 100)
            parts.append(
                rng.choice(
                    [
                        data,
                        data,
                        data[:-num_bytes],
                        data[num_bytes:],
                        data[:-num_bytes] + rng.randbytes(num_bytes),
                    ]
                )
            )
            intact_ids |= {record_id} if parts[-1] == data else set()
        assert read(b"".join(parts))[0] == sorted(intact_ids)


def test_reads_archives_from_other_writers():
    nested = make_record(1, None, make_record(7, None) + make_record(8, 6))
    assert read(
        gzip.compress(make_record(0, None) + nested) + make_record(2, None)
    ) == ([0, 1, 2], [])
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    legacy_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:n:5>\r\nWARC-Date: 2020\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
        % digest
    )
    assert read(legacy_record + legacy_record.replace(b"body", b"bodY")) == (
        [5],
        [Gap(len(legacy_record), len(legacy_record), "wrong_payload_digest")],
    )
    assert read(b"") == ([], [])


def test_size_limit_applies_per_record_within_gzip_member():
    parts = [
        make_record(record_id, None, b"%05d" % record_id * 1_000)
        for record_id in range(900)
    ]
    assert read(gzip.compress(b"".join(parts)), limit=8_000) == (list(range(900)), [])
    # Synthetic corruption: one oversized record and one truncated record.
    parts[400], parts[700] = make_record(400, None, bytes(3_000_000)), parts[700][:-50]
    data = gzip.compress(b"".join(parts))
    record_ids, gaps = read(data, limit=8_000)
    assert record_ids == [
        record_id for record_id in range(900) if record_id not in (400, 700)
    ]
    assert [gap.reason for gap in gaps] == ["too_large", "wrong_length"]
    assert read(data[:-8] + bytes(8), limit=8_000) == (
        [],
        [Gap(0, len(data), "bad_gzip_member")],
    )


def test_round_trip_raises_on_truncated_record(spark, tiny, tmp_path, monkeypatch):
    def write_truncated_archive(pages, folder):
        # A synthetic archive whose last record is truncated.
        (tmp_path / "pages.warc.gz").write_bytes(
            make_record(0, 6) + make_record(1, 6)[:30]
        )

    monkeypatch.setattr(warc, "write_archives", write_truncated_archive)
    with pytest.raises(RuntimeError, match="truncated in 30 bytes"):
        queries.archive_round_trip(spark, tiny, str(tmp_path))


@pytest.mark.parametrize("compression", [None, 3])
def test_pages_round_trip(spark, tmp_path, compression):
    duplicate_html = "é" * 50
    long_html = "WARC/1.1\r\n\r\n\0<p>" * 200_000
    rows = [
        (9, "u", duplicate_html),
        (4, None, duplicate_html),
        (None, "v", duplicate_html),
        (4, None, duplicate_html),
        (5, "a b\r\nX: y", long_html),
    ]
    rows += [(6, "w", "x" * 99), (7, "w", "x" * 99), (8, "w", None), (10, "w", "")]
    output_dir = str(tmp_path / "odd name")
    manifest = warc.write_archives(
        documents(spark, rows, PAGES_SCHEMA),
        output_dir,
        compression=compression,
        max_file_bytes=700,
    )
    assert (
        sum(row.records for row in manifest.collect()) == len(rows)
        and manifest.count() > 3
    )
    archives = warc.read_archives(spark, output_dir)
    resolved_df = warc.resolve_revisits(
        archives.records.selectExpr("*", "int(fields['page-id']) AS id"),
        ["id", "payload"],
    )
    revisits = {9: 4, None: 4}
    assert to_multiset(
        resolved_df.selectExpr(
            "id", "record_type", "original.id AS of", "string(original.payload)"
        ),
        "*",
    ) == Counter(
        (
            page_id,
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id, page_id),
            html or "",
        )
        for page_id, _, html in rows
    )
    assert archives.quarantine.isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(documents(spark, rows, PAGES_SCHEMA), output_dir)


def test_quarantine_log_reports_file_and_byte_range(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_record(0, 6) + b"junk" + make_record(1, 6) + make_record(2, 6)[:30]
    )
    (tmp_path / "empty.warc").touch()
    archives = warc.read_archives(spark, str(tmp_path))
    record_size = len(make_record(0, 6))
    assert archives.records.count() == 2
    assert list(map(tuple, archives.quarantine.collect())) == [
        (f"file:{tmp_path}/a.warc.gz", record_size, 4, "no_version_line"),
        (
            f"file:{tmp_path}/a.warc.gz",
            record_size + 4 + len(make_record(1, 6)),
            30,
            "truncated",
        ),
    ]


def test_splitting_large_files_across_tasks_matches_sequential_read(spark, tmp_path):
    expected = Counter()
    for seed in range(3):
        rng, parts = random.Random(seed), []
        for record_id in range(14):
            nested = b"".join(
                make_record(100 + i, rng.choice([None, 6]))
                for i in range(rng.randrange(9))
            )
            data = make_record(record_id, rng.choice([None, 0, 6]), nested)
            parts.append(
                rng.choice(
                    [
                        data,
                        data,
                        data,
                        data[:-9],
                        gzip.compress(b"no record"),
                        rng.randbytes(3_500),
                    ]
                )
            )
        data = b"".join(parts) + bytes(4_000 * seed)
        (tmp_path / f"{seed}.warc").write_bytes(data)
        for entry in recover_records(io.BytesIO(data), len(data), 1 << 22):
            reason_or_id = (
                entry.reason
                if isinstance(entry, Gap)
                else entry.fields["warc-record-id"]
            )
            expected[
                f"file:{tmp_path}/{seed}.warc", entry.offset, entry.length, reason_or_id
            ] += 1
    (tmp_path / "junk.warc").write_bytes(bytes(7_000))
    expected[f"file:{tmp_path}/junk.warc", 0, 7_000, "no_version_line"] += 1

    entries_df = warc.read_archives(spark, str(tmp_path), split_bytes=3_000).entries
    actual = entries_df.selectExpr(
        "file", "offset", "length", "nvl(damage, record_id)", "spark_partition_id()"
    ).collect()
    assert Counter(row[:4] for row in actual) == expected
    assert len({row[4] for row in actual if row.file.endswith("0.warc")}) > 1


def test_empty_input_round_trip(spark, tmp_path):
    assert warc.write_archives(
        documents(spark, [], PAGES_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert warc.read_archives(spark, str(tmp_path / "none")).entries.isEmpty()


def test_round_trip_report_matches_sql(spark, small):
    assert_same_rows(
        queries.archive_round_trip(spark, small),
        run_sql(queries.ARCHIVE_ROUND_TRIP_SQL, small),
    )
