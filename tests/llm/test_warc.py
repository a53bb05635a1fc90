"""Tests that pages round-trip through WARC archives and recovery loses only corrupt records.

All archives and corruption in these tests are synthetic.
"""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter
from itertools import accumulate

import pytest

from scorekit.llm.warc import (
    resolve_revisits,
    recover_archives,
    scan_archives,
    write_archives,
)
from scorekit.llm.warc_format import Gap, Record, encode_record, recover_records
from tests.llm.corpus import to_multiset, pages, generate_text
from tests.support import settings

BLOCKS = [generate_text(i, 20 + 900 * (i == 3)).encode() for i in range(6)]
RECORDS = [encode_record({"WARC-Type": "resource"}, block) for block in BLOCKS]


def scan_warc_bytes(data: bytes, **kwargs) -> list:
    items = list(recover_records(io.BytesIO(data), **kwargs))
    spans = list(dict.fromkeys(item[:2] for item in items))
    assert [0, *accumulate(length for _, length in spans)] == [
        *(start for start, _ in spans),
        len(data),
    ]
    return items


def get_record_blocks(items) -> list[bytes]:
    return [item.block for item in items if isinstance(item, Record)]


def sha1(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_corrupt_record_does_not_affect_other_records(wrap):
    rng = random.Random(0)
    members = [wrap(record) for record in RECORDS]
    for _ in range(600):
        index = rng.randrange(len(members))
        offset = rng.randrange(1, len(members[index]))
        noise = rng.choice(
            [b"", b"\x1f\x8b\x08", b"WARC/1.1\r\n", rng.randbytes(20_000)]
        )
        corrupted = (
            members[index][:offset]
            + noise
            + members[index][offset + rng.choice([1, 9, 10**6]) :]
        )
        recovered_blocks = get_record_blocks(
            scan_warc_bytes(
                b"".join([*members[:index], corrupted, *members[index + 1 :]])
            )
        )
        assert recovered_blocks in (BLOCKS, BLOCKS[:index] + BLOCKS[index + 1 :])


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk", "no_version_line"),
        (RECORDS[1].replace(b"Content-Length: ", b"Content-Length: x"), "bad_header"),
        (RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 999"), "truncated"),
        (RECORDS[1].replace(BLOCKS[1], BLOCKS[1] + b"more"), "bad_length"),
        (RECORDS[1].replace(BLOCKS[1], BLOCKS[1][::-1]), "bad_digest"),
        (gzip.compress(RECORDS[1])[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(RECORDS[3]), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_failure_reason(damaged, problem):
    _, gap, last_record = scan_warc_bytes(
        RECORDS[0] + damaged + RECORDS[2], max_record_bytes=2000
    )
    assert gap == Gap(len(RECORDS[0]), len(damaged), problem)
    assert last_record.block == BLOCKS[2]


def test_preserves_nested_archive_and_reads_multi_record_gzip_member():
    assert get_record_blocks(
        scan_warc_bytes(encode_record({"WARC-Type": "resource"}, RECORDS[0]))
    ) == [RECORDS[0]]
    assert (
        get_record_blocks(scan_warc_bytes(gzip.compress(b"".join(RECORDS)))) == BLOCKS
    )
    assert scan_warc_bytes(b"") == []


def test_size_limit_applies_per_record_in_gzip_member():
    items = scan_warc_bytes(gzip.compress(b"".join(RECORDS)), max_record_bytes=2000)
    assert get_record_blocks(items) == BLOCKS[:3] + BLOCKS[4:]
    assert items[3].problem == "too_large"


@pytest.mark.parametrize("cut", [0, 40])
def test_reads_large_gzip_member_with_bounded_memory(cut):
    record = encode_record({"WARC-Type": "resource"}, BLOCKS[3] * 16)
    member = gzip.compress(record * 1000 + RECORDS[0], compresslevel=4)
    tracemalloc.start()
    try:
        items = recover_records(
            io.BytesIO(member[: len(member) - cut]), max_record_bytes=2**20
        )
        type_counts = Counter(type(item) for item in items)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert type_counts == ({Record: 1000, Gap: 1} if cut else {Record: 1001})
    assert peak_bytes < 400 * len(record)


@pytest.mark.parametrize("level", [0, 9])
@pytest.mark.parametrize("n_later", [0, 2])
def test_truncated_gzip_member_yields_complete_records_exactly_once(level, n_later):
    member = gzip.compress(b"".join(RECORDS), compresslevel=level)
    trailing_members = b"".join(map(gzip.compress, RECORDS[:n_later]))
    for n_truncated in [*range(2, 9), *range(12, 60)]:
        items = scan_warc_bytes(member[:-n_truncated] + trailing_members)
        assert (
            get_record_blocks(items)
            == BLOCKS[: 5 + (n_truncated < 9)] + BLOCKS[:n_later]
        )
        assert sum(isinstance(item, Gap) for item in items) == 1


def test_bad_gzip_checksum_keeps_only_digest_verified_records():
    record_without_digest = RECORDS[1].replace(b"WARC-Block-Digest", b"Remark")
    items = scan_warc_bytes(
        gzip.compress(RECORDS[0] + record_without_digest + RECORDS[2])[:-8] + bytes(8)
    )
    assert get_record_blocks(items) == [BLOCKS[0], BLOCKS[2]]
    assert items[-1].problem == "bad_gzip"


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    edge_case_text = "é\r\n\r\nWARC/1.1\r\n\x00🙂"
    long_text = generate_text(1, 500_000)
    rows = [
        (5, "http://a.test/ü", edge_case_text, None),
        (9, None, edge_case_text, 5),
        (None, "http://a.test/", edge_case_text, 5),
        (-2, "http://a.test/", None, None),
        (7, "", "", -2),
        (8, "http://b.test/", long_text, None),
        (8, "http://b.test/", long_text, None),
        (8, "http://c.test/", long_text, 8),
    ]
    path = str(tmp_path / "new ärchives 100%")
    manifest_df = write_archives(
        pages(spark, [row[:3] for row in rows]), path, compress
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(rows)
    result_df = resolve_revisits(scan_archives(spark, path)).selectExpr(
        "page_id",
        "url",
        "string(payload)",
        "refers_to",
        "payload_digest",
        "payload_bytes",
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, text or "", original_id, sha1(text), len((text or "").encode()))
        for page_id, url, text, original_id in rows
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), path)


def test_resolving_revisits_of_one_response_avoids_partition_skew(spark):
    records_df = spark.range(4001).selectExpr(
        "'a.warc' AS file",
        "id AS offset",
        "if(id = 0, 'response', 'revisit') AS record_type",
        "string(id) AS record_id",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'lost' ELSE '0' END AS refers_to_record",
        "if(id = 0, binary('same'), NULL) AS payload",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = resolve_revisits(records_df).selectExpr(
            "string(payload)", "spark_partition_id()"
        )
        payload_counts, partition_sizes = map(Counter, zip(*result_df.collect()))
    assert payload_counts == {"same": 4000, None: 1}
    assert max(partition_sizes.values()) < 1000


def test_url_escaping_prevents_header_injection(spark, tmp_path):
    write_archives(
        pages(spark, [(1, "http://a.test/ \r\nPage-ID: 2", "x")]), str(tmp_path)
    )
    result_df = scan_archives(spark, str(tmp_path)).select("page_id", "url")
    assert to_multiset(result_df) == to_multiset(
        [(1, "http://a.test/%20%0D%0APage-ID:%202")]
    )


def test_recovery_logs_gaps_and_ignores_temp_files_from_failed_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(RECORDS[0] + RECORDS[1][:50] + RECORDS[2])
    (tmp_path / "in" / "_draft-1").write_bytes(RECORDS[0])
    records_df, gaps_df = recover_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert to_multiset(records_df.select("payload")) == to_multiset(
        [[BLOCKS[0]], [BLOCKS[2]]]
    )
    assert to_multiset(gaps_df.drop("file")) == to_multiset(
        [(len(RECORDS[0]), 50, "bad_header")]
    )


def test_empty_table(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).count() == 0
    assert scan_archives(spark, str(tmp_path)).count() == 0
