"""Tests for WARC round trips and byte-range reads. The pages and archive corruption are synthetic."""

import gzip
import io
import random
from pathlib import Path

import pytest

from shopledger.llm.warc import read_warc, write_warc
from shopledger.llm.warc_records import (
    GZIP_MAGIC,
    WarcReader,
    CorruptArchiveError,
    base32_sha1,
    encode_gzip_member,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import random_text, table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def pages():
    rng = random.Random(9)
    bodies = (
        [random_text(rng, rng.randrange(300)) for _ in range(30)]
        + ["<p>common</p>"] * 25
        + [random_text(rng, 60_000)] * 2
    )
    bodies += [
        None,
        "",
        "tiny",
        "tiny",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    rng.shuffle(bodies)
    rows = [(i - 5, f"https://shop.example/{i}", body) for i, body in enumerate(bodies)]
    return [
        *rows,
        *rows[:3],
        (None, None, "tiny"),
        (None, None, "nameless"),
        (99, "http://ä.example/a b\r\nX: 1", "x"),
    ]


def expected_records(rows, min_revisit_bytes):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            {other_id for other_id, _, text in rows if (text or "") == (html or "")}
            - {None},
            default=None,
        )
        if len(payload) >= min_revisit_bytes and first_id not in (None, page_id):
            yield page_id, "revisit", first_id, None, len(payload), base32_sha1(payload)
        else:
            yield page_id, "response", None, payload, len(payload), base32_sha1(payload)


def read_in_splits(content, split_bytes):
    reader = WarcReader(io.BytesIO(content), len(content), "test")
    starts = range(0, len(content), split_bytes)
    return [
        record.block
        for start in starts
        for record in reader.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("min_revisit_bytes, split_bytes", [(0, 1 << 20), (5, 3000)])
def test_round_trip(
    min_revisit_bytes, split_bytes, session, tmp_path, with_other_cases
):
    def check(min_revisit_bytes, split_bytes):
        spark = session(as_if_huge=bool(min_revisit_bytes))
        warc_dir = str(tmp_path / f"with space {split_bytes}")
        assert write_warc(
            table(spark, pages(), PAGE_SCHEMA), warc_dir, min_revisit_bytes
        ) == len(pages())
        records = read_warc(spark, warc_dir, split_bytes).collect()
        actual = [
            (
                r.page_id,
                r.record_type,
                r.refers_to,
                r.payload,
                r.payload_bytes,
                r.payload_digest,
            )
            for r in records
        ]
        assert_same_rows(actual, expected_records(pages(), min_revisit_bytes))
        assert {"about:blank", "http://%C3%A4.example/a%20b%0D%0AX:%201"} < {
            record.url for record in records
        }
        assert all(
            gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
            for file in Path(warc_dir).iterdir()
        )
        with pytest.raises(FileExistsError):
            write_warc(table(spark, [], PAGE_SCHEMA), warc_dir)

    with_other_cases(check)


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 100, 1001, 10**6])
def test_splits_read_each_record_once_with_nested_archives(split_bytes):
    nested_archive = b"".join(
        encode_gzip_member({"WARC-Type": "resource"}, b"inner %d" % i) for i in range(3)
    )
    blocks = [
        b"first",
        nested_archive,
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        b"",
        b"last" + nested_archive,
    ]
    members = [
        gzip.compress(
            gzip.decompress(encode_gzip_member({"WARC-Type": "resource"}, block)), 0
        )
        for block in blocks
    ]
    assert nested_archive in members[1]
    assert read_in_splits(b"".join(members), split_bytes) == blocks


def test_reads_multi_record_gzip_members_and_folded_headers():
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: two\r\n lines\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    content = gzip.compress(record * 2)
    records = list(WarcReader(io.BytesIO(content), len(content), "test").records(0, 1))
    assert [(record.fields["note"], record.payload()) for record in records] == [
        ("two lines", b"hi")
    ] * 2


@pytest.mark.parametrize("split_bytes", [50, 400, 10**6])
def test_corrupt_archive_raises(split_bytes):
    members = [
        encode_gzip_member({}, random_text(random.Random(seed), 30).encode())
        for seed in range(9)
    ]
    for corrupted in (
        [*members[:5], members[5][:-9] + bytes(9), *members[6:]],
        [*members, members[0][:20]],
    ):
        with pytest.raises(CorruptArchiveError, match="at byte"):
            read_in_splits(b"".join(corrupted), split_bytes)


def test_digests_are_unprefixed_base32():
    assert base32_sha1(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
