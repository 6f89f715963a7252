import gzip
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path
from random import Random

import duckdb
import pytest

from marketlake.llm import queries, queries_sql, warc
from marketlake.llm.warc_files import normalise_file
from marketlake.sources.tables import table_path
from tests.llm.corpus import with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_id, block):
    """Build a synthetic WARC record with a folded header line."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nNote: one\r\n two\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n",
    Random(0).randbytes(3_000_000),
    b"last",
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def round_trip(pages_df, base_dir):
    warc.write_archives(pages_df, f"{base_dir}/whole", datetime(2026, 1, 2, tzinfo=UTC))
    warc.normalise_archives(
        pages_df.sparkSession, f"{base_dir}/whole", f"{base_dir}/by record"
    )
    return warc.describe_captures(
        warc.read_records(
            warc.read_index(pages_df.sparkSession, f"{base_dir}/by record")
        )
    )


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    (source / "more").mkdir(parents=True)
    (source / "a.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source / "more/a.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:150]) + gzip.compress(warc_bytes[150:])
    )
    (source / "plain.warc").write_bytes(warc_bytes)

    report = warc.normalise_archives(spark, str(source), target).collect()
    assert [(row.records, row.damage) for row in report] == [(4, None)] * 3
    index_df = warc.read_index(spark, target)
    for row in report:
        archive_bytes = Path(row.archive.removeprefix("file:")).read_bytes()
        entries = sorted(index_df.filter(index_df.archive == row.archive).collect())
        assert [
            gzip.decompress(archive_bytes[entry.offset :][: entry.length])
            for entry in entries
        ] == RECORDS
        assert gzip.decompress(archive_bytes) == warc_bytes
    fetched = warc.read_records(index_df.filter("record_id = '<urn:x:1>'")).collect()
    assert [(row.headers["note"], row.payload) for row in fetched] == [
        ("one two", BLOCKS[1])
    ] * 3
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), target)


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(b"".join(RECORDS))[:2_500_000],
        gzip.compress(b"".join(RECORDS)[:2_500_000]),
        gzip.compress(RECORDS[0] + RECORDS[1] + b"not a record\r\n"),
        gzip.compress(
            RECORDS[0] + RECORDS[1] + b"WARC/1.0\r\nContent-Length: many\r\n\r\n"
        ),
    ],
    ids=["cut stream", "cut record", "junk", "bad length"],
)
def test_normalise_corrupt_file_keeps_valid_records_and_is_idempotent(
    tmp_path, content
):
    # The input is intentionally corrupt.
    (tmp_path / "in.gz").write_bytes(content)
    for _ in range(2):
        record_count, error = normalise_file(
            str(tmp_path / "in.gz"), str(tmp_path), "out.warc.gz", 1
        )
        assert record_count == 2 and error
        assert (
            gzip.decompress((tmp_path / "out.warc.gz").read_bytes())
            == RECORDS[0] + RECORDS[1]
        )
        assert len(list(tmp_path.iterdir())) == 3


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, "a\r\nWARC-Type: revisit", large),
        (7, None, large),
        (7, None, large),
        (None, "", large),
    ]
    rows += [
        (2, "u", small),
        (3, "u", small),
        (4, "u", None),
        (5, "u", ""),
        (-6, "u", "\r\n\r\n\x00" * 500_000),
    ]
    actual = round_trip(
        with_clashing_columns(
            spark.createDataFrame(rows, PAGE_SCHEMA), "payload", "digest"
        ),
        tmp_path,
    )
    revisits = {1: ("revisit", 7), None: ("revisit", 7)}
    payloads = ((page_id, (html or "").encode()) for page_id, _, html in rows)
    expected = [
        (key, len(data), sha1(data).hexdigest(), *revisits.get(key, ("response", None)))
        for key, data in payloads
    ]
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark.createDataFrame([], PAGE_SCHEMA), tmp_path).isEmpty()


def test_archived_pages_matches_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "pages")).create_view("pages")
        expected = conn.sql(queries_sql.ARCHIVED_PAGES).fetchall()
    assert Counter(
        map(tuple, queries.archived_pages(spark, data_dir).collect())
    ) == Counter(expected)
