"""Write web archives (WARC, ISO 28500), make them seekable, and read records by offset.

An archive gzipped as a single stream is not splittable: one task must read it from the start.
:func:`normalise_archives` decompresses each such file once and rewrites every record as a separate gzip member, with a
sidecar index of offsets. Any task can then read any record directly.

Tasks open archives through PyArrow, so the directories must be on a file system accessible to both PyArrow and Spark.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm import warc_files
from marketlake.llm.batches import MEGABYTE
from marketlake.llm.rows import lookup_join
from marketlake.operators.skew import join_skewed
from marketlake.session import materialize_as_parquet, ship_package
from marketlake.sources.files import Location

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id: Column, digest: Column) -> Column:
    return F.format_string("<urn:page:%s:%s>", page_id, digest)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one record per ``page_id``, ``url`` and ``html`` row to whole-file gzip archives in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes
    a response record, and the others become revisit records that refer to it. A null ``page_id`` sorts lowest, and
    rows tied for the largest all become responses. Null ``html`` is treated as empty, and a null ``url`` becomes
    ``about:blank``. Other columns are ignored.
    """
    page_id = F.col("page_id")
    payload = F.col("payload")
    digest = F.col("digest")
    df = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    df = df.withColumn("digest", F.sha1(payload))
    large_pages = df.where(F.octet_length(payload) >= min_revisit_bytes)
    duplicates = (
        large_pages.groupBy(digest)
        .agg(F.max(page_id).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    df = lookup_join(
        df, materialize_as_parquet(duplicates), "digest", keep_unmatched=True
    )

    is_revisit = F.col("original").isNotNull() & ~page_id.eqNullSafe(F.col("original"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length(payload),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    http_body = F.when(is_revisit, "").otherwise(payload)
    url = F.coalesce("url", F.lit("about:blank"))
    for unsafe_char in "\t\n\r ":
        url = F.replace(url, F.lit(unsafe_char), F.lit(f"%{ord(unsafe_char):02X}"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"), digest)),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(http_body),
    }
    records = df.select(
        F.concat(_format_header("WARC/1.1", warc_fields), http_header, http_body)
    )
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        output_dir, "gzip", warc_files.RECORD_END.decode()
    )


def normalise_archives(
    spark: SparkSession, source_dir: str, output_dir: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite every archive under ``source_dir`` to a new or empty ``output_dir``, with one gzip member per record.

    Source files may be single-member gzip, multi-member gzip or uncompressed. Records are preserved byte for byte.
    Returns one row per file: ``source``, ``archive``, ``records`` and ``damage``. For a corrupt file, the records
    before the corruption are kept, and other files are unaffected. Files are distributed across tasks, and a retried
    task overwrites its own output.
    """
    output_location = Location(spark, output_dir)
    if output_location.names():
        raise FileExistsError(f"{output_dir} is not empty")
    output_location.make_folder()
    output_uri = output_location.uri

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            name = f"{path.rpartition('/')[2].partition('.')[0]}-{sha1(path.encode()).hexdigest()[:16]}.warc.gz"
            report = (
                path,
                f"{output_uri}/{name}",
                *warc_files.normalise_file(path, output_uri, name, compression_level),
            )
            yield pa.record_batch([[value] for value in report], _REPORT_SCHEMA)

    ship_package(spark)
    files = spark.read.load(source_dir, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    return materialize_as_parquet(
        files.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the record index: ``archive``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``url``."""
    schema = "archive string, offset long, length long, record_id string, record_type string, url string"
    index = spark.read.json(
        archive_dir,
        schema,
        mode="FAILFAST",
        pathGlobFilter=f"*{warc_files.INDEX_SUFFIX}",
    )
    return index.withColumn(
        "archive", F.concat(F.lit(f"{Location(spark, archive_dir).uri}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by the given index rows as ``archive``, ``offset``, ``headers`` and ``payload``.

    Header names are lowercased. For HTTP records, the payload is the HTTP body. Only the referenced byte ranges are
    read and decompressed.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for uri, archive_entries in groupby(entries, lambda entry: entry["archive"]):
            with warc_files.open_random_access(uri) as archive:
                for entry in archive_entries:
                    headers, payload = warc_files.read_member(
                        archive, entry["offset"], entry["length"]
                    )
                    records.append({**entry, "headers": headers, "payload": payload})
                    buffered_bytes += len(payload) + entry["length"]
                    if buffered_bytes > 8 * MEGABYTE:
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    ship_package(index.sparkSession)
    return index.select("archive", "offset", "length").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Summarise ``records`` written by :func:`write_archives`, computing sizes and digests from the bytes read back.

    Returns one row per record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    A revisit gets the size, digest and page id (as ``refers_to``) of the response it refers to, or nulls if that
    response is not in ``records``.
    """
    headers = F.col("headers")
    captures = materialize_as_parquet(
        records.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "stored_as"
            ),
        )
    )
    responses = captures.where("record_type = 'response'")
    originals = (
        responses.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    revisits = captures.where("record_type = 'revisit'").select(
        "page_id", "record_type", "stored_as"
    )
    resolved_revisits = join_skewed(revisits, originals, ["stored_as"], "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "stored_as"
    )
