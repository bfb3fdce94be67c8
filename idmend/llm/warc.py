"""Read and write web pages as deterministic WARC archives that are byte-identical on any cluster.

Invalid and duplicate rows are handled as described in `corpus`, with `page_id` as the id and `html` as the text.
Characters that are invalid in a URI are percent-encoded, and a page without a URL is stored as `urn:page:ID`.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from idmend.llm.arrays import iter_rows
from idmend.llm.corpus import deduplicate_by_id, sanitize_text
from idmend.llm.shards import (
    RANGE_BYTES,
    DatasetFolder,
    create_folder,
    resolve_folder,
    compute_range_boundaries,
    read_manifest,
    range_partition_and_sort,
)
from idmend.llm.warc_records import page_record, read_pages, warcinfo_record
from idmend.operators.joins import lookup
from idmend.sources import scratch

MAX_FILE_BYTES = 1_000_000_000
# Below this size, storing a payload takes less space than referencing it with a revisit record.
MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
RECORD_HEAD_BYTES = 500
READ_BATCH_BYTES = 8_000_000

_FILE_SCHEMA = "name string, n_bytes long, sha256 string, n_pages long, first_page_id long, last_page_id long"
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file_name": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime = UNKNOWN_DATE,
    max_file_bytes: int = MAX_FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> list[dict]:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new folder and return the manifest.

    Pages are sorted into range partitions of about `range_bytes`, one per task. A task rolls over to a new file
    when a record would push the compressed size over `max_file_bytes`; an oversized record gets its own file.
    Among pages with the same payload, the smallest id gets a response record and the rest get revisit records.
    Null `html` becomes an empty payload, and empty input produces an empty manifest.
    """
    folder = create_folder(pages.sparkSession, path)
    payload = sanitize_text("html").cast("binary").alias("payload")
    sanitized_df = pages.select(
        F.col("page_id").cast("long"), sanitize_text("url").alias("url"), payload
    )
    records_df = deduplicate_by_id(sanitized_df, "page_id", "payload")
    digests_df = scratch.stage(
        records_df.select(
            "page_id",
            "url",
            F.length("payload").alias("size"),
            F.sha2("payload", 256).alias("digest"),
        )
    )
    sizes_df = digests_df.select("page_id", F.col("size") + RECORD_HEAD_BYTES).toDF(
        "id", "n_bytes"
    )
    # Sorting each revisit marker row directly before its page avoids a join, so payloads are shuffled only once.
    combined_df = records_df.unionByName(
        _find_revisits(digests_df), allowMissingColumns=True
    )
    flagged_df = combined_df.withColumn("is_page", F.col("original").isNull())
    sorted_df = range_partition_and_sort(
        flagged_df,
        compute_range_boundaries(sizes_df, range_bytes),
        "page_id",
        "is_page",
    )

    write_partition = partial(
        _write_range,
        folder,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        max_file_bytes,
    )
    written_files = sorted(
        sorted_df.mapInArrow(write_partition, _FILE_SCHEMA).collect()
    )
    manifest = [
        {"number": index, **file.asDict()} for index, file in enumerate(written_files)
    ]
    folder.publish(manifest)
    return manifest


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages from a folder written by `write_warc`, verifying all digests.

    Each row has `page_id`, `url`, `record_type`, `payload_bytes`, `payload_digest` and `file_name`. Response
    records include the `payload`; for revisit records, `refers_to` is the id of the page that stores it.
    """
    read_partition = partial(_read_files, resolve_folder(spark, path))
    return read_manifest(spark, path, _FILE_SCHEMA).mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def _find_revisits(digests_df: DataFrame) -> DataFrame:
    """Return the `page_id` of each page that duplicates an earlier payload, along with the `original` page."""
    eligible_df = digests_df.where(F.col("size") >= MIN_REVISIT_BYTES)
    counts_df = eligible_df.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates_df = counts_df.where(F.col("n") > 1)
    is_revisit = F.col("page_id") != F.col("original.page_id")
    return lookup(
        eligible_df.drop("url"), duplicates_df, "digest", "inner", where=is_revisit
    ).select("page_id", "original")


def _iter_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[tuple[int, bytes]]:
    original = None
    for row in iter_rows(batches):
        if row["is_page"]:
            yield row["page_id"], page_record(
                row["page_id"], row["url"], row["payload"], date, original
            )
        original = row["original"]


def _write_range(
    folder: DatasetFolder,
    date: str,
    max_file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    members = _iter_gzip_members(chain([first_batch], batches), date)
    file_numbers = count()
    page_id, member = next(members)
    while member:
        name = f"pages-{first_batch['range_no'][0].as_py():06d}-{next(file_numbers):05d}.warc.gz"
        warcinfo = warcinfo_record(name, date)
        digest = hashlib.sha256(warcinfo)
        n_bytes = len(warcinfo)
        n_pages = 0
        first_id = page_id
        with folder.commit(name) as archive:
            archive.write(warcinfo)
            while member and (n_bytes + len(member) <= max_file_bytes or not n_pages):
                archive.write(member)
                digest.update(member)
                n_bytes, n_pages, last_id = n_bytes + len(member), n_pages + 1, page_id
                page_id, member = next(members, (None, None))
        entry = {
            "name": name,
            "n_bytes": n_bytes,
            "sha256": digest.hexdigest(),
            "n_pages": n_pages,
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"first_page_id": first_id, "last_page_id": last_id}]
        )


def _read_files(
    folder: DatasetFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in iter_rows(batches):
        pages, n_bytes, n_pages = [], 0, 0
        with folder.open(file["name"]) as stream, gzip.GzipFile(
            fileobj=stream
        ) as archive:
            for n_pages, page in enumerate(read_pages(archive), start=1):
                pages.append(page | {"file_name": file["name"]})
                n_bytes += page["payload_bytes"] + RECORD_HEAD_BYTES
                if n_bytes >= READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                    pages, n_bytes = [], 0
        if n_pages != file["n_pages"]:
            raise OSError(
                f"{file['name']} holds {n_pages} pages, but the manifest gives {file['n_pages']}."
            )
        yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
