"""Test WARC round trips, record format and deterministic output. All pages are synthetic."""

import hashlib
import re
import zlib

import pytest
from pyspark.errors import AnalysisException

from idmend.llm.corpus import read_table
from idmend.llm.queries import warc_round_trip
from idmend.llm.shards import (
    DatasetFolder,
    compute_range_boundaries,
    range_partition_and_sort,
)
from idmend.llm.warc import read_warc, write_warc
from tests.helpers import SimulatedFailure, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    write_tables,
    make_corpus_df,
    generate_text,
    expected_texts_by_id,
)

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_WITH_WARC_HEADER = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n</p>"
ROWS = [
    *[(page_id, "http://odd.example/", html) for page_id, html in EDGE_CASE_ROWS],
    *[
        (
            5000 + n,
            f"http://many.example/{n}",
            generate_text(n if n % 3 else "copy", 60),
        )
        for n in range(150)
    ],
    *[(6000 + n, None, "é" * (49 + n // 2)) for n in range(4)],
    (7000, "http://ü.example/a b\r\nWARC-Type: x", HTML_WITH_WARC_HEADER),
]
LIMITS = {"max_file_bytes": 8_000, "range_bytes": 40_000}


def read_files(directory):
    return {path.name: path.read_bytes() for path in directory.iterdir()}


def iter_gzip_members(archive):
    while archive:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(archive)
        archive = decompressor.unused_data


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archives") / "with space"
    return output_dir, write_warc(
        make_corpus_df(spark, ROWS, PAGES_SCHEMA), str(output_dir), **LIMITS
    )


def test_round_trip_returns_each_page_as_response_or_revisit_of_original(
    spark, salted, tmp_path, sample_dir
):
    rows = [*collect_rows(read_table(spark, sample_dir, "pages")), *ROWS]
    expected = []
    first_id_by_payload = {}
    for page_id, html in expected_texts_by_id(row[::2] for row in rows).items():
        payload = html.encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    result = warc_round_trip(
        spark, write_tables(tmp_path, pages=make_corpus_df(spark, rows, PAGES_SCHEMA))
    )
    assert sorted(collect_rows(result.drop("file_name"))) == expected


def test_payloads_and_urls_cannot_corrupt_records(spark, written):
    pages = collect_by_id(read_warc(spark, str(written[0])))
    assert pages[7000]["payload"] == HTML_WITH_WARC_HEADER.encode()
    assert pages[7000]["url"] == "http://%C3%BC.example/a%20b%0D%0AWARC-Type:%20x"
    assert pages[6000]["url"] is None and pages[6003]["payload"] is None


def test_output_is_independent_of_row_order_and_partitioning(spark, tmp_path, written):
    write_warc(
        make_corpus_df(spark, ROWS[::-1], PAGES_SCHEMA).repartition(5),
        str(tmp_path),
        **LIMITS,
    )
    assert read_files(tmp_path) == read_files(written[0])


def test_files_roll_over_by_compressed_size_and_match_manifest(written):
    files = read_files(written[0])
    manifest = written[1]
    assert files.keys() == {"manifest.jsonl", *(entry["name"] for entry in manifest)}
    assert len({entry["name"].split("-")[1] for entry in manifest}) in range(
        2, len(manifest)
    )
    assert all(
        previous["last_page_id"] < current["first_page_id"]
        for previous, current in zip(manifest, manifest[1:])
    )
    for entry in manifest:
        archive = files[entry["name"]]
        assert (len(archive), hashlib.sha256(archive).hexdigest()) == (
            entry["n_bytes"],
            entry["sha256"],
        )
        assert len(archive) <= LIMITS["max_file_bytes"] or entry["n_pages"] == 1


def test_records_are_valid_gzip_members_and_revisits_reference_responses(written):
    records = {}
    for entry in written[1]:
        for index, member in enumerate(
            iter_gzip_members((written[0] / entry["name"]).read_bytes())
        ):
            header, block = re.fullmatch(
                rb"(?s)WARC/1\.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", member
            ).groups()
            fields = dict(
                line.split(": ", 1) for line in header.decode("ascii").split("\r\n")
            )
            assert int(fields["Content-Length"]) == len(block) and (
                fields["WARC-Type"] == "warcinfo"
            ) == (index == 0)
            assert (
                fields["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(block).hexdigest()}"
            )
            assert records.setdefault(fields["WARC-Record-ID"], fields) is fields
    revisits = [
        fields for fields in records.values() if fields["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 50
    assert all(
        records[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        for revisit in revisits
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [(b"first", b"f1rst", "damaged"), (b"second", None, "manifest")],
)
def test_detects_corrupt_or_missing_records(spark, tmp_path, old, new, complaint):
    [entry] = write_warc(
        make_corpus_df(spark, [(1, "u", "first"), (2, "u", "second")], PAGES_SCHEMA),
        str(tmp_path),
    )
    archive = tmp_path / entry["name"]
    # Simulate a corrupt record, or a missing record when `new` is None.
    remaining_members = [
        member
        for member in iter_gzip_members(archive.read_bytes())
        if new or old not in member
    ]
    members = [member.replace(old, new or old) for member in remaining_members]
    archive.write_bytes(b"".join(zlib.compress(member, wbits=31) for member in members))
    with pytest.raises(Exception, match=complaint):
        read_warc(spark, str(tmp_path)).collect()


def test_failed_write_commits_no_file_or_dataset(spark, tmp_path):
    folder = DatasetFolder(tmp_path.as_uri())
    with pytest.raises(SimulatedFailure), folder.commit("file") as stream:
        stream.write(b"half")
        raise SimulatedFailure
    assert not (tmp_path / "file").exists()
    for _ in range(2):
        with folder.commit("file") as stream:
            stream.write(b"whole")
    assert (tmp_path / "file").read_bytes() == b"whole"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_warc(spark, str(tmp_path))


def test_range_partitions_are_balanced_by_byte_size(spark):
    sizes = spark.range(4000).selectExpr(
        "id * id AS id", "IF(id < 400, 900, 100) AS n_bytes"
    )
    range_sizes = (
        range_partition_and_sort(sizes, compute_range_boundaries(sizes, 100_000), "id")
        .groupBy("range_no")
        .sum("n_bytes")
    )
    assert all(
        50_000 < total_bytes < 160_000
        for _, total_bytes in sorted(collect_rows(range_sizes))[:-1]
    )
