"""Test tokenization and the round trip of token IDs through flat files."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from idmend.llm import tokens
from idmend.llm.queries import VOCABULARY_FILE, token_file_round_trip
from idmend.llm.token_files import read_token_files, write_token_files
from idmend.llm.tokens import ID_TYPE, Encoder, tokenizer_file
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    make_corpus_df,
    generate_text,
    expected_texts_by_id,
)

FRAGMENTS = [*"aZİΣß1.,' \n\t\x1c\x85 ́가字😀", "'s", "<|endoftext|>", "word"]
ROWS = [*EDGE_CASE_ROWS, *[(n, generate_text(n, 50)) for n in range(200)]]


def ids_in(binary):
    return np.frombuffer(binary, ID_TYPE).tolist()


@settings(max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert list(
        map(ids_in, encoder.encode_documents(pa.array(texts, pa.string())))
    ) == list(map(plain_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 20)
    for text in (generate_text(seed, 100) for seed in range(4)):
        assert ids_in(encoder.encode_documents(pa.array([text]))[0]) == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    extra_space_ids, single_space_ids = Encoder(
        tokenizer_file("byte_bpe_50k.json"), 0
    ).encode(pa.array(["a  b\n", "a b"]))
    assert len(extra_space_ids) > len(single_space_ids)


def test_round_trip_preserves_all_documents_in_id_order(
    spark, tmp_path, sample_rows, plain_ids
):
    rows = [*sample_rows, *EDGE_CASE_ROWS]
    token_ids = {
        doc_id: plain_ids(text) for doc_id, text in expected_texts_by_id(rows).items()
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    assert sorted(
        collect_rows(
            token_file_round_trip(
                spark, write_tables(tmp_path, documents=make_corpus_df(spark, rows))
            )
        )
    ) == [
        (
            doc_id,
            start,
            len(token_ids[doc_id]),
            zlib.crc32(np.array(token_ids[doc_id], "<u4")),
        )
        for doc_id, start in zip(token_ids, offsets)
    ]


@pytest.mark.parametrize(("end_id", "token_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_can_be_memory_mapped_with_numpy(
    spark, tmp_path, plain_ids, end_id, token_type
):
    encoder = Encoder(tokenizer_file(VOCABULARY_FILE), end_id)
    write_token_files(
        make_corpus_df(spark, ROWS), encoder, str(tmp_path), shard_bytes=20_000
    )
    manifest = list(
        map(json.loads, (tmp_path / "manifest.jsonl").read_text().splitlines())
    )
    assert len(manifest) > 3

    memmap_rows, n_tokens = [], 0
    for shard in manifest:
        assert (shard["token_type"], shard["token_base"], shard["document_base"]) == (
            token_type,
            n_tokens,
            len(memmap_rows),
        )
        token_ids, offsets, doc_ids = (
            np.memmap(tmp_path / f"{shard['name']}.{extension}", dtype, "r")
            for extension, dtype in [
                ("tokens", token_type),
                ("offsets", "<u8"),
                ("doc_ids", "<i8"),
            ]
        )
        memmap_rows += [
            (doc_id, n_tokens + int(start), token_ids[start:end].tolist())
            for doc_id, start, end in zip(doc_ids, offsets, offsets[1:])
        ]
        n_tokens += len(token_ids)
    assert [row[::2] for row in memmap_rows] == [
        (doc_id, [*plain_ids(text)[:-1], end_id])
        for doc_id, text in expected_texts_by_id(ROWS).items()
    ]
    spark_rows = collect_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "ids"
    )
    assert (
        sorted(
            (doc_id, start, ids_in(token_ids))
            for doc_id, start, token_ids in spark_rows
        )
        == memmap_rows
    )


def test_rejects_existing_dataset_on_write_and_truncated_file_on_read(
    spark, tmp_path, encoder
):
    documents = make_corpus_df(spark, [(1, "a few words")])
    [shard] = write_token_files(documents, encoder, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(documents, encoder, str(tmp_path))
    # Simulate a truncated token file.
    (tmp_path / f"{shard['name']}.tokens").write_bytes(b"\0\0")
    with pytest.raises(Exception, match="sizes that the manifest gives"):
        read_token_files(spark, str(tmp_path)).collect()
