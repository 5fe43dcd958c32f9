"""Tests for encoder parity with the tokenizers library and token file round trips."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedpulse.llm import jobs
from feedpulse.llm.token_files import (
    TokenFile,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_file,
    write_token_files,
)
from feedpulse.llm.tokens import TOKEN_ID_DTYPE, Encoder, default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    sorted_rows,
    read_documents,
)

VOCABULARY = Path(default_tokenizer_file())
TOKENIZER = Tokenizer.from_file(str(VOCABULARY))
ENCODER = Encoder(VOCABULARY.read_text("utf-8"), 2)
FRAGMENTS = [*" \n\t\x1c\x85  　aZé語7'.<", "  ", " the", "'s", "'ll", "<|endoftext|>"]


def ids_of(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text, add_special_tokens=False).ids + [2]


def encode_all(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def expected_inventory(rows):
    start, expected = 0, []
    for doc_id, text in normalize_rows(rows):
        ids = np.array(ids_of(text), TOKEN_ID_DTYPE)
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return expected


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(st.text(max_size=9) | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_all(ENCODER, texts) == list(map(ids_of, texts))


def test_encoder_handles_cache_collisions_and_oversized_words(monkeypatch, small_dir):
    monkeypatch.setattr("feedpulse.llm.word_memo.SLOTS", 50)
    encoder = Encoder(VOCABULARY.read_text("utf-8"), 2)
    edge_cases = [" " + "a" * 23, " " + "a" * 24, " " + "\x00" * 13, "\x00" * 24]
    for text in edge_cases * 2 + [text for _, text in read_documents(small_dir)[:40]]:
        assert encode_all(encoder, [text]) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = VOCABULARY.with_name("word_bpe_49k.json").read_text("utf-8")
    texts = ["Two  WORDS\nand more", "", "é"]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encode_all(Encoder(tokenizer_json, 2), texts) == [
        ids_of(text, tokenizer) for text in texts
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_pack_bits_uses_contiguous_little_endian_layout(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(2**bits, size=150), 2**bits - 1
    )
    packed = pack_bits(ids, bits)
    assert len(packed) == 192 * bits // 8
    assert int.from_bytes(packed, "little") == sum(
        int(v) << bits * i for i, v in enumerate(ids)
    )
    assert unpack_bits(packed, bits)[:151].tolist() == ids.tolist()


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_range_read_only_accesses_overlapping_blocks():
    ids, stream = np.arange(1000) * 131, io.BytesIO()
    write_file(
        stream, np.array([5]), np.array([0, 1000]), ids, bits=17, ids_per_block=100
    )
    # Deliberately corrupt the last block.
    token_file = TokenFile(io.BytesIO(stream.getvalue()[:-1] + b"\xff"))
    for start, stop in [(0, 0), (0, 1), (99, 101), (250, 250), (100, 200), (37, 900)]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="block 9"):
        token_file.ids(899, 901)
    with pytest.raises(IndexError):
        token_file.ids(0, 1001)


def test_multiple_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [
        (doc_id, f"document {doc_id} " * (doc_id % 40)) for doc_id in range(300)
    ]
    output_dir = str(tmp_path / "a folder %20")
    manifest = write_token_files(
        make_documents_df(spark, rows), output_dir, str(VOCABULARY), 2, 9000, 500
    )
    columns = ("doc_id", "start", "n_tokens", "token_ids")
    expected = expected_inventory(rows)
    assert manifest.count() > 5
    assert sorted_rows(read_token_files(spark, output_dir), *columns) == expected
    expected_in_range = [row for row in expected if 17 <= row[0] <= 140]
    assert (
        sorted_rows(read_token_files(spark, output_dir, 17, 140), *columns)
        == expected_in_range
    )
    with open(f"{output_dir}/{manifest.first().file}", "rb") as stream:
        assert TokenFile(stream).bits == 16
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), output_dir, str(VOCABULARY))


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), str(VOCABULARY)
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_inventory_job_lists_every_document(spark, small_dir):
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in expected_inventory(read_documents(small_dir))
    ]
    result = jobs.token_file_inventory(spark, small_dir)
    assert sorted_rows(result, "doc_id", "start", "n_tokens", "ids_crc32") == expected
