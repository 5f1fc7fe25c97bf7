"""Test lossless round trips for Simple-8b and token files, and check token IDs against the underlying tokenizer."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from labelwright.llm import simple8b, tokenizing
from labelwright.llm.token_files import (
    pack_segment,
    read_token_files,
    unpack_segment,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)

RUNS = st.lists(st.tuples(st.integers(0, 17), st.integers(1, 700)), max_size=8)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return tokenizing.TextEncoder(
        Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    )


@settings(deadline=None)
@given(RUNS, st.sampled_from([0, 3, 1023, simple8b.RANKED_IDS]))
def test_simple8b_round_trips_full_array_and_single_block(runs, ranked_ids):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [np.empty(0, int), *(rng.integers(0, 2**bits, count) for bits, count in runs)]
    )
    encoded = simple8b.encode(ids.astype(np.uint32), ranked_ids)
    assert np.array_equal(simple8b.decode(encoded), ids)
    assert np.array_equal(
        simple8b.decode(encoded, slice(1, 2)),
        ids[simple8b.BLOCK_IDS : 2 * simple8b.BLOCK_IDS],
    )


def test_selectors_maximize_codes_per_word():
    widths = np.repeat(simple8b.WIDTHS, simple8b.COUNTS).astype(np.uint8)
    starts, selectors = simple8b._choose_selectors(widths)
    assert list(selectors) == list(range(16)) and list(np.diff(starts)) == list(
        simple8b.COUNTS[:-1]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(" \t\n\x0b\x1c\x85\xa0'sΣİé.1<|>")
        | st.text("aZÉİßᄀ ᅡ.!#"),
        max_size=6,
    )
)
@example(["\u095d!.", "<|ENDOFTEXT|>. It'S, É."])
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.by_word
        and encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    )


@pytest.mark.parametrize(
    ("steps", "added_tokens", "by_word"),
    [
        ({"pre_tokenizer": pre_tokenizers.Whitespace()}, [], True),
        ({"pre_tokenizer": pre_tokenizers.BertPreTokenizer()}, ["[SEP]"], True),
        ({"pre_tokenizer": pre_tokenizers.WhitespaceSplit()}, [], False),
        ({"normalizer": normalizers.NFC()}, [], False),
        (
            {
                "normalizer": normalizers.Sequence(
                    [normalizers.Lowercase(), normalizers.Replace("w y", "wy")]
                )
            },
            [],
            False,
        ),
        ({}, ["new york"], False),
        ({}, ["etc."], False),
        ({}, [AddedToken("York", normalized=False)], False),
    ],
)
def test_tokenizer_config_determines_per_word_encoding(
    encoder, steps, added_tokens, by_word
):
    tokenizer = Tokenizer.from_str(encoder.tokenizer.to_str())
    for name, step in steps.items():
        setattr(tokenizer, name, step)
    tokenizer.add_tokens(added_tokens)
    texts = [
        "In New York, etc. [SEP] it's",
        " a\ttest,\n\nof 12 34 (\u00c9\u0301) \u0301x\r\n\x0b\x0c End!! Fine*# ",
        "",
    ]
    custom_encoder = tokenizing.TextEncoder(tokenizer.to_str())
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        custom_encoder.by_word == by_word
        and custom_encoder.encode(pa.array(texts)).to_pylist() == expected
    )


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    for text in (generate_text(400, seed) for seed in range(6)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encoder.tokenizer.encode(text).ids
        ]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, tmp_path, tokenizer_dir, vocabulary
):
    session = spark.newSession()
    output_dir = str(tmp_path / "token files")
    tokenizer_path = f"{tokenizer_dir}/{vocabulary}"
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        EDGE_CASE_ROWS
        + make_document_rows(generate_text(seed * 5, seed) for seed in range(60))[::-1]
    )
    write_token_files(
        documents(session, rows),
        output_dir,
        tokenizer_path,
        end_id=2,
        segment_text_bytes=4000,
    )
    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)

    assert len(list(Path(output_dir).glob("*.s8b"))) == 3
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text, _ in rows
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )
    assert all(
        (row.n_tokens, row.ids_crc32)
        == (len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        for row in stored
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, tokenizer_path, end_id=2)


def test_corrupt_segment_is_rejected():
    segment = pack_segment(pa.array([7]), np.array([3]), np.array([5, 5, 2], np.uint32))
    # One byte is corrupted on purpose.
    with pytest.raises(ValueError, match="damaged"):
        unpack_segment(segment[:-1] + b"\x01")


def test_empty_input_round_trips(spark, tmp_path, tokenizer_dir):
    write_token_files(
        documents(spark, []),
        f"{tmp_path}/tokens",
        f"{tokenizer_dir}/word_bpe_49k.json",
        end_id=2,
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
