"""Test token files against the tokenizers library and a token-by-token reference decoder."""

import bisect
import itertools
import json
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import rows
from tests.llm.samples import (
    write_data_dir,
    documents,
    make_edge_case_documents,
    generate_text,
)
from zonecast.llm import queries, rans, token_files
from zonecast.llm.token_files import TokenLayout
from zonecast.llm.token_ids import WordEncoder

HYPOTHESIS_SETTINGS = settings(deadline=None, derandomize=True)
SMALL_LAYOUT = TokenLayout(
    block_tokens=3000, file_blocks=2, lanes=8, checkpoint_steps=50
)
TEXT_FRAGMENTS = [*" \n\t\r\x85\xa0\u2003\u3000\x1c", *"aZé数😀1,.'", "'s"]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return queries.default_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> WordEncoder:
    return WordEncoder(Path(tokenizer_path).read_text())


@pytest.fixture(scope="module")
def corpus(spark, tokenizer_path, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    docs = documents(
        spark, [(seed * 37 % 200, generate_text(seed, 3 * seed)) for seed in range(200)]
    )
    token_files.write_tokens(docs, tokenizer_path, output_dir, SMALL_LAYOUT)
    return output_dir


def reference_encode(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_decode(content: bytes, frequencies: list[int]) -> list[int]:
    """Decode all token IDs in a file using only the documented file format."""
    starts = [*itertools.accumulate(frequencies, initial=0)]
    ids = []
    offset = 0
    while offset < len(content):
        magic, _, lanes, steps, n_documents, _, size = struct.unpack_from(
            "<4s4sIIIQQ", content, offset
        )
        checkpoints_offset = offset + 36 + 17 * n_documents
        states = list(
            struct.unpack_from(f"<{lanes}q", content, checkpoints_offset + 12)
        )
        pos = checkpoints_offset + -(-size // (lanes * steps)) * (12 + 8 * lanes)
        for lane in (token % lanes for token in range(size)):
            quotient, slot = divmod(states[lane], 2**20)
            ids.append(bisect.bisect_right(starts, slot) - 1)
            states[lane] = frequencies[ids[-1]] * quotient + slot - starts[ids[-1]]
            if states[lane] < 2**31:
                states[lane], pos = (
                    states[lane] << 32 | struct.unpack_from("<I", content, pos)[0],
                    pos + 4,
                )
        assert (magic, set(states)) == (b"RANB", {2**31})
        assert struct.unpack_from("<I", content, pos)[0] == zlib.crc32(
            content[offset:pos]
        )
        offset = pos + 4
    return ids


@settings(HYPOTHESIS_SETTINGS, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_reference_tokenizer(library, encoder, texts):
    ids, ends = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [chunk.tolist() for chunk in np.split(ids, ends[:-1])] == [
        reference_encode(library, text) for text in texts
    ]


def test_encoder_falls_back_to_full_text_when_tokenizer_may_merge_words(tokenizer_path):
    config = json.loads(Path(tokenizer_path).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = WordEncoder(json.dumps(config)).encode(pa.array(["one, two\nthree"]))
    assert ids.tolist() == reference_encode(
        Tokenizer.from_str(json.dumps(config)), "one, two\nthree"
    )


@HYPOTHESIS_SETTINGS
@given(
    st.integers(1, 900),
    st.sampled_from([1, 3, 70_000]),
    st.integers(1, 40),
    st.integers(1, 9),
    st.data(),
)
def test_any_block_range_decodes_from_checkpoints(size, vocab_size, lanes, steps, data):
    ids = (vocab_size - np.random.default_rng(size).zipf(1.3, size)) % vocab_size
    table = rans.FrequencyTable.of_counts(np.bincount(ids))
    assert table.frequencies.sum() == 2**rans.SCALE_BITS
    start = data.draw(st.integers(0, size - 1))
    stop = data.draw(st.integers(start + 1, size))
    assert (
        rans.decode(rans.encode(ids, table, lanes, steps), table, start, stop).tolist()
        == ids[start:stop].tolist()
    )


def test_encoded_size_is_near_entropy_and_corruption_is_isolated_to_its_segment():
    ids = np.random.default_rng(0).zipf(1.2, 400_000) % 5000
    counts = np.bincount(ids)
    table = rans.FrequencyTable.of_counts(counts)
    encoded = rans.encode(ids, table, lanes=64, steps=1000)
    assert 32 * len(encoded.words) < -1.005 * np.log2(counts[ids] / len(ids)).sum()
    encoded.words[10] ^= 1
    assert (rans.decode(encoded, table, 64_000) == ids[64_000:]).all()
    with pytest.raises(rans.CorruptTokensError):
        rans.decode(encoded, table)


def test_edge_case_rows_round_trip_in_order_and_match_reference_tokenizer(
    spark, library, tmp_path, stored_plans
):
    docs = [
        (-seed, generate_text(seed, seed)) for seed in range(50)
    ] + make_edge_case_documents()
    actual = rows(
        queries.packed_tokens(
            spark, write_data_dir(tmp_path, documents=documents(spark, docs))
        ),
        "start",
        "doc_id",
        "n_tokens",
        "ids_crc32",
    )
    expected = [
        (row[0], np.array([*reference_encode(library, row[1]), 0], "<u4"))
        for row in docs
    ]
    assert sorted((row[1:] for row in actual), key=repr) == sorted(
        ((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in expected), key=repr
    )
    assert [row[1] for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in docs if row[0] is not None),
    ]
    assert [row[0] for row in actual] == [
        *itertools.accumulate((row[2] for row in actual[:-1]), initial=0)
    ]


def test_start_offsets_are_contiguous_across_shards_and_duplicate_rows(
    spark, tokenizer_path, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 7, -id) AS doc_id", "'a b' AS text"
    )
    manifest = token_files.write_tokens(docs, tokenizer_path, str(tmp_path))
    expected = [
        (3 * index, doc_id) for index, (doc_id,) in enumerate(rows(docs, "doc_id"))
    ]
    assert (
        rows(token_files.read_tokens(spark, str(tmp_path)), "start", "doc_id")
        == expected
    )
    assert max(rows(manifest, "n_documents")) < (1000,)


def test_reference_decoder_reads_token_files(library, corpus):
    table_bytes = Path(corpus, "manifest", "frequencies.bin").read_bytes()
    frequencies = np.frombuffer(table_bytes[4:-4], "<u4").tolist()
    files = sorted(Path(corpus).glob("*.rans"))
    texts = [
        generate_text(seed, 3 * seed)
        for seed in sorted(range(200), key=lambda seed: seed * 37 % 200)
    ]
    expected = [
        token for text in texts for token in (*reference_encode(library, text), 0)
    ]
    assert [
        token
        for file in files
        for token in reference_decode(file.read_bytes(), frequencies)
    ] == expected
    assert len(files) > 5


@pytest.mark.parametrize(
    "start, stop", [(0, 1), (5000, 5000), (40_000, 47_000), (10**9, 10**10)]
)
def test_token_range_returns_overlapping_documents(spark, corpus, start, stop):
    full_df = token_files.read_tokens(spark, corpus)
    expected = full_df.filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    assert rows(token_files.read_tokens(spark, corpus, start, stop)) == rows(expected)


def test_corruption_is_detected_and_corpus_is_committed_once(
    spark, tokenizer_path, tmp_path, stop_before_commit
):
    docs = documents(spark, [(1, generate_text(1, 50))])
    with stop_before_commit():
        token_files.write_tokens(
            documents(spark, [(2, "stopped")]), tokenizer_path, str(tmp_path)
        )
    file = (
        tmp_path
        / token_files.write_tokens(docs, tokenizer_path, str(tmp_path))
        .first()
        .file_name
    )
    assert rows(token_files.read_tokens(spark, str(tmp_path)), "doc_id") == [(1,)]
    with pytest.raises(FileExistsError):
        token_files.write_tokens(docs, tokenizer_path, str(tmp_path))
    # Flip a bit to simulate corruption.
    content = bytearray(file.read_bytes())
    content[40] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="does not match its checksum"):
        token_files.read_tokens(spark, str(tmp_path)).collect()


def test_empty_table(spark, tokenizer_path, tmp_path):
    assert (
        token_files.write_tokens(
            documents(spark, []), tokenizer_path, str(tmp_path)
        ).count()
        == 0
    )
    assert token_files.read_tokens(spark, str(tmp_path)).count() == 0
