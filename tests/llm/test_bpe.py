"""Test the prefix encoder against rank-ordered BPE merges, and full-text encoding against the tokenizers library."""

import hashlib
import os
import random
import struct
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import write_data_dir, documents, make_edge_case_documents
from zonecast.llm import bpe, queries

TEXT_FRAGMENTS = [
    "The",
    "quick",
    "it's",
    "WE'LL",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "2024",
    "½",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "数据",
    "😀",
    "aaaaaaa",
    "!!!",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x1c",
    "\x85",
    "\u200b",
]


def generate_mixed_texts() -> list[tuple[int, str]]:
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=size % 30)) for size in range(200)]
    code_points = [code for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts += [
        "".join(f"{chr(code)}a " for code in rng.choices(code_points, k=3))
        for _ in range(600)
    ]
    return list(enumerate(texts))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.text("ab", min_size=1, max_size=30),
    st.sampled_from(["", "</w>"]),
)
def test_prefix_encoder_matches_rank_ordered_merges(seed, word, suffix):
    rng, merges = random.Random(seed), []
    tokens = sorted({"a", "b", "a" + suffix, "b" + suffix})
    for _ in range(25):
        left, right = rng.choices(
            tokens, [len(token.removesuffix(suffix)) ** -2 for token in tokens], k=2
        )
        if left + right not in tokens and "<" not in left:
            merges.append((left, right))
            tokens.append(left + right)

    subwords = [*word[:-1], word[-1] + suffix]
    while ranked_pairs := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(subwords))
        if pair in merges
    ]:
        _, pos = min(ranked_pairs)
        subwords[pos : pos + 2] = [subwords[pos] + subwords[pos + 1]]
    encoder = bpe.PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, suffix
    )
    assert [tokens[token_id] for token_id in encoder.encode(word)] == subwords


def test_digests_match_tokenizers_library(spark, tmp_path):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    rows = generate_mixed_texts() + make_edge_case_documents()

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    actual = queries.token_digests(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(row[0], row[1] or "") for row in rows
    )


def test_lossless_tokenizer_round_trips_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = generate_mixed_texts()
    tokenizer = Tokenizer.from_file(path)
    encoded_df = bpe.encode(documents(spark, texts).coalesce(1), path)
    actual = {
        row.doc_id: list(struct.unpack(f"<{row.n_tokens}I", row.ids))
        for row in encoded_df.collect()
    }
    assert actual == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts
    }
    assert dict(bpe.decode(encoded_df, path).collect()) == dict(texts)


def test_decode_skips_unknown_ids_and_treats_null_as_empty(spark):
    rows = [
        (1, struct.pack("<3I", 518, 2**32 - 1, 49407)),
        (2, None),
        (None, struct.pack("<I", 0)),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1)
    decoded_df = bpe.decode(encoded_df, queries.default_tokenizer_path())
    assert dict(decoded_df.collect()) == {1: "the</w> <|endoftext|>", 2: "", None: "!"}


def test_encode_handles_empty_input_and_rejects_unsupported_tokenizer(spark, tmp_path):
    assert (
        bpe.encode(documents(spark, []), queries.default_tokenizer_path()).count() == 0
    )
    (tmp_path / "other.json").write_text(
        '{"model": {"type": "WordPiece"}, "normalizer": null}'
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))
