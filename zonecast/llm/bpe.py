"""Exact byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding
the pair's concatenated text returns the same two tokens (Berglund and van der Merwe, 2023). Dropping the last
token of a valid encoding leaves a valid encoding, so every prefix of a word has a unique last token. An
Aho-Corasick automaton finds the tokens that are suffixes of each prefix, and the one compatible with the
preceding token is stored. Backtracking from the end of the word yields the token ids in linear time.

The ``tokenizers`` library pre-tokenizes only the texts that ``bpe_words`` cannot handle; its model is not used.
Ids are packed as little-endian uint32 to match the training shard format. No step requires a shuffle.
"""

import functools
import json
import math
import re
import struct
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from zonecast.llm.batches import map_texts
from zonecast.llm.bpe_words import make_fast_splitter, to_byte_level
from zonecast.llm.corpus import valid_text
from zonecast.llm.worker_memory import kept_while_used
from zonecast.sources.files import HadoopFiles
from zonecast.sources.workspace import ship_package

ID_BYTES = 4

_WORD_END = "\n"
_UNMERGED = -1
_PAIR_CACHE_SIZE = 2**18
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 256


def encode(docs: DataFrame, tokenizer_path: str, round_trip: bool = False) -> DataFrame:
    """Tokenize documents into ``doc_id``, packed ``ids`` and ``n_tokens``, plus ``decoded`` if ``round_trip`` is set.

    ``tokenizer_path`` is a driver-local path or URI of a byte-level BPE file in ``tokenizers`` format.
    Special tokens are recognised in the text but never added, and no truncation or padding is applied.
    Null or empty text produces no tokens. Rows are encoded independently, so null or duplicate document
    ids and duplicate rows are preserved. Empty input returns no rows; other columns are ignored.
    """
    tokenizer_broadcast = _share(docs.sparkSession, tokenizer_path)

    def encode_texts(batch: pa.RecordBatch) -> dict:
        codec = _load_codec(tokenizer_broadcast.value)
        ids = list(map(codec.encode, batch["text"].to_pylist()))
        columns = {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "n_tokens": [len(packed) // ID_BYTES for packed in ids],
        }
        return columns | {"decoded": codec.decode(ids)} if round_trip else columns

    texts = docs.select(docs["doc_id"].cast("long"), valid_text(docs))
    schema = (
        "doc_id bigint, ids binary, n_tokens bigint" + ", decoded string" * round_trip
    )
    return map_texts(texts, encode_texts, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``ids``, returning ``doc_id`` and the ``decoded`` text with special tokens included.

    Null ``ids`` decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    tokenizer_broadcast = _share(encoded.sparkSession, tokenizer_path)

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _load_codec(tokenizer_broadcast.value).decode(
                batch["ids"].fill_null(b"").to_pylist()
            )
            yield pa.record_batch([batch["doc_id"], texts], ["doc_id", "decoded"])

    ids_df = encoded.select(encoded["doc_id"].cast("long"), "ids")
    return ids_df.mapInArrow(decode_ids, "doc_id bigint, decoded string")


class PrefixEncoder:
    """Encodes individual words using a vocabulary and its rank-ordered merges."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        word_suffix: str = "",
    ):
        self._word_end = _WORD_END if word_suffix else ""
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        id_to_token = {
            token_id: token[0] + self._word_end * (len(token) > 1)
            for token, token_id in vocabulary.items()
            if token[1:] in ("", word_suffix)
        }
        self._origins = {
            token_id: (_UNMERGED, token_id, token_id) for token_id in id_to_token
        }
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            # Skip unreachable tokens, whose own text encodes to a different sequence.
            if id_to_token.keys() >= set(pair) and self._stay_apart(*pair, until=rank):
                self._origins[vocabulary[left + right]] = (rank, *pair)
                id_to_token[vocabulary[left + right]] = (
                    id_to_token[pair[0]] + id_to_token[pair[1]]
                )
        self._automaton = ahocorasick.Automaton()
        for token_id, token in id_to_token.items():
            self._automaton.add_word(token, (token_id, len(token)))
        self._automaton.make_automaton()
        self._compatible = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a word. All of its characters must be in the vocabulary."""
        word += self._word_end
        last_tokens = [None] * len(word)
        is_compatible = self._compatible
        for end, match in self._automaton.iter(word):
            if last_tokens[end] is None:
                token_id, length = match
                if length > end or is_compatible(
                    last_tokens[end - length][0], token_id
                ):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes the merges that built the tokens in reverse order. On equal ranks, the leftmost merge applies first.
        """
        while self._ranks.get((left, right), math.inf) >= until:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, until = left_inner, left_rank
            elif right_rank != _UNMERGED:
                right, until = right_inner, right_rank + 1
            else:
                return True
        return False


class _WordCache(dict):
    """Cache of packed token ids for short words, cleared when full."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        ids = self._compute(key)
        if len(key) + len(ids) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = ids
        return ids


class _Codec:
    """Text encoder and decoder built from the contents of a tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        encoder = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._spellings = pa.array(
            [*map(id_to_token.get, range(max(id_to_token) + 1)), None]
        )

        pipeline = tokenizers.Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._split_words = pipeline.pre_tokenizer.pre_tokenize_str
        self._decoder = pipeline.decoder
        self._split_quickly = make_fast_splitter(spec)
        self._spelled_words = _WordCache(lambda word: _pack_ids(encoder.encode(word)))
        self._plain_words = _WordCache(
            lambda word: _pack_ids(encoder.encode(to_byte_level(word)))
        )

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        chunks = []
        for index, segment in enumerate(self._split_added(text)):
            if index % 2:
                chunks.append(_pack_ids([self._added[segment]]))
            elif (words := self._split_quickly(segment)) is not None:
                chunks.extend(map(self._plain_words.__getitem__, words))
            else:
                chunks.extend(
                    self._spelled_words[word]
                    for word, _ in self._split_words(self._normalize(segment))
                )
        return b"".join(chunks)

    def decode(self, packed: list[bytes]) -> pa.Array:
        """Decode packed token ids to texts. Tokens are joined with spaces if the tokenizer has no decoder."""
        ids = np.minimum(
            np.frombuffer(b"".join(packed), "<u4"), len(self._spellings) - 1
        )
        tokens = self._spellings.take(ids)
        offsets = np.cumsum([0, *map(len, packed)]) // ID_BYTES
        n_skipped = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        token_lists = pa.ListArray.from_arrays(offsets - n_skipped, tokens.drop_null())
        if self._decoder:
            return pa.array(
                map(self._decoder.decode, token_lists.to_pylist()), pa.string()
            )
        return pc.binary_join(token_lists, " ")


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@kept_while_used
def _load_codec(content: str) -> _Codec:
    return _Codec(content)


def _share(spark: SparkSession, path: str) -> Broadcast:
    """Check that a tokenizer file is supported and broadcast it. Its size is independent of the corpus size."""
    ship_package(spark)
    content = (
        HadoopFiles(spark, path if "://" in path else "file:///").read(path).decode()
    )
    spec = json.loads(content)
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "byte_fallback",
    )
    unsupported_token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(spec["normalizer"]),
    )
    if (
        "merges" not in spec["model"]
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or any(map(spec["model"].get, unsupported_model_options))
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(content)
