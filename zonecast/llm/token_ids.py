"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level tokenizer never merges a visible character with the whitespace after it, or a letter with a
following comma or full stop. Texts are split into *words* at these boundaries, and a text's token ids are the
concatenation of its words' ids. Other tokenizers fall back to encoding whole texts.
"""

import functools
import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from zonecast.llm.batches import concat_ranges

_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters, keyed by encoded length.
_WHITESPACE_LEAD_BYTES = {2: [0xC2], 3: [0xE1, 0xE2, 0xE3]}


@functools.lru_cache(maxsize=1)
def load_encoder(definition: str) -> "WordEncoder":
    """Load an encoder from tokenizer JSON. Each worker reuses the encoder and its word cache across tasks."""
    return WordEncoder(definition)


class WordEncoder:
    """Caching encoder that matches ``tokenizers`` with ``add_special_tokens=False`` and no truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_words = _splits_before_spaces(config)
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.bincount(
            list(token_lengths), list(token_lengths.values())
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        if not self._by_words:
            id_lists = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.cumsum(
                list(map(len, id_lists))
            )
        data, text_offsets = _to_byte_buffer(texts)
        is_word_start = _word_start_mask(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        token_counts = np.diff(self._bounds)[cache_indices]
        ends = np.r_[0, np.cumsum(token_counts)][
            word_offsets.searchsorted(text_offsets[1:])
        ]
        return self._ids[concat_ranges(self._bounds[cache_indices], token_counts)], ends

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        # Encode adjacent words in a single call when the tokenizer would split them anyway.
        data, offsets = _to_byte_buffer(words)
        is_chunk_boundary = ~_word_start_mask(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = _to_string_array(data, offsets[is_chunk_boundary]).to_pylist()
        id_lists = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        # Every byte belongs to exactly one token, so cumulative token lengths give the word boundaries.
        ends = np.cumsum(self._token_bytes[ids]).searchsorted(offsets[1:], "right")
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._bounds = (
            np.r_[self._ids, ids],
            np.r_[self._bounds, len(self._ids) + ends],
        )


def _splits_before_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_safe = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s,.]", token["content"])
        )
        for token in config["added_tokens"]
    )
    return (
        added_tokens_are_safe
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    )


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the texts' concatenated bytes and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points over byte offsets 0 to ``len(data)`` inclusive. Both ends are False."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    for size, lead_bytes in _WHITESPACE_LEAD_BYTES.items():
        mask[size:-1] &= (data[:-size] < lead_bytes[0]) | (
            data[:-size] > lead_bytes[-1]
        )
    mask[1:-1] |= ((data[1:] == ord(",")) | (data[1:] == ord("."))) & (
        data[:-1] - ord("a") < 26
    )
    return mask
