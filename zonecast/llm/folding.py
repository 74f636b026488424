"""Normalise text for comparison: lowercase it and collapse each run of non-word characters to one space."""

import functools
import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

END = 0
_SPACE = ord(" ")


class NormalizedTexts(NamedTuple):
    """Normalised texts stored in a flat array of code points, each terminated by ``END``.

    Text ``i`` is ``codes[starts[i]:ends[i]]``. ``origins`` maps each code point to its offset in the
    concatenated original texts, where text ``i`` begins at ``raw_starts[i]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    raw_starts: np.ndarray

    def texts(self) -> list[str]:
        """Return the normalised texts as strings."""
        return self.codes.tobytes().decode("utf-32-le").split(chr(END))[:-1]


def fold(texts: Sequence[str]) -> NormalizedTexts:
    """Lowercase the texts, keep letters, marks and digits of any script, and separate words with one space."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    raw_ends = np.cumsum(lengths + 1) - 1
    codes = _build_normalization_table().take(
        np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    )
    codes[raw_ends] = END

    is_word_char = codes > _SPACE
    keep_mask = codes != _SPACE
    keep_mask[1:] |= is_word_char[:-1]
    origins = np.flatnonzero(keep_mask)
    last_offsets = origins[np.searchsorted(origins, raw_ends) - 1]
    keep_mask[last_offsets[codes[last_offsets] == _SPACE]] = False

    origins = np.flatnonzero(keep_mask)
    ends = np.searchsorted(origins, raw_ends)
    return NormalizedTexts(
        codes.take(origins), np.r_[0, ends + 1][:-1], ends, origins, raw_ends - lengths
    )


@functools.cache
def _build_normalization_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _SPACE, "<u4")
    for char in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(char)[0] in "LMN":
            table[ord(char)] = ord(char.lower()[0])
    return table
