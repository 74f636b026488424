"""Text normalisation and pre-tokenization as configured in a byte-level tokenizer file."""

import re
import unicodedata
from collections.abc import Callable
from itertools import count, groupby

import regex

_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NORMALIZERS = [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}]


def _build_byte_alphabet() -> list[int]:
    """Map bytes to code points: visible Latin-1 bytes map to themselves, and the rest are numbered from 256."""
    extra_code_points = count(256)
    return [
        (
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(extra_code_points)
        )
        for byte in range(256)
    ]


_BYTE_ALPHABET = _build_byte_alphabet()


def to_byte_level(word: str) -> str:
    """Map a word's UTF-8 bytes to the byte-level BPE alphabet."""
    return word.encode().decode("latin-1").translate(_BYTE_ALPHABET)


def make_fast_splitter(spec: dict) -> Callable[[str], list[str] | None]:
    """Build a word splitter that is several times faster than the ``tokenizers`` library.

    Supports tokenizers that apply NFC normalisation, lowercase, and then extract the matches of one regex.
    The splitter returns None for other tokenizers, and for texts with recently assigned letters, marks or
    digits, where the Unicode tables of Python and the library may disagree.
    """
    match spec:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if normalizers == _NORMALIZERS and " " not in "".join(
            regex.findall(pattern, " a 1 . ")
        ):
            find_words = regex.compile(pattern).findall
            unstable_pattern = _unstable_unicode_pattern()
        case _:
            return lambda text: None

    def split(text: str) -> list[str] | None:
        if not text.isascii() and unstable_pattern.search(text):
            return None
        # The library lowercases character by character, so it does not apply the final-sigma rule.
        return find_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    return split


def _unstable_unicode_pattern() -> re.Pattern:
    """Build a regex matching characters unassigned in Unicode 3.2, except newer symbols and punctuation."""

    def is_stable(code: int) -> bool:
        return (
            unicodedata.ucd_3_2_0.category(chr(code)) != "Cn"
            or unicodedata.category(chr(code))[0] in "PS"
        )

    stable_ranges = [
        list(codes) for stable, codes in groupby(range(0x20000), is_stable) if stable
    ]
    return re.compile(
        "[^"
        + "".join(rf"\U{codes[0]:08x}-\U{codes[-1]:08x}" for codes in stable_ranges)
        + "]"
    )
