"""License detection with ordered signature rules.

Each text is tokenised into words: A-Z is lower-cased, and every non-alphanumeric ASCII character is a
separator. Three steps then run on each row:

1. *Prefilter.* Each rule has a keyword that all its matches contain. Only rules whose keyword occurs are
   evaluated, so most texts skip all of the several hundred rules.
2. *Containment.* A match inside a longer one is suppressed, such as "general public license" within
   "lesser general public license".
3. *Priority.* Remaining overlaps are resolved by highest confidence, then by rule order.
"""

import functools
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.batches import map_texts, to_utf8_bytes
from zonecast.llm.corpus import valid_text
from zonecast.llm.license_rules import Rule, builtin_rules

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_DETECTION_FIELDS = (
    "first_word: bigint, end_word: bigint, rule: int, label: string, confidence: double,"
    " base: boolean, suppressed: boolean"
)


class _Match(NamedTuple):
    first_word: int
    end_word: int
    rule: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Detect licenses, returning ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` per document.

    A detection spans the 0-based word range ``[first_word, end_word)`` and identifies its ``rule`` by index.
    Suppressed detections are included and flagged. ``labels`` holds the sorted, distinct labels of unsuppressed
    detections and of all base rule detections. ``score`` is the highest confidence supporting any of them.

    A null or empty text has no words or labels and scores 0. Rows are processed independently, so null ids,
    duplicate ids and duplicate rows are preserved. Texts are scanned without truncation, in roughly linear
    time. Empty input produces no rows; other columns are ignored.
    """
    rules = builtin_rules() if rules is None else tuple(rules)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        rules_by_keyword = _index_rules_by_keyword(rules)
        words_per_doc = [
            text.translate(_NORMALIZATION_TABLE).split()
            for text in to_utf8_bytes(batch["text"])
        ]
        detections = [
            _resolve_matches(sorted(_find_matches(words, rules_by_keyword)), rules)
            for words in words_per_doc
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_words": list(map(len, words_per_doc)),
            "detections": detections,
        }

    texts = docs.select(docs["doc_id"].cast("long"), valid_text(docs))
    scanned = map_texts(
        texts,
        scan_batch,
        f"doc_id bigint, n_words bigint, detections array<struct<{_DETECTION_FIELDS}>>",
    )
    accepted = F.filter(
        "detections",
        lambda detection: detection.label.isNotNull()
        & (detection.base | ~detection.suppressed),
    )
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(accepted.label)),
            "score": F.coalesce(F.array_max(accepted.confidence), F.lit(0.0)),
        }
    )


@functools.lru_cache(maxsize=1)
def _index_rules_by_keyword(
    rules: tuple[Rule, ...],
) -> dict[bytes, list[tuple[int, re.Pattern]]]:
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        rules_by_keyword[rule.keyword.encode()].append(
            (rule_index, re.compile(f" (?:{rule.pattern})(?= )".encode()))
        )
    return dict(rules_by_keyword)


def _find_matches(
    words: list[bytes], rules_by_keyword: dict[bytes, list[tuple[int, re.Pattern]]]
) -> Iterator[_Match]:
    keywords = rules_by_keyword.keys() & words
    text = b" ".join([b"", *words, b""]) if keywords else b""
    for keyword in keywords:
        for rule_index, pattern in rules_by_keyword[keyword]:
            first_word = byte_offset = 0
            for match in pattern.finditer(text):
                first_word += text.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                yield _Match(first_word, first_word + match[0].count(b" "), rule_index)


def _resolve_matches(matches: list[_Match], rules: Sequence[Rule]) -> list[dict]:
    def priority_key(match: _Match) -> tuple:
        return -rules[match.rule].confidence, match.rule

    outermost, max_end = [], 0
    for match in sorted(
        matches,
        key=lambda match: (match.first_word, -match.end_word, priority_key(match)),
    ):
        if match.end_word > max_end:
            outermost.append(match)
            max_end = match.end_word

    selected, covered_positions = set(), set()
    for match in sorted(outermost, key=priority_key):
        if covered_positions.isdisjoint(
            positions := range(match.first_word, match.end_word)
        ):
            covered_positions.update(positions)
            selected.add(match)

    def to_detection(match: _Match, rule: Rule) -> dict:
        rule_fields = {
            "label": rule.label,
            "confidence": rule.confidence,
            "base": rule.base,
        }
        return match._asdict() | rule_fields | {"suppressed": match not in selected}

    return [to_detection(match, rules[match.rule]) for match in matches]
