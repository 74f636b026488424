"""Tests for license scanning: base phrase matching, overlap resolution and the rule table."""

import random
import re
from collections import Counter

from tests.llm.samples import write_data_dir, documents, make_edge_case_documents
from zonecast.llm import licenses, queries
from zonecast.llm.license_rules import builtin_rules, parse_rules

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "SPDX-License-Identifier: GPL-2.0-or-later": (["gpl-2.0"], 1.0),
    "SPDX-License-Identifier: MIT-0": (["mit-0"], 1.0),
    "See the GNU Lesser General Public License.": (["lgpl"], 0.7),
    "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc-4.0"], 0.85),
    "Apache License, Version 2.0": (["apache", "apache-2.0"], 0.85),
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": (["cc-by-nc-sa"], 0.9),
    "This is not licensed under the GNU GPL. All rights reserved.": (
        ["proprietary"],
        0.4,
    ),
    "Tous droits réservés": (["proprietary"], 0.4),
    "Er kam mit dem Zug; the general public may submit license plates.": ([], 0.0),
}


def test_base_phrases_match_reference_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "public",
        "License",
        "license",
        "Apache",
        "cc",
        "BY",
        "mit",
        "MİT",
        "é",
        "2",
    ]
    separators = [" ", "-", "\n", "_ ", "", "\u00a0"]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice(fragments) + rng.choice(separators) for _ in range(doc_id)
            ),
        )
        for doc_id in range(200)
    ]
    rows += [(200, "cc by " * 20_000), *make_edge_case_documents()]

    def build_expected_row(doc_id, text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = [
            (pos, label)
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(positions, default=None),
            max(positions, default=None),
            labels,
        )

    actual = queries.license_labels(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        build_expected_row(row[0], row[1] or "") for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )


def test_real_notices_get_their_most_specific_label(spark):
    actual = (
        licenses.scan_licenses(documents(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.labels, row.score) for row in actual] == list(NOTICES.values())


def test_detections_match_running_every_rule_without_the_prefilter(spark):
    rng, rules = random.Random(0), builtin_rules()
    words = " ".join(NOTICES).split()
    texts = [
        " ".join(" ".join(words[i : i + 6]) for i in rng.sample(range(len(words)), 6))
        for _ in range(150)
    ]

    def scan_without_prefilter(text: str) -> list[tuple]:
        normalized = " ".join(
            [
                "",
                *re.findall(
                    r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
                ),
                "",
            ]
        )
        matches = sorted(
            (
                -rule.confidence,
                rule_id,
                normalized.count(" ", 0, match.start()),
                normalized.count(" ", 0, match.end()),
            )
            for rule_id, rule in enumerate(rules)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
        )
        selected = []
        for _, rule_id, start, end in matches:
            is_contained = any(
                low <= start and end <= high and high - low > end - start
                for *_, low, high in matches
            )
            if not is_contained and all(
                end <= low or high <= start for low, high, _ in selected
            ):
                selected.append((start, end, rule_id))
        return sorted(
            (start, end, rule_id, (start, end, rule_id) not in selected)
            for _, rule_id, start, end in matches
        )

    actual = (
        licenses.scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(*detection[:3], detection.suppressed) for detection in row.detections]
        for row in actual
    ] == list(map(scan_without_prefilter, texts))
    assert (
        sum(detection.suppressed for row in actual for detection in row.detections) > 50
    )


def test_overlaps_resolve_by_containment_then_priority_then_rule_order(spark):
    rules = parse_rules(
        "[weak 0.2]\nouter b a b c\nleft d d e\nfirst g g\nsecond g g\n"
        "[strong 0.9]\ninner b b\nright f e f\ngated absent h"
    )
    (row,) = licenses.scan_licenses(
        documents(spark, [(1, "a b c d e f g h")]), rules
    ).collect()
    assert row.labels == ["first", "outer", "right"]
    assert [
        detection.label for detection in row.detections if detection.suppressed
    ] == ["inner", "left", "second"]


def test_no_rule_can_match_without_its_keyword():
    rules = builtin_rules()
    assert len({rule.pattern for rule in rules}) == len(rules) > 300
    for rule in rules:
        required = rule.pattern
        while group := re.search(r"\(([^()]*)\)(\?|\{\d+,\d+\})?", required):
            requires_keyword = not group[2] and all(
                rule.keyword in branch.split() for branch in group[1].split("|")
            )
            required = required.replace(
                group[0], f" {rule.keyword} " if requires_keyword else " ", 1
            )
        assert rule.keyword in required.split(), rule


def test_handles_empty_input(spark):
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
