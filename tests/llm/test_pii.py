"""Tests for PII detection and redaction using reference regexes and injected disclosures. All PII is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tests.llm.samples import write_data_dir, documents, make_edge_case_documents
from tests.plans import get_physical_plan
from zonecast.llm import pii, queries


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = (
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a@b.c",
    "_d",
    "@",
    ".",
    "-",
    " ",
    "+",
    "1",
    "256",
    "0.0.0.1",
    "1.2.3.0004",
    "4111111111111111",
    "4111 1111-1111 1111",
    "+1 (555) 010-9999",
    "99999999999999999999.1.1.1",
    "é",
    "😀",
    "\n",
]


def test_entities_match_reference_regexes_without_python_udfs(
    spark, tmp_path, stored_plans
):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for doc_id in range(300)
    ]
    rows += [
        (300, "7" * 50_000),
        (301, "😀 10.0.0.1, x@y.zz; " * 1500),
        (302, "a@b" + ".c" * 20_000),
    ]
    rows += make_edge_case_documents()

    def build_expected_row(doc_id, text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in PATTERNS.items()
            if kind != "email" or "@" in text
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            doc_id,
            *(counts[kind] for kind in PATTERNS),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    result = queries.personal_data(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    )
    actual = [
        (*row[:6], re.sub(r",?(generalised|removed):\d+:\d+", "", row.spans))
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(
        build_expected_row(row[0], row[1] or "") for row in rows
    )
    assert not re.search(
        "EvalPython|InPandas|InArrow",
        " ".join([*stored_plans, get_physical_plan(result)]),
    )


@pytest.fixture(scope="module")
def planted(spark):
    rows = [
        (i, f"note {i}: write to mail or call, says quiet Marlow") for i in range(100)
    ]
    rows += [
        (100 + i, f"note {i}: write to Quillon Zyx, qz@example.org") for i in range(12)
    ]
    rows += [(200 + i, "Copied Wexford, wx@example.org") for i in range(5)]
    rows += [
        (300, "QUILLON says 😀 zyx"),
        (301, "call +4111 1111 1111 1111 or +1 555 010 9999 if Fever"),
    ]
    return documents(spark, [*rows, (302, "+4222222222222 x")])


def test_disclosure_score_is_fraction_of_entity_information_revealed_by_term(planted):
    n_docs = 120
    expected_score = math.log(12 * n_docs / (12 * 13)) / math.log(n_docs / 12)
    assert sorted(map(tuple, pii.find_disclosing_terms(planted).collect())) == [
        ("quillon", 13, pytest.approx(expected_score), "qu*"),
        ("zyx", 13, pytest.approx(expected_score), pii.REDACTION_MARKER),
    ]


def test_redacts_disclosing_terms_across_corpus_and_preserves_other_words(planted):
    result = {
        row.doc_id: row
        for row in pii.sanitize(
            planted, pii.RedactionPolicy(protected_terms=("fever",))
        ).collect()
    }
    assert result[100].text == "note 0: write to qu* [REDACTED], [EMAIL]"
    assert result[300].text == "qu* says 😀 [REDACTED]"
    assert [span[:3] for span in result[300].terms] == [
        (0, 7, "generalised"),
        (15, 18, "removed"),
    ]
    assert result[200].text == "Copied Wexford, [EMAIL]"
    assert result[301].text == "call +[CARD] or [PHONE] if [PROTECTED]"
    assert (len(result[302].entities), result[302].text) == (2, "[PHONE] x")
    assert (result[7].text, result[7].terms) == (
        "note 7: write to mail or call, says quiet Marlow",
        [],
    )


def test_detects_disclosure_when_term_and_entity_are_far_apart(spark):
    body = "the usual words of a long letter " * 20
    rows = [(i, f"letter {i}\n{body}") for i in range(40)]
    rows += [(100 + i, f"Quillon {i}\n{body}\nqz@example.org") for i in range(3)]
    actual = pii.find_disclosing_terms(documents(spark, rows)).collect()
    expected_score = 1 + math.log(1 - (3 / 43) ** 2) / math.log(43 / 3)
    assert [row[:3] for row in actual] == [
        ("quillon", 3, pytest.approx(expected_score))
    ]


def test_disclosure_scores_match_brute_force(spark):
    rng = random.Random(0)
    people = [
        (f"p{i}@example.org", f"{chr(97 + i % 26)}{chr(97 + i // 26)}name")
        for i in range(60)
    ]
    token_sets = [
        {
            token
            for person in rng.sample(people, 2)
            for token in person
            if rng.random() < 0.8
        }
        | {f"n{i}"}
        for i in range(90)
    ]
    token_sets += token_sets[:10]
    docs_by_token = {
        token: [doc for doc in token_sets if token in doc]
        for token in set().union(*token_sets)
    }

    def compute_disclosure(entity: str, term: str) -> float:
        cooccurrences = [frozenset(doc) for doc in docs_by_token[entity] if term in doc]
        likelihood = (
            len(cooccurrences)
            / len(docs_by_token[term])
            * (1 - (len(docs_by_token[term]) / 100) ** (len(set(cooccurrences)) - 1))
        )
        return likelihood and 1 + math.log(likelihood) / math.log(
            100 / len(docs_by_token[entity])
        )

    entities = {token for token in docs_by_token if "@" in token}
    scores = {
        term: max(compute_disclosure(entity, term) for entity in entities)
        for term in docs_by_token.keys() - entities
    }
    docs = documents(
        spark, [(i, " ".join(sorted(doc))) for i, doc in enumerate(token_sets)]
    )
    actual = dict(
        pii.find_disclosing_terms(docs, pii.RedactionPolicy(max_disclosure=0.85))
        .select("term", "disclosure")
        .collect()
    )
    assert actual == pytest.approx(
        {term: score for term, score in scores.items() if score >= 0.85}
    )
    assert 10 < len(actual) < 50


def test_near_duplicate_contact_lists_materialize_one_pair_per_term(spark, monkeypatch):
    stored_dfs, original_store = [], pii.store
    monkeypatch.setattr(
        pii, "store", lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1]
    )
    contacts = "\n".join(f"name{i} p{i}@example.org" for i in range(5000))
    rows = [(edition, f"edition {edition}\n{contacts}") for edition in range(3)]
    docs = documents(spark, rows + [(i, f"edition {i % 3}") for i in range(3, 100)])
    assert pii.find_disclosing_terms(docs).count() == 5000
    assert max(df.count() for df in stored_dfs) < 11_000


def test_handles_empty_input(spark):
    assert pii.sanitize(documents(spark, [])).count() == 0
