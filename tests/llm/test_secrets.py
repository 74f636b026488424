"""Tests for secret scanning using reference regexes and secrets with known owners. All credentials are synthetic."""

import hashlib
import random
import re
import string
from collections import Counter

from tests.llm.samples import write_data_dir, documents, make_edge_case_documents
from zonecast.llm import queries, secrets

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    "Password",
    "token=",
    "API_KEY",
    "apikey",
    "ſecret",
    "'",
    '"',
    " ",
    ":",
    "=",
    "abc",
    "0123456789abcdef",
    "AKIA",
    "QWERTY78",
    "😀",
    "\n",
]
COPIED, LEAKED, SHARED = (f"AKIA{letter}Q7W3E9R1T5Y8U2I" for letter in "ABC")
SERVICE_EXAMPLE, SERVICE_LEAK = (
    f"ghp_{letter}k3J9mQ2xV7pL5nB8zR4wT6y" for letter in "ab"
)
INJECTED_DOCS = [
    *((i, f"{COPIED} {SERVICE_EXAMPLE}", "en", f"owner{i % 3}") for i in range(6)),
    *((10 + i, f"{LEAKED} {SERVICE_LEAK}", "en", "owner0") for i in range(20)),
    (10, f"{LEAKED} {SERVICE_LEAK}", "en", "owner0"),
    (40, SHARED, "en", "owner1"),
    (41, f"token: {SHARED}", "en", None),
    (42, "password = changeme, secret=aaaaab", "en", "owner2"),
]


def test_base_findings_match_reference_regexes(spark, tmp_path, stored_plans):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80))))
        for doc_id in range(400)
    ]
    rows += [
        (400, "f" * 100_000),
        (401, "token=q1w2e3r4 " * 2000),
        *make_edge_case_documents(),
    ]

    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                PATTERNS.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        counts = Counter(span[2] for span in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        return (
            doc_id,
            *(counts[kind] for kind in PATTERNS),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    actual = queries.secret_findings(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        build_expected_row(row[0], row[1] or "") for row in rows
    )
    assert all(any(row[f"n_{kind}"] for row in actual) for kind in PATTERNS)


def test_classifies_example_secrets_by_owner_count_not_occurrence_count(spark):
    report = secrets.scan_secrets(documents(spark, INJECTED_DOCS)).collect()
    findings_by_id = {
        row.doc_id: [
            (finding.kind, finding.n_repositories, finding.n_owners, finding.verdict)
            for finding in row.findings
        ]
        for row in report
    }
    assert len(report) == len(INJECTED_DOCS)
    assert findings_by_id[0] == [("access", 6, 3, "example")]
    assert findings_by_id[10] == [
        ("access", 20, 1, "live"),
        ("service_token", 20, 1, "live"),
    ]
    assert findings_by_id[41] == [
        ("assign", 2, 2, "shared"),
        ("access", 2, 2, "shared"),
    ]
    assert findings_by_id[42] == [("assign", 1, 1, "placeholder")] * 2
    assert LEAKED not in str(report)


def test_ownership_counts_match_reference_and_all_shared_token_types_are_redacted(
    spark,
):
    rng = random.Random(0)
    values = ["".join(rng.sample(string.ascii_letters, 30)) for _ in range(60)]
    templates = ["ghp_{}", "Bearer {}", "://" + "user" * 20 + ":{0}{0}{0}{0}{0}@"]
    tokens = [templates[i % 3].format(value) for i, value in enumerate(values)]
    rows = [
        (rng.randrange(40), token, "en", rng.choice(["a", "b", None][: 1 + i % 5]))
        for i, token in enumerate(tokens)
        for _ in range(1 + i % 16)
    ]

    def get_expected_findings(token: str) -> tuple:
        repositories = {(row[3], row[0]) for row in rows if row[1] == token}
        n_owners = len({owner for owner, _ in repositories})
        is_real_secret = n_owners == 1 or (n_owners == 2 and len(repositories) < 10)
        return (
            (len(repositories), n_owners, "live" if n_owners == 1 else "shared"),
        ) * is_real_secret

    docs = documents(spark, rows)
    actual = [
        (row.doc_id, tuple(finding[-3:] for finding in row.findings))
        for row in secrets.scan_secrets(docs).collect()
    ]
    assert Counter(actual) == Counter(
        (row[0], get_expected_findings(row[1])) for row in rows
    )
    redacted_counts = Counter(
        row.text for row in secrets.redact_secrets(docs).collect()
    )
    assert redacted_counts == Counter(
        "[SECRET]" if get_expected_findings(row[1]) else row[1] for row in rows
    )


def test_redaction_masks_live_credentials_only(spark):
    docs = documents(spark, [*INJECTED_DOCS, (50, None)])
    redacted_df = secrets.redact_secrets(docs)
    texts = {row.doc_id: row.text for row in redacted_df.collect()}
    assert redacted_df.columns == docs.columns
    assert [texts[doc_id] for doc_id in (0, 10, 41, 50)] == [
        INJECTED_DOCS[0][1],
        "[SECRET] [SECRET]",
        "[SECRET]",
        None,
    ]


def test_handles_empty_input(spark):
    assert secrets.scan_secrets(documents(spark, [])).count() == 0
