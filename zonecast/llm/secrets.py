"""Detect credentials, and distinguish live ones from copied examples by how many owners have them.

A key from a tutorial appears under many owners, whereas a leaked key appears under a single owner, however
many of their repositories contain it. Each candidate is therefore hashed, and distinct repositories and
owners are counted per hash across the corpus. Raw values never leave their source row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.corpus import doc_key, to_keyed_texts
from zonecast.llm.spans import Detector, bind, replace_spans
from zonecast.llm.stages import store
from zonecast.operators.skew import join_salted

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|password|123456|(.)\1{7}"
_REDACTED_VERDICTS = ["live", "shared"]


def _assigned_value(match: Column) -> Column:
    return F.regexp_replace(match, f"^{_ASSIGNMENT_PATTERN}", "")


# Always reported, regardless of verdict. An assignment's span includes the variable name.
BASE_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]+",
        lambda match: F.length(_assigned_value(match)) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# These are common in documentation, so they are reported only when classified as live or shared.
EXTRA_DETECTORS = (
    Detector(
        "service_token",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Detector("url_login", r"://[^\s:/@]++:[^\s:/@]{6,}+@"),
    Detector("bearer", r"Bearer [A-Za-z0-9+/_.~=-]{20,}"),
    Detector(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{64,}+"
    ),
)


@dataclass(frozen=True)
class OwnershipRules:
    """The columns that identify a document's origin, and the thresholds for classifying a candidate.

    A candidate is an ``example`` if it has at least ``example_owners`` owners, or multiple owners and at least
    ``example_repositories`` repositories. Otherwise it is a ``placeholder`` if it matches the placeholder pattern
    or has under ``min_entropy`` bits per character, ``shared`` if it has multiple owners, and ``live`` if not.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 10
    min_entropy: float = 2.5


def scan_secrets(
    docs: DataFrame, rules: OwnershipRules = OwnershipRules()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``doc_key`` and its ``findings``, sorted by start, then detector.

    A finding is a span with ``secret`` (the SHA-256 of its value), ``n_repositories``, ``n_owners``
    and a ``verdict``. Findings of different kinds may overlap.

    A null text has no findings. Null counts as one owner, and as one repository per owner. Duplicate rows
    do not affect either count and get the same findings. Texts and values are scanned without truncation, in
    roughly linear time. Empty input returns no rows, and extra columns are ignored.
    """
    detectors = BASE_DETECTORS + EXTRA_DETECTORS
    texts = to_keyed_texts(docs, owner=rules.owner, repository=rules.repository)
    candidate_spans = F.concat(
        *(
            _find_candidates(detector, rank, rules)
            for rank, detector in enumerate(detectors)
        )
    )
    scanned = store(texts.withColumn("candidates", candidate_spans).drop("text"))

    candidates = scanned.select(
        "doc_key", "owner", "repository", F.inline("candidates")
    )
    ownership_counts = store(
        candidates.groupBy("secret").agg(
            F.count_distinct(F.struct("owner", "repository")).alias("n_repositories"),
            F.count_distinct(F.struct("owner")).alias("n_owners"),
            F.count("*").alias("n_rows"),
        )
    )
    finding = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "secret",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_set(finding)), lambda span: span.dropFields("rank")
    )
    findings = (
        join_salted(candidates, ownership_counts, "secret", spread_by="doc_key")
        .withColumn("verdict", _classify_candidate(rules))
        .filter(
            (F.col("rank") < len(BASE_DETECTORS))
            | F.col("verdict").isin(_REDACTED_VERDICTS)
        )
        .groupBy("doc_key")
        .agg(sorted_findings.alias("findings"))
    )
    return scanned.join(findings, "doc_key", "left").select(
        "doc_key.doc_id", "doc_key", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame, rules: OwnershipRules = OwnershipRules()
) -> DataFrame:
    """Return all rows of ``docs`` with live and shared credentials masked. Examples and nulls are unchanged."""
    spans_to_redact = F.filter(
        "findings", lambda finding: finding.verdict.isin(_REDACTED_VERDICTS)
    )
    masks = F.transform(
        spans_to_redact, lambda span: span.withField("replacement", F.lit("[SECRET]"))
    )
    report = scan_secrets(docs, rules).select("doc_key", masks.alias("masks"))
    report = store(report.filter("size(masks) > 0").distinct())
    columns = {name: docs[f"`{name}`"] for name in docs.columns}
    columns["text"] = replace_spans(docs["text"], report["masks"]).alias("text")
    return docs.join(report, doc_key(docs) == report["doc_key"], "left").select(
        *columns.values()
    )


def _find_candidates(detector: Detector, rank: int, rules: OwnershipRules) -> Column:
    def annotate_span(span: Column, value: Column) -> Column:
        is_plausible = ~value.rlike(_PLACEHOLDER_PATTERN) & (
            _entropy(value) >= rules.min_entropy
        )
        hashed = span.dropFields("value").withField("secret", F.sha2(value, 256))
        return hashed.withField("rank", F.lit(rank)).withField(
            "plausible", is_plausible
        )

    def to_candidate(span: Column) -> Column:
        return bind(
            _assigned_value(span.value), lambda value: annotate_span(span, value)
        )

    return F.transform(detector.find(F.col("text")), to_candidate)


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - bind(probability, lambda p: p * F.log2(p))

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )


def _classify_candidate(rules: OwnershipRules) -> Column:
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= rules.example_owners) | (
        (n_owners > 1) & (n_repositories >= rules.example_repositories)
    )
    return (
        F.when(is_example, "example")
        .when(~F.col("plausible"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
