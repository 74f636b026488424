"""Sanitising personal data, and the words that give it away (Sánchez and Batet, 2016).

Patterns find the *protected entities*: e-mail addresses, IP addresses, card and phone numbers. Masking
only those leaves the surname or street that stands beside one wherever it appears. So the corpus itself
measures what each term ``t`` tells about each entity ``c``, with probabilities as shares of documents:

    PMI(c; t) = log p(c, t) / (p(c) p(t))        IC(c) = -log p(c)

A term whose PMI reaches ``max_disclosure`` of the entity's information content *discloses* it. It is
replaced everywhere by its generalisation, or removed if that discloses an entity too.

Everything here is a built-in expression; no Python runs on the executors.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.corpus import to_keyed_texts
from zonecast.llm.spans import Detector, bind, replace_spans
from zonecast.llm.stages import broadcast_if_small, store
from zonecast.operators.skew import join_salted

REDACTION_MARKER = "[REDACTED]"

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"
_MAX_COMMON_TERMS = 2**16


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    checksum = F.aggregate(values, F.lit(0), lambda total, value: total + value)
    return F.when(
        F.length(_extract_digits(match)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


# Look-behinds and possessive repeats change no match. They keep the search linear in a long run of
# letters or digits, and off the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)


def keep_initials(term: Column) -> Column:
    """Generalise a term to its first two characters, as one does with a postcode."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and how much a term may tell about it.

    A term occurs with an entity if it stands anywhere in the same document, outside all entities. Any word that
    occurs once would seem to reveal its neighbour. So for a term that shares ``s`` different texts with an entity,
    ``p(c, t)`` is discounted by ``p(t) ** (s - 1)``, the chance that it stands in all but one of them anyway.
    ``protected_terms`` are further entities, such as diagnoses, matched as whole words in any case.
    ``generalise`` maps a lower-case term to a broader one, which must not be a plain word itself.
    """

    max_disclosure: float = 0.95
    protected_terms: tuple[str, ...] = ()
    generalise: Callable[[Column], Column] = keep_initials

    def entities(self, text: Column) -> Column:
        """The spans of protected entities, by kind and then by start."""
        detectors = list(DETECTORS)
        if self.protected_terms:
            terms = "|".join(
                map(re.escape, sorted(self.protected_terms, key=len, reverse=True))
            )
            detectors.append(
                Detector(
                    "protected",
                    f"(?iu)(?<!{_TERM_CHAR_PATTERN})(?:{terms})(?!{_TERM_CHAR_PATTERN})",
                )
            )
        return F.concat(*(detector.find(text) for detector in detectors))


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """One row per document: ``doc_id``, its ``entities``, its disclosing ``terms`` and the sanitised ``text``.

    Both lists hold spans with their ``replacement``, never the value itself. Entities are ordered by
    kind and start, and may overlap across kinds. Terms are ordered by start, and their kind is
    ``generalised`` or ``removed``.

    A null text is empty and has no spans. Null and repeated ids are carried along. Repeated rows each
    count as a document, but as one text. A text of any length is searched whole and split into terms once,
    however many entities it lists. An empty table gives no rows, and other columns are ignored.
    """
    texts = to_keyed_texts(docs)
    frequencies = _document_frequencies(texts, policy)
    spans = _find_entity_spans(texts, policy)
    found = _terms_by_document(
        texts, _find_disclosing_terms(texts, spans, frequencies, policy), frequencies
    )
    marks = broadcast_if_small(spans.drop("copies").join(found, "doc_key", "full"))

    def masked(span: Column) -> Column:
        return span.dropFields("entity").withField(
            "replacement", F.format_string("[%s]", F.upper(span.kind))
        )

    def replaced(span: Column) -> Column:
        replacement = F.col("replacements")[F.lower(span.value)]
        kind = F.when(replacement == REDACTION_MARKER, "removed").otherwise(
            "generalised"
        )
        return (
            span.dropFields("value")
            .withField("kind", kind)
            .withField("replacement", replacement)
        )

    text = F.col("text")
    disclosing = Detector(
        "term",
        _TERM_PATTERN,
        lambda word: F.col("replacements")[F.lower(word)].isNotNull(),
    )
    terms = F.when(
        F.isnotnull("replacements"), F.transform(disclosing.find(text), replaced)
    )
    marked = texts.join(marks, "doc_key", "left").select(
        "doc_key.doc_id",
        F.coalesce(F.transform("spans", masked), F.array()).alias("entities"),
        F.coalesce(terms, F.array()).alias("terms"),
        "text",
    )
    return marked.withColumn("text", replace_spans(text, F.concat("entities", "terms")))


def find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """The terms that ``sanitize`` acts on: ``term``, its documents ``n_rows``, ``disclosure``, ``replacement``.

    ``disclosure`` is the largest share of an entity's information content that the term reveals.
    """
    texts = to_keyed_texts(docs)
    return _find_disclosing_terms(
        texts,
        _find_entity_spans(texts, policy),
        _document_frequencies(texts, policy),
        policy,
    )


def _extract_terms(text: Column) -> Column:
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0))
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def _with_generalisations(terms: Column, policy: RedactionPolicy) -> Column:
    return bind(
        terms,
        lambda own: F.array_union(
            own, F.transform(own, lambda term: policy.generalise(term))
        ),
    )


def _document_frequencies(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """For every ``term`` and generalisation, the number of documents that hold it."""
    terms = texts.select(
        F.explode(_with_generalisations(_extract_terms(F.col("text")), policy)).alias(
            "term"
        )
    )
    return store(terms.groupBy("term").agg(F.count("*").alias("n_rows")))


def _most_frequent_terms(frequencies: DataFrame) -> DataFrame:
    return frequencies.orderBy(F.desc("n_rows"), "term").limit(_MAX_COMMON_TERMS)


def _find_entity_spans(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """For each ``doc_key`` with entities: their ``spans``, each with a hash for its value, and the key's ``copies``."""

    def hashed(span: Column) -> Column:
        return span.withField(
            "entity", F.xxhash64(span.kind, F.lower(span.value))
        ).dropFields("value")

    # A plain filter would run the patterns a second time.
    if_any = F.filter(
        F.array(F.transform(policy.entities(F.col("text")), hashed)),
        lambda spans: F.size(spans) > 0,
    )
    found = texts.select("doc_key", F.explode(if_any).alias("spans"))
    return store(found.groupBy("doc_key", "spans").agg(F.count("*").alias("copies")))


def _group_entities_by_document_set(spans: DataFrame) -> DataFrame:
    """Per ``doc_key``, the ``circles`` of its entities that different texts hold.

    A circle is a set of documents. Its entities are all disclosed alike, so a long list of them counts as one.
    """
    mentions = spans.select(
        "doc_key", "copies", F.explode(F.array_distinct("spans.entity")).alias("entity")
    )
    entities = mentions.groupBy("entity").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            "struct(bit_xor(xxhash64(doc_key)) AS circle, sum(copies) AS mentioned) AS own"
        ),
        F.expr("min(doc_key.text_hash) < max(doc_key.text_hash) AS recurs"),
    )
    by_document = join_salted(
        mentions, store(entities.filter("recurs")), "entity", spread_by="doc_key"
    )
    return by_document.groupBy("doc_key").agg(F.collect_set("own").alias("circles"))


def _count_cooccurrences(
    texts: DataFrame,
    spans: DataFrame,
    frequencies: DataFrame,
    total: float,
    policy: RedactionPolicy,
) -> DataFrame:
    """Of a ``circle``'s ``mentioned`` documents, those ``together`` with a term, and their ``support`` in texts."""
    blanks = F.transform(
        "spans", lambda span: span.withField("replacement", F.lit(" "))
    )
    terms = _with_generalisations(
        _extract_terms(replace_spans(F.col("text"), blanks)), policy
    )
    # A commoner term would fall short even if it stood in all of the circle's documents.
    ceiling = F.ceil(
        F.col("mentioned")
        * F.pow(total / F.col("mentioned"), 1 - policy.max_disclosure)
    )
    return store(
        texts.join(
            broadcast_if_small(
                spans.join(_group_entities_by_document_set(spans), "doc_key")
            ),
            "doc_key",
        )
        .select("doc_key.text_hash", "circles", F.explode(terms).alias("term"))
        .join(F.broadcast(_most_frequent_terms(frequencies)), "term", "left")
        .select("text_hash", "term", "n_rows", F.inline("circles"))
        .filter(F.col("n_rows").isNull() | (F.col("n_rows") <= ceiling))
        .groupBy("circle", "mentioned", "term")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct("text_hash").alias("support"),
        )
        .filter("support > 1")
    )


def _find_disclosing_terms(
    texts: DataFrame, spans: DataFrame, frequencies: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    total = float(texts.count())
    pairs = _count_cooccurrences(texts, spans, frequencies, total, policy)
    # Circles with equal counts are disclosed alike, so a common term keeps few rows for the next join.
    evidence = pairs.groupBy("term", "mentioned", "support").agg(
        F.max("together").alias("together")
    )
    by_chance = F.pow(F.col("n_rows") / total, F.col("support") - 1)
    information = F.log(total / F.col("mentioned"))
    mutual = information + F.log((1 - by_chance) * F.col("together") / F.col("n_rows"))
    risky = store(
        evidence.join(frequencies, "term")
        .groupBy("term", "n_rows")
        .agg(F.max(F.try_divide(mutual, information)).alias("disclosure"))
        .filter(F.col("disclosure") >= policy.max_disclosure)
    )
    words = risky.filter(F.col("term").rlike(f"^{_TERM_PATTERN}$")).withColumn(
        "broader", policy.generalise(F.col("term"))
    )
    unsafe = risky.select(
        F.col("term").alias("broader"), F.lit(REDACTION_MARKER).alias("removal")
    )
    return words.join(unsafe, "broader", "left").select(
        "term",
        "n_rows",
        "disclosure",
        F.coalesce("removal", "broader", F.lit(REDACTION_MARKER)).alias("replacement"),
    )


def _terms_by_document(
    texts: DataFrame, disclosing: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """For the documents that hold disclosing terms, a map of their ``replacements``.

    The commonest harmless terms are most of all rows, and are dropped before the shuffle.
    """
    disclosing = store(disclosing)
    harmless = F.broadcast(
        _most_frequent_terms(frequencies)
        .join(disclosing, "term", "left_anti")
        .select("term")
    )
    terms = texts.select(
        "doc_key", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    hits = join_salted(
        terms.join(harmless, "term", "left_anti"),
        disclosing,
        "term",
        spread_by="doc_key",
    )
    replacements = F.map_from_entries(F.collect_set(F.struct("term", "replacement")))
    return store(hits.groupBy("doc_key").agg(replacements.alias("replacements")))
