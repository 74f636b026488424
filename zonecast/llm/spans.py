"""Find, format and replace text spans using only built-in Spark expressions.

A span is a struct with ``start`` and ``end`` (zero-based code point offsets, end exclusive) and a ``kind``.
All operations are row-local and run in roughly linear time, even for texts with thousands of spans.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_CHARS = 1024


@dataclass(frozen=True)
class Detector:
    """A Java regex and a match validator for one kind of span. The regex must never match the empty string."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)

    def find(self, text: Column) -> Column:
        """Return the leftmost, non-overlapping matches that are valid, as spans that include their ``value``."""

        def locate_matches(values: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(values))
            ends = _prefix_sums(
                F.zip_with(
                    gaps, values, lambda gap, value: F.length(gap) + F.length(value)
                )
            )
            valid_spans = F.filter(
                F.zip_with(values, ends, self._span),
                lambda span: self.valid(span.value),
            )
            return F.when(F.exists(values, self.valid), valid_spans).otherwise(
                F.array()
            )

        return bind(F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches)

    def _span(self, value: Column, end: Column) -> Column:
        start = (end - F.length(value)).alias("start")
        return F.struct(
            start,
            end.alias("end"),
            F.lit(self.kind).alias("kind"),
            value.alias("value"),
        )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside lambdas, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def with_text_slicer(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a function that slices ``text`` by start and end offset.

    Plain ``substring`` scans from the beginning on every call, so the text is first split into fixed-size pages.
    """

    def apply_to_pages(pages: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page, last_page = (
                F.floor(offset / _PAGE_CHARS).cast("int") for offset in (start, end)
            )
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return F.substring(page_text, start % _PAGE_CHARS + 1, end - start)

        return func(slice_text)

    return bind(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0),
        apply_to_pages,
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Overlapping spans are merged and use the first one's replacement.

    With starts and ends sorted independently, the uncovered text lies between each end and the next start.
    """

    def rewrite(slice_text: Callable[[Column, Column], Column]) -> Column:
        def build_segment(prev_end: Column, span: Column) -> Column:
            segment = F.concat(slice_text(prev_end, span.start), span.replacement)
            return F.when(span.isNull(), slice_text(prev_end, F.length(text))).when(
                prev_end <= span.start, segment
            )

        ends = F.array_prepend(F.sort_array(spans.end), 0)
        return F.array_join(F.zip_with(ends, F.sort_array(spans), build_segment), "")

    return F.when(F.size(spans) > 0, with_text_slicer(text, rewrite)).otherwise(text)


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array with a Hillis-Steele scan, doubling the stride on each pass."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(numbers: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int"))
        return F.aggregate(exponents, numbers.cast("array<int>"), add_shifted)

    return bind(numbers, scan)
