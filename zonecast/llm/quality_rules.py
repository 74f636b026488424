"""Quality rules whose cutoffs come from the corpus, for each language and source.

A mean word length that is odd in English is normal in German, and a forum has more symbols than a
newspaper. So every signal is summarised in a KLL quantile sketch per language and source, and a
document fails if it lies far outside what is usual there. Unlike a fixed percentile, such a fence
rejects nothing from a clean source. Sketches merge: a small source borrows its language's, a rare language
that of the whole corpus, and those of separate crawls can be combined without reading the texts again.

Everything here is a built-in expression; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.corpus import drop_documents, to_keyed_texts
from zonecast.llm.spans import bind
from zonecast.llm.stages import store
from zonecast.operators.skew import join_salted

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Groups of up to this many documents are summarised exactly, larger ones to about 0.1% in rank.
_SKETCH_SIZE = 2048


@dataclass(frozen=True)
class Signal:
    """The ratio of two counts of ``measure``, which is suspect when high or also when low.

    ``least_spread`` stands in for a group's spread where that is smaller, as when all values are equal.
    A signal that is ``mostly_zero`` has no spread near its median, so its far tail may set the cutoff. That
    suits only repetition, of which the base rule has already taken the junk out of the tail.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False
    mostly_zero: bool = False

    def ratio(self) -> Column:
        """The signal's value; null for a text without words."""
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.05, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.005),
    Signal("capitals", "n_capitals", "word_chars", 0.002),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.03, mostly_zero=True),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.02, mostly_zero=True),
)


@dataclass(frozen=True)
class OutlierFences:
    """A cutoff lies ``spreads`` times as far from the median as the quantile ``tail`` from that end does.

    For a signal that is mostly zero it is ``far_spreads`` times the quantile ``far_tail`` from the top, if higher.
    So what more than that share of a group's distinct texts do is usual there. A source with fewer than
    ``min_documents`` such texts in a language uses the language's cutoffs, and a language with fewer the corpus's.
    """

    signals: tuple[Signal, ...] = SIGNALS
    tail: float = 0.2
    spreads: float = 6.0
    min_documents: int = 50
    far_tail: float = 0.02
    far_spreads: float = 2.5


def apply_quality_rules(
    docs: DataFrame, fences: OutlierFences = OutlierFences()
) -> DataFrame:
    """The columns of ``measure``, the names of the ``failed_signals``, and whether the document is ``kept``.

    A null or wordless text has zero counts and fails the base rule. A null language or source is a
    group of its own. A value exactly on a cutoff passes. Copies of a text count once towards the
    cutoffs and share their verdict. A text of any length is measured whole, in about linear time. An empty
    table gives no rows, and other columns are ignored. Sketches are randomised, so in a large group a
    document very close to a cutoff may fall on either side from run to run.
    """
    measured = store(compute_text_stats(docs))
    limits = store(cutoffs(store(sketch_signals(measured, fences)), fences))
    grouped = measured.withColumn("group", F.struct("lang", "source"))
    own = F.col("cutoffs")
    failures = [
        F.when(
            ~signal.ratio().between(own[signal.name].low, own[signal.name].high),
            signal.name,
        )
        for signal in fences.signals
    ]
    return (
        join_salted(grouped, limits, "group", spread_by="doc_key", how="left")
        .select(
            *measured.columns,
            F.array_compact(F.array(*failures)).alias("failed_signals"),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_signals) = 0"))
    )


def filter_by_quality_rules(
    docs: DataFrame, fences: OutlierFences = OutlierFences()
) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return drop_documents(
        docs, apply_quality_rules(docs, fences).filter("NOT kept"), "lang", "source"
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Each document's counts, and ``base_failed`` if it is too short or too repetitive for any source.

    Words are separated by ASCII white space, and only lines with a word count. ``n_dup_lines`` equal an
    earlier line. ``n_repeat_words`` lie in a window of eight words that the text has more than once.
    """
    split = to_keyed_texts(docs, "lang", "source").withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    measured = split.select(
        "doc_key.doc_id",
        "doc_key",
        "lang",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return measured.withColumn("base_failed", F.expr(base_failed))


def sketch_signals(
    measured: DataFrame, fences: OutlierFences = OutlierFences()
) -> DataFrame:
    """Per ``lang`` and ``source``: a sketch of each signal over the distinct texts that pass the base rule.

    ``n_sketched`` counts those, and ``n_rows`` all documents.
    """
    sketches = [
        F.kll_sketch_agg_double(
            F.when(~F.col("base_failed"), signal.ratio()), _SKETCH_SIZE
        )
        for signal in fences.signals
    ]
    texts = measured.groupBy(
        "doc_key.text_hash", *measured.drop("doc_id", "doc_key").columns
    ).count()
    return texts.groupBy("lang", "source").agg(
        F.sum("count").alias("n_rows"),
        F.count_if(~F.col("base_failed")).alias("n_sketched"),
        *(
            sketch.alias(signal.name)
            for sketch, signal in zip(sketches, fences.signals)
        ),
    )


def cutoffs(sketches: DataFrame, fences: OutlierFences = OutlierFences()) -> DataFrame:
    """Per ``group`` of language and source: ``n_rows``, and each signal's ``low`` and ``high`` in ``cutoffs``.

    ``sketches`` may be the union of several results of ``sketch_signals``.
    """

    def merged(*keys: str) -> DataFrame:
        fence = F.struct(
            *(
                _compute_cutoffs(signal, fences).alias(signal.name)
                for signal in fences.signals
            )
        )
        totals = sketches.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_sketched")),
            *(
                F.kll_merge_agg_double(signal.name, _SKETCH_SIZE).alias(signal.name)
                for signal in fences.signals
            ),
        )
        enough = F.col("n_sketched") >= max(fences.min_documents if keys else 1, 1)
        return totals.select(
            F.struct(*keys).alias("group"),
            "n_rows",
            F.when(enough, fence).alias("cutoffs"),
        )

    languages = merged("lang").selectExpr("group.lang", "cutoffs AS borrowed")
    return (
        merged("lang", "source")
        .join(languages, F.col("group.lang").eqNullSafe(F.col("lang")))
        .withColumn(
            "cutoffs",
            F.coalesce("cutoffs", "borrowed", merged().select("cutoffs").scalar()),
        )
        .select("group", "n_rows", "cutoffs")
    )


def _compute_cutoffs(signal: Signal, fences: OutlierFences) -> Column:
    ranks = fences.tail, 0.5, 1 - fences.tail, 1 - fences.far_tail
    lower, median, upper, far = (
        F.kll_sketch_get_quantile_double(signal.name, F.lit(rank)) for rank in ranks
    )
    least = F.lit(signal.least_spread)
    low = (
        median - fences.spreads * F.greatest(median - lower, least)
        if signal.two_sided
        else F.lit(0.0)
    )
    high = median + fences.spreads * F.greatest(upper - median, least)
    high = F.greatest(high, fences.far_spreads * far) if signal.mostly_zero else high
    return F.struct(low.alias("low"), high.alias("high"))


def _count_repeated_words(words: Column) -> Column:
    """The number of words that repeated windows cover. Only a text that has any pays for sorting them."""

    def window_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    def repeated_starts(ordered: Column) -> Column:
        def repeats(entry: Column, index: Column) -> Column:
            return entry.window.isin(
                F.get(ordered, index - 1).window, F.get(ordered, index + 1).window
            )

        return F.sort_array(F.filter(ordered, repeats).start)

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda at, index: F.least(
                F.get(starts, index + 1) - at, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    def count(windows: Column) -> Column:
        numbered = F.transform(
            windows, lambda text, at: F.struct(text.alias("window"), at.alias("start"))
        )
        exact = bind(bind(F.sort_array(numbered), repeated_starts), covered)
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), exact
        ).otherwise(0)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window_at)
    return F.when(F.size(words) > WINDOW_WORDS, bind(windows, count)).otherwise(0)
