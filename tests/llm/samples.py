"""Small corpora for the tests. All text, personal data and credentials here are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.batches import ddl_to_arrow_schema
from zonecast.llm.corpus import SCHEMAS

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc_key",
    "text_hash",
    "fingerprint",
    "n_rows",
    "salt",
    "count",
    "first",
    "root",
    "keeper",
    "kept",
    "fold",
    "block",
    "perplexity",
    "words",
    "numbers",
    "term",
    "terms",
    "entities",
    "findings",
    "owner",
    "labels",
    "leaks",
    "ids",
    "group",
    "payload",
    "digest",
    "shard",
    "sort_key",
    "original",
    "trusted_id",
    "masks",
    "start",
    "origin",
    "scope",
    "kin",
    "vector",
    "score",
    "rank",
    "is_anchor",
    "conversation",
    "part",
    "seen",
    "steps",
)
SYLLABLES = {
    "en": "the an er on re in ed nd ha at st ou ing ly sh wh".split(),
    "fr": "é è ai ou le en eau ment que oi tre aux ier elle".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate a single line of random pseudo-words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def add_typos(text: str, count: int, seed: int = 0) -> str:
    """Apply ``count`` random character substitutions, deletions or insertions to the text."""
    rng = random.Random(seed)
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["z", "", "z" + text[pos]]) + text[pos + 1 :]
    return text


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, a duplicate row and a duplicate id."""
    return [
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\n\r\x0b\x0c", "en", None),
        (None, generate_text(9004, 60), None, "web"),
        (None, None, None, None),
        (9005, generate_text(9005, 60), "en", "web"),
        (9005, generate_text(9005, 60), "en", "web"),
        (9006, generate_text(9006, 60), "en", "web"),
        (9006, generate_text(9007, 60), "en", "web"),
        (
            9008,
            "\n".join(generate_text(seed, 50) for seed in range(10_000, 11_000)),
            "en",
            "web",
        ),
        (9009, "x" * 300_000, "en", "web"),
        (9010, "Ärger ΟΔΟΣ İ 数据\u00a0集 😀 \x00 e\u0301", "xx", "web"),
    ]


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create the named corpus table, with extra columns whose names collide with those the operators use."""
    schema = ddl_to_arrow_schema(SCHEMAS[name])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {column: F.lit("extra") for column in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from rows of id and text, optionally with language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return table(
        spark,
        "documents",
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
    )


def write_data_dir(path, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``path`` and return the directory path."""
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)
