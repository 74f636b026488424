"""Corpus input tables and helpers for filtering documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.stages import broadcast_if_small
from zonecast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOC_KEY_SCHEMA = "doc_key struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def doc_key(docs: DataFrame) -> Column:
    """Build a key from the id and text hash. Unlike ``doc_id``, it is never null and distinguishes different texts."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def valid_text(docs: DataFrame, name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(docs[name], F.lit(""))).alias(name)


def to_keyed_texts(docs: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select ``doc_key``, sanitised ``text``, and the given columns cast to strings."""
    column_mapping = {name: name for name in columns} | aliases
    extra_columns = (
        docs[source].cast("string").alias(name)
        for name, source in column_mapping.items()
    )
    return docs.select(doc_key(docs).alias("doc_key"), valid_text(docs), *extra_columns)


def drop_documents(docs: DataFrame, rejected: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``rejected`` on ``doc_key`` and ``extra_keys``."""
    return _join_on_doc_key(docs, rejected, extra_keys, "left_anti")


def select_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` appears in ``selected``."""
    return _join_on_doc_key(docs, selected, (), "left_semi")


def _join_on_doc_key(
    docs: DataFrame, lookup: DataFrame, extra_keys: tuple[str, ...], how: str
) -> DataFrame:
    keys = broadcast_if_small(lookup.select("doc_key", *extra_keys).distinct())
    join_conditions = [
        doc_key(docs) == keys["doc_key"],
        *(docs[name].eqNullSafe(keys[name]) for name in extra_keys),
    ]
    return docs.join(keys, join_conditions, how)
