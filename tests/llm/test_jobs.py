"""End-to-end tests for corpus queries: the CLI, malformed text and executor loss."""

import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tests.llm.samples import write_data_dir, documents
from tests.test_recovery import losing_executors
from zonecast.llm import quality_rules, queries
from zonecast.llm.__main__ import main


def test_cli_reads_invalid_utf8_as_replacement_character(spark, tmp_path):
    # Deliberately inject an invalid UTF-8 byte.
    text_col = F.expr("if(doc_id = 1, string(X'61FF62'), text)")
    data_dir = write_data_dir(
        tmp_path,
        documents=documents(spark, [(1, ""), (2, "a\ufffdb")]).withColumn(
            "text", text_col
        ),
    )
    main(["token_digests", "--data", data_dir, "--output", f"{tmp_path}/out"])
    invalid_utf8_row, replacement_char_row = rows(
        spark.read.parquet(f"{tmp_path}/out").drop("doc_id")
    )
    assert invalid_utf8_row == replacement_char_row


def test_quality_rules_accept_untyped_null_columns(spark):
    docs_df = spark.range(2).select(
        *(F.lit(None).alias(name) for name in ("doc_id", "text", "lang", "source"))
    )
    assert (
        rows(quality_rules.apply_quality_rules(docs_df), "doc_id", "n_words", "kept")
        == [(None, 0, False)] * 2
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.perplexity_verdicts,
        queries.archived_pages,
        queries.packed_tokens,
        queries.hard_negatives,
        queries.conversation_repairs,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, data_root, query):
    expected = rows(query(spark, f"{data_root}/sf0.001"))
    with losing_executors(spark):
        assert rows(query(spark, f"{data_root}/sf0.001")) == expected
