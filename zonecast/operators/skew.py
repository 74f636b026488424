"""Salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIN_ROWS_PER_SALT = 128
_SALTS_PER_TASK = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_salted(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    spread_by: str | Column,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per ``join_key``, salting hot keys.

    Row counts per key come from ``n_rows`` in ``sizes``, which defaults to ``table``. A key is hot if it exceeds
    a quarter of an average task's rows, so at most four keys per task are broadcast. A hot key's rows are
    salted by the hash of ``spread_by``, and its lookup row is replicated for each salt.
    """
    sizes = table if sizes is None else sizes
    total_rows, max_key_rows = sizes.selectExpr(
        "coalesce(sum(n_rows), 0)", "coalesce(max(n_rows), 0)"
    ).first()
    rows_per_salt = max(
        total_rows / (_SALTS_PER_TASK * shuffle_partitions(df.sparkSession)),
        _MIN_ROWS_PER_SALT,
    )
    if max_key_rows <= rows_per_salt:
        return df.join(table, join_key, how)
    hot_keys = F.broadcast(
        sizes.select(
            join_key, F.ceil(F.col("n_rows") / rows_per_salt).alias("salts")
        ).filter("salts > 1")
    )
    salt_count = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, join_key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), salt_count)
    )
    replicated = table.join(hot_keys, join_key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [join_key, "salt"], how)
        .drop("salt")
    )
