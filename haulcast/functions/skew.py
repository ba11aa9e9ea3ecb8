"""Salted joins for skewed data, where one key (such as a very large group) accounts for much of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are salted across multiple tasks.
MAX_ROWS_PER_TASK = 200_000

# Cap on salted keys, which bounds the broadcast size. Any key beyond the cap has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    max_rows_per_key: int,
) -> DataFrame:
    """Inner join `rows` with `lookup_df`, salting hot keys. The lookup may be any size but must have few rows per key.

    The salt is a hash of `salt_cols`, so it is deterministic across task retries, and a hot key's lookup rows are
    replicated for each salt value. Unlike adaptive query execution, this also works in a streaming session and before
    an aggregation on the same keys. `max_rows_per_key` is an upper bound on the row count of any key; if it rules out
    hot keys, the counting pass is skipped.
    """
    keys = list(keys)
    if max_rows_per_key <= MAX_ROWS_PER_TASK:
        return rows.join(lookup_df.hint("merge"), keys)
    hot_keys_df = F.broadcast(
        rows.groupBy(keys)
        .agg(F.ceil(F.count("*") / MAX_ROWS_PER_TASK).alias("_n_salts"))
        .filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"), *keys)
        .limit(MAX_HOT_KEYS)
        .checkpoint()
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df = rows.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_n_salts")
        .join(replicated_df.drop("_n_salts").hint("merge"), [*keys, "_salt"])
        .drop("_salt")
    )
