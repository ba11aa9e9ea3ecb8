"""Shared helpers for corpus jobs: checkpointing with shuffle cleanup, salted joins, and word tokenization."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.session import ensure_checkpoint_dir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum number of keys to salt. Any key beyond this limit holds less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 128
MAX_SALTS = 10_000


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared checkpoint directory and have Spark delete its shuffle files immediately.

    Those files are never read again, but Spark would keep them until the next driver garbage collection. A job
    that shuffles the corpus in several phases would then need enough disk space for all phases combined.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame reads this setting at creation time, so create a new one.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def find_hot_keys(groups_df: DataFrame, key: str) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` keys of the largest groups by `size`, with the number of salts for each."""
    return (
        groups_df.filter(F.col("size") > ROWS_PER_SALT)
        .orderBy(F.desc("size"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key,
            F.least(F.ceil(F.col("size") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "n_salts"
            ),
        )
    )


def join_with_salt(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join rows to their group's aggregates, salting hot keys to handle data skew.

    `groups_df` must be checkpointed and have one row per `key`, with the group's row count in `size`. Rows with
    a hot key are salted by a hash of their content, and the matching aggregate row is replicated for each salt.
    If `hot` is given (see `find_hot_keys`), `groups_df` can be any DataFrame.
    """
    hot = F.broadcast(find_hot_keys(groups_df, key) if hot is None else hot)
    n_salts = F.col("n_salts")
    # Cast structs to strings because they may contain maps, which Spark cannot hash directly.
    hash_cols = [
        F.col(name).cast("string") if dtype.startswith("struct") else name
        for name, dtype in df.dtypes
    ]
    row_salt = F.when(
        n_salts.isNotNull(), F.pmod(F.xxhash64(*hash_cols), n_salts)
    ).otherwise(0)
    exploded_salt = F.explode(F.sequence(F.lit(0), F.coalesce(n_salts, F.lit(1)) - 1))
    salted_df = df.join(hot, key, "left").select(*df.columns, row_salt.alias("salt"))
    salted_groups_df = groups_df.join(hot, key, "left").select(
        *groups_df.columns, exploded_salt.alias("salt")
    )
    return salted_df.join(salted_groups_df.hint("merge"), [key, "salt"], how).drop(
        "salt"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse the result wherever `func` references it.

    Spark does not eliminate common subexpressions inside a lambda, and copies a binary column for every element.
    """
    return F.transform(F.array(value), func)[0]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices of about `max_bytes` of `column`, to bound task memory."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        total_bytes = int(row_sizes.sum())
        n_slices = total_bytes // max_bytes + 1
        starts = find_run_starts(
            (np.cumsum(row_sizes) - row_sizes) * n_slices // max(total_bytes, 1)
        )
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def unpack_bytes(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat `dtype` view of a string or binary array, and its row offsets. The array must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def pack_bytes(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Invert `unpack_bytes`. Spark copies a binary value as one block, but an array element by element."""
    byte_offsets = pa.array(offsets.astype(np.int64) * items.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(items)],
    )


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words. Word `i` is `distinct[ids[i]]` and belongs to text `rows[i]`."""

    distinct: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text produces no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.values.dictionary_encode()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices, offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on 64-bit integers in which each input bit affects every output bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
