"""Sample the documents most similar to a target, using importance resampling on hashed n-grams (Xie et al., 2023).

A feature is a space-joined word n-gram, and its bucket is its CRC-32 modulo the number of buckets. A small set of
unigrams and bigrams makes up most of any text, so their CRC states are precomputed and broadcast as a vocabulary.
Only out-of-vocabulary (OOV) n-grams are hashed on the fly, with longer n-grams resuming from the CRC state of their
prefix. Both paths produce the same buckets, so the counts are exact regardless of the vocabulary size.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.statistics import running_weights
from haulcast.llm.shared import (
    TokenizedTexts,
    checkpoint_and_clean_shuffle,
    slice_batches,
    pack_bytes,
    split_words,
    unpack_bytes,
)

SLICE_BYTES = 4 * 2**20

# Longer words are excluded from the broadcast vocabulary to bound its size in bytes.
MAX_VOCAB_WORD_BYTES = 64

# Applied before splitting on spaces: lowercases ASCII letters, keeps digits and non-ASCII bytes, maps others to spaces.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        (
            byte
            if byte >= 128
            else ord(
                chr(byte).lower()
                if chr(byte) in string.ascii_letters + string.digits
                else " "
            )
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling `percent` of documents with at least `min_words` words, using n-grams up to `max_words`."""

    max_words: int = 2
    n_buckets: int = 10_000
    head_size: int = 2**16
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    def __post_init__(self):
        if (
            min(self.max_words, self.n_buckets) < 1
            or self.head_size < 0
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(f"cannot resample with {self}")


class FrequentNgrams(NamedTuple):
    """Vocabulary of frequent `words` and their frequent bigrams (`pairs`), each with precomputed CRC states.

    A bigram is encoded as `first_index * len(words) + second_index`. `pairs` is sorted.
    """

    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray = np.empty(0, np.int64)
    pair_states: np.ndarray = np.empty(0, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each word, or -1 if it is out of vocabulary."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)

    def pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.where(
            (first >= 0) & (second >= 0), first * len(self.words) + second, -1
        )


def _normalize_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    content, offsets = unpack_bytes(texts.fill_null(""))
    return split_words(
        pack_bytes(_BYTE_NORMALIZATION_TABLE[content], offsets).view(pa.string())
    )


def _as_bytes(words: pa.Array) -> np.ndarray:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _ngram_starts(words: TokenizedTexts, length: int) -> np.ndarray:
    """Return the start positions of the n-grams of `length` words that do not cross a text boundary."""
    return np.flatnonzero(
        words.rows[: max(len(words.rows) - length + 1, 0)] == words.rows[length - 1 :]
    )


def hash_features(
    words: TokenizedTexts, vocab: FrequentNgrams, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the row index and CRC-32 of every n-gram."""
    vocab_ids = vocab.places(words.distinct)
    states = np.append(vocab.states, 0)[vocab_ids]
    oov_ids = np.flatnonzero(vocab_ids < 0)
    states[oov_ids] = np.fromiter(
        map(zlib.crc32, _as_bytes(words.distinct.take(oov_ids))), np.int64, len(oov_ids)
    )
    states = states[words.ids]
    yield words.rows, states

    for length in range(2, max_words + 1):
        starts = _ngram_starts(words, length)
        last_ids = words.ids[starts + length - 1]
        in_vocab = np.zeros(len(starts), bool)
        if length == 2 and len(vocab.pairs):
            keys = vocab.pair_keys(vocab_ids[words.ids[starts]], vocab_ids[last_ids])
            pair_indices = np.minimum(
                np.searchsorted(vocab.pairs, keys), len(vocab.pairs) - 1
            )
            in_vocab = vocab.pairs[pair_indices] == keys
            states[starts[in_vocab]] = vocab.pair_states[pair_indices[in_vocab]]
        suffixes = b" " + _as_bytes(words.distinct)
        oov_starts = starts[~in_vocab]
        updated_states = map(
            zlib.crc32, suffixes[last_ids[~in_vocab]], states[oov_starts].tolist()
        )
        states[oov_starts] = np.fromiter(updated_states, np.int64, len(oov_starts))
        yield words.rows[starts], states[starts]


def _most_frequent(counts: DataFrame, size: int) -> pa.Array:
    totals = counts.groupBy("item").agg(F.sum("count").alias("count"))
    return (
        totals.orderBy(F.desc("count"), "item")
        .limit(size)
        .toArrow()["item"]
        .combine_chunks()
    )


def find_frequent_ngrams(texts: DataFrame, config: ResamplingConfig) -> FrequentNgrams:
    """Return the most frequent words in `text` and, if bigrams are enabled, their most frequent bigrams."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            words = _normalize_and_tokenize(batch["text"])
            counts = pa.record_batch(
                {"item": words.distinct, "count": np.bincount(words.ids)}
            )
            yield counts.filter(
                pc.less_equal(pc.binary_length(words.distinct), MAX_VOCAB_WORD_BYTES)
            )

    top_words = _most_frequent(
        texts.mapInArrow(count_words, "item string, count long"), config.head_size
    )
    word_bytes = _as_bytes(top_words)
    vocab = FrequentNgrams(
        top_words, np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(word_bytes))
    )
    if config.max_words < 2 or not len(top_words):
        return vocab

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            words = _normalize_and_tokenize(batch["text"])
            vocab_ids = vocab.places(words.distinct)[words.ids]
            starts = _ngram_starts(words, 2)
            keys = vocab.pair_keys(vocab_ids[starts], vocab_ids[starts + 1])
            yield pa.record_batch(
                list(np.unique(keys[keys >= 0], return_counts=True)), ["item", "count"]
            )

    pairs = np.sort(
        _most_frequent(
            texts.mapInArrow(count_bigrams, "item long, count long"), config.head_size
        )
    )
    first, second = np.divmod(pairs, len(top_words))
    states = map(zlib.crc32, b" " + word_bytes[second], vocab.states[first].tolist())
    return vocab._replace(
        pairs=pairs, pair_states=np.fromiter(states, np.int64, len(pairs))
    )


def count_buckets(
    texts: DataFrame, vocab_bc: Broadcast, config: ResamplingConfig
) -> np.ndarray:
    """Count the features of `text` in each hash bucket. Each task pre-aggregates and shuffles only its totals."""
    n_buckets = config.n_buckets
    max_words = config.max_words

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            for _, states in hash_features(
                _normalize_and_tokenize(batch["text"]),
                FrequentNgrams(*vocab_bc.value),
                max_words,
            ):
                totals += np.bincount(states % n_buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    bucket_counts = (
        texts.mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return totals


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of smoothed target to source probability, scaled by 1000 and floored."""
    ratios = (
        (target + 1.0)
        * (source.sum() + len(source))
        / ((source + 1.0) * (target.sum() + len(target)))
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each document's `n_words`, `n_features` and `weight` (the floored mean log ratio of its features)."""
    texts = docs.select("text")
    # Broadcast a plain tuple: pickle references classes by name, and executors may not have this package installed.
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(find_frequent_ngrams(texts, config))
    )
    log_ratios = bucket_log_ratios(
        count_buckets(texts, vocab_bc, config),
        count_buckets(target.select("text"), vocab_bc, config),
    )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            words, (n_features, log_ratio_sums) = _normalize_and_tokenize(
                batch["text"]
            ), np.zeros((2, len(batch)), np.int64)
            for rows, states in hash_features(
                words, FrequentNgrams(*vocab_bc.value), config.max_words
            ):
                n_features += np.bincount(rows, minlength=len(batch))
                log_ratio_sums += np.bincount(
                    rows, log_ratios[states % len(log_ratios)], len(batch)
                ).astype(np.int64)
            columns = [
                batch["doc_id"],
                np.diff(words.offsets),
                n_features,
                log_ratio_sums // np.maximum(n_features, 1),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_features", "weight"]
            )

    doc_texts = docs.select(F.col("doc_id").cast("long"), "text")
    return doc_texts.mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise scaled by 1000 and floored. Derived only from the seed and id, so retries are consistent."""
    hash_key = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    uniform = (
        F.conv(F.sha2(hash_key, 256).substr(1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return every document's `n_words`, `n_features`, `weight` and `score`, plus its `rank` if it is sampled.

    The score is the weight plus Gumbel noise, so the top scores form a weighted sample without replacement. Ties go
    to the smaller id, nulls first. The ranking is range-partitioned, so no single task sorts all documents.

    A null or empty text has no features and a weight of 0. Texts are never truncated. Duplicate rows count
    separately and get consecutive ranks. A null id gets the same noise as an empty id. An empty target is treated as
    uniform over the buckets, empty input returns no rows, and other columns are ignored.
    """
    weighted = compute_importance_weights(docs, target, config)
    scored = checkpoint_and_clean_shuffle(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(config.seed))
    )
    is_eligible = F.col("n_words") >= config.min_words
    # Row ids are stable after the checkpoint and break ties, spreading even identical rows across range partitions.
    sort_key = F.struct(
        -F.col("score"), "doc_id", "n_features", F.monotonically_increasing_id()
    )
    eligible = scored.filter(is_eligible).select(
        F.struct("*").alias("row"), sort_key.alias("value")
    )
    ranked = running_weights(eligible.withColumn("weight", F.lit(1)), keys=[])
    is_sampled = 100 * (F.col("below") + 1) <= config.percent * F.col("total")
    with_rank = ranked.select(
        "row.*", F.when(is_sampled, F.col("below") + 1).alias("rank")
    )
    return with_rank.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def filter_sampled_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose id was sampled by `resample_documents`."""
    return docs.join(
        resampled.filter(F.col("rank").isNotNull()).select("doc_id").hint("merge"),
        "doc_id",
        "left_semi",
    )


def benchmark_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the eligible documents so that their unigram distribution resembles the benchmark's."""
    docs, target = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    resampled = resample_documents(docs, target, ResamplingConfig(max_words=1))
    return resampled.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )
