"""Document quality filtering with repetition rules and a trained classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.shared import (
    TokenizedTexts,
    checkpoint_and_clean_shuffle,
    hash_strings,
    slice_batches,
    pack_bytes,
    find_run_starts,
    splitmix64,
    split_words,
    unpack_bytes,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WORD_CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"
SLICE_BYTES = 2**20

# Minimum classifier score for a document to be accepted.
MIN_QUALITY_SCORE = 0.7

# One entry of a sparse feature vector. Index 0 is the intercept.
FEATURE_DTYPE = np.dtype([("index", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class RepetitionLimits:
    """Quality rule thresholds. A repeat is a span of at least `min_repeat_words` that occurs twice in a document."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 20
    max_longest_repeat_words: int = 200


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with its predecessor.

    The last symbol must be unique. Each round of prefix doubling sorts only the suffixes that are still tied.
    The ranks from round k show whether two suffixes share their first 2**k symbols, so iterating over the rounds
    in reverse builds the LCP lengths bit by bit.
    """
    suffixes = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    tied = suffixes.copy()
    keys = symbols
    rank_history = []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[key_order]]
        starts = find_run_starts(keys[key_order])
        sizes = np.diff(starts, append=len(tied))
        rank[suffixes[tied]] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = (
            rank[suffixes[tied]].astype(np.int64) << 32
            | rank[suffixes[tied] + 2 ** len(rank_history)]
        )
        rank_history.append(rank.copy())

    lcp = np.zeros(len(symbols), np.int64)
    if rank_history:
        candidates = 1 + np.flatnonzero(symbols[suffixes[1:]] == symbols[suffixes[:-1]])
        left = suffixes[candidates - 1]
        right = suffixes[candidates]
        for level, ranks in reversed(list(enumerate(rank_history))):
            matches = np.flatnonzero(ranks[left] == ranks[right])
            left[matches] += 2**level
            right[matches] += 2**level
        lcp[candidates] = right - suffixes[candidates]
    return suffixes, lcp


def find_maximal_repeats(
    words: TokenizedTexts, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every maximal repeat occurrence not nested in another, in text order."""
    # Give each text its own alphabet and sentinel, so that common prefixes never cross a text boundary.
    alphabet_size = len(words.distinct) + 1
    n_texts = len(words.offsets) - 1
    symbols = words.rows.astype(np.int64) * alphabet_size + words.ids + 1
    symbols = np.insert(symbols, words.offsets[1:], np.arange(n_texts) * alphabet_size)
    suffixes, lcp = build_suffix_array(symbols)

    # The depth of a suffix's innermost LCP interval is the length of the longest repeat that starts there.
    depth = np.empty(len(symbols), np.int64)
    depth[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    depth = depth[symbols % alphabet_size > 0]
    extends_left = np.append(0, depth[:-1]) > depth
    starts = np.flatnonzero((depth >= min_length) & ~extends_left)
    return starts, depth[starts]


def apply_quality_rules(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute quality metrics for each row's text and flag whether to keep it. Words are split on ASCII whitespace.

    `repeat_spans` are the half-open word ranges covered by repeats, including first occurrences;
    `n_repeat_words` and `repeat_chars` are their total size. `base_failed` flags too few words or too many repeated
    words. `kept` additionally requires `repeat_chars` and `longest_repeat` to be within their limits.

    Rows are evaluated independently, without a shuffle. A null or empty text has no words and fails; duplicate rows
    and null ids are preserved; other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            words = split_words(batch["text"])
            starts, lengths = find_maximal_repeats(words, limits.min_repeat_words)
            rows, ends = words.rows[starts], starts + lengths
            longest_repeat = np.zeros(len(batch), np.int64)
            np.maximum.at(longest_repeat, rows, lengths)

            is_span_start = np.ones(len(starts), bool)
            is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
            rows = rows[is_span_start]
            starts = starts[is_span_start]
            ends = ends[np.roll(is_span_start, -1)]
            spans = pa.StructArray.from_arrays(
                [starts - words.offsets[rows], ends - words.offsets[rows]],
                ["start", "end"],
            )
            cum_chars = np.append(
                0,
                np.cumsum(
                    pc.utf8_length(words.distinct).to_numpy()[words.ids], dtype=np.int64
                ),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "word_chars": np.diff(cum_chars[words.offsets]),
                    "n_symbols": batch["n_symbols"],
                    "n_dup_lines": batch["n_dup_lines"],
                    "n_repeat_words": np.bincount(
                        rows, ends - starts, len(batch)
                    ).astype(np.int64),
                    "repeat_chars": np.bincount(
                        rows, cum_chars[ends] - cum_chars[starts], len(batch)
                    ).astype(np.int64),
                    "longest_repeat": longest_repeat,
                    "repeat_spans": pa.ListArray.from_arrays(
                        np.searchsorted(rows, np.arange(len(batch) + 1)), spans
                    ),
                }
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    with_lines = documents.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER_PATTERN)
        ).alias("lines"),
    )
    metrics = with_lines.select(
        "doc_id",
        "text",
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
    ).mapInArrow(
        compute_metrics,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>",
    )

    too_short = F.col("n_words") < limits.min_words
    base_failed = too_short | (
        100 * F.col("n_repeat_words")
        > limits.max_repeat_word_percent * F.col("n_words")
    )
    too_many_repeat_chars = 100 * F.col(
        "repeat_chars"
    ) > limits.max_repeat_char_percent * F.col("word_chars")
    repeat_too_long = F.col("longest_repeat") > limits.max_longest_repeat_words
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~(base_failed | too_many_repeat_chars | repeat_too_long)).alias("kept"),
        "repeat_chars",
        "longest_repeat",
        "repeat_spans",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the metrics and flags from `apply_quality_rules` for every document."""
    return apply_quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier hyperparameters. `max_examples` caps the labelled documents, which are sampled by id hash."""

    n_features: int = 2**18
    max_examples: int = 20_000
    n_shards: int = 8
    n_rounds: int = 4
    passes_per_round: int = 2
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1


def extract_hashed_features(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sparse feature vectors of `texts` and their offsets.

    Features are unigrams and bigrams of both the lowercased words and their word shapes: case, trailing
    punctuation, approximate length, and whether the word repeats the previous one. Shapes generalise to words and
    languages missing from the labelled data. Each value is the square root of the feature's relative frequency in
    the text. The intercept and the feature for the word count's order of magnitude have the value 1.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    data, offsets = unpack_bytes(words.distinct)
    last_byte = data[offsets[1:] - 1]
    ends_in_letter = (last_byte >= 0x80) | (
        (last_byte | 0x20 >= ord("a")) & (last_byte | 0x20 <= ord("z"))
    )
    shapes = np.where(ends_in_letter, 0, last_byte).astype(np.uint64)
    for flag in (
        pc.utf8_is_upper(words.distinct),
        pc.utf8_is_lower(words.distinct),
        np.diff(offsets) > 4,
    ):
        shapes = shapes * 2 + np.asarray(flag)
    is_same_row = words.rows[1:] == words.rows[:-1]
    shapes = shapes[words.ids] * 2
    shapes[1:] += is_same_row & (words.ids[1:] == words.ids[:-1])

    def to_flat_index(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (
            rows.astype(np.int64) * n_features
            + 1
            + (hashes % (n_features - 1)).astype(np.int64)
        )

    indices = []
    for unigrams in (
        hash_strings(pc.utf8_lower(words.distinct))[words.ids],
        splitmix64(shapes),
    ):
        bigrams = splitmix64(unigrams[:-1]) + unigrams[1:]
        indices += [
            to_flat_index(words.rows, unigrams),
            to_flat_index(words.rows[1:], bigrams)[is_same_row],
        ]
    indices, counts = np.unique(np.concatenate(indices), return_counts=True)
    values = np.sqrt(counts / n_words[indices // n_features])

    rows = np.arange(len(texts))
    magnitude_hashes = splitmix64(~np.frexp(n_words)[1].astype(np.uint64))
    constant_indices = np.column_stack(
        [rows * n_features, to_flat_index(rows, magnitude_hashes)]
    ).ravel()
    row_starts = np.searchsorted(indices, rows * n_features)
    features = np.empty(len(indices) + len(constant_indices), FEATURE_DTYPE)
    features["index"] = (
        np.insert(indices, row_starts.repeat(2), constant_indices) % n_features
    )
    features["value"] = np.insert(values, row_starts.repeat(2), 1.0)
    return features, np.append(row_starts + 2 * rows, len(features))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _ftrl_weights(z: np.ndarray, n: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Compute the weights that minimise the cumulative regularised loss from the FTRL-Proximal accumulators."""
    thresholded = np.clip(z, -config.l1, config.l1) - z
    return thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _train_shard(
    examples: pa.Table, state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Run FTRL-Proximal (McMahan et al., 2013) over one shard, one example at a time, starting from `state`."""
    examples = examples.sort_by([("turn", "ascending"), ("features", "ascending")])
    features, offsets = unpack_bytes(
        examples["features"].combine_chunks(), FEATURE_DTYPE
    )
    z, n = state = state.astype(np.float64)
    for _ in range(config.passes_per_round):
        for label, example in zip(
            examples["label"].to_numpy(), np.split(features, offsets[1:-1])
        ):
            index = example["index"].astype(np.intp)
            value = example["value"].astype(np.float64)
            n_old = n[index]
            weights = _ftrl_weights(z[index], n_old, config)
            gradient = (_sigmoid(weights @ value) - label) * value
            n[index] = n_new = n_old + gradient**2
            z[index] += (
                gradient - weights * (np.sqrt(n_new) - np.sqrt(n_old)) / config.alpha
            )
    state_bytes = state.astype(np.float32).tobytes()
    return pa.table(
        {
            "shard": examples["shard"][:1],
            "n_examples": [len(examples)],
            "state": [state_bytes],
        }
    )


def _average_shards(shards: pa.Table) -> pa.Table:
    states, _ = unpack_bytes(shards.sort_by("shard")["state"].combine_chunks(), "f4")
    mean = states.reshape(len(shards), -1).mean(axis=0)
    return pa.table(
        {
            "n_examples": [pc.sum(shards["n_examples"]).as_py()],
            "state": [mean.tobytes()],
        }
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on `extract_hashed_features`. With no examples, all weights are 0 and all scores 0.5."""

    weights: np.ndarray
    n_examples: int

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, based only on the full text. A null text is scored as an empty string."""
        weights = self.weights

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = [np.empty(0)]
            for batch in slice_batches(
                [pa.record_batch({"text": texts})], "text", SLICE_BYTES
            ):
                features, offsets = extract_hashed_features(batch["text"], len(weights))
                margins.append(
                    np.add.reduceat(
                        weights[features["index"]] * features["value"], offsets[:-1]
                    )
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return quality_score(text.cast("string"))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the classifier on the documents that have a `quality` of 0 or 1 in `labels`.

    In each round, every shard trains from the shared state and the resulting states are averaged. Shard assignment
    and example order are derived from the ids, so the model does not depend on how the input is partitioned. Labels
    with a null id, a null quality or no matching document are ignored; conflicting labels for a document are
    averaged. Duplicate document rows count as separate examples.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .withColumn("turn", F.xxhash64("doc_id"))
        .orderBy("turn")
        .limit(config.max_examples)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            features = pack_bytes(
                *extract_hashed_features(batch["text"], config.n_features)
            )
            yield batch.drop_columns("text").append_column("features", features)

    examples = checkpoint_and_clean_shuffle(
        documents.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.pmod("turn", F.lit(config.n_shards)).alias("shard"),
            "turn",
            "label",
            "text",
        )
        .repartitionById(config.n_shards, F.col("shard").cast("int"))
        .mapInArrow(featurize, "shard long, turn long, label double, features binary")
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(batches):
            yield from _train_shard(
                pa.Table.from_batches(shard), state, config
            ).to_batches()

    # Each partition is a shard, so examples are shuffled once. Only the averaged state is collected to the driver.
    schema = "n_examples long, state binary"
    n_examples, state = 0, np.zeros((2, config.n_features), np.float32)
    for _ in range(config.n_rounds):
        averaged = (
            examples.mapInArrow(train_partition, f"shard long, {schema}")
            .groupBy()
            .applyInArrow(_average_shards, schema)
        )
        for row in averaged.collect():
            n_examples, state = row.n_examples, np.frombuffer(
                row.state, np.float32
            ).reshape(state.shape)
    return QualityModel(_ftrl_weights(*state.astype(np.float64), config), n_examples)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set, which is never trained on. False for a null id."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def quality_scores(
    spark: SparkSession, sf_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the labels outside the holdout set, then score every document row."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = is_held_out(F.col("doc_id"))
    model = train_quality_model(documents, labels.filter(~held_out), config)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )
