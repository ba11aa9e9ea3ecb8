"""Score documents by the cross-entropy difference of a target and a background model (Moore and Lewis, 2010).

Both are bigram models with interpolated absolute discounting over a shared vocabulary, so their losses are comparable
token by token. The target model is trained on all in-domain examples, and the background model on the whole corpus.
Two techniques keep the comparison fair:

- **Cross-fitting.** Texts are split into two folds by checksum, and each fold is scored by models trained on the
  other. No text is scored against its own counts or those of its exact duplicates.
- **Size matching.** A larger corpus covers more bigrams and would score better on any rare text, so it is downweighted
  to the size of the smaller one. Nothing is sampled: the model uses the expected counts for a sample of that size
  (as in Zhang and Chiang, 2014).

The vocabulary and the models grow with the corpus, so only frequent words are broadcast and the rest are joined.
Texts are processed in blocks of a few megabytes. Each block looks up its distinct words and bigrams only once, so even
the most frequent ones do not become hot keys.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.llm.shared import (
    checkpoint_and_clean_shuffle,
    slice_batches,
    find_run_starts,
    splitmix64,
    split_words,
)

# Reserved ids: the end-of-text token, which is also the context of a text's first word, and the out-of-vocabulary token.
BOUNDARY_ID = 0
UNKNOWN_ID = 1
FIRST_WORD_ID = 2

# Two token ids pack into one 64-bit bigram. Ids from this offset up are placeholders for a block's unresolved words.
UNRESOLVED_ID_OFFSET = 2**31

MODELS = ("target", "background")
UNIGRAM_COUNT_COLUMNS = [*MODELS, *[f"{model}_followers" for model in MODELS]]
SLICE_BYTES = 4 * 2**20
SHARD_TOKENS = 2**21
FOLDS = (0, 1)

# Maximum number of requests per sender. With more shards than this, requests are routed through relays.
FAN_OUT = 256

# Fixed-point scale for expected follower counts, so that sums do not depend on the order of addition.
FOLLOWER_UNIT = 2**30

REQUEST_SCHEMA = "block long, fold long, is_target boolean, shard long, parcel binary"
RESPONSE_SCHEMA = "block long, shard long, counts binary"


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns with zstd, byte-shuffling first so that small values compress well."""
    byte_planes = np.array(columns, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return np.array([len(columns), len(columns[0])], "<i8").tobytes() + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_columns(payload: pa.BinaryScalar) -> np.ndarray:
    """Restore the columns compressed by `_compress_columns`."""
    data = payload.as_buffer()
    shape = np.frombuffer(data, "<i8", count=2)
    byte_planes = np.frombuffer(
        pa.decompress(data[shape.nbytes :], 8 * int(shape.prod()), "zstd"), np.uint8
    )
    return byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(shape)


def _encode_bigrams(tokens: np.ndarray) -> np.ndarray:
    """Pack each token in a block with its predecessor as `context << 32 | token`."""
    return np.roll(tokens, 1) << 32 | tokens


def _deal(bigrams: np.ndarray, n_shards: int) -> dict[int, np.ndarray]:
    """Hash-partition `bigrams` and return the ascending indices assigned to each shard."""
    shards = (splitmix64(bigrams.view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    starts = find_run_starts(shards[order])
    return dict(zip(shards[order[starts]].tolist(), np.split(order, starts[1:])))


def _encode_requests(
    sender: dict[str, pa.Scalar], bigrams: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Build one request per shard from sorted `bigrams`. Contexts are delta-encoded to keep the values small."""
    shard_indices = _deal(bigrams, n_shards)
    payloads = [
        _compress_columns(
            np.diff(bigrams[indices] >> 32, prepend=0),
            bigrams[indices] & (2**32 - 1),
            counts[indices],
        )
        for indices in shard_indices.values()
    ]
    sender_columns = {
        name: pa.repeat(value, len(shard_indices)) for name, value in sender.items()
    }
    return pa.table(sender_columns | {"shard": list(shard_indices), "parcel": payloads})


class _DecodedRequests(NamedTuple):
    """Concatenated requests with lengths `sizes`. Entry `i` holds the count `counts[i]` for `bigrams[places[i]]`."""

    bigrams: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def places_by_parcel(self) -> list[np.ndarray]:
        return np.split(self.places, np.cumsum(self.sizes)[:-1])


def _decode_requests(payloads: Iterable[pa.BinaryScalar]) -> _DecodedRequests:
    requests = [_decompress_columns(payload) for payload in payloads]
    bigrams = np.concatenate(
        [np.cumsum(deltas) << 32 | tokens for deltas, tokens, _ in requests]
    )
    counts = [request[2] for request in requests]
    return _DecodedRequests(
        *np.unique(bigrams, return_inverse=True),
        np.concatenate(counts),
        np.array([*map(len, counts)]),
    )


def _decode_responses(
    bigrams: np.ndarray, n_shards: int, shards: pa.Array, responses: pa.Array
) -> np.ndarray:
    """Reassemble both models' counts for `bigrams` from the per-shard responses."""
    shard_indices = _deal(bigrams, n_shards)
    counts = np.zeros((len(MODELS), len(bigrams)), np.int64)
    for shard, response in zip(shards.to_pylist(), responses):
        counts[:, shard_indices[shard]] = _decompress_columns(response)
    return counts


def _inclusion_probability(counts: np.ndarray, rate: np.ndarray | float) -> np.ndarray:
    """Return the probability that a bigram appears at least once in a Bernoulli sample at the given `rate`."""
    return 1 - (1 - rate) ** counts


def plan_routing_fanouts(n_shards: int) -> list[int]:
    """Return the number of bigram partitions at each routing level, ending with at least `n_shards`."""
    n_levels = 1
    while FAN_OUT**n_levels < n_shards:
        n_levels += 1
    fan_out = min(math.ceil(n_shards ** (1 / n_levels)), FAN_OUT)
    return [fan_out ** (level + 1) for level in range(n_levels)]


def build_shared_vocabulary(
    target: DataFrame, broadcast_share: float
) -> tuple[pa.Array, DataFrame]:
    """Build the vocabulary of lowercased words that occur at least twice in `target`, split into head and tail.

    The head is an array of the words with relative frequency of at least `broadcast_share`, most frequent first, with
    ids starting at `FIRST_WORD_ID`. The tail is a (`word`, `token`) DataFrame of the rest, with the next consecutive ids.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            words = split_words(batch["text"])
            yield pa.record_batch(
                {"word": pc.utf8_lower(words.distinct), "n": np.bincount(words.ids)}
            )

    counts = checkpoint_and_clean_shuffle(
        target.mapInArrow(count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    n_words = counts.agg(F.sum("n")).first()[0] or 0
    vocabulary = counts.filter(F.col("n") >= 2)
    is_frequent = F.col("n") >= broadcast_share * n_words
    head = (
        vocabulary.filter(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )

    # Row ids are consecutive within a partition, so a per-partition offset makes them consecutive globally.
    indexed_words = checkpoint_and_clean_shuffle(
        vocabulary.filter(~is_frequent).select(
            "word",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    n_preceding_words = (
        len(head) + F.sum("size").over(Window.orderBy("part")) - F.col("size")
    )
    offsets = (
        indexed_words.groupBy("part")
        .agg(F.count("*").alias("size"), F.min("row").alias("first_row"))
        .select(
            "part",
            (FIRST_WORD_ID + n_preceding_words - F.col("first_row")).alias("shift"),
        )
    )
    tail = indexed_words.join(F.broadcast(offsets), "part").select(
        "word", (F.col("row") + F.col("shift")).alias("token")
    )
    return head["word"].combine_chunks(), tail


def build_token_blocks(texts: DataFrame, head: Broadcast, tail: DataFrame) -> DataFrame:
    """Tokenize texts into one row per single-fold `block`, with `fold`, `doc_ids`, `n_tokens` and compressed `tokens`."""

    def encode_head_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "text", len(FOLDS) * SLICE_BYTES)
        for batch in filter(
            len,
            (
                chunk.filter(pc.equal(chunk["fold"], fold))
                for chunk in slices
                for fold in FOLDS
            ),
        ):
            words = split_words(batch["text"])
            lowercased = pc.utf8_lower(words.distinct)
            ranks = (
                pc.index_in(lowercased, head.value)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            is_unresolved = ranks < 0
            tokens = np.where(
                is_unresolved,
                UNRESOLVED_ID_OFFSET + np.cumsum(is_unresolved) - 1,
                FIRST_WORD_ID + ranks,
            )
            yield pa.record_batch(
                {
                    "fold": batch["fold"][:1],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "n_tokens": [len(words.ids) + len(batch)],
                    "tokens": [
                        _compress_columns(
                            np.insert(tokens[words.ids], words.offsets[1:], BOUNDARY_ID)
                        )
                    ],
                    "pending": [
                        " ".join(
                            lowercased.filter(is_unresolved).to_numpy(
                                zero_copy_only=False
                            )
                        )
                    ],
                }
            )

    def resolve_tail_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(i, 1) for i in range(len(batch))):
                (tokens,), matches = (
                    _decompress_columns(block["tokens"][0]),
                    block["found"].flatten(),
                )
                resolved_ids = np.full(len(tokens), UNKNOWN_ID)
                resolved_ids[matches.field("place").to_numpy()] = matches.field(
                    "token"
                ).to_numpy()
                is_unresolved = tokens >= UNRESOLVED_ID_OFFSET
                tokens[is_unresolved] = resolved_ids[
                    tokens[is_unresolved] - UNRESOLVED_ID_OFFSET
                ]
                passthrough_columns = {
                    name: block[name]
                    for name in ("block", "fold", "doc_ids", "n_tokens")
                }
                yield pa.record_batch(
                    passthrough_columns | {"tokens": [_compress_columns(tokens)]}
                )

    # Checkpoint so that the generated block ids are stable before they are used as join keys.
    schema = "fold long, doc_ids array<long>, n_tokens long, tokens binary"
    blocks = checkpoint_and_clean_shuffle(
        texts.withColumn("fold", F.crc32(F.coalesce("text", F.lit(""))) % len(FOLDS))
        .mapInArrow(encode_head_words, f"{schema}, pending string")
        .withColumn("block", F.monotonically_increasing_id())
    )
    tail_matches = (
        blocks.select(
            "block", F.posexplode(F.split("pending", " ")).alias("place", "word")
        )
        .join(tail.hint("merge"), "word")
        .groupBy("block")
        .agg(F.collect_list(F.struct("place", "token")).alias("found"))
    )
    return checkpoint_and_clean_shuffle(
        blocks.drop("pending")
        .join(tail_matches.hint("merge"), "block", "left")
        .mapInArrow(resolve_tail_words, f"block long, {schema}")
    )


def _process_count_requests(
    requests: DataFrame, levels: list[int], rates: np.ndarray
) -> DataFrame:
    """Respond to each background request with the other fold's counts. Rows with a null `block` are shard summaries.

    At every level but the last, a relay merges several senders' requests for one bigram partition. It then acts as
    a block itself: it splits that partition further and routes the responses back to the senders.
    """

    def count_shard(shard: pa.Table) -> pa.Table:
        decoded = _decode_requests(shard["parcel"])
        fold = shard["fold"].to_numpy()
        is_target = shard["is_target"].to_numpy()
        n_bigrams = len(decoded.bigrams)
        fold_model_ids = np.repeat((1 - fold) * len(MODELS) + ~is_target, decoded.sizes)
        counts = np.bincount(
            fold_model_ids * n_bigrams + decoded.places,
            decoded.counts,
            rates.size * n_bigrams,
        )
        counts = counts.astype(np.int64).reshape(*rates.shape, n_bigrams)
        request_indices = decoded.places_by_parcel()
        payloads = [
            _compress_columns(*counts[fold[i]][:, request_indices[i]])
            for i in np.flatnonzero(~is_target)
        ]

        starts = find_run_starts(decoded.bigrams >> 32)
        context_stats = []
        for scored_fold in FOLDS:
            followers = np.rint(
                _inclusion_probability(counts[scored_fold], rates[scored_fold, :, None])
                * FOLLOWER_UNIT
            ).astype(np.int64)
            sums = np.add.reduceat(
                np.vstack([counts[scored_fold], followers]), starts, axis=1
            )
            context_stats.append(
                np.vstack([decoded.bigrams[starts] >> 32 << 1 | scored_fold, sums])[
                    :, sums.any(axis=0)
                ]
            )
        summary = _compress_columns(*np.hstack(context_stats))
        block_ids = pa.array(
            [*shard["block"].filter(~is_target).to_pylist(), None], pa.int64()
        )
        return pa.table(
            {
                "block": block_ids,
                "shard": pa.repeat(shard["shard"][0], len(block_ids)),
                "counts": [*payloads, summary],
            }
        )

    def forward_requests(relay: pa.Table) -> pa.Table:
        decoded = _decode_requests(relay["parcel"])
        sender = {
            "block": relay["relay"][0],
            "fold": relay["fold"][0],
            "is_target": relay["is_target"][0],
        }
        return _encode_requests(
            sender,
            decoded.bigrams,
            np.bincount(decoded.places, decoded.counts),
            levels[1],
        )

    def route_responses(relay: pa.Table, relay_responses: pa.Table) -> pa.Table:
        decoded = _decode_requests(relay["parcel"])
        counts = _decode_responses(
            decoded.bigrams,
            levels[1],
            relay_responses["shard"],
            relay_responses["counts"],
        )
        payloads = [
            _compress_columns(*counts[:, indices])
            for indices in decoded.places_by_parcel()
        ]
        return pa.table(
            {"block": relay["block"], "shard": relay["shard"], "counts": payloads}
        )

    if len(levels) == 1:
        return checkpoint_and_clean_shuffle(
            requests.groupBy("shard").applyInArrow(count_shard, RESPONSE_SCHEMA)
        )
    # Each (fold, model) pair has as many relays as there are shards, so no relay receives more data than a shard.
    relay_index = F.pmod(F.xxhash64("block"), F.lit(levels[-1] // levels[0])) * levels[
        0
    ] + F.col("shard")
    requests = checkpoint_and_clean_shuffle(
        requests.withColumn(
            "relay",
            (relay_index * len(FOLDS) + F.col("fold")) * 2
            + F.col("is_target").cast("long"),
        )
    )
    responses = _process_count_requests(
        requests.groupBy("relay").applyInArrow(forward_requests, REQUEST_SCHEMA),
        levels[1:],
        rates,
    )
    return checkpoint_and_clean_shuffle(
        requests.filter(~F.col("is_target"))
        .groupBy("relay")
        .cogroup(responses.filter(F.col("block").isNotNull()).groupBy("block"))
        .applyInArrow(route_responses, RESPONSE_SCHEMA)
        .unionByName(responses.filter(F.col("block").isNull()))
    )


def count_ngrams(
    target: DataFrame, background: DataFrame, levels: list[int], rates: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Count bigrams and unigrams in two token block tables. `rates[fold, model]` weights the models that score a fold.

    A corpus has nearly as many bigrams as words, so they are shuffled as batched requests, routed through the `levels`
    from `plan_routing_fanouts`. The first result has both models' bigram `counts` for each background request
    (`block`, `shard`). The second has each token's counts and expected follower counts, with `key` = `token << 1 | fold`.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, tokens in enumerate(batch["tokens"]):
                sender = {
                    name: batch[name][i] for name in ("block", "fold", "is_target")
                }
                bigrams, counts = np.unique(
                    _encode_bigrams(_decompress_columns(tokens)[0]), return_counts=True
                )
                yield from _encode_requests(
                    sender, bigrams, counts, levels[0]
                ).to_batches()

    def decode_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for summary in batch["counts"]:
                yield pa.record_batch(
                    dict(
                        zip(
                            ["key", *UNIGRAM_COUNT_COLUMNS],
                            _decompress_columns(summary),
                        )
                    )
                )

    blocks = target.withColumn("is_target", F.lit(True)).unionByName(
        background.withColumn("is_target", F.lit(False))
    )
    responses = _process_count_requests(
        blocks.drop("doc_ids").mapInArrow(build_requests, REQUEST_SCHEMA), levels, rates
    )
    # Each token occurrence is also a context exactly once, so the per-context sums double as unigram counts.
    unigrams = checkpoint_and_clean_shuffle(
        responses.filter(F.col("block").isNull())
        .mapInArrow(
            decode_summaries,
            ", ".join(f"{name} long" for name in ["key", *UNIGRAM_COUNT_COLUMNS]),
        )
        .groupBy("key")
        .agg(*[F.sum(name).alias(name) for name in UNIGRAM_COUNT_COLUMNS])
    )
    return responses.filter(F.col("block").isNotNull()), unigrams


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    *,
    discount: float = 0.7,
    broadcast_share: float = 5e-7,
) -> DataFrame:
    """Compute each row's bits per token under both models, and their difference. Lower scores are closer to `target`.

    Tokens are lowercased words split on ASCII whitespace plus one end-of-text token, so null or empty text has one
    token. Words that occur fewer than twice in the target map to a single unknown token. If the other fold of the
    target or the documents is empty, both models are uniform and the score is 0. Every row is counted and scored,
    including duplicates and null ids; other columns are ignored. The target may be a subset of the documents.

    P(token | context) subtracts `discount` from each observed bigram count and redistributes that mass according to
    the add-one smoothed unigram distribution.

    Words with relative frequency of at least `broadcast_share` (at most 1 / `broadcast_share` of them) are broadcast.
    The rest are joined, so the models can be of any size and the threshold does not affect the result.
    Texts are never truncated, and empty input returns no rows.
    """
    if not 0 < discount <= 1:
        raise ValueError(f"the discount must be above 0 and at most 1, got {discount}")
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    target = target.select(F.lit(None).cast("long").alias("doc_id"), text)
    head, tail = build_shared_vocabulary(target, broadcast_share)
    vocab_size = FIRST_WORD_ID + len(head) + tail.count()
    if vocab_size > UNRESOLVED_ID_OFFSET:
        raise ValueError(
            f"a vocabulary of {vocab_size} tokens does not fit into 31-bit ids"
        )
    broadcast_head = spark.sparkContext.broadcast(head)
    blocks = {
        "target": build_token_blocks(target, broadcast_head, tail),
        "background": build_token_blocks(
            documents.select(F.col("doc_id").cast("long"), text), broadcast_head, tail
        ),
    }
    token_totals = np.zeros((len(FOLDS), len(MODELS)), np.int64)
    for i, model in enumerate(MODELS):
        for fold, n_tokens in (
            blocks[model].groupBy("fold").agg(F.sum("n_tokens")).collect()
        ):
            token_totals[1 - fold, i] = n_tokens
    matched_sizes = token_totals.min(axis=1)
    rates = matched_sizes[:, None] / np.maximum(token_totals, 1)
    levels = plan_routing_fanouts(int(token_totals.sum()) // SHARD_TOKENS + 1)
    bigram_counts, unigrams = count_ngrams(
        blocks["target"], blocks["background"], levels, rates
    )
    is_frequent = F.col("background") >= broadcast_share * max(
        int(token_totals[:, 1].sum()), 1
    )
    frequent_unigrams = spark.sparkContext.broadcast(
        unigrams.filter(is_frequent).toArrow()
    )

    def list_rare_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, fold, tokens in zip(
                batch["block"], batch["fold"].to_pylist(), batch["tokens"]
            ):
                distinct_keys = pc.unique(_decompress_columns(tokens)[0] << 1 | fold)
                rare_keys = distinct_keys.filter(
                    pc.invert(pc.is_in(distinct_keys, frequent_unigrams.value["key"]))
                )
                yield pa.record_batch(
                    {"block": pa.repeat(block, len(rare_keys)), "key": rare_keys}
                )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(i, 1) for i in range(len(batch))):
                (tokens,), fold = (
                    _decompress_columns(block["tokens"][0]),
                    block["fold"][0].as_py(),
                )
                rare_stats, responses = (
                    block["rare"].flatten(),
                    block["answers"].flatten(),
                )
                bigrams, bigram_indices = np.unique(
                    _encode_bigrams(tokens), return_inverse=True
                )
                counts = _decode_responses(
                    bigrams,
                    levels[0],
                    responses.field("shard"),
                    responses.field("counts"),
                )

                # Tokens missing from the other fold get index -1, which selects the zero appended below.
                unigram_stats = {
                    name: np.append(
                        frequent_unigrams.value[name], rare_stats.field(name)
                    )
                    for name in ["key", *UNIGRAM_COUNT_COLUMNS]
                }
                token_indices = (
                    pc.index_in(tokens << 1 | fold, pa.array(unigram_stats["key"]))
                    .fill_null(-1)
                    .to_numpy()
                )
                context_indices = np.roll(token_indices, 1)
                doc_ends = np.flatnonzero(tokens == BOUNDARY_ID) + 1
                n_tokens = np.diff(doc_ends, prepend=0)
                columns = {"doc_id": block["doc_ids"].flatten(), "n_tokens": n_tokens}
                for model, observed_counts, rate in zip(MODELS, counts, rates[fold]):
                    unigram_counts = np.append(unigram_stats[model], 0) * rate
                    followers = (
                        np.append(unigram_stats[f"{model}_followers"], 0)
                        / FOLLOWER_UNIT
                    )
                    unigram_prob = (unigram_counts[token_indices] + 1) / (
                        matched_sizes[fold] + vocab_size
                    )
                    discounted_counts = (
                        observed_counts * rate
                        - discount * _inclusion_probability(observed_counts, rate)
                    )
                    smoothed_counts = (
                        discounted_counts[bigram_indices]
                        + discount * followers[context_indices] * unigram_prob
                    )
                    probability = np.divide(
                        smoothed_counts,
                        unigram_counts[context_indices],
                        out=unigram_prob,
                        where=unigram_counts[context_indices] > 0,
                    )
                    columns[f"{model}_entropy"] = (
                        np.add.reduceat(-np.log2(probability), doc_ends - n_tokens)
                        / n_tokens
                    )
                yield pa.record_batch(columns)

    corpus = blocks["background"]
    rare_unigrams = (
        corpus.mapInArrow(list_rare_tokens, "block long, key long")
        .join(unigrams.filter(~is_frequent).hint("merge"), "key")
        .groupBy("block")
        .agg(F.collect_list(F.struct("key", *UNIGRAM_COUNT_COLUMNS)).alias("rare"))
    )
    block_responses = bigram_counts.groupBy("block").agg(
        F.collect_list(F.struct("shard", "counts")).alias("answers")
    )
    return (
        corpus.join(block_responses.hint("merge"), "block")
        .join(rare_unigrams.hint("merge"), "block", "left")
        .mapInArrow(
            score_blocks,
            "doc_id long, n_tokens long, target_entropy double, background_entropy double",
        )
        .withColumn("score", F.col("target_entropy") - F.col("background_entropy"))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, using the documents labelled as high quality as the target corpus."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    high_quality_ids = (
        spark.read.parquet(f"{sf_dir}/labels.parquet")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    # The labels table grows with the corpus, so use a sort-merge join instead of broadcasting it.
    return cross_entropy_difference(
        documents, documents.join(high_quality_ids.hint("merge"), "doc_id", "left_semi")
    )
