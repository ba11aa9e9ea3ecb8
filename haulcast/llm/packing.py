"""Pack documents into training sequences in which adjacent documents are lexically related.

Documents are tokenised once, ordered by their key terms and split into shards of bounded size. Each shard builds a
BM25 inverted index of its documents, using corpus-wide statistics. Each context window starts with a seed document
and is filled with the unpacked documents that score highest against it. A document that overflows the window is split
and seeds the next one, so only the last sequence of a shard needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.llm.shared import (
    checkpoint_and_clean_shuffle,
    slice_batches,
    pack_bytes,
    splitmix64,
    unpack_bytes,
)
from haulcast.llm.tokens import SLICE_BYTES, BytePairCodec
from haulcast.session import ensure_checkpoint_dir

# Standard BM25 parameters for term frequency saturation and document length normalisation.
BM25_K1 = 1.2
B = 0.75

SEQUENCES_PER_SHARD = 2**32

# Terms in at least 1 / DENSE_RATIO of a shard's documents are also stored as dense rows, which are faster to sum.
DENSE_RATIO = 24

# Minimum term frequency for a document's topic term, since a single edit could introduce a less frequent one.
MIN_TOPIC_COUNT = 4

# Within a topic, documents are routed by NUM_ROUTING_TERMS of their terms, sampled with weight idf**IDF_POWER.
NUM_ROUTING_TERMS = 3
IDF_POWER = 2


def _build_postings(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (term, document) pairs, sorted by term, and their term frequencies."""
    n_documents = len(offsets) - 1
    key_dtype = np.min_scalar_type((int(ids.max()) + 1) * n_documents)
    keys = ids.astype(key_dtype) * n_documents + np.repeat(
        np.arange(n_documents, dtype=key_dtype), np.diff(offsets)
    )
    keys, counts = np.unique(keys, return_counts=True)
    return (
        (keys // n_documents).astype(np.int32),
        (keys % n_documents).astype(np.int32),
        counts,
    )


class Bm25Index:
    """Inverted index of one shard, with token ids as terms. `idf` and `mean_length` are corpus-wide statistics."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, idf: np.ndarray, mean_length: float
    ):
        self.n_documents = len(offsets) - 1
        self.terms, self.documents, counts = _build_postings(ids, offsets)
        length_norm = BM25_K1 * (1 - B + B * np.diff(offsets) / mean_length)
        self.weights = (
            idf[self.terms]
            * counts
            * (BM25_K1 + 1)
            / (counts + length_norm[self.documents])
        )
        self.term_starts = np.searchsorted(
            self.terms, np.arange(len(idf) + 1, dtype=np.int32)
        )
        self.by_document = np.argsort(
            self.documents.astype(np.min_scalar_type(self.n_documents)), kind="stable"
        )
        self.document_starts = np.append(0, np.cumsum(np.bincount(self.documents)))

        self.is_common = np.diff(self.term_starts) * DENSE_RATIO >= max(
            self.n_documents, 2 * DENSE_RATIO
        )
        self.dense_rows = np.cumsum(self.is_common) - 1
        self.dense = np.zeros((self.is_common.sum(), self.n_documents), np.float32)
        is_dense = self.is_common[self.terms]
        self.dense[self.dense_rows[self.terms[is_dense]], self.documents[is_dense]] = (
            self.weights[is_dense]
        )

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return the BM25 score of every document, using all terms of the seed document as the query."""
        seed_postings = self.by_document[
            self.document_starts[seed_doc] : self.document_starts[seed_doc + 1]
        ]
        terms = self.terms[seed_postings]
        dense_scores = self.dense[self.dense_rows[terms[self.is_common[terms]]]].sum(
            axis=0
        )
        sparse_terms = terms[~self.is_common[terms]]
        starts = self.term_starts[sparse_terms]
        sizes = self.term_starts[sparse_terms + 1] - starts
        ends = np.cumsum(sizes)
        postings = np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())
        return dense_scores + np.bincount(
            self.documents[postings], self.weights[postings], self.n_documents
        )


def pack_context_windows(
    index: Bm25Index, lengths: list[int], window: int
) -> Iterator[tuple[int, ...]]:
    """Yield (document, start, length, sequence, offset) for each chunk. Ties go to the lowest document index."""
    penalty = np.zeros(len(lengths))
    scores = penalty.copy()
    seed_doc = None
    scored_seed_doc = None
    position = 0
    for _ in lengths:
        if seed_doc != scored_seed_doc:
            scores = index.scores(seed_doc) + penalty
            scored_seed_doc = seed_doc
        document = int(scores.argmax())
        scores[document] = penalty[document] = -np.inf
        start = 0
        while start < lengths[document]:
            sequence, offset = divmod(position, window)
            length = min(lengths[document] - start, window - offset)
            yield document, start, length, sequence, offset
            if offset == 0:
                seed_doc = document
            start += length
            position += length


def assign_shards(
    tokenized: DataFrame, id_dtype: np.dtype, idf: np.ndarray, shard_tokens: int
) -> DataFrame:
    """Assign each document (`doc_id`, `ids`) to a `shard` of about `shard_tokens`, co-locating similar documents.

    A document's routing key (`route`) consists of its topic (the recurring term with the highest tf-idf, if any), a
    few MinHashes of its terms weighted towards rare terms, and a hash of all its tokens. Keys are sorted and split
    into shards by cumulative token count. A skewed topic is therefore split by content, and `doc_id` is only used to
    salt duplicates that span a shard boundary.
    """
    hashes = splitmix64(
        np.arange(NUM_ROUTING_TERMS * len(idf), dtype=np.uint64)
    ).reshape(NUM_ROUTING_TERMS, -1)
    sampling_keys = -np.log((hashes + 0.5) / 2.0**64) / idf**IDF_POWER
    minhash_ranks = sampling_keys.argsort(axis=1).argsort(axis=1).astype(id_dtype)
    topic_ranks = idf.argsort(kind="stable").argsort()
    route_dtype = f"S{4 * (NUM_ROUTING_TERMS + 2)}"

    def compute_routes(batch: pa.RecordBatch) -> np.ndarray:
        ids, offsets = unpack_bytes(batch["ids"], id_dtype)
        terms, documents, counts = _build_postings(ids, offsets)
        tf_idf = np.where(counts >= MIN_TOPIC_COUNT, counts * idf[terms], 0)
        max_tf_idf = np.zeros(len(batch))
        topics = np.zeros(len(batch), np.int64)
        np.maximum.at(max_tf_idf, documents, tf_idf)
        top_postings = np.flatnonzero((tf_idf > 0) & (tf_idf == max_tf_idf[documents]))
        np.maximum.at(
            topics, documents[top_postings], 1 + topic_ranks[terms[top_postings]]
        )
        keys = [
            topics,
            *[
                np.minimum.reduceat(rank.take(ids), offsets[:-1])
                for rank in minhash_ranks
            ],
        ]
        keys.append(
            np.add.reduceat(splitmix64(ids.astype(np.uint64)), offsets[:-1]).astype(
                np.uint32
            )
        )
        return np.column_stack(keys).astype(">u4").view(route_dtype).ravel()

    def emit_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", 2**20):
            routes = pack_bytes(compute_routes(batch), np.arange(len(batch) + 1))
            yield pa.record_batch({"route": routes, "doc_tokens": batch["doc_tokens"]})

    # Compute the running token total per range partition, so that no single task processes all routing keys.
    route_sizes = checkpoint_and_clean_shuffle(
        tokenized.mapInArrow(emit_routes, "route binary, doc_tokens long")
        .groupBy("route")
        .agg(F.sum("doc_tokens").alias("size"))
        .repartitionByRange("route")
        .withColumn("range", F.spark_partition_id())
    )
    range_starts = (
        route_sizes.groupBy("range")
        .agg(F.sum("size").alias("size"))
        .select(
            "range",
            (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias(
                "range_start"
            ),
        )
    )
    # Collect only the routing keys that reach a shard boundary, at most one per shard.
    boundaries = (
        route_sizes.join(F.broadcast(range_starts), "range")
        .withColumn(
            "end",
            F.col("range_start")
            + F.sum("size").over(Window.partitionBy("range").orderBy("route")),
        )
        .filter(F.col("end") % shard_tokens < F.col("size"))
        .select("route", "size", "end")
        .toArrow()
        .sort_by("end")
    )
    boundary_routes = np.array(boundaries["route"].to_pylist(), route_dtype)
    sizes = np.append(0, boundaries["size"])
    ends = np.append(0, boundaries["end"])

    def assign_token_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", 2**20):
            routes = compute_routes(batch)
            n_boundaries = np.searchsorted(boundary_routes, routes, "right")
            salt_range = np.where(
                np.searchsorted(boundary_routes, routes) < n_boundaries,
                sizes[n_boundaries],
                0,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": batch["ids"],
                    "start": ends[n_boundaries] - salt_range,
                    "spread": salt_range,
                }
            )

    token_position = F.col("start") + F.pmod(
        F.xxhash64("doc_id", "ids"), F.greatest("spread", F.lit(1))
    )
    with_ranges = tokenized.mapInArrow(
        assign_token_ranges, "doc_id long, ids binary, start long, spread long"
    )
    return with_ranges.select(
        F.floor(token_position / shard_tokens).alias("shard"), "doc_id", "ids"
    )


def pack_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    window: int = 2048,
    end_id: int = 1,
    shard_tokens: int = 2**21,
) -> DataFrame:
    """Tokenise documents, append `end_id` to each and pack them into sequences, returning one row per chunk.

    A chunk holds `length` tokens of document `doc_id`, beginning at `start`, and is placed at `offset` in sequence
    `sequence_id`. `doc_tokens` is the document's total token count. `token_ids` are little-endian unsigned 32-bit
    integers, and `ids_crc32` is their checksum.

    A null or empty text yields only `end_id`, and a long text spans several sequences. Every row is packed, including
    duplicates and null ids; other columns are ignored. The result does not depend on how the input is partitioned.
    Empty input returns no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    n_terms = max(codec.n_ids, end_id + 1)
    id_dtype = np.min_scalar_type(n_terms - 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            encoded = codec.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(id_dtype), offsets[1:], end_id
            )
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "ids": pack_bytes(ids, offsets),
                }
            )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_documents, n_tokens = np.zeros((2, n_terms), np.int64)
        for batch in slice_batches(batches, "ids", 2**20):
            terms, _, counts = _build_postings(*unpack_bytes(batch["ids"], id_dtype))
            n_documents += np.bincount(terms, minlength=n_terms)
            np.add.at(n_tokens, terms, counts)
        seen = np.flatnonzero(n_documents)
        yield pa.record_batch(
            {"term": seen, "n_documents": n_documents[seen], "n_tokens": n_tokens[seen]}
        )

    tokenized = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(tokenize, "doc_id long, doc_tokens long, ids binary")
        .checkpoint()
    )

    # Terms are token ids, so the collected table is bounded by the vocabulary size.
    term_stats = (
        tokenized.select("ids")
        .mapInArrow(count_terms, "term long, n_documents long, n_tokens long")
        .groupBy("term")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .toArrow()
    )
    doc_freq = np.zeros(n_terms)
    doc_freq[term_stats["term"].to_numpy()] = term_stats["n_documents"].to_numpy()
    corpus_size = max(doc_freq[end_id], 1)
    idf = np.log1p((corpus_size - doc_freq + 0.5) / (doc_freq + 0.5))
    mean_length = term_stats["n_tokens"].to_numpy().sum() / corpus_size

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, offsets = unpack_bytes(shard["ids"].combine_chunks(), id_dtype)
        doc_tokens = np.diff(offsets)
        chunks = pack_context_windows(
            Bm25Index(ids, offsets, idf, mean_length), doc_tokens.tolist(), window
        )
        document, start, length, sequence, offset = np.array(list(chunks)).T
        packed_ids = np.concatenate(
            [
                ids[begin : begin + n]
                for begin, n in zip(offsets[document] + start, length)
            ]
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(document),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[document],
                "sequence_id": shard["shard"][0].as_py() * SEQUENCES_PER_SHARD
                + sequence,
                "offset": offset,
                "token_ids": pack_bytes(
                    packed_ids.astype("<u4"), np.append(0, np.cumsum(length))
                ),
            }
        )

    return (
        assign_shards(tokenized, id_dtype, idf, shard_tokens)
        .groupBy("shard")
        .applyInArrow(
            pack_shard,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
        )
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "token_ids",
        )
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ordered `doc_ids` and `lengths` and padded `token_ids`."""
    ordered = chunks.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
        ).alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return ordered.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "token_ids"
        ),
    )


def packing_layout(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position and checksum of each chunk."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(documents, BytePairCodec(tokenizer_path)).drop("token_ids")
