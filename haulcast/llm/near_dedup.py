"""Group near-duplicate documents by the Jaccard similarity of their word shingles, using SetSketch (Ertl, 2021).

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH banding of their sketch
registers. Each document is compared with the first document in each of its buckets, which connects most of a
duplicate cluster in linear time. Bucket members that are still in different components are then compared in tiles.
Each comparison computes a maximum likelihood similarity estimate from the sketches, then verifies plausible pairs
against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.shared import (
    checkpoint_and_clean_shuffle,
    hash_strings,
    find_hot_keys,
    slice_batches,
    join_with_salt,
    pack_bytes,
    find_run_starts,
    splitmix64,
    split_words,
    unpack_bytes,
)

# A register stores floor(1 - log(x) / log(SKETCH_BASE)), clipped to 16 bits, where x is the minimum of exponential
# variates with rate SKETCH_RATE.
SKETCH_BASE = 1.001
SKETCH_RATE = 20.0

# Reject a pair without exact verification if its estimate is below the threshold and the natural log-likelihood
# ratio of the estimate to the threshold is at least this value.
REJECTION_LOG_RATIO = 13.0

# Target number of shingles on each side of a tile. Each document counts as at least 1/256 of this.
TILE_SHINGLES = 2**20
SLICE_BYTES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching parameters. The default bands miss 1 in 190,000 pairs at exactly 80% similarity."""

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 40
    band_registers: int = 6


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles. A text with too few words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.ids]
    shingles = word_hashes.copy()
    for offset in range(1, shingle_words):
        extended = splitmix64(shingles[:-offset]) + word_hashes[offset:]
        np.copyto(
            shingles[:-offset],
            extended,
            where=words.rows[offset:] == words.rows[:-offset],
        )
    shingle_sets = []
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        sorted_hashes = np.sort(
            shingles[start:end][: max(end - start - shingle_words + 1, 1)]
        )
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def build_set_sketches(sets: list[np.ndarray], n_registers: int) -> np.ndarray:
    """Build one row of SetSketch registers per set. The sketch of a union is the element-wise maximum of the sketches.

    Each element seeds an increasing sequence of points with exponentially distributed gaps, and each point is
    assigned to a random register. Sampling stops for an element once its points exceed every register's minimum.
    """
    minima = np.full((len(sets), n_registers), np.inf)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        n_points = min(max(2**14 // len(elements), 1), n_registers)
        draws = splitmix64(
            elements
            ^ splitmix64(np.arange(n_drawn, n_drawn + n_points, dtype=np.uint64))[
                :, None
            ]
        )
        points = np.log(((draws >> 24) + 0.5) / 2**40) / (-SKETCH_RATE * n_registers)
        points[0] += last_points
        if n_points > 1:
            points = np.cumsum(points, axis=0)
        register_indices = set_ids * n_registers + (
            (draws & 0xFFFFFF) * n_registers >> 24
        ).view(np.int64)
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn = n_drawn + n_points
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(SKETCH_BASE)), 0, 2**16 - 1
    ).astype("<u2")


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_fraction: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's maximum likelihood Jaccard estimate and its log-likelihood ratio against `threshold`.

    `left_fraction` is the left set's size divided by the sum of both sizes. The counts of greater, smaller and equal
    registers follow a multinomial distribution, whose likelihood has a closed-form maximum for a base close to 1.
    """
    n_registers = left.shape[1]
    n_greater = np.count_nonzero(left > right, axis=1)
    n_smaller = np.count_nonzero(left < right, axis=1)
    n_equal = n_registers - n_greater - n_smaller
    right_fraction = 1 - left_fraction

    def log_likelihood(jaccard: np.ndarray | float) -> np.ndarray:
        probs = (
            jaccard,
            left_fraction - right_fraction * jaccard,
            right_fraction - left_fraction * jaccard,
        )
        return sum(
            n * np.log(np.maximum(p, SKETCH_BASE - 1))
            for n, p in zip((n_equal, n_greater, n_smaller), probs)
        )

    a = left_fraction**2 * (n_equal + n_smaller)
    b = right_fraction**2 * (n_equal + n_greater)
    sqrt_discriminant = np.sqrt(
        (a - b) ** 2 + 4 * n_greater * n_smaller * (left_fraction * right_fraction) ** 2
    )
    estimate = (a + b - sqrt_discriminant) / (
        2 * n_registers * left_fraction * right_fraction
    )
    return estimate, log_likelihood(estimate) - log_likelihood(threshold)


def _screen_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Keep the documents in pairs that pass the sketch filter, listing each left row's candidates in `partners`."""
    tile = tile.combine_chunks().to_batches()[0]
    ids, components, sizes = (
        tile[name].to_numpy() for name in ("doc_id", "component", "n_shingles")
    )
    is_left, in_main = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("is_left", "in_main")
    )
    registers = unpack_bytes(tile["registers"], "<u2")[0].reshape(len(tile), -1)
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(~is_left)
    pair_mask = in_main[right_rows] | (
        components[left_rows, None] < components[right_rows]
    )
    pair_mask &= 100 * sizes[left_rows, None] >= config.min_percent * sizes[right_rows]
    pair_mask &= 100 * sizes[right_rows] >= config.min_percent * sizes[left_rows, None]
    left, right = np.nonzero(pair_mask)
    left, right = left_rows[left], right_rows[right]

    # Skip pairs that also collide in an earlier band, since they are compared in that band's bucket.
    earlier_bands = registers.view(f"S{2 * config.band_registers}")[
        :, : tile["band"][0].as_py()
    ]
    is_first_collision = ~(earlier_bands[left] == earlier_bands[right]).any(axis=1)
    left = left[is_first_collision]
    right = right[is_first_collision]

    threshold = config.min_percent / 100
    left_fraction = sizes[left] / (sizes[left] + sizes[right])
    estimate, log_ratio = estimate_jaccard(
        registers[left], registers[right], left_fraction, threshold
    )
    is_plausible = (estimate >= threshold) | (log_ratio < REJECTION_LOG_RATIO)
    left = left[is_plausible]
    right = right[is_plausible]
    partners = pa.ListArray.from_arrays(
        np.searchsorted(left, np.arange(len(tile) + 1)), ids[right]
    )
    screened = tile.select(["tile", "doc_id", "component"]).append_column(
        "partners", partners
    )
    return pa.table(screened.take(np.union1d(left, right)))


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, using union-find to skip pairs already connected in the tile."""
    ids = tile["doc_id"].to_pylist()
    shingles_by_doc = {}
    for batch in slice_batches(tile.to_batches(), "text", SLICE_BYTES):
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(),
            build_shingle_sets(batch["text"], config.shingle_words),
        ):
            shingles_by_doc[doc_id] = (
                np.union1d(shingles_by_doc[doc_id], shingles)
                if doc_id in shingles_by_doc
                else shingles
            )
    component_by_doc = dict(zip(ids, tile["component"].to_pylist()))
    parent = {label: label for label in component_by_doc.values()}

    def find(label: int) -> int:
        while parent[label] != label:
            parent[label] = label = parent[parent[label]]
        return label

    src_nodes, dst_nodes = [], []
    for doc_id, partners in zip(ids, tile["partners"].to_pylist()):
        left_set = shingles_by_doc[doc_id]
        for partner_id in partners:
            if find(component_by_doc[doc_id]) != find(component_by_doc[partner_id]):
                right_set = shingles_by_doc[partner_id]
                n_shared = np.count_nonzero(
                    left_set.take(left_set.searchsorted(right_set), mode="clip")
                    == right_set
                )
                if 100 * n_shared >= config.min_percent * (
                    len(left_set) + len(right_set) - n_shared
                ):
                    parent[find(component_by_doc[partner_id])] = find(
                        component_by_doc[doc_id]
                    )
                    src_nodes.append(component_by_doc[doc_id])
                    dst_nodes.append(component_by_doc[partner_id])
    return pa.table(
        {
            "node": pa.array(src_nodes, pa.int64()),
            "other": pa.array(dst_nodes, pa.int64()),
        }
    )


def _link_tiles(
    tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between matching components on the left and right sides of each tile.

    Text is joined in only for pairs that pass the sketch filter. The first document of a large bucket appears in all
    of its tiles, so both joins on `doc_id` are salted to handle the skew.
    """

    def screen(tile: pa.Table) -> pa.Table:
        return _screen_tile(tile, config)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, config)

    tiles = checkpoint_and_clean_shuffle(tiles)
    hot_keys = checkpoint_and_clean_shuffle(
        find_hot_keys(tiles.groupBy("doc_id").agg(F.count("*").alias("size")), "doc_id")
    )
    screened = (
        join_with_salt(
            tiles,
            candidates.select("doc_id", "n_shingles", "registers"),
            "doc_id",
            hot=hot_keys,
        )
        .groupBy("tile")
        .applyInArrow(
            screen, "tile string, doc_id long, component long, partners array<long>"
        )
    )
    return (
        join_with_salt(
            screened, candidates.select("doc_id", "text"), "doc_id", hot=hot_keys
        )
        .groupBy("tile")
        .applyInArrow(verify, "node long, other long")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in an edge list (`node`, `other`) to its `root`, the smallest reachable node. Roots are omitted.

    Each iteration connects a node's smaller neighbours to the smallest of them, then advances every edge one hop
    towards the root: the small-star and large-star operations of Kiveris et al. (2014). The edge count never grows,
    and salted joins spread the edges of high-degree nodes across tasks.
    """
    node, root = F.col("node"), F.col("root")
    edges = checkpoint_and_clean_shuffle(
        input_edges.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("root"),
        )
        .filter(node != root)
        .withColumn("moved", F.lit(True))
    )
    while edges.filter(F.col("moved")).count():
        nodes = checkpoint_and_clean_shuffle(
            edges.unionByName(
                edges.select(root.alias("node")), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.count("*").alias("size"), F.min("root").alias("lowest"))
        )
        children = nodes.dropna(subset=["lowest"]).withColumnRenamed("size", "degree")
        parents = nodes.select(
            node.alias("lowest"), "size", F.coalesce("lowest", "node").alias("target")
        )
        targets = checkpoint_and_clean_shuffle(
            join_with_salt(children, parents, "lowest")
            .drop("size")
            .withColumnRenamed("degree", "size")
        )
        src_node = F.when(root == F.col("lowest"), node).otherwise(root)
        edges = checkpoint_and_clean_shuffle(
            join_with_salt(edges, targets, "node")
            .select(
                src_node.alias("node"),
                F.col("target").alias("root"),
                (root != F.col("target")).alias("moved"),
            )
            .groupBy("node", "root")
            .agg(F.bool_or("moved").alias("moved"))
        )
    return edges.select("node", "root")


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept` flag.

    Text is tokenized on ASCII whitespace, and only ASCII letters are lowercased. Null texts and texts without words
    never match. Rows with a null `doc_id` are excluded from matching, have no component and are kept. Rows that
    share an id are treated as one document, but each gets an output row. Other columns are ignored.
    Texts are never truncated, and empty input produces empty output.
    """
    n_registers = config.n_bands * config.band_registers
    doc_id = F.col("doc_id")
    component = F.col("component")

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
            registers = build_set_sketches(shingle_sets, n_registers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "registers": pack_bytes(
                        registers.ravel(),
                        n_registers * np.arange(len(shingle_sets) + 1),
                    ),
                }
            )

    texts = documents.select(doc_id.cast("long"), F.col("text").cast("string"))
    sketches = checkpoint_and_clean_shuffle(
        texts.mapInArrow(
            sketch_batches,
            "doc_id long, n_shingles long, digest binary, registers binary",
        )
    )
    is_eligible = doc_id.isNotNull() & (F.col("n_shingles") > 0)
    distinct_sets = checkpoint_and_clean_shuffle(
        sketches.filter(is_eligible)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("size"),
            F.first("registers").alias("registers"),
        )
    )

    band_bytes = 2 * config.band_registers
    band_keys = [
        F.xxhash64(F.lit(b), F.substring("registers", b * band_bytes + 1, band_bytes))
        for b in range(config.n_bands)
    ]
    banded = distinct_sets.select(
        "doc_id",
        F.greatest("n_shingles", F.lit(TILE_SHINGLES // 256)).alias("load"),
        F.posexplode(F.array(*band_keys)).alias("band", "bucket"),
    )
    buckets = checkpoint_and_clean_shuffle(
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("first_id"),
            F.ceil(F.sum("load") / TILE_SHINGLES).alias("n_tiles"),
        )
        .filter(F.col("size") > 1)
    )
    bucket_members = checkpoint_and_clean_shuffle(
        join_with_salt(banded, buckets, "bucket")
    )
    candidates = checkpoint_and_clean_shuffle(
        distinct_sets.select("doc_id", "n_shingles", "registers")
        .join(bucket_members.select("doc_id").distinct().hint("merge"), "doc_id")
        .join(texts.hint("merge"), "doc_id")
    )

    # Pass 1: compare each document with the first document in each of its buckets.
    tile_index = F.pmod(F.xxhash64("doc_id"), F.col("n_tiles"))
    star_tiles = (
        bucket_members.filter(doc_id != F.col("first_id"))
        .groupBy("doc_id", "first_id")
        .agg(F.max("n_tiles").alias("n_tiles"))
        .select(
            F.concat_ws("/", "first_id", tile_index).alias("tile"),
            F.posexplode(F.array("first_id", "doc_id")).alias("side", "doc_id"),
        )
        .distinct()
        .select(
            "tile",
            "doc_id",
            doc_id.alias("component"),
            (F.col("side") == 0).alias("is_left"),
        )
        .withColumns({"in_main": F.lit(False), "band": F.lit(0)})
    )
    star_components = connected_components(
        _link_tiles(star_tiles, candidates, config)
    ).toDF("doc_id", "star")

    # Pass 2: compare the documents outside a bucket's largest component with all members of the bucket.
    labelled_members = checkpoint_and_clean_shuffle(
        bucket_members.filter(F.col("size") > 2)
        .join(star_components.hint("merge"), "doc_id", "left")
        .select(
            "bucket",
            "band",
            "n_tiles",
            "doc_id",
            "load",
            F.coalesce("star", "doc_id").alias("component"),
        )
    )
    mixed_buckets = checkpoint_and_clean_shuffle(
        labelled_members.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"), F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            F.max_by("component", "load").alias("main"),
            F.ceil((F.sum("load") - F.max("load")) / TILE_SHINGLES).alias(
                "n_left_tiles"
            ),
        )
        .filter(F.col("n_left_tiles") > 0)
    )
    in_main = component == F.col("main")
    left_tile_index = F.pmod(F.xxhash64("doc_id"), F.col("n_left_tiles"))
    left_assignments = F.transform(
        F.sequence(F.lit(0), F.col("n_tiles") - 1),
        lambda j: F.struct(
            F.concat_ws("/", "bucket", left_tile_index, j).alias("tile"),
            F.lit(True).alias("is_left"),
        ),
    )
    right_assignments = F.transform(
        F.sequence(F.lit(0), F.col("n_left_tiles") - 1),
        lambda i: F.struct(
            F.concat_ws("/", "bucket", i, tile_index).alias("tile"),
            F.lit(False).alias("is_left"),
        ),
    )
    tile_assignments = F.when(in_main, right_assignments).otherwise(
        F.concat(left_assignments, right_assignments)
    )
    mixed_tiles = join_with_salt(labelled_members, mixed_buckets, "bucket").select(
        "band",
        "doc_id",
        "component",
        in_main.alias("in_main"),
        F.inline(tile_assignments),
    )
    edges = _link_tiles(mixed_tiles, candidates, config).unionByName(
        star_components.toDF("node", "other")
    )
    components = connected_components(edges).toDF("doc_id", "root")

    components_by_digest = checkpoint_and_clean_shuffle(
        distinct_sets.join(components.hint("merge"), "doc_id", "left").select(
            "digest", "size", F.coalesce("root", "doc_id").alias("component_id")
        )
    )
    clustered = join_with_salt(
        sketches.filter(is_eligible).drop("registers"), components_by_digest, "digest"
    )
    return (
        clustered.select("doc_id", "n_shingles", "component_id")
        .unionByName(
            sketches.filter(~is_eligible).select(
                "doc_id", "n_shingles", doc_id.alias("component_id")
            )
        )
        .withColumn("kept", doc_id.eqNullSafe(F.col("component_id")))
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using word bigrams, which also catches copies with an edit in every sentence."""
    return group_near_duplicates(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        SimilarityConfig(shingle_words=2),
    )
