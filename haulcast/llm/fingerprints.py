"""SimHash document fingerprints and near-duplicate search within a Hamming radius.

Both use only built-in Spark functions, so no Python runs on the executors.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.shared import checkpoint_and_clean_shuffle, join_with_salt

FINGERPRINT_BITS = 64

# A term is encoded as its word's hash, with the word length (capped at this mask) packed into the low bits.
LENGTH_MASK = 15

# Approximate number of fingerprints per tile. Hash buckets are split into tiles for the self-join.
TILE_SIZE = 256


def simhash(documents: DataFrame) -> DataFrame:
    """Compute a 64-bit SimHash `fingerprint` for each distinct (`doc_id`, text) pair (Charikar, 2002).

    Terms are lowercased words split on ASCII whitespace. Each term adds its weight, (1 + ln count) * length, where
    its hash has a 1 bit and subtracts it elsewhere. Length is a proxy for rarity: it keeps common short words from
    making all texts look similar and, unlike a corpus statistic, keeps the fingerprint a function of the text alone.

    Ties produce a 0 bit, so null or blank text has fingerprint 0. Duplicate rows produce one output row, a null
    id is treated like any other id, and other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """

    def encode_term(word: Column) -> Column:
        return F.xxhash64(word).bitwiseAND(~LENGTH_MASK) + F.least(
            F.length(word), F.lit(LENGTH_MASK)
        )

    def count_term(end: Column, index: Column) -> Column:
        count = end - F.coalesce(F.get("ends", index - 1), F.lit(0))
        return F.struct(F.get("terms", end - 1).alias("term"), count.alias("count"))

    # Sort and run-length encode each text's terms to get term frequencies without a shuffle.
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    terms = F.sort_array(F.transform(F.split(F.lower(text), r"\s+"), encode_term))
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size("terms")),
        lambda end: ~F.get("terms", end).eqNullSafe(F.get("terms", end - 1)),
    )
    weight = F.floor(64 * (1 + F.ln("count"))) * F.col("term").bitwiseAND(LENGTH_MASK)
    weighted_terms = (
        documents.select(
            "doc_id", F.xxhash64(text).alias("version"), terms.alias("terms")
        )
        .withColumn("ends", run_ends)
        .select("doc_id", "version", F.inline_outer(F.transform("ends", count_term)))
        .select(
            "doc_id",
            "version",
            F.xxhash64("term").alias("hash"),
            weight.alias("weight"),
        )
    )

    signs = [
        2 * F.shiftright("hash", bit).bitwiseAND(1) - 1
        for bit in range(FINGERPRINT_BITS)
    ]
    bit_sums = weighted_terms.groupBy("doc_id", "version").agg(
        *[
            F.sum(F.col("weight") * sign).alias(f"vote_{bit}")
            for bit, sign in enumerate(signs)
        ]
    )
    bits = [
        F.shiftleft((F.col(f"vote_{bit}") > 0).cast("long"), bit)
        for bit in range(FINGERPRINT_BITS)
    ]
    return bit_sums.select(
        "doc_id", reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).alias("fingerprint")
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def permuted_table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return the bitmask that selects each permuted table's key, as a signed 64-bit integer.

    A fingerprint is split into `radius + key_blocks` blocks, so two fingerprints within the radius match on at least
    `key_blocks` of them. There is one table per combination of key blocks (Manku, Jain and Das Sarma, 2007).
    """
    n_blocks = radius + key_blocks
    block_masks = [
        2 ** (FINGERPRINT_BITS * (i + 1) // n_blocks)
        - 2 ** (FINGERPRINT_BITS * i // n_blocks)
        for i in range(n_blocks)
    ]
    return [
        (sum(key_masks) + 2**63) % 2**64 - 2**63
        for key_masks in combinations(block_masks, key_blocks)
    ]


def find_hamming_pairs(
    distinct_fingerprints: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Return each fingerprint pair (`low`, `high`) within the Hamming radius exactly once.

    The input must be checkpointed and unique on `fingerprint`. The defaults produce 20 tables with keys of about
    32 bits; increase `key_blocks` for more than a few billion fingerprints.
    """
    masks = F.array(
        *[F.lit(mask).cast("long") for mask in permuted_table_masks(radius, key_blocks)]
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("table", "mask")
    ).select(
        "fingerprint",
        "table",
        F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    buckets = checkpoint_and_clean_shuffle(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = checkpoint_and_clean_shuffle(
        join_with_salt(entries, buckets, "bucket")
    )

    # Each fingerprint is assigned to one tile of its bucket and probes that tile and all later ones.
    n_tiles = F.ceil(F.col("size") / TILE_SIZE)
    assigned_tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    indexed = candidates.select(
        "bucket",
        "table",
        assigned_tile.alias("tile"),
        F.col("fingerprint").alias("stored"),
    )
    probes = candidates.select(
        "bucket",
        "table",
        "fingerprint",
        F.posexplode(F.sequence(assigned_tile, n_tiles - 1)).alias("ahead", "tile"),
    )
    differing_bits = F.col("fingerprint").bitwiseXOR(F.col("stored"))
    first_matching_table = (
        F.array_position(
            F.transform(masks, lambda mask: differing_bits.bitwiseAND(mask)), 0
        )
        - 1
    )
    return (
        probes.join(indexed.hint("merge"), ["bucket", "table", "tile"])
        .filter(
            (F.bit_count(differing_bits) <= radius)
            & ((F.col("ahead") > 0) | (F.col("fingerprint") < F.col("stored")))
            & (F.col("table") == first_matching_table)
        )
        .select(
            F.least("fingerprint", "stored").alias("low"),
            F.greatest("fingerprint", "stored").alias("high"),
        )
    )


def match_fingerprints(
    documents: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Return each document's `simhash` fingerprint with its near-duplicate statistics.

    `class_id` is the smallest `doc_id` with the same fingerprint. `n_links` counts the other documents within the
    radius, and `first_match_id` is the smallest id among them and the document itself. Fingerprints are deduplicated
    before the search, so exact duplicates are never expanded into pairs.
    """
    fingerprints = checkpoint_and_clean_shuffle(simhash(documents))
    distinct_fingerprints = checkpoint_and_clean_shuffle(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("size")
        )
    )
    symmetric_pairs = F.explode(F.create_map("low", "high", "high", "low")).alias(
        "fingerprint", "neighbour"
    )
    neighbour_stats = (
        find_hamming_pairs(distinct_fingerprints, radius, key_blocks)
        .select(symmetric_pairs)
        .join(
            distinct_fingerprints.withColumnRenamed("fingerprint", "neighbour").hint(
                "merge"
            ),
            "neighbour",
        )
        .groupBy("fingerprint")
        .agg(F.sum("size").alias("n_nearby"), F.min("class_id").alias("first_nearby"))
    )
    match_stats = checkpoint_and_clean_shuffle(
        distinct_fingerprints.join(neighbour_stats.hint("merge"), "fingerprint", "left")
    )
    return join_with_salt(fingerprints, match_stats, "fingerprint").select(
        "doc_id",
        "fingerprint",
        "class_id",
        (F.col("size") - 1 + F.coalesce("n_nearby", F.lit(0))).alias("n_links"),
        F.least("class_id", "first_nearby").alias("first_match_id"),
    )


def document_fingerprints(
    spark: SparkSession, sf_dir: str, radius: int = 3
) -> DataFrame:
    """Fingerprint the documents table and summarize each document's matches within the Hamming radius."""
    return match_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"), radius)
