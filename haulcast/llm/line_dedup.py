"""Remove corpus lines that are exact or near duplicates (by edit distance) of an earlier line.

Each distinct line is split into `max_edits + 1` segments. By the pigeonhole principle, a line within that many edits
contains one segment unchanged at nearly the same offset, so each line only has to probe a segment index of
similar-length lines with a few substrings (Li, Deng, Wang and Feng, 2011). Candidates are verified with a banded
bit-parallel edit distance. Only built-in Spark functions are used, so no Python runs on the executors.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.shared import checkpoint_and_clean_shuffle, join_with_salt, bind_once

# Lines in the same length bucket are segmented at the same offsets and share an index.
LENGTH_BUCKET_WIDTH = 32

# Index keys with more lines than the threshold are split by alphabet partition, then joined in tiles of TILE_SIZE.
HOT_KEY_THRESHOLD = 32
TILE_SIZE = 256

MAX_ID = 2**63 - 1
ROW_KEYS = ["owner", "version"]
LINE_KEYS = [*ROW_KEYS, "line_no"]


def _longest_match_length(
    is_match: Callable[[Column], Column], max_length: Column
) -> Column:
    """Binary search for the greatest length up to `max_length` that satisfies `is_match`."""
    exponents = F.sequence(
        F.floor(F.log2(max_length + 1)).cast("int"), F.lit(0), F.lit(-1)
    )

    def try_extend(length: Column, exponent: Column) -> Column:
        candidate = F.least(
            length + F.call_function("shiftleft", F.lit(1), exponent), max_length
        )
        return F.when(is_match(candidate), candidate).otherwise(length)

    return F.aggregate(exponents, F.lit(0), try_extend)


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Compute the edit distance between two character arrays whose sizes differ by at most `max_edits`.

    The result is exact up to `max_edits`; beyond that it is only guaranteed to exceed `max_edits`.

    The diagonal band of each distance matrix column is encoded as bit vectors: `plus` marks cells that are one
    greater than the cell above, and `minus` marks cells that are one less (Myers, 1999; Hyyrö, 2003).
    """
    band_width = 2 * max_edits + 1
    band_mask = 2**band_width - 1
    upper_mask = 2**max_edits - 1
    final_diagonal = F.size(row_chars) - F.size(column_chars) + max_edits

    def make_state(
        column: Column, plus: Column, minus: Column, distance: Column
    ) -> Column:
        return F.struct(
            column.alias("column"),
            plus.alias("plus"),
            minus.alias("minus"),
            distance.alias("distance"),
        )

    def advance(state: Column, char: Column) -> Column:
        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(state.plus) + state.plus).bitwiseXOR(
                state.plus
            )
            return (
                carry.bitwiseOR(match_mask).bitwiseOR(state.minus).bitwiseAND(band_mask)
            )

        def next_state(diagonal_zero: Column) -> Column:
            horizontal_plus = state.minus.bitwiseOR(
                F.bitwise_not(diagonal_zero.bitwiseOR(state.plus))
            )
            horizontal_minus = diagonal_zero.bitwiseAND(state.plus)
            shifted = F.shiftright(diagonal_zero, 1)
            plus = horizontal_minus.bitwiseOR(
                F.bitwise_not(shifted.bitwiseOR(horizontal_plus))
            ).bitwiseAND(band_mask)
            distance = state.distance + 1 - F.getbit(diagonal_zero, final_diagonal)
            return make_state(
                state.column + 1, plus, shifted.bitwiseAND(horizontal_plus), distance
            )

        match_mask = sum(
            F.when(
                F.get(row_chars, state.column + (bit - max_edits)) == char, 2**bit
            ).otherwise(0)
            for bit in range(band_width)
        )
        return F.when(state.distance > max_edits, state).otherwise(
            bind_once(bind_once(match_mask, compute_diagonal_zero), next_state)
        )

    initial_state = make_state(
        F.lit(0),
        F.lit(band_mask - upper_mask),
        F.lit(upper_mask),
        F.abs(F.size(row_chars) - F.size(column_chars)),
    )
    return F.aggregate(
        column_chars, initial_state, advance, lambda final_state: final_state.distance
    )


def _edit_length_thresholds(max_edits: int, full_length: int) -> list[int]:
    """Return the minimum length of the longer line in a pair for each edit budget from 1 to `max_edits`.

    The budget scales linearly with length, reaching `max_edits` at `full_length`. It is rounded to the nearest
    integer, except that a budget below one is rounded down to zero.
    """
    return [
        math.ceil(max(edits - 0.5, 1) * full_length / max_edits)
        for edits in range(1, max_edits + 1)
    ]


def is_within_edit_distance(
    left: Column, right: Column, max_edits: int, full_length: int | None = None
) -> Column:
    """Check whether the Levenshtein distance between two strings, in code points, is at most `max_edits`.

    If the longer string has fewer than `full_length` characters, the edit budget is scaled down proportionally.
    The common prefix and suffix do not affect the distance, so they are trimmed before it is computed.
    """

    def trim_to_chars(text: Column, prefix_len: Column, suffix_len: Column) -> Column:
        return F.array_remove(
            F.split(
                F.substring(
                    text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
                ),
                "",
            ),
            "",
        )

    def trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = F.array(
            trim_to_chars(left, prefix_len, suffix_len),
            trim_to_chars(right, prefix_len, suffix_len),
        )
        return bind_once(
            trimmed, lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits)
        )

    def edit_distance(shorter_len: Column) -> Column:
        def distance_after_prefix(prefix_len: Column) -> Column:
            suffix_len = _longest_match_length(
                lambda n: F.endswith(left, F.right(right, n)), shorter_len - prefix_len
            )
            return bind_once(
                suffix_len, lambda length: trimmed_distance(prefix_len, length)
            )

        return bind_once(
            _longest_match_length(
                lambda n: F.startswith(left, F.left(right, n)), shorter_len
            ),
            distance_after_prefix,
        )

    edit_budget = F.lit(max_edits)
    if full_length:
        longer_len = F.greatest(F.length(left), F.length(right))
        edit_budget = sum(
            (longer_len >= threshold).cast("int")
            for threshold in _edit_length_thresholds(max_edits, full_length)
        )
    has_similar_length = F.abs(F.length(left) - F.length(right)) <= edit_budget
    return F.when(
        has_similar_length,
        bind_once(F.least(F.length(left), F.length(right)), edit_distance)
        <= edit_budget,
    ).otherwise(False)


def _substring_keys(
    utf32: Column, length: Column, max_edits: int, min_length: int
) -> Column:
    """Return the index keys that a line probes. Its own segments are among the first `max_edits + 1` keys.

    A matching pair has an unchanged segment i with at most i edits before it and the rest after it. The first
    segment is therefore probed only at the start, the last only at the end, and segment i within i positions of
    its original offset. The line is passed as UTF-32, whose fixed width allows slicing without a linear scan.

    Each length below `min_length` has its own index, with only as many segments as its smaller edit budget needs.
    """

    def build_keys(index_id: Column, shortest_len: Column, edits: int) -> Column:
        segment_len = F.floor(shortest_len / (edits + 1)).cast("int")
        offsets = [(i, i * segment_len) for i in range(edits)] + [
            (edits, length - segment_len)
        ]
        offsets += [
            (i, i * segment_len + shift)
            for i in range(edits)
            for shift in range(-i, i + 1)
            if shift
        ]
        substrings = [
            (F.lit(i), F.substring(utf32, 4 * start + 1, 4 * segment_len))
            for i, start in offsets
        ]
        return F.array(*[F.xxhash64(index_id, *substring) for substring in substrings])

    def build_bucket_keys(bucket: Column) -> Column:
        return build_keys(
            bucket,
            F.greatest(bucket * LENGTH_BUCKET_WIDTH, F.lit(min_length)),
            max_edits,
        )

    def build_short_keys(other_len: Column) -> Column:
        # Segment for the largest edit budget of any possible match, which may be up to `edits` characters longer.
        keys = F.array()
        for edits, threshold in enumerate(
            _edit_length_thresholds(max_edits, min_length), start=1
        ):
            applies = (other_len + edits >= threshold) & (
                F.abs(other_len - length) <= edits
            )
            keys = F.when(applies, build_keys(-other_len, other_len, edits)).otherwise(
                keys
            )
        return keys

    own_bucket, min_bucket, max_bucket = (
        F.floor((length + delta) / LENGTH_BUCKET_WIDTH)
        for delta in (0, -max_edits, max_edits)
    )
    adjacent_keys = F.when(
        min_bucket != max_bucket,
        build_bucket_keys(min_bucket + max_bucket - own_bucket),
    ).otherwise(F.array())
    long_keys = F.when(
        length + max_edits >= min_length,
        F.concat(build_bucket_keys(own_bucket), adjacent_keys),
    ).otherwise(F.array())
    nearby_lengths = F.array(
        *[length + delta for delta in sorted(range(-max_edits, max_edits + 1), key=abs)]
    )
    short_keys = F.flatten(
        F.transform(
            F.filter(nearby_lengths, lambda n: n.between(1, min_length - 1)),
            build_short_keys,
        )
    )
    return F.array_distinct(
        F.when(length < min_length, F.concat(short_keys, long_keys))
        .when(length < min_length + max_edits, F.concat(long_keys, short_keys))
        .otherwise(long_keys)
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the positions of candidate lines within the edit budget of an earlier line with the same key.

    Hot keys, such as a shared template prefix, are not selective, so they get two more lossless filters. Both rely
    on an edit affecting at most two characters. First, with the alphabet split into 2 * max_edits + 1 partitions,
    near duplicates have an identical subsequence in at least one partition. Second, at most 2 * max_edits
    characters can differ in the parity of their counts.
    """
    n_parts = 2 * max_edits + 1
    code_points = F.transform(F.split("line", ""), lambda char: F.ascii(char))
    part_keys = F.transform(
        F.sequence(F.lit(0), F.lit(n_parts - 1)),
        lambda part: F.xxhash64(
            "key",
            part,
            F.filter("code_points", lambda code_point: code_point % n_parts == part),
        ),
    )
    parities = F.aggregate(
        "code_points",
        F.lit(0).cast("long"),
        lambda acc, code_point: acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), code_point % 61)
        ),
    )
    entries = checkpoint_and_clean_shuffle(
        candidates.withColumn(
            "code_points", F.when(F.col("size") > HOT_KEY_THRESHOLD, code_points)
        )
        .select(
            F.struct(*LINE_KEYS).alias("position"),
            "is_segment",
            "line",
            F.length("line").alias("length"),
            F.coalesce(parities, F.lit(0)).alias("parities"),
            F.when(F.col("size") > HOT_KEY_THRESHOLD, part_keys)
            .otherwise(F.array("key"))
            .alias("keys"),
        )
        .withColumn("key", F.explode_outer("keys"))
        .drop("keys")
    )
    key_counts = checkpoint_and_clean_shuffle(
        entries.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    counted_entries = checkpoint_and_clean_shuffle(
        join_with_salt(entries, key_counts, "key")
    )

    n_tiles = F.ceil(F.col("size") / TILE_SIZE)
    probes = counted_entries.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).alias("probe")
    index = (
        counted_entries.filter(F.col("is_segment"))
        .withColumn("tile", F.pmod(F.xxhash64("position"), n_tiles))
        .alias("index")
    )
    # A semi-join stops at a line's first match and avoids materializing pairs.
    duplicates = probes.join(
        index.hint("merge"),
        (F.col("probe.key") == F.col("index.key"))
        & (F.col("probe.tile") == F.col("index.tile"))
        & (F.abs(F.col("probe.length") - F.col("index.length")) <= max_edits)
        & (
            F.bit_count(F.col("probe.parities").bitwiseXOR(F.col("index.parities")))
            <= 2 * max_edits
        )
        & (F.col("probe.position") > F.col("index.position"))
        & is_within_edit_distance(
            F.col("probe.line"), F.col("index.line"), max_edits, min_length
        ),
        "left_semi",
    )
    return duplicates.select("position.*")


def deduplicate_lines(
    documents: DataFrame, max_edits: int = 2, min_length: int = 24
) -> DataFrame:
    """Remove every line that is an exact or near duplicate of an earlier line.

    Two lines may differ by `max_edits` if the longer has at least `min_length` characters. Shorter pairs get a
    proportionally smaller budget, so "Yes" is not a duplicate of "Yet". The defaults allow one edit from 12
    characters and two from 18.

    Lines are split on line feeds and ordered by `doc_id`, then by line number. A removed line can still cause later
    lines to be removed. Blank lines are always kept. Each input row is returned in the `document` struct, which
    avoids column name collisions, along with `kept_text`, `n_lines`, `n_exact_repeats`, `n_near_repeats` and
    `n_original_lines`.

    Null text stays null and has no lines. Rows with a null id sort last, different texts with the same id are
    ordered by MD5, and duplicate rows are treated as one document and get the same result.
    Texts are never truncated, and empty input produces empty output.
    """
    if not 0 <= max_edits <= 14 or min_length <= max_edits:
        raise ValueError(
            f"need 0 <= max_edits <= 14 and min_length > max_edits, got {max_edits} and {min_length}"
        )
    text = F.col("document.text").cast("string")
    line = F.col("line")
    # Any number of rows may have a null id, so they are keyed by the full digest. With an id, half the digest is enough.
    doc_id = F.col("document.doc_id").cast("long")
    text_digest = F.substring(
        F.unhex(F.md5(F.coalesce(text, F.lit("")))),
        1,
        F.when(doc_id.isNull(), 16).otherwise(8),
    )
    keyed_docs = documents.select(F.struct("*").alias("document")).withColumns(
        {"owner": F.coalesce(doc_id, F.lit(MAX_ID)), "version": text_digest}
    )

    # Exact duplicates are combined map-side, and the shuffle carries only digests and keys, not text.
    keys = _substring_keys(F.col("utf32"), F.col("length"), max_edits, min_length)
    first_occurrences = checkpoint_and_clean_shuffle(
        keyed_docs.select(
            *ROW_KEYS, F.posexplode(F.split(text, "\n")).alias("line_no", "line")
        )
        .filter(line.rlike(r"\S"))
        .withColumn("utf32", F.encode(line, "UTF-32"))
        .withColumn("length", F.shiftright(F.length("utf32"), 2))
        .select(
            F.unhex(F.md5(line)).alias("digest"),
            F.struct(*LINE_KEYS, keys.alias("keys")).alias("entry"),
        )
        .groupBy("digest")
        .agg(F.min("entry").alias("entry"))
        .select("entry.*")
    )

    lookups = first_occurrences.select(
        *LINE_KEYS, F.posexplode("keys").alias("place", "key")
    ).select(*LINE_KEYS, "key", (F.col("place") <= max_edits).alias("is_segment"))
    shared_keys = checkpoint_and_clean_shuffle(
        lookups.groupBy("key")
        .agg(F.count("*").alias("size"), F.bool_or("is_segment").alias("is_indexed"))
        .filter((F.col("size") > 1) & F.col("is_indexed"))
        .select("key", "size")
    )
    hits = checkpoint_and_clean_shuffle(
        join_with_salt(lookups, shared_keys, "key")
        .groupBy(*ROW_KEYS)
        .agg(
            F.collect_list(F.struct("line_no", "key", "is_segment", "size")).alias(
                "hits"
            )
        )
    )
    hits_with_lines = bind_once(
        F.split(text, "\n"),
        lambda lines: F.transform(
            "hits", lambda hit: hit.withField("line", lines[hit.line_no])
        ),
    )
    candidates = keyed_docs.join(hits.hint("merge"), ROW_KEYS).select(
        *ROW_KEYS, F.inline(hits_with_lines)
    )

    near_duplicates = _find_near_duplicate_lines(candidates, max_edits, min_length)
    near_duplicates_by_doc = near_duplicates.groupBy(*ROW_KEYS).agg(
        F.collect_set("line_no").alias("near")
    )
    first_occurrences_by_doc = first_occurrences.groupBy(*ROW_KEYS).agg(
        F.collect_list("line_no").alias("first")
    )
    line_nos_by_doc = checkpoint_and_clean_shuffle(
        first_occurrences_by_doc.join(
            near_duplicates_by_doc.hint("merge"), ROW_KEYS, "left"
        )
    )

    blank_line_nos = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(~line.rlike(r"\S"), line_no))
    )
    kept_line_nos = F.sort_array(F.concat("blank", F.array_except("first", "near")))
    kept_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return (
        keyed_docs.join(line_nos_by_doc.hint("merge"), ROW_KEYS, "left")
        .withColumn("lines", F.split(text, "\n"))
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("lines", "first", "near")}
        )
        .withColumn("blank", blank_line_nos)
        .select(
            "document",
            F.when(text.isNotNull(), kept_text).alias("kept_text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("blank") - F.size("first"))
            .cast("long")
            .alias("n_exact_repeats"),
            F.size("near").cast("long").alias("n_near_repeats"),
            (F.size("first") - F.size("near")).cast("long").alias("n_original_lines"),
        )
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, along with line and duplicate counts."""
    deduplicated = deduplicate_lines(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    )
    return deduplicated.select(
        "document.doc_id",
        F.col("kept_text").alias("text"),
        "n_lines",
        "n_exact_repeats",
        "n_near_repeats",
    )
