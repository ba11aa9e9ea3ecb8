"""Exact substring deduplication: remove every repeated passage, using suffix arrays built by induced sorting.

A window is a substring of length `min_bytes`. Its `anchor` is its minimizer, the smallest hash among its
fixed-length substrings, so equal windows have equal anchors. Spark filters out windows with a unique anchor and
assigns every other anchor a partition key, `home`, based on its first occurrence. Consecutive windows with the same
key are merged into a fragment. Fragments are deduplicated and counted, then sharded by key. Each shard's suffixes
are sorted in external memory; adjacent suffixes with a longest common prefix (LCP) of at least `min_bytes` are
repeated windows. If a key has too many fragments for one task, they are processed recursively with longer anchors,
until the anchor spans the whole window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.external_memory import UNKNOWN, Scratch, SuffixQueue
from haulcast.llm.shared import (
    checkpoint_and_clean_shuffle,
    slice_batches,
    join_with_salt,
    bind_once,
    pack_bytes,
    find_run_starts,
    splitmix64,
    unpack_bytes,
)
from haulcast.session import ensure_checkpoint_dir

MAX_RUN_WINDOWS = 1024
HASH_BLOCK = 2**14

# A partition key covers LOCALITY_BYTES of one text. An anchor that occurs more often than the threshold is its own key.
LOCALITY_BYTES = 2**13
HOT_ANCHOR_THRESHOLD = 64


class InducedSuffixSorter:
    """One recursion level of SA-IS (Nong, Zhang and Chan, 2009), using queues (Bingmann et al., 2013).

    A suffix is S-type (`rises`) if it is smaller than the next suffix, and L-type otherwise. An S-type suffix that
    follows an L-type one is an LMS suffix (`seeds`). The LMS order induces the L-type order, which in turn induces
    the S-type order. LMS suffixes are sorted by naming the LMS substrings and recursing on the reduced string.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, scratch: Scratch):
        self.text, self.scratch = text, scratch
        self.position_type = np.dtype(np.int32 if len(text) < 2**30 else np.int64)

        # A suffix's bucket encodes its first symbol and L/S type; `repeats` counts the rest of that symbol's run.
        buckets = scratch.array(len(text), np.min_scalar_type(2 * alphabet_size))
        repeats = scratch.array(len(text), self.position_type)
        max_run = scratch.array(2 * alphabet_size, np.int64)
        self.rises = scratch.array(len(text), bool)
        next_symbol = -1
        next_is_s_type = False
        next_repeats = 0
        for block in reversed(scratch.blocks(0, len(text))):
            symbols = text[block].astype(np.int64)
            deltas = np.diff(symbols, append=next_symbol)
            indices = np.arange(len(symbols))
            run_ends = np.minimum.accumulate(
                np.where(deltas != 0, indices, len(deltas))[::-1]
            )[::-1]
            self.rises[block] = is_s_type = np.append(deltas > 0, next_is_s_type)[
                run_ends
            ]
            repeats[block] = remaining = (
                run_ends - indices + (run_ends == len(deltas)) * next_repeats
            )
            buckets[block] = block_buckets = 2 * symbols + is_s_type
            np.maximum.at(max_run, block_buckets, remaining + 1)
            next_symbol = symbols[0]
            next_is_s_type = is_s_type[0]
            next_repeats = remaining[0]

        # A suffix's priority (`codes`) combines its bucket and repeat count, so a whole run is induced in one step.
        # `run_before` is the length of the run that ends just before a position, negated if that run is L-type.
        code_ends = np.cumsum(max_run, out=scratch.array(2 * alphabet_size, np.int64))
        self.top_code = int(code_ends[-1]) - 1
        self.codes = scratch.array(len(text), np.min_scalar_type(self.top_code))
        self.sizes, self.seeded_sizes = (
            scratch.array(self.top_code + 1, np.int64) for _ in range(2)
        )
        self.run_before = scratch.array(
            len(text) + 1, np.min_scalar_type(-1 - int(max_run.max()))
        )
        lms_positions = scratch.array(len(text) // 2, self.position_type)
        n_lms = 0
        for block in scratch.blocks(0, len(text)):
            block_buckets = buckets[block].astype(np.int64)
            remaining = repeats[block]
            is_s_type = self.rises[block]
            self.codes[block] = codes = code_ends[block_buckets] - np.where(
                is_s_type, remaining + 1, max_run[block_buckets] - remaining
            )
            prev_buckets = np.append(
                buckets[block.start - 1] if block.start else -1, block_buckets[:-1]
            )
            starts = np.flatnonzero(block_buckets != prev_buckets)
            lengths = remaining[starts] + 1
            self.run_before[block.start + starts + lengths] = np.where(
                is_s_type[starts], lengths, -lengths
            )
            is_lms = is_s_type & (prev_buckets & 1 == 0)
            block_lms = block.start + np.flatnonzero(is_lms)
            lms_positions[n_lms : n_lms + len(block_lms)] = block_lms
            n_lms += len(block_lms)
            np.add.at(self.sizes, codes, 1)
            np.add.at(self.seeded_sizes, codes, (is_lms | ~is_s_type).astype(np.int64))
        self.seeds = lms_positions[:n_lms]

    def sorted_blocks(
        self, max_lcp: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of suffixes in ascending order, with each suffix's LCP with the next, capped at `max_lcp`."""
        return self._induce(self._sorted_seeds(), max_lcp)

    def sort(self, max_lcp: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the full suffix array and LCP array by concatenating `sorted_blocks`."""
        suffixes = self.scratch.array(len(self.text), self.position_type)
        lcp = self.scratch.array(len(self.text) if max_lcp else 0, np.int16)
        offset = 0
        for block_suffixes, block_lcp in self.sorted_blocks(max_lcp):
            block = slice(offset, offset + len(block_suffixes))
            suffixes[block], lcp[block], offset = block_suffixes, block_lcp, block.stop
        return suffixes, lcp

    def _sorted_seeds(self) -> np.ndarray:
        if len(self.seeds) < 2:
            return self.seeds
        order, names, n_names = self._name_stretches()
        if n_names < len(names):
            order, _ = InducedSuffixSorter(names, n_names, self.scratch).sort()
        sorted_lms = self.scratch.array(len(order), self.position_type)
        for block in self.scratch.blocks(0, len(order)):
            sorted_lms[block] = self.seeds[order[block]]
        return sorted_lms

    def _name_stretches(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Sort the LMS substrings and assign each an integer name, with equal substrings sharing a name."""
        scratch, lms_positions = self.scratch, self.seeds
        lms_id_by_position = scratch.array(len(self.text), self.position_type)
        for block in scratch.blocks(0, len(lms_positions)):
            lms_id_by_position[lms_positions[block]] = (
                np.arange(block.start, block.stop) + 1
            )
        order = scratch.array(len(lms_positions), self.position_type)
        offset = 0
        for suffixes, _ in self._induce(lms_positions, 0):
            lms_ids = lms_id_by_position[suffixes]
            lms_ids = lms_ids[lms_ids > 0] - 1
            order[offset : offset + len(lms_ids)] = lms_ids
            offset += len(lms_ids)

        names = scratch.array(len(lms_positions), self.position_type)
        last_name = 0
        for block in scratch.blocks(1, len(order)):
            lms_ids = order[block.start - 1 : block.stop]
            starts = lms_positions[lms_ids].astype(np.int64)
            lengths = lms_positions.take(lms_ids + 1, mode="clip") - starts
            differs = lengths[1:] != lengths[:-1]
            pending, depth = np.flatnonzero(~differs), 0
            while len(pending):
                mismatch = (
                    self.codes[starts[pending] + depth]
                    != self.codes[starts[pending + 1] + depth]
                )
                differs[pending] = mismatch
                pending = pending[~mismatch & (depth < lengths[pending])]
                depth = depth + 1
            names[lms_ids[1:]] = last_name + np.cumsum(differs)
            last_name += int(differs.sum())
        return order, names, last_name + 1

    def _induce(
        self, lms_positions: np.ndarray, max_lcp: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        with SuffixQueue(
            self.sizes[::-1], self.position_type, self.scratch, max_lcp > 0
        ) as descending_queue:
            for suffixes, lcp in self._induce_falling(lms_positions, max_lcp):
                block_codes, inherited_lcp = self.codes.take(suffixes), UNKNOWN
                l_type_idx = np.flatnonzero(~self.rises.take(suffixes))
                if max_lcp:
                    inherited_lcp = np.where(
                        block_codes[1:] == block_codes[:-1], lcp[:-1], UNKNOWN
                    )
                    inherited_lcp = np.append(UNKNOWN, inherited_lcp)[l_type_idx]
                descending_queue.push(
                    self.top_code - block_codes[l_type_idx],
                    suffixes[l_type_idx],
                    inherited_lcp,
                )
            self._drain(descending_queue, max_lcp, rising=True)
            yield from descending_queue.backwards()

    def _induce_falling(
        self, lms_positions: np.ndarray, max_lcp: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the LMS and L-type suffixes in descending order."""
        with SuffixQueue(
            self.seeded_sizes, self.position_type, self.scratch, max_lcp > 0
        ) as ascending_queue:
            last_run = len(self.codes) - 1 - np.arange(-self.run_before[-1])
            ascending_queue.push(self.codes[last_run], last_run)
            for block in self.scratch.blocks(0, len(lms_positions)):
                priorities = self.codes[lms_positions[block]]
                priority_order = np.argsort(priorities, kind="stable")
                ascending_queue.push(
                    priorities[priority_order], lms_positions[block][priority_order]
                )
            self._drain(ascending_queue, max_lcp, rising=False)
            yield from ascending_queue.backwards()

    def _drain(self, queue: SuffixQueue, max_lcp: int, rising: bool) -> None:
        """Pop every suffix and push the preceding single-symbol run if it has the type being induced (S if `rising`).

        The LCP of two suffixes pushed consecutively with the same priority is their run length plus the minimum
        LCP popped between the two pushes (Fischer, 2011). `min_lcp` tracks that minimum for each priority.
        """
        if max_lcp:
            min_lcp = np.full(len(queue.tails), UNKNOWN, np.int16)
            padded = self.scratch.array(len(self.text) + max_lcp, self.text.dtype)
            padded[: len(self.text)] = self.text
            prefixes = np.lib.stride_tricks.sliding_window_view(padded, max_lcp + 1)
        while queue.front < queue.length:
            suffixes = queue.peek()
            runs = self.run_before.take(suffixes)
            lengths = np.maximum(runs if rising else -runs, 0, dtype=np.intp)
            ends = lengths.cumsum()
            lengths = lengths[: ends.searchsorted(queue.block) + 1]
            prev_suffixes, lcp = queue.pop(len(lengths))
            sources = np.arange(len(lengths)).repeat(lengths)
            induced = (suffixes - ends).take(sources) + np.arange(len(sources))
            priorities = (
                self.top_code - self.codes.take(induced)
                if rising
                else self.codes.take(induced)
            )
            priority_order = priorities.argsort(kind="stable")
            induced = induced.take(priority_order)
            priorities = priorities.take(priority_order)
            if not max_lcp:
                queue.push(priorities, induced)
                continue

            unknown_idx = np.flatnonzero(lcp == UNKNOWN)
            left = prev_suffixes[unknown_idx]
            right = suffixes[unknown_idx]
            mismatches = prefixes[left] != prefixes[right]
            mismatches[:, -1] = True
            lcp[unknown_idx] = np.minimum(
                mismatches.argmax(axis=1), len(self.text) - np.maximum(left, right)
            )

            sources = sources.take(priority_order)
            popped_lcp = np.append(lcp, np.int16(max_lcp))
            first_idx = find_run_starts(priorities)
            last_idx = np.roll(first_idx, -1) - 1
            range_min = np.roll(np.minimum.reduceat(popped_lcp, sources + 1), 1)
            range_min[first_idx] = np.minimum(
                min_lcp[priorities[first_idx]],
                np.minimum.accumulate(popped_lcp)[sources[first_idx]],
            )
            np.minimum(min_lcp, popped_lcp.min(), out=min_lcp)
            min_lcp[priorities[last_idx]] = np.minimum.accumulate(popped_lcp[::-1])[
                ::-1
            ][sources[last_idx] + 1]
            induced_lcp = np.minimum(
                range_min + (suffixes.take(sources) - induced), max_lcp
            )
            queue.push(
                priorities,
                induced,
                np.where(range_min == UNKNOWN, UNKNOWN, induced_lcp),
            )


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int, scratch: Scratch
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a shard's fragments and yield the ranges of their repeated windows."""
    text = np.empty(0, np.uint8)
    bounds = np.zeros(1, np.int64)
    digests = np.empty(0, "V16")
    n_bytes = n_fragments = 0
    for batch in batches:
        content, offsets = unpack_bytes(batch["content"])
        text = scratch.append(text, n_bytes, content)
        bounds = scratch.append(bounds, n_fragments + 1, n_bytes + offsets[1:])
        digests = scratch.append(
            digests, n_fragments, unpack_bytes(batch["digest"], "V16")[0]
        )
        n_bytes = n_bytes + len(content)
        n_fragments = n_fragments + len(batch)
    if not n_bytes:
        return
    bounds = bounds[: n_fragments + 1]

    is_window = scratch.array(n_bytes, bool)
    is_repeated = scratch.array(n_bytes, bool)
    for block in scratch.blocks(0, n_bytes):
        positions = np.arange(block.start, block.stop)
        is_window[block] = (
            positions + min_bytes <= bounds[np.searchsorted(bounds, positions, "right")]
        )

    # A prefix that crosses a fragment boundary is not a valid window, but it can sort between two equal windows.
    windows = np.empty(0, np.int64)
    interval_ids = np.empty(0, np.int64)
    n_intervals = 0
    for suffixes, lcp in InducedSuffixSorter(
        text[:n_bytes], 256, scratch
    ).sorted_blocks(min_bytes):
        is_interval_end = lcp < min_bytes
        valid_idx = np.flatnonzero(is_window[suffixes])
        windows = np.append(windows[-1:], suffixes[valid_idx])
        interval_ids = np.append(
            interval_ids[-1:],
            (n_intervals + np.cumsum(is_interval_end) - is_interval_end)[valid_idx],
        )
        duplicate_idx = np.flatnonzero(interval_ids[1:] == interval_ids[:-1])
        is_repeated[windows[duplicate_idx]] = is_repeated[
            windows[duplicate_idx + 1]
        ] = True
        n_intervals += int(is_interval_end.sum())

    for block in scratch.blocks(0, n_bytes):
        edges = block.start + np.flatnonzero(
            np.diff(is_repeated[block], prepend=False, append=False)
        )
        fragment_idx = np.searchsorted(bounds, edges[0::2], "right") - 1
        yield pa.record_batch(
            {
                "digest": pack_bytes(
                    digests[fragment_idx].view(np.uint8),
                    16 * np.arange(len(fragment_idx) + 1),
                ),
                "first": edges[0::2] - bounds[fragment_idx],
                "last": edges[1::2] - bounds[fragment_idx] - 1,
            }
        )


def _compute_window_anchors(
    content: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the hash of its leading substring, both computed by prefix doubling."""
    hashes = splitmix64(np.arange(256, dtype=np.uint64)).take(content)
    span = 1
    while step := min(span, anchor_bytes - span):
        mixed = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    minima, span = hashes, 1
    while step := min(span, min_bytes - anchor_bytes + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima, hashes[: len(minima)]


def _find_anchor_runs(
    batch: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """List each text's runs of windows that share an anchor. `recurs` flags runs that may contain duplicate windows."""
    content, offsets = unpack_bytes(batch["content"])
    change_points, anchors, recurrences = [], [], []
    for block_start in range(0, len(content) - min_bytes + 1, HASH_BLOCK):
        minima, leading_hashes = _compute_window_anchors(
            content[block_start : block_start + HASH_BLOCK + min_bytes],
            min_bytes,
            anchor_bytes,
        )
        is_unchanged = minima[1:] == minima[:-1]
        changed_idx = np.flatnonzero(np.append(block_start == 0, ~is_unchanged))
        change_points.append(block_start + changed_idx)
        anchors.append(minima[changed_idx])
        # If the anchor is unchanged after its substring slides out of the window, it must occur again.
        recurrences.append(
            block_start
            + 1
            + np.flatnonzero(is_unchanged & (leading_hashes == minima)[:-1])
        )
    change_points, anchors, recurrences = map(
        np.concatenate, (change_points, anchors, recurrences)
    )

    limits = offsets[1:] - min_bytes + 1
    bounds = np.sort(np.concatenate([change_points, offsets[:-1], limits]))
    bounds = bounds[find_run_starts(bounds)]
    row_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    n_chunks = np.where(
        bounds[:-1] < limits[row_idx], -(-np.diff(bounds) // MAX_RUN_WINDOWS), 0
    )
    run_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
    starts = bounds[run_idx] + MAX_RUN_WINDOWS * (
        np.arange(len(run_idx)) - (np.cumsum(n_chunks) - n_chunks)[run_idx]
    )
    columns = {
        "anchor": anchors[np.searchsorted(change_points, starts, "right") - 1].view(
            np.int64
        ),
        "start": (starts - offsets[row_idx[run_idx]]).astype(np.int32),
        "n_windows": np.minimum(bounds[run_idx + 1] - starts, MAX_RUN_WINDOWS).astype(
            np.int16
        ),
        "recurs": np.searchsorted(recurrences, bounds[run_idx], "right")
        < np.searchsorted(recurrences, bounds[run_idx + 1]),
    }
    list_offsets = np.searchsorted(starts, offsets)
    list_columns = {
        name: pa.ListArray.from_arrays(list_offsets, values)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"digest": batch["digest"], "copies": batch["copies"]} | list_columns
    )


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how the search is partitioned across tasks. They do not affect the result.

    If `scratch` is unset, queues spill to the checkpoint directory (a mounted path, HDFS or an object store).
    """

    shard_bytes: int = 3 * 2**20
    max_home_fragments: int = 1024
    scratch: Scratch | None = None


def _find_repeated_windows(
    texts_df: DataFrame,
    min_bytes: int,
    anchor_sizes: Sequence[int],
    sharding: ShardingConfig,
) -> DataFrame:
    """Return disjoint ranges (`digest`, `copies`, `first`, `last`) of the start offsets of all repeated windows.

    Each row of `texts_df` represents `copies` occurrences of its `content`, identified by `digest`.
    """

    def extract_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content", 4 * 2**20):
            yield _find_anchor_runs(batch, min_bytes, anchor_sizes[0])

    run_fields = ["anchor", "start", "n_windows", "recurs"]
    run_schema = "anchor array<long>, start array<int>, n_windows array<short>, recurs array<boolean>"
    runs_by_text_df = checkpoint_and_clean_shuffle(
        texts_df.mapInArrow(
            extract_anchor_runs, f"digest binary, copies long, {run_schema}"
        )
        .groupBy("digest")
        .agg(
            F.sum("copies").alias("copies"),
            *[F.first(field).alias(field) for field in run_fields],
        )
    )
    runs_df = runs_by_text_df.select(
        "digest", "copies", F.inline(F.arrays_zip(*run_fields))
    )
    repeated_anchors_df = checkpoint_and_clean_shuffle(
        runs_df.groupBy("anchor")
        .agg(
            F.sum(
                F.when(F.col("recurs") | (F.col("copies") > 1), 2).otherwise(1)
            ).alias("size"),
            F.min(
                F.shiftleft(F.xxhash64("digest"), 20)
                + F.floor(F.col("start") / LOCALITY_BYTES)
            ).alias("first_place"),
        )
        .filter(F.col("size") > 1)
        .select(
            "anchor",
            "size",
            F.when(F.col("size") <= HOT_ANCHOR_THRESHOLD, F.col("first_place")).alias(
                "home"
            ),
        )
    )

    def can_merge(prev_run: Column, next_run: Column) -> Column:
        return (
            (prev_run.home == next_run.home)
            & (prev_run.start + prev_run.n_windows == next_run.start)
        ).eqNullSafe(True)

    def build_fragment(first_run: Column, last_run: Column) -> Column:
        n_windows = last_run.start + last_run.n_windows - first_run.start
        partition_key = F.coalesce(first_run.home, first_run.anchor)
        return F.struct(
            first_run.start.alias("start"),
            n_windows.alias("n_windows"),
            partition_key.alias("home"),
        )

    first_runs = F.filter("runs", lambda run, i: ~can_merge(F.get("runs", i - 1), run))
    last_runs = F.filter("runs", lambda run, i: ~can_merge(run, F.get("runs", i + 1)))
    fragment_ranges_df = checkpoint_and_clean_shuffle(
        join_with_salt(
            runs_df.select("anchor", "digest", "start", "n_windows"),
            repeated_anchors_df,
            "anchor",
        )
        .groupBy("digest")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "n_windows", "anchor", "home"))
            ).alias("runs")
        )
        .select(
            "digest", F.zip_with(first_runs, last_runs, build_fragment).alias("places")
        )
    )

    def extract_fragments(text: Column) -> Column:
        return F.transform(
            "places",
            lambda frag: frag.withField(
                "content",
                F.substring(text, frag.start + 1, frag.n_windows + min_bytes - 1),
            ),
        )

    occurrences_df = checkpoint_and_clean_shuffle(
        texts_df.groupBy("digest")
        .agg(F.sum("copies").alias("copies"), F.first("content").alias("content"))
        .join(fragment_ranges_df.hint("merge"), "digest")
        .select(
            F.col("digest").alias("source"),
            "copies",
            F.inline(bind_once(F.col("content"), extract_fragments)),
        )
        .withColumn("digest", F.unhex(F.md5("content")))
    )
    fragments_df = checkpoint_and_clean_shuffle(
        occurrences_df.groupBy("digest", "home").agg(
            F.count("*").alias("size"),
            F.sum("copies").alias("copies"),
            F.first("content").alias("content"),
        )
    )

    # A duplicated fragment is repeated in full, so it only needs sorting if a unique fragment shares its partition key.
    candidate_keys_df = checkpoint_and_clean_shuffle(
        fragments_df.groupBy("home")
        .agg(
            F.count("*").alias("size"),
            F.sum(F.length("content")).alias("n_bytes"),
            F.min("copies").alias("fewest"),
        )
        .filter(F.col("fewest") == 1)
        .withColumn(
            "crowded",
            (F.col("size") > sharding.max_home_fragments) & (len(anchor_sizes) > 1),
        )
    )
    n_bytes, has_skewed_keys = candidate_keys_df.agg(
        F.sum("n_bytes"), F.bool_or("crowded")
    ).first()
    candidates_df = join_with_salt(fragments_df.drop("size"), candidate_keys_df, "home")

    scratch = sharding.scratch or Scratch.under(
        ensure_checkpoint_dir(texts_df.sparkSession)
    )
    repeats_df = (
        candidates_df.filter(~F.col("crowded"))
        .repartition((n_bytes or 0) // sharding.shard_bytes + 1, "home")
        .select("digest", "content")
        .mapInArrow(
            lambda batches: _find_shard_repeats(batches, min_bytes, scratch),
            "digest binary, first long, last long",
        )
    )
    if has_skewed_keys:
        skewed_df = checkpoint_and_clean_shuffle(
            candidates_df.filter(F.col("crowded")).select("digest", "copies", "content")
        )
        repeats_df = repeats_df.unionByName(
            _find_repeated_windows(
                skewed_df, min_bytes, anchor_sizes[1:], sharding
            ).drop("copies")
        )

    partial_ranges_df = repeats_df.groupBy("digest").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges")
    )
    full_range = F.array(
        F.struct(F.lit(0).alias("first"), (F.col("n_bytes") - min_bytes).alias("last"))
    )
    repeated_ranges_df = checkpoint_and_clean_shuffle(
        fragments_df.select(
            "digest", "size", "copies", F.length("content").alias("n_bytes")
        )
        .join(partial_ranges_df.hint("merge"), "digest", "left")
        .select(
            "digest",
            "size",
            F.when(F.col("copies") > 1, full_range)
            .otherwise(F.col("ranges"))
            .alias("ranges"),
        )
    )
    return (
        join_with_salt(
            occurrences_df.select("digest", "source", "copies", "start"),
            repeated_ranges_df,
            "digest",
        )
        .select(F.col("source").alias("digest"), "copies", "start", F.inline("ranges"))
        .select(
            "digest",
            "copies",
            *[
                (F.col("start") + F.col(bound)).alias(bound)
                for bound in ("first", "last")
            ],
        )
    )


def deduplicate_substrings(
    documents_df: DataFrame,
    min_bytes: int = 200,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove from `text` every substring of at least `min_bytes` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including repeats within one text. Matches never cross a text boundary. Each input
    row is returned as the struct `document`, regardless of its column names, along with the maximal removed byte
    ranges (`spans`, end-exclusive), `kept_bytes`, and `kept_text`, which also drops characters split by a span.

    Only `text` is compared, so IDs may be null and duplicate rows count as repeats. A null text is treated as zero
    bytes, and its `kept_text` is null.
    Texts of any length are read in full, and an empty input returns no rows.
    """
    if not 2 <= min_bytes < 2**15:
        raise ValueError(f"min_bytes must lie between 2 and 32,767, got {min_bytes}")
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts_df = documents_df.filter(F.length(content) >= min_bytes).select(
        F.unhex(F.md5(content)).alias("digest"),
        F.lit(1).cast("long").alias("copies"),
        content.alias("content"),
    )
    anchor_sizes = sorted({min_bytes // 2, min_bytes - min_bytes // 20, min_bytes})
    windows_df = _find_repeated_windows(texts_df, min_bytes, anchor_sizes, sharding)

    # The ranges are disjoint, so their starts and ends can be sorted independently. Each gap ends a span.
    bounds_df = windows_df.groupBy("digest").agg(
        F.max("copies").alias("size"),
        F.sort_array(F.collect_list("first")).alias("starts"),
        F.sort_array(F.collect_list(F.col("last") + min_bytes)).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    spans_df = checkpoint_and_clean_shuffle(
        bounds_df.select("digest", "size", starts.alias("start"), ends.alias("end"))
    )

    # Salt duplicates of long texts to avoid skew. Short texts have no spans, so they get join keys that never match.
    content = F.coalesce(F.col("document.text").cast("string"), F.lit("")).cast(
        "binary"
    )
    join_key = F.when(F.length(content) >= min_bytes, F.md5(content)).otherwise(
        F.sha1(F.col("document").cast("string"))
    )
    keyed_df = documents_df.select(F.struct("*").alias("document")).withColumn(
        "digest", F.unhex(join_key)
    )
    joined_df = join_with_salt(keyed_df, spans_df, "digest", "left").select(
        "document",
        content.alias("content"),
        *[F.coalesce(bound, F.array()).alias(bound) for bound in ("start", "end")],
    )

    def extract_kept_segments(text: Column) -> Column:
        return F.zip_with(
            F.array_prepend("end", 0),
            F.array_append("start", F.length(text)),
            lambda start, end: F.substring(
                text, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string"),
        )

    def trim_invalid_utf8(segment: Column) -> Column:
        return F.coalesce(
            F.try_validate_utf8(segment),
            F.btrim(F.make_valid_utf8(segment), F.lit("\ufffd")),
        )

    kept_segments = bind_once(F.col("content"), extract_kept_segments)
    return joined_df.select(
        "document",
        F.arrays_zip("start", "end").alias("spans"),
        F.array_join(kept_segments, "").cast("binary").alias("kept_bytes"),
        F.when(
            F.col("document.text").isNotNull(),
            F.array_join(F.transform(kept_segments, trim_invalid_utf8), ""),
        ).alias("kept_text"),
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is in repeated passages of at least 200 bytes, with a checksum of the rest."""
    deduplicated_df = deduplicate_substrings(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long")
    return deduplicated_df.select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
