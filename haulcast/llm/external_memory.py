"""External-memory storage for data that exceeds a task's memory: memory-mapped arrays and a spilling priority queue."""

import math
import tempfile
import uuid
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, zip_longest
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

# Sentinel for a longest common prefix (LCP) that cannot be induced and must be computed from the text.
UNKNOWN = -1

# Maximum number of subranges a queue splits a slot range into. Bounds the number of open spill files.
FAN_OUT = 16

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Scratch:
    """Scratch space for data larger than `memory_bytes`, read in blocks. Without a `folder`, data stays in memory.

    `folder` is a mounted path or the URI of a file system Arrow supports, such as HDFS or S3. Queues can spill to
    either. Memory-mapped arrays require a mounted path and use anonymous temporary files that go away with the task.
    """

    folder: str | None = None
    memory_bytes: int = 8 * 2**20
    block: int = 2**15

    @classmethod
    def under(cls, folder: str) -> "Scratch":
        """Create scratch space from a Spark path or URI. Warn and disable spilling if Arrow cannot open it."""
        parsed_url = urlparse(folder)
        if parsed_url.scheme in ("", "file"):
            return cls(parsed_url.path)
        uri = parsed_url._replace(
            scheme=ARROW_SCHEMES.get(parsed_url.scheme, parsed_url.scheme)
        ).geturl()
        try:
            FileSystem.from_uri(uri)
        except (pa.ArrowException, OSError) as error:
            warnings.warn(
                f"Shards are sorted in memory, because Arrow cannot open {folder}: {error}",
                stacklevel=2,
            )
            return cls()
        return cls(uri)

    def array(self, length: int, dtype: np.dtype | type | str) -> np.ndarray:
        is_mounted = self.folder is not None and not urlparse(self.folder).scheme
        if not is_mounted or length * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def append(self, array: np.ndarray, n_used: int, values: np.ndarray) -> np.ndarray:
        if n_used + len(values) > len(array):
            resized = self.array(2 * (n_used + len(values)), array.dtype)
            resized[:n_used] = array[:n_used]
            array = resized
        array[n_used : n_used + len(values)] = values
        return array

    def blocks(self, start: int, stop: int) -> list[slice]:
        return [
            slice(offset, min(offset + self.block, stop))
            for offset in range(start, stop, self.block)
        ]


class SpillFileManager:
    """Manages append-only spill files in a directory under `parent`, created on first write and deleted on close."""

    def __init__(self, parent: str | None):
        self.parent = parent
        self.files = None
        self.folder = None
        self.streams = {}

    def append(self, name: str, content: np.ndarray) -> None:
        if self.files is None:
            self.files, root = FileSystem.from_uri(self.parent)
            self.folder = f"{root}/queue-{uuid.uuid4().hex}"
            self.files.create_dir(self.folder)
        if name not in self.streams:
            self.streams[name] = self.files.open_output_stream(
                f"{self.folder}/{name}", None, buffer_size=2**16
            )
        self.streams[name].write(content.view(np.uint8))

    def take(
        self, name: str, dtype: np.dtype, block_size: int, backwards: bool = False
    ) -> Iterator[np.ndarray]:
        """Read a file in blocks of `block_size` items, then delete it. Yields nothing if it was never written."""
        if name not in self.streams:
            return
        self.streams.pop(name).close()
        n_bytes = block_size * dtype.itemsize
        with self.files.open_input_file(f"{self.folder}/{name}") as file:
            size = file.size()
            for offset in range(0, size, n_bytes)[:: -1 if backwards else 1]:
                yield np.frombuffer(
                    file.read_at(min(n_bytes, size - offset), offset), dtype
                )
        self.files.delete_file(f"{self.folder}/{name}")

    def close(self) -> None:
        while self.streams:
            self.streams.popitem()[1].close()
        if self.files is not None:
            self.files.delete_dir(self.folder)
            self.files = None


class PoppedSuffixes(NamedTuple):
    """For each popped entry, the previously popped suffix (`before`) and their LCP (`common`), to be set in place."""

    before: np.ndarray
    common: np.ndarray


class SuffixQueue:
    """A disk-backed priority queue of (suffix, LCP with the previously popped suffix) entries.

    The number of entries per priority is known in advance, so each priority is assigned contiguous slots that are
    filled in FIFO order. Only the front page of slots is held in memory. The remaining slots are partitioned into
    ranges that grow with their distance from the front, as in a radix heap, and each entry is appended to its range's
    spill file. When the front reaches a range, its file is read once and redistributed to the new page and to smaller
    ranges. Files are never modified in place, so the queue works on object stores as well as local disks.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        position_type: np.dtype,
        scratch: Scratch,
        with_lcp: bool,
    ):
        self.block = scratch.block
        self.front = 0
        self.length = int(sizes.sum())
        self.tails = scratch.array(len(sizes), np.int64)
        np.cumsum(sizes[:-1], out=self.tails[1:])
        self.position_type = position_type
        self.with_common = with_lcp
        self.last_popped = 0
        memory_slots = (
            scratch.memory_bytes // position_type.itemsize
            if scratch.folder
            else self.length
        )
        self.page_size = max(memory_slots, scratch.block)
        self.tuple_type = np.dtype(
            [("slot", position_type), ("suffix", position_type), ("common", np.int16)]
        )
        self.files, self.range_ends = SpillFileManager(scratch.folder), np.array(
            [0, self.length]
        )
        self._open_page()

    def __enter__(self) -> "SuffixQueue":
        return self

    def __exit__(self, *_) -> None:
        self.files.close()

    def push(
        self,
        priorities: np.ndarray,
        suffixes: np.ndarray,
        lcp: np.ndarray | int = UNKNOWN,
    ) -> None:
        """Enqueue entries, which must already be sorted by priority."""
        indices = np.arange(len(priorities))
        run_starts = indices.copy()
        run_starts[1:] *= priorities[1:] != priorities[:-1]
        priorities = priorities.astype(np.intp)
        slots = self.tails.take(priorities) + (
            indices - np.maximum.accumulate(run_starts)
        )
        np.add.at(self.tails, priorities, 1)
        self._deal(slots, suffixes, np.broadcast_to(lcp, len(slots)))

    def peek(self) -> np.ndarray:
        """Return up to one block of the next suffixes, limited to those that no later push can precede."""
        if self.front == self.page_start + self.page_size:
            self.files.append("suffixes", self.suffixes)
            self.files.append("common", self.common)
            self._open_page()
        suffixes = self.suffixes[self.front - self.page_start :][: self.block]
        return suffixes[: (suffixes < 0).argmax() or None].astype(np.intp)

    def pop(self, n_entries: int) -> PoppedSuffixes:
        """Dequeue the next `n_entries` entries. The queue's first entry has no predecessor, so its LCP is 0."""
        slots = slice(
            self.front - self.page_start, self.front - self.page_start + n_entries
        )
        if self.front == 0:
            self.common[:1] = 0
        popped = np.append(self.last_popped, self.suffixes[slots])
        self.front, self.last_popped = self.front + n_entries, popped[-1]
        return PoppedSuffixes(popped[:-1], self.common[slots])

    def backwards(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of suffixes and LCPs in reverse order. Call only after all entries have been popped."""
        columns = {"suffixes": self.suffixes, "common": self.common}
        spilled = [
            self.files.take(name, page.dtype, self.page_size, backwards=True)
            for name, page in columns.items()
        ]
        for suffixes, lcp in chain(
            [columns.values()], zip_longest(*spilled, fillvalue=self.common)
        ):
            for start in range(0, len(suffixes), self.block):
                yield suffixes[::-1][start : start + self.block], lcp[::-1][
                    start : start + self.block
                ]

    def _place(self, slots: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray) -> None:
        page_offsets = np.subtract(slots, self.page_start, dtype=np.intp)
        self.suffixes[page_offsets] = suffixes
        if self.with_common:
            self.common[page_offsets] = lcp

    def _deal(self, slots: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray) -> None:
        """Route entries, sorted by slot, to the in-memory page (the first range) or to their range's spill file."""
        bounds = slots.searchsorted(self.range_ends)
        in_page = slice(bounds[0])
        spill = slice(bounds[0], None)
        self._place(slots[in_page], suffixes[in_page], lcp[in_page])
        if bounds[0] < len(slots):
            entries = np.empty(len(slots), self.tuple_type)
            (
                entries["slot"][spill],
                entries["suffix"][spill],
                entries["common"][spill],
            ) = (slots[spill], suffixes[spill], lcp[spill])
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                self.files.append(
                    f"from-{self.range_ends[i]}", entries[bounds[i] : bounds[i + 1]]
                )

    def _open_page(self) -> None:
        """Split the front range until its first subrange fits in a page, then load that page."""
        self.page_start, ends = self.front, self.range_ends[1:]
        while (width := int(ends[0]) - self.front) > self.page_size:
            step = self.page_size * math.ceil(width / self.page_size / FAN_OUT)
            ends = np.append(np.arange(self.front + step, ends[0], step), ends)
        was_split, self.range_ends = len(ends) >= len(self.range_ends), ends
        self.suffixes = np.full(width, -1, self.position_type)
        self.common = np.zeros(width if self.with_common else 0, np.int16)
        for entries in self.files.take(
            f"from-{self.front}", self.tuple_type, self.block
        ):
            columns = [entries[name] for name in self.tuple_type.names]
            if was_split:
                order = columns[0].argsort()
                self._deal(*(column.take(order) for column in columns))
            else:
                self._place(*columns)
