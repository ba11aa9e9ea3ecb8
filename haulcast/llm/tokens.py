"""Byte-pair encoding and decoding of whole documents with a published `tokenizer.json` vocabulary.

Each pre-tokenized piece starts as one symbol per byte. The merge ranks of its adjacent pairs are the leaves of a
min segment tree, so the root holds the leftmost lowest-ranked pair. Merging that pair updates three leaves, each
in logarithmic time, and merging stops when the root holds no mergeable pair.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulcast.llm.shared import slice_batches, pack_bytes, split_words, unpack_bytes

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

# Preprocessing for word-level vocabularies: NFC-normalize, lowercase, and split into pieces without whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Words that WORD_SPLIT splits by byte class alone: Latin-1 letters and printable ASCII except the apostrophe.
PLAIN_WORD_PATTERN = "^[!-&(-~À-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map these bytes to the same code point, and all others to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
UNICODE_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate(NON_PRINTABLE_BYTES, 0x100)
)

# A leaf packs rank (high bits) and position (low bits), so the minimum is the leftmost lowest-ranked pair.
POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1
NO_RANK = 2**30
NO_MERGE = NO_RANK << POSITION_BITS

# Sentinel that pads a piece to its tree width and replaces any symbol merged into its left neighbor.
BLANK = 2**31 - 1

# This byte never occurs in valid UTF-8, so it distinguishes special tokens from ordinary pieces.
SPECIAL_TOKEN_MARKER = b"\xff"

MAX_FOREST_WIDTH = 256
FOREST_LEAVES = 2**16
SLICE_BYTES = 8 * 2**20


class BytePairCodec:
    """Byte-level BPE encoder and decoder. Defaults to the word-level vocabulary in `TOKENIZER_DIR`.

    Only the driver reads the vocabulary file; the codec (a few megabytes) is shipped in the task closure.
    Unicode normalization and character classes come from the `tokenizers` package; merging is implemented here.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        pre_tokenizers = (spec["pre_tokenizer"] or {}).get(
            "pretokenizers", [spec["pre_tokenizer"] or {}]
        )
        options = [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        decoder_type = spec["decoder"] and spec["decoder"]["type"]
        is_byte_level = pre_tokenizers[-1].get(
            "type"
        ) == "ByteLevel" and decoder_type in (None, "ByteLevel")
        if model["type"] != "BPE" or not is_byte_level or any(options):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": EMPTY_MODEL, "added_tokens": []})
        )
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        normalizers = (spec["normalizer"] or {}).get("normalizers")
        self.is_word_level = normalizers == WORD_NORMALIZERS and pre_tokenizers[
            :-1
        ] == [WORD_SPLIT]

        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        self.special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self.special_pieces = pa.array(
            [SPECIAL_TOKEN_MARKER + token.encode() for token in special_tokens],
            pa.binary(),
        )
        self.special_ids = np.array(list(special_tokens.values()), np.int32)

        vocab = model["vocab"] | special_tokens
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(code_point)
            for code_point in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
        ]
        self.byte_ids = np.array([vocab[character] for character in alphabet])
        self.last_byte_ids = np.array(
            [vocab[character + suffix] for character in alphabet]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._rank_of_pair = None
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        self.n_ids = max(vocab.values()) + 1
        token_bytes = [b""] * self.n_ids
        for token, token_id in vocab.items():
            as_bytes = decoder_type and token not in special_tokens
            token_bytes[token_id] = (
                token.translate(UNICODE_TO_BYTE).encode("latin-1")
                if as_bytes
                else token.encode()
            )
        self.spellings = pa.array(token_bytes, pa.binary())
        self.separator = b"" if decoder_type else b" "

    @property
    def rank_of_pair(self) -> dict[int, int]:
        """Pair-to-rank mapping for scalar lookups, built lazily because only long pieces need it."""
        if self._rank_of_pair is None:
            self._rank_of_pair = {
                pair: rank for rank, pair in enumerate(self.pairs.tolist())
            }
        return self._rank_of_pair

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word is split once and each distinct piece merged once."""
        if not self.is_word_level:
            return self._encode_pieces(self._split_any(texts.fill_null("")))
        words = split_words(texts)
        is_plain = pc.match_substring_regex(words.distinct, PLAIN_WORD_PATTERN)
        if self.special_pattern:
            is_plain = pc.and_not(
                is_plain, pc.match_substring_regex(words.distinct, self.special_pattern)
            )
        plain_pieces = self._split_plain(words.distinct.filter(is_plain))
        other_pieces = self._split_any(words.distinct.filter(pc.invert(is_plain)))
        encoded = self._encode_pieces(pa.concat_arrays([plain_pieces, other_pieces]))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_pieces) + np.cumsum(~is_plain)
            ).astype(np.int32)
            - 1
        )
        return _concat_selected_lists(encoded, indices[words.ids], words.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If the vocabulary has no decoder, tokens are joined with spaces."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.spellings.take(ids.values))
        joined = pc.binary_join(tokens, pa.scalar(self.separator))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _split_plain(self, words: pa.Array) -> pa.ListArray:
        """Lowercase plain words and split them into runs of letters, single digits and runs of punctuation."""
        data, offsets = unpack_bytes(pc.utf8_lower(words))
        is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets), pack_bytes(data, boundaries)
        )

    def _split_any(self, texts: pa.Array) -> pa.ListArray:
        """Split texts on special tokens, then apply the vocabulary's normalizer and pre-tokenizer to the rest."""
        piece_lists = []
        for text in texts.to_pylist():
            pieces = []
            parts = (
                re.split(f"({self.special_pattern})", text)
                if self.special_pattern
                else [text]
            )
            for index, part in enumerate(parts):
                if index % 2:
                    pieces.append(SPECIAL_TOKEN_MARKER + part.encode())
                elif part:
                    normalized = (
                        self.normalizer.normalize_str(part) if self.normalizer else part
                    )
                    for piece, _ in self.pre_tokenizer.pre_tokenize_str(normalized):
                        pieces.append(
                            piece.translate(UNICODE_TO_BYTE).encode("latin-1")
                        )
            piece_lists.append(pieces)
        return pa.array(piece_lists, pa.list_(pa.binary()))

    def _encode_pieces(self, piece_lists: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each list of pieces. Short pieces of equal tree width are merged in batches."""
        pieces = piece_lists.values.dictionary_encode()
        data, offsets = unpack_bytes(pieces.dictionary)
        lengths = np.diff(offsets)
        special_indices = (
            pc.index_in(pieces.dictionary, self.special_pieces).fill_null(-1).to_numpy()
        )
        # Each tree is strictly wider than its piece, so at least one BLANK separates adjacent pieces.
        widths = np.where(special_indices < 0, 1 << np.frexp(lengths)[1], 0)

        processed = [np.flatnonzero(special_indices >= 0)]
        ids = [self.special_ids[special_indices[processed[0]]]]
        counts = [np.ones(len(processed[0]), np.int64)]
        for width in np.unique(widths[widths > 0]).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = FOREST_LEAVES // width if width <= MAX_FOREST_WIDTH else 1
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                valid_mask = np.arange(width) < lengths[batch, None]
                symbols = np.full(valid_mask.shape, BLANK)
                symbols[valid_mask] = self.byte_ids[
                    data[(offsets[batch, None] + np.arange(width))[valid_mask]]
                ]
                last_bytes = data[offsets[batch + 1] - 1]
                symbols[np.arange(len(batch)), lengths[batch] - 1] = self.last_byte_ids[
                    last_bytes
                ]
                merged = (
                    self._merge_forest(symbols)
                    if width <= MAX_FOREST_WIDTH
                    else self._merge_long(symbols)
                )
                processed.append(batch)
                ids.append(merged[merged != BLANK].astype(np.int32))
                counts.append((merged != BLANK).sum(axis=1))

        encoded = pa.ListArray.from_arrays(
            np.cumsum(np.concatenate([[0], *counts])), np.concatenate(ids)
        )
        inverse_order = np.empty(len(lengths), np.int32)
        inverse_order[np.concatenate(processed)] = np.arange(len(lengths))
        return _concat_selected_lists(
            encoded,
            inverse_order[pieces.indices.to_numpy()],
            piece_lists.offsets.to_numpy(),
        )

    def _leaves(
        self, left_ids: np.ndarray, right_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = self.pairs.get_indexer(left_ids << 32 | right_ids)
        return np.where(ranks < 0, NO_RANK, ranks) << POSITION_BITS | positions

    def _plant_trees(self, symbols: np.ndarray) -> np.ndarray:
        """Build a segment tree per row in one array: node i has children 2i and 2i + 1; row r of n has root n + r."""
        flat, level_start = symbols.ravel(), symbols.size
        tree = np.full(2 * level_start, NO_MERGE)
        pair_starts = np.flatnonzero((flat[:-1] != BLANK) & (flat[1:] != BLANK))
        tree[level_start + pair_starts] = self._leaves(
            flat[pair_starts], flat[pair_starts + 1], pair_starts
        )
        while level_start > len(symbols):
            tree[level_start // 2 : level_start] = np.minimum(
                tree[level_start : 2 * level_start : 2],
                tree[level_start + 1 : 2 * level_start : 2],
            )
            level_start //= 2
        return tree

    def _merge_forest(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to a batch of short pieces, one per row. Each step merges the root pair of every tree."""
        (n_pieces, width), size = symbols.shape, symbols.size
        tree = self._plant_trees(symbols)
        flat = symbols.flatten()
        left_children = tree[0::2]
        right_children = tree[1::2]
        prev_pos = np.roll(np.arange(size), 1)
        next_pos = np.arange(size) + 1
        roots = np.arange(n_pieces, 2 * n_pieces)
        while len(roots := roots[tree[roots] < NO_MERGE]):
            best_pairs = tree[roots]
            left = best_pairs & POSITION_MASK
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            flat[left], flat[right] = (
                self.merged_ids[best_pairs >> POSITION_BITS],
                BLANK,
            )
            next_pos[left], prev_pos[after] = after, left

            changed = np.concatenate([before, left])
            tree[size + changed] = self._leaves(
                flat[changed], flat[np.concatenate([left, after])], changed
            )
            tree[size + right] = NO_MERGE
            nodes = size + np.concatenate([changed, right])
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                tree[nodes] = np.minimum(left_children[nodes], right_children[nodes])
        return flat.reshape(symbols.shape)

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one long piece. The merges are sequential, so Python ints are faster than arrays."""
        size, ranks = symbols.size, self.rank_of_pair
        tree = memoryview(self._plant_trees(symbols))
        flat = memoryview(symbols.flatten())
        prev_pos = memoryview(np.roll(np.arange(size), 1))
        next_pos = memoryview(np.arange(size) + 1)

        def update_leaf(position: int, neighbor: int) -> None:
            node = size + position
            rank = ranks.get(flat[position] << 32 | flat[neighbor], NO_RANK)
            value = rank << POSITION_BITS | position
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        while tree[1] < NO_MERGE:
            left = tree[1] & POSITION_MASK
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            flat[left], flat[right] = (
                int(self.merged_ids[tree[1] >> POSITION_BITS]),
                BLANK,
            )
            next_pos[left], prev_pos[after] = after, left
            update_leaf(before, left)
            update_leaf(right, after)
            update_leaf(left, after)
        return np.asarray(flat).reshape(symbols.shape)


def _concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Take `lists` at `indices` and concatenate the results within each range of consecutive `offsets`."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row and return its `doc_id`, `n_tokens` and `token_ids`, packed as little-endian uint32.

    `with_decoded` adds a `decoded` column with the ids decoded back to text. Rows are encoded independently, with
    no shuffle. Null text is treated as empty, duplicate rows and null ids are preserved, and other columns are
    ignored. Texts are never truncated, and empty input produces no rows.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids = codec.encode(batch["text"])
            offsets = ids.offsets.to_numpy()
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets).astype(np.int64),
                "token_ids": pack_bytes(ids.values.to_numpy().astype("<u4"), offsets),
            }
            if with_decoded:
                columns["decoded"] = codec.decode(ids)
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(encode_partition, schema)


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode packed `token_ids` and return `doc_id` and `text`. Null `token_ids` decode to an empty string."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids", SLICE_BYTES):
            ids, offsets = unpack_bytes(batch["token_ids"].fill_null(b""), "<u4")
            texts = codec.decode(pa.ListArray.from_arrays(offsets, ids))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    return encoded.select(F.col("doc_id").cast("long"), "token_ids").mapInArrow(
        decode_partition, "doc_id long, text string"
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip every document and return its token count and SHA-256 digests of the ids and decoded text."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_documents(
        documents, BytePairCodec(tokenizer_path), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
