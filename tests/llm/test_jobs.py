"""Tests for jobs that read a data directory, covering digest columns, edge-case and very long texts, and empty input."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from haulcast.llm.language_model import language_model_scores
from haulcast.llm.line_dedup import deduplicated_lines
from haulcast.llm.near_dedup import near_duplicate_groups
from haulcast.llm.packing import packing_layout
from haulcast.llm.quality import quality_rules
from haulcast.llm.substring_dedup import repeated_passage_report
from haulcast.llm.tokens import WORD_VOCABULARY_FILE, token_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, replace_words, split_words

LONG_TEXT = generate_text(1, 20_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    generate_text(2, 200),
    replace_words(generate_text(2, 200), 0, 2),
    f"{generate_text(3, 90)} {LONG_TEXT[-300:]}",
]


def write_corpus(output_dir, texts):
    ids = pa.array(range(len(texts)), pa.int64())
    pq.write_table(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())}),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": pa.repeat(1, len(ids))}),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), TEXTS)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
    )


def by_document(df):
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return zip(rows, [text or "" for text in TEXTS], strict=True)


def test_token_digests(spark, corpus_dir, tokenizer):
    for row, text in by_document(token_digests(spark, corpus_dir)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_layout(spark, corpus_dir, tokenizer):
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in TEXTS
    ]
    doc_offsets = Counter()
    sequence_lengths = Counter()
    segments = packing_layout(spark, corpus_dir).collect()
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = np.array(
            ids[segment.doc_id][segment.start : segment.start + segment.length], "<u4"
        )
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(token_ids.tobytes())
        doc_offsets[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        doc_offsets == dict(enumerate(map(len, ids)))
        and max(sequence_lengths.values()) == 2048
    )


def test_repeated_passage_report(spark, corpus_dir):
    contents = [(text or "").encode() for text in TEXTS]
    window_counts = Counter(
        content[i : i + 200] for content in contents for i in range(len(content) - 199)
    )
    for (row, _), content in zip(
        by_document(repeated_passage_report(spark, corpus_dir)), contents
    ):
        removed_mask = np.zeros(len(content), bool)
        for i in range(len(content) - 199):
            if window_counts[content[i : i + 200]] > 1:
                removed_mask[i : i + 200] = True
        retained_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        n_spans = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) > 0)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (
            len(content),
            removed_mask.sum(),
            n_spans,
        )
        assert row.kept_sha256 == hashlib.sha256(retained_bytes).hexdigest()


def test_near_duplicate_groups(spark, corpus_dir):
    near_dup_id = len(TEXTS) - 2
    for row, text in by_document(near_duplicate_groups(spark, corpus_dir)):
        words = split_words(text)
        assert row.n_shingles == (len(set(zip(words, words[1:]))) or len(words))
        assert (row.component_id, row.kept) == (
            row.doc_id - (row.doc_id == near_dup_id),
            row.doc_id != near_dup_id,
        )


def test_word_line_and_token_counts_cover_full_text(spark, corpus_dir):
    for row, text in by_document(quality_rules(spark, corpus_dir)):
        assert row.n_words == len(split_words(text))
    for row, text in by_document(language_model_scores(spark, corpus_dir)):
        assert row.n_tokens == len(split_words(text)) + 1 and np.isfinite(row.score)
    assert all(
        row.n_exact_repeats == 0
        for row, _ in by_document(deduplicated_lines(spark, corpus_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        token_digests,
        packing_layout,
        repeated_passage_report,
        near_duplicate_groups,
        deduplicated_lines,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).isEmpty()
