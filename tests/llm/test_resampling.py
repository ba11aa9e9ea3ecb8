import hashlib
import math
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

from haulcast.llm import resampling
from haulcast.llm.resampling import ResamplingConfig, resample_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_resample(rows, targets, config):
    """Compute the expected resampling result by hashing each n-gram individually and sorting all documents in memory."""

    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = [
            words[i : i + n]
            for n in range(1, config.max_words + 1)
            for i in range(len(words) - n + 1)
        ]
        return [
            zlib.crc32(" ".join(ngram).encode()) % config.n_buckets for ngram in ngrams
        ]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_source = source_counts.total() + config.n_buckets
    n_target = target_counts.total() + config.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in source_counts
    }
    results, eligible = [], []
    for doc_id, text in rows:
        buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append([doc_id, len(buckets), weight, score, None])
        eligible += [results[-1]] * (len(tokenize(text)) >= config.min_words)
    eligible.sort(
        key=lambda row: (-row[3], -math.inf if row[0] is None else row[0], row[1])
    )
    for rank, row in enumerate(
        eligible[: config.percent * len(eligible) // 100], start=1
    ):
        row[4] = rank
    return Counter(map(tuple, results))


def test_benchmark_resampling_matches_reference(spark, sample_dir):
    docs_pdf, target_pdf = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    actual = (
        resampling.benchmark_resampling(spark, sample_dir).select(COLUMNS).collect()
    )
    expected = reference_resample(
        list(zip(docs_pdf.doc_id, docs_pdf.text)),
        target_pdf.text,
        ResamplingConfig(max_words=1),
    )
    assert Counter(map(tuple, actual)) == expected


@pytest.mark.parametrize(
    ("max_words", "head_size"), [(1, 10), (2, 0), (2, 30), (3, 2**16)]
)
def test_frequent_and_rare_ngrams_hash_consistently_on_edge_cases(
    spark, monkeypatch, max_words, head_size
):
    monkeypatch.setattr(resampling, "SLICE_BYTES", 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, seed) for seed in range(60)],
        generate_text(1, 30_000),
        "A_b-C " * 30,
        "x" * 500,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(7, 40)),
        (-3, generate_text(8, 40)),
        *[(500, generate_text(9, 25))] * 6,
    ]
    targets = [None, "", generate_text(9, 25), generate_text(50, 50)]
    config = ResamplingConfig(max_words, n_buckets=997, head_size=head_size, percent=60)
    result_df = resample_documents(
        make_documents_df(spark, rows),
        make_documents_df(spark, enumerate(targets)),
        config,
    )
    assert Counter(
        map(tuple, result_df.select(COLUMNS).collect())
    ) == reference_resample(rows, targets, config)


def test_find_frequent_ngrams_returns_top_unigrams_and_bigrams(spark):
    docs_df = make_documents_df(spark, [(1, "a b a b, A c"), (2, "b a d")])
    top_ngrams = resampling.find_frequent_ngrams(
        docs_df.select("text"), ResamplingConfig(head_size=2)
    )
    assert top_ngrams.words.to_pylist() == ["a", "b"] and list(top_ngrams.states) == [
        zlib.crc32(b"a"),
        zlib.crc32(b"b"),
    ]
    assert list(top_ngrams.pair_states) == [zlib.crc32(b"a b"), zlib.crc32(b"b a")]


def test_samples_documents_similar_to_target_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (i, "torque valve pump " * 10 if i % 10 == 0 else generate_text(i, 30))
            for i in range(200)
        ],
    )
    target_df = make_documents_df(spark, [(0, "pump torque valve " * 50_000)])
    sampled_df = resampling.filter_sampled_documents(
        docs_df, resample_documents(docs_df, target_df, ResamplingConfig(percent=5))
    )
    assert (
        sampled_df.columns == docs_df.columns
        and [row.doc_id % 10 for row in sampled_df.collect()] == [0] * 10
    )


def test_handles_empty_source_or_target(spark):
    rows = [(1, generate_text(1, 25)), (2, None)]
    docs_df = make_documents_df(spark, rows)
    empty_df = make_documents_df(spark, [])
    sample_all_config = ResamplingConfig(percent=100)
    assert resample_documents(empty_df, docs_df).isEmpty()
    actual = (
        resample_documents(docs_df, empty_df, sample_all_config)
        .select(COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == reference_resample(
        rows, [], sample_all_config
    )
