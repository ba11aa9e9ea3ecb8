"""Test repetition rules and language models against reference implementations, and the classifier on held-out text."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulcast.llm import language_model
from haulcast.llm.language_model import cross_entropy_difference
from haulcast.llm.quality import (
    TrainingConfig,
    apply_quality_rules,
    extract_hashed_features,
    quality_scores,
    train_quality_model,
)
from haulcast.session import create_lookup_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)


def test_repetition_metrics_match_brute_force_ngram_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a#b *$%&|<>\n \n \nx y\nx y\r\nx y\nx y",
        "go " * 5,
        "go " * 6,
        generate_text(1, 30),
        generate_text(1, 30),
    ]
    texts += [
        " ".join(random.Random(i).choices(["é", "bb", "ccc"], k=5 * i))
        for i in range(25)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    actual = apply_quality_rules(make_documents_df(spark, rows)).collect()

    assert len(actual) == len(rows)
    for row in actual:
        text = dict(rows)[row.doc_id] or ""
        words, lines = split_words(text), [
            line for line in text.split("\n") if split_words(line)
        ]
        ngram_counts = Counter(
            tuple(words[i:j])
            for i in range(len(words))
            for j in range(i + 5, len(words) + 1)
        )
        repeated_positions = {
            i + k
            for i in range(len(words))
            if ngram_counts[tuple(words[i : i + 5])] > 1
            for k in range(5)
        }
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert (row.n_symbols, row.n_dup_lines) == (
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        )
        assert (row.n_repeat_words, row.repeat_chars) == (
            len(repeated_positions),
            sum(len(words[i]) for i in repeated_positions),
        )
        assert [
            i for start, end in row.repeat_spans for i in range(start, end)
        ] == sorted(repeated_positions)
        assert row.longest_repeat == max(
            (len(ngram) for ngram, n in ngram_counts.items() if n > 1), default=0
        )
        assert row.base_failed == (
            len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        )
        assert not (row.kept and row.base_failed)


def test_rejects_long_or_character_heavy_repeats_despite_low_repeated_word_ratio(spark):
    long_words = " ".join(letter * 40 for letter in "abcde")
    texts = [
        generate_text(1, 300),
        f"{generate_text(2, 250)} {generate_text(3, 5000)} {generate_text(2, 250)}",
        f"{long_words} {generate_text(4, 100)} {long_words}",
        "word " * 200_000,
    ]
    actual = (
        apply_quality_rules(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in actual] == [
        (0, 1),
        (0, 0),
        (0, 0),
        (1, 0),
    ]
    assert [row.longest_repeat for row in actual] == [0, 250, 5, 199_999]


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    corpus_dir = sample_dir.replace("sf0.001", "sf0.01")
    scored_df = quality_scores(spark, corpus_dir).join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    held_out = scored_df.where(F.col("held_out")).toPandas()
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() > 0.85


def test_training_ignores_partitioning_and_invalid_labels(spark):
    config = TrainingConfig(n_features=2**12, n_shards=2, n_rounds=2, max_examples=70)
    rows = [
        (
            i,
            (
                generate_text(i, 60)
                if i % 2
                else generate_text(i, 60).upper().replace(" ", "!! ")
            ),
        )
        for i in range(80)
    ]
    labels = [(i, i % 2) for i in range(80)]
    schema = "doc_id long, quality int"
    model = train_quality_model(
        make_documents_df(spark, rows),
        create_lookup_table(spark, labels, schema),
        config,
    )
    dirty_labels_df = create_lookup_table(
        spark, [*labels, labels[0], (None, 1), (3, None), (4, 7)], schema
    )
    retrained_model = train_quality_model(
        make_documents_df(spark, rows[::-1]).repartition(3), dirty_labels_df, config
    )
    assert model.n_examples == 70 and np.array_equal(
        model.weights, retrained_model.weights
    )

    unseen_df = make_documents_df(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(100, 200_000),
                "UNSEEN!! WORDS!! HERE!! " * 20,
            ]
        ),
    )
    scores = [
        row[0]
        for row in unseen_df.orderBy("doc_id")
        .select(model.score(F.col("text")))
        .collect()
    ]
    assert all(0 < score < 1 for score in scores) and scores[0] == scores[1]
    assert scores[-2] > 0.7 > 0.3 > scores[-1]


def reference_ftrl(examples, z, n, config):
    """Run per-coordinate FTRL-Proximal, following Algorithm 1 of McMahan et al. (2013)."""
    for features, label in examples * config.passes_per_round:
        weights = {i: reference_ftrl_weight(z[i], n[i], config) for i in features}
        error = (
            1 / (1 + math.exp(-sum(weights[i] * x for i, x in features.items())))
            - label
        )
        for i, x in features.items():
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / config.alpha
            z[i] += error * x - sigma * weights[i]
            n[i] += (error * x) ** 2
    return z, n


def reference_ftrl_weight(z, n, config):
    scale = (config.beta + math.sqrt(n)) / config.alpha + config.l2
    return 0.0 if abs(z) <= config.l1 else (math.copysign(config.l1, z) - z) / scale


def test_weights_match_reference_ftrl_averaged_over_shards(spark):
    config = TrainingConfig(n_features=2**14, n_shards=2, n_rounds=2)
    rows = [
        (i, generate_text(i, 12) if i % 2 else generate_text(i, 12).upper())
        for i in range(20)
    ]
    labels_df = create_lookup_table(
        spark, [(i, i % 2) for i in range(20)], "doc_id long, quality int"
    )
    # Each duplicate document row counts as a separate training example.
    rows.append(rows[3])
    hash_by_doc_id = dict(labels_df.select("doc_id", F.xxhash64("doc_id")).collect())
    shards = [[], []]
    for doc_id, text in sorted(rows, key=lambda row: hash_by_doc_id[row[0]]):
        features, _ = extract_hashed_features(pa.array([text]), config.n_features)
        shards[hash_by_doc_id[doc_id] % 2].append((dict(features.tolist()), doc_id % 2))

    state = np.zeros((2, config.n_features))
    for _ in range(config.n_rounds):
        state = np.mean(
            [reference_ftrl(shard, *state.tolist(), config) for shard in shards], axis=0
        )
    model = train_quality_model(make_documents_df(spark, rows), labels_df, config)
    assert model.n_examples == 21 and np.count_nonzero(model.weights) > 20
    assert model.weights == pytest.approx(
        [reference_ftrl_weight(z, n, config) for z, n in state.T], abs=1e-5
    )


def test_scores_are_one_half_without_training_examples(spark):
    documents_df = make_documents_df(spark, [(1, "text"), (None, None)])
    model = train_quality_model(
        documents_df, create_lookup_table(spark, [], "doc_id long, quality int")
    )
    assert [
        row[0] for row in documents_df.select(model.score(F.col("text"))).collect()
    ] == [0.5, 0.5]
    assert (
        make_documents_df(spark, []).select(model.score(F.col("text"))).collect() == []
    )


def reference_entropies(texts, target_texts):
    """Return each text's cross-entropies under the out-of-fold target and background models, and their difference."""
    vocabulary = {
        word
        for word, n in Counter(
            split_words(" ".join(filter(None, target_texts)).lower())
        ).items()
        if n > 1
    }

    def get_fold(text):
        return zlib.crc32((text or "").encode()) % 2

    def extract_bigrams(text):
        tokens = [
            word if word in vocabulary else "unknown word"
            for word in split_words((text or "").lower())
        ]
        return list(zip(["text boundary", *tokens], [*tokens, "text boundary"]))

    def fit(counts, sample_size):
        sample_rate = sample_size / max(counts.total(), 1)
        inclusion_probs = Counter()
        token_counts = Counter()
        successor_counts = Counter()
        for (context, token), n in counts.items():
            inclusion_probs[context, token] = 1 - (1 - sample_rate) ** n
            successor_counts[context] += inclusion_probs[context, token]
            token_counts[token] += n * sample_rate

        def probability(context, token):
            unigram = (token_counts[token] + 1) / (sample_size + len(vocabulary) + 2)
            discounted = (
                counts[context, token] * sample_rate
                - 0.7 * inclusion_probs[context, token]
            )
            return (
                (discounted + 0.7 * successor_counts[context] * unigram)
                / token_counts[context]
                if token_counts[context]
                else unigram
            )

        all_tokens = [*vocabulary, "unknown word", "text boundary"]
        assert sum(
            probability("unknown word", token) for token in all_tokens
        ) == pytest.approx(1)
        return probability

    models = {}
    for fold in (0, 1):
        counts = [
            Counter(
                b for t in corpus if get_fold(t) != fold for b in extract_bigrams(t)
            )
            for corpus in (target_texts, texts)
        ]
        models[fold] = [
            fit(corpus_counts, min(map(Counter.total, counts)))
            for corpus_counts in counts
        ]
    losses = np.array(
        [
            [
                np.mean([-math.log2(p(*b)) for b in extract_bigrams(t)])
                for p in models[get_fold(t)]
            ]
            for t in texts
        ]
    )
    return np.column_stack([losses, losses[:, 0] - losses[:, 1]])


def assert_entropies_match_reference(spark, texts, target_texts, **options):
    documents_df = make_documents_df(spark, enumerate(texts))
    target_df = make_documents_df(spark, enumerate(target_texts))
    actual = sorted(
        cross_entropy_difference(documents_df, target_df, **options).collect()
    )
    assert np.array([row[2:] for row in actual]) == pytest.approx(
        reference_entropies(texts, target_texts), abs=1e-6
    )


@pytest.mark.parametrize("n_targets", [30, 0])
def test_entropies_match_reference_bigram_models(spark, n_targets):
    target_texts = [
        None,
        *[f"{generate_text(i, 50)} the quick brown fox jumps" for i in range(30)],
    ][:n_targets]
    texts = [
        *EDGE_CASE_TEXTS,
        "The quick brown fox jumps",
        "jumps fox brown quick the",
        generate_text(99, 50_000),
        *target_texts[:5],
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    expected = dict(
        zip(
            [doc_id for doc_id, _ in rows],
            reference_entropies([text for _, text in rows], target_texts),
        )
    )

    # With this broadcast_share, some words are broadcast and most go through the join.
    scored = cross_entropy_difference(
        make_documents_df(spark, rows),
        make_documents_df(spark, enumerate(target_texts)),
        broadcast_share=0.001,
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert row[2:] == pytest.approx(expected[row.doc_id], abs=1e-6)
    assert (
        expected[7][2] < expected[8][2]
        if n_targets
        else all(row.score == 0 for row in scored)
    )


def test_large_target_vocabulary_keeps_words_seen_twice(spark):
    target_texts = [
        *[generate_text(i, 25_000) for i in range(10)],
        "quartz zephyr",
        "Quartz Zephyr",
    ]
    assert_entropies_match_reference(
        spark,
        ["quartz zephyr", "never heard", *target_texts[:3], generate_text(99, 5000)],
        target_texts,
    )


@pytest.mark.parametrize("fan_out", [256, 3])
def test_entropies_match_reference_across_blocks_shards_and_routing_levels_without_broadcast(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 2000)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    monkeypatch.setattr(language_model, "FAN_OUT", fan_out)
    target_texts = [generate_text(i, 200) for i in range(10)]
    texts = [*EDGE_CASE_TEXTS, *[generate_text(i, 200) for i in range(5, 20)]]
    assert_entropies_match_reference(spark, texts, target_texts, broadcast_share=1)


@pytest.mark.parametrize("n_shards", [1, 256, 257, 65_536, 10**7])
def test_routing_levels_respect_fan_out_limit(n_shards):
    levels = language_model.plan_routing_fanouts(n_shards)
    assert n_shards <= levels[-1] <= 2 * n_shards
    assert all(
        n_children % n_parents == 0 and n_children <= 256 * n_parents
        for n_parents, n_children in zip([1, *levels], levels)
    )


def test_held_out_good_documents_score_like_target_documents_and_better_than_bad_ones(
    spark, sample_dir
):
    corpus_dir = sample_dir.replace("sf0.001", "sf0.01")
    documents_df, labels_df = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    target_df = documents_df.join(
        labels_df.where("quality = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
    )
    scored = (
        cross_entropy_difference(documents_df, target_df)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    target_scores, held_out_scores, low_quality_scores = (
        scored.query(condition)["score"].to_numpy()
        for condition in (
            "quality == 1 and doc_id % 2 == 0",
            "quality == 1 and doc_id % 2 == 1",
            "quality == 0",
        )
    )
    assert np.less.outer(held_out_scores, low_quality_scores).mean() > 0.75
    assert np.less.outer(target_scores, held_out_scores).mean() == pytest.approx(
        0.5, abs=0.08
    )


def test_empty_input_returns_empty_result(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        apply_quality_rules(empty_df).collect()
        == cross_entropy_difference(empty_df, empty_df).collect()
        == []
    )
    assert (
        apply_quality_rules(make_documents_df(spark, [(1, None)])).first().base_failed
    )
