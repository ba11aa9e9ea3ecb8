import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulcast.llm.manifest import (
    MerkleTreeShape,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
    verify_documents,
)
from haulcast.session import create_lookup_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
COLUMNS = ["doc_id", "leaf", "subroot", "root"]


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row):
    return sha256_hex(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof (its sibling hashes, ordered from leaf to root)."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            start = leaf_idx // span // arity * arity
            proof += [
                node
                for i, node in enumerate(nodes[start : start + arity], start)
                if i != leaf_idx // span
            ]
        nodes, span = [
            sha256_hex(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Return the expected (doc_id, leaf, subroot, root, proof digest) for each row."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    entries_by_source = [
        sorted(
            (row[0] is not None, row[0] or 0, reference_leaf_hash(row), row[0])
            for row in rows
            if row[1] == source
        )
        for source in sources
    ]
    subtrees = [
        reference_merkle_tree([leaf for _, _, leaf, _ in entries], arity)
        for entries in entries_by_source
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (doc_id, leaf, subroot, root, sha256_hex(*leaf_proof, *subroot_proof))
        for entries, (subroot, leaf_proofs), subroot_proof in zip(
            entries_by_source, subtrees, subroot_proofs
        )
        for (_, _, leaf, doc_id), leaf_proof in zip(entries, leaf_proofs)
    ]


def make_edge_case_rows():
    sizes = {
        None: 4,
        "": 1,
        "a": 2,
        "B": 3,
        "é": 9,
        "\uffff": 10,
        "😀": 28,
        "hot": 82,
        "x": 81,
        "y": 1,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    texts = [
        *EDGE_CASE_TEXTS,
        "-",
        generate_text(1, 50_000),
        *map(str, range(len(sources))),
    ]
    rows = [
        (i * 37 % 1000 - 5, source, "en", i, texts[i])
        for i, source in enumerate(sources)
    ]
    return rows + [
        (None, "z", None, None, None),
        (7, "z", "", 0, ""),
        *[(7, "z", "en", 1, "same")] * 3,
    ]


@pytest.mark.parametrize(
    "shape", [MerkleTreeShape(), MerkleTreeShape(arity=2, block_levels=3)]
)
def test_manifest_matches_reference_and_all_proofs_verify(spark, shape):
    rows = make_edge_case_rows()
    conflicting_cols = {
        name: F.lit(name)
        for name in ("tree", "node", "rank", "leaf", "root", "path", "value", "digest")
    }
    docs_df = (
        create_lookup_table(spark, rows, SCHEMA)
        .withColumns(conflicting_cols)
        .repartition(3)
    )
    manifest_df = build_manifest(docs_df, carried=["rank"], shape=shape).checkpoint()
    actual = manifest_df.select(*COLUMNS, proof_digest(F.col("proof"))).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_manifest(rows, shape.arity))
    checks_df = manifest_df.select(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.col("root"),
        "carried.rank",
    )
    assert set(checks_df.collect()) == {(True, "rank")}
    assert sorted(
        row.position for row in manifest_df.filter("source = 'hot'").collect()
    ) == list(range(82))


def test_build_manifest_handles_single_row_and_empty_input(spark):
    row = (1, "a", "en", 1, "x")
    [actual] = build_manifest(create_lookup_table(spark, [row], SCHEMA)).collect()
    assert (actual.proof, actual.subroot, actual.root) == (
        [],
        reference_leaf_hash(row),
        reference_leaf_hash(row),
    )
    assert build_manifest(create_lookup_table(spark, [], SCHEMA)).isEmpty()


def test_stored_manifest_detects_each_kind_of_tampering(spark, tmp_path):
    rows = [(doc_id, "a", "en", 1, "x") for doc_id in range(6)]
    build_manifest(create_lookup_table(spark, rows, SCHEMA)).write.parquet(
        f"{tmp_path}/manifest"
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    root = manifest_df.first().root

    # Simulate tampering: one modified, one deleted and one duplicated row, plus a manifest entry with a truncated proof.
    tampered_df = create_lookup_table(
        spark,
        [rows[0], (1, "a", "en", 1, "y"), rows[3], rows[3], rows[4], rows[5]],
        SCHEMA,
    )
    tampered_proof = F.when(F.col("doc_id") == 4, F.slice("proof", 1, 1)).otherwise(
        F.col("proof")
    )
    audit_df = verify_documents(
        tampered_df, manifest_df.withColumn("proof", tampered_proof), root
    )
    assert sorted((row.doc_id, row.status) for row in audit_df.collect()) == [
        (0, "verified"),
        (1, "missing"),
        (1, "unlisted"),
        (2, "missing"),
        (3, "miscounted"),
        (4, "forged"),
        (5, "verified"),
    ]
