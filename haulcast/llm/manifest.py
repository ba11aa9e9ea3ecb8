"""Build a Merkle manifest of a dataset: a root hash that commits to every row, and an inclusion proof for each row.

Each source has a tree whose leaves are its rows, ordered by id. The source roots are the leaves of a top-level
tree. A leaf's rank, written in base `arity`, gives its path. Leaves are partitioned into blocks of bounded size.
Each block is aggregated one rank digit at a time, nesting children inside their parent, until a single row holds
the block's whole subtree. Block digests are rolled up recursively in the same way. Each block then receives its own
path to the root and is exploded level by level to produce the proofs of its leaves.

All digests are lowercase hex SHA-256. A parent's digest is the hash of its children's concatenated hex digests.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.statistics import running_weights
from haulcast.llm.shared import checkpoint_and_clean_shuffle

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, from leaf to root, holding the concatenated digests of the left and right siblings.
PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class MerkleTreeShape:
    """Tree layout: each node has up to `arity` children, and each block spans `block_levels` levels."""

    arity: int = 3
    block_levels: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(f"no tree has the {self}")

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as `<UTF-8 byte length>:<text>`, or as `-` if it is null."""
    values = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _rank_leaves(leaves: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Assign each `node` a zero-based rank within its `tree`, using range partitioning.

    `leaves` must be checkpointed. Returns the ranked nodes and the size of the largest tree.
    """
    # The generated id is stable for checkpointed rows. As a tiebreaker, it spreads even identical rows across ranges.
    sort_key = F.struct(*order_by, F.monotonically_increasing_id())
    ranked = running_weights(
        leaves.select(
            "tree", "node", sort_key.alias("value"), F.lit(1).alias("weight")
        ),
        ["tree"],
    )
    max_tree_size = leaves.groupBy("tree").count().agg(F.max("count")).first()[0]
    return (
        ranked.select("tree", F.col("below").alias("rank"), "node"),
        max_tree_size or 0,
    )


def _aggregate_tree_blocks(nodes: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """Aggregate nodes into one row per `tree` and block, with the block index in `rank` and its subtree in `node`."""
    digits = [f"digit_{level}" for level in range(shape.block_levels)]
    digit_exprs = {
        name: F.expr(f"rank div {shape.arity**level}") % shape.arity
        for level, name in enumerate(digits)
    }
    level_df = nodes.withColumns(
        digit_exprs | {"rank": F.expr(f"rank div {shape.block_size}")}
    ).repartition("tree", "rank")
    while digits:
        digit, children = digits.pop(0), F.col("children")
        siblings = F.collect_list(F.struct(F.col(digit).alias("digit"), "node"))
        sorted_siblings = F.array_sort(
            siblings, lambda left, right: (left["digit"] - right["digit"]).cast("int")
        )["node"]
        # Sibling groups fill from the left, so if the first group has a single node, that node is the tree's root.
        is_root = (F.size(children) == 1) & (
            sum(map(F.col, digits), F.col("rank")) == 0
        )
        combined_digest = F.sha2(F.array_join(children["digest"], ""), 256)
        digest = F.when(is_root, children[0]["digest"]).otherwise(combined_digest)
        parent = F.struct(
            digest.alias("digest"), is_root.alias("is_finished"), children
        )
        # Rows are already partitioned by block, so these aggregations do not shuffle.
        grouped = level_df.groupBy("tree", "rank", *digits).agg(
            sorted_siblings.alias("children")
        )
        level_df = grouped.select("tree", "rank", *digits, parent.alias("node"))
    return level_df


def _explode_tree_blocks(
    blocks: DataFrame, paths: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """Attach each block's `path` to the root, then explode the block into its nodes, each with its own path."""
    digests = F.col("node.children.digest")
    path = F.col("path")

    def build_child_row(child: Column, index: Column) -> Column:
        before = F.slice(digests, 1, index)
        after = F.slice(digests, index + 2, shape.arity)
        step = F.struct(
            F.array_join(before, "").alias("before"),
            F.array_join(after, "").alias("after"),
        )
        proof = F.when(F.col("node.is_finished"), path["proof"]).otherwise(
            F.array_prepend(path["proof"], step)
        )
        rank = F.col("rank") * shape.arity + index
        return F.struct(
            rank.alias("rank"),
            child.alias("node"),
            path.withField("proof", proof).alias("path"),
        )

    level_df = (
        blocks.unionByName(
            paths.select("tree", "rank", "path"), allowMissingColumns=True
        )
        .groupBy("tree", "rank")
        .agg(
            F.any_value("node", True).alias("node"),
            F.any_value("path", True).alias("path"),
        )
    )
    for _ in range(shape.block_levels):
        level_df = level_df.select(
            "tree", F.inline(F.transform("node.children", build_child_row))
        )
    return level_df


def _add_proof_paths(
    nodes: DataFrame,
    max_tree_size: int,
    shape: MerkleTreeShape,
    add_root_paths: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a proof `path` to every ranked node. `add_root_paths` supplies the path for each tree's root."""
    blocks = checkpoint_and_clean_shuffle(_aggregate_tree_blocks(nodes, shape))
    block_roots = blocks.select("tree", "rank", F.struct("node.digest").alias("node"))
    n_blocks = math.ceil(max_tree_size / shape.block_size)
    paths = (
        _add_proof_paths(block_roots, n_blocks, shape, add_root_paths)
        if n_blocks > 1
        else add_root_paths(block_roots)
    )
    return _explode_tree_blocks(blocks, checkpoint_and_clean_shuffle(paths), shape)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    carried: Sequence[str] = (),
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Return one row per document: `doc_id`, `source`, `position` in the source, `leaf`, `proof`, `subroot` and `root`.

    The leaf digest covers `fields`. Columns listed in `carried` are passed through in a struct of that name and all
    others are dropped, so names cannot collide. Sources are ordered by their UTF-8 bytes. The last sibling group of
    a level is hashed even if it has one node, but a single-node tree uses that node as its root without rehashing.

    Rows with a null source form the first tree, and null ids sort first within a tree. Ties on id are broken by leaf
    digest, and each duplicate row gets its own leaf. Null and empty fields hash differently. Texts are hashed in
    full on the map side and are never shuffled. Empty input produces empty output.
    """
    passthrough_cols = [F.struct(*carried).alias("carried")] if carried else []
    leaf = F.struct(leaf_digest(fields).alias("digest"), "doc_id", *passthrough_cols)
    leaves = checkpoint_and_clean_shuffle(
        docs.select(F.struct("source").alias("tree"), leaf.alias("node"))
    )

    def add_root_path(roots: DataFrame) -> DataFrame:
        empty_proof = F.array().cast(PROOF_TYPE)
        return roots.withColumn(
            "path",
            F.struct(empty_proof.alias("proof"), F.col("node.digest").alias("root")),
        )

    def add_subroot_paths(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(
            F.lit(0).alias("tree"), F.struct("node.digest", "tree").alias("node")
        )
        with_paths = _add_proof_paths(
            *_rank_leaves(checkpoint_and_clean_shuffle(nodes), ["node.tree"]),
            shape,
            add_root_path,
        )
        path = F.col("path").withField("subroot", F.col("node.digest"))
        return with_paths.select(
            "node.tree", F.lit(0).cast("long").alias("rank"), path.alias("path")
        )

    return _add_proof_paths(
        *_rank_leaves(leaves, ["node.doc_id", "node.digest"]), shape, add_subroot_paths
    ).select(
        "node.doc_id",
        "tree.source",
        F.col("rank").alias("position"),
        F.col("node.digest").alias("leaf"),
        "path.proof",
        "path.subroot",
        "path.root",
        *(["node.carried"] if carried else []),
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Verify a copy of the dataset against a stored manifest and its published `root`.

    Returns one row per `doc_id` and `leaf` in either input, with the row counts in the dataset (`n_found`) and the
    manifest (`n_listed`). `status` is `verified`, `unlisted` (a changed or added row), `missing` (the original of a
    changed or removed row), `miscounted` (the counts differ), or `forged` (the manifest's own proof does not
    reproduce the root).
    """
    actual = docs.select(
        "doc_id", leaf_digest(fields).alias("leaf"), F.lit(1).alias("found")
    )
    is_valid_proof = compute_root_from_proof(F.col("leaf"), F.col("proof")).eqNullSafe(
        root
    )
    expected = manifest.select("doc_id", "leaf", is_valid_proof.alias("holds"))
    n_found = F.col("n_found")
    n_listed = F.col("n_listed")
    status = (
        F.when(n_listed == 0, "unlisted")
        .when(~F.col("holds"), "forged")
        .when(n_found == 0, "missing")
        .when(n_found != n_listed, "miscounted")
        .otherwise("verified")
    )
    return (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(
            F.count("found").alias("n_found"),
            F.count("holds").alias("n_listed"),
            F.bool_and("holds").alias("holds"),
        )
        .select("doc_id", "leaf", "n_found", "n_listed", status.alias("status"))
    )
