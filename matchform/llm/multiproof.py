"""Batched Merkle inclusion proofs for manifest leaves, using the Octopus method (Aumasson and Endignoux 2018).

Adjacent leaves share most of their authentication paths and are often siblings. Each partition of leaves therefore
requests only the nodes it cannot compute, fetches them in a single join, hashes the shared internal nodes once, and
builds every proof locally. The large per-leaf proofs are never shuffled.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.llm.documents import get_unused_column_name
from matchform.llm.manifest import TOP_TREE_ID, Manifest, leaf_digest
from matchform.llm.staging import stage
from matchform.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LEAVES_PER_PARTITION = 512

NODE_KEY_COLUMNS = ["tree", "level", "place"]

# A node's left and right sibling digests, each side concatenated into one string.
ProofStep = tuple[str, str]
PROOF_ARROW_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def generate_proofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    leaves_per_partition: int = LEAVES_PER_PARTITION,
) -> DataFrame:
    """Add ``subroot`` and ``proof`` to the given rows of ``manifest.leaves`` (default: all), preserving extra columns.

    A proof has one step per level from leaf to root, holding the ``left`` and ``right`` siblings. It is empty for a
    single-row dataset. The input is scanned twice. ``leaves_per_partition`` does not affect the result.
    """
    leaves = (manifest.leaves if leaves is None else leaves).drop("subroot", "proof")
    n_trees = manifest.n_trees
    arity = manifest.arity
    partition_col = get_unused_column_name(leaves)

    def build_node_requests(partition: pa.Table) -> pa.Table:
        trees = _group_leaves_by_tree(partition, "place")
        trees[TOP_TREE_ID, n_trees] = {tree for tree, _ in trees}
        node_keys = [
            (tree, *node)
            for (tree, width), leaf_indices in trees.items()
            for node in find_multiproof_nodes(leaf_indices, width, arity)
        ]
        columns = {
            name: pa.array([key[i] for key in node_keys], pa.int64())
            for i, name in enumerate(NODE_KEY_COLUMNS)
        }
        return pa.table(
            {"asker": pa.repeat(partition[partition_col][0], len(node_keys)), **columns}
        )

    def build_proofs(partition: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes_by_tree = defaultdict(dict)
        for tree, level, index, digest in _iter_rows(
            nodes, *NODE_KEY_COLUMNS, "digest"
        ):
            nodes_by_tree[tree][level, index] = digest
        subroots, paths = {}, {}
        for (tree, width), leaf_digests in _group_leaves_by_tree(
            partition, "leaf"
        ).items():
            subroots[tree], paths[tree] = compute_root_and_paths(
                leaf_digests, width, arity, nodes_by_tree[tree]
            )
        _, top_paths = compute_root_and_paths(
            subroots, n_trees, arity, nodes_by_tree[TOP_TREE_ID]
        )
        proofs = pa.array(
            [
                paths[tree][index] + top_paths[tree]
                for tree, index in _iter_rows(partition, "tree", "place")
            ],
            PROOF_ARROW_TYPE,
        )
        leaf_subroots = pa.array(
            [subroots[tree] for tree in partition["tree"].to_pylist()]
        )
        return (
            partition.drop_columns(partition_col)
            .append_column("subroot", leaf_subroots)
            .append_column("proof", proofs)
        )

    partitioned = leaves.withColumn(
        partition_col, F.expr(f"position DIV {leaves_per_partition}")
    )
    grouped_leaves = partitioned.select(
        partition_col, "tree", "width", "place"
    ).groupBy(partition_col)
    node_requests = stage(
        grouped_leaves.applyInArrow(
            build_node_requests, "asker long, tree long, level long, place long"
        )
    )
    fetched_nodes = node_requests.join(manifest.nodes, NODE_KEY_COLUMNS)
    proof_schema = StructType.fromDDL(
        "subroot string, proof array<struct<left: string, right: string>>"
    )
    output_schema = StructType([*leaves.schema.toNullable(), *proof_schema])
    return (
        partitioned.groupBy(partition_col)
        .cogroup(fetched_nodes.groupBy("asker"))
        .applyInArrow(build_proofs, output_schema)
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof. This is the only computation a verifier needs."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify ``docs`` against the manifest, returning each leaf with its proof, ``folded_root`` and ``verified``.

    ``folded_root`` is the root recomputed from the row with the leaf's ``doc_id``, or null if there is no such row.
    If several rows match, an unmodified one is preferred, then the one with the smallest digest. Rows that are not
    in the manifest are not reported.
    """
    digests = stage(
        docs.select(
            F.struct("doc_id").alias("id"), leaf_digest(manifest.fields).alias("found")
        ).distinct()
    )
    fallback_digests = stage(
        digests.groupBy("id").agg(F.min("found").alias("stand_in"))
    )
    matched = manifest.leaves.join(
        digests.select("found"), F.expr("leaf = found"), "left"
    )
    matched = matched.withColumn("id", F.struct("doc_id")).join(
        fallback_digests, "id", "left"
    )
    leaves_to_verify = stage(
        matched.select(
            *manifest.leaves.columns, F.coalesce("found", "stand_in").alias("presented")
        )
    )
    expected_root = F.lit(manifest.root).cast("string")
    computed_root = compute_root_from_proof(F.col("presented"), F.col("proof"))
    proofs = generate_proofs(manifest, leaves_to_verify).select(
        "doc_id",
        "leaf",
        "subroot",
        "proof",
        expected_root.alias("root"),
        computed_root.alias("folded_root"),
    )
    return proofs.withColumn("verified", F.expr("folded_root <=> root"))


def find_multiproof_nodes(
    leaf_indices: Collection[int], width: int, arity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(level, index)`` for the minimal set of nodes needed to compute the root from the given leaves."""
    for level, path_indices, sibling_groups in _iter_sibling_groups(
        leaf_indices, width, arity
    ):
        yield from (
            (level, index)
            for children in sibling_groups.values()
            for index in children
            if index not in path_indices
        )


def compute_root_and_paths(
    leaf_digests: Mapping[int, str],
    width: int,
    arity: int,
    proof_nodes: Mapping[tuple[int, int], str],
) -> tuple[str, dict[int, list[ProofStep]]]:
    """Return the tree's root and the authentication path of each given leaf, hashing each node at most once.

    ``proof_nodes`` holds the digests of the nodes listed by ``find_multiproof_nodes``.
    """
    digests, steps_by_level = leaf_digests, []
    for level, _, sibling_groups in _iter_sibling_groups(leaf_digests, width, arity):
        parent_digests, level_steps = {}, {}
        for parent, children in sibling_groups.items():
            child_digests = [
                digests.get(index) or proof_nodes[level, index] for index in children
            ]
            parent_digests[parent] = sha256("".join(child_digests).encode()).hexdigest()
            path_children = (
                (offset, index)
                for offset, index in enumerate(children)
                if index in digests
            )
            level_steps |= {
                index: (
                    "".join(child_digests[:offset]),
                    "".join(child_digests[offset + 1 :]),
                )
                for offset, index in path_children
            }
        digests = parent_digests
        steps_by_level.append(level_steps)
    return digests[0], {
        leaf: [
            steps[leaf // arity**level] for level, steps in enumerate(steps_by_level)
        ]
        for leaf in leaf_digests
    }


def _iter_sibling_groups(
    indices: Collection[int], width: int, arity: int
) -> Iterator[tuple[int, Collection[int], dict]]:
    """Yield each level below the root, its path node indices, and a mapping from their parents to all children."""
    level = 0
    while width > 1:
        parents = {index // arity for index in indices}
        yield level, indices, {
            parent: range(arity * parent, min(arity * (parent + 1), width))
            for parent in parents
        }
        level, indices, width = level + 1, parents, -(-width // arity)


def _group_leaves_by_tree(
    leaves: pa.Table, value_col: str
) -> dict[tuple[int, int], Collection[int]]:
    """Group leaves by ``(tree, width)``, mapping each leaf index to its value in ``value_col``."""
    trees = defaultdict(dict)
    for tree, width, index, value in _iter_rows(
        leaves, "tree", "width", "place", value_col
    ):
        trees[tree, width][index] = value
    return trees


def _iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))
