"""Build a Merkle manifest: a single root digest that commits to every row of a dataset.

Each row is a leaf, and each group of rows, such as a language, has its own tree. The roots of those trees, the
subroots, are the leaves of a top-level tree. A node is the SHA-256 of its children's concatenated hex digests. Only
built-in functions are used, and no aggregation collects more than one node's children.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.llm.positions import with_global_position
from matchform.llm.staging import stage
from matchform.operators.lookup import lookup_join

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Id of the top-level tree over the subroots. Group trees are numbered from 0.
TOP_TREE_ID = -1


@dataclass(frozen=True)
class Manifest:
    """The materialized tables of a manifest and its ``root`` digest, which is None for an empty dataset.

    ``leaves`` has one row per input row: ``doc_id``, the ``leaf`` digest, its global ``position``, its ``tree`` id,
    that tree's leaf count (``width``) and its index in the tree (``place``). ``nodes`` has the ``digest`` for each
    ``tree``, ``level`` and ``place``, with the leaves at level 0.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_trees: int
    arity: int
    fields: tuple[str, ...]


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return a row's SHA-256 digest. Fields are serialized unambiguously as ``byte_length:value``, or ``-`` if null."""
    values = (f"string({sql.quoted(name)})" for name in fields)
    serialized_fields = (
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return F.expr(f"sha2(concat({', '.join(serialized_fields)}), 256)")


def build_manifest(
    docs: DataFrame,
    group_by: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    arity: int = 8,
) -> Manifest:
    """Hash the ``fields`` of every row, then hash each ``arity`` consecutive nodes level by level up to the root.

    Leaves are sorted by ``doc_id`` within their group, and groups by the bytes of their name, with nulls first in
    both. The last node of a level may have fewer children, even just one, but a single-leaf tree uses that leaf as its
    root. Null and empty fields hash differently, and long fields are not truncated. Rows with the same id are ordered
    by digest, duplicate rows produce separate leaves, and other columns are ignored.
    """
    if arity < 2:
        raise ValueError("A node needs room for at least two children")
    group_key = F.expr(
        f"binary(coalesce(concat(':', string({sql.quoted(group_by)})), '')) AS `group`"
    )
    sorted_leaves = with_global_position(
        stage(docs.select(group_key, "doc_id", leaf_digest(fields).alias("leaf")))
    )
    group_ranges = sorted_leaves.groupBy("group").agg(
        F.min("position").alias("first"), F.count("*").alias("width")
    )
    trees = with_global_position(stage(group_ranges)).withColumnRenamed(
        "position", "tree"
    )
    n_trees, max_width = trees.selectExpr("count(*)", "coalesce(max(width), 0)").first()
    leaves_with_tree = lookup_join(sorted_leaves, trees, ["group"], "inner")
    leaves = stage(
        leaves_with_tree.selectExpr(
            "doc_id", "leaf", "position", "tree", "width", "position - first AS place"
        )
    )

    group_nodes = _build_tree_levels(
        leaves.selectExpr("tree", "width", "place", "leaf AS digest"), max_width, arity
    )
    subroots = group_nodes.filter("width = 1").selectExpr(
        f"{TOP_TREE_ID}L AS tree", f"{n_trees}L AS width", "tree AS place", "digest"
    )
    top_nodes = _build_tree_levels(stage(subroots), n_trees, arity)
    root = top_nodes.filter("width = 1").agg(F.min("digest")).first()[0]
    return Manifest(
        leaves,
        group_nodes.unionByName(top_nodes).drop("width"),
        root,
        n_trees,
        arity,
        tuple(fields),
    )


def _build_tree_levels(leaves: DataFrame, max_width: int, arity: int) -> DataFrame:
    """Build the trees bottom-up and return all nodes, each with its ``level`` and that level's ``width`` in its tree."""
    levels = [leaves.withColumn("level", F.lit(0))]
    while arity ** (len(levels) - 1) < max_width:
        children = (
            levels[-1]
            .filter("width > 1")
            .selectExpr(
                "tree",
                f"(width + {arity - 1}) DIV {arity} AS width",
                f"place DIV {arity} AS place",
                "level + 1 AS level",
                "struct(place, digest) AS child",
            )
        )
        digest = F.expr(
            "sha2(concat_ws('', sort_array(collect_list(child)).digest), 256) AS digest"
        )
        levels.append(
            stage(children.groupBy("tree", "width", "place", "level").agg(digest))
        )
    return reduce(DataFrame.unionByName, levels)
