"""In-memory reference implementation of the Merkle manifest, with one proof path per row."""

from hashlib import sha256
from itertools import groupby

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def hash_parts(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return hash_parts(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def fold(node, path):
    for left, right in path:
        node = hash_parts(left, node, right)
    return node


def build_merkle_tree(nodes, arity):
    """Return the root hash and each leaf's proof path: its left and right sibling hashes at every level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for path, pos in zip(paths, positions):
            siblings, offset = sibling_groups[pos // arity], pos % arity
            path.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [hash_parts(*siblings) for siblings in sibling_groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], paths


def reference_manifest(rows, arity=8):
    """Return the root hash and a (row, subtree root, proof path) tuple for each row, in manifest order."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            hash_leaf(r),
        ),
    )
    groups = [
        list(group_rows) for _, group_rows in groupby(rows, key=lambda row: row[2])
    ]
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in group_rows], arity)
        for group_rows in groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in subtrees], arity)
    return root, [
        (row, subroot, path + subroot_path)
        for group_rows, (subroot, paths), subroot_path in zip(
            groups, subtrees, subroot_paths
        )
        for row, path in zip(group_rows, paths)
    ]
