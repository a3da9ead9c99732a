"""A Merkle manifest of a dataset: one digest that fixes every record.

Records are the leaves of a tree for each group (a source, say); the groups'
roots are the leaves of one more tree, whose root stands for the dataset. Up to
16 neighbouring nodes share a parent. With the siblings on its way to the root,
any record can be checked without the rest of the data.

Trees are stored as aligned subtrees of 4,096 leaves, one row each, whose roots
are the leaves of the subtrees above them. Inside a row the nodes lie in van
Emde Boas order: a subtree is split at half its height into a top and its bottom
trees, which follow one another and are split in turn. A way from a leaf to the
root so stays within few stretches of memory, whatever the size of a cache line.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelhouse.operators.components import materialize
from reelhouse.operators.running import totals_before

FANOUT = 16
HEIGHT = 3  # steps from a stored subtree's leaves to its root
LEAVES = FANOUT**HEIGHT
DIGEST = 64  # a digest is hexadecimal text


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record: each value as its number of UTF-8 bytes, a colon and
    the value; '-' for null. No two different records read the same."""
    fields = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def tree_size(height: int) -> int:
    """Nodes of a full tree."""
    return (FANOUT ** (height + 1) - 1) // (FANOUT - 1)


def address(height: int, depth: int, node: np.ndarray) -> np.ndarray:
    """Places, in van Emde Boas order, of nodes ``depth`` steps under the root of
    a tree; ``node`` counts from the left within that depth."""
    at = np.zeros_like(node)
    while height:
        top = (height - 1) // 2  # the height of the upper half
        if depth <= top:
            height = top
            continue
        height, depth = height - top - 1, depth - top - 1
        tree, node = np.divmod(node, FANOUT**depth)
        at = at + tree_size(top) + tree * tree_size(height)
    return at


def _widths(leaves: int, height: int) -> list[int]:
    """Nodes at each depth, from the root's."""
    widths = [leaves]
    for _ in range(height):
        widths.append(-(-widths[-1] // FANOUT))
    return widths[::-1]


def store_subtree(leaves: bytes, height: int) -> bytes:
    """All nodes over the given leaf digests, in van Emde Boas order, without
    the places after the last node."""
    widths = _widths(len(leaves) // DIGEST, height)
    places = [address(height, depth, np.arange(width)) for depth, width in enumerate(widths)]
    nodes = np.zeros((max(int(p[-1]) for p in places) + 1, DIGEST), dtype=np.uint8)
    level, run = leaves, DIGEST * FANOUT
    for depth in range(height, -1, -1):
        nodes[places[depth]] = np.frombuffer(level, dtype=np.uint8).reshape(-1, DIGEST)
        level = b"".join([sha256(level[k : k + run]).hexdigest().encode() for k in range(0, len(level), run)])
    return nodes.tobytes()


def leaf_paths(stored: bytes, leaves: int, height: int, above: bytes = b"") -> tuple[list[bytes], list[bytes]]:
    """Every leaf's digest and its way to the root: for each step the siblings'
    digests, with a dot where the node itself belongs, and a comma after them.
    ``above`` is the way from this subtree's root."""
    nodes = np.frombuffer(stored, dtype=np.uint8).reshape(-1, DIGEST)
    paths, level = [above], nodes[0].tobytes()
    for depth, width in enumerate(_widths(leaves, height)):
        if not depth:
            continue
        level = nodes[address(height, depth, np.arange(width))].tobytes()
        below = []
        for node in range(width):
            first = node // FANOUT * FANOUT
            run, at = level[first * DIGEST : (first + FANOUT) * DIGEST], (node - first) * DIGEST
            below.append(b"%b.%b,%b" % (run[:at], run[at + DIGEST :], paths[node // FANOUT]))
        paths = below
    return [level[k : k + DIGEST] for k in range(0, len(level), DIGEST)], paths


def fold(digest: bytes, path: bytes) -> bytes:
    """The root that follows from a leaf's digest and its way to the root."""
    for step in path.split(b",")[:-1]:
        digest = sha256(step.replace(b".", digest)).hexdigest().encode()
    return digest


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Stored subtrees of nodes (tree, place in it, size of the tree, digest,
    id, received): one row per 4,096 neighbours."""
    of_id = nodes.schema["id"].dataType
    schema = T.StructType([
        *(T.StructField(n, t) for n, t in {"tree": nodes.schema["tree"].dataType, "block": T.LongType(), "blocks": T.LongType(), "height": T.IntegerType()}.items()),
        T.StructField("nodes", T.BinaryType()), T.StructField("ids", T.ArrayType(of_id)), T.StructField("received", T.ArrayType(T.StringType())),
    ])

    def store(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").combine_chunks()
        size, block = rows["size"][0].as_py(), rows["place"][0].as_py() // LEAVES
        # A tree that fits in one subtree is only as high as it has to be.
        height = HEIGHT if size > LEAVES else next(h for h in range(HEIGHT + 1) if FANOUT**h >= size)
        stored = store_subtree("".join(rows["digest"].to_pylist()).encode(), height)
        values = [rows["tree"][:1], [block], [-(-size // LEAVES)], [height], [stored], [rows["id"].to_pylist()], [rows["received"].to_pylist()]]
        types = [rows.schema.field("tree").type, pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(rows.schema.field("id").type), pa.list_(pa.string())]
        arrays = [pa.array(v.to_pylist() if isinstance(v, pa.ChunkedArray) else v, t) for v, t in zip(values, types, strict=True)]
        return pa.Table.from_arrays(arrays, names=schema.names)

    return materialize(nodes.groupBy("tree", F.expr(f"place div {LEAVES}").alias("block")).applyInArrow(store, schema))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Subtrees over the nodes, over the roots of these, and so on, until every
    tree has one root. Each level has a 4,096th of the rows of the one below."""
    levels = [_subtrees(nodes)]
    while (levels[-1].agg(F.max("blocks")).first()[0] or 0) > 1:
        levels.append(_subtrees(_roots(levels[-1], F.lit(None).cast("long"))))
    return levels


def _roots(subtrees: DataFrame, ids: Column) -> DataFrame:
    root = F.substring("nodes", 1, DIGEST).cast("string")
    return subtrees.select("tree", F.col("block").alias("place"), F.col("blocks").alias("size"), root.alias("digest"), ids.alias("id"), F.lit(None).cast("string").alias("received"))


def _ways(subtrees: DataFrame, above: DataFrame | None, groups: bool) -> DataFrame:
    """For each leaf of the subtrees, the row that the subtree under it needs:
    tree, block, way to the root, its group's root and the dataset's."""
    tree = subtrees.schema["ids"].dataType.elementType if groups else subtrees.schema["tree"].dataType
    schema = T.StructType([T.StructField("tree", tree), T.StructField("block", T.LongType()), *(T.StructField(n, T.StringType()) for n in ("path", "subroot", "root"))])

    def leaves(block: dict, top: dict) -> dict:
        digests, paths = leaf_paths(block["nodes"], len(block["ids"]), block["height"], (top["path"] or "").encode())
        n, first = len(paths), block["block"] * LEAVES
        root = top["root"] or block["nodes"][:DIGEST].decode()
        return {
            "tree": block["ids"] if groups else [block["tree"]] * n, "block": [0] * n if groups else list(range(first, first + n)),
            "path": [p.decode() for p in paths], "subroot": [d.decode() for d in digests] if groups else [top["subroot"]] * n, "root": [root] * n,
        }

    return _descend(subtrees, above, leaves, schema)


def _descend(subtrees: DataFrame, above: DataFrame | None, leaves, schema: T.StructType) -> DataFrame:
    """Meet every stored subtree with the way above its root and hand both to
    ``leaves``, which gives columns. Without ``above`` they are whole trees."""
    if above is None:
        above = subtrees.select("tree", "block", *(F.lit(None).cast("string").alias(n) for n in ("path", "subroot", "root")))
    arrow = to_arrow_schema(schema)

    def meet(blocks: pa.Table, tops: pa.Table) -> pa.Table:
        return pa.table(leaves(blocks.to_pylist()[0], tops.to_pylist()[0]), schema=arrow)

    return subtrees.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(meet, schema)


def prove_records(records: DataFrame, id_column: str = "doc_id", group_column: str = "source", digest_column: str = "leaf", received_column: str = "received") -> DataFrame:
    """Build the manifest over ``digest_column`` and check each record's
    ``received_column``, the digest of the copy at hand, against its root.

    Returns for each row the id, leaf, subroot (its group's root), root,
    proof_sha256 (digest of all siblings on the way up), folded_root (what the
    received digest leads to) and verified (whether that is the root). Leaves
    ascend by id within a group, groups by name, null first in both; rows with
    one id are ordered by digest. A received digest of null is not verified. Other
    columns are ignored; no rows give none.
    """
    rows = records.select(F.col(group_column).alias("tree"), F.col(id_column).alias("id"), F.col(digest_column).alias("digest"), F.col(received_column).alias("received"))

    def placed(rows: DataFrame, group: Sequence[str], *order: str) -> DataFrame:
        found = totals_before(rows, group, [F.col(c).asc() for c in order], {"place": F.lit(1).cast("long")})
        return found.withColumnRenamed("place_total", "size")

    records_up = _levels(placed(rows, ["tree"], "id", "digest", "received"))
    groups = _roots(records_up[-1], F.col("tree")).drop("place", "size", "tree")
    groups_up = _levels(placed(groups, [], "id").withColumn("tree", F.lit("")))
    above = None
    for level in reversed(groups_up):
        above = _ways(level, above, groups=level is groups_up[0])
    for level in reversed(records_up[1:]):
        above = _ways(level, above, groups=False)

    def checked(block: dict, top: dict) -> dict:
        digests, paths = leaf_paths(block["nodes"], len(block["ids"]), block["height"], (top["path"] or "").encode())
        folded = [fold(r.encode(), p).decode() if r is not None else None for r, p in zip(block["received"], paths, strict=True)]
        n = len(paths)
        return {
            id_column: block["ids"], "leaf": [d.decode() for d in digests], "subroot": [top["subroot"]] * n, "root": [top["root"]] * n,
            "proof_sha256": [sha256(p.translate(None, b".,")).hexdigest() for p in paths], "folded_root": folded, "verified": [f == top["root"] for f in folded],
        }

    text = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
    schema = T.StructType([T.StructField(id_column, rows.schema["id"].dataType), *(T.StructField(n, T.StringType()) for n in text), T.StructField("verified", T.BooleanType())])
    return _descend(records_up[0], above, checked, schema)
