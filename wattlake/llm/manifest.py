"""A Merkle manifest: one digest that vouches for every row of a dataset.

Rows are leaves of a binary hash tree per group, in order of their id, and the
groups' roots are leaves of a last tree.  A parent keeps a copy of the hash
state before each of its two child slots.  To replace a child, hashing resumes
from the state before its slot and takes in the new digest and the siblings to
its right; siblings to its left are never read again.

Trees grow in bands of twelve levels, each task handling the up to 4,096 nodes
under one parent, so neither a large group nor the whole table passes through
one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm import hash_states as H
from wattlake.llm.tasks import extended, lookup_keys, saved, slices

BAND_LEVELS = 12

# One level of a proof: the parent's state before the row's slot and how many
# bytes it holds, and the sibling on the left or on the right, if there is one.
PROOF = "array<struct<state: binary, hashed: int, left: binary, right: binary>>"
_BINARY = pa.binary()
_STEP = pa.struct([("state", _BINARY), ("hashed", pa.int32()), ("left", _BINARY), ("right", _BINARY)])


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row, in hexadecimal: each value as its size in bytes, a
    colon and its text, or ``-`` where it is null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up, in hexadecimal."""
    siblings = F.transform(proof, lambda step: F.lower(F.hex(F.coalesce(step["left"], step["right"]))))
    return F.sha2(F.array_join(siblings, ""), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds the place ``at`` of each row within its group, and the group's ``size``."""
    placed = saved(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("place", F.monotonically_increasing_id())  # the task's number, then the row's within it
    )
    task = F.shiftright("place", 33)
    runs = placed.groupBy(task.alias("task"), F.col(group).alias("owner")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("owner")
    earlier = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # one row per task and group that meet
    runs = lookup_keys(runs.select("task", "owner", (earlier - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")))
    found = placed.join(runs, (task == F.col("task")) & F.col(group).eqNullSafe(F.col("owner")))
    return found.select(*rows.columns, (F.col("place") + F.col("shift")).alias("at"), "size")


def _grow(digests: np.ndarray, size: int, height: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The levels above some neighbouring nodes of a tree whose current level has
    ``size`` nodes, and the states after each parent's first child."""
    levels, states = [digests], []
    for _ in range(min(height, (size - 1).bit_length())):
        left, right = levels[-1][:, 0::2], levels[-1][:, 1::2]
        both = right.shape[1]
        states.append(H.absorb_digest(H.start(left.shape[1]), left))
        parents = H.finish(H.absorb_digest(states[-1][:, :both], right), 2 * H.BLOCK)
        levels.append(np.hstack((parents, H.finish(states[-1][:, both:], H.BLOCK))))
    return levels, states


def _in_order(nodes: pa.Table) -> tuple[pa.Table, np.ndarray]:
    nodes = nodes.sort_by("at").combine_chunks()
    return nodes, H.from_bytes(b"".join(nodes.column("digest").to_pylist()))


def _parent(height: int):
    """The node that a band of levels makes of its lowest nodes."""

    def make(nodes: pa.Table) -> pa.Table:
        nodes, digests = _in_order(nodes)
        size = nodes.column("size")[0].as_py()
        top = _grow(digests, size, height)[0][-1]
        return pa.table({
            "tree": nodes.column("tree").slice(0, 1),
            "at": pa.array([nodes.column("at")[0].as_py() >> height], pa.int64()),
            "size": pa.array([-(-size >> height)], pa.int64()),
            "digest": pa.array([H.to_bytes(top)[0].tobytes()], _BINARY),
        })

    return make


def _column(values: np.ndarray, known: np.ndarray) -> pa.Array:
    """Rows of 32 bytes, null where not ``known``."""
    fixed = pa.Array.from_buffers(pa.binary(32), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))])
    return pc.if_else(pa.array(known), fixed.cast(_BINARY), pa.scalar(None, _BINARY))


def _steps(levels: list[np.ndarray], states: list[np.ndarray]) -> pa.Array:
    """The proofs of the lowest nodes up to the band's top, one node after the other."""
    count, height = levels[0].shape[1], len(states)
    state, sibling = (np.zeros((count, height, 32), np.uint8) for _ in range(2))
    second, known = (np.zeros((count, height), bool) for _ in range(2))
    for k in range(height):
        at = np.arange(count) >> k
        second[:, k] = at & 1
        other = at ^ 1
        known[:, k] = other < levels[k].shape[1]
        sibling[:, k] = H.to_bytes(levels[k])[np.where(known[:, k], other, at)]
        state[:, k] = np.where(second[:, k, None], H.to_bytes(states[k])[at >> 1], H.to_bytes(H.start(1)))
    second, known, sibling = second.ravel(), known.ravel(), sibling.reshape(-1, 32)
    return pa.StructArray.from_arrays(
        [_column(state.reshape(-1, 32), np.ones(len(known), bool)), pa.array(second * np.int32(H.BLOCK), pa.int32()),
         _column(sibling, known & second), _column(sibling, known & ~second)],
        fields=list(_STEP),
    )


def _prove(height: int):
    """Proofs of the lowest nodes of a band, from the proof of its top."""

    def make(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, digests = _in_order(nodes)
        levels, states = _grow(digests, nodes.column("size")[0].as_py(), height)
        count, own_steps = len(nodes), len(states)
        rest = above.column("proof").combine_chunks().flatten().cast(_STEP)
        steps = pa.concat_arrays([_steps(levels, states), rest])
        own = np.arange(count * own_steps).reshape(count, own_steps)
        order = np.hstack((own, np.tile(count * own_steps + np.arange(len(rest)), (count, 1))))
        proof = pa.ListArray.from_arrays(
            pa.array(np.arange(count + 1) * order.shape[1], pa.int32()), steps.take(pa.array(order.ravel()))
        )
        once = pa.array(np.zeros(count, np.int64))
        return nodes.drop_columns(["size"]).append_column("proof", proof).append_column("subroot", above.column("subroot").take(once)).append_column(
            "root", above.column("root").take(once)
        )

    return make


def _bands(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes ``(tree, at, size, digest)`` at the foot of each band, up to one per tree."""
    kind = nodes.schema["tree"].dataType.simpleString()
    bands = [nodes]
    while True:
        low = bands[-1].select("tree", "at", "size", "digest")
        above = low.groupBy("tree", F.shiftright("at", height))
        bands.append(saved(above.applyInArrow(_parent(height), f"tree {kind}, at bigint, size bigint, digest binary")))
        if (bands[-1].agg(F.max("size")).first()[0] or 0) <= 1:
            return bands


def _descend(bands: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Proofs of the lowest band's nodes, from those of the trees' tops."""
    for nodes in reversed(bands[:-1]):
        schema = extended(nodes.drop("size"), f"proof {PROOF}, subroot binary, root binary")
        under = nodes.groupBy("tree", F.shiftright("at", height).alias("top"))
        above = under.cogroup(above.groupBy("tree", F.col("at").alias("top"))).applyInArrow(_prove(height), schema)
    return above


def _values(digests: pa.Array) -> np.ndarray:
    """Binary values of 32 bytes as rows; a null one has any content."""
    fixed = digests.cast(pa.binary(32))
    return np.frombuffer(fixed.buffers()[1], np.uint8).reshape(-1, 32)[fixed.offset:fixed.offset + len(fixed)]


def _fold(digests: np.ndarray, proofs: pa.ListArray) -> np.ndarray:
    """The roots that follow from the rows' digests and their proofs."""
    steps, sizes = proofs.flatten(), proofs.value_lengths().to_numpy()
    first = np.cumsum(sizes) - sizes
    states, rights = H.from_bytes(_values(steps.field("state"))), H.from_bytes(_values(steps.field("right")))
    hashed, more = steps.field("hashed").to_numpy() + H.BLOCK, steps.field("right").is_valid().to_numpy(zero_copy_only=False)
    for k in range(sizes.max(initial=0)):
        rows = np.flatnonzero(sizes > k)
        at = first[rows] + k
        state = H.absorb_digest(states[:, at], digests[:, rows])
        state[:, more[at]] = H.absorb_digest(state[:, more[at]], rights[:, at[more[at]]])
        digests[:, rows] = H.finish(state, hashed[at] + H.BLOCK * more[at])
    return digests


def fold_proofs(rows: DataFrame, digest_column: str, proof_column: str = "proof") -> DataFrame:
    """``rows`` with ``folded_root``: the root that the manifest would have if each
    row alone had the digest, in hexadecimal, that ``digest_column`` holds.  It
    equals the manifest's root only where the digest is the one that was hashed."""

    def run(batches):
        for batch in slices(batches):
            digests = H.from_bytes(bytes.fromhex("".join(batch.column(digest_column).to_pylist())))
            roots = H.to_bytes(_fold(digests, batch.column(proof_column)))
            yield batch.append_column("folded_root", pa.array([r.tobytes().hex() for r in roots], pa.string()))

    return rows.mapInArrow(run, extended(rows, "folded_root string"))


def build_manifest(rows: DataFrame, group_column: str = "lang", id_column: str = "doc_id", digest_column: str = "digest",
                   band_levels: int = BAND_LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and the ``proof`` of each row.

    ``digest_column`` holds the row's own digest, in hexadecimal, as
    ``row_digest`` gives it.  Within a group, leaves ascend by id; rows that
    share an id are ordered by their digests.  Two neighbouring nodes make a
    parent, and a last one without a neighbour makes one alone, until one is
    left, the ``subroot``.  The groups' subroots, in the order of the groups'
    names, make ``root`` in the same way.  A null group or id is a value that
    comes before all others.  All other columns are passed on; an empty table
    gives no rows.  The result holds digests as binary values, but for
    ``digest_column``.
    """
    leaves = rows.select(
        F.col(group_column).alias("tree"), F.col(id_column).alias("id"), F.unhex(digest_column).alias("digest"),
        F.struct(*(c for c in rows.columns if c != digest_column)).alias("row"),
    )
    bands = _bands(_numbered(leaves, "tree", ["id", "digest"]), band_levels)
    trees = bands[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest")
    tops = _bands(_numbered(trees, "tree", ["group"]), band_levels)
    whole = tops[-1].select("tree", "at", "digest", F.lit(None).cast("binary").alias("subroot"), F.col("digest").alias("root"))
    groups = _descend(tops, whole.withColumn("proof", F.array().cast(PROOF)), band_levels)
    above = groups.select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("at"), "proof", F.col("digest").alias("subroot"), "root"
    )
    proved = _descend(bands, saved(above), band_levels)
    return proved.select("row.*", F.lower(F.hex("digest")).alias(digest_column), "subroot", "root", "proof")
