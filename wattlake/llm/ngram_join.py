"""Documents whose word shingles overlap: an exact set-similarity join.

Signatures follow the PartEnum scheme.  Two sets of sizes s and t with a
Jaccard similarity of at least g differ in at most (s + t)(1 - g)/(1 + g)
elements.  The shingle domain is therefore cut into more partitions than that
number, so similar sets agree on whole partitions, and the hash of a set's
content in one partition is a signature that similar sets share.  Subsets of
one partition need the fewest signatures.  A small set differs less from its
partners than the largest of its band, so it signs the first partitions only.

Unlike sets share signatures too.  Before such a pair becomes a row, bitmaps of
the two sets give a lower bound of their difference, which rules most out.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.tasks import lookup_keys, saved, signed, slices
from wattlake.llm.words import SHINGLE_WORDS, common, mix, set_key, shingle_set

PERCENT = 80
# Partitions beyond the greatest difference, as a share of it.  Each spare
# partition is one more that similar sets must share.
SPARE = 0.15
# A signature that more sets share than this is left out wherever a set has
# enough others to meet every similar set.
COMMON_SETS = 32
# Words of 64 bits in the bitmap of a set.
BITMAP_WORDS = 8


@lru_cache(maxsize=None)
def _size_bands(percent: int, longest: int) -> tuple[int, ...]:
    """The greatest size of each band, each about 1/g^2 times the one before."""
    tops = [1]
    while tops[-1] < longest:
        tops.append(max(tops[-1] + 1, tops[-1] * 10000 // percent**2))
    return tuple(tops)


def _apart(size: int, other: int, percent: int) -> int:
    """In how many elements similar sets of two sizes differ at most."""
    return (size + other) * (100 - percent) // (100 + percent)


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int, np.ndarray]]:
    """``(band, needed, hashes)`` for each size band that a set takes part in.

    A band joins the sets whose smaller side lies in it, so a set takes part
    in its own band and in those of its smallest possible partners.  ``needed``
    is how many signatures a similar set shares with this one at least.
    """
    size = len(shingles)
    if not size:
        return []
    tops = np.array(_size_bands(percent, 1 << max(10, size.bit_length() + 1)))
    first = int(np.searchsorted(tops, -(-size * percent // 100)))
    last = int(np.searchsorted(tops, size))
    found = []
    for band in range(first, last + 1):
        top = int(tops[band])
        most = _apart(top, top * 100 // percent, percent)
        # how far this set is from a similar one: a larger one, or one at the top of a lower band
        apart = _apart(size, size * 100 // percent if band == last else top, percent)
        if not apart:
            continue  # only equal sets are similar here, and those share a key
        spare = 1 + int(SPARE * most)
        parts = most + 1 + spare
        part = (shingles % np.uint64(parts)).astype(np.int64)
        sums = np.full(parts, band, np.uint64)
        np.add.at(sums, part, mix(shingles + np.uint64(band)))
        sums = mix(sums + np.arange(parts, dtype=np.uint64))
        filled = np.flatnonzero(np.bincount(part, minlength=parts))
        if len(filled) > apart:
            # of two similar sets, the one that signs fewer partitions agrees with the other on all but ``apart``
            filled = filled[:apart + spare]
            found.append((band, len(filled) - apart, sums[filled]))
        else:
            found.append((band, 1, sums))  # agreeing on an empty partition counts too
    return found


def _signature_rows(percent: int, width: int):
    schema = pa.schema([("signature", pa.int64()), ("set_key", pa.int64()), ("band", pa.int32()), ("needed", pa.int32())])

    def run(batches):
        seen = set()
        for batch in slices(batches):
            columns = [[], [], [], []]
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), width)
                key = set_key(shingles)
                if key in seen:
                    continue
                seen.add(key)
                for band, needed, hashes in signatures(shingles, percent):
                    for column, value in zip(columns, (signed(hashes), key, band, needed)):
                        column.append(np.broadcast_to(value, len(hashes)))
            if columns[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), f.type) for c, f in zip(columns, schema)], schema=schema
                )

    return run


def _shared_rows(batches):
    """The rows of a whole partition whose signature several sets have, and how many."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    signature, key = (table.column(i).to_numpy() for i in range(2))
    order = np.lexsort((key, signature))
    signature, key = signature[order], key[order]
    new = np.concatenate(([True], (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])))
    order, signature = order[new], signature[new]
    starts = np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(signature)])))
    sets = np.repeat(sizes, sizes)
    kept = table.take(pa.array(order[sets > 1])).append_column("sets", pa.array(sets[sets > 1], pa.int64()))
    yield from kept.to_batches(max_chunksize=65536)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit.

    Two bitmaps differ in at most as many bits as the sets in elements.
    """
    bits = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int):
    """Whether the bitmaps of sets ``left`` and ``right`` leave it possible that they are similar."""
    apart = sum(F.bit_count(F.col("left.bitmap")[k].bitwiseXOR(F.col("right.bitmap")[k])) for k in range(BITMAP_WORDS))
    return apart * (100 + percent) <= (F.col("left.n_shingles") + F.col("right.n_shingles")) * (100 - percent)


def _described(width: int):
    def run(batches):
        for batch in slices(batches):
            sets = [shingle_set(text.as_py(), width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_key, sets), pa.int64()),
                    pa.array([bitmap(s) for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "set_key", "bitmap"],
            )

    return run


def _keyed_texts(width: int):
    """Texts with the key of their set, compressed better than a shuffle does it."""

    def run(batches):
        pack = zstandard.ZstdCompressor().compress
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(0).to_pylist()]
            keys = [set_key(shingle_set(text, width)) for text in texts]
            packed = [pack(text.encode("utf-8", "surrogatepass")) for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(packed, pa.binary())], ["set_key", "text"])

    return run


def _similar_only(percent: int, width: int):
    def run(batches):
        # pairs of one set often follow each other
        unpack = zstandard.ZstdDecompressor().decompress
        shingles = lru_cache(maxsize=2)(lambda text: shingle_set(unpack(text).decode("utf-8", "surrogatepass"), width))
        for batch in slices(batches):
            keep = []
            for left, right in zip(batch.column("left_text"), batch.column("right_text")):
                a, b = shingles(left.as_py()), shingles(right.as_py())
                both = common(a, b)
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs of set keys ``(a, b)`` whose sets are similar, compared exactly.

    A text of each set travels instead of its hashes, which do not compress.
    """
    pairs = saved(pairs)
    keys = lookup_keys(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct())
    keyed = texts.toDF("text").mapInArrow(_keyed_texts(width), "set_key bigint, text binary").join(keys, "set_key", "left_semi")
    keyed = saved(keyed.groupBy("set_key").agg(F.first("text").alias("text")))
    joined = pairs.join(keyed.toDF("a", "left_text"), "a").join(keyed.toDF("b", "right_text"), "b")
    return saved(joined.mapInArrow(_similar_only(percent, width), "a bigint, b bigint"))


def similar_sets(texts: DataFrame, sets: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(set_key, group)`` for every shingle set that links to another one.

    ``texts`` has one text column, and ``sets`` the key, size and bitmap of
    each set in it.  First each set is compared with the set
    that shares most signatures within its neighbourhood, which gathers groups
    of near copies; then all remaining pairs between different groups are.
    """
    row = "signature bigint, set_key bigint, band int, needed int"
    rows = texts.mapInArrow(_signature_rows(percent, width), row).repartition("signature")
    shared = rows.mapInArrow(_shared_rows, row + ", sets bigint")
    # a set may skip common signatures while fewer of them than it needs are common;
    # a window holds the signatures of one set only
    own = Window.partitionBy("set_key", "band")
    shared = shared.withColumn("common", F.count_if(F.col("sets") > COMMON_SETS).over(own)).withColumn("weight", F.sum("sets").over(own))
    shared = saved(
        shared.where((F.col("sets") <= COMMON_SETS) | (F.col("common") >= F.col("needed"))).select("signature", "set_key", "weight")
    )
    centres = shared.groupBy("signature").agg(F.max_by("set_key", F.struct("weight", "set_key")).alias("centre"))
    spokes = shared.join(centres, "signature").where("set_key <> centre")
    spokes = spokes.select(F.least("set_key", "centre").alias("a"), F.greatest("set_key", "centre").alias("b")).distinct()
    # whole texts travel only for the pairs that their bitmaps allow
    left, right = (sets.select(F.col("set_key").alias(key), F.struct("n_shingles", "bitmap").alias(side)) for key, side in (("a", "left"), ("b", "right")))
    spokes = saved(spokes.join(left, "a").join(right, "b").where(_may_be_similar(percent)).select("a", "b"))
    links = _verified(spokes, texts, percent, width)
    groups = saved(connected_components(links))

    placed = shared.join(groups.toDF("set_key", "group"), "set_key", "left").withColumn(
        "group", F.coalesce("group", "set_key")
    )
    mixed = placed.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    placed = placed.join(mixed, "signature", "left_semi").select("signature", "set_key", "group")
    placed = saved(placed.join(sets, "set_key"))
    rest = placed.alias("left").join(placed.alias("right"), "signature").where(
        (F.col("left.set_key") < F.col("right.set_key")) & (F.col("left.group") != F.col("right.group")) & _may_be_similar(percent)
    )
    rest = rest.select(F.col("left.set_key").alias("a"), F.col("right.set_key").alias("b")).distinct()
    rest = rest.join(spokes, ["a", "b"], "left_anti")
    # the groups stand for the links that made them
    links = groups.toDF("a", "b").unionByName(_verified(rest, texts, percent, width))
    return connected_components(links).toDF("set_key", "group")


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: its shingle count and its group of similar documents.

    Documents link when they share at least ``percent`` of the distinct
    shingles that either has; ``component_id`` is the smallest id that links
    reach.  A text shorter than a shingle is one shingle.  Null and empty
    texts have none and link with nothing, so they keep their own id.
    Repeated rows stay, each with its row; null ids never name a group unless
    it has no other id.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = saved(source.mapInArrow(_described(width), "id bigint, n_shingles bigint, set_key bigint, bitmap array<bigint>"))
    sets = described.groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap"))
    groups = similar_sets(source.select("text"), sets, percent, width)
    firsts = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"))
    firsts = firsts.join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    lowest = firsts.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = firsts.join(lowest, "group").select("set_key", "component_id")
    return described.join(named, "set_key", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
