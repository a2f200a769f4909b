"""Passages that repeat across documents, found by MinHash banding.

Repeated passages begin and end anywhere, so paragraphs are cut where the text
itself says: at words whose surroundings have the smallest hash nearby.  The
same passage is then cut at the same places in every document.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.tasks import KeyFilter, lookup_keys, saved, signed, slices
from wattlake.llm.words import SHINGLE_WORDS, find_words, lower_bytes, mix, shingle_sequence

# A passage of this many words that repeats is always found.
PASSAGE_WORDS = 50
# The length of a piece that is compared.
PIECE_WORDS = 24
SIMILARITY = 0.8
RECALL = 0.95
# Pieces of one band that a task compares with each other at once.
BLOCK_PIECES = 256
# Texts of about this many characters are cut into pieces together.
PORTION_CHARACTERS = 1 << 20


def tuned_bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = 2) -> int:
    """Bands of ``rows`` MinHash values so that pairs of this similarity collide often enough."""
    bands = 1
    while 1 - (1 - similarity**rows) ** bands < recall:
        bands += 1
    return bands


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest value in each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _joined(texts: list[str | None]) -> tuple[bytes, np.ndarray]:
    """Texts in lower case with a space between them, and where each begins."""
    data = [lower_bytes(text) for text in texts]
    return b" ".join(data), np.cumsum([0] + [len(part) + 1 for part in data[:-1]])


def _all_pieces(data: bytes, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(shingles, text, starts, ends)`` of the pieces of joined texts; ``text`` counts from 0."""
    words = find_words(data)
    span = PIECE_WORDS - SHINGLE_WORDS + 1
    n = len(words.hashes)
    if n < PIECE_WORDS:
        return np.empty((0, span), np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    text = np.searchsorted(begins, words.starts, "right") - 1
    sizes = np.bincount(text, minlength=len(begins))
    opening = np.cumsum(sizes) - sizes
    sequence = shingle_sequence(words.hashes)
    places = sequence[:n - PIECE_WORDS + 1]
    # a text of no more than one passage has one piece
    short = np.flatnonzero((sizes >= PIECE_WORDS) & (sizes <= PASSAGE_WORDS))
    first = np.array([i + places[i:i + m - PIECE_WORDS + 1].argmin() for i, m in zip(opening[short], sizes[short])], np.int64)
    if n > PASSAGE_WORDS:
        nearby = PASSAGE_WORDS - PIECE_WORDS + 1
        lowest = _sliding(places, nearby, np.minimum)
        own = text[:len(lowest)]
        lowest = np.where((own == text[PASSAGE_WORDS - 1:]) & (sizes[own] > PASSAGE_WORDS), lowest, np.uint64(0))
        edge = np.zeros(nearby - 1, np.uint64)
        highest = _sliding(np.concatenate((edge, lowest, edge)), nearby, np.maximum)
        more = np.flatnonzero((highest == places) & (highest > 0))
        # a word said over and over gives equal neighbours: one of them will do
        more = more[(more == opening[text[more]]) | (places[more] != places[more - 1])]
        first = np.sort(np.concatenate((first, more)))
    rows = sequence[first[:, None] + np.arange(span)]
    return rows, text[first], words.starts[first], words.ends[first + PIECE_WORDS - 1]


def pieces(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(shingles, starts, ends)`` of a text's pieces; a row of shingles each, places in bytes.

    Of any run of ``PASSAGE_WORDS`` words at least one piece depends on that run alone.
    """
    rows, _, starts, ends = _all_pieces(*_joined([text]))
    return rows, starts, ends


def _portions(batches):
    """Batches cut so that their texts can be handled together: many short ones or a long one."""
    for batch in slices(batches):
        sizes = np.array([len(text or "") for text in batch.column("text").to_pylist()])
        portion = np.cumsum(sizes) // PORTION_CHARACTERS
        edges = np.concatenate(([0], np.flatnonzero(np.diff(portion)) + 1, [len(sizes)]))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield batch.slice(start, end - start)


def _keys(rows: np.ndarray) -> np.ndarray:
    """A signed key for each row of shingles."""
    factors = mix(np.arange(1, rows.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    return signed(mix((rows * factors).sum(axis=1, dtype=np.uint64)))


def _bitmaps(rows: np.ndarray) -> np.ndarray:
    """The bits that the shingles of each row fall on, chosen by their highest bits.

    Two bitmaps differ in at most as many bits as the sets in elements.
    """
    top = rows >> rows.dtype.type(8 * rows.dtype.itemsize - 6)
    return np.bitwise_or.reduce(np.uint64(1) << top.astype(np.uint64), axis=1)


def _most_apart(similarity: float) -> int:
    """In how many shingles two similar pieces differ at most."""
    return int(2 * (PIECE_WORDS - SHINGLE_WORDS + 1) * (1 - similarity) / (1 + similarity) + 1e-6)


def _places(wanted: KeyFilter | None = None):
    """``(piece, id, copy, start, end)`` of every piece that passes the filter, places in characters."""

    def run(batches):
        for batch in _portions(batches):
            batch = batch.filter(batch.column("id").is_valid())
            if not batch.num_rows:
                continue
            data, begins = _joined(batch.column("text").to_pylist())
            rows, text, starts, ends = _all_pieces(data, begins)
            keys = _keys(rows)
            if wanted:
                passed = wanted.may_hold(keys)
                keys, text, starts, ends = (column[passed] for column in (keys, text, starts, ends))
            if len(keys):
                characters = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
                before = characters[begins[text]]
                number, copy = (batch.column(name).to_numpy()[text] for name in ("id", "copy"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (keys, number, copy, characters[starts] - before, characters[ends] - before)],
                    ["piece", "id", "copy", "start", "end"],
                )

    return run


def _band_rows(bands: int, rows_each: int, bitmaps: bool = False):
    """``(band, piece)``: the MinHash bands of every distinct piece of a task, with its bitmap if asked for."""
    seeds = mix(np.arange(100, 100 + bands * rows_each, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        for batch in _portions(batches):
            rows = _all_pieces(*_joined(batch.column("text").to_pylist()))[0]
            if not len(rows):
                continue
            keys, first = np.unique(_keys(rows), return_index=True)
            rows = rows[first]
            least = [(rows * seed).min(axis=1) for seed in seeds]
            hashes = []
            for band in range(bands):
                total = np.full(len(rows), band, np.uint64)
                for k in range(rows_each):
                    total = mix(total + least[band * rows_each + k])
                hashes.append(signed(total))
            columns = {"band": np.concatenate(hashes), "piece": np.tile(keys, bands)}
            if bitmaps:
                columns["bitmap"] = np.tile(signed(_bitmaps(rows)), bands)
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _nearest(bitmaps: np.ndarray, apart: int) -> np.ndarray:
    """For each row of bitmaps, the first place in it that chains of near bitmaps lead to from each place."""
    size = bitmaps.shape[1]
    near = np.bitwise_count(bitmaps[:, :, None] ^ bitmaps[:, None, :]) <= apart
    found, before = np.broadcast_to(np.arange(size, dtype=np.int16), bitmaps.shape), None
    while before is None or (found != before).any():
        before, found = found, np.where(near, found[:, None, :], np.int16(size)).min(axis=2)
    return found


def _band_members(similarity: float):
    """``(band, piece, smallest)``: the pieces of bands that may be similar to others there, for a whole partition.

    Unlike pieces share bands too.  Their bitmaps part a band into smaller ones
    before any shingles are looked up; one of very many pieces stays whole.
    """
    apart = _most_apart(similarity)

    def run(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        band, piece, bitmap = (table.column(k).to_numpy() for k in range(3))
        order = np.lexsort((piece, band))
        band, piece = band[order], piece[order]
        new = np.concatenate(([True], (band[1:] != band[:-1]) | (piece[1:] != piece[:-1])))
        band, piece, bitmap = band[new], piece[new], bitmap[order[new]].view(np.uint64)
        first = np.flatnonzero(np.concatenate(([True], band[1:] != band[:-1])))
        sizes = np.diff(np.concatenate((first, [len(band)])))
        hub = np.repeat(first, sizes)
        for size in np.unique(sizes[(sizes > 1) & (sizes <= BLOCK_PIECES)]).tolist():
            starts = first[sizes == size]
            step = max(1, (1 << 20) // size**2)
            for k in range(0, len(starts), step):
                start = starts[k:k + step, None]
                at = start + np.arange(size)
                hub[at] = start + _nearest(bitmap[at], apart)
        several = np.bincount(hub)[hub] > 1
        band, piece, smallest = band[several], piece[several], piece[hub[several]]
        band = signed(mix(band.view(np.uint64) + mix(smallest.view(np.uint64))))
        yield from pa.table([band, piece, smallest], ["band", "piece", "smallest"]).to_batches(max_chunksize=65536)

    return run


def _contents(wanted: KeyFilter):
    """``(piece, shingles)`` of the pieces that pass the filter; half of each hash is enough to compare two pieces."""

    def run(batches):
        for batch in _portions(batches):
            rows = _all_pieces(*_joined(batch.column("text").to_pylist()))[0]
            keys, first = np.unique(_keys(rows), return_index=True)
            passed = wanted.may_hold(keys)
            if passed.any():
                shingles = [row.tobytes() for row in rows[first[passed]].astype(np.uint32)]
                yield pa.RecordBatch.from_arrays([pa.array(keys[passed]), pa.array(shingles, pa.binary())], ["piece", "shingles"])

    return run


def _sorted_rows(shingles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The shingles of each piece as a sorted row."""
    return np.sort(np.frombuffer(b"".join(shingles.to_pylist()), np.uint32).reshape(len(shingles), -1), axis=1)


def _alike(similarity: float):
    def run(batches):
        for batch in slices(batches, 8192):
            if batch.num_rows:
                kept = alike_rows(*(_sorted_rows(batch.column(side)) for side in ("left", "right")), similarity)
                yield batch.select(["a", "b"]).filter(pa.array(kept))

    return run


def alike_rows(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the shingle sets in equal rows of two arrays are similar; rows are sorted."""
    new = [np.hstack((np.ones((len(x), 1), bool), x[:, 1:] != x[:, :-1])) for x in (left, right)]
    both = ((left[:, :, None] == right[:, None, :]).any(axis=2) & new[0]).sum(axis=1)
    return both >= similarity * (new[0].sum(axis=1) + new[1].sum(axis=1) - both)


def _block_links(similarity: float):
    """``(a, b)``: similar pieces of different groups within each block pair of a whole partition."""

    def run(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        table = table.sort_by([(name, "ascending") for name in ("band", "left", "right")])
        band, left, right, block, piece, group = (
            table.column(name).to_numpy() for name in ("band", "left", "right", "block", "piece", "group")
        )
        shingles = _sorted_rows(table.column("shingles"))
        bitmaps, apart = _bitmaps(shingles), _most_apart(similarity)
        new = (band[1:] != band[:-1]) | (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        edges = np.concatenate(([0], np.flatnonzero(new) + 1, [len(piece)]))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            own = block[start:end]
            first, second = (start + np.flatnonzero(own == side[start]) for side in (left, right))
            for k in range(0, len(first), 64):
                part = first[k:k + 64]
                near = np.bitwise_count(bitmaps[part][:, None] ^ bitmaps[second]) <= apart
                a, b = np.nonzero(near & (group[part][:, None] != group[second]))
                a, b = part[a], second[b]
                if left[start] == right[start]:
                    a, b = a[a < b], b[a < b]
                if not len(a):
                    continue
                kept = alike_rows(shingles[a], shingles[b], similarity)
                if kept.any():
                    yield pa.RecordBatch.from_arrays([pa.array(piece[a[kept]]), pa.array(piece[b[kept]])], ["a", "b"])

    return run


def _remaining_links(members: DataFrame, groups: DataFrame, contents: DataFrame, similarity: float, block: int) -> DataFrame:
    """Links between pieces that share a band but no group yet; a large band is dealt out in blocks."""
    placed = members.join(groups, "piece", "left").select("band", "piece", F.coalesce("group", "piece").alias("group"))
    mixed = placed.groupBy("band").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.ceil(F.count("*") / block).cast("int").alias("blocks")
    )
    placed = placed.join(mixed.where("low < high").select("band", "blocks"), "band").join(contents, "piece")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("piece"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    placed = placed.select("band", "left", "right", "block", "piece", "group", "shingles")
    return placed.repartition("band", "left", "right").mapInArrow(_block_links(similarity), "a bigint, b bigint")


def _reaches(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words before and after each piece may still belong to its passage.

    ``first`` and ``last`` are the first and last words of a text's pieces that
    one document holds too, in order.  Where pieces follow each other closely,
    the words between them are enough; the two outermost at either end look
    further, as either may stand elsewhere in that document as well.
    """
    n = len(first)
    joined = np.zeros(n + 1, bool)  # whether a piece follows on the one before it
    joined[1:n] = first[1:] - last[:-1] <= PASSAGE_WORDS - 2 * PIECE_WORDS + 2
    inner = np.full((2, n), PASSAGE_WORDS)
    k = np.flatnonzero(joined[1:n] & joined[:n - 1]) + 1
    inner[0, k] = np.maximum(first[k] - last[k - 1], 0)
    k = np.flatnonzero(joined[1:n] & joined[2:]) if n > 1 else k
    inner[1, k] = np.maximum(first[k + 1] - last[k], 0)
    return inner[0], inner[1]


def _surroundings(batches):
    """Each found piece of a text with the words around it, the nearest first.

    ``before`` and ``after`` hold word hashes, ``starts`` and ``ends`` where a
    passage that reaches so far begins and ends.  A repeated passage goes on
    for less than ``PASSAGE_WORDS`` words beyond its outermost piece, or there
    would be another.
    """
    for batch in slices(batches, 64):
        rows = []
        for number, text, spans in zip(*(batch.column(k).to_pylist() for k in range(3))):
            data = text.encode("utf-8", "surrogatepass")
            words = find_words(lower_bytes(text))
            characters = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))).astype(np.int32)
            starts, ends = characters[words.starts], characters[words.ends]
            hashes = words.hashes.astype(np.uint32).view(np.int32)
            spans.sort(key=lambda span: (span["first"], span["start"]))
            for first, held in groupby(spans, key=lambda span: span["first"]):
                held = list(held)
                begins = np.searchsorted(starts, [span["start"] for span in held])
                stops = np.searchsorted(ends, [span["end"] for span in held])
                # the kept copy is compared with many others, so it shows all its words
                full = np.full(len(held), PASSAGE_WORDS)
                back, on = (full, full) if number == first else _reaches(begins, stops)
                for span, i, j, m, n in zip(held, begins.tolist(), (stops + 1).tolist(), back.tolist(), on.tolist()):
                    low = max(0, i - m)
                    rows.append((
                        span["group"], span["kept"], first, number, span["start"], span["end"],
                        hashes[low:i][::-1], starts[low:i][::-1], hashes[j:j + n], ends[j:j + n],
                    ))
        if rows:
            kinds = [pa.int64()] * 6 + [pa.list_(pa.int32())] * 4
            names = ["group", "kept", "first", "id", "start", "end", "before", "starts", "after", "ends"]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def _agreeing(own: str, other: str):
    """How many words of two lists are equal from their beginning on."""
    differs = F.array_position(F.zip_with(own, other, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.when(differs == 0, F.size(own)).otherwise(differs - 1).cast("int")


def _extended(found: DataFrame, source: DataFrame) -> DataFrame:
    """The found pieces, each as long as its text equals that of the kept copy.

    The kept copy is the equal piece in the first document of the group or,
    where that has none, another piece of the group there.  It reaches as far
    as any other document agrees with it.
    """
    # which piece of the kept copy each is compared with is settled before any words are added
    held = found.where("id = first").select("group", "piece").distinct()
    other = held.groupBy("group").agg(F.min("piece").alias("other"))
    found = found.join(held.withColumn("held", F.lit(True)), ["group", "piece"], "left").join(other, "group")
    found = found.withColumn("kept", F.when(F.col("held"), F.col("piece")).otherwise(F.col("other")))
    spans = found.groupBy("id", "copy").agg(F.collect_list(F.struct("group", "kept", "first", "start", "end")).alias("spans"))
    # only texts that hold such pieces travel
    texts = source.join(lookup_keys(found.select("id", "copy").distinct()), ["id", "copy"], "left_semi")
    texts = texts.dropDuplicates(["id", "copy"]).join(spans, ["id", "copy"]).select("id", "text", "spans")
    around = saved(texts.mapInArrow(
        _surroundings,
        "group bigint, kept bigint, first bigint, id bigint, start bigint, end bigint, "
        "before array<int>, starts array<int>, after array<int>, ends array<int>",
    ))
    own = around.where("id = first")
    words = own.groupBy("group", "kept").agg(F.min_by(F.struct("before", "after"), F.struct("start", "end")).alias("other"))
    others = around.where("id <> first").join(words, ["group", "kept"])
    others = others.withColumns({"back": _agreeing("before", "other.before"), "on": _agreeing("after", "other.after")})
    others = saved(others.select("id", "group", "kept", "back", "on", _reaching("back", "on").alias("span")))
    reach = others.groupBy("group", "kept").agg(F.max("back").alias("back"), F.max("on").alias("on"))
    own = own.select("id", "group", "kept", "start", "end", "starts", "ends").join(reach, ["group", "kept"], "left")
    own = own.select("id", "group", _reaching("back", "on").alias("span"), F.lit(False).alias("extra"))
    return own.unionByName(others.select("id", "group", "span", F.lit(True).alias("extra")))


def _reaching(back: str, on: str):
    """A piece's span with so many words more before and after it."""
    start = F.coalesce(F.get("starts", F.col(back) - 1).cast("bigint"), "start")
    end = F.coalesce(F.get("ends", F.col(on) - 1).cast("bigint"), "end")
    return F.struct(start.alias("start"), end.alias("end"))


def _merge(spans):
    """Overlapping ``(start, end)`` structs of a sorted array joined into one."""
    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        before = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(last["end"] >= span["start"], F.concat(before, F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def _like_pieces(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``(piece, group)`` of the pieces that are similar to others; equal ones share a key."""
    two = 2
    bands = texts.mapInArrow(_band_rows(tuned_bands(similarity, recall, two), two, bitmaps=True), "band bigint, piece bigint, bitmap bigint")
    # pieces of a band are first compared with its smallest one; equal pieces share a key and need no comparison
    members = saved(bands.repartition("band").mapInArrow(_band_members(similarity), "band bigint, piece bigint, smallest bigint"))
    pairs = members.where("smallest <> piece").select(F.col("smallest").alias("a"), F.col("piece").alias("b")).distinct()
    keys = lookup_keys(members.select("piece").distinct())
    # the shingles of most pieces are not needed, so they are left out where they arise
    contents = texts.mapInArrow(_contents(KeyFilter(keys)), "piece bigint, shingles binary").join(keys, "piece", "left_semi")
    contents = saved(contents.groupBy("piece").agg(F.first("shingles").alias("shingles")))
    compared = pairs.join(contents.toDF("a", "left"), "a").join(contents.toDF("b", "right"), "b")
    links = compared.mapInArrow(_alike(similarity), "a bigint, b bigint")
    groups = lookup_keys(connected_components(links).toDF("piece", "group"))
    # then with the others there that are not in its group; the groups stand for the links that made them
    links = groups.toDF("a", "b").unionByName(_remaining_links(members, groups, contents, similarity, BLOCK_PIECES))
    return lookup_keys(connected_components(links).toDF("piece", "group"))


def _grouped_places(source: DataFrame, groups: DataFrame, wanted: KeyFilter | None = None) -> DataFrame:
    """The places of pieces with their group; a piece unlike all others is its own."""
    places = source.mapInArrow(_places(wanted), "piece bigint, id bigint, copy bigint, start bigint, end bigint")
    return places.join(groups, "piece", "left").withColumn("group", F.coalesce("group", "piece"))


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per document that holds a passage found elsewhere too.

    ``repeated`` lists where such passages stand (characters, end exclusive)
    and ``removed`` those of them to cut, so that one copy of each stays: the
    one in the document of the smallest id.  ``n_groups`` counts the groups of
    like pieces.  Documents without a repeated passage, without text or
    without an id have no row; rows that repeat an id count as one document.
    """
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    source = source.withColumn("copy", F.xxhash64("text"))  # rows that repeat an id may differ in their text
    groups = _like_pieces(source.select("text"), similarity, recall)
    # most pieces stand in one document only, so the shared ones are found before places are kept
    shared = _grouped_places(source, groups).groupBy("group").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = lookup_keys(shared.where("first < last").select("group", "first"))
    wanted = KeyFilter(groups.select("piece").union(shared.select("group")))
    found = _extended(saved(_grouped_places(source, groups, wanted).join(shared, "group")), source)
    found = found.groupBy("id").agg(
        F.collect_set("span").alias("repeated"), F.collect_set(F.when(F.col("extra"), F.col("span"))).alias("removed"),
        F.count_distinct("group").alias("n_groups"),
    )
    return found.select(F.col("id").alias(id_column), _merge("repeated").alias("repeated"), _merge("removed").alias("removed"), "n_groups")
