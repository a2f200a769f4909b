"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut a text into tokens that tile its bytes.  Two tokens are
linked where their bytes overlap, and a pair of token ids is worth more the
more documents hold it linked.

Neither tokenizer joins a word to the white space after it, so a text is
aligned one word at a time, and each different word only once per task.
Documents are numbered in blocks.  Per block, every pair of ids has a bitmap of
the documents that hold it, in which each document sets its bit, and further
bitmaps (planes) for the binary digits of how often it is linked beyond once.
Counting a pair's bits over all blocks gives its number of documents; reading
the bitmaps back hands that number to each document that holds the pair.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattlake.llm.tasks import extended, lookup_keys, saved, slices

# Documents of one block; a bitmap of them fills 512 bytes, and is kept as a
# list of 16-bit places where that is shorter.
BLOCK_DOCS = 4096
BITMAP_BYTES = BLOCK_DOCS // 8
# A block ends early when its documents hold this many different words each, summed.
BLOCK_WORDS = 4_000_000
# Aligned words that a task remembers.
KNOWN_WORDS = 300_000

_SPACE = "▁"  # how the second tokenizer writes a space
_BYTE = re.compile("<0x([0-9A-F]{2})>")
# A word with the white space before it, or white space at the end.  Only plain
# spaces, tabs and line feeds begin a new part: a token may end in other ones.
_PARTS = re.compile(r"\s*+\S++(?:[^\S \t\n]\s*+\S++)*+(?:[^\S \t\n]\s*+)?+|\s++")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Aligner:
    """Tokens, groups and links of words, remembered by the word's number."""

    def __init__(self, first: str, second: str):
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        bytes_of = _byte_characters()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, number in vocabulary.items():
            if all(c in bytes_of for c in token):
                self.first_bytes[number] = bytes(map(bytes_of.get, token))
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(b[1], 16)]) if (b := _BYTE.fullmatch(p)) else p.replace(_SPACE, " ").encode() for p in pieces
        ]
        self.sizes = [np.array(list(map(len, known)), np.int64) for known in (self.first_bytes, self.second_bytes)]
        # where a piece runs from a word into white space, texts must be read whole
        self.by_word = not any(re.search(rf"[^\s{_SPACE}][{_SPACE} \t\n]", p) for p in pieces)
        self.space = self.second.piece_to_id(_SPACE)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # None where a tokenizer changed the word
        self.counts = np.zeros((1024, 4), np.int64)  # tokens of both kinds, groups and links of each word
        self.links: list[np.ndarray] = []

    def numbers(self, text: str) -> np.ndarray:
        """The numbers of a text's words; new words are aligned."""
        parts = _PARTS.findall(text) if self.by_word else [text]
        new = [p for p in dict.fromkeys(parts) if p not in self.known]
        if new:
            groups, counts, links = self._align(new)
            start, end = len(self.groups), len(self.groups) + len(new)
            if end > len(self.counts):
                self.counts = np.concatenate((self.counts, np.zeros((end, 4), np.int64)))
            self.counts[start:end] = counts
            self.known.update(zip(new, range(start, end)))
            self.groups += groups
            self.links += links
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def _second_ids(self, text: str) -> list[int]:
        """The tokenizer puts a space before what it reads: here the text's own, or one to take off."""
        if text == " ":
            return [self.space]
        if text[0] == " ":
            return self.second.encode(text[1:])
        ids = self.second.encode(text)
        return ids[1:] if ids[0] == self.space else []

    def _align(self, parts: list[str]) -> tuple[list[str | None], np.ndarray, list[np.ndarray]]:
        """Groups, counts and links of each part.

        The parts are read as one text, which both tokenizers cut between them;
        only the last may end in white space.
        """
        text = "".join(parts)
        raw = text.encode("utf-8", "surrogatepass")
        # the fast call leaves out the places of tokens, which their sizes tell
        a, b = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids, self._second_ids(text)
        if b"".join(map(self.first_bytes.__getitem__, a)) != raw or b"".join(map(self.second_bytes.__getitem__, b)) != raw:
            if len(parts) == 1:
                return [None], np.zeros((1, 4), np.int64), [np.empty(0, np.int64)]
            groups, counts, links = zip(*(self._align([part]) for part in parts))
            return [g for g, in groups], np.concatenate(counts), [x for x, in links]
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b)))
        # between two neighbouring ends of any token lies the overlap of one pair
        ends = np.union1d(ends_a, ends_b)
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links = np.array(a, np.int64)[in_a] << 32 | np.array(b, np.int64)[in_b]
        closed = (ends_a[in_a] == ends) & (ends_b[in_b] == ends)
        to_a, to_b = (in_a[closed] + 1).tolist(), (in_b[closed] + 1).tolist()
        text_a, text_b = list(map(str, a)), list(map(str, b))
        groups = [
            f"{text_a[i]}|{text_b[j]}" if k - i == 1 == m - j else f"{','.join(text_a[i:k])}|{','.join(text_b[j:m])}"
            for i, k, j, m in zip([0, *to_a], to_a, [0, *to_b], to_b)
        ]
        cuts = np.cumsum([len(p) if p.isascii() else len(p.encode("utf-8", "surrogatepass")) for p in parts])
        last = np.searchsorted(ends, cuts)
        whole = np.stack((in_a[last] + 1, in_b[last] + 1, np.cumsum(closed)[last], last + 1), axis=1)
        done, linked = ([0, *whole[:, k].tolist()] for k in (2, 3))
        return (
            [";".join(groups[i:k]) for i, k in zip(done, done[1:])], np.diff(whole, axis=0, prepend=0),
            [links[i:k] for i, k in zip(linked, linked[1:])],
        )


@lru_cache(maxsize=2)
def _aligner(first: str, second: str) -> _Aligner:
    return _Aligner(first, second)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, int)


class _Block:
    """The documents and words that one block collects."""

    def __init__(self, name: int):
        self.name = name
        self.rows: list[tuple] = []
        self.words: list[np.ndarray] = []  # the different words of each document, by number
        self.times: list[np.ndarray] = []
        self.size = 0

    def add(self, key, text: str | None, aligner: _Aligner) -> None:
        numbers = aligner.numbers(f" {text}") if text else np.empty(0, np.int64)
        groups = [aligner.groups[k] for k in numbers.tolist()]
        if not groups or None in groups:  # a tokenizer does not give the text back
            numbers, groups = np.empty(0, np.int64), []
        words, times = np.unique(numbers, return_counts=True)
        n = times @ aligner.counts[words]
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        self.rows.append((key, *n.tolist(), digest))
        self.words.append(words)
        self.times.append(times)
        self.size += len(words)

    def planes(self, aligner: _Aligner) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each plane, its pairs and documents: a pair of ids and a document's place each."""
        words = np.concatenate(self.words)
        times = np.concatenate(self.times)
        docs = np.repeat(np.arange(len(self.words)), [len(w) for w in self.words])
        used, at = np.unique(words, return_inverse=True)
        links = [aligner.links[k] for k in used.tolist()]
        sizes = aligner.counts[used, 3]
        pairs, names = np.unique(np.concatenate(links), return_inverse=True) if links else (np.empty(0, np.int64),) * 2
        # every word of every document, written out as its links
        each = sizes[at]
        where = np.repeat((np.cumsum(sizes) - sizes)[at] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        keys = names[where] * BLOCK_DOCS + np.repeat(docs, each)
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], np.repeat(times, each)[order]
        first = _runs(keys)
        beyond = (np.add.reduceat(times, first) if len(first) else first) - 1
        keys, plane = keys[first], 0
        yield pairs[keys // BLOCK_DOCS], keys % BLOCK_DOCS
        while (beyond >> plane).any():
            held = keys[(beyond >> plane) & 1 == 1]
            yield pairs[held // BLOCK_DOCS], held % BLOCK_DOCS
            plane += 1


def _bitmaps(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The documents of each pair, from rows in order: as a list of places or, where shorter, as bits."""
    first = _runs(pairs)
    sizes = np.diff(np.append(first, len(pairs)))
    many = 2 * sizes >= BITMAP_BYTES
    lengths = np.where(many, BITMAP_BYTES, 2 * sizes)
    ends = np.cumsum(lengths)
    data = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    in_bits = np.repeat(many, sizes)
    begin = np.repeat(ends - lengths, sizes)
    places = (begin + 2 * (np.arange(len(pairs)) - np.repeat(first, sizes)))[~in_bits]
    data[places], data[places + 1] = docs[~in_bits] & 255, docs[~in_bits] >> 8
    # each document sets its bit in the pair's bitmap
    np.bitwise_or.at(data, begin[in_bits] + docs[in_bits] // 8, (1 << docs[in_bits] % 8).astype(np.uint8))
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pairs[first], pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _read_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the document of every bit that is set."""
    offsets = np.frombuffer(bitmaps.buffers()[1], np.int32)[bitmaps.offset:bitmaps.offset + len(bitmaps) + 1]
    data = np.frombuffer(bitmaps.buffers()[2], np.uint8) if len(bitmaps) else np.empty(0, np.uint8)
    lengths = np.diff(offsets)
    lists, bits = np.flatnonzero(lengths < BITMAP_BYTES), np.flatnonzero(lengths == BITMAP_BYTES)
    sizes = lengths[lists] // 2
    at = np.repeat(offsets[lists] - 2 * (np.cumsum(sizes) - sizes), sizes) + 2 * np.arange(sizes.sum())
    found = [np.repeat(lists, sizes)], [data[at] | data[at + 1].astype(np.int64) << 8]
    for start in range(0, len(bits), 4096):
        part = bits[start:start + 4096]
        row, doc = np.nonzero(np.unpackbits(data[offsets[part][:, None] + np.arange(BITMAP_BYTES)], axis=1, bitorder="little"))
        found[0].append(part[row])
        found[1].append(doc)
    return np.concatenate(found[0]), np.concatenate(found[1])


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _written(block: _Block, aligner: _Aligner, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """A block as rows of documents, then as rows of bitmaps."""
    names = ["block", "place", "id", *_COUNTS, "groups_sha256", "pair", "plane", "docs"]
    kinds = [pa.int64(), pa.int32(), id_type, *[pa.int64()] * 4, pa.string(), pa.int64(), pa.int32(), pa.binary()]

    def rows(count: int, **columns) -> pa.RecordBatch:
        columns["block"] = np.full(count, block.name)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(count, k) if n not in columns else pa.array(columns[n], k) for n, k in zip(names, kinds)], names
        )

    columns = dict(zip(["id", *_COUNTS, "groups_sha256"], map(list, zip(*block.rows))))
    yield rows(len(block.rows), place=np.arange(len(block.rows)), **columns)
    for plane, (pairs, docs) in enumerate(block.planes(aligner)):
        names_of, bitmaps = _bitmaps(pairs, docs)
        for start in range(0, len(names_of), 50_000):
            part = names_of[start:start + 50_000]
            yield rows(len(part), pair=part, plane=np.full(len(part), plane), docs=bitmaps.slice(start, len(part)))


def _blocks(first: str, second: str, most_words: int):
    def run(batches):
        aligner = _aligner(first, second)
        task = TaskContext.get().partitionId() << 33
        block, count = _Block(task), 0
        kind = pa.null()
        for batch in slices(batches):
            kind = batch.column("id").type
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                block.add(key, text.as_py(), aligner)
                if len(block.rows) == BLOCK_DOCS or block.size >= most_words:
                    yield from _written(block, aligner, kind)
                    count += 1
                    block = _Block(task + count)
                    if len(aligner.groups) > KNOWN_WORDS:
                        aligner.forget()
        if block.rows:
            yield from _written(block, aligner, kind)

    return run


def _scored(docs: pa.Table, planes: pa.Table) -> pa.Table:
    """The documents of a block with the counts that their links' pairs have."""
    planes = planes.combine_chunks()
    total, best = np.zeros((2, BLOCK_DOCS), np.int64)
    if len(planes):
        row, doc = _read_bitmaps(planes.column("docs").chunk(0))
        plane = planes.column("plane").to_numpy()
        times = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0))[row]
        np.add.at(total, doc, times * planes.column("count").to_numpy()[row])
        np.add.at(best, doc, times * planes.column("best").to_numpy()[row])
    place = docs.column("place").to_numpy()
    found = docs.drop_columns(["block", "place"])
    return found.append_column("n_best", pa.array(best[place])).append_column("count_sum", pa.array(total[place]))


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document on how its tokens by two tokenizers line up.

    ``first`` is the file of a byte-level tokenizer, which reads the text with a
    space before it; ``second`` that of a piece tokenizer, which adds one
    itself.  They are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder ``TOKENIZER_DIR`` by default, and must exist on every executor.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the runs between places where
    tokens of both end, and ``n_links`` the pairs of tokens whose bytes
    overlap.  A pair of ids counts the documents that hold it linked.
    ``count_sum`` adds up these counts over a document's links; ``n_best`` is
    the number of links whose count is the highest that their first id has.
    ``groups_sha256`` is the digest of the ids by group.  Null and empty texts,
    and those that a tokenizer does not give back unchanged, have no tokens:
    zeros and an empty digest.  Rows that share an id are documents of their own.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    first = first or os.path.join(folder, "byte_bpe_50k.json")
    second = second or os.path.join(folder, "piece_bpe_32k.model")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    kind = source.schema["id"].dataType.simpleString()
    blocks = saved(source.mapInArrow(
        _blocks(first, second, block_words),
        f"block bigint, place int, id {kind}, {counts}, groups_sha256 string, pair bigint, plane int, docs binary",
    ))
    planes = blocks.where("pair is not null").select("block", "pair", "plane", "docs")
    size = F.length("docs")
    held = F.when(size < BITMAP_BYTES, F.shiftright(size, 1).cast("bigint")).otherwise(F.bitmap_count("docs"))
    pairs = planes.where("plane = 0").groupBy("pair").agg(F.sum(held).alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    pairs = lookup_keys(pairs.select("pair", "count", (F.col("count") == highest).cast("bigint").alias("best")))
    valued = planes.join(pairs, "pair").select(F.col("block").alias("owner"), "plane", "docs", "count", "best")
    found = blocks.where("place is not null").select("block", "place", "id", *_COUNTS, "groups_sha256")
    schema = extended(found.drop("block", "place"), "n_best bigint, count_sum bigint")
    result = found.groupBy("block").cogroup(valued.groupBy("owner")).applyInArrow(_scored, schema)
    return result.select(F.col("id").alias(id_column), *_COUNTS, "n_best", "count_sum", "groups_sha256")
