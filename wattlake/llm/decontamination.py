"""Benchmark passages inside documents, found by one Aho-Corasick automaton.

The automaton reads a text as a sequence of word numbers, so it is small and
independent of spacing and punctuation, and every hit maps back to character
offsets of the original text.
"""

from __future__ import annotations

from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tasks import saved, slices
from wattlake.llm.words import ALPHANUMERIC, find_words, lower_bytes

WINDOW_WORDS = 10
# Benchmark text that one automaton holds; a larger benchmark is scanned for
# in several passes, each with an automaton of its own.
AUTOMATON_BYTES = 8_000_000

_RANGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULTS = {"n_words": pa.int64(), "hits": pa.list_(_RANGE), "items": pa.list_(pa.string()), "spans": pa.list_(_RANGE)}
_RANGES = "array<struct<start: bigint, end: bigint>>"


class PassageFinder:
    """All windows of the given benchmark items in one automaton."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.items = items
        self.window = window

    def __getstate__(self):
        return {"items": self.items, "window": self.window}

    @cached_property
    def _built(self):
        hashes = [find_words(lower_bytes(text), ALPHANUMERIC).hashes for _, text in self.items]
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        owners: dict[tuple, set] = {}
        for (item, _), words in zip(self.items, hashes):
            numbers = tuple((np.searchsorted(vocabulary, words) + 1).tolist())
            size = min(self.window, len(numbers))
            for start in range(len(numbers) - size + 1 if size else 0):
                owners.setdefault(numbers[start:start + size], set()).add(item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, found in owners.items():
            automaton.add_word(window, (len(window), found))
        if owners:
            automaton.make_automaton()
        return vocabulary, automaton, min(map(len, owners), default=0)

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set, np.ndarray, np.ndarray]:
        """Word count, ranges of hit words, items hit, and where each word starts and ends."""
        vocabulary, automaton, shortest = self._built
        starts, ends, hashes = find_words(lower_bytes(text), ALPHANUMERIC)
        ranges, items = [], set()
        if not shortest or not len(hashes):
            return len(hashes), ranges, items, starts, ends
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known.view(np.int8), [0]))))
        for first, last in edges.reshape(-1, 2):
            if last - first >= shortest:
                for end, (size, found) in automaton.iter(tuple((at[first:last] + 1).tolist())):
                    stop = int(first) + end + 1
                    ranges.append((stop - size, stop))
                    items |= found
        return len(hashes), ranges, items, starts, ends


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan(finder: PassageFinder):
    def run(batches):
        for batch in slices(batches):
            rows = []
            for text, hits, items in zip(*(batch.column(c).to_pylist() for c in ("text", "hits", "items"))):
                count, ranges, found, starts, ends = finder.find(text)
                ranges = _merged(ranges + [(r["start"], r["end"]) for r in hits or ()])
                spans = []
                if ranges:
                    data = text.encode("utf-8", "surrogatepass")
                    for first, last in ranges:
                        start = len(data[:starts[first]].decode("utf-8", "surrogatepass"))
                        inside = data[starts[first]:ends[last - 1]].decode("utf-8", "surrogatepass")
                        spans.append((start, start + len(inside)))
                found = sorted({*(items or ()), *(i for i in found if i is not None)})
                rows.append((count, ranges, found, spans))
            kept = [n for n in batch.schema.names if n not in _RESULTS]
            arrays = [batch.column(n) for n in kept]
            for k, kind in enumerate(_RESULTS.values()):
                values = [row[k] for row in rows]
                if kind == pa.list_(_RANGE):
                    values = [[{"start": a, "end": b} for a, b in ranges] for ranges in values]
                arrays.append(pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(arrays, kept + list(_RESULTS))

    return run


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Each document row as a struct ``doc`` beside the benchmark passages in its text.

    ``n_words`` counts the words, ``hits`` are ranges of words inside any
    window of a benchmark item, ``spans`` the same ranges as character offsets
    of the original text, and ``items`` the sorted ids (as text) of the items
    found.  Null or wordless texts have no words; null or wordless items match
    nothing; an item with a null id counts as a hit but is not named.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // automaton_bytes + 1
    nothing = F.array().cast(_RANGES)
    found = docs.select(
        F.struct("*").alias("doc"), F.col(text_column).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        nothing.alias("hits"), F.array().cast("array<string>").alias("items"), nothing.alias("spans"),
    )
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        finder = PassageFinder([tuple(row) for row in part], window)
        found = found.mapInArrow(_scan(finder), found.schema)
        if passes > 1:
            found = saved(found)
    return found.select("doc", "n_words", "hits", "items", "spans")
