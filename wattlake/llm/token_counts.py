"""Exact token counts of texts of any length.

Long texts are encoded in overlapping chunks.  A byte-level tokenizer first
splits text into pieces from left to right and looks at most a few characters
ahead, so once two neighbouring chunks both start a piece at the same place,
all that follows is the same.  Counts are spliced at such a place; where an
overlap holds none, it is widened.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattlake.llm.tasks import extended, per_text

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
# The splitting rule looks this far past the end of a piece ("'re" needs two).
LOOK_AHEAD = 3


# How a byte-level tokenizer splits text into the pieces that it encodes one by one.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Characters outside these ranges may be classed differently by another
# version of Unicode, so texts that hold any are left to the tokenizer.
_UNUSUAL = regex.compile("[^\u0000-\u024f\u2010-\u2027]")
_KNOWN_PIECES = 400_000


class _Counts(dict):
    """Tokens per piece, as the tokenizer gives them; the same pieces return all the time."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        if len(self) >= _KNOWN_PIECES:
            self.clear()
        found = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 40:
            self[piece] = found
        return found


class _Encoder:
    """A tokenizer that counts tokens, and how far from a cut its pieces may be wrong."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.margin = max([LOOK_AHEAD, *map(len, self.special)])
        self.counts = _Counts(self.tokenizer)

    def plain(self, text: str) -> bool:
        return not any(s in text for s in self.special) and not _UNUSUAL.search(text)

    def count(self, text: str) -> int:
        if self.plain(text):
            return sum(map(self.counts.__getitem__, _SPLIT.findall(text)))
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def pieces(self, text: str) -> tuple[dict[int, int], int]:
        """Where each piece starts, with the number of tokens before it, and all tokens."""
        if self.plain(text):
            found = _SPLIT.findall(text)
            tokens = list(accumulate(map(self.counts.__getitem__, found), initial=0))
            return dict(zip(accumulate(map(len, found), initial=0), tokens[:-1])), tokens[-1]
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        starts, last = {}, object()
        for index, (word, (start, _)) in enumerate(zip(encoded.word_ids, encoded.offsets)):
            if word is None or word != last:
                starts[start] = index
            last = word
        return starts, len(encoded.ids)


_encoder = lru_cache(maxsize=4)(_Encoder)


def count_tokens(text: str | None, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of the whole text, as one call of the tokenizer would give; null has none."""
    if not text:
        return 0
    encoder = _encoder(path)
    if len(text) <= chunk + overlap:
        return encoder.count(text)
    total = start = 0
    end = chunk + overlap
    here, size = encoder.pieces(text[:end])
    first = 0  # tokens of this chunk that an earlier one has counted
    while end < len(text):
        # the next chunk begins within this one; widen until both agree on a piece
        width, joint = overlap, None
        while joint is None:
            following = max(end - width, start)
            if following == start:  # nothing in common before this chunk's start: read it on
                end = min(len(text), end + max(chunk, width))
                here, size = encoder.pieces(text[start:end])
                break
            stop = min(len(text), following + width + chunk)
            there, there_size = encoder.pieces(text[following:stop])
            shared = (p for p in sorted(there) if 0 < p < end - encoder.margin - following and p + following - start in here)
            joint = next((p for p in shared if here[p + following - start] >= first), None)
            width *= 4
        if joint is not None:
            total += here[joint + following - start] - first
            start, end, here, size, first = following, stop, there, there_size, there[joint]
    return total + size - first


def add_token_counts(docs: DataFrame, path: str | None = None, text_column: str = "text") -> DataFrame:
    """Each document row as a struct ``doc`` beside ``n_bytes`` and ``n_tokens``.

    ``path`` names the file of a byte-level tokenizer, by default
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``; it must exist on
    every executor.  Null and empty texts have no bytes and no tokens.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    source = docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.col(text_column).alias("text"),
    )
    compute = lambda text: (count_tokens(text, path),)
    schema = extended(source.select("doc", "n_bytes"), "n_tokens bigint")
    return source.mapInArrow(per_text(compute, [("n_tokens", pa.int64())]), schema)
