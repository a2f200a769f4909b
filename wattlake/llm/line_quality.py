"""Document quality from a conditional random field over its lines.

Every line is labelled good or bad, from how it is written and how the lines
around it are written.  A document's quality is the probability of its lines
being good, weighted by their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tasks import extended, per_text, saved
from wattlake.llm.words import lower_bytes

# Labelled documents used for training: at most this many, those of the
# smallest id hashes, each with all its lines.  Where they have more lines than
# the second number together, the longest of them are left out.
TRAINING_ROWS = 4_000
TRAINING_LINES = 400_000
# A longer document trains as several chains of lines.
CHAIN_LINES = 40
STEPS = 300

_LETTER = bytes(b >= 128 or 65 <= b <= 90 or 97 <= b <= 122 for b in range(256))
_CAPITAL = bytes(65 <= b <= 90 for b in range(256))
_DIGIT = bytes(48 <= b <= 57 for b in range(256))
_SIGN = bytes(b in b"#$%&*|<>{}[]=\\^~_@+" for b in range(256))
_SHOUT = bytes(b in b"!?" for b in range(256))
_SPACE = bytes(b == 32 or 9 <= b <= 13 for b in range(256))


def _own_features(data: bytes, lines: list[bytes]) -> np.ndarray:
    """Features of each line by itself."""
    sizes = np.array([len(line) for line in lines])
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    rates = []
    for kind in (_LETTER, _CAPITAL, _DIGIT, _SIGN, _SHOUT, _SPACE):
        sums = np.concatenate(([0], np.cumsum(np.frombuffer(data.translate(kind), np.uint8), dtype=np.int64)))
        rates.append((sums[starts + sizes] - sums[starts]) / np.maximum(sizes, 1))
    seen: set[bytes] = set()
    repeated, varied, ended = [], [], []
    for line in lines:
        lower = lower_bytes(line.decode("utf-8", "surrogatepass"))
        words = lower.split()
        repeated.append(len(words) > 3 and lower in seen)
        seen.add(lower)
        varied.append(len(set(words)) / len(words) ** 0.9 if words else 1.0)
        ended.append(line.rstrip().endswith((b".", b"!", b"?", b":")))
    return np.column_stack((*rates, np.log1p(sizes) / 5, repeated, varied, ended)).astype(float)


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line that is not blank, and the length of each.

    A line has its own features and those of the lines before and after it.
    """
    lines = [line for line in text.encode("utf-8", "surrogatepass").split(b"\n") if line.strip()]
    if not lines:
        return np.empty((0, 1)), np.empty(0)
    own = _own_features(b"\n".join(lines), lines)
    before, after = np.vstack((own[:1], own[:-1])), np.vstack((own[1:], own[-1:]))
    return np.column_stack((own, before, after, np.ones(len(own)))), np.array([len(line) for line in lines], float)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def _chain(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log sums of chains ``scores[chain, place, label]``."""
    forward, backward = scores.copy(), np.zeros_like(scores)
    for place in range(1, scores.shape[1]):
        forward[:, place] += _log_sum(forward[:, place - 1, :, None] + moves, 1)
    for place in range(scores.shape[1] - 2, -1, -1):
        backward[:, place] = _log_sum(moves + (scores[:, place + 1] + backward[:, place + 1])[:, None, :], 2)
    return forward, backward


def _marginals(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    forward, backward = _chain(scores, moves)
    both = forward + backward
    return np.exp(both - _log_sum(both, 2)[..., None])


class LineModel:
    """A linear-chain conditional random field with two labels, bad and good."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray, moves: np.ndarray):
        self.centre, self.spread, self.weights, self.moves = centre, spread, weights, moves

    @classmethod
    def fit(cls, documents: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> LineModel:
        """Maximum likelihood by gradient ascent; every line has its document's label."""
        flat = np.vstack(documents)
        centre, spread = flat.mean(axis=0), flat.std(axis=0) + 1e-6
        centre[-1], spread[-1] = 0, 1
        chains = []
        for length in sorted({len(d) for d in documents}):
            here = [k for k, d in enumerate(documents) if len(d) == length]
            values = (np.stack([documents[k] for k in here]) - centre) / spread
            chains.append((values, labels[here]))
        total = len(flat)
        # both labels count alike, however rare one is
        share = np.array([np.sum([len(d) for d, y in zip(documents, labels) if y == label]) for label in (0, 1)])
        balance = total / (2 * np.maximum(share, 1))
        parts = [np.zeros((2, flat.shape[1])), np.zeros((2, 2))]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for step in range(1, steps + 1):
            slopes = [-1e-3 * p for p in parts]
            for values, wanted in chains:
                scores = values @ parts[0].T
                forward, backward = _chain(scores, parts[1])
                both = forward + backward
                whole = _log_sum(both, 2)[..., None]
                truth = np.eye(2)[wanted][:, None, :]
                weight = balance[wanted][:, None, None]
                slopes[0] += np.einsum("nlk,nlf->kf", weight * (truth - np.exp(both - whole)), values) / total
                if values.shape[1] > 1:
                    pair = forward[:, :-1, :, None] + parts[1] + (scores + backward)[:, 1:, None, :]
                    pair = np.exp(pair - whole[:, 1:, :, None])
                    wanted_pair = truth[..., None] * truth[:, :, None, :]
                    slopes[1] += (weight[..., None] * (wanted_pair - pair)).sum(axis=(0, 1)) / total
            for part, slope, mean, square in zip(parts, slopes, first, second):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                part += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(centre, spread, *parts)

    def good_lines(self, values: np.ndarray) -> np.ndarray:
        """The probability of each line of a document being good."""
        scores = ((values - self.centre) / self.spread) @ self.weights.T
        return _marginals(scores[None], self.moves)[0, :, 1]


def longest_within(sizes: np.ndarray, total: int) -> int:
    """The greatest size up to which all of these sizes add up to no more than ``total``."""
    sizes = np.sort(sizes)
    over = np.flatnonzero(np.cumsum(sizes) > total)
    return int(sizes[over[0]]) - 1 if len(over) else int(sizes[-1]) if len(sizes) else 0


def score_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Each document row as a struct ``doc`` beside its quality ``score`` (0 to 1).

    ``labels`` has the id column and ``quality`` (0 or 1); rows with a null in
    either are ignored, and of repeated ids one label counts.  A text without
    any line to read has no quality: null, empty and blank texts score 0.
    Where fewer than two labels occur, other texts score the labels' mean, or
    1 without any.
    """
    chosen = labels.select(F.col(id_column).alias("id"), F.col("quality").cast("int").alias("quality")).dropna()
    chosen = chosen.groupBy("id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("id"), "id").limit(training_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def lines(text):
        values, _ = line_features(text or "")
        return len(values), values.astype(np.float32).tobytes()

    measured = saved(texts.select("quality", "text").mapInArrow(
        per_text(lines, [("n", pa.int64()), ("lines", pa.binary())]), "quality int, n bigint, lines binary"
    ).where("n > 0"))
    longest = longest_within(np.array([row.n for row in measured.select("n").collect()], np.int64), TRAINING_LINES)
    measured = measured.where(F.col("n") <= longest).collect()
    width = line_features("a")[0].shape[1]
    kinds = {row.quality for row in measured}
    model, mean = None, float(np.mean([row.quality for row in measured])) if measured else 1.0
    if len(kinds) == 2:
        chains, wanted = [], []
        for row in measured:
            whole = np.frombuffer(row.lines, np.float32).reshape(-1, width).astype(float)
            parts = [whole[k:k + CHAIN_LINES] for k in range(0, len(whole), CHAIN_LINES)]
            chains += parts
            wanted += [row.quality] * len(parts)
        model = LineModel.fit(chains, np.array(wanted))

    def score(text):
        values, sizes = line_features(text or "")
        if not len(values):
            return (0.0,)
        return (float(np.average(model.good_lines(values), weights=sizes)) if model else mean,)

    source = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"))
    schema = extended(source.select("doc"), "score double")
    return source.mapInArrow(per_text(score, [("score", pa.float64())]), schema)
