"""Toxicity scores from boosted trees over a few dense features of a text.

The lexicon is learned: word beginnings that labelled toxic texts use far more
than others.  Trees then weigh how dense those are, how close they stand to
second-person words, and how the text is written; isotonic regression turns
the margin of the trees into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.tasks import extended, per_text, saved, slices
from wattlake.llm.words import lower_bytes

# Labelled rows used for training: at most this many, those of the smallest id hashes.
TRAINING_ROWS = 8_000
# Training rows are dealt to folds; the features of a fold use a lexicon
# learned from the others, so the trees do not trust it too much.
FOLDS = 4
TREES = 12
# Evidence (log-likelihood ratio) from which a word beginning is in the lexicon.
EVIDENCE = 12.0
STRONG_EVIDENCE = 30.0
NEAR_WORDS = 5
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta vous votre tú ti usted ustedes vosotros"
    .encode().split()
)

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_SPACE = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_OBFUSCATED = re.compile(rb"[a-z][0-9@$*!#]+[a-z]")
_WIDTH = 9


def _beginnings(word: bytes) -> list[bytes]:
    """The word itself and its beginnings of 4 to 8 bytes."""
    return [word + b" ", *(word[:n] for n in range(4, min(len(word), 8) + 1))]


def _evidence(toxic: float, clean: float, all_toxic: float, all_clean: float) -> float:
    """Log-likelihood ratio of a term's document counts, 0 unless it leans to toxic."""
    total, share = toxic + clean, all_toxic / max(all_toxic + all_clean, 1)
    if not toxic or not clean + all_clean or toxic <= share * total:
        return 0.0
    parts = toxic * math.log(toxic / (share * total))
    return 2 * (parts + (clean * math.log(clean / ((1 - share) * total)) if clean else 0))


def features(text: str | None, lexicon: dict[bytes, float]) -> list[float]:
    """Dense features of a whole text; an empty one has zeros."""
    if not text:
        return [0.0] * _WIDTH
    lower = lower_bytes(text)
    words = lower.translate(_TO_SPACE).split()
    counts = Counter(words)
    weights = {}
    for word in counts:
        weight = max([lexicon.get(term, 0.0) for term in _beginnings(word)])
        if weight:
            weights[word] = weight
    size, near = max(len(words), 1), 0
    strong = sum(counts[w] for w, weight in weights.items() if weight >= STRONG_EVIDENCE)
    if weights:
        persons = np.flatnonzero([w in SECOND_PERSON for w in words])
        hits = np.flatnonzero([w in weights for w in words])
        if len(persons):
            at = np.searchsorted(persons, hits)
            gap = np.minimum(
                np.abs(persons[np.minimum(at, len(persons) - 1)] - hits), np.abs(persons[np.maximum(at - 1, 0)] - hits)
            )
            near = int((gap <= NEAR_WORDS).sum())
    return [
        sum(counts[w] for w in weights) / size,
        strong / size,
        float(strong),
        max(weights.values(), default=0.0),
        near / size,
        sum(map(text.count, CAPITALS)) / len(text),
        (lower.count(b"!") + lower.count(b"?")) / len(text),
        len(_OBFUSCATED.findall(lower)) / size,
        math.log1p(len(words)),
    ]



def _term_counts(batches):
    """Documents per term, fold and label, summed within the task."""
    counts: Counter = Counter()
    for batch in slices(batches):
        for text, fold, label in zip(*(batch.column(k).to_pylist() for k in range(3))):
            words = set(lower_bytes(text).translate(_TO_SPACE).split())
            for term in {term for word in words for term in _beginnings(word)}:
                counts[term, fold, label] += 1
    items = list(counts.items())
    for start in range(0, len(items), 100_000):
        part = items[start:start + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k, _ in part], pa.binary()), pa.array([k[1] for k, _ in part], pa.int32()),
             pa.array([k[2] for k, _ in part], pa.int32()), pa.array([n for _, n in part], pa.int64())],
            ["term", "fold", "toxic", "docs"],
        )


def _lexicons(rows: DataFrame) -> list[dict[bytes, float]]:
    """One lexicon without each fold, and last the one of all rows."""
    sizes = {(r.fold, r.toxic): r["count"] for r in rows.groupBy("fold", "toxic").count().collect()}
    counts = rows.select("text", "fold", "toxic").mapInArrow(_term_counts, "term binary, fold int, toxic int, docs bigint")
    label = lambda value, fold: F.sum(F.when((F.col("toxic") == value) & (F.col("fold") == fold), F.col("docs")).otherwise(0))
    both = [F.array(*(label(value, fold) for fold in range(FOLDS))).alias(name) for value, name in ((1, "bad"), (0, "good"))]
    terms = counts.groupBy("term").agg(*both)
    share = sum(n for (_, toxic), n in sizes.items() if toxic) / max(sum(sizes.values()), 1)
    total = lambda name: F.aggregate(name, F.lit(0).cast("bigint"), lambda a, b: a + b)
    # seen often, and in toxic texts at least three times more than their share
    terms = terms.where((total("bad") >= 3) & (total("bad") >= 3 * share * (total("bad") + total("good")))).collect()
    found: list[dict[bytes, float]] = []
    for left_out in (*range(FOLDS), None):
        kept = [f for f in range(FOLDS) if f != left_out]
        bad, good = (sum(sizes.get((f, value), 0) for f in kept) for value in (1, 0))
        weights = {bytes(t.term): _evidence(sum(t.bad[f] for f in kept), sum(t.good[f] for f in kept), bad, good) for t in terms}
        found.append({term: weight for term, weight in weights.items() if weight >= EVIDENCE})
    return found


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Each document row as a struct ``doc`` beside its toxicity ``score`` (0 to 1).

    ``labels`` has the id column and ``toxic`` (0 or 1); rows with a null in
    either are ignored, and of repeated ids one label counts.  Only labels of
    ids in ``docs`` train.  Null and empty texts are scored like a text without
    words.  Where fewer than two labels occur, every score is the labels' mean,
    or 0 without any; where the rows set apart for calibration lack a label,
    or the others do, all rows serve for both.
    """
    chosen = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = chosen.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(training_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int"))
    rows = saved(rows.select("text", "toxic", "fold").repartition(16, F.xxhash64("text")))
    source = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"))

    seen = rows.agg(F.avg("toxic").alias("mean"), F.countDistinct("toxic").alias("kinds")).first()
    if seen.kinds < 2:
        return source.select("doc", F.lit(float(seen.mean or 0)).alias("score"))

    lexicons = _lexicons(rows)

    def training_features(batches):
        for batch in slices(batches):
            found = [features(t, lexicons[f]) for t, f in zip(batch.column("text").to_pylist(), batch.column("fold").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.float64())), batch.column("toxic"), batch.column("fold")], ["values", "toxic", "fold"]
            )

    # few rows, which the trees read again and again: two tasks are enough
    measured = saved(rows.mapInArrow(training_features, "values array<double>, toxic int, fold int").coalesce(2))
    measured = measured.select(array_to_vector("values").alias("features"), F.col("toxic").cast("double").alias("label"), "fold")
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    # the trees have not seen the rows that calibrate them
    kept = F.col("fold") == FOLDS - 1
    trained = ~kept
    if measured.select("label", kept.alias("kept")).distinct().count() < 4:  # too few rows to set some of each label apart
        kept = trained = F.lit(True)
    model = GBTClassifier(maxIter=TREES, maxDepth=3, stepSize=0.4, seed=7).fit(measured.where(trained))
    margins = model.transform(measured.where(kept)).select(margin, "label")
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(margins)

    words = lexicons[-1]

    compute = lambda text: (features(text, words),)
    schema = extended(source.select("doc"), "values array<double>")
    scored = source.mapInArrow(per_text(compute, [("values", pa.list_(pa.float64()))]), schema)
    scored = model.transform(scored.withColumn("features", array_to_vector("values"))).select("doc", margin)
    return calibration.transform(scored).select("doc", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
