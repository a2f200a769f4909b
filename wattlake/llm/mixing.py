"""Document rates that bring a corpus to target shares of its domains.

Documents belong to domains softly: a naive Bayes classifier, counted from
labelled documents, gives each a probability per domain.  Projected gradient
steps then fit nonnegative rates, so that the expected tokens of each domain
match its target.  Everything is DataFrame expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.tasks import saved

# Share of the tokens that each domain should have.
TARGETS = {"clean": 0.93, "poor": 0.07, "toxic": 0.0}
# How strongly rates are held near 1 beside meeting the targets.
HOLD = 0.002
STEPS = 40
# Steps end when none of the domains moves by more than this share.
STILL = 5e-4
# Labelled documents from which the words of toxic texts are counted: at most
# this many, those of the smallest id hashes.
LEXICON_ROWS = 4_000

_TRAITS = ("capitals", "signs", "variety", "hits")
_HIGHEST = {"capitals": 5, "signs": 5, "variety": 5, "hits": 3}


def _beginnings(text: Column) -> Column:
    """The first five letters of each word, in lower case."""
    return F.transform(F.split(F.lower(text), " "), lambda word: F.substring(word, 1, 5))


def _domain() -> Column:
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")


def _toxic_words(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Word beginnings that occur almost only in toxic documents."""
    chosen = labels.select("id", "toxic").dropna().orderBy(F.xxhash64("id"), "id").limit(LEXICON_ROWS)
    words = docs.select("id", "text").join(F.broadcast(chosen), "id")
    words = words.select("toxic", F.explode(F.array_distinct(_beginnings(F.col("text")))).alias("word")).where("length(word) >= 4")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("docs"))
    return [row.word for row in counts.where("bad >= 4 and bad >= 0.8 * docs").orderBy("word").collect()]


def _with_traits(docs: DataFrame, words: list[str]) -> DataFrame:
    """Tokens (words) of each text and its traits in a few steps each."""
    beginnings = _beginnings(F.col("text"))
    lexicon = F.array(*map(F.lit, words)).cast("array<string>")
    left = lambda kept: F.length(F.regexp_replace("text", f"[^{kept}]+", ""))
    measured = docs.withColumn("_words", beginnings).withColumns({
        "tokens": F.when(F.length(F.trim("text")) > 0, F.size("_words")).otherwise(0).cast("bigint"),
        "capitals": F.floor(10 * left("A-Z") / F.greatest(F.length("text"), F.lit(1))),
        "signs": F.floor(5 * left("#$%&*|!") / F.size("_words")),
        "variety": F.floor(F.log2(F.size("_words") / F.size(F.array_distinct("_words")))),
        "hits": F.size(F.array_intersect("_words", lexicon)),
    })
    steps = {t: F.coalesce(F.least(F.col(t), F.lit(_HIGHEST[t])), F.lit(0)).cast("int") for t in _TRAITS}
    return measured.withColumns(steps).withColumn("tokens", F.coalesce("tokens", F.lit(0))).drop("_words")


def _probabilities(cells: DataFrame, domains: list[str]) -> DataFrame:
    """Adds array ``shares``: the probability of each domain for each combination of traits."""
    everything = Window.partitionBy()
    for domain in domains:
        labelled = F.sum(domain).over(everything)
        score = F.log(labelled + 1)
        for trait in _TRAITS:
            alike = F.sum(domain).over(Window.partitionBy(trait))
            score += F.log((alike + 0.5) / (labelled + 0.5 * (_HIGHEST[trait] + 1)))
        cells = cells.withColumn(f"_{domain}", score)
    top = F.greatest(*(f"_{d}" for d in domains))
    cells = cells.withColumn("_odds", F.array(*(F.exp(F.col(f"_{d}") - top) for d in domains)))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)
    return cells.withColumn("shares", F.transform("_odds", lambda x: x / total))


def _rate(misses: list[list[float]]) -> Column:
    """The rate after one projected step for each vector of missed targets so far."""
    start = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead"), F.lit(1.0).alias("step"))
    if not misses:
        return start
    history = F.array(*(F.array(*map(F.lit, miss)) for miss in misses))

    def move(state, miss):
        slope = F.aggregate(F.zip_with("shares", miss, lambda s, m: s * m), F.lit(0.0), lambda a, b: a + b)
        rate = F.greatest(F.lit(0.0), state["ahead"] - (slope + HOLD * (state["ahead"] - 1)) / (1 + HOLD))
        step = (1 + F.sqrt(1 + 4 * state["step"] * state["step"])) / 2
        ahead = rate + (state["step"] - 1) / step * (rate - state["rate"])
        return F.struct(rate.alias("rate"), ahead.alias("ahead"), step.alias("step"))

    return F.aggregate(history, start, move)


def mix_to_targets(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document row as a struct ``doc`` beside its ``rate`` in the mix.

    ``tokens`` counts its words, ``shares`` maps each domain to the
    probability that the document belongs to it, ``rate`` is how often it
    should be read on average and ``copies`` a whole number near it, drawn by
    the hash of the id.  ``labels`` has the id column, ``quality`` and
    ``toxic``; rows without a usable label are ignored, and of repeated ids
    the worst label counts.  Null and empty texts have no tokens and rate 1.
    Where no nonnegative rates meet all targets, they come as near as they can.
    Without labels all domains are equally likely and every rate is near 1.
    """
    domains = list(targets)
    wanted = [weight / sum(targets.values()) for weight in targets.values()]
    known = labels.groupBy(F.col(id_column).alias("id")).agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    known = known.where("id is not null")
    source = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    words = _toxic_words(source, known)

    traits = _with_traits(source.select("id", "text"), words).select("id", "tokens", *_TRAITS)
    counted = traits.join(known.select("id", _domain().alias("domain")), "id", "left")
    # documents with the same traits have the same shares and rate, so a small table stands for all
    cells = counted.groupBy(*_TRAITS).agg(
        F.sum("tokens").alias("tokens"), *(F.count_if(F.col("domain") == d).alias(d) for d in domains)
    )
    cells = saved(_probabilities(cells, domains).select(*_TRAITS, "tokens", "shares").coalesce(1))

    total = cells.agg(F.sum("tokens")).first()[0] or 0
    misses: list[list[float]] = []
    before = None
    while total and len(misses) < STEPS:
        state = cells.select("tokens", "shares", _rate(misses).alias("state"))
        sums = lambda rate: [F.sum(F.col("tokens") / total * F.col(rate) * F.col("shares")[k]) for k in range(len(domains))]
        row = state.agg(*sums("state.ahead"), *sums("state.rate")).first()
        ahead, now = row[:len(domains)], row[len(domains):]
        if before and max(abs(a - b) for a, b in zip(now, before)) < STILL:
            break
        before = now
        misses.append([float(a - b) for a, b in zip(ahead, wanted)])
    rates = cells.select(*_TRAITS, "shares", _rate(misses)["rate"].alias("rate"))

    mixed = _with_traits(source, words).join(F.broadcast(rates), list(_TRAITS))
    rate = F.when(F.col("tokens") > 0, F.col("rate")).otherwise(1.0)
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    return mixed.select(
        "doc", "tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "shares").alias("shares"),
        rate.alias("rate"), (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int").alias("copies"),
    )
