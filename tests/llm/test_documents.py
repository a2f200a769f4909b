"""Each operation on a small table with odd rows.  All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattlake.llm import decontamination, line_quality, mixing, ngram_join, passages, secrets, tasks, toxicity, vector_neighbours
from wattlake.llm.components import connected_components
from wattlake.llm.words import common, shingle_set


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    texts = {}
    for group in range(12):
        base = prose(rng, rng.randint(4, 120)).split()
        for _ in range(6):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = prose(rng, 1)
            texts[len(texts) + 1] = " ".join(words)
    return texts | {900: None, 901: "", 902: " \n", 903: "one", 904: "ONE"}


def _docs(spark, texts):
    # columns named like those that the operations add
    return spark.createDataFrame([(k, t, "s", 1.0) for k, t in texts.items()], "doc_id bigint, text string, component_id string, score double")


def _groups(keys, linked):
    low = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            if low[a] != least or low[b] != least:
                low[a] = low[b] = least
                changed = True
    return low


def test_similar_documents_equal_brute_force(spark, texts):
    sets = {k: shingle_set(t) for k, t in texts.items()}
    linked = []
    for a in sets:
        for b in sets:
            both = common(sets[a], sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                linked.append((a, b))
    expected = _groups(sets, linked)
    found = ngram_join.similar_documents(_docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}
    assert ngram_join.similar_documents(_docs(spark, texts).limit(0)).count() == 0


def test_similar_sets_share_the_signatures_they_need():
    rng = np.random.default_rng(9)
    for size in [*range(2, 60), 125, 126, 500, 1999]:
        for percent in (80, 90):
            small = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            # as unlike as the limit allows: by more elements, and by other ones
            more = np.concatenate((small, rng.integers(0, 1 << 63, size * 100 // percent - size, dtype=np.uint64)))
            changed = small.copy()
            n = size * (100 - percent) // (100 + percent)
            changed[:n] = rng.integers(0, 1 << 63, n, dtype=np.uint64)
            for other in (more, changed):
                if set(other.tolist()) == set(small.tolist()):
                    continue
                found = [{b: (n, set(h.tolist())) for b, n, h in ngram_join.signatures(np.sort(s), percent)} for s in (small, other)]
                assert any(
                    len(found[0][b][1] & found[1][b][1]) >= max(found[0][b][0], found[1][b][0]) for b in found[0].keys() & found[1].keys()
                ), (size, percent)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (200, 300), (300, 200)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {
        **{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 120)}, 200: 200, 300: 200
    }


def test_similar_vectors_are_found(spark):
    rng = np.random.default_rng(8)
    rows = []
    for group in range(60):
        base = rng.normal(size=16)
        for _ in range(5):
            rows.append((len(rows), (base + rng.normal(size=16) * 0.22).tolist(), group % 3))
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [], 0)]
    units = np.array([r[1] for r in rows[:300]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    same = np.array([r[2] for r in rows[:300]])
    linked = (units @ units.T >= 0.93) & (same[:, None] == same[None]) & ~np.eye(300, dtype=bool)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_neighbours.similar_vectors(vectors, block_rows=20).collect()}
    assert len(found) == len(rows)
    assert all(found[k].n_links <= linked[k].sum() for k in range(300))
    assert sum(found[k].n_links for k in range(300)) >= 0.9 * linked.sum() > 0
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 905))


def test_links_within_a_large_group_are_found(spark):
    rng = np.random.default_rng(11)
    units = rng.normal(size=(6000, 64))
    units[:2000] = units[0] + rng.normal(size=(2000, 64)) * 0.22  # a third of the rows are near copies
    vectors = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(units)], "vec_id bigint, embedding array<double>, label int")
    units /= np.linalg.norm(units, axis=1)[:, None]
    links = (units @ units.T >= 0.93).sum() - len(units)
    found = vector_neighbours.similar_vectors(vectors).agg(F.sum("n_links")).first()[0]
    assert links >= found >= 0.9 * links > 0


def test_benchmark_passages_and_offsets(spark):
    items = [(1, "a b c d e f g h i j k l"), (2, "Short one"), (3, None), (4, "...")]
    docs = {1: "x! A, b; c d e f g h i j k l z", 2: "a b c d e f g h i", 3: "é the SHORT-one", 4: None, 5: ""}
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for limit in (decontamination.AUTOMATON_BYTES, 10):  # one pass and several
        found = decontamination.find_passages(_docs(spark, docs), benchmark, automaton_bytes=limit)
        found = {r.doc.doc_id: r for r in found.collect()}
        assert {k: r["items"] for k, r in found.items()} == {1: ["1"], 2: [], 3: ["2"], 4: [], 5: []}
        assert [tuple(h) for h in found[1].hits] == [(1, 13)] and found[1].n_words == 14
        assert [docs[3][s.start:s.end] for s in found[3].spans] == ["SHORT-one"]


def test_repeated_passages_between_documents(spark):
    rng = random.Random(9)
    passage = prose(rng, 60)
    docs = {k: f"{prose(rng, 40)} {passage if k < 4 else ''} {prose(rng, 30)}" for k in range(1, 9)} | {10: None, 11: ""}
    found = {r.doc_id: r for r in passages.repeated_passages(_docs(spark, docs)).collect()}
    assert set(found) == {1, 2, 3}
    assert not found[1].removed and found[2].removed and found[3].removed
    assert all(docs[k][s.start:s.end] in passage for k in found for s in found[k].repeated)


def test_only_pieces_to_compare_leave_the_texts(spark):
    rng = random.Random(15)
    texts = [prose(rng, 400) for _ in range(20)]
    keys = np.concatenate([passages._keys(passages.pieces(text)[0]) for text in texts])
    wanted = set(keys[::10].tolist())
    held = tasks.KeyFilter(spark.createDataFrame([(k,) for k in wanted], "piece bigint"))
    batch = pa.record_batch([pa.array(texts), pa.array(range(20)), pa.array(range(20))], ["text", "id", "copy"])
    for run in (passages._contents(held), passages._places(held)):
        sent = {k for part in run([batch]) for k in part.column("piece").to_pylist()}
        assert wanted <= sent and len(sent) < len(wanted) + 0.1 * len(keys)


def test_long_lists_of_pieces_give_the_same_passages(spark, monkeypatch):
    rng = random.Random(16)
    shared = [prose(rng, 70) for _ in range(5)]
    docs = _docs(spark, {k: f"{prose(rng, 40)} {shared[k % 5]} {prose(rng, 1)} {shared[k % 3]}" for k in range(1, 31)})
    found = sorted(passages.repeated_passages(docs).collect())
    monkeypatch.setattr(tasks, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(tasks, "FILTER_BITS", 1 << 15)
    assert len(found) == 30 and sorted(passages.repeated_passages(docs).collect()) == found


@pytest.mark.parametrize("block", [3, passages.BLOCK_PIECES])
def test_similar_pieces_link_beside_an_unlike_smaller_one(spark, block):
    # pieces 1 and 4-8 are unlike all others; 2 and 3 differ in two of 20 shingles
    rows = {k: np.arange(20, dtype=np.uint32) + 100 * k for k in (1, 2, 4, 5, 6, 7, 8)}
    rows[3] = np.concatenate((rows[2][2:], [7, 8])).astype(np.uint32)
    members = spark.createDataFrame([(9, k, 1) for k in rows], "band bigint, piece bigint, smallest bigint")
    contents = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in rows.items()], "piece bigint, shingles binary")
    groups = spark.createDataFrame([], "piece bigint, group bigint")
    links = passages._remaining_links(members, groups, contents, 0.8, block).collect()
    assert {frozenset(link) for link in links} == {frozenset((2, 3))}


def test_unlike_pieces_of_a_band_are_left_out():
    # in band 9 pieces 1 and 3 may be similar, as may 2 and 5, while 4 is unlike all; band 8 holds two unlike ones
    near, far = (1 << 20) - 1, ((1 << 20) - 1) << 30
    rows = [(9, 1, near), (9, 2, far), (9, 3, near ^ 0b1111), (9, 4, near ^ far), (9, 5, far), (9, 5, far), (8, 1, near), (8, 2, far)]
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["band", "piece", "bitmap"])
    found = pa.Table.from_batches(passages._band_members(0.8)([batch])).to_pylist()
    assert sorted((r["smallest"], r["piece"]) for r in found) == [(1, 1), (1, 3), (2, 2), (2, 5)]
    assert len({r["band"] for r in found}) == 2


def test_variants_of_a_passage_form_one_group(spark):
    rng = random.Random(12)
    base, docs = prose(rng, 24).split(), {}
    for k in range(1, 151):  # up to three words differ at each end
        low, high = rng.randint(0, 3), rng.randint(0, 3)
        docs[k] = " ".join([prose(rng, 1) for _ in range(low)] + base[low:24 - high] + [prose(rng, 1) for _ in range(high)])
    sets = {k: shingle_set(text) for k, text in docs.items()}
    bands = {}
    for batch in passages._band_rows(passages.tuned_bands(), 2)([pa.record_batch([pa.array(docs.values())], ["text"])]):
        for band, piece in zip(*(column.to_pylist() for column in batch.columns)):
            bands.setdefault(band, set()).add(piece)
    names = {int(passages._keys(passages.pieces(text)[0])[0]): k for k, text in docs.items()}
    partners = set()
    for held in bands.values():
        held = [names[piece] for piece in held]
        for a in held:
            both = {b: common(sets[a], sets[b]) for b in held if b != a}
            if any(n >= 0.8 * (len(sets[a]) + len(sets[b]) - n) for b, n in both.items()):
                partners.add(a)
    found = {r.doc_id for r in passages.repeated_passages(_docs(spark, docs)).collect()}
    assert found >= partners and len(partners) > 50


def test_repeated_passages_are_reported_whole(spark):
    rng = random.Random(13)
    docs, places = {}, {}
    for k in range(20):
        passage = "é " + prose(rng, 50 + 5 * k)
        for number in (2 * k + 1, 2 * k + 2):
            before = prose(rng, 40) + f" {number} "
            docs[number] = f"{before}{passage} x{number} {prose(rng, 30)}"
            places[number] = [(len(before), len(before) + len(passage))]
    found = {r.doc_id: r for r in passages.repeated_passages(_docs(spark, docs)).collect()}
    assert found.keys() == places.keys()
    for k, row in found.items():
        (span,), ((start, end),) = row.repeated, places[k]
        assert span.start <= start and end <= span.end
        # a piece at the edge may be similar without being equal: two of its words may differ
        assert len(docs[k][span.start:start].split() + docs[k][end:span.end].split()) <= 2
        assert row.removed == (row.repeated if k % 2 == 0 else [])


def test_secrets_of_odd_rows(spark):
    docs = {1: "é token=abcdefgh", 2: None, 3: ""}  # made up
    found = {r.doc.doc_id: r for r in secrets.scan_secrets(_docs(spark, docs)).collect()}
    assert [tuple(s) for s in found[1].secrets] == [("assign", 2, 16)] and not found[2].secrets and not found[3].secrets
    assert found[1].redacted == "é <assign>" and found[2].redacted is None


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (line_quality.score_quality, "quality")])
def test_models_learn_and_take_odd_rows(spark, score, label):
    rng = random.Random(10)
    marks = {"toxic": "you blockhead", "quality": "fine."}  # an invented insult
    docs = {k: f"{prose(rng, 30)} {marks[label] if k % 2 else '$$$ !!! $$$'}" for k in range(1, 121)} | {900: None, 901: ""}
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 91)] + [(None, 1), (95, None)], f"doc_id bigint, {label} int")
    found = {r.doc.doc_id: r.score for r in score(_docs(spark, docs), labels).collect()}
    assert len(found) == 122 and all(0 <= s <= 1 for s in found.values())
    assert sum((found[k] >= 0.5) == (k % 2 == 1) for k in range(91, 121)) >= 27
    unlabelled = score(_docs(spark, docs), labels.limit(0)).collect()
    assert len(unlabelled) == 122


def test_rates_meet_the_targets(spark):
    rng = random.Random(11)
    docs = {k: prose(rng, 50) if k % 2 else "BUY!! " * 50 for k in range(1, 201)} | {900: None, 901: ""}
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(1, 151)], "doc_id bigint, quality int, toxic int")
    mixed = mixing.mix_to_targets(_docs(spark, docs), labels, {"clean": 0.8, "poor": 0.2}).cache()
    sums = mixed.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("shares")[d]) / F.sum("tokens") for d in ("clean", "poor"))).first()
    assert sums[0] == pytest.approx(0.8, abs=0.02) and sums[1] == pytest.approx(0.2, abs=0.02)
    assert mixed.count() == 202 and mixed.where("rate < 0 or rate is null").count() == 0


def test_reaches_cover_the_words_between_pieces_and_the_outer_ends():
    first = np.array([100, 126, 150, 170, 400])
    back, on = passages._reaches(first, first + 23)
    # the third overlaps the fourth; the last stands alone
    assert back.tolist() == [50, 50, 1, 0, 50] and on.tolist() == [3, 1, 50, 50, 50]


def test_toxicity_with_two_labelled_rows(spark):
    docs = {k: f"text number {k}" for k in range(12)}
    for first in range(0, 12, 2):
        labels = spark.createDataFrame([(first, 0), (first + 1, 1)], "doc_id bigint, toxic int")
        found = toxicity.score_toxicity(_docs(spark, docs), labels).collect()
        assert len(found) == 12 and all(0 <= r.score <= 1 for r in found)


def test_long_documents_train_the_quality_model_to_their_end(spark):
    rng = random.Random(14)
    good = [f"{prose(rng, 9)}." for _ in range(60)]
    # what sets poor documents apart comes after 45 ordinary lines
    docs = {k: "\n".join(good[:45] + (good[45:] if k % 2 else ["$$$ !!! $$$"] * 150)) for k in range(1, 41)} | {50: good[0], 51: "$$$ !!! $$$"}
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 41)], "doc_id bigint, quality int")
    found = {r.doc.doc_id: r.score for r in line_quality.score_quality(_docs(spark, docs), labels).collect()}
    assert found[50] > 0.5 > found[51]
    assert line_quality.longest_within(np.array([5, 1, 3, 9]), 9) == 8
    assert line_quality.longest_within(np.array([7, 7]), 9) == 6
