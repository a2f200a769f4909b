"""The document manifest, token alignment and top-k search against plain
versions over small tables.  All texts and vectors are made up."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wattlake.llm import hash_states, manifest, queries, token_alignment, top_products

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, proof int, block int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _folder(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


# ------------------------------------------------------------- hash states


def test_stored_states_go_on_like_the_standard_hash():
    digests = np.random.default_rng(2).integers(0, 256, (3, 50, 32), dtype=np.uint8)
    states = hash_states.start(50)
    for count in range(1, 4):
        states = hash_states.absorb_digest(states, hash_states.from_bytes(digests[count - 1].tobytes()))
        states = hash_states.from_bytes(hash_states.to_bytes(states).tobytes())
        got = hash_states.to_bytes(hash_states.finish(states, 64 * count))
        want = [sha(*(digests[k, i].tobytes().hex() for k in range(count))) for i in range(50)]
        assert [row.tobytes().hex() for row in got] == want


# ---------------------------------------------------------------- manifest


def _tree(nodes):
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            proofs[i] += nodes[k ^ 1:(k ^ 1) + 1]
            at[i] = k // 2
        nodes = [sha(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], proofs


def _manifest(rows):
    """``{leaf: (doc_id, subroot, root, proof_sha256)}``"""
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    langs = defaultdict(list)
    for doc_id, body, lang, source, n_chars, *_ in rows:
        langs[lang].append((doc_id is not None, doc_id or 0, sha(*map(text, (doc_id, source, lang, n_chars, body)))))
    names = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_tree([leaf for _, _, leaf in sorted(langs[name])]) for name in names]
    root, above = _tree([subroot for subroot, _ in trees])
    return {
        leaf: (key if known else None, subroot, root, sha(*proof, *up))
        for name, (subroot, proofs), up in zip(names, trees, above)
        for (known, key, leaf), proof in zip(sorted(langs[name]), proofs)
    }


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    rng = random.Random(3)
    langs = ["en"] * 40 + ["zz", "é", None, ""]
    rows = [(k, f"text {k} é", rng.choice(langs), "s", k if k % 5 else None, "x", 1, 1) for k in range(150)]
    rows += [(500, None, "lone", None, None, None, None, None), (501, "", "en", "", 0, None, None, None)]
    rows += [(None, "no id", "en", "s", 5, None, None, None), (7, "another row of this id", "en", "s", 3, None, None, None)]
    found = queries.document_manifest(spark, _folder(spark, tmp_path, "documents", rows, DOCS)).collect()
    assert {r.leaf: (r.doc_id, r.subroot, r.root, r.proof_sha256) for r in found} == _manifest(rows)
    assert len(found) == len(rows)
    lengths = {r[0]: r[4] for r in rows if r[0] != 7}
    for r in found:
        if r.doc_id not in (None, 7):
            changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and lengths[r.doc_id] is not None
            assert r.verified == (r.folded_root == r.root) == (not changed)


def test_manifest_of_many_bands_is_the_same(spark):
    rows = [(k, "one" if k % 7 else None, sha(str(k))) for k in range(100)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, digest string")
    found = [{r.doc_id: r for r in manifest.build_manifest(table, band_levels=n).collect()} for n in (2, 12)]
    assert found[0] == found[1] and len(found[0]) == 100


def test_manifest_of_an_empty_table(spark, tmp_path):
    assert queries.document_manifest(spark, _folder(spark, tmp_path, "documents", [], DOCS)).collect() == []


# --------------------------------------------------------------- alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def _aligned(texts, tokenizers):
    """``{doc_id: (n_a, n_b, n_groups, n_links, n_best, count_sum, digest)}``, one token pair at a time."""
    first, second = tokenizers
    characters = token_alignment._byte_characters()
    documents, held = {}, Counter()
    for key, text in texts.items():
        documents[key] = None
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text, out_type=str)
        bytes_a = [bytes(characters[c] for c in t) for t in a.tokens]
        bytes_b = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        ends_a, ends_b, links = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b))), Counter()
        ids_b = second.encode(text)
        for i, x in enumerate(a.ids):
            for j, y in enumerate(ids_b):
                if max(ends_a[i] - len(bytes_a[i]), ends_b[j] - len(bytes_b[j])) < min(ends_a[i], ends_b[j]):
                    links[x, y] += 1
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            inside = [[str(t) for t, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a.ids, ends_a), (ids_b, ends_b))]
            groups.append("|".join(map(",".join, inside)))
            start = end
        documents[key] = len(a.ids), len(b), len(groups), links, sha(";".join(groups))
        held.update(links.keys())
    highest = defaultdict(int)
    for (x, _), count in held.items():
        highest[x] = max(highest[x], count)
    return {
        key: (0,) * 6 + ("",) if not found else (
            *found[:3], sum(found[3].values()), sum(n for p, n in found[3].items() if held[p] == highest[p[0]]),
            sum(n * held[p] for p, n in found[3].items()), found[4],
        ) for key, found in documents.items()
    }


@pytest.mark.parametrize("words", [40, 4_000_000])
def test_alignment_equals_pair_by_pair(spark, tokenizers, words):
    rng = random.Random(5)
    bits = ["the", "a", "naïve", "word,", "don't", "x=1;\r", "  ", "\n", "\t", "<|endoftext|>", "</s>", "日本", "123", " ", "tokenization"]
    texts = {k: " ".join(rng.choices(bits, k=rng.randint(1, 30))) for k in range(60)}
    texts |= {100: None, 101: "", 102: " ", 103: "\n", 104: "▁ written out", 105: "a" * 300, 106: "the " * 400, 107: "end  ", 108: "\r\n"}
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in texts.items()], "doc_id bigint, text string, place int, pair string")
    found = token_alignment.align_tokens(docs.coalesce(1), block_words=words).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found}
    assert got == _aligned(texts, tokenizers)
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


def test_counts_of_many_new_words_add_up_at_once(tokenizers):
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment._Aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    text = " ".join(f"word{k}" for k in range(3000))
    numbers = aligner.numbers(f" {text}")
    assert len(numbers) == len(aligner.links) == 3000
    n_a, n_b, _, n_links = aligner.counts[numbers].sum(axis=0)
    assert (n_a, n_b) == (len(tokenizers[0].encode(f" {text}", add_special_tokens=False).ids), len(tokenizers[1].encode(text)))
    assert n_links == sum(map(len, aligner.links))


def test_bitmaps_give_back_their_documents():
    rng = np.random.default_rng(4)
    held = {7: [3], 9: range(4096), 12: sorted(rng.choice(4096, 255, False)), 13: sorted(rng.choice(4096, 256, False))}
    pairs = np.repeat(list(held), [len(d) for d in held.values()])
    names, bitmaps = token_alignment._bitmaps(pairs, np.concatenate([np.array(d, np.int64) for d in held.values()]))
    assert [len(b) for b in bitmaps.to_pylist()] == [2, 512, 510, 512]
    row, doc = token_alignment._read_bitmaps(bitmaps.slice(1))
    assert set(zip(names[1:][row].tolist(), doc.tolist())) == {(p, d) for p, docs in held.items() if p > 7 for d in docs}


# ------------------------------------------------------------------- top k


@pytest.mark.parametrize("block", [30, 8192])
def test_top_products_equal_all_products(spark, block):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 6)) * (rng.random(6) < 0.8)
    vectors[50:150] = vectors[50]  # a third of the rows are equal
    vectors[200] = 0
    rows = [(k, v.tolist(), "x", 1) for k, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 6, [float("inf")] * 6, [None] * 6, [1.0, 2.0]]
    rows += [(1000 + 50 * k, v, None, None) for k, v in enumerate(odd)] + [rows[0], (None, rows[0][1], "", 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, block string, rank int")
    whole = np.floor(256 * vectors).astype(np.int64)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        want += [(q, r + 1, k, scores[k]) for r, k in enumerate(best)]
    found = top_products.top_products(table, table.where("vec_id % 50 = 0"), block_rows=block)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert top_products.top_products(table.limit(0), table.limit(0)).count() == 0
    assert top_products.top_products(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2


def test_a_search_stops_before_the_ends_of_the_lists():
    rng = np.random.default_rng(1)
    lists = top_products._Lists(np.arange(5001), np.vstack((np.array([1000, 0, 0, 0]), rng.integers(-9, 9, (5000, 4)))))
    lists.rows[:, 200:-200] = 5001  # no such row: reading on would fail
    places, scores = lists.best(-1, np.array([5, 1, -1, 0]), 1)
    assert places.tolist() == [0] and scores.tolist() == [5000]
