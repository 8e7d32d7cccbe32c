"""Exact and near-duplicates against brute force, and on odd rows."""

import random

import numpy as np

from rxchain.llm import exact_duplicates as exact
from rxchain.llm import near_duplicates as near
from rxchain.llm.graph import components
from rxchain.llm.text import shingle_hashes


def _groups(texts: dict[int, str]) -> dict[int, int]:
    """Smallest id that each text reaches over links of at least 75 %, by comparing all pairs."""
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := t.lower().split()) else set()
            for i, t in texts.items()}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and least[b] < least[a] and \
                        100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a], changed = least[b], True
    return least


def test_trie_splits_edges_and_tells_prefixes_apart():
    trie = exact.PatriciaTrie()
    keys = [b"", b"abc", b"abd", b"ab", b"abcde", b"x"]
    for n, key in enumerate(keys):
        assert trie.terminal(key)[2] is None
        trie.terminal(key)[2] = n
    assert [trie.terminal(k)[2] for k in keys] == list(range(len(keys)))


def test_small_tries_find_the_same_owners(spark, monkeypatch):
    monkeypatch.setattr(exact, "TRIE_BYTES", 1)  # in tasks only where they share this process's module
    docs = spark.createDataFrame([(i, f"text {i % 7}") for i in range(100, 0, -1)], "doc_id long, text string")
    rows = exact.exact_duplicates(docs.repartition(5)).collect()
    expected = {r: min(i for i in range(1, 101) if i % 7 == r) for r in range(7)}
    assert len(rows) == 100
    assert all(r.keep_id == expected[r.doc_id % 7] and r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_exact_duplicates_on_odd_rows(odd_docs, no_docs):
    rows = exact.exact_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {(r.doc_id, r.keep_id, r.group_size) for r in rows}
    assert {(5, 3, 3), (3, 3, 3), (None, 3, 3), (1, 1, 2), (2, 1, 2), (4, 4, 1), (9, 9, 2)} <= found
    assert sum(r.kept for r in rows if r.doc_id == 9) == 1
    left = exact.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == sum(r.kept for r in rows)
    assert exact.exact_duplicates(no_docs).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(4)
    texts = {}
    for family in range(6):
        base = [f"f{family}w{i}" for i in range(80)]
        for _ in range(12):  # edits from none to many, so that some copies are linked only through others
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 3, 4, 6])):
                copy[draw.randrange(80)] = f"e{draw.random()}"
            texts[draw.randrange(10**6)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near.near_duplicates(docs).collect()} == _groups(texts)


def test_block_comparison_finds_a_link_to_each_other_label():
    import pandas as pd

    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(words[: 50 - n]) for n in range(4)] + ["something else entirely with six words"]
    rows = pd.DataFrame({"node": [1, 2, 3, 4, 5], "label": [1, 2, 1, 4, 5], "first": [False, True, False, False, False],
                         "text": texts})
    labels = dict(zip(rows["node"], rows["label"]))
    links = near._compare_block(rows).to_numpy().tolist()
    assert [a for a, _ in links] == [2, 2] and sorted(labels[b] for _, b in links) == [1, 4]


def test_thinned_links_keep_components_and_grow_with_the_texts(spark):
    links = [(centre, text) for text in range(100, 1100) for centre in range(text % 7, 30)]
    thin = near._thinned(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(links) > 25_000 and len(thin) < 1000 + 30 * 7
    assert {text for _, text in thin} | {centre for centre, _ in thin} == set(range(30)) | set(range(100, 1100))
    assert {r.label for r in components(spark.createDataFrame(thin)).collect()} == {0}


def test_likely_similarity_is_close_to_the_truth():
    words = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    for shared in (0, 500, 900):
        a, b = np.unique(words[:1000]), np.unique(words[1000 - shared : 2000 - shared])
        pair = [near.registers(x)[None, :].astype(np.int64) for x in (a, b)]
        guess = near.likely_similarity(*pair, np.array([1000.0]), np.array([1000.0]))[0]
        assert abs(guess - shared / (2000 - shared)) < 0.15
    both = np.maximum(near.registers(words[:50]), near.registers(words[50:90]))
    assert (both == near.registers(words[:90])).all()


def test_near_duplicates_on_odd_rows(odd_docs, no_docs):
    rows = near.near_duplicates(odd_docs).collect()
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in rows}
    assert len(rows) == odd_docs.count()
    assert {(5, 56, 3), (9, 56, 3), (None, 56, 3), (1, 0, 1), (2, 0, 2), (4, 0, 4), (6, 1, 6), (7, 1, 6)} <= found
    assert near.drop_near_duplicates(odd_docs).count() == sum(r.kept for r in rows)
    assert near.near_duplicates(no_docs).count() == 0


def test_shingles_need_five_words_or_take_them_all():
    assert len(shingle_hashes("a b c d e f")) == 2 and len(shingle_hashes("a b")) == 1 and len(shingle_hashes(None)) == 0
    assert shingle_hashes("A b\x0bC")[0] == shingle_hashes("a B c")[0] != shingle_hashes("a b c")[0]
