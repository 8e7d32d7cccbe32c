"""Benchmark items in documents against counting all shingles."""

import random

from rxchain.llm.contamination import find_contamination


def _shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_leaks_match_all_pairs(spark):
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(5000)}"
    items = {n: " ".join(word() for _ in range(draw.choice([6, 12, 30, 70, 200]))) for n in range(40)}
    docs = {}
    for n in range(120):  # whole, cut and changed items within texts of all lengths
        words = [word() for _ in range(draw.choice([0, 5, 100, 3000]))]
        for item in draw.sample(sorted(items), draw.randrange(3)):
            part = items[item].split()[: draw.choice([None, None, -1, 5])]
            if draw.random() < 0.3:
                part[len(part) // 2] = "changed"
            at = draw.randrange(len(words) + 1)
            words[at:at] = part
        docs[n] = " ".join(words)
    found = find_contamination(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                               spark.createDataFrame(list(items.items()), "item_id long, text string"))
    expected = {(d, i) for d, text in docs.items() for i, item in items.items()
                if len(_shingles(item) & _shingles(text)) >= 0.75 * len(_shingles(item))}
    assert len(expected) > 50
    assert {(r.doc_id, leak.item_id) for r in found.collect() for leak in r.leaks} == expected
