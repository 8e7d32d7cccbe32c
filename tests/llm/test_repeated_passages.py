"""Sorted suffixes and repeated passages against brute force."""

import random

from rxchain.llm.repeated_passages import find_repeats, text_blocks, without_repeats
from rxchain.llm.suffixes import common_prefix, deep_shallow_order


def _covered(texts: list[bytes], least: int) -> list[set[int]]:
    """Bytes of each text that a string standing at two places covers, by trying all strings."""
    places: dict[bytes, int] = {}
    for text in texts:
        for at in range(len(text) - least + 1):
            places[text[at : at + least]] = places.get(text[at : at + least], 0) + 1
    return [{b for at in range(len(text) - least + 1) if places[text[at : at + least]] > 1
             for b in range(at, at + least)} for text in texts]


def _random_text(draw: random.Random, length: int) -> str:
    return "".join(draw.choice("abcdefgh é") for _ in range(length))


def test_order_and_shared_prefixes_match_plain_sorting():
    draw = random.Random(1)
    for size in (1, 2, 5, 60):
        stems = [bytes(draw.choices(b"ab", k=draw.randrange(0, 90))) for _ in range(4)]
        strings = [draw.choice(stems) + bytes(draw.choices(b"abc", k=draw.randrange(0, 3))) for _ in range(size)]
        order, shared = deep_shallow_order(strings)
        assert sorted(order) == list(range(size))
        assert [strings[i] for i in order] == sorted(strings)
        assert shared == [0] + [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])]


def test_blocks_cover_every_start():
    text = _random_text(random.Random(2), 3000).encode()
    covered = {at for first, starts, *_ in text_blocks(text) for at in range(first, first + starts)}
    assert covered == set(range(len(text) - 400 + 1))


def _check(spark, texts: list[str | None], least: int = 400):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = without_repeats(find_repeats(docs, least=least)).collect()
    data = [(text or "").encode() for text in texts]
    expected = _covered(data, least)
    assert len(rows) == len(texts)
    for row in rows:
        found = {b for s in row.repeats for b in range(s.start, s.end)}
        assert found == expected[row.doc_id], row.doc_id
        assert row.kept == bytes(b for n, b in enumerate(data[row.doc_id]) if n not in found)
        assert all(a.end < b.start for a, b in zip(row.repeats, row.repeats[1:]))


def test_repeats_match_brute_force(spark):
    draw = random.Random(3)
    shared = [_random_text(draw, n) for n in (390, 400, 401, 700, 1500)]
    texts = []
    for _ in range(40):  # passages within other text, cut short at random, and at the very beginning or end
        parts = [_random_text(draw, draw.choice([0, 1, 30, 600]))]
        for _ in range(draw.randrange(3)):
            passage = draw.choice(shared)
            parts += [passage[draw.choice([0, 0, 1, 150]) :], _random_text(draw, draw.choice([0, 2, 300]))]
        texts.append("".join(parts))
    _check(spark, texts + [None, "", "x" * 399, "y" * 900, "one line\n" * 100, texts[0], texts[0]])


def test_blocks_too_many_to_sort_are_compared_by_hash(spark, monkeypatch):
    monkeypatch.setattr("rxchain.llm.repeated_passages.SORTED_TOGETHER", 3)
    draw = random.Random(4)
    passage = _random_text(draw, 500)
    _check(spark, [_random_text(draw, 200) + passage + _random_text(draw, 200) for _ in range(12)])


def test_repeats_on_odd_rows(odd_docs, no_docs):
    rows = find_repeats(odd_docs.withColumnRenamed("leaks", "repeats")).collect()
    assert len(rows) == odd_docs.count() and rows[0].asDict().keys() == {*odd_docs.columns, "repeats"} - {"leaks"}
    assert all(r.repeats for r in rows if r.doc_id == 9)  # equal rows repeat each other
    assert find_repeats(no_docs).count() == 0


def test_a_place_reached_from_two_anchors_is_no_repeat(spark):
    text = _random_text(random.Random(5), 1_200_000).encode()
    firsts = [block[:3] for block in text_blocks(text)]
    assert len(set(firsts)) == len(firsts)
    _check(spark, [text[:200_000].decode("utf-8", "ignore")])


def test_smaller_blocks_keep_apart_places_and_keep_partners(spark, monkeypatch):
    monkeypatch.setattr("rxchain.llm.repeated_passages.SORTED_TOGETHER", 1)
    draw = random.Random(6)
    passages = [_random_text(draw, 390) for _ in range(60)]  # just over 400 bytes
    _check(spark, [_random_text(draw, 90) + p + _random_text(draw, 90) for p in passages for _ in range(3)])
