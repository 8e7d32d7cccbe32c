"""Collocations against plain counting."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from rxchain.llm import collocations
from rxchain.llm.collocations import find_collocations


def _expected(docs: list[tuple[str | None, str | None]], least: int, best: int) -> set[tuple]:
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, n, p.decode(), -a, l, r, totals[lang], -score) for n, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1)}
    return out


@pytest.mark.parametrize("shards", [2, 3])
def test_collocations_match_plain_counting(spark, monkeypatch, shards):
    monkeypatch.setattr(collocations, "SHARDS", shards)
    draw = random.Random(shards)
    words = ["New", "york", "city", "é", "a", "b", "c", "the", "of", "x\x1fy", "rare"]
    docs = []
    for n in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", " ", ". ", "\n", ","]) for _ in range(draw.randrange(60)))
        docs.append((draw.choice(["en", "en", "de", None]), text + draw.choice(["", "New York City", "the end of it"])))
    # Some phrases are frequent only in the last texts, so that they join in late.
    docs += [("en", f"late comers only here {n % 3}") for n in range(12)] + [("fr", None), (None, ""), ("fr", "Seul")]
    table = spark.createDataFrame(docs, "lang string, text string").repartition(4)
    found = {tuple(r) for r in find_collocations(table, best=25).collect()}
    assert found == _expected(docs, 10, 25)


def test_collocations_on_odd_rows(spark, odd_docs, no_docs):
    assert find_collocations(no_docs).count() == 0
    found = find_collocations(odd_docs.withColumnRenamed("leaks", "phrase")).collect()
    assert all(r.lang == "en" and r.a >= 10 for r in found)


def test_word_keys_are_stored_in_short_rows_that_end_at_breaks():
    text = b"one two three four five. " * 2000 + b"a " * 1000 + b"end"
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": [text, b""]})
    rows = [row for out in collocations._word_keys(iter([batch])) for row in out.column("words").to_pylist()]
    assert sorted(map(len, rows))[-2] < collocations.ROW_WORDS + 6 and max(map(len, rows)) >= 1001
    assert all(row[-1] == 0 for row in rows)
    assert sum(key != 0 for row in rows for key in row) == 11_001
