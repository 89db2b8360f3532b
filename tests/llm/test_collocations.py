"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from songstar.llm.collocations import ID_BITS, PairCounts, mine_collocations

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def every_phrase(rows, least, top):
    """(lang, rank, phrase, a, l, r, n, score), from counts of all phrases at once."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for part in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", part)
            for n in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, c in counts.items():
        total = sum(n for phrase, n in c.items() if len(phrase) == 1)
        known = {phrase: n for phrase, n in c.items() if len(phrase) > 1 and n >= least}
        inside = {part for phrase, n in known.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * n >= 50 * known[part]}
        ranked = []
        for phrase, a in known.items():
            if phrase not in inside:
                score, _, left, right = min((1_000_000 * a * a // (c[phrase[:k]] * c[phrase[k:]]), k, c[phrase[:k]], c[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, k, phrase.decode(), -a, left, right, total, -score) for k, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def mined(docs, **options):
    return sorted(map(tuple, mine_collocations(docs, **options).collect()))


def test_phrases_equal_a_plain_count(spark):
    pick = random.Random(5)
    words = [*"abcdefgh", "Ab", "É", "é", "汉字", "x y", "\x1cz"]
    rows = [("".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]) for _ in range(pick.randrange(60))), pick.choice(["en", "de", None, "und"])) for _ in range(600)]
    rows += [(None, "en"), ("", "fr"), (" . ", None), ("same old song " * 3, "en"), ("same old song " * 3, "en"), ("long tale told " * 100_000, "de")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(5)
    expected = every_phrase(rows, 10, 50)
    assert len(expected) > 100 and mined(docs, top=50) == expected
    # The same when few words have a number of their own, so that most pass through the filter.
    assert mined(docs, top=50, head=3) == expected


def test_no_documents_give_no_phrases(spark):
    assert mined(spark.createDataFrame([], "text string, lang string")) == []
    assert mined(spark.createDataFrame([(None, None), ("a b", "en")], "text string, lang string")) == []


def test_tiles_and_coordinates_count_alike():
    made = np.random.default_rng(3)
    left, right = (np.minimum(made.zipf(1.2, 400_000), 50_000) for _ in range(2))
    counts = PairCounts()
    for a in range(0, len(left), 150_000):
        counts.add(left[a : a + 150_000], right[a : a + 150_000])
        counts.count()
    keys, n = counts.result()
    assert dict(zip(keys.tolist(), n.tolist())) == Counter(((left << ID_BITS) | right).tolist())
