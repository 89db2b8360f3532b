"""Line deduplication against its rule applied line by line."""

from __future__ import annotations

import random
import time

from songstar.llm.line_dedup import MIN_NEAR_WORDS, deduplicate_lines


def near(a: list[str], b: list[str]) -> bool:
    if min(len(a), len(b)) < MIN_NEAR_WORDS or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def line_by_line(texts: list[str]) -> list[str]:
    """What stays of each text: a line goes if the same or a near one stands earlier and stays."""
    known, rest = {}, []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            if line.strip():
                if line in known:
                    continue
                known[line] = all(not stays or not near(line.split(" "), other.split(" ")) for other, stays in known.items())
                if not known[line]:
                    continue
            kept.append(line)
        rest.append("\n".join(kept))
    return rest


def test_lines_go_only_for_lines_that_stay(spark):
    pick = random.Random(8)
    texts = []
    for _ in range(150):
        lines = []
        for _ in range(pick.randrange(1, 9)):
            words = [pick.choice("ab") for _ in range(pick.choice([2, 5, 5, 6, 7, 7]))] + [pick.choice("cdef")]
            lines.append(" ".join(words) if pick.random() > 0.1 else "")
        texts.append("\n".join(lines))
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_removed int, removed string")
    found = {r["doc_id"]: r for r in deduplicate_lines(docs.repartition(5)).collect()}
    assert [found[i]["text"] for i in range(len(texts))] == line_by_line(texts)
    assert all(r["n_removed"] == len(texts[i].split("\n")) - len(r["text"].split("\n")) or not r["text"] for i, r in found.items())


def test_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert deduplicate_lines(spark.createDataFrame([], schema)).collect() == []
    twice = [(1, "one line\nmore"), (1, "one line\nmore"), (2, "more\nother"), (None, "other\nlast"), (3, None), (4, "")]
    found = deduplicate_lines(spark.createDataFrame(twice, schema)).collect()
    assert sorted((str(r["text"]), r["n_removed"]) for r in found) == [("", 0), ("None", 0), ("last", 1), ("one line\nmore", 0), ("one line\nmore", 0), ("other", 1)]


def test_time_follows_the_number_of_lines(spark):
    text = "\n".join(f"{i} is a number" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string")
    began = time.time()
    found = {r["doc_id"]: r["text"] for r in deduplicate_lines(docs).collect()}
    assert found == {1: text, 2: ""} and time.time() - began < 40
