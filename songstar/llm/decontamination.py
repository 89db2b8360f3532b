"""Find benchmark passages in documents, with a few words replaced or not.

Spaced seeds: fixed masks pick some of the words in a short window and leave the
others out, so a hash of the picked words survives a replaced word between them.
The seeds of all benchmark items go to every task, which looks up the seeds of
its documents. Around every hit the words of document and item are compared side
by side, and the stretch is extended while most of them agree.

A stretch counts if at least ``min_words`` words agree, or four fifths of a
shorter item. NULL and empty texts hold nothing; benchmark items of fewer words
than the shortest mask are found by no seed. Repeated items are reported under
each of their ids; repeated documents give repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songstar.llm.storage import without_documents
from songstar.llm.word_hashes import hash_words, windows

MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 5, 6, 9))
#: Benchmark text sent to the tasks at once; larger benchmarks take several passes.
BLOCK_CHARS = 50_000_000
MISMATCH = 3  # a differing word outweighs this many agreeing ones


@dataclass
class SeedIndex:
    """The seeds of some benchmark items, sorted by hash."""

    items: list
    words: np.ndarray
    first: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray]]  # for each mask: hashes, places in ``words``
    filter: np.ndarray

    @staticmethod
    def of(items: list, texts: list[str]) -> SeedIndex:
        words, first = hash_words(texts)
        seeds, present = [], np.zeros(1 << 22, bool)
        for mask in MASKS:
            h = windows(words, mask)
            at = np.concatenate([np.arange(a, max(a, b - mask[-1])) for a, b in zip(first, first[1:])]).astype(np.int64)
            order = np.argsort(h[at], kind="stable")
            seeds.append((h[at][order], at[order]))
            present[h[at] >> np.uint64(42)] = True
        return SeedIndex(items, words, first, seeds, present)

    def passages(self, words: np.ndarray, first: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first word in the text, stretch length and agreeing words of each passage."""
        found: set[tuple[int, int, int]] = set()
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for mask, (hashes, places) in zip(MASKS, self.seeds):
            h = windows(words, mask)
            at = np.flatnonzero(self.filter[h >> np.uint64(42)])
            low, high = (np.searchsorted(hashes, h[at], side) for side in ("left", "right"))
            for i, a, b in zip(at[low < high], low[low < high], high[low < high]):
                text = int(np.searchsorted(first, i, "right")) - 1
                if i + mask[-1] < first[text + 1]:
                    found.update((text, int(i) - int(p), int(np.searchsorted(self.first, p, "right")) - 1) for p in places[a:b])
        for text, shift, item in found:
            a = max(int(self.first[item]), int(first[text]) - shift)
            b = min(int(self.first[item + 1]), int(first[text + 1]) - shift)
            same = self.words[a:b] == words[a + shift : b + shift]
            gain = np.cumsum(np.where(same, 1, -MISMATCH))
            lowest = np.minimum.accumulate(np.append(0, gain[:-1]))
            end = int((gain - lowest).argmax())
            start = int(np.flatnonzero(np.append(0, gain)[: end + 1] == lowest[end])[-1])
            agreed = int(same[start : end + 1].sum())
            if agreed > best.get((text, item), (0, 0, 0))[2]:
                best[text, item] = (a + shift + start - int(first[text]), end + 1 - start, agreed)
        for (text, item), (start, length, agreed) in best.items():
            if agreed >= min(min_words, 0.8 * (self.first[item + 1] - self.first[item])):
                yield text, item, start, length, agreed


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """One row per document and benchmark item whose passage it holds: doc_id, item_id,
    first_word (place in the document), n_words (length of the passage) and n_equal."""
    spark = docs.sparkSession
    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"]] + [T.StructField(n, T.LongType()) for n in ("first_word", "n_words", "n_equal")])
    known = benchmark.where("text IS NOT NULL").select("item_id", "text")
    blocks = int(known.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_CHARS + 1

    def search(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, first = hash_words([t or "" for t in batch.column("text").to_pylist()])
                rows = list(index.value.passages(words, first, min_words))
                if rows:
                    text, item, *numbers = zip(*rows)
                    ids = pa.array([index.value.items[i] for i in item])
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), ids, *map(pa.array, numbers)], schema.names)

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    parts = []
    for k in range(blocks):
        items = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        if items:
            parts.append(search(spark.sparkContext.broadcast(SeedIndex.of([i["item_id"] for i in items], [i["text"] for i in items]))))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return without_documents(docs, find_leaks(docs, benchmark), "leaks")
