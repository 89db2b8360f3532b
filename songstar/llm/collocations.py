"""Find phrases of two and three words that occur together far more often than their parts would.

Words are numbered by frequency, so that the pairs that occur most have small
numbers on both sides. The numbers split the table of all possible pairs into
square tiles: a busy tile is counted by direct addressing, as one dense array, and
the pairs of all others are sorted and counted as coordinates. Frequent pairs are
then numbered in the same way and take the place of words, which gives the
phrases of three. Every task counts its own documents, and Spark adds the counts up.

Only the ``HEAD`` most frequent words or pairs get their number everywhere. Any
other frequent one is let through by a bitmap of fixed size; such words are
numbered by the task that meets them. So nothing is lost however large the vocabulary is.

Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces into
words at spaces and tabs; A-Z count as a-z. Each language has counts of its own. NULL
languages count as ``und``, NULL texts as empty. Repeated rows count each time,
texts of any length are read whole, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songstar.llm.text_batches import ROWS
from songstar.sinks.files import stored

#: Words have numbers of 20 bits. The most frequent ones, and pairs, have theirs everywhere.
ID_BITS, HEAD = 20, 1 << 18
ID_MASK = (1 << ID_BITS) - 1
#: Bits of the filters for the rest; a prime, which spreads numbers evenly.
FILTER_SIZE = 16_777_213
#: A tile has 2^10 x 2^10 pairs. The first TILES x TILES tiles are dense if enough pairs fall into them.
TILE_BITS, TILES = 10, 8
#: Words that a task reads at once, pairs that it collects before it counts them, and counts that it keeps before it hands them on.
STEP, BUFFER, MOST_COUNTS = 1 << 17, 1 << 18, 1 << 18
BREAK = b"."
SPLIT = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", BREAK * 10 + b" ")


def words_of(text: str, step: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, with BREAK between its pieces, some thousands at a time."""
    at = 0
    data = text.encode().lower().translate(SPLIT)  # bytes.lower changes A-Z only
    while at < len(data):
        end = data.find(b" ", at + step) if at + step < len(data) else len(data)
        end = len(data) if end < 0 else end
        yield data[at:end].replace(BREAK, b" . ").split()
        at = end


def texts_by_language(batch: pa.RecordBatch) -> dict[str, list[str]]:
    texts = defaultdict(list)
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        texts["und" if lang is None else lang].append(text or "")
    return texts


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n): how often every word occurs."""

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, c in counts.items():
            c.pop(BREAK, None)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(c), pa.string()), pa.array(list(c), pa.string()), pa.array(list(c.values()), pa.int64())], ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            for lang, texts in texts_by_language(batch).items():
                for words in (w for t in texts for w in words_of(t)):
                    counts[lang].update(words)
            if sum(map(len, counts.values())) > MOST_COUNTS:
                yield from rows(counts)
                counts.clear()
        yield from rows(counts)

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, n bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def split_by_frequency(counts: DataFrame, head: int) -> tuple[pa.Table, DataFrame | None]:
    """The most frequent rows of ``counts``, ``head`` at most, in falling order, and the others, if there are any."""
    size_class = F.floor(F.log2("n") * 32)
    sizes = counts.groupBy(size_class.alias("class")).count().orderBy(F.desc("class")).collect()
    rows = np.cumsum([r["count"] for r in sizes])
    last = next((r["class"] for r, n in zip(sizes, rows) if n > head), -1)
    return counts.where(size_class > last).toArrow().sort_by([("n", "descending")]), counts.where(size_class <= last) if last >= 0 else None


def bitmap(places: Column, rows: DataFrame | None) -> np.ndarray:
    """A filter of fixed size in which the places (0 to FILTER_SIZE - 1) of all rows are marked."""
    bits = np.zeros(FILTER_SIZE // 64 + 1, np.int64)
    if rows is not None:
        marks = rows.select(F.floor(places / 64).alias("at"), F.expr("1L").alias("one"), (places % 64).cast("int").alias("bit"))
        marks = marks.groupBy("at").agg(F.bit_or(F.call_function("shiftleft", "one", "bit")).alias("bits")).toArrow()
        bits[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return bits.view(np.uint8)


def marked(bits: np.ndarray, place: np.ndarray | int) -> np.ndarray | int:
    return (bits[place >> 3] >> (place & 7)) & 1


class Words(dict):
    """The numbers of a language's frequent words; -1 for all others.

    Numbers from ``HEAD`` on belong to this task alone: they are given to words as they come.
    """

    def __init__(self, lang: str, rest: np.ndarray):
        super().__init__({BREAK: -1})
        self.rest, self.salt, self.own = rest, crc32(lang.encode() + b"\n"), []

    def __missing__(self, word: bytes) -> int:
        if not marked(self.rest, crc32(word, self.salt) % FILTER_SIZE):
            return -1
        self[word] = HEAD + len(self.own)
        self.own.append(word)
        return self[word]

    def forget_own(self) -> None:
        for word in self.own:
            del self[word]
        self.own = []


@dataclass
class Numbering:
    """What every task knows: the most frequent words and pairs in order, and filters for the rest."""

    words: list[tuple[str, bytes]]
    other_words: np.ndarray
    pairs: np.ndarray | None = None
    other_pairs: np.ndarray | None = None

    def by_language(self) -> dict[str, Words]:
        known: dict[str, Words] = {}
        for i, (lang, word) in enumerate(self.words):
            if lang not in known:
                known[lang] = Words(lang, self.other_words)
            known[lang][word] = i
        return known

    def pair_numbers(self, pairs: np.ndarray) -> np.ndarray:
        """The rank of each pair, HEAD + the pair itself if it has none, or -1 if it is not frequent."""
        order = np.argsort(self.pairs)
        at = order[np.minimum(np.searchsorted(self.pairs, pairs, sorter=order), len(order) - 1)] if len(order) else np.zeros(len(pairs), np.int64)
        ranked = self.pairs[at] == pairs if len(order) else np.zeros(len(pairs), bool)
        own = ((pairs >> ID_BITS) >= HEAD) | ((pairs & ID_MASK) >= HEAD)  # words of this task: they may be
        other = own | marked(self.other_pairs, pairs % FILTER_SIZE).astype(bool)
        return np.where(pairs < 0, -1, np.where(ranked, at, np.where(other, HEAD + pairs, -1)))


class PairCounts:
    """Counts of pairs of numbers, most of them small."""

    def __init__(self):
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self.waiting.append((left, right))
        self.size += len(left)
        if self.size > BUFFER:
            self.count()

    def count(self) -> None:
        """Count what waits, tile by tile."""
        if not self.waiting:
            return
        left, right = (np.concatenate(x) for x in zip(*self.waiting))
        self.waiting, self.size = [], 0
        rows, columns = left >> TILE_BITS, right >> TILE_BITS
        tile = np.where((rows < TILES) & (columns < TILES), rows * TILES + columns, TILES * TILES).astype(np.uint8)
        order = np.argsort(tile, kind="stable")
        left, right = left[order], right[order]
        ends = np.cumsum(np.bincount(tile, minlength=TILES * TILES + 1))
        side, sparse = 1 << TILE_BITS, [(left[ends[-2] :] << ID_BITS) | right[ends[-2] :]]
        keys, counts = [self.keys], [self.counts]
        for t, (a, b) in enumerate(zip([0, *ends], ends[:-1])):
            if b - a < side * side // 64:
                sparse.append((left[a:b] << ID_BITS) | right[a:b])
                continue
            dense = np.bincount(((left[a:b] & (side - 1)) << TILE_BITS) | (right[a:b] & (side - 1)), minlength=side * side)
            found = np.flatnonzero(dense)
            keys.append(((t // TILES * side + (found >> TILE_BITS)) << ID_BITS) | (t % TILES * side + (found & (side - 1))))
            counts.append(dense[found])
        found, times = np.unique(np.concatenate(sparse), return_counts=True)
        keys, counts = np.concatenate([*keys, found]), np.concatenate([*counts, times])
        self.keys, at = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(at, counts, len(self.keys)).astype(np.int64)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """The pairs, as left << ID_BITS | right, and how often each occurs."""
        self.count()
        return self.keys, self.counts


def count_phrases(docs: DataFrame, numbering: Numbering, least: int) -> DataFrame:
    """(key, lang, phrase, n) of the phrases that occur ``least`` times or more: pairs, or threes if the numbering has pairs.

    key holds the numbers of the phrase's words; it is NULL if one of them has none that holds everywhere.
    """
    shared, length = docs.sparkSession.sparkContext.broadcast(numbering), 2 if numbering.pairs is None else 3

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value.by_language()
        counts: dict[str, PairCounts] = defaultdict(PairCounts)
        read: dict[str, list[np.ndarray]] = defaultdict(list)

        def add(lang: str) -> None:
            """Count the phrases of the words read so far; the last words stay, to begin the next phrases."""
            word = np.concatenate(read[lang])
            read[lang] = [word[-(length - 1) :]]
            left, right = word[:-1], word[1:]
            if length == 3:
                pair = shared.value.pair_numbers(np.where((left >= 0) & (right >= 0), (left << ID_BITS) | right, -1))
                left, right = np.where(pair[1:] >= 0, pair[:-1], -1), word[2:]
            met = (left >= 0) & (right >= 0)
            counts[lang].add(left[met], right[met])

        def rows(lang: str) -> Iterator[pa.RecordBatch]:
            """What was counted, and an end to the numbers that this task gave."""
            keys, n = counts.pop(lang).result()
            if length == 3:
                left = keys >> ID_BITS
                pairs = np.where(left < HEAD, np.append(shared.value.pairs, 0)[np.minimum(left, len(shared.value.pairs))], left - HEAD)
                keys = (pairs << ID_BITS) | (keys & ID_MASK)
            parts = [(keys >> (ID_BITS * k)) & ID_MASK for k in reversed(range(length))]
            own = np.max(parts, axis=0, initial=0) >= HEAD
            name = lambda i: words[lang].own[i - HEAD] if i >= HEAD else shared.value.words[i][1]
            for some in np.array_split(np.flatnonzero(own), own.sum() // 50_000 + 1):
                phrases = [b" ".join(map(name, p)) for p in zip(*(x[some].tolist() for x in parts))]
                yield batch_of(pa.nulls(len(some), pa.int64()), pa.array([lang] * len(some), pa.string()), pa.array(phrases, pa.string()), n[some])
            known = np.flatnonzero(~own)
            yield batch_of(pa.array(keys[known]), *[pa.nulls(len(known), pa.string())] * 2, n[known])
            last = [BREAK if i < 0 else name(i) for i in np.concatenate([*read[lang], np.zeros(0, np.int64)]).tolist()]
            words[lang].forget_own()
            read[lang] = [np.array([words[lang][w] for w in last], np.int64)]

        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            for lang, texts in texts_by_language(batch).items():
                if lang not in words:
                    words[lang] = Words(lang, shared.value.other_words)
                size = sum(map(len, read[lang]))
                for some in (w for t in texts for w in (*words_of(t), [BREAK])):
                    read[lang].append(np.fromiter(map(words[lang].__getitem__, some), np.int64, len(some)))
                    size += len(some)
                    if size > STEP:
                        add(lang)
                        size = 0
                        if len(counts[lang].keys) > MOST_COUNTS or len(words[lang].own) > HEAD:
                            yield from rows(lang)
        for lang in list(read):
            add(lang)
            yield from rows(lang)

    def batch_of(key: pa.Array, lang: pa.Array, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([key, lang, phrase, pa.array(n, pa.int64())], ["key", "lang", "phrase", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.words
        for batch in batches:
            rows = []
            for key, lang, phrase in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if key is not None:
                    ids = [(key >> (ID_BITS * k)) & ID_MASK for k in reversed(range(length))]
                    lang, phrase = names[ids[0]][0], b" ".join(names[i][1] for i in ids)
                rows.append((lang, phrase))
            langs, phrases = zip(*rows) if rows else ((), ())
            yield batch_of(batch.column("key"), pa.array(langs, pa.string()), pa.array(phrases, pa.string()), batch.column("n"))

    schema = "key bigint, lang string, phrase string, n bigint"
    counted = docs.select("lang", "text").mapInArrow(count, schema).groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).mapInArrow(spell, schema)


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exactly."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", (wide(a) * wide(a) * F.lit(1_000_000).cast("decimal(38,0)")), (wide(left) * wide(right)))


def mine_collocations(docs: DataFrame, least: int = 10, top: int = 2000, head: int = HEAD) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` phrases.

    a: how often the phrase occurs, ``least`` times at least. l, r: the same for its two parts, at the cut where they explain it
    best. n: all words of the language. A phrase that mostly occurs inside a longer one is left out.
    """
    every = stored(count_words(docs), "word-counts")
    words = every.where(F.col("n") >= least)
    first, rest = split_by_frequency(words, head)
    place = F.crc32(F.concat("lang", F.lit("\n"), "phrase")) % FILTER_SIZE
    numbering = Numbering([(lang, word.encode()) for lang, word in zip(first["lang"].to_pylist(), first["phrase"].to_pylist())], bitmap(place, rest))
    pairs = stored(count_phrases(docs, numbering, least), "pair-counts")
    first, rest = split_by_frequency(pairs.where("key IS NOT NULL").select("key", "n"), head)
    numbering = replace(numbering, pairs=first["key"].to_numpy(), other_pairs=bitmap(F.col("key") % FILTER_SIZE, rest))
    threes = stored(count_phrases(docs, numbering, least), "three-counts")
    # The parts of a phrase that end or begin at one of its spaces.
    piece = lambda k: F.call_function("substring_index", "phrase", F.lit(" "), F.lit(k))
    count_of = lambda rows, name: rows.select("lang", F.col("phrase").alias(name), F.col("n").alias(f"n_{name}"))
    two = pairs.select("lang", "phrase", F.col("n").alias("a"), piece(1).alias("first"), piece(-1).alias("last"))
    for name in ("first", "last"):
        two = two.join(count_of(words, name), ["lang", name])
    two = two.select("lang", "phrase", "a", F.col("n_first").alias("l"), F.col("n_last").alias("r"), score(F.col("a"), F.col("n_first"), F.col("n_last")).alias("score"))
    longer = threes.select("lang", F.explode(F.array(piece(2), piece(-2))).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    two = two.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a").drop("longer")
    three = threes.select("lang", "phrase", F.col("n").alias("a"), piece(1).alias("first"), piece(-2).alias("rest"), piece(2).alias("start"), piece(-1).alias("last"))
    for rows, name in ((words, "first"), (pairs, "rest"), (pairs, "start"), (words, "last")):
        three = three.join(count_of(rows, name), ["lang", name])
    cuts = [F.struct(score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")) for k, l, r in ((1, "n_first", "n_rest"), (2, "n_start", "n_last"))]
    three = three.select("lang", "phrase", "a", F.least(*cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = two.unionByName(three).withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(every.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
