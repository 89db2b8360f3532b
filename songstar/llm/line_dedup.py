"""Remove lines that an earlier document, or the same one, already holds, word for word or nearly so.

Two lines are near copies if one word is replaced, missing or extra. Every line
has as its neighbourhood the line itself and all variants with one word left
out; near copies share a variant. The variants are emitted as hashes and grouped.
Lines are then settled in the order of their first appearance: one stays unless a near
copy of it stays already, so every removed line has a near copy that is kept. The
distance of each such pair is verified on the words.

Exact copies go whatever their length; blank lines stay. Only lines of at least
``MIN_NEAR_WORDS`` words, as spaces separate them, have near copies, and only those that
share a long end with another line emit variants: one changed word leaves the first
or the last half untouched.

All of it is SQL functions. Documents are ordered by doc_id, then by a hash of the
text; rows without a doc_id come last. Repeated rows count as one document and
stay alike. NULL and empty texts stay as they are, texts of any length are read
whole, and an empty table gives an empty one. Extra columns are passed on, except
that an input column n_removed is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songstar.llm.storage import sized
from songstar.sinks.files import stored

MIN_NEAR_WORDS = 5


def order_of() -> Column:
    """A document's place among all; those without a doc_id come last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))


def lines_of(docs: DataFrame) -> DataFrame:
    """Each line that is not blank: its hash, its document, its number there and its place in the order of all."""
    lines = docs.select(order_of().alias("doc"), F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("n", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).where(F.col("line").rlike(r"(?U)\S"))
    # Document, text and line in one number, which aggregates without sorting.
    below = F.pmod(F.col("version"), F.lit(10**9)) * 10**9 + F.col("pos")
    place = (F.col("doc").cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)") + below.cast("decimal(19,0)")).cast("decimal(38,0)")
    return lines.select("doc", "version", "pos", "line", "n", F.xxhash64("line").alias("hash"), place.alias("place"))


def ends_of(line: Column, n: Column) -> list[Column]:
    """Hashes of the line's first and last 2, 3, 4, 5, 10, 20, 40 ... words, the most that half of it holds, or NULL.

    A line that is just long enough for its ends also has the ends of lines one word shorter.
    """
    half = lambda words: F.floor(F.greatest(words, F.lit(MIN_NEAR_WORDS)) / 2)
    size = lambda words: F.when(words < 10, half(words)).otherwise(5 * F.pow(F.lit(2), F.floor(F.log2(words / 10)))).cast("int")
    end = lambda k: F.xxhash64(F.call_function("substring_index", line, F.lit(" "), k), k)
    long, short = size(n), size(n - 1)
    near = n >= MIN_NEAR_WORDS
    return [F.when(near, end(long)), F.when(near, end(-long)), F.when(near & (short != long), end(short)), F.when(near & (short != long), end(-short))]


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether two lists of words differ by one replaced, missing or extra word at most."""
    alike = lambda x, y: F.coalesce(F.nullif(F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False), F.lit(0)) - 1, F.size(x))
    return alike(a, b) + alike(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def near_copies(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """(hash) of the lines that have an earlier near copy."""
    ends = distinct.select("hash", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("end")
    suspects = stored(ends.join(shared, "end", "left_semi").select("hash").distinct(), "suspect-lines")
    texts = lines.select("hash", "line", "place").join(sized(suspects), "hash", "left_semi").groupBy("hash").agg(F.min("place").alias("place"), F.first("line").alias("line"))
    codes = F.transform("words", lambda w: F.xxhash64(w).bitwiseAND(2**40 - 1))  # their sums stay within 64 bits
    texts = texts.select("hash", "place", F.split("line", " ").alias("words")).withColumn("codes", codes)
    texts = stored(texts.withColumn("total", F.aggregate("codes", F.lit(0).cast("bigint"), lambda t, c: t + c)), "suspect-texts")
    # The sum of a line's word hashes, and the sums without each of its words: equal for equal variants, whatever the order of words.
    sums = F.concat(F.array("total"), F.transform("codes", lambda c: F.col("total") - c))
    every = texts.select("hash", F.posexplode(sums).alias("out", "variant"))
    common = every.groupBy("variant").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("variant")
    found = stored(every.join(sized(stored(common, "shared-variants")), "variant", "left_semi"), "variants")
    # Of the few that are left, the variants themselves.
    left = F.concat(F.slice("words", F.lit(1), F.greatest(F.col("out") - 1, F.lit(0))), F.slice("words", F.col("out") + 1, F.size("words")))
    found = found.join(texts.select("hash", "place", "words"), "hash").select("hash", "place", "out", F.size("words").alias("n"), F.xxhash64(F.when(F.col("out") == 0, F.col("words")).otherwise(left)).alias("variant"))
    # Replaced: the same word is left out of lines of one length, which all are near copies of each other.
    replaced = found.where("out > 0").select("hash", "place", F.xxhash64("variant", "out", "n").alias("group"))
    # Missing or extra: one is left out, the other line is whole; each such pair is a group.
    whole = found.where("out = 0").select("variant", F.col("hash").alias("short"), F.col("place").alias("short_place"))
    pairs = found.where("out > 0").join(whole, "variant").withColumn("group", F.xxhash64("hash", "short"))
    groups = replaced.unionByName(pairs.select("hash", "place", "group")).unionByName(pairs.select(F.col("short").alias("hash"), F.col("short_place").alias("place"), "group"))
    groups = stored(groups.distinct(), "near-groups")
    several = groups.groupBy("group").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a < b").select("group")
    removed = settle(stored(groups.join(several, "group", "left_semi"), "open-groups"))
    others = texts.select(F.col("place").alias("earlier"), F.col("words").alias("other"))
    checked = removed.join(texts.select("hash", "words"), "hash").join(others, "earlier")
    return checked.where(one_word_apart(F.col("words"), F.col("other"))).select("hash").distinct()


def settle(groups: DataFrame) -> DataFrame:
    """(hash, earlier): the lines that go, with the place of one that stays.

    ``groups`` has a row (hash, place, group) for each group of near copies that a line is in. In every round the lines
    that come first in all of their groups stay, and the others of those groups go. Few rounds are needed, as many as
    there are lines in a chain of which each depends on the one before.
    """
    gone = []
    while not groups.isEmpty():
        firsts = groups.groupBy("group").agg(F.min("place").alias("first"))
        marked = groups.join(firsts, "group")
        leads = marked.groupBy("place").agg(F.min("first").alias("first")).where("first = place").select("first")
        lost = stored(marked.where("place > first").join(leads, "first", "left_semi").groupBy("hash", "place").agg(F.min("first").alias("earlier")), "settled-lines")
        gone.append(lost.select("hash", "earlier"))
        kept = leads.select(F.col("first").alias("place"))
        groups = stored(groups.join(lost.select("place").unionByName(kept), "place", "left_anti"), "open-groups")
    return reduce(DataFrame.unionByName, gone) if gone else groups.select("hash", F.col("place").alias("earlier"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, version, removed): the numbers of the lines to remove, for each document that has any."""
    lines = lines_of(docs)
    lines_with_ends = lines.withColumns({f"end{k}": e for k, e in enumerate(ends_of(F.col("line"), F.col("n")))})
    distinct = lines_with_ends.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("copies"), *(F.min(f"end{k}").alias(f"end{k}") for k in range(4)))
    distinct = stored(distinct.select("hash", "first", "copies", F.array_compact(F.array(*(f"end{k}" for k in range(4)))).alias("ends")), "distinct-lines")
    near = near_copies(lines, distinct).withColumn("near", F.lit(True))
    marked = distinct.select("hash", "first", "copies").join(near, "hash", "left").where("near OR copies > 1").select("hash", "first", F.coalesce("near", F.lit(False)).alias("near"))
    marked = stored(marked, "marked-lines")
    gone = lines.select("doc", "version", "pos", "hash", "place").join(sized(marked), "hash").where("near OR place > first")
    return gone.groupBy("doc", "version").agg(F.collect_set("pos").alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines of these numbers; takes time in proportion to the lines."""

    def join_rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return F.get(F.transform(F.array(F.split(text, "\n")), join_rest), 0)


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """All documents with their columns, the text without repeated lines, and n_removed, how many lines went."""
    removed = stored(repeated_lines(docs), "repeated-lines").toDF("__doc", "__version", "__removed")
    joined = docs.join(sized(removed), (order_of() == F.col("__doc")) & (F.xxhash64("text") == F.col("__version")), "left")
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("__removed")))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_removed"]
    return joined.select(*columns, F.coalesce(F.size("__removed"), F.lit(0)).alias("n_removed"))
