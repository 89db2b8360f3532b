"""Find secrets in texts, and weaker parts of credentials where they complement each other.

Certain parts are reported wherever they stand: ``assign`` (a password, secret,
token or API key that is given a value of 6 or more characters), ``access``
(access key ids of 20 or more characters) and ``hex`` (24 or more hex digits).
Three weaker kinds mean little alone: ``login`` (an account or client name that is
given a value), ``key`` (40 characters as secret keys have them) and ``endpoint``
(a URL). They are reported only if a part of another role, be it identifier,
secret or address, lies within the same scope of a few hundred characters, and
endpoints only next to a certain part or a key.

All of it is SQL functions: patterns give matches and the gaps between them,
running sums of their lengths give places, and parts are joined by text and bin
of the scope. Texts are named by their MD5, so copies are examined once.
Positions count code points, ends excluded. NULL texts count as ''; repeated rows
give repeated results; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songstar.sinks.files import stored


SCOPE = 400
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind: its pattern, its role and whether it is certain. In the order of reports.
PARTS = {
    "assign": (ASSIGN, "secret", True),
    "access": ("AKIA[A-Z0-9]{16,}", "identifier", True),
    "hex": ("(?<![0-9a-f])[0-9a-f]{24,}", "secret", True),
    "login": (r"""(?i)(?:client_?id|account_?id|user_?name|login)["']? *[:=] *["']?[A-Za-z0-9@_.-]{3,}""", "identifier", False),
    "key": ("(?<![A-Za-z0-9+/])(?=[a-z+/]*[A-Z0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", False),
    "endpoint": (r"https?://[^\s\"'<>]+", "address", False),
}
CERTAIN = [k for k, (*_, certain) in PARTS.items() if certain]
#: Texts without any of these hold nothing to report.
CUES = r"AKIA|[0-9a-f]{24}|(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/]{40}|(?i:client_?id|account_?id|user_?name|login)"


def matches(kind: str) -> Column:
    """The matches of a kind in ``text``, each with the gap before it; the last gap has no match."""
    pattern = PARTS[kind][0]
    pairs = F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1))
    return F.transform(pairs, lambda p, i: F.struct(
        F.lit(list(PARTS).index(kind)).alias("kind"), i.alias("i"), F.length(p["1"]).alias("gap"), F.length(p["0"]).alias("n"),
        (F.length(F.regexp_extract(p["0"], ASSIGN, 2)) >= 6 if kind == "assign" else F.lit(True)).alias("valid"),
    ))


def credential_parts(texts: DataFrame) -> DataFrame:
    """(key, kind, start, end) of all parts, weak ones included, of the distinct texts (key, text)."""
    found = texts.where(F.col("text").rlike(CUES)).select("key", F.explode(F.concat(*map(matches, PARTS))).alias("m")).select("key", "m.*")
    before = Window.partitionBy("key", "kind").orderBy("i")
    placed = found.where("n IS NOT NULL").dropDuplicates(["key", "kind", "i"]).withColumn("end", F.sum(F.col("gap") + F.col("n")).over(before))
    return placed.where("valid").select("key", "kind", (F.col("end") - F.col("n")).alias("start"), "end")


def linked(parts: DataFrame) -> DataFrame:
    """The certain parts, and the weak ones that have a complement within their scope."""
    role = F.element_at(F.array(*(F.lit(r) for _, r, _ in PARTS.values())), F.col("kind") + 1)
    certain = F.col("kind") < len(CERTAIN)
    near = parts.select(F.col("key").alias("k"), F.col("start").alias("s"), role.alias("r"), (certain | (F.col("kind") == list(PARTS).index("key"))).alias("firm"))
    near = near.withColumn("b", F.explode(F.array(*(F.floor(F.col("s") / SCOPE) + d for d in (-1, 0, 1)))))
    weak = parts.where(~certain).withColumn("role", role).withColumn("bin", F.floor(F.col("start") / SCOPE))
    within = (F.abs(F.col("start") - F.col("s")) <= SCOPE) & (F.col("role") != F.col("r")) & (F.col("firm") | ((F.col("role") != "address") & (F.col("r") != "address")))
    kept = weak.join(near, (F.col("key") == F.col("k")) & (F.col("bin") == F.col("b")) & within, "left_semi")
    return parts.where(certain).unionAll(kept.select(parts.columns))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, a count per certain kind, base_sha256 (of the certain spans) and spans
    (all as ``kind:start:end``, by start and kind, joined by commas)."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.md5("text"))
    parts = linked(stored(credential_parts(texts), "credential-parts"))
    names = F.array(*map(F.lit, PARTS))
    by_text = parts.groupBy("key").agg(
        *(F.count_if(F.col("kind") == i).alias(f"n_{k}") for i, k in enumerate(CERTAIN)),
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found"),
    )

    def listed(found: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(found, lambda p: F.concat_ws(":", F.get(names, p["kind"]), p["start"], p["end"])), ","), F.lit(""))

    return texts.select("doc_id", "key").join(by_text, "key", "left").select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0).cast("bigint")).alias(f"n_{k}") for k in CERTAIN),
        F.sha2(listed(F.filter("found", lambda p: p["kind"] < len(CERTAIN))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
