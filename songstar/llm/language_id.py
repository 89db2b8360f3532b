"""Identify the language of documents by prediction by partial matching.

For every language a context tree over bytes holds how often each byte followed
its last one, two and three bytes in labelled documents. A byte that was never
seen in its longest context escapes to the next shorter one, at the escape
probability of that context. The counts are frozen after training, so the code
length of every byte in every context is worked out once; a document then costs
one table look-up per byte, and its language is the one that codes it shortest.

The trees hold the 63 most frequent bytes of lower-cased text, the others as one
symbol, and reach three bytes deep for the contexts that occur most often.

Texts that are NULL or hold no letter get ``und`` with score 0. Without any
labelled document every text gets ``und``. Ties go to the language first in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songstar.llm.splits import bounded_sample
from songstar.llm.text_batches import map_texts

SYMBOLS = 64
LETTER = regex.compile(r"\p{L}")
BLOCK = 1 << 20


def grams(text: str) -> np.ndarray:
    """Each byte of the text with the three before it, as one number."""
    b = np.frombuffer(("\n\n\n" + text.lower()).encode(), np.uint8).astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def with_escapes(n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of every symbol after every context, from its counts and the next shorter context.

    Symbols not seen in a context share its escape probability; those seen in it are excluded from the shorter one.
    """
    total, kinds = n.sum(-1, keepdims=True), (n > 0).sum(-1, keepdims=True)
    unseen = np.where(n > 0, 0, shorter)
    escaped = kinds * unseen / np.maximum(unseen.sum(-1, keepdims=True), 1e-300)
    return np.where(total == 0, shorter, np.where(n > 0, n, escaped) / np.maximum(total + kinds, 1))


@dataclass
class LanguageModel:
    """Frozen code lengths: ``bits[row_of[context] * SYMBOLS + symbol]`` has one value per language."""

    languages: list[str]
    symbol_of: np.ndarray
    row_of: np.ndarray
    bits: np.ndarray

    def lengths(self, text: str) -> np.ndarray:
        """The text's code length in bits under each language."""
        s = self.symbol_of[np.frombuffer(("\n\n\n" + text.lower()).encode(), np.uint8)]
        total = np.zeros(len(self.languages))
        for i in range(0, len(s) - 3, BLOCK):
            w = s[i : i + BLOCK + 3]
            rows = self.row_of[(w[:-3] * SYMBOLS + w[1:-2]) * SYMBOLS + w[2:-1]]
            total += self.bits[rows * SYMBOLS + w[3:]].sum(0, np.float64)
        return total

    def predict(self, text: str) -> tuple[str, float]:
        """The language, and its probability if all were equally likely before."""
        if not self.languages or not LETTER.search(text):
            return "und", 0.0
        bits = self.lengths(text)
        return self.languages[int(bits.argmin())], float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())


def fit_language_model(labelled: DataFrame, docs_per_language: int = 1000, deep_contexts: int = 1 << 13) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; about ``docs_per_language`` whole documents of each are read."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                gram, n = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counted = bounded_sample(known, "lang", docs_per_language).mapInPandas(count, "lang string, gram bigint, n bigint")
    found = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    gram, n = found["gram"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    frequent = np.argsort(-np.bincount(gram & 255, n, 256), kind="stable")[: SYMBOLS - 1]
    symbol_of = np.zeros(256, np.int32)
    symbol_of[frequent] = np.arange(1, SYMBOLS)
    context = (symbol_of[gram >> 24] * SYMBOLS + symbol_of[gram >> 16 & 255]) * SYMBOLS + symbol_of[gram >> 8 & 255]
    often = np.bincount(context, n, SYMBOLS**3)
    deep = np.sort(np.argsort(-often, kind="stable")[:deep_contexts])
    row_of = (np.arange(SYMBOLS**3) % SYMBOLS**2).astype(np.int32)  # the last two symbols
    row_of[deep] = SYMBOLS**2 + np.arange(len(deep))
    row_of_gram, symbol = row_of[context], symbol_of[gram & 255]
    bits = np.empty(((SYMBOLS**2 + len(deep)) * SYMBOLS, len(languages)), np.float32)
    for k, lang in enumerate(languages):
        own = (found["lang"] == lang).to_numpy()
        two = np.bincount(context[own] % SYMBOLS**2 * SYMBOLS + symbol[own], n[own], SYMBOLS**3).reshape([SYMBOLS] * 3)
        three = np.bincount(row_of_gram[own] * SYMBOLS + symbol[own], n[own], len(bits)).reshape(-1, SYMBOLS)[SYMBOLS**2 :]
        p = np.full(SYMBOLS, 1 / SYMBOLS)
        for counts in (two.sum((0, 1)), two.sum(0), two):
            p = with_escapes(counts, p)
        p = p.reshape(-1, SYMBOLS)
        p = np.concatenate([p, with_escapes(three, p[deep % SYMBOLS**2])])
        bits[:, k] = -np.log2(np.maximum(p, 1e-30)).reshape(-1)
    return LanguageModel(languages, symbol_of, row_of, bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, [("lang_pred", T.StringType()), ("score", T.DoubleType())], lambda m: m.value.predict, shared)
