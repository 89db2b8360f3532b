"""Score documents for toxicity and point to the sentences that cause it.

Labels are known for whole documents only, so a document is a bag of sentences
(multiple-instance learning). A sentence is toxic with a probability that its
words give, and a document is toxic if any sentence is: the sentences combine by
noisy-or. Training fits the word weights through that combination, with a leak
probability that takes up labels no word explains, so length alone never makes a
document toxic.

Words are learned from a bounded sample of labelled documents: those that occur
clearly more often in toxic ones. The sample holds more of the rarer label than the
whole does, so each document weighs as much as the labelled documents it stands for,
and a score means the same whatever the size of the table. NULL and empty texts get the leak as score. If
no labelled document is toxic, the leak is close to 0 and no sentence is found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songstar.llm.splits import bounded_sample
from songstar.llm.text_batches import map_texts

WORD = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?\n]+")
#: Log-odds of a sentence without any learned word; such sentences do not count.
BASE = -6.0


@dataclass
class ToxicityModel:
    leak: float
    weights: dict[str, float]
    _words: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"leak": self.leak, "weights": self.weights, "_words": None}

    def toxic_sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that holds a learned word."""
        if not self.weights:
            return []
        if self._words is None:
            self._words = ahocorasick.Automaton()
            for w in self.weights:
                self._words.add_word(w, len(w))
            self._words.make_automaton()
        lower = text.lower()
        if len(lower) != len(text):  # a few letters change their length; positions must not
            lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
        sums: dict[tuple[int, int], float] = {}
        seen: set[str] = set()
        for last, n in self._words.iter(lower):
            a, b = last - n + 1, last + 1
            if (a and lower[a - 1].isalpha()) or (b < len(lower) and lower[b].isalpha()):
                continue
            if not sums or (span := next(reversed(sums)))[1] <= a:
                start = next(reversed(sums))[1] if sums else 0
                for m in SENTENCE_END.finditer(lower, start, a):
                    start = m.end()
                end = SENTENCE_END.search(lower, b)
                span = (start, end.start() if end else len(lower))
                seen.clear()
            if (word := lower[a:b]) not in seen:  # a word counts once in a sentence, as in training
                seen.add(word)
                sums[span] = sums.get(span, BASE) + self.weights[word]
        return [(a, b, float(1 / (1 + np.exp(-z)))) for (a, b), z in sums.items()]

    def score(self, text: str) -> float:
        """The probability that the document is toxic."""
        clean = 1 - self.leak
        for *_, p in self.toxic_sentences(text):
            clean *= 1 - p
        return 1 - clean


def telling_words(counts: pd.DataFrame, read: np.ndarray, weight: np.ndarray, most: int = 2000) -> list[str]:
    """The words (word, n, n_toxic: documents that hold it) clearly more frequent in toxic documents.

    read, weight: how many clean and toxic documents were read, and how many one of each stands for.
    """
    if not read.all():
        return []
    k = counts["n_toxic"].to_numpy(float)
    clean = counts["n"].to_numpy(float) - k
    overall = (weight[0] * clean + weight[1] * k) / (weight @ read)
    surplus = (k / read[1] - clean / read[0]) / np.sqrt(np.maximum(overall * (1 / read).sum(), 1e-12))
    chosen = np.flatnonzero((surplus > 5) & (k >= 3))
    return counts["word"].iloc[chosen[np.argsort(-surplus[chosen], kind="stable")][:most]].tolist()


def fit_noisy_or(doc: np.ndarray, sentence: np.ndarray, word: np.ndarray, toxic: np.ndarray, weight: np.ndarray, words: int, steps: int = 400) -> tuple[float, np.ndarray]:
    """Leak and word weights by gradient steps on the likelihood of the documents' labels.

    doc[s]: the document of sentence s; sentence[i], word[i]: word i occurs in that sentence.
    weight: how much each document counts, 1 on average.
    """
    weights, leak = np.full(words, 4.0), np.log(0.05)  # leak as the log of its strength
    moments = [np.zeros(words + 1), np.zeros(words + 1)]
    for step in range(1, steps + 1):
        z = BASE + np.bincount(sentence, weights[word], len(doc))
        strength = np.bincount(doc, np.logaddexp(0, z), len(toxic)) + np.exp(leak)
        slope = weight * np.where(toxic == 1, -1 / np.expm1(np.clip(strength, 1e-9, 50)), 1.0)
        by_sentence = slope[doc] / (1 + np.exp(-z))
        g = np.append(np.bincount(word, by_sentence[sentence], words) + 0.02 * weights, slope.sum() * np.exp(leak))
        moments = [0.9 * moments[0] + 0.1 * g, 0.99 * moments[1] + 0.01 * g * g]
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, leak = weights - move[:-1], leak - move[-1]
    return float(-np.expm1(-np.exp(leak))), weights


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, docs_per_label: int = 5000) -> ToxicityModel:
    """Learn from (doc_id, toxic) labels; about ``docs_per_label`` documents of either label are read whole.

    Labels other than 0 and 1, and labels of unknown documents, play no part.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = bounded_sample(known, "toxic", docs_per_label)
    of_all, of_chosen = ({r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()} for rows in (known, chosen))
    weight = np.array([of_all.get(label, 0) / of_chosen.get(label, 1) for label in (0, 1)])
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, k = Counter({"": len(batch)}), Counter({"": int(batch["toxic"].sum())})
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall((text or "").lower()))
                n.update(words)
                if toxic:
                    k.update(words)
            yield pd.DataFrame({"word": list(n), "n": list(n.values()), "n_toxic": [k[w] for w in n]})

    counted = sample.mapInPandas(count, "word string, n bigint, n_toxic bigint").groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    found = counted.where("n_toxic >= 3 OR word = ''").toPandas()
    total = found[found["word"] == ""]
    found = found[found["word"] != ""].sort_values("word", ignore_index=True)
    n_docs, n_toxic = (int(total[c].sum()) for c in ("n", "n_toxic"))
    read = np.array([n_docs - n_toxic, n_toxic])
    words = telling_words(found, read, weight)
    if not words:
        return ToxicityModel(float(weight[1] * n_toxic / max(weight @ read, 1)), {})
    index = {w: i for i, w in enumerate(words)}

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                own = [sorted({index[w] for w in WORD.findall(s) if w in index}) for s in SENTENCE_END.split((text or "").lower())]
                rows.append((toxic, [s for s in own if s]))
            yield pd.DataFrame(rows, columns=["toxic", "sentences"])

    bags = sample.mapInPandas(occurrences, "toxic int, sentences array<array<int>>").collect()
    sentences = [(d, s) for d, bag in enumerate(bags) for s in bag["sentences"]]
    doc = np.array([d for d, _ in sentences], np.int64)
    sentence = np.array([i for i, (_, s) in enumerate(sentences) for _ in s], np.int64)
    word = np.array([w for _, s in sentences for w in s], np.int64)
    toxic = np.array([b["toxic"] for b in bags])
    leak, weights = fit_noisy_or(doc, sentence, word, toxic, weight[toxic] / weight[toxic].mean(), len(words))
    return ToxicityModel(leak, {w: float(x) for w, x in zip(words, weights) if x > 0})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and worst_sentence (the sentence most likely toxic, NULL if none is), per document."""

    def make(m: ToxicityModel):
        def of_text(text: str) -> tuple:
            found = m.toxic_sentences(text)
            a, b, p = max(found, key=lambda s: s[2], default=(0, 0, 0.0))
            clean = (1 - m.leak) * float(np.prod([1 - q for *_, q in found]))
            return min(1.0, max(0.0, 1 - clean)), text[a:b] if p > 0.1 else None

        return of_text

    return map_texts(docs, [("score", T.DoubleType()), ("worst_sentence", T.StringType())], make, model)
