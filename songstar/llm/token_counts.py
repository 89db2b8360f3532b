"""Count the tokens of whole documents under a byte-level BPE vocabulary.

Short texts are encoded in one call. Long ones are encoded in overlapping
windows: inside the overlap the two encodings must share a token boundary at a
place where every reading of the text starts a new word, and the counts are
spliced there. If an overlap holds no such place, it is widened, in the end to
the whole rest of the text, so the count always equals that of a single call.

NULL and empty texts have 0 bytes and 0 tokens. Repeated rows give repeated
results; an empty table gives an empty one.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from songstar.llm.text_batches import map_texts

#: The split pattern of the byte-level vocabularies that this module reads.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word ends and a space and the next word follow: always a token boundary.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
#: Letters beyond these can be classed differently by two Unicode versions.
UNCOMMON = re.compile("[^\x00-ɏ‐-‧]")


def byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as U+0100 and up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens; holds one window of a long text at a time."""

    def __init__(self, tokenizer_json: str, window_chars: int = 1 << 16, overlap_chars: int = 256):
        spec = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.exact = Tokenizer.from_str(tokenizer_json)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.token_bytes = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.token_bytes[i] = len(token)
        self.window_chars, self.overlap_chars = window_chars, overlap_chars

    def encode(self, text: str) -> list[int]:
        if not text.isascii() and UNCOMMON.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        if any(s in text for s in self.special):
            return self.fast.encode(text, allowed_special="all")
        return self.fast.encode_ordinary(text)

    def count(self, text: str) -> int:
        """The number of tokens of the whole text."""
        start, size, total = 0, self.window_chars, 0
        left = self.encode(text[:size])
        while start + size < len(text):
            end, overlap = start + size, self.overlap_chars
            while True:
                begin = max(start, end - overlap)
                right = self.encode(text[begin : begin + self.window_chars + overlap])
                if seam := self.seam(text, start, left, begin, right, end):
                    break
                if begin == start:  # no gap between words in the whole window
                    size *= 2
                    left = self.encode(text[start : start + size])
                    end = start + size
                    if end >= len(text):
                        return total + len(left)
                overlap *= 2
            at, before_left, before_right = seam
            total += before_left
            left, size, start = right[before_right:], begin + self.window_chars + overlap - at, at
        return total + len(left)

    def seam(self, text: str, start: int, left: list[int], begin: int, right: list[int], end: int) -> tuple[int, int, int] | None:
        """The last gap between words in text[begin:end] at which both windows have a token boundary,
        with the tokens that each of them has before it."""
        ends = [np.cumsum(self.token_bytes[ids]) for ids in (left, right)]
        for gap in reversed([m.start() + begin for m in WORD_GAP.finditer(text[begin:end])][-64:]):
            if gap == start:
                continue
            places = [len(text[a:gap].encode()) for a in (start, begin)]
            before = [int(np.searchsorted(e, p, "right")) for e, p in zip(ends, places)]
            if all(k and e[k - 1] == p for k, e, p in zip(before, ends, places)):
                return gap, before[0], before[1]
        return None


@lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> TokenCounter:
    """One counter per worker process and vocabulary."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and whether the count is over ``limit``, per document.

    ``tokenizer_json`` is the content of a byte-level vocabulary file.
    """

    def make(spec: str):
        count = counter(spec).count

        def of_text(text: str) -> tuple:
            n = count(text)
            return len(text.encode()), n, n > limit

        return of_text

    fields = [("n_bytes", T.LongType()), ("n_tokens", T.LongType()), ("over_limit", T.BooleanType())]
    return map_texts(docs, fields, make, tokenizer_json)
