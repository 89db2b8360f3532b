"""Encode documents with a BPE vocabulary that drops white space, and decode them again.

A rolling hash over the characters cuts each text into chunks, at the same
places wherever the same passage occurs. A worker encodes a chunk once and
reuses its ids in every document that holds it. A cut can fall inside a word,
so a chunk keeps the unfinished words at its ends as text; at each join these
are put together, over further chunks if need be, until white space closes
them on both sides, and are then encoded anew. Since no token spans white
space, the ids equal those of encoding the whole text at once.

NULL texts count as ''. Repeated rows give repeated results; an empty table
gives an empty one.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from songstar.llm.text_batches import map_texts
from songstar.llm.token_counts import byte_of_symbol

#: How the vocabulary splits lower-cased text into words, with the separator of pieces kept apart.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}\x01]+|\x01")
#: Characters that could be normalised, or are used as marks here; their pieces go to the tokenizer itself.
UNCOMMON = re.compile("[^\t-\r -\u024f\u2010-\u2027]")


class RecentlyUsed(dict):
    """A map that drops what was not used since it last filled up; at most 2 * ``bound`` entries."""

    def __init__(self, bound: int):
        self.bound, self.older = bound, {}

    def __missing__(self, key):
        self[key] = value = self.older[key]
        return value

    def trim(self) -> None:
        """Call between documents."""
        if len(self) > self.bound:
            self.older = dict(self)
            self.clear()


class ChunkCodec:
    """Encodes texts chunk by chunk; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str, mean_chunk_chars: int = 256, chunks: int = 50_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if len(set(map(self.plain, ("a b", "a  \nb", " a b ")))) > 1:
            raise ValueError("this vocabulary encodes white space; chunks cannot be joined at it")
        self.limit = np.uint32(2**32 // mean_chunk_chars)
        self.table = np.random.default_rng(7).integers(1, 2**32, 256, np.uint32)
        self.chunks = RecentlyUsed(chunks)
        # The same merges for a faster encoder, with a zero byte for the end of a word.
        spec, symbols = json.loads(tokenizer_json), byte_of_symbol()
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(symbols[c] for c in t.removesuffix("</w>")) + b"\0" * t.endswith("</w>"): i for t, i in spec["model"]["vocab"].items() if t not in self.special and t != "</w>"}
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.separator = ranks[b"\1\0"]

    def plain(self, text: str) -> bytes:
        """The ids of a text encoded in one call."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def cuts(self, text: str) -> list[int]:
        """Places where the hash of the last 8 characters is small."""
        h = self.table[np.frombuffer(text.encode("utf-32-le"), "<u4") & 255]
        for step, factor in ((1, 3), (2, 9), (4, 81)):
            h = h[step:] + h[:-step] * np.uint32(factor)
        return (np.flatnonzero(h * np.uint32(2654435761) < self.limit) + 8).tolist()

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, from known chunks, new chunks and the words across their joins."""
        places = [0, *self.cuts(text), len(text)] if len(text) > 8 else [0, len(text)]
        pieces, carry, fresh = [], "", {}  # pieces: words to encode, and chunks
        for a, b in zip(places, places[1:]):
            chunk = text[a:b]
            try:
                head, _, tail = self.chunks[chunk]
            except KeyError:
                i, j = chunk.find(" "), chunk.rfind(" ")
                if i < 0:  # no end of a word here: the join goes on
                    carry += chunk
                    continue
                head, tail = chunk[:i], chunk[j + 1 :]
                fresh[chunk] = chunk[i + 1 : j]
            pieces += [carry + head, chunk]
            carry = tail
        pieces.append(carry)
        ids = self.encode_pieces([*pieces[::2], *fresh.values()], text)
        for chunk, inner in zip(fresh, ids[len(pieces[::2]) :]):
            self.chunks[chunk] = (chunk[: chunk.find(" ")], inner, chunk[chunk.rfind(" ") + 1 :])
        whole = [b""] * len(pieces)
        whole[::2], whole[1::2] = ids[: len(pieces[::2])], [self.chunks[c][1] for c in pieces[1::2]]
        self.chunks.trim()
        return b"".join(whole)

    def encode_pieces(self, pieces: list[str], text: str) -> list[bytes]:
        """The ids of each piece of a text."""
        if UNCOMMON.search(text) or any(s in text for s in self.special):
            return [self.plain(p) for p in pieces]
        words = WORDS.findall("\1".join(pieces).lower())
        if not words:
            return [b""] * len(pieces)
        ids = np.array(self.fast.encode_ordinary("\0".join(words) + "\0"), "<u4")
        ends = [-1, *np.flatnonzero(ids == self.separator).tolist(), len(ids)]
        raw = ids.tobytes()
        return [raw[4 * a + 4 : 4 * b] for a, b in zip(ends, ends[1:])]

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> ChunkCodec:
    """One codec, with its chunks, per worker process and vocabulary."""
    return ChunkCodec(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, n_tokens and ids (binary, little-endian unsigned 32-bit), per document."""

    def make(spec: str):
        def of_text(text: str) -> tuple:
            ids = codec(spec).encode(text)
            return len(ids) // 4, ids

        return of_text

    return map_texts(docs, [("n_tokens", T.LongType()), ("ids", T.BinaryType())], make, tokenizer_json)


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids and of the decoded text, per document."""

    def make(spec: str):
        c = codec(spec)

        def of_text(text: str) -> tuple:
            ids = c.encode(text)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(c.decode(ids).encode()).hexdigest()

        return of_text

    fields = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    return map_texts(docs, fields, make, tokenizer_json)
