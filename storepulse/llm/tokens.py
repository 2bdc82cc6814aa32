"""Token counts and ids of whole texts, by vocabulary files of the tokenizers library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import table

CHUNK = 32_768      # characters of a long document that are encoded at once
OVERLAP = 256       # characters that neighbouring chunks share at first
REMEMBERED = 600_000   # pieces that a worker looks up instead of encoding them again
WORDS_REMEMBERED = 1_200_000   # the same for words, some 300 MB
_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_ODD_SPACE = re.compile(r"[^\S \n]|[\x1c-\x1f\x85᠎​﻿]")

# Strings in a text that words cannot be told apart with: odd spaces, letters whose lower case depends on
# the place or changes the length, and what may start a special token. Searched one by one, which is faster than a pattern.
_ODD = [*filter(_ODD_SPACE.match, map(chr, range(0x10000))), "Σ", "İ", "ẞ", "Ⱥ", "Ⱦ", "<|"]
_STOP = re.compile(r"[.,](?<=[a-zß-öø-ÿ].)[.,]*(?=\s|$)")   # begins with the stop, which is searched for faster


def tokenizer(path: str):
    """The tokenizer in a .json file, single-threaded: Spark's tasks are the parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(path)
    made.no_truncation()
    made.no_padding()
    return made


class TokenCounter:
    """Counts the tokens of byte-level BPE vocabularies that split texts before merging.

    Long documents are encoded in overlapping chunks. Two neighbours are spliced where
    both start a piece (the unit within which merges happen) at the same character: the
    splitting looks only ahead, so from there on both agree. Where the overlap has no such place, it
    is doubled. Pieces of short documents that came before are looked up.
    """

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.encoder, self.chunk, self.overlap = tokenizer(path), chunk, overlap
        self.specials = [t.content for t in self.encoder.get_added_tokens_decoder().values()]
        self.longest = max(map(len, self.specials), default=0)
        self.seen: dict[str, int] = {}

    def count(self, text: str) -> int:
        if len(text) > self.chunk:
            return self._spliced(text)
        if _ODD_SPACE.search(text):
            return len(self.encoder.encode(text, add_special_tokens=False))
        seen, pieces = self.seen, _PIECE.findall(text)
        new = [p for p in set(pieces) if p not in seen]
        if new:
            if len(seen) > REMEMBERED:
                seen.clear()
                new = list(set(pieces))
            seen.update(zip(new, map(len, self.encoder.encode_batch_fast(new, add_special_tokens=False))))
        return sum(map(seen.__getitem__, pieces))

    def _encoded(self, text: str, start: int, end: int) -> tuple[np.ndarray, dict[int, int]]:
        """The starts of the tokens, and of each piece the number of tokens before it."""
        e = self.encoder.encode(text[start:end], add_special_tokens=False)
        starts = [start + a for a, _ in e.offsets]
        words = e.word_ids
        return len(starts), {at: i for i, at in enumerate(starts) if i == 0 or words[i] is None or words[i] != words[i - 1]}

    def _safe(self, text: str, at: int) -> bool:
        """Not within a special token's string, which one of the chunks may have cut."""
        near = text[max(0, at - self.longest):at + self.longest]
        return not any(s in near for s in self.specials)

    def _spliced(self, text: str) -> int:
        start, total, skip = 0, 0, 0
        end = min(len(text), self.chunk)
        n, pieces = self._encoded(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                begin, stop = max(start, end - overlap), min(len(text), end + self.chunk)
                n_next, following = self._encoded(text, begin, stop)
                # The last piece of the left chunk may go on beyond it; the first of the right one may have begun before it.
                common = [p for p in pieces.keys() & following.keys()
                          if begin < p and p <= end - 2 - self.longest and text[p - 1] not in " \n" and self._safe(text, p)
                          and pieces[p] >= skip]
                if common or begin == start:
                    break
                overlap *= 2
            if not common:  # no place to splice within the whole left chunk: encode both as one
                n, pieces = self._encoded(text, start, stop)
                end = stop
                continue
            at = max(common)
            total += pieces[at] - skip
            start, end, n, pieces, skip = begin, stop, n_next, following, following[at]
        return total + n - skip


@lru_cache(maxsize=2)
def _counter(path: str, chunk: int, overlap: int) -> TokenCounter:
    """A worker's counter, kept for all its tasks."""
    return TokenCounter(path, chunk, overlap)


def counted(docs: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every whole text; a null text counts as empty.
    Rows stay one to one, repeated ones and those without a doc_id too; other columns are ignored."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path, chunk, overlap)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                                   pa.array([counter.count(t) for t in texts], pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def _last_of_words(encoder) -> np.ndarray | None:
    """For each id, whether its token ends a word; None for vocabularies that do not mark this for every byte."""
    from tokenizers.pre_tokenizers import ByteLevel

    end, vocabulary = getattr(encoder.model, "end_of_word_suffix", None), encoder.get_vocab()
    if not end or any(c + end not in vocabulary for c in ByteLevel.alphabet()):
        return None
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[i for token, i in vocabulary.items() if token.endswith(end)]] = True
    return last


def _ids_of_words(encoder, last: np.ndarray | None, words: list[str]) -> Iterator[tuple[str, bytes]]:
    """Words with their ids. Those of letters alone are encoded as one text, which takes half the
    time, and told apart by the tokens that end a word."""
    plain = [w for w in words if w.isalpha()] if last is not None else []
    if plain:
        ids = np.array(encoder.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(last[ids]) + 4).tolist()
        if len(ends) == len(plain):
            yield from zip(plain, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)))
            words = [w for w in words if not w.isalpha()]
    for w, e in zip(words, encoder.encode_batch_fast(words, add_special_tokens=False)):
        yield w, struct.pack(f"<{len(e)}I", *e.ids)


@lru_cache(maxsize=2)
def word_ids(path: str) -> Callable[[str], bytes]:
    """A function giving a text's ids as little-endian 4-byte numbers, for vocabularies that lower-case
    and drop white space: words are then encoded apart from their text, and those that came before are looked up.
    A worker keeps it for all its tasks."""
    encoder, seen = tokenizer(path), {}
    last = _last_of_words(encoder)

    def encode(text: str) -> bytes:
        if any(map(text.__contains__, _ODD)) or not is_normalized("NFC", text):
            return np.array(encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = _STOP.sub(r" \g<0>", text.lower()).split()   # letters and stops are never merged
        found = [*map(seen.get, words)]
        if None in found:
            if len(seen) > WORDS_REMEMBERED:
                seen.clear()
            new = dict(_ids_of_words(encoder, last, list({w for w, ids in zip(words, found) if ids is None})))
            seen.update(new)
            found = [new[w] if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)

    return encode


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return counted(table(spark, root, "documents"), path).withColumn("over_limit", F.col("n_tokens") > 512)
