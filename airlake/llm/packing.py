"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from airlake.session import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
OPEN_BINS = 1 << 18
PIECES_PER_TASK = 200_000

# The split pattern and the one special token of the byte-level vocabulary.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s++$|\s+(?!\S)|\s")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# White space as the split pattern knows it.  The pattern gives up on runs of several hundred thousand
# characters before a word, so such runs are split off first, but for their last character.
BLANK = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANK = re.compile(f"(?<!{BLANK}){BLANK}{{10000,}}+")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(encoding: tiktoken.Encoding, text: str) -> array:
    parts, at = [], 0
    for run in LONG_BLANK.finditer(text) if len(text) > 10_000 else ():
        if run.end() < len(text):
            parts += [text[at:run.start()], text[run.start():run.end() - 1]]
            at = run.end() - 1
    special = any(s in text for s in SPECIAL_TOKENS)
    ids = array("I")
    for part in [*parts, text[at:]]:
        ids.extend(encoding.encode(part, allowed_special="all") if special else encoding.encode_ordinary(part))
    return ids


def token_pieces(docs: DataFrame, ranks_path: str | None = None,
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and cut those too long for one sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit token ids).  Every document ends with the
    end-of-document id, so a NULL or empty text gives one piece of one token.  Only the first piece
    of a cut document may be shorter than a sequence.
    """
    path = ranks_path or default_ranks()

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(encoding, text or "")
                ids.append(END_OF_DOCUMENT)
                start, last = 0, len(ids) - 1
                end = last % sequence_tokens + 1
                for piece in range(last // sequence_tokens + 1):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    start, end = end, end + sequence_tokens
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(
        each, "doc_id long, piece int, start long, length long, ids binary")


class OpenBins:
    """Online best fit over a fixed number of open bins.

    A bitset has a bit for every amount of free space that some open bin has, so the tightest bin
    that still fits a piece is its lowest set bit at or above the piece's length.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.open = self.made = 0

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """(bin number, offset in the bin) for a piece of ``length`` tokens."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, number = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            if not self.by_free[left]:
                self.bits |= 1 << left
            self.by_free[left].append(number)
            self.open += 1
        return number, self.capacity - free


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Place pieces into sequences: adds ``sequence_id`` and ``offset`` to the piece rows.

    ``length`` must lie between 1 and ``sequence_tokens``.  Columns of ``pieces`` named like the
    two new ones are replaced; all others pass through.  Pass a digest rather than the ids where
    the ids themselves are not needed, as every column travels with its piece.

    Longer pieces come first, as shorter ones then fill the gaps.  Each task packs about
    ``pieces_per_task`` pieces, taken at random from all documents, and keeps only the free space
    of its open bins.  Sequence numbers have gaps between tasks.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = pieces.count() // pieces_per_task + 1

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = OpenBins(sequence_tokens, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch["length"].tolist()]
            yield batch.assign(sequence_id=[first + number for number, _ in placed],
                               offset=[at for _, at in placed])

    schema = pieces.schema.add("sequence_id", LongType()).add("offset", LongType())
    return (pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
            .mapInPandas(each, schema))
