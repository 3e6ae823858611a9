"""Greedy word-piece token counts by one pass of an automaton over each word."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

WORD_START = "▁"
MAX_REMEMBERED = 300_000


class PieceCounter:
    """Counts the pieces of greedy longest-match splitting without making them.

    The vocabulary is a trie.  Where a word leaves the trie, the longest pieces of the part read so
    far are done: their number is stored with the node, together with the node (the failure link)
    that the unfinished rest leads to.  So every character is read once, however long the word.
    """

    def __init__(self, pieces: Iterable[str]):
        self.following: list[dict[str, int]] = [{}]
        weight = {piece: 1 for piece in pieces if piece}
        for character in {c for piece in weight for c in piece}:
            weight.setdefault(character, len(character.encode()))
        whole = {}
        for piece, size in weight.items():
            node = 0
            for character in piece:
                if character not in self.following[node]:
                    self.following[node][character] = len(self.following)
                    self.following.append({})
                node = self.following[node][character]
            whole[node] = size
        self.fail, self.done = [0] * len(self.following), [0] * len(self.following)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for character, node in self.following[parent].items():
                waiting.append(node)
                if node in whole:
                    self.done[node] = whole[node]
                else:
                    rest, count = self.fail[parent], self.done[parent]
                    while character not in self.following[rest]:
                        rest, count = self.fail[rest], count + self.done[rest]
                    self.fail[node], self.done[node] = self.following[rest][character], count

    def count(self, word: str) -> int:
        """Pieces of one word; a character in no piece counts as its UTF-8 bytes."""
        node = count = 0
        following, fail, done = self.following, self.fail, self.done
        for character in word:
            while (child := following[node].get(character)) is None and node:
                count, node = count + done[node], fail[node]
            if child is None:
                count += len(character.encode())
            else:
                node = child
        while node:
            count, node = count + done[node], fail[node]
        return count


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def load_counter(model_path: str) -> PieceCounter:
    model = SentencePieceProcessor(model_file=model_path)
    return PieceCounter(model.id_to_piece(i) for i in range(model.get_piece_size())
                        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))


class WordCounts(dict):
    """Piece counts of the words met so far."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = n = self.counter.count(WORD_START + word)
        return n


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Greedy word-piece tokens of every whole text: ``doc_id``, ``n_words``, ``n_tokens``.

    Words are separated by white space, which itself makes no token, and begin with the
    vocabulary's word-start mark.  NULL and blank texts have no tokens.
    """
    path = model_path or default_model()

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = WordCounts(load_counter(path))
        for batch in batches:
            words = [(text or "").split() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(),
                                "n_words": [len(w) for w in words],
                                "n_tokens": [sum(map(counts.__getitem__, w)) for w in words]})

    return docs.select("doc_id", "text").mapInPandas(
        each, "doc_id long, n_words long, n_tokens long")
