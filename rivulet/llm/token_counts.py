"""Token counts under greedy longest-match word pieces, without building the pieces.

A word is cut from the left, each time taking the longest piece of the vocabulary that
fits.  Instead of going back to the start of the next piece, a trie of the vocabulary
carries, for every state, the number of pieces that are settled when the next letter
doesn't fit, and the state of what is left.  Every letter is read once, whatever the cuts.

Words end at white space and start with ``▁``.  A letter that is no piece counts as many
tokens as it has bytes in UTF-8.  Null, empty and blank texts have no tokens.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

START = "▁"

#: Words whose counts a Python process remembers.
REMEMBERED = 400_000


def word_pieces(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece model that can occur in a word."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
    return [p for i in range(model.vocab_size()) if not special(i) and START not in (p := model.id_to_piece(i))[1:]]


class PieceCounter(dict):
    """Number of pieces of a word; a dictionary of the words seen so far."""

    def __init__(self, pieces: Iterable[str], remembered: int = REMEMBERED):
        super().__init__()
        self._remembered = remembered
        self._next: list[dict[str, int]] = [{}]
        ends = set()
        for piece in pieces:
            state = 0
            for letter in piece:
                if letter not in self._next[state]:
                    self._next[state][letter] = len(self._next)
                    self._next.append({})
                state = self._next[state][letter]
            ends.add(state)
        self._left = [0] * len(self._next)
        self._settled = [0] * len(self._next)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for letter, state in self._next[parent].items():
                if state in ends:
                    self._settled[state] = 1
                elif not parent:
                    self._settled[state] = len(letter.encode())
                else:
                    self._left[state], self._settled[state] = self._step(
                        self._left[parent], letter, self._settled[parent]
                    )
                waiting.append(state)

    def _step(self, state: int, letter: str, count: int) -> tuple[int, int]:
        """Read one letter: the new state, and ``count`` plus the pieces settled by it."""
        while letter not in self._next[state]:
            if not state:
                return 0, count + len(letter.encode())
            count += self._settled[state]
            state = self._left[state]
        return self._next[state][letter], count

    def count(self, word: str) -> int:
        state = count = 0
        for letter in START + word:
            state, count = self._step(state, letter, count)
        while state:
            count += self._settled[state]
            state = self._left[state]
        return count

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(self) < self._remembered:
            self[word] = count
        return count


def token_count(text: Column, pieces: list[str] | None = None) -> Column:
    """``words, tokens`` of a text."""
    pieces = pieces or word_pieces()

    @F.arrow_udf("struct<words:long,tokens:long>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(pieces)
        for batch in batches:
            sizes, totals = [], []
            for text in batch:
                words = (text.as_py() or "").split()
                sizes.append(len(words))
                totals.append(sum(map(counter.__getitem__, words)))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())], ["words", "tokens"]
            )

    return counted(text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every row of the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text")).alias("count")).select(
        "doc_id", F.col("count.words").alias("n_words"), F.col("count.tokens").alias("n_tokens")
    )
