"""Language identification by unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary.  For every language, each piece has a
probability, and a word's probability is the sum over all ways to cut it into pieces, each
the product of its pieces' probabilities.  A forward pass over the word's letters gives
that sum without listing the ways; during training, a backward pass tells how often each
piece is expected, and a few rounds of this (expectation maximisation) fit the
probabilities.  A text's language is the one that makes all its words likeliest.

Words are runs of letters, lower-cased; letters that no piece covers cost the same in every
language.  Runs of more than ``WORD_LETTERS`` letters are cut.  Texts that are null or have
no letter are ``und`` with score 0.  The model is fitted on the Spark driver from at most
``SAMPLE_ROWS`` texts per language; without any, every text is ``und``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

#: Texts per language that the model is fitted on.
SAMPLE_ROWS = 300

WORD_LETTERS = 40
ROUNDS = 4
UNKNOWN = 1e-7
UNDETERMINED = "und"

#: Word scores that an executor's Python process remembers.
REMEMBERED = 300_000

WORD = re.compile(rf"[^\W\d_]{{1,{WORD_LETTERS}}}")
START = "▁"


def vocabulary(path: str | None = None) -> list[str]:
    """The pieces of a SentencePiece model; ``▁`` marks the start of a word."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.vocab_size()) if not model.is_byte(i))
    return sorted({p for p in pieces if p.lstrip(START).isalpha()})


def text_words(text: str | None) -> list[str]:
    """The words of a text; none if it has no letter."""
    found = WORD.findall((text or "").lower())
    return found if any(any(map(str.isalpha, w)) for w in found) else []


@dataclass
class Cuts:
    """All pieces at all places of some words, ordered by where they end, then by word."""

    word: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    sizes: np.ndarray


def _add_up(total: np.ndarray, words: np.ndarray, values: np.ndarray) -> None:
    """Set ``total[word]`` to the sum of the word's values; equal words stand together."""
    if len(words):
        first = np.nonzero(np.diff(words, prepend=-1))[0]
        total[words[first]] = np.add.reduceat(values, first)


class LanguageModel:
    """Piece probabilities of several languages over one vocabulary."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self.pieces = pieces
        self.number = {p: i for i, p in enumerate(pieces)}
        self.unfinished = {p[:i] for p in pieces for i in range(1, len(p))}
        # The last row is the chance of any letter that is no piece.
        self.chance = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))

    def cuts(self, words: Iterable[str]) -> Cuts:
        number, unfinished, unknown = self.number, self.unfinished, len(self.pieces)
        words = [START + w for w in words]
        count, pieces, places = len(words), unknown + 1, WORD_LETTERS + 2
        codes: list[int] = []
        for w, word in enumerate(words):
            size = len(word)
            for begin in range(size):
                end = begin + 1
                part = word[begin:end]
                codes.append(((end * count + w) * places + begin) * pieces + number.get(part, unknown))
                while part in unfinished and end < size:
                    end += 1
                    part = word[begin:end]
                    if part in number:
                        codes.append(((end * count + w) * places + begin) * pieces + number[part])
        code = np.sort(np.array(codes, np.int64))
        code, piece = np.divmod(code, pieces)
        code, begin = np.divmod(code, places)
        end, word_number = np.divmod(code, max(1, count))
        return Cuts(word_number, begin, end, piece, np.fromiter(map(len, words), np.int64, count))

    def _forward(self, cuts: Cuts) -> np.ndarray:
        """Probability of every word's first ``i`` letters, over all ways to cut them."""
        longest = int(cuts.sizes.max(initial=0))
        total = np.zeros((longest + 1, len(cuts.sizes), len(self.languages)))
        total[0] = 1
        bounds = np.searchsorted(cuts.end, np.arange(longest + 2))
        for end in range(1, longest + 1):
            at = slice(bounds[end], bounds[end + 1])
            _add_up(total[end], cuts.word[at], total[cuts.begin[at], cuts.word[at]] * self.chance[cuts.piece[at]])
        return total

    def _backward(self, cuts: Cuts) -> np.ndarray:
        """Probability of every word's letters from the ``i``-th on."""
        longest = int(cuts.sizes.max(initial=0))
        total = np.zeros((longest + 1, len(cuts.sizes), len(self.languages)))
        total[cuts.sizes, np.arange(len(cuts.sizes))] = 1
        order = np.lexsort((cuts.word, cuts.begin))
        bounds = np.searchsorted(cuts.begin[order], np.arange(longest + 1))
        for begin in range(longest - 1, -1, -1):
            at = order[bounds[begin] : bounds[begin + 1]]
            _add_up(total[begin], cuts.word[at], total[cuts.end[at], cuts.word[at]] * self.chance[cuts.piece[at]])
        return total

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of every word in every language."""
        cuts = self.cuts(words)
        total = self._forward(cuts)
        return np.log(total[cuts.sizes, np.arange(len(words))] + 1e-300)

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = ROUNDS) -> None:
        """Maximise the likelihood of words that occur ``counts[word, language]`` times."""
        parts = [(s, self.cuts(words[s : s + 20_000])) for s in range(0, len(words), 20_000)]
        for _ in range(rounds):
            expected = np.full(self.chance.shape, 0.01)
            for start, cuts in parts:
                before, after = self._forward(cuts), self._backward(cuts)
                weight = counts[start : start + len(cuts.sizes)] / (after[0] + 1e-300)
                share = before[cuts.begin, cuts.word] * after[cuts.end, cuts.word] * self.chance[cuts.piece]
                np.add.at(expected, cuts.piece, share * weight[cuts.word])
            expected[-1] = 0
            self.chance = expected / expected.sum(axis=0)
            self.chance[-1] = UNKNOWN

    def without_unused(self) -> LanguageModel:
        """The same model without pieces that no training text has; they are equally unlikely everywhere."""
        used = np.append(self.chance[:-1].max(axis=1) > 2 * self.chance[:-1].min(), True)
        small = LanguageModel([p for p, u in zip(self.pieces, used) if u], self.languages)
        small.chance = self.chance[used]
        return small


def train(texts: DataFrame, pieces: list[str] | None = None, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit a model on ``texts (doc_id, text, lang)``; rows without a language or id are left out."""
    ids = texts.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = ids.withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_rows)
    sample = texts.join(F.broadcast(ids.select("doc_id", "lang").distinct()), ["doc_id", "lang"], "left_semi")
    words = F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{WORD_LETTERS}}})"))
    counted = sample.select("lang", F.explode(words).alias("word")).groupBy("word", "lang").count().toArrow()
    languages = sorted(set(counted["lang"].to_pylist()))
    if not languages:
        return None
    column = {lang: i for i, lang in enumerate(languages)}
    row: dict[str, int] = {}
    places = [
        (row.setdefault(w, len(row)), column[lang])
        for w, lang in zip(counted["word"].to_pylist(), counted["lang"].to_pylist())
    ]
    counts = np.zeros((len(row), len(languages)))
    counts[tuple(np.array(places).T)] = counted["count"].to_numpy()
    model = LanguageModel(pieces or vocabulary(), languages)
    model.fit(list(row), counts)
    return model.without_unused()


class _Scorer:
    """Scores texts, remembering the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.row: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))

    def texts(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        if len(self.row) > REMEMBERED:
            self.row, self.scores = {}, self.scores[:0]
        found = [text_words(t) for t in texts]
        new = list({w for words in found for w in words} - self.row.keys())
        for start in range(0, len(new), 5_000):
            part = new[start : start + 5_000]
            self.row.update(zip(part, range(len(self.row), len(self.row) + len(part))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(part)])
        for words in found:
            if not words:
                yield UNDETERMINED, 0.0
                continue
            total = self.scores[list(map(self.row.__getitem__, words))].sum(axis=0)
            best = int(total.argmax())
            yield self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identified(text: Column, model: LanguageModel | None) -> Column:
    """``lang, score`` of a text: its likeliest language and that language's share of the probability."""
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang string, score double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for batch in batches:
            found = []
            for start in range(0, len(batch), 500):
                found += scorer.texts(batch[start : start + 500].to_pylist())
            langs, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
            )

    return scored(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model fitted on the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), identified(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
