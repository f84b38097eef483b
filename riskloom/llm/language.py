"""Language identification, words first.

A word that the model knows counts with its log frequency in each language. A word that it
doesn't know falls back to its character n-grams, the longest that are known: five characters,
then four, down to single ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import chunks, find_words, prefix_hashes, span_hashes, texts_of

LONGEST_GRAM = 5
# Labelled documents of each language that the fit takes at most, chosen by a hash of their id.
DOCUMENTS_PER_LANGUAGE = 1_000
# Rarer words and n-grams say little and are left out.
LEAST_COUNT = 3
UNKNOWN = "und"


@dataclass
class Spans:
    """Byte spans of the n-grams of some words, and the word that each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    word: np.ndarray


def word_grams(characters: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> Spans:
    """All runs of `size` characters inside each word; `characters` are the first bytes of all characters."""
    first, last = np.searchsorted(characters, starts), np.searchsorted(characters, ends)
    counts = np.maximum(last - first - size + 1, 0)
    at = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    borders = np.append(characters, ends[-1] if len(ends) else 0)
    word = np.repeat(np.arange(len(starts)), counts)
    return Spans(borders[at], np.minimum(borders[np.minimum(at + size, len(borders) - 1)], ends[word]), word)


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


def _count(languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Occurrences of words (size 0) and n-grams per language, added up within each lot of texts."""
    number = {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = texts_of(batch["text"])
            words, prefix = find_words(texts), prefix_hashes(texts.data)
            spoken = np.array([number[x] for x in batch["lang"].to_pylist()])
            language = np.repeat(spoken, np.diff(words.first))
            characters = _character_starts(texts.data)
            for size in range(LONGEST_GRAM + 1):
                found = (
                    word_grams(characters, words.starts, words.ends, size)
                    if size
                    else Spans(words.starts, words.ends, np.arange(len(words.starts)))
                )
                codes = np.stack([span_hashes(prefix, found.starts, found.ends), language[found.word].astype(np.uint64)])
                keys, counts = np.unique(codes, axis=1, return_counts=True) if codes.size else (codes, np.zeros(0, int))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), size)), pa.array(keys[0].view(np.int64)), pa.array(keys[1].astype(np.int64)), pa.array(counts)],
                    ["size", "code", "language", "n"],
                )

    return run


@dataclass
class LanguageModel:
    """Per size (0: whole words) the known codes, ascending, and their log frequency by language."""

    languages: list[str]
    codes: list[np.ndarray]
    scores: list[np.ndarray]

    def look_up(self, size: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each code is known, and where."""
        known = self.codes[size]
        if not len(known):
            return np.zeros(len(codes), bool), np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        return known[at] == codes, at


def learn_languages(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most `per_language` documents of each value of lang; rows without one are left out."""
    labelled = documents.where("lang is not null and text is not null")
    languages = sorted(r[0] for r in labelled.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], [], [])
    # Thin out by a hash first, so that the exact choice looks at few rows of each language.
    sizes = labelled.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    ids = labelled.select("lang", "doc_id", draw.alias("draw")).join(F.broadcast(sizes), "lang")
    ids = ids.where(F.col("draw") * F.col("count") < 2.0 * per_language)
    ranked = ids.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id")))
    chosen = ranked.where(F.col("rank") <= per_language).select("doc_id").distinct()
    counts = (
        labelled.join(F.broadcast(chosen), "doc_id")
        .select("lang", F.lower("text").alias("text"))
        .mapInArrow(_count(languages), "size long, code long, language long, n long")
        .groupBy("size", "code", "language")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= LEAST_COUNT)
        .toArrow()
    )
    size, code, language, n = (counts[c].to_numpy() for c in ("size", "code", "language", "n"))
    codes, scores = [], []
    for s in range(LONGEST_GRAM + 1):
        here = size == s
        known, at = np.unique(code[here].view(np.uint64), return_inverse=True)
        table = np.full((len(known), len(languages)), 0.5)
        table[at, language[here]] += n[here]
        codes.append(known)
        scores.append(np.log(table / table.sum(axis=0)).astype(np.float32) if len(known) else table.astype(np.float32))
    return LanguageModel(languages, codes, scores)


def _identify(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = texts_of(batch["text"])
            letters = np.array([any(map(str.isalpha, x or "")) for x in batch["text"].to_pylist()], bool)
            words, prefix = find_words(texts), prefix_hashes(texts.data)
            score = np.zeros((len(words.starts), len(model.languages)), np.float32)
            if model.languages:
                known, at = model.look_up(0, span_hashes(prefix, words.starts, words.ends))
                score[known] = model.scores[0][at[known]]
                rest = np.flatnonzero(~known)
                characters = _character_starts(texts.data)
                for size in range(LONGEST_GRAM, 0, -1):
                    grams = word_grams(characters, words.starts[rest], words.ends[rest], size)
                    known, at = model.look_up(size, span_hashes(prefix, grams.starts, grams.ends))
                    word, at = grams.word[known], at[known]
                    counts = np.bincount(word, minlength=len(rest))
                    for i in range(len(model.languages)):
                        sums = np.bincount(word, weights=model.scores[size][at, i], minlength=len(rest))
                        score[rest, i] = sums / np.maximum(counts, 1)
                    rest = rest[counts == 0]
            owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
            total = np.stack([np.bincount(owner, weights=s, minlength=len(texts)) for s in score.T], axis=1) if model.languages else np.zeros((len(texts), 1))
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            best = chance.argmax(axis=1)
            letters &= bool(model.languages)
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), letters.tolist(), strict=True)]
            sure = np.where(letters, chance[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(sure)], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the probability of that language) for every whole text.

    A null text, or one without a letter, gives `und` with score 0, as does a model that has
    seen no language. Of equally likely languages the first by name is taken. Repeated rows are
    each judged; columns other than doc_id and text are not looked at.
    """
    texts = documents.select("doc_id", F.lower("text").alias("text"))
    return texts.mapInArrow(_identify(model), "doc_id long, lang_pred string, score double")
