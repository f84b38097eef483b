"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic passages. A window
of one word that the toxic dictionary packs into fewer bytes than the ordinary one is close to toxic
text. How often and how clearly that happens in a document gives its score, by thresholds that are
calibrated on labelled documents which neither dictionary has seen.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import chunks

WINDOW_LETTERS = 32
DICTIONARY_BYTES = 60_000
LEVEL = 12
# One ordinary word in so many goes into the ordinary dictionary's samples.
ORDINARY_EVERY = 16
# Labelled documents of either class that the fit takes at most, chosen by a hash of their id.
LABELLED_PER_CLASS = 2_000
# Standard errors by which a word must be commoner in toxic documents to mark a passage.
TELLING = 5.0
FIT_STEPS = 500
# Windows whose result a task keeps, since most words come again.
REMEMBERED = 300_000

_WORD = re.compile(rf"\w{{1,{WINDOW_LETTERS}}}")


def windows(text: str) -> list[str]:
    """The words of the whole text in lower case, long ones in pieces."""
    return _WORD.findall(text.lower())


def _follow(state: int, letter: int) -> int:
    return (state * 48_271 + letter) % (2**31 - 1)


def spread(window: str) -> bytes:
    """Four bytes for each byte of a window, which depend on the window up to there.

    Zstandard stores blocks as short as a word as they are. Spread out, a window that begins like a
    known one shrinks clearly, and one made of the same letters in another order does not.
    """
    return array("I", accumulate(f" {window} ".encode("utf-8", "replace"), _follow)).tobytes()


def telling_words(texts: list[str], toxic: list[int]) -> set[str]:
    """Words that stand in clearly more of the toxic texts than of the others."""
    held = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        held[label].update(set(windows(text)))
    n = [max(toxic.count(0), 1), max(toxic.count(1), 1)]
    found = set()
    for word, count in held[1].items():
        inside, outside = count / n[1], held[0][word] / n[0]
        share = (count + held[0][word]) / sum(n)
        error = (share * (1 - share) * (1 / n[0] + 1 / n[1])) ** 0.5
        if count >= 5 and inside > 3 * outside and inside - outside > TELLING * error:
            found.add(word)
    return found


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on: the samples themselves are the dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:].rjust(8)


class CompressionDistance:
    """Bytes that the toxic dictionary saves over the ordinary one, window by window."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self.packers = []
        for content in (ordinary, toxic):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.packers.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )
        self.saved = lru_cache(REMEMBERED)(self._saved)

    def _saved(self, window: str) -> int:
        data = spread(window)
        ordinary, toxic = (len(packer.compress(data)) for packer in self.packers)
        return ordinary - toxic

    def summary(self, text: str) -> np.ndarray:
        """How many windows save 6 and 9 bytes or more, their share, and the best window."""
        saved = np.fromiter(map(self.saved, windows(text)), float)
        some, clear = (saved >= 6).sum(), (saved >= 9).sum()
        words = max(len(saved), 1)
        best = saved.max(initial=0) / 10
        return np.array([1.0, np.log1p(some), np.log1p(clear), min(clear / words * 10, 1.0), best, np.log(words) / 5])


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Dictionaries from two thirds of the texts, calibration on the others.

    Copies of a text count once, as toxic if any copy is. Without texts of both classes every score
    is the share of toxic ones (0 if there are none).
    """
    known: dict[str, int] = {}
    for text, label in zip(texts, toxic, strict=True):
        known[text] = max(known.get(text, 0), label)
    share = min(max(sum(known.values()) / len(known), 1e-6), 1 - 1e-6) if known else 1e-6
    flat = ToxicityModel(b"", b"", np.array([np.log(share / (1 - share))]))
    # Two thirds of each class, however the texts are ordered.
    of_class = [[text for text, label in known.items() if label == wanted] for wanted in (0, 1)]
    if min(map(len, of_class)) < 2:
        return flat
    shown, kept_back = [], []
    for label, members in enumerate(of_class):
        part = max(len(members) * 2 // 3, 1)
        shown += [(text, label) for text in members[:part]]
        kept_back += [(text, label) for text in members[part:]]
    telling = telling_words([text for text, _ in shown], [label for _, label in shown])
    samples: list[list[bytes]] = [[], []]
    for text, label in shown:
        for i, window in enumerate(windows(text)):
            if not label and i % ORDINARY_EVERY == 0:
                samples[0].append(spread(window))
            elif label and window in telling:
                samples[1].append(spread(window))
    if not samples[0] or not samples[1]:
        return flat
    model = ToxicityModel(_dictionary(samples[0]), _dictionary(samples[1]), np.zeros(6))
    distance = CompressionDistance(model.ordinary, model.toxic)
    x, y = np.stack([distance.summary(text) for text, _ in kept_back]), np.array([label for _, label in kept_back], float)
    for _ in range(FIT_STEPS):
        chance = 1 / (1 + np.exp(-x @ model.weights))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, x.T @ (y - chance) - 1e-2 * model.weights)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    return model


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> ToxicityModel:
    """Fit on at most `per_class` documents of either label; `labels` has doc_id and toxic (0 or 1).

    Null labels and ids are left out; of several labels of one document the highest counts.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(per_class)
    chosen = chosen.unionByName(known.where("toxic = 0").orderBy(*order).limit(per_class))
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    table = rows.select("text", "toxic", F.xxhash64("doc_id").alias("order")).toArrow().sort_by("order")
    return fit_toxicity(table["text"].to_pylist(), table["toxic"].to_pylist())


def _score(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = CompressionDistance(model.ordinary, model.toxic) if model.toxic else None
        for batch in chunks(batches):
            texts = batch["text"].to_pylist()
            found = [distance.summary(t or "") if distance else np.ones(1) for t in texts]
            score = 1 / (1 + np.exp(-np.clip(np.stack(found) @ model.weights, -40, 40)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more likely toxic) of every whole text.

    Null and empty texts get the score of a text without any telling window. Repeated rows are
    each scored; columns other than doc_id and text are not looked at.
    """
    return documents.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")
