"""Quality rules: fixed limits, then outliers among the documents of one language and source.

Every document that passes the limits becomes a point of four statistics. Its group's centre and
covariance are estimated by the minimum covariance determinant: of all halves of the group, the one
that lies closest together. Junk doesn't shift such an estimate as long as it is the smaller half, and
documents whose Mahalanobis distance from the centre is too great are rejected.

The half is found by concentration steps: take the half nearest to the estimate so far, estimate anew
from it. A step is one aggregation over all points, so a group may be larger than any machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import stored
from riskloom.llm.text_arrays import Texts, chunks, find_words, prefix_hashes, shingle_hashes, span_hashes, texts_of, word_hashes

# A document with fewer words fails, and so does one with a larger share of repeated words.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Groups with fewer points are not judged by distance.
LEAST_POINTS = 10
STEPS = 10
# Distances are told apart by 64 steps for each doubling when the nearest half is chosen.
STEPS_PER_DOUBLING = 64
# For four normal variables: by how much the covariance of the nearest half has to grow to be that of all
# (0.5 / P(chi2_6 <= median of chi2_4)), and the squared distance that one in 100,000 exceeds.
HALF_TO_WHOLE = 2.1075
MOST_SQUARED_DISTANCE = 28.47
# Deviations that always count as usual, for mean word length (logarithm), and the square roots of
# symbols, repeated lines and repeated words per word. Many sources have no spread at all in some of them.
USUAL_DEVIATIONS = (0.1, 0.1, 0.15, 0.15)

REPEAT_WORDS = 8
_NOT_BLANK = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
_SYMBOLS = np.array([b in b"#*$%&|<>" for b in range(256)])
_FIRST_BYTES = np.array([b & 0xC0 != 0x80 for b in range(256)])
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(marks: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many marks are set between each border and the next."""
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[borders])


def _seen_before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash is a repeat of an earlier one of its owner, and whether it occurs more than once."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again, several = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order] = np.append(False, same)[: len(order)]
    several[order] = (np.append(False, same) | np.append(same, False))[: len(order)]
    return again, several


def count_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The counts named in STATISTICS, for every text.

    Words end at ASCII blanks only. `word_chars` counts the code points in words, `n_symbols` the
    characters #*$%&|<>, `n_dup_lines` the lines with a word that equal an earlier line, and
    `n_repeat_words` the words inside runs of eight that the text has twice or more.
    """
    data, offsets = texts.data, texts.offsets
    number = np.arange(len(texts))
    words = find_words(texts, _NOT_BLANK)
    breaks = np.flatnonzero(data == ord("\n"))
    begins, ends = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(offsets[1:], breaks))
    owner = np.repeat(number, 1 + np.diff(np.searchsorted(breaks, offsets)))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    lines = span_hashes(prefix_hashes(data), begins[filled], ends[filled])
    again, _ = _seen_before(owner[filled], lines)

    runs, first = shingle_hashes(word_hashes(texts, words), words.first, REPEAT_WORDS)
    run_owner = np.repeat(number, np.diff(first))
    _, several = _seen_before(run_owner, runs)
    at = (np.arange(len(runs)) - first[run_owner] + words.first[run_owner])[several]
    change = np.zeros(len(words.starts) + REPEAT_WORDS + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + REPEAT_WORDS, -1)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _sums((_NOT_BLANK & _FIRST_BYTES)[data], offsets),
        "n_symbols": _sums(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(owner[filled][again], minlength=len(texts)),
        "n_repeat_words": _sums(np.cumsum(change)[: len(words.starts)] > 0, words.first),
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        counts = count_statistics(texts_of(batch["text"]))
        passed = [n for n in batch.schema.names if n != "text"]
        columns = [batch[n] for n in passed] + [pa.array(counts[n], pa.int64()) for n in STATISTICS]
        yield pa.RecordBatch.from_arrays(columns, [*passed, *STATISTICS])


def _points() -> list[Column]:
    """The statistics of a document, transformed so that they spread evenly."""
    rate = lambda name: F.sqrt(F.col(name) / F.col("n_words"))
    return [F.log(F.col("word_chars") / F.col("n_words")), rate("n_symbols"), rate("n_dup_lines"), rate("n_repeat_words")]


_SIZE = len(USUAL_DEVIATIONS)
_AXES = [f"x{i}" for i in range(_SIZE)]
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]


def _estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre, inverse covariance and log-determinant from the moments of the chosen points."""
    for batch in batches:
        moments = np.array([batch[n].to_numpy() for n in ["n", *_AXES, *(f"x{i}x{j}" for i, j in _PAIRS)]]).T
        means = moments[:, 1:] / moments[:, :1]
        centre, products = means[:, :_SIZE], means[:, _SIZE:]
        covariance = np.empty((len(means), _SIZE, _SIZE))
        for (i, j), product in zip(_PAIRS, products.T, strict=True):
            covariance[:, i, j] = covariance[:, j, i] = product - centre[:, i] * centre[:, j]
        covariance = covariance * HALF_TO_WHOLE + np.diag(np.square(USUAL_DEVIATIONS))
        inverse = np.linalg.inv(covariance).reshape(len(means), -1)
        yield pa.RecordBatch.from_arrays(
            [
                batch["team"],
                batch["start"],
                pa.array(list(centre), pa.list_(pa.float64())),
                pa.array(list(inverse), pa.list_(pa.float64())),
                pa.array(np.linalg.slogdet(covariance)[1]),
            ],
            ["team", "start", "centre", "inverse", "determinant"],
        )


def _squared_distance() -> Column:
    away = [F.col(x) - F.col("centre")[i] for i, x in enumerate(_AXES)]
    terms = [away[i] * away[j] * F.col("inverse")[i * _SIZE + j] * (1 if i == j else 2) for i, j in _PAIRS]
    return sum(terms[1:], terms[0])


def _concentrate(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates from the half of each group that is nearest to its present estimate.

    Points are summed up by distance first, so that the half is chosen among a few hundred sums.
    """
    distance = F.floor(F.log2(1 + F.greatest(_squared_distance(), F.lit(0.0))) * STEPS_PER_DOUBLING).alias("distance")
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"x{i}x{j}") for i, j in _PAIRS]
    near = points.join(estimates, "team").groupBy("team", "start", distance)
    near = near.agg(F.count("*").alias("n"), *[F.sum(x).alias(x) for x in _AXES], *products)
    group = Window.partitionBy("team", "start")
    nearer = F.coalesce(F.sum("n").over(group.orderBy("distance").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    half = near.withColumn("nearer", nearer).withColumn("all", F.sum("n").over(group)).where("2 * nearer < all")
    sums = [F.sum(n).cast("double").alias(n) for n in near.columns if n not in ("team", "start", "distance")]
    return _estimated(half.groupBy("team", "start").agg(*sums))


def _estimated(moments: DataFrame) -> DataFrame:
    team = moments.schema["team"].dataType.simpleString()
    return moments.mapInArrow(
        _estimates, f"team {team}, start int, centre array<double>, inverse array<double>, determinant double"
    )


def usual_documents(points: DataFrame) -> DataFrame:
    """Where the closest half of each group lies: team, centre and inverse (of the covariance, row by row).

    `points` has team and x0 to x3. The search starts from the group's medians and from its means; the
    start that ends in the smaller determinant counts.
    """
    medians = F.array(*[F.percentile_approx(x, 0.5, 1000) for x in _AXES])
    means = F.array(*[F.avg(x) for x in _AXES])
    groups = points.groupBy("team").agg(F.count("*").alias("n"), medians.alias("medians"), means.alias("means"))
    plain = F.array(*[F.lit(1 / USUAL_DEVIATIONS[i] ** 2 if i == j else 0.0) for i in range(_SIZE) for j in range(_SIZE)])
    starts = groups.where(F.col("n") >= LEAST_POINTS).select("team", F.posexplode(F.array("medians", "means")).alias("start", "centre"))
    estimates = stored(starts.withColumn("inverse", plain))
    for _ in range(STEPS):
        estimates = stored(_concentrate(points, estimates))
    best = F.min_by(F.struct("centre", "inverse"), F.struct("determinant", "start"))
    return estimates.groupBy("team").agg(best.alias("best")).select("team", "best.*")


def judge_documents(documents: DataFrame) -> DataFrame:
    """One row per row of `documents`: doc_id, the counts of STATISTICS, base_failed, kept and distance.

    Reads doc_id, text, lang and source. `base_failed` says that a document has too few words or too many
    repeated ones. `distance` is the squared Mahalanobis distance from the usual documents of its language
    and source; above MOST_SQUARED_DISTANCE a document is not kept. It is null for documents that fail, which
    take no part in the estimates, and in groups of fewer than LEAST_POINTS others; the limits alone decide there.

    A null text has no words. Null languages and sources form groups of their own. Repeated rows are each
    judged. An empty table gives an empty result.
    """
    rows = documents.select("doc_id", "text", F.struct("lang", "source").alias("team"))
    kinds = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in ("doc_id", "team"))
    counted = rows.mapInArrow(_count, ", ".join([kinds, *(f"{n} long" for n in STATISTICS)]))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed))
    placed = counted.select("*", *[F.when(~F.col("base_failed"), x).alias(n) for n, x in zip(_AXES, _points(), strict=True)])
    usual = usual_documents(placed.where("not base_failed").select("team", *_AXES))
    judged = placed.join(usual, "team", "left").withColumn("distance", _squared_distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MOST_SQUARED_DISTANCE)
    return judged.select("doc_id", *STATISTICS, "base_failed", kept.alias("kept"), "distance")
