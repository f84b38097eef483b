"""Digests of a document's most improbable features, for telling how much two texts share.

Every 64-byte window of a text has an entropy; prose keeps close to a typical value, and the
further a window is from it, the rarer it is. Windows that are the rarest among their neighbours
for long enough are the features. Their hashes go into Bloom filters, a new one being chained on
when the last is full. Two digests are compared by the bits that their filters share, beyond what
chance would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.near_duplicates import text_key
from riskloom.llm.text_arrays import chunks, prefix_hashes, span_hashes, texts_of

WINDOW_BYTES = 64
# Neighbouring windows that a window must be the rarest of, and in how many such runs.
NEIGHBOURS = 64
LEAST_RUNS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
# Entropy of most 64-byte windows of prose, in bits per byte.
TYPICAL_ENTROPY = 3.9

# c * log2(c) in 1/4096, as whole numbers, so that sums don't depend on where a text starts.
_COUNT_WEIGHT = np.round(
    4096 * np.arange(WINDOW_BYTES + 1) * np.log2(np.maximum(np.arange(WINDOW_BYTES + 1), 1))
).astype(np.int64)
_TYPICAL = round(4096 * WINDOW_BYTES * (np.log2(WINDOW_BYTES) - TYPICAL_ENTROPY))
_PLACE_BITS = 31


def window_rarity(data: np.ndarray) -> np.ndarray:
    """How far each window's entropy is from the typical one; whole numbers, higher is rarer."""
    n = len(data)
    order = np.argsort(data, kind="stable")
    keys = data[order].astype(np.int64) * (n + 2 * WINDOW_BYTES) + order
    rank = np.arange(n)
    before, behind = np.empty(n, np.int64), np.empty(n, np.int64)
    # Equal bytes among the 63 before and the 63 behind each byte.
    before[order] = rank - np.searchsorted(keys, keys - WINDOW_BYTES + 1, "left")
    behind[order] = np.searchsorted(keys, keys + WINDOW_BYTES - 1, "right") - rank - 1
    gained = _COUNT_WEIGHT[before + 1] - _COUNT_WEIGHT[before]
    lost = _COUNT_WEIGHT[behind + 1] - _COUNT_WEIGHT[behind]
    total = np.cumsum(gained)
    total[WINDOW_BYTES:] -= np.cumsum(lost)[:-WINDOW_BYTES]
    return np.abs(total[WINDOW_BYTES - 1 :] - _TYPICAL)


def digests(column: pa.Array) -> list[np.ndarray]:
    """The chained filters of each text, one row of 32 words per filter; none for an empty text.

    A text without any feature, such as a short one, is digested as a whole.
    """
    texts = texts_of(column)
    offsets, lengths = texts.offsets, np.diff(texts.offsets)
    prefix = prefix_hashes(texts.data)
    starts = np.zeros(0, np.int64)
    if len(texts.data) >= WINDOW_BYTES + NEIGHBOURS:
        rarity = window_rarity(texts.data)
        # The smallest code is the rarest window; of equals the leftmost.
        code = ((1 << 32) - 1 - rarity.astype(np.int64) << _PLACE_BITS) | np.arange(len(rarity))
        width = 1
        while width < NEIGHBOURS:
            code = np.minimum(code[:-width], code[width:])
            width *= 2
        last = np.repeat(offsets[1:] - WINDOW_BYTES - NEIGHBOURS + 1, lengths)[: len(code)]
        chosen = (code & (1 << _PLACE_BITS) - 1)[last >= np.arange(len(code))]
        edges = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])) if len(chosen) else chosen
        runs = np.diff(np.append(edges, len(chosen)))
        starts = chosen[edges][runs >= LEAST_RUNS]
    owner = np.searchsorted(offsets, starts, "right") - 1
    hashes = span_hashes(prefix, starts, starts + WINDOW_BYTES)
    whole = np.flatnonzero((np.bincount(owner, minlength=len(texts)) == 0) & (lengths > 0))
    owner = np.append(owner, whole)
    hashes = np.append(hashes, span_hashes(prefix, offsets[whole], offsets[whole + 1]))
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    counts = np.bincount(owner, minlength=len(texts))
    filters = -(-counts // FILTER_FEATURES)
    begins = np.append(0, np.cumsum(filters))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    row = begins[owner] + place // FILTER_FEATURES
    bits = np.zeros((begins[-1], FILTER_BITS), bool)
    for i in range(BITS_PER_FEATURE):
        bits[row, (hashes >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    words = np.packbits(bits, axis=1).view(np.uint64)
    return [words[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean, over the shorter chain's filters, of the best match in the other; 0 to 1.

    A match is the number of common bits above what chance gives, over the most there could be.
    Equal digests give 1, also of two empty texts; an empty text and another give 0.
    """
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    size_a, size_b = np.bitwise_count(a).sum(axis=1, dtype=float), np.bitwise_count(b).sum(axis=1, dtype=float)
    total = 0.0
    for words, size in zip(a, size_a, strict=True):
        common = np.bitwise_count(words & b).sum(axis=1, dtype=float)
        chance = size * size_b / FILTER_BITS
        most = np.minimum(size, size_b)
        total += float(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return total / len(a)


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_OUT = "doc_id long, text string, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the one behind it; rows arrive in order, and a lot ends with the next lot's first."""
    held: tuple | None = None
    for batch in chunks(batches):
        lot = batch["lot"].to_pylist()
        ids = batch["doc_id"].to_pylist()
        borrowed = batch["borrowed"].to_pylist()
        texts = [x or "" for x in batch["text"].to_pylist()]
        found = digests(batch["text"])
        if held:
            lot, ids, borrowed, texts, found = ([h, *x] for h, x in zip(held, (lot, ids, borrowed, texts, found), strict=True))
        pairs = [i for i in range(len(lot) - 1) if lot[i] == lot[i + 1] and not borrowed[i]]
        edited = [half_replaced(texts[i], texts[i + 1]) for i in pairs]
        changed = digests(pa.array(edited, pa.large_string()))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([ids[i] for i in pairs], pa.int64()),
                pa.array([texts[i] for i in pairs], pa.string()),
                pa.array(edited, pa.string()),
                pa.array([found[i].tobytes().hex() for i in pairs], pa.string()),
                pa.array([x.tobytes().hex() for x in changed], pa.string()),
                pa.array([likeness(found[i], x) for i, x in zip(pairs, changed, strict=True)], pa.float64()),
                pa.array([likeness(found[i], found[i + 1]) for i in pairs], pa.float64()),
            ],
            ["doc_id", "text", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )
        held = lot[-1], ids[-1], borrowed[-1], texts[-1], found[-1]


def fingerprint_with_next(documents: DataFrame) -> DataFrame:
    """Digest each text and an edited one, and compare both with each other and the next document.

    Documents are taken in the order of doc_id (those without one first, rows that share one by a
    digest of their text); behind the last comes the first again. In the edited text the last half
    is replaced by the beginning of the next document. Null texts count as empty. A single row is
    its own successor. Returns doc_id, text, edited, fingerprint, edited_fingerprint, near_edited
    and near_next; an empty table gives an empty result.

    The order is kept without bringing all rows together: ids are cut into lots of about equal
    size, and each lot also gets a copy of the first row of the next one.
    """
    spark = documents.sparkSession
    rows = documents.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), text_key(F.col("text")).alias("key")
    ).withColumn("number", F.col("place").cast("double"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("number", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    rows = Bucketizer(splits=splits, inputCol="number", outputCol="lot").transform(rows)
    heads = rows.groupBy("lot").agg(F.min(F.struct("place", "key")).alias("head")).orderBy("lot").collect()
    before = [heads[i - 1]["lot"] for i in range(len(heads))]
    borrowers = spark.createDataFrame(
        [(h["lot"], h["head"]["place"], h["head"]["key"], b) for h, b in zip(heads, before, strict=True)],
        "head_lot double, head_place long, head_key binary, borrower double",
    )
    is_head = (F.col("place") == F.col("head_place")) & (F.col("key") == F.col("head_key"))
    copies = rows.join(F.broadcast(borrowers), is_head).select(
        "doc_id", "text", "place", "key", F.col("borrower").alias("lot"), F.lit(True).alias("borrowed")
    )
    dealt = (
        rows.select("doc_id", "text", "place", "key", "lot", F.lit(False).alias("borrowed"))
        .unionByName(copies)
        .repartition(parts, "lot")
        .sortWithinPartitions("lot", "borrowed", "place", "key")
        .select("doc_id", "text", "lot", "borrowed")
    )
    return dealt.mapInArrow(_compare, _OUT)
