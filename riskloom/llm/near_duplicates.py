"""Near-duplicate documents by Order MinHash and banded alignment.

Texts are read as sequences of five-word shingles (lower case, punctuation ignored), each
labelled with how often it has occurred before in its text, so that all are distinct. One sketch
takes the few shingles that come first in a random order and hashes them *in text order*: two
texts share it when they have these shingles in common and in the same sequence, which makes the
sketch sensitive to edits and moves, unlike a plain MinHash. Texts that share a sketch are
candidates; an alignment of their shingle sequences then decides.

Similarity of two texts: shingles matched by the alignment, over all shingles of both.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import connected_groups, stored
from riskloom.llm.passengers import pack, unpack
from riskloom.llm.text_arrays import chunks, find_words, mix, shingle_hashes, texts_of, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 24 sketches of 6 shingles find 99.9% of the pairs of long texts at similarity 0.8 and fewer than
# 2% at 0.3. Of texts with 8 to 10 shingles they find 96.8% at 0.8; shorter ones are all found, by
# shortened_keys.
SKETCHES = 24
SKETCH_SHINGLES = 6
# Rounds that link each bucket's texts through a few of them, before what is left is searched by rare shingles.
ROUNDS = 3
PARITY_BITS = 512
# Bits in one of Spark's bitmaps, and how many are spent on finding the texts to compare: 8 MB at most.
BITMAP_BITS = 32_768
FILTER_BITS_PER_ROW = 32
MAX_FILTER_BITS = 2**26

_ORDERS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text, made distinct by their occurrence number."""
    texts = texts_of(column)
    words = find_words(texts)
    hashes, first = shingle_hashes(word_hashes(texts, words), words.first, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, owner))
    run = np.ones(len(order), bool)
    run[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    starts = np.flatnonzero(run)
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    repeated = occurrence > 0
    hashes[repeated] = mix(hashes[repeated] + occurrence[repeated] * _ORDERS[0])
    return hashes, first


def order_sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of SKETCHES hashes for each text; texts without shingles get zeros."""
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    wanted = np.minimum(counts, SKETCH_SHINGLES)
    # Only hashes below a bound that leaves about 30 of a text can be among its smallest few.
    share = np.minimum(30 / np.maximum(counts, 1), 1.0)
    bound = np.repeat((share * (2**64 - 2049)).astype(np.uint64), counts)
    bound[np.repeat(share == 1.0, counts)] = np.uint64(2**64 - 1)
    out = np.zeros((len(counts), SKETCHES), np.uint64)
    for i, factor in enumerate(_ORDERS):
        rank = hashes * factor
        rank ^= rank >> np.uint64(29)
        rank *= np.uint64(0xBF58476D1CE4E5B9)
        below = rank <= bound
        short = np.bincount(owner[below], minlength=len(counts)) < wanted
        if short.any():
            below |= short[owner]
        at = np.flatnonzero(below)
        at = at[np.lexsort((rank[at], owner[at]))]
        kept = np.diff(np.searchsorted(owner[at], np.arange(len(counts) + 1)))
        place = np.arange(len(at)) - np.repeat(np.cumsum(kept) - kept, kept)
        at = np.sort(at[place < SKETCH_SHINGLES])
        begins = np.cumsum(wanted) - wanted
        key = np.full(len(counts), i + 1, np.uint64)
        for j in range(SKETCH_SHINGLES):
            has = wanted > j
            key[has] = mix(key[has] * np.uint64(31) + hashes[at[begins[has] + j]])
        out[:, i] = np.where(counts > 0, key, np.uint64(0))
    return out


def shortened_keys(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of short texts without each one of their shingles, and the text that each key is of.

    A text of up to SKETCH_SHINGLES shingles is sketched from all of them, so a text with one more
    has the same first sketch only when that one is left out. A text of fewer than five shingles is
    not similar to itself without one.
    """
    counts = np.diff(first)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in range(5, SKETCH_SHINGLES + 2):
        texts = np.flatnonzero(counts == size)
        rows = hashes[first[texts][:, None] + np.arange(size)]
        for left_out in range(size):
            key = np.full(len(texts), 1, np.uint64)
            for column in np.delete(rows, left_out, axis=1).T:
                key = mix(key * np.uint64(31) + column)
            keys.append(key)
            owners.append(texts)
    return np.concatenate(keys), np.concatenate(owners)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        hashes, first = labelled_shingles(batch["text"])
        keys, owners = shortened_keys(hashes, first)
        owners = np.concatenate([np.repeat(np.arange(batch.num_rows), SKETCHES), owners])
        keys = np.concatenate([order_sketches(hashes, first).ravel(), keys])[np.argsort(owners, kind="stable")]
        ends = np.cumsum(np.bincount(owners, minlength=batch.num_rows))
        sketches = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(keys.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(np.diff(first) > 0), sketches],
            ["doc_id", "text_key", "has_words", "sketches"],
        )


def parity(hashes: np.ndarray) -> np.ndarray:
    """For each of PARITY_BITS parts of the hash range, whether an odd number of hashes is in it.

    Every hash that only one of two texts has changes one bit, so the parities of two texts differ
    in no more bits than the texts differ in shingles.
    """
    parts = (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(parts, minlength=PARITY_BITS) % 2 == 1).view(np.int64)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        hashes, first = labelled_shingles(batch["text"])
        rows = [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch["node"],
                pa.array([row.tobytes() for row in rows], pa.binary()),
                pa.array(np.diff(first), pa.int64()),
                pa.array([parity(row) for row in rows], pa.list_(pa.int64())),
            ],
            ["node", "shingles", "size", "parity"],
        )


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a text."""
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            rows = pa.array(np.repeat(np.arange(part.num_rows), part["size"].to_numpy()))
            shingles = np.frombuffer(b"".join(part["shingles"].to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([part["node"].take(rows), pa.array(shingles)], ["node", "shingle"])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = MIN_SIMILARITY) -> float:
    """Shingles matched in order, over all shingles of both; 0.0 where it is below `least`.

    The shingles of a text are distinct, so the best alignment is the longest run of rising
    positions among the common ones. Matches further off the diagonal than an alignment of the
    wanted similarity can stray are outside the band and are not looked at.
    """
    total = len(a) + len(b)
    if not total:
        return 0.0
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = total - 2 * needed + 1
    near = np.abs(in_a - in_b) <= band
    matches = in_b[near][np.argsort(in_a[near])]
    if len(matches) < needed - 1e-9:
        return 0.0
    length = len(matches)
    if not (matches[1:] > matches[:-1]).all():
        tails: list[int] = []
        for x in matches.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        length = len(tails)
    similarity = length / (total - length)
    return similarity if similarity >= least - 1e-12 else 0.0


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["shingles"], batch["other_shingles"], strict=True)
        found = [
            aligned_similarity(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
            for x, y in pairs
        ]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found, pa.float64())], ["a", "b", "similarity"])


def text_key(text: Column) -> Column:
    """A digest that equal texts share; a null text counts as an empty one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _likely_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `texts` that are in `wanted` (doc_id, text_key), and a few others.

    Each wanted row sets one bit of a broadcast bitmap, which has at most MAX_FILTER_BITS. The more rows are wanted
    beyond that, the more others stay; no wanted row is lost.
    """
    bits = max(min(wanted.count() * FILTER_BITS_PER_ROW, MAX_FILTER_BITS), 1)
    bit = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(bits))
    part, place = F.floor(bit / BITMAP_BITS).alias("part"), bit % BITMAP_BITS
    bitmaps = wanted.groupBy(part).agg(F.bitmap_construct_agg(place).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.withColumn("part", part).join(F.broadcast(bitmaps), "part")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(texts.columns)


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal or at least 0.8 similar, directly or by a chain.

    Takes columns doc_id and text. Returns one row per input row: doc_id, text_key (digest of
    its text), class_id (the smallest doc_id of its class) and class_text_key (the digest of the
    text that represents the class). Texts without any word are only alike if they are equal;
    null texts count as empty. Rows without a doc_id take part; a class of such rows alone has a
    null class_id. Repeated rows fall into one class. An empty table gives an empty result.

    Exact copies are folded into one text before anything is compared, and linked texts are never
    expanded into all pairs.
    """
    texts = documents.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    sketched = stored(
        texts.withColumn("text", F.lower("text")).mapInArrow(
            _sketch, "doc_id long, text_key binary, has_words boolean, sketches array<long>"
        )
    )
    # Copies share a node, the digest of their text.
    distinct = (
        sketched.groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketches").alias("sketches"), F.first("has_words").alias("has_words"))
        .withColumn("node", F.col("text_key"))
    )
    members = distinct.where("has_words").select(F.explode("sketches").alias("sketch"), "node")
    shared = members.groupBy("sketch").agg(F.count("*").alias("texts")).where("texts > 1")
    members = stored(members.join(shared.select("sketch"), "sketch"))
    # Written first, so that Spark knows its size and moves the texts only if it is large.
    wanted = stored(distinct.join(members.select("node").distinct(), "node", "left_semi").select("doc_id", "text_key", "node"))
    # Most texts are copies or resemble no other, so they are left out before the join moves them.
    likely = _likely_among(texts, wanted)
    same_row = likely["doc_id"].eqNullSafe(wanted["doc_id"]) & (likely["text_key"] == wanted["text_key"])
    shingles = stored(
        likely.join(wanted, same_row)
        .select("node", F.lower("text").alias("text"))
        .mapInArrow(_shingles, "node binary, shingles binary, size long, parity array<long>")
        .dropDuplicates(["node"])
    )
    labels = _linked(members, shingles)
    grouped = distinct.select("text_key", "doc_id", "node").join(labels, "node", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "node"))
    # Ids come before nulls, so that the first document with an id represents its class.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    classes = grouped.groupBy("label").agg(first.alias("first"))
    classed = grouped.join(classes, "label").select(
        "text_key", F.col("first.doc_id").alias("class_id"), F.col("first.text_key").alias("class_text_key")
    )
    return sketched.select("doc_id", "text_key").join(classed, "text_key")


def _linked(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Labels (node, label) of the texts that some chain of similar texts links.

    `members` (sketch, node) says which texts share a sketch. In each round every bucket picks one
    of its texts by a random order of that round. A group of texts linked so far is compared with
    a picked text once, whatever its size, so a round's comparisons follow the number of groups.
    That links large groups quickly. What is left in buckets of several groups is then searched for
    every similar pair that there is.
    """
    labels = stored(members.select("node", F.col("node").alias("label")).distinct())
    for turn in range(ROUNDS):
        placed = members.join(labels, "node")
        order = F.xxhash64("node", F.lit(turn))
        picked = placed.groupBy("sketch").agg(
            F.min(F.struct(order.alias("order"), "node", "label")).alias("picked"),
            F.min("label").alias("low"),
            F.max("label").alias("high"),
        )
        picked = picked.where("low < high").select("sketch", "picked")
        tests = placed.join(picked, "sketch").where("label != picked.label")
        if turn:
            # Each round another text speaks for the group.
            speaker = F.min_by("node", F.xxhash64("node", "picked.node", F.lit(turn)))
            pairs = tests.groupBy("label", "picked").agg(speaker.alias("node"))
        else:
            # Nothing is linked yet: every text starts with the first of the texts picked for it.
            pairs = tests.groupBy("node", "label").agg(F.min("picked").alias("picked"))
        pairs = pairs.select(
            "node", F.col("picked.node").alias("other_node"), F.col("label").alias("a"), F.col("picked.label").alias("b")
        )
        labels = _joined(labels, _similar(pairs, shingles))
    placed = members.join(labels, "node")
    mixed = placed.groupBy("sketch").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    unsettled = placed.join(mixed.select("sketch"), "sketch").select("node", "label").distinct()
    return _joined(labels, _similar(_rare_pairs(unsettled, shingles), shingles))


def _similar(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The groups a and b of those pairs (node, other_node, a, b) whose texts are similar.

    Sizes and parities, which are short, rule out most pairs before any shingles are moved.
    """
    outline = shingles.select("node", F.struct("size", "parity").alias("one"))
    other_outline = outline.toDF("other_node", "two")
    pairs = pairs.join(outline, "node").join(other_outline, "other_node").where(_can_be_similar("one", "two")).drop("one", "two")
    shingles = shingles.select("node", "shingles")
    compared = pairs.join(shingles, "node").join(shingles.toDF("other_node", "other_shingles"), "other_node")
    return stored(compared.mapInArrow(_verify, "a binary, b binary, similarity double").where("similarity > 0").select("a", "b"))


def _can_be_similar(one: str, two: str) -> Column:
    """Whether two texts with these sizes and parities may reach the wanted similarity."""
    side = lambda name, field: F.col(f"{name}.{field}")
    # Of shingles in all, similar texts have at most this share in only one of the two.
    most = (side(one, "size") + side(two, "size")) * ((1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)) + 1e-6
    unlike = sum(F.bit_count(side(one, "parity")[i].bitwiseXOR(side(two, "parity")[i])) for i in range(PARITY_BITS // 64))
    return (F.abs(side(one, "size") - side(two, "size")) <= most) & (unlike <= most)


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after linking groups; only the groups that found a link are grouped anew."""
    if links.isEmpty():
        return labels
    joined = connected_groups(links).select(F.col("node").alias("label"), F.col("label").alias("joined"))
    return stored(labels.join(joined, "label", "left").select("node", F.coalesce("joined", "label").alias("label")))


def _rare_pairs(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Pairs (node, other_node, a, b) of `texts` (node, label) that can be similar and are in groups a and b.

    With every text's shingles in order of rarity, two similar texts share one among the first of both: the
    larger text's fifth and the smaller one's ninth, as more than that can't be missing. Pages of one template
    begin with what only they say, so they don't meet unless they are similar. Pairs whose sizes or parities
    differ by more than similar texts can are not passed on. No similar pair is lost.
    """
    texts = stored(texts.join(shingles, "node"))
    single = stored(texts.mapInArrow(_single_shingles, "node binary, shingle long"))
    # A shingle of one text alone comes before all others and is shared with none, so it only has to be counted.
    common = single.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    of_text = Window.partitionBy("node")
    placed = single.join(common, "shingle").select("node", "shingle", "texts")
    placed = placed.withColumn("place", F.row_number().over(of_text.orderBy("texts", "shingle")) - F.count("*").over(of_text))
    placed = placed.join(texts.select("node", "label", "size", "parity"), "node")
    # From 0; a similar text as large or smaller has at least this many shingles in common, one as large or larger more.
    place, slack = F.col("place") + F.col("size") - 1, 1e-6
    first = place <= F.col("size") - F.ceil(F.col("size") * MIN_SIMILARITY - slack)
    of_smaller = place <= F.col("size") - F.ceil(F.col("size") * (2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)) - slack)
    columns = ["shingle", "node", "label", "size", "parity"]
    larger, smaller = placed.where(first).select(*columns).alias("larger"), placed.where(of_smaller).select(*columns).alias("smaller")
    one, two = (lambda name: F.col(f"larger.{name}")), (lambda name: F.col(f"smaller.{name}"))
    ordered = F.struct(two("size"), two("node")) < F.struct(one("size"), one("node"))
    meet = (one("shingle") == two("shingle")) & (one("label") != two("label")) & ordered
    pairs = larger.join(smaller, meet & _can_be_similar("larger", "smaller"))
    return pairs.select(
        one("node").alias("node"), two("node").alias("other_node"), one("label").alias("a"), two("label").alias("b")
    ).distinct()


def keep_first_of_class(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: the first one of each class, all columns kept.

    The first is the one with the smallest doc_id (of several texts under that id, the one with
    the smallest digest). Of repeated rows one stays.
    """
    classes = near_duplicate_classes(documents)
    kept = classes.select(F.col("class_id").alias("kept_id"), F.col("class_text_key").alias("text_key")).distinct()
    rows = pack(documents).withColumn("text_key", text_key(F.col("text")))
    rows = rows.alias("rows").join(kept, (rows["text_key"] == kept["text_key"]) & rows["doc_id"].eqNullSafe(kept["kept_id"]))
    repeated = Window.partitionBy("rows.text_key", "rows.doc_id").orderBy("rows.text_key")
    return unpack(rows.withColumn("copy", F.row_number().over(repeated)).where("copy = 1"), documents.columns)
