"""Finding benchmark passages in documents with SimHash and a multi-index of its blocks.

A document is read in windows of as many five-word shingles as a benchmark item has. Each window
gets a 64-bit SimHash of its shingles, weighted by how often they occur. Items are indexed by
blocks of their own SimHash: if two fingerprints differ in at most RADIUS bits, some block differs
in at most two, so looking up every block with up to two bits flipped finds all items within the
radius. An exact weighted similarity of the shingles then decides.

Windows that hold too few of an item's shingles to reach the wanted similarity aren't
fingerprinted; that loses nothing, and leaves most of a clean document alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.near_duplicates import MIN_SIMILARITY, SHINGLE_WORDS
from riskloom.llm.passengers import pack, unpack
from riskloom.llm.text_arrays import chunks, find_words, shingle_hashes, texts_of, word_hashes

# At similarity 0.8 fingerprints differ in 9.5 bits on average; one pair in 10,000 exceeds 20.
RADIUS = 20
BLOCKS = 7
FLIPS = RADIUS // BLOCKS
# Items that one pass over the documents looks for; their index takes a few hundred MB at most.
ITEMS_PER_PASS = 50_000

_BORDERS = [64 * i // BLOCKS for i in range(BLOCKS + 1)]


def simhash(shingles: np.ndarray) -> int:
    """Majority of each hash bit over all shingles, repeated ones counting as often as they occur."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(shingles), bitorder="little").view(np.uint64)[0])


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over total weight, where a shingle weighs as often as it occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    shared = (x & y).total()
    return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 0.0


class ItemIndex:
    """Benchmark items by shingle, and by the blocks of their SimHash."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray]) -> None:
        self.ids, self.shingles = ids, shingles
        self.fingerprints = [simhash(x) for x in shingles]
        sizes = np.array([len(x) for x in shingles])
        flat = np.concatenate(shingles) if shingles else np.zeros(0, np.uint64)
        keys = np.unique(np.stack([flat, np.repeat(sizes, sizes).astype(np.uint64)]), axis=1)
        # Every shingle with the sizes of the items that hold it.
        self.known, self.sizes = keys[0], keys[1].astype(np.int64)
        self.distinct = np.unique(self.known)
        self.blocks: dict[tuple[int, int, int], list[int]] = {}
        for item, fingerprint in enumerate(self.fingerprints):
            for block, value in enumerate(self._split(fingerprint)):
                self.blocks.setdefault((len(shingles[item]), block, value), []).append(item)
        self.masks = [
            [sum(1 << bit for bit in bits) for n in range(FLIPS + 1) for bits in combinations(range(high - low), n)]
            for low, high in zip(_BORDERS, _BORDERS[1:], strict=False)
        ]

    @staticmethod
    def _split(fingerprint: int) -> list[int]:
        return [fingerprint >> low & (1 << high - low) - 1 for low, high in zip(_BORDERS, _BORDERS[1:], strict=False)]

    def within_radius(self, fingerprint: int, size: int) -> set[int]:
        """All items of this size whose fingerprint differs in at most RADIUS bits."""
        found: set[int] = set()
        for block, value in enumerate(self._split(fingerprint)):
            for mask in self.masks[block]:
                found.update(self.blocks.get((size, block, value ^ mask), ()))
        return {item for item in found if (self.fingerprints[item] ^ fingerprint).bit_count() <= RADIUS}

    def search(self, shingles: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """Items found in a document: best similarity, and the shingle where that window starts."""
        hits = np.flatnonzero(np.isin(shingles, self.distinct))
        found: dict[int, tuple[float, int]] = {}
        if not len(hits):
            return found
        low = np.searchsorted(self.known, shingles[hits], "left")
        high = np.searchsorted(self.known, shingles[hits], "right")
        owner = np.repeat(hits, high - low)
        size = self.sizes[np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)])]
        for n in np.unique(size).tolist():
            width = min(n, len(shingles))
            marks = np.zeros(len(shingles) + 1, np.int64)
            marks[owner[size == n] + 1] = 1
            marks = np.cumsum(marks)
            shared = marks[width:] - marks[:-width]
            # A window and an item of n shingles each share 2s / (1 + s) of n at similarity s.
            for start in np.flatnonzero(shared >= least * (n + width) / (1 + least) - 1e-9).tolist():
                window = shingles[start : start + width]
                for item in self.within_radius(simhash(window), n):
                    similarity = weighted_similarity(window, self.shingles[item])
                    if similarity >= least - 1e-12 and similarity > found.get(item, (0.0, 0))[0]:
                        found[item] = similarity, start
        return found


def _shingled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts_of(column)
    words = find_words(texts)
    return shingle_hashes(word_hashes(texts, words), words.first, SHINGLE_WORDS)


def _search(index: ItemIndex, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_key", pa.binary()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            shingles, first = _shingled(batch["text"])
            at = np.flatnonzero(np.isin(shingles, index.distinct))
            rows = []
            for i in np.unique(np.searchsorted(first, at, "right") - 1).tolist():
                for item, (similarity, start) in index.search(shingles[first[i] : first[i + 1]], least).items():
                    rows.append(
                        {
                            "doc_id": batch["doc_id"][i].as_py(),
                            "text_key": batch["text_key"][i].as_py(),
                            "item_id": index.ids[item],
                            "similarity": similarity,
                            "first_word": start,
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Every benchmark item that a document contains, with the best window's similarity.

    Takes documents (doc_id, text) and benchmark (item_id, text). Returns doc_id, text_key (digest
    of the document's text), item_id, similarity and first_word (where the best window starts),
    one row per document row and item. Case and punctuation don't matter.

    Items are a stated query set: they are read in passes of ITEMS_PER_PASS, each of which goes
    once over all documents. An item of fewer than five words only matches a document of just
    these words; null and wordless texts match nothing. Repeated documents are each reported;
    rows of the benchmark that share an item_id are each looked for under it. Without documents
    or items the result is empty.
    """
    from riskloom.llm.near_duplicates import text_key

    texts = documents.select("doc_id", F.lower("text").alias("text"), text_key(F.col("text")).alias("text_key"))
    items = benchmark.select("item_id", F.lower("text").alias("text")).where("text is not null").distinct()
    found = None
    for part in _passes(items):
        shingles, first = _shingled(part["text"])
        held = np.flatnonzero(np.diff(first) > 0).tolist()
        index = ItemIndex([part["item_id"][i].as_py() for i in held], [shingles[first[i] : first[i + 1]] for i in held])
        hits = texts.mapInArrow(
            _search(index, least), "doc_id long, text_key binary, item_id long, similarity double, first_word long"
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def _passes(items: DataFrame) -> Iterator[pa.RecordBatch]:
    """The benchmark in parts of bounded size; one empty part if it has no items."""
    parts = max(1, -(-items.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for i in range(parts):
        table = items.where(part == i).toArrow().combine_chunks()
        yield table.to_batches()[0] if table.num_rows else pa.RecordBatch.from_pylist([], table.schema)


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    from riskloom.llm.near_duplicates import text_key

    leaks = find_benchmark_passages(documents, benchmark).select("text_key").distinct()
    rows = pack(documents).withColumn("text_key", text_key(F.col("text")))
    return unpack(rows.join(leaks, "text_key", "left_anti"), documents.columns)
