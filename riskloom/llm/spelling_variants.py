"""Groups spelling variants: frequent words that lie one edit apart, and the common form of each.

Two words are compared only if they share a rare piece, by pivotal grams:

* Every word has its bigrams in order of rarity. Its *prefix* are the three rarest and all as rare as these.
* Two bigrams of the prefix that don't overlap are its *pivots*, chosen for the smallest total frequency.
* One edit spares a pivot and all that lies on its far side. If the edit is before the second pivot, the other
  word ends like this one from there on; otherwise it begins like this one up to the end of the first pivot.

So a word is searched for under two keys, its end from the second pivot and its beginning through the first, and
filed under the ends and beginnings at every bigram of its prefix. The spared bigram is in the prefix of the other
word if that one's goes at least as far in the order of rarity, which holds for one of the two. An edit distance then
decides.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import stored
from riskloom.llm.text_arrays import chunks

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
# A form has to be so many times as frequent as its variant.
TIMES_AS_FREQUENT = 5
# One edit breaks up to two bigrams, so of three one is left; and at most one of two that don't overlap.
PREFIX_GRAMS = 3
# One run in so many loses a letter.
SLIP_EVERY = 199
COUNTED_AT_ONCE = 500_000

# In Latin-1 every letter is one byte: A to Z in lower case, a to z and U+00C0 to U+00FF as they are.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def runs_of_letters(text: str) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF, A to Z in lower case, each as Latin-1 bytes."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def with_slip(run: bytes, document: int) -> bytes:
    """The run as the document spells it: a hash of both takes a letter out of one in SLIP_EVERY.

    `document` is the CRC-32 of the document's id and a colon.
    """
    h = crc32(run if run.isascii() else run.decode("latin-1").encode(), document)
    if h % SLIP_EVERY:
        return run
    at = h % len(run)
    return run[:at] + run[at + 1 :]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in found], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

    for batch in chunks(batches):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            document = crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for run, n in Counter(runs_of_letters(text or "")).items():
                if len(run) >= LEAST_LETTERS and len(word := with_slip(run, document)) >= LEAST_LETTERS:
                    found[word] += n
            if len(found) > COUNTED_AT_ONCE:
                yield counted()
                found.clear()
    yield counted()


def frequent_words(documents: DataFrame) -> DataFrame:
    """word and n of all words with LEAST_LETTERS and LEAST_OCCURRENCES or more."""
    counted = documents.select("doc_id", "text").mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def rare_grams(word: str, frequency: dict[str, int]) -> tuple[list[int], tuple[int, str]]:
    """Where the bigrams of the word's prefix stand, and the last one in order of rarity."""
    order = [(frequency[word[i : i + 2]], word[i : i + 2]) for i in range(len(word) - 1)]
    last = sorted(order)[PREFIX_GRAMS - 1]
    return [i for i, gram in enumerate(order) if gram <= last], last


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two bigrams that don't overlap and are rarest together.

    `grams` has (place, frequency) in order of place. Each one is tried as the second, with the best first
    one among those that end before it.
    """
    best, first, ended = (math.inf, 0, 0), (math.inf, 0), 0
    for place, frequency in grams:
        while grams[ended][0] <= place - 2:
            first = min(first, (grams[ended][1], grams[ended][0]))
            ended += 1
        best = min(best, (first[0] + frequency, first[1], place))
    return best[1], best[2]


def _letter_parity(word: str) -> int:
    """A bit for each letter (of 63 kinds) that says whether the word has an odd number of it."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


_KEYS = "word string, parity long, last_frequency long, last string, searched array<struct<key string, length int>>, filed array<string>"


def _keys(frequency: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The keys that each word is searched for and filed under; > marks ends and < beginnings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("key", pa.string()), ("length", pa.int32())]))
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                places, last = rare_grams(word, frequency)
                one, two = pivots([(i, frequency[word[i : i + 2]]) for i in places])
                lengths = range(len(word) - 1, len(word) + 2)
                searched = [{"key": key, "length": n} for key in (">" + word[two:], "<" + word[: one + 2]) for n in lengths]
                filed = [key for i in places for key in (">" + word[i:], "<" + word[: i + 2])]
                rows.append((word, _letter_parity(word), *last, searched, filed))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), kind, pa.list_(pa.string())]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            arrays = [pa.array(column, t) for column, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "parity", "last_frequency", "last", "searched", "filed"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair (word, other) of the distinct words that are exactly one edit apart.

    `words` has a column word, of LEAST_LETTERS letters or more as in `runs_of_letters`.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    # 90 different letters make at most 8,100 bigrams.
    frequency = {row["gram"]: row["count"] for row in grams.groupBy("gram").count().collect()}
    keyed = stored(words.select("word").mapInArrow(_keys(frequency), _KEYS))
    ours = keyed.select("word", "parity", "last_frequency", "last", F.inline("searched"))
    theirs = keyed.select(
        F.explode("filed").alias("key"),
        F.length("word").alias("length"),
        F.col("word").alias("other"),
        F.col("parity").alias("other_parity"),
        F.struct("last_frequency", "last").alias("other_last"),
    )
    # One edit changes the number of at most two letters.
    alike = F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity"))) <= 2
    reached = F.struct("last_frequency", "last") <= F.col("other_last")
    found = ours.join(theirs, ["key", "length"]).where(alike & reached & (F.levenshtein("word", "other", 1) == 1))
    both_ways = F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"))))
    return found.select(both_ways.alias("pair")).select("pair.*").distinct()


def group_variants(documents: DataFrame) -> DataFrame:
    """The frequent words of the documents and their common forms: word, form, root, n, n_near, form_n.

    A word's form is its most frequent near word (of equally frequent ones the first in code-point order), if that
    one is TIMES_AS_FREQUENT as frequent; `root` follows forms to the last one. `n_near` counts near words.
    Words without a form have a null form and form_n, and are their own root.

    Null texts have no words; documents without an id are spelled as if their id were empty. Repeated rows count again.
    An empty table gives an empty result.
    """
    words = stored(frequent_words(documents))
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = near_words(words).join(others, "other").groupBy("word")
    near = near.agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("first"))
    often = -F.col("first.order") >= TIMES_AS_FREQUENT * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("first.other")).alias("form"),
        F.when(often, -F.col("first.order")).alias("form_n"),
    )
    formed = stored(formed)
    # Frequencies multiply from form to form, which bounds the way to the root; each join doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(math.ceil(math.log(most, TIMES_AS_FREQUENT)), 1)
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    rooted = formed.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
