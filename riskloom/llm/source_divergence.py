"""How far the vocabularies of a corpus's sources lie apart, and which terms set a source off.

Every source of a language becomes sparse arrays of (term id, count), sorted by id. For each unordered
pair of sources the two arrays are brought together in one task and merged: terms that both have are
found by searching the longer array for the ids of the shorter one, and terms that one or neither has cost
what their smoothed share costs there. The result counts for both directions.

Shares are whole numbers of a billion and all arithmetic is exact, so results never depend on the order
of summing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import stored
from riskloom.llm.text_arrays import chunks, texts_of

# Documents of a language that a term has to occur in.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
BILLION = 1_000_000_000
SMOOTHING = 2
# Terms of a language whose counts are merged together, on average.
TERMS_PER_SLICE = 1 << 16
# Distinct (language, source, term) that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000

# Letters of ASCII in lower case and every byte of a longer UTF-8 sequence; all else separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and all non-ASCII characters, A to Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, documents) in counts.items():
            if found:
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * n, pa.string()),
                        pa.array([source] * n, pa.string()),
                        pa.array(list(found), pa.binary()).cast(pa.string()),
                        pa.array(found.values(), pa.int64()),
                        pa.array([documents[term] for term in found], pa.int64()),
                    ],
                    ["lang", "source", "term", "count", "documents"],
                )
        counts.clear()

    for batch in chunks(batches):
        texts = texts_of(batch["text"])
        for i, group in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)):
            found, documents = counts.setdefault(group, (Counter(), Counter()))
            once = Counter(terms_of(texts.text_bytes(i)))
            held -= len(found)
            found.update(once)
            documents.update(once.keys())
            held += len(found)
            if held > COUNTED_AT_ONCE:
                yield from flush()
                held = 0
    yield from flush()


def share(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(BILLION * count / total), three digits at a time so that nothing overflows."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds to the divergence of two sources in which its shares are p and q."""
    return (p - q) ** 2 // (p + q)


# The same in SQL. A share's count is smoothed already.
_SHARE = "1 + (cast({count} + {smoothing} as decimal(20, 0)) * {billion}BD) div {total}"
_PRICE = "(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))"


def _share(count: str, total: str) -> str:
    return _SHARE.format(count=count, total=total, smoothing=SMOOTHING, billion=BILLION)


def merge_terms(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], totals: tuple[int, int]) -> tuple[int, int]:
    """Price of all terms that one or both of two sources have, and how many these are.

    `a` and `b` are (ids, counts), sorted by id; `totals` are their smoothed sums over the whole vocabulary.
    """
    (ids, counts), (long_ids, long_counts) = a, b
    total, long_total = totals
    if len(ids) > len(long_ids):
        ids, counts, total, long_ids, long_counts, long_total = long_ids, long_counts, long_total, ids, counts, total
    shares, long_shares = share(counts + SMOOTHING, total), share(long_counts + SMOOTHING, long_total)
    absent, long_absent = share(np.array(SMOOTHING), total), share(np.array(SMOOTHING), long_total)
    at = np.searchsorted(long_ids, ids)
    common = np.zeros(len(ids), bool)
    inside = at < len(long_ids)
    common[inside] = long_ids[at[inside]] == ids[inside]
    one_sided = np.ones(len(long_ids), bool)
    one_sided[at[common]] = False
    cost = price(shares[common], long_shares[at[common]]).sum()
    cost += price(shares[~common], long_absent).sum() + price(long_shares[one_sided], absent).sum()
    return int(cost), len(ids) + len(long_ids) - int(common.sum())


def _merge(low: pa.Table, high: pa.Table) -> pa.Table:
    """One pair of sources over one slice of the vocabulary; a side without terms there is empty."""

    def terms(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        listed = side["terms"].combine_chunks().flatten()
        return listed.field("id").to_numpy(), listed.field("count").to_numpy()

    known = (low if low.num_rows else high).select(["lang", "low", "high", "low_total", "high_total"]).slice(0, 1)
    cost, n_terms = merge_terms(terms(low), terms(high), (known["low_total"][0].as_py(), known["high_total"][0].as_py()))
    return known.select(["lang", "low", "high"]).append_column("cost", pa.array([cost])).append_column("n_terms", pa.array([n_terms]))


def count_terms(documents: DataFrame) -> DataFrame:
    """Terms in at least LEAST_DOCUMENTS documents of their language: lang, source, term, count, lang_count.

    One row for each source that has the term; `lang_count` is the sum over the language.
    """
    counted = documents.mapInArrow(_count, "lang string, source string, term string, count long, documents long")
    # Counted per task already, so that one exchange by term serves both the sum and the window.
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source")
    of_language = Window.partitionBy("lang", "term")
    return (
        counted.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns({"documents": F.sum("documents").over(of_language), "lang_count": F.sum("count").over(of_language)})
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .select("lang", "source", "term", "count", "lang_count")
    )


def _pair_values(terms: DataFrame, vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language: lang, source, item (the other source), value."""
    sliced = F.pmod(F.xxhash64("term"), F.floor(F.col("size") / TERMS_PER_SLICE) + 1)
    numbered = vocabulary.withColumn("slice", sliced)
    numbered = numbered.withColumn("id", F.row_number().over(Window.partitionBy("lang", "slice").orderBy("term")))
    arrays = terms.join(numbered.select("lang", "term", "slice", "id"), ["lang", "term"]).groupBy("lang", "source", "slice")
    arrays = stored(arrays.agg(F.sort_array(F.collect_list(F.struct("id", "count"))).alias("terms")))
    low = groups.select("lang", "size", F.col("source").alias("low"), F.col("total").alias("low_total"))
    high = groups.select("lang", F.col("source").alias("high"), F.col("total").alias("high_total"))
    pairs = stored(low.join(high, "lang").where("low < high"))
    sides = [arrays.withColumnRenamed("source", side).join(pairs, ["lang", side]) for side in ("low", "high")]
    # New names for the same columns, so that Spark can tell the two sides apart.
    sides = [side.toDF(*side.columns).groupBy("lang", "slice", "low", "high") for side in sides]
    merged = sides[0].cogroup(sides[1]).applyInArrow(_merge, "lang string, low string, high string, cost long, n_terms long")
    merged = merged.groupBy("lang", "low", "high").agg(F.sum("cost").alias("cost"), F.sum("n_terms").alias("n_terms"))
    absent = _PRICE.format(p=_share("0", "low_total"), q=_share("0", "high_total"))
    value = F.expr(f"if(size = 0, 0, coalesce(cost, 0) + (size - coalesce(n_terms, 0)) * ({absent}))")
    both_ways = F.explode(F.array(F.struct("low", "high"), F.struct(F.col("high").alias("low"), F.col("low").alias("high"))))
    valued = pairs.join(merged, ["lang", "low", "high"], "left").select("lang", value.alias("value"), both_ways.alias("pair"))
    return valued.select("lang", F.col("pair.low").alias("source"), F.col("pair.high").alias("item"), "value")


def audit_sources(documents: DataFrame) -> DataFrame:
    """Divergences between sources and the terms that mark each one: lang, source, part, item, value, rank.

    Reads text, lang and source; nulls count as empty texts. Part `pair` has every other source of the
    language, the most divergent first. Part `term` has the TOP_TERMS terms that the source uses more than
    its language as a whole, by what they add to the divergence from it. Ties are ranked by the item's
    bytes. Repeated documents are each counted. A language without frequent terms has pairs of value 0; an
    empty table gives an empty result.
    """
    rows = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    terms = stored(count_terms(rows))
    vocabulary = terms.groupBy("lang", "term").agg(F.first("lang_count").alias("lang_count"))
    languages = stored(vocabulary.groupBy("lang").agg(F.count("*").alias("size"), F.sum("lang_count").alias("lang_total")))
    used = terms.groupBy("lang", "source").agg(F.sum("count").alias("used"))
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(languages, "lang", "left")
    smoothed = f"{SMOOTHING} * coalesce(size, 0)"
    groups = stored(
        groups.selectExpr(
            "lang", "source", "coalesce(size, 0) size", f"coalesce(used, 0) + {smoothed} total", f"lang_total + {smoothed} lang_total"
        )
    )
    marking = terms.join(groups, ["lang", "source"])
    marking = marking.selectExpr(
        "lang", "source", "term item", f"{_share('count', 'total')} p", f"{_share('lang_count', 'lang_total')} q"
    )
    marking = marking.where("p > q").withColumn("value", F.expr(_PRICE.format(p="p", q="q"))).drop("p", "q")
    vocabulary = vocabulary.join(languages, "lang")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    pairs = _pair_values(terms, vocabulary, groups).withColumn("rank", F.row_number().over(order)).select(*columns("pair"))
    marking = marking.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.unionByName(marking.select(*columns("term")))
