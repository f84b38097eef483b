"""Allowing and blocking pages by their address.

Rules name a host with all its subdomains and the beginning of a path. Where none fits, logistic
regression on hashed character n-grams of host and path decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import chunks, prefix_hashes, span_hashes, texts_of

BUCKETS = 1 << 15
GRAM_SIZES = (2, 3, 4, 5)
# Labelled addresses that the fit takes at most, chosen by a hash of the address.
LABELLED_SAMPLE = 5_000
FIT_STEPS = 300
RIDGE = 1e-3


@dataclass(frozen=True)
class Rule:
    """`verdict` holds for `host` and its subdomains where the path begins with `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, query or fragment, A to Z lowered; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add host, path, rule and rule_verdict; the longest rule that fits wins, else both are null."""
    placed = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(str(r)), len(r.host))):
        inside = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = inside & F.col("path").startswith(rule.path)
        name = F.when(fits, str(rule)).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return placed.withColumn("rule", name).withColumn("rule_verdict", verdict)


def hashed_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every character n-gram of the addresses."""
    texts = texts_of(column)
    prefix = prefix_hashes(texts.data)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    rows, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in GRAM_SIZES:
        starts = np.arange(max(len(owner) - size + 1, 0))
        starts = starts[owner[starts] == owner[starts + size - 1]]
        rows.append(owner[starts])
        buckets.append((span_hashes(prefix, starts, starts + size) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


@dataclass
class AddressModel:
    weights: np.ndarray
    bias: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Chance that each address is to be blocked."""
        rows, buckets = hashed_grams(column)
        return _logistic(self.weights, self.bias, rows, buckets, len(column))


def _logistic(weights: np.ndarray, bias: float, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
    counts = np.maximum(np.bincount(rows, minlength=n), 1)
    score = np.bincount(rows, weights=weights[buckets], minlength=n) / np.sqrt(counts) + bias
    return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


def _address() -> Column:
    """Host and path with marks at both ends, so that n-grams tell where they stand."""
    return F.concat(F.lit("^"), F.col("host"), F.lit(" "), F.col("path"), F.lit("$"))


def learn_addresses(labelled: DataFrame, sample: int = LABELLED_SAMPLE) -> AddressModel:
    """Fit on at most `sample` distinct addresses (host, path, verdict allow or block).

    With no labelled address nothing is blocked; with one verdict only, that one is given.
    """
    known = labelled.where("verdict in ('allow', 'block')").select(_address().alias("address"), "verdict").distinct()
    table = known.orderBy(F.xxhash64("address"), "address", "verdict").limit(sample).toArrow().combine_chunks()
    wanted = np.array([v == "block" for v in table["verdict"].to_pylist()], float)
    if not len(wanted) or wanted.min() == wanted.max():
        return AddressModel(np.zeros(BUCKETS), 10.0 if len(wanted) and wanted[0] else -10.0)
    rows, buckets = hashed_grams(table["address"].combine_chunks())
    scale = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=len(wanted)), 1))
    weights, bias = np.zeros(BUCKETS), 0.0
    for _ in range(FIT_STEPS):
        wrong = _logistic(weights, bias, rows, buckets, len(wanted)) - wanted
        gradient = np.bincount(buckets, weights=(wrong * scale)[rows], minlength=BUCKETS) / len(wanted)
        weights -= 2.0 * (gradient + RIDGE * weights)
        bias -= 0.5 * wrong.mean()
    return AddressModel(weights, bias)


def _judge(model: AddressModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "address"):
            chance = pa.array(model.probabilities(batch["address"]))
            names = [n for n in batch.schema.names if n != "address"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), chance], [*names, "block_chance"])

    return run


def judge_pages(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and block_chance of every page.

    A rule's verdict holds where one fits; elsewhere the model's, which blocks from a chance of
    one half. `labelled` (url, verdict) trains it; without it, the pages that rules decide do.
    Null addresses and those without :// have an empty host and path and are judged like any
    other. Repeated rows are each judged; other columns are not passed on.
    """
    placed = with_rule(pages.select("page_id", "url"), rules)
    if labelled is None:
        examples = placed.select("host", "path", F.col("rule_verdict").alias("verdict"))
    else:
        examples = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "verdict")
    model = learn_addresses(examples)
    judged = placed.select("page_id", "host", "path", "rule", "rule_verdict", _address().alias("address")).mapInArrow(
        _judge(model), "page_id long, host string, path string, rule string, rule_verdict string, block_chance double"
    )
    learnt = F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")
    verdict = F.coalesce("rule_verdict", learnt).alias("verdict")
    return judged.select("page_id", "host", "path", "rule", verdict, "block_chance")
