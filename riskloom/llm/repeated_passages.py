"""Removal of passages that an earlier document already holds, by matching hashes of byte strings.

A passage is a window of 50 bytes. Comparing the windows at every byte of all texts would take an
entry for each, so repeats are narrowed down in three steps, and only what can still hold repeats
goes on to the next:

1. *Anchor*: every window is filed under the 22-byte string inside it with the smallest hash.
   Neighbouring windows mostly share their anchor, so one entry stands for about 15 windows.
   Anchors are dealt to tasks by hash and sorted there; one that a single document holds is done.
2. *Stretch*: the whole string that the neighbouring windows of one anchor cover. All documents
   but the first that hold an equal stretch lose all its windows. If an anchor has one stretch
   only, it is done.
3. *Window*: the single windows of the few stretches left.

Equal strings are recognised by 96 bits of hash or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.passengers import pack
from riskloom.llm.text_arrays import Texts, chunks, mix, prefix_hashes, span_hashes, texts_of
from riskloom.session import checkpoint_root

WINDOW_BYTES = 50
ANCHOR_BYTES = 22
# Text whose anchors one sorting task takes: about 900,000 entries.
BYTES_PER_TASK = 12 << 20
_POSITION_BITS = np.uint64((1 << 31) - 1)
_MADE = ["n_bytes", "n_removed", "n_spans", "kept"]
# Documents without an id come after all others.
NO_ID = 2**63 - 1


@dataclass
class Stretches:
    """Runs of windows with one anchor: windows starting at first..last of text `owner`."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    prefix: np.ndarray


def find_stretches(texts: Texts) -> Stretches:
    lengths = np.diff(texts.offsets)
    prefix = prefix_hashes(texts.data)
    none = np.zeros(0, np.int64)
    if len(texts.data) < WINDOW_BYTES:
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64), prefix)
    at = np.arange(len(texts.data) - ANCHOR_BYTES + 1)
    anchors = span_hashes(prefix, at, at + ANCHOR_BYTES)
    # The low bits hold the place, so that of equal anchors in a window the leftmost wins.
    least = (anchors & ~_POSITION_BITS) | at.astype(np.uint64)
    span, width = WINDOW_BYTES - ANCHOR_BYTES + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least &= _POSITION_BITS
    inside = np.repeat(texts.offsets[1:] - WINDOW_BYTES, lengths)[: len(least)] >= np.arange(len(least))
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(change & inside)
    stop = np.ones(len(least), bool)
    stop[:-1] = change[1:] | ~inside[1:]
    last = np.flatnonzero(stop & inside)
    return Stretches(
        np.searchsorted(texts.offsets, first, "right") - 1,
        first,
        last,
        mix(anchors[least[first].astype(np.int64)]),
        span_hashes(prefix, first, last + WINDOW_BYTES),
        prefix,
    )


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _by_document(ids: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    cuts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else []
    parts = [np.split(v[order], cuts[1:]) if len(ids) else [] for v in values]
    for at, *part in zip(cuts, *parts, strict=True):
        yield int(ids[at]), *(p.tobytes() for p in part)


_ENTRIES = pa.schema(
    [("task", pa.int32()), ("ids", pa.binary()), ("anchor", pa.binary()), ("content", pa.binary()), ("known", pa.int64())]
)
_MARKS = pa.schema([("id", pa.int64()), ("string", pa.int64()), ("again", pa.bool_())])


def _deal(ids: np.ndarray, anchor: np.ndarray, content: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Pack the strings of some texts for the tasks that sort them, one row for each task.

    One half of an anchor's hash chooses the task and the other half tells anchors apart there, so however many
    tasks there are, few unlike anchors seem equal.

    Of equal strings in this lot only the first document's is passed on, so a passage in a
    third of all documents doesn't pile up. The others are known to be repeats: they go along
    under `known`, their document's id, to come out with the other marks.
    """
    order = np.lexsort((ids, content, anchor))
    ids, anchor, content = ids[order], anchor[order], content[order]
    new = _changes(anchor, content)
    later = ids > ids[np.flatnonzero(new)[np.cumsum(new) - 1]]
    rows = [(doc % tasks, None, None, removed, doc) for doc, removed in _by_document(ids[later], content[later])]
    ids, anchor, content = ids[new], anchor[new], content[new]
    task = ((anchor >> np.uint64(32)) % np.uint64(tasks)).astype(np.int32)
    anchor = anchor.astype(np.uint32)
    order = np.lexsort((ids, task))
    for part in np.split(order, np.flatnonzero(np.diff(task[order])) + 1):
        if len(part):
            rows.append((int(task[part[0]]), *(v[part].tobytes() for v in (ids, anchor, content)), None))
    return pa.RecordBatch.from_pylist([dict(zip(_ENTRIES.names, row, strict=True)) for row in rows], _ENTRIES)


def _changes(*sorted_values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; true at the start."""
    new = np.zeros(len(sorted_values[0]), bool)
    new[:1] = True
    for values in sorted_values:
        new[1:] |= values[1:] != values[:-1]
    return new


def _stretches(tasks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Steps 1 and 2: every stretch of the texts, filed by anchor."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = find_stretches(texts_of(batch["text"]))
            yield _deal(_ids(batch["doc_id"])[found.owner], found.anchor, found.content, tasks)

    return enter


def _windows(tasks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Step 3: the single windows of the open stretches."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(b.filter(pc.greater(pc.list_value_length(b["open"]), 0)) for b in batches):
            found = find_stretches(texts_of(batch["text"]))
            chosen = np.flatnonzero(_in_lists(found.owner, found.content, batch["open"]))
            owner, _, hashes = _single_windows(found, chosen)
            anchor = np.repeat(found.anchor[chosen], (found.last - found.first + 1)[chosen])
            yield _deal(_ids(batch["doc_id"])[owner], anchor, hashes, tasks)

    return enter


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort this task's strings by anchor and content, and mark those of each document that need a look.

    `again` says that an earlier document has the string too; otherwise only its anchor also stands in other
    strings, so that parts of it may be repeats.
    """
    parts: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        known = batch.filter(batch["known"].is_valid())
        if known.num_rows:
            strings = np.frombuffer(b"".join(known["content"].to_pylist()), np.uint64)
            lengths = pc.binary_length(known["content"]).to_numpy(zero_copy_only=False) // 8
            yield from _marked(np.repeat(known["known"].to_numpy(), lengths), strings, np.ones(len(strings), bool))
        for ids, anchor, content in zip(batch["ids"], batch["anchor"], batch["content"], strict=True):
            if ids.is_valid:
                parts.append(
                    tuple(
                        np.frombuffer(v.as_buffer(), kind)
                        for v, kind in ((ids, np.int64), (anchor, np.uint32), (content, np.uint64))
                    )
                )
    if not parts:
        return
    anchor = np.concatenate([p[1] for p in parts])
    order = np.argsort(anchor, kind="stable")
    same = anchor[order][1:] == anchor[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    anchor = anchor[order]
    ids = np.concatenate([p[0] for p in parts])[order]
    content = np.concatenate([p[2] for p in parts])[order]
    del parts
    if not len(ids):
        return
    order = np.lexsort((ids, content, anchor))
    ids, anchor, content = ids[order], anchor[order], content[order]
    group, new = _changes(anchor), _changes(anchor, content)
    later = ids > ids[np.flatnonzero(new)[np.cumsum(new) - 1]]
    number = np.cumsum(group) - 1
    several = np.bincount(number, weights=new)[number] > 1
    wanted = later | (several & new)
    yield from _marked(ids[wanted], content[wanted], later[wanted])


def _marked(ids: np.ndarray, strings: np.ndarray, again: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(ids), 100_000):
        part = slice(i, i + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(ids[part]), pa.array(strings[part].view(np.int64)), pa.array(again[part])], schema=_MARKS)


def _in_lists(owner: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in its owner's list."""
    ends = np.cumsum(np.append(0, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    holder = np.repeat(np.arange(len(lists), dtype=np.uint64), np.diff(ends).astype(np.int64))
    step = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(values + mix(owner.astype(np.uint64) * step), listed + mix(holder * step))


def _single_windows(found: Stretches, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and hash of every window of the chosen stretches."""
    first, counts = found.first[chosen], (found.last - found.first + 1)[chosen]
    starts = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    return np.repeat(found.owner[chosen], counts), starts, span_hashes(found.prefix, starts, starts + WINDOW_BYTES)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the marked windows out of the texts."""
    for batch in chunks(batches):
        texts = texts_of(batch["text"])
        found = find_stretches(texts)
        change = np.zeros(len(texts.data) + WINDOW_BYTES + 1, np.int32)
        gone = _in_lists(found.owner, found.content, batch["removed"])
        np.add.at(change, found.first[gone], 1)
        np.add.at(change, found.last[gone] + WINDOW_BYTES, -1)
        still_open = _in_lists(found.owner, found.content, batch["open"]) & ~gone
        owner, starts, hashes = _single_windows(found, np.flatnonzero(still_open))
        starts = starts[_in_lists(owner, hashes, batch["windows"])]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WINDOW_BYTES, -1)
        removed = np.cumsum(change[: len(texts.data)]) > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        borders = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        begins[borders] = removed[borders]
        kept, n_removed, n_spans = [], [], []
        for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
            n_removed.append(int(removed[a:b].sum()))
            n_spans.append(int(begins[a:b].sum()))
            kept.append(texts.data[a:b][~removed[a:b]].tobytes() if n_removed[-1] else texts.data[a:b].tobytes())
        lengths = np.diff(texts.offsets)
        columns = [pa.array(lengths), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", *_MADE])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Take out every byte inside a 50-byte string that a document with a smaller id holds too.

    Reads columns doc_id and text as UTF-8 bytes and returns all other columns unchanged, with
    doc_id, n_bytes (of the text), n_removed, n_spans (maximal removed runs) and kept (the
    remaining bytes; a cut may fall inside a character). Strings are compared as they stand in
    the input, never across two documents; a string repeated in one document alone stays.

    Null texts count as empty. Rows that share a doc_id don't take text from each other. Rows
    without a doc_id come after all others. Input columns named like an output column are
    replaced. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_TASK + 1)
    texts = pack(documents).withColumn("id", F.coalesce("doc_id", F.lit(NO_ID)))
    marks = _marks(texts.select("doc_id", "text").mapInArrow(_stretches(tasks), _ddl(_ENTRIES)), tasks)
    marked = texts.join(marks, "id", "left")
    # The same columns and rows as below, so that Spark moves texts and marks once for both.
    repeats = _marks(marked.mapInArrow(_windows(tasks), _ddl(_ENTRIES)), tasks)
    repeats = repeats.select("id", F.col("removed").alias("windows"))
    schema = StructType([texts.schema["row"]])
    for name, kind in zip(_MADE, ("long", "long", "long", "binary"), strict=True):
        schema = schema.add(name, kind)
    cut = marked.join(repeats, "id", "left").mapInArrow(_cut, schema)
    others = [c for c in documents.columns if c != "text" and c.lower() not in _MADE]
    return cut.select(*[F.col("row").getField(c).alias(c) for c in others], *_MADE)


def _marks(entries: DataFrame, tasks: int) -> DataFrame:
    """The marked strings, one row for each document that has any: id, removed and open."""
    marks = entries.repartition(tasks, "task").mapInArrow(_sort, _ddl(_MARKS))
    again = F.col("again")
    return marks.groupBy("id").agg(
        F.collect_list(F.when(again, F.col("string"))).alias("removed"), F.collect_list(F.when(~again, F.col("string"))).alias("open")
    )


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)
