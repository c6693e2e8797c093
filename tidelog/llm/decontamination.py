"""Finds benchmark items in documents, allowing for edits.

Texts are compared as lower-case letters and digits, with one space for any
run of other characters.  An item of m characters that occurs with at most k
edits shares at least m - q + 1 - k * q of its q-grams with the document (the
q-gram lemma), all within k neighbouring diagonals.  Shared q-grams are counted
in overlapping bands of 2k diagonals; bands that reach the bound are kept and
checked by an alignment limited to the band.

Items too short for a q-gram are looked for as they are, between word boundaries.
Long items are also looked for as overlapping passages, each with its own edits,
so that a document which quotes only a part of one is found.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm import arrays

#: Characters (UTF-8 bytes) of a q-gram, and edits allowed for each character
#: (fewer in short items, so that some q-grams are always shared).
Q = 12
EDITS = 0.07
#: Bytes of a passage, and from one passage's start to the next: a quote of both
#: together always holds a whole passage.
PASSAGE, STEP = 120, 40
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _normal(column: pa.Array):
    """Slices of texts, their normal form with a line end behind each text,
    the place of each of its bytes in the slice, and each text's bounds."""
    for texts in arrays.slices(pc.utf8_lower(pc.fill_null(column, "").cast(pa.large_string()))):
        inside = arrays.WORD[texts.data]
        keep = inside.copy()
        keep[1:] |= inside[:-1]
        edges = texts.offsets[1:-1]
        edges = edges[edges < len(keep)]
        keep[edges] = inside[edges]
        at = np.flatnonzero(keep)
        bounds = np.searchsorted(at, texts.offsets)
        plain = np.where(inside[at], texts.data[at], np.uint8(32))
        yield texts, np.insert(plain, bounds[1:], 10), np.insert(at, bounds[1:], texts.offsets[1:]), bounds + np.arange(len(bounds))


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from every place on."""
    eight = np.zeros(max(0, len(data) - 7), np.uint64)
    for k in range(min(8, len(eight))):
        part = eight[k::8]
        part[:] = np.frombuffer(data[k : k + 8 * len(part)].tobytes(), "<u8")
    last = eight[Q - 8 :]
    return eight[: len(last)] * _FACTOR + (last ^ (last >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Index:
    ids: np.ndarray  # of the items in texts, then of the short ones
    short: ahocorasick.Automaton | None  # finds the length and the numbers of short items
    texts: list[bytes]  # the items, then their passages
    whole: list[int]  # the item that each text belongs to
    begins: list[int]  # and where in it
    budgets: np.ndarray
    bounds: np.ndarray  # least shared q-grams
    grams: np.ndarray  # sorted, distinct
    first: np.ndarray  # of each gram's places
    item: np.ndarray
    place: np.ndarray
    member: np.ndarray


def _index(ids: list[int], texts: list[str]) -> Index:
    normal = []
    for _, data, _, bounds in _normal(pa.array(texts, pa.large_string())):
        normal += [data[a : b - 1].tobytes().strip() for a, b in zip(bounds[:-1], bounds[1:])]
    long = [i for i, text in enumerate(normal) if len(text) >= Q]
    few = [i for i, text in enumerate(normal) if 0 < len(text) < Q]
    short = ahocorasick.Automaton() if few else None
    for number, i in enumerate(few, len(long)):
        word = normal[i].decode("latin-1")
        short.add_word(word, (len(word), *short.get(word, (0,))[1:], number))
    if few:
        short.make_automaton()
    normal = [normal[i] for i in long]
    parts = [(i, a) for i, t in enumerate(normal) if len(t) >= PASSAGE + STEP for a in [*range(0, len(t) - PASSAGE, STEP), len(t) - PASSAGE]]
    whole, begins = [*range(len(normal)), *(i for i, _ in parts)], [0] * len(normal) + [a for _, a in parts]
    normal += [normal[i][a : a + PASSAGE] for i, a in parts]
    sizes = np.array([len(t) for t in normal], np.int64)
    budgets = np.maximum(0, np.minimum(sizes * EDITS, (sizes - Q - 3) / Q)).astype(np.int64)
    grams = [_grams(np.frombuffer(t, np.uint8)) for t in normal]
    item = np.repeat(np.arange(len(normal)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
    every = np.concatenate(grams or [np.zeros(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    values, first = np.unique(every[order], return_index=True)
    member = np.zeros(1 << 22, bool)
    member[((values * _FACTOR) >> np.uint64(42)).astype(np.int64)] = True
    least = np.maximum(1, sizes - Q + 1 - budgets * Q)
    return Index(np.array(ids, np.int64)[long + few], short, normal, whole, begins, budgets, least, values, np.append(first, len(every)),
                 item[order], place[order], member)


def alignment(item: bytes, region: bytes, budget: int) -> tuple[int, int] | None:
    """Fewest edits between ``item`` and a part of ``region``, and where that
    part ends; None if they exceed ``budget``.  Row i of the table holds only
    the columns from i - budget to i + len(region) - len(item) + budget."""
    at = region.find(item)
    if at >= 0:
        return 0, at + len(item)
    width = max(0, len(region) - len(item)) + 2 * budget + 1
    padded = np.full(len(item) + width + budget + 1, 255, np.uint8)
    padded[budget : budget + len(region)] = np.frombuffer(region, np.uint8)[: len(padded) - budget]
    steps = np.arange(width)
    column = steps - budget
    far = len(item) + len(region)
    row = np.where((column >= 0) & (column <= len(region)), 0, far)
    for i, letter in enumerate(item, 1):
        column = steps + i - budget
        other = padded[i - 1 : i - 1 + width] != letter
        above = np.append(row[1:], far) + 1
        row = np.minimum(row + other, above)
        row = np.where((column >= 0) & (column <= len(region)), row, far)
        row = np.minimum.accumulate(row - steps) + steps
    best = int(row.argmin())
    return (int(row[best]), best + len(item) - budget) if row[best] <= budget else None


def _short_matches(index: Index, data: np.ndarray, bounds: np.ndarray):
    """:func:`_matches` of the items without a q-gram: exact, and of whole words."""
    text = data.tobytes().decode("latin-1")
    for last, (size, *items) in index.short.iter(text):
        start, end = last + 1 - size, last + 1
        if (not start or text[start - 1] in " \n") and text[end] in " \n":
            for i in items:
                yield int(np.searchsorted(bounds, start, "right")) - 1, i, 0, start, end


def _matches(index: Index, data: np.ndarray, bounds: np.ndarray):
    """``text, item, edits, start, end`` of items, or of parts of long ones, in
    normal texts."""
    if index.short:
        yield from _short_matches(index, data, bounds)
    if not index.texts:
        return
    grams = _grams(data)
    near = np.flatnonzero(index.member[((grams * _FACTOR) >> np.uint64(42)).astype(np.int64)])
    at = np.minimum(np.searchsorted(index.grams, grams[near]), len(index.grams) - 1)
    hit = index.grams[at] == grams[near]
    near, at = near[hit], at[hit]
    many = index.first[at + 1] - index.first[at]
    entry = np.repeat(index.first[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
    item, diagonal = index.item[entry], np.repeat(near, many) - index.place[entry] + (1 << 20)
    step = np.maximum(1, index.budgets[item])
    band = diagonal // step
    key = (item.astype(np.int64) << 40) | band
    key, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)
    item = key >> 40
    keep = shared >= index.bounds[item]
    found = {}
    for i, b in zip(item[keep].tolist(), (key[keep] & ((1 << 40) - 1)).tolist()):
        budget, size = int(index.budgets[i]), len(index.texts[i])
        low = b * max(1, budget) - (1 << 20)
        text = min(int(np.searchsorted(bounds, max(0, low + size // 2), "right")), len(bounds) - 1) - 1
        low, high = max(low - budget, int(bounds[text])), min(low + 3 * max(1, budget) + size, int(bounds[text + 1]) - 1)
        best = alignment(index.texts[i], data[low:high].tobytes(), budget) if low < high else None
        if best:
            edits, end = best
            end += low
            same = (text, i, end // max(1, size))
            found[same] = min(found.get(same, (edits, end)), (edits, end))
    items, passages = {}, {}
    for (text, i, _), (edits, end) in sorted(found.items()):
        match = max(int(bounds[text]), end - len(index.texts[i])), end
        if index.whole[i] == i:
            items.setdefault((text, i), []).append(match)
            yield text, i, edits, *match
        else:
            passages.setdefault((text, index.whole[i]), []).append((*match, index.begins[i], edits))
    for (text, i), parts in passages.items():
        slack = int(index.budgets[i]) + PASSAGE // 10
        parts = [p for p in parts if not any(a - slack <= p[0] and p[1] <= b + slack for a, b in items.get((text, i), ()))]
        for edits, start, end in _quotes(index.texts[i], parts, data, int(bounds[text]), int(bounds[text + 1]) - 1):
            yield text, i, edits, start, end


def _quotes(item: bytes, parts: list[tuple[int, int, int, int]], data: np.ndarray, low: int, high: int):
    """``edits, start, end`` of the parts of ``item`` that the text from ``low``
    to ``high`` quotes, from the passages found there (``start, end``, where the
    passage begins in the item, ``edits``): those that follow each other are one."""
    runs: list[list[tuple[int, int, int, int]]] = []
    for part in sorted(parts):
        last = runs[-1][-1] if runs else None
        if last and part[0] <= last[1] and abs(part[0] - part[2] - last[0] + last[2]) <= PASSAGE // 5:
            runs[-1].append(part)
        else:
            runs.append([part])
    for run in runs:
        quoted = item[min(p[2] for p in run) : max(p[2] for p in run) + PASSAGE]
        start, end, edits = run[0][0], max(p[1] for p in run), sum(p[3] for p in run)
        start = max(low, start - edits)
        best = alignment(quoted, data[start : min(high, end + edits)].tobytes(), edits)
        if best:
            edits, end = best[0], start + best[1]
        yield edits, max(low, end - len(quoted)), end


def _blocks(items: DataFrame):
    """The items as indexes sent to all tasks, ``BLOCK_BYTES`` of text at a time."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL")
    send = items.sparkSession.sparkContext.broadcast
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield send(_index(ids, texts))
            ids, texts, size = [], [], 0
    yield send(_index(ids, texts))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, start, end``: where ``docs (doc_id, text)``
    hold an item of ``items (item_id, text)`` or a part of a long one (``start`` and ``end`` count the
    text's characters; under edits ``start`` is exact to within them).

    Items without a letter or digit, NULL ones included, are not looked for; a
    NULL text holds none.  A repeated row repeats its results.  A benchmark of
    any size takes bounded memory: its blocks are looked for one by one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(shared) -> DataFrame:
        def run(batches):
            index = shared.value
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = []
                for texts, data, places, bounds in _normal(batch.column(1)) if len(index.ids) else ():
                    for text, i, edits, start, end in _matches(index, data, bounds):
                        begin = texts.offsets[text]
                        letters = (texts.data[begin : texts.offsets[text + 1]] & 0xC0) != 0x80
                        span = (int(letters[: places[p] - begin].sum()) for p in (start, end))
                        rows.append((ids[texts.start + text], int(index.ids[i]), edits, *span))
                columns = zip(*rows) if rows else [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "edits", "start", "end"])

        return docs.mapInArrow(run, "doc_id long, item_id long, edits int, start long, end long")

    return reduce(DataFrame.unionByName, map(search, _blocks(items)))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds none of ``items``, nor a part of
    a long one."""
    place = docs.columns.index("text")

    def drop(docs: DataFrame, shared) -> DataFrame:
        def run(batches):
            index = shared.value
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for texts, data, _, bounds in _normal(batch.column(place)) if len(index.ids) else ():
                    keep[[texts.start + match[0] for match in _matches(index, data, bounds)]] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(run, docs.schema)

    return reduce(drop, _blocks(items), docs)


def document_leaks(spark, sf_dir: str) -> DataFrame:
    """Every occurrence of a ``benchmark`` item in ``documents``."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
