"""Passages of a benchmark inside training texts.

Every text is read, in lower case, in windows as long as a benchmark item.  Windows and items
get a SimHash fingerprint of their word shingles, so similar ones differ in few
bits.  Fingerprints are cut into blocks; two that differ in at most ``RADIUS``
bits differ in at most ``RADIUS // BLOCKS`` bits in some block, and a table per
block lists the items with such a value.  So no item within the radius is
missed.  Each candidate is verified by the exact similarity of the shingles,
weighted by how often they occur: the sum of the smaller weights over the sum
of the larger ones.

A window that shares no shingle with the benchmark has similarity zero, so
fingerprints are only made around shared shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ratingflow.llm.batches import map_batches, schema_with, slices
from ratingflow.llm.words import ngrams, word_hashes

# Fingerprints have 64 bits.  At a similarity of 0.8 about 10 differ; more than
# 23 do in fewer than one case in 100,000.
RADIUS = 23
BLOCKS = 8

# Benchmark text that one pass holds in the memory of driver and tasks; a
# larger benchmark takes more passes.
PASS_BYTES = 32 << 20


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def _signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of a shingle's 64 bits, summed up from the start."""
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64).astype(np.int32) * 2 - 1
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))


class BenchmarkIndex:
    """Items by length, with their shingles and the block tables."""

    def __init__(self, items: list[tuple[object, str]], words: int, percent: int):
        self.words, self.percent = words, percent
        self.ids, self.shingles, self.lengths = [], [], []
        hashes, first = word_hashes(pc.utf8_lower(pa.array([text for _, text in items], pa.string())))
        for (item, _), start, end in zip(items, first[:-1], first[1:]):
            if end > start:
                self.ids.append(item)
                self.lengths.append(int(end - start))
                self.shingles.append(ngrams(hashes[start:end], words))
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        self.prints = np.array([_fingerprints(_signs(s)[-1:])[0] for s in self.shingles], np.uint64)
        near = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(8), n)]
        self.tables: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(BLOCKS)]
        for item, blocks in enumerate(self.prints[:, None].view(np.uint8).reshape(-1, BLOCKS).tolist()):
            for table, value in zip(self.tables, blocks):
                for change in near:
                    table[value ^ change].append(item)
        # the sizes of shingle that occur, and per shingle the lengths of its items
        self.sizes = sorted({min(n, words) for n in self.lengths})
        self.wanted: dict[int, set[int]] = defaultdict(set)
        for shingles, length in zip(self.shingles, self.lengths):
            for s in shingles.tolist():
                self.wanted[s].add(length)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(np.array([*self.wanted, 0], np.uint64)[:-1] >> np.uint64(44)).astype(np.int64)] = True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Row, item, similarity and first word of the best window for every
        pair of a text and an item that it contains."""
        hashes, first = word_hashes(pc.utf8_lower(texts))
        rows: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for size in self.sizes:
            if len(hashes) < size:
                continue
            found = ngrams(hashes, size)
            for at in np.flatnonzero(self.seen[(found >> np.uint64(44)).astype(np.int64)]).tolist():
                lengths = self.wanted.get(int(found[at]))
                if lengths:
                    row = int(np.searchsorted(first, at, side="right")) - 1
                    if at + size <= first[row + 1]:
                        for length in lengths:
                            rows[row][length].add(at - int(first[row]))
        for row, by_length in rows.items():
            words = hashes[first[row]:first[row + 1]]
            best: dict[int, tuple[float, int]] = {}
            for length, hits in by_length.items():
                for item, similarity, start in self._windows(words, length, hits):
                    if similarity > best.get(item, (0, 0))[0]:
                        best[item] = (similarity, start)
            for item, (similarity, start) in sorted(best.items()):
                yield row, item, similarity, start

    def _windows(self, words: np.ndarray, length: int, hits: set[int]) -> Iterator[tuple[int, float, int]]:
        size = min(self.words, length)
        shingles = ngrams(words, size)
        count = length - size + 1  # shingles in a window
        last = max(len(shingles) - count, 0)
        at = np.zeros(last + 2, np.int32)  # +1 where windows with a hit begin, -1 after their end
        for hit in hits:
            at[min(max(hit - count + 1, 0), last)] += 1
            at[min(hit, last) + 1] -= 1
        starts = np.flatnonzero(np.cumsum(at[:-1]) > 0)
        low, high = starts[0], min(starts[-1] + count, len(shingles))
        sums = _signs(shingles[low:high])
        ends = np.minimum(starts + count, len(shingles))
        prints = _fingerprints(sums[ends - low] - sums[starts - low])
        candidates: dict[int, list[int]] = defaultdict(list)
        for window, (value, blocks) in enumerate(zip(prints, prints[:, None].view(np.uint8).reshape(-1, BLOCKS).tolist())):
            near = {i for table, b in zip(self.tables, blocks) for i in table.get(b, ()) if self.lengths[i] == length}
            for item in near:
                if int(value ^ self.prints[item]).bit_count() <= RADIUS:
                    candidates[item].append(window)
        for item, windows in candidates.items():
            own = self.counts[item]
            shared = np.cumsum([0, *(s in own for s in shingles[low:high].tolist())])
            for window in windows:
                start, end = int(starts[window]), int(ends[window])
                both = end - start + count
                if (100 + self.percent) * (shared[end - low] - shared[start - low]) < self.percent * both:
                    continue  # even if every shared shingle counts
                common = sum((own & Counter(shingles[start:end].tolist())).values())
                if 100 * common >= self.percent * (both - common):
                    yield item, common / (both - common), start


def _passes(benchmark: DataFrame, item: str, text: str, words: int, percent: int) -> Iterator[BenchmarkIndex]:
    """An index for every part of the benchmark that fits in memory."""
    items = benchmark.select(benchmark[item].alias("item"), benchmark[text].alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PASS_BYTES + 1
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else items
        yield BenchmarkIndex([tuple(r) for r in rows.distinct().collect()], words, percent)


def benchmark_matches(df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """The texts that contain a benchmark item: ``id``, ``item``, ``similarity``,
    ``start_word`` and ``n_words`` of the best window, one row per text and item.

    A text shorter than an item is compared as a whole.  An item of fewer than
    ``words`` words is one shingle, found where its words stand in that order.
    Null and blank texts and items match nothing; repeated rows of ``df`` are
    reported once each.
    """
    docs = df.select(df[id].alias(id), df[text].alias("_text"))
    item_kind = benchmark.schema[item].dataType
    schema = schema_with(docs.select(id), f"`{item}` {item_kind.simpleString()}, similarity double, "
                                          "start_word bigint, n_words bigint")

    def search(index) -> Callable:
        def run(batches):
            for part in slices(batches, "_text"):
                found = [*index.value.matches(part.column(1))]
                rows, items, similarity, start = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())),
                     pa.array([index.value.ids[i] for i in items], item_type), pa.array(similarity, pa.float64()),
                     pa.array(start, pa.int64()), pa.array([index.value.lengths[i] for i in items], pa.int64())],
                    [id, item, "similarity", "start_word", "n_words"])
        return run

    item_type = to_arrow_type(item_kind)
    out = None
    for index in _passes(benchmark, item, item_text, words, percent):
        found = map_batches(docs, search(df.sparkSession.sparkContext.broadcast(index)), schema)
        out = found if out is None else out.unionByName(found)
    return out


def without_benchmark(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``df`` whose text contains no benchmark item, unchanged."""
    def keep(index) -> Callable:
        def run(batches):
            for part in slices(batches, text):
                texts = part.column(part.schema.get_field_index(text))
                leaking = {row for row, *_ in index.value.matches(texts)}
                yield part.filter(pa.array([i not in leaking for i in range(part.num_rows)]))
        return run

    for index in _passes(benchmark, item, item_text, words, percent):
        df = map_batches(df, keep(df.sparkSession.sparkContext.broadcast(index)), df.schema)
    return df
