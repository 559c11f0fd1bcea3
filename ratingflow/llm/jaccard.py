"""Groups of documents whose word n-gram sets are nearly equal.

Two documents link when the Jaccard similarity of their shingle sets reaches a
percentage; groups are the connected components of the links.  No document is
compared with all others:

- Documents with equal sets form one class, and only classes are joined.
- Shingles are ordered by how frequent they are.  Two sets that are similar
  enough share one of their first, rarest shingles, so classes meet on these
  only (prefix filter).
- A pair is dropped if its sizes differ too much (length filter), if too few
  shingles are left behind the shared one (positional filter), or if the
  parities of the two sets over hash ranges already show too many differences
  (suffix filter).  All three are bounds and lose no link.
- Each remaining pair is verified once on the whole sets.

A group of m near copies would make m * m / 2 pairs.  Therefore every class is
first compared with a few members, the ones that share most among those with its
most common shingles.  That links nearly all of the group, and afterwards only pairs between
different groups are looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.batches import map_batches, slices
from ratingflow.llm.words import mixed, shingle_sets
from ratingflow.operators import broadcast_if_small, connected_components, share_join
from ratingflow.session import stored, stored_alone

# Shingles are counted in this many slots; a frequent shingle stands out from
# whatever shares its slot.
SLOTS = 1 << 20
_PARTS = 256
_DEALT = 64  # tasks for a hot shingle
_TABLE_BITS = 1 << 27
_CENTRES = 8  # shingles through which a text is first compared with the centre of its group
_PARITY_BITS = 1024
_SKETCH_BITS = 8192  # for the pairs that the short parities leave, so that sets of long texts are told apart too


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """In how many texts the shingles of each slot occur (``SLOTS`` numbers).

    Every task sums up its own texts and hands on ``_PARTS`` rows, each with the
    sums of some slots; these are added batch by batch.
    """
    def rows(parts: Iterable[int], sums: np.ndarray) -> pa.RecordBatch:
        ends = pa.array(np.arange(len(sums) + 1, dtype=np.int32) * (SLOTS // _PARTS))
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), pa.ListArray.from_arrays(ends, pa.array(sums.ravel(), pa.int64()))],
            ["part", "sums"])

    def count(batches):
        total = np.zeros(SLOTS, dtype=np.int64)
        for part in slices(batches, "text"):
            for s in shingle_sets(part.column(0), words):
                np.add.at(total, _slot(s), 1)
        yield rows(range(_PARTS), total.reshape(_PARTS, -1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, SLOTS // _PARTS), dtype=np.int64)
        for batch in batches:
            total += batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
            part = batch.column(0)[0].as_py()
        yield rows([part], total)

    schema = "part int, sums array<bigint>"
    sums = map_batches(texts, count, schema).groupBy("part").applyInArrow(add, schema)
    out = np.zeros((_PARTS, SLOTS // _PARTS), dtype=np.int64)
    for row in sums.toLocalIterator():  # always SLOTS numbers in all
        out[row.part] = row.sums
    return out.ravel()


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([shingles.sum(), mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes()


def _parity(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` hash ranges whether the set has an odd number of members there."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _profiles(docs: DataFrame, words: int, percent: int, id_type: str) -> DataFrame:
    """Per document the size and key of its shingle set, its rarest shingles
    in order and the parities of the set."""
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs.select("text"), words))

    def describe(batches):
        often = frequencies.value
        for part in slices(batches, "text"):
            sizes, keys, prefixes, parities = [], [], [], []
            for s in shingle_sets(part.column(1), words):
                n = len(s)
                sizes.append(n)
                keys.append(_set_key(s) if n else None)
                order = np.argsort(often[_slot(s)], kind="stable")[:n - math.ceil(percent * n / 100) + 1]
                prefixes.append(s[order].view(np.int64))
                parities.append(_parity(s, _PARITY_BITS))
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int32()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes), pa.int64())),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * (_PARITY_BITS // 64)),
                                          pa.array(np.concatenate(parities), pa.int64()))],
                ["id", "size", "key", "prefix", "parity"])

    return map_batches(docs, describe,
                       f"id {id_type}, size int, key binary, prefix array<bigint>, parity array<bigint>")


def _can_reach(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with that overlap and sum of sizes are similar enough."""
    return overlap * (100 + percent) >= sizes * percent


def _passes(x: str, y: str, percent: int) -> Column:
    """Length and positional filter for two entries of one shingle."""
    n, m, i, j = (F.col(f"{side}.{c}").cast("bigint") for c in ("size", "pos") for side in (x, y))
    shared = F.least(i, j) + 1 + F.least(n - i, m - j) - 1
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & _can_reach(shared, n + m, percent)


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of classes whose whole sets are similar enough."""
    pairs = stored(pairs.distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    members = stored(classes.select("class", "id", "key").join(wanted, "class", "left_semi"), "members")

    def build(batches):
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column(2), words)
            # a repeated id may have brought another text
            own = pa.array([len(s) > 0 and _set_key(s) == k for s, k in zip(sets, part.column(1).to_pylist())])
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int64())),
                 pa.array([_parity(x, _SKETCH_BITS).tobytes() for x in sets], pa.binary())],
                ["class", "shingles", "sketch"]).filter(own)

    texts = docs.join(broadcast_if_small(members), "id").select("class", "key", "text")
    sets = stored(map_batches(texts, build, "class bigint, shingles array<bigint>, sketch binary"), "sets")
    pairs = _with_both(pairs, sets.select("class", F.struct(F.size("shingles").alias("n"), "sketch")))
    pairs = stored(map_batches(pairs, _sketches_pass(percent), "a bigint, b bigint"), "pairs")
    left = stored(pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct(), "left")
    whole = sets.select("class", "shingles").join(broadcast_if_small(left), "class", "left_semi")
    overlap = F.size(F.array_intersect("x", "y")).cast("bigint")
    return _with_both(pairs, whole) \
        .filter(_can_reach(overlap, F.size("x") + F.size("y"), percent)).select("a", "b")


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs with the value of either class as ``x`` and ``y``."""
    return pairs.join(values.toDF("a", "x"), "a").join(values.toDF("b", "y"), "b").select("a", "b", "x", "y")


def _sketches_pass(percent: int):
    """The suffix filter on long sketches."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = batch.column(2), batch.column(3)
                bits = [np.frombuffer(b"".join(c.field(1).to_pylist()), np.uint64).reshape(-1, _SKETCH_BITS // 64)
                        for c in (x, y)]
                sizes = x.field(0).to_numpy().astype(np.int64) + y.field(0).to_numpy()
                differ = np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int64)
                passes = (100 + percent) * (sizes - differ) >= 2 * percent * sizes
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(passes))
    return run


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def similar_groups(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every row of ``df``.

    Two texts link when 100 * |intersection| >= ``percent`` * |union| holds
    for their sets of ``words``-word shingles; ``component_id`` is the smallest
    id that can be reached by links.  A text with fewer words is one shingle.
    A null or blank text has no shingles, links with nothing and is its own
    component.  Rows that repeat an id are treated as documents of their own.  A
    row without an id is grouped with exact copies only; the component is null
    if none of them has an id.
    """
    docs = df.select(df[id].alias("id"), df[text].alias("text"))
    profiles = stored(_profiles(docs, words, percent, df.schema[id].dataType.simpleString()), "profiles")
    classes = stored(profiles.filter("size > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
        F.first("prefix").alias("prefix"), F.first("parity").alias("parity"))
        .withColumn("class", F.monotonically_increasing_id()), "classes")
    groups = stored_alone(lambda: connected_components(_links(classes, docs, words, percent)), "groups") \
        .withColumnRenamed("node", "class")
    labelled = stored(classes.select("class", "key", "id", "copies").join(groups, "class", "left")
                      .withColumn("component", F.coalesce("component", "class")), "labelled")
    joined = stored(labelled.groupBy("component").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
                    .filter("rows > 1"), "joined")
    named = share_join(labelled, joined, "component", "rows", labelled.count()) \
        .withColumn("component_id", F.coalesce("component_id", "id")).select("key", "copies", "component_id")
    out = share_join(profiles.select("id", "size", "key"), stored(named, "named"), "key", "copies", profiles.count())
    return out.select(F.col("id").alias(id), F.col("size").cast("bigint").alias("n_shingles"),
                      F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _telling_shingles(entries: DataFrame) -> DataFrame:
    """Of all shingles that the same classes have, one, with how many ``rows`` it
    has and how many shingles are ``alike``.

    A passage of which two texts share a hundred shingles thus brings them
    together once.  A shingle of one class alone is left out.
    """
    owners = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("rows"), F.min("class").alias("first"),
                                            F.bit_xor(F.xxhash64("class")).alias("all")).filter("rows > 1")
    return owners.groupBy("rows", "first", "all").agg(F.min("shingle").alias("shingle"), F.count(F.lit(1)).alias("alike")) \
        .drop("first", "all").withColumn("owners", F.col("rows"))


def _likely_entries(classes: DataFrame, telling: DataFrame) -> DataFrame:
    """All entries of telling shingles and few others.

    Most entries find no partner.  Tasks look them up in a bit table of the telling
    shingles, so that they are not shuffled; the table has ``_TABLE_BITS`` at most.
    """
    bits = min(max(1 << (16 * telling.count()).bit_length(), 1 << 16), _TABLE_BITS)
    found = telling.select(F.col("shingle").bitwiseAND(F.lit(bits - 1)).alias("bit")) \
        .groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    shared = classes.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            shingles = batch.column(2).flatten().to_numpy()
            bit = shingles.view(np.uint64) & np.uint64(bits - 1)
            at = np.flatnonzero((table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1))
            ends = np.cumsum(lengths)
            rows = np.searchsorted(ends, at, side="right")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 pa.array((at - (ends - lengths)[rows]).astype(np.int32)), pa.array(shingles[at])],
                ["class", "size", "pos", "shingle"])

    return map_batches(classes.select("class", "size", "prefix"), keep, "class bigint, size int, pos int, shingle bigint")


def _with_telling(entries: DataFrame, telling: DataFrame, total: int) -> DataFrame:
    """The entries of telling shingles, with the columns of these.

    A shingle with a thousandth of all entries or
    more, of which there are a thousand at most, is dealt over many tasks.
    """
    hot = [row.shingle for row in telling.filter(F.col("rows") * 1000 >= total).select("shingle").collect()]
    is_hot = F.col("shingle").isin(hot)
    dealt = entries.withColumn("part", F.when(is_hot, F.pmod(F.xxhash64("class"), F.lit(_DEALT))).otherwise(0))
    copied = telling.drop("rows").withColumn("part", F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(_DEALT - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copied, ["shingle", "part"]).drop("part")


def _links(classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of classes that link, enough of them to connect every group."""
    entries = classes.select("class", "size", F.posexplode("prefix").alias("pos", "shingle"))
    total = classes.agg(F.coalesce(F.sum(F.size("prefix")), F.lit(0))).first()[0]
    telling = stored(_telling_shingles(entries), "telling")
    entries = stored(_with_telling(_likely_entries(classes, telling), telling, total), "entries")

    own = Window.partitionBy("class")
    entries = stored(entries.withColumn("weight", F.sum("alike").over(own)).withColumn(
        "place", F.row_number().over(own.orderBy(F.desc("owners"), "shingle"))), "entries")
    centre = entries.groupBy("shingle").agg(F.max(F.struct("weight", "class", "size", "pos")).alias("centre"),
                                            F.count(F.when(F.col("place") <= _CENTRES, 1)).alias("rows")).filter("rows > 0")
    asking = entries.filter(F.col("place") <= _CENTRES)
    near = share_join(asking.withColumn("own", F.struct("size", "pos")), stored(centre, "centres"),
                      "shingle", "rows", asking.count()) \
        .filter((F.col("class") != F.col("centre.class")) & _passes("own", "centre", percent))
    near = near.select(*_pair("class", "centre.class"))
    links = stored_alone(lambda: _verified(near, docs, classes, words, percent), "links")

    groups = connected_components(links).withColumnRenamed("node", "class")
    entries = entries.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class")) \
        .join(classes.select("class", "parity"), "class")
    x, y = entries.alias("x"), entries.alias("y")
    sizes = (F.col("x.size") + F.col("y.size")).cast("bigint")
    differ = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i]))
                  for i in range(_PARITY_BITS // 64)), F.lit(0))
    rest = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") < F.col("y.class"))
                  & (F.col("x.component") != F.col("y.component")) & _passes("x", "y", percent)
                  & (F.lit(100 + percent) * (sizes - differ) >= F.lit(2 * percent) * sizes))
    rest = rest.select(*_pair("x.class", "y.class"))
    return links.union(stored_alone(lambda: _verified(rest, docs, classes, words, percent), "links"))
