"""Text scores by a word-pair language model with deleted interpolation.

The probability of a word after another one mixes three estimates: how often
the pair occurs among the pairs of the first word, how often the word occurs
at all, and an equal share for every known word and all unknown ones together.
The weights depend on how frequent the first word is.  They are learned by
expectation-maximisation on training texts, each with its own counts deleted
from the model, so that every training text is held out once.

Counts are exact sums over all training texts.  Texts are dealt out in blocks.
A block sends each of its distinct words and pairs once, to the task that sums
up their range, and gets the sums back in the same order.  So a frequent word
costs no more than a rare one, and no task holds the whole vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.words import mixed, word_hashes
from ratingflow.session import bucketed_table, stored

BLOCK_BYTES = 8 << 20
_END = np.uint64(0x2545F4914F6CDD1D)  # stands before the first word and after the last one
_BUCKETS, _STEPS = 20, 96  # context frequencies by powers of two; odds against the equal share by quarters of e


@dataclass
class _Block:
    """Tokens of a block's texts with their places among its distinct words and pairs."""

    words: np.ndarray
    pairs: np.ndarray
    word_at: np.ndarray
    pair_at: np.ndarray
    before_at: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> _Block:
        hashes, first = word_hashes(texts.combine_chunks())
        tokens = np.insert(hashes, first[1:], _END)
        first = first + np.arange(len(first))
        words, word_at = np.unique(tokens, return_inverse=True)
        before = np.concatenate(([_END], tokens[:-1]))  # a text follows the end of the one before
        pairs, pair_at = np.unique(mixed(before * np.uint64(3) + tokens), return_inverse=True)
        before_at = np.concatenate(([np.searchsorted(words, _END)], word_at[:-1]))
        doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        return cls(words, pairs, word_at, pair_at, before_at, doc, first)

    def own(self, at: np.ndarray) -> np.ndarray:
        """How often each token's word (or pair) occurs in the token's own text."""
        _, place, n = np.unique(self.doc * (int(at.max(initial=0)) + 1) + at, return_inverse=True, return_counts=True)
        return n[place]


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of equal width begins in sorted keys."""
    edges = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = pa.array(np.cumsum([0, *map(len, arrays)], dtype=np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays), kind))


def _totals(blocks: DataFrame, ranges: int) -> DataFrame:
    """For every block and range the counts of the block's words and pairs in all training texts."""
    def send(table: pa.Table) -> pa.Table:
        block = _Block.of(table.column("text"))
        learns = ~table.column("held_out").to_numpy()[block.doc]
        columns = []
        for keys, at, bits in ((block.words, block.word_at, 64), (block.pairs, block.pair_at, 32)):
            counts, cuts = np.bincount(at[learns], minlength=len(keys)), _cuts(keys, ranges)
            parts = [*zip(cuts[:-1], cuts[1:])]
            # within a range the last 32 bits tell pairs apart, all but one in some thousand
            sent = keys.view(np.int64) if bits == 64 else (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            columns += [_lists([sent[a:b] for a, b in parts], pa.int64() if bits == 64 else pa.int32()),
                        _lists([counts[a:b] for a, b in parts], pa.int32())]
        number = table.column("block")[0].as_py()
        return pa.table([pa.array([number] * ranges, pa.int64()), pa.array(range(ranges), pa.int32()), *columns],
                        ["block", "range", "words", "word_counts", "pairs", "pair_counts"])

    def add(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sums, tokens, known = [], 0, 0
        for kind in ("word", "pair"):
            keys = table.column(f"{kind}s").combine_chunks()
            values = keys.flatten().to_numpy()
            _, at = np.unique(values, return_inverse=True)
            counts = np.bincount(at, table.column(f"{kind}_counts").combine_chunks().flatten().to_numpy()).astype(np.int64)
            if kind == "word":
                tokens, known = int(counts.sum()), int((counts > 0).sum())
            lengths = np.diff(keys.offsets.to_numpy())
            sums.append(_lists(np.split(counts[at], np.cumsum(lengths)[:-1]), pa.int64()))
        rest = [0] * (table.num_rows - 1)  # the range's own numbers stand in one row
        return pa.table([table.column("block"), table.column("range"), *sums, pa.array([tokens, *rest], pa.int64()),
                         pa.array([known, *rest], pa.int64())],
                        ["block", "range", "words", "pairs", "tokens", "known"])

    sent = blocks.groupBy("block").applyInArrow(
        send, "block bigint, range int, words array<bigint>, word_counts array<int>, pairs array<int>, "
              "pair_counts array<int>")
    return sent.groupBy("range").applyInArrow(
        add, "block bigint, range int, words array<bigint>, pairs array<bigint>, tokens bigint, known bigint")


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("range").combine_chunks()
    return tuple(table.column(c).combine_chunks().flatten().to_numpy() for c in ("words", "pairs"))


def _odds(word: np.ndarray, tokens: np.ndarray | int, pair: np.ndarray, before: np.ndarray,
          known: int) -> tuple[np.ndarray, np.ndarray]:
    """Both estimates as multiples of the equal share."""
    return word / np.maximum(tokens, 1) * (known + 1), pair / np.maximum(before, 1) * (known + 1)


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(before + 1)).astype(np.int64), _BUCKETS - 1)


def learn_weights(cells: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Per bucket the weights of equal share, word and pair, by
    expectation-maximisation over counted cells of (bucket, word odds, pair odds)."""
    bucket, word, pair = cells // _STEPS ** 2, cells // _STEPS % _STEPS, cells % _STEPS
    value = np.concatenate(([0], np.exp((np.arange(1, _STEPS) - _STEPS // 3) / 4)))
    odds = np.stack([np.ones(len(cells)), value[word], value[pair]], axis=1)
    weights = np.tile([0.1, 0.6, 0.3], (_BUCKETS, 1))
    for _ in range(rounds):
        share = weights[bucket] * odds
        share *= (counts / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, k], _BUCKETS) for k in range(3)], axis=1)
        usual = (sums.sum(axis=0) + 1) / (sums.sum() + 3)
        weights = (sums + usual) / (sums.sum(axis=1, keepdims=True) + 1)
    return weights


def score_texts(df: DataFrame, held_out: str = "held_out", id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the texts that are not held out.

    Returns ``id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (single words, each
    count raised by a half) and ``score``.  A null text is empty and has its end
    only.  A null ``held_out`` counts as true.  Without training texts every
    word is as likely as any.
    """
    docs = df.select(df[id].alias("id"), F.coalesce(df[held_out], F.lit(True)).alias("held_out"), df[text].alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    blocks = bucketed_table(docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n))), "block", name="blocks")
    totals = stored(_totals(blocks, n), "totals")
    tokens, known = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    both = blocks.groupBy("block").cogroup(totals.select("block", "range", "words", "pairs").groupBy("block"))

    def deleted(texts: pa.Table, sums: pa.Table) -> pa.Table:
        block, (words, pairs) = _Block.of(texts.column("text")), _received(sums)
        learns = ~texts.column("held_out").to_numpy()[block.doc]
        own_words = block.own(block.word_at)
        own_before = np.concatenate((own_words[:1], own_words[:-1]))
        starts = block.first[:-1]
        own_before[starts] = 1  # each text begins after one end
        before = words[block.before_at] - own_before
        word, pair = _odds(words[block.word_at] - own_words, tokens - np.diff(block.first)[block.doc],
                           pairs[block.pair_at] - block.own(block.pair_at), before, known)
        steps = [np.where(x > 0, np.clip(np.rint(4 * np.log(np.maximum(x, 1e-300))) + _STEPS // 3, 1, _STEPS - 1), 0)
                 .astype(np.int64) for x in (word, pair)]
        cells = (_bucket(np.maximum(before, 0)) * _STEPS + steps[0]) * _STEPS + steps[1]
        found, counts = np.unique(cells[learns], return_counts=True)
        return pa.table({"cell": pa.array(found, pa.int64()), "n": pa.array(counts, pa.int64())})

    # at most _BUCKETS * _STEPS ** 2 rows
    rows = both.applyInArrow(deleted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(rows["cell"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))

    def score(texts: pa.Table, sums: pa.Table) -> pa.Table:
        block, (words, pairs) = _Block.of(texts.column("text")), _received(sums)
        count, before = words[block.word_at], words[block.before_at]
        word, pair = _odds(count, tokens, pairs[block.pair_at], before, known)
        w = weights[_bucket(before)]
        model = np.log10((w[:, 0] + w[:, 1] * word + w[:, 2] * pair) / (known + 1))
        base = np.log10((count + 0.5) / (tokens + 0.5 * (known + 1)))
        per_text = [np.add.reduceat(x, block.first[:-1]) for x in ((count > 0).astype(np.int64), base, model)]
        return pa.table([texts.column("id"), texts.column("held_out"), pa.array(np.diff(block.first)), per_text[0],
                         pa.array(np.full(len(texts), tokens)), per_text[1], per_text[2]],
                        ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = df.schema[id].dataType.simpleString()
    return both.applyInArrow(score, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                    "base_score double, score double").withColumnRenamed("id", id)
