import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from corpus_pipeline import one_of_each_group
from ratingflow.llm.batches import map_batches
from ratingflow.llm.bpe import BpeModel, decode_ids, encode_texts
from ratingflow.llm.decontaminate import benchmark_matches, without_benchmark
from ratingflow.llm.jaccard import _likely_entries, similar_groups
from ratingflow.llm.jobs import tokenizer_file
from ratingflow.llm.language_model import score_texts
from ratingflow.llm.quality import fit_discriminant, score_statistics, with_statistics
from ratingflow.llm.token_counts import TokenCounter, count_tokens, scored_pieces

BPE = tokenizer_file("word_bpe_49k.json")
ODD = [None, "", "  \n ", "one", "<|endoftext|>don't ΣΣ 12 é", "aaaaaaaaa", "word " * 30_000]


def _random_texts(n, letters, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 25))) for _ in range(n)]


def test_bpe_ids_equal_those_of_merging(spark):
    model, reference = BpeModel(open(BPE, encoding="utf-8").read()), Tokenizer.from_file(BPE)
    for text in [t for t in ODD if t is not None] + _random_texts(3000, "aabbeth inor'sll1\n.,!éÉßΣİ漢😀"):
        assert model.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id int, text string, decoded string")
    coded = encode_texts(df, BPE, decoded="decoded")
    for row in decode_ids(coded, BPE, text="again").collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded, row.again) == (ids, *[reference.decode(ids, skip_special_tokens=False)] * 2)
    assert encode_texts(df.limit(0), BPE).count() == 0


def test_token_counts_equal_a_unigram_tokenizer(spark):
    pieces = scored_pieces(tokenizer_file("piece_bpe_32k.model"))
    low = min(score for _, score in pieces)
    vocab = [("<unk>", low), *pieces, *((f"<0x{b:02X}>", low) for b in range(256))]
    reference, counter = Tokenizer(models.Unigram(vocab, unk_id=0, byte_fallback=True)), TokenCounter(pieces)
    for text in _random_texts(3000, "ab the\n  éß漢字😀\x01ing.,"):
        assert counter.count(text) == len(reference.encode("▁" + text.replace(" ", "▁")).ids)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "n_tokens int, text string")
    assert [r.n_tokens for r in count_tokens(df, tokenizer_file("piece_bpe_32k.model")).collect()][:2] == [0, 0]


def _near_copies():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 120]))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    return [*enumerate([*rows, *ODD, "A b", "a  B", "a b"])]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_groups_equal_comparing_all_pairs(spark, words, percent):
    rows = _near_copies()
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(len(w) - words + 1, min(len(w), 1)))}
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df, words=words, percent=percent).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_of_an_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(f"v{rng.randrange(5000)}" for _ in range(n))  # noise that stands for prose
    items = [(i, say(rng.randrange(15, 60))) for i in range(20)] + [(90, None), (91, "")]
    edited = items[3][1].split()
    edited[-1] = "changed"
    docs = [(0, say(300)), (1, f"{say(50)} {items[2][1].upper()} {say(50)}"), (2, f"{say(9)} {' '.join(edited)} {say(9)}"),
            (3, None), (4, ""), (5, items[5][1]), (6, " ".join(items[6][1].split()[:8]) + say(100))]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(df, benchmark).collect()}
    assert set(found) == {(1, 2), (2, 3), (5, 5)}
    assert found[1, 2].similarity == 1 and found[1, 2].start_word == 50
    assert sorted(r.doc_id for r in without_benchmark(df, benchmark).collect()) == [0, 3, 4, 6]
    assert without_benchmark(df, benchmark.limit(0)).count() == len(docs)


def test_quality_separates_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = with_statistics(docs).join(labels, "doc_id")
    model = fit_discriminant(rows.filter("doc_id % 3 > 0"))
    held_out = score_statistics(rows.filter("doc_id % 3 = 0"), model).collect()
    right = sum((r.score >= 0.7) == (r.label == 1) for r in held_out)
    assert right >= 0.95 * len(held_out)
    odd = spark.createDataFrame([(t, "x") for t in ODD], "text string, score string")
    scored = score_statistics(with_statistics(odd), fit_discriminant(rows.limit(0))).collect()
    assert [round(r.score, 6) for r in scored] == [0.5] * len(ODD)


def test_language_model_prefers_seen_pairs(spark):
    rows = [(i, i % 4 == 0, "the cat sat on the mat " * (1 + i % 3)) for i in range(40)]
    rows += [(100, True, "mat the on sat cat the"), (101, True, None), (102, None, "unknown"), (103, True, " ")]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id int, held_out boolean, text string")).collect()}
    assert len(got) == len(rows)
    assert got[0].n_tokens == got[100].n_tokens == 7 and got[0].score > got[100].score
    assert abs(got[0].base_score - got[100].base_score) < 1e-9
    assert got[0].score > got[0].base_score
    assert (got[101].n_tokens, got[103].n_tokens, got[102].n_known) == (1, 1, 1)
    assert all(r.score < 0 for r in got.values())


def test_one_of_each_group_counts_rows_and_not_ids(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue"))
    rows = [(1, one), (2, one + " more"), (2, two), (3, three), (3, three), (None, three), (None, "no id"),
            (None, "no id"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(r) for r in one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, one), (2, two), (3, three), (None, "no id"), (4, None), (5, "")], key=str)


def test_entries_without_a_partner_are_left_out_before_the_shuffle(spark):
    draw = random.Random(5)
    prefixes = [[draw.randrange(-1 << 63, 1 << 63) for _ in range(n % 7)] for n in range(3000)]
    classes = spark.createDataFrame([(n, n + 1, p) for n, p in enumerate(prefixes)], "class bigint, size int, prefix array<bigint>")
    telling = {p[-1] for p in prefixes[::10] if p}
    got = {tuple(r) for r in _likely_entries(classes, spark.createDataFrame([(s,) for s in telling], "shingle bigint")).collect()}
    every = {(n, n + 1, pos, s) for n, p in enumerate(prefixes) for pos, s in enumerate(p)}
    assert {e for e in every if e[3] in telling} <= got <= every
    assert len(got) < len(telling) + len(every) / 8


def test_batches_of_long_texts_are_small(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    found = [r.size for r in map_batches(texts, sizes, "size bigint").collect()]
    assert sum(found) >= 10_000_000 and max(found) < 3_000_000
