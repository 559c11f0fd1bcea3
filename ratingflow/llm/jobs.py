"""One function per training-data job: ``(spark, tables_dir)`` to its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import language_model
from ratingflow.llm.bpe import encode_texts
from ratingflow.llm.decontaminate import benchmark_matches
from ratingflow.llm.html_text import extract_text
from ratingflow.llm.jaccard import similar_groups
from ratingflow.llm.nearest import nearest_vectors, one_bit_index
from ratingflow.llm.quality import fit_discriminant, score_statistics, with_statistics
from ratingflow.llm.token_counts import count_tokens
from ratingflow.llm.vectors import near_duplicate_vectors
from ratingflow.llm.warc import read_packages, write_packages
from ratingflow.session import scratch_path, stored
from ratingflow.sources import load_table

# Score from which a text counts as good.
GOOD = 0.7


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(id: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id falls into that fold; never for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the
    text decoded from them, by which two runs or tokenizers can be compared."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs, tokenizer_file("word_bpe_49k.json"), decoded="decoded")
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: documents whose
    sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return similar_groups(load_table(spark, tables_dir, "documents"), words=3, percent=90)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents of
    three folds out of four; the fourth shows how good the scores are."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "text")
    statistics = stored(with_statistics(docs), "statistics")
    labels = load_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_discriminant(statistics.filter(~F.col("held_out")).join(labels, "doc_id"))
    return score_statistics(statistics, model).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, the place
    and the similarity."""
    return benchmark_matches(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document under a 32,000-piece vocabulary."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical vectors that every embedding belongs to."""
    return near_duplicate_vectors(load_table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return nearest_vectors(one_bit_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, without what stands around the article."""
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written into packaged WARC archives and read back from them."""
    folder = scratch_path(spark, "packages")
    write_packages(load_table(spark, tables_dir, "pages"), folder)
    return read_packages(spark, folder).select(
        F.expr("try_cast(page as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from
    four folds out of five."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", in_fold("doc_id", 5, 1).alias("held_out"), "text")
    return language_model.score_texts(docs)
