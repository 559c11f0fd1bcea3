"""From raw documents to token ids: good texts, one of each group of near
copies, nothing that benchmarks ask, encoded.

``run(spark, tables_dir)`` applies the stages to the table ``documents``.  Each
stage takes (spark, docs, tables_dir); its result is written as Parquet into
the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.bpe import encode_texts
from ratingflow.llm.decontaminate import without_benchmark
from ratingflow.llm.jaccard import similar_groups
from ratingflow.llm.jobs import GOOD, tokenizer_file
from ratingflow.llm.quality import fit_discriminant, score_texts, with_statistics
from ratingflow.operators import broadcast_if_small
from ratingflow.session import stored, stored_alone
from ratingflow.sources import load_table


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose text scores as good; the score is learned from the
    labelled ones among them."""
    labels = load_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    statistics = with_statistics(docs.select("doc_id", "text"))  # before the join, so that no text is shuffled
    model = fit_discriminant(statistics.join(labels.filter("label is not null"), "doc_id"))
    score = unused_name(docs, "score")
    return score_texts(docs, model, score=score).filter(F.col(score) >= GOOD).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Groups are linked by a Jaccard similarity of 0.8 on five-word shingles.
    Every row counts by itself, also if it repeats an id or has none; a row
    without an id is kept only if no other of its group has one.
    """
    row = unused_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = stored_alone(lambda: similar_groups(rows, id=row, words=5, percent=80).select(F.col(row).alias("row"), "component_id")
                          .join(rows.select(F.col(row).alias("row"), "doc_id"), "row"), "groups")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")) \
        .select("first.row")
    spare = stored(groups.select("row").join(kept, "row", "left_anti"), "spare").withColumnRenamed("row", row)
    return rows.join(broadcast_if_small(spare), row, "left_anti").select(*docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    return without_benchmark(docs, load_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All columns with the token ids of the text as ``ids``."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("good quality", good_quality),
    ("one of each group", one_of_each_group),
    ("no benchmark text", no_benchmark_text),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
