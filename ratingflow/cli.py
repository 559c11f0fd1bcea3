"""Command-line entry points: read inputs, run one query, write its output.

Run with ``spark-submit -m``-style invocation, e.g.::

    spark-submit ratingflow/cli.py top-rated --review reviews.csv --out out/top --k 10
    python -m ratingflow categories-in-area --business business.parquet --out out/cats

Inputs ending in ``.parquet`` are read as Parquet, anything else as the
original ``::``-separated text (tab-separated for edges).  Every output goes
into a new folder; an existing folder is an error.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ratingflow.functions.text import detail_text, double_text
from ratingflow.plans import directory, feeds, reviews, text_forms
from ratingflow.session import build_session
from ratingflow.sources import read_input, write_key_value, write_lines, write_tuples
from ratingflow.sources.feeds import read_feed_files


def _feed(spark: SparkSession, path: str):
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_feed_files(spark, path)


def run_categories_in_area(spark, business, out, area="Palo Alto"):
    """One bare category per line, sorted."""
    cats = reviews.categories_in_area(read_input(spark, business, "business"), area)
    write_lines(cats, out, "category")


def run_top_rated(spark, review, out, k=10):
    """``business_id<TAB>mean`` lines, best first."""
    text_forms.top_rated_kv_lines(read_input(spark, review, "review"), k).write.text(out)


def run_top_rated_details(spark, business, review, out, k=10):
    """``business_id<TAB>address categories`` lines in rank order."""
    rows = reviews.top_rated_details(read_input(spark, business, "business"),
                                     read_input(spark, review, "review"), k)
    write_key_value(rows, out, "business_id", [detail_text("full_address", "categories_raw")])


def run_area_reviews(spark, business, review, out, area="Stanford"):
    """``user_id<TAB>stars`` lines."""
    rows = reviews.area_reviews(read_input(spark, business, "business"), read_input(spark, review, "review"), area)
    write_key_value(rows, out, "user_id", [double_text("stars")])


def run_area_reviews_distinct(spark, business, review, out, pattern=reviews.STANFORD_PATTERN):
    """``user_id,stars`` lines in business id order."""
    rows = reviews.area_reviews_distinct(read_input(spark, business, "business"),
                                         read_input(spark, review, "review"), pattern)
    write_tuples(rows, out, ["user_id", double_text("stars")], parens=False)


def run_top_distinct_rated_details(spark, business, review, out, k=10):
    """``(business_id,full_address ,categories_raw,avg_stars)`` lines in id order."""
    text_forms.top_distinct_rated_tuple_lines(read_input(spark, business, "business"),
                                              read_input(spark, review, "review"), k).write.text(out)


def run_weighted_in_degree(spark, edges, out):
    """``(node,in_weight)`` lines in node order."""
    text_forms.in_weight_tuple_lines(read_input(spark, edges, "edges")).write.text(out)


def run_load_review_feed(spark, feed, staging, quarantine):
    """Append valid typed lines to a staging table and invalid ones, with their
    reason, to a quarantine table."""
    f = _feed(spark, feed)
    feeds.load_review_feed(f).write.mode("append").parquet(staging)
    feeds.review_feed_rejects(f).write.mode("append").parquet(quarantine)


def run_load_business_feed(spark, feed, staging, quarantine):
    f = _feed(spark, feed)
    feeds.load_business_feed(f).write.mode("append").parquet(staging)
    feeds.business_feed_rejects(f).write.mode("append").parquet(quarantine)


def run_read_review_files_strict(spark, files, out):
    """Typed rows of the given files, or a failed job and no output."""
    feeds.read_review_files_strict(_feed(spark, files)).write.parquet(out)


def run_accept_review_files(spark, feed, out, refused):
    """Typed rows of the files without an invalid line, and each refused file
    with its first invalid line and the reason."""
    f = _feed(spark, feed)
    feeds.refused_review_files(f).write.parquet(refused)
    feeds.accept_whole_review_files(f, spark.read.parquet(refused)).write.parquet(out)


def run_upsert_business(spark, business, feed, table, quarantine):
    """Publish the merged table and the feed's invalid lines, each as a new version."""
    f = _feed(spark, feed)
    feeds.publish_upsert(feeds.business_feed_rejects(f), quarantine)
    feeds.publish_upsert(feeds.upsert_business(read_input(spark, business, "business"), f), table)


def run_upsert_reviews(spark, review, feed, table, quarantine):
    """Publish the merged table and the feed's invalid lines, each as a new version."""
    f = _feed(spark, feed)
    feeds.publish_upsert(feeds.review_feed_rejects(f), quarantine)
    feeds.publish_upsert(feeds.upsert_reviews(read_input(spark, review, "review"), f), table)


def run_business_history(spark, business, feed, table, quarantine):
    """Publish every version of each business's details and the feed's invalid
    lines, each as a new version."""
    f = _feed(spark, feed)
    feeds.publish_upsert(feeds.business_feed_rejects(f), quarantine)
    feeds.publish_upsert(feeds.business_change_history(read_input(spark, business, "business"), f), table)


def run_refresh_directory(spark, business, review, business_feed, review_feed, root):
    """Take in new files of both feeds and publish tables and directory together."""
    directory.refresh_directory(read_input(spark, business, "business"), read_input(spark, review, "review"),
                                _feed(spark, business_feed), _feed(spark, review_feed), root)


def run_review_ingest(spark, feed, table, batch_days=1):
    feeds.ingest_review_files(_feed(spark, feed), table, batch_days)


COMMANDS = {
    "categories-in-area": (run_categories_in_area, ["business", "out"], {"area": str}),
    "top-rated": (run_top_rated, ["review", "out"], {"k": int}),
    "top-rated-details": (run_top_rated_details, ["business", "review", "out"], {"k": int}),
    "area-reviews": (run_area_reviews, ["business", "review", "out"], {"area": str}),
    "area-reviews-distinct": (run_area_reviews_distinct, ["business", "review", "out"], {"pattern": str}),
    "top-distinct-rated-details": (run_top_distinct_rated_details, ["business", "review", "out"], {"k": int}),
    "weighted-in-degree": (run_weighted_in_degree, ["edges", "out"], {}),
    "load-review-feed": (run_load_review_feed, ["feed", "staging", "quarantine"], {}),
    "load-business-feed": (run_load_business_feed, ["feed", "staging", "quarantine"], {}),
    "read-review-files-strict": (run_read_review_files_strict, ["files", "out"], {}),
    "accept-review-files": (run_accept_review_files, ["feed", "out", "refused"], {}),
    "upsert-business": (run_upsert_business, ["business", "feed", "table", "quarantine"], {}),
    "upsert-reviews": (run_upsert_reviews, ["review", "feed", "table", "quarantine"], {}),
    "business-history": (run_business_history, ["business", "feed", "table", "quarantine"], {}),
    "refresh-directory": (run_refresh_directory, ["business", "review", "business_feed", "review_feed", "root"], {}),
    "review-ingest": (run_review_ingest, ["feed", "table"], {"batch_days": int}),
}


def parse_command(argv=None):
    """The entry point and keyword arguments named by a command line."""
    parser = argparse.ArgumentParser(prog="ratingflow")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, (_, required, optional) in COMMANDS.items():
        p = sub.add_parser(name)
        for arg in required:
            p.add_argument(f"--{arg.replace('_', '-')}", required=True)
        for arg, kind in optional.items():
            p.add_argument(f"--{arg.replace('_', '-')}", type=kind)
    args = vars(parser.parse_args(argv))
    fn = COMMANDS[args.pop("command")][0]
    return fn, {k: v for k, v in args.items() if v is not None}


def main(argv=None) -> None:
    fn, kwargs = parse_command(argv)
    spark = build_session("ratingflow")
    try:
        fn(spark, **kwargs)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
