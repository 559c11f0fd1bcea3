"""One function per query, taking ``(spark, tables_dir)``.

``tables_dir`` holds the tables as ``<name>.parquet``.  Each function loads
only the tables its query reads, runs the query with its default parameters
over the whole tables and returns the lazy result; nothing is collected.
Streaming and ingest queries also write their outputs below the session's
shared folder (``spark.checkpoint.dir``) and return the final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.plans import (
    categories,
    core_numbers,
    directory,
    duplicates,
    factors,
    feeds,
    graph,
    models,
    monthly_categories,
    quality,
    rating_changes,
    reach,
    reviews,
    spanning_forest,
    strong_components,
    text_forms,
    users,
)
from ratingflow.session import scratch_path
from ratingflow.streaming import bursts, feed_streams as streams, new_businesses
from ratingflow.sources import load_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


# --- the original jobs -----------------------------------------------------------

def categories_in_area(spark, tables_dir):
    return reviews.categories_in_area(_t(spark, tables_dir, "business"))


def top_rated(spark, tables_dir):
    return reviews.top_rated(_t(spark, tables_dir, "review"))


def top_rated_details(spark, tables_dir):
    return reviews.top_rated_details(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def area_reviews(spark, tables_dir):
    return reviews.area_reviews(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def area_reviews_distinct(spark, tables_dir):
    return reviews.area_reviews_distinct(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def top_distinct_rated_details(spark, tables_dir):
    return reviews.top_distinct_rated_details(_t(spark, tables_dir, "business"),
                                              _t(spark, tables_dir, "review"))


def weighted_in_degree(spark, tables_dir):
    return graph.weighted_in_degree(_t(spark, tables_dir, "edges"))


# --- business and review building blocks -------------------------------------------

def business_one_per_id(spark, tables_dir):
    return reviews.business_one_per_id(_t(spark, tables_dir, "business"))


def businesses_with_address_text(spark, tables_dir):
    return reviews.businesses_with_address_text(_t(spark, tables_dir, "business"))


def businesses_matching_address_pattern(spark, tables_dir):
    return reviews.businesses_matching_address_pattern(_t(spark, tables_dir, "business"))


def business_category_items(spark, tables_dir):
    return reviews.business_category_items(_t(spark, tables_dir, "business"))


def business_detail_text(spark, tables_dir):
    return reviews.business_detail_text(_t(spark, tables_dir, "business"))


def business_rating_stats(spark, tables_dir):
    return reviews.business_rating_stats(_t(spark, tables_dir, "review"))


def business_distinct_mean(spark, tables_dir):
    return reviews.business_distinct_mean(_t(spark, tables_dir, "review"))


def businesses_ranked_by_mean(spark, tables_dir):
    return reviews.businesses_ranked_by_mean(_t(spark, tables_dir, "review"))


def reviewed_business_ids(spark, tables_dir):
    return reviews.reviewed_business_ids(_t(spark, tables_dir, "review"))


def distinct_reviews(spark, tables_dir):
    return reviews.distinct_reviews(_t(spark, tables_dir, "review"))


def trimmed_review_keys(spark, tables_dir):
    return reviews.trimmed_review_keys(_t(spark, tables_dir, "review"))


def star_histogram_per_business(spark, tables_dir):
    return reviews.star_histogram_per_business(_t(spark, tables_dir, "review"))


def distinct_reviewers_per_business(spark, tables_dir):
    return reviews.distinct_reviewers_per_business(_t(spark, tables_dir, "review"))


def review_business_pairs(spark, tables_dir):
    return reviews.review_business_pairs(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def reviews_with_business_details(spark, tables_dir):
    return reviews.reviews_with_business_details(_t(spark, tables_dir, "business"),
                                                 _t(spark, tables_dir, "review"))


def reviews_without_business(spark, tables_dir):
    return reviews.reviews_without_business(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def businesses_without_reviews(spark, tables_dir):
    return reviews.businesses_without_reviews(_t(spark, tables_dir, "business"),
                                              _t(spark, tables_dir, "review"))


def area_top_rated(spark, tables_dir):
    return reviews.area_top_rated(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def approx_distinct_reviewers_per_business(spark, tables_dir):
    return reviews.approx_distinct_reviewers_per_business(_t(spark, tables_dir, "review"))


def approx_review_count_quantiles(spark, tables_dir):
    return reviews.approx_review_count_quantiles(_t(spark, tables_dir, "review"))


# --- categories, states, reviewers, quality --------------------------------------------

def category_rating_stats(spark, tables_dir):
    return categories.category_rating_stats(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def top_rated_per_category(spark, tables_dir):
    return categories.top_rated_per_category(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def category_cooccurrence(spark, tables_dir):
    return categories.category_cooccurrence(_t(spark, tables_dir, "business"))


def area_category_counts(spark, tables_dir):
    return categories.area_category_counts(_t(spark, tables_dir, "business"))


def user_category_affinity(spark, tables_dir):
    return categories.user_category_affinity(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def approx_star_quantiles_per_category(spark, tables_dir):
    return categories.approx_star_quantiles_per_category(_t(spark, tables_dir, "business"),
                                                         _t(spark, tables_dir, "review"))


def state_rating_stats(spark, tables_dir):
    return categories.state_rating_stats(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def user_review_stats(spark, tables_dir):
    return users.user_review_stats(_t(spark, tables_dir, "review"))


def top_reviewers(spark, tables_dir):
    return users.top_reviewers(_t(spark, tables_dir, "review"), _t(spark, tables_dir, "reviewer"))


def reviewer_one_per_id(spark, tables_dir):
    return users.reviewer_one_per_id(_t(spark, tables_dir, "reviewer"))


def reviewer_url_mismatch(spark, tables_dir):
    return users.reviewer_url_mismatch(_t(spark, tables_dir, "reviewer"))


def area_reviews_with_names(spark, tables_dir):
    return users.area_reviews_with_names(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"),
                                         _t(spark, tables_dir, "reviewer"))


def user_rating_deviation(spark, tables_dir):
    return users.user_rating_deviation(_t(spark, tables_dir, "review"))


def business_coreview_pairs(spark, tables_dir):
    return users.business_coreview_pairs(_t(spark, tables_dir, "review"))


def conflicting_business_rows(spark, tables_dir):
    return quality.conflicting_business_rows(_t(spark, tables_dir, "business"))


def repeated_review_ids(spark, tables_dir):
    return quality.repeated_review_ids(_t(spark, tables_dir, "review"))


def reviews_without_reviewer(spark, tables_dir):
    return quality.reviews_without_reviewer(_t(spark, tables_dir, "review"), _t(spark, tables_dir, "reviewer"))


def malformed_category_lists(spark, tables_dir):
    return quality.malformed_category_lists(_t(spark, tables_dir, "business"))


# --- graph -------------------------------------------------------------------------

def weighted_out_degree(spark, tables_dir):
    return graph.weighted_out_degree(_t(spark, tables_dir, "edges"))


def node_degree_summary(spark, tables_dir):
    return graph.node_degree_summary(_t(spark, tables_dir, "edges"))


def top_nodes_by_in_weight(spark, tables_dir):
    return graph.top_nodes_by_in_weight(_t(spark, tables_dir, "edges"))


def edge_pair_weights(spark, tables_dir):
    return graph.edge_pair_weights(_t(spark, tables_dir, "edges"))


def reciprocal_edge_pairs(spark, tables_dir):
    return graph.reciprocal_edge_pairs(_t(spark, tables_dir, "edges"))


def node_triangle_counts(spark, tables_dir):
    return graph.node_triangle_counts(_t(spark, tables_dir, "edges"))


def weakly_connected_components(spark, tables_dir):
    return graph.weakly_connected_components(_t(spark, tables_dir, "edges"))


def strongly_connected_components(spark, tables_dir):
    return strong_components.strongly_connected_components(_t(spark, tables_dir, "edges"))


def minimum_spanning_forest(spark, tables_dir):
    return spanning_forest.minimum_spanning_forest(_t(spark, tables_dir, "edges"))


def node_core_numbers(spark, tables_dir):
    return core_numbers.node_core_numbers(_t(spark, tables_dir, "edges"))


def nodes_within_steps(spark, tables_dir):
    return reach.nodes_within_steps(_t(spark, tables_dir, "edges"))


def hop_distance_from_node(spark, tables_dir):
    return graph.hop_distance_from_node(_t(spark, tables_dir, "edges"))


def weighted_pagerank(spark, tables_dir):
    return graph.weighted_pagerank(_t(spark, tables_dir, "edges"))


def shortest_weighted_paths(spark, tables_dir):
    return graph.shortest_weighted_paths(_t(spark, tables_dir, "edges"))


def label_propagation_communities(spark, tables_dir):
    return graph.label_propagation_communities(_t(spark, tables_dir, "edges"))


# --- feeds ---------------------------------------------------------------------------

def load_review_feed(spark, tables_dir):
    return feeds.load_review_feed(_t(spark, tables_dir, "review_feed"))


def review_feed_rejects(spark, tables_dir):
    return feeds.review_feed_rejects(_t(spark, tables_dir, "review_feed"))


def load_business_feed(spark, tables_dir):
    return feeds.load_business_feed(_t(spark, tables_dir, "business_feed"))


def business_feed_rejects(spark, tables_dir):
    return feeds.business_feed_rejects(_t(spark, tables_dir, "business_feed"))


def redelivered_feed_files(spark, tables_dir):
    return feeds.redelivered_feed_files(_t(spark, tables_dir, "review_feed"))


def upsert_business(spark, tables_dir):
    return feeds.upsert_business(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "business_feed"))


def upsert_reviews(spark, tables_dir):
    return feeds.upsert_reviews(_t(spark, tables_dir, "review"), _t(spark, tables_dir, "review_feed"))


def accept_whole_review_files(spark, tables_dir):
    return feeds.accept_whole_review_files(_t(spark, tables_dir, "review_feed"))


def business_change_history(spark, tables_dir):
    return feeds.business_change_history(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "business_feed"))


def relink_orphan_reviews(spark, tables_dir):
    return feeds.relink_orphan_reviews(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "business_feed"),
                                       _t(spark, tables_dir, "review"))


def refresh_business_directory(spark, tables_dir):
    """Take the whole feeds into a fresh release below the shared folder."""
    return directory.refresh_directory(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"),
                                       _t(spark, tables_dir, "business_feed"), _t(spark, tables_dir, "review_feed"),
                                       scratch_path(spark, "directory"))


def feed_file_summary(spark, tables_dir):
    return feeds.feed_file_summary(_t(spark, tables_dir, "review_feed"))


def restartable_review_ingest(spark, tables_dir, batch_days: int = 30):
    """Ingest the whole feed into a fresh table below the shared folder."""
    return feeds.ingest_review_files(_t(spark, tables_dir, "review_feed"),
                                     scratch_path(spark, "review-ingest"), batch_days=batch_days)


# --- text forms -------------------------------------------------------------------------

def top_rated_kv_lines(spark, tables_dir):
    return text_forms.top_rated_kv_lines(_t(spark, tables_dir, "review"))


def top_distinct_rated_tuple_lines(spark, tables_dir):
    return text_forms.top_distinct_rated_tuple_lines(_t(spark, tables_dir, "business"),
                                                     _t(spark, tables_dir, "review"))


def in_weight_tuple_lines(spark, tables_dir):
    return text_forms.in_weight_tuple_lines(_t(spark, tables_dir, "edges"))


# --- models ------------------------------------------------------------------------------

def rating_baseline_predictions(spark, tables_dir):
    return models.rating_baseline_predictions(_t(spark, tables_dir, "review"))


def tune_rating_baseline(spark, tables_dir):
    return models.tune_rating_baseline(_t(spark, tables_dir, "review"))


def user_business_recommendations(spark, tables_dir):
    return models.user_business_recommendations(_t(spark, tables_dir, "review"))


def personal_recommendations(spark, tables_dir):
    return factors.personal_recommendations(_t(spark, tables_dir, "review"))


def high_rating_classifier(spark, tables_dir):
    return models.high_rating_classifier(_t(spark, tables_dir, "business"), _t(spark, tables_dir, "review"))


def business_rating_changes(spark, tables_dir):
    return rating_changes.business_rating_changes(_t(spark, tables_dir, "review_feed"))


def possible_duplicate_businesses(spark, tables_dir):
    return duplicates.possible_duplicate_businesses(_t(spark, tables_dir, "business"))


def monthly_category_report(spark, tables_dir):
    return monthly_categories.monthly_category_report(*[_t(spark, tables_dir, name)
                                                        for name in ("business", "business_feed", "review_feed")])


def business_category_clusters(spark, tables_dir):
    return models.business_category_clusters(_t(spark, tables_dir, "business"))


# --- streaming: each run processes everything available, then stops -------------------------

def _feed_stream(spark, tables_dir, name="review_feed"):
    return streams.read_parquet_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", streams.FEED_SCHEMA)


def _await(*queries):
    for q in queries:
        q.awaitTermination()


def streaming_feed_business_ratings(spark, tables_dir):
    base = scratch_path(spark, "stream-business-ratings")
    _await(streams.start_feed_business_ratings(_feed_stream(spark, tables_dir), f"{base}/out", f"{base}/ckpt"))
    return streams.read_feed_business_ratings(spark, f"{base}/out")


def streaming_area_review_feed(spark, tables_dir):
    base = scratch_path(spark, "stream-area-reviews")
    _await(streams.start_area_review_feed(_feed_stream(spark, tables_dir), _t(spark, tables_dir, "business"),
                                          f"{base}/out", f"{base}/ckpt"))
    return streams.read_area_review_feed(spark, f"{base}/out")


def streaming_review_dedup(spark, tables_dir):
    base = scratch_path(spark, "stream-review-dedup")
    _await(streams.start_review_dedup(_feed_stream(spark, tables_dir), f"{base}/out", f"{base}/ckpt"))
    return streams.read_review_dedup(spark, f"{base}/out")


def streaming_daily_feed_volume(spark, tables_dir):
    base = scratch_path(spark, "stream-daily-volume")
    _await(*streams.start_daily_feed_volume(_feed_stream(spark, tables_dir), f"{base}/out", f"{base}/ckpt"))
    return streams.read_daily_feed_volume(spark, f"{base}/out")


def streaming_in_weight(spark, tables_dir):
    base = scratch_path(spark, "stream-in-weight")
    edges = streams.read_parquet_stream(spark, f"{tables_dir.rstrip('/')}/edges.parquet", streams.EDGE_SCHEMA)
    _await(streams.start_in_weight(edges, f"{base}/out", f"{base}/ckpt"))
    return streams.read_in_weight(spark, f"{base}/out")


def streaming_top_rated(spark, tables_dir):
    base = scratch_path(spark, "stream-top-rated")
    _await(streams.start_top_rated(_feed_stream(spark, tables_dir), f"{base}/out", f"{base}/ckpt"))
    return streams.read_top_rated(spark, f"{base}/out")


def streaming_review_upsert(spark, tables_dir):
    base = scratch_path(spark, "stream-review-upsert")
    _await(streams.start_review_upsert(_feed_stream(spark, tables_dir), _t(spark, tables_dir, "review"),
                                       f"{base}/out", f"{base}/ckpt"))
    return streams.read_review_upsert(spark, f"{base}/out")


def streaming_new_business_reviews(spark, tables_dir, days: int = 90):
    """Both feeds to their end, then the reviews that still wait for a business."""
    base = scratch_path(spark, "stream-new-businesses")
    feeds_read = [_feed_stream(spark, tables_dir, name) for name in ("review_feed", "business_feed")]
    new_businesses.write_tick(spark, f"{base}/clock", dt.datetime(1970, 1, 2))
    ticks = streams.read_parquet_stream(spark, f"{base}/clock", new_businesses.CLOCK_SCHEMA)

    def run():
        _await(new_businesses.start_new_business_reviews(*feeds_read, ticks, _t(spark, tables_dir, "business"),
                                                         f"{base}/out", f"{base}/ckpt", days))

    run()
    last = _t(spark, tables_dir, "review_feed").select("received_at").union(
        _t(spark, tables_dir, "business_feed").select("received_at")).agg(F.max("received_at")).first()[0]
    if last:
        new_businesses.write_tick(spark, f"{base}/clock", last + dt.timedelta(days=days + 1))
        run()
    return new_businesses.read_new_business_reviews(spark, f"{base}/out")


def streaming_review_bursts(spark, tables_dir):
    base = scratch_path(spark, "stream-bursts")
    _await(bursts.start_review_bursts(_feed_stream(spark, tables_dir), f"{base}/out", f"{base}/ckpt"))
    return bursts.read_review_bursts(spark, f"{base}/out")
