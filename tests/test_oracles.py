"""Every exact query agrees with its DuckDB SQL on sf0.01 and on the odd tables."""

import os

import pytest

from ratingflow.plans import categories, feeds, graph, models, monthly_categories, quality, reviews, text_forms, users
from ratingflow.sources import load_table
from tests.compare import assert_same_rows, duck

B, R, U, E, RF, BF = "business", "review", "reviewer", "edges", "review_feed", "business_feed"

CASES = [
    ("categories_in_area", reviews.categories_in_area, [B], reviews.CATEGORIES_IN_AREA_SQL, True),
    ("top_rated", reviews.top_rated, [R], reviews.TOP_RATED_SQL, True),
    ("top_rated_details", reviews.top_rated_details, [B, R], reviews.TOP_RATED_DETAILS_SQL, True),
    ("area_reviews", reviews.area_reviews, [B, R], reviews.AREA_REVIEWS_SQL, False),
    ("area_reviews_distinct", reviews.area_reviews_distinct, [B, R], reviews.AREA_REVIEWS_DISTINCT_SQL, False),
    ("top_distinct_rated_details", reviews.top_distinct_rated_details, [B, R],
     reviews.TOP_DISTINCT_RATED_DETAILS_SQL, True),
    ("weighted_in_degree", graph.weighted_in_degree, [E], graph.WEIGHTED_IN_DEGREE_SQL, True),
    ("business_one_per_id", reviews.business_one_per_id, [B], reviews.BUSINESS_ONE_PER_ID_SQL, False),
    ("businesses_with_address_text", reviews.businesses_with_address_text, [B],
     reviews.BUSINESSES_WITH_ADDRESS_TEXT_SQL, False),
    ("businesses_matching_address_pattern", reviews.businesses_matching_address_pattern, [B],
     reviews.BUSINESSES_MATCHING_ADDRESS_PATTERN_SQL, False),
    ("business_category_items", reviews.business_category_items, [B], reviews.BUSINESS_CATEGORY_ITEMS_SQL, False),
    ("business_detail_text", reviews.business_detail_text, [B], reviews.BUSINESS_DETAIL_TEXT_SQL, False),
    ("business_rating_stats", reviews.business_rating_stats, [R], reviews.BUSINESS_RATING_STATS_SQL, False),
    ("business_distinct_mean", reviews.business_distinct_mean, [R], reviews.BUSINESS_DISTINCT_MEAN_SQL, False),
    ("businesses_ranked_by_mean", reviews.businesses_ranked_by_mean, [R],
     reviews.BUSINESSES_RANKED_BY_MEAN_SQL, False),
    ("reviewed_business_ids", reviews.reviewed_business_ids, [R], reviews.REVIEWED_BUSINESS_IDS_SQL, False),
    ("distinct_reviews", reviews.distinct_reviews, [R], reviews.DISTINCT_REVIEWS_SQL, False),
    ("trimmed_review_keys", reviews.trimmed_review_keys, [R], reviews.TRIMMED_REVIEW_KEYS_SQL, False),
    ("star_histogram_per_business", reviews.star_histogram_per_business, [R],
     reviews.STAR_HISTOGRAM_PER_BUSINESS_SQL, False),
    ("distinct_reviewers_per_business", reviews.distinct_reviewers_per_business, [R],
     reviews.DISTINCT_REVIEWERS_PER_BUSINESS_SQL, False),
    ("review_business_pairs", reviews.review_business_pairs, [B, R], reviews.REVIEW_BUSINESS_PAIRS_SQL, False),
    ("reviews_with_business_details", reviews.reviews_with_business_details, [B, R],
     reviews.REVIEWS_WITH_BUSINESS_DETAILS_SQL, False),
    ("reviews_without_business", reviews.reviews_without_business, [B, R],
     reviews.REVIEWS_WITHOUT_BUSINESS_SQL, False),
    ("businesses_without_reviews", reviews.businesses_without_reviews, [B, R],
     reviews.BUSINESSES_WITHOUT_REVIEWS_SQL, False),
    ("area_top_rated", reviews.area_top_rated, [B, R], reviews.AREA_TOP_RATED_SQL, True),
    ("category_rating_stats", categories.category_rating_stats, [B, R], categories.CATEGORY_RATING_STATS_SQL, False),
    ("top_rated_per_category", categories.top_rated_per_category, [B, R],
     categories.TOP_RATED_PER_CATEGORY_SQL, False),
    ("category_cooccurrence", categories.category_cooccurrence, [B], categories.CATEGORY_COOCCURRENCE_SQL, False),
    ("area_category_counts", categories.area_category_counts, [B], categories.AREA_CATEGORY_COUNTS_SQL, False),
    ("user_category_affinity", categories.user_category_affinity, [B, R],
     categories.USER_CATEGORY_AFFINITY_SQL, False),
    ("approx_star_quantiles_per_category", categories.approx_star_quantiles_per_category, [B, R],
     categories.APPROX_STAR_QUANTILES_PER_CATEGORY_SQL, False),
    ("state_rating_stats", categories.state_rating_stats, [B, R], categories.STATE_RATING_STATS_SQL, False),
    ("user_review_stats", users.user_review_stats, [R], users.USER_REVIEW_STATS_SQL, False),
    ("top_reviewers", users.top_reviewers, [R, U], users.TOP_REVIEWERS_SQL, True),
    ("reviewer_one_per_id", users.reviewer_one_per_id, [U], users.REVIEWER_ONE_PER_ID_SQL, False),
    ("reviewer_url_mismatch", users.reviewer_url_mismatch, [U], users.REVIEWER_URL_MISMATCH_SQL, False),
    ("area_reviews_with_names", users.area_reviews_with_names, [B, R, U], users.AREA_REVIEWS_WITH_NAMES_SQL, False),
    ("user_rating_deviation", users.user_rating_deviation, [R], users.USER_RATING_DEVIATION_SQL, False),
    ("business_coreview_pairs", users.business_coreview_pairs, [R], users.BUSINESS_COREVIEW_PAIRS_SQL, False),
    ("conflicting_business_rows", quality.conflicting_business_rows, [B], quality.CONFLICTING_BUSINESS_ROWS_SQL, False),
    ("repeated_review_ids", quality.repeated_review_ids, [R], quality.REPEATED_REVIEW_IDS_SQL, False),
    ("malformed_category_lists", quality.malformed_category_lists, [B], quality.MALFORMED_CATEGORY_LISTS_SQL, False),
    ("weighted_out_degree", graph.weighted_out_degree, [E], graph.WEIGHTED_OUT_DEGREE_SQL, False),
    ("node_degree_summary", graph.node_degree_summary, [E], graph.NODE_DEGREE_SUMMARY_SQL, False),
    ("top_nodes_by_in_weight", graph.top_nodes_by_in_weight, [E], graph.TOP_NODES_BY_IN_WEIGHT_SQL, True),
    ("edge_pair_weights", graph.edge_pair_weights, [E], graph.EDGE_PAIR_WEIGHTS_SQL, False),
    ("reciprocal_edge_pairs", graph.reciprocal_edge_pairs, [E], graph.RECIPROCAL_EDGE_PAIRS_SQL, False),
    ("node_triangle_counts", graph.node_triangle_counts, [E], graph.NODE_TRIANGLE_COUNTS_SQL, False),
    ("load_review_feed", feeds.load_review_feed, [RF], feeds.LOAD_REVIEW_FEED_SQL, False),
    ("review_feed_rejects", feeds.review_feed_rejects, [RF], feeds.REVIEW_FEED_REJECTS_SQL, False),
    ("load_business_feed", feeds.load_business_feed, [BF], feeds.LOAD_BUSINESS_FEED_SQL, False),
    ("business_feed_rejects", feeds.business_feed_rejects, [BF], feeds.BUSINESS_FEED_REJECTS_SQL, False),
    ("redelivered_feed_files", feeds.redelivered_feed_files, [RF], feeds.REDELIVERED_FEED_FILES_SQL, False),
    ("reviews_without_reviewer", quality.reviews_without_reviewer, [R, U], quality.REVIEWS_WITHOUT_REVIEWER_SQL,
     False),
    ("upsert_business", feeds.upsert_business, [B, BF], feeds.UPSERT_BUSINESS_SQL, False),
    ("upsert_reviews", feeds.upsert_reviews, [R, RF], feeds.UPSERT_REVIEWS_SQL, False),
    ("feed_file_summary", feeds.feed_file_summary, [RF], feeds.FEED_FILE_SUMMARY_SQL, False),
    ("top_rated_kv_lines", text_forms.top_rated_kv_lines, [R], text_forms.TOP_RATED_KV_LINES_SQL, True),
    ("top_distinct_rated_tuple_lines", text_forms.top_distinct_rated_tuple_lines, [B, R],
     text_forms.TOP_DISTINCT_RATED_TUPLE_LINES_SQL, False),
    ("in_weight_tuple_lines", text_forms.in_weight_tuple_lines, [E], text_forms.IN_WEIGHT_TUPLE_LINES_SQL, True),
    ("rating_baseline_predictions", models.rating_baseline_predictions, [R],
     models.RATING_BASELINE_PREDICTIONS_SQL, False),
    ("tune_rating_baseline", models.tune_rating_baseline, [R], models.TUNE_RATING_BASELINE_SQL, False),
    ("accept_whole_review_files", feeds.accept_whole_review_files, [RF], feeds.ACCEPT_WHOLE_REVIEW_FILES_SQL, False),
    ("business_change_history", feeds.business_change_history, [B, BF], feeds.BUSINESS_CHANGE_HISTORY_SQL, False),
    ("monthly_category_report", monthly_categories.monthly_category_report, [B, BF, RF],
     monthly_categories.MONTHLY_CATEGORY_REPORT_SQL, False),
    ("relink_orphan_reviews", feeds.relink_orphan_reviews, [B, BF, R], feeds.RELINK_ORPHAN_REVIEWS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,tables,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, fn, tables, sql, ordered):
    tables_dir = os.path.join(data_root, scale)
    frames = [load_table(spark, tables_dir, t) for t in tables]
    assert_same_rows(fn(*frames), duck(tables_dir), sql, ordered)


SPLIT_CASES = [
    ("reviews_with_business_details", reviews.reviews_with_business_details, [B, R],
     reviews.REVIEWS_WITH_BUSINESS_DETAILS_SQL),
    ("area_reviews_with_names", users.area_reviews_with_names, [B, R, U], users.AREA_REVIEWS_WITH_NAMES_SQL),
    ("user_rating_deviation", users.user_rating_deviation, [R], users.USER_RATING_DEVIATION_SQL),
    ("user_category_affinity", categories.user_category_affinity, [B, R], categories.USER_CATEGORY_AFFINITY_SQL),
    ("rating_baseline_predictions", models.rating_baseline_predictions, [R], models.RATING_BASELINE_PREDICTIONS_SQL),
    ("node_triangle_counts", graph.node_triangle_counts, [E], graph.NODE_TRIANGLE_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,tables,sql", SPLIT_CASES, ids=[c[0] for c in SPLIT_CASES])
def test_hot_keys_split_gives_same_rows(spark, data_root, scale, name, fn, tables, sql):
    tables_dir = os.path.join(data_root, scale)
    frames = [load_table(spark, tables_dir, t) for t in tables]
    df = fn(*frames, hot_rows=20)
    assert "_salt" in df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(df, duck(tables_dir), sql)
