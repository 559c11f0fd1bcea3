"""When the rating level of a business changed: its days cut into periods of
steady rating, with a penalty for each period so that noise makes none."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.text import file_date_from_path
from ratingflow.plans.feeds import REVIEW_COLUMNS, load_review_feed

TIE = 1e-6  # totals this close count as equal


def steady_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where each period starts, for days with ``n`` ratings, their sum and the sum
    of their squares.

    The best cut of the first i days ends in a period that starts at some day j
    and follows the best cut of the days before j.  A start that is already
    worse than the best cut by more than a new period would cost can never win
    again and is dropped.  Of equal cuts the one with the earliest last start wins.
    """
    n, total, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (n, total, squares))
    best, start_of, starts = np.zeros(len(n)), np.zeros(len(n), np.int64), np.zeros(0, np.int64)
    for i in range(1, len(n)):
        starts = np.append(starts, i - 1)
        spread = squares[i] - squares[starts] - (total[i] - total[starts]) ** 2 / (n[i] - n[starts])
        cost = best[starts] + spread + penalty
        best[i] = cost.min()
        start_of[i] = starts[np.argmax(cost <= best[i] + TIE)]
        starts = starts[cost - penalty <= best[i] + 2 * TIE]
    cuts, i = [], len(n) - 1
    while i:
        i = int(start_of[i])
        cuts.append(i)
    return cuts[::-1]


def business_rating_changes(feed: DataFrame, penalty: float = 10.0) -> DataFrame:
    """``business_id, period, first_day, last_day, reviews, avg_stars`` for the
    periods with the least squared differences from their means plus ``penalty``
    for each period.

    A review's day is the date in its file's path; lines equal in day, ids and
    stars count once.  Reviews are summed up per business and day first, so a
    business is at most one entry per day, however many reviews it has.
    """
    lines = load_review_feed(feed).withColumn("day", file_date_from_path("file_name")).select("day", *REVIEW_COLUMNS).distinct()
    days = lines.groupBy("business_id", "day").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("stars").alias("s"), F.sum(F.col("stars") * F.col("stars")).alias("q"))
    whole = days.groupBy("business_id").agg(F.sort_array(F.collect_list(F.struct("day", "n", "s", "q"))).alias("days"))

    def cut(batches):
        for batch in batches:
            out = []
            for business, days in zip(batch.column(0).to_pylist(), batch.column(1)):
                days = days.values
                n, s, q = (days.field(c).to_numpy() for c in ("n", "s", "q"))
                starts = [*steady_periods(n, s, q, penalty), len(n)]
                out += [{"business_id": business, "period": p + 1, "first_day": days[a]["day"].as_py(), "last_day": days[b - 1]["day"].as_py(),
                         "reviews": int(n[a:b].sum()), "avg_stars": float(s[a:b].sum() / n[a:b].sum())}
                        for p, (a, b) in enumerate(zip(starts[:-1], starts[1:]))]
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("business_id", pa.string()), ("period", pa.int32()), ("first_day", pa.date32()), ("last_day", pa.date32()),
                        ("reviews", pa.int64()), ("avg_stars", pa.float64())])
    return whole.mapInArrow(cut, "business_id string, period int, first_day date, last_day date, reviews bigint, avg_stars double")
