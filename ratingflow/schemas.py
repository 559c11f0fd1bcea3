"""Table schemas.  Text inputs carry no header; fields are positional."""

from pyspark.sql import types as T

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("categories_raw", T.StringType()),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

REVIEWER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])

EDGES = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

# One raw line of a dropped file, as the intake folder records it.
FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

BY_NAME = {
    "business": BUSINESS,
    "review": REVIEW,
    "reviewer": REVIEWER,
    "edges": EDGES,
    "review_feed": FEED,
    "business_feed": FEED,
}
