"""DuckDB SQL fragments shared by the result-stating SQL of several queries.

Next to most queries sits a SQL text that states what the query returns over
tables registered as views under their own names; tests run it in DuckDB and
compare it with the Spark result.
"""

# Trim of characters U+0000 to U+0020 at both ends.
def trim_control_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


# The text between the first five characters and the last one.
def list_rest_sql(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NULL THEN NULL WHEN length({expr}) >= 6 THEN substr({expr}, 6, length({expr}) - 6) ELSE '' END)"


# Category items of a 'List(a, b)' text as a list of trimmed names.
def category_items_sql(expr: str) -> str:
    rest = list_rest_sql(expr)
    stripped = f"regexp_replace({rest}, ',+$', '')"
    return (f"list_transform(CASE WHEN {rest} = '' THEN [''] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, ',') END, lambda x: {trim_control_sql('x')})")


# One business row per id: greatest address, then greatest categories, null lowest.
ONE_BUSINESS_SQL = """
SELECT business_id, full_address, categories_raw FROM business
QUALIFY row_number() OVER (PARTITION BY business_id
                           ORDER BY full_address DESC NULLS LAST,
                                    categories_raw DESC NULLS LAST) = 1
"""

# Distinct (business_id, category) of the one-row-per-id businesses.
BUSINESS_CATEGORY_SQL = f"""
SELECT DISTINCT business_id, unnest({category_items_sql('categories_raw')}) AS category
FROM ({ONE_BUSINESS_SQL}) ob
"""


# Fields of a raw feed line: one final carriage return removed, split at every
# '::', empty fields at the end dropped (an empty line gives one empty field).
_FEED_BODY = "regexp_replace(line, '\\r$', '')"
_FEED_PARTS = f"string_split({_FEED_BODY}, '::')"
_FEED_FIELDS = (f"(CASE WHEN {_FEED_BODY} = '' THEN [''] ELSE list_slice({_FEED_PARTS}, 1, "
                f"coalesce(list_max(list_transform({_FEED_PARTS}, lambda x, i: "
                f"CASE WHEN x <> '' THEN i ELSE 0 END)), 0)) END)")
DECIMAL_SQL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

REVIEW_FEED_CLASSIFIED_SQL = f"""
SELECT file_name, line_no, received_at, line, reason,
       f[1] AS review_id, f[2] AS user_id, f[3] AS business_id,
       CASE WHEN reason IS NULL THEN TRY_CAST({trim_control_sql('f[4]')} AS DOUBLE) END AS stars
FROM (SELECT *, CASE WHEN {trim_control_sql(_FEED_BODY)} = '' THEN 'blank'
                     WHEN f[1] = 'review_id' THEN 'header'
                     WHEN len(f) < 4 THEN 'short'
                     WHEN NOT regexp_matches({trim_control_sql('f[4]')}, '{DECIMAL_SQL_PATTERN}') THEN 'bad_stars'
                END AS reason
      FROM (SELECT *, {_FEED_FIELDS} AS f FROM review_feed))
"""

BUSINESS_FEED_CLASSIFIED_SQL = f"""
SELECT file_name, line_no, received_at, line, reason,
       f[1] AS business_id, f[2] AS full_address, f[3] AS categories_raw
FROM (SELECT *, CASE WHEN {trim_control_sql(_FEED_BODY)} = '' THEN 'blank'
                     WHEN f[1] = 'business_id' THEN 'header'
                     WHEN len(f) < 3 THEN 'short'
                END AS reason
      FROM (SELECT *, {_FEED_FIELDS} AS f FROM business_feed))
"""
