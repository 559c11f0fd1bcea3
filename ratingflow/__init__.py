"""ratingflow: business-review and weighted-graph analytics on Spark DataFrames.

Every query is a plain function from DataFrames to a lazy DataFrame built from
built-in Spark expressions, so Catalyst prunes columns, pushes filters into the
scan and plans partial aggregation; nothing collects rows to the driver.

Layout:
    sources/    readers for delimited text, Parquet tables and dropped feed files; text sinks
    functions/  column expressions (control-character trim, category lists, address parts)
    operators/  reusable table operators: filters, joins, aggregates, ranking, sketches
    plans/      the queries, grouped by subject (reviews, categories, users, graph, feeds, ...)
    streaming/  Structured Streaming versions of the feed and graph queries
    jobs        one function per query taking (spark, tables_dir) for scheduled runs
"""

__version__ = "0.1.0"
