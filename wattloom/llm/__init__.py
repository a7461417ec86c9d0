"""Text preprocessing for LLM training: extraction, cleaning, deduplication and packing.

Operators take a DataFrame of documents with `doc_id` (long) and `text` columns, and ignore all
other columns regardless of name. Intermediate results are materialized under
`spark.checkpoint.dir`, so losing an executor only requires rerunning its active tasks. Nothing else
in the library depends on this package.
"""
