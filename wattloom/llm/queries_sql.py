"""DuckDB equivalents of the queries in `wattloom.llm.queries` that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
    SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
        count(*) OVER (PARTITION BY body) AS group_size, row_number() OVER ranked = 1 AS kept,
        sha256(body) AS text_sha256
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS n_chars,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
        FROM documents
    )
    WINDOW ranked AS (PARTITION BY body ORDER BY n_chars DESC, doc_id)
"""

_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )"""

BENCHMARK_OVERLAP = f"""
    WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    windows AS (
        SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS width,
            unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
        FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0
    ),
    passages AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
            unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
        FROM texts, (SELECT DISTINCT width FROM windows)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
        FROM (
            SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
            FROM passages JOIN windows USING (passage)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
        hits.doc_id IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""
