"""DuckDB reference queries for :mod:`tidemill.plans.indexing`."""

COLLECTION_LISTING = """
SELECT passage_id, source, chunk_no, lang, text, len(embedding)::INT AS dimensions,
       CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) != 64 THEN 'wrong_size'
            WHEN len([x FOR x IN embedding IF isfinite(x)]) != 64 THEN 'not_finite' ELSE 'ok' END AS vector_state
FROM passages"""

LATEST_LOADS = """
SELECT passage_id, source, indexed_at, chunk_no, text FROM passages
QUALIFY source IS NULL OR (indexed_at = max(indexed_at) OVER (PARTITION BY source)
                           AND passage_id = max(passage_id) OVER (PARTITION BY source, indexed_at, chunk_no))"""
