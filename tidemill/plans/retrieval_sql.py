"""DuckDB SQL for the results of :mod:`tidemill.plans.retrieval`. Uses brute-force search, for validation only."""

_IS_VALID_EMBEDDING = (
    "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
)
_RANK = "(row_number() OVER (PARTITION BY question_id ORDER BY distance, passage_id))::INT AS hit_rank"

_HITS = f"""WITH asked AS (SELECT DISTINCT ON (question_id) * FROM questions),
distances AS (
    SELECT question_id, passage_id, q.lang AS wanted, p.lang AS offered,
           list_sum([(pair[1]::DOUBLE - pair[2]) ** 2 FOR pair IN list_zip(q.embedding, p.embedding)]) AS distance
    FROM (FROM asked WHERE {_IS_VALID_EMBEDDING}) q, (FROM passages WHERE {_IS_VALID_EMBEDDING} AND text IS NOT NULL) p),
hits AS (SELECT question_id, {_RANK}, passage_id, distance FROM distances QUALIFY hit_rank <= 4),
contexts AS (
    SELECT question_id, question,
           coalesce(list(passage_id ORDER BY hit_rank) FILTER (passage_id IS NOT NULL), []) AS passage_ids,
           coalesce(string_agg(text, chr(10) ORDER BY hit_rank), '') AS context
    FROM asked LEFT JOIN hits USING (question_id) LEFT JOIN passages USING (passage_id) GROUP BY 1, 2)"""

NEAREST_PASSAGES = f"{_HITS} SELECT * FROM hits"

NEAREST_PASSAGES_WITH_TEXT = (
    f"{_HITS} SELECT hits.*, source, text FROM hits JOIN passages USING (passage_id)"
)

NEAREST_IN_LANGUAGE = f"""{_HITS}
SELECT question_id, {_RANK}, passage_id, distance FROM distances
WHERE wanted IS NULL OR translate(wanted, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                      = translate(offered, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
QUALIFY hit_rank <= 4"""

CONTEXTS = f"{_HITS} SELECT question_id, passage_ids, context FROM contexts"

PROMPTS = f"""{_HITS}
SELECT question_id, concat('Question: ', question, chr(10), 'Context: ', context, chr(10), 'Answer:') AS prompt
FROM contexts"""
