"""DuckDB SQL for the results of :mod:`tidemill.plans.todos`."""

_LOG = """WITH log AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
           CASE WHEN op = 'create' AND text IS NOT NULL THEN if(todo_id IS NULL, 'unnumbered', 'create')
                WHEN todo_id IS NOT NULL AND (op = 'delete' OR (op = 'update' AND completed IS NOT NULL)) THEN op
                ELSE 'invalid' END AS kind
    FROM (SELECT DISTINCT * FROM todo_requests)),
numbered AS (
    SELECT * REPLACE ('create' AS kind,
                      (SELECT coalesce(max(todo_id), 0) FROM log) + row_number() OVER (ORDER BY turn) AS todo_id)
    FROM log WHERE kind = 'unnumbered')"""

_LIVE_TODOS = """
    todo_id, arg_max(text, turn) FILTER (kind = 'create') AS text,
    arg_max(kind = 'update' AND completed, turn) FILTER (kind IN ('create', 'update')) AS completed"""
_IS_LIVE = "arg_max(kind, turn) FILTER (kind IN ('create', 'delete')) = 'create'"

REPLAYED_LIST = f"""{_LOG}
SELECT {_LIVE_TODOS}, row_number() OVER (ORDER BY max(turn) FILTER (kind = 'create')) AS list_position
FROM (FROM log UNION ALL FROM numbered) GROUP BY todo_id HAVING {_IS_LIVE}"""

LIVE_TODOS = f"{_LOG} SELECT {_LIVE_TODOS} FROM log GROUP BY todo_id HAVING {_IS_LIVE}"

LIVE_TODOS_NUMBERED_ON_ARRIVAL = f"""{_LOG}
SELECT {_LIVE_TODOS}, arg_max(request_id, turn) FILTER (kind = 'create') AS request_id, false AS numbered
FROM log GROUP BY todo_id HAVING {_IS_LIVE}
UNION ALL
SELECT (SELECT coalesce(max(todo_id), 0) FROM log) + row_number() OVER (ORDER BY request_id),
       text, false, request_id, true
FROM log WHERE kind = 'unnumbered'"""

REQUEST_OUTCOMES = f"""{_LOG}
SELECT r.request_id, r.todo_id,
       CASE WHEN r.kind IN ('invalid', 'unnumbered') THEN r.kind
            WHEN r.kind = 'create' THEN if(p.kind = 'create', 'replaced', 'created')
            ELSE if(p.kind = 'create', r.kind || 'd', 'not_found') END AS outcome,
       CASE WHEN r.kind = 'create' THEN r.text WHEN outcome = 'updated' THEN p.text END AS text,
       CASE WHEN r.kind = 'create' THEN false WHEN outcome = 'updated' THEN r.completed END AS completed
FROM log r ASOF LEFT JOIN (FROM log WHERE kind IN ('create', 'delete')) p
    ON r.todo_id = p.todo_id AND r.turn > p.turn"""

NUMBERED_RECORDS = (
    f"{_LOG} SELECT request_id, todo_id, text, false AS completed FROM numbered"
)

BULK_UPDATE_OUTCOMES = f"""{_LOG}
SELECT todo_id,
       CASE WHEN bool_and(kind = 'update') THEN 'not_found' WHEN bool_and(kind = 'create') THEN 'untouched'
            ELSE 'updated' END AS outcome,
       arg_max(text, turn) FILTER (kind = 'create') AS text,
       if(outcome = 'not_found', NULL, coalesce(arg_max(completed, turn) FILTER (kind = 'update'), false)) AS completed,
       count(*) FILTER (kind = 'update') AS request_count
FROM log WHERE kind IN ('create', 'update') GROUP BY todo_id"""

BULK_DELETE_RESPONSES = f"""{_LOG}
SELECT request_id, todo_id,
       turn = min(turn) OVER (PARTITION BY todo_id)
           AND EXISTS (FROM log c WHERE c.kind = 'create' AND c.todo_id = d.todo_id) AS deleted
FROM log d WHERE op = 'delete'"""

DAILY_BACKLOG = f"""{_LOG},
days AS (SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, max(turn) AS last FROM log GROUP BY 1),
lists AS (
    SELECT request_date, {_LIVE_TODOS} FROM days JOIN log ON turn <= last
    GROUP BY request_date, todo_id HAVING {_IS_LIVE})
SELECT request_date, count(*) FILTER (NOT completed) AS open_count, count(*) FILTER (completed) AS completed_count
FROM days LEFT JOIN lists USING (request_date) GROUP BY request_date"""
