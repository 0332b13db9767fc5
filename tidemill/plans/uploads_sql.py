"""DuckDB SQL for the results of :mod:`tidemill.plans.uploads`."""

_LOG = """WITH log AS (
    SELECT *, row_number() OVER (ORDER BY logged_at, event_id) AS turn FROM (SELECT DISTINCT * FROM upload_log)),
sockets AS (FROM log WHERE kind IN ('connect', 'disconnect')),
requests AS (
    SELECT u.*, s.kind IS NOT DISTINCT FROM 'connect' AS admitted, s.event_id AS socket_event_id
    FROM (FROM log WHERE kind = 'upload') u ASOF LEFT JOIN sockets s ON u.client_id = s.client_id AND u.turn > s.turn),
attempts AS (
    SELECT event_id, turn, client_id, admitted, (place - 1)::INT AS file_no, file.file_name, file.content,
           CASE WHEN file.content IS NULL THEN 'open_error'
                WHEN file.file_name IS NULL OR file.file_name IN ('', '.', '..') OR strlen(file.file_name) > 255
                  OR contains(file.file_name, '/') OR contains(file.file_name, chr(0)) THEN 'error'
                ELSE 'success' END AS status,
           if(status = 'success', 'uploads/' || file.file_name, NULL) AS object_key
    FROM (SELECT *, unnest(files) AS file, generate_subscripts(files, 1) AS place FROM requests)),
writes AS (
    SELECT *, lead(turn) OVER same_key IS NULL AS is_last,
           lag(client_id) OVER same_key != client_id AND lag(content) OVER same_key != content AS is_foreign
    FROM attempts WHERE admitted AND status = 'success'
    WINDOW same_key AS (PARTITION BY object_key ORDER BY turn, file_no))"""

RESPONSES = f"""{_LOG},
outcomes AS (
    SELECT event_id, coalesce(file_name, '') AS file_name,
           CASE arg_max(status, file_no) WHEN 'success' THEN 'uploaded' WHEN 'error' THEN 'upload failed'
                ELSE 'open error' END AS outcome
    FROM attempts GROUP BY 1, 2),
results AS (SELECT event_id, list(struct_pack(file_name, outcome) ORDER BY file_name) AS found FROM outcomes GROUP BY 1)
SELECT event_id, client_id, if(admitted AND files IS NOT NULL, 200, 400) AS http_status,
       CASE WHEN NOT admitted THEN 'WebSocket not connected' WHEN files IS NULL THEN 'Invalid form data' END AS error,
       if(http_status = 200, coalesce(found, []), NULL) AS result
FROM requests LEFT JOIN results USING (event_id)"""

STORED_OBJECTS = f"""{_LOG}
SELECT object_key, octet_length(content) AS size_bytes, sha256(content) AS sha256, event_id FROM writes WHERE is_last"""

ADMISSIONS = (
    f"{_LOG} SELECT event_id, client_id, admitted, socket_event_id FROM requests"
)

SESSIONS = f"""{_LOG},
traffic AS (
    SELECT socket_event_id AS event_id, count(*) AS uploads,
           sum(list_sum([octet_length(file.content) FOR file IN files])) AS sent_bytes
    FROM requests GROUP BY 1)
SELECT event_id, client_id, logged_at AS started_at, lead(logged_at) OVER client AS ended_at,
       lead(kind) OVER client AS ended_by, coalesce(uploads, 0) AS uploads,
       coalesce(sent_bytes, 0)::BIGINT AS sent_bytes
FROM sockets LEFT JOIN traffic USING (event_id)
WINDOW client AS (PARTITION BY client_id ORDER BY turn) QUALIFY kind = 'connect'"""

OVERWRITES = f"""{_LOG}
SELECT object_key, count(*) AS writes, count(DISTINCT client_id) AS clients,
       count(*) FILTER (is_foreign) AS foreign_overwrites, max(client_id) FILTER (is_last) AS last_client_id
FROM writes GROUP BY object_key HAVING count(*) > 1"""

FILE_STATUSES = f"{_LOG} SELECT event_id, file_no, client_id, file_name, status, object_key FROM attempts"

REGISTRY = f"""{_LOG}
SELECT client_id, kind = 'connect' AS connected, event_id, logged_at FROM sockets
QUALIFY turn = max(turn) OVER (PARTITION BY client_id)"""
