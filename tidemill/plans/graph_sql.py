"""DuckDB reference queries for :mod:`tidemill.plans.graph`."""

_WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
_NAME = r"\p{Lu}[\p{L}-]*(?: \p{Lu}[\p{L}-]*)*"

_STATEMENTS = f"""WITH pieces AS (
    SELECT note_id, unnest(string_split(text, '.')) AS piece FROM (SELECT DISTINCT * FROM team_notes)),
matches AS (
    SELECT note_id, unnest(regexp_extract(trim(regexp_replace(piece, '[{_WHITE_SPACE}]+', ' ', 'g'), ' '),
                           '^({_NAME}) (reports to|works on|manages) ({_NAME})$', ['src', 'verb', 'dst']))
    FROM pieces),
statements AS (
    SELECT note_id, src, upper(replace(verb, ' ', '_')) AS rel, dst, 'Person' AS src_type,
           if(verb = 'reports to', 'Person', 'Product') AS dst_type
    FROM matches WHERE verb != '')"""

_TEXT_OR_NULL = "IN ('VARCHAR', 'NULL') IS NOT FALSE"

# DuckDB's JSON parser accepts trailing commas and NaN, so reject them explicitly outside string literals.
_GRAPH = rf"""WITH RECURSIVE parsed AS (
    SELECT DISTINCT reply_id, replied_at, reply IS NULL AS missing,
           CASE WHEN json_valid(reply) AND NOT regexp_matches(
               regexp_replace(reply, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf') THEN reply END AS doc
    FROM graph_replies),
replies AS (
    SELECT reply_id, replied_at, json_extract(doc, '$.nodes[*]') AS ns, json_extract(doc, '$.relationships[*]') AS rs
    FROM parsed
    WHERE json_type(doc) = 'OBJECT'
      AND json_type(doc, '$.nodes') IN ('ARRAY', 'NULL') IS NOT FALSE
      AND json_type(doc, '$.relationships') IN ('ARRAY', 'NULL') IS NOT FALSE
      AND false NOT IN [json_type(n) IN ('OBJECT', 'NULL') AND json_type(n, '$.id') {_TEXT_OR_NULL}
                        AND json_type(n, '$.type') {_TEXT_OR_NULL} FOR n IN ns]
      AND false NOT IN [json_type(r) IN ('OBJECT', 'NULL') AND json_type(r, '$.src') {_TEXT_OR_NULL}
                        AND json_type(r, '$.rel') {_TEXT_OR_NULL}
                        AND json_type(r, '$.dst') {_TEXT_OR_NULL} FOR r IN rs]),
listed AS (
    SELECT reply_id, replied_at, n->>'id' AS node_id, nullif(n->>'type', '') AS node_type
    FROM (SELECT *, unnest(ns) AS n FROM replies) WHERE node_id != ''),
edges AS (
    SELECT reply_id, replied_at, r->>'src' AS src, r->>'rel' AS rel, r->>'dst' AS dst
    FROM (SELECT *, unnest(rs) AS r FROM replies) WHERE src != '' AND rel != '' AND dst != ''),
mentions AS (FROM listed UNION ALL SELECT reply_id, replied_at, unnest([src, dst]), NULL FROM edges),
labels AS (
    SELECT node_id, label, min(replied_at) AS since
    FROM (SELECT *, unnest(['__Entity__', node_type]) AS label FROM mentions) WHERE label IS NOT NULL GROUP BY ALL),
links AS (SELECT src, rel, dst, min(replied_at) AS since FROM edges GROUP BY ALL)"""

_PATHS = f"""{_GRAPH},
managers AS (SELECT src, dst FROM links WHERE rel = 'REPORTS_TO'),
paths (person, superior, hops) USING KEY (person, superior) AS (
    SELECT src, dst, 1 FROM managers
    UNION ALL
    SELECT DISTINCT p.person, m.dst, p.hops + 1 FROM paths p JOIN managers m ON m.src = p.superior
    WHERE NOT EXISTS (FROM recurring.paths k WHERE k.person = p.person AND k.superior = m.dst))"""

_SECOND_LOAD = "TIMESTAMPTZ '2025-03-16 00:00:00+00'"

STATED_EDGES = (
    f"{_STATEMENTS} SELECT *, count(*)::INT AS mentions FROM statements GROUP BY ALL"
)

LABELLED_EDGES = f"""{_STATEMENTS},
nodes AS (
    SELECT id, list(DISTINCT label ORDER BY label) AS labels
    FROM (SELECT unnest([src, src, dst, dst]) AS id, unnest([src_type, '__Entity__', dst_type, '__Entity__']) AS label
          FROM statements) GROUP BY id)
SELECT src, rel, dst, a.labels AS src_labels, b.labels AS dst_labels, count(DISTINCT note_id) AS note_count
FROM statements JOIN nodes a ON a.id = src JOIN nodes b ON b.id = dst GROUP BY ALL"""

REPLY_CHECKS = f"""{_GRAPH},
counted AS (
    SELECT reply_id, len(ns) + len(rs) AS entries,
           (SELECT count(*) FROM listed x WHERE x.reply_id = y.reply_id)::INT AS node_count,
           (SELECT count(*) FROM edges x WHERE x.reply_id = y.reply_id)::INT AS edge_count,
           (SELECT count(DISTINCT node_id) FROM mentions x WHERE x.reply_id = y.reply_id)
               - (SELECT count(DISTINCT node_id) FROM listed x WHERE x.reply_id = y.reply_id) AS unlisted
    FROM replies y)
SELECT reply_id, CASE WHEN missing THEN 'missing' WHEN entries IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       node_count, edge_count, (entries - node_count - edge_count)::INT AS dropped_count,
       unlisted::INT AS unlisted_count
FROM parsed LEFT JOIN counted USING (reply_id)"""

LISTED_NODES = f"{_GRAPH} SELECT node_id, node_type, count(DISTINCT reply_id) AS reply_count FROM listed GROUP BY ALL"

LISTED_EDGES = f"""{_GRAPH}
SELECT src, rel, dst, count(DISTINCT reply_id) AS reply_count, min(replied_at) AS first_seen_at
FROM edges GROUP BY ALL"""

NODE_GROWTH = f"""{_GRAPH}
SELECT node_id, list(label ORDER BY label) AS labels,
       CASE WHEN min(since) >= {_SECOND_LOAD} THEN 'created' WHEN max(since) >= {_SECOND_LOAD} THEN 'relabelled'
            ELSE 'unchanged' END AS outcome,
       (SELECT count(*) FROM links WHERE src = node_id) AS out_edges,
       (SELECT count(*) FROM links WHERE src = node_id AND links.since >= {_SECOND_LOAD}) AS new_out_edges
FROM labels GROUP BY node_id"""

NODE_DEGREES = f"""{_GRAPH}
SELECT node_id, list(label ORDER BY label) AS labels, (SELECT count(*) FROM links WHERE src = node_id) AS out_edges,
       (SELECT count(*) FROM links WHERE dst = node_id) AS in_edges
FROM labels GROUP BY node_id"""

ALIASES = f"""{_GRAPH},
usage AS (
    SELECT node_id, trim(regexp_replace(lower(node_id), '[_{_WHITE_SPACE}]+', ' ', 'g'), ' ') AS form,
           count(DISTINCT reply_id) AS uses
    FROM mentions GROUP BY node_id)
SELECT node_id, first(node_id) OVER (PARTITION BY form ORDER BY uses DESC, node_id) AS canonical_id,
       (count(*) OVER (PARTITION BY form))::INT AS spellings
FROM usage"""

SUPERIORS = f"{_PATHS} SELECT * FROM paths WHERE person != superior"

CYCLE_MEMBERS = f"""{_PATHS}
SELECT a.person, min(a.hops) FILTER (a.person = a.superior) AS cycle_length, min(a.superior) AS group_id,
       count(*) AS group_size
FROM paths a JOIN paths b ON a.person = b.superior AND a.superior = b.person GROUP BY a.person"""

COMPONENTS = f"""{_GRAPH},
neighbours AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
lowest (node_id, component_id) USING KEY (node_id) AS (
    SELECT DISTINCT node_id, node_id FROM labels
    UNION ALL
    SELECT n.dst, min(l.component_id)
    FROM lowest l JOIN neighbours n ON n.src = l.node_id JOIN recurring.lowest k ON k.node_id = n.dst
    WHERE l.component_id < k.component_id GROUP BY n.dst)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest"""
