"""DuckDB reference queries for :mod:`tidemill.plans.history`."""

_VALUES = "sepal_length, sepal_width, petal_length, petal_width, species"
_QUALIFY_LATEST_LIVE = "QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY version_no DESC) = 1 AND op != 'delete'"

_HISTORY = f"""WITH changes AS (
    SELECT *, CASE WHEN op != 'delete' THEN struct_pack({_VALUES}) END AS state
    FROM (SELECT DISTINCT * FROM specimen_changes)),
forks AS (SELECT branch_name AS branch, min(version_no) AS fork FROM changes GROUP BY branch_name),
seen AS (FROM forks JOIN changes ON branch_name = branch OR (branch_name = 'main' AND version_no < fork))"""

_MERGE_SIDES = f"""{_HISTORY},
sides AS (
    SELECT branch, row_id,
           arg_max_null(state, version_no) FILTER (branch_name = 'main' AND version_no < fork) AS base,
           arg_max_null(state, version_no) FILTER (branch_name = 'main') AS ours,
           arg_max_null(state, version_no) FILTER (branch_name = branch OR version_no < fork) AS theirs,
           max(version_no) FILTER (branch_name = 'main') AS main_version,
           max(version_no) FILTER (branch_name = branch) AS branch_version
    FROM forks JOIN changes ON branch_name IN (branch, 'main') WHERE branch != 'main' GROUP BY branch, row_id),
conflicts AS (
    FROM sides WHERE base IS DISTINCT FROM ours AND base IS DISTINCT FROM theirs AND ours IS DISTINCT FROM theirs)"""

VERSIONS = f"""{_HISTORY},
commits AS (
    SELECT version_no, branch_name, max(committed_at) AS committed_at, count(*) FILTER (op = 'insert') AS inserted,
           count(*) FILTER (op = 'update') AS updated, count(*) FILTER (op = 'delete') AS deleted
    FROM changes GROUP BY ALL),
per_row AS (
    SELECT c.version_no, c.branch_name, row_id, arg_max(op, s.version_no) AS last_op,
           max(s.version_no) FILTER (s.version_no < c.version_no) AS earlier
    FROM commits c JOIN seen s ON s.branch = c.branch_name AND s.version_no <= c.version_no GROUP BY ALL)
SELECT version_no, branch_name, committed_at, max(earlier) AS parent_version, inserted, updated, deleted,
       count(*) FILTER (last_op != 'delete') AS live_rows
FROM commits JOIN per_row USING (version_no, branch_name) GROUP BY ALL"""

MAIN_AT_VERSION = f"""
SELECT row_id, version_no, {_VALUES} FROM specimen_changes WHERE branch_name = 'main' AND version_no <= 20 {_QUALIFY_LATEST_LIVE}"""

MATCHES_FIRST_AND_LATEST = f"""WITH main AS (FROM specimen_changes WHERE branch_name = 'main'),
oldest AS (FROM main WHERE version_no = (SELECT min(version_no) FROM main) {_QUALIFY_LATEST_LIVE}),
newest AS (FROM main {_QUALIFY_LATEST_LIVE})
SELECT snapshot, row_id, {_VALUES}
FROM (SELECT 'first' AS snapshot, * FROM oldest UNION ALL SELECT 'latest', * FROM newest)
WHERE species = 'setosa' AND sepal_width = 3.5"""

BRANCH_HEAD = f"""
SELECT row_id, branch_name, {_VALUES} FROM specimen_changes
WHERE branch_name = 'etl_dev' OR (branch_name = 'main' AND coalesce(
    version_no < (SELECT min(version_no) FROM specimen_changes WHERE branch_name = 'etl_dev'), true))
{_QUALIFY_LATEST_LIVE}"""

BRANCH_SIZES = f"""{_HISTORY}
SELECT branch AS branch_name, count(state) AS row_count, count(DISTINCT state.species) AS species_count
FROM (FROM seen QUALIFY version_no = max(version_no) OVER (PARTITION BY branch, row_id)) GROUP BY branch"""

MERGE_CONFLICTS = f"""{_MERGE_SIDES}
SELECT branch AS branch_name, row_id,
       CASE WHEN ours IS NULL THEN 'deleted_on_main' WHEN theirs IS NULL THEN 'deleted_on_branch'
            ELSE 'both_changed' END AS conflict,
       main_version, branch_version
FROM conflicts"""

MAIN_AFTER_MERGE = f"""{_MERGE_SIDES},
taken AS (
    FROM sides WHERE branch = 'etl_dev' AND theirs IS DISTINCT FROM base
                 AND NOT EXISTS (FROM conflicts WHERE branch = 'etl_dev')),
head AS (FROM changes WHERE branch_name = 'main' {_QUALIFY_LATEST_LIVE})
SELECT row_id, {_VALUES}, false AS changed_by_merge FROM head ANTI JOIN taken USING (row_id)
UNION ALL
SELECT row_id, theirs.*, theirs IS DISTINCT FROM ours FROM taken WHERE theirs IS NOT NULL"""

NET_CHANGES = f"""{_HISTORY},
states AS (
    SELECT row_id, arg_max_null(state, version_no) FILTER (version_no <= 20) AS a, arg_max_null(state, version_no) AS b
    FROM changes WHERE branch_name = 'main' GROUP BY row_id)
SELECT row_id, CASE WHEN a IS NULL THEN 'inserted' WHEN b IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       CASE WHEN change_type = 'updated' THEN concat_ws(',',
           if(a.petal_length IS DISTINCT FROM b.petal_length, 'petal_length', NULL),
           if(a.petal_width IS DISTINCT FROM b.petal_width, 'petal_width', NULL),
           if(a.sepal_length IS DISTINCT FROM b.sepal_length, 'sepal_length', NULL),
           if(a.sepal_width IS DISTINCT FROM b.sepal_width, 'sepal_width', NULL),
           if(a.species IS DISTINCT FROM b.species, 'species', NULL)) END AS changed_columns,
       a.species AS old_species, b.species AS new_species
FROM states WHERE a IS DISTINCT FROM b"""

MAIN_AFTER_ROLLBACK = f"""{_HISTORY},
earlier AS (FROM changes WHERE branch_name = 'main' AND version_no <= 20 {_QUALIFY_LATEST_LIVE}),
head AS (SELECT row_id, state FROM changes WHERE branch_name = 'main' {_QUALIFY_LATEST_LIVE})
SELECT row_id, {_VALUES}, earlier.state IS DISTINCT FROM head.state AS restored
FROM earlier LEFT JOIN head USING (row_id)"""

COMPACTED_HISTORY = f"""{_HISTORY},
cut AS (SELECT least(10, min(fork) - 1) FROM forks WHERE branch != 'main'),
folded AS (FROM changes WHERE branch_name = 'main' AND version_no <= (FROM cut) {_QUALIFY_LATEST_LIVE})
SELECT row_id, (FROM cut) AS version_no, branch_name, 'insert' AS op, {_VALUES} FROM folded
UNION ALL
SELECT row_id, version_no, branch_name, op, {_VALUES} FROM changes
WHERE branch_name != 'main' OR version_no > (FROM cut)"""
