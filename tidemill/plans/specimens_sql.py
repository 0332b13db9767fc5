"""DuckDB SQL for the results of :mod:`tidemill.plans.specimens`."""

_UPDATES = "updates AS (SELECT DISTINCT * FROM specimen_updates)"
_MERGE_CONDITION = "u.species = t.species AND u.petal_length = t.petal_length"
_EVOLVED_COLUMNS = "sepal_length, sepal_width AS sepal_width_cm, petal_length, species, NULL::VARCHAR AS source"

_MERGED = f"""merged AS (
    SELECT if(u.update_id IS NULL, t.sepal_length, u.sepal_length) AS sepal_length, t.sepal_width_cm, t.petal_length,
           t.species, u.source, if(u.update_id IS NULL, 'kept', 'updated') AS outcome
    FROM evolved t LEFT JOIN (
        FROM updates QUALIFY update_id = max(update_id) OVER (PARTITION BY species, petal_length)) u ON {_MERGE_CONDITION}
    UNION ALL
    SELECT * EXCLUDE (update_id), 'inserted' FROM updates u WHERE NOT EXISTS (FROM evolved t WHERE {_MERGE_CONDITION}))"""

_STAGES = f"""WITH {_UPDATES},
updated AS (
    SELECT * REPLACE (if(species = 'setosa' AND sepal_width = 3.5, 5.55, sepal_length) AS sepal_length) FROM specimens),
evolved AS (SELECT {_EVOLVED_COLUMNS} FROM updated),
{_MERGED},
branch AS (FROM merged WHERE species IS DISTINCT FROM 'setosa')"""

TABLE_AFTER_ALL_STAGES = f"{_STAGES} SELECT * EXCLUDE (outcome) FROM branch"

STAGE_SUMMARIES = f"""{_STAGES},
states AS (
    SELECT 'loaded' AS stage, sepal_length, species, NULL::VARCHAR AS source FROM specimens
    UNION ALL SELECT 'updated', sepal_length, species, NULL FROM updated
    UNION ALL SELECT 'evolved', sepal_length, species, source FROM evolved
    UNION ALL SELECT unnest(['merged', 'main_before']), sepal_length, species, source FROM merged
    UNION ALL SELECT unnest(['branch', 'main_after']), sepal_length, species, source FROM branch),
stages AS (SELECT unnest(['loaded', 'updated', 'evolved', 'merged', 'branch', 'main_before', 'main_after']) AS stage)
SELECT stage,
       if(stage IN ('loaded', 'updated'), 'petal_length,petal_width,sepal_length,sepal_width,species',
          'petal_length,sepal_length,sepal_width_cm,source,species') AS column_names,
       count(states.stage) AS row_count, count(DISTINCT species) AS species_count,
       count(*) FILTER (sepal_length = 5.55) AS marked_count,
       if(stage IN ('loaded', 'updated'), NULL, count(*) FILTER (source = 'new_batch')) AS new_batch_count
FROM stages LEFT JOIN states USING (stage) GROUP BY stage"""

LIFECYCLE_STAGES = """
SELECT unnest(['created', 'loaded', 'replaced', 'reloaded', 'dropped']) AS stage,
       unnest([true, true, true, true, false]) AS table_exists, unnest([0, n, 0, n, NULL]) AS row_count
FROM (SELECT count(*) AS n FROM specimens)"""

PARTITION_SIZES = f"""WITH {_UPDATES}
SELECT species, count(*) AS row_count, count(petal_width) AS with_petal_width
FROM (SELECT species, petal_width FROM specimens UNION ALL SELECT species, NULL FROM updates) GROUP BY species"""

ALL_SPECIMENS = "SELECT * FROM specimens"

ROW_COUNT = "SELECT count(*) AS row_count FROM specimens"

SPECIES_COUNT = "SELECT count(DISTINCT species) AS species_count FROM specimens"

FIRST_FIVE = """
SELECT (row_number() OVER (ORDER BY sepal_length, sepal_width, petal_length, petal_width, species))::INT AS row_no, *
FROM specimens QUALIFY row_no <= 5"""

CORRECTED_SPECIMENS = """
SELECT * REPLACE (if(was_updated, 5.55, sepal_length) AS sepal_length)
FROM (SELECT *, (species = 'setosa' AND sepal_width = 3.5) IS TRUE AS was_updated FROM specimens)"""

OTHER_SPECIES = "SELECT * FROM specimens WHERE species IS DISTINCT FROM 'setosa'"

MERGED_SPECIMENS = f"""WITH {_UPDATES}, evolved AS (SELECT {_EVOLVED_COLUMNS} FROM specimens), {_MERGED}
SELECT * FROM merged"""

UPDATE_OUTCOMES = f"""WITH {_UPDATES},
counted AS (
    SELECT *, (SELECT count(*) FROM specimens t WHERE {_MERGE_CONDITION}) AS target_rows,
           (SELECT count(*) FROM updates t WHERE {_MERGE_CONDITION} AND t.update_id != u.update_id) AS rival_updates
    FROM updates u)
SELECT update_id, target_rows, rival_updates,
       CASE WHEN species IS NULL OR petal_length IS NULL THEN 'null_key' WHEN target_rows = 0 THEN 'insert'
            WHEN rival_updates > 0 THEN 'ambiguous' ELSE 'update' END AS verdict
FROM counted"""

WITH_SOURCE = "SELECT *, NULL::VARCHAR AS source FROM specimens"

WITH_RENAMED_WIDTH = "SELECT sepal_length, sepal_width AS sepal_width_cm, petal_length, petal_width, species FROM specimens"

WITHOUT_PETAL_WIDTH = "SELECT * EXCLUDE (petal_width) FROM specimens"

OLD_AND_NEW_BATCHES = f"""WITH {_UPDATES}
SELECT *, NULL::DOUBLE AS petal_width
FROM (SELECT {_EVOLVED_COLUMNS} FROM specimens UNION ALL SELECT * EXCLUDE (update_id) FROM updates)"""

TABLE_AFTER_UPDATE_FEED = f"""WITH {_UPDATES},
deciding AS (
    FROM updates
    QUALIFY species IS NULL OR petal_length IS NULL
         OR update_id = max(update_id) OVER (PARTITION BY species, petal_length))
SELECT if(u.update_id IS NULL, t.sepal_length, u.sepal_length) AS sepal_length, t.sepal_width AS sepal_width_cm,
       t.petal_length, t.species, u.source
FROM specimens t LEFT JOIN deciding u ON {_MERGE_CONDITION}
UNION ALL
SELECT * EXCLUDE (update_id) FROM deciding u WHERE NOT EXISTS (FROM specimens t WHERE {_MERGE_CONDITION})"""
