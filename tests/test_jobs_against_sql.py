"""Check that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from tests.support.tables import assert_matches_sql
from tidemill.plans import (
    employees,
    employees_sql,
    graph,
    graph_sql,
    history,
    history_sql,
    indexing,
    indexing_sql,
    retrieval,
    retrieval_sql,
    specimens,
    specimens_sql,
    todos,
    todos_sql,
    uploads,
    uploads_sql,
)

CASES = {
    specimens.versioned_table_run: specimens_sql.TABLE_AFTER_ALL_STAGES,
    specimens.versioned_table_time_travel: specimens_sql.STAGE_SUMMARIES,
    specimens.table_lifecycle: specimens_sql.LIFECYCLE_STAGES,
    specimens.partitioned_append: specimens_sql.PARTITION_SIZES,
    specimens.table_scan: specimens_sql.ALL_SPECIMENS,
    specimens.count_rows: specimens_sql.ROW_COUNT,
    specimens.count_distinct: specimens_sql.SPECIES_COUNT,
    specimens.limit_rows: specimens_sql.FIRST_FIVE,
    specimens.update_where: specimens_sql.CORRECTED_SPECIMENS,
    specimens.delete_where: specimens_sql.OTHER_SPECIES,
    specimens.merge_into: specimens_sql.MERGED_SPECIMENS,
    specimens.merge_source_check: specimens_sql.UPDATE_OUTCOMES,
    specimens.add_column: specimens_sql.WITH_SOURCE,
    specimens.rename_column: specimens_sql.WITH_RENAMED_WIDTH,
    specimens.drop_column: specimens_sql.WITHOUT_PETAL_WIDTH,
    specimens.schema_evolution_read: specimens_sql.OLD_AND_NEW_BATCHES,
    specimens.stream_merge_into: specimens_sql.TABLE_AFTER_UPDATE_FEED,
    history.version_history: history_sql.VERSIONS,
    history.read_as_of: history_sql.MAIN_AT_VERSION,
    history.filtered_time_travel: history_sql.MATCHES_FIRST_AND_LATEST,
    history.branch_read: history_sql.BRANCH_HEAD,
    history.branch_species_counts: history_sql.BRANCH_SIZES,
    history.branch_merge_conflicts: history_sql.MERGE_CONFLICTS,
    history.branch_merge: history_sql.MAIN_AFTER_MERGE,
    history.version_diff: history_sql.NET_CHANGES,
    history.version_rollback: history_sql.MAIN_AFTER_ROLLBACK,
    history.history_compaction: history_sql.COMPACTED_HISTORY,
    employees.keyed_table_load: employees_sql.ALL_EMPLOYEES,
    employees.keyed_upsert: employees_sql.DAILY_UPSERTS,
    employees.stored_table_lookups: employees_sql.LOOKUP_RESULTS,
    employees.drop_and_readd_column: employees_sql.EMPLOYEES_AFTER_EMAIL_RESET,
    employees.stream_keyed_upsert: employees_sql.LATEST_WRITES,
    employees.project_columns: employees_sql.IDS_AND_NAMES,
    employees.filter_equals: employees_sql.EMPLOYEES_BY_NAME,
    employees.partition_key_lookup: employees_sql.EMPLOYEES_BY_ID,
    employees.filter_conjunction: employees_sql.EMPLOYEE_BY_KEY,
    employees.count_and_max: employees_sql.SIZE_AND_TOP_SALARY,
    employees.global_max: employees_sql.TOP_SALARY,
    employees.sum_by_key: employees_sql.SALARY_PER_EMPLOYEE,
    employees.sum_by_composite_key: employees_sql.SALARY_PER_KEY,
    todos.todo_replay: todos_sql.REPLAYED_LIST,
    todos.todo_request_outcomes: todos_sql.REQUEST_OUTCOMES,
    todos.append_with_ids: todos_sql.NUMBERED_RECORDS,
    todos.update_by_key: todos_sql.BULK_UPDATE_OUTCOMES,
    todos.delete_by_key: todos_sql.BULK_DELETE_RESPONSES,
    todos.todo_daily_backlog: todos_sql.DAILY_BACKLOG,
    todos.stream_apply_mutations: todos_sql.LIVE_TODOS,
    todos.stream_todo_numbering: todos_sql.LIVE_TODOS_NUMBERED_ON_ARRIVAL,
    uploads.upload_run: uploads_sql.RESPONSES,
    uploads.object_sink: uploads_sql.STORED_OBJECTS,
    uploads.session_gate: uploads_sql.ADMISSIONS,
    uploads.client_sessions: uploads_sql.SESSIONS,
    uploads.upload_overwrite_audit: uploads_sql.OVERWRITES,
    uploads.stream_file_status: uploads_sql.FILE_STATUSES,
    uploads.stream_session_registry: uploads_sql.REGISTRY,
    indexing.vector_table_scan: indexing_sql.COLLECTION_LISTING,
    indexing.vector_index_refresh: indexing_sql.LATEST_LOADS,
    retrieval.vector_top_k: retrieval_sql.NEAREST_PASSAGES,
    retrieval.filtered_vector_top_k: retrieval_sql.NEAREST_IN_LANGUAGE,
    retrieval.assemble_context: retrieval_sql.CONTEXTS,
    retrieval.render_prompts: retrieval_sql.PROMPTS,
    retrieval.stream_question_retrieval: retrieval_sql.NEAREST_PASSAGES_WITH_TEXT,
    graph.knowledge_graph_build: graph_sql.LABELLED_EDGES,
    graph.extract_graph: graph_sql.STATED_EDGES,
    graph.graph_reply_validation: graph_sql.REPLY_CHECKS,
    graph.graph_nodes: graph_sql.LISTED_NODES,
    graph.graph_edges: graph_sql.LISTED_EDGES,
    graph.graph_upsert: graph_sql.NODE_GROWTH,
    graph.stream_graph_upsert: graph_sql.NODE_DEGREES,
    graph.entity_alias_merge: graph_sql.ALIASES,
    graph.reporting_chains: graph_sql.SUPERIORS,
    graph.reporting_cycles: graph_sql.CYCLE_MEMBERS,
    graph.graph_components: graph_sql.COMPONENTS,
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), CASES[job], data_dir)
