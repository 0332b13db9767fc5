"""Tests for model-based graph extraction, graph storage and traversal of known topologies."""

import json
import random
import re
from datetime import datetime, timezone

import pytest

from tests.support.tables import (
    assert_rows_equal,
    create_df,
    read_dataset,
    collect_rows,
    run_sql,
    write_dataset,
)
from tidemill.operators import extraction, graph_context, joins, prose, traversal
from tidemill.operators.graph import edges
from tidemill.plans import graph, graph_sql
from tidemill.sources.graph_store import GraphStore
from tidemill.sources.table import Table
from tidemill.workspace import spooled

NOW = datetime(2025, 3, 1, tzinfo=timezone.utc)
EDGE_SCHEMA = "src string, dst string"


def make_chain_edges(prefix, length):
    return [(f"{prefix}{i:03}", f"{prefix}{i + 1:03}") for i in range(length)]


def test_model_extractor_isolates_failures_per_note(spark, tmp_path):
    # Mock model responses.
    valid_graph = {
        "nodes": [{"id": "Ann", "type": "Chef"}],
        "relationships": [{"src": "Ann", "rel": "COOKS", "dst": "Soup"}],
    }
    responses = {
        "plain": json.dumps(valid_graph),
        "fenced": f"```json\n{json.dumps(valid_graph)}\n```",
        "prose": "I found nobody.",
    }
    write_dataset(
        tmp_path,
        "team_notes",
        [(i, NOW, text) for i, text in enumerate([*responses, "crash", None])] * 2,
    )
    extractor = extraction.make_model_extractor(
        lambda: lambda prompt, text: responses[text]
    )

    graph_df = graph.knowledge_graph_build(
        spark, tmp_path, tmp_path / "work", extractor
    )
    assert_rows_equal(
        graph_df, [("Ann", "COOKS", "Soup", ["Chef", "__Entity__"], ["__Entity__"], 2)]
    )
    errors_df = (
        Table(spark, f"{tmp_path}/work/graph_documents")
        .read()
        .select("note_id", "error")
    )
    assert_rows_equal(
        errors_df, [(0, None), (1, None), (2, "malformed"), (3, "KeyError: 'crash'")]
    )


def test_offline_model_extracts_all_pattern_matched_edges(spark, data_dir, tmp_path):
    graph.model_graph_extraction(spark, data_dir, tmp_path)
    documents_df = graph.model_graph_extraction(spark, data_dir, tmp_path)
    assert (
        documents_df.count()
        == documents_df.filter("error IS NULL").select("note_id").distinct().count()
    )
    pattern_edges = {
        row[:4] for row in collect_rows(run_sql(graph_sql.STATED_EDGES, data_dir))
    }
    assert pattern_edges <= set(collect_rows(edges(documents_df, "note_id")))


def test_graph_upsert_stores_all_endpoints_and_quarantines_malformed_replies(
    spark, awkward_dir, tmp_path
):
    graph.graph_upsert(spark, awkward_dir, tmp_path)
    store = GraphStore(spark, str(tmp_path))
    node_ids = [node_id for node_id, _ in collect_rows(store.nodes.read())]
    assert len(node_ids) == len(set(node_ids))
    assert {
        endpoint
        for src, _, dst in collect_rows(store.edges.read())
        for endpoint in (src, dst)
    } <= set(node_ids)
    malformed = [
        row[:1]
        for row in collect_rows(run_sql(graph_sql.REPLY_CHECKS, awkward_dir))
        if row[1] == "malformed"
    ]
    assert_rows_equal(store.malformed.read().select("reply_id"), malformed)


@pytest.mark.parametrize("max_broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_alias_merge_canonicalizes_edge_endpoints(
    spark, awkward_dir, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    canonical = {
        row[0]: row[1]
        for row in collect_rows(graph.entity_alias_merge(spark, awkward_dir, tmp_path))
    }
    raw_edges = collect_rows(run_sql(graph_sql.LISTED_EDGES, awkward_dir))
    expected = {
        (canonical[src], rel, canonical[dst]) for src, rel, dst, *_ in raw_edges
    }
    assert_rows_equal(Table(spark, f"{tmp_path}/canonical_edges").read(), expected)


def test_transitive_closure_traverses_deep_chain(spark):
    expected = [
        (f"n{start:03}", f"n{end:03}", end - start)
        for end in range(70)
        for start in range(end)
    ]
    assert_rows_equal(
        traversal.transitive_closure(
            create_df(spark, make_chain_edges("n", 69), EDGE_SCHEMA)
        ),
        expected,
    )


def test_find_cycles_excludes_nodes_outside_cycles(spark):
    edge_rows = [
        *make_chain_edges("r", 4),
        ("r004", "r000"),
        ("r001", "r000"),
        ("r002", "bridge"),
        ("bridge", "a"),
        ("in", "a"),
    ]
    edge_rows += [("a", "b"), ("b", "a"), ("b", "b"), ("b", "out"), ("self", "self")]
    expected = [(f"r00{i}", 2 if i < 2 else 5, "r000", 5) for i in range(5)]
    expected += [("a", 2, "a", 2), ("b", 1, "a", 2), ("self", 1, "self", 1)]
    assert_rows_equal(
        traversal.find_cycles(create_df(spark, edge_rows, EDGE_SCHEMA)), expected
    )


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    edge_rows = [
        *make_chain_edges("c", 199),
        *((f"s{spoke:03}", "s000") for spoke in range(300)),
        ("loop", "loop"),
    ]
    expected = [(f"c{i:03}", "c000", 200) for i in range(200)] + [
        ("loop", "loop", 1),
        ("alone", "alone", 1),
    ]
    expected += [(f"s{spoke:03}", "s000", 300) for spoke in range(300)]
    nodes_df = create_df(spark, [row[:1] for row in expected], "node_id string")
    assert_rows_equal(
        traversal.connected_components(
            nodes_df, create_df(spark, edge_rows, EDGE_SCHEMA)
        ),
        expected,
    )


def test_find_cycles_avoids_row_explosion_on_long_chain(spark, monkeypatch):
    spooled_dfs = []
    monkeypatch.setattr(
        traversal,
        "spooled",
        lambda df: spooled_dfs.append(spooled(df)) or spooled_dfs[-1],
    )
    edge_rows = [*make_chain_edges("n", 60_000), ("n151", "n150")]
    assert_rows_equal(
        traversal.find_cycles(create_df(spark, edge_rows, EDGE_SCHEMA)),
        [("n150", 2, "n150", 2), ("n151", 2, "n150", 2)],
    )
    assert max(df.count() for df in spooled_dfs) <= 4 * len(edge_rows)


def test_find_cycles_avoids_row_explosion_on_ring_and_bidirectional_star(
    spark, monkeypatch
):
    spooled_dfs = []
    monkeypatch.setattr(
        traversal,
        "spooled",
        lambda df: spooled_dfs.append(spooled(df)) or spooled_dfs[-1],
    )
    spokes = [f"s{spoke:03}" for spoke in range(500)]
    edge_rows = [
        *make_chain_edges("r", 299),
        ("r299", "r000"),
        *(edge for s in spokes for edge in [(s, "hub"), ("hub", s)]),
    ]
    expected = [(f"r{i:03}", 300, "r000", 300) for i in range(300)]
    expected += [(node, 2, "hub", 501) for node in ["hub", *spokes]]
    assert_rows_equal(
        traversal.find_cycles(create_df(spark, edge_rows, EDGE_SCHEMA)), expected
    )
    assert max(df.count() for df in spooled_dfs) <= 4 * len(edge_rows)


def test_cycle_edges_match_brute_force_reachability(spark):
    rng = random.Random(0)
    edge_rows = {
        (f"n{src}", f"n{src + rng.choice([-3, -1, 1, 2])}")
        for src in range(80)
        for _ in range(2)
    }
    closure = set(edge_rows)
    while (
        new_pairs := {
            (src, next_dst)
            for src, dst in closure
            for next_src, next_dst in edge_rows
            if next_src == dst
        }
        - closure
    ):
        closure |= new_pairs
    expected = [(src, dst) for src, dst in edge_rows if (dst, src) in closure]
    assert 0 < len(expected) < len(edge_rows)
    cycle_edges_df = traversal.links_on_cycles(create_df(spark, edge_rows, EDGE_SCHEMA))
    assert_rows_equal(cycle_edges_df.select("src", "dst"), expected)
    components = collect_rows(cycle_edges_df.select("src", "component"))
    assert all(
        (comp_a == comp_b) == ({(a, b), (b, a)} <= closure)
        for a, comp_a in components
        for b, comp_b in components
    )


def test_prose_extraction_handles_varied_phrasing(spark):
    cases = {
        "Ana Öz, Bo and Cy-Lee report to Di": "Ana Öz>Di Bo>Di Cy-Lee>Di",
        "Since the move, Ana\nreports  to Bo for now. Cy no longer reports to Bo.": "Ana>Bo",
        "Today Di supervises Ana, Bo, and Cy": "Ana>Di Bo>Di Cy>Di",
        "Ana REPORTS TO Bo, who Manages Atlas": "Ana>Bo Bo*Atlas",
        "Ana reports to Bo and Cy reports to Di": "Ana>Bo Cy>Di",
        "Ana helps out with Atlas but does not manage Kite and also works on Loom": "Ana+Atlas Ana+Loom",
        "Bo works on Atlas, managed by Ana. Kite is run by Cy": "Bo+Atlas Ana*Atlas Cy*Kite",
        "Atlas was managed by Ana. Bo used to work on Kite. Neither Bo nor Cy reports to Di": "",
        "Does Ana report to Bo? Filler words run on and Ana naps": "",
        None: "",
    }
    rel_by_symbol = {">": "REPORTS_TO", "+": "WORKS_ON", "*": "MANAGES"}
    expected = [
        (i, src, rel_by_symbol[symbol], dst)
        for i, edge_spec in enumerate(cases.values())
        for src, symbol, dst in re.findall(r"(\w.*?)([>+*])(\w+)", edge_spec)
    ]
    assert_rows_equal(
        edges(
            prose.by_prose(
                create_df(spark, enumerate(cases), "no int, text string"), "no"
            ),
            "no",
        ),
        expected,
    )


def test_prose_extraction_includes_all_pattern_matched_edges(spark, data_dir, tmp_path):
    extracted_edges = set(collect_rows(graph.prose_graph_extraction(spark, data_dir)))
    assert extracted_edges >= {
        row[:4] for row in collect_rows(run_sql(graph_sql.STATED_EDGES, data_dir))
    }
    graph_df = graph.knowledge_graph_build(spark, data_dir, tmp_path, prose.by_prose)
    assert_rows_equal(
        graph_df.select("src", "rel", "dst"), {row[1:] for row in extracted_edges}
    )


def test_graph_context_matches_brute_force_search(spark, data_dir):
    triples = [
        row[:3] for row in collect_rows(run_sql(graph_sql.LABELLED_EDGES, data_dir))
    ]
    expected = []
    names = sorted({name for src, _, dst in triples for name in (src, dst)})
    for note in read_dataset(data_dir, "team_notes"):
        text = " ".join((note["text"] or "").split())
        matched_names = [
            name
            for name in names
            if re.search(rf"(?<![^\W_]|-){re.escape(name)}(?![^\W_]|-)", text)
        ]
        sources = {
            *matched_names,
            *(dst for src, _, dst in triples if src in matched_names),
        }
        facts = sorted(" ".join(triple) for triple in triples if triple[0] in sources)
        expected.append((note["note_id"], matched_names, len(facts), "\n".join(facts)))
    assert_rows_equal(graph.graph_context_retrieval(spark, data_dir), expected)


def test_match_entities_handles_overlapping_names_and_special_characters(spark):
    nodes_df = create_df(
        spark, [("Ana",), ("Ana Bo",), ("Bo",), ("R&D",), (".Net",)], "node_id string"
    )
    questions = "(Ana\n Bo)", "Ana-Bo, Anabel, Bo2, ana", "R&D's .Net", "My.Net"
    texts_df = create_df(spark, enumerate(questions), "no int, text string")
    expected = [(0, "Ana"), (0, "Ana Bo"), (0, "Bo"), (2, "R&D"), (2, ".Net")]
    assert_rows_equal(graph_context.match_entities(texts_df, "no", nodes_df), expected)
