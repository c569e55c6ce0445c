"""Test URL rules and trust propagation over links. All hosts and pages are synthetic."""

from contextlib import closing

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.llm.queries import URL_RULES, url_verdicts
from hearthmill.llm.url_filter import (
    LinkGraph,
    Rule,
    host_links,
    classify_urls,
    propagate_trust,
)
from tests.llm.brute_force import with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">more</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/x?q=/es/#y": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://bare.com?to=http://x.net/es/": ("bare.com", "", None, "allow"),
        "ftp://net/fr/1": ("net", "/fr/1", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "x.net/es/": ("", "", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = create_local_dataframe(
        spark, [(None, url, None) for url in expected] * 2, PAGE_SCHEMA
    )
    rows = classify_urls(
        with_conflicting_columns(pages, "host", "rule", "row", "kind"), URL_RULES
    ).collect()

    assert len(rows) == 2 * len(expected) and {(row.row, row.kind) for row in rows} == {
        ("row", "kind")
    }
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_extracts_links_from_anchor_tags_only(spark):
    html = (
        "<A HREF=//Bare.org>x</A> <a\nhref = 'http://single.org?x'> <a href='/local'> <a href='http://own.org/'>"
        "<!-- <a href='http://comment.org'> --> <script>'<a href=\"http://script.org\">'</script>"
        "<img src='http://image.org'> <a data-href='http://data.org'> <abbr href='http://abbr.org'>"
    )
    html += "<a " * 100_000 + make_links_html("last.org")
    pages = create_local_dataframe(
        spark, [("own.org", html)], "host string, html string"
    )

    assert sorted(row.target for row in host_links(pages).collect()) == [
        "bare.org",
        "last.org",
        "single.org",
    ]


def test_trust_propagates_forward_and_distrust_backward(spark):
    outlinks = {
        "good.org": ["vouched.org"],
        "spam.org": ["victim.org"],
        "feeder.org": ["spam.org"],
        "far.org": ["feeder.org"],
        "vouched.org": ["spam.org"],
        "victim.org": [],
        "alone.org": [],
    }
    pages = create_local_dataframe(
        spark,
        [
            (0, f"http://{host}/", make_links_html(*links))
            for host, links in outlinks.items()
        ],
        PAGE_SCHEMA,
    )
    rows = classify_urls(
        pages, [Rule("good.org", "/", "allow"), Rule("spam.org", "/", "block")]
    ).collect()

    assert {row.host for row in rows if row.verdict == "block"} == {
        "spam.org",
        "feeder.org",
        "far.org",
    }
    assert {row.host: row.distrust for row in rows}["far.org"] == pytest.approx(
        0.85 / 2 * 0.85
    )


def test_unlinked_seeds_do_not_stop_propagation_early(spark):
    links = create_local_dataframe(
        spark,
        [(f"hop{n + 1}", f"hop{n}") for n in range(9)],
        "source string, target string",
    )
    hosts = ["hop0", *(f"unlinked{n}" for n in range(5000))]
    seeds = create_local_dataframe(
        spark, [(host, "distrust") for host in hosts], "host string, kind string"
    )
    distrust = dict(propagate_trust(links, seeds).select("host", "distrust").collect())

    assert distrust == pytest.approx(
        dict.fromkeys(hosts, 1) | {f"hop{n}": 0.85**n for n in range(10)}
    )


def test_ranks_match_exact_pagerank_on_cyclic_graph(spark):
    adjacency = np.random.default_rng(2).random((12, 12)) < 0.25
    links = create_local_dataframe(
        spark,
        np.argwhere(adjacency).astype(str).tolist(),
        "source string, target string",
    )
    seeds = create_local_dataframe(
        spark,
        [("0", "trust"), ("1", "trust"), ("2", "distrust")],
        "host string, kind string",
    )
    ranks = {
        int(row.host): row
        for row in propagate_trust(links, seeds, damping=0.3, tolerance=0.003).collect()
    }

    for kind, graph, seed_nodes in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.3 * transition_matrix.T, np.isin(range(12), seed_nodes)
        )
        assert [
            ranks[host][kind] if host in ranks else 0 for host in range(12)
        ] == pytest.approx(expected, abs=0.003)


def test_query_matches_exact_pagerank_on_cyclic_graph_with_hub(spark, tmp_path):
    hosts = ["trusted.com", "blocked.net", *(f"site{i}.org" for i in range(38))]
    adjacency = np.random.default_rng(3).random((40, 40)) < 0.04
    adjacency[2, 3:30] = adjacency[3:12, 2] = adjacency[0, 2] = adjacency[30:34, 1] = (
        adjacency[5, 30]
    ) = True
    np.fill_diagonal(adjacency, False)
    pages = [
        (i, f"http://{host}/es/", make_links_html(*np.compress(adjacency[i], hosts)))
        for i, host in enumerate(hosts)
    ]
    create_local_dataframe(spark, pages, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result = url_verdicts(spark, str(tmp_path)).toArrow().sort_by("page_id").to_pydict()

    trust, distrust = (
        np.linalg.solve(
            np.eye(40) - 0.85 * graph.T / np.maximum(graph.sum(axis=1), 1),
            np.eye(40)[seed],
        )
        for seed, graph in enumerate([adjacency, adjacency.T])
    )
    link_verdicts = np.where((distrust >= 0.05) & (distrust > trust), "block", "allow")[
        2:
    ].tolist()
    assert result["trust"] + result["distrust"] == pytest.approx(
        [*trust, *distrust], abs=1e-3
    )
    assert result["verdict"] == ["allow", "block", *link_verdicts] and set(
        link_verdicts
    ) == {"allow", "block"}


def test_hub_is_split_across_partitions_and_join_does_not_shuffle_links(
    spark, with_settings
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    links = create_local_dataframe(
        spark, [("hub", f"site{i}") for i in range(400)], "source string, target string"
    )
    masses = create_local_dataframe(
        spark, [("trust", "hub", 800.0)], "kind string, host string, mass double"
    )
    with closing(LinkGraph(links, lane_links=10)) as graph:
        partition_counts = (
            graph.links.filter("host = 'hub'")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        propagated_df = graph.passed_on(masses, 0.5)
        plan_above_scan = (
            propagated_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("InMemoryTableScan")[0]
        )

        assert max(row["count"] for row in partition_counts) < 300
        assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
        assert sorted(propagated_df.collect()) == sorted(
            ("trust", f"site{i}", 1.0) for i in range(400)
        )


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        classify_urls(
            create_local_dataframe(spark, [], PAGE_SCHEMA), URL_RULES
        ).collect()
        == []
    )
    assert (
        classify_urls(
            create_local_dataframe(spark, [(1, "http://a.net/es/", "")], PAGE_SCHEMA),
            [],
        )
        .first()
        .verdict
        == "allow"
    )
