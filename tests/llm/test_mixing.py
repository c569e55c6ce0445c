import re
from collections import Counter

import numpy as np
import pytest

from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.errors import InputError
from hearthmill.llm import mixing, queries
from tests.llm.brute_force import with_conflicting_columns

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def reference_mix_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Allocate the word budget by weight, capping each source at 3x its size and redistributing the excess."""
    targets, remaining = {}, sum(sizes)
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in targets]
        shares = {
            i: remaining * weights[i] / sum(weights[j] for j in uncapped)
            for i in uncapped
        }
        capped = {i: 3 * sizes[i] for i in uncapped if shares[i] > 3 * sizes[i]}
        if not capped:
            return [(targets | shares)[i] for i in range(len(sizes))]
        targets, remaining = targets | capped, remaining - sum(capped.values())


def assert_meets_targets(rows: list) -> None:
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    rows_by_source = [
        [row for row in rows if row.source == source] for source in sources
    ]
    sizes = [sum(row.size for row in source_rows) for source_rows in rows_by_source]
    targets = reference_mix_targets(
        sizes, [(5, 2, 1)[i % 3] for i in range(len(sources))]
    )
    for source_rows, size, target in zip(rows_by_source, sizes, targets):
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in source_rows
        )


def run_plan_mix(documents):
    return mixing.plan_mix(
        documents, mixing.assign_schedules_round_robin(documents, queries.CURRICULUM)
    )


def test_meets_targets_with_skew_capped_sources_and_edge_cases(
    documents_of, prose, many_partitions
):
    rows = [(doc_id, prose(20 + doc_id % 30), "hot") for doc_id in range(400)]
    rows += [
        (1000, prose(5), "Tiny"),
        (1001, prose(700), "é"),
        (1002, prose(30_000), "😀"),
        (1003, None, "￿"),
    ]
    rows += [
        (None, "a\x0bb\xa0c", None),
        (None, "a\x0bb\xa0c", None),
        (7, "", None),
        (7, prose(9), ""),
    ]
    documents = with_conflicting_columns(
        documents_of(rows), "size", "key", "lot", "row", "weight", "target"
    )
    plan = run_plan_mix(documents).collect()

    assert len(plan) == len(rows) and {
        (row.key, row.lot, row.weight) for row in plan
    } == {("key", "lot", "weight")}
    assert [row.size for row in plan if row.doc_id is None] == [2, 2]
    assert_meets_targets(plan)
    assert sorted(map(str, plan)) == sorted(
        map(str, run_plan_mix(documents.repartition(5)).collect())
    )


def test_training_order_follows_source_schedules(spark, documents_of):
    schedules = {
        "fading": [4.0, 2.0, 0.0],
        "late": [0.0, 0.0, 8.0],
        "peak": [0.0, 4.0, 0.0],
    }
    sources = (*schedules, "unplanned")
    documents = documents_of(
        [(doc_id, "one two", source) for source in sources for doc_id in range(300)]
    )
    plan = mixing.plan_mix(
        documents,
        create_local_dataframe(spark, schedules.items(), SCHEDULE_SCHEMA),
        budget=1.5,
    )
    order = mixing.expand_to_training_order(plan).collect()

    assert Counter(row.source for row in order) == dict.fromkeys(schedules, 600)
    assert [row.position for row in order] == pytest.approx(range(1, 3600, 2), abs=5)
    time_grid = (np.arange(10_000) + 0.5) / 5000
    cumulative_weights = {
        source: np.cumsum(np.interp(time_grid, range(3), weights))
        for source, weights in schedules.items()
    }
    expected_counts = {
        source: 600 * totals / totals[-1]
        for source, totals in cumulative_weights.items()
    }
    for source in schedules:
        actual_counts = np.cumsum([row.source == source for row in order])
        assert actual_counts == pytest.approx(
            np.interp(
                np.arange(1, 1801),
                sum(expected_counts.values()),
                expected_counts[source],
            ),
            abs=2,
        )
    first_epoch = [row.doc_id for row in order if row.source == "peak"][:300]
    assert sorted(first_epoch) == list(range(300)) != first_epoch


def test_handles_empty_input_and_null_text(documents_of):
    assert (
        mixing.expand_to_training_order(run_plan_mix(documents_of([]))).collect() == []
    )
    assert [
        (row.target, row.taken, row.positions)
        for row in run_plan_mix(documents_of([None])).collect()
    ] == [(0, 0, [])]


@pytest.mark.parametrize(
    "schedules",
    [
        [("a", [1])],
        [("a", [1, -1])],
        [("a", None)],
        [("a", [1, 1]), ("b", [1, 1, 1])],
        [("a", [1, 1])] * 2,
    ],
)
def test_rejects_invalid_schedules(spark, documents_of, schedules):
    with pytest.raises(InputError):
        mixing.plan_mix(
            documents_of(["a"]),
            create_local_dataframe(spark, schedules, SCHEDULE_SCHEMA),
        )


def test_query_meets_targets_without_python_udfs_or_shuffling_text_by_key(
    spark, corpus_folder
):
    mix_df = queries.source_mix(spark, corpus_folder)
    plan = spark._jvm.PythonSQLUtils.explainString(
        mix_df._jdf.queryExecution(), "formatted"
    )

    assert "Python" not in plan and "Arrow" not in plan
    keyed_shuffles = [
        node
        for node in plan.split("\n\n")
        if ") Exchange" in node and "RoundRobin" not in node
    ]
    assert keyed_shuffles and not any("text#" in node for node in keyed_shuffles)
    assert not re.search(r"struct\([^)]*text#", plan)
    assert_meets_targets(mix_df.collect())
