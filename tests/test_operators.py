"""Test medians, connected components, fuzzy matching, joins and checks against plain Python."""

import logging
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise
from pathlib import Path
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from cutbook.operators import checks, joins, spelling
from cutbook.operators.components import find_component_roots
from cutbook.operators.medians import lower_median
from cutbook.operators.periods import resolve_effective_periods
from cutbook.operators.rows import deduplicate
from cutbook.operators.spelling import find_single_edit_edges
from cutbook.scratch import iterate_until_converged, get_checkpoint_dir
from tests.support import (
    collect_multiset,
    get_final_plan,
    settings,
    table,
    collect_tuples,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def lowest_connected(edges) -> dict:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = defaultdict(set)
    for edge in edges:
        merged = set(edge).union(*(components[endpoint] for endpoint in edge))
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def is_one_edit_apart(a: str, b: str) -> bool:
    longer, shorter = sorted([a, b], key=len, reverse=True)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_weighted_lower_median(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.getrandbits(rng.choice([2, 21, 41, 60])),
            weight,
        )
        for weight in rng.choices([1, 1, 5], k=300)
    ]
    rows += [(20, 2**60 - 1, 1), (21, 1, 1), (21, 2, 1)]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += [value] * weight
    df = table(
        spark,
        [*rows, (21, None, 9), (22, None, 1)],
        "key int, value bigint, weight int",
    )
    medians_df = lower_median(df, ["key"], F.col("value"), 60, F.col("weight"))
    assert dict(collect_tuples(medians_df)) == {
        key: median_low(group) for key, group in values_by_key.items()
    }


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(8)
    chain = list(pairwise(rng.sample(range(100), 100)))
    star = [(299, leaf) for leaf in range(200, 260)]
    edges = [*chain, *star, (301, 302), (302, 303), (303, 301), (302, 301), (400, 400)]
    roots_df = find_component_roots(table(spark, edges, "a int, b int"), "a", "b")
    assert sorted(collect_tuples(roots_df)) == sorted(lowest_connected(edges).items())


def test_connected_components_converge_on_long_chain(spark):
    chain_df = spark.range(20_000).withColumn("next", F.col("id") + 1)
    assert collect_tuples(
        find_component_roots(chain_df, "id", "next").groupBy("root").count()
    ) == [(0, 20_000)]


def test_empty_graph_has_no_components(spark):
    assert find_component_roots(table(spark, [], "a int, b int"), "a", "b").isEmpty()


@pytest.mark.parametrize("block", [1, 3, spelling.BLOCK])
def test_single_edit_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, block
):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("ab1:é😀 ", k=rng.randint(1, 7))) for _ in range(400)}
    )
    words += ["x" * 500 + "ab", "x" * 500 + "ba", "y" * 500 + "a", "y" * 500 + "b"]
    texts = list(enumerate(words))
    edges_df = find_single_edit_edges(
        table(spark, texts, "id int, text string"), "id", "text"
    )
    reference_edges = [
        (i, j) for (i, a), (j, b) in combinations(texts, 2) if is_one_edit_apart(a, b)
    ]
    assert lowest_connected(collect_tuples(edges_df)) == lowest_connected(
        reference_edges
    )


def test_deduplicate_treats_null_keys_as_equal(spark):
    df = table(spark, [(None, 1), (None, 2), ("a", 3)], "key string, place int")
    assert set(collect_tuples(deduplicate(df, ["key"], [F.desc("place")]))) == {
        (None, 2),
        ("a", 3),
    }


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (1_000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_df = spark.range(5).withColumn("text", F.repeat(F.lit("x"), 500))
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = spark.range(50).join(joins.broadcast_if_small(lookup_df), "id")
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == broadcast
        assert joined_df.count() == 5


def test_overlapping_periods_resolve_to_highest_rank(spark):
    rng = random.Random(3)
    starts = [rng.randrange(80) for _ in range(150)]
    periods = [
        (
            rng.choice("aaabc"),
            rank,
            start,
            None if rank < 3 else start + rng.choice([1, 2, 5, 40]),
        )
        for rank, start in enumerate(starts)
    ]
    expected = []
    for group in "abc":
        group_periods = [
            (rank, start, end or 200)
            for name, rank, start, end in periods
            if name == group
        ]
        effective_ranks = [
            max((r for r, a, b in group_periods if a <= t < b), default=None)
            for t in range(200)
        ]
        for rank, interval in groupby(range(200), effective_ranks.__getitem__):
            start, *rest = interval
            end = start + len(rest) + 1
            expected += [(group, rank, start, end if end < 200 else None)] * (
                rank is not None
            )
    actual_df = resolve_effective_periods(
        table(spark, periods, "group string, rank int, start int, end int")
    )
    assert collect_multiset(actual_df) == Counter(expected)


def test_iteration_retains_only_last_checkpoint(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.glob("pass-*"))
    doubled_df = iterate_until_converged(
        spark.range(1), lambda df: df.union(df), lambda df: df.count() > 5
    )
    assert (
        doubled_df.count(),
        len(set(checkpoint_dir.glob("pass-*")) - existing_checkpoints),
    ) == (8, 1)


def test_lookup_join_splits_skewed_null_key_partition(spark):
    join_key = F.when(F.col("id") % 10 == 0, F.col("id"))
    df = spark.range(0, 50_000, 1, 8).withColumn("key", join_key)
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_join_conf):
        joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined_df)
        assert joined_df.where("key IS NULL AND count = 45000").count() == 45_000


@pytest.fixture
def checked(spark):
    rows = [("a", 1), ("a", None), ("x", 0), ("x", 0), ("y", 2), (None, 3), (None, 4)]
    return table(spark, rows, "kind string, size int")


def test_check_failure_counts_match_on_full_and_prefiltered_input(checked):
    suite = [
        checks.not_null("kind"),
        checks.accepted_values("kind", ["a"], checks.WARN),
        checks.forbid("size_not_negative", F.col("size") < 0),
    ]
    for df in (checked, checked.where(checks.is_suspect(suite))):
        assert collect_tuples(checks.evaluate_checks({"t": df}, {"t": suite})) == [
            ("t", "kind_not_null", "error", 2, "error"),
            ("t", "kind_accepted", "warn", 2, "warn"),
            ("t", "size_not_negative", "error", 0, "pass"),
        ]


def test_checks_report_violations(checked):
    assert collect_tuples(checks.not_null("size").offenders(checked)) == [("a", None)]
    invalid_values_df = checks.accepted_values("kind", ["a"]).offenders(checked)
    assert dict(collect_tuples(invalid_values_df)) == {"x": 2, "y": 1}
    unique_check = checks.unique(["kind"])
    assert dict(collect_tuples(unique_check.offenders(checked))) == {
        "a": 2,
        "x": 2,
        None: 2,
    }
    assert checked.agg(unique_check.failures).first()[0] == 3


def test_enforce_checks_logs_warnings_and_raises_errors_with_full_report(
    checked, caplog
):
    warn_check = checks.not_null("size", checks.WARN)
    error_check = checks.not_null("kind")
    with caplog.at_level(logging.WARNING):
        checks.enforce_checks(
            checks.evaluate_checks({"t": checked}, {"t": [warn_check]})
        )
    assert "t.size_not_null: 1 failures" in caplog.text

    with pytest.raises(checks.ChecksFailed, match="kind_not_null") as exc_info:
        checks.enforce_checks(
            checks.evaluate_checks({"t": checked}, {"t": [error_check, warn_check]})
        )
    assert collect_tuples(exc_info.value.report.select("status")) == [
        ("error",),
        ("warn",),
    ]
