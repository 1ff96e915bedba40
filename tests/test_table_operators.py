"""Unit tests for the projection, join, ordering and grid operators."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from tallyward.operators import components, grid, joins, ordering, profiling, relational
from tallyward.plans.preparation import profile_audit_table
from tallyward.session import create_small_df
from tests.support import read_rows


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_project_is_strict_by_default(spark):
    df = create_small_df(spark, [(1, 2, 3)], "`No.` int, a int, b int")
    assert relational.project(df, drop=["a"], rename={"No.": "no"}).columns == [
        "no",
        "b",
    ]
    assert relational.project(
        df, keep=["b", "z"], drop=["y"], strict=False
    ).columns == ["b"]
    with pytest.raises(KeyError, match="'y'"):
        relational.project(df, drop=["y"])


def test_exclusion_filters_keep_nulls_and_are_case_sensitive(spark):
    df = create_small_df(spark, [("x",), ("X",), ("it's x\\",), (None,)], "name string")
    assert collect_sorted_tuples(
        relational.exclude_values(df, "name", ["x", "it's x\\"])
    ) == [("X",), (None,)]
    assert collect_sorted_tuples(relational.exclude_containing(df, "name", "x")) == [
        ("X",),
        (None,),
    ]


def test_first_and_last_rows_and_value_counts(spark):
    df = create_small_df(
        spark, [(n, n % 3 == 0) for n in (4, 1, 6, 2, 5)], "n int, kind boolean"
    )
    assert [row.n for row in ordering.first_rows(df, "n", 2).collect()] == [1, 2]
    assert [row.n for row in ordering.last_rows(df, "n", 2).collect()] == [5, 6]
    assert profiling.value_counts(df, "kind").collect() == [(False, 4), (True, 1)]


def test_table_profile_counts_each_column(spark, data_dir):
    history = read_rows(data_dir, "audit_history")
    profile = {
        row.column_name: row for row in profile_audit_table(spark, data_dir).collect()
    }
    assert list(profile) == list(history[0])
    assert profile["closing_amt"].data_type == "decimal(18,2)"
    for name, column_stats in profile.items():
        null_count = sum(row[name] is None for row in history)
        assert (column_stats.filled, column_stats.nulls) == (
            len(history) - null_count,
            null_count,
        )


def test_bind_columns_enforces_expected_width(spark):
    sheet_df = create_small_df(
        spark, [(0, 1, ["a", "b"])], "sheet int, row_no long, cells array<string>"
    )
    paged_rows = grid.paginate(sheet_df, ["sheet"], one_page=True)
    bound_row = grid.bind_columns(
        paged_rows, {"x": 1, "y": "a", "z": "c"}, width=2
    ).first()
    assert (bound_row.x, bound_row.y, bound_row.z) == ("b", "a", None)
    with pytest.raises(SparkRuntimeException, match="3 columns but found 2"):
        grid.bind_columns(paged_rows, {"x": 1}, width=3).collect()


def test_skewed_join_key_is_spread_across_partitions(spark, tiny_limits):
    skewed_df = spark.range(300).selectExpr("id", "if(id < 200, NULL, id) AS key")
    lookup_df = create_small_df(
        spark, [(None, "heavy"), (250, "light")], "key long, value string"
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df.hint("merge"), ["key"], ["id"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = joined_df.selectExpr(
            "id", "value", "spark_partition_id() AS task"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {
        **dict.fromkeys(range(300)),
        **dict.fromkeys(range(200), "heavy"),
        250: "light",
    }
    assert sorted((row.id, row.value) for row in rows) == list(expected.items())
    assert len({row.task for row in rows if row.value == "heavy"}) > 4


def test_encodes_and_joins_tables_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 2)
    values_df = create_small_df(
        spark, [("b",), ("😀",), ("B",), ("ﬁ",)], "value string"
    )
    lookup = joins.Lookup(ordering.assign_codes(values_df, "value", "code"), ["value"])
    assert not lookup.is_small
    assert dict(lookup.join(values_df, ["value"]).collect()) == {
        "B": 0,
        "b": 1,
        "ﬁ": 2,
        "😀": 3,
    }


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(0, 500, 1, 5).selectExpr(
        "hash(id) AS value", "int(id < 400) AS key"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_rows = ordering.number_within_groups(df, ["key"], ["value"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_rows = sorted(numbered_rows, key=lambda row: (row.key, row.value))
    assert [row.row_id for row in sorted_rows] == [*range(100), *range(400)]


def test_long_chains_are_contracted_into_components(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 100)
    nodes = [f"n{node_id}" for node_id in random.Random(5).sample(range(999), 200)]
    chain_edges = [
        (1, src, dst) for src, dst in zip(nodes, nodes[1:]) if src != nodes[149]
    ]
    edges = [
        *chain_edges,
        (1, "pair", "mate"),
        (2, nodes[0], nodes[-1]),
        (2, "loop", "loop"),
    ]
    edges_df = create_small_df(spark, edges, "scope int, node string, neighbour string")
    nodes_by_component = {}
    for scope, node, component in components.connected_components(
        edges_df, ["scope"]
    ).collect():
        nodes_by_component.setdefault((scope, component), set()).add(node)
    expected = [nodes[:150], nodes[150:], ["pair", "mate"], [nodes[0], nodes[-1]]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
