import math
import random
import statistics

import pytest
from pandas._libs.parsers import STR_NA_VALUES
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, last, lit, spark_partition_id

from orebook.operators import (
    columns,
    constraints,
    dedup,
    joins,
    missing,
    patterns,
    skew,
)
from orebook.operators.constraints import ColumnSpec, TableSpec
from orebook.operators.graphs import connected_components, shortest_hops
from orebook.operators.quantiles import exact_median
from orebook.operators.sequences import forward_fill
from orebook.operators.similarity import edit_distance_pairs
from orebook.runtime import materialize, session_settings
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, get_physical_plan


class TestColumns:
    def test_operations_on_missing_columns_raise(self, spark):
        df = spark.createDataFrame([(1, 2)], "a int, b int")
        for operation in (
            columns.select_columns,
            columns.drop_columns,
            columns.rename_columns,
        ):
            with pytest.raises(ValueError, match="lacks required columns: c"):
                operation(df, {"a": "x", "c": "y"})

    def test_renaming_is_simultaneous_and_rejects_collisions(self, spark):
        df = spark.createDataFrame([(1, 2)], "a int, b int")
        assert columns.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
        with pytest.raises(ValueError, match="collide"):
            columns.lowercase_columns(df.toDF("UF", "uf"))

    def test_tag_source_overwrites_column_case_insensitively(self, spark):
        tagged_df = columns.tag_source(
            spark.createDataFrame([("XX",)], "UF string"), "uf", "AC"
        )
        assert tagged_df.first().asDict() == {"uf": "AC"}

    def test_union_aligns_by_name_and_keeps_duplicates(self, spark):
        df = spark.createDataFrame([(1, 2)], "a int, b int")
        union_df = columns.union_all([df, df.select("b", "a"), df.select("b")])
        assert_rows_equal(union_df, [(1, 2), (1, 2), (None, 2)])


class TestMissing:
    def test_sentinel_requires_exact_match(self, spark):
        df = spark.createDataFrame(
            [("X", "X ", "x", 1)], "a string, b string, c string, d int"
        )
        assert_rows_equal(
            missing.sentinel_to_null(df, ["X", "1"]), [(None, "X ", "x", 1)]
        )
        assert_rows_equal(missing.sentinel_to_null(df, ["X"], columns=[]), df)

    def test_na_tokens_match_pandas_defaults(self):
        assert set(missing.NA_TOKENS) == STR_NA_VALUES

    def test_nan_is_missing_but_empty_string_is_not(self, spark):
        df = spark.createDataFrame(
            [("", 1.0), (None, 1.0), ("a", math.nan)], "a string, b double"
        )
        assert_rows_equal(
            missing.drop_incomplete(missing.nan_to_null(df), ["a", "b"]), [("", 1.0)]
        )


class TestPatterns:
    def test_no_match_differs_from_empty_group(self, spark):
        df = spark.createDataFrame([("x1=a 2=b",), ("3=",), ("none",)], "text string")
        groups = patterns.extract_groups(df, "text", r"(\d)=(\w*)", ["k", "v"]).drop(
            "text"
        )
        assert_rows_equal(groups, [("1", "a"), ("3", ""), (None, None)])

    def test_extract_all_preserves_match_order(self, spark):
        df = spark.createDataFrame(
            [(7, "2=b 1=a"), (8, "none"), (9, None)], "id int, text string"
        )
        matches = patterns.extract_all(df, "text", r"(\d)=(\w*)", ["k", "v"])
        assert_rows_equal(matches, [(7, 0, "2", "b"), (7, 1, "1", "a")])


class TestDedup:
    def test_selects_whole_rows_by_sort_key_not_input_order(self, spark):
        rows = [
            ("a", 2, "x"),
            ("a", 1, None),
            ("a", 3, "y"),
            (None, 5, "z"),
            (None, 4, "z"),
        ]
        df = spark.createDataFrame(rows, "key string, n int, value string")
        assert_rows_equal(
            dedup.keep_first(df, ["key"], ["n"]), [("a", 1, None), (None, 4, "z")]
        )
        assert_rows_equal(
            dedup.keep_last(df, ["key"], ["n"]), [("a", 3, "y"), (None, 5, "z")]
        )

    def test_group_limit_is_applied_before_shuffle(self, spark):
        df = spark.range(100).withColumn("key", col("id") % 2)
        plan = get_physical_plan(dedup.top_per_group(df, ["key"], ["id"], 10))
        assert "WindowGroupLimit" in plan.partition("Exchange")[2]

    def test_distinct_rows_distinguishes_null_from_nan(self, spark):
        rows = [(4, math.nan), (2, math.nan), (3, None), (1, None), (5, 0.0)]
        df = spark.createDataFrame(rows, "n int, value double")
        assert_rows_equal(
            dedup.distinct_rows(df, "n"), [(2, math.nan, 2), (1, None, 2), (5, 0.0, 1)]
        )


class TestJoins:
    @pytest.fixture
    def skewed(self, spark):
        """Return a DataFrame where a third of the rows are duplicates with key 0 and a third have a null key."""
        key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END").alias("key")
        return spark.range(0, 3000, 1, 32).select(key, lit("same").alias("value"))

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(
        self, spark, as_on_a_cluster, skewed, how
    ):
        rows = [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")]
        lookup_df = spark.createDataFrame(rows, "key bigint, label string")
        joined_df = joins.salted_join(skewed, lookup_df, ["key"], how, slice_rows=50)
        assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how))

    def test_salting_spreads_duplicates_and_null_keys_across_partitions(
        self, spark, as_on_a_cluster, skewed
    ):
        lookup_df = spark.range(3000).toDF("key")
        joined_df = joins.salted_join(skewed, lookup_df, ["key"], "left", slice_rows=50)
        partition_key_counts = joined_df.groupBy(spark_partition_id(), "key").count()
        assert partition_key_counts.agg(F.max("count")).first()[0] < 500

    def test_uniformly_distributed_keys_are_not_salted(self, spark, as_on_a_cluster):
        df = spark.range(3000).toDF("key")
        assert "_salt" not in get_physical_plan(
            joins.salted_join(df, df, ["key"], slice_rows=50)
        )

    def test_hot_keys_are_found_without_counting_every_key(self, spark):
        key = expr("CASE id % 3 WHEN 0 THEN 0 ELSE id END").alias("key")
        keys = spark.range(0, 90_000, 1, 8).select(key)
        [(key, n_salt_buckets)] = skew.find_hot_keys(
            keys, slice_rows=2000, n_tasks=8
        ).collect()
        assert key == 0 and n_salt_buckets >= 8

    def test_number_of_hot_keys_is_not_capped(self, spark):
        keys = spark.range(0, 150_000, 1, 8).select((col("id") % 1500).alias("key"))
        assert skew.find_hot_keys(keys, slice_rows=10, n_tasks=6000).count() == 1500

    def test_derived_join_input_is_computed_once(self, spark, as_on_a_cluster, skewed):
        rows_processed = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_processed.add(batch.num_rows)
                yield batch

        derived_df = skewed.mapInArrow(count_rows, skewed.schema)
        lookup_df = spark.range(9).toDF("key")
        assert (
            len(joins.salted_join(derived_df, lookup_df, ["key"], "left", 50).collect())
            == 3000
        )
        assert rows_processed.value == 3000

    def test_small_lookup_is_broadcast_without_salting(self, spark, skewed):
        plan = get_physical_plan(
            joins.lookup_join(skewed, spark.range(5).toDF("key"), ["key"], "left")
        )
        assert "BroadcastHashJoin" in plan and "_salt" not in plan

    def test_attach_columns_keeps_unmatched_rows_from_both_sides(self, spark):
        left_df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, x string")
        right_df = spark.createDataFrame([(2, "c"), (3, "d")], "id int, y string")
        joined_df = joins.attach_columns(left_df, right_df, ["id"])
        assert_rows_equal(joined_df, [(1, "a", None), (2, "b", "c"), (3, None, "d")])
        with pytest.raises(ValueError, match="both sides"):
            joins.attach_columns(left_df, left_df, ["id"])

    def test_only_missing_and_strictly_older_partitions_are_stale(self, spark):
        remote_df = spark.createDataFrame(
            [(key, 5) for key in "abcd"], "key string, modified_at int"
        )
        rows = [("a", 4), ("b", 5), ("c", 6), ("z", 1)]
        local_df = spark.createDataFrame(rows, "key string, loaded_at int")
        stale_df = joins.stale_partitions(remote_df, local_df, ["key"])
        assert_rows_equal(stale_df, [("a", 5, 4, "older"), ("d", 5, None, "missing")])


class TestConstraints:
    def test_widths_count_code_points_and_defaults_apply(self, spark):
        name_spec = ColumnSpec("name", width=2, required=True)
        area_spec = ColumnSpec("area", default=0.0)
        rows = [("ã😀", None), ("", 1.0), ("ab ", 1.0), (None, 1.0)]
        spec = TableSpec("things", (name_spec, area_spec), ("name",))
        validated_df = constraints.check_columns(
            spark.createDataFrame(rows, spec.schema), spec
        )
        assert validated_df.collect() == [
            ("ã😀", 0.0, []),
            ("", 1.0, []),
            ("ab ", 1.0, [("name", "too_long", 3)]),
            (None, 1.0, [("name", "null", None)]),
        ]

    def test_detects_key_and_domain_violations(self, spark):
        rows = [("a", "1"), ("a", "1"), ("b", "1"), ("A", None)]
        child_df = spark.createDataFrame(rows, "x string, y string")
        parent_df = child_df.where("x = 'b'")
        pk_violations = constraints.check_primary_key(child_df, ["x", "y"])
        assert_rows_equal(pk_violations, [("a", "1", 2, False), ("A", None, 1, True)])
        assert_rows_equal(
            constraints.check_foreign_key(child_df, parent_df, ["y", "x"]), rows[:2]
        )
        domain_df = spark.createDataFrame([("a",), ("b",)], "code string")
        assert_rows_equal(constraints.check_domain(child_df, "x", domain_df), rows[3:])


def test_forward_fill_by_period_matches_single_window(spark, as_on_a_cluster):
    sparse_expr = "IF(hash(id) % 9 = 0, id, NULL) AS value"
    df = spark.range(600).selectExpr("id % 3 AS key", "id", sparse_expr)
    filled_df = forward_fill(
        df, "last", col("value"), ["key"], ["id"], expr("id DIV 20")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_rows_equal(
        filled_df,
        df.withColumn("last", last("value", ignorenulls=True).over(preceding_window)),
    )


def test_exact_median_across_ranges(spark, as_on_a_cluster):
    rng = random.Random(2)
    groups = {
        f"size {n}": [rng.uniform(-9, 9) for _ in range(n)]
        for n in (1, 2, 3, 4, 501, 2000)
    }
    groups |= {None: [1.0] * 300 + [2.0] * 300, "ties": [1.0, 5.0, 5.0, 5.0, 9.0, 9.0]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("no values", None)], "key string, value double")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows_equal(exact_median(df, ["key"], "value"), expected)


def test_connected_components_across_partitions(spark, as_on_a_cluster):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges[:20], (5000, 5000)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        df = spark.createDataFrame(edges, "src bigint, dst bigint")
        components_df = connected_components(df, chunk_batches=2)
    actual = [
        row[1]
        for row in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, by_hand.find_connected_components(edges))
    )


def test_shortest_hops_respects_edge_direction_and_handles_cycles(spark):
    edges = [tuple(edge) for edge in "ac ab ab cd bd da de ee xa".split()]
    df = materialize(spark.createDataFrame(edges, "src string, dst string"))
    source_nodes = spark.createDataFrame([("a",)], "node string")
    expected = [
        ("a", 0, None),
        ("b", 1, "a"),
        ("c", 1, "a"),
        ("d", 2, "b"),
        ("e", 3, "d"),
    ]
    assert_rows_equal(shortest_hops(df, source_nodes), expected)
    assert_rows_equal(shortest_hops(df, source_nodes.limit(0)), [])


def test_deep_traversal_materializes_per_pass_not_per_hop(spark):
    edges = [(n, n + step) for n in range(40) for step in (-3, 1)] + [
        (5, 9),
        (4, 9),
        (20, 22),
    ]
    df = materialize(spark.createDataFrame(edges, "src bigint, dst bigint"))
    hops_df = shortest_hops(df, spark.range(1))
    assert_rows_equal(
        hops_df,
        [
            (node, *hop_info)
            for node, hop_info in by_hand.find_shortest_paths(0, edges).items()
        ],
    )
    assert len({path.rpartition("/")[0] for path in hops_df.inputFiles()}) <= 8


@pytest.mark.parametrize(
    ("max_edits", "bucket_rows"), [(1, 6), (2, 6), (2, 1000), (3, 40)]
)
def test_edit_distance_pairs_are_exact_regardless_of_bucket_size(
    spark, max_edits, bucket_rows
):
    rng = random.Random(4)
    stems = ["".join(rng.choices("aç😀", k=rng.randint(0, 8))) for _ in range(150)]
    texts = {*stems, *(f"MINA {stem} LTDA" for stem in stems[:60])}
    df = spark.createDataFrame(
        [(text,) for text in [*texts, *stems, None]], "text string"
    )
    pairs_df = edit_distance_pairs(df, max_edits, bucket_rows)
    assert_rows_equal(pairs_df, by_hand.find_similar_pairs(texts, max_edits))
