"""Test ordering, quantiles, cleaning and skew handling against plain Python, with low limits to cover every code path."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as some
from pyspark.sql.functions import desc, lit, spark_partition_id

from quadrel.frames import collect_at_most, create_literal_df
from quadrel.operators.cleaning import find_duplicate_rows, sequential_upper_fences
from quadrel.operators.constraints import ConstraintError, validate_constraints
from quadrel.operators.correlation import correlation_matrix
from quadrel.operators.distributions import density_by_class
from quadrel.operators.joins import SizedJoinSide
from quadrel.operators.ordering import (
    with_row_number,
    with_running_totals,
    with_next,
    with_previous,
)
from quadrel.operators.quantiles import exact_quantiles
from quadrel.operators.skew import find_skewed_keys, salted_left_join
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.data import INF, NAN


@pytest.fixture(scope="module")
def lopsided():
    """Return sorted (group, unique position, amount) rows with one heavily skewed group and one null group key."""
    rng = random.Random(0)
    groups = (
        [None] * 300
        + ["a"] * 3
        + ["big"] * 2000
        + [f"small {i:02d}" for i in range(50)]
    )
    return [
        (group, position, rng.randint(-5, 9)) for position, group in enumerate(groups)
    ]


@pytest.fixture
def lopsided_frame(spark, lopsided):
    return create_literal_df(
        spark,
        random.Random(1).sample(lopsided, len(lopsided)),
        "g string, position int, amount int",
    )


def test_running_totals_accumulate_across_partitions(lopsided, lopsided_frame):
    expected = []
    for _, rows in groupby(lopsided, key=lambda row: row[0]):
        descending_rows = list(rows)[::-1]
        running_sums = list(accumulate(row[2] for row in descending_rows))
        expected += [
            (*row, running_sum, running_sums[-1])
            for row, running_sum in zip(descending_rows, running_sums)
        ]
    totals_df = with_running_totals(
        lopsided_frame, ["g"], [desc("position")], ["amount"]
    )
    assert_rows(
        totals_df.select("g", "position", "amount", "running_amount", "total_amount"),
        expected,
    )


@pytest.mark.parametrize("crowded", [True, False])
@pytest.mark.parametrize(
    ("link", "name", "direction"),
    [(with_previous, "previous", 1), (with_next, "next", -1)],
)
def test_lag_and_lead_are_correct_with_and_without_skew_handling(
    lopsided, lopsided_frame, link, name, direction, crowded
):
    pairs = pairwise([("no group",), *lopsided[::direction]])
    expected = [
        (*row, adjacent_row[1] if adjacent_row[0] == row[0] else None)
        for adjacent_row, row in pairs
    ]
    actual_df = link(lopsided_frame, ["g"], "position", ["position"], crowded)
    assert_rows(
        actual_df.select("g", "position", "amount", f"{name}.position"), expected
    )


def test_rows_are_numbered_without_gaps(lopsided, lopsided_frame):
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(
            sorted(lopsided, key=lambda row: (-row[2], row[1])), 1
        )
    ]
    assert (
        list(
            map(
                tuple,
                with_row_number(
                    lopsided_frame, [desc("amount"), "position"], "n"
                ).collect(),
            )
        )
        == expected
    )
    assert_rows(with_row_number(lopsided_frame.limit(0), ["position"], "n"), [])


def test_salted_join_matches_unsalted_join(spark, lopsided_frame):
    skewed_keys = find_skewed_keys(lopsided_frame, ["g"], crowded_rows=100)
    assert sorted(skewed_keys.values()) == [6, 40]
    lookup_df = create_literal_df(
        spark,
        [("big", 1), ("big", 2), ("a", 3), (None, 4), ("unused", 5)],
        "g string, name int",
    )
    salted_df = salted_left_join(
        lopsided_frame, lookup_df.hint("merge"), ["g"], "position", skewed_keys
    )
    assert_rows(salted_df, lopsided_frame.join(lookup_df, "g", "left").collect())
    assert (
        salted_df.withColumn("task", spark_partition_id())
        .where("g = 'big'")
        .select("task")
        .distinct()
        .count()
        > 1
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@for_all(
    some.lists(
        some.one_of(
            some.none(),
            some.floats(-1e300, 1e300),
            some.sampled_from([NAN, INF, 1.0, 1.0 + 2e-16]),
        )
    )
)
def test_quantiles_are_exact_for_arbitrary_doubles(spark, values):
    probabilities = (0, 0.25, 0.5, 0.9, 1)
    [actual] = exact_quantiles(
        create_literal_df(spark, [(value,) for value in values], "x double"),
        ["x"],
        probabilities,
    )
    finite_values = [
        value for value in values if value is not None and np.isfinite(value)
    ]
    assert actual == (
        pytest.approx(tuple(np.quantile(finite_values, probabilities)), rel=1e-12)
        if finite_values
        else None
    )


def test_quantiles_are_exact_for_dense_values_requiring_multiple_scans(spark):
    values = np.concatenate(
        [1e9 + np.random.default_rng(0).random(20_000) * 1e-2, [1e9 + 5e5, -3]]
    )
    df = create_literal_df(spark, [(value,) for value in values.tolist()], "x double")
    quartiles, negated_quartiles = exact_quantiles(df, ["x", "-x"])
    assert quartiles == pytest.approx(
        tuple(np.quantile(values, [0.25, 0.5, 0.75])), rel=1e-15
    )
    assert negated_quartiles == pytest.approx(
        tuple(np.quantile(-values, [0.25, 0.5, 0.75])), rel=1e-15
    )


def test_each_iqr_fence_is_computed_after_removing_earlier_outliers(spark):
    rng = np.random.default_rng(0)
    remaining = data = rng.lognormal(0, 1, (400, 1)) * rng.lognormal(0, 0.5, (400, 4))
    expected = []
    for column in range(4):
        q1, q3 = np.quantile(remaining[:, column], [0.25, 0.75])
        expected.append(q3 + 1.5 * (q3 - q1))
        remaining = remaining[remaining[:, column] <= expected[-1]]
    df = create_literal_df(
        spark, data.tolist(), "a double, b double, c double, d double"
    )
    assert list(sequential_upper_fences(df, df.columns).values()) == pytest.approx(
        expected
    )
    assert sequential_upper_fences(
        create_literal_df(spark, [(1,), (2,), (3,), (10,)], "x int"), ["x"]
    ) == {"x": 9.25}


def test_duplicates_of_one_row_are_spread_across_partitions(lopsided, lopsided_frame):
    duplicates_df = find_duplicate_rows(lopsided_frame.select("g"), copies_per_task=64)
    group_sizes = Counter(row[0] for row in lopsided)
    assert_rows(
        duplicates_df,
        [
            (group, occurrence)
            for group, size in group_sizes.items()
            for occurrence in range(2, size + 1)
        ],
    )
    assert (
        duplicates_df.withColumn("task", spark_partition_id())
        .where("g = 'big'")
        .select("task")
        .distinct()
        .count()
        > 1
    )


def test_constant_columns_have_no_correlation_or_density(spark):
    df = create_literal_df(
        spark,
        [(0.1, 1.0, 5.0), (0.1, 2.0, None), (0.1, 4.0, NAN)],
        "flat double, x double, lone double",
    )
    correlations = {
        (a, b): r for a, b, _, r in correlation_matrix(df, df.columns).collect()
    }
    assert correlations.pop(("x", "x")) == 1
    assert set(correlations.values()) == {None}
    assert density_by_class(df.withColumn("c", lit("c")), "flat", "c", [0, 1]).isEmpty()


@pytest.mark.parametrize("n_tasks", [1, 7])
def test_correlations_are_accurate_with_large_offsets_and_across_partitions(
    spark, n_tasks
):
    df = spark.range(700, numPartitions=n_tasks).selectExpr(
        "1e9 + id % 13 AS far",
        "id div 100 AS per_task",
        "if(id % 5 = 0, NULL, id % 13 - id / 70) AS gappy",
    )
    expected = df.toPandas().eval("far = far - 1e9").corr()
    actual_df = correlation_matrix(df, df.columns).drop("n_pairs")
    assert_rows(
        actual_df,
        [(a, b, float(expected[a][b])) for a in expected for b in expected],
        tolerance=1e-5,
    )


def test_constraint_errors_describe_the_violation(spark):
    def make_df(*values):
        return create_literal_df(spark, values, "id int, name string")

    validate_constraints(make_df((1, "a"), (2, "a")), ["id"], ["name"])
    with pytest.raises(ConstraintError, match="occurs 2 times"):
        validate_constraints(make_df((1, "a"), (1, "b")), ["id"])
    for df_with_null in (make_df((None, "a")), make_df((1, None))):
        with pytest.raises(ConstraintError, match="null"):
            validate_constraints(df_with_null, ["id"], ["name"])


def test_collect_and_broadcast_respect_size_limits(spark):
    numbers_df = spark.range(10)
    for max_bytes, strategy in [(79, "SortMergeJoin"), (80, "BroadcastHashJoin")]:
        joined_df = spark.range(20).join(
            SizedJoinSide(numbers_df, max_bytes).hinted, "id"
        )
        assert_rows(joined_df, numbers_df.collect())
        assert strategy in get_physical_plan(joined_df)
    with pytest.raises(ValueError, match="more than 9 numbers"):
        collect_at_most(numbers_df, 9, "numbers")
