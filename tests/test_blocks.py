"""Check that groups split into blocks match unsplit window results and that no task receives a large group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridloom.operators.blocks import Blocks
from gridloom.operators.cuts import BLOCK, CUTS_PER_LIST, UniformBoundaries
from gridloom.operators.joins import join_lookup, null_safe_join
from gridloom.plans.inputs import RAW_DEMAND, load_raw_demand
from gridloom.session import BLOCK_ROWS_KEY, overridden
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(1500).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id % 200) END AS key",
        "nullif(pmod(hash(id), 40), 7) AS time",
        "id",
        "if(pmod(hash(id, 1), 30) = 0, id, NULL) AS value",
    )


@pytest.fixture(scope="module")
def blocks(spark, rows):
    with overridden(spark, {BLOCK_ROWS_KEY: 6}):
        return Blocks.plan(rows, ["key"], ["time", "id"])


@pytest.fixture(
    params=["true", "pmod(hash(id, 2), 9) = 0"],
    ids=["planned rows", "rows that leave blocks empty"],
)
def subset(request, rows):
    return rows.filter(request.param)


def unsplit_window(backward=False):
    direction = F.desc_nulls_first if backward else F.asc_nulls_last
    return Window.partitionBy("key").orderBy(direction("time"), direction("id"))


def test_only_large_groups_are_split(rows, blocks):
    assert blocks.cuts.last_block > CUTS_PER_LIST
    block_sizes = (
        blocks.split_rows(blocks.label(rows)).groupBy("key", BLOCK).count().collect()
    )
    assert {row.key for row in block_sizes} == {"hot", None}
    assert max(row["count"] for row in block_sizes) == 6


def test_small_groups_are_not_split(rows):
    assert not Blocks.plan(rows, ["key"], ["time", "id"]).is_split


def test_sliding_window_spans_multiple_blocks(subset, blocks):
    def window_columns(window):
        return {
            "back": F.lag("id", 20).over(window),
            "around": F.sum("id").over(window.rowsBetween(-3, 9)),
        }

    result = blocks.slide(
        subset,
        lambda padded: padded.withColumns(window_columns(blocks.window())),
        before=20,
        after=9,
    )
    assert_same_rows(
        result, subset.withColumns(window_columns(unsplit_window())).toArrow()
    )


def test_running_aggregates(subset, blocks):
    preceding_window = unsplit_window().rowsBetween(Window.unboundedPreceding, -1)
    result = blocks.running_sums(
        blocks.number(subset, "place"), {"sum": F.col("value")}, inclusive=False
    )
    expected = {
        "place": F.row_number().over(unsplit_window()),
        "sum": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        "max": F.max("value").over(preceding_window),
    }
    assert_same_rows(
        blocks.earlier_max(result, {"max": F.col("value")}),
        subset.withColumns(expected).toArrow(),
    )


@pytest.mark.parametrize("backward", [False, True])
def test_forward_and_backward_fill_span_all_null_blocks(subset, blocks, backward):
    expected = subset.withColumn(
        "value", F.last("value", ignorenulls=True).over(unsplit_window(backward))
    )
    assert_same_rows(
        blocks.carry(subset, {"value": F.col("value")}, backward), expected.toArrow()
    )


def test_totals_aggregate_over_entire_group(subset, blocks):
    expected = subset.withColumn("mean", F.avg("value").over(Window.partitionBy("key")))
    assert_same_rows(
        blocks.with_totals(subset, {"mean": F.avg("value")}), expected.toArrow()
    )


def test_large_block_summaries_are_split_recursively(spark, subset, blocks):
    def add_lead(padded):
        return padded.withColumn("ahead", F.lead("id", 9).over(blocks.window()))

    position_columns = {
        "place": F.row_number().over(unsplit_window()),
        "length": F.count("*").over(Window.partitionBy("key")),
    }
    next_non_null = F.last("value", ignorenulls=True).over(
        unsplit_window(backward=True)
    )
    with overridden(spark, {BLOCK_ROWS_KEY: 4}):
        assert (
            UniformBoundaries.above(UniformBoundaries.above(blocks.cuts, spark), spark)
            is not None
        )
        for result, expected in (
            (blocks.number(subset, "place", "length"), position_columns),
            (
                blocks.carry(subset, {"value": F.col("value")}, backward=True),
                {"value": next_non_null},
            ),
            (
                blocks.slide(subset, add_lead, after=9),
                {"ahead": F.lead("id", 9).over(unsplit_window())},
            ),
        ):
            assert_same_rows(result, subset.withColumns(expected).toArrow())


def test_skewed_key_is_split_with_default_config(spark):
    skewed = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS time", "id"
    )
    blocks = Blocks.plan(skewed, ["key"], ["time", "id"])
    assert (
        blocks.label(skewed)
        .groupBy(*blocks.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100_000
    )


def test_heavily_duplicated_rows_are_split_across_blocks(spark, awkward_dir, cramped):
    demand = load_raw_demand(spark, awkward_dir)
    blocks_per_id = (
        RAW_DEMAND.blocks(demand)
        .label(demand)
        .groupBy("demand_id")
        .agg(F.count_distinct(BLOCK).alias("n"))
    )
    assert blocks_per_id.agg(F.max("n")).first()[0] >= 5


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_unsalted_join(rows, cramped, how):
    lookup = rows.groupBy("key").count().filter("NOT key <=> '7'")
    assert_same_rows(
        join_lookup(rows, lookup, ["key"], how),
        null_safe_join(rows, lookup, ["key"], how).toArrow(),
    )


@pytest.mark.parametrize(
    ("width", "join"), [(100, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_byte_threshold(
    spark, cramped, capsys, width, join
):
    join_lookup(
        spark.range(5), spark.range(2).withColumn("text", F.lit("x" * width)), ["id"]
    ).explain()
    assert (
        next(
            line for line in capsys.readouterr().out.splitlines() if "Join" in line
        ).split()[1]
        == join
    )
