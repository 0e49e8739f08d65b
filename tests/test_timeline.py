"""Test that slicing preserves timeline and path results and distributes hot keys across tasks."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.events import VIEW
from shoptrail.operators import measures
from shoptrail.operators.paths import (
    find_paths,
    find_view_led_paths,
    build_path_timeline,
)
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.operators.skew import (
    STRIDE_SETTING,
    HotKeys,
    join_skewed_lookup,
    salted_join,
)
from shoptrail.operators.steps import numbered_steps
from shoptrail.operators.timeline import scan
from shoptrail.session import settings
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.shops import CARTED, VIEWED, event, make_events_df
from tests.support.spark import get_physical_plan

ROW_COUNT = 90_000


@pytest.fixture(params=["whole", "sliced", "cut_inside_runs"])
def any_route(request):
    if request.param != "whole":
        request.getfixturevalue(request.param)


@pytest.fixture
def skewed(spark):
    """Yield view events, a third of which share a null visitor ID and a single timestamp.

    Uses 32 shuffle partitions, with AQE disabled so they are not coalesced.
    """
    shuffle_conf = {
        STRIDE_SETTING: 64,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, shuffle_conf):
        yield spark.range(ROW_COUNT).select(
            F.col("id").alias("seq"),
            F.expr("CASE WHEN id % 3 > 0 THEN string(id % 9000) END").alias(
                "anonymous_id"
            ),
            F.timestamp_seconds(F.col("id") % 3).alias("received_at"),
            F.lit(VIEW).alias("kind"),
        )


def get_max_partition_share(df):
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / ROW_COUNT
    )


def test_measures_match_reference_implementation(spark, any_route):
    rng = random.Random(4)
    rows = [
        event(
            seq,
            product=rng.choice([None] * 12 + ["x", "y", "z"]),
            visitor=rng.choice(["a", "a", "", None, f"only{seq}"]),
            minute=rng.randrange(40),
        )
        for seq in range(400)
    ]
    expected = []
    for visitor in {row["anonymous_id"] for row in rows}:
        visitor_rows = [row for row in rows if row["anonymous_id"] == visitor]
        visitor_rows.sort(key=lambda row: (row["received_at"], row["seq"]))
        product_ids = [row["properties"]["product_id"] for row in visitor_rows]
        structs = [{"product_id": product_id} for product_id in product_ids]
        for index, row in enumerate(visitor_rows):
            preceding = list(filter(None, product_ids[:index]))
            following = list(filter(None, product_ids[index + 1 :]))
            expected.append(
                (
                    row["seq"],
                    len(preceding),
                    max(preceding, default=None),
                    min(filter(None, product_ids), default=None),
                    max(filter(None, product_ids), default=None),
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                    [None, *structs][index],
                    [*structs, None][index + 1],
                    structs[index + 1 : index + 5],
                )
            )

    measures_by_name = {
        "count_before": measures.count_before(F.isnotnull("product_id")),
        "max_before": measures.max_before("product_id"),
        "overall_min": measures.overall_min("product_id"),
        "overall_max": measures.overall_max("product_id"),
        "last_before": measures.last_before("product_id"),
        "first_after": measures.first_after("product_id"),
        "previous_row": measures.previous_row("product_id"),
        "next_row": measures.next_row("product_id"),
        "next_rows": measures.next_rows(4, "product_id"),
    }
    result_df = scan(make_events_df(spark, rows), ["anonymous_id"], **measures_by_name)
    assert_same_rows(to_tuples(result_df.select("seq", *measures_by_name)), expected)


@pytest.mark.parametrize(
    ("find", "pattern"), [(find_paths, "V*C|V+"), (find_view_led_paths, "V+C?")]
)
def test_paths_match_regex_for_all_short_timelines(spark, any_route, find, pattern):
    sequences = (
        codes for length in range(1, 7) for codes in product("VCO", repeat=length)
    )
    timelines = {"".join(codes): codes for codes in sequences}
    timelines["all in a row"] = "".join(timelines)
    event_names = {"V": VIEWED, "C": CARTED, "O": None}
    steps = [
        (visitor, *step)
        for visitor, codes in timelines.items()
        for step in enumerate(codes)
    ]
    rows = [
        event(seq, event_names[code], str(index), visitor=visitor, minute=index // 3)
        for seq, (visitor, index, code) in enumerate(steps)
    ]
    random.Random(0).shuffle(rows)

    paths_df = find(make_events_df(spark, rows)).select(
        "anonymous_id", "steps.product_id", "carted"
    )

    expected = [
        (
            visitor,
            [str(index) for index in range(*match.span())],
            match.group().endswith("C"),
        )
        for visitor, codes in timelines.items()
        for match in re.finditer(pattern, "".join(codes))
    ]
    assert_same_rows(to_tuples(paths_df), expected)


def test_step_numbering_is_distributed_for_single_run_with_tied_timestamps(skewed):
    steps_df = numbered_steps(skewed)
    assert get_max_partition_share(steps_df.filter("depth > 0")) < 0.08
    assert (
        steps_df.filter("anonymous_id IS NULL AND depth = seq / 3 + 1").count()
        == ROW_COUNT // 3
    )


def test_hot_key_is_sliced_only_at_path_boundaries(skewed):
    events_df = skewed.withColumn("kind", F.expr("IF(seq % 6 = 0, 'other', 'view')"))
    timeline = build_path_timeline(events_df)
    sliced_df = timeline.sliced(events_df)

    assert timeline.cuts_cleanly
    assert get_max_partition_share(sliced_df) < 0.08
    slices = sliced_df.filter("anonymous_id IS NULL").groupBy(*timeline.partition)
    slice_ends_df = slices.agg(F.max("seq").alias("seq"))
    assert to_tuples(slice_ends_df.filter("seq % 6 > 0").select("seq")) == [
        (ROW_COUNT - 3,)
    ]


@pytest.mark.parametrize("every", [600, ROW_COUNT])
def test_long_paths_are_distributed_across_tasks_and_reassembled(skewed, every):
    events_df = skewed.withColumns(
        {
            "kind": F.expr(f"IF(seq % {every} = 0, 'other', 'view')"),
            "product_id": F.col("seq").cast("string"),
            "product_type": F.lit("shoe"),
        }
    )
    assert (
        get_max_partition_share(build_path_timeline(events_df).sliced(events_df)) < 0.08
    )

    paths_df = (
        find_paths(events_df).filter("anonymous_id IS NULL").select("steps.product_id")
    )
    starts = range(0, ROW_COUNT, every)
    expected = [
        ([str(seq) for seq in range(start + 3, start + every, 3)],) for start in starts
    ]
    assert_same_rows(to_tuples(paths_df), expected)


def test_scan_rebalances_input_already_partitioned_by_key(skewed):
    partitioned_df = skewed.repartition("anonymous_id")
    counts_df = scan(partitioned_df, ["anonymous_id"], earlier=measures.count_before())
    assert get_max_partition_share(partitioned_df) > 1 / 3
    assert get_max_partition_share(counts_df.filter("earlier >= 0")) < 0.08


def test_global_row_numbering_is_distributed(skewed):
    numbered_df = with_global_row_number(skewed, ["seq"], "number").filter(
        "number = seq + 1"
    )
    assert numbered_df.count() == ROW_COUNT
    assert get_max_partition_share(numbered_df) < 0.08


def test_salted_join_distributes_hot_key_and_matches_each_row_once(skewed):
    hot_keys = HotKeys.sample(skewed, ["anonymous_id"])
    visitors_df = skewed.select("anonymous_id").distinct()
    joined_df = salted_join(skewed, visitors_df, hot_keys)
    assert hot_keys.count == 1
    assert joined_df.count() == ROW_COUNT
    assert get_max_partition_share(joined_df) < 0.08
    assert (
        salted_join(skewed, visitors_df.dropna(), hot_keys, "left_anti").count()
        == ROW_COUNT // 3
    )


def test_join_to_aggregated_lookup_uses_aqe_skew_join(spark, skewed):
    aqe_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
    }
    with settings(spark, aqe_conf):
        joined_df = join_skewed_lookup(
            skewed, skewed.groupBy("anonymous_id").count(), "anonymous_id"
        )
        assert len(joined_df.collect()) == ROW_COUNT
        assert "skew=true" in get_physical_plan(joined_df)
