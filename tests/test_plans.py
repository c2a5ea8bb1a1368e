"""Test the physical plan properties that affect performance at scale."""

import re

import pytest

from wattgale.operators import calibration, joins
from wattgale.operators.joins import broadcast_if_small
from wattgale.queries import (
    downloads,
    build_feed_facts,
    hazards,
    losses,
    marts,
    price_study,
    quality,
)
from wattgale.sources.tables import Tables


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def event_join(spark, data_dir):
    unscaled_df = calibration.build_loss_table(
        storm=losses.storm_losses(spark, data_dir)
    )
    return calibration.compute_event_losses(
        unscaled_df, Tables(spark, data_dir)["loss_events"]
    )


@pytest.mark.parametrize(
    "query",
    [
        downloads.stale_windows,
        downloads.split_by_validity,
        marts.target_pace,
        marts.region_summary,
        marts.wind_bands,
        quality.gap_runs,
        hazards.assign_regions,
        hazards.gust_thresholds,
        price_study.wind_deciles,
        event_join,
    ],
)
def test_plan_has_no_nested_loop_joins_single_partitions_or_python_udfs(
    spark, data_dir, plan, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython",
        plan(query(spark, data_dir)),
    )


def test_regional_mix_is_partially_aggregated_and_shuffled_once_before_explode(
    spark, data_dir, plan
):
    operators = parse_operators(plan(build_feed_facts(spark, data_dir)["regional_mix"]))
    assert operators.count("Exchange") == 1
    shuffle_index = operators.index("Exchange")
    assert (
        operators[shuffle_index - 1] == "HashAggregate"
        and "Generate" in operators[shuffle_index:]
    )


def test_scans_prune_unused_large_columns(spark, data_dir, plan):
    assert "body" not in plan(downloads.latest_downloads(spark, data_dir))
    intensity_plan = plan(build_feed_facts(spark, data_dir)["regional_intensity"])
    assert (
        "generationmix" not in intensity_plan
        and "LessThanOrEqual(intensity.forecast,1000)" in intensity_plan
    )


@pytest.mark.parametrize(
    ("max_rows", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_broadcast_depends_on_row_count_not_compressed_size(
    spark, plan, tmp_path, max_rows, join
):
    spark.range(100).write.parquet(f"{tmp_path}/a side")
    right_df = broadcast_if_small(spark.read.parquet(f"{tmp_path}/a side"), max_rows)
    assert join in parse_operators(plan(spark.range(10**9).join(right_df, "id")))


def test_small_file_above_row_limit_is_not_broadcast(spark, plan, tmp_path):
    spark.range(joins.MAX_BROADCAST_ROWS + 1).selectExpr("0L AS id").write.parquet(
        f"{tmp_path}/side"
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 2**17
    right_df = broadcast_if_small(spark.read.parquet(f"{tmp_path}/side"))
    assert "SortMergeJoin" in parse_operators(
        plan(spark.range(10**9).join(right_df, "id"))
    )


def test_json_is_parsed_once_after_join_and_reused_for_facts_and_failures(
    spark, data_dir, plan
):
    facts = build_feed_facts(spark, data_dir)
    before_join, join, after_join = plan(facts.parse_documents("national")).rpartition(
        ") BroadcastHashJoin"
    )
    assert join and "from_json" in after_join and "from_json" not in before_join
    parsed_files = set(facts.documents("national").inputFiles())
    for name in ("national_intensity", "pending"):
        assert "from_json" not in plan(facts[name]) and parsed_files <= set(
            facts[name].inputFiles()
        )


def test_recent_marts_push_down_start_date_filter_to_regional_feed_scan(
    spark, data_dir, plan
):
    assert re.search(
        r"GreaterThanOrEqual\(period_from,202\d",
        plan(marts.region_half_hour(spark, data_dir)),
    )


def test_assign_regions_shuffles_points_once(spark, data_dir, plan):
    assert (
        len(
            re.findall(
                r"hashpartitioning\(code", plan(hazards.assign_regions(spark, data_dir))
            )
        )
        == 1
    )
