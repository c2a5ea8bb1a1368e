"""Test fitted and sampled results on the sample tables against reference models built from SQL and solved by convolution."""

from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from tests import brute_force
from tests.support import run_reference_sql, day, published
from wattgale.domain import MODEL_SETTINGS
from wattgale.functions.kernels import fit_pareto
from wattgale.operators import severity, year_losses
from wattgale.plans.risk_release import publish_model
from wattgale.queries import build_feed_facts
from wattgale.queries.losses import loss_model, loss_model_run
from wattgale.sources.publishing import ReleaseStore
from wattgale.sources.storage import materialise


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return loss_model(spark, data_dir)


@pytest.fixture(scope="module")
def daily(data_dir):
    """Return (year, daily loss) pairs keyed by region (None for the portfolio) and peril."""
    losses_by_scope = defaultdict(list)
    for row in run_reference_sql("scope_losses", data_dir).to_pylist():
        losses_by_scope[row["region_id"], row["peril"]].append(
            (row["day"].year, row["loss"])
        )
    return losses_by_scope


def fit_peril(peril: str, losses, tail_fraction: float = 0.1) -> tuple:
    losses, tail = np.sort(list(losses)), None
    if len(losses) >= 20:
        threshold = np.quantile(losses, 1 - tail_fraction)
        if len(excesses := losses[losses > threshold * (1 + 1e-9)] - threshold):
            shape, scale = fit_pareto(excesses)
            tail = {
                "threshold": threshold,
                "excesses": len(excesses),
                "shape": min(shape, 0.9),
                "scale": scale,
            }
    return len(losses) / len(MODEL_SETTINGS.years[peril]), losses, tail


def fit_region_perils(daily, region_id=None, peril="total") -> list[tuple]:
    return [
        fit_peril(name, (loss for _, loss in daily[region_id, name]))
        for name in MODEL_SETTINGS.years
        if peril in (name, "total")
    ]


def test_tail_fits_maximize_likelihood(model, daily):
    tails = {
        (row.region_id, row.peril): row
        for row in severity.fit_tails(model.all_models).collect()
    }
    reference_fits = {key: fit_region_perils(daily, *key)[0] for key in list(daily)}
    assert set(tails) == {key for key, (_, _, tail) in reference_fits.items() if tail}
    for key, row in tails.items():
        _, losses, tail = reference_fits[key]
        assert (row.threshold, row.excesses) == (
            pytest.approx(tail["threshold"]),
            tail["excesses"],
        )
        excesses = losses[-row.excesses :] - tail["threshold"]
        max_log_likelihood = brute_force.max_pareto_log_likelihood(excesses)
        assert (
            brute_force.pareto_log_likelihood(excesses, row.fitted_shape, row.scale)
            >= max_log_likelihood - 1e-8
        )


def test_tail_fits_are_balanced_across_partitions(spark, model):
    partition_ids = (
        severity.with_tail_fits(model.all_models)
        .selectExpr("spark_partition_id() AS task", "tail")
        .toPandas()
        .task
    )
    assert (
        partition_ids.value_counts().max()
        <= 2 + len(partition_ids) / spark.sparkContext.defaultParallelism
    )


def test_return_levels_match_exact_distribution(model, daily):
    curves = defaultdict(list)
    for row in model.return_levels(model.all_models).orderBy("return_years").collect():
        curves[row.region_id, row.peril].append(row.level)
    assert len(curves) == 3 * (model.hazards.portfolio.count() + 1)
    for key, levels in curves.items():
        assert levels == sorted(levels) and levels[0] >= 0
        for return_years, level in ((2, levels[0]), (500, levels[-1])):
            brute_force.assert_return_level(
                level, return_years, fit_region_perils(daily, *key)
            )


def test_sampled_years_are_independent_of_other_scopes_and_partitioning(model):
    models_df = materialise(severity.with_tail_fits(model.all_models), "models")

    def sample_portfolio_years(df):
        years_df = year_losses.sample_years(
            df, severity.SCOPE_KEY, 30_000, "xxhash64(region_id)"
        )
        return years_df.where("region_id IS NULL").toArrow().sort_by("sim_year")

    assert sample_portfolio_years(models_df.repartition(5)).equals(
        sample_portfolio_years(models_df.where("region_id IS NULL"))
    )


def test_seeds_give_distinct_results_and_first_seed_matches_year_loss_table(
    model, daily
):
    years_pdf = model.sample(model.portfolio_models).toPandas()
    assert sorted(years_pdf.sim_year) == list(range(1, 100_001))
    assert abs(years_pdf.storm_days.corr(years_pdf.flood_days)) < 0.02
    spread_pdf = model.seed_spread.toPandas().sort_values("seed")
    assert (
        spread_pdf.seed.tolist() == list(range(2030, 2040))
        and spread_pdf.rp200.is_unique
    )
    assert spread_pdf.rp200.iloc[0] == pytest.approx(
        years_pdf.total_loss.quantile(0.995), rel=1e-9
    )
    assert set(zip(spread_pdf.rp200_min, spread_pdf.rp200_max)) == {
        (spread_pdf.rp200.min(), spread_pdf.rp200.max())
    }
    for level in (spread_pdf.rp200.min(), spread_pdf.rp200.max()):
        brute_force.assert_return_level(level, 200, fit_region_perils(daily))


def test_bootstrap_runs_match_models_fitted_to_their_resampled_years(model, daily):
    runs = model.history_bootstrap.collect()
    assert (
        sorted(row.run for row in runs) == list(range(1, 31))
        and len({tuple(row.storm_years) for row in runs}) == 30
    )
    for row in runs:
        peril_fits = []
        for peril, record_years in MODEL_SETTINGS.years.items():
            resampled = row[f"{peril}_years"]
            assert (
                resampled == sorted(resampled)
                and len(resampled) == len(record_years)
                and set(resampled) < set(record_years)
            )
            peril_fits.append(
                fit_peril(
                    peril,
                    (
                        loss
                        for year, loss in daily[None, peril]
                        for _ in range(resampled.count(year))
                    ),
                )
            )
        brute_force.assert_return_level(row.rp200, 200, peril_fits)
    quantiles = np.quantile([row.rp200 for row in runs], [0.1, 0.5, 0.9])
    assert [runs[0].rp200_p10, runs[0].rp200_p50, runs[0].rp200_p90] == pytest.approx(
        quantiles
    )


def test_every_sensitivity_variant_is_recalibrated(model, data_dir):
    properties = dict(
        model.hazards.portfolio.select("region_id", "properties").collect()
    )
    gusts_pdf = (
        run_reference_sql("damaging_gusts", data_dir)
        .to_pandas()
        .query("region_id in @properties.keys()")
    )
    daily_flood = (
        run_reference_sql("flood_losses", data_dir)
        .to_pandas()
        .groupby("day")
        .loss.sum()
    )
    events = model.hazards.events.where(
        "fits = 'storm' AND wind_claims IS NOT NULL"
    ).collect()

    def filter_years(series, years):
        return series[[loss_date.year in years for loss_date in series.index]]

    rows = model.sensitivity.collect()
    assert len(rows) == 6 + len(events)
    base_rp200 = next(row.rp200 for row in rows if row.variant == "base")
    levels = [row.rp200 for row in rows]
    assert {(row.rp200_low, row.rp200_high) for row in rows} == {
        (min(levels), max(levels))
    } and min(levels) > 0
    for row in rows:
        power = {"power_2": 2, "power_4": 4}.get(row.variant, 3)
        tail_fraction = {"tail_5": 0.05, "tail_20": 0.2, "tail_none": 0}.get(
            row.variant, 0.1
        )
        loss_index = (
            gusts_pdf.region_id.map(properties)
            * (gusts_pdf.gust_ms / gusts_pdf.threshold - 1) ** power
        )
        daily_storm = loss_index.groupby(gusts_pdf.day).sum()
        fit_events = [
            event for event in events if row.event_id in (None, event.event_id)
        ]
        storm_scale = sum(e.wind_claims for e in fit_events) / sum(
            daily_storm.loc[e.start_day : e.end_day].sum() for e in fit_events
        )
        flood_scale = (
            863e6 - storm_scale * filter_years(daily_storm, [2023]).sum()
        ) / filter_years(daily_flood, [2023]).sum()
        scaled = {
            "storm": daily_storm * storm_scale,
            "flood": (daily_flood * flood_scale).loc[lambda losses: losses > 0],
        }
        peril_fits = [
            fit_peril(peril, filter_years(scaled[peril], years), tail_fraction)
            for peril, years in MODEL_SETTINGS.years.items()
        ]
        eal = sum(rate * losses.mean() for rate, losses, _ in peril_fits if rate)
        expected = (storm_scale, flood_scale, eal, 100 * (row.rp200 / base_rp200 - 1))
        assert (
            row.storm_scale,
            row.flood_scale,
            row.eal,
            row.change_pct,
        ) == pytest.approx(expected)
        brute_force.assert_return_level(row.rp200, 200, peril_fits)


def test_published_metrics_are_consistent_and_match_reference_sql(
    spark, model, daily, data_dir, tmp_path
):
    releases = ReleaseStore(spark, str(tmp_path))
    publish_model(model, build_feed_facts(spark, data_dir), releases, day("2026-09-18"))
    read_records = partial(published, releases)
    regions, [portfolio], [meta] = (
        read_records("regions"),
        read_records("portfolio"),
        read_records("meta"),
    )
    expected_eal = {
        (row["region_id"], row["peril"]): row["eal"]
        for row in run_reference_sql("annual_losses", data_dir).to_pylist()
    }
    actual_eal = {
        (row["region_id"], peril): row[f"{peril}_eal"]
        for row in regions
        for peril in MODEL_SETTINGS.years
    }
    assert actual_eal == pytest.approx(expected_eal)
    for metric_col, rank_col in (
        ("eal", "eal_rank"),
        ("cost_per_property", "cost_rank"),
    ):
        ranked = sorted(
            (-row[metric_col], row["region_id"], row[rank_col]) for row in regions
        )
        assert [rank for *_, rank in ranked] == list(range(1, len(regions) + 1))
    for row in regions:
        for return_years in (10, 200):
            brute_force.assert_return_level(
                row[f"rp{return_years}"],
                return_years,
                fit_region_perils(daily, row["region_id"]),
            )
        total_eal = sum(
            expected_eal[row["region_id"], peril] for peril in MODEL_SETTINGS.years
        )
        expected_cost = (
            pytest.approx(total_eal / row["properties"], abs=0.005)
            if row["properties"]
            else None
        )
        assert row["cost_per_property"] == expected_cost
        for peril, record_years in MODEL_SETTINGS.years.items():
            losses = [loss for _, loss in daily.get((row["region_id"], peril), [])]
            expected = (len(losses) / len(record_years), np.mean(losses or 0))
            assert (
                row[f"{peril}_days_per_year"],
                row[f"{peril}_loss_per_day"],
            ) == pytest.approx(expected)
    assert all(
        any(row[name] for row in regions)
        for name in ("rp10", "cost_per_property", "flood_loss_per_day")
    )

    brute_force.assert_return_level(
        portfolio["storm_rp200"], 200, fit_region_perils(daily, peril="storm")
    )
    assert portfolio["sampled_eal"] == pytest.approx(
        model.sample(model.portfolio_models).toPandas().total_loss.mean()
    )
    assert portfolio["sampled_eal"] > 0 and portfolio["storm_rp200"] > 0

    assert (portfolio["eal"], portfolio["model_2023"]) == pytest.approx(
        (sum(expected_eal.values()), 863e6)
    )
    levels = {
        (row["peril"], row["return_years"]): row["level"]
        for row in portfolio["return_levels"]
    }
    assert (portfolio["rp10"], portfolio["flood_rp200"]) == pytest.approx(
        (levels["total", 10], levels["flood", 200])
    )
    assert (
        len(levels),
        len(portfolio["loss_history"]),
        len(portfolio["worst_days"]),
    ) == (24, 47, 5)
    assert portfolio["loss_history"][0]["flood"] is None

    base_variant = next(
        row for row in read_records("sensitivity") if row["variant"] == "base"
    )
    assert base_variant["event_id"] is None and base_variant["rp200"] == pytest.approx(
        portfolio["rp200"]
    )
    assert (
        base_variant["rp200_min"] < base_variant["rp200_max"]
        and base_variant["rp200_p10"] < base_variant["rp200_p90"]
    )
    assert all(
        row["days"] == sum(decile["days"] for decile in row["wind_deciles"])
        for row in read_records("prices")
    )
    assert len(read_records("checks")) == model.hazards.events.count()
    assert (meta["built"], meta["storm_years"], meta["sampled_years"]) == (
        "2026-09-18",
        [1979, 2025],
        100_000,
    )


def test_full_run_reports_six_control_totals(spark, data_dir):
    def get_expected_totals(query_name: str, column: str) -> tuple:
        values = run_reference_sql(query_name, data_dir)[column].to_pylist()
        return len(values), pytest.approx(sum(values))

    eal_by_scope = {
        (row["region_id"], row["peril"]): row["eal"]
        for row in run_reference_sql("annual_losses", data_dir).to_pylist()
    }
    sensitivity_row = next(
        row
        for row in run_reference_sql("loss_model_run", data_dir).to_pylist()
        if row["output"] == "sensitivity"
    )
    assert {
        row.output: (row.records, row.total)
        for row in loss_model_run(spark, data_dir).collect()
    } == {
        "regions": (len(eal_by_scope) // 2, pytest.approx(sum(eal_by_scope.values()))),
        "portfolio": (1, pytest.approx(sum(eal_by_scope.values()))),
        "checks": get_expected_totals("backtest", "model"),
        "sensitivity": (
            sensitivity_row["records"],
            pytest.approx(sensitivity_row["total"]),
        ),
        "prices": get_expected_totals("price_wind_summary", "days"),
        "meta": (1, 100_000),
    }
