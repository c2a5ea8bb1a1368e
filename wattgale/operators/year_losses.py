"""Monte Carlo simulation of year-loss tables from fitted models, and the return levels derived from them."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattgale.domain import PERILS
from wattgale.functions.columns import named_aggregates, lookup, with_columns
from wattgale.functions.kernels import sample_annual_losses
from wattgale.functions.numbers import sorted_quantile
from wattgale.operators.quantiles import exact_quantiles

RETURN_PERIODS = (2, 5, 10, 20, 50, 100, 200, 500)

# Number of years sampled per block. Even with a loss on every day, a block's samples take under 100 MB.
_BLOCK_YEARS = 12_500


def sample_years(
    models: DataFrame, keys: Sequence[str], n_years: int, seed_expr: str
) -> DataFrame:
    """Simulate one row per `keys` group and sim_year, with each peril's loss days and loss, and the total_loss.

    Each peril has a Poisson-distributed number of loss days per year, with each loss drawn from its model's losses or
    tail. The simulation is split into blocks of years that are distributed across the cluster. Each block is seeded
    only by its position and `seed_expr`, a SQL expression over the keys, so the results are deterministic regardless
    of partitioning or task retries.
    """
    keys = list(keys)
    model_template = "first(struct(per_year, losses, tail)) FILTER (WHERE peril = '{}')"
    pivoted = models.groupBy(*keys).agg(
        *named_aggregates(**{peril: model_template.format(peril) for peril in PERILS})
    )
    blocks = with_columns(
        pivoted,
        stream=seed_expr,
        first_year=f"explode(sequence(1, {n_years}, {_BLOCK_YEARS}))",
    )

    def sample_block(block: pa.RecordBatch) -> pa.RecordBatch:
        first_year = block["first_year"][0].as_py()
        block_size = min(_BLOCK_YEARS, n_years + 1 - first_year)
        columns = {key: pa.repeat(block[key][0], block_size) for key in keys}
        columns["sim_year"] = np.arange(
            first_year, first_year + block_size, dtype=np.int32
        )
        for peril_index, peril in enumerate(PERILS):
            model = block[peril][0]
            columns[f"{peril}_days"], columns[f"{peril}_loss"] = sample_annual_losses(
                [block["stream"][0].as_py(), peril_index, first_year],
                block_size,
                model["per_year"].as_py(),
                model["losses"].values.to_numpy(),
                model["tail"].as_py(),
            )
        return pa.record_batch(columns)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sample_block(batch.slice(offset, 1))
            for batch in batches
            for offset in range(batch.num_rows)
        )

    dtypes = dict(models.dtypes)
    fields = [*(f"{key} {dtypes[key]}" for key in keys), "sim_year INT"]
    fields += [f"{peril}_days INT, {peril}_loss DOUBLE" for peril in PERILS]
    # Blocks are small but compute-heavy, so assign them round-robin. Size-based partitioning would yield one task.
    partition_expr = f"int(pmod(xxhash64({', '.join(keys)}), 1000000) + first_year DIV {_BLOCK_YEARS})"
    n_partitions = models.sparkSession.sparkContext.defaultParallelism
    repartitioned = with_columns(blocks, turn=partition_expr).repartitionById(
        n_partitions, "turn"
    )
    loss_cols = [f"{peril}_loss" for peril in PERILS]
    return repartitioned.mapInArrow(sample_partition, ", ".join(fields)).selectExpr(
        *keys,
        "sim_year",
        *(f"{peril}_days" for peril in PERILS),
        *loss_cols,
        f"{' + '.join(loss_cols)} AS total_loss",
    )


def build_loss_curves(year_losses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each `keys` group's annual losses into sorted storm, flood and total arrays, and compute sampled_eal.

    The array length equals the number of simulated years, a setting that does not grow with the data.
    """
    curves = {
        name: f"sort_array(collect_list({name}_loss))" for name in (*PERILS, "total")
    }
    return year_losses.groupBy(*keys).agg(
        *named_aggregates(**curves, sampled_eal="avg(total_loss)")
    )


def level(curve: str, return_period: str | int) -> str:
    """Return SQL for a curve's return level: the annual loss exceeded on average once every `return_period` years."""
    return sorted_quantile(curve, f"1 - 1 / {return_period}")


def return_levels(
    year_losses: DataFrame,
    keys: Sequence[str],
    n_groups: int,
    return_periods: Sequence[int] = RETURN_PERIODS,
) -> DataFrame:
    """Compute the return level of each peril and of the total at each return period, grouped by `keys`.

    `n_groups` is an upper bound on the number of groups. Return levels are not additive across perils. Only years
    whose loss is close to a return level are shuffled.
    """
    loss_types = (*PERILS, "total")
    period_by_quantile = {1 - 1 / period: period for period in return_periods}
    unpivot_expr = f"posexplode(array({', '.join(f'{loss_type}_loss' for loss_type in loss_types)})) AS (kind, loss)"
    long_df = year_losses.selectExpr(*keys, unpivot_expr)
    levels = exact_quantiles(
        long_df,
        [*keys, "kind"],
        "loss",
        list(period_by_quantile),
        "level",
        len(loss_types) * n_groups,
    )
    peril_expr = lookup("kind", dict(enumerate(loss_types)))
    period_expr = lookup("q", period_by_quantile)
    return levels.selectExpr(
        *keys, f"{peril_expr} AS peril", f"{period_expr} AS return_years", "level"
    )
