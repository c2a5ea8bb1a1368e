"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import math

import numpy as np


def pareto_log_likelihood(excesses: np.ndarray, shape: float, scale):
    """Return the mean log-likelihood of a generalised Pareto distribution for a scalar or array `scale`."""
    scaled_excesses = shape * np.multiply.outer(1 / np.asarray(scale), excesses)
    with np.errstate(invalid="ignore", divide="ignore"):
        log_likelihood = -np.log(scale) - (1 + 1 / shape) * np.log1p(
            scaled_excesses
        ).mean(axis=-1)
    return np.where(scaled_excesses.min(axis=-1) > -1, log_likelihood, -np.inf)


def max_pareto_log_likelihood(excesses: np.ndarray) -> float:
    """Return the maximum mean log-likelihood found by a coarse-to-fine grid search over shape and scale."""
    shapes = np.concatenate([np.linspace(-1, 3, 60), np.linspace(3, 30, 20)])
    scales = np.geomspace(excesses.min() / 10, excesses.max() * 2, 200)
    best = -np.log(excesses.max())
    for radius in (0.5, 0.1, 0.02, 0.004, 0.0005):
        log_likelihoods = np.array(
            [
                pareto_log_likelihood(excesses, shape or 1e-12, scales)
                for shape in shapes
            ]
        )
        shape_idx, scale_idx = np.unravel_index(
            log_likelihoods.argmax(), log_likelihoods.shape
        )
        best = max(best, log_likelihoods.max())
        offsets = np.linspace(-radius, radius, 21)
        shapes, scales = np.maximum(shapes[shape_idx] + offsets, -1), scales[
            scale_idx
        ] * np.exp(offsets)
    return best


def annual_loss_cdf(amount: float, perils: list[tuple], n_bins: int = 2**15) -> float:
    """Return the probability that the annual loss is at most `amount`, using FFT convolution instead of sampling.

    Each peril is a tuple of (annual rate, sorted losses, tail fit or None). Each loss is split between two adjacent
    bins to preserve the mean. Any year with a single loss above `amount` counts as an exceedance.
    """
    bin_width = amount / n_bins
    rates = np.zeros(4 * n_bins)
    for annual_rate, losses, tail in perils:
        values = losses[: len(losses) - (tail["excesses"] if tail else 0)]
        weights = np.ones(len(values))
        if tail:
            exp_quantiles = -np.log((np.arange(400_000) + 0.5) / 400_000)
            shape = tail["shape"] or 1e-12
            values = np.append(
                values,
                tail["threshold"]
                + tail["scale"] * np.expm1(shape * exp_quantiles) / shape,
            )
            weights = np.append(
                weights,
                np.full(len(exp_quantiles), tail["excesses"] / len(exp_quantiles)),
            )
        fraction, bin_idx = np.modf(values[values <= amount] / bin_width)
        weights = weights[values <= amount] * annual_rate / max(len(losses), 1)
        rates += np.bincount(bin_idx.astype(int), weights * (1 - fraction), len(rates))
        rates += np.bincount(bin_idx.astype(int) + 1, weights * fraction, len(rates))
    damping = np.exp(-20 * np.arange(len(rates)) / len(rates))
    total_rate = sum(annual_rate for annual_rate, _, _ in perils)
    return float(
        (np.fft.irfft(np.exp(np.fft.rfft(rates * damping) - total_rate)) / damping)[
            : n_bins + 1
        ].sum()
    )


def assert_return_level(
    level: float, return_period: int, perils: list[tuple], n_samples: int = 100_000
) -> None:
    """Assert that a return level is within five standard errors of the true quantile, with a 1% tolerance."""
    p = 1 - 1 / return_period
    margin = 5 * math.sqrt(p * (1 - p) / n_samples)
    if level == 0:
        assert math.exp(-sum(annual_rate for annual_rate, _, _ in perils)) >= p - margin
    else:
        assert annual_loss_cdf(level / 0.99, perils) >= p - margin
        assert annual_loss_cdf(level / 1.01, perils) <= p + margin


def simplify(ring: list, tolerance: float) -> list[int]:
    """Simplify a closed ring with recursive Douglas-Peucker and return the indices of the retained vertices."""

    def simplify_segment(first: int, last: int) -> list[int]:
        (x1, y1), (x2, y2) = ring[first], ring[last]
        areas = {
            i: abs((x2 - x1) * (ring[i][1] - y1) - (y2 - y1) * (ring[i][0] - x1))
            for i in range(first + 1, last)
        }
        split = max(areas, key=areas.get, default=None)
        if split is None or areas[split] <= tolerance * math.dist(
            ring[first], ring[last]
        ):
            return []
        return [*simplify_segment(first, split), split, *simplify_segment(split, last)]

    end = len(ring) - 1
    farthest = max(
        range(len(ring)),
        key=lambda i: (ring[i][0] - ring[0][0]) ** 2 + (ring[i][1] - ring[0][1]) ** 2,
    )
    return sorted(
        {
            0,
            *simplify_segment(0, farthest),
            farthest,
            *simplify_segment(farthest, end),
            end,
        }
    )
