"""NumPy kernels that run on executors, each on a single bounded-size array assembled by Spark."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_pareto(excesses: np.ndarray) -> tuple[float, float]:
    """Return the maximum-likelihood shape (at least -1) and scale of a generalised Pareto distribution with location 0.

    For a given theta = shape / scale the optimal shape is mean(log(1 + theta * x)) (Grimshaw, 1993), which reduces the
    fit to a one-dimensional search. Each local maximum on a grid is refined by bisection on the gradient, and the best
    is compared with the boundary case of shape -1: the uniform distribution up to the maximum excess.
    """
    max_excess = excesses.max()
    x = excesses / max_excess

    def estimate_shape(theta: np.ndarray) -> np.ndarray:
        return np.log1p(np.outer(theta, x)).mean(axis=1)

    def is_likelihood_increasing(theta: np.ndarray) -> np.ndarray:
        scaled = np.outer(theta, x)
        shape = estimate_shape(theta)
        return shape > (1 + shape) * (scaled / (1 + scaled)).mean(axis=1)

    log_grid = np.concatenate(
        [-np.geomspace(30, 1e-5, 300), np.geomspace(2e-5, 2 - 2 * np.log(x.min()), 300)]
    )
    grid = np.expm1(log_grid)
    increasing = is_likelihood_increasing(grid)
    peaks = np.flatnonzero(increasing[:-1] & ~increasing[1:])
    low, high = grid[peaks], grid[peaks + 1]
    for _ in range(50):
        middle = (low + high) / 2
        below_peak = is_likelihood_increasing(middle)
        low, high = np.where(below_peak, middle, low), np.where(
            below_peak, high, middle
        )

    shapes = estimate_shape(high)
    fits = [
        (-np.log(scale) - shape - 1, shape, scale)
        for shape, scale in zip(shapes, shapes / high)
        if shape > -1
    ]
    # Put the uniform upper bound just above the maximum excess, so rounding cannot leave it outside the support.
    _, shape, scale = max([(0.0, -1.0, 1 + 1e-9), *fits])
    return float(shape), float(scale * max_excess)


def sample_annual_losses(
    seeds: list[int],
    n_years: int,
    annual_rate: float,
    losses: np.ndarray,
    tail: dict | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Simulate the number of loss days and the total loss per year for one peril. Deterministic given `seeds`.

    `losses` must be sorted; the fitted `tail` replaces its largest values. A Poisson count splits into independent
    Poisson counts, so body and tail losses are sampled as two separate compound Poisson sums.
    """
    rng = np.random.default_rng([seed % 2**64 for seed in seeds])
    loss_days = np.zeros(n_years, np.int32)
    totals = np.zeros(n_years)

    def accumulate_losses(weight: int, sampler) -> None:
        counts = rng.poisson(annual_rate * weight / len(losses), n_years)
        loss_years = np.flatnonzero(counts)
        loss_days[loss_years] += counts[loss_years]
        totals[loss_years] += np.add.reduceat(
            sampler(counts.sum()), (counts.cumsum() - counts)[loss_years]
        )

    def sample_tail(size: int) -> np.ndarray:
        samples = rng.standard_exponential(size)
        shape = tail["shape"]
        return tail["threshold"] + tail["scale"] * (
            np.expm1(shape * samples) / shape if shape else samples
        )

    if body_size := len(losses) - (tail["excesses"] if tail else 0):
        accumulate_losses(
            body_size, lambda size: losses.take(rng.integers(body_size, size=size))
        )
    if tail:
        accumulate_losses(tail["excesses"], sample_tail)
    return loss_days, totals


def simplify_ring(xs: np.ndarray, ys: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the indices of the points in a closed ring that Douglas-Peucker simplification retains.

    A ring's endpoints coincide, so start with them and the point farthest from them. Each pass measures every point's
    distance to the line between its retained neighbours, and keeps the farthest per segment if it exceeds `tolerance`.
    """
    points = xs + 1j * ys
    retained = np.unique(
        [0, ((xs - xs[0]) ** 2 + (ys - ys[0]) ** 2).argmax(), len(points) - 1]
    )
    while True:
        segment_ids = np.repeat(np.arange(len(retained) - 1), np.diff(retained))
        start = points[retained[segment_ids]]
        chord = np.diff(points[retained])[segment_ids]
        area = np.abs(((points[:-1] - start) * chord.conjugate()).imag)
        is_farthest = area == np.maximum.reduceat(area, retained[:-1])[segment_ids]
        candidates = np.flatnonzero(is_farthest & (area > tolerance * np.abs(chord)))
        if not len(candidates):
            return retained
        retained = np.union1d(
            retained,
            candidates[np.unique(segment_ids[candidates], return_index=True)[1]],
        )
