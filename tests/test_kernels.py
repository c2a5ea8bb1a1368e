import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from wattgale.functions.kernels import fit_pareto, sample_annual_losses, simplify_ring

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize("shape", [-0.6, -0.1, 0.001, 0.3, 1.5])
def test_pareto_fit_recovers_known_parameters(shape):
    excesses = (
        2e6
        * np.expm1(shape * np.random.default_rng(3).standard_exponential(20_000))
        / shape
    )
    assert fit_pareto(excesses) == (
        pytest.approx(shape, abs=0.04),
        pytest.approx(2e6, rel=0.04),
    )


@deterministic_settings
@given(
    st.lists(
        st.one_of(st.floats(1e-6, 1e6), st.integers(1, 4).map(float)),
        min_size=1,
        max_size=25,
    )
)
def test_pareto_fit_maximizes_log_likelihood(values):
    excesses = np.array(values)
    shape, scale = fit_pareto(excesses)
    assert shape >= -1 and scale > 0
    assert (
        brute_force.pareto_log_likelihood(excesses, shape, scale)
        >= brute_force.max_pareto_log_likelihood(excesses) - 1e-8
    )


def test_pareto_fit_of_equal_excesses_is_uniform_distribution():
    assert fit_pareto(np.full(5, 3.0)) == (-1, pytest.approx(3.0))


@pytest.mark.parametrize("shape", [None, -1.0, 0.0, 0.9])
def test_sampled_annual_losses_follow_compound_distribution(shape):
    losses = np.sort(np.random.default_rng(5).lognormal(0, 1, 200))
    tail = (
        None
        if shape is None
        else {"threshold": losses[179], "excesses": 20, "shape": shape, "scale": 2.0}
    )
    loss_days, annual_losses = sample_annual_losses([1], 100_000, 7.2, losses, tail)
    assert (loss_days.mean(), loss_days.var()) == (
        pytest.approx(7.2, rel=0.01),
        pytest.approx(7.2, rel=0.02),
    )
    assert np.array_equal(annual_losses == 0, loss_days == 0)
    for return_period in (2, 10, 200):
        brute_force.assert_return_level(
            np.quantile(annual_losses, 1 - 1 / return_period),
            return_period,
            [(7.2, losses, tail)],
        )


def test_annual_losses_are_zero_without_historical_losses_or_sampled_events():
    for annual_rate, losses in ((0.0, np.array([])), (1e-12, np.array([5.0]))):
        loss_days, annual_losses = sample_annual_losses(
            [-1], 10, annual_rate, losses, None
        )
        assert (
            not loss_days.any() and not annual_losses.any() and len(annual_losses) == 10
        )


@deterministic_settings
@given(
    st.lists(st.tuples(*[st.integers(0, 12)] * 2), min_size=3, max_size=40),
    st.sampled_from([0, 0.9, 2.7]),
)
def test_iterative_simplify_ring_matches_recursive_reference(vertices, tolerance):
    ring = [*vertices, vertices[0]]
    xs, ys = np.array(ring, dtype=float).T
    assert simplify_ring(xs, ys, tolerance).tolist() == brute_force.simplify(
        ring, tolerance
    )
