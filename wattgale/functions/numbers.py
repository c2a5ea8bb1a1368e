"""SQL expressions for rounding and for quantiles of sorted arrays. Numeric inputs and outputs are doubles."""

from decimal import Decimal

# Computed values within this tolerance are treated as equal, so that summation order cannot change a result.
TOLERANCE = 1e-9


def finite(value: str) -> str:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return f"abs({value}) < double('inf')"


def fits_decimal(value: str, precision: int, scale: int) -> str:
    """Check that a number fits DECIMAL(precision, scale) after rounding. Returns false for NaN."""
    return (
        f"abs({value}) < {10 ** (precision - scale) - Decimal(5).scaleb(-scale - 1)}D"
    )


def round_shortest_decimal(value: str, digits: int) -> str:
    """Round a source value half away from zero using its shortest decimal representation, so 1.15 becomes 1.2.

    `round` converts each number to a string, so it is skipped for values that need no rounding, which is most of them.
    """
    return f"if(rint(({value}) * 1e{digits}) / 1e{digits} = {value}, {value}, round({value}, {digits}))"


def round_half_away(value: str, digits: int) -> str:
    """Round a computed value half away from zero. Values within TOLERANCE of a midpoint count as ties."""
    return f"round(({value}) + signum({value}) * {TOLERANCE}, {digits})"


def round_half_even(value: str, digits: int) -> str:
    """Round a computed value half to even. Values within TOLERANCE of a midpoint count as ties."""
    snapped = f"round({value}, {digits + 1})"
    return f"bround(if(abs({snapped} - ({value})) <= {TOLERANCE}, {snapped}, {value}), {digits})"


def sorted_quantile(values: str, q: str | float) -> str:
    """Return the q quantile of a sorted array, linearly interpolated at index (n - 1) * q, or null if it is empty."""
    position = f"((size({values}) - 1) * double({q}))"
    low = f"get({values}, int(floor({position})))"
    high = f"get({values}, int(ceil({position})))"
    return f"({low} + ({position} - floor({position})) * ({high} - {low}))"
