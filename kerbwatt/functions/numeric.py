"""SQL expressions for literals, clamping, banding, rounding and statistics."""

from __future__ import annotations

from collections.abc import Iterable


def double(value: float) -> str:
    """Return a DOUBLE literal. Spark would parse a bare ``0.5`` as a DECIMAL."""
    return f"({float(value)!r}D)"


def explode_ints(values: Iterable[int]) -> str:
    """Return an ``explode`` expression that emits one row for each of the given integers."""
    return f"explode(array({', '.join(str(int(value)) for value in values)}))"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp ``value`` between ``low`` and ``high``. The value must not be null."""
    return f"least({high}, greatest({low}, {value}))"


def band_by_upper_bound(
    value: str, bands: Iterable[tuple[float, float]], default: float
) -> str:
    """Return the result of the lowest band with ``value <= bound``, or ``default`` if null or unmatched."""
    return _band_case_expr(f"{value} <=", sorted(bands), default)


def band_by_lower_bound(
    value: str, bands: Iterable[tuple[float, float]], default: float
) -> str:
    """Return the result of the highest band with ``value >= bound``, or ``default`` if null or unmatched."""
    return _band_case_expr(f"{value} >=", sorted(bands, reverse=True), default)


def _band_case_expr(
    comparison: str, bands: list[tuple[float, float]], default: float
) -> str:
    cases = " ".join(
        f"WHEN {comparison} {double(bound)} THEN {double(result)}"
        for bound, result in bands
    )
    return f"CASE {cases} ELSE {double(default)} END" if bands else double(default)


def round_to_bigint(value: str) -> str:
    """Round ``value`` to six decimals and then to a BIGINT, rounding half away from zero.

    The first step stops summation order from affecting ties. Both steps are done with one addition and a
    truncating cast, because Spark's ``round`` converts through a decimal string.
    """
    return f"bigint({value} + signum({value}) * 0.5000005D)"


def observed_to_expected(observed: str, expected: str) -> str:
    """Return the observed-to-expected ratio, or a neutral 1 if the expected value is zero."""
    return f"if({expected} = 0, 1D, {observed} / {expected})"


def correlation(x: str, y: str) -> str:
    """Return an aggregate expression for the Pearson correlation, which is null if either input is constant."""
    return (
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), "
        f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )
