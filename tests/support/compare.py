"""Helpers for comparing results as multisets of rows."""

import math
from collections import defaultdict

from tests.support.shop import to_tuples


def collect_rows(df):
    return to_tuples(df.toArrow())


def _group_floats_by_key(rows):
    """Group each row's finite floats by a key built from its remaining values."""
    groups = defaultdict(list)
    for row in rows:
        finite_floats = [
            value for value in row if isinstance(value, float) and math.isfinite(value)
        ]
        key_values = [
            (
                (float, math.isfinite(value) or str(value))
                if isinstance(value, float)
                else value
            )
            for value in row
        ]
        groups[
            tuple(
                tuple(value) if isinstance(value, list) else value
                for value in key_values
            )
        ].append(finite_floats)
    return groups


def assert_same_rows(actual, expected, tolerance=1e-11):
    """Assert that rows and duplicate counts match, ignoring order. Finite floats are compared with a relative tolerance."""
    actual = _group_floats_by_key(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected = _group_floats_by_key(expected)
    differences = []
    for key in actual.keys() | expected.keys():
        actual_floats, expected_floats = sorted(actual[key]), sorted(expected[key])
        within_tolerance = all(
            math.isclose(a, b, rel_tol=tolerance)
            for pair in zip(actual_floats, expected_floats)
            for a, b in zip(*pair)
        )
        if len(actual_floats) != len(expected_floats) or not within_tolerance:
            differences.append(
                f"{key}: got {len(actual_floats)} rows {actual_floats[:2]}, expected {len(expected_floats)} rows {expected_floats[:2]}"
            )
    if differences:
        raise AssertionError(
            "\n".join([f"{len(differences)} differences", *differences[:4]])
        )
