"""Test fuzzy matching against a reference dynamic programming edit distance."""

import random
from itertools import product

import pytest

from creditroll.functions import spelling
from tests.brute_force.catalogue import edit_distance
from tests.support import assert_rows_equal, create_df


def test_edit_distance_matches_reference_for_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("ab🌙", repeat=length)
    ]
    distances = {pair: edit_distance(*pair) for pair in product(texts, repeat=2)}
    actual_df = create_df(spark, "a string, b string", distances).selectExpr(
        "*", spelling.edit_distance("a", "b")
    )
    assert_rows_equal(
        actual_df,
        [
            (*pair, distance if distance <= 2 else None)
            for pair, distance in distances.items()
        ],
    )


def test_edit_distance_handles_long_strings(spark):
    middle = "xy" * 10_000
    pairs = [(f"ab{middle}c", f"ba{middle}"), (f"a{middle}b{middle}c", middle * 2)]
    assert_rows_equal(
        create_df(spark, "a string, b string", pairs).selectExpr(
            spelling.edit_distance("a", "b")
        ),
        [(2,), (None,)],
    )


def generate_single_edits(text):
    for position in range(len(text) + 1):
        prefix, suffix = text[:position], text[position:]
        yield from (
            prefix + suffix[1:],
            f"{prefix}🌙{suffix}",
            f"{prefix}🌙{suffix[1:]}",
            prefix + suffix[:2][::-1] + suffix[2:],
        )
