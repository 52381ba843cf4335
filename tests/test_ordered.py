"""Test scans, percentiles and as-of joins against plain Python reference implementations."""

import random

import pytest

from rackledger.operators import ordered
from tests.support import assert_rows, frame

pytestmark = pytest.mark.side_by_side

KEYS = ["hot"] * 6 + [None, None, "", "rare"]


def test_scans_match_reference_implementation(spark, either_grouping):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None, *range(-9, 9)]))
        for position in range(150)
    ]
    scans = {
        "a": ordered.sum_before("v"),
        "b": ordered.sum_overall("v"),
        "c": ordered.max_before("v"),
        "d": ordered.min_after("v"),
    }
    expected = []
    for key, position, value in rows:
        group = {pos: v for k, pos, v in rows if k == key and v is not None}
        preceding = [v for pos, v in group.items() if pos < position]
        following = [v for pos, v in group.items() if pos > position]
        aggregates = (
            sum(preceding),
            sum(group.values()),
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((key, position, value, *aggregates))
    input_df = frame(spark, "k string, n int, v int", rows)
    assert_rows(
        ordered.apply_per_group(
            input_df, ["k"], lambda df, groups: groups.scan(df, ["n"], scans)
        ),
        expected,
    )


@pytest.mark.parametrize(("percent", "min_rows"), [(50, 1), (95, 1), (50, 40)])
def test_percentiles_are_exact(spark, either_grouping, percent, min_rows):
    rng = random.Random(percent)
    rows = [(rng.choice(KEYS), rng.randrange(40)) for _ in range(300)] + [
        ("two", 1),
        ("two", 2),
    ]
    expected = []
    for key, value in rows:
        values = sorted(v for k, v in rows if k == key)
        percentile = values[(percent * len(values) + 99) // 100 - 1]
        expected.append((key, value, percentile if len(values) >= min_rows else None))

    def add_percentile(df, groups):
        return groups.with_percentile(df, "p", "v", percent, min_rows)

    assert_rows(
        ordered.apply_per_group(
            frame(spark, "k string, v int", rows), ["k"], add_percentile
        ),
        expected,
    )


def test_as_of_join_matches_latest_record_at_or_before_event(spark, either_grouping):
    rng = random.Random(2)
    events = [
        (rng.choice(KEYS), rng.choice([None, *range(30)]), event_id)
        for event_id in range(120)
    ]
    history = [
        (rng.choice(KEYS), rng.randrange(5, 25), n, rng.choice([None, "x", "y"]))
        for n in range(50)
    ]
    expected = []
    for key, time, event_id in events:
        candidates = [
            row[1:]
            for row in history
            if None not in (key, time) and row[0] == key and row[1] <= time
        ]
        expected.append((key, time, event_id, max(candidates, default=None)))
    schema = "k string, t int, n int"
    history_df = frame(spark, f"{schema}, place string", history)
    joined_df = ordered.as_of_join(
        frame(spark, schema, events + events[:9]), history_df, ["k"], "t", "n"
    )
    assert_rows(joined_df, expected)
