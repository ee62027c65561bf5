"""Edge-case tests for column expressions. All names and malformed timestamps are synthetic."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.bitmasks import (
    shift_mask,
    to_bit_string,
    count_bits,
    datelist_to_int,
    day_bit_weight,
)
from tallyhouse.functions.names import normalize_name
from tallyhouse.functions.scores import (
    classify_tier,
    exact_score_sums,
    with_decimal_parts,
    with_rounded_mean,
)
from tallyhouse.functions.timestamps import floor_to_minutes, timestamp_error_reason
from tallyhouse.plans.films.actors import QUALITY_CLASS_TIERS
from tallyhouse.plans.web.events import parse_hits
from tallyhouse.sources.raw import WEB_EVENTS
from tests.odd_rows import INVALID_TIMESTAMPS, INFINITY, NAN
from tests.support import make_df, collect_rows, collect_sorted_rows


def compute_rounded_means(scores_df):
    decimal_parts_df = with_decimal_parts(scores_df, "score", "score")
    return with_rounded_mean(
        decimal_parts_df.groupBy("id").agg(exact_score_sums("score").alias("totals")),
        "totals",
        "mean",
    )


def test_means_of_any_magnitude_match_exact_fractions(spark):
    rng, rows, expected = random.Random(0), [], []
    for id_ in range(400):
        literals = [
            f"{rng.randint(-999, 999)}e{rng.randint(-36, 35)}"
            for _ in range(rng.randint(1, 3))
        ]
        mean = sum(map(Fraction, literals)) / len(literals)
        rows += [(id_, float(literal)) for literal in literals]
        expected.append(
            float(
                Fraction(
                    int(abs(mean) * 100 + Fraction(1, 2)), 100 if mean > 0 else -100
                )
            )
        )
    means = [
        mean
        for _, mean in collect_sorted_rows(
            compute_rounded_means(make_df(spark, "id int, score float", rows))
        )
    ]
    assert means == pytest.approx(expected, rel=1e-15, abs=0)


def test_means_are_rounded_as_decimals_before_classification(spark):
    cases = [
        ([8.0], 8.0, "good"),
        ([8.004], 8.0, "good"),
        ([8.005], 8.01, "star"),
        ([8.1] + [8.0] * 19, 8.01, "star"),
        ([8.1] + [8.0] * 20, 8.0, "good"),
        ([7.0, NAN, INFINITY, None], 7.0, "average"),
        ([5.9, 6.1], 6.0, "bad"),
        ([-1.005], -1.01, "bad"),
        ([1.2676506e30, 0.0], 6.338253e29, "star"),
        ([1.1e10], 11_000_000_000.0, "star"),
        ([1.1e10, -1.0e10, -1.0e9, 36.0], 9.0, "star"),
        ([3.4e38, 24.015, -3.4e38], 8.01, "star"),
        ([16.01, -1.0e-40], 8.0, "good"),
        ([-16.01, 1.0e-40], -8.0, "bad"),
        ([0.0049999994, 6.0e-10, 0.01], 0.01, "bad"),
        ([-1.0e-40, 0.0], 0.0, "bad"),
        ([9999999.0, -0.01], 4999999.5, "star"),
        ([1.2345678e20], 1.2345678e20, "star"),
        ([NAN, None], None, None),
    ]
    scores_df = make_df(
        spark,
        "id int, score float",
        [(id_, score) for id_, case in enumerate(cases) for score in case[0]],
    )
    means_df = compute_rounded_means(scores_df)
    result = means_df.withColumn(
        "tier", classify_tier(F.col("mean"), QUALITY_CLASS_TIERS)
    )
    assert collect_sorted_rows(result) == [
        (id_, *case[1:]) for id_, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("ages", "top_bit", "expected"),
    [
        ([0, 2], 32, (5368709120, "01" + "0" * 30, 1)),
        ([0], 32, (4294967296, "0" * 32, 0)),
        ([1, 1], 32, (2147483648, "1" + "0" * 31, 1)),
        ([-1, 32, 33, 64, 96], 32, (1, "0" * 31 + "1", 1)),
        ([0, 2], 31, (2684354560, "101" + "0" * 29, 2)),
        ([], 31, (0, "0" * 32, 0)),
    ],
)
def test_encodes_datelist_as_bitmask(spark, ages, top_bit, expected):
    today = date(2023, 1, 3)
    dates_df = make_df(
        spark, "dates array<date>", [([today - timedelta(age) for age in ages],)]
    )
    mask = datelist_to_int(F.col("dates"), F.lit(today), top_bit)
    assert (
        tuple(dates_df.select(mask, to_bit_string(mask), count_bits(mask)).first())
        == expected
    )


def test_shift_mask_does_not_wrap_around(spark):
    idle_days_df = make_df(spark, "days int", [(0,), (32,), (33,), (64,)])
    assert collect_rows(
        idle_days_df.select(shift_mask(F.lit(2**32), F.col("days")))
    ) == [(2**32,), (1,), (0,), (0,)]


def test_rejects_top_bit_that_overflows_long(spark):
    with pytest.raises(ValueError, match="top_bit"):
        day_bit_weight(F.lit(0), 63)


def test_keeps_only_valid_timestamps_in_strict_format(spark):
    # 2023-03-12 02:30 falls in the session time zone's DST gap, which must not affect timezone-naive timestamps.
    valid_timestamps = {
        "2020-02-29 23:59:59.5": datetime(2020, 2, 29, 23, 59, 59, 500000),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    events_df = make_df(
        spark,
        WEB_EVENTS.schema,
        [{"event_time": text} for text in [*valid_timestamps, *INVALID_TIMESTAMPS]],
    )
    parsed_df = parse_hits(events_df).select(
        "event_ts", "event_date", floor_to_minutes(F.col("event_ts"), 60)
    )
    assert collect_sorted_rows(parsed_df) == [
        (t, t.date(), t.replace(minute=0, second=0, microsecond=0))
        for t in valid_timestamps.values()
    ]
    valid_df = events_df.filter(timestamp_error_reason(F.col("event_time")).isNull())
    assert collect_sorted_rows(valid_df.select("event_time")) == [
        (text,) for text in valid_timestamps
    ]


def test_normalizes_names(spark):
    names_df = make_df(
        spark,
        "name string",
        [(" ŽEL  d'Ostić ",), ("Žel d’Ostić",), ("李 娜",), (" - ",), (None,)],
    )
    expected = ["zeldostic", "zeldostic", "李娜", None, None]
    assert collect_rows(names_df.select(normalize_name(F.col("name")))) == [
        (name,) for name in expected
    ]
