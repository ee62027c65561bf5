"""Property tests that incremental loads match a backfill, using composite keys and date periods."""

from datetime import date, timedelta
from functools import reduce

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.scores import Tiers
from tallyhouse.operators import cumulative, datelists, lifecycle, scd, sequences
from tallyhouse.scratch import checkpoint
from tests.support import assert_rows_equal, make_df

DAYS = [date(2024, 2, 27) + timedelta(offset) for offset in range(4)]
KEYS = ("shop", "till")
SALES_SCHEMA = "shop string, till int, day date, clerk string, item int, score float"

CUMULATIVE_SPEC = cumulative.CumulativeSpec(
    KEYS,
    "day",
    ("clerk",),
    ("item", "score"),
    ("item",),
    "score",
    Tiers(((2, "high"),), "low"),
)
HISTORY_SPEC = scd.HistorySpec(
    KEYS,
    CUMULATIVE_SPEC.snapshot_period,
    ("tier", "is_active"),
    "since",
    "until",
    ("clerk",),
)
LIFECYCLE_SPEC = lifecycle.LifecycleSpec(
    KEYS, "day", lifecycle.LifecycleLabels(*lifecycle.LifecycleLabels._fields)
)
DATE_LIST_SPEC = datelists.DateListSpec(KEYS, day="day")

SALES_VALUES = (
    ["a", "b", None],
    [1, 2],
    DAYS,
    ["x", "y", None],
    [1, 2, None],
    [1.0, 3.0, None],
)
sales_strategy = st.lists(
    st.tuples(*map(st.sampled_from, SALES_VALUES)), min_size=6, max_size=16, unique=True
)
# Each example runs several Spark jobs, so limit the number of examples and disable shrinking.
property_settings = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def run_incremental_steps(template_df, step):
    """Apply ``step`` to the previous result for each day and return all results, including the empty initial state."""
    results = [template_df.limit(0)]
    for day in DAYS:
        results.append(checkpoint(step(results[-1], day)))
    return results


def assert_incremental_matches_backfill(backfill, step):
    assert_rows_equal(
        reduce(DataFrame.unionByName, run_incremental_steps(backfill, step)), backfill
    )


@property_settings
@given(rows=sales_strategy)
def test_incremental_snapshots_match_backfill(spark, rows):
    facts = make_df(spark, SALES_SCHEMA, rows)
    backfill = cumulative.cumulate_backfill(facts, CUMULATIVE_SPEC, through=DAYS[-1])
    assert_incremental_matches_backfill(
        backfill,
        lambda previous, day: cumulative.cumulate_step(
            previous, facts, CUMULATIVE_SPEC, day
        ),
    )


@property_settings
@given(rows=sales_strategy)
def test_incremental_scd2_matches_backfill(spark, rows):
    snapshots = checkpoint(
        cumulative.cumulate_backfill(
            make_df(spark, SALES_SCHEMA, rows), CUMULATIVE_SPEC, DAYS[-1]
        ).drop("items")
    )
    history = scd.scd2_backfill(snapshots, HISTORY_SPEC)
    assert_rows_equal(
        run_incremental_steps(
            history,
            lambda previous, day: scd.scd2_step(previous, snapshots, HISTORY_SPEC, day),
        )[-1],
        history,
    )
    assert_rows_equal(
        scd.scd2_expand(history, HISTORY_SPEC).drop("clerk"), snapshots.drop("clerk")
    )
    assert scd.find_history_violations(history, HISTORY_SPEC).isEmpty()


@property_settings
@given(rows=sales_strategy)
def test_incremental_lifecycle_states_match_backfill(spark, rows):
    facts = make_df(spark, SALES_SCHEMA, rows)
    backfill = lifecycle.lifecycle_backfill(facts, LIFECYCLE_SPEC, through=DAYS[-1])
    assert_incremental_matches_backfill(
        backfill,
        lambda previous, day: lifecycle.lifecycle_step(
            previous, facts, LIFECYCLE_SPEC, day
        ),
    )

    snapshots = cumulative.cumulate_backfill(facts, CUMULATIVE_SPEC, through=DAYS[-1])
    derived = lifecycle.lifecycle_from_snapshots(
        snapshots, KEYS, "snapshot_period", "is_active", LIFECYCLE_SPEC.labels
    )
    assert_rows_equal(
        derived.select(*KEYS, "snapshot_period", "state"),
        backfill.select(*KEYS, "snapshot_period", "state"),
    )


@property_settings
@given(rows=sales_strategy)
def test_incremental_date_lists_and_bitmasks_match_backfill(spark, rows):
    activity = datelists.daily_activity(
        make_df(spark, SALES_SCHEMA, rows), DATE_LIST_SPEC
    )
    activity_log = datelists.build_activity_log(activity, DATE_LIST_SPEC)
    date_lists = datelists.datelist_backfill(
        activity_log.datelists, DATE_LIST_SPEC, DAYS[-1]
    )
    assert_incremental_matches_backfill(
        date_lists,
        lambda previous, day: datelists.datelist_step(
            previous, activity, DATE_LIST_SPEC, day
        ),
    )

    def update_bitmasks(previous, day):
        return datelists.bitmask_step(
            previous,
            activity.filter(F.col("day") == day),
            DATE_LIST_SPEC,
            day,
            top_bit=2,
        )

    bitmasks = datelists.bitmask_backfill(
        activity_log.datelists, DATE_LIST_SPEC, DAYS[-1], top_bit=2
    )
    assert_incremental_matches_backfill(bitmasks, update_bitmasks)
    weights = (
        datelists.activity_matrix(activity_log, DAYS[-1], top_bit=2)
        .groupBy(*KEYS)
        .sum("weight")
    )
    assert_rows_equal(
        weights, bitmasks.filter(F.col("today_date") == DAYS[-1]).drop("today_date")
    )


@property_settings
@given(
    values=st.lists(st.integers(0, 1), min_size=20, max_size=40),
    block_size=st.integers(1, 5),
)
def test_runs_and_sliding_sums_are_independent_of_block_size(spark, values, block_size):
    spec = sequences.SequenceSpec(keys=("key",), order=("time",), block="block")
    multi_block_df, single_block_df = (
        make_df(
            spark,
            "key int, time int, block int, value int",
            [(0, t, t // size, v) for t, v in enumerate(values)],
        )
        for size in (block_size, len(values))
    )
    assert_rows_equal(
        *(
            sequences.collapse_runs(df, spec, "value", "time")
            for df in (multi_block_df, single_block_df)
        )
    )
    expected = [
        (time, sum(values[max(0, time - 6) : time + 1])) for time in range(len(values))
    ]
    for chunk_rows in (3, 10, 1000):
        assert_rows_equal(
            sequences.sliding_sum(multi_block_df, spec, "value", 7, chunk_rows).select(
                "time", "sliding_sum"
            ),
            expected,
        )


def test_daily_activity_preserves_dates_through_lookup_join(spark):
    days = [
        date(1, 1, 1),
        date(9999, 12, 31),
        *(date(1970, 1, 1) + timedelta(n) for n in (-65, -64, -1, 0, 63, 64)),
    ]
    events = make_df(
        spark,
        "till int, day date",
        [(till, day) for till in (1, 1, 2, None) for day in days],
    )
    shops = make_df(
        spark, "till int, shop string", [(1, "a"), (1, "a"), (1, "b"), (None, "c")]
    )
    expected = [
        (*keys, day)
        for keys in (("a", 1), ("b", 1), (None, 2), (None, None))
        for day in days
    ]
    assert_rows_equal(
        datelists.daily_activity(events, DATE_LIST_SPEC, shops, on=["till"]), expected
    )
