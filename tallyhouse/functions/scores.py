"""Exact means of floating-point scores, and tier classification based on them.

A mean on a rounding boundary (half a hundredth) can determine a tier, and a floating-point sum could fall on
either side of it depending on row order. Scores are therefore summed using their decimal representations.

No decimal type covers the full float32 range, and high-precision decimals are slow. Scores are instead split
into base-1e9 limbs, indexed by ``place`` and summed separately, with carries propagated at the end. Limb 0 counts
thousandths, and each limb's unit is 1e9 times that of the one below. A long can hold the sum of billions of scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLACE_DIGITS = 9
_BASE = 10**_PLACE_DIGITS
# These limbs have units from 1e-57 to 1e33, which covers every digit of any float32 value.
_PLACES = range(-6, 5)
# ``div`` truncates towards zero. Adding this many units of the next limb first turns it into floor division.
_BORROW_OFFSET = 4 * _BASE


def finite_or_null(score: Column) -> Column:
    """Return ``score``, or null if it is NaN or infinite."""
    return F.when(F.abs(score) < float("inf"), score)


def _decimal_parts_sql(score_column: str, mantissa: str, exponent: str) -> str:
    integer_part, fraction = (
        f"substring_index({mantissa}, '.', {count})" for count in (1, -1)
    )
    shift = f"pmod({exponent} + 3, {_PLACE_DIGITS})"
    low = f"bigint(rpad(substr({fraction}, {shift} + 1), {_PLACE_DIGITS}, '0'))"
    return (
        f"struct(floor(({exponent} + 3) / {_PLACE_DIGITS}) AS place, "
        f"bigint(concat({integer_part}, rpad({fraction}, {shift}, '0'))) AS high, if(`{score_column}` < 0, -1, 1) * {low} AS low)"
    )


def with_decimal_parts(
    df: DataFrame, score_column: str, parts_column: str
) -> DataFrame:
    """Add ``parts_column``, the shortest decimal that round-trips to the score, or null if the score is not finite.

    The struct holds the ``high`` limb at index ``place`` and the ``low`` limb below it. Java 17 prints redundant
    digits in scientific notation, such as 1.10000005E10, so shorter representations are tried first.
    """
    score_string = f"string(`{score_column}`)"
    candidates = (
        f"format_string('%.{precision}E', double(`{score_column}`))"
        for precision in (5, 6, 7)
    )
    when_clauses = " ".join(
        f"WHEN float({candidate}) = `{score_column}` THEN {candidate}"
        for candidate in candidates
    )
    shortest_sql = (
        f"CASE WHEN contains({score_string}, 'E') THEN CASE {when_clauses} ELSE {score_string} END "
        f"WHEN abs(`{score_column}`) < double('inf') THEN concat({score_string}, 'E0') END"
    )
    parts_sql = _decimal_parts_sql(
        score_column,
        "substring_index(_text, 'E', 1)",
        "int(substring_index(_text, 'E', -1))",
    )
    return (
        df.withColumn("_text", F.expr(shortest_sql))
        .withColumn(parts_column, F.expr(f"if(_text IS NULL, NULL, {parts_sql})"))
        .drop("_text")
    )


def _sum_field_name(place: int) -> str:
    return f"sum{_PLACES.index(place)}"


def exact_score_sums(parts_column: str) -> Column:
    """Aggregate the column from ``with_decimal_parts`` into per-limb sums and a count for ``with_rounded_mean``."""
    sums = (
        f"sum(CASE {parts_column}.place WHEN {place} THEN {parts_column}.high WHEN {place + 1} THEN {parts_column}.low ELSE 0 END)"
        f" AS {_sum_field_name(place)}"
        for place in _PLACES
    )
    return F.expr(f"struct({', '.join(sums)}, count({parts_column}) AS scores)")


def _carry_sql(sums_column: str, sign: str) -> str:
    """Build SQL for the carry from the limbs below 0, with ``sign`` applied, floored to whole thousandths."""
    carry = "0"
    for place in range(_PLACES.start, 0):
        carry = f"({carry} {sign} {sums_column}.{_sum_field_name(place)} + {_BORROW_OFFSET * _BASE}) div {_BASE} - {_BORROW_OFFSET}"
    return carry


def _thousandths(sums_column: str, sql_type: str) -> str:
    """Build SQL that combines limbs 0 and above into one ``sql_type`` value, or null on overflow."""
    total = f"cast({sums_column}.{_sum_field_name(_PLACES[-1])} AS {sql_type})"
    for place in reversed(range(_PLACES[-1])):
        total = f"try_add(try_multiply({total}, {_BASE}), {sums_column}.{_sum_field_name(place)})"
    return total


def with_rounded_mean(df: DataFrame, sums_column: str, mean_column: str) -> DataFrame:
    """Replace the ``exact_score_sums`` column with the mean, rounded half away from zero to two decimal places.

    The mean is null if there are no finite scores. Totals that overflow a long get the same rounding in decimal
    arithmetic. Above 1e30 a double has no fractional digits, so plain division is used.
    """
    divisor = f"(10 * nullif({sums_column}.scores, 0))"

    def rounded_mean_sql(total: str, division_template: str) -> str:
        magnitude = (
            f"greatest(try_add({total}, _carry), try_subtract(_negated_carry, {total}))"
        )
        hundredths = division_template.format(
            f"try_add({magnitude}, 5 * {sums_column}.scores)", divisor
        )
        return f"signum({total}) * double({hundredths} * 0.01BD) + 0"

    long_mean = rounded_mean_sql("_thousandths", "({0} div {1})")
    decimal_mean = rounded_mean_sql(
        _thousandths(sums_column, "decimal(38,0)"), "try_divide({0} - {0} % {1}, {1})"
    )
    double_mean = f"{_thousandths(sums_column, 'double')} / (100 * {divisor})"
    temp_columns = {
        "_carry": _carry_sql(sums_column, "+"),
        "_negated_carry": _carry_sql(sums_column, "-"),
        "_thousandths": _thousandths(sums_column, "bigint"),
    }
    return (
        df.withColumns({name: F.expr(sql) for name, sql in temp_columns.items()})
        .withColumn(
            mean_column, F.expr(f"coalesce({long_mean}, {decimal_mean}, {double_mean})")
        )
        .drop(sums_column, *temp_columns)
    )


@dataclass(frozen=True)
class Tiers:
    """Score tiers: ``(threshold, label)`` pairs ordered from best to worst, plus a default label."""

    above: tuple[tuple[float, str], ...]
    otherwise: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*(label for _, label in self.above), self.otherwise)


def classify_tier(score: Column, tiers: Tiers) -> Column:
    """Return the label of the first threshold that ``score`` strictly exceeds, or null for a null score."""
    tier = F.when(score.isNull(), None)
    for threshold, label in tiers.above:
        tier = tier.when(score > threshold, label)
    return tier.otherwise(tiers.otherwise)
