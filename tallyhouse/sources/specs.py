"""Table schemas and constraints: column types, a primary key and accepted values.

Parquet enforces none of these, so they are validated in the same pass that writes the rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.tiles import tile_columns

_VIOLATION_PREFIX = "Constraint violated in "


class ConstraintViolation(ValueError):
    """Raised when rows have a null key, a duplicate key or a value outside a column's domain."""


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table.

    Attributes:
        name: The table's directory name in the warehouse.
        schema: The schema as a DDL string.
        key: The primary key columns, if any.
        period: An integer or date column to partition by.
        bucket: A non-null, low-cardinality integer SQL expression to partition by instead of ``period``.
        domains: The accepted non-null values for each constrained column.
        nullable_key: Whether null is a valid key value rather than a violation.
        rows_per_file: The maximum number of rows per output file, or 0 for no limit.
        plain_columns: Parquet paths of high-cardinality columns to write without dictionary encoding.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    period: str | None = None
    bucket: str | None = None
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    nullable_key: bool = False
    rows_per_file: int = 0
    plain_columns: tuple[str, ...] = ()

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()

    @property
    def partition_column(self) -> str | None:
        return "bucket" if self.bucket else self.period

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows by bucket to avoid small files. Spark splits oversized buckets."""
        if self.bucket is None:
            return df
        bucketed_df = df.withColumn("bucket", F.expr(self.bucket)).hint(
            "rebalance", "bucket"
        )
        return bucketed_df.sortWithinPartitions("bucket", self.columns[0])

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return (
            spark.range(1)
            .select(F.lit(None).cast(self.struct).alias("row"))
            .select("row.*")
            .limit(0)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to the declared types, preserving any tile columns."""
        actual_types = dict(df.dtypes)
        mistyped_fields = [
            column
            for column in self.struct
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        casts = {
            column.name: F.col(column.name).cast(column.dataType)
            for column in mistyped_fields
        }
        return df.select(
            *(casts.get(name, name) for name in self.columns), *tile_columns(df)
        )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema and add checks that fail at execution time on the first constraint violation.

        Duplicate keys are detected by sorting on period and key. A partitioned write needs that sort anyway,
        and data that is already partitioned by entity or by tile is not shuffled again.
        """
        tile_cols = tile_columns(df)
        violations = [
            F.when(
                ~F.col(column).isin(*accepted_values),
                F.format_string(f"unknown {column} '%s'", column),
            )
            for column, accepted_values in self.domains.items()
        ]
        if self.key:
            key_json = F.to_json(F.struct(*self.key), {"ignoreNullFields": "false"})
            partition_cols = dict.fromkeys(
                column for column in (self.period, *self.key) if column
            )
            row_number = F.row_number().over(
                Window.partitionBy(*partition_cols, *tile_cols).orderBy(self.key[0])
            )
            violations.append(
                F.when(row_number > 1, F.concat(F.lit("repeated key "), key_json))
            )
            if not self.nullable_key:
                violations.append(
                    F.when(any_null(self.key), F.concat(F.lit("null key "), key_json))
                )
        if not violations:
            return self.conform(df).select(self.columns)
        error_expr = F.raise_error(
            F.concat(F.lit(f"{_VIOLATION_PREFIX}{self.name}: "), "_problem")
        )
        return (
            self.conform(df)
            .withColumn("_problem", F.coalesce(*violations))
            .filter(F.when(F.col("_problem").isNull(), True).otherwise(error_expr))
            .select(self.columns)
        )


@contextmanager
def reporting_violations() -> Iterator[None]:
    """Re-raise task failures caused by ``TableSpec.enforce`` checks as ``ConstraintViolation``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(
            f"{_VIOLATION_PREFIX}(.*?)( SQLSTATE.*)?$", str(error), re.MULTILINE
        )
        if match is None:
            raise
        raise ConstraintViolation(match.group(1)) from error
