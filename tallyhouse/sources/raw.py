"""The raw source tables and their declared schemas.

A source directory contains one Parquet file or directory per table, named ``<table>.parquet``. Except in
``players``, which has one row per player and season, any value may be null and any row may be duplicated.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import files


class SourceMismatch(ValueError):
    """Raised when a source is missing or does not match its declared schema."""


@dataclass(frozen=True)
class Source:
    """A raw table, defined by its name, its DDL schema and an optional column that gives the arrival order."""

    name: str
    schema: str
    arrival: str | None = None

    def path(self, source_dir: str) -> str:
        return posixpath.join(source_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the full table with its declared schema, without validating it against the files."""
        return spark.read.schema(self.schema).parquet(self.path(source_dir))

    def read_verified(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Validate the files against the declared schema, then read the table."""
        verify_sources(spark, source_dir, [self])
        return self.read(spark, source_dir)

    def read_stream(
        self,
        spark: SparkSession,
        landing_dir: str,
        files_per_batch: int | None = None,
        file_pattern: str = "*.parquet",
    ) -> DataFrame:
        """Stream the files that arrive in ``landing_dir``, including those Spark would normally skip as too old.

        ``file_pattern`` is a glob. If it is empty, the directory is read as a table, with partition discovery.
        """
        if not files.exists(spark, landing_dir):
            raise SourceMismatch(
                f"The landing folder of {self.name} does not exist: {landing_dir}"
            )
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(posixpath.join(landing_dir, file_pattern))

    def mismatches(self, spark: SparkSession, source_dir: str) -> list[str]:
        """Return a message for each mismatch between the files and the declared schema. Extra columns are allowed."""
        try:
            actual_types = dict(spark.read.parquet(self.path(source_dir)).dtypes)
        except AnalysisException as error:
            return [f"{self.name} cannot be read ({error.getCondition()})"]
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        return [
            f"{self.name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in expected_types.items()
            if actual_types.get(column) != expected_type
        ]

    def fingerprint(self, spark: SparkSession, source_dir: str) -> str:
        """Return a hash of file metadata that changes when files are added or replaced. File contents are not read."""
        files_df = spark.read.load(
            self.path(source_dir), "binaryFile", recursiveFileLookup=True
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files_df.agg(F.hex(F.zeroifnull(digest))).first()[0]


def verify_sources(
    spark: SparkSession, source_dir: str, sources: Iterable[Source]
) -> None:
    """Raise ``SourceMismatch`` listing any mismatches; a plain read would fill missing columns with nulls."""
    mismatches = [
        mismatch
        for source in sources
        for mismatch in source.mismatches(spark, source_dir)
    ]
    if mismatches:
        raise SourceMismatch("; ".join(mismatches))


ACTOR_FILMS = Source(
    "actor_films",
    "actorid string, actor string, year int, filmid string, film string, votes int, rating float, loaded_on date",
    arrival="loaded_on",
)
WEB_EVENTS = Source(
    "web_events",
    "user_id decimal(20,0), device_id bigint, host string, event_time string, url string, received_at timestamp_ntz",
    arrival="received_at",
)
DEVICES = Source("devices", "device_id bigint, browser_type string")
GAMES = Source(
    "games",
    "game_id bigint, season int, home_team_id bigint, home_team_wins int, visitor_team_id bigint, game_date date",
)
GAME_DETAILS = Source(
    "game_details",
    "game_id bigint, team_id bigint, team_city string, player_id bigint, player_name string, pts int, "
    "remark string, loaded_at timestamp_ntz",
    arrival="loaded_at",
)
PLAYER_SEASONS = Source(
    "player_seasons",
    "player_name string, season int, age int, gp int, pts float",
    arrival="season",
)
PLAYERS = Source(
    "players",
    "player_name string, height string, college string, country string, draft_year string, draft_round string, "
    "draft_number string, seasons array<struct<season:int,gp:int,pts:float>>, scoring_class string, "
    "is_active boolean, current_season int",
    arrival="current_season",
)

SOURCES = (
    ACTOR_FILMS,
    WEB_EVENTS,
    DEVICES,
    GAMES,
    GAME_DETAILS,
    PLAYER_SEASONS,
    PLAYERS,
)

# Daily logs from partner sites. No warehouse table depends on them, so they are optional in a source directory.
PARTNER_EVENTS = Source(
    "partner_events", "user_id decimal(20,0), host string, event_time string"
)
