"""Access to one data folder: raw tables, derived clean tables and the fact.

A :class:`Lake` reads the raw landing of a data folder and derives clean
tables lazily. Nothing is computed until a report's DataFrame runs, so each
report reads only the raw columns it needs (Parquet column pruning) and
Catalyst plans the whole chain from scan to result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.parsing import epoch_millis_timestamp
from readerpulse.operators import cleaning
from readerpulse.operators.enrich import content_dimension, enrich, user_dimension
from readerpulse.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from readerpulse.plans.events import active_days
from readerpulse.schemas import DATASET_TABLES, REQUIRED_COLUMNS
from readerpulse.session import shared_dir, use_utc
from readerpulse.sources.tables import read_landed_csv, read_landed_files, read_raw


class Lake:
    """Raw and clean tables of the data folder ``root``."""

    def __init__(self, spark: SparkSession, root: str,
                 max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, stored: str | None = None,
                 raw_format: str = "parquet") -> None:
        """``stored`` names the output folder of a refresh; when given, clean
        tables and the fact are read from it instead of derived from raw.
        ``raw_format`` is ``parquet`` (one all-text table per dataset) or
        ``csv`` (folders ``user/``, ``event/`` and ``content/`` of header CSV
        part files, with the manifest still a Parquet table)."""
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_broadcast_bytes = max_broadcast_bytes
        self.stored = stored.rstrip("/") if stored else None
        self.raw_format = raw_format

    def _stored(self, name: str) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.stored}/{name}") if self.stored else None

    # Raw landing
    def raw(self, dataset: str) -> DataFrame:
        if self.raw_format == "csv":
            return read_landed_csv(self.spark, self.root, dataset.lower(), REQUIRED_COLUMNS[dataset])
        return read_raw(self.spark, self.root, DATASET_TABLES[dataset])

    def raw_users(self) -> DataFrame:
        return self.raw("User")

    def raw_events(self) -> DataFrame:
        return self.raw("Event")

    def raw_content(self) -> DataFrame:
        return self.raw("Content")

    def raw_all(self) -> dict[str, DataFrame]:
        return {d: self.raw(d) for d in DATASET_TABLES}

    def landed_files(self) -> DataFrame:
        return read_landed_files(self.spark, self.root)

    # Clean tables
    def users(self) -> DataFrame:
        stored = self._stored("clean_users")
        return stored if stored is not None else cleaning.clean_users(self.raw_users())

    def events(self) -> DataFrame:
        stored = self._stored("clean_events")
        return stored if stored is not None else cleaning.clean_events(self.raw_events())

    def event_rows(self) -> DataFrame:
        """Valid events with their time, before copies of a key are merged.

        For reports that only look at distinct values or extremes (distinct
        devices per day, first and last times), merging copies changes
        nothing, so they can skip the merge and its shuffle.
        """
        stored = self._stored("clean_events")
        if stored is not None:
            return stored
        return cleaning.typed_events(self.raw_events()).withColumn(
            "event_ts", epoch_millis_timestamp("eventtimestamp"))

    def content(self) -> DataFrame:
        stored = self._stored("clean_content")
        return stored if stored is not None else cleaning.clean_content(self.raw_content())

    def fact(self, with_users: bool = True, with_content: bool = True) -> DataFrame:
        """The event fact; leave out a dimension that the report does not read.

        A stored fact is read whole (its columns are pruned by the scan).
        """
        stored = self._stored("enriched_events")
        if stored is not None:
            return stored
        return enrich(self.events(), self.users() if with_users else None,
                      self.content() if with_content else None, self.max_broadcast_bytes)

    def event_counts(self, *keys: str | Column, with_users: bool = False, with_content: bool = False) -> DataFrame:
        """Events counted by ``keys`` (``n``, their total ``timespent`` and that without negative times, ``time``), then joined to device or article attributes.

        For reports that sum over events: the join sees a row for each device or article of a group, not for each event.
        """
        counts = self.events().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("timespent").alias("timespent"),
                                                   F.sum(F.greatest("timespent", F.lit(0.0))).alias("time"))
        if with_content:
            content = broadcast_if_small(content_dimension(self.content()), self.max_broadcast_bytes)
            counts = counts.join(content, "content_id", "left")
        return self.with_users(counts) if with_users else counts

    def with_users(self, devices: DataFrame) -> DataFrame:
        """``devices`` with the attributes of each row's device, NULL where it is unknown.

        Meant for rows already reduced per device or device-day, so that a
        busy device brings few rows to the join.
        """
        users = user_dimension(self.users())
        return devices.join(broadcast_if_small(users, self.max_broadcast_bytes), "deviceid", "left")

    def active_days(self) -> DataFrame:
        """One row per device and day with events, with the device's attributes."""
        return self.with_users(active_days(self.event_rows()))

    def last_events(self) -> DataFrame:
        """One row per device with the time of its last event, with the device's attributes."""
        return self.with_users(self.event_rows().groupBy("deviceid").agg(F.max("event_ts").alias("event_ts")))

    # Outputs
    def output_path(self, name: str) -> str:
        """Stable output location for ``name`` of this data folder, under the shared folder."""
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        return f"{shared_dir(self.spark)}/readerpulse-outputs/{tag}/{name}"
