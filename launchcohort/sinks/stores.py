"""Partitioned Parquet stores with keyed merges (upserts).

Plain Parquet has no MERGE, so a merge is expressed with DataFrames and written with dynamic
partition overwrite:

1. the incoming rows are written once, and the partition values they touch are found there;
2. only those store partitions are read (partition pruning);
3. stored and incoming rows are unioned and reduced per key (a partial aggregate, so a hot
   key is reduced map-side before the shuffle);
4. the merged partitions are written to a folder beside the store, and then into the store with
   dynamic partition overwrite, which replaces exactly the partitions present in the written data.

Every stored row outside the touched partitions is never read or rewritten. A job that stops before
the folder is complete leaves the store untouched. One that stops while partitions are replaced leaves
the complete folder, and whoever opens the store next replaces them again from there. A new store
counts as existing once its first load has ended; until then a rerun starts it afresh.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from launchcohort.runtime import folder_bytes, folder_names, fresh_dir, path_exists, remove_own_dir, run_timestamp, write_marker
from launchcohort.schemas import (
    AD_DAILY,
    AD_DAILY_COLUMNS,
    AD_WEEK_KEY,
    AD_WEEK_SNAPSHOTS,
    COHORT_INPUT_COLUMNS,
    DAILY_KEY,
    SNAPSHOT_COLUMNS,
)

# Arrival order of the row a stored fact came from. Rows loaded without it rank oldest, so any
# landed report replaces them; among landed reports the latest arrival wins.
LINEAGE = ["arrival_at", "arrival_batch", "arrival_pos"]
# Appended reports are merged into the days when they take more than this share of the days' bytes.
APPENDED_SHARE = 0.5


@dataclass
class MergeReport:
    """What a merge did: partitions rewritten and incoming rows per key reduced."""

    partitions: list
    merged_rows: int


def _partition_values(spark: SparkSession, staged: str, column: str) -> list:
    """The partition values present in a staged partitioned table (one per partition)."""
    return [r[0] for r in spark.read.parquet(staged).select(column).distinct().collect()]


def _clustered(df: DataFrame, partition: str) -> DataFrame:
    """Rows clustered by the partition column before a partitioned write.

    The rebalance hint lets adaptive execution split a large partition value into several
    advisory-size tasks and pack small ones together, so each task writes few files and no
    date ever lands in a single task.
    """
    return df.hint("rebalance", partition)


def _write_partitioned(df: DataFrame, path: str, partition: str) -> None:
    _clustered(df, partition).write.mode("errorifexists").partitionBy(partition).parquet(path)


class _PartitionedStore:
    partition: str
    key: list[str]
    columns: list[str]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Whether a first load has ended; replacements that were cut short are finished first."""
        waiting = f"{self.path}.changes"
        for name in folder_names(self.spark, waiting):
            files = folder_names(self.spark, f"{waiting}/{name}")
            if "_SUCCESS" in files and "_APPLIED" not in files:
                self._apply(f"{waiting}/{name}", name.split("-")[0])
                write_marker(self.spark, f"{waiting}/{name}/_APPLIED")
        return path_exists(self.spark, f"{self.path}/_LOADED")

    def _write(self, rows: DataFrame, path: str, mode: str) -> None:
        """Writes rows by partition: ``dynamic`` replaces the partitions they have, ``static`` all."""
        rows = _clustered(rows.select(*self.columns), self.partition)
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(self.partition).parquet(path)

    def _apply(self, change: str, mode: str) -> None:
        rows = self.spark.read.schema(self.schema()).parquet(change)
        self._write(rows, self.path, mode)
        write_marker(self.spark, f"{self.path}/_LOADED")

    def _change(self, rows: DataFrame, mode: str) -> None:
        """Writes rows beside the store, complete, before they replace what is stored."""
        change = f"{self.path}.changes/{mode}-{uuid.uuid4().hex}"
        _write_partitioned(rows.select(*self.columns), change, self.partition)
        self._apply(change, mode)
        remove_own_dir(self.spark, change)

    def schema(self):
        raise NotImplementedError

    def _stored(self) -> DataFrame:
        """The stored rows; a store that does not exist yet reads as empty."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema())
        return self.spark.read.parquet(self.path)

    def write_all(self, rows: DataFrame) -> None:
        """Replaces the whole store (every old partition goes) with the rows.

        A new store is written directly. An existing one is replaced from complete data, since
        the rows may be computed from the store itself.
        """
        if self.exists():
            self._change(rows, "static")
        else:
            self._write(rows, self.path, "static")
            write_marker(self.spark, f"{self.path}/_LOADED")

    def _merge_partitions(self, incoming: DataFrame, reduce, base: DataFrame | None = None) -> MergeReport:
        """Reads the partitions the incoming rows touch, reduces per key, swaps them in.

        The incoming rows are written first, so that what makes them (parsing, or a whole build) runs once.
        The touched partition values are one small distinct query over them (bounded by the number of
        partition values, e.g. days). A store that is created takes the other partitions of
        ``base`` as they are.
        """
        waiting = fresh_dir(self.spark, "incoming")
        incoming.select(*self.columns).write.parquet(waiting)
        report = self._merge_written([waiting], reduce, base)
        remove_own_dir(self.spark, waiting)
        return report

    def _written(self, folders: list[str]) -> DataFrame:
        """Rows of the store's columns that wait in folders beside it."""
        return self.spark.read.schema(self.schema()).parquet(*folders).select(*self.columns)

    def _merge_written(self, folders: list[str], reduce, base: DataFrame | None = None) -> MergeReport:
        incoming = self._written(folders)
        touched = [r[0] for r in incoming.select(self.partition).distinct().collect()]
        exists = self.exists()
        creating = base is not None and not exists
        if not touched and not creating:
            return MergeReport([], 0)
        stored = (base if creating else self._stored()).select(*self.columns)
        within = F.col(self.partition).isin(touched)
        seen = Observation(f"merge-{self.partition}")
        merged = reduce(stored.where(within), incoming).select(*self.columns).observe(seen, F.count(F.lit(1)).alias("n"))
        if exists:
            self._change(merged, "dynamic")
        else:
            # Replaces whatever a first load that was cut short has left.
            self._write(merged.unionByName(stored.where(~within)) if creating else merged, self.path, "static")
            write_marker(self.spark, f"{self.path}/_LOADED")
        return MergeReport(sorted(touched), int(seen.get["n"]))


def _changed(old: str, new: str, payload: list[str]) -> F.Column:
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
    return ~same


class FactStore(_PartitionedStore):
    """Daily facts keyed by (ad_id, date_start), partitioned by date_start.

    Besides the sixteen fact columns each row keeps the arrival order of the report it came
    from, so that merges in any order (stream batches, replays, late re-pulls) keep the latest
    arrival and an older report never overwrites a newer one.

    Many small loads would each rewrite most days for a few reports. ``append`` writes only the reports, beside
    the days. Readers see them merged, and the days are rewritten once the reports have grown to a share of them.
    """

    partition = "date_start"
    key = DAILY_KEY
    columns = AD_DAILY_COLUMNS + LINEAGE

    def schema(self):
        from pyspark.sql import types as T

        lineage = [T.StructField(c, t) for c, t in zip(LINEAGE, [T.TimestampType(), T.LongType(), T.LongType()])]
        return T.StructType(AD_DAILY.fields + lineage)

    def read(self) -> DataFrame:
        """The stored facts with the ad_daily columns and types; appended reports count."""
        facts, appended = self._stored(), self._appended()
        if appended:
            facts = self._latest(facts.select(*self.columns), self._written(appended))
        return facts.select(*[F.col(f.name).cast(f.dataType) for f in AD_DAILY.fields])

    def read_ads(self, ads: DataFrame, since: date) -> DataFrame:
        """The cohort-input columns of the given ads' facts from a day on; appended reports count.

        Only these ads' rows are merged with appended reports, and only on days that have some.
        """
        # All columns up to the last one that is needed, in order: rows that tie are then chosen as from whole rows.
        last = max(map(AD_DAILY_COLUMNS.index, COHORT_INPUT_COLUMNS))
        columns = [*AD_DAILY_COLUMNS[: last + 1], "updated_at", *LINEAGE]
        own = lambda rows: rows.select(*columns).where(F.col("date_start") >= F.lit(since)).join(ads, "ad_id", "left_semi")
        facts, appended = own(self._stored()), self._appended()
        if appended:
            reports = self._written(appended)
            days = [r[0] for r in reports.select("date_start").distinct().collect()]
            reported = F.col("date_start").isin(days)
            merged = self._latest(facts.where(reported), own(reports), columns[: last + 1] + ["updated_at"])
            facts = facts.where(~reported).select(*COHORT_INPUT_COLUMNS).unionByName(merged.select(*COHORT_INPUT_COLUMNS))
        return facts.select(*[F.col(c).cast(AD_DAILY[c].dataType) for c in COHORT_INPUT_COLUMNS])

    def initialize(self, facts: DataFrame) -> None:
        """Creates the store from existing facts, which carry no arrival order."""
        self.write_all(self.without_lineage(facts))

    @staticmethod
    def without_lineage(facts: DataFrame) -> DataFrame:
        """Existing facts in the store layout; they carry no arrival order."""
        return facts.select(*AD_DAILY_COLUMNS, *[F.lit(None).cast(t).alias(c) for c, t in
                                                  zip(LINEAGE, ["timestamp", "bigint", "bigint"])])

    def merge(
        self,
        normalized: DataFrame,
        arrival: list[str],
        run_ts: datetime | None = None,
        base: DataFrame | None = None,
    ) -> MergeReport:
        """Merges normalised report rows; per key the latest arrival wins.

        ``base`` holds existing facts (ad_daily columns) the store starts from when it does
        not exist yet; the store is then created from base and incoming rows in one write.

        ``arrival`` names the three columns ordering arrivals (time, then two tie-breakers).
        Changed or inserted rows get ``run_ts`` as updated_at; a stored row that wins (also on
        an exact replay) is kept as it is.
        """
        incoming = self._incoming(normalized, arrival, run_ts)
        return self._merge_partitions(incoming, self._latest, None if base is None else self.without_lineage(base))

    def append(self, normalized: DataFrame, arrival: list[str], run_ts: datetime | None = None) -> MergeReport:
        """Like ``merge`` for whoever reads the facts, but the days are rewritten only now and then.

        That happens when the appended reports take ``APPENDED_SHARE`` of the bytes of the days, so the cost of all loads
        follows the reports and not the number of loads. The report names no days when none were rewritten.
        """
        seen = Observation("append")
        rows = self._incoming(normalized, arrival, run_ts).select(*self.columns).observe(seen, F.count(F.lit(1)).alias("n"))
        rows.write.parquet(f"{self.path}.appended/{uuid.uuid4().hex}")
        size = sum(folder_bytes(self.spark, folder) for folder in self._appended())
        if not self.exists() or size > APPENDED_SHARE * folder_bytes(self.spark, self.path):
            return self.settle()
        return MergeReport([], int(seen.get["n"]))

    def settle(self) -> MergeReport:
        """Merges all appended reports into the days. One that is cut short is done again by the next, with the same result."""
        appended = self._appended()
        if not appended:
            return MergeReport([], 0)
        report = self._merge_written(appended, self._latest)
        for folder in appended:
            write_marker(self.spark, f"{folder}/_MERGED")
        return report

    def _appended(self) -> list[str]:
        """Folders of complete appended loads that the days don't hold yet."""
        held = {f"{self.path}.appended/{name}" for name in folder_names(self.spark, f"{self.path}.appended")}
        files = {folder: folder_names(self.spark, folder) for folder in sorted(held)}
        return [folder for folder, names in files.items() if "_SUCCESS" in names and "_MERGED" not in names]

    def _incoming(self, normalized: DataFrame, arrival: list[str], run_ts: datetime | None) -> DataFrame:
        """Normalised reports in the store layout."""
        return normalized.select(
            *[F.col(c) for c in AD_DAILY_COLUMNS if c != "updated_at"],
            F.lit(run_ts or run_timestamp()).cast("timestamp").alias("updated_at"),
            *[F.col(a).cast(t).alias(c) for a, c, t in zip(arrival, LINEAGE, ["timestamp", "bigint", "bigint"])],
        )

    def _latest(self, old: DataFrame, new: DataFrame, columns: list[str] = AD_DAILY_COLUMNS) -> DataFrame:
        """The latest arrival of each ad-day; of equal arrivals, the stored one, or else the one loaded first."""
        payload = [c for c in columns if c not in self.key]
        payload.append(payload.pop(payload.index("updated_at")))
        tagged = old.withColumn("_stored", F.lit(1)).unionByName(new.withColumn("_stored", F.lit(0)))
        first = F.when(F.col("_stored") == 0, -F.unix_micros("updated_at")).alias("_first")
        picked = tagged.groupBy(*self.key).agg(F.max(F.struct(*LINEAGE, "_stored", first, *payload)).alias("r"))
        return picked.select(*self.key, "r.*").drop("_stored", "_first")


class SnapshotStore(_PartitionedStore):
    """Served ad-week snapshot keyed by (cohort_week, week_offset, ad_id), partitioned by
    cohort_week. Incoming rows replace stored rows of the same key."""

    partition = "cohort_week"
    key = AD_WEEK_KEY
    columns = SNAPSHOT_COLUMNS

    def schema(self):
        return AD_WEEK_SNAPSHOTS

    def read(self) -> DataFrame:
        return self._stored().select(*[F.col(f.name).cast(f.dataType) for f in AD_WEEK_SNAPSHOTS.fields])

    @staticmethod
    def conform(ad_weeks: DataFrame, run_ts: datetime) -> DataFrame:
        """Built ad-week rows in the stored layout: sums as decimal(18,6), a write time."""
        return ad_weeks.select(*[
            (F.lit(run_ts).cast("timestamp") if f.name == "updated_at" else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in AD_WEEK_SNAPSHOTS.fields
        ])

    def initialize(self, snapshot: DataFrame) -> None:
        self.write_all(snapshot.select(*self.columns))

    def upsert(
        self, ad_weeks: DataFrame, run_ts: datetime | None = None, base: DataFrame | None = None
    ) -> MergeReport:
        """Upserts built ad-week rows by key; other stored rows, stale ones included, stay.

        A row whose values did not change keeps its stored updated_at, so a replay changes
        nothing. Empty input leaves the store untouched. ``base`` holds the stored snapshot
        rows the store starts from when it does not exist yet (created in one write).
        """
        run_ts = run_ts or run_timestamp()
        payload = [c for c in self.columns if c not in self.key and c != "updated_at"]

        def reduce(old: DataFrame, new: DataFrame) -> DataFrame:
            o = old.select(*self.key, F.struct(*payload, "updated_at").alias("o"))
            n = new.select(*self.key, F.struct(*payload, "updated_at").alias("n"))
            both = o.join(n, self.key, "full_outer")
            keep_old = F.col("n").isNull() | (F.col("o").isNotNull() & ~_changed("o", "n", payload))
            return both.select(
                *self.key,
                *[F.when(keep_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in payload],
                F.when(keep_old, F.col("o.updated_at")).otherwise(F.col("n.updated_at")).alias("updated_at"),
            )

        return self._merge_partitions(self.conform(ad_weeks, run_ts), reduce, base)

    def replace_ads(self, ads: DataFrame, ad_weeks: DataFrame, run_ts: datetime | None = None) -> None:
        """Removes every stored row of the given ads and inserts their rebuilt rows.

        Only the cohort-week partitions holding a row of those ads, before or after, are
        rewritten. Dynamic overwrite cannot empty a partition, so when one would end up empty
        the snapshot is instead rewritten in full from staged data.
        """
        run_ts = run_ts or run_timestamp()
        stored = self._stored().select(*self.columns)
        fresh = self.conform(ad_weeks, run_ts)
        affected = [r[0] for r in (
            stored.join(ads, "ad_id", "left_semi").select(self.partition)
            .union(fresh.select(self.partition)).distinct().collect()
        )]
        if not affected:
            return
        kept = stored.join(ads, "ad_id", "left_anti")
        staged = fresh_dir(self.spark, "replace-ads")
        content = kept.where(F.col(self.partition).isin(affected)).unionByName(fresh)
        _write_partitioned(content, staged, self.partition)
        filled = set(_partition_values(self.spark, staged, self.partition)) if path_exists(self.spark, staged) else set()
        content = self.spark.read.schema(self.schema()).parquet(staged)
        if filled >= set(affected):
            self._change(content, "dynamic")
        else:
            self._change(kept.where(~F.col(self.partition).isin(affected)).unionByName(content.select(*self.columns)), "static")
        remove_own_dir(self.spark, staged)

    def replace_all(self, ad_weeks: DataFrame, run_ts: datetime | None = None) -> None:
        """Replaces the whole snapshot with a fresh build; stale cohorts disappear."""
        self.write_all(self.conform(ad_weeks, run_ts or run_timestamp()))
