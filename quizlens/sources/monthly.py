"""A learner log stored in one part per calendar month, where a merge rewrites only the parts that it changes.

Every load writes the parts it touches to a folder of its own.  A manifest,
stored as a versioned table, names the folder of each month's current part
and lists the loads that are done.  A load takes effect when its
manifest is complete, so readers always see one consistent version; a load that failed halfway
leaves only files that nobody reads, and one that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import feed
from quizlens.sources.store import finished_versions, read_latest, store

MANIFEST = "load_month date, part_month date, n_changed long, n_added long, n_rows long, path string"
STORED = f"row_id long, user_id long, item_id string, test_id string, answer int, ts timestamp_ntz, tag int, source string, revision {feed.REVISION_TYPE}"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"     # Spark's folder name for a null partition value


class MonthlyLog:
    """The monthly parts under ``root``.

    The manifest has one row per load and part that it wrote, with the part's
    path; the newest row of a month is its current part.  A load that changed nothing has one row without a path.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> list:
        """All rows of the manifest, oldest load first: a few per month."""
        rows = read_latest(self.spark, f"{self.root}/manifest").select("load_month", "part_month", "n_changed", "n_added", "n_rows", "path").collect()
        return sorted(rows, key=lambda r: r["load_month"] or dt.date.min)

    def _write_parts(self, rows: DataFrame, name: str, gather: bool = False) -> str:
        """Write ``rows`` by month of ``ts``, each task a file for every month that it has rows of.

        ``gather`` brings the rows of a month together first; large months are split over several tasks and files.
        """
        path = f"{self.root}/parts/{name}-{uuid.uuid4().hex}"
        dated = rows.withColumn("part_month", F.trunc(F.to_date("ts"), "month"))
        (dated.hint("rebalance", "part_month") if gather else dated).write.partitionBy("part_month").parquet(path)
        return path

    def _entry(self, path: str, month: dt.date | None) -> str:
        return f"{path}/part_month={month or NO_MONTH}"

    def _commit(self, rows: list) -> None:
        store(self.spark, self.spark.createDataFrame([tuple(r) for r in rows], MANIFEST), "manifest", f"{self.root}/manifest")

    def start(self, log: DataFrame) -> None:
        """Store ``log`` as the first version, unless there is one."""
        if finished_versions(self.spark, f"{self.root}/manifest"):
            return
        rows = log.select("row_id", "user_id", "item_id", "test_id", "answer", "ts", "tag", F.lit("log").alias("source"), F.lit(None).cast(feed.REVISION_TYPE).alias("revision"))
        path = self._write_parts(rows, "start", gather=True)
        sizes = rows.groupBy(F.trunc(F.to_date("ts"), "month").alias("part_month")).count().collect()
        self._commit([(None, r["part_month"], 0, 0, r["count"], self._entry(path, r["part_month"])) for r in sizes] or [(None, None, 0, 0, 0, None)])

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(*paths) if paths else self.spark.createDataFrame([], STORED)

    def parts(self) -> dict[dt.date | None, str]:
        """The path of every month's current part."""
        return {r["part_month"]: r["path"] for r in self._manifest() if r["path"]}

    def read(self) -> DataFrame:
        """The whole log in its newest complete version."""
        return self._read(list(self.parts().values())).drop("revision")

    def merge(self, attempts: DataFrame, load_month: dt.date) -> None:
        """Merge a month's de-duplicated feed ``attempts``, as :func:`~quizlens.operators.feed.merge_into_log` does.

        Loads must come in order of arrival.  Only parts of months with attempts are read.
        """
        manifest = self._manifest()
        if any(r["load_month"] == load_month for r in manifest):
            return
        months = [r[0] for r in attempts.select(F.trunc(F.to_date("ts"), "month")).distinct().collect()]
        current = {r["part_month"]: r["path"] for r in manifest if r["path"]}
        touched = self._read([current[m] for m in months if m in current])
        # New rows are numbered after all rows that the log started with.
        base = self._read(list(current.values())).where("source <> 'feed'").agg(F.coalesce(F.max("row_id"), F.lit(-1)).alias("_max_row"))
        merged = feed.merge_into_log(touched, attempts, row_id_base=base, with_before=True)
        path = self._write_parts(merged, f"load-{load_month}")
        stored = self.spark.read.schema(f"{STORED}, before struct<answer:int,tag:int>, part_month date").parquet(path)
        changed = F.col("before").isNotNull() & ~(F.col("before.answer").eqNullSafe(F.col("answer")) & F.col("before.tag").eqNullSafe(F.col("tag")))
        account = stored.groupBy("part_month").agg(F.sum(changed.cast("long")).alias("n_changed"), F.sum(F.col("before").isNull().cast("long")).alias("n_added"),
                                                   F.count(F.lit(1)).alias("n_rows")).where("n_changed + n_added > 0").collect()
        self._commit(manifest + ([(load_month, r["part_month"], r["n_changed"], r["n_added"], r["n_rows"], self._entry(path, r["part_month"])) for r in account]
                                 or [(load_month, None, 0, 0, 0, None)]))

    def account(self) -> DataFrame:
        """What every load changed: ``load_month``, ``part_month``, ``n_changed``, ``n_added`` and the part's ``n_rows`` afterwards."""
        return read_latest(self.spark, f"{self.root}/manifest").where("load_month IS NOT NULL AND path IS NOT NULL").select(
            "load_month", "part_month", "n_changed", "n_added", "n_rows")
