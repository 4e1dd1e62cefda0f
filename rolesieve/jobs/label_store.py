"""Persistent store of merged labels, loaded incrementally from returned batch files."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.text import or_empty
from rolesieve.operators.frames import collect_at_most, union_by_name
from rolesieve.operators.ordering import deduplicate_keep_last
from rolesieve.plans.deliveries import filter_csv_files
from rolesieve.plans.returned_labels import (
    AUDIT_COLUMNS,
    VERSION_ORDER,
    ReturnedBatches,
    expand_other_fields,
)
from rolesieve.sources.folders import Folder, file_name
from rolesieve.sources.loads import (
    COMPLETE,
    LOAD_COLUMN,
    IncrementalTable,
    get_current_loads,
)
from rolesieve.sources.outputs import Output, OutputVersion

MAX_BACKFILL_WEEKS = 10_000
LOADS_BETWEEN_COMPACTIONS = 64

log = logging.getLogger(__name__)


class LabelStore:
    """Stores the latest label per posting, the ingested files and the label distribution.

    Each load appends a partition with its latest record per posting, and reads deduplicate across
    partitions. All three tables are published atomically. Files are tracked by name and ingested
    only once, so loads are idempotent.
    """

    def __init__(self, output: Output):
        self._output = output

    def labels(self) -> DataFrame:
        """Return the latest record per ``job_id``, with its version count and first/last seen dates.

        The result includes every column found in any file's header.
        """
        return expand_other_fields(
            _get_latest_records(self._read("labels")), self._columns()
        )

    def files(self) -> DataFrame:
        """Return every ingested file with its size or read error."""
        return self._read("files").select(*AUDIT_COLUMNS)

    def distribution(self) -> DataFrame:
        """Return the current and superseded record counts per label.

        If no file has a ``job_id`` column, all records count as current.
        """
        counts = self._output.current().parquet("distribution")
        if "job_id" in self._columns():
            return counts
        n_records = F.col("n_current") + F.col("n_superseded")
        zero = F.lit(0).cast("bigint")
        return counts.withColumns({"n_current": n_records, "n_superseded": zero})

    def load_folder(self, folder: Folder) -> OutputVersion:
        """Ingest new CSV files from a landing folder; previously ingested files are only listed.

        Nothing is written if there are no new files.
        """
        csv_files = filter_csv_files(folder.listing(recursive=False))
        return self.load(
            csv_files, lambda new_files: folder.read(folder.described(new_files))
        )

    def load_by_week(self, files: DataFrame) -> None:
        """Backfill archived files with one load per arrival week, oldest first."""
        week_start = F.trunc(F.col("modified_at").cast("date"), "week")
        weeks = collect_at_most(
            files.select(week_start).distinct(), MAX_BACKFILL_WEEKS, "weeks"
        )
        for week_files in [
            files.filter(week_start == week) for (week,) in sorted(weeks)
        ] or [files]:
            self.load(week_files)

    def load(
        self, files: DataFrame, reader: Callable[[DataFrame], DataFrame] | None = None
    ) -> OutputVersion:
        """Ingest any files not yet loaded and return the version that contains them.

        ``files`` must have ``file_path``, ``modified_at`` and, unless ``reader`` adds it, ``content``.
        """
        if previous := self._output.latest():
            files = files.join(
                self.files(), file_name() == F.col("source_batch_file"), "left_anti"
            )
            if files.isEmpty():
                return previous
        with self._output.publish() as version:
            append_files = partial(
                IncrementalTable(self._output, "files").append, version
            )
            batches = ReturnedBatches(
                reader(files) if reader else files, store=append_files
            )
            self._upsert(version, batches.records("modified_at"), previous)
            columns = sorted({*self._columns(), *batches.columns})
            version.report.update(batches.totals, columns=columns)
        if n_unreadable := batches.totals["n_unreadable"]:
            log.warning("%d files of %s could not be read", n_unreadable, version.path)
        if len(get_current_loads(self._output)) > LOADS_BETWEEN_COMPACTIONS:
            self.compact()
        return version

    def compact(self) -> None:
        """Compact all existing loads into one to speed up reads."""
        tables = {
            "labels": _get_latest_records(self._read("labels")),
            "files": self._read("files"),
        }
        with self._output.publish() as version:
            for name, df in tables.items():
                IncrementalTable(self._output, name).append(version, df)
            version.write_parquet(
                "distribution", self._output.current().parquet("distribution")
            )
            version.report.update({"columns": self._columns(), COMPLETE: True})

    def _read(self, name: str) -> DataFrame:
        return IncrementalTable(self._output, name).read().drop(LOAD_COLUMN)

    def _columns(self) -> list[str]:
        latest = self._output.latest()
        return latest.report["columns"] if latest else []

    def _upsert(
        self, version: OutputVersion, records: DataFrame, previous: OutputVersion | None
    ) -> None:
        seen_date = F.col("modified_at").cast("date")
        tracking_cols = {
            "n_versions": F.lit(1),
            "first_seen_on": seen_date,
            "last_seen_on": seen_date,
        }
        deduplicated_df = _get_latest_records(
            records.withColumns(tracking_cols).drop("modified_at")
        )
        latest_df = IncrementalTable(self._output, "labels").append(
            version, deduplicated_df
        )
        # Count all incoming records as superseded. For each affected key, move the previous latest
        # record to the superseded count and the new latest record to the current count.
        deltas = [_to_label_counts(records, n_current=0, n_superseded=1)]
        if previous:
            incoming_ids = latest_df.select(F.col("job_id").alias("_id"))
            matched_df = self._read("labels").join(
                incoming_ids, F.equal_null("job_id", "_id"), "left_semi"
            )
            latest_df = _get_latest_records(union_by_name([matched_df, latest_df]))
            deltas.append(previous.parquet("distribution"))
            deltas.append(
                _to_label_counts(
                    _get_latest_records(matched_df), n_current=-1, n_superseded=1
                )
            )
        deltas.append(_to_label_counts(latest_df, n_current=1, n_superseded=-1))
        totals = [F.sum(name).alias(name) for name in ("n_current", "n_superseded")]
        version.write_parquet(
            "distribution", union_by_name(deltas).groupBy("label").agg(*totals)
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    return deduplicate_keep_last(
        records,
        "job_id",
        VERSION_ORDER,
        n_versions=F.sum("n_versions"),
        first_seen_on=F.min("first_seen_on"),
        last_seen_on=F.max("last_seen_on"),
    )


def _to_label_counts(
    records: DataFrame, n_current: int, n_superseded: int
) -> DataFrame:
    return records.select(
        or_empty("ai_manual_label").alias("label"),
        F.lit(n_current).alias("n_current"),
        F.lit(n_superseded).alias("n_superseded"),
    )
