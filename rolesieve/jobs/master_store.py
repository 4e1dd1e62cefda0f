"""Incrementally update the master table with new postings, late-arriving context and corrections."""

from collections.abc import Container, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.operators.frames import create_literal_df, union_by_name
from rolesieve.operators.joins import salted_left_join
from rolesieve.plans.master import (
    ADDED_COLUMNS,
    find_posting_hot_keys,
    prefilter_raw_tables,
    build_master_table,
)
from rolesieve.session import map_concurrently
from rolesieve.sources.loads import (
    COMPLETE,
    LOAD_COLUMN,
    IncrementalTable,
    get_current_loads,
)
from rolesieve.sources.outputs import Output, OutputVersion
from rolesieve.sources.scratch import materialize
from rolesieve.sources.tables import COMPANY_TABLES, JOIN_KEYS, SCHEMAS, RawTables

# Incoming rows for a subset of the raw tables, keyed by table name.
Delivery = Mapping[str, DataFrame]

# Maps each posting bridge table to the lookup table for its codes.
CODE_LISTS = {"job_skills": "skills", "job_industries": "industries"}
CONTEXT_TABLES = (*CODE_LISTS, *CODE_LISTS.values(), *COMPANY_TABLES)

# The key column of each stored table, and the flag for rows that replace earlier rows with that key.
KEYS = {"master": "job_id"} | {name: JOIN_KEYS[name][0] for name in CONTEXT_TABLES}
REPLACES = "_replaces"

DELIVERIES_BETWEEN_COMPACTIONS = 64


class MasterStore:
    """Stores the master table and the context tables needed to update it incrementally.

    A delivery can contain rows for any raw table. Postings and lookup codes are upserted by id.
    Other rows are appended, unless the delivery is a correction. Only affected postings are
    rejoined and rewritten. Each delivery is applied atomically and appends one partition to every
    table it changes.
    """

    def __init__(self, output: Output):
        self._output = output

    def deliveries(self) -> list[str]:
        """Return the names of the applied deliveries, oldest first."""
        latest = self._output.latest()
        return latest.report["deliveries"] if latest else []

    def master(self) -> DataFrame:
        """Return the master table with each row's ``change`` type for the latest delivery."""
        rows = self._current("master", get_current_loads(self._output))
        change_type = F.when(
            F.col("delivery") == self.deliveries()[-1], F.col("change")
        )
        return rows.withColumn("change", change_type.otherwise("unchanged")).drop(
            "delivery"
        )

    def apply(
        self, name: str, delivery: Delivery, corrects: bool = False
    ) -> OutputVersion:
        """Apply a delivery, unless ``name`` was already applied, and return the current version.

        If ``corrects`` is true, incoming rows for a posting or employer replace all existing rows
        for that key in the same table.
        """
        if unknown_tables := sorted(set(delivery) - set(JOIN_KEYS)):
            raise ValueError(f"Not a raw table: {', '.join(unknown_tables)}")
        applied = self.deliveries()
        if name in applied:
            return self._output.current()
        delivery = self._with_empty_tables(
            delivery, ["postings"] if applied else JOIN_KEYS
        )
        upsert_tables = CONTEXT_TABLES if corrects else CODE_LISTS.values()
        with self._output.publish() as version:
            context = self._store_context(
                version, delivery, upsert_tables if applied else ()
            )
            if applied:
                existing_df = self._current("master", get_current_loads(self._output))
                affected_ids = materialize(
                    _get_affected_ids(existing_df, delivery, context)
                )
                postings = materialize(
                    _postings_to_join(existing_df, delivery["postings"], affected_ids)
                )
                raw = prefilter_raw_tables(RawTables(postings, **context), postings)
            else:
                postings = delivery["postings"].withColumn("change", F.lit("inserted"))
                raw = RawTables(postings, **context)
            rows = build_master_table(raw).withColumn("delivery", F.lit(name))
            written_df = self._append(version, "master", rows, replaces=True)
            version.report.update(
                deliveries=[*applied, name], n_rows_written=written_df.count()
            )
        if len(get_current_loads(self._output)) > DELIVERIES_BETWEEN_COMPACTIONS:
            self.compact()
        return version

    def compact(self) -> None:
        """Compact all applied deliveries into one load to speed up reads."""
        loads = get_current_loads(self._output)

        def compact_table(name: str) -> None:
            self._append(version, name, self._current(name, loads), replaces=False)

        with self._output.publish() as version:
            map_concurrently(version.spark, compact_table, KEYS)
            version.report.update({"deliveries": self.deliveries(), COMPLETE: True})

    def _append(
        self, version: OutputVersion, name: str, rows: DataFrame, replaces: bool
    ) -> DataFrame:
        flagged_df = rows.withColumn(REPLACES, F.lit(replaces))
        return IncrementalTable(self._output, name).append(version, flagged_df)

    def _current(self, name: str, loads: Sequence[int]) -> DataFrame:
        """Read a table, excluding rows superseded by a later delivery for the same key.

        The first and largest partition supersedes nothing, so only later partitions are scanned
        for replacements.
        """
        table = IncrementalTable(self._output, name, loads)
        rows = table.read()
        if later_loads := table.loads[1:]:
            replacements = (
                IncrementalTable(self._output, name, later_loads)
                .read()
                .filter(REPLACES)
            )
            latest_loads = (
                replacements.groupBy(KEYS[name])
                .agg(F.max(LOAD_COLUMN))
                .toDF("_key", "_newest")
            )
            is_replaced = F.equal_null(KEYS[name], "_key") & (
                F.col(LOAD_COLUMN) < F.col("_newest")
            )
            rows = rows.join(latest_loads, is_replaced, "left_anti")
        return rows.drop(LOAD_COLUMN, REPLACES)

    def _with_empty_tables(
        self, delivery: Delivery, required: Iterable[str]
    ) -> Delivery:
        spark = self._output.spark
        missing = [name for name in required if name not in delivery]
        return {
            **delivery,
            **{name: create_literal_df(spark, [], SCHEMAS[name]) for name in missing},
        }

    def _store_context(
        self, version: OutputVersion, delivery: Delivery, upsert_tables: Container[str]
    ) -> Delivery:
        """Write the delivery's context rows and return the full, updated context tables."""
        loads = get_current_loads(self._output, draft=version)

        def update_table(name: str) -> DataFrame:
            if name in delivery:
                self._append(
                    version, name, delivery[name], replaces=name in upsert_tables
                )
            return self._current(name, loads)

        tables = map_concurrently(version.spark, update_table, CONTEXT_TABLES)
        return dict(zip(CONTEXT_TABLES, tables, strict=True))


def _get_affected_ids(
    master: DataFrame, delivery: Delivery, context: Delivery
) -> DataFrame:
    """Return ids of existing postings whose record, links, codes or employer are in the delivery."""
    master_keys = master.select("job_id", "company_id")
    affected_dfs = [
        delivery[name] for name in ("postings", *CODE_LISTS) if name in delivery
    ]
    affected_dfs += [
        context[bridge].join(delivery[lookup], list(JOIN_KEYS[lookup]), "left_semi")
        for bridge, lookup in CODE_LISTS.items()
        if lookup in delivery
    ]
    if company_tables := [
        delivery[name] for name in COMPANY_TABLES if name in delivery
    ]:
        company_ids = union_by_name(
            table.select("company_id") for table in company_tables
        )
        changed_df = company_ids.distinct().withColumn("changed", F.lit(True))
        flagged_df = salted_left_join(
            master_keys,
            changed_df,
            "company_id",
            find_posting_hot_keys(master_keys),
            "job_id",
        )
        affected_dfs.append(flagged_df.filter("changed"))
    job_ids = union_by_name(table.select("job_id") for table in affected_dfs).distinct()
    return job_ids.join(master_keys, "job_id", "left_semi")


def _postings_to_join(
    master: DataFrame, incoming_df: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    """Return the incoming postings and other affected postings, each with its ``change`` type."""
    existing_df = master.join(
        affected_ids.join(incoming_df, "job_id", "left_anti"), "job_id", "left_semi"
    )
    raw_postings = existing_df.drop(
        *ADDED_COLUMNS, "change", "delivery"
    ).dropDuplicates(["job_id"])
    updated = F.lit("updated")
    flagged_df = incoming_df.join(
        affected_ids.withColumn("change", updated), "job_id", "left"
    )
    combined_df = union_by_name(
        [flagged_df, raw_postings.withColumn("change", updated)]
    )
    return combined_df.fillna({"change": "inserted"})


def with_correction_flags(master: DataFrame, correction: Delivery) -> DataFrame:
    """Add flags for whether each row's posting and employer profile appear in the correction."""
    flag = F.lit(True)
    jobs = correction["postings"].select("job_id", flag.alias("rescraped")).distinct()
    employers = correction["companies"].select(
        "company_id", flag.alias("employer_corrected")
    )
    hot_keys = find_posting_hot_keys(master)
    flagged_df = salted_left_join(
        master, employers.distinct(), "company_id", hot_keys, "job_id"
    )
    return flagged_df.join(jobs, "job_id", "left").fillna(
        False, ["rescraped", "employer_corrected"]
    )
