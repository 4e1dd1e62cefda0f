"""Read, audit and merge the batch files returned by labellers."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rolesieve.functions.expressions import string_array
from rolesieve.functions.numbers import decimal_number, sum_if, whole_number
from rolesieve.functions.text import strip
from rolesieve.operators.counts import count_rows, stack_rows
from rolesieve.operators.csv_files import (
    explode_records,
    get_field_by_name,
    parse_files,
)
from rolesieve.operators.frames import (
    deduplicate_headers,
    filter_without_pushdown,
    union_by_name,
)
from rolesieve.operators.ordering import (
    deduplicate_keep_last,
    with_row_number,
    summarize_value_history,
)
from rolesieve.plans.corrections import reviewed_label
from rolesieve.plans.domain import in_domain
from rolesieve.rubric import LABELS
from rolesieve.sources.folders import file_name
from rolesieve.sources.scratch import materialize

LABEL_FIELDS = (
    "job_id",
    "agent_row_id",
    "title_for_agent",
    "ai_manual_label",
    "ai_role",
    "ai_confidence",
    "ai_notes",
)
ID_FIELDS = ("job_id", "agent_row_id")
AUDIT_COLUMNS = ("source_batch_file", "n_rows", "n_columns", "error")

# Sort key for picking the latest record. File names sort lexicographically; arrival time is ignored.
VERSION_ORDER = ("source_batch_file", "row_no")

# Map column for fields outside LABEL_FIELDS, since the schema can differ between files.
OTHER_FIELDS = "other_fields"

TOP_ROLES = 20


class ReturnedBatches:
    """Returned CSV files, parsed once and materialized to keep the audit and records consistent."""

    def __init__(
        self, files: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
    ):
        """``files`` must have the columns ``file_path`` and ``content``."""
        file_metadata = {
            "source_batch_file": file_name(),
            "n_rows": F.array_size("records").cast("bigint"),
            "n_columns": F.array_size("header") + 1,
        }
        self._parsed = store(parse_files(files).withColumns(file_metadata))

    @property
    def totals(self) -> dict[str, int]:
        """Counts of files, unreadable files and records."""
        return {
            name: self._overview[name]
            for name in ("n_files", "n_unreadable", "n_records")
        }

    @property
    def absent_ids(self) -> list[str]:
        """The ``ID_FIELDS`` missing from every readable file."""
        return [name for name in ID_FIELDS if name not in self.columns]

    @property
    def columns(self) -> list[str]:
        """Distinct column names across readable files, sorted by code point."""
        return sorted(self._overview["names"])

    def audit(self) -> DataFrame:
        """Return each file's row and column counts (including the file name column) or its error."""
        return self._parsed.select(*AUDIT_COLUMNS)

    def records(self, *file_columns: str) -> DataFrame:
        """Return records from all readable files, aligned by column name, with source file and row.

        The ``LABEL_FIELDS`` are typed, and all other fields are kept in ``OTHER_FIELDS``.
        """
        return cast_numeric_fields(self._as_text(*file_columns))

    def merged(self) -> DataFrame:
        """Return the latest record per posting, or all records if no file has a ``job_id`` column."""
        return cast_numeric_fields(self._merged_as_text()).select(
            *LABEL_FIELDS, *VERSION_ORDER
        )

    def merged_in_full(self) -> DataFrame:
        """Return the ``merged`` records with every source column as a raw string."""
        merged = self._merged_as_text(OTHER_FIELDS)
        return expand_other_fields(
            merged.select(*LABEL_FIELDS, *VERSION_ORDER, OTHER_FIELDS), self.columns
        )

    def _as_text(self, *file_columns: str) -> DataFrame:
        label_columns = [get_field_by_name(name).alias(name) for name in LABEL_FIELDS]
        other_fields = F.map_from_arrays(
            "_others", F.transform("_others", lambda n: get_field_by_name(n))
        )
        other_names = F.array_except("header", string_array(LABEL_FIELDS))
        records = explode_records(self._parsed.withColumn("_others", other_names))
        return records.select(
            *VERSION_ORDER,
            *label_columns,
            other_fields.alias(OTHER_FIELDS),
            *file_columns,
        )

    def _merged_as_text(self, *extra_columns: str) -> DataFrame:
        records = self._as_text().select(*VERSION_ORDER, *LABEL_FIELDS, *extra_columns)
        if "job_id" in self.absent_ids:
            return records
        return deduplicate_keep_last(
            records.withColumn("_id", whole_number("job_id")), "_id", VERSION_ORDER
        )

    @cached_property
    def _overview(self) -> Row:
        exploded_headers = self._parsed.select(
            "error", "n_rows", F.posexplode_outer("header")
        )
        is_first_in_file = F.coalesce("pos", F.lit(0)) == 0
        return exploded_headers.agg(
            F.count_if(is_first_in_file).alias("n_files"),
            F.count("error").alias("n_unreadable"),
            sum_if(is_first_in_file & F.isnull("error"), "n_rows").alias("n_records"),
            F.collect_set("col").alias("names"),
        ).first()


def cast_numeric_fields(records: DataFrame) -> DataFrame:
    """Cast ``job_id`` and ``ai_confidence`` to numbers; invalid values become null."""
    numeric_columns = {
        "job_id": whole_number("job_id"),
        "ai_confidence": decimal_number("ai_confidence"),
    }
    return records.withColumns(numeric_columns)


def expand_other_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten the ``OTHER_FIELDS`` map into one column per non-label field in ``columns``.

    Column names that would be ambiguous in Spark get an underscore suffix.
    """
    base_names = records.drop(OTHER_FIELDS).columns
    other_names = _other_field_names(columns)
    values = [F.try_element_at(OTHER_FIELDS, F.lit(name)) for name in other_names]
    return records.select(*base_names, *values).toDF(
        *deduplicate_headers([*base_names, *other_names])
    )


def unpivot_fields(merged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``merged_in_full`` to one row per record and original ``column_name``."""
    other_names = _other_field_names(columns)
    aliases = {name: name for name in LABEL_FIELDS} | {
        n: f"_{i}" for i, n in enumerate(other_names)
    }
    renamed = merged.toDF(
        *LABEL_FIELDS, *VERSION_ORDER, *(aliases[name] for name in other_names)
    )
    values = F.array(*(aliases[name] for name in columns)).cast("array<string>")
    fields = F.arrays_zip(
        string_array(columns).alias("column_name"), values.alias("value")
    )
    return renamed.select(
        *VERSION_ORDER, whole_number("job_id").alias("job_id"), F.inline(fields)
    )


def _other_field_names(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name not in LABEL_FIELDS]


def compute_label_frequencies(
    merged: DataFrame, top_roles: int = TOP_ROLES
) -> DataFrame:
    """Return ranked frequencies of labels, confidence values and top roles, including nulls."""
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    fields = {
        "label": (F.col("ai_manual_label"), null_double),
        "role": (F.col("ai_role"), null_double),
        "confidence": (null_string, F.col("ai_confidence")),
    }
    rows = [
        {"field": F.lit(name), "text_value": text, "number_value": number}
        for name, (text, number) in fields.items()
    ]
    counts = count_rows(stack_rows(merged, rows), "field", "text_value", "number_value")
    order = [
        F.desc("n"),
        F.asc_nulls_last("text_value"),
        F.asc_nulls_last("number_value"),
    ]
    ranked = with_row_number(counts, ["field"], order, "place")
    filtered = ranked.filter((F.col("field") != "role") | (F.col("place") <= top_roles))
    return filtered.select(
        "field", F.col("place").cast("int"), "text_value", "number_value", "n"
    )


def count_revision_transitions(records: DataFrame) -> DataFrame:
    """Count first-to-last label transitions for postings labelled more than once."""
    records_with_id = records.filter(F.isnotnull("job_id"))
    histories = summarize_value_history(
        records_with_id, "job_id", VERSION_ORDER, strip("ai_manual_label")
    )
    return (
        histories.filter(F.col("n_rows") > 1)
        .groupBy(F.col("first").alias("first_label"), F.col("last").alias("last_label"))
        .agg(
            F.count("*").alias("n_jobs"),
            F.sum("n_rows").alias("n_records"),
            F.sum("n_changes").alias("n_changes"),
        )
    )


def compute_review_progress(merged: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Return one row counting the postings with a merged label and those still awaiting review."""
    reviewed_ids = reviewed.select(
        "job_id", F.lit(True).alias("is_reviewed")
    ).distinct()
    postings = merged.select("job_id").dropna().join(reviewed_ids, "job_id", "left")
    n_pending = F.count_if(F.isnull("is_reviewed"))
    return postings.agg(
        F.count("*").alias("n_merged"), n_pending.alias("n_awaiting_review")
    )


def compute_confidence_reliability(merged: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Compute the agreement rate between returned and cleaned labels per reported confidence.

    Only postings with a valid cleaned label are included. If agreement does not increase with
    confidence, then confidence is not useful for deciding which labels to review.
    """
    final_labels = cleaned.select("job_id", strip("clean_label").alias("label"))
    joined = merged.join(
        filter_without_pushdown(final_labels, F.col("label").isin(*LABELS)), "job_id"
    )
    counts = joined.groupBy("ai_confidence").agg(
        F.count("*").alias("n_jobs"),
        F.count_if(strip("ai_manual_label") == F.col("label")).alias("n_confirmed"),
    )
    return counts.withColumn("confirmed_share", F.col("n_confirmed") / F.col("n_jobs"))


def audit_completeness(
    flagged: DataFrame, returned: DataFrame, reviewed: DataFrame
) -> DataFrame:
    """Count postings that are in the pool or labelled, by pool, return and review status.

    ``flagged`` holds all postings with their domain flags. The three tables are combined in a
    single shuffle.
    """
    pool_state = F.when(in_domain(), "in_pool").otherwise("outside_pool")
    is_valid = strip(reviewed_label(reviewed)).isin(*LABELS)
    review_state = F.when(is_valid, "valid").otherwise("invalid")
    states = union_by_name(
        [
            flagged.select("job_id", pool_state.alias("pool_state")),
            returned.select("job_id", F.lit(True).alias("returned")),
            reviewed.select("job_id", review_state.alias("review_state")),
        ]
    )
    defaults = {
        "pool_state": "unknown_posting",
        "returned": False,
        "review_state": "missing",
    }
    grouped = states.dropna(subset="job_id").groupBy("job_id")
    per_job = grouped.agg(*(F.max(name).alias(name) for name in defaults)).fillna(
        defaults
    )
    has_label = F.col("returned") | (F.col("review_state") != "missing")
    in_scope = per_job.filter((F.col("pool_state") == "in_pool") | has_label)
    return count_rows(in_scope, *defaults).withColumnRenamed("n", "n_jobs")
