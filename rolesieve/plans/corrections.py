"""Apply rule-based corrections to reviewed labels and derive the AI-integration level."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.expressions import string_array
from rolesieve.functions.keywords import contains_any
from rolesieve.functions.numbers import decimal_number, drop_point_zero, whole_number
from rolesieve.functions.text import join_fields, or_empty, pad_with_spaces, strip
from rolesieve.operators.counts import count_rows, stack_rows, fill_missing_counts
from rolesieve.operators.csv_files import (
    explode_records,
    get_field_by_name,
    parse_files,
)
from rolesieve.operators.frames import resolve_columns
from rolesieve.rubric import ADJACENT, CONTEXT_ONLY, CORE, EXCLUDE, LEVELS
from rolesieve.sources.lexicons import Lexicons

# Column aliases that review tools use for each field, in priority order.
REVIEW_PASSES = ("agent_loop_final", "agent_qc_final", "final", "qc_final")
REQUIRED_FIELDS = ("label", "intensity", "role")
REVIEW_FIELDS = {
    **{
        field: [f"{name}_{field}" for name in REVIEW_PASSES]
        for field in REQUIRED_FIELDS
    },
    "notes": [
        "qc_decision_reason",
        "agent_qc_notes",
        "agent_loop_notes",
        "qc_notes",
        "agent_qc_final_notes",
    ],
}
TEXT_FIELDS = {
    "title": ["title_for_agent", "title"],
    "description": ["description_for_agent", "description"],
}

EVIDENCE_FLAG = "has_strong_core_evidence"
CLEAN_COLUMNS = tuple(f"clean_{field}" for field in REVIEW_FIELDS)


class DowngradeRule(NamedTuple):
    """A rule that relabels a Core posting if it lacks evidence and its title matches a lexicon."""

    name: str
    lexicon: str
    flag: str
    label: str
    role_kind: str

    @property
    def note(self) -> str:
        return f"Post-QC: {self.role_kind} role without explicit Core evidence."


# If multiple rules match, the last one takes precedence.
DOWNGRADE_RULES = (
    DowngradeRule(
        "business",
        "business_title",
        "business_fp_title",
        CONTEXT_ONLY,
        "business/admin/operations",
    ),
    DowngradeRule(
        "service",
        "service_title",
        "exclude_fp_title",
        EXCLUDE,
        "patient-care/service/technician",
    ),
)


def clean_labels(
    reviewed_df: DataFrame,
    lexicons: Lexicons,
    rules: Sequence[DowngradeRule] = DOWNGRADE_RULES,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the evidence flag, one title flag per rule and the ``CLEAN_COLUMNS``.

    A missing label, intensity or role column raises an error unless ``defaults`` provides a value
    for it. Labels are not trimmed before comparison, so a padded ``Core`` is left unchanged.
    """
    field_defaults = {"notes": "", "title": "", "description": "", **(defaults or {})}
    resolved_cols = resolve_columns(
        reviewed_df, REVIEW_FIELDS | TEXT_FIELDS, field_defaults
    )
    title = pad_with_spaces(or_empty(resolved_cols["title"]))
    text = pad_with_spaces(
        join_fields(" ", resolved_cols["title"], resolved_cols["description"])
    )
    evidence_terms = lexicons.terms("core_evidence")
    flags = {EVIDENCE_FLAG: contains_any(text, evidence_terms, with_arrow=True)}
    flags |= {
        rule.flag: contains_any(title, lexicons.terms(rule.lexicon)) for rule in rules
    }

    original_cols = {field: or_empty(resolved_cols[field]) for field in REVIEW_FIELDS}
    original_cols["intensity"] = drop_point_zero(original_cols["intensity"])
    # Check for evidence last and independently of the flag column. If the caller drops the flag,
    # short-circuit evaluation limits the description search to downgrade candidates.
    lacks_evidence = ~contains_any(text, evidence_terms)
    overrides = [
        F.when(
            (original_cols["label"] == CORE) & flags[rule.flag] & lacks_evidence,
            string_array([rule.label, "0", rule.label, rule.note]),
        )
        for rule in reversed(rules)
    ]
    values = F.coalesce(*overrides, F.array(*original_cols.values()))
    clean_cols = {
        name: F.get("_clean", index) for index, name in enumerate(CLEAN_COLUMNS)
    }
    return (
        reviewed_df.withColumns({**flags, "_clean": values})
        .withColumns(clean_cols)
        .drop("_clean")
    )


def reviewed_label(reviewed_df: DataFrame) -> Column:
    """Return the uncorrected review label from the highest-priority column available."""
    return or_empty(
        resolve_columns(reviewed_df, {"label": REVIEW_FIELDS["label"]})["label"]
    )


def audit_corrections(
    cleaned_df: DataFrame, rules: Sequence[DowngradeRule] = DOWNGRADE_RULES
) -> DataFrame:
    """Count labels before and after correction, matches per rule and changed rows."""
    before = reviewed_label(cleaned_df)
    after = or_empty("clean_label")
    is_candidate = (before == CORE) & ~F.col(EVIDENCE_FLAG)
    conditions = {rule.name: is_candidate & F.col(rule.flag) for rule in rules}
    conditions["changed"] = before != after
    row_specs = [
        {"measure": F.lit("label_before"), "value": before},
        {"measure": F.lit("label_after"), "value": after},
        *(
            {"measure": F.lit("rule"), "value": F.lit(name), "where": condition}
            for name, condition in conditions.items()
        ),
    ]
    counts_df = count_rows(stack_rows(cleaned_df, row_specs), "measure", "value")
    return fill_missing_counts(
        counts_df, keep_others=True, measure=["rule"], value=list(conditions)
    )


def with_level(labelled_df: DataFrame) -> DataFrame:
    """Derive ``level`` from a trimmed ``label`` and a numeric ``intensity``.

    Labels other than the four in the rubric get a null level, as distinct from the string ``None``.
    """
    none, low, moderate, high = LEVELS
    label = F.col("label")
    is_high_intensity = F.col("intensity") > 1
    return labelled_df.withColumn(
        "level",
        F.when(label.isin(EXCLUDE, CONTEXT_ONLY), none)
        .when(label == ADJACENT, F.when(is_high_intensity, moderate).otherwise(low))
        .when(label == CORE, F.when(is_high_intensity, high).otherwise(moderate)),
    )


def with_targets(cleaned_df: DataFrame) -> DataFrame:
    """Add the model target columns: trimmed ``label``, ``intensity`` and ``level``.

    A missing or non-numeric intensity defaults to 0. A missing label column raises an error.
    """
    aliases = {
        f: [f"clean_{f}", f"agent_loop_clean_{f}"] for f in ("label", "intensity")
    }
    resolved_cols = resolve_columns(cleaned_df, aliases, {"intensity": ""})
    intensity = F.coalesce(
        decimal_number(strip(resolved_cols["intensity"])), F.lit(0.0)
    )
    return with_level(
        cleaned_df.withColumns(
            {"label": strip(resolved_cols["label"]), "intensity": intensity}
        )
    )


def parse_review_files(files_df: DataFrame) -> DataFrame:
    """Parse spot-check files and resolve each file's source column for every review field.

    ``missing`` lists the required fields for which a readable file has no column.
    """
    source_cols = {
        f"{field}_column": F.get(F.array_intersect(string_array(aliases), "header"), 0)
        for field, aliases in REVIEW_FIELDS.items()
    }
    missing_fields = [
        F.when(F.isnull(f"{field}_column"), field) for field in REQUIRED_FIELDS
    ]
    missing_col = F.when(F.isnull("error"), F.concat_ws(", ", *missing_fields))
    resolved_df = (
        parse_files(files_df)
        .withColumns(source_cols)
        .withColumn("missing", missing_col)
    )
    return resolved_df.withColumn("accepted", F.col("missing").eqNullSafe(""))


def audit_review_files(parsed_df: DataFrame) -> DataFrame:
    """Report whether each spot-check file was accepted, along with any error or missing fields."""
    n_rows = F.array_size("records").cast("bigint").alias("n_rows")
    source_cols = [f"{field}_column" for field in REVIEW_FIELDS]
    return parsed_df.select(
        "file_path", "accepted", "error", "missing", n_rows, *source_cols
    )


def extract_review_records(parsed_df: DataFrame) -> DataFrame:
    """Extract records from the accepted spot-check files into a common schema."""
    review_cols = [
        or_empty(get_field_by_name(F.col(f"{field}_column"))).alias(field)
        for field in REVIEW_FIELDS
    ]
    job_id = whole_number(get_field_by_name("job_id")).alias("job_id")
    records_df = explode_records(parsed_df.filter("accepted"))
    return records_df.select(
        "file_path", "row_no", job_id, "label_column", *review_cols
    )
