"""Build the study's result tables, chart series and summary from the cleaned labels."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.numbers import (
    decimal_number,
    drop_point_zero,
    format_count,
    format_percent,
    percent,
    sum_if,
)
from rolesieve.functions.text import or_empty, strip
from rolesieve.operators.counts import (
    CountField,
    percent_within,
    value_counts,
    with_percent,
    fill_missing_counts,
)
from rolesieve.operators.crosstabs import Crosstab, crosstabs
from rolesieve.operators.joins import rollup_values
from rolesieve.operators.ordering import with_row_number, top_per_group
from rolesieve.rubric import ADJACENT, CORE, INTENSITIES, LABELS_BY_SHORT_NAME, LEVELS
from rolesieve.sources.scratch import materialize

LABEL = "clean_label"
INTENSITY = "clean_intensity"
ROLE = "clean_role"
CONFIDENCE = "agent_loop_confidence"
REVIEW_FLAG = "agent_loop_needs_human_review"
INDUSTRIES = "job_industry_names"


class Distribution(NamedTuple):
    """Specification of a value-count report for one column, optionally filtered by label.

    ``headers`` names the value column, the count column and an optional percentage column.
    """

    column: str
    headers: tuple[str, ...]
    label: str | None = None


DISTRIBUTIONS = {
    "label": Distribution(LABEL, ("label", "count", "percent")),
    "intensity": Distribution(INTENSITY, ("intensity", "count", "percent")),
    "role": Distribution(ROLE, ("role", "count", "percent")),
    "confidence": Distribution(CONFIDENCE, ("confidence", "count", "percent")),
    "needs_human_review": Distribution(
        REVIEW_FLAG, ("needs_human_review", "count", "percent")
    ),
    "adjacent_role": Distribution(
        ROLE, ("adjacent_role", "count", "percent_of_adjacent"), ADJACENT
    ),
    "core_role": Distribution(ROLE, ("core_role", "count", "percent_of_core"), CORE),
    "core_company": Distribution(
        "company_name", ("company_name", "core_count", "percent_of_core"), CORE
    ),
    "core_title": Distribution("title_for_agent", ("title", "core_count"), CORE),
    "core_industry": Distribution(
        INDUSTRIES, (INDUSTRIES, "core_count", "percent_of_core"), CORE
    ),
}

# Each entry is (row dimension, column dimension, optional label filter).
CROSSTABS = {
    "label_by_confidence": (LABEL, CONFIDENCE, None),
    "label_by_intensity": (LABEL, INTENSITY, None),
    "core_role_by_intensity": (ROLE, INTENSITY, CORE),
}

CHART_REPORTS = ("label", "core_role", "adjacent_role", "intensity")
SUMMARY_REPORTS = ("label", "core_role")
SUMMARY_TOP_ROLES = 10


def with_industries(labelled_df: DataFrame, industry_links: DataFrame) -> DataFrame:
    """Add ``job_industry_names`` to a materialized table, aggregating only its postings' links.

    ``industry_links`` must contain ``job_id`` and ``industry_name``.
    """
    links_df = industry_links.join(labelled_df, "job_id", "left_semi")
    industries_df = rollup_values("job_id", {INDUSTRIES: (links_df, "industry_name")})
    return labelled_df.join(industries_df, "job_id", "left")


def normalize_labels(cleaned_df: DataFrame) -> DataFrame:
    """Trim categorical columns and normalize intensities so equivalent values group together.

    The functions below expect this output. ``title`` is used if ``title_for_agent`` is absent.
    """
    optional_cols = [
        name for name in (CONFIDENCE, REVIEW_FLAG) if name in cleaned_df.columns
    ]
    columns = {name: strip(name) for name in (LABEL, INTENSITY, ROLE, *optional_cols)}
    columns[INTENSITY] = drop_point_zero(columns[INTENSITY], only=INTENSITIES)
    if "title" in cleaned_df.columns and "title_for_agent" not in cleaned_df.columns:
        columns["title_for_agent"] = F.col("title")
    return cleaned_df.withColumns(columns)


def has_label(label: str | None) -> Column | None:
    """Return a predicate matching ``label``, or ``None`` if no label is given."""
    return None if label is None else F.col(LABEL) == label


def available_distributions(
    df: DataFrame, report_names: Iterable[str] = DISTRIBUTIONS
) -> list[str]:
    """Return the names of the requested distributions whose source column exists in ``df``."""
    return [name for name in report_names if DISTRIBUTIONS[name].column in df.columns]


def available_crosstabs(df: DataFrame) -> dict[str, Crosstab]:
    """Return the crosstabs whose column dimension exists in ``df``."""
    return {
        name: Crosstab(row, column, has_label(label))
        for name, (row, column, label) in CROSSTABS.items()
        if column in df.columns
    }


def compute_distributions(
    df: DataFrame, report_names: Iterable[str] = DISTRIBUTIONS
) -> DataFrame:
    """Compute available distributions in one scan as ``report``, ``value``, ``n``, ``percent``."""
    specs = {
        name: DISTRIBUTIONS[name] for name in available_distributions(df, report_names)
    }
    fields = {
        name: CountField(or_empty(spec.column), has_label(spec.label))
        for name, spec in specs.items()
    }
    percent_reports = [name for name, spec in specs.items() if len(spec.headers) == 3]
    percent_col = F.when(F.col("field").isin(percent_reports), F.col("percent"))
    counts_df = with_percent(materialize(value_counts(df, fields)))
    return counts_df.select(
        F.col("field").alias("report"), "value", "n", percent_col.alias("percent")
    )


def compute_label_crosstabs(df: DataFrame) -> DataFrame:
    """Compute the available crosstabs in long format."""
    return crosstabs(df, available_crosstabs(df))


def compute_level_distribution(df: DataFrame) -> DataFrame:
    """Compute the row count, percentage and label counts for each level, including empty levels."""
    label_counts = [
        F.count_if(F.col("label") == label).alias(f"n_{name}")
        for name, label in LABELS_BY_SHORT_NAME.items()
    ]
    observed_df = df.groupBy("level").agg(F.count("*").alias("n"), *label_counts)
    counts_df = fill_missing_counts(observed_df, level=LEVELS)
    return counts_df.select(
        "level", "n", percent_within().alias("percent"), *counts_df.columns[2:]
    )


def build_chart_series(counts_df: DataFrame) -> DataFrame:
    """Build the bar series for ``CHART_REPORTS``, numbered in plotting order.

    Labels are sorted by descending count, roles by ascending count and intensities numerically.
    """
    chart, n = F.col("report"), F.col("n")
    sort_key = (
        F.when(chart == "label", -n)
        .when(chart == "intensity", decimal_number("value"))
        .otherwise(n)
    )
    order_by = [sort_key.asc_nulls_last(), "value"]
    return with_row_number(
        counts_df.filter(chart.isin(*CHART_REPORTS)), ["report"], order_by, "bar_no"
    ).select(
        chart.alias("chart"),
        F.col("bar_no").cast("int"),
        F.col("value").alias("category"),
        "n",
    )


def compute_summary_metrics(counts_df: DataFrame) -> DataFrame:
    """Return one row with the total of labelled postings and each label's count and percentage."""
    is_label_report = F.col("report") == "label"
    label_counts = [
        sum_if(is_label_report & (F.col("value") == label)).alias(f"n_{name}")
        for name, label in LABELS_BY_SHORT_NAME.items()
    ]
    percent_cols = {
        f"pct_{name}": percent(f"n_{name}", "n_total") for name in LABELS_BY_SHORT_NAME
    }
    return counts_df.agg(
        sum_if(is_label_report).alias("n_total"), *label_counts
    ).withColumns(percent_cols)


def build_summary_lines(
    counts_df: DataFrame, top_roles: int = SUMMARY_TOP_ROLES
) -> DataFrame:
    """Build numbered summary lines for the pool size, label percentages and top Core roles."""
    pool_size_line = F.format_string(
        "- Broad biotech/life-science candidate pool: %s job postings",
        format_count("n_total"),
    )
    label_lines = [
        _format_share_line(F.lit(label), f"n_{name}", f"pct_{name}")
        for name, label in LABELS_BY_SHORT_NAME.items()
    ]
    header_lines = [pool_size_line, *label_lines]
    header_df = (
        compute_summary_metrics(counts_df)
        .fillna(0)
        .select(F.posexplode(F.array(*header_lines)))
    )
    core_roles_df = counts_df.filter(F.col("report") == "core_role")
    role_lines_df = top_per_group(
        core_roles_df, ["report"], [F.desc("n"), "value"], top_roles
    ).select(
        F.col("place") + len(header_lines),
        _format_share_line(F.col("value"), "n", "percent", " of Core"),
    )
    return (
        header_df.select(F.col("pos") + 1, "col")
        .union(role_lines_df)
        .toDF("line_no", "line")
    )


def _format_share_line(
    name: Column, count_col: str, percent_col: str, suffix: str = ""
) -> Column:
    template = f"- %s: %s (%s{suffix})"
    return F.format_string(
        template, name, format_count(count_col), format_percent(percent_col)
    )
