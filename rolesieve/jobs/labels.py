"""Jobs that turn returned label batches into the study's report tables and summary."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolesieve.functions.text import or_empty
from rolesieve.jobs.runs import restartable_run
from rolesieve.operators.counts import audit_duplicates
from rolesieve.operators.crosstabs import Crosstab, crosstabs, pivot_to_sheets
from rolesieve.operators.frames import (
    select_existing,
    cross_join_single_rows,
    union_by_name,
)
from rolesieve.plans import corrections, label_reports
from rolesieve.plans.deliveries import filter_csv_files
from rolesieve.plans.label_reports import (
    CHART_REPORTS,
    DISTRIBUTIONS,
    INDUSTRIES,
    SUMMARY_REPORTS,
)
from rolesieve.plans.returned_labels import (
    ID_FIELDS,
    ReturnedBatches,
    unpivot_fields,
    compute_label_frequencies,
    compute_review_progress,
    cast_numeric_fields,
)
from rolesieve.rubric import CORE
from rolesieve.session import run_concurrently
from rolesieve.sources.folders import Folder
from rolesieve.sources.lexicons import Lexicons
from rolesieve.sources.outputs import Output, OutputVersion
from rolesieve.sources.scratch import materialize
from rolesieve.sources.storage import HadoopPath

SUMMARY_FILE = "summary.txt"

log = logging.getLogger(__name__)


def read_returned_batches(folder: Folder) -> ReturnedBatches:
    """Parse a folder's CSV files (non-recursively) and log a warning if any are unreadable."""
    batches = ReturnedBatches(
        folder.read(filter_csv_files(folder.listing(recursive=False)))
    )
    if n_unreadable := batches.totals["n_unreadable"]:
        log.warning(
            "Skipping %d unreadable files in %s; see the audit",
            n_unreadable,
            folder.path,
        )
    return batches


def merge_batches(
    folder: Folder, output: Output, allow_no_files: bool = False
) -> OutputVersion:
    """Publish the ``merged`` labels, with the ``files``, ``duplicates`` and ``counts`` audits.

    The merged table includes every column of every readable file, with values unmodified.
    """
    batches = read_returned_batches(folder)
    if not batches.totals["n_files"] and not allow_no_files:
        raise FileNotFoundError(f"No CSV file in {folder.path}")
    for name in batches.absent_ids:
        log.warning("No readable file in %s has the column %s", folder.path, name)
    merged = materialize(batches.merged_in_full())
    tables = {
        "merged": merged,
        "files": batches.audit(),
        "duplicates": audit_duplicates(batches.records(), ID_FIELDS),
        "counts": compute_label_frequencies(cast_numeric_fields(merged)).orderBy(
            "field", "place"
        ),
    }
    with output.publish() as version:
        version.write_csv_tables(tables, byte_order_mark=True)
        version.report.update(
            batches.totals, n_merged=merged.count(), columns=batches.columns
        )
    return version


def read_merged_fields(version: OutputVersion) -> DataFrame:
    """Read the published merged labels, unpivoted to one row per record and source column."""
    return unpivot_fields(version.csv("merged"), version.report["columns"])


def write_review_records(files: DataFrame, output: Output) -> OutputVersion:
    """Publish spot-check ``records`` in a common schema, and list rejected files in ``refused``."""
    parsed_files = materialize(corrections.parse_review_files(files))
    rejected_files = corrections.audit_review_files(parsed_files).filter(
        ~F.col("accepted")
    )
    with output.publish() as version:
        version.write_parquet(
            "records", corrections.extract_review_records(parsed_files)
        )
        version.write_csv(
            "refused", rejected_files.select("file_path", "error", "missing")
        )
    return version


def write_cleaned_labels(
    reviewed: DataFrame, lexicons: Lexicons, output: Output
) -> OutputVersion:
    """Publish the ``cleaned`` labels with all original columns, and the correction rule ``audit``."""
    cleaned = corrections.clean_labels(reviewed, lexicons)
    with output.publish() as version:
        written_df = version.write_csv("cleaned", cleaned, byte_order_mark=True)
        audit = corrections.audit_corrections(written_df)
        version.write_csv("audit", audit.orderBy("measure", F.desc("n"), "value"))
    return version


def write_reports(
    cleaned: DataFrame, output: Output, industry_links: DataFrame | None = None
) -> OutputVersion:
    """Publish ``core_postings`` and every distribution and crosstab whose columns are available.

    The labels are scanned once: Core rows keep all columns, and other rows only the report columns.
    If ``industry_links`` is provided, industries are joined to Core postings unless already present.
    """
    normalized_df = label_reports.normalize_labels(cleaned)
    is_core = label_reports.has_label(CORE)
    report_cols = dict.fromkeys(report.column for report in DISTRIBUTIONS.values())
    with_core_struct = normalized_df.withColumn("_core", F.when(is_core, F.struct("*")))
    pruned_df = materialize(select_existing(with_core_struct, [*report_cols, "_core"]))
    core = pruned_df.filter(is_core).select("_core.*")
    if industry_links is not None and INDUSTRIES not in core.columns:
        core = materialize(label_reports.with_industries(core, industry_links))
    rows = union_by_name(
        select_existing(df, report_cols) for df in (core, pruned_df.filter(~is_core))
    )

    def build_crosstabs() -> dict[str, DataFrame]:
        long_df = materialize(label_reports.compute_label_crosstabs(rows))
        return _build_sheet_tables(long_df, label_reports.available_crosstabs(rows))

    build_distributions = partial(_build_distribution_tables, rows, DISTRIBUTIONS)
    distributions, sheets = run_concurrently(
        output.spark, build_distributions, build_crosstabs
    )
    with output.publish() as version:
        tables = distributions | sheets | {"core_postings": core}
        version.write_csv_tables(tables, byte_order_mark=True)
    return version


def write_distributions(
    cleaned: DataFrame, output: Output, names: Iterable[str]
) -> OutputVersion:
    """Publish the named subset of the distribution tables produced by ``write_reports``."""
    tables = _build_distribution_tables(label_reports.normalize_labels(cleaned), names)
    with output.publish() as version:
        version.write_csv_tables(tables, byte_order_mark=True)
    return version


def write_crosstab(
    table: DataFrame, row: str, column: str, output: Output
) -> OutputVersion:
    """Publish a crosstab of two columns as the Parquet table ``cells`` and the CSV ``sheet``."""
    specs = {"sheet": Crosstab(row, column)}
    with output.publish() as version:
        tables = _build_sheet_tables(
            version.write_parquet("cells", crosstabs(table, specs)), specs
        )
        version.write_csv_tables(tables, byte_order_mark=True)
        version.report["sheets"] = list(tables)
    return version


def _build_sheet_tables(
    long_df: DataFrame, specs: Mapping[str, Crosstab]
) -> dict[str, DataFrame]:
    """Pivot crosstabs into sheets keyed by name; excess columns go to ``NAME_2`` and so on."""
    return {
        name if sheet_no == 1 else f"{name}_{sheet_no}": sheet
        for name, spec in specs.items()
        for sheet_no, sheet in enumerate(
            pivot_to_sheets(long_df, name, spec.row), start=1
        )
    }


def _build_distribution_tables(
    rows: DataFrame, wanted: Iterable[str]
) -> dict[str, DataFrame]:
    names = label_reports.available_distributions(rows, wanted)
    counts = materialize(label_reports.compute_distributions(rows, names))
    tables = {}
    for name in names:
        headers = DISTRIBUTIONS[name].headers
        sorted_df = counts.filter(F.col("report") == name).orderBy(F.desc("n"), "value")
        tables[name] = sorted_df.select(
            *("value", "n", "percent")[: len(headers)]
        ).toDF(*headers)
    return tables


def read_distributions(
    reports: OutputVersion, names: Iterable[str] = DISTRIBUTIONS
) -> DataFrame:
    """Read published distributions in the long format of ``label_reports.compute_distributions``."""

    def read_long_format(name: str) -> DataFrame:
        table = reports.csv(name)
        renamed_df = table.toDF(*("value", "n", "percent")[: len(table.columns)])
        return renamed_df.select(F.lit(name).alias("report"), "*").withColumn(
            "value", or_empty("value")
        )

    return union_by_name(
        read_long_format(name) for name in names if name in reports.schemas
    )


def write_chart_series(reports: OutputVersion, output: Output) -> OutputVersion:
    """Publish one ordered table of bars per chart, from the published report tables."""
    series = materialize(
        label_reports.build_chart_series(read_distributions(reports, CHART_REPORTS))
    )
    tables = {
        name: series.filter(F.col("chart") == name).orderBy("bar_no")
        for name in CHART_REPORTS
    }
    with output.publish() as version:
        version.write_csv_tables(tables)
    return version


def read_chart_series(charts: OutputVersion) -> DataFrame:
    """Read all published chart series into one DataFrame."""
    return union_by_name(charts.csv(name) for name in CHART_REPORTS).fillna("")


def write_summary(reports: OutputVersion, output: Output) -> OutputVersion:
    """Publish a text summary of the report tables and record its lines in the version report."""
    numbered_lines = label_reports.build_summary_lines(
        read_distributions(reports, SUMMARY_REPORTS)
    )
    lines = [line for _, line in sorted(numbered_lines.collect())]
    with output.publish() as version:
        HadoopPath(output.spark, version.path_of(SUMMARY_FILE)).create_text(
            "\n".join(lines) + "\n"
        )
        version.report["lines"] = lines
    return version


def run_labelling(
    spark: SparkSession,
    batch_folder: str,
    reviewed: DataFrame,
    output_folder: str,
    lexicons: Lexicons,
    industry_links: DataFrame | None = None,
    resume: bool = True,
) -> DataFrame:
    """Run the merge, cleaning, report and summary stages, and return one row of summary metrics.

    ``reviewed`` is the output of the external review between merging and cleaning. Core industries
    are reported if ``industry_links`` is provided. An interrupted run resumes after its last
    completed stage.
    """
    merge_job = partial(merge_batches, Folder(spark, batch_folder))
    with restartable_run(spark, output_folder, resume) as run:
        merged = run.stage("merged", merge_job)
        cleaned = run.stage(
            "cleaned", partial(write_cleaned_labels, reviewed, lexicons)
        )
        report_job = partial(
            write_reports, cleaned.csv("cleaned"), industry_links=industry_links
        )
        reports = run.stage("reports", report_job)
        run.stage("summary", partial(write_summary, reports))
    progress = compute_review_progress(
        cast_numeric_fields(merged.csv("merged")), cleaned.csv("cleaned")
    )
    metrics = label_reports.compute_summary_metrics(
        read_distributions(reports, ["label"])
    )
    return cross_join_single_rows(progress, metrics)
