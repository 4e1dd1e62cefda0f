"""Curate, label and classify job postings. Tables can be CSV, Parquet or another job's output."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rolesieve.jobs import curation, ingest, labels, predictions, training
from rolesieve.jobs.label_store import LabelStore
from rolesieve.jobs.master_store import MasterStore
from rolesieve.models.cascade import Cascade
from rolesieve.models.classifier import TextClassifier
from rolesieve.models.folds import DEFAULT_N_FOLDS, SEED
from rolesieve.models.training import LEVEL, RELEVANCE, TrainingSet, TrainingSettings
from rolesieve.operators.frames import repartition_small_scan
from rolesieve.plans.batching import BATCH_SIZE
from rolesieve.plans.deliveries import filter_csv_files
from rolesieve.plans.domain import build_classified_pool
from rolesieve.plans.master import join_industry_names
from rolesieve.plans.scoring import MIN_SCORE, PoolRules, score_master
from rolesieve.plans.training_rows import get_training_rows
from rolesieve.queries.catalog import discover_queries
from rolesieve.session import session_builder
from rolesieve.sources.folders import Folder
from rolesieve.sources.outputs import Output
from rolesieve.sources.tables import (
    discover_raw_tables,
    read_raw_archive,
    read_lexicons,
    read_table,
)
from rolesieve.streaming.candidates import CandidateStream, compact_candidates
from rolesieve.streaming.io import read_table_stream
from rolesieve.streaming.labels import start_label_upserts
from rolesieve.streaming.monitor import start_monitor
from rolesieve.streaming.predictions import (
    read_processed_request_stream,
    start_prediction_stream,
)

COMMANDS: dict[str, Callable[..., None]] = {}


def command(job: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand. Parameters with a default become CLI options."""
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


@command
def inspect_files(spark: SparkSession, delivery: str, output: str) -> None:
    """List the files in a delivery, report folder sizes and preview each CSV."""
    curation.write_inventory(Folder(spark, delivery), Output(spark, output))


@command
def ingest_csv(spark: SparkSession, parts: str, output: str, schema: str = "") -> None:
    """Load CSV parts with differing headers into a table with the postings schema or --schema."""
    if schema:
        ingest.ingest_table(parts, schema, Output(spark, output))
    else:
        ingest.ingest_postings(parts, Output(spark, output))


@command
def build_master(
    spark: SparkSession, raw: str, output: str, file_format: str = "parquet"
) -> None:
    """Join the eight raw tables into the master table, as parquet or csv."""
    curation.write_master(
        read_raw_archive(spark, raw), Output(spark, output), file_format
    )


@command
def export_postings(spark: SparkSession, postings: str, output: str) -> None:
    """Export a table of postings as CSV in the scraper's format."""
    curation.export_postings(read_table(spark, postings), Output(spark, output))


@command
def refresh_master(
    spark: SparkSession,
    delivery: str,
    store: str,
    corrects: bool = False,
    compact: bool = False,
) -> None:
    """Idempotently merge a folder of raw tables into the master store. --corrects replaces rows."""
    master_store = MasterStore(Output(spark, store))
    master_store.apply(
        delivery.rstrip("/"), discover_raw_tables(spark, delivery), corrects
    )
    if compact:
        master_store.compact()


@command
def build_pools(
    spark: SparkSession,
    master: str,
    lexicons: str,
    output: str,
    biotech_min: int = MIN_SCORE,
    computational_min: int = MIN_SCORE,
    file_format: str = "parquet",
) -> None:
    """Score a master table and write the three candidate pools as parquet or csv."""
    term_lists = read_lexicons(spark, lexicons)
    rules = PoolRules(
        term_lists, biotech_min=biotech_min, computational_min=computational_min
    )
    scored_df = score_master(_read_input(spark, master, "master"), rules)
    curation.write_pools(scored_df, rules, Output(spark, output), file_format)


@command
def classify_pool(spark: SparkSession, raw: str, lexicons: str, output: str) -> None:
    """Select the life-science postings and assign their categories."""
    tables = read_raw_archive(spark, raw)
    pool_df = build_classified_pool(
        tables.postings, tables.job_industries, read_lexicons(spark, lexicons)
    )
    curation.write_classified_pool(pool_df, Output(spark, output))


@command
def cut_batches(
    spark: SparkSession, pool: str, output: str, size: int = BATCH_SIZE
) -> None:
    """Split a pool into CSV batches for labelling."""
    curation.write_batches(
        _read_input(spark, pool, "classified"), Output(spark, output), size
    )


@command
def run_curation(
    spark: SparkSession,
    raw: str,
    lexicons: str,
    output: str,
    batch_size: int = BATCH_SIZE,
    start_over: bool = False,
) -> None:
    """Run the pipeline from raw archive to labelling batches, resuming an interrupted run."""
    rules = PoolRules(read_lexicons(spark, lexicons))
    curation.run_curation(
        spark, raw, output, rules, batch_size, resume=not start_over
    ).show()


@command
def merge_labels(spark: SparkSession, returned: str, output: str) -> None:
    """Merge a folder of labelled batches, keeping the latest version of each posting."""
    labels.merge_batches(Folder(spark, returned), Output(spark, output))


@command
def upsert_labels(
    spark: SparkSession, returned: str, store: str, compact: bool = False
) -> None:
    """Upsert new files from a folder of labelled batches into the label store."""
    label_store = LabelStore(Output(spark, store))
    label_store.load_folder(Folder(spark, returned))
    if compact:
        label_store.compact()


@command
def resolve_reviews(spark: SparkSession, reviews: str, output: str) -> None:
    """Normalize a folder of review files from different tools to a common schema."""
    folder = Folder(spark, reviews)
    files_df = folder.read(filter_csv_files(folder.listing(recursive=False)))
    labels.write_review_records(files_df, Output(spark, output))


@command
def clean_labels(
    spark: SparkSession, reviewed: str, lexicons: str, output: str
) -> None:
    """Apply rule-based corrections to false-positive Core labels."""
    reviewed_df = read_table(spark, reviewed)
    term_lists = read_lexicons(spark, lexicons)
    labels.write_cleaned_labels(reviewed_df, term_lists, Output(spark, output))


@command
def report_labels(spark: SparkSession, cleaned: str, output: str) -> None:
    """Write the report tables, chart series and summary of the cleaned labels."""
    cleaned_df = _read_input(spark, cleaned, "cleaned")
    reports = labels.write_reports(cleaned_df, Output(spark, f"{output}/reports"))
    labels.write_chart_series(reports, Output(spark, f"{output}/charts"))
    labels.write_summary(reports, Output(spark, f"{output}/summary"))


@command
def cross_tabulate(
    spark: SparkSession, table: str, row: str, column: str, output: str
) -> None:
    """Cross-tabulate two columns of any table, including zero counts and marginal totals."""
    labels.write_crosstab(read_table(spark, table), row, column, Output(spark, output))


@command
def run_labelling(
    spark: SparkSession,
    returned: str,
    reviewed: str,
    lexicons: str,
    output: str,
    raw: str = "",
    start_over: bool = False,
) -> None:
    """Run or resume the pipeline from labelled batches to the summary. --raw adds industries."""
    industries_df = join_industry_names(read_raw_archive(spark, raw)) if raw else None
    reviewed_df = read_table(spark, reviewed)
    term_lists = read_lexicons(spark, lexicons)
    labels.run_labelling(
        spark, returned, reviewed_df, output, term_lists, industries_df, not start_over
    ).show()


@command
def train(
    spark: SparkSession,
    cleaned: str,
    lexicons: str,
    output: str,
    level: bool = False,
    all_rows: bool = False,
    folds: int = DEFAULT_N_FOLDS,
    seed: int = SEED,
) -> None:
    """Cross-validate and fit the relevance or level model. --all-rows keeps flagged rows."""
    training_df = get_training_rows(
        _read_input(spark, cleaned, "cleaned"), keep_flagged=all_rows
    )
    training_set = TrainingSet(
        training_df, read_lexicons(spark, lexicons), TrainingSettings(folds, seed)
    )
    training.train_classifier(
        training_set, LEVEL if level else RELEVANCE, Output(spark, output)
    )


@command
def compare_learners(
    spark: SparkSession, cleaned: str, lexicons: str, output: str
) -> None:
    """Compare logistic regression with a random forest as the level model."""
    training_df = get_training_rows(_read_input(spark, cleaned, "cleaned"))
    training_set = TrainingSet(training_df, read_lexicons(spark, lexicons))
    training.compare_learners(training_set, LEVEL, Output(spark, output))


@command
def vectorize(spark: SparkSession, postings: str, model: str, output: str) -> None:
    """Write a sparse feature vector for each posting using a trained model's vocabulary."""
    feature_space = TextClassifier.load(spark, _get_bundle_path(spark, model)).space
    training.write_vectors(
        _read_input(spark, postings, "postings"), feature_space, Output(spark, output)
    )


@command
def retrain_and_score(
    spark: SparkSession,
    cleaned: str,
    postings: str,
    lexicons: str,
    output: str,
    start_over: bool = False,
) -> None:
    """Fit and publish both models and score an archive with them, resuming an interrupted run."""
    training_df = get_training_rows(_read_input(spark, cleaned, "cleaned"))
    postings_df = _read_input(spark, postings, "postings")
    term_lists = read_lexicons(spark, lexicons)
    predictions.retrain_and_score(
        spark, training_df, postings_df, output, term_lists, resume=not start_over
    )


@command
def check_requests(spark: SparkSession, requests: str, output: str) -> None:
    """Validate a table of requests and quarantine the invalid ones."""
    predictions.write_checked_requests(
        read_table(spark, requests), Output(spark, output)
    )


@command
def predict(
    spark: SparkSession, requests: str, models: str, output: str, level_model: str = ""
) -> None:
    """Score requests with a published model pair, or with a relevance model and --level-model."""
    cascade = _load_cascade(spark, models, level_model)
    predictions.answer_requests(
        read_table(spark, requests), cascade, Output(spark, output)
    )


@command
def stream_predictions(
    spark: SparkSession,
    inbox: str,
    models: str,
    output: str,
    level_model: str = "",
    file_format: str = "parquet",
    keep_running: bool = False,
) -> None:
    """Score and monitor prediction requests as they arrive in a folder."""
    cascade = _load_cascade(spark, models, level_model)
    requests_df = read_table_stream(spark, inbox, "predict_requests", file_format)
    prediction_query = start_prediction_stream(
        requests_df, cascade, output, keep_running
    )
    if not keep_running:
        prediction_query.awaitTermination()
    monitor_query = start_monitor(
        read_processed_request_stream(spark, output), f"{output}/monitor", keep_running
    )
    _await_streams([prediction_query, monitor_query])


@command
def stream_pools(
    spark: SparkSession,
    inbox: str,
    raw: str,
    lexicons: str,
    output: str,
    keep_running: bool = False,
    compact: bool = False,
) -> None:
    """Append incoming candidate postings to the pools. --compact compacts existing files first."""
    if compact:
        compact_candidates(spark, output)
    rules = PoolRules(read_lexicons(spark, lexicons))
    stream = CandidateStream(spark, read_raw_archive(spark, raw), rules, output)
    _await_streams(
        [stream.start(read_table_stream(spark, inbox, "postings"), keep_running)]
    )


@command
def stream_labels(
    spark: SparkSession, returned: str, store: str, keep_running: bool = False
) -> None:
    """Update the label store and its label distribution as batch files arrive."""
    _await_streams([start_label_upserts(Folder(spark, returned), store, keep_running)])


@command
def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Show the first rows of a predefined query, or publish the full result to --output."""
    if name not in (queries := discover_queries()):
        raise SystemExit(f"There is no query {name}; see: rolesieve query --help")
    result_df = queries[name](spark, data_dir)
    if output:
        with Output(spark, output).publish() as version:
            version.report["n_rows"] = version.write_parquet(name, result_df).count()
    else:
        result_df.show()


def _read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the table at ``path``, or the latest published table ``name`` if it is a job output."""
    version = Output(spark, path).latest()
    df = version.read(name) if version else read_table(spark, path)
    return repartition_small_scan(df, "job_id") if "job_id" in df.columns else df


def _load_cascade(spark: SparkSession, models: str, level_model: str) -> Cascade:
    if not level_model:
        return training.load_cascade(Output(spark, models).current())
    return Cascade.load(
        spark, _get_bundle_path(spark, models), _get_bundle_path(spark, level_model)
    )


def _get_bundle_path(spark: SparkSession, model_dir: str) -> str:
    return Output(spark, model_dir).current().path_of(training.BUNDLE)


def _await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, raising the first failure."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="rolesieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option, type=parameter.annotation, default=parameter.default
                )
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    name = options.pop("command")
    COMMANDS[name](session_builder(f"rolesieve {name}").getOrCreate(), **options)
