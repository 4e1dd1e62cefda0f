"""Splitting a pool of postings into batches for external labelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.csv_text import BYTE_ORDER_MARK, render_csv_line
from rolesieve.functions.text import or_empty
from rolesieve.operators.ordering import with_shuffled_row_number
from rolesieve.operators.sieve import split_by_bloom_filter

BATCH_SIZE = 40


def assign_batches(
    pool: DataFrame,
    size: int = BATCH_SIZE,
    seed: int = 42,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Assign each posting a batch number and a row number; only the last batch may be partial.

    Postings are assigned in seeded random order so that no labeller gets a run of similar postings
    from one employer. The assignment is deterministic. Only the IDs are numbered; text columns are
    joined afterwards, from ``archive`` if the pool is just a materialized table of IDs.
    """
    if size < 1:
        raise ValueError(f"The batch size must be at least 1, not {size}")
    ids = pool.select("job_id")
    source = (
        pool if archive is None else split_by_bloom_filter(archive, "job_id", ids).maybe
    )
    texts = source.select("job_id", "title", "description")
    numbered = with_shuffled_row_number(ids, "job_id", seed, "position").join(
        texts, "job_id"
    )
    row_index = F.col("position") - 1
    return numbered.select(
        "job_id",
        (F.floor(row_index / size) + 1).alias("batch_no"),
        (row_index % size + 1).cast("int").alias("row_no"),
        F.format_string("row-%d", "position").alias("agent_row_id"),
        or_empty("title").alias("title_for_agent"),
        or_empty("description").alias("description_for_agent"),
    )


def batch_files(assignments: DataFrame) -> DataFrame:
    """Render each batch as a CSV file with a header, returning ``file_path`` and ``content``."""
    line = F.struct("row_no", render_csv_line(*assignments.columns).alias("text"))
    lines = F.sort_array(F.collect_list(line))["text"]
    header = BYTE_ORDER_MARK + ",".join(assignments.columns)
    content = F.concat_ws("\n", F.lit(header), lines, F.lit(""))
    files = assignments.groupBy("batch_no").agg(content.alias("content"))
    return files.select(
        F.format_string("batch_%06d.csv", "batch_no").alias("file_path"), "content"
    )
