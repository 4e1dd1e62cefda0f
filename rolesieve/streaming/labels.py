"""Streaming job that updates the merged labels and their distribution as batch files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rolesieve.jobs.label_store import LabelStore
from rolesieve.sources.folders import Folder
from rolesieve.sources.outputs import Output
from rolesieve.streaming.io import start


def start_label_upserts(
    landing_dir: Folder,
    output_dir: str,
    keep_running: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Upsert labels from new files in ``landing_dir`` into the ``LabelStore`` in ``output_dir``.

    Spark's file source skips empty files and names that start with ``_`` or ``.``, so a rate
    source triggers the micro-batches instead. Each one ingests the files not yet in the store.

    A newer version supersedes a posting's earlier label, regardless of arrival order. The store
    ingests each file only once, so replaying a micro-batch after a restart is idempotent.
    """
    store = LabelStore(Output(landing_dir.spark, output_dir))

    def load_new_files(_batch_df: DataFrame, _batch_id: int) -> None:
        store.load_folder(landing_dir)

    rate_stream = landing_dir.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    writer = rate_stream.writeStream.foreachBatch(load_new_files).trigger(
        processingTime=interval
    )
    return start(writer, output_dir, "arrivals", keep_running)
