"""Multi-stage pipeline runs that can resume after an interruption."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rolesieve.sources.outputs import Output, OutputVersion

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A pipeline run in which each stage writes to its own subfolder of the output folder."""

    spark: SparkSession
    folder: str
    number: int

    def stage(self, name: str, job: Callable[[Output], OutputVersion]) -> OutputVersion:
        """Run a job, unless it has already published its output in this run."""
        output = Output(self.spark, f"{self.folder}/{name}", tags={"run": self.number})
        latest = output.latest()
        if latest and latest.report.get("run") == self.number:
            log.info("Stage %s is already finished: %s", name, latest.path)
            return latest
        return job(output)


@contextmanager
def restartable_run(
    spark: SparkSession, folder: str, resume: bool = True
) -> Iterator[Run]:
    """Resume the folder's unfinished run, or start a new one that replaces every output.

    Pass ``resume=False`` if the inputs have changed since the run was interrupted.
    """
    run_log = Output(spark, f"{folder}/runs")
    start_entry = run_log.latest()
    if not (resume and start_entry and start_entry.report["state"] == "started"):
        with run_log.publish() as start_entry:
            start_entry.report["state"] = "started"
    yield Run(spark, folder, start_entry.number)
    with run_log.publish() as end_entry:
        end_entry.report.update(state="finished", run=start_entry.number)
