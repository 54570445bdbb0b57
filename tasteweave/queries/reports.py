"""Save job reports for queries that return only the output rows."""

import logging

from pyspark.sql import DataFrame

from tasteweave.plans.recommenders import JobResult
from tasteweave.sources.scratch import scratch_path


def save_report_and_get_rows(result: JobResult) -> DataFrame:
    """Save the job's report to the scratch directory, log its path and return the output rows."""
    report_dir = scratch_path(result.rows.sparkSession, "report")
    result.store_report(report_dir)
    logging.getLogger(__name__).warning(
        "the job's report is in %s until the application ends", report_dir
    )
    return result.rows
