"""Job results and report writing."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.columns import named
from fitloom.runtime.threads import run_concurrently
from fitloom.sources.delimited import read_delimited, write_delimited

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output DataFrame, its reports keyed by name and an optional fitted model."""

    rows: DataFrame
    reports: dict[str, DataFrame]
    model: Transformer | None = None


def write_reports(
    spark: SparkSession, output_dir: str, **reports: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build reports concurrently, write each to ``<output_dir>/reports/<name>`` and reload it."""

    def write_report(name: str) -> DataFrame:
        report = reports[name]()
        path = f"{output_dir}/reports/{name}"
        write_delimited(
            report.sortWithinPartitions(*map(named, report.columns[:2])), path
        )
        logger.info("Wrote report %s to %s", name, path)
        return read_delimited(spark, path, schema=report.schema)

    return dict(
        zip(
            reports,
            run_concurrently(spark, [partial(write_report, name) for name in reports]),
        )
    )
