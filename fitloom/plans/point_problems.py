"""Batch max-margin solving: separate each problem's two point sets by a line through a pivot."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import margins
from fitloom.operators.layout import ensure_parallelism
from fitloom.plans.outputs import JobResult, write_reports
from fitloom.runtime.workspace import checkpoint, scratch_folder
from fitloom.sources.point_sets import ill_formed, explode_points, parse_problems
from fitloom.sources.tables import read_table

SOLVERS = {
    "strict": margins.strict_margins,
    "tolerant": margins.tolerant_margins,
    "exact": margins.exact_margins,
}


def validate_problems(problems: DataFrame, output_dir: str) -> JobResult:
    """Parse the problems and report the ID and rejection reason of each malformed one."""
    parsed_df = checkpoint(parse_problems(ensure_parallelism(problems)))
    reports = write_reports(
        problems.sparkSession, output_dir, ill_formed=lambda: ill_formed(parsed_df)
    )
    return JobResult(parsed_df, reports)


def solve_problems(problems: DataFrame, solver_name: str, output_dir: str) -> JobResult:
    """Compute and write each problem's margin using the named solver from :data:`SOLVERS`."""
    validation_result = validate_problems(problems, output_dir)
    margins_df = SOLVERS[solver_name](validation_result.rows)
    reports = write_reports(
        problems.sparkSession, output_dir, margins=lambda: margins_df
    )
    return JobResult(reports["margins"], validation_result.reports | reports)


def _read_parsed_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_problems(
        ensure_parallelism(read_table(spark, data_dir, "margin_problems"))
    )


def point_set_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid problems into one row per point, with its offset from the pivot."""
    problems = read_table(spark, data_dir, "margin_problems")
    return explode_points(
        validate_problems(problems, scratch_folder(spark, "points")).rows
    )


def point_set_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed problems, each with its first validation error."""
    return ill_formed(_read_parsed_problems(spark, data_dir))


def max_margin_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem's max margin over strictly separating candidate lines, or -1 if none."""
    return margins.strict_margins(_read_parsed_problems(spark, data_dir)).select(
        "problem_id", "margin"
    )


def max_margin_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem's max candidate margin, allowing points on the line, or -1 if none."""
    return margins.tolerant_margins(_read_parsed_problems(spark, data_dir)).drop(
        "n_points"
    )


def max_margin_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem's exact max margin, which candidate lines can miss, or -1 if none."""
    return margins.exact_margins(_read_parsed_problems(spark, data_dir)).drop(
        "well_formed"
    )


def margin_candidate_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem's distinct candidate normals and both sets' extents along them."""
    return margins.compute_candidate_extents(_read_parsed_problems(spark, data_dir))
