"""Exploratory analysis of venue bills: distributions, group comparisons and hypothesis tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    rint,
    struct,
    transform,
    when,
    zeroifnull,
)

from fitloom.functions.text import words
from fitloom.operators import statistics
from fitloom.operators.cleaning import within_cap
from fitloom.operators.joins import with_code_names
from fitloom.operators.layout import ensure_parallelism, unpivot
from fitloom.sources.delimited import read_delimited
from fitloom.sources.tables import read_table

BILL = "average_bill"
# Bills above this are outliers and are excluded from all statistics and models.
BILL_CAP = 2500
BILL_STEP = 500
CITIES = ("msk", "spb")
# A null city or rubric list is grouped with the empty string.
FILL_VALUES = {"city": "", "rubrics_id": ""}

_VENUE_COLUMN_TYPES = {
    "org_id": "string",
    "city": "string",
    BILL: "double",
    "rating": "double",
    "rubrics_id": "string",
    "features_id": "string",
}


def read_venues_csv(
    spark: SparkSession, path: str, line_breaks_in_fields: bool = True
) -> DataFrame:
    """Read venues from CSV files with a header, in any column order. IDs may exceed 64 bits."""
    raw = read_delimited(
        spark, path, infer_types=False, line_breaks_in_fields=line_breaks_in_fields
    )
    typed = raw.select(
        *[col(c).try_cast(dtype) for c, dtype in _VENUE_COLUMN_TYPES.items()]
    )
    return typed.withColumn("org_id", col("org_id").cast("decimal(38, 0)"))


def clean_venues(venues: DataFrame) -> DataFrame:
    """Drop venues with a missing or outlier bill, and fill null cities and rubric lists."""
    return venues.where(within_cap(col(BILL), BILL_CAP)).fillna(FILL_VALUES)


def read_clean_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ``organisations`` table."""
    return clean_venues(read_table(spark, data_dir, "organisations"))


def bill_counts(venues: DataFrame, weight: str | None = None) -> DataFrame:
    """Count venues as ``n`` by rubric list, city and bill. Most models need only these counts."""
    return statistics.value_counts(venues, ["rubrics_id", "city", BILL], weight)


def _bill_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``venues`` by city, bill and rubric list, and add the rubric ``names``.

    Aggregating first leaves few code lists to look up.
    """
    counts = bill_counts(read_clean_venues(spark, data_dir))
    coded = counts.withColumnRenamed("n", "venues").withColumn(
        "codes", words(col("rubrics_id"))
    )
    rubrics = read_table(spark, data_dir, "rubrics").select("rubric_id", "rubric_name")
    resolved = with_code_names(coded, "codes", rubrics, "names")
    return resolved.withColumn("names", array_distinct(array_compact("names")))


def venue_code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's rubric and feature codes as arrays, along with their names."""
    venues = ensure_parallelism(read_table(spark, data_dir, "organisations")).select(
        "org_id",
        words(col("rubrics_id")).alias("rubric_codes"),
        words(col("features_id")).alias("feature_codes"),
    )
    for prefix, table in (("rubric", "rubrics"), ("feature", "venue_features")):
        lookup = read_table(spark, data_dir, table).select(
            f"{prefix}_id", f"{prefix}_name"
        )
        venues = with_code_names(venues, f"{prefix}_codes", lookup, f"{prefix}_names")
    return venues.select(
        "org_id", "rubric_codes", "rubric_names", "feature_codes", "feature_names"
    )


def bill_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of raw bills in bins of 500, including missing values and outliers.

    ``n_kept`` counts the rows in each bin that remain after cleaning.
    """
    venues = read_table(spark, data_dir, "organisations")
    n_kept = count_if(within_cap(col(BILL), BILL_CAP))
    return statistics.histogram(venues, BILL, BILL_STEP, n_kept=n_kept)


def bill_group_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median bill overall, per city and per venue type."""

    def group_key(dimension: str, name: Column) -> Column:
        return struct(lit(dimension).alias("dimension"), name.alias("group_name"))

    groups = concat(
        array(group_key("all", lit("")), group_key("city", col("city"))),
        transform("names", lambda name: group_key("rubric", name)),
    )
    exploded = _bill_counts_by_type(spark, data_dir).select(
        BILL, "venues", inline(groups)
    )
    summary = statistics.medians(exploded, ["dimension", "group_name"], BILL, "venues")
    return summary.withColumnsRenamed({"mean": "mean_bill", "median": "median_bill"})


def bill_mode_by_rubrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bill for each combination of venue types."""
    modes = statistics.modes(read_clean_venues(spark, data_dir), ["rubrics_id"], BILL)
    return modes.withColumnRenamed("mode", "mode_bill")


def cafe_city_bill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first city's mean cafe bill minus the second's, rounded to an integer."""
    cafes = _bill_counts_by_type(spark, data_dir).withColumn(
        "cafes", when(array_contains("names", "cafe"), col("venues"))
    )
    agg_exprs = []
    for city in CITIES:
        n_cafes = when(col("city") == city, col("cafes"))
        agg_exprs.append(zeroifnull(F.sum(n_cafes)).alias(f"n_{city}"))
        agg_exprs.append(
            (F.sum(n_cafes * col(BILL)) / F.sum(n_cafes)).alias(f"mean_{city}")
        )
    mean_a, mean_b = (col(f"mean_{city}") for city in CITIES)
    return cafes.agg(*agg_exprs).withColumn(
        "gap", rint(mean_a - mean_b).try_cast("long")
    )


def bill_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between bill and rating."""
    return statistics.correlation(read_clean_venues(spark, data_dir), BILL, "rating")


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the rating for each bill value."""
    return statistics.box_statistics(
        read_clean_venues(spark, data_dir), [BILL], "rating"
    )


def bill_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney U tests on bills between the cities and between restaurants and pubs.

    A venue that is both a restaurant and a pub is excluded from that comparison.
    """

    def assign_sample(in_a: Column, in_b: Column) -> Column:
        return when(in_a != in_b, in_a)

    comparisons = {
        "_vs_".join(CITIES): assign_sample(*[col("city") == city for city in CITIES]),
        "restaurant_vs_pub": assign_sample(
            array_contains("names", "restaurant"), array_contains("names", "pub")
        ),
    }
    counts = _bill_counts_by_type(spark, data_dir)
    samples = unpivot(counts, comparisons, "comparison", "in_a", [BILL, "venues"])
    results = statistics.mann_whitney(
        samples, ["comparison"], BILL, col("in_a"), "venues"
    )
    all_comparisons = spark.range(1).select(
        explode(lit(list(comparisons))).alias("comparison")
    )
    return all_comparisons.join(results, "comparison", "left").fillna(
        0, ["n_a", "n_b", "u"]
    )
