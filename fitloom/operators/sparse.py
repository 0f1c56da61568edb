"""Build sparse matrices from (row, column, value) triples in coordinate (COO) format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from fitloom.functions.numbers import is_finite


def rows_from_triples(
    triples: DataFrame, row_col: str, index_col: str, value_col: str
) -> DataFrame:
    """Return one row per ``row_id`` with ``size``, ascending ``col_indices`` and ``cell_values``.

    Duplicate entries are summed before grouping by row, so a row never has more entries than
    the matrix has columns. Triples with an invalid column index or non-finite value are dropped.
    """
    valid_triples = triples.where(
        (col(index_col) >= 0) & is_finite(col(value_col))
    ).select(
        col(row_col).alias("row_id"),
        col(index_col).cast("long").alias("index"),
        col(value_col).cast("double").alias("value"),
    )
    cells = valid_triples.groupBy("row_id", "index").agg(F.sum("value").alias("value"))
    sparse_rows = cells.groupBy("row_id").agg(
        sort_array(collect_list(struct("index", "value"))).alias("cells")
    )
    return sparse_rows.select(
        "row_id",
        valid_triples.agg(F.max("index") + 1).scalar().alias("size"),
        col("cells.index").alias("col_indices"),
        col("cells.value").alias("cell_values"),
    )
