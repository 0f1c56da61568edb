"""Apportion a total among any number of parties using only Spark SQL functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from fitloom.operators.ordering import (
    OrderedGroups,
    WindowFrame,
    running_count,
    running_sum,
)


def allocate_capped_shares(
    parties: DataFrame, party_col: str, total: float
) -> DataFrame:
    """Add ``target``, each party's share of ``total`` by ``weight``, limited to its ``cap``.

    Uses water-filling: any excess is redistributed by weight until no party exceeds its cap.
    """
    weight = col("weight")
    cap = when(col("weight") > 0, col("cap")).otherwise(0.0)
    # Parties reach their caps in cap / weight order. Assuming all preceding parties are capped gives
    # a lower bound on the allocation per unit weight, which is exact for the first uncapped party.
    saturation_df = parties.withColumn("full_at", try_divide(cap, weight))
    running_totals = OrderedGroups.of(saturation_df, [], ["full_at", party_col]).scan(
        caps_before=running_sum(cap),
        weight_after=running_sum(weight, WindowFrame.AFTER),
    )
    share_per_weight = try_divide(
        total - col("caps_before"), weight + col("weight_after")
    )
    (water_level,) = running_totals.rows.agg(F.max(share_per_weight)).first()
    return parties.withColumn(
        "target", least(cap, weight * (water_level or 0.0)).cast("double")
    )


def sainte_lague(
    parties: DataFrame, party_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``seats``, each party's allocation within its group under the Sainte-Laguë method.

    Seats are assigned one at a time to the highest quotient ``votes / (2 * seats so far + 1)``,
    with ties going to the smaller party key. Each row must have ``votes`` and the group-level
    columns ``all_votes``, ``all_seats`` and ``n_parties``.

    The method rounds each party's allocation by at most half a seat, which bounds how far its last
    quotient can deviate from exact proportionality. All but a few seats per party are therefore
    guaranteed, and only the remaining quotients are ranked, regardless of the total seat count.
    """
    vote_share = zeroifnull(try_divide("votes", "all_votes"))
    error_bound = vote_share * col("n_parties") / 2 + 0.5
    min_seats = greatest(floor(vote_share * col("all_seats") - error_bound), lit(0))
    max_seats = ceil(vote_share * col("all_seats") + error_bound)
    candidates = parties.withColumn("certain", min_seats)
    candidates = candidates.withColumn(
        "seat", explode(sequence("certain", max_seats - 1))
    )
    candidates = candidates.withColumn(
        "priority", -col("votes") / (2 * col("seat") + 1)
    )
    first_row_min_seats = when(col("seat") == col("certain"), col("certain"))
    ranked = OrderedGroups.of(
        candidates, group_cols, ["priority", party_col, "seat"]
    ).scan(
        better_claims=running_count(),
        all_certain=running_sum(first_row_min_seats, WindowFrame.WHOLE),
    )
    is_awarded = (col("all_certain") + col("better_claims") < col("all_seats")) & (
        vote_share > 0
    )
    seats = F.min("certain") + count_if(is_awarded)
    return ranked.rows.groupBy(*parties.columns).agg(seats.alias("seats"))
