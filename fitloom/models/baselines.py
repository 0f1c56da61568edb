"""Baselines that predict a statistic of the training target, overall or per group."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when, zeroifnull

from fitloom.models.base import FittedModel, Learner
from fitloom.operators.lookup import Lookup, estimate_row_bytes
from fitloom.operators.statistics import means, medians, modes
from fitloom.runtime.workspace import checkpoint_with_metrics

_STATISTICS = {"mean": means, "median": medians, "mode": modes}


@dataclass(eq=False)
class GroupStatistic(Learner):
    """Computes the exact mean, median or mode of ``target``, both overall and grouped by ``keys``.

    ``seen_flag`` names an optional output column that flags rows whose group was seen in training.
    """

    target: str
    statistic: Literal["mean", "median", "mode"]
    keys: Sequence[str] = ()
    output: str = "prediction"
    weight: str | None = None
    seen_flag: str | None = None

    def _fit(self, df: DataFrame) -> "GroupStatisticModel":
        agg_fn = _STATISTICS[self.statistic]
        if not self.keys:
            overall = agg_fn(df, [], self.target, self.weight).first()[self.statistic]
            return GroupStatisticModel(None, overall, self.output, self.seen_flag)

        # Duplicate each row so one job computes both the per-group and overall statistics.
        is_overall = col("_overall")
        exploded_df = df.withColumn("_overall", explode(lit([False, True])))
        exploded_df = exploded_df.withColumns(
            {key: when(~is_overall, col(key)) for key in self.keys}
        )
        stats_df = agg_fn(
            exploded_df, ["_overall", *self.keys], self.target, self.weight
        )
        checkpoint_df, metrics = checkpoint_with_metrics(
            stats_df.select(
                "_overall", *self.keys, col(self.statistic).alias("_statistic")
            ),
            overall=F.max(when(is_overall, col("_statistic"))),
            n_bytes=zeroifnull(F.sum(estimate_row_bytes([*self.keys, "_statistic"]))),
        )
        lookup = Lookup(
            checkpoint_df.where(~is_overall).drop("_overall"),
            self.keys,
            metrics["n_bytes"],
        )
        return GroupStatisticModel(
            lookup, metrics["overall"], self.output, self.seen_flag
        )


@dataclass(eq=False)
class GroupStatisticModel(FittedModel):
    """Adds each row's group statistic, falling back to the overall statistic for unseen groups."""

    groups: Lookup | None
    overall: float | None
    output: str
    seen_flag: str | None

    def _transform(self, df: DataFrame) -> DataFrame:
        group_stat = lit(None).cast("double")
        if self.groups is not None:
            df = self.groups.attach(df)
            group_stat = col("_statistic")
        if self.seen_flag:
            df = df.withColumn(self.seen_flag, group_stat.isNotNull())
        return df.withColumn(self.output, coalesce(group_stat, lit(self.overall))).drop(
            "_statistic"
        )
