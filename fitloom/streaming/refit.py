"""Incremental refitting of the type-and-city median model as new venues arrive."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from fitloom.operators.layout import filter_to_key_range
from fitloom.operators.statistics import value_counts
from fitloom.plans.bills import rubric_city_median
from fitloom.plans.venues import BILL, bill_counts, clean_venues
from fitloom.runtime.threads import run_concurrently
from fitloom.runtime.workspace import checkpoint
from fitloom.sources.versions import VersionedFolder


@dataclass(frozen=True)
class IncrementalBillModel:
    """A versioned model that always matches a full fit on all venues ingested so far.

    Each version stores the sorted new IDs, the cumulative venue counts by types, city and bill,
    and the model refitted from those counts. Rare categories are regrouped on every refit, so when
    a combination becomes frequent, its earlier venues also move out of ``other``.
    """

    versions: VersionedFolder

    def deliver(self, df: DataFrame) -> None:
        """Merge a batch of venues and refit the model, ignoring venues already ingested."""
        spark = self.versions.spark
        version_dirs = list(self.versions.committed().values())
        new_df = clean_venues(df).select("org_id", "rubrics_id", "city", BILL)
        new_df = new_df.dropDuplicates(["org_id"])
        if version_dirs:
            seen_df = spark.read.parquet(*[f"{path}/new_ids" for path in version_dirs])
            new_df = new_df.join(
                filter_to_key_range(seen_df, df, "org_id"), "org_id", "left_anti"
            )
        new_df = checkpoint(new_df)
        if version_dirs and new_df.isEmpty():
            return
        counts_df = bill_counts(new_df)
        if version_dirs:
            counts_df = bill_counts(counts_df.unionByName(self._counts()), weight="n")
        counts_df = checkpoint(counts_df)

        def write_version(path: str) -> None:
            write_tasks = [
                lambda: new_df.select("org_id")
                .sort("org_id")
                .write.parquet(f"{path}/new_ids"),
                lambda: counts_df.write.parquet(f"{path}/counts"),
                lambda: rubric_city_median().fit(counts_df).save(f"{path}/model"),
            ]
            run_concurrently(spark, write_tasks)

        self.versions.commit(write_version)

    def model(self) -> PipelineModel:
        """Load the latest version of the model."""
        return PipelineModel.load(f"{self._latest()}/model")

    def medians(self) -> DataFrame:
        """Return the latest venue count ``n`` and ``median_bill`` per grouped type and city."""
        scored_df = self.model().transform(self._counts())
        counts_df = value_counts(
            scored_df, ["modified_rubrics", "city", "prediction"], weight="n"
        )
        return counts_df.selectExpr(
            "modified_rubrics", "city", "n", "prediction AS median_bill"
        )

    def _counts(self) -> DataFrame:
        return self.versions.spark.read.parquet(f"{self._latest()}/counts")

    def _latest(self) -> str:
        latest_dir = self.versions.latest()
        if latest_dir is None:
            raise FileNotFoundError(
                f"Nothing has been delivered to {self.versions.root}"
            )
        return latest_dir
