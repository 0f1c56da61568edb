"""Queries over training run logs, which may contain duplicate epochs after a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fitloom.functions.columns import nan_to_null
from fitloom.operators import history
from fitloom.sources.tables import read_table

CURVE_METRICS = ("loss", "accuracy", "val_loss", "val_accuracy")
STOPPING_RULES = (
    history.StoppingRule("loss_5", "val_loss", 5),
    history.StoppingRule("loss_8", "val_loss", 8),
    history.StoppingRule("auc_5", "val_auc", 5, higher_is_better=True),
    history.StoppingRule("auc_50", "val_auc", 50, higher_is_better=True),
)
PLATEAU_PATIENCES = (3, 4)
FIRST_STAGE_LEARNING_RATE = 1e-3
LATER_STAGE_LEARNING_RATE = 1e-5


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``epoch_logs`` table."""
    return read_table(spark, data_dir, "epoch_logs")


def history_concat_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each run's stages into one curve with consecutive steps and boundary flags."""
    curve_df = history.concat_stages(
        history.latest_entries(read_logs(spark, data_dir), CURVE_METRICS)
    )
    metric_cols = [nan_to_null(curve_df, name).alias(name) for name in CURVE_METRICS]
    return curve_df.select(
        "run_id", "step", "stage", "epoch", *metric_cols, "is_boundary"
    )


def history_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop epoch and best epoch of each stage under each early stopping rule."""
    epochs = history.latest_entries(read_logs(spark, data_dir), ["val_loss", "val_auc"])
    return history.early_stopping(epochs, STOPPING_RULES)


def history_reduce_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each epoch's learning rate, halving it whenever validation loss plateaus."""
    epochs = history.latest_entries(read_logs(spark, data_dir), ["val_loss"])
    initial_lr = when(col("stage") == 1, FIRST_STAGE_LEARNING_RATE).otherwise(
        LATER_STAGE_LEARNING_RATE
    )
    return history.plateau_rates(epochs, initial_lr, PLATEAU_PATIENCES)


def history_best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs at which each run would save a model checkpoint, flagging the final one."""
    epochs = history.latest_entries(read_logs(spark, data_dir), ["val_loss"])
    checkpoints = history.best_checkpoints(epochs)
    return checkpoints.select(
        "run_id", "save_no", "stage", "epoch", "val_loss", "is_final"
    )
