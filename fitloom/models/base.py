"""Base classes that make plain dataclasses usable as ``pyspark.ml`` stages."""

import importlib
import io
import json
from dataclasses import dataclass, fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.runtime import filesystem

# Classifiers store one score per class for every row, so higher-cardinality labels are rejected.
MAX_CLASSES = 1000

_METADATA_FILE = "metadata/part-00000"
_TRUSTED_PACKAGES = ("fitloom.", "pyspark.ml.")


@dataclass(eq=False)
class Learner(Estimator):
    """An estimator whose parameters are defined as dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass(eq=False)
class FittedModel(Model, MLWritable, MLReadable):
    """A model whose state is stored in dataclass fields.

    ``save`` writes DataFrames to Parquet directly from the executors, so state can be any size.
    """

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


def count_by_class(df: DataFrame, label_col: str) -> dict[Any, int]:
    """Return the row count for each non-null label, sorted by label."""
    counts_df = df.dropna(subset=label_col).groupBy(label_col).count()
    class_counts = dict(counts_df.orderBy(label_col).limit(MAX_CLASSES + 1).collect())
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"'{label_col}' has more than {MAX_CLASSES} distinct values to classify into"
        )
    return class_counts


class _Writer(MLWriter):
    def __init__(self, model: FittedModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        if filesystem.list_names(spark, path):
            raise FileExistsError(f"Cannot save a model to {path}: it is not empty")
        metadata = json.dumps(_serialize(spark, self.model, f"{path}/state"))
        filesystem.write_bytes(spark, f"{path}/{_METADATA_FILE}", metadata.encode())


class _Reader(MLReader):
    def load(self, path: str) -> FittedModel:
        spark = self.sparkSession
        metadata = json.loads(filesystem.read_bytes(spark, f"{path}/{_METADATA_FILE}"))
        return _deserialize(spark, metadata, f"{path}/state")


def _serialize(spark: SparkSession, value: Any, path: str) -> Any:
    """Write the DataFrames and arrays in ``value`` under ``path`` and return its JSON metadata."""
    class_name = f"{type(value).__module__}.{type(value).__name__}"
    if isinstance(value, DataFrame):
        value.write.parquet(path)
        return {"table": value.schema.jsonValue()}
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value)
        filesystem.write_bytes(spark, path, buffer.getvalue())
        return {"array": value.shape}
    if is_dataclass(value):
        state = {field.name: getattr(value, field.name) for field in fields(value)}
        metadata = {
            name: _serialize(spark, item, f"{path}/{name}")
            for name, item in state.items()
        }
        return {"class": class_name, "fields": metadata}
    if isinstance(value, MLWritable):
        value.save(path)
        return {"class": class_name}
    if isinstance(value, dict):
        return {"items": _serialize(spark, list(value.items()), path)}
    if isinstance(value, (list, tuple)):
        return [
            _serialize(spark, item, f"{path}/{idx}") for idx, item in enumerate(value)
        ]
    return value


def _deserialize(spark: SparkSession, metadata: Any, path: str) -> Any:
    match metadata:
        case {"table": schema}:
            return spark.read.schema(StructType.fromJson(schema)).parquet(path)
        case {"array": _}:
            return np.load(io.BytesIO(filesystem.read_bytes(spark, path)))
        case {"class": name, "fields": state}:
            state = {
                key: _deserialize(spark, item, f"{path}/{key}")
                for key, item in state.items()
            }
            return _import_trusted_class(name)(**state)
        case {"class": name}:
            return _import_trusted_class(name).load(path)
        case {"items": items}:
            return dict(_deserialize(spark, items, path))
        case list():
            return [
                _deserialize(spark, item, f"{path}/{idx}")
                for idx, item in enumerate(metadata)
            ]
    return metadata


def _import_trusted_class(name: str) -> type:
    if not name.startswith(_TRUSTED_PACKAGES):
        raise ValueError(f"A saved model may not refer to {name}")
    module_name, _, class_name = name.rpartition(".")
    return getattr(importlib.import_module(module_name), class_name)
