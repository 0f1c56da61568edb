"""Distribution of the library's Python and Java code to the executors."""

import io
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from fitloom.runtime import filesystem
from fitloom.runtime.workspace import shared_folder

PACKAGE = "fitloom"

_lock = threading.Lock()
_applications_with_package: set[str] = set()
_compiled_classes: dict[tuple[str, str], tuple[str, JavaObject]] = {}
_registered_udfs: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


def _iter_python_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_python_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _write_archive(
    spark: SparkSession, suffix: str, files: Iterable[tuple[str, bytes]]
) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in files:
            archive.writestr(name, content)
    path = f"{shared_folder(spark)}/code/{PACKAGE}-{uuid.uuid4().hex}.{suffix}"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    return path


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _applications_with_package:
            files = _iter_python_files(resources.files(PACKAGE), PACKAGE)
            sc.addPyFile(_write_archive(spark, "zip", files))
            _applications_with_package.add(sc.applicationId)


def _compile(spark: SparkSession, source: Traversable) -> tuple[str, JavaObject]:
    """Compile the Java class in ``source`` and return its JAR path and an instance."""
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(source.read_text(encoding="utf-8"))
    bytecodes = compiler.getBytecodes()
    files = [
        (f"{name.replace('.', '/')}.class", bytes(bytecodes[name]))
        for name in bytecodes
    ]
    # Load nested classes eagerly. Otherwise they could be loaded from the JAR by a different
    # class loader than the outer class.
    classes = {name: compiler.getClassLoader().loadClass(name) for name in bytecodes}
    outer_class = classes[f"{PACKAGE}.{source.name.removesuffix('.java')}"]
    return _write_archive(spark, "jar", files), outer_class.newInstance()


def ship_java_class(spark: SparkSession, source: Traversable) -> JavaObject:
    """Make a single-file Java class available to RDD and SQL tasks, and return an instance."""
    key = (spark.sparkContext.applicationId, source.name)
    with _lock:
        if key not in _compiled_classes:
            _compiled_classes[key] = _compile(spark, source)
            spark.sparkContext._jsc.addJar(_compiled_classes[key][0])
        jar, instance = _compiled_classes[key]
        if source.name not in _registered_udfs.setdefault(spark, set()):
            spark.sql(f"ADD JAR '{jar}'")
            _registered_udfs[spark].add(source.name)
    return instance


def register_java_function(
    spark: SparkSession, name: str, source: Traversable, return_type: DataType
) -> None:
    """Register the single-file Java UDF in ``source`` as the SQL function ``name``.

    It is compiled by Janino, which is bundled with Spark, so the library needs no build step.
    """
    key = (spark.sparkContext.applicationId, name)
    with _lock:
        if name in _registered_udfs.setdefault(spark, set()):
            return
        if key not in _compiled_classes:
            _compiled_classes[key] = _compile(spark, source)
        jar, udf = _compiled_classes[key]
        spark.sql(f"ADD JAR '{jar}'")
        jvm_data_type = getattr(spark._jvm, "org.apache.spark.sql.types.DataType")
        spark._jsparkSession.udf().register(
            name, udf, jvm_data_type.fromJson(return_type.json())
        )
        _registered_udfs[spark].add(name)
