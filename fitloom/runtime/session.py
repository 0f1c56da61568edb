"""Spark session creation and scoped configuration defaults for existing sessions."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative fits checkpoint at every step; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative fits also reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JVM case mappings are sufficient for uncollated text and avoid seconds of ICU start-up.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
_active_scope_counts: Counter[tuple[int, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The default settings do not affect the library's results."""
    builder = SparkSession.builder.appName("fitloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def unless_chosen(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that the user has not set.

    Scopes may overlap across threads; a key is unset when the last scope using it exits.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in defaults
            if _active_scope_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, defaults[key])
            _active_scope_counts[id(spark), key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _active_scope_counts[id(spark), key] -= 1
                if not _active_scope_counts[id(spark), key]:
                    spark.conf.unset(key)
