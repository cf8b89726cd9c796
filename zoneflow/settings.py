"""Session settings the engine depends on, and shared work locations.

Spark's session belongs to the caller, so nothing here assumes its time zone
or ANSI mode; every expression in the package is written to give the same
answer either way. Two settings are required and are set at run time; they
stay in force for the session so that DataFrames returned by the package are
still right when they are evaluated later.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Nested objects may repeat a key (the last value counts); the variant parser
# refuses them unless this is on.
_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def require_json_settings(spark: SparkSession) -> None:
    """Enable what strict payload parsing needs."""
    for key, value in _JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def text_partition_columns(spark: SparkSession) -> None:
    """Keep partition values read from directory names as text.

    Without it ``region=01`` and ``region=1`` both read back as the integer 1.
    Tables whose directory is owned by a streaming file sink are listed through
    the sink's log, which ignores the declared column type, so this setting is
    the only way to keep their partition column textual.
    """
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def run_folder(base: str, prefix: str = "run") -> str:
    """A fresh, uniquely named folder path under ``base`` (not created here)."""
    return os.path.join(base, f"{prefix}-{uuid.uuid4().hex[:12]}")


def unique_name(prefix: str) -> str:
    """A catalog-safe name unique to this run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
