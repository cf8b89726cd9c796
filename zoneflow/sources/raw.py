"""The raw zone: JSON lines in nested directories.

Ingest lands one uncompressed JSON object per line under hourly directories;
other tools may drop their own files (mixed-case keys, blank or truncated
lines) anywhere under the root. Readers here always descend every directory.

``scan_raw_json`` is Spark's own JSON reader with schema inference: fast, but
it matches keys by exact spelling, so a file mixing ``Amount`` and ``amount``
keeps only one of them. ``normalized_rows`` treats keys without case instead:
each line is parsed strictly as one JSON object, keys are lower-cased (the
later spelling wins) and the chosen keys come out as text, ready for the
sales rules. Both are single narrow scans; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from zoneflow.functions import payload as P
from zoneflow.settings import require_json_settings

# Top-level keys of a sales event that curation carries as columns.
SALES_EVENT_KEYS = ("id", "region", "amount", "sales", "category", "store", "customer_name", "ts")
# The same plus the nested line items and properties, carried as JSON text.
CURATED_KEYS = (*SALES_EVENT_KEYS, "items", "props")


# Hourly directories of the raw zone: files from elsewhere, and what ingest lands.
HOUR_PATTERNS = ("{:%Y/%m/%d/%H}", "year={0:%Y}/month={0:%m}/day={0:%d}/hour={0:%H}")

# More different keys than this are taken for data that was written as keys.
MOST_KEYS = 5000


def qualified(spark: SparkSession, path: str) -> str:
    """A path as Spark's file listing spells it (scheme included)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def read_raw_lines(
    spark: SparkSession,
    raw_root: str | list[str],
    line_numbers: bool = False,
    key_root: str | None = None,
) -> DataFrame:
    """Every line of every file under ``raw_root``, with its key relative to the root.

    Columns: ``object_key``, ``line`` and, when asked, ``line_no`` (from 1).
    Only a line feed ends a line. ``raw_root`` may be a list of directories;
    keys are then relative to ``key_root``. Raises Spark's ``PATH_NOT_FOUND``
    when a root does not exist.

    Line numbers need each file's lines in order: rows are ranked per file by
    split offset and read position, one sort per file. Landed files are
    bounded by the ingest buffer, so that sort stays small; the jobs
    themselves never ask for line numbers.
    """
    roots = [raw_root] if isinstance(raw_root, str) else list(raw_root)
    prefix = qualified(spark, key_root or roots[0]) + "/"
    df = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(roots)
    path = F.col("_metadata.file_path")
    key = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    out = df.select(key.alias("object_key"), F.col("value").alias("line"))
    if not line_numbers:
        return out
    ordered = df.select(
        key.alias("object_key"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    w = Window.partitionBy("object_key").orderBy("_start", "_pos")
    return ordered.select("object_key", F.row_number().over(w).cast("int").alias("line_no"), "line")


def hour_directories(
    spark: SparkSession,
    raw_root: str,
    start: datetime,
    end: datetime,
    patterns: Sequence[str] = HOUR_PATTERNS,
) -> list[str]:
    """Existing hourly directories of the raw zone for UTC hours in ``[start, end)``.

    Both layouts are looked for: ``YYYY/MM/DD/HH`` and what ingest writes.

    Only directory names are checked, one per hour; nothing is read, so a
    scan of those directories touches no other hour.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    hour = start.replace(minute=0, second=0, microsecond=0)
    if hour < start:
        hour += timedelta(hours=1)
    found = []
    while hour < end:
        for pattern in patterns:
            path = os.path.join(raw_root, pattern.format(hour))
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            if hpath.getFileSystem(conf).exists(hpath):
                found.append(path)
        hour += timedelta(hours=1)
    return found


def scan_raw_json(spark: SparkSession, raw_root: str, schema: StructType | str | None = None) -> DataFrame:
    """Spark's JSON reader over the whole raw zone, descending every directory.

    The schema is inferred from the data unless given; a column holding mixed
    kinds comes back as text, which the sales rules read. Keys are inferred
    with their case. When spellings differ only in case (``Amount`` next to
    ``amount``), Spark's reader would keep one and lose the other, so the zone
    is read through ``with_normalized_objects`` instead and each lower-case column
    gets the inferred type (text where the spellings' types differ).
    """
    key = "spark.sql.caseSensitive"
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is None:
        previous = spark.conf.get(key, "false")
        spark.conf.set(key, "true")
        try:
            schema = reader.json(raw_root).schema
        finally:
            spark.conf.set(key, previous)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    folded = fold_case_variants(schema)
    if folded is None:
        return reader.schema(schema).json(raw_root)
    m = with_normalized_objects(read_raw_lines(spark, raw_root).select("line"))
    cols = []
    for field in folded.fields:
        v = F.try_element_at("_m", F.lit(field.name))
        if isinstance(field.dataType, StringType):
            cols.append(P.value_text(v).alias(field.name))
        else:
            cols.append(F.try_variant_get(v, "$", field.dataType.simpleString()).alias(field.name))
    return m.select(*cols)


def fold_case_variants(schema: StructType) -> StructType | None:
    """The schema with names differing only in case merged into one lower-case field.

    None when no two names clash. Merged fields keep their type when all
    spellings agree, else become text. Spark's corrupt-record column is dropped.
    """
    groups: dict[str, list[StructField]] = {}
    for f in schema.fields:
        if f.name != "_corrupt_record":
            groups.setdefault(f.name.lower(), []).append(f)
    if all(len(fs) == 1 for fs in groups.values()):
        return None
    fields = []
    for lowered, fs in groups.items():
        same = all(f.dataType == fs[0].dataType for f in fs)
        fields.append(StructField(lowered, fs[0].dataType if same else StringType(), True))
    return StructType(fields)


def with_normalized_objects(
    lines: DataFrame, line_col: str = "line", name: str = "_m", schema: str = P.PAYLOAD_SCHEMA
) -> DataFrame:
    """Lines that are one JSON object, with that object (keys lower-cased) as ``name``.

    Strip, digest, parse, check and lower-case are staged projections and the
    non-objects are dropped by a generator, so each line is parsed once.
    """
    require_json_settings(lines.sparkSession)
    stripped = lines.withColumn("_text", P.strip_unicode(F.col(line_col)))
    parsed = P.with_object(stripped, F.col("_text"), "_candidate", schema).drop("_text")
    objects = P.keep_present(parsed, F.col("_candidate"), "_raw_object").drop("_candidate")
    return P.with_lowercase_keys(objects, F.col("_raw_object"), name).drop("_raw_object")


def normalized_rows(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("object_key", "line_no"),
    keys: Sequence[str] = SALES_EVENT_KEYS,
) -> DataFrame:
    """One row per line that is a JSON object, chosen keys as text, without key case.

    Strings come out as their value, numbers as written in plain form, other
    values as JSON text, and a missing key or JSON null as null. Blank and
    malformed lines give no row.
    """
    keep = [c for c in keep if c in lines.columns]
    m = with_normalized_objects(lines.select(*keep, line_col), line_col, schema=P.TEXT_SCHEMA)
    return m.select(*keep, *[P.written_value(F.try_element_at("_m", F.lit(k)), F.col(line_col)).alias(k) for k in keys])


def curated_keys(lines: DataFrame, line_col: str = "line") -> list[str]:
    """Lower-case top-level keys that occur in the raw lines: sales-event keys first, then others by name.

    One distributed pass returns the distinct keys. An empty key is left out,
    as no column can have that name.
    """
    found = with_normalized_objects(lines.select(line_col), line_col).select(F.explode(F.map_keys("_m")).alias("key"))
    keys = {row["key"] for row in found.where("key != ''").distinct().limit(MOST_KEYS + 1).collect()}
    if len(keys) > MOST_KEYS:
        raise ValueError(f"the raw zone has more than {MOST_KEYS} different keys; name the ones to curate")
    return [key for key in CURATED_KEYS if key in keys] + sorted(keys - set(CURATED_KEYS))


def landing_columns(arrival: Column) -> list[Column]:
    """year, month, day and hour of a timestamp in UTC as text of two digits, four for the year.

    They do not depend on the session time zone.
    """
    secs = F.unix_seconds(arrival)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600)
    parts = {"year": (F.year(day), 4), "month": (F.month(day), 2), "day": (F.dayofmonth(day), 2), "hour": (hour, 2)}
    return [F.lpad(value.cast("string"), width, "0").alias(name) for name, (value, width) in parts.items()]


def landing_rows(normalized: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
    """``Ok`` records as raw-zone lines: decoded JSON without its final line feed, plus hour columns."""
    ok = normalized.where(F.col("result") == P.OK)
    text = F.unbase64(F.col("data")).cast("string")
    line = F.regexp_replace(text, "\n$", "")
    return ok.select(*landing_columns(F.col(ts_col)), line.alias("value"))


LANDING_PARTITIONS = ("year", "month", "day", "hour")


def write_landed(rows: DataFrame, path: str, **options: str) -> None:
    """Append landing rows as uncompressed text, each hour in few files."""
    placed = rows.hint("rebalance", *LANDING_PARTITIONS)
    placed.write.mode("append").partitionBy(*LANDING_PARTITIONS).options(compression="none", **options).text(path)


def land_raw(normalized: DataFrame, raw_root: str, ts_col: str = "arrival_ts") -> None:
    """Append ``Ok`` records as uncompressed JSON lines under year=/month=/day=/hour= of arrival (UTC)."""
    write_landed(landing_rows(normalized, ts_col), raw_root)


def read_landed(spark: SparkSession, raw_root: str) -> DataFrame:
    """Lines landed by ingest with their arrival hour, partition columns as integers.

    The hour columns are cast after the read, so they are integers whatever
    the session's partition-inference setting; filters on them still prune
    directories.
    """
    df = spark.read.text(raw_root)
    return df.select("value", *[F.col(c).cast("int").alias(c) for c in LANDING_PARTITIONS])


def value_kinds(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per top-level value of the lines: the ``keep`` columns, ``name`` and ``type``.

    Names are lower-case keys. Types are the JSON kinds ``string``, ``boolean``,
    ``struct`` (object), ``array``, ``bigint`` (a number written without fraction
    or exponent) and ``double`` (any other), or null for a JSON null. Spark's
    parsed numbers don't tell how they were written, so values are read as text too.
    """
    objects = with_normalized_objects(lines.select(*keep, line_col), line_col)
    both = with_normalized_objects(objects, line_col, "_t", P.TEXT_SCHEMA)
    values = both.select(*keep, F.col(line_col).alias("_line"), "_t", F.explode("_m").alias("name", "_value"))
    kind = F.schema_of_variant("_value")
    text = P.written_value(F.try_element_at("_t", F.col("name")), F.col("_line"))
    found = (
        F.when(kind == "VOID", F.lit(None).cast("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind.startswith("OBJECT"), F.lit("struct"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(text.rlike("^-?[0-9]+$"), F.lit("bigint"))
        .otherwise(F.lit("double"))
    )
    return values.select(*keep, "name", found.alias("type"))


def discover_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Columns of the raw zone after lower-casing keys, with their JSON kind and fill counts.

    One row per key: ``name``, ``type``, ``present`` (lines with the key) and
    ``non_null``. Kinds are combined per key with a bounded set (at most seven
    values), summed partially per task; a key found on every line costs no
    more than a rare one.
    """
    entries = value_kinds(lines, line_col).withColumnRenamed("type", "kind")
    agg = entries.groupBy("name").agg(
        F.count(F.lit(1)).alias("present"),
        F.count("kind").alias("non_null"),
        F.collect_set("kind").alias("kinds"),
    )
    numeric = F.forall("kinds", lambda k: k.isin("bigint", "double"))
    kind = (
        F.when(F.size("kinds") == 0, F.lit("string"))
        .when(F.size("kinds") == 1, F.element_at("kinds", 1))
        .when(numeric, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return agg.select("name", kind.alias("type"), "present", "non_null")


_SQL_TYPES = {"bigint": "bigint", "double": "double", "boolean": "boolean", "string": "string"}


def typed_raw_rows(lines: DataFrame, columns: Sequence[tuple[str, str]], line_col: str = "line") -> DataFrame:
    """Raw lines that are JSON objects, as typed columns per ``(name, type)``.

    Scalars get their SQL type (values of another kind read as null); objects
    and arrays stay semi-structured as ``variant``.
    """
    m = with_normalized_objects(lines.select(line_col), line_col)
    cols = []
    for name, kind in columns:
        v = F.try_element_at("_m", F.lit(name))
        if kind in _SQL_TYPES:
            cols.append(F.try_variant_get(v, "$", _SQL_TYPES[kind]).alias(name))
        else:
            cols.append(v.alias(name))
    return m.select(*cols)
