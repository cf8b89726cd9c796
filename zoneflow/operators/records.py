"""The ingest record transformer as DataFrame transformations.

A pushed record carries an ID and base64 ``data``. Each record is decoded,
checked to be exactly one JSON object, given lower-case top-level keys and
re-encoded as one JSON line; the result is ``Ok``, ``Dropped`` (blank payload)
or ``ProcessingFailed`` (anything else). One output row per input row, always:
a bad record never stops the run.

All of it is a chain of narrow projections over Spark's own functions. No
shuffle, no Python per row, and the same code serves batch and streaming
plans. Delivery envelopes are rewritten in place with ``transform`` so a batch
never needs to be exploded and regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions import payload as P
from zoneflow.settings import require_json_settings

RECORD_STRUCT = "struct<recordId:string,result:string,data:string>"


def _with_parse(df: DataFrame, data_col: str, schema: str = P.PAYLOAD_SCHEMA) -> DataFrame:
    """Add the decoded payload and the parsed object as helper columns, each computed once."""
    require_json_settings(df.sparkSession)
    decoded = P.with_payload(df, F.col(data_col), "_payload")
    return P.with_object(decoded, F.when(F.col("_payload") != "", F.col("_payload")), "_object", schema)


def objects_only(df: DataFrame, data_col: str = "data", schema: str = P.PAYLOAD_SCHEMA) -> DataFrame:
    """Rows whose payload is a JSON object, with ``_object``; nothing is parsed twice."""
    parsed = _with_parse(df, data_col, schema).withColumnRenamed("_object", "_candidate")
    return P.keep_present(parsed, F.col("_candidate"), "_object").drop("_candidate")


def decode_payload(df: DataFrame, data_col: str = "data", keep: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """Each record's payload as stripped UTF-8 text; null when it cannot be decoded."""
    return df.select(*keep, P.decode_payload(F.col(data_col)).alias("payload"))


def drop_empty_payloads(df: DataFrame, data_col: str = "data", keep: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """Flag records whose payload is blank; the original data is kept as is."""
    payload = P.decode_payload(F.col(data_col))
    return df.select(*keep, F.coalesce(payload == "", F.lit(False)).alias("dropped"), F.col(data_col))


def parse_json_objects(df: DataFrame, data_col: str = "data", keep: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """For non-blank payloads: whether it is one JSON object, and that object as JSON text."""
    decoded = df.withColumn("_text", P.decode_payload(F.col(data_col)))
    present = P.keep_present(decoded, F.when(F.col("_text") != "", F.col("_text")), "_payload").drop("_text")
    parsed = P.with_object(present, F.col("_payload"), "_object")
    return parsed.select(
        *keep,
        F.col("_object").isNotNull().alias("is_object"),
        P.object_json(P.object_entries(F.col("_object"))).alias("object"),
    )


def lowercase_json_keys(df: DataFrame, data_col: str = "data", keep: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """For payloads that are JSON objects: the object with lower-cased top-level keys."""
    parsed = objects_only(df, data_col)
    return parsed.select(*keep, P.object_json(P.lowercase_entries(F.col("_object"))).alias("normalized"))


def encode_ndjson(df: DataFrame, data_col: str = "data", keep: tuple[str, ...] = ("record_id", "arrival_ts")) -> DataFrame:
    """For payloads that are JSON objects: the normalized JSON line, base64-encoded."""
    parsed = objects_only(df, data_col)
    line = P.object_json(P.lowercase_entries(F.col("_object")))
    return parsed.select(*keep, P.encode_ndjson(line).alias("data"))


def ok_fields(
    df: DataFrame,
    keys: tuple[str, ...],
    id_col: str = "record_id",
    data_col: str = "data",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """For records the transformer marks ``Ok``: chosen keys of the lower-cased object, as text."""
    parsed = objects_only(df.where(F.col(id_col).isNotNull()), data_col, P.TEXT_SCHEMA)
    lowered = P.with_lowercase_keys(parsed, F.col("_object"), "_m")
    return lowered.select(*keep, *[P.written_value(F.try_element_at("_m", F.lit(k)), F.col("_payload")).alias(k) for k in keys])


def normalize_records(
    df: DataFrame,
    id_col: str = "record_id",
    data_col: str = "data",
    keep: tuple[str, ...] = ("arrival_ts",),
    with_error: bool = False,
    encode: bool = True,
) -> DataFrame:
    """Classify every record and re-encode ``Ok`` payloads with lower-case keys.

    Output columns: ``record_id``, the ``keep`` columns, ``result``, ``data``
    (and ``error`` when asked). Non-``Ok`` rows keep their original data. Rows can
    be filtered on ``result`` without their payloads being parsed again.

    Without ``encode``, all rows keep their original data. Payloads are checked just
    as strictly, but no values are built from them, which takes less time.
    """
    rid = F.col(id_col)
    status = F.when(rid.isNull(), F.lit(P.FAILED)).otherwise(P.classify(F.col("_payload"), F.col("_object")))
    parsed = P.fixed(_with_parse(df, data_col, P.PAYLOAD_SCHEMA if encode else P.CHECK_SCHEMA), status, "_result")
    result, data = F.col("_result"), F.col(data_col)
    if encode:
        encoded = P.encode_ndjson(P.object_json(P.lowercase_entries(F.col("_object"))))
        data = F.when(result == P.OK, encoded).otherwise(data)
    cols = [rid.alias("record_id"), *[F.col(c) for c in keep], result.alias("result")]
    out = parsed.select(
        *cols,
        data.alias("data"),
        *([F.when(F.col("_payload").isNull(), P.decode_failure(F.col(data_col))).alias("_why")] if with_error else []),
    )
    if with_error:
        out = out.withColumn(
            "error",
            F.when(F.col("record_id").isNull(), F.lit("record ID is missing"))
            .when(F.col("result") != P.FAILED, F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.col("_why"), F.lit("payload is not exactly one JSON object"))),
        ).drop("_why")
    return out


def explode_envelope(batches: DataFrame, records_col: str = "records", batch_col: str = "batch_id") -> DataFrame:
    """One row per record carried by a delivery batch: batch, position, ID and data.

    Null or empty batches give no rows; elements with a null ID or data stay.
    """
    return batches.select(F.col(batch_col), F.posexplode(records_col).alias("pos", "_r")).select(
        batch_col,
        F.col("pos").cast("int").alias("pos"),
        F.col("_r.recordId").alias("record_id"),
        F.col("_r.data").alias("data"),
    )


def record_results(batches: DataFrame) -> DataFrame:
    """Every record of the delivery batches with its result, and why it was dropped or failed.

    ``message`` is null for ``Ok`` records only.
    """
    elements = batches.select("batch_id", "invocation_id", F.posexplode("records").alias("pos", "_r"))
    elements = elements.select("batch_id", "pos", "invocation_id", F.col("_r.recordId").alias("record_id"), F.col("_r.data").alias("data"))
    results = normalize_records(elements, keep=("batch_id", "pos", "invocation_id"), with_error=True)
    message = F.when(F.col("result") == P.DROPPED, F.lit("payload is blank")).otherwise(F.col("error"))
    return results.select("batch_id", "pos", "invocation_id", "record_id", "result", message.alias("message"))


def rejected_records(normalized: DataFrame) -> DataFrame:
    """Dropped and failed records of a normalized frame by ID, with the reason; needs its ``error``."""
    keep = [c for c in ("record_id", "arrival_ts", "source_id") if c in normalized.columns]
    message = F.when(F.col("result") == P.DROPPED, F.lit("payload is blank")).otherwise(F.coalesce("error", F.lit("failed")))
    return normalized.where(F.col("result") != P.OK).select(*keep, "result", message.alias("message"))


def envelope_transform(batches: DataFrame, records_col: str = "records", batch_col: str = "batch_id") -> DataFrame:
    """Run the transformer on each delivery batch, in place.

    One output batch per input batch, one output element per input element,
    same order and IDs. The batch row is rewritten with ``transform``; nothing
    is exploded or shuffled. Expressions inside a lambda share no common
    subexpressions, so the work is staged: each pass stores its result in a
    struct field that the next pass reads, and every payload is decoded and
    parsed exactly once.
    """
    require_json_settings(batches.sparkSession)
    decoded = F.transform(
        F.col(records_col),
        lambda r: F.struct(
            r["recordId"].alias("recordId"),
            r["data"].alias("data"),
            P.decode_payload(r["data"]).alias("payload"),
        ),
    )
    parsed = F.transform(
        decoded,
        lambda r: F.struct(
            r["recordId"].alias("recordId"),
            r["data"].alias("data"),
            r["payload"].alias("payload"),
            F.when(r["payload"] != "", P.parse_object(r["payload"])).alias("obj"),
        ),
    )
    classified = F.transform(
        parsed,
        lambda r: F.struct(
            r["recordId"].alias("recordId"),
            r["data"].alias("data"),
            r["obj"].alias("obj"),
            F.when(r["recordId"].isNull(), F.lit(P.FAILED)).otherwise(P.classify(r["payload"], r["obj"])).alias("result"),
        ),
    )
    out = F.transform(
        classified,
        lambda r: F.struct(
            r["recordId"].alias("recordId"),
            r["result"].alias("result"),
            F.when(r["result"] == P.OK, P.encode_ndjson(P.object_json(P.lowercase_entries(r["obj"]))))
            .otherwise(r["data"])
            .alias("data"),
        ),
    )
    return batches.select(
        batch_col,
        F.coalesce(out, F.array().cast(f"array<{RECORD_STRUCT}>")).alias("records"),
    )


def batch_counts(transformed: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per transformed batch: records processed and how many got each status."""
    recs = F.col("records")

    def n(status: str) -> Column:
        return F.size(F.filter(recs, lambda r: r["result"] == status)).cast("bigint")

    return transformed.select(
        batch_col,
        F.size(recs).cast("bigint").alias("processed"),
        n(P.OK).alias("ok"),
        n(P.DROPPED).alias("dropped"),
        n(P.FAILED).alias("failed"),
    )


def status_counts(normalized: DataFrame) -> DataFrame:
    """Exactly one row per status with its record count, zero included.

    A single global aggregate (partial counts per task, one tiny final merge),
    then unpivoted; the three statuses are a fixed list, not data.
    """
    agg = normalized.agg(*[F.count_if(F.col("result") == s).alias(f"n{i}") for i, s in enumerate(P.STATUSES)])
    stack = ", ".join(f"'{s}', n{i}" for i, s in enumerate(P.STATUSES))
    return agg.selectExpr(f"stack({len(P.STATUSES)}, {stack}) AS (result, records)")
