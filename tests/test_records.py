import base64
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from payload_encoding import b64
from pyspark.sql import functions as F
from reference_transformer import canonical, transform

from zoneflow.functions import payload as P
from zoneflow.operators import records

SCHEMA = "record_id string, arrival_ts timestamp, source_id string, data string"


def frame(spark, rows):
    return spark.createDataFrame(
        [(rid, None, "src-1", data) for rid, data in rows], SCHEMA
    )


def run(spark, rows):
    out = records.normalize_records(frame(spark, rows)).collect()
    return {r["record_id"]: (r["result"], r["data"]) for r in out}


def decoded(data):
    text = base64.b64decode(data).decode("utf-8")
    assert text.endswith("\n") and "\n" not in text[:-1] and "\r" not in text
    return json.loads(text)


# Edge cases: each payload and the status the transformer must give.
EDGE_CASES = [
    ("empty", b64(""), "Dropped"),
    ("blank", b64(" \t\r\n"), "Dropped"),
    ("unicode-blank", b64("　\xa0 "), "Dropped"),
    ("empty-object", b64("{}"), "Ok"),
    ("nested", b64('{"A": {"B": 1}}'), "Ok"),
    ("two-spellings", b64('{"Amount": 1, "amount": 2}'), "Ok"),
    ("nested-repeat", b64('{"a": {"x": 1, "x": 2}}'), "Ok"),
    ("null-value", b64('{"A": null}'), "Ok"),
    ("array", b64("[1, 2]"), "ProcessingFailed"),
    ("number", b64("42"), "ProcessingFailed"),
    ("further-member", b64('{"a":1},"x":2'), "ProcessingFailed"),
    ("repeated-member", b64('{"a":1},"p":{"amount":99}'), "ProcessingFailed"),
    ("second-object", b64('{"a":1},{"b":2}'), "ProcessingFailed"),
    ("closed-array", b64('{"a":1}]'), "ProcessingFailed"),
    ("comma-after", b64('{"a":1},'), "ProcessingFailed"),
    ("string", b64('"x"'), "ProcessingFailed"),
    ("json-null", b64("null"), "ProcessingFailed"),
    ("truncated", b64('{"a": 1'), "ProcessingFailed"),
    ("single-quotes", b64("{'a': 1}"), "ProcessingFailed"),
    ("trailing-comma", b64('{"a": 1,}'), "ProcessingFailed"),
    ("trailing-text", b64('{"a": 1} x'), "ProcessingFailed"),
    ("two-objects", b64('{"a": 1}{"b": 2}'), "ProcessingFailed"),
    ("bad-utf8", b64(b"\xff"), "ProcessingFailed"),
    ("bom", b64(b"\xef\xbb\xbf{}"), "ProcessingFailed"),
    ("utf16", b64('{"a": 1}'.encode("utf-16")), "ProcessingFailed"),
    ("nan", b64('{"a": NaN}'), "ProcessingFailed"),
    ("comment", b64('{"a": 1 /* c */}'), "ProcessingFailed"),
    ("unpadded", "e30", "ProcessingFailed"),
    ("stray-chars", "e3!0=", "Ok"),
    ("junk", "!!!", "Dropped"),
    ("null-data", None, "ProcessingFailed"),
    ("outer-space", b64('  \n{"ID": "7"}\n '), "Ok"),
    ("wrapped-76", b64('{"k": "' + "v" * 200 + '"}')[:76] + "\n" + b64('{"k": "' + "v" * 200 + '"}')[76:], "Ok"),
]


def test_edge_case_statuses(spark):
    got = run(spark, [(name, data) for name, data, _ in EDGE_CASES])
    for name, data, expected in EDGE_CASES:
        assert got[name][0] == expected, name
        if expected != "Ok":
            assert got[name][1] == data, name


def test_edge_case_objects(spark):
    got = run(spark, [(name, data) for name, data, _ in EDGE_CASES])
    assert decoded(got["empty-object"][1]) == {}
    assert decoded(got["nested"][1]) == {"a": {"B": 1}}
    assert decoded(got["two-spellings"][1]) == {"amount": 2}
    assert decoded(got["nested-repeat"][1]) == {"a": {"x": 2}}
    assert decoded(got["null-value"][1]) == {"a": None}
    assert decoded(got["stray-chars"][1]) == {}
    assert decoded(got["outer-space"][1]) == {"id": "7"}


def test_missing_record_id_fails_only_that_record(spark):
    out = records.normalize_records(frame(spark, [(None, b64("{}")), ("ok", b64("{}"))])).collect()
    assert sorted((r["record_id"] or "", r["result"]) for r in out) == [("", "ProcessingFailed"), ("ok", "Ok")]


def test_normalize_is_idempotent_on_ok_output(spark):
    rows = [(name, data) for name, data, status in EDGE_CASES if status == "Ok"]
    first = records.normalize_records(frame(spark, rows))
    again = records.normalize_records(first.withColumn("source_id", F.lit("s")))
    a = {r["record_id"]: decoded(r["data"]) for r in first.collect()}
    b = {r["record_id"]: (r["result"], decoded(r["data"])) for r in again.collect()}
    assert all(b[k] == ("Ok", v) for k, v in a.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_tables(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "inbox_records.parquet")
    inbox = pq.read_table(path).to_pylist()
    out = records.normalize_records(spark.read.parquet(path), keep=("arrival_ts",)).collect()
    assert len(out) == len(inbox)

    def key(rid, ts):
        return (rid, ts.replace(tzinfo=None) if ts is not None else None)

    expected = Counter()
    for r in inbox:
        status, value = transform(r["record_id"], r["data"])
        expected[(key(r["record_id"], r["arrival_ts"]), status, canonical(value) if status == "Ok" else value)] += 1
    got = Counter()
    for r in out:
        value = canonical(decoded(r["data"])) if r["result"] == "Ok" else r["data"]
        got[(key(r["record_id"], r["arrival_ts"]), r["result"], value)] += 1
    assert got == expected


def test_status_counts_cover_every_status(spark):
    rows = [("a", b64("{}")), ("b", b64("{}"))]
    counts = {r["result"]: r["records"] for r in records.status_counts(records.normalize_records(frame(spark, rows))).collect()}
    assert counts == {"Ok": 2, "Dropped": 0, "ProcessingFailed": 0}


def test_envelope_transform_matches_exploded_records(spark, sf001):
    batches = spark.read.parquet(os.path.join(sf001, "delivery_batches.parquet"))
    out = records.envelope_transform(batches)
    flat = out.select("batch_id", F.posexplode("records").alias("pos", "r")).select(
        "batch_id", "pos", "r.recordId", "r.result", "r.data"
    )
    exploded = records.explode_envelope(batches)
    direct = records.normalize_records(
        exploded.withColumn("arrival_ts", F.lit(None).cast("timestamp")), keep=("batch_id", "pos")
    ).select("batch_id", "pos", F.col("record_id").alias("recordId"), "result", "data")
    assert sorted(flat.collect()) == sorted(direct.collect())
    assert out.count() == batches.count()
    counts = records.batch_counts(out).collect()
    assert all(r["ok"] + r["dropped"] + r["failed"] == r["processed"] for r in counts)


def test_envelope_null_and_empty_batches(spark):
    schema = "batch_id bigint, records array<struct<recordId:string,data:string>>"
    batches = spark.createDataFrame(
        [(1, None), (2, []), (3, [(None, b64("{}")), ("x", None), ("y", b64("{}"))])], schema
    )
    out = {r["batch_id"]: r["records"] for r in records.envelope_transform(batches).collect()}
    assert out[1] == [] and out[2] == []
    assert [(e["recordId"], e["result"]) for e in out[3]] == [(None, "ProcessingFailed"), ("x", "ProcessingFailed"), ("y", "Ok")]
    assert records.explode_envelope(batches).count() == 3


def test_base64_ignores_foreign_characters_but_not_missing_padding(spark):
    data = ["QUFB", "QQ==", "Q Q=\n=", "QUF\u2003B", "Q-Q==", "QQ", "QQ  ", "QUE ", "QQ=", "QQ==QQ==", "QUFBQ", "", None]
    want = [b"AAA", b"A", b"A", b"AAA", b"A", None, None, None, None, None, None, b"", None]
    rows = spark.createDataFrame(list(enumerate(data)), "n int, data string").select("n", P.base64_bytes("data").alias("raw"))
    assert [None if r.raw is None else bytes(r.raw) for r in rows.orderBy("n").collect()] == want


def test_a_frames_payloads_are_decoded_like_single_ones(spark):
    # Made-up payloads: stray characters, missing padding, outer white space, invalid UTF-8.
    texts = [b"{}", b" {} ", b'{"a": 1}\n', "\u3000{}\x85".encode(), b"{", b"} ", b"", b" ", b"{\xff}", b"{}\xff"]
    data = [b64(t) for t in texts]
    data += [d.rstrip("=") for d in data] + [f"{d[:2]}-{d[2:]} " for d in data] + ["!!!", "e30=e30=", None]
    rows = spark.createDataFrame(list(enumerate(data)), "n int, data string").withColumn("want", P.decode_payload("data"))
    got = P.with_payload(rows, F.col("data"), "got").orderBy("n").collect()
    assert [r.got for r in got] == [r.want for r in got]
    assert [r.got for r in got[:10]] == ["{}", "{}", '{"a": 1}', "{}", "{", "}", "", "", None, None]
    assert [r.got for r in got[20:28]] == ["{}", "{}", '{"a": 1}', "{}", "{", "}", "", ""]


def test_records_are_checked_as_strictly_without_encoding(spark):
    # Made-up payloads, most of them broken within the object.
    texts = ["{}", '{"h": 1}', '{"h": {"h": [1]}}', '{"a": {"b": 1, "b": 2}}', '{"a": 1e400}', '{"a": "\\ud800"}', "", " "]
    texts += ['{"a": NaN}', '{"a": [01]}', '{"a": {"b": tru}}', '{"a": ["\\q"]}', '{"a": "x\ty"}', '{"a": [1,]}', "{'a': 1}"]
    texts += ['{"a": 1} {"h": 1}', '{"a": 1}, {"h": 1}', '{"a": 1}]', "[{}]", "null", "5", '""', "\ufeff{}", '{"a": ' + "9" * 1001 + "}"]
    rows = [(f"r{i}", b64(t.encode())) for i, t in enumerate(texts)] + [(None, b64(b"{}")), ("null", None), ("unpadded", "QQ")]
    frame = spark.createDataFrame(rows, "record_id string, data string")
    full = records.normalize_records(frame, keep=(), with_error=True).collect()
    checked = records.normalize_records(frame, keep=(), with_error=True, encode=False).collect()
    assert [(r.record_id, r.result, r.error) for r in checked] == [(r.record_id, r.result, r.error) for r in full]
    assert [(r.record_id, r.data) for r in checked] == rows
    assert [r.result for r in checked[:8]] == ["Ok"] * 6 + ["Dropped"] * 2
    assert {r.result for r in checked[8:]} == {"ProcessingFailed"}
