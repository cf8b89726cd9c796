"""Laws of the record transformer on generated objects and texts."""

import base64
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from payload_encoding import b64
from reference_transformer import canonical, transform

from zoneflow.operators import records

SCHEMA = "record_id string, arrival_ts timestamp, source_id string, data string"

keys = st.text(alphabet="aAbBcCéÉ_ ", min_size=1, max_size=4)
scalars = st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=8)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(keys, inner, max_size=3), max_leaves=6)
objects = st.dictionaries(keys, values, max_size=6)
texts = st.text(max_size=30)


def run(spark, payloads):
    rows = [(str(i), None, "s", p) for i, p in enumerate(payloads)]
    out = records.normalize_records(spark.createDataFrame(rows, SCHEMA)).collect()
    return {int(r["record_id"]): (r["result"], r["data"]) for r in out}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(objects, min_size=1, max_size=20), st.lists(texts, max_size=10))
def test_transformer_agrees_with_plain_statement(spark, objs, junk):
    payloads = [b64(json.dumps(o, ensure_ascii=bool(i % 2))) for i, o in enumerate(objs)] + [b64(t) for t in junk]
    got = run(spark, payloads)
    assert len(got) == len(payloads)
    ok_outputs = [got[i][1] for i in range(len(payloads)) if got[i][0] == "Ok"]
    again = run(spark, ok_outputs)
    assert all(again[j][0] == "Ok" for j in range(len(ok_outputs)))
    assert all(
        json.loads(base64.b64decode(again[j][1])) == json.loads(base64.b64decode(ok_outputs[j])) for j in range(len(ok_outputs))
    )
    for i, data in enumerate(payloads):
        status, value = transform(str(i), data)
        result, out = got[i]
        assert result == status
        if status == "Ok":
            text = base64.b64decode(out).decode("utf-8")
            assert text.endswith("\n") and "\n" not in text[:-1]
            assert canonical(json.loads(text)) == canonical(value)
        else:
            assert out == data
