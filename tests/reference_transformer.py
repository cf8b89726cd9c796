"""A plain-Python statement of the record transformer, for brute-force comparison.

Slow and row-at-a-time on purpose: it is the specification the Spark plan
is checked against, on small inputs only.
"""

import base64
import json
import re

# Characters str.strip() removes (no byte-order mark among them).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def _reject(token):
    raise ValueError(f"not JSON: {token}")


def decode(data):
    if data is None:
        return None
    cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", data)
    if len(cleaned) % 4:
        return None
    try:
        return base64.b64decode(cleaned).decode("utf-8").strip(WHITESPACE)
    except Exception:
        return None


def parse(payload):
    try:
        obj = json.loads(payload, parse_constant=_reject)
    except Exception:
        return None
    return obj if isinstance(obj, dict) else None


def transform(record_id, data):
    """(result, object or original data) for one record."""
    payload = decode(data)
    if record_id is None or payload is None:
        return "ProcessingFailed", data
    if payload == "":
        return "Dropped", data
    obj = parse(payload)
    if obj is None:
        return "ProcessingFailed", data
    return "Ok", {k.lower(): v for k, v in obj.items()}


def canonical(value):
    """JSON text with sorted keys and integral floats written as integers."""

    def norm(v):
        if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
            return int(v)
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v

    return json.dumps(norm(value), sort_keys=True)
