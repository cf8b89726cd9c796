"""Personal data and secrets. All names, numbers and credentials here are made up for the tests."""

from zoneflow.llm.personal_data import estimate_reliabilities, personal_data
from zoneflow.llm.secret_scan import find_secrets, redact_secrets

KEY = "AKIA" + "Q7X2" * 4
TOKEN = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
RANDOM = "Zk3vQ9xL7pWb2RtY8mNc5HdJ"


def test_strict_spans_of_personal_data(documents):
    texts = [
        "write to a.b@mail.example.com now",
        "host 10.0.0.256 and 10.0.0.25",
        "card 4111 1111 1111 1111, call +1 (212) 555-0100",
        None,
        "",
    ]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["strict"]] for r in personal_data(documents(texts)).collect()}
    assert got == {1: [("email", 9, 29)], 2: [("ip", 20, 29)], 3: [("card", 5, 24), ("phone", 31, 48)], 4: [], 5: []}
    assert personal_data(documents([])).collect() == []


def test_reliable_labelers_decide_a_disputed_vote():
    truth = estimate_reliabilities({("phone", "++++"): 900, ("phone", "0-0-"): 900, ("phone", "0+0+"): 20})
    assert truth["phone", "++++"] > 0.9 > 0.5 > truth["phone", "0-0-"]


def test_secrets_by_form_and_by_randomness(documents):
    words = " ".join(f"{a}{b}_identifier" for a in ("customer", "shipping", "invoice") for b in ("Address", "Number", "Status"))
    texts = [f'ä token = "{TOKEN}" end', f"key {KEY}.", f"id {RANDOM} x", words, None, "", "secret: abc"] + [words] * 5
    rows = {r["doc_id"]: r for r in find_secrets(documents(texts)).collect()}
    spans = {k: [(s["kind"], s["start"], s["end"]) for s in row["by_form"]] for k, row in rows.items()}
    assert spans[1] == [("assign", 2, 51), ("hex", 11, 51)] and spans[2] == [("access", 4, 24)]
    assert not any(spans[k] for k in spans if k > 2)
    assert [s["value"] for row in rows.values() for s in row["added"]] == [RANDOM]
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(documents(texts)).collect()}
    assert clean[1] == 'ä [SECRET]" end'
    assert clean[2] == "key [SECRET]." and clean[3] == "id [SECRET] x"
    assert clean[4] == words and clean[5] is None and clean[6] == ""
