"""Response jobs agree with plain-Python readings of the logged responses."""

import json

import pyarrow.parquet as pq
from trustmark.plans import ingest

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def responses(folder):
    return pq.read_table(f"{folder}/response_log.parquet").to_pylist()


def loads(text):
    try:
        return True, json.loads(text, object_pairs_hook=lambda kv: {"__pairs__": kv})
    except (TypeError, ValueError):
        return False, None


def is_obj(v):
    return isinstance(v, dict) and "__pairs__" in v


def get(v, key):
    found = None
    for k, x in v["__pairs__"]:
        if k == key:
            found = (x,)
    return found


def elements(v, keys):
    if isinstance(v, list):
        return v
    if is_obj(v):
        for k in keys:
            hit = get(v, k)
            if hit is not None and isinstance(hit[0], list):
                return hit[0]
        return [v]
    return []


def canon(v):
    if is_obj(v):
        return {"__o": [[k, canon(x)] for k, x in v["__pairs__"]]}
    if isinstance(v, list):
        return [canon(x) for x in v]
    return v


def test_unwrap_matches_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    for source, keys, job in (
        ("monitoring", ["results", "data", "items"], ingest.unwrap_monitoring_responses),
        ("catalog", ["results", "data", "objects"], ingest.unwrap_catalog_responses),
    ):
        want = set()
        for r in responses(folder):
            if r["source"] != source or r["body"] is None:
                continue
            ok, v = loads(r["body"])
            if ok:
                for i, e in enumerate(elements(v, keys)):
                    want.add((r["response_id"], i, json.dumps(canon(e))))
        got = set()
        for row in job(spark, folder).collect():
            ok, v = loads(row.record)
            assert ok, row.record
            got.add((row.response_id, row.position, json.dumps(canon(v))))
        assert got == want


def first_truthy_name(v, keys):
    for k in keys:
        hit = get(v, k)
        if hit is not None and hit[0] not in (None, "", 0, False, []) and not (is_obj(hit[0]) and not hit[0]["__pairs__"]):
            x = hit[0]
            if not isinstance(x, str):
                return None
            x = x.strip(WS).lower()
            return x or None
    return None


def truthy(hit):
    if hit is None:
        return False
    x = hit[0]
    if is_obj(x):
        return bool(x["__pairs__"])
    return bool(x)


def text(hit):
    if hit is None or hit[0] is None:
        return None
    return hit[0] if isinstance(hit[0], str) else json.dumps(canon(hit[0]))


def kind(v):
    if isinstance(v, list):
        return "list"
    if is_obj(v):
        return "dict"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "str"
    return "null"


def test_profile_matches_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    want = {}
    for r in responses(folder):
        ok, v = loads(r["body"]) if r["body"] is not None else (False, None)
        media = (r["content_type"] or "").lower().split(";")[0].strip()
        if not ok or (r["source"] == "monitoring" and media != "application/json"):
            t = "non_json"
        else:
            t = kind(v)
        keys = sorted({k for k, _ in v["__pairs__"]})[:10] if t == "dict" else None
        want[r["response_id"]] = (200 <= r["status_code"] <= 299, t, len(v) if t == "list" else None, keys, r["error"])
    got = {
        r.response_id: (r.ok_http, r.payload_type, r.list_length, r.top_keys, r.error)
        for r in ingest.profile_responses(spark, folder).collect()
    }
    assert got == want


def test_sdk_records_match_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    keys = ["items", "results", "data", "monitors", "alerts", "issues", "metrics"]
    want = set()
    for r in responses(folder):
        if r["source"] != "monitoring" or r["body"] is None:
            continue
        ok, v = loads(r["body"])
        elems = [r["body"]] if not ok else ([v] if not (isinstance(v, list) or is_obj(v)) else elements(v, keys))
        for i, e in enumerate(elems):
            wrapped = not is_obj(e)
            rec = {"__o": [["value", canon(e)]]} if wrapped else canon(e)
            want.add((r["response_id"], i, wrapped, json.dumps(rec)))
    got = set()
    for row in ingest.normalize_sdk_records(spark, folder).collect():
        ok, v = loads(row.record)
        assert ok
        got.add((row.response_id, row.position, row.is_wrapped, json.dumps(canon(v))))
    assert got == want
