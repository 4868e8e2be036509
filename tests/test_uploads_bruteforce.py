"""Status uploads of the odd tables agree with Python's csv and json readings."""

import csv
import io
import json

import pyarrow.parquet as pq

from trustmark.plans import maturity

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def norm(s):
    w = (s or "").strip(WS).lower()
    return {"pass": "Pass", "passed": "Pass", "partial": "Partial", "partially": "Partial", "fail": "Fail", "failed": "Fail"}.get(w, "Unknown")


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def brute(folder):
    rows, rejected = [], {}
    for u in pq.read_table(f"{folder}/status_uploads.parquet").to_pylist():
        doc, uid = u["document"], u["upload_id"]
        if u["format"].lower() == "json":
            if doc is None or not doc.strip(WS):
                continue
            try:
                v = json.loads(doc)
            except ValueError:
                rejected[uid] = "invalid_json"
                continue
            if not isinstance(v, list):
                rejected[uid] = "not_array"
                continue
            for i, e in enumerate(v, 1):
                e = e if isinstance(e, dict) else {}
                rows.append((uid, i, as_text(e.get("check_id")), norm(as_text(e.get("status"))), as_text(e.get("notes"))))
        else:
            recs = [r for r in csv.reader(io.StringIO(doc or "", newline="")) if r and not (len(r) == 1 and not r[0].strip())]
            if not recs:
                rejected[uid] = "empty"
                continue
            head = recs[0]
            if "check_id" not in head:
                rejected[uid] = "no_check_id_column"
                continue
            for i, r in enumerate(recs[1:], 1):
                vals = []
                for name in ("check_id", "status", "notes"):
                    k = head.index(name) if name in head else None
                    x = r[k] if k is not None and k < len(r) else None
                    vals.append(None if x == "" else x)
                rows.append((uid, i, vals[0], norm(vals[1]), vals[2]))
    return rows, rejected


def test_uploads_match_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    want_rows, want_rejected = brute(folder)
    got = sorted(
        (r.upload_id, r.line_no, r.check_id, r.status, r.notes) for r in maturity.load_status_evidence(spark, folder).collect()
    )
    assert got == sorted(want_rows, key=lambda t: (t[0], t[1]))
    rejected = {r.upload_id: r.reason for r in maturity.status_upload_rejections(spark, folder).collect()}
    assert rejected == want_rejected
