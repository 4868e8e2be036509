"""The seed agrees with a plain-Python version of its dictionary rules on the odd tables."""

import datetime as dt
import json

import pyarrow.parquet as pq
from trustmark.sources.tables import read_table

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def load(path):
    t = pq.read_table(path).to_pydict()
    return list(zip(t["ingested_at"], t["payload"]))


def objects(rows):
    for ts, p in rows:
        try:
            d = json.loads(p) if p is not None else None
        except ValueError:
            continue
        if isinstance(d, dict):
            yield ts, p, d


def first_truthy(d, keys):
    for k in keys:
        if d.get(k):
            return d.get(k)
    return None


def name_of(d, keys):
    v = first_truthy(d, keys)
    v = (as_text(v) or "").strip(WS).lower()
    return v or None


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def brute_seed(folder):
    counts = {}
    for feed, idx in (("monitor_feed", 0), ("alert_feed", 1)):
        for _, _, d in objects(load(f"{folder}/{feed}.parquet")):
            n = name_of(d, ["dataset_name", "dataset"])
            if n:
                counts.setdefault(n, [0, 0])[idx] += 1
    assets = {}
    for ts, p, d in objects(load(f"{folder}/asset_feed.parquet")):
        n = name_of(d, ["dataset_name", "name", "title"])
        if n and (n not in assets or (ts, p) > assets[n][0]):
            facts = (
                bool(d.get("endorsed") or d.get("endorsed_flag")),
                as_text(d.get("owner")),
                as_text(d.get("steward")),
                bool(d.get("lineage_present")),
            )
            assets[n] = ((ts, p), facts)
    out = []
    for n in set(counts) | set(assets):
        m, a = counts.get(n, [0, 0])
        e, o, s, lin = assets[n][1] if n in assets else (False, None, None, False)
        out.append((n, m, a, e, o, s, lin))
    return out


def test_seed_view_differences_match_both_sides(spark, data_dir):
    from pyspark.sql import functions as F

    from trustmark.plans import quality

    folder = f"{data_dir}/odd"
    seed_rows = {r[0]: r[1:] for r in brute_seed(folder)}
    mon = {r.dataset_name: r.monitor_count for r in quality.monitor_counts(spark, folder).collect()}
    alerts = quality.stage_alerts(spark, folder).where(F.col("dataset_name").isNotNull())
    alr = {r.dataset_name: r["count"] for r in alerts.groupBy("dataset_name").count().collect()}
    assets = {r.dataset_name: (r.endorsed, r.owner, r.steward, r.lineage_present) for r in quality.latest_assets(spark, folder).collect()}
    want = {}
    for n in set(seed_rows) | set(mon) | set(alr) | set(assets):
        sm, sa, se, so, ss, sl = seed_rows.get(n, (0, 0, False, None, None, False))
        ve, vo, vs, vl = assets.get(n, (False, None, None, False))
        ve, vl = bool(ve), bool(vl)
        view = (mon.get(n, 0), alr.get(n, 0), ve, vo, vs, vl)
        if (sm, sa, se, so, ss, sl) != view:
            want[n] = (sm, view[0], sa, view[1], se, ve, so, vo, sl, vl)
    got = {r.dataset_name: tuple(r)[1:] for r in quality.seed_view_differences(spark, folder).collect()}
    assert got == want
