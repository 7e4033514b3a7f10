"""Stream jobs over small made-up landing files, with a stop and restart between files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from riskatlas.operators import ingest as ing
from riskatlas.streaming import reports as streams
from riskatlas.sources.tables import CRIME_REPORTS_SCHEMA


def made_up(spark, wave: int):
    """Made-up submissions of one arrival wave; wave 2 resends two ids of wave 1."""
    rows = []
    base = dt.datetime(2003 + wave, 2, 1)
    for i in range(12):
        rid = wave * 100 + i
        ts = base + dt.timedelta(hours=i)
        count = None if i == 5 else (-60 if (wave, i) == (1, 11) else 40 + i)
        rows.append((rid, ts.date(), ts, "MAHARASHTRA" if i % 2 else "Goa", "VEDHRAPUR URBAN" if i % 3 else "North",
                     2002 + (i % 2), "THEFT" if i % 4 else " burglary", count, None))
    if wave == 2:
        rows += [r for r in made_up_rows_cache[1][:2]]
    made_up_rows_cache[wave] = rows
    return spark.createDataFrame(rows, CRIME_REPORTS_SCHEMA)


made_up_rows_cache: dict[int, list] = {}


def land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def run_two_waves(spark, scratch, start):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    w1, w2 = made_up(spark, 1), made_up(spark, 2)
    land(w1, landing)
    start(streams.report_stream(spark, landing), out, ckpt).awaitTermination()
    land(w2, landing)
    start(streams.report_stream(spark, landing), out, ckpt).awaitTermination()
    return out, w1.unionByName(w2)


def test_stream_ingest_equals_batch(spark, scratch):
    out, both = run_two_waves(spark, scratch, streams.start_ingest)
    batch_clean, batch_q = ing.split_outcomes(ing.classify_reports(both))
    assert sorted(streams.ingested(spark, out, "clean").collect()) == sorted(batch_clean.collect())
    assert sorted(streams.ingested(spark, out, "quarantine").collect()) == sorted(batch_q.collect())


def test_seen_ids_are_kept_on_disk_and_session_settings_stay(spark, scratch):
    run_two_waves(spark, scratch, streams.start_ingest)
    state = [f.name for f in Path(f"{scratch}/ckpt/state/0/0").iterdir()]
    assert "2.changelog" in state and "2.delta" not in state
    assert all(spark.conf.get(option, None) is None for option in streams.STATE_OPTIONS)


def test_stream_totals_and_late_counts(spark, scratch):
    out, both = run_two_waves(spark, f"{scratch}/t", streams.start_region_year_totals)
    got = {(r["region"], r["year"]): (r["total"], r["reports"]) for r in streams.region_year_totals(spark, out).collect()}
    pdf = both.toPandas().drop_duplicates("report_id")
    pdf["region"] = pdf.state_ut.map({"MAHARASHTRA": "Maharashtra", "Goa": "Goa"})
    want = {k: (int(g.crime_count.fillna(0).sum()), len(g)) for k, g in pdf.groupby(["region", "year"])}
    assert got == want
    out2, _ = run_two_waves(spark, f"{scratch}/l", streams.start_late_arrivals)
    late = {(r["region"], r["year"]): (r["reports"], r["late"], r["max_delay_days"]) for r in
            streams.late_arrivals(spark, out2).collect()}
    want_late = {}
    for (region, year), g in pdf.groupby(["region", "year"]):
        year_end = dt.datetime(int(year) + 1, 1, 1)
        delays = [(t.to_pydatetime() - year_end) for t in g.submitted_at]
        want_late[(region, year)] = (
            len(g), sum(d > dt.timedelta(days=365) for d in delays), max(delays) // dt.timedelta(days=1)
        )
    assert late == want_late


def test_hotspot_alerts_brute_force(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    w1, w2 = made_up(spark, 1), made_up(spark, 2)
    land(w1, landing)
    streams.start_hotspot_alerts(streams.report_stream(spark, landing), out, ckpt, bound=200).awaitTermination()
    land(w2, landing)
    streams.start_hotspot_alerts(streams.report_stream(spark, landing), out, ckpt, bound=200).awaitTermination()
    got = {(r["region"], r["unit"]): (r["crossed_at"], r["total_at_crossing"]) for r in streams.alerts(spark, out).collect()}
    pdf = w1.unionByName(w2).toPandas().drop_duplicates("report_id").sort_values(["submitted_at", "report_id"])
    want = {}
    for (s, d), g in pdf.groupby(["state_ut", "district"]):
        run = g.crime_count.fillna(0).cumsum()
        hit = run[run > 200]
        if len(hit):
            i = hit.index[0]
            key = ({"MAHARASHTRA": "Maharashtra", "Goa": "Goa"}[s], d)
            want[key] = (g.loc[i, "submitted_at"].to_pydatetime(), int(hit.iloc[0]))
    assert got == want and len(got) >= 1


def test_alert_when_total_crosses_and_falls_back_within_a_bucket(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    t0 = dt.datetime(2006, 5, 1, 9, 0, 0)
    # Made-up submissions of one unit within one minute: 150 crosses 100, then -100 falls back.
    rows = [(i + 1, t0.date(), t0 + dt.timedelta(seconds=i), "Goa", "North", 2005, "THEFT", c, None)
            for i, c in enumerate([150, -100, 30])]
    land(spark.createDataFrame(rows, CRIME_REPORTS_SCHEMA), landing)
    streams.start_hotspot_alerts(streams.report_stream(spark, landing), out, ckpt, bound=100).awaitTermination()
    got = [(r["crossed_at"], r["total_at_crossing"]) for r in streams.alerts(spark, out).collect()]
    assert got == [(t0, 150)]
