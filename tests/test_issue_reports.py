"""States of issues over time, figures found under another name, and repairs of the log, on small made-up rows."""

import datetime as dt
import random

from gmpflow.operators import backfill, enrich, history, model

RECORD = "payload_id long, pos int, feed string, report_id int, fetched_at timestamp_ntz, cells map<string,string>"


def premium(number, pos, hour, name, price, gmp, date=None):
    cells = {"Name": name, "Price": price, "GMP": gmp, "~Str_Listing": date}
    return (number, pos, "premium", 1, dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour), cells)


def test_issue_versions_equal_a_plain_replay(spark):
    draw = random.Random(11)
    rows = []
    for poll in range(60):
        hour = poll // 2 * 9  # two payloads may share a time
        for pos in range(draw.randrange(6)):
            marker = draw.choice(["", "", "", "IPOL@120", "IPOL@130"]) if poll > 20 else ""
            date = draw.choice([None, "12-Dec", "2025-03-09", "2025-03-10", "junk"])
            rows.append(premium(poll, pos, hour, draw.choice(["Acme", "Beta", "Gamma"]) + marker, draw.choice(["", "100", "110"]), draw.choice(["5", "6"]), date))
    rows.append(premium(99, 0, 1, None, "100", "5"))

    polls = {}
    for number, pos, _, _, at, cells in sorted(rows, key=lambda r: (r[0], "L@" in (r[5]["Name"] or ""), r[1])):
        polls[(cells["Name"] or "").split("IPO")[0], at] = cells
    want, state = [], {}
    for (name, at), cells in sorted(polls.items(), key=lambda item: item[0][1]):
        if not name:
            continue
        old = state.get(name)
        issue, _, listing, date, status = old or (0.0, None, None, None, "Upcoming")
        if (cells["~Str_Listing"] or "").startswith("2025") and (status == "Upcoming" or date is None):
            date = dt.date.fromisoformat(cells["~Str_Listing"])
        if status == "Upcoming" and "L@" in cells["Name"]:
            listing, status = float(cells["Name"].split("@")[1]), "Listed"
        state[name] = (float(cells["Price"] or 0) or issue, float(cells["GMP"]), listing, date, status)
        if state[name] != old:
            for row in want:
                if row[0] == name and row[2] is None:
                    row[2] = at
            want.append([name, at, None, *state[name]])
    records = spark.createDataFrame(rows, RECORD).repartition(3)
    found = history.issue_versions(records)
    assert found.columns == ["name", "valid_from", "valid_to", "issue_price", "gmp", "listing_price", "listing_date", "status"]
    assert sorted(map(list, found.collect()), key=str) == sorted(want, key=str) and any(row[-1] == "Listed" for row in want)
    assert history.issue_versions(records.limit(0)).count() == 0


def test_figures_of_another_issue_are_told_from_misspellings(spark):
    subscribed = lambda pos, name, qib: (2, pos, "subscription", 2, dt.datetime(2025, 3, 1), {"Name": name, "QIB": qib, "NII": "1", "RII": "1", "IPO Size": "50"})
    names = ["Acme Solar Power", "Acme Solar Tower", "Betta Foods", "Omega"]
    rows = [premium(1, i, 0, name, "100", "5") for i, name in enumerate(names)] + [subscribed(0, "Acme Solar Power", "3"), subscribed(1, "Beta Foods", "0")]
    found = enrich.borrowed_figures(spark.createDataFrame(rows, RECORD))
    assert sorted((r.pos, r.matched_name, r.status, round(r.score, 4), r.borrowed, r.sharers, r.qib) for r in found.collect()) == [
        (1, "Acme Solar Power", "Upcoming", 0.9375, True, 2, 3.0), (2, "Beta Foods", "Upcoming", round(20 / 21, 4), False, 1, 0.0)]
    assert enrich.misled_forecasts(found).first().misled == 1


def test_repairs_of_the_log_are_counted(spark):
    at, nan = dt.datetime(2025, 3, 3, 10), float("nan")
    rows = [(5, at, "Acme BSE SME", 1.0, nan, 0.0, 13.0), (4, at, "Acme", 1.0, nan, None, 0.0), (6, at, "Acme", 1.0, None, nan, 14.0), (7, None, "Beta", None, None, None, None)]
    log = spark.createDataFrame(rows, "id long, date_time timestamp_ntz, ipo_name string, gmp double, sub double, nifty_trend double, vix double")
    bars = spark.createDataFrame([("NX50", dt.date(2025, 2, 1), 100.0), ("NX50", dt.date(2025, 3, 3), 110.0), ("NXVOL", dt.date(2025, 3, 1), 15.0)], "symbol string, bar_date date, close double")
    repaired = backfill.repair_history(log, bars)
    found = {r.id: r for r in repaired.collect()}
    assert {i: (r.ipo_name, r.nifty_trend, r.vix) for i, r in found.items()} == {4: ("Acme", 0.1, 15.0), 6: ("Acme", 0.1, 14.0), 7: ("Beta", None, None)}
    assert tuple(backfill.history_repairs(repaired).first()) == (1, 1, 3, 2)


def test_drift_without_rows_on_one_side_is_unknown(spark):
    columns = "seq long, name string, status string, issue_price double, listing_price double, gmp double, sub_qib double"
    master = spark.createDataFrame([(1, "Acme", "Listed", 100.0, 110.0, 5.0, 2.0), (2, "Beta", "Upcoming", 100.0, None, 9.0, 2.0)], columns)
    found = {r.feature: (r.distance, r.outside) for r in model.feature_drift(master).collect()}
    assert len(found) == 9 and found["gmp"] == (1.0, 1.0) and found["sub_qib"] == (0.0, 0.0)
    for part in ("seq = 1", "seq = 2", "seq = 3"):
        assert {(r.distance, r.outside) for r in model.feature_drift(master.where(part)).collect()} == {(None, None)}
