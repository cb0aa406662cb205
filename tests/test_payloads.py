"""Which landed payload a refresh takes from each feed. All payloads are made up for the tests."""

import datetime as dt
import json

from gmpflow import schemas
from gmpflow.sources.payloads import explode_records, explode_tables, latest_feed_snapshot, parse_payloads, readable, unparsable_count

START = dt.datetime(2025, 1, 1)
GOOD = json.dumps({"reportTableData": [{"Name": "Acme"}, 7, {"Name": "Beta"}]})


def payload(number, feed, hour, body=GOOD, status=200):
    at = START + dt.timedelta(hours=hour)
    return (number, 1, feed, at, at, status, body)


def test_the_latest_readable_payload_of_each_feed_is_taken(spark):
    broken = [payload(100 + i, "price", 50 + i, '{"reportTableData": [', 200) for i in range(40)]
    rows = [
        payload(1, "premium", 1), payload(2, "premium", 5), payload(3, "premium", 5), payload(3, "premium", 5), payload(4, "premium", 6, None), payload(5, "premium", 7, GOOD, 500),
        payload(6, "premium", 900), payload(7, "price", 2), payload(8, "price", 1), *broken, payload(9, "fund_sme", 3, "[]"), payload(10, "subscription", 4, '{"reportTableData": []}'), payload(11, "subscription", 3),
    ]
    payloads = spark.createDataFrame(rows, schemas.FEED_PAYLOADS).repartition(3)
    found = {(r.feed, r.payload_id, r.pos, r.cells["Name"]) for r in latest_feed_snapshot(payloads, START + dt.timedelta(hours=100)).collect()}
    assert found == {(feed, i, pos, name) for feed, i in (("premium", 3), ("price", 7)) for pos, name in ((0, "Acme"), (2, "Beta"))}
    assert unparsable_count(payloads).first()["unparsable"] == 41
    assert latest_feed_snapshot(payloads, START).collect() == []


def test_records_of_readable_payloads_are_parsed_once(spark, capsys):
    bodies = [GOOD, '{"reportTableData": [null, "x", [1], {"Name": null, "GMP": 1.25}, {}]}', '{"reportTableData": []}', "[]", "{", None]
    parsed = parse_payloads(spark.createDataFrame([payload(i, "premium", i, body) for i, body in enumerate(bodies)], schemas.FEED_PAYLOADS))
    rows = explode_tables(readable(parsed)).collect()
    assert sorted((r.payload_id, r.pos, tuple(r.cells.items())) for r in rows) == [
        (0, 0, (("Name", "Acme"),)), (0, 2, (("Name", "Beta"),)), (1, 3, (("Name", None), ("GMP", "1.25"))), (1, 4, ())
    ]
    assert sorted(map(str, explode_records(parsed).collect())) == sorted(map(str, rows))
    explode_tables(parsed).explain()
    assert capsys.readouterr().out.count("from_json(") == 2  # the body, and each of its records
