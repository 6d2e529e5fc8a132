"""Queries without reference SQL, checked against plain-Python versions over the same tables."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from clickstack import runs

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FIELDS = ["appName", "eventType", "createTime", "userId", "userName", "newsId", "newsTitle", "url", "client",
          "version", "readFrom"]


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _naive(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value, separators=(",", ":"))


def _date(value):
    """(instant or None, is_error) of an extended-JSON date value."""
    if value is None:
        return None, False
    inner = value.get("$date") if isinstance(value, dict) else None
    try:
        if isinstance(inner, int):
            return EPOCH + timedelta(milliseconds=inner), False
        if isinstance(inner, dict) and "$numberLong" in inner:
            return EPOCH + timedelta(milliseconds=int(inner["$numberLong"])), False
        if isinstance(inner, str):
            return datetime.fromisoformat(inner.replace("Z", "+00:00")).astimezone(UTC), False
    except ValueError:
        return None, True
    return None, True


def decode(doc: str) -> tuple[dict, bool]:
    raw = json.loads(doc)
    out = {f: _text(raw.get(f)) for f in FIELDS if f != "createTime"}
    out["createTime"], bad = _date(raw.get("createTime"))
    return out, bad


def test_doc_scan_coerced(spark, sf0001):
    expected = {}
    for row in _rows(sf0001, "behavior_docs"):
        fields, bad = decode(row["doc"])
        assert not bad
        expected[row["_id"]] = tuple(_naive(fields[f]) for f in FIELDS)
    got = {r["_id"]: tuple(r[f] for f in FIELDS) for r in runs.doc_scan_coerced(spark, sf0001).collect()}
    assert got == expected


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def test_epoch_millis(spark, folder):
    got = {r["_id"]: r for r in runs.epoch_millis(spark, folder).collect()}
    for row in _rows(folder, "user_behaviors"):
        r = got[row["_id"]]
        insert = EPOCH + timedelta(seconds=int(row["_id"][:8], 16))
        assert r.insertTime == _naive(insert)
        t = row["createTime"]
        if t is None:
            assert r.createMillis is None and r.lateness_seconds is None
        else:
            micros = (t - EPOCH) // timedelta(microseconds=1)
            assert r.createMillis == micros // 1000
            assert r.lateness_seconds == ((insert - t) // timedelta(microseconds=1)) // 1_000_000


def _utf8(b):
    return None if b is None else b.decode("utf-8", errors="replace")


def _records(folder):
    out = {}
    for row in _rows(folder, "messages"):
        out[(row["topic"], row["partition"], row["offset"])] = row
    return out


def test_render_records(spark, folder):
    expected = {}
    for (topic, part, off), row in _records(folder).items():
        key = _utf8(row["key"])
        value = _utf8(row["value"])
        expected[(topic, part, off)] = (f"key={'null' if key is None else key},offset={off},partition={part},"
                                        f"topic1={topic},value={'null' if value is None else value}")
    got = {(r.topic, r.partition, r.offset): r.line for r in runs.render_records(spark, folder).collect()}
    assert got == expected


def test_subscribe_and_consume(spark, folder):
    records = _records(folder)
    sub = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in runs.subscribe_decode(spark, folder).collect()}
    assert sub == {k: (_utf8(v["key"]), _utf8(v["value"])) for k, v in records.items()}
    con = runs.consume_topic(spark, folder).collect()
    access = {k: v for k, v in records.items() if k[0] == "access-log"}
    assert len(con) == len(access)
    for r in con:
        v = access[("access-log", r.partition, r.offset)]
        key, value = _utf8(v["key"]), _utf8(v["value"])
        assert r.line == f"offset = {r.offset}, key = {'null' if key is None else key}, " \
                         f"value = {'null' if value is None else value}"


def _parse_access(value: bytes | None):
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    fields = text.split(",")
    if len(fields) != 3:
        return None
    try:
        t = datetime.strptime(fields[0], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if t.strftime("%Y-%m-%d %H:%M:%S") != fields[0]:
        return None
    return t, fields[1], fields[2]


def test_access_log_decode(spark, folder):
    access = {k: v for k, v in _records(folder).items() if k[0] == "access-log"}
    got = {(r.partition, r.offset): r for r in runs.access_log_decode(spark, folder).collect()}
    assert len(got) == len(access)
    invalid = 0
    for (_, part, off), row in access.items():
        r = got[(part, off)]
        parsed = _parse_access(row["value"])
        assert r.key == _utf8(row["key"])
        if parsed is None:
            invalid += 1
            assert (r.valid, r.accessTime, r.site, r.clientIP) == (False, None, None, None)
        else:
            assert (r.valid, r.accessTime, r.site, r.clientIP) == (True, *parsed)
    assert invalid > 0


def test_row_to_document(spark, folder):
    report = {r.channel: r for r in runs.read_channel_report(spark, folder).collect()}
    docs = runs.row_to_document(spark, folder).collect()
    assert len(docs) == len(report)
    for d in docs:
        parsed = json.loads(d.doc)
        r = report[d.channel]
        assert parsed == {"analysisDate": str(r.analysisDate), "channel": r.channel, "readCount": r.readCount,
                          "analysisType": "readChannel", "appName": "reader-app"}


def test_kmeans_sizes_agree_with_assignments(spark, sf001):
    sizes = {r.cluster: r.size for r in runs.kmeans_fit(spark, sf001).collect()}
    labels = runs.kmeans_assign(spark, sf001).collect()
    assert sum(sizes.values()) == len(labels) == runs.location_sales(spark, sf001).count()
    counted: dict[int, int] = {}
    for r in labels:
        counted[r.prediction] = counted.get(r.prediction, 0) + 1
    assert counted == {k: v for k, v in sizes.items() if v}


@pytest.mark.parametrize("name", ["approx_product_uv", "approx_daily_traffic"])
def test_approx_within_bounds_on_tables(spark, sf001, name):
    exact_name = {"approx_product_uv": "product_popularity", "approx_daily_traffic": "streaming_daily_traffic"}[name]
    from oracle import duckdb_rows, reference_sql

    _, exact = duckdb_rows(sf001, reference_sql(exact_name))
    exact_uv = {(r[0], r[1] if not isinstance(r[1], datetime) else r[1]): (r[2], r[3]) for r in exact}
    got = getattr(runs, name)(spark, sf001).collect()
    assert len(got) == len(exact_uv)
    for r in got:
        d, pv = exact_uv[(r[0], r[1])]
        assert r.pv == pv
        assert r.uv >= 1 and abs(r.uv - d) <= max(2, 0.1 * d)


def test_streaming_access_log_hits(spark, folder):
    expected: dict[tuple, int] = {}
    for (topic, _, _), row in _records(folder).items():
        if topic != "access-log":
            continue
        parsed = _parse_access(row["value"])
        if parsed is None:
            continue
        t, _, ip = parsed
        key = (t.date(), t.hour, ip)
        expected[key] = expected.get(key, 0) + 1
    got = {(r.accessDate, r.hour, r.clientIP): r.hits for r in runs.streaming_access_log_hits(spark, folder).collect()}
    assert got == expected


def test_land_documents(spark, folder):
    expected = {}
    for row in _rows(folder, "behavior_docs"):
        fields, bad = decode(row["doc"])
        expected[row["_id"]] = {f: None if bad and f == "createTime" else fields[f] for f in FIELDS}
    root = tempfile.mkdtemp(prefix="landing-")
    spark.conf.set("spark.clickstack.landing", f"{root}/user_behaviors.parquet")
    try:
        landed = runs.land_documents(spark, folder).collect()
    finally:
        spark.conf.unset("spark.clickstack.landing")
    assert {r["_id"]: tuple(r[f] for f in FIELDS) for r in landed} == {
        k: tuple(_naive(v[f]) for f in FIELDS) for k, v in expected.items()}
    # The landed folder serves the windowed jobs directly, pruned to the days they need.
    day_start = datetime(2026, 12, 14, tzinfo=UTC)
    counts: dict[str, int] = {}
    for v in expected.values():
        t = v["createTime"]
        if (t is not None and day_start <= t < day_start + timedelta(days=1) and v["appName"] == "reader-app"
                and v["eventType"] == "1" and v["newsId"] is not None
                and v["readFrom"] in {"0", "1", "2", "3", "4", "5"}):
            counts[v["readFrom"]] = counts.get(v["readFrom"], 0) + 1
    report = runs.read_channel_report(spark, root).collect()
    assert [(r.channel, r.readCount) for r in report] == sorted(counts.items())
