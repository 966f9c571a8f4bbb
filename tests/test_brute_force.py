"""Jobs with no SQL statement of their result, checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import zlib

import pandas as pd
import pytest

from kirana.plans import batch, events

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def orders_pd(folder):
    return pd.read_parquet(os.path.join(folder, "order_records.parquet"))


def parse_day(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def spark_murmur3(text, seed=42):
    """Spark's Murmur3 x86_32 of a string's UTF-8 bytes (tail bytes mixed one at a time)."""
    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    data = text.encode("utf-8")
    h = seed
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        h = mix_h(h, mix_k(int.from_bytes(data[i:i + 4], "little")))
    for b in data[whole:]:
        h = mix_h(h, mix_k((b - 256 if b > 127 else b) & 0xFFFFFFFF))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_ingestion_keeps_exactly_the_valid_rows(spark, folder):
    o = orders_pd(folder)

    def blank(s):
        return s.isna() | (s.fillna("").str.strip() == "")
    valid = ~blank(o.order_id) & ~blank(o.customer_id) & o.order_date.map(parse_day).notna() \
        & o.total_amount.notna()
    got = batch.ingest_order_records(spark, folder).toPandas()
    assert len(got) == int(valid.sum())
    assert sorted(got.order_id) == sorted(o[valid].order_id)


def test_column_profile_null_counts(spark, folder):
    got = {(r.table_name, r.column_name): r for r in batch.column_profile(spark, folder).collect()}
    for table in ["order_records", "customer_master", "charge_requests", "lookup_requests"]:
        df = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
        for i, col in enumerate(df.columns, start=1):
            r = got[(table, col)]
            assert r.ordinal == i
            assert r.null_count == int(df[col].isna().sum()), (table, col)


def test_partition_sizes_follow_spark_hash(spark, folder):
    assert spark_murmur3("CUST00000001") == -321892586
    o = orders_pd(folder)
    parts = o.customer_id.map(lambda c: 42 if c is None else spark_murmur3(c)) % 4
    got = {r.partition: r for r in batch.partition_size_report(spark, folder).collect()}
    total = len(o)
    for p in range(4):
        n = int((parts == p).sum())
        assert got[p].rows == n
        assert got[p].even_share == round(total / 4 + 1e-12, 2)
        assert math.isclose(got[p].ratio_to_even, round(n / (total / 4), 4), abs_tol=1e-9)


def test_amount_text_round_trips(spark, folder):
    got = batch.parse_amounts(spark, folder).toPandas()
    o = orders_pd(folder)
    expected = [(oid, None if pd.isna(a) else repr(float(a))) for oid, a in zip(o.order_id, o.total_amount)]
    texts = [None if t is None or (isinstance(t, float) and math.isnan(t)) else t for t in got.amount_text]
    assert sorted(zip(got.order_id, texts), key=lambda x: (x[0], x[1] or "")) == \
        sorted(expected, key=lambda x: (x[0], x[1] or ""))
    for text, amount in zip(texts, got.amount):
        assert amount == (0.0 if text is None else float(text))


def test_offsets_and_routing(spark, folder):
    o = orders_pd(folder)
    got = events.assign_offsets(spark, folder).toPandas()
    assert len(got) == len(o)
    keys = o.customer_id.fillna("None")
    assert sorted(zip(got.order_id, got.key)) == sorted(zip(o.order_id, keys))
    days: dict[str, set] = {}
    for oid, d in zip(o.order_id, o.order_date.map(parse_day)):
        days.setdefault(oid, set()).add(d)
    for shard, part in got.groupby("shard"):
        assert all(zlib.crc32(k.encode()) % 4 == shard for k in part.key)
        assert sorted(part.offset) == list(range(len(part)))
        ordered = [oid for oid in part.sort_values("offset").order_id if len(days[oid]) == 1]
        sort_keys = [(d is None, d or dt.date.min, oid) for oid in ordered for d in days[oid]]
        assert sort_keys == sorted(sort_keys)
    routes = events.route_customer_keys(spark, folder).toPandas()
    assert set(routes.customer_id) == set(keys)
    assert all(c == zlib.crc32(k.encode()) and s == c % 4
               for k, c, s in zip(routes.customer_id, routes.crc32, routes.shard))


def test_replay_report(spark, folder):
    log = pd.read_parquet(os.path.join(folder, "sale_event_log.parquet"))
    pattern = re.compile(r'"event_time": "([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})"')
    found = [pattern.search(p) for p in log.payload]
    times = sorted(m.group(1) for m in found if m)
    cut = times[int(0.8 * len(times))]
    r = events.replay_report(spark, folder).first()
    assert r.total_events == len(log) and r.rewind_deterministic
    assert r.partial_from == dt.datetime.fromisoformat(cut)
    assert r.partial_events == sum(1 for t in times if t >= cut)
    assert r.replay_groups == events.replay_determinism(spark, folder).count()
