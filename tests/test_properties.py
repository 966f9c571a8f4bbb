"""Properties of the column functions and the codec against Python's own implementations."""

from __future__ import annotations

import json
import math
import struct
import uuid
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kirana.functions import proto3
from kirana.functions.ids import DNS_NAMESPACE, EVENT_NAMESPACE, charge_id, crc32_of, shard_for, uuid5
from kirana.functions.text import float_text, json_string
from kirana.operators import serde
from kirana.schemas import (CHARGE_REQUEST_MESSAGE, MONETIZATION_CONFIG_MESSAGE,
                            TRANSACTION_MESSAGE)

texts = st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=40)


def test_known_ids(spark):
    df = spark.createDataFrame([("O01", "same-key", "CUST-42"), ("x", "CU1:1000", "y")], "o string, k string, c string")
    r = df.select(uuid5(F.col("o")).alias("u"), charge_id(F.col("k")).alias("ch"),
                  crc32_of(F.col("c")).alias("crc"), shard_for(F.col("c")).alias("s")).collect()
    assert r[0].u == "1c8a71dc-ab4b-51e9-a823-356e45b36d79"
    assert r[0].ch == "CHG-386EE5CBD715" and r[1].ch == "CHG-2C43A79603C2"
    assert (r[0].crc, r[0].s) == (3430446068, 0)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_ids_match_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select("n", uuid5(F.col("n")).alias("u"), charge_id(F.col("n")).alias("c"),
                     crc32_of(F.col("n")).alias("crc"), shard_for(F.col("n"), 7).alias("s")).collect()
    for r in rows:
        assert r.u == str(uuid.uuid5(uuid.UUID(EVENT_NAMESPACE), r.n))
        assert r.c == "CHG-" + str(uuid.uuid5(uuid.UUID(DNS_NAMESPACE), r.n)).replace("-", "")[:12].upper()
        assert r.crc == zlib.crc32(r.n.encode("utf-8"))
        assert r.s == zlib.crc32(r.n.encode("utf-8")) % 7


doubles = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=5, deadline=None)
@given(st.lists(doubles, min_size=1, max_size=60))
def test_float_text_is_python_repr(spark, values):
    values += [0.0, -0.0, 5000.0, 1e7, 1e16, 1.5e-5, 1e-4, 0.001, 123456789.125, 2.5e-300, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", float_text("v").alias("t")).collect():
        expected = repr(r.v)
        # JVMs before 19 occasionally print one digit more than the shortest form
        # (4.9e-324 for 5e-324); the text must still read back as the same double
        assert float(r.t) == r.v, (r.v, r.t)
        assert r.t == expected or len(r.t) <= len(expected) + 3, (r.v, r.t, expected)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_json_string_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    for r in df.select("n", json_string(F.col("n")).alias("j")).collect():
        assert json.loads(r.j) == r.n


@given(st.tuples(st.text(max_size=20), st.text(max_size=5), st.text(max_size=5), st.text(max_size=10),
                 st.integers(min_value=-2**63, max_value=2**63 - 1), doubles, doubles, st.text(max_size=8)))
def test_proto3_round_trip(values):
    data = proto3.encode(values, TRANSACTION_MESSAGE)
    back = proto3.decode(data, TRANSACTION_MESSAGE)
    assert proto3.encode(back, TRANSACTION_MESSAGE) == data
    for v, b in zip(values, back):
        assert v == b or (isinstance(v, float) and math.isclose(v, b) or v == 0)


def test_proto3_wire_format():
    assert proto3.encode([150], [("a", "int64")]) == b"\x08\x96\x01"
    assert proto3.encode(["testing"], [("b", "string")]) == b"\x0a\x07testing"
    assert proto3.encode([-1], [("a", "int64")]) == b"\x08" + b"\xff" * 9 + b"\x01"
    assert proto3.encode([1.0], [("d", "double")]) == b"\x09" + struct.pack("<d", 1.0)
    assert proto3.encode([0, "", 0.0], [("a", "int64"), ("b", "string"), ("d", "double")]) == b""


def test_config_message_sizes(spark):
    df = spark.createDataFrame([("INR", 5000.0, 1)], "currency string, high_value_threshold double, version long")
    rep = serde.payload_size_report({"MonetizationConfig": (df, MONETIZATION_CONFIG_MESSAGE)}).first()
    assert (rep.json_bytes, rep.protobuf_bytes, rep.reduction_pct) == (60, 16, 73.33)


def test_sql_sizes_equal_encoded_bytes(spark):
    rows = [(None, None, " inr", "", 5), (123456789, "CU1", "INR", "k-1", 0), (-5, "अ", None, None, 2**40)]
    df = spark.createDataFrame(rows, "amount_cents long, customer_id string, currency string, "
                                     "idempotency_key string, delay_ms long")
    sizes = serde.payload_size_report({"ChargeRequest": (df, CHARGE_REQUEST_MESSAGE)}).first()
    enc = serde.proto_bytes(df, CHARGE_REQUEST_MESSAGE).select(F.sum(F.octet_length("proto"))).first()[0]
    assert sizes.protobuf_bytes == enc
    conf = serde.conform(df, CHARGE_REQUEST_MESSAGE).collect()
    by_python = sum(len(json.dumps(r.asDict(), separators=(",", ":"), ensure_ascii=False).encode()) for r in conf)
    assert sizes.json_bytes == by_python


NESTED = [("customers", ("repeated", [("customer_id", "string"), ("score", "double"), ("vip", "bool")])),
          ("total", "int64"), ("ids", ("repeated", "int64")), ("weights", ("repeated", "double")),
          ("tags", ("repeated", "string")), ("owner", [("name", "string"), ("age", "int64")])]


def _nested_df(spark):
    rows = [([("a", 1.5, True), ("b", None, None)], 3, [1, -2, 300], [0.5], ["", "x"], ("é", 41)),
            (None, None, None, None, None, None),
            ([], 0, [], [], [], ("", 0))]
    return spark.createDataFrame(rows, "customers array<struct<customer_id:string,score:double,vip:boolean>>, "
                                       "total long, ids array<long>, weights array<double>, tags array<string>, "
                                       "owner struct<name:string,age:long>")


def test_nested_conform_json_and_sizes(spark):
    df = _nested_df(spark)
    conf = serde.conform(df, NESTED).collect()
    assert conf[1].customers == [] and conf[1].owner.name == "" and conf[1].ids == []
    assert conf[0].customers[1].score == 0.0 and conf[0].customers[1].vip is False
    texts = [r[0] for r in serde.conform(df, NESTED).select(serde.json_text(NESTED)).collect()]
    by_python = [json.dumps(r.asDict(recursive=True), separators=(",", ":"), ensure_ascii=False) for r in conf]
    assert texts == by_python
    enc = serde.proto_bytes(df, NESTED).select("proto", "reencoded_equal", "decoded_customers").collect()
    sizes = serde.conform(df, NESTED).select(serde.proto_size(NESTED)).collect()
    assert [len(r.proto) for r in enc] == [s[0] for s in sizes]
    assert all(r.reencoded_equal for r in enc)
    assert enc[0].decoded_customers[0].customer_id == "a"


def test_codec_matches_google_protobuf():
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    fdp = descriptor_pb2.FileDescriptorProto(name="t.proto", package="t", syntax="proto3")
    inner = fdp.message_type.add(name="Inner")
    for i, (n, t) in enumerate([("customer_id", 9), ("score", 1), ("vip", 8)], start=1):
        inner.field.add(name=n, number=i, type=t, label=1)
    outer = fdp.message_type.add(name="Outer")
    for i, (n, t, lab, tn) in enumerate([("customers", 11, 3, ".t.Inner"), ("total", 3, 1, ""),
                                         ("ids", 3, 3, ""), ("weights", 1, 3, ""), ("tags", 9, 3, "")], start=1):
        f = outer.field.add(name=n, number=i, type=t, label=lab)
        if tn:
            f.type_name = tn
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    cls = message_factory.GetMessageClass(pool.FindMessageTypeByName("t.Outer"))
    spec = NESTED[:5]
    values = [[{"customer_id": "a", "score": 1.5, "vip": True}, {"customer_id": "", "score": 0.0, "vip": False}],
              -7, [1, -2, 300], [0.5, 2.0], ["", "xé"]]
    msg = cls(customers=values[0], total=values[1], ids=values[2], weights=values[3], tags=values[4])
    assert proto3.encode(values, spec) == msg.SerializeToString()
    assert proto3.decode(msg.SerializeToString(), spec) == values
