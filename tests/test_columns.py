"""Column functions: hashes, big-endian integers, UTF-8 and report lines."""

from pyspark.sql import functions as F

from whorl.functions.columns import hash32, int_be_decode, int_be_encode, report_line, strip_control, utf8_text


def test_hash32_matches_known_value(spark):
    assert spark.range(1).select(hash32(F.lit("42:probe:f00001"))).first()[0] == 2171979022


def test_int_be_round_trip(spark):
    values = [0, 1, 499, -2, -2147483648, 2147483647]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    rows = df.select("v", F.hex(int_be_encode("v")).alias("h"), int_be_decode(int_be_encode("v")).alias("back")).collect()
    assert {r.v: r.h for r in rows}[499] == "000001F3"
    assert {r.v: r.h for r in rows}[-2] == "FFFFFFFE"
    assert all(r.v == r.back for r in rows)


def test_int_be_rejects_other_widths(spark):
    df = spark.createDataFrame([(bytes.fromhex("0001F3"),), (bytes.fromhex("00000001F3"),), (b"",)], "b binary")
    assert [r[0] for r in df.select(int_be_decode("b")).collect()] == [None, None, None]


def test_utf8_text_nulls_invalid_bytes(spark):
    df = spark.createDataFrame([(b"ok",), (b"\xff\xfe",), ("Zoë".encode(),)], "b binary")
    assert [r[0] for r in df.select(utf8_text("b")).collect()] == ["ok", None, "Zoë"]


def test_strip_control_and_report_line(spark):
    df = spark.createDataFrame([("\x00 a b\r\n", None, -3)], "s string, n string, v int")
    r = df.select(strip_control("s"), report_line("s", "n", "v")).first()
    assert r[0] == "a b"
    assert r[1].endswith(" -> null: -3")
