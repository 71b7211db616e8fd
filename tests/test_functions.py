"""JSON and timestamp parsing rules."""

from datetime import datetime

from pyspark.sql import functions as F

from brewlake.functions.json import canonical_json, field_text, with_json_array, with_json_object, with_json_value
from brewlake.functions.labels import stage_label
from brewlake.functions.time import parse_utc_timestamp


def test_json_object_is_exactly_one_object(spark):
    texts = [
        ('{"id": "a", "n": 5.25}', True),
        ('  {"id": "a"}  ', True),
        ('{"id": "a"} trailing', False),
        ('{"id": "a"}{"id": "b"}', False),
        ('{"id": "a"', False),
        ('[{"id": "a"}]', False),
        ('"text"', False),
        ("", False),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "raw string")
    got = with_json_object(df, "raw", "o").select("raw", F.col("o").isNotNull().alias("ok")).collect()
    assert {r.raw: r.ok for r in got} == dict(texts)


def test_fields_keep_text_and_case(spark):
    df = spark.createDataFrame([('{"id": 12345, "Name": "X", "name": "y", "lat": -24.2732534, "flag": true, "n": null}',)], "raw string")
    o = with_json_object(df, "raw", "o")
    r = o.select(*[field_text("o", f).alias(f) for f in ("id", "name", "Name", "lat", "flag", "n", "absent")]).first()
    assert (r.id, r.name, r.Name, r.lat, r.flag, r.n, r.absent) == ("12345", "y", "X", "-24.2732534", "true", None, None)


def test_array_elements_and_canonical_form(spark):
    df = spark.createDataFrame([('[{"b": 1, "a": {"d": null, "c": "é"}}, 2]',), ("[]",), ("[1,",), (None,)], "body string")
    arr = with_json_array(df, "body", "a").select(F.size("a").alias("n")).collect()
    assert [r.n for r in arr] == [2, 0, None, None]
    v = with_json_value(spark.createDataFrame([('{ "b" : 1 , "a" : {"d": null, "c": "\\u00e9"} }',)], "raw string"), "raw", "v")
    assert v.select(canonical_json("v")).first()[0] == '{"a":{"c":"é","d":null},"b":1}'


def test_numbers_keep_their_digits(spark):
    long_id = "1234567890" * 4
    texts = [
        (f'{{"id": {long_id}, "a": "1.50, \\" 2,", "b": [1e5, -0.0, {{"c": 1.50}}]}}',
         f'{{"a":"1.50, \\" 2,","b":[1e5,-0.0,{{"c":1.50}}],"id":{long_id}}}'),
        ("-5.0", "-5.0"), ("01", None), ("{1: 2}", None), ("[1 2]", None), ('{"a": 1.}', None), ("- 1", None),
    ]
    rows = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts)], "k int, raw string")
    got = with_json_value(rows, "raw", "v").orderBy("k").select(canonical_json("v"), field_text("v", "id"), field_text("v", "b")).collect()
    assert [r[0] for r in got] == [want for _, want in texts]
    assert got[0][1:] == (long_id, '[1e5,-0.0,{"c":1.50}]')


def test_array_elements_of_every_kind(spark):
    rows = spark.createDataFrame([('[1.0, null, "1.0", {"a": 1, "a": 2.50}, [3]]',), ("[1]] x",), ("[1],[2]",), ("[01]",)], "body string")
    got = with_json_array(rows, "body", "a").select(F.transform("a", canonical_json)).collect()
    assert [r[0] for r in got] == [["1.0", "null", '"1.0"', '{"a":2.50}', "[3]"], None, None, None]


def test_timestamp_rule(spark):
    cases = [
        ("2024-03-01T00:01:47.206314+00:00", datetime(2024, 3, 1, 0, 1, 47, 206314)),
        ("2024-03-01T00:01:47Z", datetime(2024, 3, 1, 0, 1, 47)),
        ("2024-03-01 02:00:00", datetime(2024, 3, 1, 2, 0)),
        ("2024-03-01T02:00:00.5+02:00", datetime(2024, 3, 1, 0, 0, 0, 500000)),
        ("2024-03-01T02:00:00-01:30", datetime(2024, 3, 1, 3, 30)),
        ("2024-03-01", None),
        ("2024-02-30T00:00:00Z", None),
        ("yesterday", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_utc_timestamp("t")).collect()]
    assert got == [w for _, w in cases]


def test_stage_label(spark):
    df = spark.createDataFrame([("local_pyspark_p00_000",), ("eu-api",), ("",), ("n/a",)], "s string")
    got = [r[0] for r in df.select(stage_label("s")).collect()]
    assert got == ["Local PySpark P00 000", "Eu-api", "Pipeline", "Pipeline"]
