"""Decoding, classification and line encoding of single messages."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import envelope as env
from ledgerline.functions.days import event_day
from ledgerline.operators import archive as arc
from ledgerline.operators.routing import RouteRules
from ledgerline.plans import common
from tests.feed_builders import ABSENT, feed_of, message


@pytest.fixture(scope="module")
def rules(spark, small_tables):
    return RouteRules.from_dataframe(common.rules_df(spark, small_tables))


def lines_of(spark, rules, value, **kw):
    df = arc.archive_lines(feed_of(spark, [value]), rules, **kw)
    return [(r.route, r.partition_date, r.line) for r in df.collect()]


def status_of(spark, value):
    r = arc.decoded_records(feed_of(spark, [value])).collect()[0]
    return r.status, r.reason


def test_base_message(spark, rules):
    assert lines_of(spark, rules, message()) == [
        ("db_enterprise_othert_cases_external_update", "20201231", "1609459199999|INSERT|t_cases|1|x")]


def test_day_in_another_zone(spark):
    df = spark.createDataFrame([(1609459199999,), (-1,), (None,), (253402300800000,)], "ms bigint")
    got = [tuple(r) for r in df.select(event_day(F.col("ms"), "UTC"), event_day(F.col("ms"), "Asia/Shanghai")).collect()]
    assert got == [("20201231", "20210101"), ("19691231", "19700101"), ("111", "111"), ("111", "111")]


def test_day_far_outside_the_calendar(spark, rules):
    for millis in (100000000000000655, -(2 ** 63), 2 ** 63 - 1):
        df = spark.createDataFrame([(millis,)], "ms bigint")
        assert df.select(event_day(F.col("ms")), event_day(F.col("ms"), "Asia/Shanghai")).first()[:] == ("111", "111")
        assert lines_of(spark, rules, message(es=millis))[0][1] == "111"
        assert lines_of(spark, rules, message(es=millis), zone="Asia/Shanghai")[0][1] == "111"


def test_day_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1609459199999,)], "ms bigint")
        assert df.select(event_day(F.col("ms"))).first()[0] == "20201231"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("flag", ['"false"'])
def test_text_false_is_kept(spark, rules, flag):
    value = message().replace('"isDdl":false', f'"isDdl":{flag}')
    assert lines_of(spark, rules, value)[0][2] == "1609459199999|INSERT|t_cases|1|x"


@pytest.mark.parametrize("flag", [True, "False", 0, None])
def test_other_flags_are_ddl(spark, rules, flag):
    assert status_of(spark, message(isDdl=flag)) == ("ddl", None)
    assert status_of(spark, message(isDdl=flag, data=None)) == ("ddl", None)


@pytest.mark.parametrize("data,tail", [
    ([{"z": "1"}, {"z": "2"}], ["|1", "|2"]),
    ([{"z": None, "a": ""}], ["|null|"]),
    ([{"z": "a\tb\r\nc"}], ["|abc"]),
    ([{"z": "a|b"}], ["|a|b"]),
    ([{"z": {"y": 1, "b": [1, 2]}}], ['|{"y":1,"b":[1,2]}']),
    ([{"z": "专利"}], ["|专利"]),
])
def test_image_values(spark, rules, data, tail):
    got = sorted(line for _, _, line in lines_of(spark, rules, message(data=data)))
    assert got == sorted("1609459199999|INSERT|t_cases" + t for t in tail)


def test_empty_image(spark, rules):
    assert lines_of(spark, rules, message(data=[{}]))[0][2] == "1609459199999|INSERT|t_cases"


def test_missing_event_time(spark, rules):
    assert lines_of(spark, rules, message(es=ABSENT))[0][1:] == ("111", "null|INSERT|t_cases|1|x")


def test_missing_table(spark, rules):
    assert lines_of(spark, rules, message(table=ABSENT))[0] == ("unknow", "20201231", "1609459199999|INSERT|null|1|x")


def test_delete_flag(spark, rules):
    got = lines_of(spark, rules, message(type="DELETE"), delete_flag=True)
    assert got[0][2] == "1609459199999|1|t_cases|1|x"
    assert lines_of(spark, rules, message(type="UPDATE"), delete_flag=True)[0][2] == "1609459199999|0|t_cases|1|x"


def test_strip_braces(spark, rules):
    got = lines_of(spark, rules, message(data=[{"z": {"y": 1}}]), braces=True)
    assert got[0][2] == '1609459199999|INSERT|t_cases|"y":1'


@pytest.mark.parametrize("value,reason", [
    (message(data=None), "bad_data"),
    (message(data=[]), "bad_data"),
    (message(data=[None]), "bad_data"),
    (message(data=[1]), "bad_data"),
    (message(data="abc"), "bad_data"),
    (message(isDdl=ABSENT), "no_isddl"),
    (message(es="abc"), "bad_es"),
    (message(es=" 12"), "bad_es"),
    (message(es=1.5), "bad_es"),
    ("not json at all", "not_json"),
    ('{"isDdl":false,"data":[{"a":"1"}]', "not_json"),
    ("[1,2]", "not_json"),
    ("", "not_json"),
    (None, "not_json"),
])
def test_rejects(spark, value, reason):
    assert status_of(spark, value) == ("rejected", reason)


def test_quoted_and_negative_event_times(spark, rules):
    assert lines_of(spark, rules, message(es="1609459199999"))[0][1] == "20201231"
    assert lines_of(spark, rules, message(es=-1))[0][1:] == ("19691231", "-1|INSERT|t_cases|1|x")


def test_key_order_is_message_order(spark, rules):
    value = '{"data":[{"b":"2","a":"1","c":"3"}],"es":1,"isDdl":false,"table":"t","type":"I"}'
    assert lines_of(spark, rules, value)[0][2] == "1|I|t|2|1|3"


def test_one_parse_per_record(spark, rules):
    lines = arc.archive_lines(feed_of(spark, [message()]), rules)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(r,ArrayType(StructType(StructField(isDdl") == 1


def test_archive_transformation_has_no_shuffle_or_python(spark, rules, small_tables):
    lines = arc.archive_lines(common.feed(spark, small_tables), rules)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_archive_and_quarantine_share_one_parse(spark, rules):
    out = arc.archive_output(feed_of(spark, [message(), "not json"]), rules)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(r,ArrayType(StructType(StructField(isDdl") == 1
    rows = {r.route: r.line for r in out.collect()}
    assert rows[arc.QUARANTINE_ROUTE].startswith('{"kafka_partition":0,"msg_offset":1,"value":"not json"')


# Texts made up for the test: each is close to a valid message but is not one JSON object.
@pytest.mark.parametrize("tail", [' xyz', '{"isDdl":false}', ',{"isDdl":false}', "]"])
def test_text_after_the_message_is_rejected(spark, tail):
    got = arc.rejected_records(feed_of(spark, [message() + tail])).collect()
    assert [r["reason"] for r in got] == ["not_json"]


@pytest.mark.parametrize("value", ["{'isDdl':false,'data':[{'id':'1'}]}", '{"isDdl":false,"es":NaN,"data":[{"id":"1"}]}', "[]", "5", ""])
def test_nonstandard_json_is_rejected(spark, value):
    assert [r["reason"] for r in arc.rejected_records(feed_of(spark, [value])).collect()] == ["not_json"]


def test_header_fields_that_are_not_strings_are_null(spark):
    values = [message(table=5), message(table="5"), message(data="[1,2]"), message(data=[1, 2]), message(data=None)]
    got = env.decode_envelopes(feed_of(spark, values)).orderBy("msg_offset").collect()
    assert [r["table_name"] for r in got] == [None, "5", "t_cases", "t_cases", "t_cases"]
    assert [r["data_len"] for r in got] == [1, 1, None, 2, None]
    assert all(r["env_ok"] for r in got)


def test_numbers_keep_their_text(spark):
    sent = ["1.50", "1e3", "-2.0E+2", "12345678901234567890.123456789", "7", '"1.50"', "false"]
    values = ['{"data":[{"es":1.5}],"es":%s,"isDdl":%s}' % (v, v) for v in sent]
    rows = env.decode_envelopes(feed_of(spark, values)).orderBy("msg_offset").collect()
    assert [(r.es, r.is_ddl) for r in rows] == [(v.strip('"'),) * 2 for v in sent]


def test_ordinary_records_are_parsed_once(spark, rules):
    # Spark evaluates what conditions joined by AND or OR share for every row, so the second parse must stand behind a WHEN of its own.
    plan = arc.archive_output(feed_of(spark, [message()]), rules)._jdf.queryExecution().optimizedPlan().toString()
    assert "SchemaOfVariant" in plan and not re.search(r"(?:AND|OR) (?:NOT )?\(*static_invoke\(SchemaOfVariant", plan)
    assert "translate(" not in plan


def test_header_texts_that_look_like_other_json_are_kept(spark):
    # Table names made up for the test, each sent as a string and, where it is JSON, as such.
    names = ["5", "-1.5", "true", "false", "{}", "[1]", '"q"', "t", " 5", ""]
    got = env.decode_envelopes(feed_of(spark, [message(table=n) for n in names])).orderBy("msg_offset").collect()
    assert [r.table_name for r in got] == names
    sent = ['{"data":[{"type":1}],"es":1,"isDdl":false,"type":"I","table":%s}' % v for v in ("5", "-1.5", "true", "{}", "[1]", "1e999", "null")]
    got = env.decode_envelopes(feed_of(spark, sent)).collect()
    assert [(r.type, r.table_name) for r in got] == [("I", None)] * len(sent)
