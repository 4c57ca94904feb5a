"""The compiled router gives the same rule as testing the patterns in order."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerline.operators.routing import RouteRules
from ledgerline.plans import common


def brute_force(rules, name):
    if name is None:
        return None
    for rule_no, pattern, _ in rules:
        if re.fullmatch(pattern, name, flags=re.ASCII):
            return rule_no
    return None


def route_names(spark, rules, names):
    df = spark.createDataFrame([(n,) for n in names], "table_name string")
    return {r.table_name: r.rule_no for r in df.select("table_name", rules.rule_no(F.col("table_name")).alias("rule_no")).collect()}


def test_named_cases(spark, small_tables):
    rules = RouteRules.from_dataframe(common.rules_df(spark, small_tables))
    cases = {
        "t_enterprise_7": "db_enterpriset_enterprise_external_update",
        "t_enterprise_investment_7": "db_sub_enterprisest_enterprise_investment_external_update",
        "t_bidding_info_12": "db_biddingt_bidding_info_update",
        "t_executions": "db_enterprise_othert_executions_external_update",
        "t_enterprise": "unknow", "t_enterprise_1_2": "unknow", "t_cases_1": "unknow", "T_CASES": "unknow",
    }
    df = spark.createDataFrame([(n,) for n in cases], "table_name string")
    got = {r[0]: r[1] for r in df.select("table_name", rules.route(F.col("table_name"))).collect()}
    assert got == cases


def test_every_name_in_the_feed_and_look_alikes(spark, tables, small_tables):
    rules = RouteRules.from_dataframe(common.rules_df(spark, small_tables))
    feed_names = [r[0] for r in spark.read.parquet(f"{tables}/change_messages.parquet")
                  .select(F.get_json_object("value", "$.table")).distinct().collect() if r[0] is not None]
    look_alikes = ["t_enterprise_７", "t_enterprise_7\n", " t_cases", "t_cases ", "t_cases\n",
                   "t_new_jobs_", "t_new_jobs_0x", "t_ccc_self_declaration", "t_ccc", "t_cc", "123", "",
                   "t_patents_relations_new_3", "t_patents_new_3", "t_abnormal_3", "t_abnormal_enterprises"]
    names = sorted(set(feed_names + look_alikes))
    got = route_names(spark, rules, names)
    assert got == {n: brute_force(rules.rules, n) for n in names}


def test_general_patterns_and_second_rule_set(spark):
    rules = RouteRules.from_rows([(1, r"t_biddingsall_cache_\d+", "bids"), (2, r"stu_\d+", "students"),
                                  (3, r"t_(a|b)_x", "ab"), (4, r"t_a_x", "shadowed")])
    names = ["stu_3", "stu_", "t_biddingsall_cache_12", "t_a_x", "t_b_x", "t_c_x", "STU_3"]
    got = route_names(spark, rules, names)
    assert got == {n: brute_force(rules.rules, n) for n in names}
    assert got["stu_3"] == 2 and got["t_a_x"] == 3
