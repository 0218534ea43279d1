"""Physical plans: no Python evaluation, no Cartesian products, aggregation before the report joins."""

import contextlib
import io

import pytest
from conftest import data_dir

from recordflow import jobs
from recordflow.functions.pseudonyms import session_secret
from recordflow.operators import clusters
from recordflow.operators.merge import plan_upsert
from recordflow.operators.quality import flag_rules, valid_rows
from recordflow.operators.transform import pseudonymize_people
from recordflow.sources.tables import LandedTables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "feed_rule_failures",
        "feed_quality_metrics",
        "valid_feed_rows",
        "pseudonymize_people",
        "users_by_country",
        "users_by_authority",
        "feed_people_by_country",
        "users_with_postcode",
        "surname_overlap_count",
        "merge_preview",
        "parse_feed_files",
        "approx_distinct_emails_by_country",
        "approx_birth_date_quartiles_by_country",
    ],
)
def test_native_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in text]


def test_upsert_plan_is_native(spark):
    t = LandedTables(spark, data_dir("sf0.001"))
    source = pseudonymize_people(valid_rows(flag_rules(t.person_feed)), session_secret(spark))
    plan = plan_upsert(t.person_store, source)
    try:
        text = plan_text(plan.rows)
        assert not [f for f in FORBIDDEN if f in text]
    finally:
        plan.release()


def test_reports_aggregate_before_joining(spark):
    """Users are counted per postcode (partial + final aggregate) before the join,
    then per country (partial + final): four aggregates around one join."""
    text = plan_text(jobs.users_by_country(spark, data_dir("sf0.001")))
    assert text.count("HashAggregate") >= 4
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


def test_filters_reach_the_scan(spark):
    feed = LandedTables(spark, data_dir("sf0.001")).person_feed
    text = plan_text(feed.where("batch_id = '20260302_020000'").select("email"))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,20260302_020000)]" in text
    assert "ReadSchema: struct<batch_id:string,email:string>" in text


def shuffles(step) -> int:
    """Shuffles of a physical plan, without those behind cached tables."""
    below = step.children()
    return (step.nodeName() == "Exchange") + sum(shuffles(below.apply(i)) for i in range(below.size()))


@pytest.fixture()
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_upsert_shuffles_only_the_stored_rows_again(spark, no_broadcasts):
    """The source lies together by key once conflicts are known, so its changes need no further shuffle."""
    t = LandedTables(spark, data_dir("sf0.001"))
    source = pseudonymize_people(valid_rows(flag_rules(t.person_feed)), session_secret(spark)).persist()
    plan = plan_upsert(t.person_store, source)
    try:
        assert shuffles(plan.changes._jdf.queryExecution().executedPlan().initialPlan()) == 1
    finally:
        plan.release()
        source.unpersist()


def test_single_keys_are_dropped_in_two_shuffles(spark, no_broadcasts, monkeypatch):
    """Links are not made distinct before the keys that link nothing are gone."""
    written, put = [], clusters._RoundTables.put
    monkeypatch.setattr(clusters._RoundTables, "put", lambda tables, df: written.append(df) or put(tables, df))
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "b")], "node int, key string")
    assert sorted(map(tuple, clusters.connected_components(edges).collect())) == [(1, 1), (2, 1)]
    assert shuffles(written[0]._jdf.queryExecution().executedPlan().initialPlan()) == 2
