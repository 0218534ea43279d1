"""Approximate profiles within their error bounds; clusters against union-find; matcher quality."""

import math
from collections import Counter
from datetime import date

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from recordflow import jobs
from recordflow.functions.text import strict_date, strip_spaces
from recordflow.operators import clusters
from recordflow.operators.quality import flag_rules
from recordflow.operators.transform import transform_postcodes
from recordflow.sources.tables import LandedTables

FOLDERS = ["sf0.01", "odd"]


def valid(spark, folder):
    return flag_rules(LandedTables(spark, data_dir(folder)).person_feed).where(~F.col("rejected"))


def within(estimate, exact, rel=0.05, exact_below=100):
    return estimate == exact if exact <= exact_below else abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_emails_by_country(spark, folder):
    t = LandedTables(spark, data_dir(folder))
    pc = transform_postcodes(t.postcode_lookup)
    store = t.person_store
    pairs = store.join(pc, store["address_postcode"] == pc["postcode"])
    exact = {r[0]: r[1] for r in pairs.groupBy("country").agg(F.count_distinct("email")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_distinct_emails_by_country(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_people_per_batch(spark, folder):
    v = valid(spark, folder)
    triple = F.to_json(F.array("givenName", "familyName", "dateOfBirth"))
    exact = {r[0]: r[1] for r in v.groupBy("batch_id").agg(F.count_distinct(triple)).collect()}
    got = {r[0]: r[1] for r in jobs.approx_distinct_people_per_batch(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_birth_date_quartiles(spark, folder):
    t = LandedTables(spark, data_dir(folder))
    people = valid(spark, folder).select("email", "givenName", "familyName", "sex", "dateOfBirth", "address").distinct()
    pc = transform_postcodes(t.postcode_lookup)
    pairs = people.select(strip_spaces(F.col("address.postcode")).alias("postcode"), strict_date(F.col("dateOfBirth")).alias("dob"))
    pairs = pairs.where("dob IS NOT NULL").join(pc, "postcode")
    groups = {}
    for r in pairs.select("country", "dob").collect():
        groups.setdefault(r.country, []).append(r.dob)
    got = {r.country: r for r in jobs.approx_birth_date_quartiles_by_country(spark, data_dir(folder)).collect()}
    assert set(got) == set(groups)
    for country, dobs in groups.items():
        dobs.sort()
        n = len(dobs)
        row = got[country]
        assert row.n_pairs == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = q * n
            ranks = [i + 1 for i, d in enumerate(dobs) if d == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_surnames(spark, folder):
    feed = LandedTables(spark, data_dir(folder)).person_feed.where("familyName IS NOT NULL")
    counts = Counter(r[0] for r in feed.select("familyName").collect())
    n = sum(counts.values())
    got = jobs.approx_top_surnames(spark, data_dir(folder)).collect()
    assert len(got) == min(20, len(counts))
    assert sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))
    assert all(abs(r.approx_rows - counts[r.familyName]) <= 0.001 * n for r in got)
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    listed = {r.familyName for r in got}
    assert all(name in listed for name, c in counts.items() if c > twentieth + 0.002 * n)


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        rec = (r.source_file, r.record_no)
        find(rec)
        keys = []
        if r.email is not None:
            keys.append(("e", r.email.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))))
        if None not in (r.givenName, r.familyName, r.dateOfBirth):
            keys.append(("t", r.givenName, r.familyName, r.dateOfBirth))
        for k in keys:
            if k in owner:
                parent[find(rec)] = find(owner[k])
            else:
                owner[k] = rec
    groups = {}
    for rec in parent:
        groups.setdefault(find(rec), []).append(rec)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda m: (m[0].encode(), m[1]))
        for m in members:
            out[m] = (smallest, len(members))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_person_clusters_match_union_find(spark, folder):
    rows = valid(spark, folder).select("source_file", "record_no", "email", "givenName", "familyName", "dateOfBirth").collect()
    want = union_find_clusters(rows)
    got = {
        (r.source_file, r.record_no): ((r.cluster_file, r.cluster_record_no), r.cluster_size)
        for r in jobs.person_clusters(spark, data_dir(folder)).collect()
    }
    assert got == want


def auc(scored):
    pos = [s for s, y in scored if y]
    neg = [s for s, y in scored if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_learned_match_quality(spark, folder):
    t = LandedTables(spark, data_dir(folder))
    scores = jobs.learn_person_match(spark, data_dir(folder))
    rows = scores.join(t.match_labels.select("pair_id", "same_person"), "pair_id").collect()
    assert len(rows) == t.match_labels.count()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.fold == ("test" if r.pair_id % 5 == 0 else "train") for r in rows)
    assert auc([(r.score, r.same_person) for r in rows if r.fold == "test"]) >= 0.95
