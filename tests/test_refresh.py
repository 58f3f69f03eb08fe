"""The periodic refresh and the ranking metrics against brute force over all pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from factorkit.operators.outcomes import REQUEST_OUTCOMES_SQL, next_ratings
from factorkit.operators.sgd import fold
from factorkit.operators.similar import SIMILAR_ITEMS_SQL
from factorkit.operators.upsert import merge, published, ratings_candidates
from factorkit.plans import experiments as ex
from factorkit.plans import jobs
from factorkit.sources import versions

D = "sf0.001"


def dot(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += x * y
    return total


def vectors(fitted):
    sides = defaultdict(dict)
    for r in fitted.collect():
        sides[r.side][r.id] = r.factors
    return sides["user"], sides["item"]


def test_refresh_recommends_only_what_is_not_rated(spark, tmp_path):
    got = {r.user_id: r.recommendations for r in jobs.refresh_recommendations(spark, data_dir(D), str(tmp_path)).collect()}
    merged = jobs.upsert_rating_updates(spark, data_dir(D))
    users, items = vectors(fold(merged, jobs.FROZEN))
    rated = defaultdict(set)
    for r in merged.collect():
        rated[r.user_id].add(r.item_id)
    assert set(got) == set(rated)
    for user, lists in got.items():
        left = sorted(((-dot(users[user], v), i) for i, v in items.items() if i not in rated[user]))[:10]
        assert [x.rating for x in lists] == pytest.approx([-s for s, _ in left], abs=1e-9)
        assert not {x.item_id for x in lists} & rated[user] and len(lists) == len(left)
    again = jobs.refresh_recommendations(spark, data_dir(D), str(tmp_path))  # a new version in place of the first
    assert again.count() == len(got)


def test_ranking_metrics_equal_brute_force(spark):
    lab = ex.labelled(jobs._usable(spark, data_dir(D)))
    train, test = ex.train_of(lab).collect(), ex.test_of(lab).collect()
    users, items = vectors(fold(ex.train_of(lab), jobs.FROZEN))
    sold, rated, liked = Counter(r.item_id for r in train), defaultdict(set), defaultdict(set)
    for r in train:
        rated[r.user_id].add(r.item_id)
    for r in test:
        if r.rating >= 4 and r.item_id in sold and r.user_id in rated:
            liked[r.user_id].add(r.item_id)
    got = {r.model: r for r in jobs.sgd_ranking_metrics(spark, data_dir(D)).collect()}
    for model, score in (("sgd", lambda u, i: dot(users[u], items[i])), ("popular", lambda u, i: sold[i])):
        precision, recall, places = [], [], []
        for u, wanted in liked.items():
            order = sorted((i for i in items if i not in rated[u]), key=lambda i: (-score(u, i), i))
            at = [order.index(i) + 1 for i in wanted]
            hits = sum(p <= 10 for p in at)
            precision.append(hits / 10), recall.append(hits / len(wanted)), places.extend(at)
        r = got[model]
        assert r.n_users == len(liked)
        assert r.precision == pytest.approx(sum(precision) / len(liked), abs=1e-9)
        assert r.recall == pytest.approx(sum(recall) / len(liked), abs=1e-9)
        assert r.mean_position == pytest.approx(sum(places) / len(places), abs=1e-6)


def test_refit_equals_a_full_fit(spark, tmp_path):
    d = data_dir(D)
    got = {(r.side, r.id): r for r in jobs.sgd_refit_changed(spark, d, str(tmp_path)).collect()}
    before = jobs._usable(spark, d)
    before = published(merge(ratings_candidates(before))).collect()
    merged = jobs.upsert_rating_updates(spark, d)
    own = [defaultdict(set), defaultdict(set)]
    for held, rows in zip(own, (before, merged.collect()), strict=True):
        for r in rows:
            for key in (("user", r.user_id), ("item", r.item_id)):
                held[key].add(tuple(r))
    old, new = own
    want = {k: "new" if k not in old else "removed" if k not in new else "changed" for k in {*old, *new} if old.get(k) != new.get(k)}
    assert {k: r.change for k, r in got.items()} == want and set(want.values()) > {"changed"}
    full = {(r.side, r.id): r.factors for r in fold(merged, jobs.FROZEN).collect()}
    table = {(r.side, r.id): r.factors for r in versions.read_version(spark, f"{tmp_path}/factors").collect()}
    assert table.keys() == full.keys()
    assert all(table[k] == pytest.approx(full[k], abs=1e-9) for k in full)
    assert all((r.factors is None) if r.change == "removed" else r.factors == table[k] for k, r in got.items())


@pytest.mark.parametrize("scale", [D, "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.similar_items, SIMILAR_ITEMS_SQL), (jobs.request_outcomes, REQUEST_OUTCOMES_SQL)])
def test_jobs_match_reference_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_outcomes_at_the_same_moment(spark):
    # Made-up requests and ratings around one moment, to the microsecond.
    at = [datetime(2026, 1, 1, 0, 0, 5, us, tzinfo=timezone.utc) for us in (0, 1)]
    second = int(at[0].timestamp())
    requests = spark.createDataFrame([(1, 1, 1, at[0]), (2, 1, 1, at[1]), (3, None, 1, at[0]), (4, 2, 1, at[0])], "request_id long, user_id long, item_id long, requested_at timestamp")
    usable = spark.createDataFrame([(1, 1, 5.0, second), (1, 1, 2.0, second + 9)], "user_id long, item_id long, rating double, ts long")
    updates = spark.createDataFrame([(7, 1, 1, 1.0, second), (8, 1, 1, 3.0, second), (9, 1, 1, None, second + 1)], "update_id long, user_id long, item_id long, rating double, ts long")
    got = {r.request_id: (r.rating, r.rated_at) for r in next_ratings(requests, usable, updates).collect()}
    assert got == {1: (3.0, second), 2: (2.0, second + 9), 3: (None, None), 4: (None, None)}


def test_backtest_fits_on_earlier_years_only(spark):
    ratings = jobs._usable(spark, data_dir(D))
    got = ex.sgd_backtest(ratings, range(2017, 2021)).collect()
    assert [r.year for r in got] == [2017, 2018, 2019, 2020]
    assert got[0][1:] == (None, None, 0, 0) and got[1].scored_rows == 0 < got[1].test_rows
    start = ex.year_start(2020)
    users, items = vectors(fold(ratings.where(F.col("ts") < start), jobs.FROZEN))
    rows = ratings.where((F.col("ts") >= start) & (F.col("ts") < ex.year_start(2021))).collect()
    errors = [(r.rating - dot(users[r.user_id], items[r.item_id])) ** 2 for r in rows if r.user_id in users and r.item_id in items]
    assert (got[3].test_rows, got[3].scored_rows) == (len(rows), len(errors))
    assert got[3].rmse == pytest.approx((sum(errors) / len(errors)) ** 0.5, abs=1e-9)
