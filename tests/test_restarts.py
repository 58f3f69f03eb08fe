"""Jobs that write tables: a second call with the same folder resumes or replaces, and never repeats."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from factorkit.operators import histories, sgd
from factorkit.plans import jobs
from factorkit.sources import versions


@pytest.mark.parametrize("job", [
    jobs.ingest_rating_lines,
    jobs.upsert_rating_updates,
    jobs.stream_ingest_rating_lines,
    jobs.stream_score_requests,
    jobs.stream_upsert_rating_updates,
    jobs.stream_model_error_by_day,
])
def test_second_call_with_the_same_folder_changes_nothing(spark, tmp_path, job):
    out = str(tmp_path / "out")
    first = sorted(map(str, job(spark, data_dir("sf0.001"), out).collect()))
    assert first
    assert sorted(map(str, job(spark, data_dir("sf0.001"), out).collect())) == first


def test_upsert_publishes_a_new_version(spark, tmp_path):
    for expected in (1, 2):
        jobs.upsert_rating_updates(spark, data_dir("sf0.001"), str(tmp_path))
        assert versions.latest_version(spark, str(tmp_path)) == expected


def _vectors(fitted):
    return {(r.side, r.id): r.factors for r in fitted.collect()}


def test_fits_do_not_depend_on_the_broadcast_budget(spark, monkeypatch, tmp_path):
    train = jobs._train(spark, data_dir("sf0.001"))
    fits = [lambda name: sgd.fold(train, jobs.FROZEN), lambda name: sgd.fold_alternating(train, jobs.FROZEN, str(tmp_path / name), rounds=2)]
    want = [_vectors(fit("broadcast")) for fit in fits]
    monkeypatch.setattr(sgd, "VECTOR_BROADCAST_BYTES", 0)
    for fit, expected in zip(fits, want, strict=True):
        got = _vectors(fit("joined"))
        assert got.keys() == expected.keys()
        assert all(got[k] == pytest.approx(expected[k], abs=1e-9) for k in got)


@pytest.mark.parametrize("events", [sgd.EVENTS_PER_PARTITION, 50])
def test_histories_count_on_across_partitions(spark, monkeypatch, events):
    monkeypatch.setattr(sgd, "EVENTS_PER_PARTITION", events)
    assert_same(jobs.rating_histories(spark, data_dir("sf0.001")), histories.RATING_HISTORIES_SQL, data_dir("sf0.001"))


def test_new_users_are_fitted_against_stored_items(spark):
    tables = data_dir("sf0.001")
    users, items = jobs._valid_stored(spark, tables)
    stored, vectors = ({r[0]: r.factors for r in t.collect()} for t in (users, items))
    rated: dict[int, list] = {}
    for r in jobs._usable(spark, tables).where(F.col("user_id").isNotNull()).collect():
        if r.item_id in vectors and r.user_id not in stored:
            rated.setdefault(r.user_id, []).append((r.ts, r.item_id, r.rating))
    starts = {r.user_id: r.factors for r in jobs.fac.init_factors(spark.createDataFrame([(u,) for u in rated], "user_id long"), "user_id", "user").collect()}
    got = {r.user_id: r for r in jobs.fold_in_new_users(spark, tables).collect()}
    assert got.keys() == stored.keys() | rated.keys()
    assert all(got[u].factors == stored[u] and not got[u].is_new for u in stored)
    for user in sorted(rated)[:40]:
        x = starts[user]
        for _ in range(31):
            for _, item, rating in sorted(rated[user]):
                v = vectors[item]
                e = rating - sum(a * b for a, b in zip(x, v))
                x = [a + 0.01 * (e * b - 0.1 * a) for a, b in zip(x, v)]
        assert got[user].is_new and got[user].factors == pytest.approx(x, abs=1e-9)


def test_model_error_by_day(spark):
    tables = data_dir("sf0.001")
    users, items = ({r[0]: r.factors for r in t.collect()} for t in jobs._valid_stored(spark, tables))
    days: dict[int, list] = {}
    seen = {r.update_id: r for r in spark.read.parquet(f"{tables}/rating_updates.parquet").collect()}
    for r in seen.values():
        if r.rating is not None and math.isfinite(r.rating):
            p = sum(a * b for a, b in zip(users.get(r.user_id, []), items.get(r.item_id, [])))
            days.setdefault(r.ts // 86400, []).append((r.rating - p) ** 2 if p else None)
    got = {r.day: r for r in jobs.stream_model_error_by_day(spark, tables).collect()}
    assert got.keys() == days.keys()
    for day, errors in days.items():
        scored = [e for e in errors if e is not None]
        assert (got[day].n_changes, got[day].scored_rows) == (len(errors), len(scored))
        assert got[day].rmse == (pytest.approx(math.sqrt(sum(scored) / len(scored))) if scored else None)
