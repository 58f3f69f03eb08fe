"""Streaming jobs: any arrival split and a restart midway give the batch result."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from compare import assert_same, spark_rows
from conftest import data_dir
from factorkit.operators import fold_kernel, upsert
from factorkit.operators.factors import init_factors
from factorkit.operators.scoring import predict
from factorkit.plans import jobs
from factorkit.sources import versions
from factorkit.streaming import jobs as sj

T0 = dt.datetime(2026, 1, 1)


def land(df, folder, n_files):
    """Write ``df`` as ``n_files`` Parquet files, one folder per arrival, and return the folders."""
    parts = df.randomSplit([1.0] * n_files, seed=7)
    out = []
    for i, p in enumerate(parts):
        path = f"{folder}/arrival={i:03d}"
        p.coalesce(1).write.parquet(path)
        out.append(path)
    return out


def copy_into(spark, src_paths, dest):
    for p in src_paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(dest)


@pytest.fixture(scope="module")
def updates(spark):
    # Made-up change messages: late arrivals, a message stored twice, a re-sent
    # change under a new id, withdrawals, a NaN rating, and ties on ts.
    rows = [
        (1, 10, 100, 4.0, 50, T0),
        (2, 10, 100, None, 60, T0),
        (3, 10, 100, 3.0, 55, T0 + dt.timedelta(days=20)),
        (4, 11, 100, 2.0, 70, T0),
        (4, 11, 100, 2.0, 70, T0),
        (5, 11, 100, 2.5, 70, T0 + dt.timedelta(minutes=3)),
        (6, 12, 100, float("nan"), 90, T0),
        (7, 12, 101, 5.0, 10, T0),
        (8, 13, 100, 1.0, 5, T0),
        (9, 13, 100, 4.5, 5, T0 + dt.timedelta(hours=5)),
    ]
    return spark.createDataFrame(rows, "update_id long, user_id long, item_id long, rating double, ts long, arrived_at timestamp")


@pytest.fixture(scope="module")
def base(spark):
    rows = [(10, 100, 5.0, 40), (10, 100, 5.0, 40), (11, 100, 3.0, 70), (12, 101, 1.0, 20), (14, 100, 2.0, 1), (12, 100, 4.0, 95)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")


def test_upsert_rules(base, updates):
    got = {(r.user_id, r.item_id): (r.rating, r.ts) for r in upsert.published(upsert.upsert(base, updates)).collect()}
    assert (10, 100) not in got  # withdrawn at ts 60, the later-arriving ts 55 change loses
    assert got[(11, 100)] == (2.5, 70)  # update beats the ratings row at equal ts; larger update_id wins
    assert got[(12, 100)] == (4.0, 95)  # NaN update ignored
    assert got[(12, 101)] == (1.0, 20)  # older update loses to a newer ratings row
    assert got[(13, 100)] == (4.5, 5)  # equal ts: larger update_id
    assert got[(14, 100)] == (2.0, 1)


def test_upsert_is_idempotent(base, updates):
    once = upsert.upsert(base, updates)
    twice = upsert.apply_to_state(once, updates)
    assert sorted(upsert.published(once).collect()) == sorted(upsert.published(twice).collect())


def test_stream_upsert_survives_restart(spark, base, updates, tmp_path):
    want = sorted(upsert.published(upsert.upsert(base, updates)).collect())
    landed = land(updates, str(tmp_path / "landed"), 4)
    src, state, ck = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ck")
    sj.start_upsert_state(base, state)
    # before any message: the base table
    assert sorted(sj.current_ratings(spark, state).collect()) == sorted(upsert.published(upsert.merge(upsert.ratings_candidates(base))).collect())
    copy_into(spark, landed[:2], src)
    stream = sj.file_stream(spark, src, updates.schema, max_files=1)
    sj.run_available(sj.stream_upsert_rating_updates(stream, state, ck))
    copy_into(spark, landed[2:], src)
    stream = sj.file_stream(spark, src, updates.schema, max_files=1)
    sj.run_available(sj.stream_upsert_rating_updates(stream, state, ck))
    assert sorted(sj.current_ratings(spark, state).collect()) == want


def test_log_is_merged_while_readers_go_on(spark, base, updates, tmp_path, monkeypatch):
    monkeypatch.setattr(sj, "COMPACT_EVERY", 2)
    want = sorted(upsert.published(upsert.upsert(base, updates)).collect())
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    sj.start_upsert_state(base, state)
    copy_into(spark, land(updates, str(tmp_path / "landed"), 5), src)
    sj.run_available(sj.stream_upsert_rating_updates(sj.file_stream(spark, src, updates.schema, max_files=1), state, str(tmp_path / "ck")))
    batches = versions.committed_versions(spark, f"{state}/changes", "batch")
    assert versions.committed_versions(spark, f"{state}/base") == [0, *(b + 1 for b in batches if b % 2)]
    current = sj.current_ratings(spark, state)
    assert sum("/changes/" in f for f in current.inputFiles()) <= len(batches) % 2 * 8
    assert sorted(current.collect()) == want
    # A folder that was not written to its end does not count, and merging twice changes nothing.
    upsert.update_candidates(updates).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{state}/changes/batch=99")
    for _ in range(2):
        versions.compact(spark, f"{state}/base", f"{state}/changes", upsert.merge)
        assert sorted(sj.current_ratings(spark, state).collect()) == want


@pytest.mark.parametrize("compact_every", [20, 2])
def test_user_vectors_follow_the_changes(spark, tmp_path, monkeypatch, compact_every):
    monkeypatch.setattr(sj, "COMPACT_EVERY", compact_every)
    d = data_dir("sf0.001")
    updates = spark.read.parquet(f"{d}/rating_updates.parquet")
    _, items = jobs._valid_stored(spark, d)
    # Made-up messages: a user without other ratings whose only rating is withdrawn later.
    extra = [(10**15 + i, 999_999, items.first().item_id, r, 10 + i, T0) for i, r in enumerate((4.0, None))]
    updates = updates.unionByName(spark.createDataFrame(extra, updates.schema))
    src, root, ck = str(tmp_path / "src"), str(tmp_path / "root"), str(tmp_path / "ck")
    sj.start_upsert_state(jobs._usable(spark, d), root)
    landed = land(updates, str(tmp_path / "landed"), 3)
    for some in (landed[:1], landed[1:]):  # stopped and started again in between
        copy_into(spark, some, src)
        sj.run_available(sj.stream_user_vectors(sj.file_stream(spark, src, updates.schema, max_files=1), items, root, ck))
    got = {r.user_id: r for r in sj.current_user_vectors(spark, root).collect()}

    vec = {r.item_id: r.factors for r in items.collect()}
    history = defaultdict(list)
    for r in upsert.published(upsert.upsert(jobs._usable(spark, d), updates)).collect():
        if r.item_id in vec:
            history[r.user_id].append((r.ts, r.item_id, r.rating))
    named = {r.user_id for r in upsert.update_candidates(updates).collect()} & history.keys()
    assert got.keys() == named and 999_999 not in named
    starts = spark.createDataFrame([(u,) for u in named], "user_id long")
    starts = {r.user_id: r.factors for r in init_factors(starts, "user_id", "user", 42, 15).collect()}
    for user in sorted(named)[:40]:
        rows = sorted(history[user])
        want = fold_kernel.direct_fold(starts[user], [vec[i] for _, i, _ in rows], [x for *_, x in rows], 0.1, 0.01, 31)
        assert got[user].n_ratings == len(rows) and got[user].factors == pytest.approx(list(want), abs=1e-9)


def test_stream_scoring_survives_restart(spark, tmp_path):
    d = data_dir("odd")
    users, items = jobs._valid_stored(spark, d)
    req = spark.read.parquet(f"{d}/score_requests.parquet")
    want = spark_rows(predict(req.select("request_id", "user_id", "item_id", "requested_at"), users, items, 15))
    landed = land(req, str(tmp_path / "landed"), 3)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    copy_into(spark, landed[:2], src)
    sj.run_available(sj.stream_score_requests(sj.file_stream(spark, src, req.schema, max_files=1), users, items, out, ck))
    copy_into(spark, landed[2:], src)
    sj.run_available(sj.stream_score_requests(sj.file_stream(spark, src, req.schema, max_files=1), users, items, out, ck))
    assert spark_rows(spark.read.parquet(out)) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [jobs.upsert_rating_updates, jobs.stream_upsert_rating_updates])
def test_upsert_jobs_match_reference_sql(spark, job, scale):
    d = data_dir(scale)
    assert_same(job(spark, d), upsert.UPSERT_RATING_UPDATES_SQL, d)
