"""Named jobs over a folder of Parquet tables.

Every job takes ``(spark, tables_dir)``: it reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  Jobs that write
tables return what they wrote.  They take an optional folder ``out``: called
again with the same one, a job resumes where it stopped or replaces what it
wrote before.  Without it they use a new folder below the session's checkpoint
folder (:func:`factorkit.session.work_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorkit.operators import factors as fac
from factorkit.operators import scoring
from factorkit.operators.sgd import SGDParams, Seeded, Supplied, fold, side_table, without_time
from factorkit.plans import experiments as ex
from factorkit.sources.orders import order_lines_as_ratings as _order_lines_as_ratings
from factorkit.sources.ratings import conform_ratings as _conform, load_table

FROZEN = SGDParams()
ONE_PASS = 1


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform(load_table(spark, tables_dir, "ratings"))


def _train(spark, tables_dir):
    return ex.train_of(ex.labelled(_usable(spark, tables_dir)))


def _test(spark, tables_dir):
    return ex.test_of(ex.labelled(_usable(spark, tables_dir)))


# ---------------------------------------------------------------- ratings


def conform_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows of the ratings table: non-null finite rating, non-null ts."""
    return _usable(spark, tables_dir)


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings labelled 'train' (80%) or 'test' by a hash of the pair."""
    return ex.labelled(_usable(spark, tables_dir))


def order_lines_as_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers as users and parts as items, from lineitem joined to orders."""
    return _order_lines_as_ratings(load_table(spark, tables_dir, "lineitem"), load_table(spark, tables_dir, "orders"))


# ---------------------------------------------------------------- factors


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.distinct_ids(_train(spark, tables_dir), "user_id")


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.distinct_ids(_train(spark, tables_dir), "item_id")


def init_user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.init_factors(distinct_users(spark, tables_dir), "user_id", "user", FROZEN.seed, FROZEN.rank)


def init_item_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.init_factors(distinct_items(spark, tables_dir), "item_id", "item", FROZEN.seed, FROZEN.rank)


def attach_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.attach_seeded_factors(_train(spark, tables_dir), FROZEN.seed, FROZEN.rank)


def order_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.order_ratings(_train(spark, tables_dir))


def user_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.histories(_train(spark, tables_dir), "user", FROZEN.seed, FROZEN.rank)


def item_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.histories(_train(spark, tables_dir), "item", FROZEN.seed, FROZEN.rank)


def rating_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training user's and item's ratings in visiting order, one row per rating."""
    from factorkit.operators.histories import rating_histories as _histories

    return _histories(_train(spark, tables_dir))


# ---------------------------------------------------------------- SGD


def update_user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One SGD pass per training user against the seeded item vectors."""
    fitted = fold(_train(spark, tables_dir), FROZEN, Seeded(FROZEN.seed), sides=("user",), passes=ONE_PASS)
    return side_table(fitted, "user")


def update_item_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One SGD pass per training item against the seeded user vectors."""
    fitted = fold(_train(spark, tables_dir), FROZEN, Seeded(FROZEN.seed), sides=("item",), passes=ONE_PASS)
    return side_table(fitted, "item")


def sgd_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen-counterpart SGD on the training set: (side, id, factors)."""
    return fold(_train(spark, tables_dir), FROZEN)


def sgd_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hold-out experiment: 80/20 split, SGD fit, score, drop cold pairs, RMSE."""
    return ex.sgd_holdout_rmse(_usable(spark, tables_dir), FROZEN)


def sgd_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.sgd_holdout_predictions(_usable(spark, tables_dir), FROZEN)


def orders_sgd_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SGD experiment over customer-part ratings built from the order tables."""
    r = order_lines_as_ratings(spark, tables_dir).where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    return ex.sgd_holdout_rmse(r, FROZEN)


def sgd_holdout_rmse_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hold-out experiment on the ratings as they stand after the change feed is merged."""
    return ex.sgd_holdout_rmse(upsert_rating_updates(spark, tables_dir), FROZEN)


def sgd_fit_without_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SGD factors from all finite ratings, visited by counterpart id and rating because no time is known."""
    rated = load_table(spark, tables_dir, "ratings").select("user_id", "item_id", "rating")
    finite = rated.where(F.col("rating").isNotNull() & (F.abs("rating") < F.lit(float("inf"))) & ~F.isnan("rating"))
    return fold(without_time(finite), FROZEN)


def training_mean_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.training_mean_rmse(ex.labelled(_usable(spark, tables_dir)))


def cold_start_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = ex.labelled(_usable(spark, tables_dir))
    return scoring.cold_start_breakdown(ex.train_of(lab), ex.test_of(lab))


def factor_tables(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fit, write the user and item factor tables, and return them in long form."""
    from factorkit.session import fresh_dir

    fitted = fold(_train(spark, tables_dir), FROZEN)
    out = out or fresh_dir(spark, "factor_tables")
    side_table(fitted, "user").write.mode("overwrite").parquet(f"{out}/user_factors")
    side_table(fitted, "item").write.mode("overwrite").parquet(f"{out}/item_factors")
    fitted.unpersist()
    users = spark.read.parquet(f"{out}/user_factors")
    items = spark.read.parquet(f"{out}/item_factors")
    long_u = users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), F.posexplode("factors").alias("j", "value"))
    long_i = items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), F.posexplode("factors").alias("j", "value"))
    return long_u.unionByName(long_i)


def _stored(spark, tables_dir):
    return load_table(spark, tables_dir, "user_vectors"), load_table(spark, tables_dir, "item_vectors")


def validate_factor_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors unusable for scoring or starting a fit, with the reason."""
    from factorkit.sources.factors import validate_factor_vectors as _validate

    u, i = _stored(spark, tables_dir)
    return _validate(u, i, FROZEN.rank)


def sgd_fit_from_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen SGD from the stored vectors instead of seeded ones.

    Invalid stored vectors are written, with side, id and reason, to a
    rejects table; training rows whose user or item lacks a valid vector
    are not used.
    """
    from factorkit.session import fresh_dir
    from factorkit.sources.factors import valid_factors, validate_factor_vectors as _validate

    u, i = _stored(spark, tables_dir)
    _validate(u, i, FROZEN.rank).write.parquet(fresh_dir(spark, "factor_rejects"))
    users, items = valid_factors(u, "user_id", FROZEN.rank), valid_factors(i, "item_id", FROZEN.rank)
    used = (
        _train(spark, tables_dir)
        .join(users.select("user_id"), "user_id", "left_semi")
        .join(items.select("item_id"), "item_id", "left_semi")
    )
    return fold(used, FROZEN, Supplied(users, items))


def fold_in_new_users(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stored user vectors, completed by new ones for users who have ratings but no usable vector.

    New vectors are fitted against the stored item vectors, so the model is not retrained.
    """
    from factorkit.session import fresh_dir, stored

    users, items = _valid_stored(spark, tables_dir)
    rated = _usable(spark, tables_dir).join(items, "item_id", "left_semi").join(users, "user_id", "left_anti")
    rated = stored(rated, "ratings-of-new-users")
    starts = stored(fac.init_factors(fac.distinct_ids(rated, "user_id"), "user_id", "user", FROZEN.seed, FROZEN.rank), "new-users")
    fitted = fold(rated, FROZEN, Supplied(starts, items), sides=("user",))
    done = users.withColumn("is_new", F.lit(False)).unionByName(side_table(fitted, "user").withColumn("is_new", F.lit(True)))
    out = out or fresh_dir(spark, "completed-user-vectors")
    done.write.mode("overwrite").parquet(out)
    fitted.unpersist()
    return spark.read.parquet(out)


def sgd_alternating_fit(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Optional alternating SGD: 31 rounds, users then items, each against the latest other side."""
    from factorkit.operators.sgd import fold_alternating
    from factorkit.session import fresh_dir

    return fold_alternating(_train(spark, tables_dir), FROZEN, out or fresh_dir(spark, "alternating"))


def sgd_alternating_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    from factorkit.operators.sgd import SGDModel, fold_alternating
    from factorkit.session import fresh_dir

    lab = ex.materialised_split(_usable(spark, tables_dir))
    fitted = fold_alternating(ex.train_of(lab), FROZEN, fresh_dir(spark, "alternating"))
    model = SGDModel(fitted, FROZEN)
    return scoring.holdout_rmse(model.transform(ex.test_of(lab)))


GRID_RANKS = (4, 15)
GRID_MAX_ITERS = (2, 30)


def sgd_param_grid_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE for each (rank, max_iter) of a small grid."""
    from factorkit.operators.sgd import fold_grid

    lab = ex.materialised_split(_usable(spark, tables_dir))
    return fold_grid(ex.train_of(lab), ex.test_of(lab), GRID_RANKS, GRID_MAX_ITERS, FROZEN)


def select_id_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 smallest distinct user ids and 3 smallest distinct item ids of all ratings."""
    r = load_table(spark, tables_dir, "ratings")
    u = r.select(F.col("user_id").alias("id")).distinct().orderBy("id").limit(3)
    i = r.select(F.col("item_id").alias("id")).distinct().orderBy("id").limit(3)
    return u.select(F.lit("user").alias("side"), "id").unionByName(i.select(F.lit("item").alias("side"), "id"))


def _requests(spark, tables_dir):
    return load_table(spark, tables_dir, "score_requests")


def lookup_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors beside every request pair, exactly as stored; unknown ids get null."""
    u, i = _stored(spark, tables_dir)
    req = _requests(spark, tables_dir).select("request_id", "user_id", "item_id")
    return scoring.lookup_factors(req, u.select("user_id", "factors"), i.select("item_id", "factors"))


def _valid_stored(spark, tables_dir):
    from factorkit.sources.factors import valid_factors

    u, i = _stored(spark, tables_dir)
    return valid_factors(u, "user_id", FROZEN.rank), valid_factors(i, "item_id", FROZEN.rank)


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request scored with the valid stored vectors; 0.0 when either is missing."""
    users, items = _valid_stored(spark, tables_dir)
    req = _requests(spark, tables_dir).select("request_id", "user_id", "item_id", "requested_at")
    return scoring.predict(req, users, items, FROZEN.rank)


def drop_cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.drop_cold_start(predict_ratings(spark, tables_dir))


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the stored vectors against all usable ratings (rows scored 0.0 left out)."""
    users, items = _valid_stored(spark, tables_dir)
    scored = scoring.predict(_usable(spark, tables_dir), users, items, FROZEN.rank)
    return scoring.holdout_rmse(scored, total_name="total_rows")


def sgd_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit SGD on all usable ratings and score every request (0.0 when unfitted or null)."""
    from factorkit.operators.sgd import SGDFactorizer

    model = SGDFactorizer(FROZEN).fit(_usable(spark, tables_dir))
    req = _requests(spark, tables_dir).select("request_id", "user_id", "item_id")
    return model.transform(req)


# ---------------------------------------------------------------- raw lines


def _lines(spark, tables_dir):
    return load_table(spark, tables_dir, "rating_lines")


def read_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from the accepted raw lines; rejected lines are skipped."""
    from factorkit.sources import rating_lines as rl

    return rl.read_rating_lines(_lines(spark, tables_dir))


def read_rating_lines_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-or-nothing loader: the job fails on the first rejected line."""
    from factorkit.sources import rating_lines as rl

    return rl.read_rating_lines_strict(_lines(spark, tables_dir))


def validate_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from factorkit.sources import rating_lines as rl

    return rl.validate_rating_lines(_lines(spark, tables_dir))


def rating_line_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from factorkit.sources import rating_lines as rl

    return rl.rating_line_reject_counts(_lines(spark, tables_dir))


def _ingest(spark, tables_dir, out=None):
    from factorkit.session import fresh_dir
    from factorkit.sources import rating_lines as rl

    out = out or fresh_dir(spark, "ingest")
    return rl.ingest_rating_lines(_lines(spark, tables_dir), f"{out}/ratings", f"{out}/quarantine")


def ingest_rating_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Batch ingest: typed ratings in ``<out>/ratings``, rejected lines with reasons in ``<out>/quarantine``."""
    return _ingest(spark, tables_dir, out)


def _line_ratings(spark, tables_dir):
    from factorkit.functions.vectors import finite

    written = _ingest(spark, tables_dir)
    return written.where(finite(F.col("rating"))).select("user_id", "item_id", "rating", "ts")


def sgd_holdout_rmse_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SGD experiment from raw lines: ingest with quarantine, then split, fit, score, RMSE."""
    return ex.sgd_holdout_rmse(_line_ratings(spark, tables_dir), FROZEN)


# ---------------------------------------------------------------- top-k

TOP_K = 10


def recommend_for_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 items by dot product for every user with a valid stored vector."""
    from factorkit.operators.topk import top_k_by_dot

    users, items = _valid_stored(spark, tables_dir)
    return top_k_by_dot(users, items, TOP_K, FROZEN.rank, "user_id", "item_id")


def recommend_for_all_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 users by dot product for every item with a valid stored vector."""
    from factorkit.operators.topk import top_k_by_dot

    users, items = _valid_stored(spark, tables_dir)
    return top_k_by_dot(items, users, TOP_K, FROZEN.rank, "item_id", "user_id")


def recommend_for_user_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 items for the distinct users named in score_requests that have a valid vector."""
    from factorkit.operators.topk import top_k_by_dot

    users, items = _valid_stored(spark, tables_dir)
    asked = _requests(spark, tables_dir).select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return top_k_by_dot(users.join(asked, "user_id", "left_semi"), items, TOP_K, FROZEN.rank, "user_id", "item_id")


def recommend_for_item_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 users for the distinct items named in score_requests that have a valid vector."""
    from factorkit.operators.topk import top_k_by_dot

    users, items = _valid_stored(spark, tables_dir)
    asked = _requests(spark, tables_dir).select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return top_k_by_dot(items.join(asked, "item_id", "left_semi"), users, TOP_K, FROZEN.rank, "item_id", "user_id")


def sgd_recommend_for_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit SGD on all usable ratings; top 10 fitted items for every fitted user."""
    from factorkit.operators.sgd import SGDFactorizer
    from factorkit.operators.topk import top_k_by_dot

    model = SGDFactorizer(FROZEN).fit(_usable(spark, tables_dir))
    return top_k_by_dot(model.user_factors, model.item_factors, TOP_K, FROZEN.rank, "user_id", "item_id")


def sgd_recommend_for_all_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit SGD on all usable ratings; top 10 fitted users for every fitted item."""
    from factorkit.operators.sgd import SGDFactorizer
    from factorkit.operators.topk import top_k_by_dot

    model = SGDFactorizer(FROZEN).fit(_usable(spark, tables_dir))
    return top_k_by_dot(model.item_factors, model.user_factors, TOP_K, FROZEN.rank, "item_id", "user_id")


def refresh_recommendations(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The periodic refresh: merge the change feed, refit on all ratings, and recommend what each user has not rated.

    The lists are published as a new version below ``<out>/recommendations``, which readers take from then on.
    """
    from factorkit.operators.sgd import SGDFactorizer
    from factorkit.operators.topk import top_k_by_dot
    from factorkit.session import fresh_dir
    from factorkit.sources import versions

    out = out or fresh_dir(spark, "refresh")
    merged = upsert_rating_updates(spark, tables_dir, f"{out}/ratings")
    model = SGDFactorizer(FROZEN).fit(merged)
    lists = top_k_by_dot(model.user_factors, model.item_factors, TOP_K, FROZEN.rank, "user_id", "item_id", seen=merged)
    root = f"{out}/recommendations"
    versions.write_version(lists, root, (versions.latest_version(spark, root) or 0) + 1)
    model.unpersist()
    return versions.read_version(spark, root)


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalog item with a usable vector, the ten other items most like it."""
    from factorkit.operators.similar import similar_items as _similar

    _, items = _valid_stored(spark, tables_dir)
    return _similar(items, TOP_K, FROZEN.rank)


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the prediction it was served and the rating its user gave next."""
    from factorkit.operators.outcomes import next_ratings

    followed = next_ratings(predict_ratings(spark, tables_dir), _usable(spark, tables_dir), load_table(spark, tables_dir, "rating_updates"))
    return followed.select("request_id", "user_id", "item_id", "prediction", "rating", "rated_at")


def sgd_backtest_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the SGD model on each year from 2019 to 2026, fitted on everything rated before it."""
    return ex.sgd_backtest(_usable(spark, tables_dir), range(2019, 2027), FROZEN)


def sgd_refit_changed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Refit only the users and items whose ratings the change feed altered, and report them.

    Below ``<out>/factors``, version 1 is the complete model of the ratings before
    the changes, which a second call with the same folder reads instead of fitting
    it again, and version 2 takes its place.
    """
    from factorkit.operators.refit import changed_entities, refit
    from factorkit.operators.upsert import merge, published, ratings_candidates
    from factorkit.session import fresh_dir, stored
    from factorkit.sources import versions

    out = out or fresh_dir(spark, "refit")
    before = stored(published(merge(ratings_candidates(_usable(spark, tables_dir)))), "ratings-before")
    after = upsert_rating_updates(spark, tables_dir, f"{out}/ratings")
    root = f"{out}/factors"
    if 1 not in versions.committed_versions(spark, root):
        versions.write_version(fold(before, FROZEN), root, 1)
    changed = stored(changed_entities(before, after), "changed-entities")
    anew, complete = refit(versions.read_version(spark, root, 1), after, changed, FROZEN)
    versions.write_version(complete, root, 2)
    return changed.join(anew, ["side", "id"], "left")


def sgd_ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How high the SGD model ranks each user's liked test items, next to ranking by popularity."""
    from factorkit.operators.ranking import ranking_metrics
    from factorkit.operators.sgd import SGDFactorizer

    lab = ex.materialised_split(_usable(spark, tables_dir))
    model = SGDFactorizer(FROZEN).fit(ex.train_of(lab))
    return ranking_metrics(ex.train_of(lab), ex.test_of(lab), model.user_factors, model.item_factors, FROZEN.rank, TOP_K)


# ---------------------------------------------------------------- ALS


def _als_split(ratings: DataFrame):
    lab = ex.materialised_split(ratings)
    return ex.train_of(lab), ex.test_of(lab)


def _als_model(train: DataFrame):
    from factorkit.operators.als import als_fit

    return als_fit(train)


def als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-negative ALS on the training set: (side, id, factors) of every trained user and item."""
    from factorkit.operators.als import factor_rows

    train, _ = _als_split(_usable(spark, tables_dir))
    return factor_rows(_als_model(train))


def als_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test rows whose user and item were trained, scored by the ALS model."""
    from factorkit.operators.als import als_predict as _predict

    train, test = _als_split(_usable(spark, tables_dir))
    return _predict(_als_model(train), test).select("user_id", "item_id", "rating", "ts", "prediction")


def _als_holdout(ratings: DataFrame) -> DataFrame:
    from factorkit.operators.als import als_holdout_rmse as _holdout

    train, test = _als_split(ratings)
    return _holdout(_als_model(train), test)


def als_param_grid_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE of non-negative ALS for each rank and penalty of a small grid."""
    from factorkit.operators.als import als_grid_rmse

    train, test = _als_split(_usable(spark, tables_dir))
    return als_grid_rmse(train, test, ranks=(4, 8), reg_params=(0.01, 0.1))


def als_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ALS experiment: 80/20 split, fit, score trained pairs, RMSE."""
    return _als_holdout(_usable(spark, tables_dir))


def als_holdout_rmse_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ALS experiment from raw lines, with rejected lines quarantined."""
    return _als_holdout(_line_ratings(spark, tables_dir))


def orders_als_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ALS experiment over customer-part ratings built from the order tables."""
    r = order_lines_as_ratings(spark, tables_dir).where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    return _als_holdout(r)


def als_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS fitted on all usable ratings; every request whose user and item are known, scored."""
    from factorkit.operators.als import als_predict as _predict

    model = _als_model(_usable(spark, tables_dir))
    req = _requests(spark, tables_dir).select("request_id", "user_id", "item_id")
    return _predict(model, req).select("request_id", "user_id", "item_id", "prediction")


def als_recommend_for_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from factorkit.operators.als import als_recommend

    train, _ = _als_split(_usable(spark, tables_dir))
    return als_recommend(_als_model(train), "user", TOP_K)


def als_recommend_for_all_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    from factorkit.operators.als import als_recommend

    train, _ = _als_split(_usable(spark, tables_dir))
    return als_recommend(_als_model(train), "item", TOP_K)


def _smallest_ids(spark, tables_dir, column, n=3):
    r = load_table(spark, tables_dir, "ratings")
    return r.select(column).distinct().orderBy(column).limit(n)


def als_recommend_for_user_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS top 10 items for the 3 smallest user ids of the ratings table (untrained ones omitted)."""
    from factorkit.operators.als import als_recommend

    train, _ = _als_split(_usable(spark, tables_dir))
    return als_recommend(_als_model(train), "user", TOP_K, _smallest_ids(spark, tables_dir, "user_id"))


def als_recommend_for_item_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS top 10 users for the 3 smallest item ids of the ratings table (untrained ones omitted)."""
    from factorkit.operators.als import als_recommend

    train, _ = _als_split(_usable(spark, tables_dir))
    return als_recommend(_als_model(train), "item", TOP_K, _smallest_ids(spark, tables_dir, "item_id"))


# ---------------------------------------------------------------- change feed and streams


def upsert_rating_updates(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the ratings table and publish the result as a new version."""
    from factorkit.operators.upsert import published, upsert
    from factorkit.session import fresh_dir
    from factorkit.sources import versions

    root = out or fresh_dir(spark, "ratings_state")
    state = upsert(_usable(spark, tables_dir), load_table(spark, tables_dir, "rating_updates"))
    versions.write_version(state, root, (versions.latest_version(spark, root) or 0) + 1)
    return published(versions.read_version(spark, root))


def _table_stream(spark, tables_dir, name):
    from factorkit.streaming.jobs import file_stream

    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    stored = spark.read.parquet(table)
    files = stored.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):  # a stream reads folders, so one file is picked by name
        return file_stream(spark, tables_dir, stored.schema, glob=f"{name}.parquet")
    return file_stream(spark, table, stored.schema)


def stream_ingest_rating_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Streaming ingest of rating lines until all arrived lines are processed; returns the typed table."""
    from factorkit.session import fresh_dir
    from factorkit.streaming import jobs as sj

    out = out or fresh_dir(spark, "stream_ingest")
    sj.run_available(sj.stream_ingest_rating_lines(_table_stream(spark, tables_dir, "rating_lines"), out, f"{out}/_checkpoint"))
    return sj.ingested_ratings(spark, out)


def stream_score_requests(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Streaming scoring of arriving requests against the valid stored vectors."""
    from factorkit.session import fresh_dir
    from factorkit.streaming import jobs as sj

    out = out or fresh_dir(spark, "stream_scores")
    users, items = _valid_stored(spark, tables_dir)
    q = sj.stream_score_requests(
        _table_stream(spark, tables_dir, "score_requests"), users, items, f"{out}/scores", f"{out}/_checkpoint", FROZEN.rank
    )
    sj.run_available(q)
    return spark.read.parquet(f"{out}/scores")


def stream_upsert_rating_updates(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Streaming application of the change feed to the ratings table; returns the current table."""
    from factorkit.session import fresh_dir
    from factorkit.streaming import jobs as sj

    root = out or fresh_dir(spark, "stream_upsert")
    sj.start_upsert_state(_usable(spark, tables_dir), root)
    q = sj.stream_upsert_rating_updates(_table_stream(spark, tables_dir, "rating_updates"), root, f"{root}/_checkpoint")
    sj.run_available(q)
    return sj.current_ratings(spark, root)


def stream_user_vectors(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Streaming upkeep of user vectors: whoever's ratings change is fitted anew against the stored item vectors."""
    from factorkit.session import fresh_dir
    from factorkit.streaming import jobs as sj

    root = out or fresh_dir(spark, "stream_user_vectors")
    _, items = _valid_stored(spark, tables_dir)
    sj.start_upsert_state(_usable(spark, tables_dir), root)
    updates = _table_stream(spark, tables_dir, "rating_updates")
    sj.run_available(sj.stream_user_vectors(updates, items, root, f"{root}/_checkpoint", FROZEN))
    return sj.current_user_vectors(spark, root)


def stream_model_error_by_day(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Streaming watch of the stored model: its error on arriving rating changes, by day of the change."""
    from factorkit.session import fresh_dir
    from factorkit.sources import versions
    from factorkit.streaming import jobs as sj

    out = out or fresh_dir(spark, "stream_model_error")
    users, items = _valid_stored(spark, tables_dir)
    updates = _table_stream(spark, tables_dir, "rating_updates")
    sj.run_available(sj.stream_model_error(updates, users, items, f"{out}/days", f"{out}/_checkpoint", FROZEN.rank))
    return versions.read_version(spark, f"{out}/days")


def approx_recommend_for_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top 10 items for every user with a valid vector, via a clustered item index."""
    from factorkit.operators.approx import approx_top_k_by_dot

    users, items = _valid_stored(spark, tables_dir)
    return approx_top_k_by_dot(users, items, TOP_K, FROZEN.rank, "user_id", "item_id")


# Reference SQL: the 3 smallest distinct user ids and item ids of all ratings rows.
SELECT_ID_SUBSET_SQL = """
(SELECT 'user' AS side, user_id AS id FROM (SELECT DISTINCT user_id FROM ratings) ORDER BY user_id LIMIT 3)
UNION ALL
(SELECT 'item' AS side, item_id AS id FROM (SELECT DISTINCT item_id FROM ratings) ORDER BY item_id LIMIT 3)
"""
