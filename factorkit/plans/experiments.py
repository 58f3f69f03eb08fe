"""Hold-out experiments: split, fit, score, report.

Each experiment is a composition of the operators; the scored test set is
kept lazy until the one summary aggregation runs, and the fitted factor
tables are materialised once (by the fit) and reused for scoring.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.operators.scoring import holdout_rmse
from factorkit.operators.sgd import SGDFactorizer, SGDModel, SGDParams
from factorkit.operators.split import split_column


def labelled(ratings: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Usable ratings with their ``split`` label."""
    return ratings.withColumn("split", split_column(seed, train_fraction))


def materialised_split(ratings: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """The labelled ratings, persisted: the fit and the evaluation both read them.

    Without it every consumer (distinct ids, training events, the range
    partitioner's sample, test scoring) would recompute the source and its
    split hash.  Spilled blocks live on executor disks and are recomputed
    from lineage if an executor is lost.
    """
    return labelled(ratings, seed, train_fraction).persist(StorageLevel.MEMORY_AND_DISK)


def train_of(lab: DataFrame) -> DataFrame:
    return lab.where(F.col("split") == "train").drop("split")


def test_of(lab: DataFrame) -> DataFrame:
    return lab.where(F.col("split") == "test").drop("split")


def sgd_holdout(ratings: DataFrame, params: SGDParams = SGDParams(), seed: int = 42):
    """Fit on the training side and score every test row.

    Returns ``(model, scored_test)``; ``scored_test`` holds all test rows
    with ``prediction`` (0.0 when the user or item was not fitted).
    """
    lab = materialised_split(ratings, seed)
    model = SGDFactorizer(params).fit(train_of(lab))
    return model, model.transform(test_of(lab))


def sgd_holdout_rmse(ratings: DataFrame, params: SGDParams = SGDParams(), seed: int = 42) -> DataFrame:
    """One row: rmse over scored test rows (cold pairs dropped), scored_rows, test_rows."""
    _, scored = sgd_holdout(ratings, params, seed)
    return holdout_rmse(scored)


def sgd_holdout_predictions(ratings: DataFrame, params: SGDParams = SGDParams(), seed: int = 42) -> DataFrame:
    """The scored test rows the model can score (prediction != 0.0)."""
    _, scored = sgd_holdout(ratings, params, seed)
    return scored.where(F.col("prediction") != F.lit(0.0)).select(
        "user_id", "item_id", "rating", "ts", "prediction"
    )


def year_start(year: int) -> int:
    """Epoch seconds of the year's first moment, UTC."""
    return int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())


def sgd_backtest(ratings: DataFrame, years: range, params: SGDParams = SGDParams()) -> DataFrame:
    """For each year, fit on all ratings before it and measure the error on those in it.

    One row per year: year, rmse, mean_rmse (the same rows predicted as the mean of
    the training ratings), scored_rows and test_rows.  Both errors are null when
    nothing could be scored.
    """
    rows = []
    for year in years:
        train = ratings.where(F.col("ts") < year_start(year))
        test = ratings.where((F.col("ts") >= year_start(year)) & (F.col("ts") < year_start(year + 1)))
        model = SGDFactorizer(params).fit(train)
        usual = train.agg(F.avg("rating")).first()[0]
        scored = F.col("prediction") != 0.0
        errors = (F.sqrt(F.avg(F.when(scored, F.pow(F.col("rating") - x, 2)))) for x in (F.col("prediction"), F.lit(usual).cast("double")))
        found = model.transform(test).agg(*errors, F.count(F.when(scored, 1)), F.count(F.lit(1))).first()
        model.unpersist()
        rows.append((year, *found))
    return ratings.sparkSession.createDataFrame(rows, "year int, rmse double, mean_rmse double, scored_rows bigint, test_rows bigint")
