"""``pyspark.ml`` Estimator and Model for the SGD factor model.

``SGDFactorization`` binds any ratings table by column name, fits with
:func:`factorkit.operators.sgd.fold` (or the alternating scheme), and returns
an ``SGDFactorizationModel`` holding the two materialised factor tables.
The model's ``transform`` keeps every input column and appends the
prediction (0.0 when the user or item was not fitted); with
``coldStartStrategy='drop'`` it also drops rows predicted exactly 0.0.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.operators.sgd import SGDParams, fold, fold_alternating, side_table, without_time


class _SGDParams(Params):
    rank = Param(Params._dummy(), "rank", "length of the factor vectors", TypeConverters.toInt)
    maxIter = Param(Params._dummy(), "maxIter", "passes after the first (max_iter + 1 in all)", TypeConverters.toInt)
    regParam = Param(Params._dummy(), "regParam", "L2 penalty per step", TypeConverters.toFloat)
    stepSize = Param(Params._dummy(), "stepSize", "learning rate", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of the starting vectors", TypeConverters.toInt)
    userCol = Param(Params._dummy(), "userCol", "user id column", TypeConverters.toString)
    itemCol = Param(Params._dummy(), "itemCol", "item id column", TypeConverters.toString)
    ratingCol = Param(Params._dummy(), "ratingCol", "rating column", TypeConverters.toString)
    timeCol = Param(Params._dummy(), "timeCol", "time column, first key of the visit order", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    coldStartStrategy = Param(
        Params._dummy(), "coldStartStrategy", "'keep' scores unfitted pairs 0.0; 'drop' removes rows scored 0.0",
        TypeConverters.toString,
    )
    alternating = Param(
        Params._dummy(), "alternating", "refresh the other side after every pass", TypeConverters.toBoolean
    )
    checkpointPath = Param(
        Params._dummy(), "checkpointPath", "folder for the alternating scheme's per-round saves",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            rank=15, maxIter=30, regParam=0.1, stepSize=0.01, seed=42, userCol="user_id", itemCol="item_id",
            ratingCol="rating", timeCol="ts", predictionCol="prediction", coldStartStrategy="keep",
            alternating=False,
        )

    def _sgd_params(self) -> SGDParams:
        return SGDParams(
            rank=self.getOrDefault(self.rank), max_iter=self.getOrDefault(self.maxIter),
            reg_param=self.getOrDefault(self.regParam), step_size=self.getOrDefault(self.stepSize),
            seed=self.getOrDefault(self.seed),
        )


class SGDFactorizationModel(Model, _SGDParams):
    """Fitted user and item factors; ``transform`` scores (user, item) pairs."""

    def __init__(self, fitted: DataFrame | None = None):
        super().__init__()
        self.fitted = fitted

    @property
    def userFactors(self) -> DataFrame:
        return side_table(self.fitted, "user").withColumnRenamed("user_id", "id")

    @property
    def itemFactors(self) -> DataFrame:
        return side_table(self.fitted, "item").withColumnRenamed("item_id", "id")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from factorkit.functions.vectors import predict_or_zero

        user, item = self.getOrDefault(self.userCol), self.getOrDefault(self.itemCol)
        pred = self.getOrDefault(self.predictionCol)
        u = self.userFactors.select(F.col("id").alias("_u"), F.col("factors").alias("_uf"))
        i = self.itemFactors.select(F.col("id").alias("_i"), F.col("factors").alias("_if"))
        out = dataset.join(u, dataset[user] == u["_u"], "left")
        out = out.join(i, out[item] == i["_i"], "left")
        out = out.select(*[F.col(c) for c in dataset.columns],
                         predict_or_zero("_uf", "_if", self.getOrDefault(self.rank)).alias(pred))
        if self.getOrDefault(self.coldStartStrategy) == "drop":
            out = out.where(F.col(pred) != F.lit(0.0))
        return out


class SGDFactorization(Estimator, _SGDParams):
    """Estimator of the SGD factor model (frozen counterpart by default)."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> SGDFactorizationModel:
        timed = self.isSet(self.timeCol) or self.getOrDefault(self.timeCol) in dataset.columns
        if not timed:  # a time column that was asked for by name must exist
            dataset = without_time(dataset).withColumnRenamed("ts", self.getOrDefault(self.timeCol))
        cols = [self.getOrDefault(p) for p in (self.userCol, self.itemCol, self.ratingCol, self.timeCol)]
        missing = [c for c in cols if c not in dataset.columns]
        if missing:
            raise ValueError(f"dataset lacks columns {missing}")
        train = dataset.select(
            F.col(cols[0]).alias("user_id"), F.col(cols[1]).alias("item_id"),
            F.col(cols[2]).cast("double").alias("rating"), F.col(cols[3]).cast("bigint").alias("ts"),
        )
        params = self._sgd_params()
        if self.getOrDefault(self.alternating):
            if not self.isDefined(self.checkpointPath):
                raise ValueError("the alternating scheme needs checkpointPath for its per-round saves")
            fitted = fold_alternating(train, params, self.getOrDefault(self.checkpointPath))
        else:
            fitted = fold(train, params)
        model = SGDFactorizationModel(fitted)
        return self._copyValues(model)
