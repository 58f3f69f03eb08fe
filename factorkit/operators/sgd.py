"""Regularised SGD matrix factorisation as Spark jobs.

The model learns one vector per user and per item.  A pass visits an
entity's ratings in a pinned order, ascending by (time, counterpart id,
rating), and updates its vector with

    e = r - x.v
    x <- x + lr * (e * v - reg * x)

In the default *frozen* scheme each side is fitted against the other side's
*starting* vectors: users never see fitted items and items never see fitted
users, and each side makes ``max_iter + 1`` passes.  The optional
*alternating* scheme refreshes the counterpart after every pass.

Execution plan for one fold (both sides at once):

1. one event row per training rating and side, plus one start row per entity;
2. a single range shuffle on (side, id, kind, ts, other, rating).  Range
   boundaries include the ordering columns, so an entity holding a third of
   all rows is spread over many tasks instead of landing in one;
3. a sort within partitions, then an Arrow task that composes each entity's
   steps into one affine map and applies it ``passes`` times
   (:mod:`factorkit.operators.fold_kernel`);
4. only entities cut by partition boundaries (at most two per partition)
   pass through a second, small grouping that composes their pieces; an
   entity with very many pieces has them joined in rounds before.

Seeded starting vectors are functions of the ids, so the tasks of step 3 hash
them and only ids and ratings are shuffled.  Supplied ones are attached
to the events by equi-joins on the counterpart id before the range shuffle.
AQE turns a join whose vector side is small at run time into a broadcast,
and splits skewed join partitions otherwise, so the hot item's events are
not funnelled through one join task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorkit.functions import hashing_kernel
from factorkit.functions.vectors import all_finite
from factorkit.operators import fold_kernel, turns_kernel
from factorkit.operators._shipping import ship_by_value
from factorkit.operators.split import TRAIN_CTE_SQL
from factorkit.session import stored

ship_by_value(fold_kernel)
ship_by_value(turns_kernel)
ship_by_value(hashing_kernel)

SIDE_CODES = {"user": 0, "item": 1}
ORDER_COLUMNS = ("side", "id", "kind", "ts", "other", "rating")
EVENTS_PER_PARTITION = 500_000
#: Ratings in a block of packed histories, about.
EVENTS_PER_BLOCK = 4_000_000
VECTOR_BROADCAST_BYTES = 256 * 1024 * 1024

_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("side", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("state", T.ByteType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("passes", T.IntegerType()),
        T.StructField("x0", T.ArrayType(T.DoubleType())),
        T.StructField("a", T.ArrayType(T.DoubleType())),
        T.StructField("b", T.ArrayType(T.DoubleType())),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
    ]
)
#: At most so many pieces of one entity meet in a group.
PIECES = 64
_PIECE_SCHEMA = "side int, id bigint, rank int, part int, x0 array<double>, a array<double>, b array<double>"
_PACKED_SCHEMA = "block int, name string, part int, data binary"
_FINISHED_SCHEMA = "side int, id bigint, rank int, passes int, factors array<double>"


@dataclass(frozen=True)
class SGDParams:
    """Hyperparameters of the SGD model (defaults are the standard hold-out experiment's)."""

    rank: int = 15
    max_iter: int = 30
    reg_param: float = 0.1
    step_size: float = 0.01
    seed: int = 42

    def __post_init__(self):
        if self.rank < 1:
            raise ValueError("rank must be at least 1")
        if self.max_iter < 0:
            raise ValueError("max_iter must be non-negative")
        if self.step_size < 0 or self.reg_param < 0:
            raise ValueError("step_size and reg_param must be non-negative")

    @property
    def passes(self) -> int:
        """Training makes one pass before the ``max_iter`` loop, so ``max_iter + 1``."""
        return self.max_iter + 1


@dataclass(frozen=True)
class Seeded:
    """Starting vectors drawn from the seeded hash: component j of id is u01(seed, side, id, j)."""

    seed: int = 42


@dataclass(frozen=True)
class Supplied:
    """Starting vectors taken from tables ``(user_id, factors)`` and ``(item_id, factors)``.

    Every vector must have exactly ``rank`` finite components, and every id
    of the training rows must have one; use
    :func:`factorkit.sources.factors.valid_factors` to filter.
    """

    users: DataFrame
    items: DataFrame


def both_sides(train: DataFrame) -> DataFrame:
    """Each rating as two events, one per side, from a single scan of ``train``."""
    return train.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(0).alias("side"), F.col("user_id").cast("bigint").alias("id"),
                    F.col("ts").cast("bigint").alias("ts"), F.col("item_id").cast("bigint").alias("other"),
                    F.col("rating").cast("double").alias("rating"),
                ),
                F.struct(
                    F.lit(1).alias("side"), F.col("item_id").cast("bigint").alias("id"),
                    F.col("ts").cast("bigint").alias("ts"), F.col("user_id").cast("bigint").alias("other"),
                    F.col("rating").cast("double").alias("rating"),
                ),
            )
        )
    )


def fold_partitions(spark, n_events: int) -> int:
    """Range partitions for ``n_events`` fold events: about EVENTS_PER_PARTITION each, at least one per core.

    Chosen from the data rather than ``spark.sql.shuffle.partitions``
    because the fold's output is persisted, and AQE does not coalesce the
    partitioning of a cached plan.
    """
    return max(spark.sparkContext.defaultParallelism, -(-n_events // EVENTS_PER_PARTITION))


def _stream(train: DataFrame, sides, init, rank: int, num_partitions: int | None = None) -> DataFrame:
    """Start rows and events, range-partitioned and sorted, with supplied vectors attached.

    Seeded vectors are left to the tasks that read the rows.  Supplied ones
    live in one table ``(_vside, _key, v)`` over both sides.  An event on side s takes
    its counterpart's vector from side 1 - s.  When that side's table fits
    the broadcast budget (checked by counting it) the vector is attached after
    the sort, so the shuffle carries ids and ratings only; otherwise an
    equi-join attaches it before the shuffle, and AQE splits skewed join
    partitions (the hot item).
    """
    codes = [SIDE_CODES[s] for s in sides]
    both = both_sides(train)
    if num_partitions is None:
        num_partitions = fold_partitions(train.sparkSession, 2 * train.count())
    if isinstance(init, Seeded):
        own = both.where(F.col("side").isin(codes) & F.col("id").isNotNull())
        none = [F.lit(None).cast(t).alias(c) for c, t in (("ts", "bigint"), ("other", "bigint"), ("rating", "double"))]
        starts = own.select("side", "id").distinct().select("side", "id", F.lit(0).alias("kind"), *none)
        events = own.where(F.col("other").isNotNull()).select("side", "id", F.lit(1).alias("kind"), "ts", "other", "rating")
        rows = starts.unionByName(events).repartitionByRange(num_partitions, *ORDER_COLUMNS).sortWithinPartitions(*ORDER_COLUMNS)
        return rows.select("side", "id", "kind", "other", "rating")
    if isinstance(init, Supplied):
        vec = init.users.select(
            F.lit(0).alias("_vside"), F.col("user_id").cast("bigint").alias("_key"), F.col("factors").alias("v")
        ).unionByName(
            init.items.select(
                F.lit(1).alias("_vside"), F.col("item_id").cast("bigint").alias("_key"), F.col("factors").alias("v")
            )
        )
        ids = both.where(F.col("side").isin(codes)).select(
            F.col("side").alias("_s"), F.col("id").alias("_i")
        ).distinct()
        starts = vec.join(ids, (vec["_vside"] == ids["_s"]) & (vec["_key"] == ids["_i"]))
    else:
        raise TypeError("init must be Seeded or Supplied")
    start_rows = starts.select(
        F.col("_vside").alias("side"), F.col("_key").alias("id"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("ts"), F.lit(None).cast("bigint").alias("other"),
        F.lit(None).cast("double").alias("rating"), "v",
    )
    # Sides whose events get their counterpart's vector after the sort: those
    # whose counterpart table fits the broadcast budget (usually the item
    # catalog).  Their events cross the range shuffle without vectors.
    sizes = {r["_vside"]: r["n"] for r in vec.groupBy("_vside").agg(F.count(F.lit(1)).alias("n")).collect()}
    late = [c for c in codes if sizes.get(1 - c, 0) * (8 * rank + 16) <= VECTOR_BROADCAST_BYTES]
    early = [c for c in codes if c not in late]
    parts = [start_rows]
    if early:
        ev = both.where(F.col("side").isin(early)).withColumn("_cside", F.lit(1) - F.col("side"))
        parts.append(
            ev.join(vec, (ev["_cside"] == vec["_vside"]) & (ev["other"] == vec["_key"]))
            .select("side", "id", F.lit(1).alias("kind"), "ts", "other", "rating", "v")
        )
    if late:
        ev = both.where(F.col("side").isin(late))
        parts.append(
            ev.select("side", "id", F.lit(1).alias("kind"), "ts", "other", "rating",
                      F.lit(None).cast("array<double>").alias("v"))
        )
    stream = parts[0]
    for part in parts[1:]:
        stream = stream.unionByName(part)
    stream = stream.repartitionByRange(num_partitions, *ORDER_COLUMNS)
    if late:
        # A broadcast join keeps the range partitioning; the sort follows it,
        # since Spark drops a partition-local sort placed below a join.
        small = vec.where(F.col("_vside").isin([1 - c for c in late])).select(
            F.col("_vside").alias("_bside"), F.col("_key").alias("_bkey"), F.col("v").alias("_bv")
        )
        stream = stream.withColumn("_want", F.when(F.col("kind") == 1, F.lit(1) - F.col("side")))
        stream = stream.join(
            F.broadcast(small), (stream["_want"] == small["_bside"]) & (stream["other"] == small["_bkey"]), "left"
        ).withColumn("v", F.coalesce(F.col("v"), F.col("_bv")))
        # A rating whose counterpart has no vector drops out, as it does in the joins above.
        stream = stream.where((F.col("kind") == 0) | F.col("v").isNotNull())
    stream = stream.sortWithinPartitions(*ORDER_COLUMNS)
    return stream.select("side", "id", "kind", "rating", "v")


def without_time(ratings: DataFrame) -> DataFrame:
    """Training rows for ratings that carry no time: visited by counterpart id and rating."""
    return ratings.withColumn("ts", F.lit(0).cast("bigint"))


def fold(
    train: DataFrame,
    params: SGDParams,
    init=None,
    sides=("user", "item"),
    passes: int | None = None,
    check: bool = True,
) -> DataFrame:
    """Fit the frozen-counterpart SGD model; returns ``(side, id, factors)``.

    ``train`` has columns user_id, item_id, rating, ts.  Each side in
    ``sides`` makes ``passes`` passes (default ``params.passes``) against
    the other side's starting vectors, by default those that ``params.seed``
    gives; a rating whose counterpart has none of the ``Supplied`` vectors is
    left out.  The result is persisted and, with
    ``check``, verified to hold only finite components (a diverging step
    size fails the job instead of publishing NaNs).
    """
    passes = params.passes if passes is None else passes
    init = Seeded(params.seed) if init is None else init
    # The training rows feed the distinct ids, the events and the range
    # partitioner's sample; persisting their 4-column projection computes the
    # source (and its split filter) once for all of them.
    rows = train.select("user_id", "item_id", "rating", "ts").persist(StorageLevel.MEMORY_AND_DISK)
    n_parts = fold_partitions(train.sparkSession, len(sides) * rows.count())
    stream = _stream(rows, sides, init, params.rank, n_parts)
    seed = init.seed if isinstance(init, Seeded) else None
    fitted, staged = _run_fold(stream, params, passes, pieces_partitions=n_parts, seed=seed)
    if check:
        require_finite(fitted)
    else:
        fitted.count()
    staged.unpersist()
    rows.unpersist()
    return fitted


def _run_fold(stream: DataFrame, params: SGDParams, passes: int, ranks=None, pass_counts=None, pieces_partitions=None, seed=None):
    """Fold a sorted stream of (side, id, kind, rating, v) rows; with ``seed``, of (side, id, kind, other, rating).

    Returns the persisted ``(side, id, factors)`` result, not yet
    materialised, and the persisted per-partition stage it is built from;
    unpersist the stage once the result has been computed.  With ``ranks``
    and ``pass_counts`` the result holds one row per entity, rank and pass
    count, with columns rank and passes added.
    """
    multi = ranks is not None
    ranks = tuple(ranks) if multi else (params.rank,)
    pass_counts = tuple(pass_counts) if multi else (passes,)
    decay = 1.0 - params.step_size * params.reg_param
    lr = params.step_size

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        if seed is not None:
            batches = hashing_kernel.seeded_batches(batches, seed, max(ranks))
        yield from fold_kernel.fold_partition(batches, part, ranks, pass_counts, decay, lr)

    return _finished(stream.mapInArrow(run, _STAGE_SCHEMA), pass_counts, pieces_partitions or 1, ["rank", "passes"] if multi else [])


def _finished(staged: DataFrame, pass_counts, partitions: int, extra=()):
    """The fitted vectors of ``staged``, with the pieces of cut histories put together; returns both, persisted."""

    def finish(pdf):
        return fold_kernel.finish_partials(pdf, pass_counts)

    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    staged.count()  # two parts of the plan below read it, and would wait for each other's tasks
    finals = staged.where(F.col("state") == fold_kernel.FINAL).select("side", "id", "rank", "passes", "factors")
    # At most two pieces per range partition: a small hash partitioning suffices.
    n_small = max(1, min(partitions, staged.sparkSession.sparkContext.defaultParallelism))
    pieces = staged.where(F.col("state") == fold_kernel.PARTIAL).select("side", "id", "rank", "part", "x0", "a", "b")
    pieces = (
        _joined_in_rounds(pieces, partitions)
        .repartition(n_small, "side", "rank", "id")
        .groupBy("side", "rank", "id")
        .applyInPandas(finish, _FINISHED_SCHEMA)
    )
    fitted = (
        finals.unionByName(pieces)
        .select(
            F.when(F.col("side") == 0, F.lit("user")).otherwise(F.lit("item")).alias("side"),
            F.col("id"),
            *extra,
            F.col("factors"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return fitted, staged


def _joined_in_rounds(pieces: DataFrame, partitions: int) -> DataFrame:
    """Pieces of entities cut over ``partitions`` partitions, joined until no entity has more than ``PIECES``.

    Each round joins up to ``PIECES`` neighbours, in groups that many tasks
    share, so that the heaviest entity's pieces never meet in one group.
    """
    while partitions > PIECES:
        pieces = (
            pieces.withColumn("block", F.floor(F.col("part") / PIECES).cast("int"))
            .groupBy("side", "rank", "id", "block")
            .applyInPandas(fold_kernel.join_pieces, _PIECE_SCHEMA)
        )
        partitions = -(-partitions // PIECES)
    return pieces


def require_finite(fitted: DataFrame) -> int:
    """Materialise ``fitted`` and fail if any component is NaN or infinite."""
    row = fitted.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(~F.coalesce(all_finite(F.col("factors")), F.lit(False)), 1).otherwise(0)).alias("bad"),
    ).first()
    if row["bad"]:
        raise ArithmeticError(
            f"SGD produced {row['bad']} non-finite factor vectors; lower the step size"
        )
    return row["n"]


def side_table(fitted: DataFrame, side: str) -> DataFrame:
    """The ``(user_id | item_id, factors)`` table of one side of a fitted model."""
    id_name = "user_id" if side == "user" else "item_id"
    return fitted.where(F.col("side") == side).select(F.col("id").alias(id_name), "factors")


class SGDModel:
    """Fitted factors of both sides; scores pairs with the cold-start rule (0.0 for an unfitted side)."""

    def __init__(self, fitted: DataFrame, params: SGDParams):
        self.fitted = fitted
        self.params = params

    @property
    def user_factors(self) -> DataFrame:
        return side_table(self.fitted, "user")

    @property
    def item_factors(self) -> DataFrame:
        return side_table(self.fitted, "item")

    def transform(self, pairs: DataFrame) -> DataFrame:
        """All columns of ``pairs`` plus ``prediction``: the dot product, 0.0 if a side is unfitted."""
        from factorkit.operators.scoring import predict

        return predict(pairs, self.user_factors, self.item_factors, self.params.rank)

    def unpersist(self):
        self.fitted.unpersist()


class SGDFactorizer:
    """Estimator for the frozen-counterpart SGD model (``fit(train) -> SGDModel``)."""

    def __init__(self, params: SGDParams = SGDParams(), init=None):
        self.params = params
        self.init = init if init is not None else Seeded(params.seed)

    def fit(self, train: DataFrame) -> SGDModel:
        return SGDModel(fold(train, self.params, self.init), self.params)


def seeded_start(train: DataFrame, seed: int, rank: int) -> DataFrame:
    """``(side, id, factors)`` seeded starting vectors of every training user and item, hashed by all cores."""
    ids = both_sides(train).select("side", "id").distinct()
    cores = train.sparkSession.sparkContext.defaultParallelism

    def run(batches):
        yield from hashing_kernel.start_batches(batches, seed, rank)

    return ids.repartition(cores, "id").mapInArrow(run, "side string, id bigint, factors array<double>")


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@dataclass(frozen=True)
class Packed:
    """The histories of one side, packed by block, the blocks that read each vector, and the last block's number."""

    side: str
    last: int
    histories: DataFrame
    readers: DataFrame


def spread_numbers(spark, n: int) -> list[int]:
    """``n`` ascending numbers that a hash partitioning into ``n`` parts puts into a part each."""
    found, first = {}, 0
    while len(found) < n:
        numbers = spark.range(first, first + 16 * n, numPartitions=1).select(F.col("id").cast("int").alias("id"))
        for number, part in numbers.select("id", F.pmod(F.hash("id"), F.lit(n))).toArrow().to_pandas().itertuples(index=False):
            found.setdefault(part, number)
        first += 16 * n
    return sorted(found.values())


def packed_histories(train: DataFrame, side: str) -> Packed:
    """Sort the ratings of one side into blocks once, so that every pass of an iterative fit reuses them.

    Range boundaries include the ordering columns, so a long history is spread
    over blocks.  Blocks are as few as the cores and memory allow, since a vector
    is sent to each block that reads it.
    """
    both = both_sides(train).where((F.col("side") == SIDE_CODES[side]) & F.col("id").isNotNull())
    starts = both.select("id").distinct().select(
        "id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("ts"),
        F.lit(None).cast("bigint").alias("other"), F.lit(None).cast("double").alias("rating"),
    )
    events = both.where(F.col("other").isNotNull()).select("id", F.lit(1).alias("kind"), "ts", "other", "rating")
    blocks = max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // EVENTS_PER_BLOCK))
    order = ORDER_COLUMNS[1:]
    rows = starts.unionByName(events).repartitionByRange(blocks, *order).sortWithinPartitions(*order)

    def pack(batches):
        from pyspark import TaskContext

        yield from turns_kernel.pack_batches(batches, TaskContext.get().partitionId())

    packed = stored(rows.select("id", "kind", "other", "rating").mapInArrow(pack, _PACKED_SCHEMA), f"{side}-histories")
    # Two blocks in one partition would make its task twice as long in every pass.
    blocks = (packed.agg(F.max("block")).first()[0] or 0) + 1
    numbers = spread_numbers(train.sparkSession, blocks)
    packed = packed.withColumn("block", F.get(F.lit(numbers), F.col("block")))
    keys = packed.where(F.col("name").isin("ids", "others")).mapInArrow(turns_kernel.read_by, "own boolean, key bigint, block int")
    readers = stored(keys.groupBy("own", "key").agg(F.collect_list("block").alias("readers")), f"{side}-readers")
    histories = packed.repartition(blocks, "block").persist(StorageLevel.MEMORY_AND_DISK)
    histories.count()  # once stored, they are not shuffled again by the passes
    return Packed(side, numbers[-1], histories, readers)


def fold_packed(packed: Packed, own: DataFrame, others: DataFrame, params: SGDParams):
    """One pass of every history in ``packed``: vectors ``own`` (id, factors) against ``others``.

    Vectors go from task to task, never through the driver.  Returns the
    persisted result and stage, as :func:`_run_fold` does.
    """
    code, rank, lr = SIDE_CODES[packed.side], params.rank, params.step_size
    decay = 1.0 - lr * params.reg_param
    vectors = own.select(F.lit(True).alias("own"), F.col("id").alias("key"), F.col("factors").alias("v")).unionByName(
        others.select(F.lit(False).alias("own"), F.col("id").alias("key"), F.col("factors").alias("v"))
    )
    sent = vectors.join(packed.readers.hint("merge"), ["own", "key"]).select(F.explode("readers").alias("block"), "own", "key", "v")

    def run(histories, vectors):
        return turns_kernel.fold_block(histories, vectors, code, rank, decay, lr)

    staged = packed.histories.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(run, _STAGE_SCHEMA)
    return _finished(staged, (1,), packed.last + 1)


def fold_alternating(train: DataFrame, params: SGDParams, save_dir: str, rounds: int | None = None) -> DataFrame:
    """Optional alternating scheme: each round, users make one pass against the
    current item vectors, then items one pass against the users just updated.

    Every finished round is written to ``<save_dir>/round=NNNN``; Spark writes
    the ``_SUCCESS`` marker last, so a restart with the same ``save_dir``
    resumes after the last complete round.  Reading each round back from
    storage also cuts the lineage, so the plan does not grow with the rounds.

    The ratings are shuffled and sorted once for each side
    (:func:`packed_histories`); a round only sends the current vectors to the
    blocks that read them.
    """
    spark = train.sparkSession
    rounds = params.passes if rounds is None else rounds
    rows = train.select("user_id", "item_id", "rating", "ts").persist(StorageLevel.MEMORY_AND_DISK)
    done = 0
    for r in range(rounds, 0, -1):
        if _exists(spark, f"{save_dir}/round={r:04d}/_SUCCESS"):
            done = r
            break
    if done:
        current = spark.read.parquet(f"{save_dir}/round={done:04d}")
    else:
        current = stored(seeded_start(rows, params.seed, params.rank), "start-vectors")
    packed = [packed_histories(rows, side) for side in ("user", "item")] if done < rounds else []
    rows.unpersist()
    for r in range(done + 1, rounds + 1):
        users, items = (current.where(F.col("side") == side) for side in ("user", "item"))
        new_users, staged_users = fold_packed(packed[0], users, items, params)
        new_items, staged_items = fold_packed(packed[1], items, new_users, params)
        path = f"{save_dir}/round={r:04d}"
        new_users.unionByName(new_items).write.mode("overwrite").parquet(path)
        for df in (new_users, new_items, staged_users, staged_items):
            df.unpersist()
        current = spark.read.parquet(path)
    for side in packed:
        side.histories.unpersist()
    require_finite(current)
    return current


def fold_grid(train: DataFrame, test: DataFrame, ranks, max_iters, base: SGDParams = SGDParams()) -> DataFrame:
    """Hold-out RMSE of the frozen model for every (rank, max_iter) pair, from one fold.

    Seeded starting vectors of a smaller rank are the leading components of
    those of the largest, and a pass count is only the number of times the
    composed map is applied, so one shuffle of the training rows and one
    kernel pass fit every grid point.  Scoring fans each test row out to the
    grid points with ``explode`` and joins the fitted tables on
    (id, rank, passes).  One row per grid point: rank, max_iter, rmse,
    scored_rows, test_rows.
    """
    ranks, max_iters = tuple(ranks), tuple(max_iters)
    top = SGDParams(rank=max(ranks), max_iter=max(max_iters), reg_param=base.reg_param,
                    step_size=base.step_size, seed=base.seed)
    rows = train.select("user_id", "item_id", "rating", "ts").persist(StorageLevel.MEMORY_AND_DISK)
    n_parts = fold_partitions(train.sparkSession, 2 * rows.count())
    stream = _stream(rows, ("user", "item"), Seeded(base.seed), top.rank, n_parts)
    fitted, staged = _run_fold(
        stream, top, top.passes, ranks=ranks, pass_counts=[m + 1 for m in max_iters], pieces_partitions=n_parts,
        seed=base.seed,
    )
    require_finite(fitted)
    staged.unpersist()
    rows.unpersist()

    points = F.array(*[F.struct(F.lit(r).alias("rank"), F.lit(m + 1).alias("passes")) for r in ranks for m in max_iters])
    fanned = test.select("user_id", "item_id", "rating", F.explode(points).alias("g")).select(
        "user_id", "item_id", "rating", "g.rank", "g.passes"
    )
    users = fitted.where(F.col("side") == "user").select(
        F.col("id").alias("user_id"), "rank", "passes", F.col("factors").alias("uf")
    )
    items = fitted.where(F.col("side") == "item").select(
        F.col("id").alias("item_id"), "rank", "passes", F.col("factors").alias("vf")
    )
    scored = fanned.join(users, ["user_id", "rank", "passes"], "left").join(items, ["item_id", "rank", "passes"], "left")
    prediction = F.when(F.col("uf").isNull() | F.col("vf").isNull(), F.lit(0.0)).otherwise(
        F.aggregate(F.zip_with("uf", "vf", lambda x, y: x * y), F.lit(0.0), lambda acc, t: acc + t)
    )
    scored = scored.withColumn("prediction", prediction)
    err = F.col("rating") - F.col("prediction")
    keep = F.col("prediction") != F.lit(0.0)
    found = scored.groupBy("rank", (F.col("passes") - 1).alias("max_iter")).agg(
        F.sqrt(F.avg(F.when(keep, err * err))).alias("rmse"),
        F.count(F.when(keep, F.lit(1))).alias("scored_rows"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    # Every grid point has a row, even when there is nothing to test on.
    grid = train.sparkSession.createDataFrame([(r, m) for r in ranks for m in max_iters], "rank int, max_iter int")
    return F.broadcast(grid).join(found, ["rank", "max_iter"], "left").fillna(0, ["scored_rows", "test_rows"])


_STEP_SQL = (
    "lambda x, h: list_transform(range({rank}), lambda j: x[j + 1] + {lr} * "
    "((h.r - list_dot_product(x, h.v)) * h.v[j + 1] - {reg} * x[j + 1]))"
)


def _reduce_sql(passes: int, rank: int, start: str, lr: float = 0.01, reg: float = 0.1) -> str:
    step = _STEP_SQL.format(rank=rank, lr=lr, reg=reg)
    return f"list_reduce(flatten(list_transform(range({passes}), lambda p: hist)), {step}, {start})"


def _fold_sql(side: str, passes: int, rank: int, source: str = "train", seed: int = 42) -> str:
    from factorkit.operators.factors import _seeded_sql

    own, other = ("user_id", "item_id") if side == "user" else ("item_id", "user_id")
    other_side = "item" if side == "user" else "user"
    return (
        f"SELECT '{side}' AS side, id, {_reduce_sql(passes, rank, _seeded_sql(side, 'id', rank, seed))} AS factors FROM ("
        f"SELECT {own} AS id, list({{'r': rating, 'v': {_seeded_sql(other_side, other, rank, seed)}}} "
        f"ORDER BY ts, {other}, rating) AS hist FROM {source} GROUP BY {own})"
    )


def sgd_fit_sql(passes: int = 31, rank: int = 15, sides=("user", "item"), source: str = "train") -> str:
    """DuckDB SQL of the frozen fit over relation ``source``: a sequential ``list_reduce`` per entity."""
    return " UNION ALL ".join(_fold_sql(s, passes, rank, source) for s in sides)


def _scored_sql(fit: str, rank: int, test: str = "test") -> str:
    return f""", fit AS ({fit}),
scored AS (
  SELECT t.user_id, t.item_id, t.rating, t.ts,
         CASE WHEN u.factors IS NULL OR i.factors IS NULL THEN 0.0
              ELSE list_sum(list_transform(range({rank}), lambda j: u.factors[j + 1] * i.factors[j + 1])) END AS prediction
  FROM {test} t
  LEFT JOIN (SELECT id, factors FROM fit WHERE side = 'user') u ON t.user_id = u.id
  LEFT JOIN (SELECT id, factors FROM fit WHERE side = 'item') i ON t.item_id = i.id
)"""


def sgd_holdout_sql(passes: int = 31, rank: int = 15) -> str:
    """DuckDB SQL body (after the train/test CTE) of the hold-out scoring of the frozen fit."""
    return _scored_sql(sgd_fit_sql(passes, rank), rank)


_SUMMARY_SQL = """
SELECT sqrt(avg(CASE WHEN prediction <> 0.0 THEN (rating - prediction) ^ 2 END)) AS rmse,
       count(CASE WHEN prediction <> 0.0 THEN 1 END) AS scored_rows, count(*) AS test_rows
FROM scored"""


def _split_cte(source_sql: str) -> str:
    from factorkit.functions.hashing import u01_duckdb

    h = u01_duckdb("42", "'split'", "user_id", "item_id")
    return (
        f"WITH usable AS ({source_sql}), train AS (SELECT * FROM usable WHERE {h} < 0.8), "
        f"test AS (SELECT * FROM usable WHERE NOT ({h} < 0.8))"
    )


# Reference SQL (after the train/test CTE): one pass per user, and per item.
UPDATE_USER_FACTORS_SQL = "WITH " + TRAIN_CTE_SQL + f"SELECT id AS user_id, factors FROM ({sgd_fit_sql(1, 15, ('user',))})"
UPDATE_ITEM_FACTORS_SQL = "WITH " + TRAIN_CTE_SQL + f"SELECT id AS item_id, factors FROM ({sgd_fit_sql(1, 15, ('item',))})"

# Reference SQL (after the train/test CTE): the frozen fit, 31 passes per side.
SGD_FIT_SQL = "WITH " + TRAIN_CTE_SQL + sgd_fit_sql(31, 15)

# Reference SQL (after the train/test CTE): hold-out RMSE and the scored test rows.
SGD_HOLDOUT_RMSE_SQL = "WITH " + TRAIN_CTE_SQL + sgd_holdout_sql(31, 15) + _SUMMARY_SQL
SGD_HOLDOUT_PREDICTIONS_SQL = (
    "WITH " + TRAIN_CTE_SQL
    + sgd_holdout_sql(31, 15)
    + "\nSELECT user_id, item_id, rating, ts, prediction FROM scored WHERE prediction <> 0.0"
)


# Reference SQL (after the train/test CTE): the fitted factors in long form.
FACTOR_TABLES_SQL = (
    "WITH " + TRAIN_CTE_SQL + f", fit AS ({sgd_fit_sql(31, 15)}) "
    "SELECT side, id, CAST(j - 1 AS INTEGER) AS j, factors[j] AS value FROM fit, range(1, 16) r(j)"
)

_VALID_SQL = "factors IS NOT NULL AND len(factors) = 15 AND len(list_filter(factors, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0"

# Reference SQL: the frozen fit started from the valid stored vectors, on the
# training rows whose user and item both have one.
SGD_FIT_FROM_VECTORS_SQL = (
    "WITH " + TRAIN_CTE_SQL
    + f""", uv AS (SELECT user_id, factors FROM user_vectors WHERE {_VALID_SQL}),
iv AS (SELECT item_id, factors FROM item_vectors WHERE {_VALID_SQL}),
used AS (SELECT t.*, uv.factors AS uf, iv.factors AS vf FROM train t JOIN uv USING (user_id) JOIN iv USING (item_id)),
uh AS (SELECT user_id AS id, any_value(uf) AS x0, list({{'r': rating, 'v': vf}} ORDER BY ts, item_id, rating) AS hist
       FROM used GROUP BY user_id),
ih AS (SELECT item_id AS id, any_value(vf) AS x0, list({{'r': rating, 'v': uf}} ORDER BY ts, user_id, rating) AS hist
       FROM used GROUP BY item_id)
SELECT 'user' AS side, id, {_reduce_sql(31, 15, 'x0')} AS factors FROM uh
UNION ALL
SELECT 'item' AS side, id, {_reduce_sql(31, 15, 'x0')} AS factors FROM ih"""
)

_USABLE_SQL = (
    "SELECT user_id, item_id, rating, ts FROM ratings "
    "WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating) AND ts IS NOT NULL"
)

# Reference SQL: the frozen fit on all usable ratings, scoring every request.
SGD_SCORE_REQUESTS_SQL = (
    f"WITH usable AS ({_USABLE_SQL}), fit AS ({sgd_fit_sql(31, 15, source='usable')}) "
    """SELECT r.request_id, r.user_id, r.item_id,
       CASE WHEN u.factors IS NULL OR i.factors IS NULL THEN 0.0
            ELSE list_sum(list_transform(range(15), lambda j: u.factors[j + 1] * i.factors[j + 1])) END AS prediction
FROM score_requests r
LEFT JOIN (SELECT id, factors FROM fit WHERE side = 'user') u ON r.user_id = u.id
LEFT JOIN (SELECT id, factors FROM fit WHERE side = 'item') i ON r.item_id = i.id"""
)


def _sgd_recommend_sql(q_side: str, k: int = 10) -> str:
    c_side = "item" if q_side == "user" else "user"
    q_id, c_id = f"{q_side}_id", f"{c_side}_id"
    return (
        f"WITH usable AS ({_USABLE_SQL}), fit AS ({sgd_fit_sql(31, 15, source='usable')}), "
        f"""s AS (SELECT q.id AS qid, c.id AS cid,
              list_sum(list_transform(range(15), lambda j: q.factors[j + 1] * c.factors[j + 1])) AS rating
       FROM (SELECT * FROM fit WHERE side = '{q_side}') q, (SELECT * FROM fit WHERE side = '{c_side}') c),
r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY rating DESC, cid) AS rn FROM s)
SELECT qid AS {q_id}, list({{'{c_id}': cid, 'rating': rating}} ORDER BY rn) AS recommendations
FROM r WHERE rn <= {k} GROUP BY qid"""
    )


# Reference SQL (brute force over all fitted pairs): SGD top 10 on all usable ratings.
SGD_RECOMMEND_FOR_ALL_USERS_SQL = _sgd_recommend_sql("user")
SGD_RECOMMEND_FOR_ALL_ITEMS_SQL = _sgd_recommend_sql("item")


def _holdout_from(source_sql: str, passes: int = 31, rank: int = 15) -> str:
    return _split_cte(source_sql) + sgd_holdout_sql(passes, rank) + _SUMMARY_SQL


# Reference SQL: the hold-out experiment on the stand-in ratings of the order tables.
ORDERS_SGD_HOLDOUT_RMSE_SQL = _holdout_from(
    "SELECT CAST(o_custkey AS INT) AS user_id, CAST(l_partkey AS INT) AS item_id, "
    "CAST(CEIL(MAX(l_quantity) / 10) AS DOUBLE) AS rating, CAST(EPOCH(MAX(o_orderdate)) AS BIGINT) AS ts "
    "FROM lineitem JOIN orders ON l_orderkey = o_orderkey "
    "WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL GROUP BY 1, 2 "
    "HAVING MAX(l_quantity) IS NOT NULL AND MAX(o_orderdate) IS NOT NULL"
)

# Reference SQL: hold-out RMSE over the small grid of ranks and pass counts.
SGD_PARAM_GRID_RMSE_SQL = " UNION ALL ".join(
    f"SELECT {rank} AS rank, {max_iter} AS max_iter, * FROM ({_holdout_from(_USABLE_SQL, max_iter + 1, rank)})"
    for rank in (4, 15) for max_iter in (2, 30)
)
