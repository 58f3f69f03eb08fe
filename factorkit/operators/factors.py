"""Distinct ids, starting vectors, attaching vectors to ratings, ordering and histories."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorkit.functions import hashing_kernel
from factorkit.functions.hashing import seeded_vector
from factorkit.operators._shipping import ship_by_value
from factorkit.operators.split import TRAIN_CTE_SQL

ship_by_value(hashing_kernel)


def distinct_ids(train: DataFrame, column: str) -> DataFrame:
    """Each value of ``column`` once (a partial aggregation: hot ids collapse map-side)."""
    return train.select(column).distinct()


def init_factors(ids: DataFrame, column: str, side: str, seed: int = 42, rank: int = 15) -> DataFrame:
    """``(column, factors)``: component j of id is u01(seed, side, id, j), in [0, 1).

    The hash runs once per distinct id and component, after the distinct.
    """
    return ids.select(F.col(column), seeded_vector(seed, f"'{side}'", column, rank).alias("factors"))


def attach_seeded_factors(train: DataFrame, seed: int = 42, rank: int = 15) -> DataFrame:
    """Put both seeded vectors on each rating, as ``user_factors`` and ``item_factors``.

    Seeded vectors are a pure function of the id, so no join (and no
    shuffle of the ratings) is needed.
    """
    rows = train.select("user_id", "item_id", "rating", "ts")
    columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(
        hashing_kernel.attach_batches(seed, rank), f"{columns}, user_factors array<double>, item_factors array<double>"
    )


def global_positions(df: DataFrame, order_cols, pos_col: str = "pos") -> DataFrame:
    """``df`` with a 1-based position in ascending ``order_cols`` order, without gaps.

    A range shuffle sorts the rows across partitions; each row's position is
    its partition's offset plus its index inside the partition.  Offsets come
    from per-partition counts (one small row per partition), so no task ever
    holds more than its own partition.
    """
    # The ranged rows are persisted, and AQE leaves a cached plan's
    # partitioning alone, so the partition count follows the data.
    # Counting a persisted copy computes the source once for the count and the
    # range partitioner's sample alike.
    rows_per_partition = 1_000_000
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_partition))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    mid = F.monotonically_increasing_id()
    local = ranged.select(
        "*",
        F.shiftright(mid, 33).alias("_part"),
        mid.bitwiseAND(F.lit((1 << 33) - 1)).alias("_idx"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    local.count()
    df.unpersist()
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = local.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + F.lit(1)).alias(pos_col),
    )
    return out


def order_ratings(train: DataFrame) -> DataFrame:
    """Training rows with ``pos``: their place sorted by user_id, ts, item_id, rating."""
    return global_positions(train.select("user_id", "item_id", "rating", "ts"), ["user_id", "ts", "item_id", "rating"])


def histories(train: DataFrame, side: str, seed: int = 42, rank: int = 15) -> DataFrame:
    """One row per entity of ``side``: its starting vector, count and ordered history.

    The history is every training row of the entity as (ts, other id,
    rating), sorted ascending.  This is an inspection table: its rows grow
    with an entity's degree, so training does not use it (see
    :mod:`factorkit.operators.sgd`, which splits long histories).
    """
    own, other = ("user_id", "item_id") if side == "user" else ("item_id", "user_id")
    grouped = train.groupBy(own).agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct(F.col("ts"), F.col(other), F.col("rating")))).alias("history"),
    )
    return grouped.select(
        own, seeded_vector(seed, f"'{side}'", own, rank).alias("factors"), "n", "history"
    )


def _seeded_sql(side: str, id_sql: str, rank: int = 15, seed: int = 42) -> str:
    return (
        f"list_transform(range({rank}), lambda j: CAST(CAST('0x' || substr(md5(concat_ws(':', {seed}, "
        f"'{side}', {id_sql}, j)), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0)"
    )


# Reference SQL: the distinct users and items of the training rows.
_WITH_SPLIT = "WITH " + TRAIN_CTE_SQL

DISTINCT_USERS_SQL = _WITH_SPLIT + "SELECT DISTINCT user_id FROM train"
DISTINCT_ITEMS_SQL = _WITH_SPLIT + "SELECT DISTINCT item_id FROM train"

# Reference SQL: seeded starting vectors of the training users and items.
INIT_USER_FACTORS_SQL = _WITH_SPLIT + f"SELECT user_id, {_seeded_sql('user', 'user_id')} AS factors FROM (SELECT DISTINCT user_id FROM train)"
INIT_ITEM_FACTORS_SQL = _WITH_SPLIT + f"SELECT item_id, {_seeded_sql('item', 'item_id')} AS factors FROM (SELECT DISTINCT item_id FROM train)"

# Reference SQL: training rows with both seeded vectors attached.
ATTACH_FACTORS_SQL = _WITH_SPLIT + (
    f"SELECT user_id, item_id, rating, ts, {_seeded_sql('user', 'user_id')} AS user_factors, "
    f"{_seeded_sql('item', 'item_id')} AS item_factors FROM train"
)

# Reference SQL: training rows with their 1-based position in (user, ts, item, rating) order.
ORDER_RATINGS_SQL = _WITH_SPLIT + (
    "SELECT user_id, item_id, rating, ts, "
    "row_number() OVER (ORDER BY user_id, ts, item_id, rating) AS pos FROM train"
)

# Reference SQL: one ordered history row per training user and per training item.
USER_HISTORIES_SQL = _WITH_SPLIT + (
    f"SELECT user_id, {_seeded_sql('user', 'user_id')} AS factors, count(*) AS n, "
    "list({'ts': ts, 'item_id': item_id, 'rating': rating} ORDER BY ts, item_id, rating) AS history "
    "FROM train GROUP BY user_id"
)
ITEM_HISTORIES_SQL = _WITH_SPLIT + (
    f"SELECT item_id, {_seeded_sql('item', 'item_id')} AS factors, count(*) AS n, "
    "list({'ts': ts, 'user_id': user_id, 'rating': rating} ORDER BY ts, user_id, rating) AS history "
    "FROM train GROUP BY item_id"
)
