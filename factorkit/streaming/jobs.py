"""Structured Streaming jobs: ingesting lines, scoring requests, applying the change feed.

Each job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder, and writes its results so that a restart
with the same checkpoint neither loses nor repeats anything:

* the file sink (scoring) is exactly-once through its own commit log;
* ``foreachBatch`` writes (ingest, upsert) are keyed by the batch id and
  overwrite that key, so replaying a batch after a failure rewrites the
  same files instead of adding copies.

``run_available`` processes everything that has arrived and stops
(``availableNow``); the same functions with another trigger run forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorkit.operators.sgd import SGDParams
from factorkit.session import stored
from factorkit.sources import versions


def file_stream(spark: SparkSession, source: str, schema, glob: str | None = None, max_files: int | None = None):
    """A stream of the Parquet files arriving in folder ``source`` (optionally filtered by name)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_rating_lines(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Judge arriving lines; accepted rows go to ``<out_root>/ratings``, rejects to ``<out_root>/quarantine``.

    Each micro-batch writes ``batch=<id>`` folders under both tables.
    """
    from factorkit.sources.rating_lines import judged_lines

    def write(batch: DataFrame, batch_id: int):
        j = judged_lines(batch).persist()
        j.where(F.col("reason").isNull()).select("line_id", "user_id", "item_id", "rating", "ts").write.mode(
            "overwrite"
        ).parquet(f"{out_root}/ratings/batch={batch_id}")
        j.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{out_root}/quarantine/batch={batch_id}")
        j.unpersist()

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def ingested_ratings(spark: SparkSession, out_root: str) -> DataFrame:
    """The typed ratings written so far by :func:`stream_ingest_rating_lines`."""
    return spark.read.parquet(f"{out_root}/ratings").select("line_id", "user_id", "item_id", "rating", "ts")


def stream_score_requests(
    requests: DataFrame, users: DataFrame, items: DataFrame, out: str, checkpoint: str, rank: int = 15,
    available_now: bool = True,
) -> StreamingQuery:
    """Score arriving requests against fixed factor tables; append to the Parquet table ``out``.

    ``users`` and ``items`` are the valid vectors (user_id|item_id, factors).
    The stream-static left joins keep every request; a missing vector
    scores 0.0.
    """
    from factorkit.operators.scoring import predict

    scored = predict(requests.select("request_id", "user_id", "item_id", "requested_at"), users, items, rank)
    w = scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


#: After so many micro-batches a log of changes is merged into its table.
COMPACT_EVERY = 20


def stream_upsert_rating_updates(
    updates: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply arriving change messages by event time; readers see the merge of base and changes.

    A streaming aggregation keeps, per (user, item) pair, the winning update
    so far (the maximum merge key, see :mod:`factorkit.operators.upsert`) in
    Spark's checkpointed state store; every micro-batch emits only the pairs
    it changed and appends them to ``<root>/changes/batch=<id>``, overwriting
    that folder if the batch is replayed.  Work per micro-batch is
    proportional to its messages, not to the table.  A late message with an
    older event time loses the maximum and leaves its pair as it was.
    :func:`start_upsert_state` writes the base table once;
    :func:`current_ratings` merges base and changes.  Every ``COMPACT_EVERY``
    batches the changes are merged into a new version of the base, so reading
    does not get dearer with the number of batches.
    """

    def write(batch: DataFrame, batch_id: int):
        from factorkit.operators.upsert import merge, unpack

        unpack(batch).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            versions.compact(batch.sparkSession, f"{root}/base", f"{root}/changes", merge)

    w = _winning_updates(updates).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stream_model_error(
    updates: DataFrame, users: DataFrame, items: DataFrame, root: str, checkpoint: str, rank: int = 15,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a table of the model's error per day of arriving changes: day, n_changes, scored_rows, rmse.

    A message counts once by its ``update_id``, on the day of its ``ts``, however
    late it comes.  The state holds the ids seen and one row per day; each
    micro-batch publishes all days as a new version under ``root``, numbered by
    the batch, so a replayed batch replaces its own version.
    """
    from factorkit.functions.vectors import finite
    from factorkit.operators.scoring import predict

    rated = updates.where(finite(F.col("rating"))).dropDuplicates(["update_id"]).select("user_id", "item_id", "rating", "ts")
    scored = predict(rated, users, items, rank)
    error = F.when(F.col("prediction") != 0.0, F.col("rating") - F.col("prediction"))
    days = scored.groupBy(F.floor(F.col("ts") / 86400).cast("bigint").alias("day")).agg(
        F.count(F.lit(1)).alias("n_changes"), F.count(error).alias("scored_rows"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    w = days.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    w = w.foreachBatch(lambda batch, batch_id: versions.write_version(batch, root, batch_id) and None)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _winning_updates(updates: DataFrame) -> DataFrame:
    """The winning update of each pair so far; a streaming aggregation keeps it in checkpointed state."""
    from factorkit.operators.upsert import merge_key, update_candidates

    return update_candidates(updates).groupBy("user_id", "item_id").agg(F.max(merge_key()).alias("w"))


def stream_user_vectors(
    updates: DataFrame, items: DataFrame, root: str, checkpoint: str, params: SGDParams = SGDParams(),
    available_now: bool = True,
) -> StreamingQuery:
    """Keep users' vectors current as their ratings change, fitted against fixed item vectors.

    ``items`` are valid vectors (item_id, factors), and :func:`start_upsert_state`
    has written the ratings under ``root``.  Each micro-batch records the changed
    pairs as :func:`stream_upsert_rating_updates` does, refits just the users that
    it names from all their ratings, and logs their vectors under its own number.
    A replayed batch replaces its own folders.  :func:`current_user_vectors` reads
    the result.
    """

    def write(batch: DataFrame, batch_id: int):
        from factorkit.operators.factors import distinct_ids, init_factors
        from factorkit.operators.sgd import Supplied, fold, side_table
        from factorkit.operators.upsert import merge, published, unpack

        spark = batch.sparkSession
        unpack(batch).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        named = spark.read.parquet(f"{root}/changes/batch={batch_id}").select("user_id").distinct()
        own = versions.with_log(spark, f"{root}/base", f"{root}/changes").join(named, "user_id", "left_semi")
        rated = stored(published(merge(own)).join(items, "item_id", "left_semi"), "changed-users")
        starts = stored(init_factors(distinct_ids(rated, "user_id"), "user_id", "user", params.seed, params.rank), "user-starts")
        fitted = fold(rated, params, Supplied(starts, items), sides=("user",))
        counts = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
        # A user whose last usable rating was withdrawn is logged without a vector.
        vectors = named.join(counts, "user_id", "left").join(side_table(fitted, "user"), "user_id", "left")
        vectors.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{root}/vector_changes/batch={batch_id}")
        fitted.unpersist()
        if (batch_id + 1) % COMPACT_EVERY == 0:
            versions.compact(spark, f"{root}/base", f"{root}/changes", merge)
            versions.compact(spark, f"{root}/vectors", f"{root}/vector_changes", _latest_vectors)

    w = _winning_updates(updates).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _latest_vectors(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("user_id").agg(F.max_by(F.struct("n_ratings", "factors", "batch"), "batch").alias("r"))
    return latest.select("user_id", "r.*")


def current_user_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The latest vector of every user that a message named and who has a usable rating."""
    rows = versions.with_log(spark, f"{root}/vectors", f"{root}/vector_changes")
    if rows is None:
        return spark.createDataFrame([], "user_id bigint, n_ratings bigint, factors array<double>")
    return _latest_vectors(rows).where(F.col("n_ratings") > 0).select("user_id", "n_ratings", "factors")


def start_upsert_state(usable: DataFrame, root: str) -> None:
    """Write the base merge state (``<root>/base``) from the usable ratings, unless it exists."""
    from factorkit.operators.upsert import merge, ratings_candidates

    spark = usable.sparkSession
    if not versions.committed_versions(spark, f"{root}/base"):
        versions.write_version(merge(ratings_candidates(usable)), f"{root}/base", 0)


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The published ratings: the latest base and every later committed change, merged per pair.

    The merge is one aggregation with map-side partial aggregation.
    """
    from factorkit.operators.upsert import merge, published

    return published(merge(versions.with_log(spark, f"{root}/base", f"{root}/changes")))
