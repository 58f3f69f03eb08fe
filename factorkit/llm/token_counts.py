"""Count the tokens of whole texts with a compiled token-counting transducer.

Texts longer than ``chunk_chars`` are cut into chunks that many tasks read at
once.  A chunk can't know the state in which the text before it leaves the
transducer, so it is described by a *state map*: for each state it may be
entered in, the state it ends in and the tokens in between.  Neighbouring maps
compose into one, level by level, until one map describes the whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from factorkit.llm import transducer
from factorkit.llm.common import saved
from factorkit.operators._shipping import ship_by_value

ship_by_value(transducer)

#: Characters before a chunk from which its first entry state is guessed.
LEAD_CHARS = 64
#: Neighbouring maps that are composed at once.
COMPOSED = 64
MAPS = "row long, place long, entry string, exit string, n_tokens long"


def _counted(df: DataFrame, model_path: str) -> DataFrame:
    fields = [f for f in df.schema.fields if f.name != "chunk"]
    return df.mapInArrow(transducer.counter(model_path), StructType([*fields, StructField("n_tokens", LongType())]))


def state_maps(chunks: DataFrame, model_path: str) -> DataFrame:
    """The maps of ``chunks`` (``row``, ``place``, ``lead``, ``chunk``), one row for each entry state.

    First a chunk is read from the state that the few characters before it lead
    to, which nearly always is the right one.  Wherever the chunk before ends in
    another state, the chunk is read from that one too, until no map lacks a
    state in which its chunk can be entered.
    """
    run = transducer.mapper(model_path)
    first = F.when(F.col("place") == 0, F.lit(transducer.START))
    maps = new = saved(chunks.withColumn("entry", first).mapInArrow(run, MAPS), "state-maps")
    while True:
        reached = new.select("row", (F.col("place") + 1).alias("place"), F.col("exit").alias("entry")).distinct()
        lacking = chunks.join(reached.join(maps, ["row", "place", "entry"], "left_anti"), ["row", "place"])
        new = saved(lacking.mapInArrow(run, MAPS), "state-maps")
        if new.isEmpty():
            return maps
        maps = maps.union(new)


def composed(maps: DataFrame) -> DataFrame:
    """One map for each run of ``COMPOSED`` neighbouring ones; its ``place`` counts the runs."""
    link = F.struct("place", "entry", "exit", "n_tokens")
    runs = maps.groupBy("row", F.expr(f"place div {COMPOSED}").alias("place")).agg(F.sort_array(F.collect_list(link)).alias("links"))
    follow = """transform(filter(links, x -> x.place = links[0].place), s -> aggregate(
        links,
        struct(s.place as place, s.entry as exit, 0L as n_tokens),
        (done, x) -> if(x.place = done.place and x.entry = done.exit, struct(x.place + 1 as place, x.exit as exit, done.n_tokens + x.n_tokens as n_tokens), done),
        done -> struct(s.entry as entry, done.exit as exit, done.n_tokens as n_tokens)))"""
    return runs.selectExpr("row", "place", f"inline({follow})")


def count_tokens(docs: DataFrame, model_path: str, chunk_chars: int = 50_000) -> DataFrame:
    """Tokens of every document, as ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model_path`` names a sentencepiece BPE vocabulary; the counts are those of
    that library without begin or end tokens.  Null and empty texts have no
    tokens, and repeated rows are counted one by one.  A long text needs no white
    space to be cut at.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.when(F.length("text") > 0, F.concat(F.lit(" "), F.col("text"))).otherwise("").alias("chunk"),
    )
    is_long = F.length("chunk") > chunk_chars
    parts = F.regexp_extract_all("chunk", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    leads = F.transform("parts", lambda part: F.right(part, F.lit(LEAD_CHARS)))
    chunks = saved(
        rows.where(is_long)
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_bytes", parts.alias("parts"))
        .select("row", "doc_id", "n_bytes", leads.alias("leads"), F.posexplode("parts").alias("place", "chunk"))
        .select("row", "doc_id", "n_bytes", F.col("place").cast("long"), F.expr("if(place = 0, '', leads[place - 1])").alias("lead"), "chunk")
        .repartition("row", "place"),
        "chunks",
    )
    maps = state_maps(chunks.select("row", "place", "lead", "chunk"), model_path)
    longest = chunks.agg(F.max("place")).first()[0] or 0
    maps = composed(maps)
    while longest >= COMPOSED:
        maps, longest = composed(maps), longest // COMPOSED
    long_texts = chunks.where("place = 0").select("row", "doc_id", "n_bytes").join(maps.select("row", "n_tokens"), "row").drop("row")
    return _counted(rows.where(~is_long), model_path).unionByName(long_texts)
