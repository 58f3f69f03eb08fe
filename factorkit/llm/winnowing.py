"""Document fingerprints by winnowing, in DataFrame expressions only.

Every run of ``GRAM`` characters is hashed, and of every ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost of equal ones.  Two texts that share
``GRAM + WINDOW - 1`` characters in a row therefore share a fingerprint, and the
kept positions say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 8
#: A kept hash is stored with its position, counted down so that the rightmost of equal hashes is the smallest.
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1


def _windows(df: DataFrame, text: str, out: str, first: str = "0") -> DataFrame:
    """Add ``out``, the smallest ranked hash of each full window of a text whose characters count from ``first``.

    From the beginning of a whole text there is at least one window, however short.
    """
    ranked = f"_ranked_{out}"
    hashed = f"shiftleft(xxhash64(u) & 4294967295, {_PLACE_BITS}) | ({_PLACES} - (i + {first}) % {_PLACES})"
    # A search for runs may stop inside a character of two units; no run begins there.
    runs = F.regexp_extract_all(text, F.lit(rf"(?s)(?![\x{{DC00}}-\x{{DFFF}}])(?=(.{{{GRAM}}}))"), F.lit(1))
    none = F.array().cast("array<string>")
    short = F.when((F.col(text) == "") | (F.expr(first) > 0), none).otherwise(F.array(text))
    df = df.withColumn(f"_runs_{out}", F.when(F.length(text) >= GRAM, runs).otherwise(short))
    df = df.withColumn(ranked, F.expr(f"transform(_runs_{out}, (u, i) -> {hashed})"))
    # Minima over two, four and eight neighbours; past the end there is nothing to compare with.
    steps, step = [ranked], 1
    while step < WINDOW:
        steps.append(f"{ranked}_{step}")
        df = df.withColumn(steps[-1], F.expr(f"zip_with({steps[-2]}, slice({steps[-2]}, {step + 1}, 2147483647), (a, b) -> least(a, b))"))
        step *= 2
    last = steps[-1]
    full = f"slice({last}, 1, greatest(size({last}) - {WINDOW - 1}, if({first} > 0, 0, 1)))"
    return df.withColumn(out, F.expr(full)).drop(f"_runs_{out}", *steps)


def fingerprint(df: DataFrame, text: str, out: str, edited: tuple[str, str, str] | None = None) -> DataFrame:
    """Add ``out``, the kept hashes of a text column with their positions, in text order.

    Each entry holds a 32-bit hash above a 24-bit position.  A text of fewer
    characters than a run or window has one entry; null, empty and blank texts have none.

    ``edited`` names a changed form of the text, the number of leading characters
    that both share, and a column to add for its fingerprint.  Only the windows
    that touch the change are hashed anew.
    """

    def body(column: str):
        return F.when(F.col(column).rlike(r"\S"), F.col(column)).otherwise("")

    df = _windows(df.withColumn("_body", body(text)), "_body", "_whole")
    if edited:
        changed, shared, changed_out = edited
        untouched = F.greatest(F.lit(0), F.col(shared) - (GRAM + WINDOW - 2))
        both = (F.col("_body") != "") & F.col(changed).rlike(r"\S")
        df = df.withColumn("_first", F.when(both, untouched).otherwise(0).cast("int"))
        df = df.withColumn("_rest", F.expr(f"substring({changed}, _first + 1)")).withColumn("_rest", F.when(F.col("_first") > 0, F.col("_rest")).otherwise(body(changed)))
        df = _windows(df, "_rest", "_new", "_first")
        df = df.withColumn(changed_out, F.expr("array_distinct(concat(slice(_whole, 1, _first), _new))")).drop("_first", "_rest", "_new")
    return df.withColumn(out, F.array_distinct("_whole")).drop("_body", "_whole")


def places(kept: str) -> Column:
    """Hash and character position of each entry."""
    return F.expr(
        f"transform({kept}, x -> struct(shiftright(x, {_PLACE_BITS}) as hash, {_PLACES} - (x & {_PLACES}) as place))"
    )


def hashes(kept: str) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.expr(f"array_distinct(transform({kept}, x -> shiftright(x, {_PLACE_BITS})))")


def as_text(found: str) -> Column:
    """Hashes as hexadecimal words."""
    return F.expr(f"array_join(transform({found}, x -> hex(x)), ' ')")


def likeness(a: str, b: str) -> Column:
    """Shared part of two sets of hashes, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either > 0, shared / either).otherwise(F.lit(1.0))


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Lay documents out so that each is followed by the next one by ``doc_id``, and the last by the first.

    Documents go to ranges of ids.  The first document of a range is copied to
    the end of the range before it (``copied`` is true there), so following rows
    never have to be looked for elsewhere, and no task sees the whole order.
    Rows with one id are ordered by their text.  Returns the rows and the window
    to use ``lead`` over.  The window needs the columns ``copied``, ``_part``,
    ``_place`` and ``_order``; while they are kept, it can be used again without
    sorting rows that have grown since.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    marks = docs.agg(F.percentile_approx(place, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    marks = sorted(set(marks))
    part = F.size(F.filter(F.lit(marks).cast("array<long>"), lambda m: m < place)) if marks else F.lit(0)
    rows = docs.withColumn("_place", place).withColumn("_part", part)
    firsts = sorted((r._part, r.first) for r in rows.groupBy("_part").agg(F.min("_place").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    copies = docs.sparkSession.createDataFrame(list(before.items()), "_place long, _before int")
    rows = rows.join(F.broadcast(copies), "_place", "left").withColumn(
        "_seat",
        F.explode(
            F.expr(
                "filter(array(struct(_part as part, false as copied), struct(_before as part, true as copied)),"
                " x -> x.part is not null)"
            )
        ),
    )
    rows = rows.select(
        *docs.columns, "_place", F.xxhash64("text").alias("_order"), F.col("_seat.part").alias("_part"), F.col("_seat.copied").alias("copied")
    )
    return rows, Window.partitionBy("_part").orderBy("copied", "_place", "_order")
