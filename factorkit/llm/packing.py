"""Pack tokenised documents into training windows by Karmarkar-Karp differencing.

Documents are cut where a window ends; what is left of each is cut again into
short pieces of equal length, since many small pieces balance better than few
large ones.  Pieces are dealt into batches at random, and each batch is
balanced over as few windows as hold it: two partial partitions with opposing
imbalances are merged again and again, and one more window is used whenever the
largest exceeds the capacity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from factorkit.llm import packing_kernel
from factorkit.llm.common import saved
from factorkit.operators._shipping import ship_by_value

ship_by_value(packing_kernel)

BATCH_PIECES = 1024
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def pieces(docs: DataFrame, ranks_path: str, window: int = 1024, short: int = 256, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document (``doc_id``, ``text``), each document ending in ``end_id``.

    A piece has its place in the document (``start``), its ``length``, the CRC-32
    of its ids and, with ``keep_ids``, the ids themselves (little-endian unsigned
    32-bit).  A null text counts as empty, which leaves the end id alone.
    """
    cut = packing_kernel.piece_batches(ranks_path, window, short, end_id, keep_ids)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Assign every piece to a sequence of at most ``window`` ids.

    Adds ``sequence_id`` and ``offset``, the gapless place in the sequence.  Equal
    pieces of repeated documents are packed one by one, and batches stay even
    however many pieces share an id or have none; an empty table gives an empty
    result.
    """
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    # Stored with the pieces, so that a task that runs again deals them alike.
    pieces = saved(pieces.withColumn("batch", F.xxhash64(F.lit(5), F.monotonically_increasing_id())), "pieces")
    batches = max(1, pieces.count() // BATCH_PIECES)
    dealt = pieces.withColumn("batch", F.pmod("batch", F.lit(batches)))
    return dealt.groupBy("batch").applyInArrow(packing_kernel.batch_packer(window), schema)
