"""Deal documents into shards that all have the corpus's mixture of sources.

Rows of each source are put into a seeded random order. A row's place in that
order, as a fraction of its source, spreads every source evenly over [0, 1);
sorting all rows by the fraction interleaves the sources in proportion, and
cutting the sorted rows into equal runs gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.tables import numbered, small_side, written


def interleaved_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shard sizes differ by one row at most, and each source's share of a shard
    from the exact proportion by a few rows. Rows without a source form a source of
    their own. Rows are told apart by ``key``; rows with equal keys stay in the
    table and take neighbouring places. An empty table stays empty. Pass only
    the columns needed: all of them are moved twice. Columns named ``_group``,
    ``_shuffle``, ``_place``, ``_first``, ``_rows``, ``_fraction`` and ``_at``
    are used inside and must not exist in ``rows``.
    """
    grouped = rows.withColumn("_group", F.xxhash64(F.lit(seed), source)).withColumn("_shuffle", F.xxhash64(F.lit(seed), key))
    by_source = numbered(grouped, ["_group", "_shuffle", key], "_place", "sources")
    sources = written(by_source.groupBy("_group").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows")), "source-sizes")
    # Each source begins at an offset of its own, so that equally large ones don't come in bunches.
    offset = (F.pmod("_group", F.lit(1000)) + 0.5) / 1000
    fractions = by_source.join(small_side(sources), "_group").withColumn(
        "_fraction", (F.col("_place") - F.col("_first") + offset) / F.col("_rows")
    )
    total = sources.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    mixed = numbered(fractions, ["_fraction", "_group", "_shuffle", key], "_order", "interleaved")
    # Whole-number arithmetic: the first place of shard s is ceil(s * total / shards).
    shard = F.expr(f"cast(_order * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return mixed.withColumn("shard", shard).withColumn("slot", F.col("_order") - first).drop(
        "_group", "_shuffle", "_place", "_first", "_rows", "_fraction", "_order"
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Where each document goes when the corpus is split into shards of equal row counts.

    ``size`` is the UTF-8 length of the text plus 16 bytes of framing and
    ``text_crc32`` its checksum; both treat a missing text as empty.
    ``grown_shard`` is null: places depend on all rows, so a different number
    of shards means a new split.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleaved_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
