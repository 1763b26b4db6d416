"""First-occurrence logic without windows over hot keys.

A window partitioned by a key sends every row of that key to one task; when
one key holds a third of the feed, that task does a third of the work. Here
the first position per key is found with an aggregate (partial aggregation
collapses a hot key on the map side) and joined back on the row identity. That
is unique, so neither a hot key nor rows without a key gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.jsonl import unwrapped_json, wrapped_json
from tollgate.sources.tables import ROW_ID, ensure_row_id


def position(order_cols: Sequence[str]) -> Column:
    """An orderable struct of the ordering columns plus the row identity."""
    return F.struct(*[F.col(c) for c in order_cols], F.col(ROW_ID))


def flag_first(df: DataFrame, key: Column, order_cols: Sequence[str], out: str = "is_first") -> DataFrame:
    """Add ``out``: true on the first row of each non-null key, false on later ones.

    Rows whose key is null get null. Ties in ``order_cols`` (exact repeats) are
    broken by the row identity, so exactly one row per key is first.
    """
    df = ensure_row_id(df).withColumn("_key", key)
    df = df.withColumns({"_row": F.col(ROW_ID)["i"], "_file": F.col(ROW_ID)["f"]})
    firsts = (
        df.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min(position(order_cols))[ROW_ID].alias("_id"))
        .select(F.col("_id.i").alias("_row"), F.col("_id.f").alias("_file"), F.lit(True).alias("_found"))
    )
    # One row per key: about as many as the table has, whatever size the planner expects, so never a broadcast.
    joined = df.join(firsts.hint("merge"), on=["_row", "_file"], how="left")
    return joined.withColumn(
        out, F.when(F.col("_key").isNotNull(), F.coalesce("_found", F.lit(False)))
    ).drop("_key", "_row", "_file", "_found")


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], last: bool = False) -> DataFrame:
    """One row per key: the first (or last) in ``order_cols`` order, ties by row identity.

    A pure aggregate (``min``/``max`` of a struct), so a hot key is combined
    map-side before the shuffle. Null keys form one group, as in SQL grouping.
    """
    df = ensure_row_id(df)
    payload = [c for c in df.columns if c not in key_cols]
    ordered = F.struct(position(order_cols).alias("_pos"), F.struct(*[F.col(c) for c in payload]).alias("_row"))
    agg = F.max(ordered) if last else F.min(ordered)
    picked = df.groupBy(*key_cols).agg(agg.alias("_pick"))
    return picked.select(*key_cols, *[F.col(f"_pick._row.{c}").alias(c) for c in payload])


def computed_once(df: DataFrame, *exprs: Column) -> DataFrame:
    """Append columns whose expressions are evaluated exactly once per row.

    The optimizer inlines aliases into later projections and pushes filters
    through projections by substituting the expression; for costly
    expressions (JSON parsing, regex splitting) that repeats the work and
    swells generated code. A one-element ``inline`` generator is a boundary
    neither rewrite crosses, and it costs one array per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*exprs))))


def parsed_once(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Append ``strict_json`` of a text, with a single parse per row."""
    df = computed_once(df, wrapped_json(text).alias("_wrapped"))
    return computed_once(df, unwrapped_json(F.col("_wrapped")).alias(name)).drop("_wrapped")
