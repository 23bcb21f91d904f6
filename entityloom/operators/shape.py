"""Reshaping of semi-structured records: tag lists, facets, reference lists and time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonx


def last_wins_entries(entries: Column, key: str) -> Column:
    """The elements of an array of structs whose ``key`` no later element repeats."""

    def kept(named: Column) -> Column:
        return F.filter(
            named,
            lambda x, i: ~F.exists(F.slice(named, i + 2, F.greatest(F.size(named), F.lit(1))), lambda y: y[key] == x[key]),
        )

    # ``entries`` is often parsed text: as a lambda's argument it is computed once, not again for each of its elements.
    return F.transform(F.array(entries), kept)[0]


def pairs_to_map(pairs: Column, key: str = "Key", value: str = "Value") -> Column:
    """A list of {key, value} structs as a map; a repeated key keeps its last value, null keys are skipped."""
    kept = last_wins_entries(F.filter(pairs, lambda p: p[key].isNotNull()), key)
    return F.coalesce(
        F.map_from_entries(F.transform(kept, lambda p: F.struct(p[key].alias("key"), p[value].alias("value")))),
        F.create_map().cast("map<string,string>"),
    )


def merge_objects(df: DataFrame, group: str, order: str, obj: str) -> DataFrame:
    """Per ``group``: the union of the top-level keys of the VARIANT objects ``obj``, each key's value taken
    from the row with the greatest ``order`` that has it (a JSON null counts as present).

    Keys are exploded and reduced with a map-side combined ``max_by``, so one
    group with very many rows still spreads over all tasks.
    """
    kv = df.select(group, order, F.explode(jsonx.as_map(obj)).alias("_k", "_v"))
    per_key = kv.groupBy(group, "_k").agg(F.max_by("_v", order).alias("_v"))
    return per_key.groupBy(group).agg(
        F.to_variant_object(F.map_from_entries(F.collect_list(F.struct("_k", "_v")))).alias("merged")
    )


def ordered_distinct(values: Column) -> Column:
    """An array without repeats and nulls, keeping first-seen order."""
    return F.array_distinct(F.array_compact(values))


def fixed_windows(start: Column, end: Column, days: int) -> Column:
    """Array of (window_start, window_end) structs of ``days`` days from ``start``, the last cut at ``end``."""
    step = F.expr(f"INTERVAL {days} DAYS")
    starts = F.sequence(start, end - F.expr("INTERVAL 1 MICROSECOND"), step)
    return F.transform(
        starts, lambda s: F.struct(s.alias("window_start"), F.least(s + step, end).alias("window_end"))
    )


def window_index(ts: Column, start: Column, days: int) -> Column:
    """Index of the ``days``-day window from ``start`` holding ``ts``."""
    span = F.lit(days * 86_400_000_000)
    return F.floor((F.unix_micros(ts) - F.unix_micros(start)) / span).cast("bigint")
