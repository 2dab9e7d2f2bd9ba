"""What reported values say about tags: sums that hold and tags that mean the same.

Values are compared within one context: the tags of one company for one period.
A context holds as many values as a report has tags, however many companies there
are.  Relations are first found where values agree; then the contexts that could
have shown them are counted for these relations only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import settings as S
from ledgerlake.functions.dates import parse_date

LEAST_COMPANIES = 2
LEAST_SHARE = 0.5
REPORTED_IN = ("ticker", "accession_number", "period_start", "period_end")
OF_PERIOD = ("ticker", "period_start", "period_end")


def annual_report_predicate() -> Column:
    """Row filter of values that can show a relation (pushed to the scan)."""
    return (F.col("form") == S.ANNUAL_FORM) & F.col("value").isNotNull() & (F.col("value") != 0)


def _dated(landed: DataFrame) -> DataFrame:
    start, end = parse_date("period_start"), parse_date("period_end")
    usable = landed.where(annual_report_predicate() & end.isNotNull() & (F.col("period_start").isNull() | start.isNotNull()))
    return usable.withColumns({"period_start": start, "period_end": end})


def _contexts(landed: DataFrame, within: tuple[str, ...], first: Column) -> DataFrame:
    """Each context's tags with one value, that of the row that comes first."""
    key = ("taxonomy", "unit", *within)
    values = _dated(landed).groupBy(*key, "tag").agg(F.min_by("value", first).alias("value"))
    cells = F.sort_array(F.collect_list(F.struct("tag", "value")))
    return values.groupBy(*key).agg(cells.alias("cells")).select("taxonomy", "unit", "ticker", F.col("cells.tag").alias("tags"), "cells")


def _supported(agreeing: DataFrame, key: list[str], count: str) -> DataFrame:
    """Relations that hold for enough companies, with how often they hold.

    ``seen`` adds up to contexts known to have all the tags, though not to all such
    contexts.  A relation that holds in too few of these can't reach the least share.
    Chance agreements of a few companies, of which large stores have very many, end here.
    """
    return (
        agreeing.groupBy(*key, "ticker")
        .agg(F.count("*").alias("n"), F.sum("seen").alias("seen"))
        .groupBy(*key)
        .agg(F.sum("n").alias(count), F.count("*").alias("companies"), F.sum("seen").alias("seen"))
        .where((F.col("companies") >= LEAST_COMPANIES) & (F.col(count) >= LEAST_SHARE * F.col("seen")))
        .drop("seen")
    )


def _possible(contexts: DataFrame, relations: DataFrame, tags: list[str], count: str) -> DataFrame:
    """The relations with how many contexts have all their tags.

    Contexts with the same tags are counted together.  Each pair of their tags
    meets only the relations that begin with it.
    """
    sets = contexts.groupBy("taxonomy", "unit", "tags").agg(F.count("*").alias("_contexts"))
    first, second, *others = tags
    pairs = sets.select("*", F.posexplode("tags").alias("_place", first)).select(
        "*", F.explode(F.slice("tags", F.col("_place") + 2, F.size("tags"))).alias(second)
    )
    met = pairs.join(F.broadcast(relations), ["taxonomy", "unit", first, second])
    for tag in others:
        met = met.where(F.array_contains("tags", F.col(tag)))
    return met.groupBy(*relations.columns).agg(F.sum("_contexts").alias(count))


@lru_cache(maxsize=256)
def _pairs(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs among ``size`` tags."""
    return np.triu_indices(size, 1)


def _slots(amounts: np.ndarray) -> np.ndarray:
    """A 16-bit hash of each amount; round amounts are spread as well as others."""
    return (amounts * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


def _sums(cells: pa.Array) -> Iterator[list[tuple[str, str, str]]]:
    """For each context the tags (a, b, total) with a + b = total.

    Amounts are compared as 128-bit integers, in two halves.  Most pairs add up to
    an amount whose hash no tag has, so only the others are searched for.
    """
    taken = np.zeros(2**16, bool)
    bounds, all_tags = cells.offsets.to_pylist(), cells.values.field("tag").to_pylist()
    lows, highs = np.frombuffer(cells.values.field("value").buffers()[1], dtype="<u8").reshape(-1, 2).T.copy()
    for start, end in zip(bounds, bounds[1:]):
        tags, low, high = all_tags[start:end], lows[start:end], highs[start:end]
        a, b = _pairs(len(tags))
        low_sum = low[a] + low[b]
        slots = _slots(low)
        taken[slots] = True
        likely = np.flatnonzero(taken[_slots(low_sum)])
        taken[slots] = False
        a, b, low_sum = a[likely], b[likely], low_sum[likely]
        high_sum = high[a] + high[b] + (low_sum < low[a])
        order = np.argsort(low, kind="stable")
        first, last = (np.searchsorted(low[order], low_sum, side=side) for side in ("left", "right"))
        found = []
        for pair in np.flatnonzero(last > first).tolist():
            for total in order[first[pair] : last[pair]].tolist():
                if high[total] == high_sum[pair] and total not in (a[pair], b[pair]):
                    found.append((tags[a[pair]], tags[b[pair]], tags[total]))
        yield found


def _with_seen(found: Iterator[list[tuple[str, str, str]]], kinds: list, cells: pa.Array) -> Iterator[list[tuple[str, str, str, int]]]:
    """Adds to each sum, where it is first found, how many contexts of its kind here have all its tags."""
    place = np.repeat(np.arange(len(cells)), np.diff(cells.offsets))
    tags = cells.values.field("tag")[cells.offsets[0].as_py() : cells.offsets[-1].as_py()].dictionary_encode()
    order = np.argsort(tags.indices, kind="stable")
    ends = np.cumsum(np.bincount(tags.indices, minlength=len(tags.dictionary)))

    def as_bits(places: np.ndarray) -> int:
        marks = np.zeros(len(cells), bool)
        marks[places] = True
        return int.from_bytes(np.packbits(marks).tobytes())

    having = {tag: as_bits(place[each]) for tag, each in zip(tags.dictionary.to_pylist(), np.split(order, ends[:-1]))}
    of_kind = {kind: as_bits(np.array([other == kind for other in kinds])) for kind in set(kinds)}
    counted = set()
    for kind, sums in zip(kinds, found):
        rows = []
        for a, b, total in sums:
            new = (kind, a, b, total) not in counted
            counted.add((kind, a, b, total))
            rows.append((a, b, total, (having[a] & having[b] & having[total] & of_kind[kind]).bit_count() if new else 0))
        yield rows


def statement_formulas(landed: DataFrame) -> DataFrame:
    """Sums of two tags that give a third in the annual reports of several companies."""
    triple = ["tag_a", "tag_b", "total_tag"]
    found = pa.list_(pa.struct([*((name, pa.string()) for name in triple), ("seen", pa.int64())]))

    @F.arrow_udf("array<struct<tag_a:string,tag_b:string,total_tag:string,seen:long>>")
    def sums(taxonomy: pa.Array, unit: pa.Array, cells: pa.Array) -> pa.Array:
        kinds = list(zip(taxonomy.to_pylist(), unit.to_pylist()))
        return pa.array(_with_seen(_sums(cells), kinds, cells), found)

    contexts = _contexts(landed, REPORTED_IN, F.col("pos"))
    holding = contexts.select("taxonomy", "unit", "ticker", F.inline(sums("taxonomy", "unit", "cells")))
    supported = _supported(holding, ["taxonomy", "unit", *triple], "holding")
    share = F.col("holding") / F.col("cases")
    return (
        _possible(contexts, supported, triple, "cases")
        .where(share >= LEAST_SHARE)
        .select("taxonomy", "unit", *triple, "cases", "holding", "companies", share.alias("share"))
    )


def equivalent_tags(landed: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Tags under which several companies report equal values for the same periods."""
    filed = parse_date("filed")
    contexts = _contexts(landed, OF_PERIOD, F.struct(filed.isNull(), filed, "pos"))
    pair = ["tag_a", "tag_b"]
    later = F.filter("cells", lambda cell: (cell["tag"] > F.col("cell.tag")) & (cell["value"] == F.col("cell.value")))
    agreeing = (
        contexts.select("taxonomy", "unit", "ticker", "cells", F.explode("cells").alias("cell"))
        .select("taxonomy", "unit", "ticker", F.col("cell.tag").alias("tag_a"), F.explode(later["tag"]).alias("tag_b"))
        .withColumn("seen", F.lit(1))
    )
    supported = _supported(agreeing, ["taxonomy", "unit", *pair], "equal")
    found = _possible(contexts, supported, pair, "compared").where(F.col("equal") >= LEAST_SHARE * F.col("compared"))
    for side in ("a", "b"):
        items = tag_map.select(
            F.lit(S.GAAP_TAXONOMY).alias("taxonomy"), F.col("tag").alias(f"tag_{side}"), F.col("line_item").alias(f"line_item_{side}")
        )
        found = found.join(F.broadcast(items), ["taxonomy", f"tag_{side}"], "left")
    return found.select("taxonomy", "unit", *pair, "line_item_a", "line_item_b", "compared", "equal", "companies")


def gap_proposals(missing: DataFrame, formulas: DataFrame, annual: DataFrame, tag_map: DataFrame) -> DataFrame:
    """A value for each missing statement cell that a formula's other two tags give.

    ``missing`` are the cells, ``formulas`` rows of ``statement_formulas`` and
    ``annual`` the datapoints that can feed annual values.  Of several formulas the
    one that holds most often counts, then the one of most companies.
    """
    formulas = formulas.where((F.col("taxonomy") == S.GAAP_TAXONOMY) & F.col("unit").isin(*S.REPORTING_UNITS))
    solutions = F.array(
        F.struct(F.col("total_tag").alias("missing_tag"), F.col("tag_a").alias("one"), F.col("tag_b").alias("other"), F.lit(1).alias("sign")),
        F.struct(F.col("tag_a").alias("missing_tag"), F.col("total_tag").alias("one"), F.col("tag_b").alias("other"), F.lit(-1).alias("sign")),
        F.struct(F.col("tag_b").alias("missing_tag"), F.col("total_tag").alias("one"), F.col("tag_a").alias("other"), F.lit(-1).alias("sign")),
    )
    items = F.broadcast(tag_map.select(F.col("tag").alias("missing_tag"), "line_item", "fact_type"))
    solved = formulas.select("tag_a", "tag_b", "total_tag", "share", "companies", F.inline(solutions)).join(items, "missing_tag")
    needed = solved.select("fact_type", F.explode(F.array("one", "other")).alias("tag")).distinct()
    chosen = Window.partitionBy("ticker", "fiscal_year", "fact_type", "tag").orderBy(
        F.col("period_end_date").desc_nulls_last(), F.col("filed_date").asc_nulls_last(), "pos"
    )
    start = F.when(F.col("fact_type") == "duration", F.col("period_start_date"))
    values = (
        annual.join(needed, "tag")
        .where((F.col("fact_type") == "instant") | F.col("full_year"))
        .withColumn("place", F.row_number().over(chosen))
        .where("place = 1")
        .select("ticker", "fiscal_year", "fact_type", "tag", "value", F.struct(start.alias("start"), "period_end_date").alias("period"))
    )

    def operand(name: str) -> DataFrame:
        return values.withColumnsRenamed({"tag": name, "value": f"{name}_value", "period": f"{name}_period"})

    best = Window.partitionBy("ticker", "fiscal_year", "line_item").orderBy(
        F.desc("share"), F.desc("companies"), "tag_a", "tag_b", "total_tag"
    )
    known = F.col("one_period.period_end_date").isNotNull() & F.col("one_period").eqNullSafe(F.col("other_period"))
    return (
        missing.select("ticker", "fiscal_year", "line_item")
        .join(solved, "line_item")
        .join(operand("one"), ["ticker", "fiscal_year", "fact_type", "one"])
        .join(operand("other"), ["ticker", "fiscal_year", "fact_type", "other"])
        .where(known)
        .withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .select(
            "ticker",
            "fiscal_year",
            "line_item",
            (F.col("one_value") + F.col("sign") * F.col("other_value")).cast("decimal(26,4)").alias("proposed_value"),
            "missing_tag",
            "tag_a",
            "tag_b",
            "total_tag",
            "share",
        )
    )
