"""The company registry: validation, the valid registry and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_FIELDS = ("ticker", "company_name", "cik", "subsector")


def _with_reasons(filers: DataFrame) -> DataFrame:
    entries = filers.select(*REGISTRY_FIELDS).distinct()
    per_ticker = (
        entries.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg((F.count(F.lit(1)) > 1).alias("conflicting"))
    )
    checked = entries.join(per_ticker, "ticker", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("ticker").isNull(), F.lit("missing_ticker")),
            F.when(F.col("company_name").isNull(), F.lit("missing_company_name")),
            F.when(F.col("cik").isNull(), F.lit("missing_cik")),
            F.when(F.col("subsector").isNull(), F.lit("missing_subsector")),
            F.when(F.coalesce(F.col("conflicting"), F.lit(False)), F.lit("conflicting_ticker")),
        )
    )
    return checked.select(*REGISTRY_FIELDS, reasons.alias("reasons"))


def validate_filer_registry(filers: DataFrame) -> DataFrame:
    """Registry entries that cannot be used, each with every reason that applies.

    Exact repeats count once.  An empty registry yields one row with NULL
    fields and the reason 'empty_registry'.
    """
    invalid = _with_reasons(filers).where(F.size("reasons") > 0)
    empty = (
        filers.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 0)
        .select(
            F.lit(None).cast("string").alias("ticker"),
            F.lit(None).cast("string").alias("company_name"),
            F.lit(None).cast("bigint").alias("cik"),
            F.lit(None).cast("string").alias("subsector"),
            F.array(F.lit("empty_registry")).alias("reasons"),
        )
    )
    return invalid.unionByName(empty)


def valid_registry(filers: DataFrame) -> DataFrame:
    """The usable entries: complete and with a ticker no other entry claims."""
    return _with_reasons(filers).where(F.size("reasons") == 0).select(*REGISTRY_FIELDS)


def dim_company(registry: DataFrame) -> DataFrame:
    """Company dimension: ticker, registry name and subsector, exactly as given."""
    return registry.select("ticker", "company_name", "subsector")


def dim_line_item(tag_map: DataFrame) -> DataFrame:
    """Line-item dimension: one row per emitted item; a missing display name
    falls back to the item's own key."""
    return (
        tag_map.where(F.col("emit"))
        .groupBy("line_item")
        .agg(F.min("statement_type").alias("statement_type"), F.min("display_name").alias("display_name"))
        .select(
            "line_item",
            "statement_type",
            F.coalesce(F.col("display_name"), F.col("line_item")).alias("display_name"),
        )
    )


def _node(kind: str, value) -> "F.Column":
    return F.when(value.isNotNull(), F.concat(F.lit(kind + ":"), value.cast("string")))


def registry_entity_groups(filers: DataFrame, fetch_attempts: DataFrame) -> DataFrame:
    """Connected components of tickers and registrant numbers that share a row.

    Nodes are labelled 'ticker:<t>' and 'cik:<n>'; each group is named by its
    smallest label in binary string order.  In each round a node takes the
    smallest label of its neighbours and then that label's own label, until no
    label changes; the second step makes labels leap along chains.  Every round's labels are checkpointed
    to the shared checkpoint folder, which cuts the growing lineage and lets a
    lost executor recompute from the last round instead of the first.
    """
    pairs = filers.select("ticker", "cik").unionByName(fetch_attempts.select("ticker", "cik"))
    ends = pairs.select(_node("ticker", F.col("ticker")).alias("a"), _node("cik", F.col("cik")).alias("b"))
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).where(F.col("node").isNotNull()).distinct()
    links = ends.where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).checkpoint()
    labels = nodes.select("node", F.col("node").alias("group_id")).checkpoint()
    changed = True
    while changed:
        offers = edges.join(labels, edges["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("group_id")
        )
        nearest = labels.unionByName(offers).groupBy("node").agg(F.min("group_id").alias("group_id"))
        onward = labels.select(F.col("node").alias("group_id"), F.col("group_id").alias("onward"))
        updated = (
            nearest.join(onward, "group_id")
            .select("node", F.least("group_id", "onward").alias("group_id"))
            .checkpoint()
        )
        changed = not (
            updated.alias("u")
            .join(labels.alias("l"), "node")
            .where(F.col("u.group_id") != F.col("l.group_id"))
            .isEmpty()
        )
        labels = updated
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(
        F.regexp_extract("node", "^([a-z]+):", 1).alias("node_type"),
        F.regexp_extract("node", "^[a-z]+:(.*)$", 1).alias("node_value"),
        "group_id",
        "group_size",
    )
