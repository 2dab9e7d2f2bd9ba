"""One normalization run over a folder of input tables, built lazily.

``FilingRun`` wires the operators together once so every job reads the same
definitions: the landed store, annual candidates, resolved cells, the
normalized statements, the star schema and the shared views.  Nothing is
computed until a job asks for a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings as S
from ledgerlake.operators import derive, landing, registry, resolve
from ledgerlake.plans import semantic
from ledgerlake.schemas import FACT_COLUMNS, LANDED_COLUMNS
from ledgerlake.sources import documents as D
from ledgerlake.sources.tables import FilingTables, read_filing_tables

MEASURE_PREFIX = "measure:"


class FilingRun:
    """Lazy DataFrames of one run; years default to the standard scope."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        tables: FilingTables | None = None,
        first_year: int = S.FIRST_FISCAL_YEAR,
        last_year: int = S.LAST_FISCAL_YEAR,
        as_of: str | None = None,
        landed_store: str | None = None,
    ):
        self.spark = spark
        self.landed_store = landed_store
        self.tables = tables if tables is not None else read_filing_tables(spark, data_dir)
        self.documents = self.tables.filer_documents
        self.first_year = first_year
        self.last_year = last_year
        self.as_of = as_of

    # --- inputs -------------------------------------------------------------
    @property
    def tag_map(self) -> DataFrame:
        return self.tables.line_item_tags

    @cached_property
    def winners(self) -> DataFrame:
        return D.winners_for_join(self.documents)

    @cached_property
    def registry(self) -> DataFrame:
        return registry.valid_registry(self.tables.filers)

    def landed(self, where=None, distinct: bool = True, columns: tuple[str, ...] = LANDED_COLUMNS) -> DataFrame:
        if self.landed_store is not None:
            rows = landing.read_landed_store(self.spark, self.landed_store)
            return (rows if where is None else rows.where(where)).select(*columns)
        return landing.land_company_facts(
            self.documents, self.tables.fact_points, where=where, distinct=distinct, winners=self.winners, columns=columns
        )

    @cached_property
    def tickers_with_data(self) -> DataFrame:
        if self.landed_store is not None:
            # The register lists every ticker with landed rows or a landed document.
            return landing.read_register(self.spark, self.landed_store).select("ticker").distinct()
        return landing.tickers_with_data(self.tables.fact_points, self.winners)

    @cached_property
    def companies(self) -> DataFrame:
        """Valid registry entries that have a winning document or landed rows."""
        return self.registry.join(self.tickers_with_data, "ticker", "left_semi")

    # --- resolution ---------------------------------------------------------
    def annual(self, distinct: bool = False, units: tuple[str, ...] = S.REPORTING_UNITS) -> DataFrame:
        """Datapoints that can feed an annual value, with parsed dates."""
        predicate = resolve.annual_filing_predicate(self.first_year, self.last_year, units=units)
        annual = resolve.filter_annual_filings(
            self.landed(where=predicate, distinct=distinct), self.first_year, self.last_year, units=units
        )
        if self.as_of is not None:
            annual = annual.where(F.col("filed_date") <= F.lit(self.as_of).cast("date"))
        return annual

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve.resolve_line_items(self.annual(), self.tag_map)

    @property
    def reported(self) -> DataFrame:
        """Resolved cells that reach the statements: emitted items of companies in scope."""
        emitted = F.broadcast(resolve.emitted_items(self.tag_map))
        return self.resolved.join(emitted, "line_item").join(self.companies, "ticker", "left_semi")

    def filled_with(self, *measures: tuple[str, str, str, str], per_share: tuple[str, ...] = ()) -> DataFrame:
        """``filled`` with more cells: further ``measures`` (name, tag, unit, fact type),
        and the line items ``per_share`` read from amounts per share.

        The added cells are named with ``MEASURE_PREFIX`` before the name.  All
        cells come from one pass over the landed datapoints.
        """
        items = self.tag_map.select("tag", "line_item", "fact_type", "priority")
        name = F.concat(F.lit(MEASURE_PREFIX), "line_item").alias("line_item")
        tags = items.withColumn("unit", F.explode(F.array(*map(F.lit, S.REPORTING_UNITS)))).unionByName(
            items.where(F.col("line_item").isin(*per_share)).select(
                "tag", name, "fact_type", "priority", F.lit(S.PER_SHARE_UNIT).alias("unit")
            )
        )
        for measure, tag, unit, fact_type in measures:
            added = self.spark.range(1).select(
                F.lit(tag).alias("tag"),
                F.lit(MEASURE_PREFIX + measure).alias("line_item"),
                F.lit(fact_type).alias("fact_type"),
                F.lit(1).alias("priority"),
                F.lit(unit).alias("unit"),
            )
            tags = tags.unionByName(added)
        units = {*S.REPORTING_UNITS, *(unit for _, _, unit, _ in measures), *([S.PER_SHARE_UNIT] if per_share else [])}
        cells = resolve.resolve_line_items(self.annual(units=tuple(sorted(units))), tags)
        return derive.filled_company_years(cells, self.companies, self.first_year, self.last_year)

    # --- statements ---------------------------------------------------------
    @cached_property
    def filled(self) -> DataFrame:
        return derive.filled_company_years(self.resolved, self.companies, self.first_year, self.last_year)

    @cached_property
    def statements(self) -> DataFrame:
        return derive.statement_rows(self.filled, self.tag_map)

    @cached_property
    def fact(self) -> DataFrame:
        return self.statements.select(*FACT_COLUMNS)

    @cached_property
    def dim_company(self) -> DataFrame:
        return registry.dim_company(self.registry)

    @cached_property
    def dim_line_item(self) -> DataFrame:
        return registry.dim_line_item(self.tag_map)

    # --- shared views ---------------------------------------------------------
    @cached_property
    def views(self) -> dict[str, DataFrame]:
        return semantic.semantic_views(self.fact, self.dim_company)

    @property
    def metrics(self) -> DataFrame:
        return self.views["company_year_metrics"]
