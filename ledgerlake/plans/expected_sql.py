"""What the main jobs compute, restated as plain SQL for DuckDB.

Each constant is one self-contained statement over the input tables
(registered as views named after them).  The tests run these statements in
DuckDB and compare their rows with the Spark jobs' rows, which checks the
Spark plans against an independent formulation of the same rules.

Ratios are rounded exactly: amounts have four decimal places, so they are
scaled to integers and divided in 128-bit integer arithmetic with rounding
half away from zero.
"""

from __future__ import annotations


def _exact_ratio(num: str, den: str) -> str:
    """SQL for ``round(num / den, 4)`` half away from zero, NULL for den 0 or NULL."""
    a = f"(({num}) * 10000)::HUGEINT"
    b = f"(({den}) * 10000)::HUGEINT"
    return (
        f"(CASE WHEN ({den}) <> 0 THEN sign({a}) * sign({b}) * "
        f"((20000 * abs({a}) + abs({b})) // (2 * abs({b})))::DOUBLE / 10000 + 0.0 END)"
    )


def _ratio(num: str, den: str) -> str:
    """Unrounded ratio as double, NULL for den 0 or NULL."""
    return f"(CASE WHEN ({den}) <> 0 THEN ({num})::DOUBLE / ({den})::DOUBLE END)"


_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def _date(col: str) -> str:
    return _DATE.format(c=col)


_DOC_TYPE = (
    '{"facts":"MAP(VARCHAR, MAP(VARCHAR, STRUCT(units MAP(VARCHAR, STRUCT('
    '\\"start\\" VARCHAR, \\"end\\" VARCHAR, val DECIMAL(24,4), accn VARCHAR, fy BIGINT, '
    'fp VARCHAR, form VARCHAR, filed VARCHAR, frame VARCHAR)[]))))"}'
)

# Landing: latest usable document per ticker replaces that ticker's landed rows.
LANDED_FACTS_CTES = f"""
docs AS (
    SELECT file_name, fetched_at, body,
           nullif(regexp_extract(file_name, '(?s)^(.+)_companyfacts\\.json$', 1), '') AS ticker
    FROM filer_documents
),
usable AS (
    SELECT * FROM docs
    WHERE ticker IS NOT NULL AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
winners AS (SELECT ticker, max(fetched_at) AS fetched_at FROM usable GROUP BY ticker),
win_docs AS (
    SELECT u.ticker, u.fetched_at, json_transform(u.body, '{_DOC_TYPE}') AS j
    FROM usable u JOIN winners w ON u.ticker = w.ticker AND u.fetched_at = w.fetched_at
),
by_tax AS (SELECT ticker, fetched_at, unnest(map_entries(j.facts)) AS e FROM win_docs),
by_tag AS (SELECT ticker, fetched_at, e.key AS taxonomy, unnest(map_entries(e.value)) AS t FROM by_tax),
by_unit AS (SELECT ticker, fetched_at, taxonomy, t.key AS tag, unnest(map_entries(t.value.units)) AS u FROM by_tag),
by_point AS (
    SELECT ticker, fetched_at, taxonomy, tag, u.key AS unit, u.value AS pts,
           unnest(range(len(u.value))) AS pos
    FROM by_unit
),
doc_points AS (
    SELECT ticker, taxonomy, tag, unit, pos::INTEGER AS pos,
           pts[pos + 1]."start" AS period_start, pts[pos + 1]."end" AS period_end,
           pts[pos + 1].val AS value, pts[pos + 1].accn AS accession_number,
           pts[pos + 1].fy::INTEGER AS fiscal_year, pts[pos + 1].fp AS fiscal_period,
           pts[pos + 1].form AS form, pts[pos + 1].filed AS filed, pts[pos + 1].frame AS frame,
           fetched_at AS landed_at
    FROM by_point
),
landed AS (
    SELECT * FROM doc_points
    UNION ALL
    SELECT DISTINCT ticker, taxonomy, tag, unit, pos, period_start, period_end, value,
           accession_number, fiscal_year, fiscal_period, form, filed, frame, landed_at
    FROM fact_points WHERE ticker NOT IN (SELECT ticker FROM winners)
)"""

def annual_ctes(first: int = 2019, last: int = 2023, as_of: str | None = None) -> str:
    """Annual candidates and resolved cells; ``as_of`` drops later or undated filings."""
    filed_cut = f" AND a.filed_date <= DATE '{as_of}'" if as_of else ""
    return f"""
annual AS (
    SELECT ticker, taxonomy, tag, unit, pos, period_start, period_end, value, accession_number,
           fiscal_year, fiscal_period, form, filed,
           {_date('period_start')} AS period_start_date,
           {_date('period_end')} AS period_end_date,
           {_date('filed')} AS filed_date
    FROM landed
    WHERE taxonomy = 'us-gaap' AND unit = 'USD' AND form = '10-K'
      AND fiscal_year BETWEEN {first} AND {last} AND value IS NOT NULL
),
annual_spans AS (
    SELECT *, (period_end_date - period_start_date)::INTEGER AS span_days,
           coalesce((period_end_date - period_start_date) BETWEEN 330 AND 380, false) AS full_year
    FROM annual
),
candidates AS (
    SELECT a.*, t.line_item, t.fact_type, t.priority
    FROM annual_spans a JOIN line_item_tags t ON a.tag = t.tag
    WHERE (t.fact_type = 'instant' OR (t.fact_type = 'duration' AND a.full_year)){filed_cut}
),
resolved AS (
    SELECT ticker, fiscal_year, line_item, value::DECIMAL(24,4) AS value, tag AS source_tag,
           CASE WHEN fact_type = 'duration' THEN period_start_date END AS period_start,
           period_end_date AS period_end, filed_date, accession_number
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, fiscal_year, line_item
            ORDER BY priority, period_end_date DESC NULLS LAST, filed_date ASC NULLS LAST, pos) AS rn
        FROM candidates
    ) WHERE rn = 1
)"""


ANNUAL_CTES = annual_ctes()

REGISTRY_CTES = """
entries AS (SELECT DISTINCT ticker, company_name, cik, subsector FROM filers),
conflicts AS (SELECT ticker FROM entries WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1),
valid AS (
    SELECT * FROM entries
    WHERE ticker IS NOT NULL AND company_name IS NOT NULL AND cik IS NOT NULL AND subsector IS NOT NULL
      AND ticker NOT IN (SELECT ticker FROM conflicts)
),
dim_company AS (SELECT ticker, company_name, subsector FROM valid)"""

def statement_ctes(first: int = 2019, last: int = 2023) -> str:
    """Company grid, fallbacks and the statement rows for the years in scope."""
    return """
companies AS (
    SELECT ticker FROM valid
    WHERE ticker IN (SELECT ticker FROM winners UNION SELECT ticker FROM fact_points)
),
items AS (SELECT line_item, min(statement_type) AS statement_type FROM line_item_tags WHERE emit GROUP BY line_item),
company_years AS (SELECT c.ticker, y.range::INTEGER AS fiscal_year FROM companies c CROSS JOIN range({first}, {last_plus}) y),
r AS (SELECT ticker, fiscal_year, line_item, value FROM resolved),
wide AS (
    SELECT cy.ticker, cy.fiscal_year,
        max(value) FILTER (WHERE line_item = 'total_revenue') AS rev,
        max(value) FILTER (WHERE line_item = 'cost_of_revenue') AS cost,
        max(value) FILTER (WHERE line_item = 'gross_profit') AS gp,
        max(value) FILTER (WHERE line_item = 'operating_income') AS oi,
        max(value) FILTER (WHERE line_item = 'research_and_development_expense') AS rd,
        max(value) FILTER (WHERE line_item = 'sga_expense') AS sga,
        max(value) FILTER (WHERE line_item = 'total_liabilities') AS tl,
        max(value) FILTER (WHERE line_item = 'current_liabilities') AS cl,
        max(value) FILTER (WHERE line_item = 'noncurrent_liabilities') AS ncl
    FROM company_years cy LEFT JOIN r USING (ticker, fiscal_year)
    GROUP BY cy.ticker, cy.fiscal_year
),
gp_fill AS (
    SELECT ticker, fiscal_year, (rev - cost)::DECIMAL(24,4) AS gp_computed
    FROM wide WHERE gp IS NULL AND rev IS NOT NULL AND cost IS NOT NULL
),
oi_fill AS (
    SELECT w.ticker, w.fiscal_year,
           (coalesce(w.gp, g.gp_computed) - w.rd - w.sga)::DECIMAL(24,4) AS oi_computed,
           (w.gp IS NULL) AS chained,
           coalesce(w.gp, g.gp_computed) AS gp_used
    FROM wide w LEFT JOIN gp_fill g USING (ticker, fiscal_year)
    WHERE w.oi IS NULL AND coalesce(w.gp, g.gp_computed) IS NOT NULL AND w.rd IS NOT NULL AND w.sga IS NOT NULL
),
tl_fill AS (
    SELECT ticker, fiscal_year, (cl + ncl)::DECIMAL(24,4) AS tl_computed
    FROM wide WHERE tl IS NULL AND cl IS NOT NULL AND ncl IS NOT NULL
),
filled AS (
    SELECT ticker, fiscal_year, line_item, value, source_tag FROM resolved
    UNION ALL SELECT ticker, fiscal_year, 'gross_profit', gp_computed, 'COMPUTED: total_revenue - cost_of_revenue' FROM gp_fill
    UNION ALL SELECT ticker, fiscal_year, 'operating_income', oi_computed,
        'COMPUTED: gross_profit - research_and_development_expense - sga_expense' FROM oi_fill
    UNION ALL SELECT ticker, fiscal_year, 'total_liabilities', tl_computed,
        'COMPUTED: current_liabilities + LiabilitiesNoncurrent' FROM tl_fill
),
statements AS (
    SELECT cy.ticker, cy.fiscal_year, i.statement_type, i.line_item, f.value,
           coalesce(f.source_tag, 'MISSING') AS source_tag
    FROM company_years cy CROSS JOIN items i
    LEFT JOIN filled f ON f.ticker = cy.ticker AND f.fiscal_year = cy.fiscal_year AND f.line_item = i.line_item
),
fact_financials AS (SELECT ticker, fiscal_year, line_item, value, source_tag FROM statements)""".format(first=first, last_plus=last + 1)


STATEMENT_CTES = statement_ctes()


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


_ALL = (LANDED_FACTS_CTES, ANNUAL_CTES, REGISTRY_CTES, STATEMENT_CTES)

LAND_COMPANY_FACTS = _with(LANDED_FACTS_CTES) + "\nSELECT * FROM landed"

FILTER_ANNUAL_FILINGS = _with(LANDED_FACTS_CTES, ANNUAL_CTES) + "\nSELECT * FROM annual_spans"

RESOLVE_LINE_ITEMS = _with(LANDED_FACTS_CTES, ANNUAL_CTES) + "\nSELECT * FROM resolved"

NORMALIZE_STATEMENTS = _with(*_ALL) + "\nSELECT * FROM statements"

VALIDATED_REGISTRY = _with(REGISTRY_CTES) + "\nSELECT * FROM dim_company"

GAP_REPORT = _with(*_ALL) + """
SELECT ticker, fiscal_year, statement_type, line_item FROM statements WHERE source_tag = 'MISSING'"""

FALLBACK_VALUES = _with(*_ALL) + """
SELECT w.ticker, w.fiscal_year, 'gross_profit' AS line_item, g.gp_computed AS value,
       'COMPUTED: total_revenue - cost_of_revenue' AS source_tag,
       w.rev AS operand_1, w.cost AS operand_2, NULL::DECIMAL(24,4) AS operand_3, false AS chained
FROM gp_fill g JOIN wide w USING (ticker, fiscal_year)
UNION ALL
SELECT w.ticker, w.fiscal_year, 'operating_income', o.oi_computed,
       'COMPUTED: gross_profit - research_and_development_expense - sga_expense',
       o.gp_used, w.rd, w.sga, o.chained
FROM oi_fill o JOIN wide w USING (ticker, fiscal_year)
UNION ALL
SELECT w.ticker, w.fiscal_year, 'total_liabilities', t.tl_computed,
       'COMPUTED: current_liabilities + LiabilitiesNoncurrent', w.cl, w.ncl, NULL, false
FROM tl_fill t JOIN wide w USING (ticker, fiscal_year)"""

NORMALIZATION_COUNTS = _with(*_ALL) + """
SELECT (SELECT count(*) FROM valid) AS total_companies,
       count(*) AS total_values_attempted,
       count(*) FILTER (WHERE source_tag <> 'MISSING' AND NOT starts_with(source_tag, 'COMPUTED:')) AS resolved_directly,
       count(*) FILTER (WHERE starts_with(source_tag, 'COMPUTED:')) AS resolved_via_fallback,
       count(*) FILTER (WHERE source_tag = 'MISSING') AS missing
FROM statements"""

_PIVOT = """
pivot_{name} AS (
    SELECT ticker, fiscal_year, {cols}
    FROM fact_financials WHERE line_item IN ({items})
    GROUP BY ticker, fiscal_year
)"""


def _pivot(name: str, items: tuple[str, ...]) -> str:
    cols = ",\n        ".join(f"max(value) FILTER (WHERE line_item = '{i}') AS {i}" for i in items)
    return _PIVOT.format(name=name, cols=cols, items=", ".join(f"'{i}'" for i in items))


CASH_FLOW_ANALYSIS = _with(
    *_ALL, _pivot("cf", ("operating_cash_flow", "capital_expenditures", "net_income", "total_revenue"))
) + f"""
SELECT p.ticker, c.company_name, c.subsector, p.fiscal_year,
       p.operating_cash_flow, p.capital_expenditures, p.net_income,
       (p.operating_cash_flow - p.capital_expenditures)::DECIMAL(24,4) AS free_cash_flow,
       {_exact_ratio('p.operating_cash_flow - p.capital_expenditures', 'p.total_revenue')} AS fcf_margin,
       {_exact_ratio('p.operating_cash_flow', 'p.net_income')} AS cash_flow_quality_ratio
FROM pivot_cf p JOIN dim_company c ON c.ticker = p.ticker
ORDER BY p.ticker, p.fiscal_year"""

_CORE_ITEMS = (
    "total_revenue",
    "gross_profit",
    "operating_income",
    "net_income",
    "total_equity",
    "total_assets",
    "current_assets",
    "current_liabilities",
    "total_debt_long_term",
)

CORE_RATIOS = _with(*_ALL, _pivot("core", _CORE_ITEMS)) + f"""
SELECT p.ticker, c.company_name, c.subsector, p.fiscal_year,
       {_exact_ratio('p.gross_profit', 'p.total_revenue')} AS gross_margin,
       {_exact_ratio('p.operating_income', 'p.total_revenue')} AS operating_margin,
       {_exact_ratio('p.net_income', 'p.total_revenue')} AS net_margin,
       {_exact_ratio('p.net_income', 'p.total_equity')} AS return_on_equity,
       {_exact_ratio('p.net_income', 'p.total_assets')} AS return_on_assets,
       {_exact_ratio('p.current_assets', 'p.current_liabilities')} AS current_ratio,
       (p.current_assets - p.current_liabilities)::DECIMAL(24,4) AS working_capital,
       {_exact_ratio('p.total_debt_long_term', 'p.total_equity')} AS debt_to_equity,
       {_exact_ratio('p.total_debt_long_term', 'p.total_assets')} AS debt_to_assets
FROM pivot_core p JOIN dim_company c ON c.ticker = p.ticker
ORDER BY p.ticker, p.fiscal_year"""

TREND_ANALYSIS = _with(*_ALL, _pivot("trend", ("total_revenue", "net_income"))) + f"""
, lagged AS (
    SELECT *, lag(total_revenue) OVER w AS prev_rev, lag(net_income) OVER w AS prev_ni,
           max(total_revenue) FILTER (WHERE fiscal_year = 2019) OVER (PARTITION BY ticker) AS rev_start,
           max(total_revenue) FILTER (WHERE fiscal_year = 2023) OVER (PARTITION BY ticker) AS rev_end
    FROM pivot_trend WINDOW w AS (PARTITION BY ticker ORDER BY fiscal_year)
)
SELECT l.ticker, c.company_name, c.subsector, l.fiscal_year, l.total_revenue, l.net_income,
       {_exact_ratio('l.total_revenue - l.prev_rev', 'l.prev_rev')} AS revenue_yoy_growth,
       {_exact_ratio('l.net_income - l.prev_ni', 'l.prev_ni')} AS net_income_yoy_growth,
       CASE WHEN l.rev_start <> 0 AND l.rev_end::DOUBLE / l.rev_start::DOUBLE >= 0
            THEN round(power(l.rev_end::DOUBLE / l.rev_start::DOUBLE, 0.25) - 1, 4) + 0.0 END AS revenue_cagr_5yr
FROM lagged l JOIN dim_company c ON c.ticker = l.ticker
ORDER BY l.ticker, l.fiscal_year"""

PEER_RANKING = _with(*_ALL, _pivot("peer", ("total_revenue", "gross_profit", "net_income"))) + f"""
, margins AS (
    SELECT p.*, c.company_name, c.subsector,
           {_ratio('p.gross_profit', 'p.total_revenue')} AS gm,
           {_ratio('p.net_income', 'p.total_revenue')} AS nm
    FROM pivot_peer p JOIN dim_company c ON c.ticker = p.ticker
),
ranked AS (
    SELECT *,
           quantile_cont(gm, 0.5) OVER g AS med_gm,
           quantile_cont(nm, 0.5) OVER g AS med_nm,
           percent_rank() OVER (PARTITION BY subsector, fiscal_year ORDER BY gm ASC NULLS LAST) AS pr
    FROM margins WINDOW g AS (PARTITION BY subsector, fiscal_year)
)
SELECT ticker, company_name, subsector, fiscal_year,
       {_exact_ratio('gross_profit', 'total_revenue')} AS gross_margin,
       round(med_gm, 4) + 0.0 AS subsector_median_gross_margin,
       round(gm - med_gm, 4) + 0.0 AS gross_margin_variance_vs_subsector,
       CASE WHEN gm IS NOT NULL THEN round(pr, 4) + 0.0 END AS gross_margin_percentile_in_subsector,
       {_exact_ratio('net_income', 'total_revenue')} AS net_margin,
       round(med_nm, 4) + 0.0 AS subsector_median_net_margin
FROM ranked
ORDER BY subsector, fiscal_year, ticker"""

FETCH_RETRY_OUTCOMES = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts)
SELECT run_id, ticker, cik, count(*)::INTEGER AS attempts, (count(*) - 1)::INTEGER AS retries,
       list(status_code ORDER BY attempt, attempt_id) AS statuses,
       CASE WHEN bool_or(coalesce(status_code = 200, false)) THEN 'succeeded'
            WHEN arg_max({'e': error}, (attempt, requested_at, attempt_id)).e IS NOT NULL THEN 'failed'
            ELSE 'interrupted' END AS outcome,
       arg_max({'e': error}, (attempt, requested_at, attempt_id)).e AS last_error,
       sum(elapsed_ms)::BIGINT AS total_ms
FROM a GROUP BY run_id, ticker, cik"""

DUPLICATE_DATAPOINTS = """
SELECT ticker, taxonomy, tag, unit, pos, count(*) AS copies,
       count(DISTINCT (period_start, period_end, value, accession_number, fiscal_year, fiscal_period,
                       form, filed, frame, landed_at)) = 1 AS identical
FROM fact_points GROUP BY ticker, taxonomy, tag, unit, pos HAVING count(*) > 1"""

VALIDATE_FILER_REGISTRY = """
WITH entries AS (SELECT DISTINCT ticker, company_name, cik, subsector FROM filers),
conflicts AS (SELECT ticker FROM entries WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1),
checked AS (
    SELECT e.*, list_filter([
        CASE WHEN ticker IS NULL THEN 'missing_ticker' END,
        CASE WHEN company_name IS NULL THEN 'missing_company_name' END,
        CASE WHEN cik IS NULL THEN 'missing_cik' END,
        CASE WHEN subsector IS NULL THEN 'missing_subsector' END,
        CASE WHEN ticker IN (SELECT ticker FROM conflicts) THEN 'conflicting_ticker' END], lambda x: x IS NOT NULL) AS reasons
    FROM entries e
)
SELECT ticker, company_name, cik, subsector, reasons FROM checked WHERE len(reasons) > 0
UNION ALL
SELECT NULL, NULL, NULL, NULL, ['empty_registry'] WHERE (SELECT count(*) FROM filers) = 0"""

SKIPPED_COMPANIES = _with(LANDED_FACTS_CTES, REGISTRY_CTES) + """
SELECT ticker, company_name, cik, subsector FROM valid
WHERE ticker NOT IN (SELECT ticker FROM winners UNION SELECT ticker FROM fact_points)"""

DIM_LINE_ITEM = """
SELECT line_item, min(statement_type) AS statement_type, coalesce(min(display_name), line_item) AS display_name
FROM line_item_tags WHERE emit GROUP BY line_item"""

_CLASS = "CASE WHEN source_tag = 'MISSING' THEN 'missing' WHEN starts_with(source_tag, 'COMPUTED:') THEN 'computed' ELSE 'direct' END"

PROVENANCE_BREAKDOWN = _with(*_ALL) + f"""
SELECT statement_type, line_item, {_CLASS} AS provenance, count(*) AS rows, count(DISTINCT ticker) AS companies
FROM statements GROUP BY ALL"""

COMPANY_COVERAGE = _with(*_ALL) + f"""
SELECT ticker,
       count(*) FILTER (WHERE {_CLASS} = 'direct') AS direct,
       count(*) FILTER (WHERE {_CLASS} = 'computed') AS computed,
       count(*) FILTER (WHERE {_CLASS} = 'missing') AS missing,
       (count(*) FILTER (WHERE {_CLASS} = 'missing'))::DOUBLE / count(*) AS missing_rate,
       count(DISTINCT fiscal_year) FILTER (WHERE value IS NOT NULL) AS years_with_any_value
FROM statements GROUP BY ticker"""

BALANCE_SHEET_IDENTITY_CHECK = _with(*_ALL) + """
, w AS (
    SELECT ticker, fiscal_year,
        max(value) FILTER (WHERE line_item = 'total_assets') AS a,
        max(value) FILTER (WHERE line_item = 'total_liabilities') AS l,
        max(value) FILTER (WHERE line_item = 'total_equity') AS e,
        bool_or(line_item = 'total_liabilities' AND starts_with(source_tag, 'COMPUTED:')) AS lc
    FROM statements WHERE line_item IN ('total_assets', 'total_liabilities', 'total_equity')
    GROUP BY ticker, fiscal_year
)
SELECT ticker, fiscal_year, a AS total_assets, l AS total_liabilities, e AS total_equity,
       (a - l - e)::DECIMAL(26,4) AS gap,
       CASE WHEN a <> 0 THEN abs(a - l - e)::DOUBLE / abs(a)::DOUBLE END AS relative_gap,
       lc AS liabilities_computed
FROM w WHERE a IS NOT NULL AND l IS NOT NULL AND e IS NOT NULL"""

GROSS_PROFIT_CONSISTENCY = _with(LANDED_FACTS_CTES, ANNUAL_CTES) + """
, w AS (
    SELECT ticker, fiscal_year,
        max(value) FILTER (WHERE line_item = 'gross_profit') AS gp,
        max(value) FILTER (WHERE line_item = 'total_revenue') AS rev,
        max(value) FILTER (WHERE line_item = 'cost_of_revenue') AS cost
    FROM resolved GROUP BY ticker, fiscal_year
)
SELECT ticker, fiscal_year, gp AS gross_profit, (rev - cost)::DECIMAL(25,4) AS implied,
       (gp - (rev - cost))::DECIMAL(26,4) AS difference,
       CASE WHEN rev <> 0 THEN abs(gp - (rev - cost))::DOUBLE / abs(rev)::DOUBLE END AS relative_difference
FROM w WHERE gp IS NOT NULL AND rev IS NOT NULL AND cost IS NOT NULL"""

_FINANCIAL_ITEMS = (
    "total_revenue",
    "net_income",
    "gross_profit",
    "cost_of_revenue",
    "operating_income",
    "research_and_development_expense",
    "sga_expense",
    "operating_cash_flow",
    "capital_expenditures",
)

METRICS_CTES = (
    """
cyf AS (
    SELECT ticker, fiscal_year, """
    + ",\n        ".join(f"max(value) FILTER (WHERE line_item = '{i}') AS {i}" for i in _FINANCIAL_ITEMS)
    + f"""
    FROM fact_financials GROUP BY ticker, fiscal_year
),
metrics AS (
    SELECT f.*, c.company_name, c.subsector,
        {_ratio('f.gross_profit', 'f.total_revenue')} AS gross_margin,
        {_ratio('f.net_income', 'f.total_revenue')} AS net_margin,
        (f.operating_cash_flow - f.capital_expenditures)::DECIMAL(24,4) AS free_cash_flow,
        {_ratio('f.operating_cash_flow - f.capital_expenditures', 'f.total_revenue')} AS fcf_margin,
        {_ratio('f.operating_cash_flow', 'f.net_income')} AS cash_flow_quality_ratio,
        {_ratio('f.total_revenue - lag(f.total_revenue) OVER w', 'lag(f.total_revenue) OVER w')} AS revenue_yoy_growth,
        {_ratio('f.net_income - lag(f.net_income) OVER w', 'lag(f.net_income) OVER w')} AS net_income_yoy_growth,
        CASE WHEN last_value(f.total_revenue) OVER wf <> 0 AND first_value(f.total_revenue) OVER wf <> 0
              AND max(f.fiscal_year) OVER wf > min(f.fiscal_year) OVER wf
              AND (last_value(f.total_revenue) OVER wf)::DOUBLE / (first_value(f.total_revenue) OVER wf)::DOUBLE >= 0
             THEN power((last_value(f.total_revenue) OVER wf)::DOUBLE / (first_value(f.total_revenue) OVER wf)::DOUBLE,
                        1.0 / (max(f.fiscal_year) OVER wf - min(f.fiscal_year) OVER wf)) - 1 END AS revenue_cagr_5yr
    FROM cyf f JOIN dim_company c ON c.ticker = f.ticker
    WINDOW w AS (PARTITION BY f.ticker ORDER BY f.fiscal_year),
           wf AS (PARTITION BY f.ticker ORDER BY f.fiscal_year RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
medians AS (
    SELECT subsector, fiscal_year, quantile_cont(gross_margin, 0.5) AS median_gross_margin,
           quantile_cont(net_margin, 0.5) AS median_net_margin, count(DISTINCT ticker) AS subsector_company_count
    FROM metrics GROUP BY subsector, fiscal_year
)"""
)

COMPANY_YEAR_FINANCIALS = _with(*_ALL, METRICS_CTES) + "\nSELECT * FROM cyf"

COMPANY_YEAR_METRICS = _with(*_ALL, METRICS_CTES) + "\nSELECT * FROM metrics"

SUBSECTOR_MEDIANS = _with(*_ALL, METRICS_CTES) + "\nSELECT * FROM medians"

PEER_COMPARISON_SELECT = f"""
SELECT m.ticker, m.company_name, m.subsector, m.fiscal_year,
       {_exact_ratio('m.gross_profit', 'm.total_revenue')} AS gross_margin,
       round(s.median_gross_margin, 4) + 0.0 AS subsector_median_gross_margin,
       round(m.gross_margin - s.median_gross_margin, 4) + 0.0 AS gross_margin_variance_vs_subsector,
       CASE WHEN m.gross_margin IS NOT NULL THEN round(percent_rank() OVER (
           PARTITION BY m.subsector, m.fiscal_year ORDER BY m.gross_margin ASC NULLS LAST), 4) + 0.0 END
           AS gross_margin_percentile_in_subsector,
       {_exact_ratio('m.net_income', 'm.total_revenue')} AS net_margin,
       round(s.median_net_margin, 4) + 0.0 AS subsector_median_net_margin,
       s.subsector_company_count,
       s.subsector_company_count > 1 AS peer_comparison_available
FROM metrics m JOIN medians s ON s.subsector = m.subsector AND s.fiscal_year = m.fiscal_year"""

PEER_COMPARISON = _with(*_ALL, METRICS_CTES) + PEER_COMPARISON_SELECT

SUBSECTOR_YEAR_TOTALS = _with(*_ALL, METRICS_CTES) + """
SELECT CASE WHEN GROUPING(subsector) = 1 THEN 'total' WHEN GROUPING(fiscal_year) = 1 THEN 'subsector'
            ELSE 'subsector_year' END AS level,
       subsector, fiscal_year,
       sum(total_revenue)::DECIMAL(38,4) AS total_revenue, sum(net_income)::DECIMAL(38,4) AS net_income,
       sum(operating_cash_flow)::DECIMAL(38,4) AS operating_cash_flow, count(DISTINCT ticker) AS companies
FROM metrics GROUP BY ROLLUP (subsector, fiscal_year)"""

TOP_REVENUE_COMPANIES = _with(*_ALL, METRICS_CTES) + f"""
, ranked AS (
    SELECT subsector, fiscal_year, ticker, total_revenue,
           row_number() OVER (PARTITION BY subsector, fiscal_year ORDER BY total_revenue DESC, ticker) AS rank,
           sum(total_revenue) OVER (PARTITION BY subsector, fiscal_year) AS group_total
    FROM metrics WHERE total_revenue IS NOT NULL
)
SELECT subsector, fiscal_year, rank::INTEGER AS rank, ticker, total_revenue,
       {_ratio('total_revenue', 'group_total')} AS share
FROM ranked WHERE rank <= 10"""

UNMAPPED_TAG_FREQUENCY = _with(LANDED_FACTS_CTES) + """
SELECT taxonomy, tag, unit, count(DISTINCT ticker) AS companies, count(*) AS datapoints,
       min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
FROM (SELECT DISTINCT * FROM landed) l
WHERE form = '10-K'
  AND NOT (taxonomy = 'us-gaap' AND tag IN (SELECT tag FROM line_item_tags))
GROUP BY taxonomy, tag, unit"""

PERIOD_FISCAL_YEAR_MISMATCH = _with(LANDED_FACTS_CTES) + f"""
, r AS (
    SELECT fiscal_year, {_date('period_end')} AS e
    FROM (SELECT DISTINCT * FROM landed) l
    WHERE form = '10-K' AND taxonomy = 'us-gaap' AND fiscal_year IS NOT NULL
), c AS (
    SELECT fiscal_year, count(*) AS rows,
        count(*) FILTER (WHERE e >= make_date(fiscal_year, 1, 1) AND e <= make_date(fiscal_year, 12, 31) + 90) AS same_year,
        count(*) FILTER (WHERE e < make_date(fiscal_year, 1, 1)) AS earlier,
        count(*) FILTER (WHERE e > make_date(fiscal_year, 12, 31) + 90) AS later
    FROM r WHERE e IS NOT NULL GROUP BY fiscal_year
)
SELECT *, (earlier + later)::DOUBLE / rows AS share_other FROM c"""

FILING_LAG = _with(LANDED_FACTS_CTES) + f"""
, r AS (
    SELECT ticker, accession_number, fiscal_year, {_date('period_end')} AS e, {_date('filed')} AS f
    FROM (SELECT DISTINCT * FROM landed) l WHERE form = '10-K'
), ok AS (SELECT * FROM r WHERE e IS NOT NULL AND f IS NOT NULL),
labels AS (
    SELECT ticker, accession_number, fiscal_year, count(*) AS n FROM ok WHERE fiscal_year IS NOT NULL GROUP BY ALL
),
mode AS (SELECT ticker, accession_number, arg_max(fiscal_year, (n, fiscal_year)) AS fiscal_year FROM labels GROUP BY ALL),
span AS (SELECT ticker, accession_number, max(e) AS period_end, min(f) AS filed FROM ok GROUP BY ALL)
SELECT s.ticker, s.accession_number, m.fiscal_year, s.period_end, s.filed, (s.filed - s.period_end)::INTEGER AS lag_days
FROM span s LEFT JOIN mode m USING (ticker, accession_number)"""

MALFORMED_DATES_REPORT = _with(LANDED_FACTS_CTES) + """
, l AS (SELECT DISTINCT * FROM landed)
SELECT ticker, taxonomy, tag, unit, pos, field, raw_text FROM (
    SELECT ticker, taxonomy, tag, unit, pos, 'period_start' AS field, period_start AS raw_text, 1 AS o FROM l
    UNION ALL SELECT ticker, taxonomy, tag, unit, pos, 'period_end', period_end, 2 FROM l
    UNION ALL SELECT ticker, taxonomy, tag, unit, pos, 'filed', filed, 3 FROM l
) WHERE raw_text IS NOT NULL
  AND NOT coalesce(regexp_full_match(raw_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND try_strptime(raw_text, '%Y-%m-%d') IS NOT NULL, false)"""

RESTATED_VALUES = _with(LANDED_FACTS_CTES) + f"""
, r AS (
    SELECT ticker, taxonomy, tag, unit, pos, value, accession_number, period_start IS NULL AS no_start,
           {_date('period_start')} AS ps, {_date('period_end')} AS pe, {_date('filed')} AS fd
    FROM landed WHERE value IS NOT NULL
), ok AS (SELECT * FROM r WHERE pe IS NOT NULL AND fd IS NOT NULL AND (no_start OR ps IS NOT NULL))
SELECT ticker, taxonomy, tag, unit, ps AS period_start, pe AS period_end,
       arg_min(value, (fd, pos)) AS first_value, arg_max(value, (fd, pos)) AS latest_value,
       (arg_max(value, (fd, pos)) - arg_min(value, (fd, pos)))::DECIMAL(25,4) AS change,
       count(DISTINCT value) AS distinct_values, count(DISTINCT accession_number) AS filings
FROM ok GROUP BY ticker, taxonomy, tag, unit, ps, pe HAVING count(DISTINCT value) > 1"""

AMENDMENT_CHANGES = _with(LANDED_FACTS_CTES) + f"""
, l AS (SELECT DISTINCT *, {_date('filed')} AS day FROM landed)
SELECT a.ticker, a.tag, a.unit, a.fiscal_year, a.period_end, a.pos AS amended_pos,
       o.value AS original_value, a.value AS amended_value, (a.day - o.day)::INTEGER AS days_later
FROM l a JOIN l o
  ON a.ticker = o.ticker AND a.taxonomy = o.taxonomy AND a.tag = o.tag AND a.unit = o.unit
 AND a.fiscal_year = o.fiscal_year
 AND a.period_start IS NOT DISTINCT FROM o.period_start AND a.period_end IS NOT DISTINCT FROM o.period_end
WHERE a.form = '10-K/A' AND o.form = '10-K' AND o.value IS NOT NULL AND o.value IS DISTINCT FROM a.value
QUALIFY row_number() OVER (
    PARTITION BY a.ticker, a.taxonomy, a.tag, a.unit, a.pos ORDER BY o.day ASC NULLS LAST, o.pos) = 1"""

RATE_LIMIT_VIOLATIONS = """
WITH a AS (SELECT DISTINCT run_id, attempt_id, requested_at FROM fetch_attempts)
SELECT r.run_id, r.attempt_id, r.requested_at AS window_start, count(*) AS requests
FROM a r JOIN a o ON o.run_id = r.run_id
 AND o.requested_at >= r.requested_at AND o.requested_at < r.requested_at + INTERVAL 1 SECOND
GROUP BY r.run_id, r.attempt_id, r.requested_at HAVING count(*) > 4"""

BACKOFF_VIOLATIONS = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
p AS (
    SELECT cur.run_id, cur.ticker, cur.attempt, cur.attempt_id, cur.requested_at,
           prev.requested_at + to_milliseconds(prev.elapsed_ms) AS prev_end,
           (power(2, cur.attempt - 1) * 1000)::BIGINT AS required_ms
    FROM a cur JOIN a prev ON prev.run_id = cur.run_id AND prev.ticker = cur.ticker AND prev.cik = cur.cik
     AND prev.attempt = cur.attempt - 1
    WHERE cur.attempt > 1 AND (prev.status_code IS NULL OR prev.status_code IN (429, 503))
)
SELECT run_id, ticker, attempt, attempt_id, required_ms,
       floor(date_diff('microsecond', prev_end, requested_at) / 1000)::BIGINT AS actual_ms
FROM p WHERE date_diff('microsecond', prev_end, requested_at) < required_ms * 1000"""

DENSIFY_LINE_ITEMS = _with(*_ALL) + """
SELECT cy.ticker, cy.fiscal_year, i.statement_type, i.line_item, r.value, coalesce(r.source_tag, 'MISSING') AS source_tag
FROM company_years cy CROSS JOIN items i
LEFT JOIN resolved r ON r.ticker = cy.ticker AND r.fiscal_year = cy.fiscal_year AND r.line_item = i.line_item"""

_PICK = """
SELECT ticker, tag, fiscal_year, value, {start} AS period_start, period_end_date AS period_end, filed_date, accession_number, pos
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, tag, fiscal_year
        ORDER BY period_end_date DESC NULLS LAST, filed_date ASC NULLS LAST, pos) AS rn
    FROM annual_spans WHERE {cond} AND tag IN (SELECT tag FROM line_item_tags WHERE fact_type = '{kind}')
) WHERE rn = 1"""

RESOLVE_DURATION_FACTS = _with(LANDED_FACTS_CTES, ANNUAL_CTES) + _PICK.format(
    start="period_start_date", cond="full_year", kind="duration"
)

RESOLVE_INSTANT_FACTS = _with(LANDED_FACTS_CTES, ANNUAL_CTES) + _PICK.format(
    start="NULL::DATE", cond="true", kind="instant"
)

TAG_USAGE_STUDY = _with(LANDED_FACTS_CTES, ANNUAL_CTES) + """
, chosen AS (
    SELECT DISTINCT a.ticker, a.tag, a.fiscal_year FROM annual_spans a JOIN line_item_tags t ON a.tag = t.tag
    WHERE t.fact_type = 'instant' OR a.full_year
), avail AS (SELECT tag, count(*) AS available FROM chosen GROUP BY tag),
won AS (SELECT source_tag AS tag, count(*) AS won, count(DISTINCT ticker) AS companies FROM resolved GROUP BY source_tag)
SELECT t.line_item, t.priority, t.tag, coalesce(w.won, 0) AS won, coalesce(v.available, 0) AS available,
       coalesce(v.available, 0) - coalesce(w.won, 0) AS shadowed, coalesce(w.companies, 0) AS companies
FROM line_item_tags t LEFT JOIN avail v USING (tag) LEFT JOIN won w USING (tag)"""

NORMALIZATION_SUMMARY = _with(*_ALL) + """
SELECT {'start': 2019, 'end': 2023} AS fiscal_years,
       (SELECT count(*) FROM valid) AS total_companies,
       (SELECT coalesce(list(ticker ORDER BY ticker), []) FROM valid
         WHERE ticker NOT IN (SELECT ticker FROM winners UNION SELECT ticker FROM fact_points)) AS companies_skipped,
       count(*) AS total_values_attempted,
       count(*) FILTER (WHERE source_tag <> 'MISSING' AND NOT starts_with(source_tag, 'COMPUTED:')) AS resolved_directly,
       count(*) FILTER (WHERE starts_with(source_tag, 'COMPUTED:')) AS resolved_via_fallback,
       count(*) FILTER (WHERE source_tag = 'MISSING') AS missing,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * (count(*) FILTER (WHERE source_tag = 'MISSING'))::DECIMAL(38,6)
            / count(*), 1)::DOUBLE END AS missing_rate_pct
FROM statements"""

AS_OF_LINE_ITEMS = _with(
    LANDED_FACTS_CTES, annual_ctes(as_of="2022-06-30"), REGISTRY_CTES, STATEMENT_CTES
) + """
SELECT DATE '2022-06-30' AS as_of, * FROM statements"""

PEER_GROUPS_ALL_YEARS = (
    _with(LANDED_FACTS_CTES, annual_ctes(2009, 2024), REGISTRY_CTES, statement_ctes(2009, 2024), METRICS_CTES)
    + PEER_COMPARISON_SELECT
)

_ALL_DOC_POINTS = f"""
all_docs AS (
    SELECT u.file_name, u.fetched_at, u.ticker, json_transform(u.body, '{_DOC_TYPE}') AS j FROM usable u
),
all_tax AS (SELECT file_name, fetched_at, ticker, unnest(map_entries(j.facts)) AS e FROM all_docs),
all_tag AS (SELECT file_name, fetched_at, ticker, e.key AS taxonomy, unnest(map_entries(e.value)) AS t FROM all_tax),
all_unit AS (
    SELECT file_name, fetched_at, ticker, taxonomy, t.key AS tag, unnest(map_entries(t.value.units)) AS u FROM all_tag
),
all_point AS (
    SELECT file_name, fetched_at, ticker, taxonomy, tag, u.key AS unit, u.value AS pts,
           unnest(range(len(u.value))) AS pos
    FROM all_unit
),
all_points AS (
    SELECT file_name, fetched_at, ticker, taxonomy, tag, unit, pos::INTEGER AS pos,
           pts[pos + 1]."start" AS period_start, pts[pos + 1]."end" AS period_end,
           pts[pos + 1].val AS value, pts[pos + 1].accn AS accession_number,
           pts[pos + 1].fy::INTEGER AS fiscal_year, pts[pos + 1].fp AS fiscal_period,
           pts[pos + 1].form AS form, pts[pos + 1].filed AS filed
    FROM all_point
)"""

FLATTEN_COMPANY_FACTS = _with(LANDED_FACTS_CTES, _ALL_DOC_POINTS) + "\nSELECT * FROM all_points"

UNREADABLE_DOCUMENTS = _with(LANDED_FACTS_CTES, _ALL_DOC_POINTS) + """
, counts AS (SELECT file_name, fetched_at, count(*) AS n FROM all_points GROUP BY ALL),
classified AS (
    SELECT d.file_name, d.fetched_at, d.ticker,
           CASE WHEN d.ticker IS NULL THEN 'not_companyfacts'
                WHEN NOT CASE WHEN json_valid(d.body) THEN json_type(d.body) = 'OBJECT' ELSE false END THEN 'unparseable'
                WHEN coalesce(c.n, 0) = 0 THEN 'empty' END AS reason
    FROM docs d LEFT JOIN counts c ON c.file_name = d.file_name AND c.fetched_at = d.fetched_at
),
latest AS (SELECT ticker, max(fetched_at) AS latest FROM usable GROUP BY ticker)
SELECT c.file_name, c.fetched_at, c.ticker, c.reason, coalesce(l.latest > c.fetched_at, false) AS superseded
FROM classified c LEFT JOIN latest l ON l.ticker = c.ticker WHERE c.reason IS NOT NULL"""

LANDED_STORE_FRESHNESS = _with(LANDED_FACTS_CTES, REGISTRY_CTES) + f"""
, tickers AS (SELECT ticker FROM fact_points UNION SELECT ticker FROM usable),
landed_at AS (SELECT ticker, max(landed_at) AS landed_at FROM fact_points GROUP BY ticker),
filed AS (SELECT ticker, max({_date('filed')}) AS latest_filed FROM landed GROUP BY ticker),
latest_doc AS (SELECT ticker, max(fetched_at) AS latest_doc FROM usable GROUP BY ticker)
SELECT t.ticker, a.landed_at, f.latest_filed,
       CASE WHEN a.landed_at IS NULL THEN d.latest_doc IS NOT NULL ELSE coalesce(d.latest_doc > a.landed_at, false) END
           AS newer_document,
       t.ticker IN (SELECT ticker FROM valid) AS registered
FROM tickers t LEFT JOIN landed_at a USING (ticker) LEFT JOIN filed f USING (ticker) LEFT JOIN latest_doc d USING (ticker)"""

INGEST_SUMMARY = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
companies AS (
    SELECT run_id, ticker, cik, bool_or(coalesce(status_code = 200, false)) AS ok,
           arg_max({'e': error}, (attempt, requested_at, attempt_id)).e AS error
    FROM a GROUP BY run_id, ticker, cik
),
runs AS (
    SELECT run_id, max(run_started_at) AS run_started_at,
           arg_max(requested_at + to_milliseconds(elapsed_ms), (requested_at, requested_at + to_milliseconds(elapsed_ms))) AS run_end
    FROM a GROUP BY run_id
)
SELECT r.run_id, r.run_started_at, count(*) AS total_companies,
       coalesce(list(DISTINCT c.ticker ORDER BY c.ticker) FILTER (WHERE c.ok), []) AS succeeded,
       coalesce(list({'ticker': c.ticker, 'cik': c.cik, 'error': c.error} ORDER BY c.ticker, c.cik, c.error)
                FILTER (WHERE NOT c.ok), []) AS failed,
       round_even((date_diff('microsecond', r.run_started_at, r.run_end) / 1000000.0)::DECIMAL(38,6), 1)::DOUBLE
           AS elapsed_seconds
FROM companies c JOIN runs r USING (run_id) GROUP BY r.run_id, r.run_started_at, r.run_end"""

RUN_RESTART_COVERAGE = _with(LANDED_FACTS_CTES) + """
, a AS (SELECT DISTINCT * FROM fetch_attempts),
runs AS (
    SELECT run_id, max(run_started_at) AS run_started_at,
           arg_max({'s': status_code, 'e': error}, (requested_at, attempt_id)) AS last,
           arg_max(requested_at + to_milliseconds(elapsed_ms), (requested_at, requested_at + to_milliseconds(elapsed_ms))) AS run_end
    FROM a GROUP BY run_id
),
pairs AS (
    SELECT s.run_id AS stopped_run_id, r.run_id AS restart_run_id, s.run_started_at AS w0, r.run_end AS w1
    FROM runs s JOIN runs r ON r.run_id = s.run_id + 1
    WHERE s.last.s IS NULL AND s.last.e IS NULL
),
t AS (
    SELECT p.stopped_run_id, p.restart_run_id, p.w0, p.w1, a.ticker,
           bool_or(a.run_id = p.stopped_run_id AND coalesce(a.status_code = 200, false)) AS in_stopped,
           bool_or(a.run_id = p.restart_run_id AND coalesce(a.status_code = 200, false)) AS in_restart
    FROM pairs p JOIN a ON a.run_id IN (p.stopped_run_id, p.restart_run_id)
    GROUP BY ALL
)
SELECT t.stopped_run_id, t.restart_run_id, t.ticker, t.in_stopped, t.in_restart,
       (SELECT count(*) FROM docs d WHERE d.ticker = t.ticker AND d.fetched_at BETWEEN t.w0 AND t.w1) AS documents
FROM t"""

def _key(*cols: str) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce({c}::VARCHAR, '')" for c in cols) + ")"


WAREHOUSE_CTES = """
dim_line_item AS (
    SELECT line_item, min(statement_type) AS statement_type, coalesce(min(display_name), line_item) AS display_name
    FROM line_item_tags WHERE emit GROUP BY line_item
)"""

CHECK_PRIMARY_KEYS = _with(*_ALL, WAREHOUSE_CTES) + f"""
SELECT 'dim_company' AS table_name, {_key('ticker')} AS key_value, count(*) AS occurrences
FROM dim_company GROUP BY ticker HAVING count(*) > 1 OR ticker IS NULL
UNION ALL
SELECT 'dim_line_item', {_key('line_item')}, count(*) FROM dim_line_item GROUP BY line_item
HAVING count(*) > 1 OR line_item IS NULL
UNION ALL
SELECT 'fact_financials', {_key('ticker', 'fiscal_year', 'line_item')}, count(*) FROM fact_financials
GROUP BY ticker, fiscal_year, line_item HAVING count(*) > 1 OR ticker IS NULL OR fiscal_year IS NULL OR line_item IS NULL"""

CHECK_FOREIGN_KEYS = _with(*_ALL, WAREHOUSE_CTES) + """
SELECT ticker, fiscal_year, line_item, 'ticker' AS missing FROM fact_financials
WHERE ticker NOT IN (SELECT ticker FROM dim_company) OR ticker IS NULL
UNION ALL
SELECT ticker, fiscal_year, line_item, 'line_item' FROM fact_financials
WHERE line_item NOT IN (SELECT line_item FROM dim_line_item) OR line_item IS NULL"""


def _rule(table: str, key: str, column: str, rule: str, broken: str) -> str:
    return f"SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name, '{rule}' AS rule FROM {table} WHERE {broken}"


_CK_COMPANY = _key("ticker")
_CK_ITEM = _key("line_item")
_CK_FACT = _key("ticker", "fiscal_year", "line_item")

CHECK_COLUMN_CONSTRAINTS = _with(*_ALL, WAREHOUSE_CTES) + "\n" + "\nUNION ALL\n".join(
    [
        _rule("dim_company", _CK_COMPANY, c, "not_null", f"{c} IS NULL")
        for c in ("ticker", "company_name", "subsector")
    ]
    + [
        _rule("dim_company", _CK_COMPANY, c, "max_length", f"length({c}) > {n}")
        for c, n in (("ticker", 10), ("company_name", 100), ("subsector", 50))
    ]
    + [
        _rule("dim_line_item", _CK_ITEM, c, "not_null", f"{c} IS NULL")
        for c in ("line_item", "statement_type", "display_name")
    ]
    + [
        _rule("dim_line_item", _CK_ITEM, c, "max_length", f"length({c}) > {n}")
        for c, n in (("line_item", 50), ("statement_type", 30), ("display_name", 100))
    ]
    + [
        _rule(
            "dim_line_item",
            _CK_ITEM,
            "statement_type",
            "allowed_values",
            "statement_type NOT IN ('income_statement', 'balance_sheet', 'cash_flow_statement')",
        )
    ]
    + [
        _rule("fact_financials", _CK_FACT, c, "not_null", f"{c} IS NULL")
        for c in ("ticker", "fiscal_year", "line_item", "source_tag")
    ]
    + [
        _rule("fact_financials", _CK_FACT, c, "max_length", f"length({c}) > {n}")
        for c, n in (("ticker", 10), ("line_item", 50), ("source_tag", 150))
    ]
    + [_rule("fact_financials", _CK_FACT, "fiscal_year", "range", "fiscal_year NOT BETWEEN 2000 AND 2100")]
)

# Value history by brute force: normalization re-run as of every filing date.
LINE_ITEM_VALUE_HISTORY = _with(LANDED_FACTS_CTES, ANNUAL_CTES, REGISTRY_CTES, STATEMENT_CTES) + """
, dated AS (
    SELECT DISTINCT c.ticker, c.fiscal_year, c.filed_date AS d FROM candidates c
    WHERE c.filed_date IS NOT NULL AND c.ticker IN (SELECT ticker FROM companies)
),
picks AS (
    SELECT * FROM (
        SELECT d.d, c.ticker, c.fiscal_year, c.line_item, c.value::DECIMAL(24,4) AS value, c.tag AS source_tag,
               row_number() OVER (PARTITION BY d.d, c.ticker, c.fiscal_year, c.line_item
                   ORDER BY c.priority, c.period_end_date DESC NULLS LAST, c.filed_date, c.pos) AS rn
        FROM dated d JOIN candidates c ON c.ticker = d.ticker AND c.fiscal_year = d.fiscal_year AND c.filed_date <= d.d
    ) WHERE rn = 1
),
w AS (
    SELECT d.d, d.ticker, d.fiscal_year,
        max(value) FILTER (WHERE line_item = 'total_revenue') AS rev,
        max(value) FILTER (WHERE line_item = 'cost_of_revenue') AS cost,
        max(value) FILTER (WHERE line_item = 'gross_profit') AS gp,
        max(value) FILTER (WHERE line_item = 'operating_income') AS oi,
        max(value) FILTER (WHERE line_item = 'research_and_development_expense') AS rd,
        max(value) FILTER (WHERE line_item = 'sga_expense') AS sga,
        max(value) FILTER (WHERE line_item = 'total_liabilities') AS tl,
        max(value) FILTER (WHERE line_item = 'current_liabilities') AS cl,
        max(value) FILTER (WHERE line_item = 'noncurrent_liabilities') AS ncl
    FROM dated d LEFT JOIN picks p ON p.d = d.d AND p.ticker = d.ticker AND p.fiscal_year = d.fiscal_year
    GROUP BY d.d, d.ticker, d.fiscal_year
),
f AS (
    SELECT *, CASE WHEN gp IS NULL AND rev IS NOT NULL AND cost IS NOT NULL THEN (rev - cost)::DECIMAL(24,4) END AS gp_c
    FROM w
),
vals AS (
    SELECT d, ticker, fiscal_year, line_item, value, source_tag FROM picks
    UNION ALL SELECT d, ticker, fiscal_year, 'gross_profit', gp_c, 'COMPUTED: total_revenue - cost_of_revenue'
        FROM f WHERE gp_c IS NOT NULL
    UNION ALL SELECT d, ticker, fiscal_year, 'operating_income', (coalesce(gp, gp_c) - rd - sga)::DECIMAL(24,4),
        'COMPUTED: gross_profit - research_and_development_expense - sga_expense'
        FROM f WHERE oi IS NULL AND coalesce(gp, gp_c) IS NOT NULL AND rd IS NOT NULL AND sga IS NOT NULL
    UNION ALL SELECT d, ticker, fiscal_year, 'total_liabilities', (cl + ncl)::DECIMAL(24,4),
        'COMPUTED: current_liabilities + LiabilitiesNoncurrent'
        FROM f WHERE tl IS NULL AND cl IS NOT NULL AND ncl IS NOT NULL
),
grid AS (
    SELECT d.d, d.ticker, d.fiscal_year, i.line_item, v.value, coalesce(v.source_tag, 'MISSING') AS source_tag
    FROM dated d CROSS JOIN items i
    LEFT JOIN vals v ON v.d = d.d AND v.ticker = d.ticker AND v.fiscal_year = d.fiscal_year AND v.line_item = i.line_item
),
marked AS (
    SELECT *, lag({'v': value, 's': source_tag}) OVER (PARTITION BY ticker, fiscal_year, line_item ORDER BY d) AS prev
    FROM grid
),
starts AS (
    SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM {'v': value, 's': source_tag}
),
runs AS (
    SELECT ticker, fiscal_year, line_item, d AS valid_from,
           lead(d) OVER (PARTITION BY ticker, fiscal_year, line_item ORDER BY d) AS valid_to, value, source_tag
    FROM starts
)
SELECT * FROM runs WHERE value IS NOT NULL"""

STATEMENT_CSV_ROUND_TRIP = NORMALIZE_STATEMENTS

EXPORT_REPORT_CSV = CASH_FLOW_ANALYSIS

LOAD_WAREHOUSE = _with(*_ALL) + "\nSELECT * FROM fact_financials"

RECONCILE_LOAD = _with(*_ALL) + """
SELECT count(*) AS rows_read, count(*) AS rows_stored, true AS matches FROM statements"""

INCREMENTAL_FACT_UPSERT = _with(*_ALL) + """
SELECT *, ticker IN (SELECT ticker FROM winners) AS changed FROM fact_financials"""

REFRESH_FINANCIALS = _with(*_ALL) + """
SELECT (SELECT count(*) FROM valid) AS total_companies,
       count(*) AS total_values_attempted,
       count(*) FILTER (WHERE source_tag <> 'MISSING' AND NOT starts_with(source_tag, 'COMPUTED:')) AS resolved_directly,
       count(*) FILTER (WHERE starts_with(source_tag, 'COMPUTED:')) AS resolved_via_fallback,
       count(*) FILTER (WHERE source_tag = 'MISSING') AS missing,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * (count(*) FILTER (WHERE source_tag = 'MISSING'))::DECIMAL(38,6)
            / count(*), 1)::DOUBLE END AS missing_rate_pct
FROM statements"""

STREAM_LAND_COMPANY_FACTS = LAND_COMPANY_FACTS

STREAM_FETCH_STATUS = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts)
SELECT run_id, ticker, cik, count(*)::INTEGER AS attempts,
       CASE WHEN bool_or(coalesce(status_code = 200, false)) THEN 'succeeded'
            WHEN arg_max({'e': error}, (attempt, requested_at, attempt_id)).e IS NOT NULL THEN 'failed'
            ELSE 'interrupted' END AS outcome,
       arg_max({'e': error}, (attempt, requested_at, attempt_id)).e AS last_error
FROM a GROUP BY run_id, ticker, cik"""

REFETCH_CHANGES = _with(LANDED_FACTS_CTES) + """
, old AS (
    SELECT DISTINCT ticker, taxonomy, tag, unit, pos, period_start, period_end, value, accession_number,
           fiscal_year, fiscal_period, form, filed
    FROM fact_points WHERE ticker IN (SELECT ticker FROM winners)
), new AS (
    SELECT ticker, taxonomy, tag, unit, pos, period_start, period_end, value, accession_number,
           fiscal_year, fiscal_period, form, filed
    FROM doc_points
), cmp AS (
    SELECT coalesce(n.ticker, o.ticker) AS ticker, n.ticker IS NOT NULL AS in_new, o.ticker IS NOT NULL AS in_old,
           (n.period_start, n.period_end, n.value, n.accession_number, n.fiscal_year, n.fiscal_period, n.form, n.filed)
           IS NOT DISTINCT FROM
           (o.period_start, o.period_end, o.value, o.accession_number, o.fiscal_year, o.fiscal_period, o.form, o.filed)
           AS same
    FROM new n FULL OUTER JOIN old o
      ON n.ticker = o.ticker AND n.taxonomy = o.taxonomy AND n.tag = o.tag AND n.unit = o.unit AND n.pos = o.pos
)
SELECT ticker,
       count(*) FILTER (WHERE in_new AND NOT in_old) AS added,
       count(*) FILTER (WHERE in_old AND NOT in_new) AS dropped,
       count(*) FILTER (WHERE in_old AND in_new AND NOT same) AS changed,
       count(*) FILTER (WHERE in_old AND in_new AND same) AS same
FROM cmp WHERE ticker IN (SELECT ticker FROM fact_points) GROUP BY ticker"""

MARGIN_OUTLIERS = _with(*_ALL, METRICS_CTES) + """
, g AS (
    SELECT ticker, subsector, fiscal_year, gross_margin,
           quantile_cont(gross_margin, 0.5) OVER (PARTITION BY subsector, fiscal_year) AS subsector_median
    FROM metrics WHERE gross_margin IS NOT NULL
), d AS (
    SELECT *, quantile_cont(abs(gross_margin - subsector_median), 0.5) OVER (PARTITION BY subsector, fiscal_year) AS mad
    FROM g
), scored AS (
    SELECT *, CASE WHEN mad <> 0 THEN (gross_margin - subsector_median) / mad END AS score FROM d
)
SELECT ticker, subsector, fiscal_year, gross_margin, subsector_median, mad, score FROM scored WHERE abs(score) > 3"""

PUBLISH_SEMANTIC_VIEWS = _with(*_ALL, METRICS_CTES) + """
SELECT 'company_year_financials' AS view_name, (SELECT count(*) FROM cyf) AS row_count
UNION ALL SELECT 'company_year_metrics', (SELECT count(*) FROM metrics)
UNION ALL SELECT 'subsector_medians', (SELECT count(*) FROM medians)
UNION ALL SELECT 'peer_comparison',
    (SELECT count(*) FROM metrics m JOIN medians s ON s.subsector = m.subsector AND s.fiscal_year = m.fiscal_year)"""

REGISTRY_ENTITY_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT ticker, cik FROM filers UNION ALL SELECT ticker, cik FROM fetch_attempts
), ends AS (
    SELECT CASE WHEN ticker IS NOT NULL THEN 'ticker:' || ticker END AS a,
           CASE WHEN cik IS NOT NULL THEN 'cik:' || cik::VARCHAR END AS b
    FROM pairs
), nodes AS (
    SELECT a AS node FROM ends WHERE a IS NOT NULL UNION SELECT b FROM ends WHERE b IS NOT NULL
), edges AS (
    SELECT a AS src, b AS dst FROM ends WHERE a IS NOT NULL AND b IS NOT NULL
    UNION SELECT b, a FROM ends WHERE a IS NOT NULL AND b IS NOT NULL
), reach(node, root) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT e.dst, r.root FROM reach r JOIN edges e ON e.src = r.node
), groups AS (
    SELECT node, min(root COLLATE "binary") AS group_id FROM reach GROUP BY node
)
SELECT regexp_extract(node, '^([a-z]+):', 1) AS node_type, regexp_extract(node, '^[a-z]+:(.*)$', 1) AS node_value,
       group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM groups"""

# Query name -> statement, for the jobs that have one.

# Values that can show how tags relate, by the parsed dates of their period.
_REPORTED_CTES = f"""
reported AS (
    SELECT DISTINCT ticker, taxonomy, unit, tag, pos, value, accession_number,
           {_date('period_start')} AS s, {_date('period_end')} AS e, {_date('filed')} AS f
    FROM landed
    WHERE form = '10-K' AND value <> 0 AND {_date('period_end')} IS NOT NULL
      AND (period_start IS NULL OR {_date('period_start')} IS NOT NULL)
),
in_report AS (
    SELECT * FROM reported QUALIFY row_number() OVER (
        PARTITION BY ticker, accession_number, taxonomy, unit, s, e, tag ORDER BY pos) = 1
),
formula_cases AS (
    SELECT a.taxonomy, a.unit, a.tag AS tag_a, b.tag AS tag_b, c.tag AS total_tag,
           count(*) AS cases, count(*) FILTER (WHERE a.value + b.value = c.value) AS holding,
           count(DISTINCT a.ticker) FILTER (WHERE a.value + b.value = c.value) AS companies
    FROM in_report a
    JOIN in_report b ON a.ticker = b.ticker AND a.accession_number = b.accession_number AND a.taxonomy = b.taxonomy
     AND a.unit = b.unit AND a.s IS NOT DISTINCT FROM b.s AND a.e = b.e AND a.tag < b.tag
    JOIN in_report c ON a.ticker = c.ticker AND a.accession_number = c.accession_number AND a.taxonomy = c.taxonomy
     AND a.unit = c.unit AND a.s IS NOT DISTINCT FROM c.s AND a.e = c.e AND c.tag NOT IN (a.tag, b.tag)
    GROUP BY ALL
),
formulas AS (
    SELECT *, holding / cases AS share FROM formula_cases WHERE companies >= 2 AND 2 * holding >= cases
)"""

STATEMENT_FORMULAS = _with(LANDED_FACTS_CTES, _REPORTED_CTES) + "\nSELECT * FROM formulas"

EQUIVALENT_TAGS = _with(LANDED_FACTS_CTES, _REPORTED_CTES) + """
, first_reported AS (
    SELECT * FROM reported QUALIFY row_number() OVER (
        PARTITION BY ticker, taxonomy, unit, s, e, tag ORDER BY f ASC NULLS LAST, pos) = 1
)
SELECT a.taxonomy, a.unit, a.tag AS tag_a, b.tag AS tag_b,
       CASE WHEN a.taxonomy = 'us-gaap' THEN (SELECT line_item FROM line_item_tags t WHERE t.tag = a.tag) END AS line_item_a,
       CASE WHEN a.taxonomy = 'us-gaap' THEN (SELECT line_item FROM line_item_tags t WHERE t.tag = b.tag) END AS line_item_b,
       count(*) AS compared, count(*) FILTER (WHERE a.value = b.value) AS equal,
       count(DISTINCT a.ticker) FILTER (WHERE a.value = b.value) AS companies
FROM first_reported a JOIN first_reported b
  ON a.ticker = b.ticker AND a.taxonomy = b.taxonomy AND a.unit = b.unit
 AND a.s IS NOT DISTINCT FROM b.s AND a.e = b.e AND a.tag < b.tag
GROUP BY a.taxonomy, a.unit, a.tag, b.tag
HAVING companies >= 2 AND 2 * equal >= compared"""

GAP_PROPOSALS = _with(*_ALL, _REPORTED_CTES) + """
, solutions AS (
    SELECT *, total_tag AS missing_tag, tag_a AS x, tag_b AS y, 1 AS sign FROM formulas
    UNION ALL SELECT *, tag_a, total_tag, tag_b, -1 FROM formulas
    UNION ALL SELECT *, tag_b, total_tag, tag_a, -1 FROM formulas
),
picked AS (
    SELECT k.kind, a.* FROM annual_spans a, (VALUES ('duration'), ('instant')) k(kind)
    WHERE k.kind = 'instant' OR a.full_year
    QUALIFY row_number() OVER (PARTITION BY k.kind, ticker, tag, fiscal_year
        ORDER BY period_end_date DESC NULLS LAST, filed_date ASC NULLS LAST, pos) = 1
)
SELECT m.ticker, m.fiscal_year, m.line_item, (x.value + o.sign * y.value)::DECIMAL(26,4) AS proposed_value,
       o.missing_tag, o.tag_a, o.tag_b, o.total_tag, o.share
FROM statements m
JOIN line_item_tags t ON t.line_item = m.line_item
JOIN solutions o ON o.missing_tag = t.tag AND o.taxonomy = 'us-gaap' AND o.unit = 'USD'
JOIN picked x ON x.ticker = m.ticker AND x.fiscal_year = m.fiscal_year AND x.tag = o.x AND x.kind = t.fact_type
JOIN picked y ON y.ticker = m.ticker AND y.fiscal_year = m.fiscal_year AND y.tag = o.y AND y.kind = t.fact_type
WHERE m.source_tag = 'MISSING' AND x.period_end_date = y.period_end_date
  AND (t.fact_type = 'instant' OR x.period_start_date = y.period_start_date)
QUALIFY row_number() OVER (PARTITION BY m.ticker, m.fiscal_year, m.line_item
    ORDER BY o.share DESC, o.companies DESC, o.tag_a, o.tag_b, o.total_tag) = 1"""

_PLAIN_NAME = "trim(regexp_replace(lower({c}), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'))"
_NAME_PIECES = (
    "list_filter(list_distinct(list_transform(range(1, greatest(length({n}) - 2, 1) + 1), lambda i: substr({n}, i, 3))), lambda g: g <> '')"
)


def _pieces(column: str) -> str:
    return _NAME_PIECES.format(n=_PLAIN_NAME.format(c=column))


_SIMILARITY = "(len(list_intersect({a}, {b})) / greatest(len(list_distinct(list_concat({a}, {b}))), 1))"

# Every document name against every registered name.
DOCUMENT_COMPANY_MATCH = _with(LANDED_FACTS_CTES, REGISTRY_CTES) + f"""
, named AS (
    SELECT u.ticker, u.body ->> '$.entityName' AS name, TRY_CAST(u.body ->> '$.cik' AS BIGINT) AS cik
    FROM usable u JOIN winners w ON u.ticker = w.ticker AND u.fetched_at = w.fetched_at
),
d AS (SELECT *, {_pieces('name')} AS p FROM named),
v AS (SELECT *, {_pieces('company_name')} AS p FROM valid),
best AS (
    SELECT d.ticker, v.ticker AS best_ticker, {_SIMILARITY.format(a='d.p', b='v.p')} AS s
    FROM d, v WHERE s > 0
    QUALIFY row_number() OVER (PARTITION BY d.ticker ORDER BY s DESC, v.ticker <> d.ticker, v.ticker) = 1
)
SELECT d.ticker, d.name AS document_name, d.cik AS document_cik, v.company_name AS registered_name, v.cik AS registered_cik,
       CASE WHEN d.name IS NOT NULL AND v.company_name IS NOT NULL THEN {_SIMILARITY.format(a='d.p', b='v.p')} END AS similarity,
       best_ticker, best.s AS best_similarity, best.s > similarity AS misfiled
FROM d LEFT JOIN v ON v.ticker = d.ticker LEFT JOIN best ON best.ticker = d.ticker"""

OVERDUE_FETCH_ALARMS = """
WITH successes AS (SELECT DISTINCT ticker, requested_at AS at FROM fetch_attempts WHERE status_code = 200),
waits AS (SELECT ticker, min(requested_at) AS since FROM fetch_attempts GROUP BY ticker UNION SELECT * FROM successes)
SELECT w.ticker, w.since AS waiting_since, w.since + INTERVAL 90 DAY AS alarm_at, min(s.at) AS fetched_at
FROM waits w LEFT JOIN successes s ON s.ticker = w.ticker AND s.at > w.since
GROUP BY w.ticker, w.since
HAVING coalesce(min(s.at), (SELECT max(requested_at) FROM fetch_attempts)) >= alarm_at"""

FILINGS_KNOWN_AT_FETCH = _with(LANDED_FACTS_CTES) + f"""
, filings AS (
    SELECT ticker, accession_number, min({_date('filed')}) AS f FROM landed GROUP BY ALL HAVING f IS NOT NULL
),
requests AS (SELECT DISTINCT * FROM fetch_attempts),
known AS (
    SELECT r.run_id, r.ticker, r.attempt_id, r.requested_at, coalesce(r.status_code = 200, false) AS succeeded,
           count(f.f) AS known, max(CASE WHEN f.f IS NOT NULL THEN (f.f, f.accession_number) END) AS newest
    FROM requests r LEFT JOIN filings f ON f.ticker = r.ticker AND f.f <= r.requested_at::DATE
    GROUP BY ALL
)
SELECT run_id, ticker, attempt_id, requested_at, succeeded, newest[2] AS newest_filing, newest[1] AS filed,
       (requested_at::DATE - newest[1])::INTEGER AS days_since_filing,
       known - coalesce(last_value(CASE WHEN succeeded THEN known END IGNORE NULLS) OVER (
           PARTITION BY ticker ORDER BY requested_at, attempt_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0) AS new_filings
FROM known"""

TRAILING_TWELVE_MONTHS = _with(LANDED_FACTS_CTES, REGISTRY_CTES) + f"""
, p AS (
    SELECT DISTINCT l.ticker, l.tag, l.pos, l.value, l.form, {_date('period_start')} AS s, {_date('period_end')} AS e,
           (e - s)::INTEGER AS days, {_date('filed')} AS f
    FROM landed l
    WHERE l.taxonomy = 'us-gaap' AND l.unit = 'USD' AND l.value IS NOT NULL AND l.ticker IN (SELECT ticker FROM dim_company)
),
annuals AS (
    SELECT * FROM p WHERE form = '10-K' AND days BETWEEN 330 AND 380
    QUALIFY row_number() OVER (PARTITION BY ticker, tag, e ORDER BY f ASC NULLS LAST, pos) = 1
),
to_date AS (
    SELECT q.*, a.value AS annual, a.s AS year_start
    FROM p q JOIN annuals a ON a.ticker = q.ticker AND a.tag = q.tag AND q.s = a.e + 1
    WHERE q.form = '10-Q' AND q.days < 330
    QUALIFY row_number() OVER (PARTITION BY q.ticker, q.tag, q.e ORDER BY q.f ASC NULLS LAST, q.pos) = 1
),
whole AS (
    SELECT t.*, b.value AS before
    FROM to_date t JOIN p b ON b.ticker = t.ticker AND b.tag = t.tag AND b.form = '10-Q' AND b.s = t.year_start
     AND abs(b.days - t.days) <= 7
    QUALIFY row_number() OVER (PARTITION BY t.ticker, t.tag, t.e ORDER BY b.f ASC NULLS LAST, b.pos) = 1
)
SELECT w.ticker, i.line_item, w.e AS period_end, w.tag AS source_tag, w.annual, w.value AS year_to_date,
       w.before AS prior_year_to_date, (w.annual + w.value - w.before)::DECIMAL(26,4) AS amount
FROM whole w JOIN line_item_tags i ON i.tag = w.tag
WHERE i.emit AND i.fact_type = 'duration'
QUALIFY row_number() OVER (PARTITION BY w.ticker, i.line_item, w.e ORDER BY i.priority) = 1"""

_STRENGTH_TESTS = (
    "profitable", "cash_positive", "return_up", "cash_backed", "debt_down",
    "liquidity_up", "no_dilution", "margin_up", "turnover_up",
)

FINANCIAL_STRENGTH = _with(*_ALL) + f"""
, shares AS (
    SELECT ticker, fiscal_year, value
    FROM (SELECT *, {_date('period_start')} AS s, {_date('period_end')} AS e, {_date('filed')} AS f FROM landed)
    WHERE taxonomy = 'us-gaap' AND tag = 'WeightedAverageNumberOfDilutedSharesOutstanding' AND unit = 'shares'
      AND form = '10-K' AND value IS NOT NULL AND e - s BETWEEN 330 AND 380
    QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year ORDER BY e DESC, f ASC NULLS LAST, pos) = 1
),
y AS (
    SELECT ticker, fiscal_year,
           {", ".join(f"max(value) FILTER (WHERE line_item = '{item}')::DOUBLE AS {item}" for item in (
               "net_income", "total_assets", "operating_cash_flow", "total_debt_long_term", "current_assets",
               "current_liabilities", "gross_profit", "total_revenue"))}
    FROM statements GROUP BY ticker, fiscal_year
),
m AS (
    SELECT y.*, s.value AS shares, net_income / nullif(total_assets, 0) AS earned,
           total_debt_long_term / nullif(total_assets, 0) AS debt, current_assets / nullif(current_liabilities, 0) AS liquidity,
           gross_profit / nullif(total_revenue, 0) AS margin, total_revenue / nullif(total_assets, 0) AS turnover
    FROM y LEFT JOIN shares s USING (ticker, fiscal_year)
),
t AS (
    SELECT n.ticker, n.fiscal_year, n.earned > 0 AS profitable, n.operating_cash_flow > 0 AS cash_positive,
           n.earned > b.earned AS return_up, n.operating_cash_flow > n.net_income AS cash_backed, n.debt < b.debt AS debt_down,
           n.liquidity > b.liquidity AS liquidity_up, n.shares <= b.shares AS no_dilution, n.margin > b.margin AS margin_up,
           n.turnover > b.turnover AS turnover_up
    FROM m n LEFT JOIN m b ON b.ticker = n.ticker AND b.fiscal_year = n.fiscal_year - 1
)
SELECT *, {" + ".join(f"coalesce({test}::INTEGER, 0)" for test in _STRENGTH_TESTS)} AS score,
       {" + ".join(f"({test} IS NOT NULL)::INTEGER" for test in _STRENGTH_TESTS)} AS tests_known
FROM t"""


EXPECTED_SQL = {
    "land_company_facts": LAND_COMPANY_FACTS,
    "filter_annual_filings": FILTER_ANNUAL_FILINGS,
    "resolve_line_items": RESOLVE_LINE_ITEMS,
    "normalize_statements": NORMALIZE_STATEMENTS,
    "dim_company": VALIDATED_REGISTRY,
    "gap_report": GAP_REPORT,
    "fallback_values": FALLBACK_VALUES,
    "cash_flow_analysis": CASH_FLOW_ANALYSIS,
    "core_ratios": CORE_RATIOS,
    "trend_analysis": TREND_ANALYSIS,
    "peer_ranking": PEER_RANKING,
    "fetch_retry_outcomes": FETCH_RETRY_OUTCOMES,
    "duplicate_datapoints": DUPLICATE_DATAPOINTS,
    "validate_filer_registry": VALIDATE_FILER_REGISTRY,
    "skipped_companies": SKIPPED_COMPANIES,
    "dim_line_item": DIM_LINE_ITEM,
    "provenance_breakdown": PROVENANCE_BREAKDOWN,
    "company_coverage": COMPANY_COVERAGE,
    "balance_sheet_identity_check": BALANCE_SHEET_IDENTITY_CHECK,
    "gross_profit_consistency": GROSS_PROFIT_CONSISTENCY,
    "company_year_financials": COMPANY_YEAR_FINANCIALS,
    "company_year_metrics": COMPANY_YEAR_METRICS,
    "subsector_medians": SUBSECTOR_MEDIANS,
    "peer_comparison": PEER_COMPARISON,
    "subsector_year_totals": SUBSECTOR_YEAR_TOTALS,
    "top_revenue_companies": TOP_REVENUE_COMPANIES,
    "unmapped_tag_frequency": UNMAPPED_TAG_FREQUENCY,
    "period_fiscal_year_mismatch": PERIOD_FISCAL_YEAR_MISMATCH,
    "filing_lag": FILING_LAG,
    "malformed_dates_report": MALFORMED_DATES_REPORT,
    "restated_values": RESTATED_VALUES,
    "amendment_changes": AMENDMENT_CHANGES,
    "rate_limit_violations": RATE_LIMIT_VIOLATIONS,
    "backoff_violations": BACKOFF_VIOLATIONS,
    "densify_line_items": DENSIFY_LINE_ITEMS,
    "resolve_duration_facts": RESOLVE_DURATION_FACTS,
    "resolve_instant_facts": RESOLVE_INSTANT_FACTS,
    "tag_usage_study": TAG_USAGE_STUDY,
    "normalization_summary": NORMALIZATION_SUMMARY,
    "as_of_line_items": AS_OF_LINE_ITEMS,
    "peer_groups_all_years": PEER_GROUPS_ALL_YEARS,
    "flatten_company_facts": FLATTEN_COMPANY_FACTS,
    "unreadable_documents": UNREADABLE_DOCUMENTS,
    "landed_store_freshness": LANDED_STORE_FRESHNESS,
    "ingest_summary": INGEST_SUMMARY,
    "run_restart_coverage": RUN_RESTART_COVERAGE,
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_column_constraints": CHECK_COLUMN_CONSTRAINTS,
    "line_item_value_history": LINE_ITEM_VALUE_HISTORY,
    "statement_csv_round_trip": STATEMENT_CSV_ROUND_TRIP,
    "export_report_csv": EXPORT_REPORT_CSV,
    "load_warehouse": LOAD_WAREHOUSE,
    "reconcile_load": RECONCILE_LOAD,
    "incremental_fact_upsert": INCREMENTAL_FACT_UPSERT,
    "refresh_financials": REFRESH_FINANCIALS,
    "stream_land_company_facts": STREAM_LAND_COMPANY_FACTS,
    "stream_fetch_status": STREAM_FETCH_STATUS,
    "refetch_changes": REFETCH_CHANGES,
    "margin_outliers": MARGIN_OUTLIERS,
    "publish_semantic_views": PUBLISH_SEMANTIC_VIEWS,
    "registry_entity_groups": REGISTRY_ENTITY_GROUPS,
    "statement_formulas": STATEMENT_FORMULAS,
    "equivalent_tags": EQUIVALENT_TAGS,
    "gap_proposals": GAP_PROPOSALS,
    "document_company_match": DOCUMENT_COMPANY_MATCH,
    "filings_known_at_fetch": FILINGS_KNOWN_AT_FETCH,
    "overdue_fetch_alarms": OVERDUE_FETCH_ALARMS,
    "trailing_twelve_months": TRAILING_TWELVE_MONTHS,
    "financial_strength": FINANCIAL_STRENGTH,
}
