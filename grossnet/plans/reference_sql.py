"""Independent SQL statements of what the warehouse jobs return (DuckDB dialect).

They read the input tables as views named after them (``order_lines``,
``customer_master``, ...) and serve as a second implementation to test the
Spark jobs against: the price and rate tables are built in the plain join
form, the tiers with the built-in ``NTILE`` window, and all money is carried
as scaled integers (1e-6 for gross, 1e-4 for prices and rates, 1e-2 for
amounts) so every rounding is exact and half away from zero.
"""

from __future__ import annotations

K5 = "product_code, customer_code, market, region, sub_zone"
K6 = f"sales_month, {K5}"


def rdiv(num: str, den: str) -> str:
    """SQL for ``round(num / den)`` half away from zero on integers; NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((abs({num}) * 2 + abs({den})) // (2 * abs({den}))) END)"
    )


def unscale(expr: str, scale: int, precision: int = 38) -> str:
    """Scaled integer to an exact decimal with ``scale`` places."""
    if scale == 0:
        return f"CAST({expr} AS DECIMAL({precision},0))"
    factor = "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({expr} AS DECIMAL(30,0)) * {factor} AS DECIMAL({precision},{scale}))"


def nse(a: str, b: str, cols: str) -> str:
    """Null-safe equality of column lists between aliases ``a`` and ``b``."""
    return " AND ".join(f"{a}.{c.strip()} IS NOT DISTINCT FROM {b}.{c.strip()}" for c in cols.split(","))


def eq(a: str, b: str, cols: str) -> str:
    return " AND ".join(f"{a}.{c.strip()} = {b}.{c.strip()}" for c in cols.split(","))


def tier_case(col: str, t1: int, t2: int, t3: int) -> str:
    return f"(CASE {col} WHEN 1 THEN {t1} WHEN 2 THEN {t2} ELSE {t3} END)"


_G6 = rdiv(
    "CAST(round(sales * 10000) AS HUGEINT) * 100000000",
    "1000000 - CAST(round(discount * 10000) AS HUGEINT)",
)

BASE_CTES = f"""
lines AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
         product_id AS product_code, customer_id AS customer_code,
         market, region, country AS sub_zone, quantity,
         CASE WHEN discount <> 100 THEN {_G6} END AS g6
  FROM order_lines
),
k6 AS (
  SELECT {K6}, SUM(quantity) AS qty, SUM(g6) AS gross6
  FROM lines GROUP BY {K6}
),
fact AS (
  SELECT {K6}, market || '|' || region || '|' || sub_zone AS geo_key,
         CAST(qty AS BIGINT) AS sold_quantity,
         CAST(year(sales_month + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year
  FROM k6
),
price_act AS (
  SELECT {K6}, CAST(year(sales_month) AS INTEGER) AS yr,
         CASE WHEN qty <> 0 THEN {rdiv("gross6", "CAST(qty AS HUGEINT) * 100")} END AS p4
  FROM k6 WHERE sales_month IS NOT NULL AND year(sales_month) <= 2014
),
totals AS (
  SELECT CAST(year(sales_month) AS INTEGER) AS yr, {K5}, SUM(gross6) AS g6
  FROM k6 WHERE sales_month IS NOT NULL GROUP BY ALL
),
tiers AS (
  SELECT *, NTILE(3) OVER (PARTITION BY yr ORDER BY g6 DESC NULLS LAST,
      product_code ASC NULLS FIRST, customer_code ASC NULLS FIRST, market ASC NULLS FIRST,
      region ASC NULLS FIRST, sub_zone ASC NULLS FIRST) AS tier
  FROM totals
),
hist AS (
  SELECT p.{K6.replace(", ", ", p.")}, p.yr, t.tier
  FROM price_act p LEFT JOIN tiers t ON p.yr = t.yr AND {nse("p", "t", K5)}
  WHERE p.yr BETWEEN 2011 AND 2014
),
proj AS (
  SELECT CAST(p.sales_month + INTERVAL 12 MONTH AS DATE) AS sales_month,
         p.{K5.replace(", ", ", p.")}, t.tier,
         {rdiv("SUM(p.p4) OVER (PARTITION BY p.product_code, p.customer_code, p.market, p.region, p.sub_zone) * 105", "1200")} AS p4
  FROM price_act p LEFT JOIN tiers t ON p.yr = t.yr AND {nse("p", "t", K5)}
  WHERE p.yr = 2014
),
gp AS (
  SELECT {K6}, p4, 'Actual' AS data_type FROM price_act
  UNION ALL SELECT {K6}, p4, 'Forecast' FROM proj
),
pre AS (
  SELECT {K6}, {tier_case("tier", 500, 650, 800)} AS d4 FROM hist
  UNION ALL SELECT {K6}, {tier_case("tier", 600, 750, 900)} FROM proj
),
post AS (
  SELECT {K6}, {tier_case("tier", 300, 400, 500)} AS post4, {tier_case("tier", 150, 200, 250)} AS other4 FROM hist
  UNION ALL SELECT {K6}, {tier_case("tier", 350, 450, 550)}, {tier_case("tier", 200, 250, 300)}
  FROM proj WHERE month(sales_month) BETWEEN 1 AND 3
),
mfg AS (
  SELECT {K6}, {tier_case("tier", 6200, 6600, 7000)} AS m4 FROM hist
  UNION ALL SELECT {K6}, {tier_case("tier", 6400, 6800, 7200)} FROM proj WHERE month(sales_month) BETWEEN 1 AND 3
),
frt AS (
  SELECT {K6}, {tier_case("tier", 400, 500, 700)} AS f4, {tier_case("tier", 200, 300, 500)} AS o4 FROM hist
  UNION ALL SELECT {K6}, {tier_case("tier", 450, 550, 750)}, {tier_case("tier", 250, 350, 550)} FROM proj
),
dim_customer AS (
  SELECT customer_id AS customer_code, max(customer_name) AS customer_name, max(segment) AS segment
  FROM order_lines GROUP BY customer_id
),
dim_product AS (
  SELECT product_id AS product_code, max(product_name) AS product_name, max(category) AS product_division,
         max(sub_category) AS product_category, max(sub_category) AS product_segment
  FROM order_lines GROUP BY product_id
),
wf0 AS (
  SELECT f.{K6.replace(", ", ", f.")}, f.fiscal_year, c.customer_name, c.segment, d.product_name,
         d.product_category, d.product_division, f.sold_quantity, g.p4, r.d4, s.post4, s.other4,
         {rdiv("g.p4 * CAST(f.sold_quantity AS HUGEINT)", "100")} AS t2
  FROM fact f
  JOIN gp g ON {eq("f", "g", K6)}
  JOIN pre r ON {eq("f", "r", K6)}
  JOIN post s ON {eq("f", "s", K6)}
  JOIN dim_customer c ON f.customer_code = c.customer_code
  JOIN dim_product d ON f.product_code = d.product_code
),
wf1 AS (SELECT *, {rdiv("t2 * (10000 - d4)", "10000")} AS n2, post4 + other4 AS pi4 FROM wf0),
wf AS (SELECT *, {rdiv("n2 * (10000 - pi4)", "10000")} AS s2 FROM wf1)
"""

WATERFALL_SELECT = f"""
SELECT {K6}, fiscal_year, customer_name, product_name, product_category, product_division,
       sold_quantity, {unscale("p4", 4, 18)} AS gross_price, {unscale("t2", 2, 18)} AS gross_price_total,
       {unscale("d4", 4, 6)} AS discount_pct, {unscale("n2", 2, 18)} AS net_invoice_sales,
       {unscale("pi4", 4, 6)} AS post_invoice_discount_pct, {unscale("s2", 2, 18)} AS net_sales
FROM wf
"""

FORECAST_CTES = f"""
fc_in AS (
  SELECT {K6}, sold_quantity AS q,
         LAG(sold_quantity, 12) OVER w AS y,
         SUM(sold_quantity) OVER w3 AS ps, COUNT(sold_quantity) OVER w3 AS pc
  FROM fact WHERE sales_month IS NOT NULL
  WINDOW w AS (PARTITION BY {K5} ORDER BY sales_month),
         w3 AS (PARTITION BY {K5} ORDER BY sales_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
fc_p AS (
  SELECT *, CASE WHEN pc > 0 THEN {rdiv("CAST(ps AS HUGEINT) * 10000", "pc")} ELSE CAST(q AS HUGEINT) * 10000 END AS p4
  FROM fc_in
),
fc_t AS (
  SELECT *,
    CASE WHEN q * 10000 > p4 AND q > coalesce(y, q) THEN 'Increasing'
         WHEN q * 10000 < p4 AND q < coalesce(y, q) THEN 'Decreasing' ELSE 'Stable' END AS trend,
    CASE WHEN y IS NULL OR y = 0 THEN 800
         WHEN q > y AND ((y > 0 AND 4 * (q - y) > y) OR (y < 0 AND 4 * (q - y) < y)) THEN 2500
         WHEN NOT (q > y) AND ((y > 0 AND 100 * (q - y) < -15 * y) OR (y < 0 AND 100 * (q - y) > -15 * y)) THEN -1500
    END AS g4,
    CAST(q AS HUGEINT) * 600000 + p4 * 40 AS b6
  FROM fc_p
),
fc AS (
  SELECT *,
    CASE WHEN g4 IS NOT NULL THEN {rdiv("b6 * (10000 + g4 + CASE trend WHEN 'Increasing' THEN 300 WHEN 'Decreasing' THEN -800 ELSE -300 END)", "10000000000")}
         ELSE {rdiv("b6 * (CAST(q AS HUGEINT) * 10000 + CAST(y AS HUGEINT) * CASE trend WHEN 'Increasing' THEN 300 WHEN 'Decreasing' THEN -800 ELSE -300 END)", "CAST(y AS HUGEINT) * 10000000000")} END AS fh,
    CASE WHEN g4 IS NOT NULL THEN {rdiv("b6 * (10000 + g4 + CASE trend WHEN 'Increasing' THEN 500 WHEN 'Decreasing' THEN -1200 ELSE -200 END)", "10000000000")}
         ELSE {rdiv("b6 * (CAST(q AS HUGEINT) * 10000 + CAST(y AS HUGEINT) * CASE trend WHEN 'Increasing' THEN 500 WHEN 'Decreasing' THEN -1200 ELSE -200 END)", "CAST(y AS HUGEINT) * 10000000000")} END AS fp
  FROM fc_t
),
forecast AS (
  SELECT {K6}, CAST(fh AS BIGINT) AS forecast_quantity, 'Forecast' AS data_type
  FROM fc WHERE year(sales_month) BETWEEN 2011 AND 2014
  UNION ALL
  SELECT CAST(sales_month + INTERVAL 12 MONTH AS DATE), {K5}, CAST(fp AS BIGINT), 'Forecast'
  FROM fc WHERE year(sales_month) = 2014
),
avf AS (
  SELECT f.{K6.replace(", ", ", f.")}, f.geo_key, f.sold_quantity,
         CAST(coalesce(x.forecast_quantity, 0) AS BIGINT) AS forecast_quantity, f.fiscal_year
  FROM fact f LEFT JOIN forecast x ON {eq("f", "x", K6)}
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


WAREHOUSE = _with(BASE_CTES)
WAREHOUSE_AND_FORECAST = _with(BASE_CTES, FORECAST_CTES)
WATERFALL = _with(BASE_CTES, "waterfall AS (" + WATERFALL_SELECT + ")")

FACT_SALES_MONTHLY_SQL = WAREHOUSE + "SELECT * FROM fact"

GROSS_PRICE_SQL = WAREHOUSE + f"SELECT {K6}, {unscale('p4', 4, 18)} AS gross_price, data_type FROM gp"

SALES_TIERS_SQL = WAREHOUSE + f"SELECT yr AS year, {K5}, {unscale('g6', 6)} AS total_gross, CAST(tier AS INTEGER) AS tier FROM tiers"

PRE_INVOICE_DEDUCTION_SQL = WAREHOUSE + f"SELECT {K6}, {unscale('d4', 4, 6)} AS discount_pct FROM pre"

POST_INVOICE_DEDUCTIONS_SQL = WAREHOUSE + (
    f"SELECT {K6}, {unscale('post4', 4, 6)} AS post_discount_pct, {unscale('other4', 4, 6)} AS other_discount_pct FROM post"
)

MANUFACTURING_COST_SQL = WAREHOUSE + f"SELECT {K6}, {unscale('m4', 4, 6)} AS manufacturing_pct FROM mfg"

FREIGHT_COST_SQL = WAREHOUSE + f"SELECT {K6}, {unscale('f4', 4, 6)} AS freight_pct, {unscale('o4', 4, 6)} AS other_pct FROM frt"

DIM_CUSTOMER_SQL = WAREHOUSE + "SELECT * FROM dim_customer"

DIM_PRODUCT_SQL = WAREHOUSE + "SELECT * FROM dim_product"

DIM_MARKET_SQL = WAREHOUSE + (
    "SELECT DISTINCT market || '|' || region || '|' || sub_zone AS geo_key, market, region, sub_zone FROM fact"
)

DIM_DATE_SQL = WAREHOUSE + """
SELECT d AS full_date, CAST(day(d) AS INTEGER) AS day_of_month, dayname(d) AS day_name,
       CAST(floor((dayofyear(d) + 7 - (dayofweek(d) + 1)) / 7) AS INTEGER) AS week_of_year,
       CAST(month(d) AS INTEGER) AS month_number, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter_number, 'Q' || quarter(d) AS quarter_name,
       CAST(year(d) AS INTEGER) AS calendar_year,
       CAST(year(d + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       CAST(month(d + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_month,
       CAST(quarter(d + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_quarter,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT sales_month AS d FROM fact WHERE sales_month IS NOT NULL)
"""

NET_SALES_WATERFALL_SQL = WATERFALL + "SELECT * FROM waterfall"

DEMAND_FORECAST_SQL = WAREHOUSE_AND_FORECAST + "SELECT * FROM forecast"

ACTUAL_VS_FORECAST_SQL = WAREHOUSE_AND_FORECAST + "SELECT * FROM avf"

OPERATIONAL_EXPENSE_SQL = WATERFALL + """
SELECT market, region, sub_zone, fiscal_year, market || '|' || region || '|' || sub_zone AS geo_key,
       CAST(SUM(net_sales) AS DECIMAL(28,2)) AS total_net_sales,
       CAST(CASE WHEN SUM(net_sales) >= 200000 THEN 0.060 WHEN SUM(net_sales) >= 100000 THEN 0.055
            WHEN SUM(net_sales) >= 50000 THEN 0.050 WHEN SUM(net_sales) >= 20000 THEN 0.045
            WHEN SUM(net_sales) >= 10000 THEN 0.040 ELSE 0.035 END AS DECIMAL(4,3)) AS ads_promotions_pct,
       CAST(CASE WHEN SUM(net_sales) >= 200000 THEN 0.075 WHEN SUM(net_sales) >= 100000 THEN 0.070
            WHEN SUM(net_sales) >= 50000 THEN 0.065 WHEN SUM(net_sales) >= 20000 THEN 0.060
            WHEN SUM(net_sales) >= 10000 THEN 0.055 ELSE 0.050 END AS DECIMAL(4,3)) AS other_operational_expense_pct
FROM waterfall GROUP BY market, region, sub_zone, fiscal_year
"""

MARKET_SALES_SQL = _with(BASE_CTES) + f"""
SELECT {K6}, product_category AS category, fiscal_year, segment, {unscale('s2', 2, 18)} AS sales_amount,
       {unscale('SUM(s2) OVER (PARTITION BY sub_zone, product_category, fiscal_year)', 2, 28)} AS total_market_sales_amount
FROM wf
"""


def _pct(part_cents: str, whole_cents: str) -> str:
    """round(100 * part / whole, 2) from integer cents, as decimal(38,2)."""
    return unscale(rdiv(f"({part_cents}) * 10000", f"({whole_cents})"), 2)


def _mln(cents: str) -> str:
    return unscale(rdiv(f"({cents})", "1000000"), 2)


REPORTS_SQL = {
    "market_net_sales": f"SELECT market, {unscale('SUM(s2)', 2, 28)} AS net_sales FROM wf GROUP BY market",
    "fiscal_year_net_sales": f"SELECT fiscal_year, {unscale('SUM(s2)', 2, 28)} AS net_sales FROM wf GROUP BY fiscal_year",
    "monthly_net_sales": f"SELECT sales_month, {unscale('SUM(s2)', 2, 28)} AS net_sales FROM wf GROUP BY sales_month",
    "category_net_sales": f"SELECT product_category, {unscale('SUM(s2)', 2, 28)} AS net_sales FROM wf GROUP BY product_category",
    "market_gross_sales": f"SELECT market, {unscale('SUM(t2)', 2, 28)} AS gross_total FROM wf GROUP BY market",
    "net_invoice_summary": f"SELECT sales_month, market, {unscale('SUM(n2)', 2, 28)} AS net_invoice_sales FROM wf GROUP BY sales_month, market",
    "quarterly_net_sales": (
        "SELECT fiscal_year, CASE WHEN month(sales_month) BETWEEN 4 AND 6 THEN 'Q1' WHEN month(sales_month) BETWEEN 7 AND 9 THEN 'Q2' "
        "WHEN month(sales_month) BETWEEN 10 AND 12 THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter, "
        f"{unscale('SUM(s2)', 2, 28)} AS net_sales FROM wf GROUP BY ALL"
    ),
    "customer_year_net_sales": f"SELECT customer_name, {unscale('SUM(s2)', 2, 28)} AS net_sales FROM wf WHERE fiscal_year = 2014 GROUP BY customer_name",
    "high_value_customers": (
        f"SELECT customer_code, {unscale('SUM(s2)', 2, 28)} AS total_net_sales FROM wf GROUP BY customer_code "
        "HAVING SUM(s2) > 100000000"
    ),
    "customer_rfm": (
        f"SELECT customer_code, max(sales_month) AS last_month, count(*) AS frequency, {unscale('SUM(s2)', 2, 28)} AS monetary "
        "FROM wf GROUP BY customer_code"
    ),
    "market_avg_net_sales": f"SELECT market, {unscale(rdiv('SUM(s2)', 'COUNT(s2) * 1'), 2)} AS avg_net_sales FROM wf GROUP BY market",
    "market_net_sales_mln": f"SELECT market, {_mln('SUM(s2)')} AS net_sales_mln FROM wf WHERE fiscal_year = 2014 GROUP BY market",
    "top_markets_by_net_sales": (
        f"SELECT market, {_mln('SUM(s2)')} AS net_sales_mln FROM wf WHERE fiscal_year = 2014 GROUP BY market "
        "ORDER BY net_sales_mln DESC NULLS LAST, market ASC NULLS FIRST LIMIT 5"
    ),
    "top_customers_by_net_sales": (
        f"SELECT customer_name, {_mln('SUM(s2)')} AS net_sales_mln FROM wf WHERE fiscal_year = 2014 AND market = 'APAC' "
        "GROUP BY customer_name ORDER BY net_sales_mln DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 5"
    ),
    "top_products_by_net_sales": (
        f"SELECT product_name, {_mln('SUM(s2)')} AS net_sales_mln FROM wf WHERE fiscal_year = 2014 AND market = 'APAC' "
        "GROUP BY product_name ORDER BY net_sales_mln DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5"
    ),
    "top_customers_net": (
        f"SELECT customer_name, {unscale('SUM(s2)', 2, 28)} AS total_net_sales FROM wf GROUP BY customer_name "
        "ORDER BY SUM(s2) DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 10"
    ),
    "top_products_net": (
        f"SELECT product_name, {unscale('SUM(s2)', 2, 28)} AS total_net_sales FROM wf GROUP BY product_name "
        "ORDER BY SUM(s2) DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10"
    ),
    "lowest_selling_products": (
        f"SELECT product_name, {unscale('SUM(s2)', 2, 28)} AS total_net_sales FROM wf GROUP BY product_name "
        "ORDER BY SUM(s2) ASC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10"
    ),
    "market_share": (
        f"SELECT market, {unscale('SUM(s2)', 2, 28)} AS total_sales, {_pct('SUM(s2)', '(SELECT SUM(s2) FROM wf)')} AS share_pct "
        "FROM wf GROUP BY market"
    ),
    "product_contribution": (
        f"SELECT product_name, {unscale('SUM(s2)', 2, 28)} AS net_sales, {_pct('SUM(s2)', '(SELECT SUM(s2) FROM wf)')} AS contribution_pct "
        "FROM wf GROUP BY product_name"
    ),
    "customer_contribution": (
        f"SELECT customer_name, {unscale('m2', 2)} AS net_sales_mln, {_pct('m2', 'SUM(m2) OVER ()')} AS contribution_pct "
        f"FROM (SELECT customer_name, {rdiv('SUM(s2)', '1000000')} AS m2 FROM wf WHERE fiscal_year = 2014 GROUP BY customer_name)"
    ),
    "market_customer_contribution": (
        f"SELECT market, customer_name, {unscale('m2', 2)} AS net_sales_mln, {_pct('m2', 'SUM(m2) OVER (PARTITION BY market)')} AS pct_of_market "
        f"FROM (SELECT market, customer_name, {rdiv('SUM(s2)', '1000000')} AS m2 FROM wf WHERE fiscal_year = 2014 GROUP BY market, customer_name)"
    ),
    "top_markets_by_gross": (
        "SELECT market, gross_total, market_rank FROM ("
        f"SELECT market, {unscale('SUM(t2)', 2, 28)} AS gross_total, CAST(DENSE_RANK() OVER (ORDER BY SUM(t2) DESC NULLS LAST) AS INTEGER) AS market_rank "
        "FROM wf WHERE fiscal_year = 2014 GROUP BY market) WHERE market_rank <= 2"
    ),
    "running_sales": (
        f"SELECT sales_month, {unscale('s', 2, 28)} AS total_sales, {unscale('SUM(s) OVER (ORDER BY sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 2)} AS running_sales "
        "FROM (SELECT sales_month, SUM(s2) AS s FROM wf GROUP BY sales_month)"
    ),
    "moving_average_sales": (
        f"SELECT sales_month, {unscale('s', 2, 28)} AS sales, AVG(s / 100.0) OVER (ORDER BY sales_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg "
        "FROM (SELECT sales_month, CAST(SUM(s2) AS DOUBLE) AS s FROM wf GROUP BY sales_month)"
    ),
    "yoy_growth": (
        f"SELECT fiscal_year, {unscale('s', 2, 28)} AS sales, {unscale('ps', 2, 28)} AS previous_year, {_pct('s - ps', 'ps')} AS growth_pct "
        "FROM (SELECT fiscal_year, s, LAG(s) OVER (ORDER BY fiscal_year) AS ps FROM (SELECT fiscal_year, SUM(s2) AS s FROM wf GROUP BY fiscal_year))"
    ),
    "last_year_comparison": (
        f"SELECT a.sales_month, {unscale('a.s', 2, 28)} AS net_sales, {unscale('b.s', 2, 28)} AS last_year_sales, {_pct('a.s - b.s', 'b.s')} AS growth_pct "
        "FROM (SELECT sales_month, SUM(s2) AS s FROM wf GROUP BY sales_month) a "
        "LEFT JOIN (SELECT sales_month, SUM(s2) AS s FROM wf GROUP BY sales_month) b "
        "ON b.sales_month = CAST(a.sales_month - INTERVAL 12 MONTH AS DATE)"
    ),
    "sales_drilldown": (
        "SELECT CAST(3 - GROUPING(market) - GROUPING(region) - GROUPING(sub_zone) AS INTEGER) AS level, market, region, sub_zone, "
        f"CAST(SUM(sold_quantity) AS BIGINT) AS quantity, {unscale('SUM(t2)', 2, 28)} AS gross_total, {unscale('SUM(s2)', 2, 28)} AS net_sales "
        "FROM wf GROUP BY ROLLUP (market, region, sub_zone)"
    ),
    "segment_market_share": (
        f"SELECT sub_zone, category, fiscal_year, segment, {unscale('SUM(s2)', 2, 28)} AS segment_sales, {_pct('SUM(s2)', 'MAX(tot)')} AS share_pct "
        "FROM (SELECT sub_zone, product_category AS category, fiscal_year, segment, s2, "
        "SUM(s2) OVER (PARTITION BY sub_zone, product_category, fiscal_year) AS tot FROM wf) GROUP BY ALL"
    ),
}

FACT_REPORTS_SQL = {
    "market_year_quantity": "SELECT market, CAST(SUM(sold_quantity) AS BIGINT) AS total_quantity FROM fact WHERE fiscal_year = 2014 GROUP BY market",
    "customer_active_months": "SELECT customer_code, COUNT(DISTINCT sales_month) AS active_months FROM fact GROUP BY customer_code",
    "customer_avg_quantity": (
        f"SELECT customer_code, {unscale(rdiv('CAST(SUM(sold_quantity) AS HUGEINT) * 100', 'COUNT(sold_quantity)'), 2)} AS avg_monthly_qty "
        "FROM fact GROUP BY customer_code"
    ),
    "customer_year_rows": "SELECT * FROM fact WHERE customer_code = 'VT-00000000' AND fiscal_year = 2014",
    "customer_market_quantity": (
        "SELECT market, CAST(SUM(sold_quantity) AS BIGINT) AS total_sold_quantity FROM fact "
        "WHERE customer_code = 'VT-00000000' AND market = 'US' AND fiscal_year = 2014 GROUP BY market"
    ),
    "top_customers_by_transactions": (
        "SELECT customer_code, COUNT(*) AS transactions FROM fact GROUP BY customer_code "
        "ORDER BY transactions DESC, customer_code ASC NULLS FIRST LIMIT 10"
    ),
    "top_products_by_transactions": (
        "SELECT product_code, COUNT(*) AS transactions FROM fact GROUP BY product_code "
        "ORDER BY transactions DESC, product_code ASC NULLS FIRST LIMIT 10"
    ),
    "repeat_customers": (
        "SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE m > 1) AS repeat_customers, "
        f"{_pct('COUNT(*) FILTER (WHERE m > 1)', 'COUNT(*)')} AS repeat_pct "
        "FROM (SELECT customer_code, COUNT(DISTINCT sales_month) AS m FROM fact WHERE customer_code IS NOT NULL GROUP BY customer_code)"
    ),
    "market_badge": (
        "SELECT 'APAC' AS market, 2014 AS fiscal_year, CAST(coalesce(SUM(sold_quantity), 0) AS BIGINT) AS total_quantity, "
        "CASE WHEN coalesce(SUM(sold_quantity), 0) > 26000 THEN 'Gold' ELSE 'Silver' END AS badge "
        "FROM fact WHERE market = 'APAC' AND fiscal_year = 2014"
    ),
}

AVF_REPORTS_SQL = {
    "market_transactions": "SELECT market, COUNT(*) AS transactions FROM avf GROUP BY market",
    "null_counts": (
        "SELECT COUNT(*) FILTER (WHERE customer_code IS NULL) AS null_customers, COUNT(*) FILTER (WHERE product_code IS NULL) AS null_products, "
        "COUNT(*) FILTER (WHERE market IS NULL) AS null_markets, COUNT(*) FILTER (WHERE region IS NULL) AS null_regions, "
        "COUNT(*) FILTER (WHERE sub_zone IS NULL) AS null_sub_zones, COUNT(*) FILTER (WHERE sold_quantity IS NULL) AS null_quantities FROM avf"
    ),
    "quality_summary": (
        "SELECT COUNT(*) AS total_rows, COUNT(DISTINCT customer_code) AS customers, COUNT(DISTINCT product_code) AS products, "
        "COUNT(DISTINCT market) AS markets FROM avf"
    ),
    "date_range": "SELECT min(sales_month) AS first_month, max(sales_month) AS last_month FROM avf",
    "negative_quantities": f"SELECT {K6}, geo_key, sold_quantity, forecast_quantity FROM avf WHERE sold_quantity < 0",
    "quantity_outliers": f"SELECT {K6}, geo_key, sold_quantity, forecast_quantity FROM avf WHERE sold_quantity > 100000",
    "duplicate_profile": (
        "SELECT sales_month, product_code, customer_code, COUNT(*) AS duplicate_rows FROM avf "
        "GROUP BY sales_month, product_code, customer_code HAVING COUNT(*) > 1"
    ),
    "orphan_customers": (
        "SELECT a.customer_code FROM avf a WHERE NOT EXISTS "
        "(SELECT 1 FROM customer_master m WHERE m.customer_code = a.customer_code)"
    ),
    "missing_products": (
        "SELECT a.product_code FROM avf a WHERE NOT EXISTS "
        "(SELECT 1 FROM product_catalog p WHERE p.product_code = a.product_code)"
    ),
    "unknown_customers": (
        "SELECT DISTINCT customer_code FROM avf WHERE customer_code IS NOT NULL "
        "AND customer_code NOT IN (SELECT customer_code FROM customer_master)"
    ),
    "missing_markets": (
        f"SELECT a.{K6.replace(', ', ', a.')}, a.geo_key, a.sold_quantity, a.forecast_quantity FROM avf a WHERE NOT EXISTS "
        "(SELECT 1 FROM market_regions r WHERE r.market = a.market AND r.region = a.region AND r.sub_zone = a.sub_zone)"
    ),
    "distinct_counts": (
        "SELECT COUNT(DISTINCT customer_code) AS customers, COUNT(DISTINCT product_code) AS products, "
        "COUNT(DISTINCT market) AS markets FROM avf"
    ),
    "missing_summary": (
        "SELECT COUNT(*) FILTER (WHERE customer_code IS NULL) AS null_customers, "
        "COUNT(*) FILTER (WHERE product_code IS NULL) AS null_products, "
        "COUNT(*) FILTER (WHERE sold_quantity IS NULL) AS null_quantities FROM avf"
    ),
    "quantity_stats": (
        "SELECT min(sold_quantity) AS min_quantity, max(sold_quantity) AS max_quantity, "
        f"{unscale(rdiv('CAST(SUM(sold_quantity) AS HUGEINT) * 10000', 'COUNT(sold_quantity)'), 4)} AS avg_quantity FROM avf"
    ),
    "forecast_accuracy_by_market": (
        "SELECT market, fiscal_year, CAST(SUM(e) AS BIGINT) AS net_error, "
        f"{_pct('SUM(e) * 100', 'SUM(forecast_quantity) * 100')} AS net_error_pct, CAST(SUM(abs(e)) AS BIGINT) AS absolute_net_error, "
        f"{_pct('SUM(abs(e)) * 100', 'SUM(forecast_quantity) * 100')} AS abs_error_pct, "
        f"CASE WHEN SUM(forecast_quantity) <> 0 THEN greatest(CAST(0 AS DECIMAL(38,2)), CAST(100 AS DECIMAL(38,2)) - {_pct('SUM(abs(e)) * 100', 'SUM(forecast_quantity) * 100')}) END AS forecast_accuracy "
        "FROM (SELECT *, forecast_quantity - sold_quantity AS e FROM avf) GROUP BY market, fiscal_year"
    ),
    "forecast_accuracy": (
        "SELECT a.customer_code, c.customer_name, CAST(SUM(e) AS BIGINT) AS net_error, "
        f"{_pct('SUM(e) * 100', 'SUM(forecast_quantity) * 100')} AS net_error_pct, CAST(SUM(abs(e)) AS BIGINT) AS absolute_net_error, "
        f"{_pct('SUM(abs(e)) * 100', 'SUM(forecast_quantity) * 100')} AS abs_error_pct, "
        f"CASE WHEN SUM(forecast_quantity) <> 0 THEN greatest(CAST(0 AS DECIMAL(38,2)), CAST(100 AS DECIMAL(38,2)) - {_pct('SUM(abs(e)) * 100', 'SUM(forecast_quantity) * 100')}) END AS forecast_accuracy "
        "FROM (SELECT *, forecast_quantity - sold_quantity AS e FROM avf WHERE fiscal_year = 2014) a "
        "JOIN dim_customer c ON a.customer_code = c.customer_code GROUP BY a.customer_code, c.customer_name"
    ),
}

ORACLE_SQL: dict[str, str] = {
    "fact_sales_monthly": FACT_SALES_MONTHLY_SQL,
    "gross_price": GROSS_PRICE_SQL,
    "sales_tiers": SALES_TIERS_SQL,
    "pre_invoice_deduction": PRE_INVOICE_DEDUCTION_SQL,
    "post_invoice_deductions": POST_INVOICE_DEDUCTIONS_SQL,
    "manufacturing_cost": MANUFACTURING_COST_SQL,
    "freight_cost": FREIGHT_COST_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_market": DIM_MARKET_SQL,
    "dim_date": DIM_DATE_SQL,
    "net_sales_waterfall": NET_SALES_WATERFALL_SQL,
    "demand_forecast": DEMAND_FORECAST_SQL,
    "actual_vs_forecast": ACTUAL_VS_FORECAST_SQL,
    "operational_expense": OPERATIONAL_EXPENSE_SQL,
    "market_sales": MARKET_SALES_SQL,
    **{name: WATERFALL + sql for name, sql in REPORTS_SQL.items()},
    **{name: WAREHOUSE + sql for name, sql in FACT_REPORTS_SQL.items()},
    **{name: WAREHOUSE_AND_FORECAST + sql for name, sql in AVF_REPORTS_SQL.items()},
}


# -- reports over the fact joined to prices, dimensions and logs -------------

_G = unscale(rdiv("SUM(p4 * CAST(sold_quantity AS HUGEINT))", "100"), 2)
_FY_Q = (
    "CASE WHEN month(sales_month) BETWEEN 4 AND 6 THEN 'Q1' WHEN month(sales_month) BETWEEN 7 AND 9 THEN 'Q2' "
    "WHEN month(sales_month) BETWEEN 10 AND 12 THEN 'Q3' ELSE 'Q4' END"
)
PRICED_FACT = _with(
    BASE_CTES,
    f"fp AS (SELECT f.*, g.p4 FROM fact f JOIN gp g ON {eq('f', 'g', K6)})",
    "dim_market AS (SELECT DISTINCT market || '|' || region || '|' || sub_zone AS geo_key, market, region, sub_zone FROM fact)",
)

PRICED_FACT_SQL = {
    "customer_monthly_gross": f"SELECT sales_month, {_G} AS monthly_sales FROM fp WHERE customer_code = 'VT-00000000' GROUP BY sales_month",
    "customer_monthly_gross_sales": f"SELECT sales_month, {_G} AS gross_sales FROM fp WHERE customer_code = 'VT-00000000' GROUP BY sales_month",
    "customer_yearly_gross": (
        f"SELECT fiscal_year, {_G} AS yearly_sales FROM fp WHERE customer_code = 'VT-00000000' AND market = 'US' GROUP BY fiscal_year"
    ),
    "monthly_market_gross": f"SELECT sales_month, market, {_G} AS gross_sales FROM fp GROUP BY sales_month, market",
    "product_market_performance": (
        f"SELECT market, d.product_name, CAST(SUM(sold_quantity) AS BIGINT) AS total_quantity, {_G} AS gross_sales "
        "FROM fp JOIN dim_product d ON fp.product_code = d.product_code GROUP BY market, d.product_name"
    ),
    "category_gross_sales": (
        f"SELECT d.product_category, CAST(SUM(sold_quantity) AS BIGINT) AS total_quantity, {_G} AS gross_sales "
        "FROM fp JOIN dim_product d ON fp.product_code = d.product_code GROUP BY d.product_category"
    ),
    "customer_gross_sales": (
        f"SELECT c.customer_name, {_G} AS gross_sales FROM fp JOIN dim_customer c ON fp.customer_code = c.customer_code "
        "GROUP BY c.customer_name"
    ),
    "customer_quarter_transactions": (
        f"SELECT fp.{K6.replace(', ', ', fp.')}, d.product_name, d.product_category, sold_quantity, "
        f"{unscale('p4', 4, 18)} AS gross_price, {unscale('p4 * CAST(sold_quantity AS HUGEINT)', 4)} AS total "
        "FROM fp JOIN dim_product d ON fp.product_code = d.product_code "
        f"WHERE fp.customer_code = 'VT-00000000' AND fiscal_year = 2014 AND {_FY_Q} = 'Q1'"
    ),
    "customer_transactions": (
        "SELECT f.sales_month, f.product_code, d.product_name, c.customer_name, f.market, f.sub_zone, f.region, f.sold_quantity "
        "FROM fact f JOIN dim_customer c ON f.customer_code = c.customer_code "
        "JOIN dim_product d ON f.product_code = d.product_code "
        "JOIN dim_market m ON f.market = m.market AND f.region = m.region AND f.sub_zone = m.sub_zone "
        "WHERE f.customer_code = 'VT-00000000' AND f.market = 'US' AND f.fiscal_year = 2014"
    ),
    "named_sales_detail": (
        f"SELECT f.{K6.replace(', ', ', f.')}, d.product_name, c.customer_name, f.sold_quantity "
        "FROM fact f JOIN dim_product d ON f.product_code = d.product_code "
        "JOIN dim_customer c ON f.customer_code = c.customer_code WHERE f.fiscal_year = 2014 "
        "ORDER BY f.sales_month NULLS FIRST, f.product_code NULLS FIRST, f.customer_code NULLS FIRST, "
        "f.market NULLS FIRST, f.region NULLS FIRST, f.sub_zone NULLS FIRST LIMIT 500"
    ),
    "product_quantity": (
        "SELECT d.product_name, d.product_division, CAST(SUM(f.sold_quantity) AS BIGINT) AS total_quantity "
        "FROM fact f JOIN dim_product d ON f.product_code = d.product_code WHERE f.fiscal_year = 2014 "
        "GROUP BY d.product_name, d.product_division"
    ),
    "top_products_by_division": (
        "SELECT product_division, product_name, total_quantity, product_rank FROM ("
        "SELECT d.product_division, d.product_name, CAST(SUM(f.sold_quantity) AS BIGINT) AS total_quantity, "
        "CAST(DENSE_RANK() OVER (PARTITION BY d.product_division ORDER BY SUM(f.sold_quantity) DESC NULLS LAST) AS INTEGER) AS product_rank "
        "FROM fact f JOIN dim_product d ON f.product_code = d.product_code WHERE f.fiscal_year = 2014 "
        "GROUP BY d.product_division, d.product_name) WHERE product_rank <= 3"
    ),
    "best_product_per_division": (
        "SELECT product_division, product_name, total_quantity FROM ("
        "SELECT d.product_division, d.product_name, CAST(SUM(f.sold_quantity) AS BIGINT) AS total_quantity, "
        "ROW_NUMBER() OVER (PARTITION BY d.product_division ORDER BY SUM(f.sold_quantity) DESC NULLS LAST, d.product_name ASC NULLS FIRST) AS rn "
        "FROM fact f JOIN dim_product d ON f.product_code = d.product_code GROUP BY d.product_division, d.product_name) WHERE rn = 1"
    ),
    "invalid_prices": f"SELECT {K6}, {unscale('p4', 4, 18)} AS gross_price, data_type FROM gp WHERE p4 <= 0",
    "invalid_manufacturing": f"SELECT {K6}, {unscale('m4', 4, 6)} AS manufacturing_pct FROM mfg WHERE m4 < 0",
    "invalid_freight": f"SELECT {K6}, {unscale('f4', 4, 6)} AS freight_pct, {unscale('o4', 4, 6)} AS other_pct FROM frt WHERE f4 < 0",
    "guard_gross_prices": (
        f"SELECT {K6}, {unscale('p4', 4, 18)} AS gross_price, data_type, "
        "CASE WHEN p4 < 0 THEN 'negative_price' END AS reject_reason FROM gp"
    ),
    "category_lookup": "SELECT DISTINCT product_category AS category FROM dim_product",
    "sub_zone_lookup": "SELECT DISTINCT sub_zone FROM dim_market",
    "write_partitioned_facts": "SELECT * FROM fact",
    "profile_snapshot": (
        "SELECT DATE '2014-12-31' AS log_date, COUNT(*) AS total_rows, COUNT(DISTINCT customer_code) AS customers, "
        "COUNT(DISTINCT product_code) AS products FROM fact"
    ),
    "duplicate_snapshot": (
        "SELECT DATE '2014-12-31' AS log_date, COUNT(*) AS duplicate_rows FROM "
        "(SELECT 1 FROM fact GROUP BY sales_month, product_code, customer_code HAVING COUNT(*) > 1)"
    ),
    "sales_snapshot": f"SELECT DATE '2014-12-31' AS summary_date, {unscale('SUM(s2)', 2, 18)} AS total_sales FROM wf",
    "customer_priced_detail": (
        f"SELECT w.{K6.replace(', ', ', w.')}, w.product_name, d.product_segment, w.sold_quantity, "
        f"{unscale('w.p4', 4, 18)} AS gross_price, {unscale('w.p4 * CAST(w.sold_quantity AS HUGEINT)', 4)} AS total, "
        f"{unscale('w.d4', 4, 6)} AS discount_pct FROM wf w JOIN dim_product d ON w.product_code = d.product_code "
        "WHERE w.customer_code = 'VT-00000000' AND w.market = 'US' AND w.fiscal_year = 2014 "
        "ORDER BY w.sales_month, w.product_code, w.customer_code, w.market, w.region, w.sub_zone LIMIT 1000"
    ),
    "gross_margin": (
        "SELECT w.market, w.fiscal_year, "
        f"{unscale('SUM(w.s2)', 2, 28)} AS net_sales, {unscale('SUM(c2)', 2, 28)} AS total_cost, "
        f"{unscale('SUM(w.s2) - SUM(c2)', 2, 28)} AS gross_margin, {_pct('SUM(w.s2) - SUM(c2)', 'SUM(w.s2)')} AS margin_pct "
        f"FROM (SELECT w.*, {rdiv('w.s2 * m.m4', '10000')} + {rdiv('w.s2 * r.f4', '10000')} + {rdiv('w.s2 * r.o4', '10000')} AS c2 "
        f"FROM wf w JOIN mfg m ON {eq('w', 'm', K6)} JOIN frt r ON {eq('w', 'r', K6)}) w GROUP BY w.market, w.fiscal_year"
    ),
}

FILE_SQL = {
    "fiscal_periods": (
        "SELECT row_id, order_date, CAST(year(order_date + INTERVAL 9 MONTH) AS INTEGER) AS fiscal_year, "
        "CASE WHEN month(order_date) BETWEEN 4 AND 6 THEN 'Q1' WHEN month(order_date) BETWEEN 7 AND 9 THEN 'Q2' "
        "WHEN month(order_date) BETWEEN 10 AND 12 THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter FROM order_lines"
    ),
    "purge_session_logs": (
        "SELECT ts, session_id, user_id, log FROM session_logs WHERE ts IS NULL OR ts >= TIMESTAMP '2025-03-26 00:00:00'"
    ),
    "clean_order_lines": (
        "SELECT row_id, order_id, order_date, customer_id, "
        "replace(trim(customer_name, ' '), '  ', ' ') AS customer_name, trim(country, ' ') AS country, "
        "CASE upper(trim(market, ' ')) WHEN 'ASIA PACIFIC' THEN 'APAC' WHEN 'EUROPE' THEN 'EU' "
        "WHEN 'LATIN AMERICA' THEN 'LATAM' ELSE upper(trim(market, ' ')) END AS market, "
        "upper(trim(region, ' ')) AS region, product_id, upper(category) AS category, "
        "replace(trim(product_name, ' '), '  ', ' ') AS product_name, sales, quantity, discount FROM order_lines"
    ),
}

AVF_MORE_SQL = {
    "duplicate_keys": f"SELECT {K6}, COUNT(*) AS duplicate_rows FROM avf GROUP BY {K6} HAVING COUNT(*) > 1",
    "standardize_dates": (
        f"SELECT {K6}, monthname(sales_month) AS month_name, CAST(quarter(sales_month) AS INTEGER) AS quarter, "
        "CAST(year(sales_month + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year FROM avf"
    ),
    "table_row_counts": (
        "SELECT 'fact_sales_monthly' AS table_name, (SELECT COUNT(*) FROM fact) AS total_rows UNION ALL "
        "SELECT 'fact_forecast_monthly', (SELECT COUNT(*) FROM forecast) UNION ALL "
        "SELECT 'actual_vs_forecast', (SELECT COUNT(*) FROM avf)"
    ),
    "unknown_products": (
        "SELECT DISTINCT product_code FROM avf WHERE product_code IS NOT NULL "
        "AND product_code NOT IN (SELECT product_code FROM product_catalog)"
    ),
    "forecast_bias_risk": (
        f"SELECT customer_code, fiscal_year, {_pct('SUM(e) * 100', 'SUM(forecast_quantity) * 100')} AS bias_pct, "
        f"CASE WHEN {_pct('SUM(e) * 100', 'SUM(forecast_quantity) * 100')} > 0 THEN 'Excess Stock' "
        f"WHEN {_pct('SUM(e) * 100', 'SUM(forecast_quantity) * 100')} < 0 THEN 'Out of Stock' "
        f"WHEN {_pct('SUM(e) * 100', 'SUM(forecast_quantity) * 100')} = 0 THEN 'None' END AS risk "
        "FROM (SELECT a.*, a.forecast_quantity - a.sold_quantity AS e FROM avf a "
        "JOIN dim_customer c ON a.customer_code = c.customer_code) GROUP BY customer_code, fiscal_year"
    ),
    "refresh_forecast_accuracy": (
        "SELECT DATE '2014-03-31' AS run_date, * FROM (" + AVF_REPORTS_SQL["forecast_accuracy"] + ")"
    ),
}

ORACLE_SQL.update({name: PRICED_FACT + sql for name, sql in PRICED_FACT_SQL.items()})
ORACLE_SQL.update(FILE_SQL)
ORACLE_SQL.update({name: WAREHOUSE_AND_FORECAST + sql for name, sql in AVF_MORE_SQL.items()})

ORACLE_SQL["top_customers_gross"] = ORACLE_SQL["customer_gross_sales"] + " ORDER BY gross_sales DESC NULLS LAST, customer_name LIMIT 10"

FORECAST_ACCURACY_BY_PRODUCT_SQL = WAREHOUSE_AND_FORECAST + f"""
SELECT product_code, fiscal_year, CAST(e AS BIGINT) AS net_error, {_pct("e * 100", "f * 100")} AS net_error_pct,
       CAST(a AS BIGINT) AS absolute_net_error, {_pct("a * 100", "f * 100")} AS abs_error_pct,
       CASE WHEN f <> 0 THEN greatest(CAST(0 AS DECIMAL(38,2)), CAST(100 AS DECIMAL(38,2)) - {_pct("a * 100", "f * 100")}) END AS forecast_accuracy
FROM (SELECT product_code, fiscal_year, SUM(forecast_quantity) AS f, SUM(forecast_quantity - sold_quantity) AS e,
             SUM(abs(forecast_quantity - sold_quantity)) AS a
      FROM avf GROUP BY product_code, fiscal_year)
"""

FORECAST_BACKTEST_SQL = WAREHOUSE_AND_FORECAST + f"""
SELECT market, sales_month, CAST(f AS BIGINT) AS forecast_quantity, CAST(q AS BIGINT) AS sold_quantity,
       CAST(f - q AS BIGINT) AS net_error, {_pct("abs(f - q) * 100", "f * 100")} AS abs_error_pct,
       CASE WHEN f <> 0 THEN greatest(CAST(0 AS DECIMAL(38,2)), CAST(100 AS DECIMAL(38,2)) - {_pct("abs(f - q) * 100", "f * 100")}) END AS forecast_accuracy
FROM (SELECT market, sales_month, coalesce(SUM(f), 0) AS f, coalesce(SUM(q), 0) AS q
      FROM (SELECT market, CAST(sales_month + INTERVAL 12 MONTH AS DATE) AS sales_month, fp AS f, NULL AS q
            FROM fc WHERE year(sales_month) BETWEEN 2011 AND 2013
            UNION ALL
            SELECT market, sales_month, NULL, sold_quantity FROM fact WHERE year(sales_month) BETWEEN 2012 AND 2014)
      GROUP BY market, sales_month)
"""

# Waterfall rows with their costs in cents.
_COSTED = (
    f"SELECT w.*, {rdiv('w.s2 * m.m4', '10000')} AS m2, {rdiv('w.s2 * r.f4', '10000')} AS f2, {rdiv('w.s2 * r.o4', '10000')} AS o2 "
    f"FROM wf w JOIN mfg m ON {eq('w', 'm', K6)} JOIN frt r ON {eq('w', 'r', K6)}"
)

GROSS_MARGIN_BY_CUSTOMER_SQL = WAREHOUSE + f"""
SELECT customer_code, fiscal_year, customer_name, {unscale("s", 2, 28)} AS net_sales, {unscale("c", 2, 28)} AS total_cost,
       {unscale("s - c", 2, 28)} AS gross_margin, {_pct("s - c", "s")} AS margin_pct
FROM (SELECT customer_code, fiscal_year, customer_name, SUM(s2) AS s, SUM(m2 + f2 + o2) AS c
      FROM ({_COSTED}) GROUP BY customer_code, fiscal_year, customer_name)
"""

PROFIT_WATERFALL_SQL = WAREHOUSE + f"""
SELECT {K6}, fiscal_year, {unscale("s2", 2, 18)} AS net_sales, {unscale("m2", 2, 18)} AS manufacturing_cost,
       {unscale("f2", 2, 18)} AS freight_cost, {unscale("o2", 2, 18)} AS other_cost,
       {unscale("s2 - m2 - f2 - o2", 2, 18)} AS gross_margin, {unscale("a2", 2, 18)} AS ads_promotions,
       {unscale("e2", 2, 18)} AS other_expense, {unscale("s2 - m2 - f2 - o2 - a2 - e2", 2, 18)} AS net_profit
FROM (SELECT c.*, {rdiv("c.s2 * x.ads", "1000")} AS a2, {rdiv("c.s2 * (x.ads + 15)", "1000")} AS e2
      FROM ({_COSTED}) c
      JOIN (SELECT market, region, sub_zone, fiscal_year,
                   CASE WHEN SUM(s2) >= 20000000 THEN 60 WHEN SUM(s2) >= 10000000 THEN 55 WHEN SUM(s2) >= 5000000 THEN 50
                        WHEN SUM(s2) >= 2000000 THEN 45 WHEN SUM(s2) >= 1000000 THEN 40 ELSE 35 END AS ads
            FROM wf GROUP BY market, region, sub_zone, fiscal_year) x
      ON {eq("c", "x", "market, region, sub_zone, fiscal_year")})
"""

CAST_PRICE_AND_COST_TYPES_SQL = WAREHOUSE + f"""
SELECT g.{K6.replace(", ", ", g.")}, g.data_type, {unscale(rdiv("g.p4", "100"), 2, 12)} AS gross_price,
       {unscale(rdiv("m.m4", "100"), 2, 12)} AS manufacturing_pct, {unscale(rdiv("r.f4", "100"), 2, 8)} AS freight_pct
FROM gp g LEFT JOIN mfg m ON {nse("g", "m", K6)} LEFT JOIN frt r ON {nse("g", "r", K6)}
"""

CHECKS = [
    "duplicate_keys",
    "orphan_customers",
    "missing_markets",
    "missing_products",
    "unknown_customers",
    "invalid_prices",
    "invalid_manufacturing",
    "invalid_freight",
    "negative_quantities",
    "quantity_outliers",
]

VALIDATE_WAREHOUSE_SQL = "SELECT *, failed_rows = 0 AS passed FROM (" + " UNION ALL ".join(
    [
        "SELECT 'null_counts' AS check_name, CAST(null_customers + null_products + null_markets + null_regions + null_sub_zones "
        f"+ null_quantities AS BIGINT) AS failed_rows FROM ({ORACLE_SQL['null_counts']})",
        *[f"SELECT '{name}', COUNT(*) FROM ({ORACLE_SQL[name]})" for name in CHECKS],
    ]
) + ")"

ORACLE_SQL.update(
    {
        "forecast_accuracy_by_product": FORECAST_ACCURACY_BY_PRODUCT_SQL,
        "forecast_backtest": FORECAST_BACKTEST_SQL,
        "gross_margin_by_customer": GROSS_MARGIN_BY_CUSTOMER_SQL,
        "profit_waterfall": PROFIT_WATERFALL_SQL,
        "cast_price_and_cost_types": CAST_PRICE_AND_COST_TYPES_SQL,
        "remove_repeated_loads": "SELECT *, COUNT(*) AS copies FROM order_lines GROUP BY ALL",
        "validate_warehouse": VALIDATE_WAREHOUSE_SQL,
    }
)

ACTIVE_CUSTOMERS_SQL = WAREHOUSE + """
, months AS (SELECT DISTINCT market, sales_month FROM fact WHERE sales_month IS NOT NULL),
firsts AS (SELECT market, customer_code, min(sales_month) AS sales_month FROM fact GROUP BY market, customer_code)
SELECT m.market, m.sales_month,
       COUNT(DISTINCT f.customer_code) FILTER (f.sales_month = m.sales_month) AS customers,
       COUNT(DISTINCT f.customer_code) FILTER (year(f.sales_month + INTERVAL 9 MONTH) = year(m.sales_month + INTERVAL 9 MONTH)) AS customers_ytd,
       COUNT(DISTINCT f.customer_code) FILTER (f.sales_month > m.sales_month - INTERVAL 12 MONTH) AS customers_12m,
       (SELECT COUNT(n.customer_code) FROM firsts n
        WHERE n.market IS NOT DISTINCT FROM m.market AND n.sales_month = m.sales_month) AS new_customers
FROM months m JOIN fact f ON f.market IS NOT DISTINCT FROM m.market AND f.sales_month <= m.sales_month
GROUP BY m.market, m.sales_month
"""

RECONCILE_WAREHOUSE_SQL = WAREHOUSE + f"""
, traced AS (
  SELECT k.*, year(k.sales_month + INTERVAL 9 MONTH) AS fiscal_year, w.s2,
         CASE WHEN NOT ({" AND ".join(f"k.{c} IS NOT NULL" for c in K6.split(", "))}) THEN 'missing_key'
              WHEN w.sales_month IS NULL THEN 'no_rate' WHEN w.s2 IS NULL THEN 'no_amount' ELSE 'reported' END AS outcome
  FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, product_id AS product_code,
               customer_id AS customer_code, market, region, country AS sub_zone,
               COUNT(*) AS n, SUM(quantity) AS q, SUM(sales) AS r
        FROM order_lines GROUP BY ALL) k
  LEFT JOIN wf w ON {eq("k", "w", K6)}
)
SELECT market, fiscal_year, outcome, CAST(SUM(n) AS BIGINT) AS line_count, CAST(SUM(q) AS BIGINT) AS quantity,
       CAST(SUM(r) AS DECIMAL(28,4)) AS revenue, {unscale("SUM(s2)", 2, 28)} AS net_sales
FROM traced GROUP BY market, fiscal_year, outcome
"""

DISCOUNT_HISTORY_SQL = WAREHOUSE + f"""
, settled AS (
  SELECT {K6}, updated_at AS valid_from, arg_max(coalesce(discount_pct, -1), update_id) AS rate
  FROM discount_updates WHERE discount_pct IS NULL OR discount_pct BETWEEN 0 AND 1 GROUP BY {K6}, updated_at
),
base AS (SELECT {K6}, CAST({unscale("d4", 4, 6)} AS DECIMAL(9,4)) AS rate FROM pre WHERE year(sales_month) BETWEEN 2011 AND 2014),
steps AS (
  SELECT {K6}, CAST(NULL AS TIMESTAMPTZ) AS valid_from, rate FROM base
  UNION ALL
  SELECT s.* FROM settled s SEMI JOIN base b ON {eq("s", "b", K6)}
),
changes AS (
  SELECT * FROM steps
  QUALIFY valid_from IS NULL OR rate <> lag(rate) OVER (PARTITION BY {K6} ORDER BY valid_from NULLS FIRST)
)
SELECT {K6}, nullif(rate, -1) AS discount_pct, valid_from,
       lead(valid_from) OVER (PARTITION BY {K6} ORDER BY valid_from NULLS FIRST) AS valid_to
FROM changes
"""

CONDENSE_SESSION_LOGS_SQL = """
SELECT user_id, session_id, min(ts) AS started_at, max(ts) AS ended_at, COUNT(*) AS actions,
       COUNT(*) FILTER (action = 'viewed') AS views, COUNT(*) FILTER (action = 'added to cart') AS cart_additions,
       COUNT(*) FILTER (action = 'order placed') AS orders,
       coalesce(list_sort(list(DISTINCT product) FILTER (action = 'viewed' AND product <> '')), []) AS viewed_products
FROM (SELECT *, lower(trim(split_part(log, '|', 1), ' ')) AS action,
             CASE WHEN contains(log, '|') THEN split_part(ltrim(substr(log, strpos(log, '|') + 1), ' '), ' ', 1) END AS product
      FROM (SELECT DISTINCT * FROM session_logs))
GROUP BY user_id, session_id
"""

LOAD_CHECKS = {
    "missing_key": "order_date IS NULL OR product_id IS NULL OR customer_id IS NULL OR market IS NULL OR region IS NULL OR country IS NULL",
    "repeated_line": "copy > 1",
    "unknown_customer": "customer_id NOT IN (SELECT customer_code FROM customer_master WHERE customer_code IS NOT NULL)",
    "unknown_product": "product_id NOT IN (SELECT product_code FROM product_catalog WHERE product_code IS NOT NULL)",
    "unknown_place": (
        "market IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL AND NOT EXISTS "
        "(FROM market_regions r WHERE r.market = l.market AND r.region = l.region AND r.sub_zone = l.country)"
    ),
    "negative_quantity": "quantity < 0",
    "quantity_outlier": "quantity > 100000",
    "invalid_discount": "discount < 0 OR discount > 100",
    "ship_before_order": "ship_date < order_date",
}

MONITOR_DATA_QUALITY_SQL = (
    "WITH l AS (SELECT *, row_number() OVER (PARTITION BY o) AS copy FROM order_lines o), c AS ("
    + " UNION ALL ".join(
        f"SELECT CAST(date_trunc('month', extracted_at) AS DATE) AS load_month, '{name}' AS check_name, COUNT(*) AS line_count, "
        f"COUNT(*) FILTER (failed) AS failed_lines FROM (SELECT extracted_at, ({test}) AS failed FROM l) GROUP BY load_month"
        for name, test in LOAD_CHECKS.items()
    )
    + """)
SELECT *, coalesce(failed_lines * SUM(line_count) OVER w > 2 * line_count * SUM(failed_lines) OVER w, false) AS worse
FROM c WINDOW w AS (PARTITION BY check_name ORDER BY load_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
)

ORACLE_SQL.update(
    {
        "monitor_data_quality": MONITOR_DATA_QUALITY_SQL,
        "active_customers": ACTIVE_CUSTOMERS_SQL,
        "reconcile_warehouse": RECONCILE_WAREHOUSE_SQL,
        "discount_history": DISCOUNT_HISTORY_SQL,
        "condense_session_logs": CONDENSE_SESSION_LOGS_SQL,
    }
)
