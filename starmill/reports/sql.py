"""DuckDB SQL equivalents of this package's queries, used to verify their results independently."""

from starmill.marts.sql import DIM_ADDRESS, DIM_DATE, DIM_PRODUCT, OBT_SALES

SALES = f"""
    SELECT salesorderid, salesorderdetailid, d.modifieddate, productid, orderqty, unitprice * orderqty AS revenue,
           customerid, creditcardid, status, orderdate, date_trunc('month', orderdate)::DATE AS month,
           product_category_name AS category, country_name, state_name, city_name
    FROM salesorderdetail d
    JOIN salesorderheader USING (salesorderid)
    LEFT JOIN ({DIM_PRODUCT}) USING (productid)
    LEFT JOIN ({DIM_ADDRESS}) ON addressid = shiptoaddressid
"""

SALES_IN_PERIODS = f"""
    SELECT *, date_trunc(period_type, orderdate)::DATE AS period
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period_type FROM ({SALES}))
    WHERE orderdate IS NOT NULL
"""

REVENUE_BREAKDOWN = f"""
    SELECT product_category_name, product_subcategory_name, customerid, order_status_name,
           country_name, state_name, city_name, sum(revenue) AS revenue, count(*) AS line_count
    FROM ({OBT_SALES})
    WHERE year(date_day) = 2011
    GROUP BY ALL
"""

REVENUE_ROLLUP = f"""
    SELECT (3 - grouping(country_name) - grouping(state_name) - grouping(city_name))::INT AS depth,
           country_name, state_name, city_name, sum(revenue) AS revenue, count(DISTINCT salesorderid) AS order_count
    FROM ({SALES})
    WHERE year(orderdate) = 2011
    GROUP BY ROLLUP (country_name, state_name, city_name)
    HAVING count(*) > 0
"""

TOP_CUSTOMERS_BY_COUNTRY = f"""
    SELECT order_year, country_name,
           row_number() OVER (
               PARTITION BY order_year, country_name ORDER BY revenue DESC NULLS LAST, customerid)::INT AS sales_rank,
           customerid, revenue
    FROM (
        SELECT year(orderdate)::INT AS order_year, country_name, customerid, sum(revenue) AS revenue
        FROM ({SALES}) WHERE orderdate IS NOT NULL AND customerid IS NOT NULL GROUP BY ALL)
    QUALIFY sales_rank <= 3
"""

REPEAT_PURCHASES = f"""
    SELECT customerid, productid, count(*) AS line_count, sum(revenue) AS revenue, max(orderqty) AS max_orderqty
    FROM ({SALES})
    WHERE customerid IS NOT NULL AND productid IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
"""

SORTED_SALES_EXPORT = f"""
    SELECT row_number() OVER (
               ORDER BY revenue DESC NULLS LAST, salesorderid, salesorderdetailid, modifieddate) AS position,
           salesorderid, salesorderdetailid, modifieddate, revenue::DECIMAL(25,4) AS revenue
    FROM ({SALES})
"""

DASHBOARD_CATEGORIES = f"SELECT DISTINCT category FROM ({SALES})"

MONTHLY_TOTALS = f"""
    SELECT month, category, sum(revenue) AS sales_usd, count(*) AS line_count
    FROM ({SALES})
    WHERE month IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
"""

MONTHLY_SALES_BY_CATEGORY = f"SELECT month, sales_usd, category FROM ({MONTHLY_TOTALS})"

MONTHLY_SALES_FILTERED = f"{MONTHLY_SALES_BY_CATEGORY} WHERE category LIKE '%Gear' AND year(month)::VARCHAR LIKE '20_2'"

SALES_BY_PERIOD = f"""
    SELECT period_type, period AS period_start_date, sum(revenue) AS revenue, sum(orderqty)::BIGINT AS units,
           count(*) AS line_count, count(DISTINCT salesorderid) AS order_count,
           count(DISTINCT customerid) AS customer_count
    FROM ({SALES_IN_PERIODS})
    GROUP BY ALL
"""

RANKED_PRODUCTS = f"""
    SELECT *, sum(product_sales) OVER (PARTITION BY period_type, period) AS period_sales,
           product_sales::DOUBLE / nullif(period_sales, 0)::DOUBLE AS sales_pct,
           row_number() OVER (
               PARTITION BY period_type, period
               ORDER BY product_sales DESC NULLS LAST, productid NULLS LAST) AS sales_rank
    FROM (SELECT period_type, period, productid, sum(revenue) AS product_sales FROM ({SALES_IN_PERIODS}) GROUP BY ALL)
"""

PERIOD_SALES_SHARE = f"SELECT * EXCLUDE (period_type) FROM ({RANKED_PRODUCTS}) WHERE period_type = 'month'"

TOP_PRODUCTS_REPORT = f"""
    WITH ranked AS ({RANKED_PRODUCTS})
    SELECT period_type, period,
           a.productid AS top_1_product_id, a.product_sales AS top_1_sales, a.sales_pct AS top_1_sales_pct,
           b.productid AS top_2_product_id, b.product_sales AS top_2_sales, b.sales_pct AS top_2_sales_pct,
           c.productid AS top_3_product_id, c.product_sales AS top_3_sales, c.sales_pct AS top_3_sales_pct
    FROM (FROM ranked WHERE sales_rank = 1) a
    LEFT JOIN (FROM ranked WHERE sales_rank = 2) b USING (period_type, period)
    LEFT JOIN (FROM ranked WHERE sales_rank = 3) c USING (period_type, period)
"""

SALES_YEAR_OVER_YEAR = f"""
    WITH daily AS (
        SELECT date_day, coalesce(sum(revenue), 0) AS revenue
        FROM ({DIM_DATE}) LEFT JOIN ({SALES}) ON orderdate::DATE = date_day
        GROUP BY date_day
    )
    SELECT d.date_day, d.revenue, p.revenue AS prior_revenue,
           (d.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth,
           sum(d.revenue) OVER (PARTITION BY year(d.date_day) ORDER BY d.date_day) AS ytd_revenue
    FROM daily d LEFT JOIN daily p ON p.date_day = d.date_day - 364
"""

PRODUCT_SALES_MOVING_AVERAGE = f"""
    SELECT *, (sum(revenue) OVER w)::DOUBLE / count(revenue) OVER w AS moving_avg
    FROM (
        SELECT productid, month, sum(revenue) AS revenue
        FROM ({SALES}) WHERE productid IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY productid ORDER BY month ROWS 2 PRECEDING)
"""

PAYMENT_MIX_PER_COUNTRY = f"""
    SELECT country_name, if(creditcardid IS NULL, 'cash', coalesce(cardtype, 'unknown')) AS payment,
           sum(revenue) AS revenue, count(DISTINCT salesorderid) AS order_count
    FROM ({SALES}) LEFT JOIN creditcard USING (creditcardid)
    WHERE year(orderdate) = 2012 AND status = 5
    GROUP BY ALL
"""

# Exact counts used to validate the approximate distinct customer counts.
EXACT_CUSTOMERS_BY_PERIOD = f"""
    SELECT month, category, count(*) AS line_count, count(DISTINCT customerid) AS customers
    FROM ({SALES}) WHERE month IS NOT NULL GROUP BY ALL
"""
