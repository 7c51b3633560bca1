"""DuckDB SQL equivalents of this package's queries, used to independently verify their results."""

from starmill.ingest.sql import DEDUPE_LAST_WINS, VALID_OBSERVATIONS

NULL_SURROGATE_KEY = "'f14cc5cdce0420f4a5a6b6d9d7b85f39'"

DIM_PRODUCT = """
    SELECT md5(productid::VARCHAR) AS product_key, productid, p.name AS product_name, productnumber, color, class,
           s.name AS product_subcategory_name, c.name AS product_category_name
    FROM product p
    LEFT JOIN code_lists s ON s.id = productsubcategoryid AND s.list_name = 'productsubcategory'
    LEFT JOIN code_lists c ON c.id = s.parent_id AND c.list_name = 'productcategory'
"""

DIM_ADDRESS = """
    SELECT md5(addressid::VARCHAR) AS address_key, addressid, city AS city_name,
           s.name AS state_name, c.name AS country_name
    FROM address
    LEFT JOIN code_lists s ON s.id = stateprovinceid AND s.list_name = 'stateprovince'
    LEFT JOIN code_lists c ON c.id = s.parent_id AND c.list_name = 'countryregion'
"""

DIM_CUSTOMER = """
    SELECT md5(customerid::VARCHAR) AS customer_key, customerid, p.businessentityid,
           CASE WHEN p.businessentityid IS NOT NULL
                THEN concat(firstname, ' ', middlename, ' ', lastname) END AS fullname,
           s.businessentityid AS storebusinessentityid, storename
    FROM salescustomer
    LEFT JOIN person p ON p.businessentityid = personid
    LEFT JOIN store s ON s.businessentityid = storeid
"""

DIM_CREDIT_CARD = """
    SELECT DISTINCT md5(creditcardid::VARCHAR) AS creditcard_key, creditcardid, cardtype
    FROM salesorderheader LEFT JOIN creditcard USING (creditcardid)
    WHERE creditcardid IS NOT NULL
"""

DIM_ORDER_STATUS = f"""
    SELECT DISTINCT coalesce(md5(status::VARCHAR), {NULL_SURROGATE_KEY}) AS order_status_key, status AS order_status,
           if(status BETWEEN 1 AND 6,
              ['in_process', 'approved', 'backordered', 'rejected', 'shipped', 'cancelled'][status],
              'no_status') AS order_status_name
    FROM salesorderheader
"""

DIM_DATE = """
    SELECT md5(strftime(d, '%Y-%m-%d')) AS date_key, d AS date_day, d - 1 AS prior_date_day, d + 1 AS next_date_day,
           (d - INTERVAL 1 YEAR)::DATE AS prior_year_date_day, d - 364 AS prior_year_over_year_date_day,
           isodow(d)::INT AS day_of_week, dayname(d) AS day_of_week_name,
           day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year
    FROM (
        SELECT unnest(generate_series(
            make_date(year(min(orderdate)), 1, 1), make_date(year(max(orderdate)), 12, 31), INTERVAL 1 DAY))::DATE AS d
        FROM salesorderheader)
"""

SALES_FACT_VERSIONS = f"""
    SELECT md5(salesorderid || '-' || salesorderdetailid) AS sales_key,
           coalesce(md5(productid::VARCHAR), {NULL_SURROGATE_KEY}) AS product_key,
           coalesce(md5(customerid::VARCHAR), {NULL_SURROGATE_KEY}) AS customer_key,
           coalesce(md5(creditcardid::VARCHAR), {NULL_SURROGATE_KEY}) AS creditcard_key,
           coalesce(md5(shiptoaddressid::VARCHAR), {NULL_SURROGATE_KEY}) AS ship_address_key,
           coalesce(md5(status::VARCHAR), {NULL_SURROGATE_KEY}) AS order_status_key,
           coalesce(md5(strftime(orderdate, '%Y-%m-%d')), {NULL_SURROGATE_KEY}) AS order_date_key,
           salesorderid, salesorderdetailid, unitprice, orderqty,
           (unitprice * orderqty)::DECIMAL(25,4) AS revenue, d.modifieddate
    FROM salesorderdetail d JOIN salesorderheader USING (salesorderid)
"""

FCT_SALES = f"SELECT * EXCLUDE (modifieddate) FROM ({SALES_FACT_VERSIONS})"

FCT_SALES_INCREMENTAL = f"""
    SELECT * FROM ({SALES_FACT_VERSIONS})
    QUALIFY row_number() OVER (PARTITION BY salesorderid, salesorderdetailid ORDER BY modifieddate DESC) = 1
"""

OBT_SALES = f"""
    SELECT * EXCLUDE (product_key, customer_key, creditcard_key, ship_address_key, address_key,
                      order_status_key, order_date_key, date_key)
    FROM ({FCT_SALES})
    LEFT JOIN ({DIM_PRODUCT}) USING (product_key)
    LEFT JOIN ({DIM_CUSTOMER}) USING (customer_key)
    LEFT JOIN ({DIM_CREDIT_CARD}) USING (creditcard_key)
    LEFT JOIN ({DIM_ADDRESS}) ON address_key = ship_address_key
    LEFT JOIN ({DIM_ORDER_STATUS}) USING (order_status_key)
    LEFT JOIN ({DIM_DATE}) ON date_key = order_date_key
"""

FCT_ORDERS = """
    WITH worst AS (
        SELECT salesorderid, productid AS worst_productid FROM salesorderdetail WHERE qualityscore IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY qualityscore, productid NULLS LAST) = 1
    )
    SELECT salesorderid, customerid, orderdate::DATE AS order_date, count(salesorderdetailid) AS line_count,
           sum(orderqty)::BIGINT AS units, sum(unitprice * orderqty) AS revenue,
           avg(qualityscore) AS avg_quality, max(qualityscore) AS best_quality, worst_productid
    FROM salesorderheader LEFT JOIN salesorderdetail USING (salesorderid) LEFT JOIN worst USING (salesorderid)
    GROUP BY ALL
"""

FCT_ORDER_PRODUCTS = """
    SELECT salesorderid, productid, count(*) AS line_count, sum(orderqty)::BIGINT AS units,
           sum(unitprice * orderqty) AS revenue, min(qualityscore) AS worst_quality
    FROM (
        FROM salesorderdetail
        QUALIFY row_number() OVER (PARTITION BY salesorderid, salesorderdetailid ORDER BY modifieddate DESC) = 1)
    GROUP BY ALL
"""

SURROGATE_KEYS = """
    SELECT salesorderid, salesorderdetailid, md5(salesorderid || '-' || salesorderdetailid) AS hash_key,
           salesorderid || '-' || salesorderdetailid AS concat_key,
           row_number() OVER (ORDER BY salesorderid, salesorderdetailid) AS sequence_key
    FROM (SELECT DISTINCT salesorderid, salesorderdetailid FROM salesorderdetail)
"""

FILTER_ORDERS = """
    SELECT salesorderid, customerid, orderdate, status, shipdate, creditcardid, totaldue
    FROM salesorderheader
    WHERE orderdate >= TIMESTAMP '2011-01-01' AND customerid IS NOT NULL
      AND (status IN (1, 2, 3) OR status = 5 AND (shipdate IS NULL OR creditcardid IS NULL))
"""

FALLBACK_DATE = """
    SELECT salesorderid, coalesce(shipdate::DATE, duedate::DATE, orderdate::DATE + 7) AS closing_date,
           CASE WHEN shipdate IS NOT NULL THEN 'shipdate' WHEN duedate IS NOT NULL THEN 'duedate'
                WHEN orderdate IS NOT NULL THEN 'orderdate' END AS basis
    FROM salesorderheader
"""

CUSTOMER_ORDER_SUMMARY = """
    SELECT customerid, c.territoryid, count(salesorderid) AS order_count, sum(totaldue) AS total_due,
           max(totaldue) AS largest_due, max(orderdate) AS last_order_at
    FROM salescustomer c LEFT JOIN salesorderheader USING (customerid)
    GROUP BY ALL
"""

STAGE_RATINGS = rf"""
    SELECT try_cast(userid AS BIGINT) AS user_id, try_cast(movieid AS BIGINT) AS movie_id,
           try_cast(r.rating AS DOUBLE) AS rating,
           CASE WHEN regexp_full_match(ts, '[0-9]{{1,10}}(\.0)?')
                THEN make_timestamp(split_part(ts, '.', 1)::BIGINT * 1000000) END AS rated_at
    FROM ({DEDUPE_LAST_WINS}) r
    WHERE regexp_full_match(userid, '[1-9][0-9]{{0,17}}') AND regexp_full_match(movieid, '[1-9][0-9]{{0,17}}')
      AND regexp_full_match(r.rating, '[0-9]+(\.[0-9]+)?')
      AND try_cast(r.rating AS DOUBLE) * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
"""

WEATHER_DAILY = f"""
    SELECT city, time::DATE AS weather_date, count(*) AS readings, min(temperature) AS min_temperature,
           max(temperature) AS max_temperature, avg(temperature) AS avg_temperature, max(wind_speed) AS max_wind_speed,
           last(weather_descriptions ORDER BY time) AS description
    FROM (
        SELECT * FROM ({VALID_OBSERVATIONS}) WHERE city IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY fetch_id DESC) = 1)
    GROUP BY ALL
"""

ORDERS_WITH_WEATHER = f"""
    SELECT salesorderid, orderdate::DATE AS order_date, a.city AS city_name,
           avg_temperature, max_wind_speed, description
    FROM salesorderheader
    LEFT JOIN address a ON addressid = shiptoaddressid
    LEFT JOIN ({WEATHER_DAILY}) w ON w.city = a.city AND weather_date = orderdate::DATE
"""
