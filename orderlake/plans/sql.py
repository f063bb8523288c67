"""SQL statements of the named queries, in DuckDB's dialect.

Each entry states in plain SQL what a query returns, over views named after
the landed tables (``order_feed``, ``customer_exports``, ``catalog_entries``);
the tests run it in DuckDB and compare the Spark query with it. The typing
and merge rules are written once as common table expressions.
"""

from __future__ import annotations

# Trimmed text and the decimal-number shape accepted by the typing rules.
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _to_double(c: str) -> str:
    t = _TRIM.format(c=c)
    d = f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN try_cast({t} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


def _to_int(c: str) -> str:
    d = _to_double(c)
    return (f"(CASE WHEN trunc({d}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(trunc({d}) AS INTEGER) END)")


def _to_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


TYPED_TABLES_SQL = f"""
typed_orders AS (
  SELECT feed_seq, order_id, customer_id, product_id, quantity, price, order_date,
         quantity * price AS total_amount,
         CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(day(order_date) AS INTEGER) AS order_day,
         channel, note, source_file, ingested_at,
         quantity_raw, price_raw, order_date_raw
  FROM (SELECT feed_seq, order_id, customer_id, product_id,
               {_to_int('quantity')} AS quantity, {_to_double('price')} AS price,
               {_to_date('order_date')} AS order_date, channel, note, source_file, ingested_at,
               quantity AS quantity_raw, price AS price_raw, order_date AS order_date_raw
        FROM order_feed)
),
typed_customers AS (
  SELECT customer_id, first_name, last_name, email, signup_date, age,
         concat_ws(' ', first_name, last_name) AS full_name,
         CAST(year(signup_date) AS INTEGER) AS signup_year,
         coalesce(age >= 18, false) AS is_adult,
         export_file, exported_at, signup_date_raw, age_raw
  FROM (SELECT customer_id, first_name, last_name, email,
               {_to_date('signup_date')} AS signup_date, {_to_int('age')} AS age,
               export_file, exported_at, signup_date AS signup_date_raw, age AS age_raw
        FROM customer_exports)
),
typed_products AS (
  SELECT product_id, product_name, category, price,
         coalesce(price >= 10.0, false) AS is_premium, catalog_file, listed_at,
         product_id_raw, price_raw
  FROM (SELECT CASE WHEN regexp_full_match(product_id, '[0-9]+')
                    THEN try_cast(product_id AS BIGINT) END AS product_id,
               product_name, category, {_to_double('price')} AS price, catalog_file, listed_at,
               product_id AS product_id_raw, price AS price_raw
        FROM catalog_entries)
),
current_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY ingested_at DESC, feed_seq DESC) AS rn
    FROM typed_orders WHERE order_id IS NOT NULL) WHERE rn = 1
),
current_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC,
             export_file DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, email DESC NULLS LAST,
             signup_date_raw DESC NULLS LAST, age_raw DESC NULLS LAST) AS rn
    FROM typed_customers) WHERE rn = 1
),
current_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY listed_at DESC,
             catalog_file DESC NULLS LAST, product_id_raw DESC NULLS LAST,
             product_name DESC NULLS LAST, category DESC NULLS LAST,
             price_raw DESC NULLS LAST) AS rn
    FROM typed_products WHERE product_id IS NOT NULL) WHERE rn = 1
),
sales_facts AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.order_year, o.order_month,
         o.total_amount, o.channel, p.category, p.is_premium, c.age, c.signup_year, c.is_adult
  FROM current_orders o
  LEFT JOIN current_products p ON o.product_id = p.product_id
  LEFT JOIN current_customers c ON o.customer_id = c.customer_id
),
order_summary AS (
  SELECT o.customer_id, count(*) AS orders, sum(total_amount) AS revenue,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(DISTINCT product_id) AS products,
         bool_or(c.customer_id IS NOT NULL) AS known
  FROM current_orders o
  LEFT JOIN (SELECT customer_id FROM current_customers) c ON o.customer_id = c.customer_id
  WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id
),
folds AS (
  SELECT order_id,
         CAST(CAST('0x' || substr(md5('42:' || CAST(order_id AS VARCHAR)), 1, 8) AS BIGINT)
              % 10000 AS INTEGER) AS bucket
  FROM current_orders
),
training_fold AS (
  SELECT coalesce(p.category, 'Unknown') AS category
  FROM current_orders o JOIN folds f USING (order_id)
  LEFT JOIN current_products p ON o.product_id = p.product_id
  WHERE f.bucket < 7000
),
daily AS (
  SELECT order_date, count(*) AS orders, sum(total_amount) AS revenue
  FROM current_orders WHERE order_date IS NOT NULL GROUP BY order_date
)
"""


def _q(body: str) -> str:
    # A body with its own WITH continues the shared list of expressions.
    text = body.lstrip()
    if text[:4].upper() == "WITH":
        return f"WITH {TYPED_TABLES_SQL},\n{text[4:]}"
    return f"WITH {TYPED_TABLES_SQL}\n{body}"


INGEST_ORDERS_SQL = _q("SELECT * EXCLUDE (quantity_raw, price_raw, order_date_raw) FROM typed_orders")
INGEST_CUSTOMERS_SQL = _q("SELECT * EXCLUDE (signup_date_raw, age_raw) FROM typed_customers")
INGEST_PRODUCTS_SQL = _q("SELECT * EXCLUDE (product_id_raw, price_raw) FROM typed_products")
MERGE_ORDERS_SQL = _q("SELECT * EXCLUDE (quantity_raw, price_raw, order_date_raw) FROM current_orders")
MERGE_CUSTOMERS_SQL = _q("SELECT * EXCLUDE (signup_date_raw, age_raw) FROM current_customers")
MERGE_PRODUCTS_SQL = _q("SELECT * EXCLUDE (product_id_raw, price_raw) FROM current_products")
JOIN_SALES_FACTS_SQL = _q("SELECT * FROM sales_facts")
JOIN_TRAINING_SET_SQL = _q("""
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.price, o.order_date, o.total_amount,
       c.first_name, c.last_name, c.email, c.age, c.full_name, c.signup_date, c.signup_year,
       c.is_adult, p.product_name, p.category, p.price AS list_price, p.is_premium
FROM current_orders o
LEFT JOIN current_customers c ON o.customer_id = c.customer_id
LEFT JOIN current_products p ON o.product_id = p.product_id""")

DAILY_TOTALS_SQL = _q("""
SELECT order_date, count(order_id) AS order_count, sum(total_amount) AS total_revenue
FROM sales_facts GROUP BY order_date ORDER BY order_date NULLS FIRST""")
CATEGORY_TOTALS_SQL = _q("""
SELECT category, count(order_id) AS order_count, sum(total_amount) AS total_revenue
FROM sales_facts GROUP BY category ORDER BY category NULLS FIRST""")
AVERAGE_AGE_SQL = _q("SELECT avg(age) AS average_age FROM sales_facts")

REPORT_RECONCILIATION_SQL = _q("""
SELECT o.orders, o.revenue, d.daily_orders, d.daily_revenue, c.category_orders,
       c.category_revenue,
       o.orders = d.daily_orders AND o.orders = c.category_orders
       AND abs(coalesce(o.revenue, 0) - coalesce(d.daily_revenue, 0))
           <= 1e-9 * greatest(abs(coalesce(o.revenue, 0)), abs(coalesce(d.daily_revenue, 0)), 1e-300)
       AND abs(coalesce(o.revenue, 0) - coalesce(c.category_revenue, 0))
           <= 1e-9 * greatest(abs(coalesce(o.revenue, 0)), abs(coalesce(c.category_revenue, 0)), 1e-300)
       AS agree
FROM (SELECT count(*) AS orders, sum(total_amount) AS revenue FROM current_orders) o,
     (SELECT sum(n) AS daily_orders, sum(r) AS daily_revenue
      FROM (SELECT count(order_id) n, sum(total_amount) r FROM sales_facts GROUP BY order_date)) d,
     (SELECT sum(n) AS category_orders, sum(r) AS category_revenue
      FROM (SELECT count(order_id) n, sum(total_amount) r FROM sales_facts GROUP BY category)) c""")

CUSTOMER_ORDER_SUMMARY_SQL = _q("SELECT * FROM order_summary")
TOP_CUSTOMERS_BY_REVENUE_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, orders
FROM order_summary WHERE revenue IS NOT NULL
ORDER BY revenue DESC, customer_id LIMIT 100""")
CUSTOMER_ORDER_SEQUENCE_SQL = _q("""
SELECT order_id, customer_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(order_date - lag(order_date) OVER w AS INTEGER) AS days_since_previous
FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)""")
CUSTOMER_PURCHASE_INTERVALS_SQL = _q("""
SELECT customer_id, count(DISTINCT order_date) AS order_days,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (max(order_date) - min(order_date)) / (count(DISTINCT order_date) - 1) AS mean_gap_days
FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT order_date) >= 2""")
PRODUCTS_BOUGHT_TOGETHER_SQL = _q("""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM current_orders
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (
  SELECT x.product_id, y.product_id AS partner_id, count(*) AS shared_buyers
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, partner_id) AS rank
  FROM pairs)
SELECT product_id, rank, partner_id, shared_buyers, shared_buyers / n AS buyer_share
FROM ranked JOIN (SELECT product_id, count(*) AS n FROM b GROUP BY product_id) USING (product_id)
WHERE rank <= 10""")
CUSTOMERS_WITHOUT_ORDERS_SQL = _q("""
SELECT customer_id, full_name, signup_date, exported_at FROM current_customers c
WHERE NOT EXISTS (SELECT 1 FROM current_orders o WHERE o.customer_id = c.customer_id)""")
NEW_VS_RETURNING_DAILY_SQL = _q("""
WITH o AS (SELECT customer_id, order_date,
                  min(order_date) OVER (PARTITION BY customer_id) AS first_day
           FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT order_date, count(*) FILTER (WHERE order_date = first_day) AS new_orders,
       count(*) FILTER (WHERE order_date <> first_day) AS returning_orders,
       count(DISTINCT customer_id) FILTER (WHERE order_date = first_day) AS new_customers
FROM o GROUP BY order_date""")
ADULT_REVENUE_SPLIT_SQL = _q("""
WITH s AS (
  SELECT CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
              WHEN c.is_adult THEN 'adult' ELSE 'not_adult' END AS segment, o.total_amount
  FROM current_orders o LEFT JOIN current_customers c ON o.customer_id = c.customer_id)
SELECT g.segment, count(s.segment) AS orders, coalesce(sum(s.total_amount), 0.0) AS revenue
FROM (VALUES ('adult'), ('not_adult'), ('unknown_customer')) g(segment)
LEFT JOIN s ON s.segment = g.segment GROUP BY g.segment""")
REVENUE_BY_AGE_BAND_SQL = _q("""
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS orders,
       sum(total_amount) AS revenue, count(DISTINCT customer_id) AS customers
FROM sales_facts GROUP BY 1""")
REVENUE_BY_SIGNUP_YEAR_SQL = _q("""
SELECT signup_year, count(*) AS orders, sum(total_amount) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM sales_facts GROUP BY 1""")
SIGNUP_COHORT_ACTIVITY_SQL = _q("""
SELECT strftime(c.signup_date, '%Y-%m') AS cohort,
       CAST((year(o.order_date) * 12 + month(o.order_date))
            - (year(c.signup_date) * 12 + month(c.signup_date)) AS INTEGER) AS months_since_signup,
       count(DISTINCT o.customer_id) AS active_customers, count(*) AS orders,
       sum(o.total_amount) AS revenue
FROM current_orders o JOIN current_customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL AND c.signup_date IS NOT NULL GROUP BY 1, 2""")

PRODUCT_ORDER_SUMMARY_SQL = _q("""
SELECT o.product_id, p.product_name, p.category, o.orders, o.units, o.revenue, o.customers
FROM (SELECT product_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
             sum(total_amount) AS revenue, count(DISTINCT customer_id) AS customers
      FROM current_orders WHERE product_id IS NOT NULL GROUP BY product_id) o
LEFT JOIN current_products p ON o.product_id = p.product_id""")
PRODUCTS_NEVER_ORDERED_SQL = _q("""
SELECT product_id, product_name, category, price, listed_at FROM current_products p
WHERE NOT EXISTS (SELECT 1 FROM current_orders o WHERE o.product_id = p.product_id)""")
TOP_PRODUCTS_PER_CATEGORY_SQL = _q("""
SELECT category, rank, product_id, revenue, orders FROM (
  SELECT p.category, o.product_id, sum(o.total_amount) AS revenue, count(*) AS orders,
         CAST(row_number() OVER (PARTITION BY p.category
                                 ORDER BY sum(o.total_amount) DESC, o.product_id) AS INTEGER) AS rank
  FROM current_orders o JOIN current_products p ON o.product_id = p.product_id
  GROUP BY p.category, o.product_id HAVING sum(o.total_amount) IS NOT NULL)
WHERE rank <= 5""")
PRICE_VS_LIST_SQL = _q("""
SELECT o.product_id, count(*) AS orders,
       count(*) FILTER (WHERE o.price IS NOT NULL AND p.price > 0) AS priced_orders,
       count(*) FILTER (WHERE o.price IS NOT NULL AND p.price > 0 AND o.price < p.price) AS below_list,
       avg(o.price / p.price) FILTER (WHERE o.price IS NOT NULL AND p.price > 0) AS mean_price_ratio
FROM current_orders o JOIN current_products p ON o.product_id = p.product_id
GROUP BY o.product_id""")
LARGE_ORDER_RATE_BY_CATEGORY_SQL = _q("""
SELECT category, count(*) AS orders,
       count(*) FILTER (WHERE total_amount >= 50.0) AS large_orders,
       count(*) FILTER (WHERE total_amount >= 50.0) / count(*) AS large_share
FROM sales_facts GROUP BY category""")
ORDER_TOTAL_HISTOGRAM_SQL = _q("""
WITH b AS (
  SELECT CASE WHEN total_amount IS NULL THEN 'null' WHEN total_amount < 0 THEN '<0'
              WHEN total_amount < 10 THEN '0-10' WHEN total_amount < 25 THEN '10-25'
              WHEN total_amount < 50 THEN '25-50' WHEN total_amount < 100 THEN '50-100'
              WHEN total_amount < 250 THEN '100-250' WHEN total_amount < 500 THEN '250-500'
              WHEN total_amount < 1000 THEN '500-1000' ELSE '1000+' END AS bin, total_amount
  FROM current_orders)
SELECT g.bin, count(b.bin) AS orders,
       CASE WHEN g.bin = 'null' THEN NULL ELSE coalesce(sum(b.total_amount), 0.0) END AS revenue
FROM (VALUES ('null'), ('<0'), ('0-10'), ('10-25'), ('25-50'), ('50-100'), ('100-250'),
             ('250-500'), ('500-1000'), ('1000+')) g(bin)
LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin""")

RUNNING_DAILY_REVENUE_SQL = _q("""
SELECT order_date, revenue,
       coalesce(sum(revenue) OVER (ORDER BY order_date ROWS UNBOUNDED PRECEDING), 0.0)
         AS cumulative_revenue
FROM daily""")
ROLLING_7DAY_REVENUE_SQL = _q("""
SELECT d.order_date, sum(x.orders) AS orders_7d, sum(x.revenue) AS revenue_7d
FROM daily d JOIN daily x ON x.order_date BETWEEN d.order_date - 6 AND d.order_date
GROUP BY d.order_date""")
DAILY_REVENUE_CHANGE_SQL = _q("""
SELECT d.order_date, d.revenue, p.revenue AS previous_revenue, d.revenue - p.revenue AS revenue_change
FROM daily d LEFT JOIN daily p ON p.order_date = d.order_date - 1""")
MONTHLY_REVENUE_SQL = _q("""
SELECT order_year, order_month, count(*) AS orders, sum(total_amount) AS revenue,
       count(DISTINCT customer_id) AS customers,
       sum(total_amount) / count(total_amount) AS avg_order_value
FROM current_orders GROUP BY order_year, order_month""")
CATEGORY_MONTH_ROLLUP_SQL = _q("""
SELECT CASE grouping(category, order_year, order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year'
            WHEN 3 THEN 'category' ELSE 'all' END AS level,
       category, order_year, order_month, count(*) AS orders, sum(total_amount) AS revenue
FROM sales_facts GROUP BY ROLLUP (category, order_year, order_month)""")
CHANNEL_CATEGORY_CUBE_SQL = _q("""
SELECT grouping(channel) = 0 AS by_channel, grouping(category) = 0 AS by_category,
       channel, category, count(*) AS orders, sum(total_amount) AS revenue
FROM sales_facts GROUP BY CUBE (channel, category)""")
CHANNEL_DAILY_TOTALS_SQL = _q("""
SELECT order_date, channel, count(*) AS orders, sum(total_amount) AS revenue
FROM current_orders GROUP BY order_date, channel""")
PREMIUM_REVENUE_SHARE_SQL = _q("""
SELECT order_year, order_month, premium_revenue, other_revenue, unmatched_revenue,
       CASE WHEN premium_revenue + other_revenue + unmatched_revenue <> 0
            THEN premium_revenue / (premium_revenue + other_revenue + unmatched_revenue) END
         AS premium_share
FROM (SELECT o.order_year, o.order_month,
             coalesce(sum(o.total_amount) FILTER (WHERE p.is_premium), 0.0) AS premium_revenue,
             coalesce(sum(o.total_amount) FILTER (WHERE NOT p.is_premium), 0.0) AS other_revenue,
             coalesce(sum(o.total_amount) FILTER (WHERE p.product_id IS NULL), 0.0)
               AS unmatched_revenue
      FROM current_orders o LEFT JOIN current_products p ON o.product_id = p.product_id
      GROUP BY o.order_year, o.order_month)""")

QUARANTINE_ORDERS_SQL = _q("""
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_seq) AS rn
                          FROM typed_orders) WHERE rn = 1)
SELECT feed_seq, order_id, 'missing_order_id' AS rule, CAST(NULL AS VARCHAR) AS raw_value
  FROM m WHERE order_id IS NULL
UNION ALL SELECT feed_seq, order_id, 'missing_customer_id', NULL FROM m WHERE customer_id IS NULL
UNION ALL SELECT feed_seq, order_id, 'missing_product_id', NULL FROM m WHERE product_id IS NULL
UNION ALL SELECT feed_seq, order_id, 'bad_quantity', quantity_raw FROM m WHERE quantity IS NULL
UNION ALL SELECT feed_seq, order_id, 'bad_price', price_raw FROM m WHERE price IS NULL
UNION ALL SELECT feed_seq, order_id, 'bad_order_date', order_date_raw FROM m WHERE order_date IS NULL""")
QUARANTINE_CUSTOMERS_SQL = _q(r"""
SELECT customer_id, export_file, 'bad_age' AS rule, age_raw AS raw_value
  FROM typed_customers WHERE age IS NULL
UNION ALL SELECT customer_id, export_file, 'bad_signup_date', signup_date_raw
  FROM typed_customers WHERE signup_date IS NULL
UNION ALL SELECT customer_id, export_file, 'missing_email', email FROM typed_customers
  WHERE email IS NULL OR regexp_replace(email, '^\s+|\s+$', '', 'g') = ''""")
QUARANTINE_PRODUCTS_SQL = _q(r"""
SELECT product_id_raw AS product_id, catalog_file, 'bad_product_id' AS rule,
       product_id_raw AS raw_value FROM typed_products WHERE product_id IS NULL
UNION ALL SELECT product_id_raw, catalog_file, 'bad_price', price_raw
  FROM typed_products WHERE price IS NULL
UNION ALL SELECT product_id_raw, catalog_file, 'missing_category', category FROM typed_products
  WHERE category IS NULL OR regexp_replace(category, '^\s+|\s+$', '', 'g') = ''""")
PROFILE_ORDER_FEED_SQL = "\n UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM order_feed"
    for c in ["feed_seq", "order_id", "customer_id", "product_id", "quantity", "price",
              "order_date", "channel", "note", "source_file", "ingested_at"])
ORPHAN_ORDERS_SQL = _q("""
SELECT o.order_id, o.customer_id, o.product_id, c.customer_id IS NULL AS missing_customer,
       p.product_id IS NULL AS missing_product
FROM current_orders o
LEFT JOIN current_customers c ON o.customer_id = c.customer_id
LEFT JOIN current_products p ON o.product_id = p.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL""")
DUPLICATE_DELIVERIES_SQL = """
SELECT feed_seq, any_value(order_id) AS order_id, count(*) AS copies
FROM order_feed GROUP BY feed_seq HAVING count(*) > 1"""
ORDER_CORRECTIONS_SQL = _q("""
WITH m AS (SELECT DISTINCT feed_seq, order_id, quantity, price, ingested_at
           FROM typed_orders WHERE order_id IS NOT NULL)
SELECT order_id, count(*) AS versions, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       count(DISTINCT (quantity, price)) > 1 AS changed
FROM m GROUP BY order_id HAVING count(*) > 1""")
LATE_ARRIVALS_SQL = _q("""
SELECT feed_seq, order_id, order_date, arrival_date,
       CAST(arrival_date - order_date AS INTEGER) AS lag_days
FROM (SELECT DISTINCT feed_seq, order_id, order_date,
             CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date
      FROM typed_orders WHERE order_date IS NOT NULL)
WHERE arrival_date - order_date > 1""")
DUPLICATE_CUSTOMER_EMAILS_SQL = _q(r"""
SELECT email_key, count(DISTINCT customer_id) AS customers,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key
      FROM current_customers)
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING count(DISTINCT customer_id) >= 2""")
CATEGORY_VARIANTS_SQL = _q(r"""
SELECT category_key, list_sort(list(DISTINCT category)) AS spellings, count(*) AS products
FROM (SELECT category, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category_key
      FROM current_products WHERE category IS NOT NULL)
GROUP BY category_key HAVING count(DISTINCT category) >= 2""")

SPLIT_TRAIN_TEST_SQL = _q("""
SELECT order_id, bucket, CASE WHEN bucket < 7000 THEN 'train' ELSE 'test' END AS fold FROM folds""")
INDEX_CATEGORY_SQL = _q("""
SELECT category, count(*) AS training_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS category_index
FROM training_fold GROUP BY category""")

ORDERS_AS_OF_SQL = _q("""
SELECT order_id, feed_seq, customer_id, product_id, quantity, price, order_date, total_amount,
       ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC,
                                   feed_seq DESC) AS rn
      FROM typed_orders
      WHERE order_id IS NOT NULL
        AND ingested_at <= TIMESTAMPTZ '2024-06-30 23:59:59.999999+00')
WHERE rn = 1""")
CUSTOMER_HISTORY_SQL = _q("""
WITH o AS (
  SELECT *, row_number() OVER w AS pos,
         lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl, lag(email) OVER w AS pe,
         lag(signup_date_raw) OVER w AS ps, lag(age_raw) OVER w AS pa
  FROM typed_customers
  WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at, export_file NULLS FIRST,
               first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST,
               signup_date_raw NULLS FIRST, age_raw NULLS FIRST)),
v AS (
  SELECT * FROM o
  WHERE pos = 1 OR first_name IS DISTINCT FROM pf OR last_name IS DISTINCT FROM pl
     OR email IS DISTINCT FROM pe OR signup_date_raw IS DISTINCT FROM ps
     OR age_raw IS DISTINCT FROM pa)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name,
       email, signup_date, age, exported_at AS valid_from,
       lead(exported_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY pos)""")
PRODUCT_PRICE_HISTORY_SQL = _q("""
WITH o AS (
  SELECT *, row_number() OVER w AS pos, lag(price) OVER w AS pp
  FROM typed_products WHERE product_id IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY listed_at, catalog_file NULLS FIRST,
               product_id_raw NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
               price_raw NULLS FIRST)),
v AS (SELECT * FROM o WHERE pos = 1 OR price IS DISTINCT FROM pp)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, price,
       listed_at AS valid_from, lead(listed_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY product_id ORDER BY pos)""")
PRODUCT_CATEGORY_HISTORY_SQL = _q("""
WITH o AS (
  SELECT *, row_number() OVER w AS pos, lag(category) OVER w AS previous
  FROM typed_products WHERE product_id IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY listed_at, catalog_file NULLS FIRST,
               product_id_raw NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
               price_raw NULLS FIRST)),
v AS (SELECT * FROM o WHERE pos = 1 OR category IS DISTINCT FROM previous)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, category,
       listed_at AS valid_from, lead(listed_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY product_id ORDER BY pos)""")
POINT_IN_TIME_TRAINING_SET_SQL = _q("""
WITH c AS (
  SELECT * FROM (
    SELECT o.order_id, e.age, e.signup_date, e.is_adult, e.exported_at,
           row_number() OVER (PARTITION BY o.order_id ORDER BY e.exported_at DESC,
             export_file DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, email DESC NULLS LAST,
             signup_date_raw DESC NULLS LAST, age_raw DESC NULLS LAST) AS rn
    FROM current_orders o JOIN typed_customers e
      ON o.customer_id = e.customer_id AND e.exported_at <= o.ingested_at) WHERE rn = 1),
p AS (
  SELECT * FROM (
    SELECT o.order_id, e.category, e.price AS list_price, e.is_premium, e.listed_at,
           row_number() OVER (PARTITION BY o.order_id ORDER BY e.listed_at DESC,
             catalog_file DESC NULLS LAST, product_id_raw DESC NULLS LAST,
             product_name DESC NULLS LAST, e.category DESC NULLS LAST,
             e.price_raw DESC NULLS LAST) AS rn
    FROM current_orders o JOIN typed_products e
      ON o.product_id = e.product_id AND e.listed_at <= o.ingested_at) WHERE rn = 1)
SELECT order_id, customer_id, product_id, quantity, price, order_date, total_amount, ingested_at,
       age, signup_date, is_adult, exported_at, p.category, list_price, is_premium, listed_at
FROM current_orders LEFT JOIN c USING (order_id) LEFT JOIN p USING (order_id)""")
CUSTOMER_RFM_SCORES_SQL = _q("""
WITH b AS (
  SELECT customer_id, max(order_date) AS last_date, count(*) AS frequency,
         coalesce(sum(total_amount), 0) AS monetary
  FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_id),
w AS (SELECT *, count(*) OVER () AS n, max(last_date) OVER () AS latest,
             rank() OVER (ORDER BY last_date) - 1 AS less_recent,
             rank() OVER (ORDER BY frequency) - 1 AS less_often,
             rank() OVER (ORDER BY round(monetary, 2)) - 1 AS less_spent
      FROM b)
SELECT customer_id, CAST(latest - last_date AS INTEGER) AS recency_days, frequency, monetary,
       CAST(1 + 5 * less_recent // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * less_often // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * less_spent // n AS INTEGER) AS monetary_score
FROM w""")
CUSTOMER_FIRST_90_DAY_REVENUE_SQL = _q("""
WITH c AS (SELECT customer_id, signup_date FROM current_customers WHERE signup_date IS NOT NULL)
SELECT strftime(c.signup_date, '%Y-%m') AS cohort, count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT o.customer_id) AS buyers, sum(total_amount) AS revenue,
       sum(total_amount) / count(DISTINCT o.customer_id) AS revenue_per_buyer
FROM c LEFT JOIN current_orders o ON o.customer_id = c.customer_id
  AND o.order_date - c.signup_date BETWEEN 0 AND 89
GROUP BY 1""")
PUBLISH_CHECKED_BATCHES_SQL = _q("""
WITH m AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS batch_date, order_id,
         order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL
           OR price IS NULL OR order_date IS NULL AS is_faulty
  FROM (SELECT *, row_number() OVER (PARTITION BY feed_seq) AS rn FROM typed_orders) WHERE rn = 1),
b AS (SELECT batch_date, count(*) AS messages, count(*) FILTER (is_faulty) AS faulty,
             count(*) FILTER (is_faulty) <= 0.05 * count(*) AS published
      FROM m GROUP BY batch_date),
f AS (SELECT order_id, min(batch_date) AS batch_date
      FROM m JOIN b USING (batch_date) WHERE published AND NOT is_faulty GROUP BY order_id)
SELECT b.*, (SELECT count(*) FROM f WHERE f.batch_date = b.batch_date) AS new_orders FROM b""")
WRITE_ORDERS_PARTITIONED_SQL = _q("""
SELECT order_year, order_month, count(*) AS row_count FROM current_orders
GROUP BY order_year, order_month""")

DISTINCT_MESSAGES_SQL = _q("""
SELECT * EXCLUDE (quantity_raw, price_raw, order_date_raw, rn)
FROM (SELECT *, row_number() OVER (PARTITION BY feed_seq) AS rn FROM typed_orders) WHERE rn = 1""")
RESUME_ORDERS_INGEST_SQL = _q("""
SELECT feed_seq, order_id, customer_id, product_id, quantity, price, order_date, total_amount,
       source_file, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY feed_seq) AS rn FROM typed_orders) WHERE rn = 1""")
STREAM_CURRENT_ORDERS_SQL = _q("""
SELECT order_id, feed_seq, customer_id, product_id, quantity, price, order_date, total_amount,
       ingested_at
FROM current_orders""")
STREAM_DAILY_TOTALS_SQL = _q("""
SELECT order_date, count(order_id) AS order_count, sum(total_amount) AS total_revenue
FROM current_orders GROUP BY order_date""")
STREAM_HOURLY_ARRIVALS_SQL = _q("""
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', ingested_at)) AS window_start,
       count(*) AS messages, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY feed_seq) AS rn FROM typed_orders)
WHERE rn = 1 GROUP BY 1""")

CAST_ORDER_NUMBERS_SQL = _q("""
SELECT feed_seq, quantity_raw AS quantity_text, quantity, price_raw AS price_text, price
FROM typed_orders""")
CAST_PRODUCT_PRICE_SQL = _q("""
SELECT product_id_raw AS product_id, catalog_file, price_raw AS price_text, price
FROM typed_products""")
FLAG_ADULT_SQL = _q("SELECT customer_id, export_file, age, is_adult FROM typed_customers")
FLAG_PREMIUM_SQL = _q("SELECT product_id, catalog_file, price, is_premium FROM typed_products")
LABEL_LARGE_ORDER_SQL = _q("""
SELECT order_id, total_amount, CAST(coalesce(total_amount >= 50.0, false) AS INTEGER) AS label
FROM current_orders""")
PARSE_DATE_SQL = _q("""
SELECT 'order_date' AS field, order_date_raw AS text, order_date AS date FROM typed_orders
UNION ALL
SELECT 'signup_date', signup_date_raw, signup_date FROM typed_customers""")
ORDER_DATE_PARTS_SQL = _q(
    "SELECT feed_seq, order_date, order_year, order_month, order_day FROM typed_orders")
SIGNUP_YEAR_SQL = _q("SELECT customer_id, export_file, signup_date, signup_year FROM typed_customers")
ORDER_TOTAL_SQL = _q("SELECT feed_seq, quantity, price, total_amount FROM typed_orders")
FULL_NAME_SQL = _q("SELECT customer_id, export_file, first_name, last_name, full_name FROM typed_customers")
RECORD_COUNT_SQL = _q("SELECT count(*) AS record_count FROM current_orders")

# Query name -> its SQL statement.
ORACLE_SQL: dict[str, str] = {
    "ingest_orders": INGEST_ORDERS_SQL,
    "ingest_customers": INGEST_CUSTOMERS_SQL,
    "ingest_products": INGEST_PRODUCTS_SQL,
    "orders_as_of": ORDERS_AS_OF_SQL,
    "join_sales_facts": JOIN_SALES_FACTS_SQL,
    "join_training_set": JOIN_TRAINING_SET_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "category_totals": CATEGORY_TOTALS_SQL,
    "average_age": AVERAGE_AGE_SQL,
    "report_reconciliation": REPORT_RECONCILIATION_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "customer_order_sequence": CUSTOMER_ORDER_SEQUENCE_SQL,
    "customer_purchase_intervals": CUSTOMER_PURCHASE_INTERVALS_SQL,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
    "new_vs_returning_daily": NEW_VS_RETURNING_DAILY_SQL,
    "adult_revenue_split": ADULT_REVENUE_SPLIT_SQL,
    "revenue_by_age_band": REVENUE_BY_AGE_BAND_SQL,
    "revenue_by_signup_year": REVENUE_BY_SIGNUP_YEAR_SQL,
    "signup_cohort_activity": SIGNUP_COHORT_ACTIVITY_SQL,
    "product_order_summary": PRODUCT_ORDER_SUMMARY_SQL,
    "products_never_ordered": PRODUCTS_NEVER_ORDERED_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "price_vs_list": PRICE_VS_LIST_SQL,
    "large_order_rate_by_category": LARGE_ORDER_RATE_BY_CATEGORY_SQL,
    "order_total_histogram": ORDER_TOTAL_HISTOGRAM_SQL,
    "running_daily_revenue": RUNNING_DAILY_REVENUE_SQL,
    "rolling_7day_revenue": ROLLING_7DAY_REVENUE_SQL,
    "daily_revenue_change": DAILY_REVENUE_CHANGE_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "category_month_rollup": CATEGORY_MONTH_ROLLUP_SQL,
    "channel_category_cube": CHANNEL_CATEGORY_CUBE_SQL,
    "channel_daily_totals": CHANNEL_DAILY_TOTALS_SQL,
    "premium_revenue_share": PREMIUM_REVENUE_SHARE_SQL,
    "quarantine_orders": QUARANTINE_ORDERS_SQL,
    "quarantine_customers": QUARANTINE_CUSTOMERS_SQL,
    "quarantine_products": QUARANTINE_PRODUCTS_SQL,
    "profile_order_feed": PROFILE_ORDER_FEED_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "order_corrections": ORDER_CORRECTIONS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "duplicate_customer_emails": DUPLICATE_CUSTOMER_EMAILS_SQL,
    "category_variants": CATEGORY_VARIANTS_SQL,
    "split_train_test": SPLIT_TRAIN_TEST_SQL,
    "index_category": INDEX_CATEGORY_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "customer_first_90_day_revenue": CUSTOMER_FIRST_90_DAY_REVENUE_SQL,
    "publish_checked_batches": PUBLISH_CHECKED_BATCHES_SQL,
    "write_orders_partitioned": WRITE_ORDERS_PARTITIONED_SQL,
    "resume_orders_ingest": RESUME_ORDERS_INGEST_SQL,
    "cast_order_numbers": CAST_ORDER_NUMBERS_SQL,
    "cast_product_price": CAST_PRODUCT_PRICE_SQL,
    "flag_adult": FLAG_ADULT_SQL,
    "flag_premium": FLAG_PREMIUM_SQL,
    "label_large_order": LABEL_LARGE_ORDER_SQL,
    "parse_date": PARSE_DATE_SQL,
    "order_date_parts": ORDER_DATE_PARTS_SQL,
    "signup_year": SIGNUP_YEAR_SQL,
    "order_total": ORDER_TOTAL_SQL,
    "full_name": FULL_NAME_SQL,
    "record_count": RECORD_COUNT_SQL,
    "sort_by_date": DAILY_TOTALS_SQL,
    "sort_by_category": CATEGORY_TOTALS_SQL,
}
