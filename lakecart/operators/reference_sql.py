"""Reference SQL (DuckDB dialect) stating what the tables and reports contain.

Each entry of :data:`REFERENCE_SQL` is one self-contained statement over the
landed tables, registered as views under their own names (``shop_orders``,
``shop_users``, ``shop_products``, ``order_lines``, ``event_messages``,
``consumer_commits``).  The statements share common table expressions, kept
here as constants: timestamp parsing, the newest-version pick per key, and
the silver layers.  Rounded ratios are computed in whole units with integer
division so halves round away from zero exactly, as the Spark jobs do.

Columns holding the run time (``_processed_at``, ``_loaded_at``) cannot be
stated in SQL; statements for those tables leave them out and tests compare
the remaining columns.
"""

from __future__ import annotations

# Extractor timestamp text: 'yyyy-MM-dd HH:mm:ss[.fraction]+00:00'.
EXTRACT_TS_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\+00:00"
# Producer timestamp text: 'yyyy-MM-ddTHH:mm:ss[.fraction]' and 'Z' or '+00:00'.
EVENT_TS_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)"

# White space as Python's str.split() sees it (str.isspace characters).
WHITESPACE_RE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

VALID_STATUSES = "('completed', 'shipped', 'processing', 'cancelled', 'refunded')"
ACCEPTED_STATUSES = "('completed', 'shipped', 'processing', 'cancelled', 'refunded', 'unknown')"
EVENT_TYPES = "('page_view', 'add_to_cart', 'remove_from_cart', 'checkout_start', 'order_placed', 'search')"


def extract_ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{EXTRACT_TS_RE}') THEN try_strptime({col}, "
            f"['%Y-%m-%d %H:%M:%S.%f+00:00', '%Y-%m-%d %H:%M:%S+00:00']) END")


def event_ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{EVENT_TS_RE}') THEN try_strptime({col}, "
            f"['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f+00:00', "
            f"'%Y-%m-%dT%H:%M:%S+00:00']) END")


def ratio_half_up(num: str, den: str, scale: int) -> str:
    """round(num / den, scale), halves away from zero, for integer-valued SQL
    expressions ``num`` and ``den``; NULL when ``den`` is NULL or 0."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST({signed} AS DECIMAL(38,0)) * "
            f"CAST({unit} AS DECIMAL(38,{scale})) END)")


def cents(expr: str) -> str:
    return f"CAST(round({expr} * 100) AS HUGEINT)"


def avg_money(total: str, n: str) -> str:
    """Mean amount rounded to cents: the total in cents over ``n`` * 100."""
    return ratio_half_up(cents(total), f"({n}) * 100", 2)


def initcap(expr: str) -> str:
    """Upper-case the first character of each space-separated word, lower the rest."""
    return (f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
            f"lambda w: upper(w[1:1]) || w[2:]), ' ')")


# Landed columns after the key, in table order: the final tie-break of the
# newest-version pick (the greatest row wins, NULL lowest).
ORDER_TIES = ("user_id, status, total_amount, discount_amount, shipping_cost, payment_method, "
              "shipping_country, user_country, user_city, created_at, updated_at, batch_date")
USER_TIES = "_email, full_name, country, city, signup_date, is_active, created_at, updated_at, batch_date"
PRODUCT_TIES = ("sku, name, category, subcategory, price, cost, stock_qty, is_active, created_at, "
                "updated_at, batch_date")
LINE_TIES = "order_id, product_id, quantity, unit_price, total_price, created_at, order_date, batch_date"


def _desc(columns: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in columns.split(","))


def newest(table: str, key: str, extra_where: str = "TRUE", ties: str = "batch_date") -> str:
    return f"""SELECT * FROM (SELECT *, {extract_ts('updated_at')} AS _u, {extract_ts('created_at')} AS _c
    FROM {table} WHERE {key} IS NOT NULL AND {extra_where})
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _u DESC NULLS LAST, _c DESC NULLS LAST,
                                                    batch_date DESC, {_desc(ties)}) = 1"""


AS_OF = "DATE '2026-01-01'"

SILVER_ORDERS_CTE = f"""silver_orders AS (
  SELECT order_id, user_id,
    CASE WHEN lower(status) IN {VALID_STATUSES} THEN lower(status) ELSE 'unknown' END AS status,
    total_amount,
    CAST(coalesce(discount_amount, 0) AS DECIMAL(10,2)) AS discount_amount,
    CAST(coalesce(shipping_cost, 0) AS DECIMAL(8,2)) AS shipping_cost,
    coalesce(payment_method, 'unknown') AS payment_method,
    coalesce(shipping_country, 'unknown') AS shipping_country,
    user_country, user_city, _c AS created_at, _u AS updated_at,
    CAST(_c AS DATE) AS order_date, CAST(year(_c) AS INTEGER) AS order_year,
    CAST(month(_c) AS INTEGER) AS order_month, CAST(weekofyear(_c) AS INTEGER) AS order_week,
    CAST(total_amount - coalesce(discount_amount, 0) AS DECIMAL(13,2)) AS net_amount,
    total_amount - coalesce(discount_amount, 0) > 200 AS is_high_value,
    'postgres/orders' AS _source
  FROM ({newest('shop_orders', 'order_id', 'user_id IS NOT NULL', ORDER_TIES)}))"""

SILVER_USERS_CTE = f"""silver_users AS (
  SELECT user_id, _email AS email, {initcap("trim(full_name, ' ')")} AS full_name,
    upper(trim(country, ' ')) AS country, city, _signup AS signup_date, is_active,
    _c AS created_at, _u AS updated_at,
    CAST(datediff('day', _signup, {AS_OF}) AS INTEGER) AS days_since_signup,
    strftime(_signup, '%Y-%m') AS cohort_month
  FROM (SELECT *, CAST(try_strptime(substr(signup_date, 1, 10), '%Y-%m-%d') AS DATE) AS _signup
        FROM ({newest("(SELECT *, lower(trim(email, ' ')) AS _email FROM shop_users)", 'user_id',
                      '_email IS NOT NULL', USER_TIES)})))"""

SILVER_PRODUCTS_CTE = f"""silver_products AS (
  SELECT product_id, sku, name, trim(category, ' ') AS category, trim(subcategory, ' ') AS subcategory,
    price, cost,
    TRY_CAST({ratio_half_up(f"({cents('price')} - {cents('cost')}) * 100", cents('price'), 2)}
             AS DECIMAL(6,2)) AS margin_pct,
    stock_qty, is_active, _c AS created_at, _u AS updated_at
  FROM ({newest('shop_products', 'product_id', 'price > 0', PRODUCT_TIES)}))"""

SILVER_LINES_CTE = f"""silver_order_lines AS (
  SELECT item_id, order_id, product_id, quantity, unit_price,
    CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_price, {extract_ts('created_at')} AS created_at
  FROM order_lines WHERE item_id IS NOT NULL AND order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY batch_date DESC, {_desc(LINE_TIES)}) = 1)"""

STG_ORDERS_CTE = """stg_orders AS (
  SELECT order_id, user_id, status, total_amount, discount_amount, shipping_cost,
    CAST(net_amount AS DECIMAL(12,2)) AS net_amount, payment_method, shipping_country, order_date,
    CAST(order_year AS SMALLINT) AS order_year, CAST(order_month AS SMALLINT) AS order_month,
    is_high_value, created_at
  FROM silver_orders WHERE order_id IS NOT NULL AND user_id IS NOT NULL)"""

STG_USERS_CTE = """stg_users AS (
  SELECT user_id, email, full_name, country, city, signup_date, cohort_month, days_since_signup, is_active
  FROM silver_users WHERE user_id IS NOT NULL AND email IS NOT NULL)"""

STG_PRODUCTS_CTE = """stg_products AS (
  SELECT product_id, sku, name, category, subcategory, price, cost, margin_pct, stock_qty, is_active
  FROM silver_products WHERE product_id IS NOT NULL AND price > 0)"""

# Completed orders with their calendar day (2020-2026) and whether the buyer
# is in the user dimension: the star schema's fact as the views read it.
FACT_CTE = """fact AS (
  SELECT o.*, u.user_id IS NOT NULL AS known_user,
    CASE WHEN u.user_id IS NOT NULL THEN o.user_id END AS user_key
  FROM stg_orders o LEFT JOIN (SELECT user_id FROM stg_users) u ON o.user_id = u.user_id),
completed AS (SELECT * FROM fact WHERE status = 'completed'),
dated AS (SELECT * FROM completed WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31')"""

GOLD_PRODUCT_METRICS_CTE = """gold_product_metrics AS (
  SELECT o.order_date, l.product_id, p.name, p.category, p.subcategory,
    CAST(sum(l.quantity) AS BIGINT) AS units_sold,
    CAST(sum(l.total_price) AS DECIMAL(38,2)) AS revenue,
    count(DISTINCT l.order_id) AS order_count, count(DISTINCT o.user_id) AS unique_buyers,
    CAST(sum(l.unit_price) AS DOUBLE) / count(l.unit_price) AS avg_selling_price,
    CAST(sum(l.total_price) - sum(l.quantity) * max(p.cost) AS DECIMAL(38,2)) AS gross_profit
  FROM silver_order_lines l
  JOIN (SELECT order_id, order_date, user_id FROM silver_orders WHERE status = 'completed') o
    ON l.order_id = o.order_id
  LEFT JOIN silver_products p ON l.product_id = p.product_id
  GROUP BY ALL)"""

MART_FCT_CTE = f"""mart_fct_orders AS (
  SELECT o.*, u.country AS user_country, u.cohort_month,
    CASE WHEN o.order_date IS NOT NULL
         THEN CAST(year(o.order_date) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(o.order_date) AS VARCHAR), 2, '0')
    END AS order_week,
    CAST(CASE WHEN o.total_amount > 0
         THEN {ratio_half_up(f"{cents('o.discount_amount')} * 100", cents('o.total_amount'), 2)}
         ELSE 0 END AS DECIMAL(10,2)) AS discount_rate_pct
  FROM stg_orders o LEFT JOIN stg_users u ON o.user_id = u.user_id)"""

VIEW_DAILY_CTE = """view_revenue_daily AS (
  SELECT order_date AS date, CAST(year(order_date) AS SMALLINT) AS year,
    CAST(month(order_date) AS SMALLINT) AS month, strftime(order_date, '%B') AS month_name,
    CAST(quarter(order_date) AS SMALLINT) AS quarter, dayofweek(order_date) IN (0, 6) AS is_weekend,
    shipping_country AS country, count(*) AS total_orders,
    CAST(sum(net_amount) AS DECIMAL(38,2)) AS gross_revenue,
    CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discounts,
    CAST(sum(net_amount) AS DOUBLE) / count(net_amount) AS avg_order_value,
    count(DISTINCT user_key) AS unique_customers,
    count(*) FILTER (WHERE is_high_value) AS high_value_orders
  FROM dated GROUP BY ALL)"""

VIEW_WEEKLY_CTE = """view_revenue_weekly AS (
  SELECT CAST(year(order_date) AS SMALLINT) AS year, CAST(weekofyear(order_date) AS SMALLINT) AS week,
    min(order_date) AS week_start, count(*) AS total_orders,
    CAST(sum(net_amount) AS DECIMAL(38,2)) AS gross_revenue,
    CAST(sum(net_amount) AS DOUBLE) / count(net_amount) AS avg_order_value,
    count(DISTINCT user_key) AS unique_customers
  FROM dated GROUP BY 1, 2)"""

VIEW_LTV_CTE = f"""view_customer_ltv AS (
  SELECT u.user_id, u.email, u.country, u.cohort_month, a.total_orders,
    CAST(a.revenue AS DECIMAL(38,2)) AS total_revenue,
    {avg_money('a.revenue', 'a.n')} AS avg_order_value,
    a.first_order_date, a.last_order_date,
    CAST(datediff('day', a.first_order_date, a.last_order_date) AS INTEGER) AS days_active,
    a.total_orders > 1 AS is_repeat_customer,
    CASE WHEN a.revenue > 1000 THEN 'VIP' WHEN a.revenue > 500 THEN 'High'
         WHEN a.revenue > 100 THEN 'Medium' ELSE 'Low' END AS customer_segment
  FROM (SELECT user_key, count(*) AS total_orders, sum(net_amount) AS revenue, count(net_amount) AS n,
               min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM dated WHERE user_key IS NOT NULL GROUP BY user_key) a
  JOIN stg_users u ON a.user_key = u.user_id)"""

BASE = [SILVER_ORDERS_CTE, SILVER_USERS_CTE, SILVER_PRODUCTS_CTE, SILVER_LINES_CTE,
        STG_ORDERS_CTE, STG_USERS_CTE, STG_PRODUCTS_CTE, FACT_CTE]


def with_base(body: str, *extra: str) -> str:
    return "WITH " + ",\n".join([*BASE, *extra]) + "\n" + body


def trailing(as_of: str = AS_OF) -> str:
    return f"date >= {as_of} - INTERVAL 30 DAY"


# The newest version of each order after every landing day on which the order landed, each landing's days looked at anew.
RESTATED_CTE = f"""days AS (SELECT DISTINCT batch_date AS day FROM shop_orders),
versions AS (SELECT *, {extract_ts('updated_at')} AS _u, {extract_ts('created_at')} AS _c FROM shop_orders
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL),
states AS (SELECT day, order_id, lower(status) AS status, CAST(_c AS DATE) AS order_date,
    coalesce(total_amount - coalesce(discount_amount, 0), 0) AS net
  FROM (SELECT DISTINCT order_id, batch_date AS day FROM versions) JOIN versions USING (order_id) WHERE batch_date <= day
  QUALIFY row_number() OVER (PARTITION BY order_id, day ORDER BY _u DESC NULLS LAST, _c DESC NULLS LAST, batch_date DESC,
                                                             {_desc(ORDER_TIES)}) = 1),
lives AS (SELECT *, lead(day) OVER (PARTITION BY order_id ORDER BY day) AS until FROM states),
figures AS (SELECT d.day, o.order_date, count(*) FILTER (WHERE status = 'completed') AS orders,
    coalesce(sum(net) FILTER (WHERE status = 'completed'), 0) AS revenue
  FROM days d JOIN lives o ON o.day <= d.day AND (o.until IS NULL OR o.until > d.day)
  WHERE order_date IS NOT NULL GROUP BY ALL),
filled AS (SELECT d.day, o.order_date, coalesce(f.orders, 0) AS orders, coalesce(f.revenue, 0) AS revenue
  FROM days d CROSS JOIN (SELECT DISTINCT order_date FROM figures) o LEFT JOIN figures f ON f.day = d.day AND f.order_date = o.order_date)"""

REFERENCE_SQL: dict[str, str] = {
    "silver_orders": with_base("SELECT * FROM silver_orders"),
    "silver_users": with_base("SELECT * FROM silver_users"),
    "silver_products": with_base("SELECT * FROM silver_products"),
    "silver_order_lines": with_base("SELECT * FROM silver_order_lines"),
    "stg_orders": with_base("SELECT * FROM stg_orders"),
    "stg_users": with_base("SELECT * FROM stg_users"),
    "stg_products": with_base("SELECT * FROM stg_products"),
    "gold_daily_revenue": with_base("""
SELECT order_date, shipping_country, count(*) AS total_orders,
  CAST(sum(net_amount) AS DECIMAL(38,2)) AS gross_revenue,
  CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discounts,
  CAST(sum(shipping_cost) AS DECIMAL(38,2)) AS total_shipping,
  CAST(sum(net_amount) AS DOUBLE) / count(net_amount) AS avg_order_value,
  count(DISTINCT user_id) AS unique_customers,
  count(*) FILTER (WHERE is_high_value) AS high_value_orders,
  CAST(sum(net_amount) AS DOUBLE) / count(DISTINCT user_id) AS revenue_per_customer
FROM silver_orders WHERE status = 'completed' GROUP BY ALL"""),
    "gold_product_metrics": with_base("SELECT * FROM gold_product_metrics", GOLD_PRODUCT_METRICS_CTE),
    "gold_user_order_summary": with_base("""
SELECT user_id, count(*) AS total_orders, CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_revenue,
  CAST(sum(net_amount) AS DOUBLE) / count(net_amount) AS avg_order_value,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT payment_method) AS payment_methods_used,
  CAST(datediff('day', min(order_date), max(order_date)) AS INTEGER) AS days_as_customer,
  count(*) > 1 AS is_repeat_customer
FROM silver_orders WHERE status = 'completed' GROUP BY user_id"""),
    "revenue_restatements": f"""WITH {RESTATED_CTE}
SELECT order_date, day AS batch_date, CAST(lag(orders, 1, 0) OVER w AS BIGINT) AS orders_before, CAST(orders AS BIGINT) AS orders_after,
  CAST(lag(revenue, 1, 0) OVER w AS DECIMAL(38,2)) AS revenue_before, CAST(revenue AS DECIMAL(38,2)) AS revenue_after
FROM filled WINDOW w AS (PARTITION BY order_date ORDER BY day)
QUALIFY orders_before <> orders_after OR revenue_before <> revenue_after""",
    "products_bought_together": with_base("""
, items AS (SELECT DISTINCT order_id, product_id FROM silver_order_lines
  WHERE order_id IN (SELECT order_id FROM silver_orders WHERE status = 'completed')
    AND product_id IN (SELECT product_id FROM silver_products)),
bought AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1)
SELECT a.product_id, CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INTEGER) AS rank,
  b.product_id AS other_product_id, count(*) AS orders_together, count(*) / any_value(n) AS share_of_orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id JOIN bought ON bought.product_id = a.product_id
GROUP BY a.product_id, b.product_id QUALIFY rank <= 10"""),
    "dim_users_history": f"""WITH versions AS (
  SELECT user_id, lower(trim(email, ' ')) AS email, {initcap("trim(full_name, ' ')")} AS full_name, upper(trim(country, ' ')) AS country,
    city, is_active, batch_date, coalesce({extract_ts('updated_at')}, {extract_ts('created_at')}) AS valid_from FROM shop_users),
counted AS (SELECT * FROM versions WHERE user_id IS NOT NULL AND email IS NOT NULL AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, valid_from
                             ORDER BY {_desc('batch_date, email, full_name, country, city, is_active')}) = 1),
changed AS (SELECT * FROM counted WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w
    OR full_name IS DISTINCT FROM lag(full_name) OVER w OR country IS DISTINCT FROM lag(country) OVER w
    OR city IS DISTINCT FROM lag(city) OVER w OR is_active IS DISTINCT FROM lag(is_active) OVER w)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, email, full_name, country, city, is_active, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)""",
    "mart_cohort_value": with_base(f"""
, cohorts AS (SELECT cohort_month, CAST(cohort_month || '-01' AS DATE) AS start, count(*) AS cohort_users FROM stg_users
  WHERE cohort_month IS NOT NULL GROUP BY ALL),
grid AS (SELECT *, unnest(range(0, datediff('month', start, {AS_OF} - 1) + 1)) AS m FROM cohorts WHERE start < {AS_OF}),
spent AS (SELECT cohort_month, datediff('month', CAST(cohort_month || '-01' AS DATE), order_date) AS m, count(*) AS orders, sum(net_amount) AS revenue
  FROM mart_fct_orders WHERE status = 'completed' AND order_date < {AS_OF} AND cohort_month IS NOT NULL GROUP BY ALL)
SELECT cohort_month, CAST(m AS INTEGER) AS months_since_signup, cohort_users, coalesce(orders, 0) AS orders,
  CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(sum(coalesce(revenue, 0)) OVER w AS DECIMAL(38,2)) AS cumulative_revenue,
  CAST(sum(coalesce(revenue, 0)) OVER w AS DOUBLE) / cohort_users AS cumulative_revenue_per_user
FROM grid LEFT JOIN spent USING (cohort_month, m) WINDOW w AS (PARTITION BY cohort_month ORDER BY m)""", MART_FCT_CTE),
    "quality_quarantine": with_base(f"""
SELECT 'orders' AS entity, order_id AS record_id, 'net_amount_positive' AS check_name, CAST(net_amount AS VARCHAR) AS failed_value
FROM silver_orders WHERE net_amount <= 0
UNION ALL SELECT 'orders', order_id, 'order_date_not_future', CAST(order_date AS VARCHAR) FROM silver_orders WHERE order_date > {AS_OF}
UNION ALL SELECT 'users', user_id, 'email_unique', email FROM silver_users
  WHERE email IN (SELECT email FROM silver_users GROUP BY 1 HAVING count(*) > 1)"""),
    "cleaning_row_audit_reference": """
SELECT 'orders' AS entity, batch_date, count(DISTINCT order_id) FILTER (WHERE user_id IS NOT NULL) AS kept_rows FROM shop_orders GROUP BY ALL
UNION ALL SELECT 'users', batch_date, count(DISTINCT user_id) FILTER (WHERE email IS NOT NULL) FROM shop_users GROUP BY ALL
UNION ALL SELECT 'products', batch_date, count(DISTINCT product_id) FILTER (WHERE price > 0) FROM shop_products GROUP BY ALL
UNION ALL SELECT 'order_lines', batch_date, count(DISTINCT item_id) FILTER (WHERE order_id IS NOT NULL) FROM order_lines GROUP BY ALL""",
    "mart_fct_orders": with_base("SELECT * FROM mart_fct_orders", MART_FCT_CTE),
    "mart_revenue_daily": with_base(f"""
SELECT order_date, order_year, order_month, shipping_country AS country, count(*) AS total_orders,
  count(DISTINCT user_id) AS unique_customers,
  CAST(sum(net_amount) AS DECIMAL(38,2)) AS gross_revenue,
  CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discounts,
  CAST(sum(shipping_cost) AS DECIMAL(38,2)) AS total_shipping,
  {avg_money('sum(net_amount)', 'count(net_amount)')} AS avg_order_value,
  CAST(max(net_amount) AS DECIMAL(38,2)) AS max_order_value,
  count(*) FILTER (WHERE is_high_value) AS high_value_orders,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
  CAST({ratio_half_up("count(*) FILTER (WHERE status = 'cancelled') * 100", 'count(*)', 2)}
       AS DECIMAL(5,2)) AS cancellation_rate_pct
FROM mart_fct_orders GROUP BY 1, 2, 3, 4""", MART_FCT_CTE),
    "mart_customer_ltv": with_base(f"""
SELECT u.user_id, u.email, u.full_name, u.country, u.cohort_month, u.signup_date, u.days_since_signup,
  a.total_orders, CAST(a.revenue AS DECIMAL(38,2)) AS total_revenue,
  {avg_money('a.revenue', 'a.n')} AS avg_order_value,
  a.first_order_date, a.last_order_date,
  CAST(datediff('day', a.first_order_date, a.last_order_date) AS INTEGER) AS days_active,
  a.total_orders > 1 AS is_repeat_customer, a.payment_methods_used,
  CASE WHEN a.revenue > 1000 THEN 'VIP' WHEN a.revenue > 500 THEN 'High Value'
       WHEN a.revenue > 100 THEN 'Mid Value' ELSE 'Low Value' END AS customer_segment,
  CAST(CASE WHEN a.total_orders IS NULL THEN NULL
       WHEN a.days IS NULL OR a.days <= 0 OR a.total_orders * 365 <= a.days
         THEN {avg_money('a.revenue', 'a.n')}
       ELSE {ratio_half_up(f"{cents(avg_money('a.revenue', 'a.n'))} * a.total_orders * 365",
                           'a.days * 100', 2)} END AS DECIMAL(38,2)) AS predicted_annual_clv
FROM stg_users u LEFT JOIN (
  SELECT user_id, count(*) AS total_orders, sum(net_amount) AS revenue, count(net_amount) AS n,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT payment_method) AS payment_methods_used,
    datediff('day', min(order_date), max(order_date)) AS days
  FROM mart_fct_orders WHERE status = 'completed' GROUP BY user_id) a ON u.user_id = a.user_id""",
                                   MART_FCT_CTE),
    "mart_product_performance": with_base(f"""
SELECT p.product_id, p.sku, p.name, p.category, p.subcategory, p.price AS list_price, p.cost, p.margin_pct,
  p.stock_qty, p.is_active,
  CAST(coalesce(m.units, 0) AS BIGINT) AS total_units_sold,
  CAST(coalesce(m.revenue, 0) AS DECIMAL(38,2)) AS total_revenue,
  CAST(coalesce(m.orders, 0) AS BIGINT) AS total_orders,
  CAST(coalesce(m.buyers, 0) AS BIGINT) AS total_unique_buyers,
  CAST({ratio_half_up("CAST(round(m.asp_sum * 10000000000) AS HUGEINT)", "m.asp_n * 10000000000", 2)}
       AS DECIMAL(38,2)) AS avg_selling_price,
  CAST(coalesce(m.profit, 0) AS DECIMAL(38,2)) AS total_gross_profit,
  CASE WHEN coalesce(m.revenue, 0) = 0 THEN 'No Sales' WHEN m.revenue > 10000 THEN 'Top Seller'
       WHEN m.revenue > 1000 THEN 'Good Seller' ELSE 'Slow Mover' END AS performance_tier
FROM stg_products p LEFT JOIN (
  SELECT product_id, sum(units_sold) AS units, sum(revenue) AS revenue, sum(order_count) AS orders,
    sum(unique_buyers) AS buyers, sum(gross_profit) AS profit,
    sum(CAST(avg_selling_price AS DECIMAL(38,10))) AS asp_sum, count(avg_selling_price) AS asp_n
  FROM gold_product_metrics WHERE product_id IS NOT NULL GROUP BY product_id) m
  ON p.product_id = m.product_id""", GOLD_PRODUCT_METRICS_CTE),
    "view_revenue_daily": with_base("SELECT * FROM view_revenue_daily", VIEW_DAILY_CTE),
    "view_revenue_weekly": with_base("SELECT * FROM view_revenue_weekly", VIEW_WEEKLY_CTE),
    "view_customer_ltv": with_base("SELECT * FROM view_customer_ltv", VIEW_LTV_CTE),
    "view_cohort_retention": with_base("""
SELECT u.cohort_month,
  CAST((year(d.order_date) * 12 + month(d.order_date))
       - (CAST(split_part(u.cohort_month, '-', 1) AS INTEGER) * 12
          + CAST(split_part(u.cohort_month, '-', 2) AS INTEGER)) AS INTEGER) AS months_since_signup,
  count(DISTINCT d.user_key) AS active_users
FROM dated d JOIN stg_users u ON d.user_key = u.user_id GROUP BY 1, 2"""),
    "view_top_products": with_base("""
SELECT p.product_id, p.name, p.category, p.subcategory, p.price, p.margin_pct,
  count(DISTINCT l.order_id) AS total_orders, count(DISTINCT c.user_key) AS unique_buyers,
  CAST(sum(l.total_price) AS DECIMAL(38,2)) AS total_revenue
FROM silver_order_lines l JOIN completed c ON l.order_id = c.order_id
JOIN stg_products p ON l.product_id = p.product_id
GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST, p.product_id"""),
    "view_payment_breakdown": with_base(f"""
SELECT payment_method, count(*) AS order_count, CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_revenue,
  CAST({ratio_half_up('count(*) * 100', 'sum(count(*)) OVER ()', 2)} AS DECIMAL(5,2)) AS pct_of_orders
FROM completed GROUP BY payment_method ORDER BY order_count DESC, payment_method"""),
    "report_revenue_30d": with_base(f"""
SELECT CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(total_orders) AS BIGINT) AS total_orders,
  CAST(round(avg(avg_order_value), 2) AS DECIMAL(38,2)) AS avg_order_value,
  CAST(sum(unique_customers) AS BIGINT) AS total_customers,
  CAST(sum(high_value_orders) AS BIGINT) AS high_value_orders
FROM view_revenue_daily WHERE {trailing()}""", VIEW_DAILY_CTE),
    "report_daily_trend": with_base(f"""
SELECT date, CAST(sum(total_orders) AS BIGINT) AS orders, CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS revenue,
  CAST(sum(unique_customers) AS BIGINT) AS customers
FROM view_revenue_daily WHERE {trailing()} GROUP BY date ORDER BY date""", VIEW_DAILY_CTE),
    "report_top_countries": with_base(f"""
SELECT country, CAST(sum(total_orders) AS BIGINT) AS orders, CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS revenue
FROM view_revenue_daily WHERE {trailing()} GROUP BY country
ORDER BY orders DESC, country LIMIT 10""", VIEW_DAILY_CTE),
    "report_customer_segments": with_base(f"""
SELECT customer_segment, count(*) AS customers,
  {avg_money('sum(total_revenue)', 'count(total_revenue)')} AS avg_revenue,
  CAST({ratio_half_up('sum(total_orders)', 'count(total_orders)', 1)} AS DECIMAL(38,1)) AS avg_orders
FROM view_customer_ltv GROUP BY customer_segment ORDER BY customers DESC, customer_segment""", VIEW_LTV_CTE),
    "report_wow_growth": with_base(f"""
SELECT week_start, revenue, orders,
  CAST(CASE WHEN prev <> 0 THEN {ratio_half_up(f"({cents('revenue')} - {cents('prev')}) * 100", cents('prev'), 2)}
       END AS DECIMAL(38,2)) AS revenue_growth_pct
FROM (SELECT week_start, CAST(gross_revenue AS DECIMAL(38,2)) AS revenue, CAST(total_orders AS BIGINT) AS orders,
             lag(gross_revenue) OVER (ORDER BY week_start) AS prev
      FROM (SELECT * FROM view_revenue_weekly ORDER BY year DESC, week DESC LIMIT 8))
ORDER BY week_start DESC""", VIEW_WEEKLY_CTE),
    "revenue_reconciliation": with_base("""
SELECT order_date,
  CAST(coalesce(sum(g), 0) AS DECIMAL(38,2)) AS gold_revenue,
  CAST(coalesce(sum(v), 0) AS DECIMAL(38,2)) AS view_revenue,
  CAST(coalesce(sum(m), 0) AS DECIMAL(38,2)) AS mart_revenue,
  CAST(coalesce(sum(g), 0) - coalesce(sum(v), 0) AS DECIMAL(38,2)) AS gold_vs_view,
  CAST(coalesce(sum(m), 0) - coalesce(sum(g), 0) AS DECIMAL(38,2)) AS non_completed_revenue
FROM (
  SELECT order_date, net_amount AS g, NULL AS v, NULL AS m FROM silver_orders WHERE status = 'completed'
  UNION ALL SELECT date, NULL, gross_revenue, NULL FROM view_revenue_daily
  UNION ALL SELECT order_date, NULL, NULL, net_amount FROM stg_orders)
WHERE order_date IS NOT NULL GROUP BY order_date""", VIEW_DAILY_CTE),
    "orders_quality_checks": with_base(f"""
SELECT 'orders' AS entity, check_order, check_name,
  CASE WHEN check_order = 1 THEN observed > 0 WHEN check_order = 6 THEN observed < 5 ELSE observed = 0 END AS passed,
  observed
FROM (SELECT unnest([
  {{'check_order': 1, 'check_name': 'orders_not_empty', 'observed': CAST(count(*) AS DOUBLE)}},
  {{'check_order': 2, 'check_name': 'order_id_unique',
    'observed': CAST(count(*) - count(DISTINCT order_id) - (CASE WHEN count(*) > count(order_id) THEN 1 ELSE 0 END) AS DOUBLE)}},
  {{'check_order': 3, 'check_name': 'order_id_not_null', 'observed': CAST(count(*) - count(order_id) AS DOUBLE)}},
  {{'check_order': 4, 'check_name': 'net_amount_positive', 'observed': CAST(count(*) FILTER (WHERE net_amount <= 0) AS DOUBLE)}},
  {{'check_order': 5, 'check_name': 'status_valid_values',
    'observed': CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN {ACCEPTED_STATUSES}) AS DOUBLE)}},
  {{'check_order': 6, 'check_name': 'user_id_null_rate_under_5pct',
    'observed': CAST(count(*) - count(user_id) AS DOUBLE) / greatest(count(*), 1) * 100}},
  {{'check_order': 7, 'check_name': 'order_date_not_future',
    'observed': CAST(count(*) FILTER (WHERE order_date > {AS_OF}) AS DOUBLE)}}
  ], max_depth := 2) FROM silver_orders)"""),
    "users_quality_checks": with_base("""
SELECT 'users' AS entity, check_order, check_name,
  CASE WHEN check_order = 1 THEN observed > 0 ELSE observed = 0 END AS passed, observed
FROM (SELECT unnest([
  {'check_order': 1, 'check_name': 'users_not_empty', 'observed': CAST(count(*) AS DOUBLE)},
  {'check_order': 2, 'check_name': 'user_id_unique',
   'observed': CAST(count(*) - count(DISTINCT user_id) - (CASE WHEN count(*) > count(user_id) THEN 1 ELSE 0 END) AS DOUBLE)},
  {'check_order': 3, 'check_name': 'email_not_null', 'observed': CAST(count(*) - count(email) AS DOUBLE)},
  {'check_order': 4, 'check_name': 'email_unique',
   'observed': CAST(count(*) - count(DISTINCT email) - (CASE WHEN count(*) > count(email) THEN 1 ELSE 0 END) AS DOUBLE)}
  ], max_depth := 2) FROM silver_users)"""),
    "order_total_mismatches": with_base("""
SELECT o.order_id, o.status, o.order_date, o.total_amount, CAST(coalesce(sum(l.total_price), 0) AS DECIMAL(38,2)) AS lines_total,
  CAST(o.total_amount - coalesce(sum(l.total_price), 0) AS DECIMAL(38,2)) AS difference,
  count(l.item_id) AS lines, count(l.item_id) FILTER (WHERE l.total_price IS NULL) AS unpriced_lines
FROM silver_orders o LEFT JOIN silver_order_lines l ON o.order_id = l.order_id
GROUP BY o.order_id, o.status, o.order_date, o.total_amount
HAVING o.total_amount IS NULL OR o.total_amount != coalesce(sum(l.total_price), 0)"""),
    "customer_identities": """WITH RECURSIVE held AS (
  SELECT DISTINCT user_id, lower(trim(email, ' ')) AS email FROM shop_users WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM held a JOIN held b ON a.email = b.email AND a.email != ''),
reached AS (SELECT user_id, user_id AS other FROM held UNION SELECT r.user_id, l.other FROM reached r JOIN links l ON r.other = l.user_id)
SELECT user_id, min(other) AS customer_id, count(*) AS accounts FROM reached GROUP BY user_id""",
    "signup_not_future_check": with_base(f"""
SELECT 'users' AS entity, 'signup_date_not_future' AS check_name, observed = 0 AS passed, observed
FROM (SELECT count(*) FILTER (WHERE signup_date > {AS_OF}) AS observed FROM silver_users)"""),
    "reference_integrity_checks": with_base("""
SELECT 'orders' AS child, 'user_id' AS column_name, 'users' AS parent, count(*) AS orphans, count(*) = 0 AS passed
FROM silver_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM silver_users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'order_id', 'orders', count(*), count(*) = 0
FROM silver_order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM silver_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'product_id', 'products', count(*), count(*) = 0
FROM silver_order_lines WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL)"""),
    "model_test_results": with_base(f"""
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'stg_orders' AS model, 'order_id' AS column_name, 'unique' AS test,
    (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_users', 'user_id', 'unique',
    (SELECT count(*) FROM (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_users', 'email', 'unique',
    (SELECT count(*) FROM (SELECT email FROM stg_users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_products', 'product_id', 'unique',
    (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_products', 'sku', 'unique',
    (SELECT count(*) FROM (SELECT sku FROM stg_products WHERE sku IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', (SELECT count(*) - count(order_id) FROM stg_orders)
  UNION ALL SELECT 'stg_orders', 'user_id', 'not_null', (SELECT count(*) - count(user_id) FROM stg_orders)
  UNION ALL SELECT 'stg_orders', 'net_amount', 'not_null', (SELECT count(*) - count(net_amount) FROM stg_orders)
  UNION ALL SELECT 'stg_users', 'user_id', 'not_null', (SELECT count(*) - count(user_id) FROM stg_users)
  UNION ALL SELECT 'stg_users', 'email', 'not_null', (SELECT count(*) - count(email) FROM stg_users)
  UNION ALL SELECT 'stg_products', 'product_id', 'not_null', (SELECT count(*) - count(product_id) FROM stg_products)
  UNION ALL SELECT 'stg_products', 'sku', 'not_null', (SELECT count(*) - count(sku) FROM stg_products)
  UNION ALL SELECT 'stg_orders', 'status', 'accepted_values',
    (SELECT count(*) FROM stg_orders WHERE status IS NOT NULL AND status NOT IN {ACCEPTED_STATUSES}))"""),
}

# The daily extract reads the source: the newest landed version of every key.
SOURCE_CTES = f"""src_orders AS ({newest('shop_orders', 'order_id', ties=ORDER_TIES)}),
src_users AS ({newest("(SELECT *, email AS _email FROM shop_users)", 'user_id', ties=USER_TIES)}),
src_products AS ({newest('shop_products', 'product_id', ties=PRODUCT_TIES)}),
src_lines AS (SELECT * FROM order_lines WHERE item_id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY batch_date DESC, {_desc(LINE_TIES)}) = 1)"""
EXTRACT_DAY = "TIMESTAMP '2025-06-30 00:00:00'"


def in_day(col: str, day: str = EXTRACT_DAY) -> str:
    return f"({extract_ts(col)} >= {day} AND {extract_ts(col)} < {day} + INTERVAL 1 DAY)"


USER_COLS = "user_id, email, full_name, country, city, signup_date, is_active, created_at, updated_at"
PRODUCT_COLS = ("product_id, sku, name, category, subcategory, price, cost, stock_qty, is_active, "
                "created_at, updated_at")

REFERENCE_SQL.update({
    "extract_orders_created": f"""WITH {SOURCE_CTES}
SELECT o.order_id, o.user_id, o.status, o.total_amount, o.discount_amount, o.shipping_cost, o.payment_method,
  o.shipping_country, o.created_at, o.updated_at, u.country AS user_country, u.city AS user_city
FROM src_orders o JOIN src_users u ON o.user_id = u.user_id WHERE {in_day('o.created_at')}""",
    "extract_order_lines_by_order_day": f"""WITH {SOURCE_CTES}
SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.total_price, l.created_at,
  DATE '2025-06-30' AS order_date
FROM src_lines l JOIN src_orders o ON l.order_id = o.order_id WHERE {in_day('o.created_at')}""",
    "extract_users_changed": f"""WITH {SOURCE_CTES}
SELECT {USER_COLS} FROM src_users WHERE coalesce({in_day('created_at')} OR {in_day('updated_at')}, FALSE)""",
    "extract_products_changed": f"""WITH {SOURCE_CTES}
SELECT {PRODUCT_COLS} FROM src_products
WHERE coalesce({in_day('created_at')} OR {in_day('updated_at')}, FALSE)""",
    "extract_full_snapshot": f"WITH {SOURCE_CTES}\nSELECT {USER_COLS} FROM src_users",
    "upsert_by_key": """
SELECT * FROM shop_users t WHERE batch_date < DATE '2025-06-30'
  AND (t.user_id IS NULL OR t.user_id NOT IN (
       SELECT user_id FROM shop_users WHERE batch_date = DATE '2025-06-30' AND user_id IS NOT NULL))
UNION ALL
SELECT * FROM shop_users WHERE batch_date = DATE '2025-06-30'""",
})

# Clickstream: the ingested events (valid JSON objects) and silver events.
INGESTED_CTE = f"""ingested AS (
  SELECT partition, "offset", msg_time,
    CASE WHEN jt = 'NULL' OR jt IS NULL THEN 'unknown' ELSE json_extract_string(v, '$.event_type') END AS event_type,
    CASE WHEN json_type(v, '$.event_id') = 'VARCHAR' THEN json_extract_string(v, '$.event_id') END AS event_id,
    CASE WHEN json_type(v, '$.session_id') = 'VARCHAR' THEN json_extract_string(v, '$.session_id') END AS session_id,
    CASE WHEN json_type(v, '$.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.user_id') END AS user_id,
    CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS timestamp_text,
    CASE WHEN json_type(v, '$.device') = 'VARCHAR' THEN json_extract_string(v, '$.device') END AS device,
    CASE WHEN json_type(v, '$.source') = 'VARCHAR' THEN json_extract_string(v, '$.source') END AS source,
    CASE WHEN json_type(v, '$.page') = 'VARCHAR' THEN json_extract_string(v, '$.page') END AS page,
    CASE WHEN json_type(v, '$.properties.product_id') = 'VARCHAR'
         THEN json_extract_string(v, '$.properties.product_id') END AS product_id,
    CASE WHEN json_type(v, '$.properties.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(v, '$.properties.price') AS DECIMAL(12,2)) END AS price,
    CASE WHEN json_type(v, '$.properties.order_id') = 'VARCHAR'
         THEN json_extract_string(v, '$.properties.order_id') END AS order_id,
    CASE WHEN json_type(v, '$.properties.revenue') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(v, '$.properties.revenue') AS DECIMAL(12,2)) END AS revenue,
    CASE WHEN json_type(v, '$.properties.query') = 'VARCHAR'
         THEN json_extract_string(v, '$.properties.query') END AS query,
    msg_value AS raw_value
  FROM (SELECT *, CAST(msg_value AS JSON) AS v, json_type(msg_value, '$.event_type') AS jt
        FROM event_messages WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT')),
silver_events AS (
  SELECT event_id, event_type, session_id, user_id, {event_ts('timestamp_text')} AS event_ts,
    CAST({event_ts('timestamp_text')} AS DATE) AS event_date, device, source, page, product_id, price,
    order_id, revenue, query, msg_time AS first_msg_time
  FROM ingested WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time, partition, "offset") = 1)"""

REFERENCE_SQL.update({
    "silver_events": f"WITH {INGESTED_CTE}\nSELECT * FROM silver_events",
    "abandoned_carts": f"""WITH {INGESTED_CTE}
, own AS (SELECT * FROM silver_events WHERE session_id IS NOT NULL AND event_ts IS NOT NULL),
held AS (SELECT * FROM (SELECT * FROM own WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY event_ts DESC, event_id DESC) = 1)
  WHERE event_type = 'add_to_cart')
SELECT session_id, (SELECT arg_min(user_id, (event_ts, event_id)) FROM own u WHERE u.session_id = h.session_id AND user_id IS NOT NULL) AS user_id,
  count(*) AS products, CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS cart_value, max(event_ts) AS last_cart_ts
FROM held h WHERE session_id NOT IN (SELECT session_id FROM own WHERE event_type = 'order_placed') GROUP BY session_id""",
    "cart_abandonment_daily": f"""WITH {INGESTED_CTE}
SELECT event_date, count(*) FILTER (WHERE carted) AS carting_sessions,
  count(*) FILTER (WHERE carted AND NOT ordered) AS abandoned_sessions,
  CAST(count(*) FILTER (WHERE carted AND NOT ordered) AS DOUBLE) / count(*) FILTER (WHERE carted) AS abandonment_rate
FROM (SELECT event_date, session_id, bool_or(event_type = 'add_to_cart') AS carted,
             bool_or(event_type = 'order_placed') AS ordered
      FROM silver_events WHERE session_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2)
GROUP BY event_date HAVING count(*) FILTER (WHERE carted) > 0""",
    "funnel_metrics": f"""WITH {INGESTED_CTE},
per_session AS (
  SELECT event_date, session_id, bool_or(event_type = 'page_view') AS s1, bool_or(event_type = 'add_to_cart') AS s2,
    bool_or(event_type = 'checkout_start') AS s3, bool_or(event_type = 'order_placed') AS s4
  FROM silver_events WHERE session_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2),
per_day AS (
  SELECT event_date, count(*) FILTER (WHERE s1) AS n1, count(*) FILTER (WHERE s1 AND s2) AS n2,
    count(*) FILTER (WHERE s1 AND s2 AND s3) AS n3, count(*) FILTER (WHERE s1 AND s2 AND s3 AND s4) AS n4
  FROM per_session GROUP BY 1 HAVING count(*) FILTER (WHERE s1 OR s2 OR s3 OR s4) > 0)
SELECT event_date, 1 AS step_order, 'page_view' AS step, n1 AS sessions, CAST(NULL AS DOUBLE) AS rate_from_previous FROM per_day
UNION ALL SELECT event_date, 2, 'add_to_cart', n2, CASE WHEN n1 > 0 THEN CAST(n2 AS DOUBLE) / n1 END FROM per_day
UNION ALL SELECT event_date, 3, 'checkout_start', n3, CASE WHEN n2 > 0 THEN CAST(n3 AS DOUBLE) / n2 END FROM per_day
UNION ALL SELECT event_date, 4, 'order_placed', n4, CASE WHEN n3 > 0 THEN CAST(n4 AS DOUBLE) / n3 END FROM per_day""",
    "session_summary": f"""WITH {INGESTED_CTE}
SELECT session_id,
  arg_min(user_id, (event_ts, event_id)) FILTER (WHERE user_id IS NOT NULL) AS user_id,
  min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
  CAST(epoch_us(max(event_ts)) - epoch_us(min(event_ts)) AS DOUBLE) / 1000000 AS duration_seconds,
  count(*) AS events, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
  bool_or(event_type = 'add_to_cart') AS added_to_cart, bool_or(event_type = 'order_placed') AS placed_order,
  arg_min(device, (event_ts, event_id)) AS device, arg_min(source, (event_ts, event_id)) AS source
FROM silver_events WHERE session_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY session_id""",
    "order_event_attribution": f"""WITH {INGESTED_CTE}, {SILVER_ORDERS_CTE},
placed AS (SELECT * FROM silver_events WHERE event_type = 'order_placed' AND order_id IS NOT NULL),
first AS (SELECT * FROM placed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts NULLS LAST, event_id) = 1)
SELECT p.source, p.device, count(*) AS order_events, count(o.order_id) AS matched_orders,
  CAST(coalesce(sum(o.net_amount), 0) AS DECIMAL(38,2)) AS matched_net_revenue,
  count(f.event_id) FILTER (WHERE o.order_id IS NULL) AS unmatched_orders
FROM placed p LEFT JOIN first f ON p.event_id = f.event_id LEFT JOIN silver_orders o ON f.order_id = o.order_id
GROUP BY p.source, p.device""",
    "channel_attribution": f"""WITH {INGESTED_CTE}, {SILVER_ORDERS_CTE},
visits AS (SELECT session_id, arg_min(user_id, (event_ts, event_id)) FILTER (WHERE user_id IS NOT NULL) AS user_id,
    min(event_ts) AS began, arg_min(struct_pack(s := source), (event_ts, event_id)).s AS source
  FROM silver_events WHERE session_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY session_id),
pairs AS (SELECT o.order_id, v.session_id, v.source,
    CAST(coalesce(o.net_amount, 0) AS DOUBLE) / count(*) OVER (PARTITION BY o.order_id) AS share
  FROM silver_orders o JOIN visits v ON o.user_id = v.user_id AND v.began BETWEEN o.created_at - INTERVAL 30 DAY AND o.created_at
  WHERE o.status = 'completed')
SELECT source, count(DISTINCT session_id) AS visits, count(DISTINCT order_id) AS orders, sum(share) AS revenue FROM pairs GROUP BY source""",
    "event_schema_inventory": f"""WITH RECURSIVE {INGESTED_CTE},
fields AS (
  SELECT partition, "offset", msg_time, event_type, unnest(json_keys(raw_value)) AS key, CAST(raw_value AS JSON) AS parent, '' AS above FROM ingested
  UNION ALL
  SELECT partition, "offset", msg_time, event_type, unnest(json_keys(value)), value, above || key || '.'
  FROM (SELECT *, json_extract(parent, '$."' || key || '"') AS value FROM fields) WHERE json_type(value) = 'OBJECT')
SELECT event_type, above || key AS path,
  CASE json_type(parent, '$."' || key || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type,
  count(DISTINCT (partition, "offset")) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM fields GROUP BY ALL""",
    "product_engagement": f"""WITH {INGESTED_CTE}, {SILVER_PRODUCTS_CTE}
SELECT e.product_id, p.name, p.category, e.view_sessions, e.cart_sessions, e.order_sessions,
  CASE WHEN e.view_sessions > 0 THEN CAST(e.cart_sessions AS DOUBLE) / e.view_sessions END AS view_to_cart_rate
FROM (SELECT product_id,
        count(DISTINCT session_id) FILTER (WHERE event_type = 'page_view') AS view_sessions,
        count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS cart_sessions,
        count(DISTINCT session_id) FILTER (WHERE event_type = 'order_placed') AS order_sessions
      FROM silver_events WHERE product_id IS NOT NULL AND session_id IS NOT NULL GROUP BY product_id) e
LEFT JOIN silver_products p ON e.product_id = p.product_id""",
    "late_event_audit": f"""WITH {INGESTED_CTE}
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE delay > 3600) AS late_events,
  count(*) FILTER (WHERE delay < 0) AS early_events, max(delay) AS max_delay_seconds,
  CAST(count(*) FILTER (WHERE delay > 3600) AS DOUBLE) / count(*) AS late_share
FROM (SELECT *, CAST(epoch_us(first_msg_time) - epoch_us(event_ts) AS DOUBLE) / 1000000 AS delay
      FROM silver_events WHERE event_ts IS NOT NULL)
GROUP BY event_date""",
    "malformed_message_audit": f"""WITH {INGESTED_CTE},
firsts AS (SELECT CAST(min(msg_time) AS DATE) AS d, count(*) AS n FROM (
  SELECT event_id, arg_min(msg_time, (msg_time, partition, "offset")) AS msg_time
  FROM ingested WHERE event_id IS NOT NULL GROUP BY event_id) GROUP BY CAST(msg_time AS DATE)),
valid AS (SELECT CAST(msg_time AS DATE) AS d, count(*) AS n_valid,
  count(*) FILTER (WHERE json_type(raw_value, '$.event_type') IS NULL OR json_type(raw_value, '$.event_type') = 'NULL') AS missing_type,
  count(*) FILTER (WHERE NOT (json_type(raw_value, '$.event_type') IS NULL OR json_type(raw_value, '$.event_type') = 'NULL')
                   AND (event_type IS NULL OR event_type NOT IN {EVENT_TYPES})) AS unknown_type,
  count(*) FILTER (WHERE event_id IS NOT NULL) AS with_id,
  count(*) FILTER (WHERE {event_ts('timestamp_text')} IS NULL) AS bad_timestamp
  FROM ingested GROUP BY 1),
allm AS (SELECT CAST(msg_time AS DATE) AS d, count(*) AS messages FROM event_messages GROUP BY 1)
SELECT a.d AS arrival_date, a.messages, a.messages - coalesce(v.n_valid, 0) AS malformed,
  coalesce(v.missing_type, 0) AS missing_type, coalesce(v.unknown_type, 0) AS unknown_type,
  coalesce(v.with_id, 0) - coalesce(f.n, 0) AS retries, coalesce(v.bad_timestamp, 0) AS bad_timestamp
FROM allm a LEFT JOIN valid v ON a.d = v.d LEFT JOIN firsts f ON a.d = f.d""",
    "stream_hourly_metrics": f"""WITH {INGESTED_CTE}
SELECT date_trunc('hour', event_ts) AS hour_start, event_type, count(*) AS events,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM silver_events WHERE event_ts IS NOT NULL
  AND first_msg_time <= date_trunc('hour', event_ts) + INTERVAL 3 HOUR
GROUP BY 1, 2""",
    "search_terms_daily": f"""WITH {INGESTED_CTE},
terms AS (
  SELECT event_date, session_id,
    array_to_string(list_filter(regexp_split_to_array(lower(nfc_normalize(query)), '{WHITESPACE_RE}'), lambda w: w <> ''), ' ') AS term
  FROM silver_events WHERE event_type = 'search' AND event_date IS NOT NULL AND query IS NOT NULL),
counts AS (SELECT event_date, term, count(*) AS searches, count(DISTINCT session_id) AS sessions
           FROM terms WHERE term <> '' GROUP BY 1, 2)
SELECT event_date, CAST(rank AS INTEGER) AS rank, term, searches, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY searches DESC, term) AS rank FROM counts)
WHERE rank <= 20""",
})

# Queries whose every column SQL can state (no run-time columns).
RUN_TIME_COLUMNS = ("_processed_at", "_loaded_at")
WITHOUT_RUN_TIME = {"silver_orders", "silver_users", "silver_products", "gold_daily_revenue",
                    "gold_product_metrics", "gold_user_order_summary"}
ORACLE_SQL = {name: sql for name, sql in REFERENCE_SQL.items() if name not in WITHOUT_RUN_TIME}
