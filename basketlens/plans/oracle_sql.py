"""Reference SQL (DuckDB dialect) that states what several jobs return,
written independently of the Spark code, over the landed tables registered
as views under their own names. Tests compare each job with its SQL.
"""

from __future__ import annotations

# NaN is tested through its text form: a NaN comparison can be answered
# from Parquet statistics otherwise.
# Clean sale lines: re-delivered copies dropped (only the earliest
# loaded_at of rows equal in the eight sale columns counts), then the
# customer, cancellation, quantity and price rules.
CLEAN_LINES_CTE = """
flagged AS (
    SELECT *,
        TRY_CAST(trim(customer_id) AS DECIMAL(38,6)) AS cid_dec,
        min(loaded_at) OVER (PARTITION BY invoice, stock_code, description, quantity,
                                          invoice_date, price, customer_id, country) AS first_load
    FROM invoice_lines
),
kept AS (
    SELECT invoice AS invoice_no, stock_code, description, quantity,
        CASE WHEN invoice_date LIKE '%/%' THEN strptime(invoice_date, '%m/%d/%Y %H:%M')
             ELSE strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
        price AS unit_price,
        quantity * price AS revenue,
        CAST(cid_dec AS BIGINT) AS customer_id,
        country, loaded_at, source_file
    FROM flagged
    WHERE loaded_at = first_load
      AND cid_dec IS NOT NULL AND cid_dec = floor(cid_dec)
      AND NOT starts_with(invoice, 'C')
      AND quantity > 0
      AND price IS NOT NULL AND CAST(price AS VARCHAR) <> 'nan' AND price > 0
),
clean AS (
    SELECT *, CAST(quantity AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(18,4)) AS revenue_exact FROM kept
)"""

CLEAN_TRANSACTIONS = f"""
WITH {CLEAN_LINES_CTE}
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, revenue,
       customer_id, country, loaded_at, source_file
FROM clean
"""

CLEAN_PROFILE = f"""
WITH {CLEAN_LINES_CTE}
SELECT count(*) AS clean_rows, count(DISTINCT customer_id) AS customers,
       CAST(min(invoice_ts) AS DATE) AS first_date, CAST(max(invoice_ts) AS DATE) AS last_date
FROM clean
"""

RAW_PROFILE = """
SELECT count(*) AS raw_rows, CAST(10 AS INTEGER) AS column_count,
       count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id) = '') AS missing_customer
FROM invoice_lines
"""

REFERENCE_DATE = f"""
WITH {CLEAN_LINES_CTE}
SELECT max(invoice_ts) + INTERVAL 1 DAY AS reference_ts,
       max(invoice_ts) + INTERVAL 1 DAY - INTERVAL 90 DAY AS trend_cutoff
FROM clean
"""

CLEANING_REJECTS = """
WITH flagged AS (
    SELECT *,
        TRY_CAST(trim(customer_id) AS DECIMAL(38,6)) AS cid_dec,
        loaded_at > min(loaded_at) OVER (PARTITION BY invoice, stock_code, description, quantity,
                                                      invoice_date, price, customer_id, country) AS redelivered
    FROM invoice_lines
),
rules AS (
    SELECT redelivered,
        (cid_dec IS NULL OR cid_dec <> floor(cid_dec)) AS missing_customer,
        starts_with(invoice, 'C') AS cancelled,
        quantity <= 0 AS non_positive_quantity,
        (price IS NULL OR CAST(price AS VARCHAR) = 'nan' OR price <= 0) AS bad_price
    FROM flagged
),
reasons AS (
    SELECT *, CASE WHEN redelivered THEN 'redelivered' WHEN missing_customer THEN 'missing_customer'
                   WHEN cancelled THEN 'cancelled' WHEN non_positive_quantity THEN 'non_positive_quantity'
                   WHEN bad_price THEN 'bad_price' END AS reason
    FROM rules
),
stacked AS (
    SELECT 'redelivered' AS reason, count(*) FILTER (WHERE reason = 'redelivered') AS rejected_rows,
           count(*) FILTER (WHERE redelivered) AS failing_rows FROM reasons
    UNION ALL SELECT 'missing_customer', count(*) FILTER (WHERE reason = 'missing_customer'),
           count(*) FILTER (WHERE missing_customer) FROM reasons
    UNION ALL SELECT 'cancelled', count(*) FILTER (WHERE reason = 'cancelled'),
           count(*) FILTER (WHERE cancelled) FROM reasons
    UNION ALL SELECT 'non_positive_quantity', count(*) FILTER (WHERE reason = 'non_positive_quantity'),
           count(*) FILTER (WHERE non_positive_quantity) FROM reasons
    UNION ALL SELECT 'bad_price', count(*) FILTER (WHERE reason = 'bad_price'),
           count(*) FILTER (WHERE bad_price) FROM reasons
)
SELECT reason, rejected_rows, failing_rows FROM stacked WHERE failing_rows > 0
"""

CUSTOMER_RETURNS = """
WITH flagged AS (
    SELECT *,
        TRY_CAST(trim(customer_id) AS DECIMAL(38,6)) AS cid_dec,
        loaded_at > min(loaded_at) OVER (PARTITION BY invoice, stock_code, description, quantity,
                                                      invoice_date, price, customer_id, country) AS redelivered
    FROM invoice_lines
),
base AS (
    SELECT CAST(cid_dec AS BIGINT) AS customer_id,
        starts_with(invoice, 'C') AS cancelled,
        (price IS NULL OR CAST(price AS VARCHAR) = 'nan' OR price <= 0) AS bad_price,
        quantity <= 0 AS non_positive,
        CASE WHEN price IS NULL OR CAST(price AS VARCHAR) = 'nan' THEN NULL
             ELSE CAST(abs(quantity) AS DECIMAL(20,0)) * CAST(price AS DECIMAL(18,4)) END AS value
    FROM flagged
    WHERE NOT redelivered AND cid_dec IS NOT NULL AND cid_dec = floor(cid_dec)
),
agg AS (
    SELECT customer_id,
        count(*) FILTER (WHERE NOT cancelled AND NOT non_positive AND NOT bad_price) AS sale_lines,
        count(*) FILTER (WHERE cancelled) AS cancelled_lines,
        CAST(coalesce(sum(value) FILTER (WHERE NOT cancelled AND NOT non_positive AND NOT bad_price), 0) AS DOUBLE) AS sold_value,
        CAST(coalesce(sum(value) FILTER (WHERE cancelled AND NOT bad_price), 0) AS DOUBLE) AS returned_value
    FROM base GROUP BY customer_id
)
SELECT customer_id, sale_lines, cancelled_lines,
    cancelled_lines / nullif(CAST(sale_lines + cancelled_lines AS DOUBLE), 0) AS return_rate,
    sold_value, returned_value,
    CASE WHEN sold_value > 0 THEN returned_value / sold_value END AS returned_value_share
FROM agg
"""

LOAD_AUDIT = """
WITH parsed AS (
    SELECT *,
        CASE WHEN invoice_date LIKE '%/%' THEN strptime(invoice_date, '%m/%d/%Y %H:%M')
             ELSE strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts,
        TRY_CAST(trim(customer_id) AS DECIMAL(38,6)) AS cid_dec,
        loaded_at > min(loaded_at) OVER (PARTITION BY invoice, stock_code, description, quantity,
                                                      invoice_date, price, customer_id, country) AS redelivered
    FROM invoice_lines
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE redelivered) AS redelivered_rows,
       count(*) FILTER (WHERE loaded_at > ts + INTERVAL 72 HOUR) AS late_rows,
       min(ts) AS first_sale, max(ts) AS last_sale,
       count(DISTINCT CASE WHEN cid_dec = floor(cid_dec) THEN CAST(cid_dec AS BIGINT) END) AS customers
FROM parsed GROUP BY source_file
"""

# Customer RFM with exact decimal money, exact ranks (ties by customer_id)
# and the equal-count quintile cut of the ranks.
RFM_CTE = f"""
{CLEAN_LINES_CTE},
ref AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS r FROM clean),
rfm AS (
    SELECT customer_id,
        CAST(floor((epoch_us((SELECT r FROM ref)) - epoch_us(max(invoice_ts))) / 86400000000.0) AS BIGINT) AS recency,
        count(DISTINCT invoice_no) AS frequency,
        sum(revenue_exact) AS monetary_exact
    FROM clean GROUP BY customer_id
),
ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY recency, customer_id) AS recency_rank,
        row_number() OVER (ORDER BY frequency DESC, customer_id) AS frequency_rank,
        row_number() OVER (ORDER BY monetary_exact DESC, customer_id) AS monetary_rank,
        count(*) OVER () AS n
    FROM rfm
),
scored AS (
    SELECT *,
        CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (recency_rank - 1) + n - 2) // (n - 1)) END AS recency_score,
        CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (frequency_rank - 1) + n - 2) // (n - 1)) END AS frequency_score,
        CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * (monetary_rank - 1) + n - 2) // (n - 1)) END AS monetary_score
    FROM ranked
)"""

RFM_SCORES = f"""
WITH {RFM_CTE}
SELECT customer_id, recency, CAST(frequency AS BIGINT) AS frequency, CAST(monetary_exact AS DOUBLE) AS monetary,
       CAST(recency_score AS INTEGER) AS recency_score, CAST(frequency_score AS INTEGER) AS frequency_score,
       CAST(monetary_score AS INTEGER) AS monetary_score,
       CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_score
FROM scored
"""

RFM_RANKS = f"""
WITH {RFM_CTE}
SELECT customer_id, CAST(recency_rank AS BIGINT) AS recency_rank, CAST(frequency_rank AS BIGINT) AS frequency_rank,
       CAST(monetary_rank AS BIGINT) AS monetary_rank
FROM scored
"""

RFM_DESCRIBE = f"""
WITH {RFM_CTE},
vals AS (
    SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v, CAST(recency AS DOUBLE) AS mv FROM scored
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE), CAST(frequency AS DOUBLE) FROM scored
    UNION ALL SELECT 'monetary', CAST(monetary_exact AS DOUBLE), monetary_exact FROM scored
)
SELECT metric, count(*) AS count,
    round_even(avg(mv) * 100, 0) / 100 AS mean,
    round_even(stddev_samp(v) * 100, 0) / 100 AS std,
    round_even(min(v) * 100, 0) / 100 AS min,
    round_even(quantile_cont(v, 0.25) * 100, 0) / 100 AS q25,
    round_even(quantile_cont(v, 0.5) * 100, 0) / 100 AS q50,
    round_even(quantile_cont(v, 0.75) * 100, 0) / 100 AS q75,
    round_even(max(v) * 100, 0) / 100 AS max
FROM vals GROUP BY metric
"""

STANDARDIZE_RFM = f"""
WITH {RFM_CTE},
st AS (
    SELECT avg(recency) AS mr, stddev_pop(recency) AS sr,
           avg(frequency) AS mf, stddev_pop(frequency) AS sf,
           avg(CAST(monetary_exact AS DOUBLE)) AS mm, stddev_pop(CAST(monetary_exact AS DOUBLE)) AS sm
    FROM scored
)
SELECT customer_id,
    (recency - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS recency_z,
    (frequency - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS frequency_z,
    (CAST(monetary_exact AS DOUBLE) - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS monetary_z
FROM scored, st
"""

# The eighteen churn features and the 90-day inactivity label.
CHURN_FEATURES_CTE = f"""
{RFM_CTE},
agg AS (
    SELECT customer_id,
        count(DISTINCT invoice_no) AS total_orders,
        sum(revenue_exact) AS total_revenue,
        sum(quantity) AS total_items,
        count(DISTINCT stock_code) AS unique_products,
        avg(unit_price) AS avg_unit_price,
        min(invoice_ts) AS first_purchase,
        max(invoice_ts) AS last_purchase,
        avg(CASE WHEN isodow(invoice_ts) >= 6 THEN 1.0 ELSE 0.0 END) AS weekend_ratio,
        coalesce(sum(revenue_exact) FILTER (WHERE invoice_ts >= (SELECT r FROM ref) - INTERVAL 90 DAY), 0) AS recent_revenue,
        coalesce(sum(revenue_exact) FILTER (WHERE invoice_ts < (SELECT r FROM ref) - INTERVAL 90 DAY), 0) AS prior_revenue
    FROM clean GROUP BY customer_id
),
feat AS (
    SELECT a.customer_id, first_purchase, last_purchase,
        CAST(total_orders AS BIGINT) AS total_orders,
        CAST(total_revenue AS DOUBLE) AS total_revenue,
        CAST(total_items AS BIGINT) AS total_items,
        CAST(unique_products AS BIGINT) AS unique_products,
        avg_unit_price,
        coalesce(CAST(total_revenue AS DOUBLE) / nullif(total_orders, 0), 0) AS avg_order_value,
        coalesce(CAST(total_items AS DOUBLE) / nullif(total_orders, 0), 0) AS avg_basket_size,
        CAST(floor((epoch_us((SELECT r FROM ref)) - epoch_us(first_purchase)) / 86400000000.0) AS BIGINT) AS tenure_days,
        CAST(floor((epoch_us((SELECT r FROM ref)) - epoch_us(last_purchase)) / 86400000000.0) AS BIGINT) AS recency_days,
        CAST(weekend_ratio AS DOUBLE) AS weekend_ratio,
        CAST(recent_revenue AS DOUBLE) AS recent_revenue,
        CAST(prior_revenue AS DOUBLE) AS prior_revenue,
        CAST(s.recency_score AS INTEGER) AS recency_score,
        CAST(s.frequency_score AS INTEGER) AS frequency_score,
        CAST(s.monetary_score AS INTEGER) AS monetary_score,
        CAST(s.recency_score + s.frequency_score + s.monetary_score AS INTEGER) AS rfm_score
    FROM agg a LEFT JOIN scored s ON a.customer_id = s.customer_id
),
churn AS (
    SELECT customer_id, first_purchase, last_purchase, total_orders, total_revenue, total_items,
        unique_products, avg_unit_price, avg_order_value, avg_basket_size, tenure_days, recency_days,
        coalesce(total_orders / nullif(tenure_days / 30.0 + 1.0, 0), 0) AS orders_per_month,
        weekend_ratio, recent_revenue, prior_revenue,
        coalesce(recent_revenue / nullif(prior_revenue + 1.0, 0), 0) AS revenue_trend,
        recency_score, frequency_score, monetary_score, rfm_score,
        CAST(CASE WHEN recency_days > 90 THEN 1 ELSE 0 END AS INTEGER) AS is_churned
    FROM feat
)"""

CHURN_FEATURES = f"""
WITH {CHURN_FEATURES_CTE}
SELECT * FROM churn
"""

CHURN_RATE = f"""
WITH {CHURN_FEATURES_CTE}
SELECT count(*) AS customers, CAST(18 AS INTEGER) AS feature_count, 100.0 * avg(is_churned) AS churned_pct
FROM churn
"""

FORWARD_CHURN_LABELS = f"""
WITH {CLEAN_LINES_CTE},
ref AS (SELECT max(invoice_ts) + INTERVAL 1 DAY - INTERVAL 90 DAY AS c FROM clean),
agg AS (
    SELECT customer_id,
        max(invoice_ts) FILTER (WHERE invoice_ts < (SELECT c FROM ref)) AS last_before,
        min(invoice_ts) FILTER (WHERE invoice_ts < (SELECT c FROM ref)) AS first_before,
        count(DISTINCT invoice_no) FILTER (WHERE invoice_ts < (SELECT c FROM ref)) AS frequency,
        sum(revenue_exact) FILTER (WHERE invoice_ts < (SELECT c FROM ref)) AS monetary,
        max(CASE WHEN invoice_ts >= (SELECT c FROM ref) THEN 1 ELSE 0 END) AS bought_after
    FROM clean GROUP BY customer_id
)
SELECT customer_id,
    CAST(floor((epoch_us((SELECT c FROM ref)) - epoch_us(last_before)) / 86400000000.0) AS BIGINT) AS recency_days,
    CAST(frequency AS BIGINT) AS frequency,
    CAST(coalesce(monetary, 0) AS DOUBLE) AS monetary,
    CAST(floor((epoch_us((SELECT c FROM ref)) - epoch_us(first_before)) / 86400000000.0) AS BIGINT) AS tenure_days,
    CAST(bought_after AS INTEGER) AS bought_after,
    CAST(1 - bought_after AS INTEGER) AS churned_next_90d
FROM agg WHERE first_before IS NOT NULL
"""

MONTHLY_CHURN_RATE = f"""
WITH {CLEAN_LINES_CTE},
bounds AS (SELECT min(invoice_ts) AS f, max(invoice_ts) + INTERVAL 1 DAY AS r FROM clean),
snaps AS (
    SELECT CAST(s AS TIMESTAMP) AS snapshot
    FROM bounds, generate_series(date_trunc('month', f) + INTERVAL 1 MONTH, date_trunc('month', r), INTERVAL 1 MONTH) g(s)
    WHERE CAST(s AS TIMESTAMP) > f AND CAST(s AS TIMESTAMP) <= r
),
last_before AS (
    SELECT snapshot, customer_id, max(invoice_ts) AS last_ts
    FROM snaps JOIN clean ON clean.invoice_ts < snaps.snapshot
    GROUP BY snapshot, customer_id
)
SELECT snapshot, count(*) AS known_customers,
    count(*) FILTER (WHERE floor((epoch_us(snapshot) - epoch_us(last_ts)) / 86400000000.0) > 90) AS churned,
    100.0 * count(*) FILTER (WHERE floor((epoch_us(snapshot) - epoch_us(last_ts)) / 86400000000.0) > 90) / count(*) AS churned_pct
FROM last_before GROUP BY snapshot
"""

# Stand-in segments from the scores, labelled by mean monetary value.
STANDIN_SEGMENTS_CTE = f"""
{RFM_CTE},
seg AS (
    SELECT *, CAST((CASE WHEN recency_score <= 2 THEN 0 ELSE 2 END) + (CASE WHEN monetary_score <= 2 THEN 0 ELSE 1 END) AS INTEGER) AS segment
    FROM scored
),
tiers AS (
    SELECT segment, count(*) AS customers, avg(CAST(monetary_exact AS DOUBLE)) AS mean_monetary,
        CAST(row_number() OVER (ORDER BY avg(CAST(monetary_exact AS DOUBLE)) DESC, segment) AS INTEGER) AS tier
    FROM seg GROUP BY segment
),
labelled AS (
    SELECT seg.*, t.tier,
        CASE least(t.tier, 4) WHEN 1 THEN 'Champions' WHEN 2 THEN 'Loyal' WHEN 3 THEN 'At Risk' ELSE 'Dormant' END AS segment_label
    FROM seg JOIN tiers t USING (segment)
)"""

SEGMENT_TIERS = f"""
WITH {STANDIN_SEGMENTS_CTE}
SELECT segment, CAST(customers AS BIGINT) AS customers, mean_monetary, tier,
    CASE least(tier, 4) WHEN 1 THEN 'Champions' WHEN 2 THEN 'Loyal' WHEN 3 THEN 'At Risk' ELSE 'Dormant' END AS segment_label
FROM tiers
"""

SEGMENT_SUMMARY = f"""
WITH {STANDIN_SEGMENTS_CTE}
SELECT segment_label, count(*) AS customers,
    round_even(avg(recency) * 10, 0) / 10 AS avg_recency,
    round_even(avg(frequency) * 10, 0) / 10 AS avg_frequency,
    round_even(avg(CAST(monetary_exact AS DOUBLE)) * 10, 0) / 10 AS avg_monetary,
    round_even(count(*) * 100.0 / (SELECT count(*) FROM labelled) * 10, 0) / 10 AS pct
FROM labelled GROUP BY segment_label
"""

CLUSTER_INERTIA = f"""
WITH {STANDIN_SEGMENTS_CTE},
st AS (
    SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
           avg(CAST(monetary_exact AS DOUBLE)) AS mm, stddev_pop(CAST(monetary_exact AS DOUBLE)) AS sm
    FROM labelled
),
z AS (
    SELECT segment,
        (recency - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS x,
        (frequency - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS y,
        (CAST(monetary_exact AS DOUBLE) - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS w
    FROM labelled, st
)
SELECT segment, count(*) AS customers,
    count(*) * (var_pop(x) + var_pop(y) + var_pop(w)) AS inertia
FROM z GROUP BY segment
"""

SEGMENT_CHURN_CROSSTAB = f"""
WITH {CHURN_FEATURES_CTE},
seg AS (
    SELECT *, CAST((CASE WHEN recency_score <= 2 THEN 0 ELSE 2 END) + (CASE WHEN monetary_score <= 2 THEN 0 ELSE 1 END) AS INTEGER) AS segment
    FROM scored
),
tiers AS (
    SELECT segment, CAST(row_number() OVER (ORDER BY avg(CAST(monetary_exact AS DOUBLE)) DESC, segment) AS INTEGER) AS tier
    FROM seg GROUP BY segment
),
lab AS (
    SELECT seg.customer_id,
        CASE least(t.tier, 4) WHEN 1 THEN 'Champions' WHEN 2 THEN 'Loyal' WHEN 3 THEN 'At Risk' ELSE 'Dormant' END AS segment_label
    FROM seg JOIN tiers t USING (segment)
)
SELECT segment_label, is_churned, count(*) AS customers, avg(total_revenue) AS avg_total_revenue,
    avg(recency_days) AS avg_recency_days
FROM churn JOIN lab USING (customer_id) GROUP BY segment_label, is_churned
"""

CUSTOMER_MART = f"""
WITH {STANDIN_SEGMENTS_CTE},
country AS (
    SELECT customer_id, arg_max(country, (invoice_ts, country)) AS country
    FROM clean WHERE country IS NOT NULL GROUP BY customer_id
)
SELECT l.customer_id, l.recency, CAST(l.frequency AS BIGINT) AS frequency, CAST(l.monetary_exact AS DOUBLE) AS monetary,
    l.segment_label,
    CAST(12 * l.recency_score + 4 * l.frequency_score + l.customer_id % 37 - 16 AS DOUBLE) / 100 AS churn_probability,
    c.country,
    CAST(l.monetary_exact AS DOUBLE) / l.frequency AS avg_order_value
FROM labelled l LEFT JOIN country c USING (customer_id)
"""

INGEST_LEGACY_EXPORT = f"""
WITH {CLEAN_LINES_CTE},
legacy AS (
    SELECT invoice_no, stock_code, description, quantity,
        strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_ts,
        unit_price, quantity * unit_price AS revenue,
        CASE WHEN CAST(customer_id AS VARCHAR) <> 'nan' AND customer_id = floor(customer_id) THEN CAST(customer_id AS BIGINT) END AS customer_id,
        country, CAST(NULL AS TIMESTAMP) AS loaded_at, CAST(NULL AS VARCHAR) AS source_file, 'legacy' AS source
    FROM legacy_invoice_lines
    WHERE customer_id IS NOT NULL AND CAST(customer_id AS VARCHAR) <> 'nan' AND customer_id = floor(customer_id)
      AND NOT starts_with(invoice_no, 'C') AND quantity > 0
      AND unit_price IS NOT NULL AND CAST(unit_price AS VARCHAR) <> 'nan' AND unit_price > 0
)
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, revenue, customer_id, country,
       loaded_at, source_file, 'current' AS source FROM clean
UNION ALL SELECT * FROM legacy
"""

# --- reports over the customer mart ---------------------------------------------

FILTER_CUSTOMERS = """
SELECT * FROM dashboard_customers
WHERE segment_label IN ('Champions', 'At Risk') AND country IN ('United Kingdom', 'Germany', 'France')
  AND monetary BETWEEN 100 AND 5000
"""

AT_RISK_CUSTOMERS = "SELECT * FROM dashboard_customers WHERE churn_probability > 0.5"

FILTER_DOMAINS = """
SELECT list_sort(list_distinct(list(segment_label) FILTER (WHERE segment_label IS NOT NULL))) AS segments,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries,
       CAST(floor(max(monetary)) AS BIGINT) AS monetary_cap
FROM dashboard_customers
"""

CUSTOMER_KPIS = """
SELECT count(*) AS customers, coalesce(sum(monetary), 0) AS total_revenue, avg(avg_order_value) AS avg_order_value,
    CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE churn_probability > 0.5) / count(*) END AS churn_risk_pct
FROM dashboard_customers
"""

REVENUE_BY_SEGMENT = """
SELECT segment_label, sum(monetary) AS total_revenue, avg(monetary) AS avg_revenue, count(*) AS customers
FROM dashboard_customers WHERE segment_label IS NOT NULL GROUP BY segment_label
"""

CHURN_HISTOGRAM = """
SELECT CAST(least(floor(churn_probability * 30) + 1, 30) AS INTEGER) AS bin, segment_label,
    (least(floor(churn_probability * 30) + 1, 30) - 1) / 30.0 AS bin_start,
    least(floor(churn_probability * 30) + 1, 30) / 30.0 AS bin_end,
    count(*) AS customers
FROM dashboard_customers WHERE churn_probability IS NOT NULL GROUP BY 1, 2, 3, 4
"""

REVENUE_AT_RISK = """
SELECT count(*) FILTER (WHERE churn_probability > 0.5) AS at_risk_customers,
    coalesce(sum(monetary) FILTER (WHERE churn_probability > 0.5), 0) AS revenue_at_risk
FROM dashboard_customers
"""

PLAYBOOK_VALUES = """
    (1, 'Champions', ['VIP loyalty programs', 'Early access to products', 'Referral incentives']),
    (2, 'Loyal', ['Cross-sell campaigns', 'Upsell higher tiers', 'Membership offers']),
    (3, 'At Risk', ['Re-engagement emails', 'Personalized discounts', 'Win-back campaigns']),
    (4, 'Dormant', ['Final win-back offer', 'Survey: why left?', 'Consider de-prioritizing'])"""

SEGMENT_PLAYBOOK = f"""
WITH book(tier, segment_label, actions) AS (VALUES {PLAYBOOK_VALUES})
SELECT b.tier, b.segment_label, CAST(count(d.customer_id) AS BIGINT) AS customers, b.actions
FROM book b LEFT JOIN dashboard_customers d ON d.segment_label = b.segment_label
GROUP BY b.tier, b.segment_label, b.actions
"""

TOP_AT_RISK = """
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS position,
    customer_id, segment_label, monetary, recency, churn_probability
FROM dashboard_customers WHERE churn_probability > 0.5
ORDER BY monetary DESC, customer_id LIMIT 10
"""

CUSTOMER_LANDSCAPE = """
SELECT customer_id, segment_label, recency, frequency, monetary, avg_order_value FROM dashboard_customers
"""

SEGMENT_DISTRIBUTION = """
SELECT segment_label, count(*) AS customers,
    100.0 * count(*) / (SELECT count(*) FROM dashboard_customers WHERE segment_label IS NOT NULL) AS pct,
    CAST(row_number() OVER (ORDER BY count(*) DESC, segment_label) AS INTEGER) AS position
FROM dashboard_customers WHERE segment_label IS NOT NULL GROUP BY segment_label
"""

SEGMENT_BOX_STATS = """
WITH q AS (
    SELECT segment_label, count(*) AS customers,
        quantile_cont(monetary, 0.25) AS q1, quantile_cont(monetary, 0.5) AS median, quantile_cont(monetary, 0.75) AS q3
    FROM dashboard_customers WHERE segment_label IS NOT NULL GROUP BY segment_label
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.segment_label, f.customers, f.q1, f.median, f.q3,
    min(d.monetary) FILTER (WHERE d.monetary >= f.lo) AS lower_whisker,
    max(d.monetary) FILTER (WHERE d.monetary <= f.hi) AS upper_whisker,
    count(*) FILTER (WHERE d.monetary < f.lo OR d.monetary > f.hi) AS outliers
FROM f JOIN dashboard_customers d ON d.segment_label = f.segment_label
GROUP BY f.segment_label, f.customers, f.q1, f.median, f.q3
"""

REVENUE_OUTLIERS = """
WITH q AS (
    SELECT segment_label, quantile_cont(monetary, 0.25) AS q1, quantile_cont(monetary, 0.75) AS q3
    FROM dashboard_customers WHERE segment_label IS NOT NULL GROUP BY segment_label
),
f AS (SELECT segment_label, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT d.customer_id, d.segment_label, d.monetary, f.lower_fence, f.upper_fence,
    CASE WHEN d.monetary > f.upper_fence THEN 'high' ELSE 'low' END AS side
FROM dashboard_customers d JOIN f ON d.segment_label = f.segment_label
WHERE d.monetary < f.lower_fence OR d.monetary > f.upper_fence
"""

AT_RISK_BY_COUNTRY = """
SELECT country, segment_label, count(*) AS customers,
    count(*) FILTER (WHERE churn_probability > 0.5) AS at_risk_customers,
    coalesce(sum(monetary) FILTER (WHERE churn_probability > 0.5), 0) AS revenue_at_risk,
    100.0 * count(*) FILTER (WHERE churn_probability > 0.5) / count(*) AS at_risk_pct
FROM dashboard_customers GROUP BY country, segment_label
"""

CAMPAIGN_TARGET_LIST = f"""
WITH book(tier, segment_label, actions) AS (VALUES {PLAYBOOK_VALUES})
SELECT d.customer_id, d.segment_label, b.tier, b.actions, d.monetary, d.churn_probability, d.country
FROM dashboard_customers d JOIN book b ON d.segment_label = b.segment_label
WHERE d.churn_probability > 0.5
"""

DASHBOARD_REFRESH = """
WITH cap AS (SELECT CAST(floor(max(monetary)) AS BIGINT) AS c FROM dashboard_customers),
sel AS (SELECT * FROM dashboard_customers WHERE monetary <= (SELECT c FROM cap))
SELECT (SELECT c FROM cap) AS monetary_cap, count(*) AS customers, coalesce(sum(monetary), 0) AS total_revenue,
    avg(avg_order_value) AS avg_order_value,
    CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE churn_probability > 0.5) / count(*) END AS churn_risk_pct,
    count(*) FILTER (WHERE churn_probability > 0.5) AS at_risk_customers,
    coalesce(sum(monetary) FILTER (WHERE churn_probability > 0.5), 0) AS revenue_at_risk
FROM sel
"""

# --- evaluation of scored hold-out rows -------------------------------------------

ROC_AUC = """
WITH pairs AS (
    SELECT p.model,
        sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0 END) AS wins,
        count(*) AS pairs
    FROM holdout_scores p JOIN holdout_scores n ON p.model = n.model AND p.label = 1 AND n.label = 0
    GROUP BY p.model
),
tot AS (SELECT model, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives FROM holdout_scores GROUP BY model)
SELECT tot.model, tot.rows, tot.positives, pairs.wins / pairs.pairs AS auc
FROM tot LEFT JOIN pairs USING (model)
"""

AVERAGE_PRECISION_CTE = """
thr AS (SELECT DISTINCT model, probability AS t FROM holdout_scores),
pts AS (
    SELECT thr.model, thr.t,
        count(*) FILTER (WHERE h.label = 1) AS tp, count(*) AS pp
    FROM thr JOIN holdout_scores h ON h.model = thr.model AND h.probability >= thr.t
    GROUP BY thr.model, thr.t
),
pos AS (SELECT model, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM holdout_scores GROUP BY model),
steps AS (
    SELECT pts.model, pts.t, pts.tp, pts.pp, pos.P, pos.N,
        pts.tp - coalesce(lag(pts.tp) OVER (PARTITION BY pts.model ORDER BY pts.t DESC), 0) AS new_tp
    FROM pts JOIN pos USING (model)
)"""

AVERAGE_PRECISION = f"""
WITH {AVERAGE_PRECISION_CTE}
SELECT model, CASE WHEN max(P) > 0 THEN sum(new_tp * (tp * 1.0 / pp)) / max(P) END AS average_precision
FROM steps GROUP BY model
"""

ROC_CURVE = f"""
WITH {AVERAGE_PRECISION_CTE}
SELECT model, t AS threshold,
    CASE WHEN N > 0 THEN (pp - tp) * 1.0 / N END AS fpr,
    CASE WHEN P > 0 THEN tp * 1.0 / P END AS tpr
FROM steps
UNION ALL SELECT DISTINCT model, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM holdout_scores
"""

PRECISION_RECALL_CURVE = f"""
WITH {AVERAGE_PRECISION_CTE}
SELECT model, t AS threshold, tp * 1.0 / pp AS precision, CASE WHEN P > 0 THEN tp * 1.0 / P END AS recall
FROM steps
"""

CONFUSION_MATRIX = """
WITH models AS (SELECT DISTINCT model FROM holdout_scores),
cells AS (SELECT model, a.actual, p.predicted FROM models, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.model, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
    CAST(count(h.customer_id) AS BIGINT) AS rows
FROM cells c LEFT JOIN holdout_scores h ON h.model = c.model AND h.label = c.actual AND h.prediction = c.predicted
GROUP BY 1, 2, 3
"""

CLASSIFICATION_REPORT_CTE = """
s AS (
    SELECT model, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
    FROM holdout_scores GROUP BY model
),
r AS (
    SELECT *,
        CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0 END AS p1,
        CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0 END AS r1,
        CASE WHEN tn + fn > 0 THEN tn * 1.0 / (tn + fn) ELSE 0 END AS p0,
        CASE WHEN tn + fp > 0 THEN tn * 1.0 / (tn + fp) ELSE 0 END AS r0,
        tp + fn AS sup1, tn + fp AS sup0
    FROM s
),
f AS (
    SELECT *,
        CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
        CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0
    FROM r
)"""

CLASSIFICATION_REPORT = f"""
WITH {CLASSIFICATION_REPORT_CTE}
SELECT model, 'Active' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, sup0 AS support FROM f
UNION ALL SELECT model, 'Churned', p1, r1, f1_1, sup1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, correct * 1.0 / n, n FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * sup0 + p1 * sup1) / n, (r0 * sup0 + r1 * sup1) / n,
    (f1_0 * sup0 + f1_1 * sup1) / n, n FROM f
"""

MODEL_LEADERBOARD = f"""
WITH {AVERAGE_PRECISION_CTE},
ap AS (SELECT model, CASE WHEN max(P) > 0 THEN sum(new_tp * (tp * 1.0 / pp)) / max(P) END AS average_precision FROM steps GROUP BY model),
pairs AS (
    SELECT p.model,
        sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0 END)
            / count(*) AS auc
    FROM holdout_scores p JOIN holdout_scores n ON p.model = n.model AND p.label = 1 AND n.label = 0
    GROUP BY p.model
),
{CLASSIFICATION_REPORT_CTE}
SELECT f.model, f.n AS rows, pairs.auc, ap.average_precision, f.correct * 1.0 / f.n AS accuracy, f.f1_1 AS churn_f1,
    CAST(row_number() OVER (ORDER BY pairs.auc DESC NULLS LAST, f.model) AS INTEGER) AS position
FROM f LEFT JOIN pairs USING (model) LEFT JOIN ap USING (model)
"""

TOP_FEATURES = """
WITH d AS (SELECT DISTINCT model, feature, importance FROM model_importances)
SELECT model, CAST(rank AS INTEGER) AS rank, feature, importance FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature) AS rank FROM d
) WHERE rank <= 15
"""


def _seeded_key(column: str, salt: str, seed: int = 42) -> str:
    """SQL for the seeded order key: the first 15 hex digits of
    md5('<salt>:<seed>:<id>') as a number."""
    return f"('0x' || substr(md5('{salt}:{seed}:' || CAST({column} AS VARCHAR)), 1, 15))::BIGINT"


def _scored_cte(prefix: str, lines: str, ref: str) -> str:
    """RFM scores of the customers in ``lines`` against the time in ``ref``."""
    return f"""
{prefix}_rfm AS (
    SELECT customer_id,
        CAST(floor((epoch_us((SELECT r FROM {ref})) - epoch_us(max(invoice_ts))) / 86400000000.0) AS BIGINT) AS recency,
        count(DISTINCT invoice_no) AS frequency,
        sum(revenue_exact) AS monetary_exact
    FROM {lines} GROUP BY customer_id
),
{prefix}_ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY recency, customer_id) AS rr,
        row_number() OVER (ORDER BY frequency DESC, customer_id) AS fr,
        row_number() OVER (ORDER BY monetary_exact DESC, customer_id) AS mr,
        count(*) OVER () AS n
    FROM {prefix}_rfm
),
{prefix}_scored AS (
    SELECT customer_id,
        CASE WHEN n <= 1 THEN 3 ELSE greatest(1, (5 * (rr - 1) + n - 2) // (n - 1))
            + greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) + greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS total
    FROM {prefix}_ranked
)"""


RFM_SEGMENT_MIGRATION = f"""
WITH {CLEAN_LINES_CTE},
ref AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS r FROM clean),
ref_before AS (SELECT (SELECT r FROM ref) - INTERVAL 182 DAY AS r),
lines_before AS (SELECT * FROM clean WHERE invoice_ts < (SELECT r FROM ref_before)),
{_scored_cte("a", "clean", "ref")},
{_scored_cte("b", "lines_before", "ref_before")}
SELECT CAST(b.total AS INTEGER) AS score_before, CAST(a.total AS INTEGER) AS score_after, count(*) AS customers
FROM a_scored a LEFT JOIN b_scored b USING (customer_id)
GROUP BY 1, 2
"""

CHURN_FEATURE_MATRIX = f"""
WITH {CHURN_FEATURES_CTE}
SELECT customer_id,
    [coalesce(CAST(total_orders AS DOUBLE), 0), coalesce(total_revenue, 0), coalesce(CAST(total_items AS DOUBLE), 0),
     coalesce(CAST(unique_products AS DOUBLE), 0), coalesce(avg_unit_price, 0), coalesce(avg_order_value, 0),
     coalesce(avg_basket_size, 0), coalesce(CAST(tenure_days AS DOUBLE), 0), coalesce(CAST(recency_days AS DOUBLE), 0),
     coalesce(orders_per_month, 0), coalesce(weekend_ratio, 0), coalesce(recent_revenue, 0), coalesce(prior_revenue, 0),
     coalesce(revenue_trend, 0), coalesce(CAST(recency_score AS DOUBLE), 0), coalesce(CAST(frequency_score AS DOUBLE), 0),
     coalesce(CAST(monetary_score AS DOUBLE), 0), coalesce(CAST(rfm_score AS DOUBLE), 0)] AS features,
    [coalesce(CAST(total_orders AS DOUBLE), 0), coalesce(total_revenue, 0), coalesce(CAST(total_items AS DOUBLE), 0),
     coalesce(CAST(unique_products AS DOUBLE), 0), coalesce(avg_unit_price, 0), coalesce(avg_order_value, 0),
     coalesce(avg_basket_size, 0), coalesce(CAST(tenure_days AS DOUBLE), 0), coalesce(orders_per_month, 0),
     coalesce(weekend_ratio, 0), coalesce(prior_revenue, 0), coalesce(CAST(frequency_score AS DOUBLE), 0),
     coalesce(CAST(monetary_score AS DOUBLE), 0)] AS leak_free,
    is_churned AS label
FROM churn
"""

# Test membership: per class, the customers first in the seeded hash order,
# up to the class's largest-remainder share of ceil(0.25 n).
SPLIT_CTE = f"""
{CHURN_FEATURES_CTE},
base AS (SELECT customer_id, is_churned FROM churn),
cnt AS (SELECT is_churned, count(*) AS nc FROM base GROUP BY is_churned),
tot AS (SELECT sum(nc) AS n, CAST(ceil(0.25 * sum(nc) - 1e-12) AS BIGINT) AS t FROM cnt),
ex AS (SELECT c.is_churned, t.t * c.nc / CAST(t.n AS DOUBLE) AS exact, floor(t.t * c.nc / CAST(t.n AS DOUBLE)) AS fl, t.t FROM cnt c, tot t),
rem AS (SELECT *, row_number() OVER (ORDER BY exact - fl DESC, is_churned) AS rr, t - sum(fl) OVER () AS left_over FROM ex),
quota AS (SELECT is_churned, CAST(fl + CASE WHEN rr <= left_over THEN 1 ELSE 0 END AS BIGINT) AS q FROM rem),
split_order AS (
    SELECT b.*, row_number() OVER (PARTITION BY b.is_churned ORDER BY {_seeded_key("b.customer_id", "split")}, b.customer_id) AS pos
    FROM base b
),
split AS (
    SELECT r.customer_id, r.is_churned, CASE WHEN r.pos <= q.q THEN 'test' ELSE 'train' END AS split
    FROM split_order r JOIN quota q USING (is_churned)
)"""

STRATIFIED_SPLIT = f"""
WITH {SPLIT_CTE}
SELECT customer_id, is_churned, split FROM split
"""

SPLIT_BALANCE = f"""
WITH {SPLIT_CTE}
SELECT split, count(*) AS rows, count(*) FILTER (WHERE is_churned = 1) AS churned,
    count(*) FILTER (WHERE is_churned = 1) * 100.0 / count(*) AS churned_pct
FROM split GROUP BY split
"""

CLASS_WEIGHTS = f"""
WITH {SPLIT_CTE},
train AS (SELECT * FROM split WHERE split = 'train'),
c AS (SELECT is_churned, count(*) AS rows FROM train GROUP BY is_churned),
m AS (SELECT count(*) AS m, count(*) FILTER (WHERE is_churned = 0) AS neg, count(*) FILTER (WHERE is_churned = 1) AS pos FROM train)
SELECT CAST(c.is_churned AS INTEGER) AS class, c.rows AS train_rows, m.m / (2.0 * c.rows) AS balanced_weight,
    CASE WHEN m.pos > 0 THEN m.neg / CAST(m.pos AS DOUBLE) END AS pos_weight
FROM c, m
"""

STRATIFIED_FOLDS = f"""
WITH {SPLIT_CTE}
SELECT customer_id, is_churned,
    CAST((row_number() OVER (PARTITION BY is_churned ORDER BY {_seeded_key("customer_id", "fold")}, customer_id) - 1) % 5 AS INTEGER) AS fold
FROM split WHERE split = 'train'
"""

# Stand-in clustering of the standardized points, then every pair.
SILHOUETTE_POINTS_CTE = f"""
{STANDIN_SEGMENTS_CTE},
st AS (
    SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
           avg(CAST(monetary_exact AS DOUBLE)) AS mm, stddev_pop(CAST(monetary_exact AS DOUBLE)) AS sm
    FROM labelled
),
pts AS (
    SELECT customer_id, segment,
        (recency - mr) / CASE WHEN sr = 0 THEN 1 ELSE sr END AS x,
        (frequency - mf) / CASE WHEN sf = 0 THEN 1 ELSE sf END AS y,
        (CAST(monetary_exact AS DOUBLE) - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS w
    FROM labelled, st
)"""


def _silhouette_select(targets: str) -> str:
    return f"""
sums AS (
    SELECT t.customer_id, t.segment AS own, o.segment AS cluster,
        sum(sqrt((t.x - o.x) ^ 2 + (t.y - o.y) ^ 2 + (t.w - o.w) ^ 2)) AS d, count(*) AS m
    FROM {targets} t, pts o GROUP BY 1, 2, 3
),
per AS (
    SELECT customer_id,
        max(d) FILTER (WHERE cluster = own) AS own_d, max(m) FILTER (WHERE cluster = own) AS own_m,
        min(d / m) FILTER (WHERE cluster <> own) AS b
    FROM sums GROUP BY customer_id
),
s AS (
    SELECT CASE WHEN own_m <= 1 OR b IS NULL THEN 0.0
                WHEN greatest(own_d / (own_m - 1), b) = 0 THEN 0.0
                ELSE (b - own_d / (own_m - 1)) / greatest(own_d / (own_m - 1), b) END AS s
    FROM per
)"""


SILHOUETTE_EXACT = f"""
WITH {SILHOUETTE_POINTS_CTE},
{_silhouette_select("pts")}
SELECT (SELECT count(*) FROM pts) AS customers,
    CASE WHEN (SELECT count(DISTINCT segment) FROM pts) >= 2 THEN (SELECT avg(s) FROM s) END AS silhouette
"""

SILHOUETTE_SAMPLED = f"""
WITH {SILHOUETTE_POINTS_CTE},
chosen AS (
    SELECT * FROM pts
    QUALIFY row_number() OVER (ORDER BY {_seeded_key("customer_id", "silhouette")}, customer_id) <= 2000
),
{_silhouette_select("chosen")}
SELECT (SELECT count(*) FROM chosen) AS sampled, (SELECT count(*) FROM pts) AS customers,
    CASE WHEN (SELECT count(DISTINCT segment) FROM pts) >= 2 THEN (SELECT avg(s) FROM s) END AS silhouette
"""


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL, for the jobs whose result SQL can state."""
    return {
        "clean_transactions": CLEAN_TRANSACTIONS,
        "ingest_legacy_export": INGEST_LEGACY_EXPORT,
        "raw_profile": RAW_PROFILE,
        "clean_profile": CLEAN_PROFILE,
        "cleaning_rejects": CLEANING_REJECTS,
        "load_audit": LOAD_AUDIT,
        "customer_returns": CUSTOMER_RETURNS,
        "reference_date": REFERENCE_DATE,
        "rfm_scores": RFM_SCORES,
        "rfm_ranks": RFM_RANKS,
        "rfm_describe": RFM_DESCRIBE,
        "standardize_rfm": STANDARDIZE_RFM,
        "churn_features": CHURN_FEATURES,
        "churn_rate": CHURN_RATE,
        "forward_churn_labels": FORWARD_CHURN_LABELS,
        "monthly_churn_rate": MONTHLY_CHURN_RATE,
        "segment_tiers": SEGMENT_TIERS,
        "segment_summary": SEGMENT_SUMMARY,
        "cluster_inertia": CLUSTER_INERTIA,
        "segment_churn_crosstab": SEGMENT_CHURN_CROSSTAB,
        "customer_mart": CUSTOMER_MART,
        "filter_customers": FILTER_CUSTOMERS,
        "at_risk_customers": AT_RISK_CUSTOMERS,
        "filter_domains": FILTER_DOMAINS,
        "customer_kpis": CUSTOMER_KPIS,
        "revenue_by_segment": REVENUE_BY_SEGMENT,
        "churn_histogram": CHURN_HISTOGRAM,
        "revenue_at_risk": REVENUE_AT_RISK,
        "segment_playbook": SEGMENT_PLAYBOOK,
        "top_at_risk": TOP_AT_RISK,
        "customer_landscape": CUSTOMER_LANDSCAPE,
        "segment_distribution": SEGMENT_DISTRIBUTION,
        "segment_box_stats": SEGMENT_BOX_STATS,
        "at_risk_by_country": AT_RISK_BY_COUNTRY,
        "campaign_target_list": CAMPAIGN_TARGET_LIST,
        "dashboard_refresh": DASHBOARD_REFRESH,
        "roc_auc": ROC_AUC,
        "average_precision": AVERAGE_PRECISION,
        "roc_curve": ROC_CURVE,
        "confusion_matrix": CONFUSION_MATRIX,
        "precision_recall_curve": PRECISION_RECALL_CURVE,
        "revenue_outliers": REVENUE_OUTLIERS,
        "classification_report": CLASSIFICATION_REPORT,
        "model_leaderboard": MODEL_LEADERBOARD,
        "top_features": TOP_FEATURES,
        "rfm_segment_migration": RFM_SEGMENT_MIGRATION,
        "churn_feature_matrix": CHURN_FEATURE_MATRIX,
        "stratified_split": STRATIFIED_SPLIT,
        "split_balance": SPLIT_BALANCE,
        "class_weights": CLASS_WEIGHTS,
        "stratified_folds": STRATIFIED_FOLDS,
        "silhouette_exact": SILHOUETTE_EXACT,
        "silhouette_sampled": SILHOUETTE_SAMPLED,
    }
