"""Reference SQL for the deterministic jobs, written for DuckDB.

Each constant states in plain SQL what the job of the same name returns for
the default run (run date 2024-06-30, 56-day population window, programme
start 2024-03-01) over tables registered as views under their own names:
``ride_requests``, ``enrollments``, ``segment_labels``, ``cluster_profiles``
and ``ride_feed``. The test suite runs them side by side with the Spark jobs.
They are a specification, not an execution path: nothing in the library runs
them.

Shared fragments are common table expressions; elapsed days are whole
24-hour periods (``epoch_us`` difference divided by a day of microseconds).
"""

from __future__ import annotations

_DAY_US = "86400000000"



def _snapshot(first: str = "2024-05-05", end: str = "2024-07-01", extra: str = "") -> str:
    """Population window ``[first, end)`` as CTE ``snap``."""
    return f"""snap AS (
  SELECT request_id, customer_request_id, created_date, status, ride, ingested_at
  FROM ride_requests
  WHERE created_date >= TIMESTAMP '{first} 00:00:00' AND created_date < TIMESTAMP '{end} 00:00:00' {extra})"""


# Population window of the default run date.
_SNAPSHOT = _snapshot()

def _features(src: str, name: str) -> str:
    """CTEs computing the feature table ``name`` from rows ``src``."""
    return f"""{name}_daily AS (
  SELECT customer_request_id, CAST(created_date AS DATE) AS d,
         sum(CASE WHEN status = 'DELIVERED' THEN 1 ELSE 0 END) AS delivered,
         sum(CASE WHEN status IN ('DELIVERED', 'CANCELLED') THEN 1 ELSE 0 END) AS req,
         min(created_date) AS f, max(created_date) AS l
  FROM {src} WHERE created_date IS NOT NULL GROUP BY 1, 2),
{name}_per AS (
  SELECT customer_request_id, min(f) AS first_order_date, max(l) AS last_order_date,
         CAST(sum(delivered) AS BIGINT) AS delivered_orders, CAST(sum(req) AS BIGINT) AS total_requests,
         CAST(count(*) AS BIGINT) AS request_days,
         coalesce(var_samp(delivered), 0.0) AS variance_delivered_daily
  FROM {name}_daily GROUP BY 1),
{name}_p AS (
  SELECT x.*,
         CAST((epoch_us(r.ref) - epoch_us(x.last_order_date)) // {_DAY_US} AS BIGINT) AS recency,
         CAST(greatest((epoch_us(x.last_order_date) - epoch_us(x.first_order_date)) // {_DAY_US} + 1, 1) AS BIGINT)
           AS period_days
  FROM {name}_per x, (SELECT max(l) AS ref FROM {name}_daily) r),
{name} AS (
  SELECT customer_request_id, first_order_date, last_order_date, delivered_orders, total_requests, request_days,
         recency, period_days, period_days / 7.0 AS period_weeks,
         delivered_orders / period_days AS avg_delivered_daily,
         total_requests / period_days AS avg_requests_daily,
         request_days / period_days AS request_freq_daily,
         delivered_orders / period_days AS delivered_freq_daily,
         variance_delivered_daily,
         CASE WHEN delivered_orders > 1 THEN period_days / (delivered_orders - 1) ELSE period_days END
           AS avg_time_between_delivered
  FROM {name}_p)"""


_FEATURE_NAMES = (
    "recency",
    "period_days",
    "delivered_orders",
    "avg_delivered_daily",
    "variance_delivered_daily",
    "avg_time_between_delivered",
    "avg_requests_daily",
)


def _zscores(src: str) -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _FEATURE_NAMES)
    zs = ", ".join(f"CASE WHEN s_{c} > 0 THEN abs({c} - m_{c}) / s_{c} END AS z_{c}" for c in _FEATURE_NAMES)
    return f"""zst AS (SELECT {stats} FROM {src}),
zs AS (SELECT f.*, {zs} FROM {src} f, zst),
flagged AS (
  SELECT zs.*,
         greatest({", ".join(f"z_{c}" for c in _FEATURE_NAMES)}) AS max_abs_z,
         coalesce(greatest({", ".join(f"z_{c}" for c in _FEATURE_NAMES)}) > 3, false) AS is_outlier
  FROM zs)"""


_DAILY_RIDE = "coalesce(ride, 0)"
_DAILY_REQUEST = "CASE WHEN ride IS NULL THEN 0 ELSE ride + CASE WHEN status = 'CANCELLED' THEN 1 ELSE 0 END END"

DATE_RANGE_SCAN_SQL = """
SELECT request_id, customer_request_id, created_date, status, ride FROM ride_requests
WHERE created_date >= TIMESTAMP '2024-02-10 00:00:00' AND created_date < TIMESTAMP '2024-03-10 00:00:00'
"""

ROSTER_LOAD_SQL = "SELECT DISTINCT customer_id, joining_date FROM enrollments"

TARGET_RIDES_SCAN_SQL = """
SELECT request_id, customer_request_id, created_date, status, ride FROM ride_requests
WHERE created_date >= TIMESTAMP '2024-03-01 00:00:00' AND created_date < TIMESTAMP '2024-07-01 00:00:00'
  AND customer_request_id IN (SELECT customer_id FROM enrollments)
"""

POPULATION_SNAPSHOT_SQL = f"WITH {_SNAPSHOT} SELECT request_id, customer_request_id, created_date, status, ride FROM snap"

POPULATION_FEATURES_SQL = f"WITH {_SNAPSHOT}, {_features('snap', 'feat')} SELECT * FROM feat"

CUSTOMER_DAILY_ACTIVITY_SQL = f"""
WITH {_SNAPSHOT}
SELECT customer_request_id, CAST(created_date AS DATE) AS created_date, count(*) AS row_count,
       CAST(sum(CASE WHEN status = 'DELIVERED' THEN 1 ELSE 0 END) AS BIGINT) AS delivered,
       CAST(sum(CASE WHEN status IN ('DELIVERED', 'CANCELLED') THEN 1 ELSE 0 END) AS BIGINT) AS status_requests,
       CAST(sum({_DAILY_RIDE}) AS BIGINT) AS rides,
       CAST(sum({_DAILY_REQUEST}) AS BIGINT) AS requests
FROM snap GROUP BY 1, 2
"""

POPULATION_OUTLIERS_SQL = f"""
WITH {_SNAPSHOT}, {_features('snap', 'feat')}, {_zscores('feat')}
SELECT customer_request_id, max_abs_z, is_outlier FROM flagged
"""

OUTLIER_COUNTS_SQL = f"""
WITH {_SNAPSHOT}, {_features('snap', 'feat')}, {_zscores('feat')},
counts AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, count(*) FILTER (WHERE z_{c} > 3) AS flagged FROM flagged" for c in _FEATURE_NAMES)}
  UNION ALL SELECT 'all', count(*) FILTER (WHERE is_outlier) FROM flagged)
SELECT feature, CAST(flagged AS BIGINT) AS flagged, CAST((SELECT count(*) FROM feat) - flagged AS BIGINT) AS kept
FROM counts
"""

_SURVIVORS = """kept AS (SELECT f.* FROM feat f JOIN flagged g USING (customer_request_id) WHERE NOT g.is_outlier)"""

STANDARDIZED_FEATURES_SQL = f"""
WITH {_SNAPSHOT}, {_features('snap', 'feat')}, {_zscores('feat')}, {_SURVIVORS},
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _FEATURE_NAMES)} FROM kept)
SELECT customer_request_id,
       {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS z_{c}" for c in _FEATURE_NAMES)}
FROM kept, st
"""


def _target_rows(end: str = "2024-07-01") -> str:
    """Roster pairs with a date, target-window rides and their per-pair copies."""
    return f"""pairs AS (
  SELECT DISTINCT customer_id, joining_date FROM enrollments WHERE joining_date IS NOT NULL),
twin AS (
  SELECT request_id, customer_request_id, created_date, status, ride FROM ride_requests
  WHERE created_date >= TIMESTAMP '2024-03-01 00:00:00' AND created_date < TIMESTAMP '{end} 00:00:00'),
copies AS (
  SELECT t.*, p.joining_date FROM twin t JOIN pairs p ON t.customer_request_id = p.customer_id)"""


def _scaled(c: str, lo: str, hi: str) -> str:
    return f"({c} - {lo}) / CASE WHEN {hi} - {lo} = 0 THEN 1.0 ELSE {hi} - {lo} END"


_BOUNDS = f"""bnd AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _FEATURE_NAMES)} FROM cluster_profiles),
scaled_p AS (
  SELECT cluster, {", ".join(f"{_scaled(c, 'lo_' + c, 'hi_' + c)} AS s_{c}" for c in _FEATURE_NAMES)}
  FROM cluster_profiles, bnd)"""


def _nearest(features: str, name: str) -> str:
    """CTEs: ``{name}_st`` scaled features and ``{name}_rank`` ranked profile distances."""
    return f"""{name}_st AS (
  SELECT f.*, {", ".join(f"{_scaled(c, 'lo_' + c, 'hi_' + c)} AS s_{c}" for c in _FEATURE_NAMES)}
  FROM {features} f, bnd),
{name}_dist AS (
  SELECT t.customer_request_id, p.cluster,
         sqrt({" + ".join(f"(t.s_{c} - p.s_{c}) * (t.s_{c} - p.s_{c})" for c in _FEATURE_NAMES)}) AS distance
  FROM {name}_st t, scaled_p p),
{name}_rank AS (
  SELECT *, row_number() OVER (PARTITION BY customer_request_id ORDER BY distance, cluster) AS rank_no
  FROM {name}_dist)"""


def _assigned(end: str = "2024-07-01") -> str:
    return f"""{_target_rows(end)},
pre AS (SELECT * FROM copies WHERE created_date < joining_date),
{_features('pre', 'tf')},
{_BOUNDS},
{_nearest('tf', 'tf')},
assigned AS (
  SELECT tf.customer_request_id, first_order_date, last_order_date, delivered_orders, total_requests, request_days,
         recency, period_days, period_weeks, avg_delivered_daily, avg_requests_daily, variance_delivered_daily,
         avg_time_between_delivered, CAST(r.cluster AS INTEGER) AS assigned_cluster
  FROM tf JOIN tf_rank r ON r.customer_request_id = tf.customer_request_id AND r.rank_no = 1)"""


def _target_daily(end: str = "2024-07-01") -> str:
    return f"""{_assigned(end)},
post AS (SELECT * FROM copies WHERE created_date > joining_date),
tday AS (
  SELECT CAST(p.created_date AS DATE) AS created_date, p.customer_request_id,
         CAST(coalesce(a.assigned_cluster, 0) AS INTEGER) AS assigned_cluster,
         CAST(sum(coalesce(p.ride, 0)) AS BIGINT) AS rides,
         CAST(sum(CASE WHEN p.ride IS NULL THEN 0 ELSE p.ride + CASE WHEN p.status = 'CANCELLED' THEN 1 ELSE 0 END END)
              AS BIGINT) AS requests,
         CAST(max(p.joining_date) AS DATE) AS joining_date
  FROM post p LEFT JOIN assigned a USING (customer_request_id)
  GROUP BY 1, 2, 3)"""


def _baseline(src: str = "snap", name: str = "base") -> str:
    return f"""{name}_rows AS (
  SELECT CAST(s.created_date AS DATE) AS created_date, s.customer_request_id,
         CAST(coalesce(l.cluster, 0) AS INTEGER) AS cluster, s.ride, s.status
  FROM {src} s LEFT JOIN segment_labels l USING (customer_request_id)),
{name} AS (
  SELECT created_date, cluster,
         CAST(sum({_DAILY_RIDE}) AS BIGINT) AS total_rides,
         CAST(sum({_DAILY_REQUEST}) AS BIGINT) AS total_requests,
         CAST(count(DISTINCT customer_request_id) AS BIGINT) AS unique_customers,
         sum({_DAILY_RIDE}) / count(DISTINCT customer_request_id) AS avg_rides_per_customer,
         sum({_DAILY_REQUEST}) / count(DISTINCT customer_request_id) AS avg_requests_per_customer
  FROM {name}_rows GROUP BY 1, 2)"""


def _split(actual: str, base: str) -> str:
    return (
        f"CASE WHEN created_date < joining_date THEN 0 "
        f"WHEN {base} IS NOT NULL THEN greatest({actual} - {base}, 0) END"
    )


def _lift(first: str = "2024-05-05", end: str = "2024-07-01") -> str:
    """Everything up to CTE ``lift``, the lookup view of one run."""
    return f"""{_snapshot(first, end)}, {_target_daily(end)}, {_baseline()},
kept_days AS (SELECT * FROM tday WHERE created_date IN (SELECT created_date FROM base)),
joined AS (
  SELECT k.*, CAST(round_even(b.avg_rides_per_customer, 0) AS BIGINT) AS avg_rides_per_customer,
         CAST(round_even(b.avg_requests_per_customer, 0) AS BIGINT) AS avg_requests_per_customer
  FROM kept_days k LEFT JOIN base b ON b.created_date = k.created_date AND b.cluster = k.assigned_cluster),
lift AS (
  SELECT created_date, customer_request_id, assigned_cluster, rides, requests, joining_date,
         avg_rides_per_customer, avg_requests_per_customer,
         {_split('rides', 'avg_rides_per_customer')} AS incremental_rides,
         rides - ({_split('rides', 'avg_rides_per_customer')}) AS organic_rides,
         {_split('requests', 'avg_requests_per_customer')} AS incremental_requests,
         requests - ({_split('requests', 'avg_requests_per_customer')}) AS organic_requests
  FROM joined)"""


_PRE_FEATURES = f"""{_target_rows()},
pre AS (SELECT * FROM copies WHERE created_date < joining_date),
{_features('pre', 'tf')},
{_BOUNDS},
{_nearest('tf', 'tf')}"""

MINMAX_TARGET_FEATURES_SQL = f"""
WITH {_PRE_FEATURES}
SELECT customer_request_id, {", ".join(f"s_{c}" for c in _FEATURE_NAMES)} FROM tf_st
"""

TARGET_CLUSTER_DISTANCES_SQL = f"""
WITH {_PRE_FEATURES}
SELECT customer_request_id, CAST(cluster AS INTEGER) AS cluster, distance, CAST(rank_no AS INTEGER) AS rank_no
FROM tf_rank
"""

ASSIGN_TARGETS_SQL = f"WITH {_assigned()} SELECT * FROM assigned"

TARGET_DAILY_ACTIVITY_SQL = f"WITH {_target_daily()} SELECT * FROM tday"

CLUSTER_DAILY_BASELINE_SQL = f"WITH {_SNAPSHOT}, {_baseline()} SELECT * FROM base"

ATTRIBUTE_LIFT_SQL = f"WITH {_lift()} SELECT * FROM lift"

# The streaming and incremental versions end with the same table as the batch jobs.
CLUSTER_DAILY_BASELINE_STREAM_SQL = CLUSTER_DAILY_BASELINE_SQL
INCREMENTAL_BASELINE_REFRESH_SQL = CLUSTER_DAILY_BASELINE_SQL
TARGET_DAILY_ACTIVITY_STREAM_SQL = TARGET_DAILY_ACTIVITY_SQL

CLUSTER_DAILY_BASELINE_NON_TARGETS_SQL = f"""
WITH {_SNAPSHOT},
others AS (SELECT * FROM snap WHERE customer_request_id NOT IN (SELECT customer_id FROM enrollments)),
{_baseline('others')}
SELECT * FROM base
"""

BASELINE_RESTATEMENT_SQL = f"""
WITH {_snapshot("2024-04-25", "2024-06-21")},
old_rows AS (SELECT * FROM snap WHERE ingested_at < TIMESTAMP '2024-06-21 02:00:00'),
{_baseline('old_rows', 'old_b')}, {_baseline('snap', 'new_b')}
SELECT coalesce(o.created_date, n.created_date) AS created_date, CAST(coalesce(o.cluster, n.cluster) AS INTEGER) AS cluster,
       o.total_rides AS old_total_rides, n.total_rides AS new_total_rides,
       o.total_requests AS old_total_requests, n.total_requests AS new_total_requests,
       o.unique_customers AS old_unique_customers, n.unique_customers AS new_unique_customers
FROM old_b o FULL OUTER JOIN new_b n ON o.created_date = n.created_date AND o.cluster = n.cluster
WHERE o.total_rides IS DISTINCT FROM n.total_rides OR o.total_requests IS DISTINCT FROM n.total_requests
   OR o.unique_customers IS DISTINCT FROM n.unique_customers
"""

LIFT_VIEW_UPSERT_SQL = f"""
WITH first_run AS (WITH {_lift("2024-04-28", "2024-06-24")} SELECT * FROM lift),
second_run AS ({ATTRIBUTE_LIFT_SQL})
SELECT * FROM first_run WHERE created_date NOT IN (SELECT created_date FROM second_run)
UNION ALL
SELECT * FROM second_run
"""

# -- lift roll-ups ---------------------------------------------------------------
_S = "CAST(coalesce(sum({c}), 0) AS BIGINT)"


def _sum0(c: str) -> str:
    return _S.format(c=c)


LIFT_BY_CLUSTER_DAILY_SQL = f"""
WITH {_lift()}
SELECT created_date, assigned_cluster, count(*) AS target_days, {_sum0('rides')} AS rides, {_sum0('requests')} AS requests,
       count(*) FILTER (WHERE incremental_rides IS NULL) AS no_baseline,
       {_sum0('incremental_rides')} AS incremental_rides, {_sum0('organic_rides')} AS organic_rides,
       {_sum0('incremental_requests')} AS incremental_requests, {_sum0('organic_requests')} AS organic_requests
FROM lift GROUP BY 1, 2
"""

_TOTALS = f"""totals AS (
  SELECT customer_request_id, CAST(max(assigned_cluster) AS INTEGER) AS assigned_cluster, count(*) AS days,
         count(*) FILTER (WHERE incremental_rides IS NULL) AS no_baseline,
         min(created_date) AS first_day, max(created_date) AS last_day,
         {_sum0('rides')} AS rides, {_sum0('requests')} AS requests,
         {_sum0('incremental_rides')} AS incremental_rides, {_sum0('organic_rides')} AS organic_rides,
         {_sum0('incremental_requests')} AS incremental_requests, {_sum0('organic_requests')} AS organic_requests
  FROM lift GROUP BY 1)"""

TARGET_LIFT_TOTALS_SQL = f"WITH {_lift()}, {_TOTALS} SELECT * FROM totals"

TOP_INCREMENTAL_TARGETS_SQL = f"""
WITH {_lift()}, {_TOTALS}
SELECT CAST(row_number() OVER (ORDER BY incremental_rides DESC, customer_request_id) AS INTEGER) AS rank_no,
       customer_request_id, assigned_cluster, incremental_rides, rides, days
FROM totals ORDER BY incremental_rides DESC, customer_request_id LIMIT 100
"""

LIFT_OVERALL_SQL = f"""
WITH {_lift()},
o AS (
  SELECT count(DISTINCT customer_request_id) AS targets, count(*) AS target_days,
         {_sum0('rides')} AS rides, {_sum0('requests')} AS requests,
         {_sum0('incremental_rides')} AS incremental_rides, {_sum0('organic_rides')} AS organic_rides,
         {_sum0('incremental_requests')} AS incremental_requests, {_sum0('organic_requests')} AS organic_requests
  FROM lift)
SELECT *, CASE WHEN incremental_rides + organic_rides <> 0
               THEN incremental_rides / (incremental_rides + organic_rides) END AS incremental_share
FROM o
"""

_COHORT = f"""count(DISTINCT customer_request_id) AS targets, count(*) AS target_days, {_sum0('rides')} AS rides,
       {_sum0('incremental_rides')} AS incremental_rides, {_sum0('organic_rides')} AS organic_rides"""

LIFT_BY_JOINING_WEEK_SQL = f"""
WITH {_lift()}
SELECT CAST(date_trunc('week', joining_date) AS DATE) AS cohort_week, {_COHORT}
FROM lift GROUP BY 1
"""

LIFT_WEEKLY_BY_CLUSTER_SQL = f"""
WITH {_lift()},
w AS (SELECT CAST(date_trunc('week', created_date) AS DATE) AS week_start, assigned_cluster, {_COHORT} FROM lift GROUP BY 1, 2)
SELECT *, CASE WHEN incremental_rides + organic_rides <> 0
               THEN incremental_rides / (incremental_rides + organic_rides) END AS incremental_share
FROM w
"""

LIFT_BY_LIST_SQL = f"""
WITH {_lift()},
lists AS (
  SELECT DISTINCT customer_id, CAST(joining_date AS DATE) AS jd, list_name FROM enrollments
  WHERE joining_date IS NOT NULL AND list_name IS NOT NULL)
SELECT l.list_name, {_COHORT.replace("customer_request_id", "x.customer_request_id")}
FROM lift x JOIN lists l ON l.customer_id = x.customer_request_id AND l.jd = x.joining_date
GROUP BY 1
"""

BASELINE_COVERAGE_SQL = f"""
WITH {_SNAPSHOT}, {_target_daily()}, {_baseline()},
flags AS (
  SELECT t.created_date,
         t.created_date IN (SELECT created_date FROM base) AS has_day,
         EXISTS (SELECT 1 FROM base b WHERE b.created_date = t.created_date AND b.cluster = t.assigned_cluster) AS has_pair
  FROM tday t)
SELECT created_date, count(*) AS target_days,
       count(*) FILTER (WHERE NOT has_day) AS dropped,
       count(*) FILTER (WHERE has_day AND NOT has_pair) AS missing_cluster,
       count(*) FILTER (WHERE has_pair) AS matched
FROM flags GROUP BY 1
"""

BASELINE_GAP_DAYS_SQL = f"""
WITH {_SNAPSHOT}, {_baseline()},
grid AS (
  SELECT CAST(d AS DATE) AS created_date, CAST(c AS INTEGER) AS cluster
  FROM generate_series(DATE '2024-05-05', DATE '2024-06-30', INTERVAL 1 DAY) t(d), range(0, 5) r(c))
SELECT g.created_date, g.cluster, g.created_date IN (SELECT created_date FROM base) AS day_has_any
FROM grid g LEFT JOIN base b ON b.created_date = g.created_date AND b.cluster = g.cluster
WHERE b.cluster IS NULL
"""

# -- roster and target checks ---------------------------------------------------
ROSTER_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT joining_date) AS joining_dates, min(joining_date) AS first_joining,
       max(joining_date) AS last_joining, count(DISTINCT list_name) AS list_names, count(*) AS roster_rows
FROM enrollments GROUP BY 1 HAVING count(DISTINCT joining_date) >= 2
"""

TARGET_RIDE_PERIODS_SQL = f"""
WITH {_target_rows()},
c AS (SELECT DISTINCT customer_id FROM pairs)
SELECT c.customer_id AS customer_request_id,
       CAST(count(x.created_date) FILTER (WHERE x.created_date < x.joining_date) AS BIGINT) AS pre_rows,
       CAST(count(x.created_date) FILTER (WHERE x.created_date = x.joining_date) AS BIGINT) AS at_rows,
       CAST(count(x.created_date) FILTER (WHERE x.created_date > x.joining_date) AS BIGINT) AS post_rows
FROM c LEFT JOIN copies x ON x.customer_request_id = c.customer_id
GROUP BY 1
"""

PRE_POST_DAILY_RATES_SQL = f"""
WITH {_target_rows()},
s AS (
  SELECT p.customer_id, p.joining_date,
         CAST(coalesce(sum(coalesce(x.ride, 0)) FILTER (WHERE x.created_date < p.joining_date), 0) AS BIGINT) AS pre_rides,
         CAST(coalesce(sum(coalesce(x.ride, 0)) FILTER (WHERE x.created_date > p.joining_date), 0) AS BIGINT) AS post_rides,
         greatest((epoch_us(p.joining_date) - epoch_us(TIMESTAMP '2024-03-01 00:00:00')) / {_DAY_US}.0, 0.0) AS pre_days,
         greatest((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(p.joining_date)) / {_DAY_US}.0, 0.0) AS post_days
  FROM pairs p LEFT JOIN copies x ON x.customer_request_id = p.customer_id AND x.joining_date = p.joining_date
  GROUP BY 1, 2),
r AS (
  SELECT *, CASE WHEN pre_days > 0 THEN pre_rides / pre_days END AS pre_rate,
         CASE WHEN post_days > 0 THEN post_rides / post_days END AS post_rate
  FROM s)
SELECT *, post_rate - pre_rate AS rate_change FROM r
"""

UNASSIGNED_TARGETS_SQL = f"""
WITH {_target_daily()},
roster AS (SELECT customer_id, count(joining_date) AS n_dates FROM enrollments GROUP BY 1),
days AS (SELECT customer_request_id, count(*) AS n FROM tday GROUP BY 1)
SELECT r.customer_id AS customer_request_id,
       CASE WHEN r.n_dates = 0 THEN 'no_joining_date'
            WHEN r.customer_id NOT IN (SELECT customer_request_id FROM twin) THEN 'no_rides'
            ELSE 'no_pre_join_rides' END AS reason,
       CAST(coalesce(d.n, 0) AS BIGINT) AS post_join_days
FROM roster r LEFT JOIN days d ON d.customer_request_id = r.customer_id
WHERE r.customer_id NOT IN (SELECT customer_request_id FROM assigned)
"""

TARGET_CLUSTER_MIGRATION_SQL = f"""
WITH {_target_rows()},
pre AS (SELECT * FROM copies WHERE created_date < joining_date),
post AS (SELECT * FROM copies WHERE created_date > joining_date),
{_features('pre', 'prf')}, {_features('post', 'pof')}, {_BOUNDS},
{_nearest('prf', 'prf')}, {_nearest('pof', 'pof')},
a AS (SELECT customer_request_id, cluster FROM prf_rank WHERE rank_no = 1),
b AS (SELECT customer_request_id, cluster FROM pof_rank WHERE rank_no = 1)
SELECT coalesce(a.customer_request_id, b.customer_request_id) AS customer_request_id,
       CAST(a.cluster AS INTEGER) AS pre_cluster, CAST(b.cluster AS INTEGER) AS post_cluster,
       CASE WHEN a.cluster IS NOT NULL AND b.cluster IS NOT NULL THEN a.cluster <> b.cluster END AS moved
FROM a FULL OUTER JOIN b ON a.customer_request_id = b.customer_request_id
"""

# -- segment diagnostics ------------------------------------------------------------
_PROFILE_NAMES = (
    "delivered_orders",
    "total_requests",
    "request_days",
    "recency",
    "period_days",
    "period_weeks",
    "avg_delivered_daily",
    "avg_requests_daily",
    "request_freq_daily",
    "delivered_freq_daily",
    "variance_delivered_daily",
    "avg_time_between_delivered",
)

SEGMENT_SUMMARY_FROM_LABELS_SQL = f"""
WITH {_SNAPSHOT}, {_features('snap', 'feat')}, {_zscores('feat')}, {_SURVIVORS}
SELECT CAST(l.cluster AS INTEGER) AS cluster, count(*) AS customers,
       {", ".join(f"avg(k.{c}) AS {c}" for c in _PROFILE_NAMES)}
FROM kept k JOIN segment_labels l USING (customer_request_id)
GROUP BY 1
"""

SEGMENT_FIT_QUALITY_SQL = f"""
WITH {_SNAPSHOT}, {_features('snap', 'feat')}, {_zscores('feat')}, {_SURVIVORS},
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _FEATURE_NAMES)} FROM kept),
z AS (
  SELECT customer_request_id,
         {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS z_{c}" for c in _FEATURE_NAMES)}
  FROM kept, st),
zl AS (SELECT z.*, l.cluster FROM z JOIN segment_labels l USING (customer_request_id)),
cen AS (SELECT cluster, {", ".join(f"avg(z_{c}) AS c_{c}" for c in _FEATURE_NAMES)} FROM zl GROUP BY 1),
sq AS (
  SELECT zl.cluster, {" + ".join(f"(z_{c} - c_{c}) * (z_{c} - c_{c})" for c in _FEATURE_NAMES)} AS d2
  FROM zl JOIN cen USING (cluster))
SELECT CAST(cluster AS INTEGER) AS cluster, count(*) AS customers, sum(d2) AS within_ss, avg(sqrt(d2)) AS mean_distance
FROM sq GROUP BY 1
"""

# -- data quality -----------------------------------------------------------------
DAILY_RIDE_VOLUME_SQL = """
SELECT CAST(created_date AS DATE) AS created_date, count(*) AS row_count,
       count(DISTINCT request_id) AS distinct_requests, count(DISTINCT customer_request_id) AS customers,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered, CAST(sum(coalesce(ride, 0)) AS BIGINT) AS rides,
       count(*) - count(DISTINCT request_id) AS repeated_rows
FROM ride_requests WHERE created_date IS NOT NULL GROUP BY 1
"""

STATUS_VOCABULARY_SQL = """
SELECT status, count(*) AS row_count,
       CASE WHEN status = 'DELIVERED' THEN 'delivered' WHEN status = 'CANCELLED' THEN 'request' ELSE 'other' END
         AS counted_as
FROM ride_requests GROUP BY 1
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(created_date AS DATE) AS created_date, count(*) AS row_count,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created_date) > 48 * 3600000000) AS late_rows,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) > CAST(created_date AS DATE)) AS next_day_or_later,
       max((epoch_us(ingested_at) - epoch_us(created_date)) / 3600000000.0) AS max_lag_hours
FROM ride_requests WHERE created_date IS NOT NULL GROUP BY 1
"""

RIDE_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE created_date IS NULL) AS null_created_date,
    count(*) FILTER (WHERE status IS NULL) AS null_status,
    count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN
      ('DELIVERED', 'CANCELLED', 'PENDING', 'EXPIRED', 'ACCEPTED', 'NO_DRIVER')) AS unknown_status,
    count(*) FILTER (WHERE ride IS NULL) AS null_ride,
    count(*) FILTER (WHERE ride IS NOT NULL AND ride NOT IN (0, 1)) AS ride_out_of_range,
    count(*) FILTER (WHERE (ride > 0 AND status <> 'DELIVERED') OR (status = 'DELIVERED' AND ride = 0))
      AS ride_status_mismatch,
    count(*) - count(DISTINCT request_id) AS repeated_row,
    count(*) FILTER (WHERE ingested_at < created_date) AS ingested_before_created
  FROM ride_requests)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, total_rows FROM c
UNPIVOT (failing_rows FOR check_name IN (null_created_date, null_status, unknown_status, null_ride,
  ride_out_of_range, ride_status_mismatch, repeated_row, ingested_before_created))
"""

# -- ride feed ---------------------------------------------------------------------
# DuckDB's json_type tells integers (UBIGINT/BIGINT) from text and other numbers.
_FEED = r"""f AS (
  SELECT feed_offset, received_at, payload,
         CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS js
  FROM ride_feed),
t AS (
  SELECT f.*, json_type(js) AS root,
         json_type(js, '$.request_id') AS rid_t, json_extract_string(js, '$.request_id') AS rid_s,
         json_type(js, '$.customer_request_id') AS cid_t, json_extract_string(js, '$.customer_request_id') AS cid_s,
         json_type(js, '$.created_date') AS cd_t, json_extract_string(js, '$.created_date') AS cd_s,
         json_type(js, '$.ride') AS ride_t, json_extract_string(js, '$.ride') AS ride_s,
         json_type(js, '$.fare_amount') AS fare_t, json_extract_string(js, '$.fare_amount') AS fare_s,
         json_extract_string(js, '$.status') AS status,
         json_extract_string(js, '$.service_type') AS service_type,
         json_extract_string(js, '$.client.app') AS app
  FROM f),
v AS (
  SELECT t.*,
         CASE WHEN rid_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(rid_s AS BIGINT) END AS request_id,
         CASE WHEN cid_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(cid_s AS BIGINT)
              WHEN cid_t = 'VARCHAR' AND regexp_full_match(trim(cid_s), '[0-9]+') THEN TRY_CAST(trim(cid_s) AS BIGINT)
         END AS customer_request_id,
         CASE WHEN cd_t = 'VARCHAR'
               AND regexp_full_match(cd_s, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
              THEN TRY_CAST(replace(cd_s, 'T', ' ') AS TIMESTAMP) END AS created_date,
         CASE WHEN ride_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(ride_s AS BIGINT)
              WHEN ride_t = 'VARCHAR' AND regexp_full_match(ride_s, '[0-9]+') THEN TRY_CAST(ride_s AS BIGINT)
         END AS ride,
         CASE WHEN fare_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(fare_s AS DOUBLE) END AS fare_amount
  FROM t),
parsed AS (
  SELECT v.*,
         CASE WHEN js IS NULL THEN 'not_json'
              WHEN root <> 'OBJECT' THEN 'not_object'
              WHEN request_id IS NULL THEN 'bad_request_id'
              WHEN customer_request_id IS NULL THEN 'bad_customer_id' END AS reason
  FROM v),
valid AS (
  SELECT feed_offset, received_at, request_id, customer_request_id, created_date, status, ride, service_type,
         fare_amount, app, payload
  FROM parsed WHERE reason IS NULL),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, feed_offset DESC) AS pos,
         count(*) OVER (PARTITION BY request_id) AS messages
  FROM valid)"""

_RIDE_COLUMNS = "feed_offset, received_at, request_id, customer_request_id, created_date, status, ride, service_type, fare_amount, app"

RIDE_FEED_PARSE_SQL = f"WITH {_FEED} SELECT {_RIDE_COLUMNS} FROM valid"

RIDE_FEED_QUARANTINE_SQL = f"WITH {_FEED} SELECT feed_offset, received_at, payload, reason FROM parsed WHERE reason IS NOT NULL"

RIDE_FEED_CURRENT_STATE_SQL = f"""
WITH {_FEED}
SELECT request_id, feed_offset, received_at, customer_request_id, created_date, status, ride, service_type,
       fare_amount, app, messages
FROM latest WHERE pos = 1
"""

RIDE_FEED_LATE_MESSAGES_SQL = f"""
WITH {_FEED}
SELECT CAST(created_date AS DATE) AS created_date, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_date) > 24 * 3600000000) AS late_messages,
       max((epoch_us(received_at) - epoch_us(created_date)) / 3600000000.0) AS max_lag_hours
FROM valid WHERE created_date IS NOT NULL GROUP BY 1
"""

RIDE_FEED_STREAM_INGEST_SQL = f"""
WITH {_FEED},
firsts AS (SELECT *, row_number() OVER (PARTITION BY request_id, payload ORDER BY feed_offset) AS pos FROM valid)
SELECT {_RIDE_COLUMNS} FROM firsts WHERE pos = 1
"""

RIDE_FEED_STREAM_DAILY_COUNTS_SQL = f"""
WITH {_FEED}
SELECT CAST(created_date AS DATE) AS created_date, count(*) AS requests,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
       CAST(sum(coalesce(ride, 0)) AS BIGINT) AS rides,
       count(DISTINCT customer_request_id) AS customers
FROM latest WHERE pos = 1 AND created_date IS NOT NULL GROUP BY 1
"""

RIDE_HISTORY_APPEND_SQL = f"""
SELECT 'extract' AS source, request_id, customer_request_id, created_date, status, ride, service_type, fare_amount,
       ingested_at, NULL AS feed_offset, NULL AS received_at, NULL AS app, NULL AS messages
FROM ride_requests
UNION ALL
SELECT 'feed', request_id, customer_request_id, created_date, status, ride, service_type, fare_amount,
       NULL, feed_offset, received_at, app, messages
FROM ({RIDE_FEED_CURRENT_STATE_SQL})
"""

_JOINED = """joined AS (
  SELECT customer_id AS customer_request_id, CAST(min(joining_date) AS DATE) AS j
  FROM enrollments WHERE joining_date IS NOT NULL GROUP BY 1)"""

# Every control is paired with every joining day: plain, and only fit for small tables.
LIFT_MATCHED_CONTROLS_SQL = f"""
WITH {_JOINED},
rode AS (SELECT customer_request_id, CAST(created_date AS DATE) AS d, coalesce(ride, 0) AS ride FROM ride_requests),
people AS (SELECT DISTINCT customer_request_id FROM rode),
asked AS (
  SELECT customer_request_id, j, TRUE AS target FROM people JOIN joined USING (customer_request_id)
  WHERE j <= DATE '2024-06-02'
  UNION ALL
  SELECT customer_request_id, j, FALSE FROM people, (SELECT DISTINCT j FROM joined WHERE j <= DATE '2024-06-02')
  WHERE customer_request_id NOT IN (SELECT customer_id FROM enrollments)),
sums AS (
  SELECT a.customer_request_id, a.j, a.target,
         CAST(coalesce(sum(ride) FILTER (WHERE d BETWEEN j - 56 AND j - 1), 0) AS BIGINT) AS prior_rides,
         coalesce(sum(ride) FILTER (WHERE d BETWEEN j + 1 AND j + 28), 0) AS later
  FROM asked a JOIN rode USING (customer_request_id) GROUP BY 1, 2, 3)
SELECT j AS joining_day, prior_rides, count(*) FILTER (WHERE target) AS targets,
       count(*) FILTER (WHERE NOT target) AS controls,
       avg(later) FILTER (WHERE target) AS target_rides, avg(later) FILTER (WHERE NOT target) AS control_rides,
       avg(later) FILTER (WHERE target) - avg(later) FILTER (WHERE NOT target) AS lift
FROM sums GROUP BY 1, 2 HAVING count(*) FILTER (WHERE target) > 0
"""

LIFT_EVENT_STUDY_SQL = f"""
WITH {_SNAPSHOT}, {_assigned()}, {_baseline()}, {_JOINED},
days AS (SELECT CAST(unnest(generate_series(DATE '2024-05-05', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
rode AS (
  SELECT customer_request_id, CAST(created_date AS DATE) AS day, sum(coalesce(ride, 0)) AS rides FROM snap GROUP BY 1, 2),
told AS (
  SELECT day - j AS relative_day, r.rides, r.rides - b.avg_rides_per_customer AS difference
  FROM joined JOIN days ON TRUE LEFT JOIN rode r USING (customer_request_id, day)
  LEFT JOIN assigned a USING (customer_request_id)
  LEFT JOIN base b ON b.created_date = day AND b.cluster = coalesce(a.assigned_cluster, 0))
SELECT CAST(relative_day AS INTEGER) AS relative_day, count(*) AS listed, count(rides) AS active,
       avg(rides) AS mean_rides, avg(difference) AS mean_difference
FROM told GROUP BY 1
"""

# Holds for the columns that don't depend on the fitted segments.
LIFT_RUN_RECOMPUTE_SQL = f"WITH {_lift('2024-04-25', '2024-06-21')} SELECT * FROM lift"

RIDE_REQUESTS_CLEAN_SQL = """
WITH letters AS (
  SELECT DISTINCT ON (request_id) *, upper(regexp_replace(status, '[^A-Za-z]', '', 'g')) AS s
  FROM ride_requests WHERE created_date IS NOT NULL)
SELECT request_id, customer_request_id, created_date,
       CASE WHEN s IN ('DELIVERED', 'CANCELLED', 'PENDING', 'EXPIRED', 'ACCEPTED') THEN s
            WHEN s = 'CANCELED' THEN 'CANCELLED' WHEN s = 'NODRIVER' THEN 'NO_DRIVER' END AS status,
       ride, service_type, fare_amount, ingested_at
FROM letters
"""

LIFT_PLACEBO_SQL = f"""
WITH {_lift()},
placebo AS (
  SELECT r.created_date, r.cluster, CAST(sum(coalesce(r.ride, 0)) AS BIGINT) AS rides
  FROM base_rows r WHERE customer_request_id NOT IN (SELECT customer_id FROM enrollments)
  GROUP BY r.created_date, r.cluster, r.customer_request_id),
p AS (
  SELECT cluster, count(*) AS n, sum(rides) AS rides,
         sum(greatest(rides - CAST(round_even(avg_rides_per_customer, 0) AS BIGINT), 0)) AS more
  FROM placebo JOIN base USING (created_date, cluster) GROUP BY 1),
t AS (
  SELECT assigned_cluster AS cluster, count(*) AS n, sum(rides) AS rides, sum(incremental_rides) AS more
  FROM lift WHERE incremental_rides IS NOT NULL GROUP BY 1)
SELECT CAST(cluster AS INTEGER) AS cluster,
       coalesce(p.n, 0) AS placebo_days, CAST(coalesce(p.rides, 0) AS BIGINT) AS placebo_rides,
       CAST(coalesce(p.more, 0) AS BIGINT) AS placebo_incremental, p.more / nullif(p.rides, 0) AS placebo_share,
       coalesce(t.n, 0) AS target_days, CAST(coalesce(t.rides, 0) AS BIGINT) AS target_rides,
       CAST(coalesce(t.more, 0) AS BIGINT) AS target_incremental, t.more / nullif(t.rides, 0) AS target_share,
       t.more / nullif(t.rides, 0) - p.more / nullif(p.rides, 0) AS excess_share
FROM p FULL OUTER JOIN t USING (cluster)
"""

# Every customer is paired with all others of the segment: plain, and only fit for small tables.
LIFT_CONFIDENCE_SQL = f"""
WITH {_lift()},
per AS (
  SELECT assigned_cluster AS g, customer_request_id AS c, sum(rides) AS r, sum(incremental_rides) AS i
  FROM lift WHERE incremental_rides IS NOT NULL GROUP BY 1, 2),
both_levels AS (SELECT g, c, r, i FROM per UNION ALL SELECT -1, c, r, i FROM per),
without AS (
  SELECT a.g, a.c, sum(b.i) / nullif(sum(b.r), 0) AS share
  FROM both_levels a JOIN both_levels b ON a.g = b.g AND a.c <> b.c GROUP BY 1, 2),
errors AS (
  SELECT g, CASE WHEN count(share) = count(*) THEN sqrt((count(*) - 1) * var_pop(share)) END AS e FROM without GROUP BY 1),
totals AS (
  SELECT s.g, count(c) AS customers, CAST(coalesce(sum(r), 0) AS BIGINT) AS rides,
         CAST(coalesce(sum(i), 0) AS BIGINT) AS incremental_rides
  FROM (SELECT DISTINCT g FROM per UNION ALL SELECT -1) s LEFT JOIN both_levels USING (g) GROUP BY 1)
SELECT CAST(nullif(g, -1) AS INTEGER) AS assigned_cluster, customers, rides, incremental_rides,
       incremental_rides / nullif(rides, 0) AS incremental_share, e AS standard_error,
       incremental_rides / nullif(rides, 0) - 1.96 * e AS low, incremental_rides / nullif(rides, 0) + 1.96 * e AS high
FROM totals LEFT JOIN errors USING (g)
"""


def _choice(rounded: bool, clipped: bool, zero: bool, targets: bool) -> str:
    """The headline lift under one combination of choices."""
    base = "round_even(b, 0)" if rounded else "b"
    more = f"greatest(rides - {base}, 0)" if clipped else f"rides - {base}"
    label = "coalesce(l.cluster, 0)" if zero else "l.cluster"
    who = "" if targets else "WHERE s.customer_request_id NOT IN (SELECT customer_id FROM enrollments)"
    known = "" if zero else "WHERE t.customer_request_id IN (SELECT customer_request_id FROM assigned)"
    return f"""SELECT {rounded} AS rounded, {clipped} AS clipped, {zero} AS default_zero, {targets} AS targets_in_baseline,
  count(*) AS target_days, {_sum0('rides')} AS rides, CAST(coalesce(sum({more}), 0) AS DOUBLE) AS incremental_rides,
  sum({more}) / nullif(sum(rides), 0) AS incremental_share
FROM (
  SELECT t.rides, u.b FROM tday t JOIN (
    SELECT CAST(s.created_date AS DATE) AS d, {label} AS g,
           sum(coalesce(ride, 0)) / count(DISTINCT s.customer_request_id) AS b
    FROM snap s LEFT JOIN segment_labels l USING (customer_request_id) {who} GROUP BY 1, 2) u
  ON u.d = t.created_date AND u.g = t.assigned_cluster {known})"""


_CHOICES = [(r, c, z, t) for r in (True, False) for c in (True, False) for z in (True, False) for t in (True, False)]

LIFT_SENSITIVITY_SQL = f"WITH {_SNAPSHOT}, {_target_daily()} {' UNION ALL '.join(_choice(*c) for c in _CHOICES)}"

LIFT_BY_SERVICE_TYPE_SQL = f"""
WITH {_lift()},
classes AS (
  SELECT CAST(r.created_date AS DATE) AS created_date, r.customer_request_id, lower(trim(r.service_type)) AS service_type,
         sum(coalesce(r.ride, 0)) AS class_rides
  FROM ride_requests r JOIN pairs p ON r.customer_request_id = p.customer_id AND r.created_date > p.joining_date
  WHERE r.created_date >= TIMESTAMP '2024-03-01 00:00:00' AND r.created_date < TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY 1, 2, 3 HAVING max(r.ride) > 0)
SELECT service_type, count(DISTINCT customer_request_id) AS targets, count(*) AS target_days,
       {_sum0('class_rides')} AS class_rides, {_sum0('rides')} AS rides,
       {_sum0('incremental_rides')} AS incremental_rides, {_sum0('organic_rides')} AS organic_rides
FROM lift JOIN classes USING (created_date, customer_request_id) GROUP BY 1
"""
