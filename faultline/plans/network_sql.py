"""Reference SQL (DuckDB dialect) for the network reports."""

from __future__ import annotations

from faultline.plans.core_sql import FAULT_STAGES_SQL, REGISTER_STAGES_SQL, SURVIVAL_BASE_SQL, _date, _with, _ws
from faultline.plans.score_sql import CONFORMED_SCORES

ASSET_CAUSE_MIX_SQL = _with(FAULT_STAGES_SQL) + """
SELECT asset_type, date_trunc('month', started_at)::TIMESTAMP AS month, cause, count(*) AS faults FROM clean GROUP BY ALL"""

POF_CHANGES_SQL = CONFORMED_SCORES + """,
monthly AS (
  SELECT asset_id, source, date_trunc('month', delivered_at)::TIMESTAMP AS month, arg_max(score, (delivered_at, score)) AS pof
  FROM valid WHERE score_kind = 'pof_12m' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER w AS r, lead(month) OVER w AS previous_month, lead(pof) OVER w AS previous_pof
  FROM monthly WINDOW w AS (PARTITION BY asset_id, source ORDER BY month DESC))
SELECT asset_id, source, previous_month, month AS latest_month, previous_pof, pof AS latest_pof, pof - previous_pof AS change
FROM ranked WHERE r = 1 AND previous_month IS NOT NULL"""

INTERRUPTION_INDICES_SQL = _with(FAULT_STAGES_SQL) + f""",
latest AS (
  SELECT record_no, started_at, nullif(upper({_ws('province')}), '') AS province, outage_minutes,
    CASE WHEN customer_count >= 0 AND isfinite(customer_count) THEN customer_count ELSE 0 END AS c
  FROM clean QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY extracted_at DESC) = 1),
days AS (SELECT started_at::DATE AS day, ln(sum(c * outage_minutes)) AS l FROM latest GROUP BY ALL HAVING sum(c * outage_minutes) > 0),
major AS (SELECT day FROM days WHERE l > (SELECT avg(l) + 2.5 * stddev_samp(l) FROM days))
SELECT year(started_at)::INT AS year, province, count(*) AS faults, sum(c) AS customer_interruptions,
  sum(c * outage_minutes) AS customer_minutes, CASE WHEN sum(c) > 0 THEN sum(c * outage_minutes) / sum(c) END AS caidi,
  sum(CASE WHEN started_at::DATE IN (FROM major) THEN c ELSE 0 END) AS major_interruptions,
  sum(CASE WHEN started_at::DATE IN (FROM major) THEN c * outage_minutes ELSE 0 END) AS major_minutes
FROM latest GROUP BY ALL"""

SURVIVAL_BANDS_SQL = f"""
WITH lives AS ({SURVIVAL_BASE_SQL}),
counts AS (SELECT asset_type, duration_days, count(*) AS n, sum(event) AS deaths FROM lives WHERE asset_type IS NOT NULL GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY asset_type ORDER BY duration_days DESC) AS at_risk, sum(n) OVER (PARTITION BY asset_type) AS size FROM counts),
curve AS (
  SELECT asset_type, duration_days,
    CASE WHEN max(deaths = at_risk) OVER w THEN 0
         ELSE exp(sum(CASE WHEN deaths < at_risk THEN ln(1 - deaths / at_risk) ELSE 0 END) OVER w) END AS survival,
    sum(CASE WHEN deaths < at_risk THEN deaths / (at_risk * (at_risk - deaths)) ELSE 0 END) OVER w AS v
  FROM risk WHERE size >= 5 WINDOW w AS (PARTITION BY asset_type ORDER BY duration_days)),
width AS (SELECT *, CASE WHEN survival > 0 AND survival < 1 THEN exp(1.959964 * sqrt(v) / abs(ln(survival))) END AS q FROM curve)
SELECT asset_type, duration_days, survival,
  CASE WHEN survival = 1 THEN 1 ELSE pow(survival, q) END AS lower, CASE WHEN survival = 1 THEN 1 ELSE pow(survival, 1 / q) END AS upper
FROM width"""

IMPUTE_BY_STRATEGY_SQL = _with(REGISTER_STAGES_SQL) + """
SELECT asset_id, coalesce(maintenance_count, 0) AS maintenance_count,
  coalesce(days_since_maintenance, avg(days_since_maintenance) OVER (), 0) AS days_since_maintenance, coalesce(kva, -1) AS kva
FROM register"""

_ORDER = f"""nullif(lower({_ws('cbs_id')}), '') AS asset_id, {_date('maintenance_last_on')}::DATE AS day,
  nullif({_ws('maintenance_last_type')}, '') AS maintenance_type"""

MAINTENANCE_EFFECT_SQL = _with(FAULT_STAGES_SQL) + f""",
orders AS (
  SELECT {_ORDER} FROM fault_log
  UNION SELECT * FROM (SELECT {_ORDER} FROM asset_register) WHERE asset_id <> 'nan'),
faults AS (
  SELECT asset_id, started_at::DATE AS day FROM clean QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY extracted_at DESC) = 1),
covered AS (
  SELECT * FROM orders WHERE asset_id IS NOT NULL AND day - 365 >= (SELECT min(day) FROM faults) AND day + 365 <= (SELECT max(day) FROM faults)),
judged AS (
  SELECT *, (SELECT count(*) FROM faults f WHERE f.asset_id = c.asset_id AND f.day BETWEEN c.day - 365 AND c.day - 1) AS b,
    (SELECT count(*) FROM faults f WHERE f.asset_id = c.asset_id AND f.day BETWEEN c.day + 1 AND c.day + 365) AS a
  FROM covered c)
SELECT maintenance_type, count(*) AS orders, sum(b)::BIGINT AS faults_before, sum(a)::BIGINT AS faults_after,
  CASE WHEN sum(b) > 0 THEN 100.0 * (sum(a) - sum(b)) / sum(b) END AS change_percent
FROM judged GROUP BY maintenance_type"""
