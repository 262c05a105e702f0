"""Reference SQL (DuckDB dialect) for the supplied-score and raw-quality jobs."""

from __future__ import annotations

from faultline.plans.core_sql import _date, _ws

CONFORMED_SCORES = f"""
WITH rows AS (
  SELECT nullif(lower({_ws('asset_ref')}), '') AS asset_id, score_kind, source, score, delivered_at
  FROM score_feed),
valid AS (
  SELECT * FROM rows
  WHERE asset_id IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
    AND NOT (score_kind IN ('pof_12m', 'static_pof') AND (score < 0 OR score > 1))
    AND NOT (score_kind = 'cof' AND score < 0)),
conformed AS (
  SELECT asset_id, score_kind, source, arg_max(score, (delivered_at, score)) AS score,
         max(delivered_at) AS delivered_at
  FROM valid GROUP BY asset_id, score_kind, source)
"""

CONFORM_SUPPLIED_SCORES_SQL = CONFORMED_SCORES + "SELECT * FROM conformed"

PREDICTION_MATRIX_SQL = CONFORMED_SCORES + """
SELECT asset_id,
  max(score) FILTER (WHERE source = 'cox') AS pof_cox,
  max(score) FILTER (WHERE source = 'rsf') AS pof_rsf,
  max(score) FILTER (WHERE source = 'ensemble') AS pof_ensemble,
  max(score) FILTER (WHERE source = 'ml') AS pof_ml,
  max(score) FILTER (WHERE source = 'consultant') AS pof_consultant
FROM conformed WHERE score_kind = 'pof_12m' GROUP BY asset_id"""

_H = "(-ln(least(greatest(1 - {s}, 1e-6), 0.999999)))"

SUPPLIED_HAZARD_ENSEMBLE_SQL = CONFORMED_SCORES + f""",
wide AS (
  SELECT asset_id,
    max(score) FILTER (WHERE source = 'cox') AS cox,
    max(score) FILTER (WHERE source = 'rsf') AS rsf,
    max(score) FILTER (WHERE source = 'ml') AS ml
  FROM conformed WHERE score_kind = 'pof_12m' AND source IN ('cox', 'rsf', 'ml') GROUP BY asset_id),
haz AS (
  SELECT asset_id,
    coalesce(0.10 * {_H.format(s='cox')}, 0) + coalesce(0.25 * {_H.format(s='rsf')}, 0)
      + coalesce(0.50 * {_H.format(s='ml')}, 0) AS hazard,
    CAST((cox IS NOT NULL) AS INTEGER) + CAST((rsf IS NOT NULL) AS INTEGER)
      + CAST((ml IS NOT NULL) AS INTEGER) AS models_used
  FROM wide),
scored AS (
  SELECT asset_id, hazard, 1 - exp(-hazard) AS pof_12m, models_used,
    round_even(least(greatest(100 * exp(-2 * (1 - exp(-hazard))), 0), 100), 1) AS health_score
  FROM haz)
SELECT asset_id, hazard, pof_12m, models_used, health_score,
  CASE WHEN health_score >= 80 THEN 'Excellent' WHEN health_score >= 60 THEN 'Good'
       WHEN health_score >= 40 THEN 'Moderate' ELSE 'Critical' END AS health_class
FROM scored"""

MISSINGNESS_BY_TYPE_SQL = """
SELECT asset_type, count(*) AS rows, count(*) FILTER (WHERE installed_on IS NULL) AS missing_installed,
  count(*) FILTER (WHERE started_at IS NULL) AS missing_started,
  count(*) FILTER (WHERE duration_raw IS NULL) AS missing_duration
FROM fault_log GROUP BY asset_type"""

CHECK_UNIQUE_KEY_SQL = """
WITH v AS (SELECT record_no, count(*) AS c FROM (SELECT DISTINCT * FROM fault_log) GROUP BY record_no),
k AS (SELECT record_no, count(*) AS copies FROM fault_log GROUP BY record_no)
SELECT k.record_no, k.copies, k.copies - 1 AS extra, v.c = 1 AS identical
FROM k JOIN v USING (record_no) WHERE k.copies > 1"""

EXTRACT_DELIVERY_REPORT_SQL = f"""
WITH deliveries AS (
  SELECT record_no, extracted_at, count(*) AS copies, any_value({_date('started_at')}) AS start,
    date_trunc('month', extracted_at)::TIMESTAMP AS month
  FROM fault_log GROUP BY record_no, extracted_at),
dated AS (SELECT *, min(extracted_at) OVER (PARTITION BY record_no) AS first FROM deliveries),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated)
SELECT m.month, coalesce(sum(copies), 0)::BIGINT AS "rows", coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
  count(*) FILTER (extracted_at = first) AS new_tickets, count(*) FILTER (extracted_at > first) AS redelivered_tickets,
  count(*) FILTER (start < m.month - INTERVAL 1 MONTH) AS late_faults,
  count(*) FILTER (copies IS NOT NULL AND start IS NULL) AS unreadable_starts
FROM months m LEFT JOIN dated d ON d.month = m.month GROUP BY m.month"""
