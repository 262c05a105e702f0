"""Reference SQL (DuckDB dialect) for the cleaning, asset and chronic jobs.

Each constant states, as one plain SELECT over the raw tables, what the job
of the same name returns. The tests run it in DuckDB on small tables and
compare with the Spark job; the Spark jobs do not use it.
"""

from __future__ import annotations


def _ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _date(x: str) -> str:
    """Mixed-layout date text to timestamp; NULL when unreadable or impossible."""
    t = _ws(x)
    time = "( \\d{1,2}:\\d{1,2}(:\\d{1,2})?)?"
    day_first = " OR ".join(
        f"regexp_full_match({t}, '\\d{{1,2}}{sep}\\d{{1,2}}{sep}\\d{{4}}{time}')"
        for sep in ("\\.", "-", "/"))
    year_first = f"regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}{time}')"
    parts = f"regexp_split_to_array({t}, '[./: -]')"

    def f(i: int) -> str:
        return f"try_cast({parts}[{i}] AS INTEGER)"

    y = f"(CASE WHEN {day_first} THEN {f(3)} WHEN {year_first} THEN {f(1)} END)"
    m = f"(CASE WHEN ({day_first}) OR {year_first} THEN {f(2)} END)"
    d = f"(CASE WHEN {day_first} THEN {f(1)} WHEN {year_first} THEN {f(3)} END)"
    hh, mi, ss = (f"coalesce({f(i)}, 0)" for i in (4, 5, 6))
    return (f"(CASE WHEN {y} >= 1 AND {hh} <= 23 AND {mi} <= 59 AND {ss} <= 59 "
            f"THEN try(make_timestamp({y}, {m}, {d}, {hh}, {mi}, {ss})) END)")


def _days(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


def _type(x: str) -> str:
    return _ws(f"replace(replace({_ws(x)}, ' Arızaları', ''), ' Ariza', '')")


_NUMBER = "'[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'"

FAULT_STAGES_SQL = f"""
parsed AS (
  SELECT record_no,
    nullif(lower({_ws('cbs_id')}), '') AS asset_id,
    {_type('asset_type')} AS asset_type,
    {_date('installed_on')} AS installed_at,
    {_date('started_at')} AS started_at,
    {_date('ended_at')} AS ended_at,
    CASE WHEN regexp_full_match({_ws('duration_raw')}, {_NUMBER})
         THEN try_cast({_ws('duration_raw')} AS DOUBLE) END AS duration_value,
    cause_code AS cause, extracted_at, coord_x, coord_y, province, district, customer_count,
    urban_mv, urban_lv, suburban_mv, suburban_lv, rural_mv, rural_lv,
    component_voltage, kva_rating
  FROM fault_log),
unit AS (
  SELECT CASE WHEN quantile_cont(duration_value, 0.5) > 10000 THEN 60000.0 ELSE 1.0 END AS div
  FROM parsed),
complete AS (
  SELECT p.*, p.duration_value / unit.div AS outage_minutes
  FROM parsed p, unit
  WHERE asset_id IS NOT NULL AND installed_at IS NOT NULL AND started_at IS NOT NULL
    AND ended_at IS NOT NULL AND duration_value IS NOT NULL),
flagged AS (
  SELECT *, ended_at < started_at AS f_end, started_at < installed_at AS f_install,
    abs((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 - outage_minutes) > 5 AS f_dur
  FROM complete),
positive AS (
  SELECT *, ln(1 + outage_minutes) AS lm FROM flagged
  WHERE NOT (f_end OR f_install OR f_dur) AND outage_minutes > 0),
med AS (SELECT quantile_cont(lm, 0.5) AS m FROM positive),
mad AS (SELECT quantile_cont(abs(lm - med.m), 0.5) AS d FROM positive, med),
rule AS (
  SELECT med.m + 6 * 1.4826 * (CASE WHEN mad.d = 0 THEN 1e-6 ELSE mad.d END) AS thr
  FROM med, mad),
clean AS (SELECT positive.* FROM positive, rule WHERE lm <= rule.thr),
win AS (SELECT min(started_at) AS first_start, max(started_at) AS last_end,
               date_trunc('day', max(started_at)) AS end0 FROM clean)
"""

REGISTER_STAGES_SQL = f"""
register AS (
  SELECT * FROM (
    SELECT CASE WHEN nullif(lower({_ws('cbs_id')}), '') <> 'nan'
                THEN nullif(lower({_ws('cbs_id')}), '') END AS asset_id,
      {_type('asset_type')} AS asset_type,
      {_date('installed_on')} AS installed_at,
      maintenance_count,
      {_date('maintenance_first_on')} AS maintenance_first_at,
      {_date('maintenance_last_on')} AS maintenance_last_at,
      maintenance_last_type, maintenance_types, days_since_maintenance, brand,
      component_voltage AS voltage, voltage_level AS voltage_class, kva_rating AS kva
    FROM asset_register) r
  WHERE asset_id IS NOT NULL AND installed_at IS NOT NULL)
"""

MASTER_STAGES_SQL = f"""
f_type AS (
  SELECT asset_id, asset_type FROM (
    SELECT asset_id, asset_type, row_number() OVER (PARTITION BY asset_id
      ORDER BY count(*) DESC, asset_type) AS rn
    FROM clean WHERE asset_type IS NOT NULL GROUP BY asset_id, asset_type) WHERE rn = 1),
r_type AS (
  SELECT asset_id, asset_type FROM (
    SELECT asset_id, asset_type, row_number() OVER (PARTITION BY asset_id
      ORDER BY count(*) DESC, asset_type) AS rn
    FROM register WHERE asset_type IS NOT NULL GROUP BY asset_id, asset_type) WHERE rn = 1),
f_side AS (
  SELECT c.asset_id, t.asset_type, min(installed_at) AS installed_at, count(*) AS fault_count,
    min(started_at) AS first_fault_at, max(started_at) AS last_fault_at,
    max(customer_count) AS customers
  FROM clean c LEFT JOIN f_type t USING (asset_id) GROUP BY c.asset_id, t.asset_type),
r_side AS (
  SELECT r.asset_id, t.asset_type, min(installed_at) AS installed_at, CAST(0 AS BIGINT) AS fault_count,
    CAST(NULL AS TIMESTAMP) AS first_fault_at, CAST(NULL AS TIMESTAMP) AS last_fault_at,
    CAST(NULL AS DOUBLE) AS customers
  FROM register r LEFT JOIN r_type t USING (asset_id)
  WHERE r.asset_id NOT IN (SELECT asset_id FROM f_side)
  GROUP BY r.asset_id, t.asset_type),
both_sides AS (SELECT * FROM f_side UNION ALL SELECT * FROM r_side),
type_counts AS (SELECT asset_type, count(*) AS n FROM both_sides WHERE asset_type IS NOT NULL
                GROUP BY asset_type),
master AS (
  SELECT b.asset_id,
    CASE WHEN tc.n < 30 THEN 'Diger' ELSE b.asset_type END AS asset_type,
    b.installed_at, b.fault_count, b.first_fault_at, b.last_fault_at,
    greatest(0, CASE WHEN b.fault_count > 0 THEN {_days('b.installed_at', 'b.last_fault_at')}
                     ELSE {_days('b.installed_at', 'win.last_end')} END) AS age_days,
    CAST(b.fault_count > 0 AS INTEGER) AS has_fault,
    coalesce(b.customers, -1) AS customers
  FROM both_sides b LEFT JOIN type_counts tc USING (asset_type), win),
lifetimes AS (
  SELECT m.asset_id, m.asset_type, m.installed_at, m.age_days,
    CAST(m.fault_count > 0 AS INTEGER) AS event,
    CASE WHEN m.fault_count > 0 THEN {_days('m.installed_at', 'm.first_fault_at')}
         ELSE {_days('m.installed_at', 'win.last_end')} END AS raw_duration
  FROM master m, win),
activity AS (
  SELECT c.asset_id, count(*) AS total_faults,
    count(*) FILTER (WHERE c.started_at >= win.end0 - INTERVAL 365 DAY) AS recent_faults,
    coalesce(sum(exp(-0.01 * {_days('c.started_at', 'win.end0')}))
      FILTER (WHERE {_days('c.started_at', 'win.end0')} >= 0), 0) AS decay_index,
    max(urban_mv) AS urban_mv, max(urban_lv) AS urban_lv, max(suburban_mv) AS suburban_mv,
    max(suburban_lv) AS suburban_lv, max(rural_mv) AS rural_mv, max(rural_lv) AS rural_lv
  FROM clean c, win GROUP BY c.asset_id),
cause_counts AS (
  SELECT asset_id, cause, row_number() OVER (PARTITION BY asset_id ORDER BY count(*) DESC, cause) AS rn
  FROM clean WHERE cause IS NOT NULL AND cause <> 'UNKNOWN' GROUP BY asset_id, cause),
chronic AS (
  SELECT m.asset_id, m.asset_type,
    CASE WHEN coalesce(a.recent_faults, 0) >= 4 THEN 'KRITIK' WHEN coalesce(a.recent_faults, 0) = 3 THEN 'YUKSEK'
         WHEN coalesce(a.recent_faults, 0) = 2 THEN 'ORTA' WHEN coalesce(a.recent_faults, 0) = 1 THEN 'IZLEME'
         ELSE 'NORMAL' END AS chronic_level,
    coalesce(a.recent_faults, 0) AS faults_last_365d,
    CAST(coalesce(a.recent_faults, 0) >= 4 AS INTEGER) AS chronic_4,
    CAST(coalesce(a.recent_faults, 0) >= 3 AS INTEGER) AS chronic_3,
    CAST(coalesce(a.recent_faults, 0) >= 2 AS INTEGER) AS chronic_2,
    CAST(coalesce(a.recent_faults, 0) >= 1 AS INTEGER) AS chronic_1,
    CAST(nullif(coalesce(a.recent_faults, 0), 0) AS DOUBLE) AS lambda,
    1 - exp(-CAST(nullif(coalesce(a.recent_faults, 0), 0) AS DOUBLE)) AS p_1,
    CASE WHEN coalesce(a.recent_faults, 0) > 0 THEN
      1 - exp(-a.recent_faults) * (1 + a.recent_faults + a.recent_faults * a.recent_faults / 2.0
        + a.recent_faults * a.recent_faults * a.recent_faults / 6.0) ELSE 0.0 END AS p_4,
    coalesce(cc.cause, 'No Faults') AS dominant_cause,
    coalesce(a.total_faults, 0) AS total_faults,
    greatest(1, {_days('m.installed_at', 'win.end0')}) AS observed_days,
    coalesce(a.total_faults, 0) / (greatest(1, {_days('m.installed_at', 'win.end0')}) / 365.25) AS yearly_rate
  FROM master m LEFT JOIN activity a USING (asset_id)
  LEFT JOIN (SELECT asset_id, cause FROM cause_counts WHERE rn = 1) cc USING (asset_id), win)
"""


def _with(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n"


_ALL = (FAULT_STAGES_SQL, REGISTER_STAGES_SQL, MASTER_STAGES_SQL)

CLEAN_FAULT_LOG_SQL = _with(FAULT_STAGES_SQL) + """
SELECT record_no, asset_id, asset_type, installed_at, started_at, ended_at, outage_minutes,
       cause, extracted_at FROM clean"""

FAULT_REJECTS_SQL = _with(FAULT_STAGES_SQL) + """
SELECT record_no, asset_id, installed_at, started_at, ended_at, outage_minutes,
  concat_ws('|', CASE WHEN f_end THEN 'ended<started' END,
                 CASE WHEN f_install THEN 'started<install' END,
                 CASE WHEN f_dur THEN 'duration_mismatch' END) AS reasons
FROM flagged WHERE f_end OR f_install OR f_dur"""

DURATION_OUTLIER_REJECTS_SQL = _with(FAULT_STAGES_SQL) + """
SELECT record_no, asset_id, started_at, outage_minutes, exp(rule.thr) - 1 AS limit_minutes
FROM positive, rule WHERE lm > rule.thr"""

CLEAN_ASSET_REGISTER_SQL = _with(REGISTER_STAGES_SQL) + "SELECT * FROM register"

OBSERVATION_WINDOW_SQL = _with(FAULT_STAGES_SQL) + f"""
SELECT first_start, last_end AS last_start, end0 AS end_date,
  {_days('first_start', 'last_end')} AS span_days,
  {_days('first_start', 'last_end')} / 365.25 AS span_years,
  {_days('first_start', 'last_end')} / 365.25 >= 2.0 AS passes
FROM win"""

BUILD_ASSET_MASTER_SQL = _with(*_ALL) + "SELECT * FROM master"

SURVIVAL_BASE_SQL = _with(*_ALL) + """
SELECT asset_id, asset_type, age_days, event, least(raw_duration, 21900) AS duration_days
FROM lifetimes WHERE raw_duration > 0"""

EXTREME_LIFETIMES_SQL = _with(*_ALL) + """
SELECT asset_id, installed_at, event, raw_duration AS duration_days, raw_duration / 365.25 AS years
FROM lifetimes WHERE raw_duration > 21900"""

BUILD_FEATURE_TABLE_SQL = _with(*_ALL) + f"""
SELECT m.asset_id, m.fault_count, nullif(coalesce(a.recent_faults, 0), 0) AS faults_last_365d,
  CASE WHEN coalesce(a.recent_faults, 0) >= 4 THEN 'KRITIK' WHEN coalesce(a.recent_faults, 0) = 3 THEN 'YUKSEK'
       WHEN coalesce(a.recent_faults, 0) = 2 THEN 'ORTA' ELSE 'NORMAL' END AS chronic_level,
  coalesce(a.decay_index, 0) AS decay_index,
  CASE WHEN {_days('m.last_fault_at', 'win.end0')} BETWEEN -5 AND 0 THEN 0
       ELSE {_days('m.last_fault_at', 'win.end0')} END AS days_since_fault,
  sin(2 * pi() * month(win.end0) / 12) AS season_sin,
  cos(2 * pi() * month(win.end0) / 12) AS season_cos,
  ln(1 + CASE WHEN m.customers IS NULL OR m.customers < 0 THEN 0 ELSE m.customers END) AS log_customers,
  1.5 * (coalesce(a.urban_mv, 0) + coalesce(a.urban_lv, 0) + coalesce(a.suburban_mv, 0)
         + coalesce(a.suburban_lv, 0)) + coalesce(a.rural_mv, 0) + coalesce(a.rural_lv, 0) AS stress
FROM master m LEFT JOIN activity a USING (asset_id), win"""

CHRONIC_EQUIPMENT_REPORT_SQL = _with(*_ALL) + "SELECT * FROM chronic"

CHRONIC_LIST_SQL = _with(*_ALL) + """
SELECT asset_id, chronic_level, faults_last_365d, p_4, dominant_cause FROM chronic
WHERE chronic_level IN ('KRITIK', 'YUKSEK', 'ORTA')"""

EXTRACT_RATINGS_SQL = _with(*_ALL) + """,
fv AS (SELECT asset_id, component_voltage AS v, row_number() OVER (PARTITION BY asset_id
         ORDER BY count(*) DESC, component_voltage) AS rn
       FROM clean WHERE component_voltage IS NOT NULL GROUP BY asset_id, component_voltage),
rv AS (SELECT asset_id, voltage AS v, row_number() OVER (PARTITION BY asset_id
         ORDER BY count(*) DESC, voltage) AS rn
       FROM register WHERE voltage IS NOT NULL GROUP BY asset_id, voltage),
fk AS (SELECT asset_id, max(kva_rating) AS k FROM clean GROUP BY asset_id),
rk AS (SELECT asset_id, max(kva) AS k FROM register GROUP BY asset_id),
pick AS (
  SELECT m.asset_id,
    CASE WHEN m.fault_count > 0 THEN fv.v ELSE rv.v END AS voltage_text,
    CASE WHEN m.fault_count > 0 THEN fk.k ELSE rk.k END AS kva
  FROM master m LEFT JOIN (SELECT * FROM fv WHERE rn = 1) fv USING (asset_id)
  LEFT JOIN (SELECT * FROM rv WHERE rn = 1) rv USING (asset_id)
  LEFT JOIN fk USING (asset_id) LEFT JOIN rk USING (asset_id))
SELECT asset_id, voltage_text,
  try_cast(nullif(regexp_extract(voltage_text, '(\\d+\\.?\\d*)', 1), '') AS DOUBLE) AS voltage_kv, kva
FROM pick"""
EXTRACT_RATINGS_SQL = EXTRACT_RATINGS_SQL.replace("\n,\nfv AS", ",\nfv AS")

DAYS_SINCE_MAINTENANCE_SQL = _with(*_ALL) + f"""
SELECT asset_id, maintenance_last_at, {_days('maintenance_last_at', 'win.end0')} AS days_since,
  days_since_maintenance AS supplied_days
FROM register, win"""

CAUSE_HISTORY_SQL = _with(FAULT_STAGES_SQL) + """,
firsts AS (SELECT asset_id, cause, min((started_at, record_no)) AS fo
           FROM clean WHERE cause IS NOT NULL GROUP BY asset_id, cause),
lists AS (SELECT asset_id, string_agg(cause, ', ' ORDER BY fo) AS causes, count(*) AS n_causes
          FROM firsts GROUP BY asset_id)
SELECT a.asset_id, coalesce(l.causes, '') AS causes, coalesce(l.n_causes, 0) AS n_causes
FROM (SELECT DISTINCT asset_id FROM clean) a LEFT JOIN lists l USING (asset_id)"""

MTBF_SQL = _with(FAULT_STAGES_SQL) + f""",
gaps AS (SELECT asset_id,
  {_days('lag(started_at) OVER (PARTITION BY asset_id ORDER BY started_at)', 'started_at')} AS g
  FROM clean)
SELECT asset_id, count(*) AS faults, CASE WHEN count(*) >= 2 THEN sum(g) / (count(*) - 1) END AS mtbf_days
FROM gaps GROUP BY asset_id"""

YEARLY_FAULT_TREND_SQL = _with(FAULT_STAGES_SQL) + """
SELECT CAST(year(started_at) AS INTEGER) AS year, count(*) AS faults, count(DISTINCT asset_id) AS assets
FROM clean GROUP BY 1"""

POINT_IN_TIME_SNAPSHOT_SQL = _with(*_ALL) + f""",
cut AS (SELECT win.end0 - INTERVAL 180 DAY AS t FROM win),
past AS (SELECT c.asset_id, c.started_at FROM clean c, cut WHERE c.started_at <= cut.t),
pg AS (SELECT asset_id,
  {_days('lag(started_at) OVER (PARTITION BY asset_id ORDER BY started_at)', 'started_at')} AS g,
  started_at FROM past),
ps AS (SELECT asset_id, count(*) AS past_faults, max(started_at) AS last_past,
  CASE WHEN count(*) >= 2 THEN sum(g) / (count(*) - 1) END AS mtbf FROM pg GROUP BY asset_id),
fut AS (SELECT DISTINCT c.asset_id FROM clean c, cut
        WHERE c.started_at > cut.t AND c.started_at <= cut.t + INTERVAL 365 DAY),
base AS (SELECT m.asset_id, {_days('m.installed_at', 'cut.t')} AS age_days,
  coalesce(ps.past_faults, 0) AS past_faults, ps.mtbf, ps.last_past, cut.t,
  CASE WHEN fut.asset_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM master m CROSS JOIN cut LEFT JOIN ps USING (asset_id) LEFT JOIN fut USING (asset_id)
  WHERE m.installed_at <= cut.t),
fill AS (SELECT quantile_cont(mtbf, 0.5) AS f FROM base)
SELECT asset_id, age_days, past_faults, coalesce(mtbf, fill.f) AS mtbf_days,
  coalesce({_days('last_past', 't')}, age_days) AS recency_days, label
FROM base, fill"""

VOLTAGE_TO_NUMBER_SQL = f"""
SELECT component_voltage,
  CASE WHEN regexp_full_match({_ws("replace(component_voltage, 'kV', '')")}, {_NUMBER})
       THEN try_cast({_ws("replace(component_voltage, 'kV', '')")} AS DOUBLE) END AS voltage_kv,
  count(*) AS rows
FROM fault_log GROUP BY component_voltage"""
