"""Plain SQL statements of what some jobs compute, for cross-checking.

Each statement reads the delivered tables registered as views under their
own names (usage_messages, usage_time, login_departments) and states the
result directly, row by row, without any of the jobs' distributed tricks.
The tests run them in an embedded SQL engine and compare.
"""

from __future__ import annotations

from panelstats import catalog


def _sum(cols: list[str]) -> str:
    return " + ".join(cols)


def _panel_sql() -> str:
    periods = "\n  UNION ALL\n  ".join(
        f"SELECT id, type, login_dept, measure, '{p}' AS period, {p} AS value FROM mapped"
        for p in catalog.PERIODS
    )
    mapping = ", ".join(f"('{k}', '{m}')" for k, m in catalog.METRIC_MEASURES.items())
    inputs = ",\n    ".join(
        f"max(CASE WHEN measure = '{m}' THEN value END)"
        + (" / 60.0" if m in catalog.MINUTE_MEASURES else "")
        + f" AS {m}"
        for m in catalog.INPUT_MEASURES
    )
    received = ["msg_mar", "msg_pcm", "msg_res"]
    derived = {
        "obs_weeks": "obs_days / 7.0",
        "sch_hrs": "sch_days * sch_hpd",
        "sys_days_wbh": "sys_days - sys_days_wah",
        "sys_aft_hrs": _sum(list(catalog.AFTER_HOURS_PARTS)),
        "msg_all": _sum(received + ["msg_rxa"]),
        "msg_all_inc": _sum([f"{m}_inc" for m in received]),
        "msg_all_dtc": f"({_sum(['msg_mar_dtc', 'msg_pcm_dtc', 'msg_res_dtc', 'msg_rxa_dtc'])}) / 4.0",
        "mpa_all": _sum(["mpa_cr", "mpa_nl", "mpa_od", "mpa_ib"]),
        "mpd_all": _sum(["mpd_cr", "mpd_ib", "mpd_ot"]),
    }
    for m in received:
        derived[f"{m}_crt"] = f"1 - {m}_inc / NULLIF({m}, 0)"
    derived["msg_all_crt"] = f"1 - ({_sum([f'{m}_inc' for m in received])}) / NULLIF({_sum(received)}, 0)"
    for m in catalog.PER_SCHEDULED_HOUR:
        derived[f"psh_{m}"] = f"({derived.get(m, m)}) / NULLIF(({derived['sch_hrs']}), 0)"
    select = ",\n    ".join(f"({derived[m]}) AS {m}" if m in derived else m for m in catalog.PANEL_MEASURES)
    return f"""
WITH raw AS (
  SELECT 0 AS sheet_ord, * FROM usage_messages
  UNION ALL
  SELECT 1 AS sheet_ord, * FROM usage_time
),
keyed AS (
  SELECT *,
    CAST(de_id AS VARCHAR) AS id,
    CASE grouper
      WHEN 'PHYSICIAN + PSYCHIATRIST' THEN 'Attending Physician'
      WHEN 'NURSE PRACTITIONER' THEN 'Nurse Practitioner'
      WHEN 'RESIDENT + FELLOW' THEN 'Resident/Fellow'
      ELSE grouper END AS type,
    trim(regexp_replace(lower(regexp_replace(metric, 'Recieved', 'Received')), '[^a-z0-9]+', '_', 'g'), '_')
      AS metric_key
  FROM raw
),
firsts AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (
    PARTITION BY id, type, login_dept, metric_key ORDER BY sheet_ord, row_no) = 1
),
mapped AS (
  SELECT f.*, m.measure
  FROM firsts f JOIN (VALUES {mapping}) AS m(metric_key, measure) USING (metric_key)
),
cells AS (
  SELECT id, type, login_dept, measure, period,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (
  {periods}
  )
),
wide AS (
  SELECT id, type, login_dept,
    make_date(2000 + CAST(substr(period, 2, 2) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 1) AS month,
    {inputs}
  FROM cells
  GROUP BY id, type, login_dept, period
)
SELECT id, type,
  CASE WHEN type = 'Resident/Fellow' THEN 'Trainee' WHEN type IS NULL THEN NULL ELSE 'Staff' END AS "group",
  login_dept, month,
  {select}
FROM wide
WHERE sch_days IS NOT NULL
"""


# The provider-by-month panel, built from the two sheets.
CLEAN_PANEL_SQL = _panel_sql()

# Per month: providers and the highest period length, days and hours.
MONTHLY_CALENDAR_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL})
SELECT month, count(DISTINCT id) AS prv_n, max(obs_days) AS obs_days,
  max(sch_days) AS bsn_days, max(sch_hrs) AS bsn_hrs
FROM panel GROUP BY month
"""

# Per provider: scheduled hours over the business hours of its months.
PROVIDER_EFFORT_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
cal AS (SELECT month, max(sch_hrs) AS bsn_hrs FROM panel GROUP BY month),
t AS (
  SELECT id, coalesce(sum(p.sch_hrs), 0) AS sch_hrs_total, coalesce(sum(c.bsn_hrs), 0) AS bsn_hrs_total
  FROM panel p JOIN cal c USING (month) GROUP BY id
)
SELECT id, sch_hrs_total, bsn_hrs_total, sch_hrs_total / NULLIF(bsn_hrs_total, 0) AS fte FROM t
"""

# Per provider: rows, rows without in-basket hours, and the strict total.
STRICT_PROVIDER_TOTAL_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL})
SELECT id, count(*) AS panel_rows, count(*) - count(sys_ib_hrs) AS null_rows,
  CASE WHEN count(sys_ib_hrs) = count(*) THEN sum(sys_ib_hrs) END AS total_sys_ib_hrs
FROM panel GROUP BY id
"""

# Gini coefficient of complete yearly in-basket totals.
INBASKET_GINI_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
t AS (
  SELECT id, CASE WHEN count(sys_ib_hrs) = count(*) THEN sum(sys_ib_hrs) END AS x
  FROM panel GROUP BY id
),
r AS (SELECT x, row_number() OVER (ORDER BY round(x, 10), id) AS i FROM t WHERE x IS NOT NULL)
SELECT count(*) AS n, sum(x) AS total,
  CASE WHEN count(*) > 0 AND sum(x) <> 0
    THEN (2.0 * sum(i * x) / sum(x) - (count(*) + 1)) / count(*) END AS gini
FROM r
"""

# Per month: totals of work and messages with providers and business days.
MONTHLY_TOTALS_BY_ROLE_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL})
SELECT type, month, count(DISTINCT id) AS providers,
  coalesce(sum(sch_hrs), 0) AS sch_hrs, coalesce(sum(apt_n), 0) AS apt_n,
  coalesce(sum(sys_hrs), 0) AS sys_hrs, coalesce(sum(sys_aft_hrs), 0) AS sys_aft_hrs,
  coalesce(sum(sys_ib_hrs), 0) AS sys_ib_hrs, coalesce(sum(msg_all), 0) AS msg_all,
  coalesce(sum(msg_all_inc), 0) AS msg_all_inc
FROM panel GROUP BY type, month
"""

# The panel with its month's headcount and business days and the
# provider's full-time-equivalent share.
FULL_PANEL_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
cal AS (
  SELECT month, count(DISTINCT id) AS prv_n, max(sch_days) AS bsn_days, max(sch_hrs) AS bsn_hrs
  FROM panel GROUP BY month
),
eff AS (
  SELECT id, coalesce(sum(p.sch_hrs), 0) / NULLIF(sum(c.bsn_hrs), 0) AS fte
  FROM panel p JOIN cal c USING (month) GROUP BY id
)
SELECT p.*, c.prv_n, c.bsn_days, e.fte
FROM panel p JOIN cal c USING (month) JOIN eff e USING (id)
"""


def _describe_sql(source: str, measure: str) -> str:
    return f"""
  SELECT '{measure}' AS metric, coalesce(sum({measure}), 0) AS sum,
    min({measure}) AS min, max({measure}) AS max, avg({measure}) AS mean,
    stddev_samp({measure}) AS sd, quantile_cont({measure}, 0.5) AS median,
    quantile_cont({measure}, 0.75) - quantile_cont({measure}, 0.25) AS iqr
  FROM {source}"""


def _summary_sql() -> str:
    parts, meta = [], []
    ord_ = 0
    for i, (block, measures, base, has_sum) in enumerate(catalog.SUMMARY_BLOCKS):
        source = "cal" if i == 0 else "full_rows"
        for m in measures:
            ord_ += 1
            parts.append(_describe_sql(source, m))
            base_text = f"'{base}'" if base else "NULL"
            meta.append(f"({ord_}, '{block}', '{m}', {base_text}, {str(has_sum).upper()})")
    stats = "\n  UNION ALL".join(parts)
    return f"""
WITH full_rows AS ({FULL_PANEL_SQL}),
cal AS (
  SELECT month, max(sch_days) AS bsn_days, max(obs_days) AS obs_days FROM full_rows GROUP BY month
),
stats AS ({stats}
),
meta AS (SELECT * FROM (VALUES {", ".join(meta)}) AS m(ord, block, metric, base, has_sum)),
joined AS (SELECT * FROM stats JOIN meta USING (metric))
SELECT j.ord, j.block, j.metric,
  CASE WHEN j.has_sum THEN j.sum END AS sum,
  CASE WHEN j.has_sum AND j.base IS NOT NULL
    THEN 100.0 * j.sum / NULLIF((SELECT b.sum FROM joined b WHERE b.metric = j.base), 0) END AS pct,
  j.min, j.max, j.mean, j.sd, j.median, j.iqr,
  100.0 * j.sd / NULLIF(j.mean, 0) AS cv
FROM joined j
"""


# The descriptive summary table: 33 measures in nine blocks.
SUMMARY_STATISTICS_SQL = _summary_sql()

# Headcount statistics over full-panel rows (each month once per provider).
HEADCOUNT_STATS_SQL = f"""
WITH full_rows AS ({FULL_PANEL_SQL})
SELECT count(prv_n) AS n, CAST(min(prv_n) AS DOUBLE) AS min, CAST(max(prv_n) AS DOUBLE) AS max,
  avg(prv_n) AS mean, stddev_samp(prv_n) AS sd, quantile_cont(prv_n, 0.5) AS median,
  quantile_cont(prv_n, 0.75) - quantile_cont(prv_n, 0.25) AS iqr,
  100.0 * stddev_samp(prv_n) / NULLIF(avg(prv_n), 0) AS cv
FROM full_rows
"""

# Providers per role and their percent of all providers, with an All row.
PROVIDER_MIX_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
total AS (SELECT count(DISTINCT id) AS n FROM panel)
SELECT type AS metric, count(DISTINCT id) AS n, 100.0 * count(DISTINCT id) / (SELECT n FROM total) AS pct
FROM panel GROUP BY type
UNION ALL
SELECT 'All', n, 100.0 FROM total
"""


def _first_seen_sql() -> str:
    keys = ", ".join(f"'{k}'" for k in catalog.METRIC_MEASURES)
    return f"""
  SELECT CAST(de_id AS VARCHAR) AS id,
    CASE grouper
      WHEN 'PHYSICIAN + PSYCHIATRIST' THEN 'Attending Physician'
      WHEN 'NURSE PRACTITIONER' THEN 'Nurse Practitioner'
      WHEN 'RESIDENT + FELLOW' THEN 'Resident/Fellow'
      ELSE grouper END AS type,
    login_dept, min(sheet_ord * 4611686018427387904 + row_no) AS first_seen
  FROM (SELECT 0 AS sheet_ord, * FROM usage_messages UNION ALL SELECT 1 AS sheet_ord, * FROM usage_time)
  WHERE trim(regexp_replace(lower(regexp_replace(metric, 'Recieved', 'Received')), '[^a-z0-9]+', '_', 'g'), '_')
    IN ({keys})
  GROUP BY ALL"""


# Providers ranked by in-basket hours per scheduled five-day week.
PROVIDER_RANKING_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
seen AS ({_first_seen_sql()}),
roles AS (
  SELECT DISTINCT p.id, p.type, p.login_dept, s.first_seen
  FROM panel p JOIN seen s ON p.id = s.id AND p.type IS NOT DISTINCT FROM s.type AND p.login_dept IS NOT DISTINCT FROM s.login_dept
),
first_role AS (SELECT id, arg_min(type, first_seen) AS type FROM roles GROUP BY id),
t AS (
  SELECT id, coalesce(sum(sys_ib_hrs), 0) AS total_sys_ib_hrs, coalesce(sum(sch_days), 0) AS total_sch_days
  FROM panel GROUP BY id
),
r AS (SELECT t.*, f.type, 5 * total_sys_ib_hrs / NULLIF(total_sch_days, 0) AS rate FROM t JOIN first_role f USING (id))
SELECT id, type, total_sys_ib_hrs, total_sch_days, rate AS sys_ib_hrs_per_sch_week,
  row_number() OVER (ORDER BY round(rate, 10) ASC NULLS LAST, id) AS rank
FROM r
"""

# Lorenz points over full-panel rows grouped by their in-basket value.
LORENZ_BY_VALUE_SQL = f"""
WITH full_rows AS ({FULL_PANEL_SQL}),
g AS (SELECT sys_ib_hrs, coalesce(sum(sys_ib_hrs), 0) AS s FROM full_rows GROUP BY sys_ib_hrs),
r AS (
  SELECT *, row_number() OVER w AS i, count(*) OVER () AS n,
    sum(s) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs, sum(s) OVER () AS tot
  FROM g WINDOW w AS (ORDER BY round(s, 10), sys_ib_hrs NULLS LAST)
)
SELECT sys_ib_hrs, s, i, i / n AS cum_prov_pct, cs / NULLIF(tot, 0) AS cum_hours_pct FROM r
"""

# Lorenz curve and Gini of complete yearly in-basket totals per provider.
INBASKET_INEQUALITY_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
t AS (
  SELECT id, CASE WHEN count(sys_ib_hrs) = count(*) THEN sum(sys_ib_hrs) END AS x FROM panel GROUP BY id
),
r AS (
  SELECT id, x, row_number() OVER w AS i, count(*) OVER () AS n,
    sum(x) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cx, sum(x) OVER () AS tot
  FROM t WHERE x IS NOT NULL WINDOW w AS (ORDER BY round(x, 10), id)
),
g AS (
  SELECT CASE WHEN sum(x) <> 0 THEN (2.0 * sum(i * x) / sum(x) - (count(*) + 1)) / count(*) END AS gini FROM r
)
SELECT id, x AS total_sys_ib_hrs, i, i / n AS cum_prov_pct, cx / NULLIF(tot, 0) AS cum_hours_pct,
  (SELECT gini FROM g) AS gini
FROM r
"""

# Gini of yearly in-basket totals among each department's providers.
DEPARTMENT_GINI_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
t AS (
  SELECT login_dept, id, CASE WHEN count(sys_ib_hrs) = count(*) THEN sum(sys_ib_hrs) END AS x
  FROM panel GROUP BY login_dept, id
),
r AS (
  SELECT *, CASE WHEN x IS NOT NULL THEN
    row_number() OVER (PARTITION BY login_dept, x IS NULL ORDER BY round(x, 10), id) END AS i
  FROM t
),
g AS (
  SELECT login_dept, count(x) AS n, sum(x) AS total,
    CASE WHEN count(x) > 0 AND sum(x) <> 0 THEN (2.0 * sum(i * x) / sum(x) - (count(x) + 1)) / count(x) END AS gini
  FROM r GROUP BY login_dept
)
SELECT g.login_dept, rtrim(d.dept_name) AS dept_name, g.n, g.total, g.gini
FROM g LEFT JOIN login_departments d ON d.dept_id = g.login_dept
"""

# Pooled completion rates per role and month.
COMPLETION_RATES_BY_ROLE_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL})
SELECT type, month,
  1 - sum(CASE WHEN msg_mar IS NOT NULL AND msg_mar_inc IS NOT NULL THEN msg_mar_inc END)
    / NULLIF(sum(CASE WHEN msg_mar IS NOT NULL AND msg_mar_inc IS NOT NULL THEN msg_mar END), 0) AS mar_crt,
  1 - sum(CASE WHEN msg_pcm IS NOT NULL AND msg_pcm_inc IS NOT NULL THEN msg_pcm_inc END)
    / NULLIF(sum(CASE WHEN msg_pcm IS NOT NULL AND msg_pcm_inc IS NOT NULL THEN msg_pcm END), 0) AS pcm_crt,
  1 - sum(CASE WHEN msg_res IS NOT NULL AND msg_res_inc IS NOT NULL THEN msg_res_inc END)
    / NULLIF(sum(CASE WHEN msg_res IS NOT NULL AND msg_res_inc IS NOT NULL THEN msg_res END), 0) AS res_crt,
  1 - sum(CASE WHEN msg_mar IS NOT NULL AND msg_pcm IS NOT NULL AND msg_res IS NOT NULL AND msg_all_inc IS NOT NULL
        THEN msg_all_inc END)
    / NULLIF(sum(CASE WHEN msg_mar IS NOT NULL AND msg_pcm IS NOT NULL AND msg_res IS NOT NULL AND msg_all_inc IS NOT NULL
        THEN msg_mar + msg_pcm + msg_res END), 0) AS all_crt
FROM panel GROUP BY type, month
"""

# The ten providers with the highest weekly in-basket hours per department.
DEPARTMENT_TOP_PROVIDERS_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
t AS (
  SELECT login_dept, id, coalesce(sum(sys_ib_hrs), 0) AS total_sys_ib_hrs, coalesce(sum(sch_days), 0) AS total_sch_days
  FROM panel GROUP BY login_dept, id
),
r AS (
  SELECT *, 5 * total_sys_ib_hrs / NULLIF(total_sch_days, 0) AS rate FROM t
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY login_dept ORDER BY round(rate, 10) DESC, id) AS rank
  FROM r WHERE rate IS NOT NULL
)
SELECT login_dept, CAST(rank AS INTEGER) AS rank, id, rate, total_sys_ib_hrs, total_sch_days
FROM k WHERE rank <= 10
"""

# Hours and messages by site and role, with site and overall totals.
SITE_ROLE_ROLLUP_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
rows AS (
  SELECT p.*, coalesce(d.site, 'Unknown') AS site
  FROM panel p LEFT JOIN login_departments d ON d.dept_id = p.login_dept
)
SELECT CASE WHEN grouping(site) = 1 THEN 'All' ELSE site END AS site,
  CASE WHEN grouping(type) = 1 THEN 'All' ELSE type END AS type,
  count(DISTINCT id) AS providers,
  coalesce(sum(sys_hrs), 0) AS sys_hrs, coalesce(sum(sys_aft_hrs), 0) AS sys_aft_hrs,
  coalesce(sum(sys_ib_hrs), 0) AS sys_ib_hrs, coalesce(sum(msg_all), 0) AS msg_all
FROM rows GROUP BY ROLLUP (site, type)
"""

# The Theil index of monthly in-basket hours, split by nested groups.
INEQUALITY_DECOMPOSITION_SQL = f"""
WITH panel AS ({CLEAN_PANEL_SQL}),
hours AS (
  SELECT d.site, p.login_dept, p.id, p.sys_ib_hrs AS x
  FROM panel p LEFT JOIN login_departments d ON d.dept_id = p.login_dept
  WHERE p.sys_ib_hrs >= 0
),
means AS (
  SELECT avg(x) OVER () AS m, x,
    avg(x) OVER (PARTITION BY site) AS s,
    avg(x) OVER (PARTITION BY site, login_dept) AS d,
    avg(x) OVER (PARTITION BY site, login_dept, id) AS p
  FROM hours
),
t AS (
  SELECT
    avg(CASE WHEN s = 0 THEN 0 ELSE s / m * ln(s / m) END) AS s,
    avg(CASE WHEN d = 0 THEN 0 ELSE d / m * ln(d / m) END) AS d,
    avg(CASE WHEN p = 0 THEN 0 ELSE p / m * ln(p / m) END) AS p,
    avg(CASE WHEN x = 0 THEN 0 ELSE x / m * ln(x / m) END) AS x
  FROM means WHERE m > 0
),
n AS (
  SELECT count(DISTINCT coalesce(site, '')) AS s, count(DISTINCT coalesce(login_dept, -1)) AS d,
    count(DISTINCT (coalesce(login_dept, -1), id)) AS p, count(*) AS x
  FROM hours
),
parts AS (
  SELECT 'site' AS level, n.s AS groups, t.s AS theil, t.x AS total FROM n, t
  UNION ALL SELECT 'department', n.d, t.d - t.s, t.x FROM n, t
  UNION ALL SELECT 'provider', n.p, t.p - t.d, t.x FROM n, t
  UNION ALL SELECT 'month', n.x, t.x - t.p, t.x FROM n, t
)
SELECT level, groups, round(theil, 12) AS theil, 100 * theil / total AS pct FROM parts
"""
