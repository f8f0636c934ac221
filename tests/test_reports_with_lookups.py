"""Reports that use lookups, restated in DuckDB SQL over the same lookups.

The lookups (ports, countries, states, climates, port destinations) are built
by Spark and handed to DuckDB as tables; the arrival side is recomputed from
the raw records in SQL.  This checks the aggregation and join logic of each
report independently of its Spark plan.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from lakestar import queries as Q
from lakestar.plans.arrivals import CLEAN_ARRIVALS_CTE_SQL
from lakestar.plans.star import ROUTE_COLUMNS, LookupSet, _key_sql
from lakestar.sources.tables import Inputs

from .conftest import data_dir, normalized

LOADED = "WITH " + CLEAN_ARRIVALS_CTE_SQL

ROUTE_ATTRS = ", ".join(c for c in ROUTE_COLUMNS if c.startswith("dst_"))

SQL = {
    "profile_pattern": """
SELECT regexp_matches(trim(label), '.*, ?[A-Z]{2}$') AS matches, CAST(count(*) AS BIGINT), CAST(count(DISTINCT code) AS BIGINT)
FROM code_pairs WHERE section = 'I94PORT' GROUP BY 1
""",
    "arrival_checks": "WITH " + CLEAN_ARRIVALS_CTE_SQL + """
, a AS (SELECT * FROM clean_dated WHERE file_month = 4)
SELECT 'not_empty', NULL, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT), count(*) > 0 FROM a
UNION ALL
SELECT 'not_null', c, CAST(n AS BIGINT), n = 0 FROM (
  SELECT 'year' AS c, count(*) FILTER (WHERE year IS NULL) AS n FROM a
  UNION ALL SELECT 'month_id', count(*) FILTER (WHERE month_id IS NULL) FROM a
  UNION ALL SELECT 'day', count(*) FILTER (WHERE day(arrival_date) IS NULL) FROM a
  UNION ALL SELECT 'arrival_date', count(*) FILTER (WHERE arrival_date IS NULL) FROM a
  UNION ALL SELECT 'airline', count(*) FILTER (WHERE airline IS NULL) FROM a
  UNION ALL SELECT 'flight_number', count(*) FILTER (WHERE flight_number IS NULL) FROM a
  UNION ALL SELECT 'port_id', count(*) FILTER (WHERE port_id IS NULL) FROM a
  UNION ALL SELECT 'citizenship_id', count(*) FILTER (WHERE citizenship_id IS NULL) FROM a
  UNION ALL SELECT 'residence_id', count(*) FILTER (WHERE residence_id IS NULL) FROM a
  UNION ALL SELECT 'count', count(*) FILTER (WHERE count IS NULL) FROM a)
UNION ALL
SELECT 'foreign_key', 'residence_id', CAST(count(*) AS BIGINT), count(*) = 0 FROM a
WHERE residence_id NOT IN (SELECT country_id FROM countries WHERE country_id IS NOT NULL)
""",
    "arrivals_by_mode_month": """
WITH m AS (SELECT TRY_CAST(code AS INTEGER) AS mode, arg_max(label, file_name || lpad(CAST(position AS VARCHAR), 9, '0')) AS label
           FROM code_pairs WHERE section = 'I94MODE' AND TRY_CAST(code AS INTEGER) IS NOT NULL GROUP BY 1),
p AS (SELECT TRY_CAST(i94mon AS INTEGER) AS month_id, TRY_CAST(i94mode AS INTEGER) AS mode, count(*) AS records
      FROM arrival_records WHERE i94yr = 2016 GROUP BY ALL)
SELECT month_id, p.mode, trim(m.label), CAST(records AS BIGINT), records / sum(records) OVER (PARTITION BY month_id)
FROM p LEFT JOIN m USING (mode)
""",
    "arrivals_by_airport_type": LOADED + """
SELECT d.dst_airport_type_id, d.dst_airport_type, d.dst_airport_international, CAST(count(*) AS BIGINT)
FROM loaded LEFT JOIN port_destinations d USING (port_id) GROUP BY ALL
""",
    "extend_route_dim": LOADED + f"""
SELECT {_key_sql('airline', 'flight_number', 'port_id')}, airline, flight_number, port_id, {ROUTE_ATTRS}
FROM (SELECT DISTINCT airline, flight_number, port_id FROM loaded) LEFT JOIN port_destinations USING (port_id)
""",
    "extend_visitor_dim": LOADED + f"""
, k AS (SELECT DISTINCT citizenship_id, residence_id, age_id, gender_id, visa_id, stay_id, address_id FROM loaded),
c AS (SELECT country_id, min(country) AS country FROM countries WHERE country_id IS NOT NULL GROUP BY 1)
SELECT {_key_sql('citizenship_id', 'residence_id', 'age_id', 'gender_id', 'visa_id', 'stay_id', 'address_id')},
       citizenship_id, residence_id, age_id, gender_id, visa_id, stay_id, address_id, ci.country, re.country,
       CASE age_id WHEN 0 THEN 'Preschool (-7)' WHEN 1 THEN 'Gen Z (7-22)' WHEN 2 THEN 'Millennial (23-38)'
                   WHEN 3 THEN 'Gen X (40-54)' WHEN 4 THEN 'Boomer (55-75)' WHEN 5 THEN 'Senior (>75)'
                   WHEN 9 THEN 'UNKNOWN' END,
       CASE gender_id WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE gender_id END,
       CASE visa_id WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' ELSE CAST(visa_id AS VARCHAR) END,
       CASE stay_id WHEN 0 THEN '1 day' WHEN 1 THEN '2-7 days' WHEN 2 THEN '8-30 days' WHEN 3 THEN '>30 days'
                    WHEN 4 THEN 'not departed' WHEN 9 THEN 'UNKNOWN' END,
       st.name, st.type_id, st.type, cl.climate_id, cl.climate
FROM k LEFT JOIN c ci ON ci.country_id = citizenship_id LEFT JOIN c re ON re.country_id = residence_id
LEFT JOIN states st ON st.state_id = address_id LEFT JOIN climates cl ON cl.state_id = address_id
""",
    "top_origin_by_state": LOADED + """
, named AS (
  SELECT d.dst_state_name, c.country AS residence FROM loaded l
  LEFT JOIN port_destinations d USING (port_id)
  LEFT JOIN (SELECT country_id, min(country) AS country FROM countries WHERE country_id IS NOT NULL GROUP BY 1) c
    ON c.country_id = l.residence_id),
agg AS (SELECT dst_state_name, residence, count(*) AS count FROM named GROUP BY ALL)
SELECT dst_state_name, residence, CAST(count AS BIGINT), CAST(rk AS INTEGER) FROM
  (SELECT *, rank() OVER (PARTITION BY dst_state_name ORDER BY count DESC) AS rk FROM agg) WHERE rk = 1
""",
    "arrivals_by_month_state": LOADED + """
, s AS (SELECT month_id, d.dst_state_name, count(*) AS visitors FROM loaded LEFT JOIN port_destinations d USING (port_id)
        GROUP BY ALL)
SELECT month_id, dst_state_name, CAST(visitors AS BIGINT), visitors / sum(visitors) OVER (PARTITION BY month_id) FROM s
""",
    "weekend_share_by_state": LOADED + """
SELECT d.dst_state_name, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE isodow(arrival_date) >= 6) AS BIGINT),
       count(*) FILTER (WHERE isodow(arrival_date) >= 6) / count(*)
FROM loaded LEFT JOIN port_destinations d USING (port_id) GROUP BY ALL
""",
    "arrivals_rollup": LOADED + """
SELECT CAST(grouping(d.dst_state_id, visa_id, age_id) AS INTEGER) AS level, d.dst_state_id, visa_id, age_id,
       CAST(count(*) AS BIGINT)
FROM loaded LEFT JOIN port_destinations d USING (port_id) GROUP BY CUBE (d.dst_state_id, visa_id, age_id)
""",
    "unmatched_port_traffic": LOADED + """
, per AS (SELECT port_id, count(*) AS visitors FROM loaded GROUP BY ALL),
tot AS (SELECT sum(visitors) AS t FROM per)
SELECT port_id, CASE WHEN port_id IN (SELECT port_id FROM ports) THEN 'no_airport' ELSE 'unknown_port' END,
       CAST(visitors AS BIGINT), visitors / (SELECT t FROM tot)
FROM per WHERE port_id NOT IN (SELECT port_id FROM ports_to_airports)
""",
    "visitor_mix_by_residence": LOADED + """
, m AS (SELECT c.country AS residence, age_id, count(*) AS visitors FROM loaded
        LEFT JOIN (SELECT country_id, min(country) AS country FROM countries WHERE country_id IS NOT NULL GROUP BY 1) c
        ON c.country_id = residence_id GROUP BY ALL)
SELECT residence, age_id,
       CASE age_id WHEN 0 THEN 'Preschool (-7)' WHEN 1 THEN 'Gen Z (7-22)' WHEN 2 THEN 'Millennial (23-38)'
                   WHEN 3 THEN 'Gen X (40-54)' WHEN 4 THEN 'Boomer (55-75)' WHEN 5 THEN 'Senior (>75)'
                   WHEN 9 THEN 'UNKNOWN' END,
       CAST(visitors AS BIGINT), visitors / sum(visitors) OVER (PARTITION BY residence)
FROM m
""",
    "arrivals_by_climate": LOADED + """
SELECT c.climate, age_id, CAST(count(*) AS BIGINT) FROM loaded LEFT JOIN climates c ON c.state_id = address_id
GROUP BY ALL
""",
    "arrivals_by_city_size": LOADED + """
SELECT d.dst_size_id, min(d.dst_size), CAST(count(*) AS BIGINT), avg(age)
FROM loaded LEFT JOIN port_destinations d USING (port_id) GROUP BY d.dst_size_id
""",
    "coverage_gap": """
WITH air AS (SELECT * FROM arrival_records WHERE i94mode = 1),
l AS (
  SELECT 'i94port' AS column_name, i94port AS code FROM air
  UNION ALL SELECT 'i94cit', CAST(TRY_CAST(trunc(i94cit) AS INTEGER) AS VARCHAR) FROM air
  UNION ALL SELECT 'i94res', CAST(TRY_CAST(trunc(i94res) AS INTEGER) AS VARCHAR) FROM air
  UNION ALL SELECT 'i94addr', i94addr FROM air)
SELECT column_name, code, CAST(count(*) AS BIGINT) FROM l
WHERE code IS NOT NULL AND NOT (
  (column_name = 'i94port' AND code IN (SELECT port_id FROM ports)) OR
  (column_name IN ('i94cit', 'i94res') AND code IN (SELECT CAST(country_id AS VARCHAR) FROM countries WHERE country_id IS NOT NULL)) OR
  (column_name = 'i94addr' AND code IN (SELECT state_id FROM states)))
GROUP BY ALL
""",
    "profile_funnel": """
WITH r AS (
  SELECT *, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS ad FROM arrival_records WHERE i94yr = 2016),
f AS (SELECT
  true AS s1,
  i94mode = 1 AS s2,
  year(ad) = i94yr AND month(ad) = i94mon AS s3,
  airline IS NOT NULL AND fltno IS NOT NULL AS s4,
  i94port IN (SELECT port_id FROM ports) AS s5,
  TRY_CAST(trunc(i94res) AS INTEGER) IN (SELECT country_id FROM countries WHERE country_id IS NOT NULL) AS s6,
  i94addr IN (SELECT state_id FROM states) AS s7 FROM r)
SELECT * FROM (VALUES
  (1, 'all', (SELECT count(*) FROM f)),
  (2, 'air', (SELECT count(*) FROM f WHERE s2)),
  (3, 'in_month', (SELECT count(*) FROM f WHERE s2 AND s3)),
  (4, 'has_flight', (SELECT count(*) FROM f WHERE s2 AND s3 AND s4)),
  (5, 'known_port', (SELECT count(*) FROM f WHERE s2 AND s3 AND s4 AND s5)),
  (6, 'known_residence', (SELECT count(*) FROM f WHERE s2 AND s3 AND s4 AND s5 AND s6)),
  (7, 'known_address', (SELECT count(*) FROM f WHERE s2 AND s3 AND s4 AND s5 AND s6 AND s7)))
""",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def env(request, spark):
    folder = os.path.join(data_dir(), request.param)
    lk = LookupSet(Inputs(spark, folder))
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    tables = {
        "port_destinations": lk.checked("port_destinations").df,
        "countries": lk.checked("countries").df,
        "climates": lk.checked("climates").df,
        "ports": lk.checked("ports").df,
        "ports_to_airports": lk.checked("ports_to_airports").df,
        "states": lk.checked("states").df,
        "code_pairs": lk.checked("code_pairs").df,
    }
    for name, df in tables.items():
        pdf = df.toPandas()
        con.register(f"{name}_pdf", pdf)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_pdf")
    return folder, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_with_lookups(spark, env, name):
    folder, con = env
    got = normalized(getattr(Q, name)(spark, folder).collect())
    want = normalized(con.execute(SQL[name]).fetchall())
    assert got == want
