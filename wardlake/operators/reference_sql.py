"""DuckDB SQL that states, independently of Spark, what each report returns.

Each constant is a complete query over the raw tables registered as views under
their own names (patients, providers, encounters, diagnoses, claims,
claim_updates). The test suite runs them with DuckDB and compares the rows with
the Spark jobs. Shared steps (staging, length of stay, the readmission chain)
are common table expressions spelled out once below.
"""

from __future__ import annotations


def _parse(c: str) -> str:
    """Strict two-layout admission date parse, the SQL twin of parse_admission_date."""
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def _mean1(total: str, n: str) -> str:
    """Half-up one-place mean in integer arithmetic, as double."""
    return (f"CAST(sign({total}) * ((20 * abs({total}) + {n}) // (2 * {n})) AS DOUBLE) / 10")


def _money(c: str) -> str:
    return f"CAST(round(sum({c}), 2) AS DOUBLE)"


def _amt(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(12,2))"


STAGED_CTE = f"""
staged AS (
  SELECT DISTINCT ON (encounter_id) encounter_id, patient_id, discharge_date, admission_type,
         discharge_disposition, attending_provider_id, {_parse('admission_date')} AS admission_date
  FROM encounters),
los AS (
  SELECT encounter_id, patient_id, admission_type, admission_date,
         TRY_CAST(trim(discharge_date) AS DATE) AS discharge_date,
         CAST(datediff('day', admission_date, TRY_CAST(trim(discharge_date) AS DATE)) AS INTEGER)
           AS length_of_stay_days
  FROM staged),
prev AS (
  SELECT encounter_id, patient_id, admission_date, discharge_date,
         lag(discharge_date) OVER (PARTITION BY patient_id
                                   ORDER BY admission_date ASC NULLS FIRST, encounter_id) AS prev_discharge_date
  FROM los),
gap AS (
  SELECT *, CAST(datediff('day', prev_discharge_date, admission_date) AS INTEGER) AS days_since_prev_discharge
  FROM prev),
risk AS (
  SELECT *, coalesce(days_since_prev_discharge <= 30, false) AS is_30_day_readmission FROM gap),
primary_dx AS (SELECT * FROM diagnoses WHERE is_primary = 'true'),
typed_claims AS (
  SELECT claim_id, encounter_id, patient_id, {_amt('billed_amount')} AS billed_amount,
         {_amt('allowed_amount')} AS allowed_amount, {_amt('paid_amount')} AS paid_amount,
         claim_status, insurance_provider
  FROM claims),
cwd AS (
  SELECT c.claim_id, c.encounter_id, c.insurance_provider, c.claim_status, c.billed_amount,
         c.allowed_amount, c.paid_amount, p.diagnosis_id, p.icd10_code, p.description
  FROM typed_claims c LEFT JOIN primary_dx p ON c.encounter_id = p.encounter_id),
swd AS (
  SELECT l.encounter_id, l.admission_type, l.length_of_stay_days, p.diagnosis_id, p.icd10_code, p.description
  FROM los l LEFT JOIN primary_dx p ON l.encounter_id = p.encounter_id)"""


def _with(body: str) -> str:
    return f"WITH {STAGED_CTE}\n{body}"


CATALOG_SCAN = "SELECT * FROM encounters"
NORMALIZE_DATES = f"SELECT encounter_id, admission_date AS admission_date_text, {_parse('admission_date')} AS admission_date FROM encounters"
DEDUP_ENCOUNTERS = "SELECT DISTINCT ON (encounter_id) * FROM encounters"
STAGE_ENCOUNTERS = _with("SELECT * FROM staged")
STAGE_PATIENTS = "SELECT * FROM patients"
STAGE_PASSTHROUGH = "SELECT * FROM claims"
PARQUET_OVERWRITE = "SELECT * FROM claims"
CSV_ROUNDTRIP = ("SELECT diagnosis_id, encounter_id, nullif(icd10_code, '') AS icd10_code, "
                 "nullif(description, '') AS description, nullif(is_primary, '') AS is_primary FROM diagnoses")
INGEST_RAW_CSV = ("SELECT encounter_id, patient_id, nullif(admission_date, '') AS admission_date, "
                  "nullif(discharge_date, '') AS discharge_date, nullif(admission_type, '') AS admission_type, "
                  "nullif(discharge_disposition, '') AS discharge_disposition, "
                  "nullif(attending_provider_id, '') AS attending_provider_id FROM encounters")
INCREMENTAL_ENCOUNTER_UPSERT = STAGE_ENCOUNTERS
STREAM_ENCOUNTER_STAGING = STAGE_ENCOUNTERS

STAGE_RAW_TABLES = """
SELECT 'raw' AS zone, 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'raw', 'providers', count(*) FROM providers
UNION ALL SELECT 'raw', 'encounters', count(*) FROM encounters
UNION ALL SELECT 'raw', 'diagnoses', count(*) FROM diagnoses
UNION ALL SELECT 'raw', 'claims', count(*) FROM claims
UNION ALL SELECT 'staging', 'patients', count(*) FROM patients
UNION ALL SELECT 'staging', 'providers', count(*) FROM providers
UNION ALL SELECT 'staging', 'encounters', count(DISTINCT encounter_id) FROM encounters
UNION ALL SELECT 'staging', 'diagnoses', count(*) FROM diagnoses
UNION ALL SELECT 'staging', 'claims', count(*) FROM claims"""

_MART_COUNTS = """
SELECT 'curated' AS zone, 'readmission_risk' AS table_name, count(*) AS row_count FROM risk
UNION ALL SELECT 'curated', 'claims_cost_summary', count(*) FROM
  (SELECT DISTINCT icd10_code, description, insurance_provider FROM cwd)
UNION ALL SELECT 'curated', 'los_by_diagnosis', count(*) FROM
  (SELECT DISTINCT icd10_code, description, admission_type FROM swd WHERE length_of_stay_days IS NOT NULL)"""

BUILD_CURATED_MARTS = _with(_MART_COUNTS + """
UNION ALL SELECT 'curated', 'readmission_risk_flagged', count(*) FROM risk WHERE is_30_day_readmission
UNION ALL SELECT 'staging', 'encounters', count(*) FROM staged
UNION ALL SELECT 'staging', 'claims', count(*) FROM claims
UNION ALL SELECT 'staging', 'diagnoses', count(*) FROM diagnoses""")

REFRESH_RAW_TO_CURATED = _with(_MART_COUNTS + """
UNION ALL SELECT 'staging', 'patients', count(*) FROM patients
UNION ALL SELECT 'staging', 'providers', count(*) FROM providers
UNION ALL SELECT 'staging', 'encounters', count(*) FROM staged
UNION ALL SELECT 'staging', 'diagnoses', count(*) FROM diagnoses
UNION ALL SELECT 'staging', 'claims', count(*) FROM claims""")

ROW_COUNT_AUDIT = _with(_MART_COUNTS + """
UNION ALL SELECT 'raw', 'patients', count(*) FROM patients
UNION ALL SELECT 'raw', 'providers', count(*) FROM providers
UNION ALL SELECT 'raw', 'encounters', count(*) FROM encounters
UNION ALL SELECT 'raw', 'diagnoses', count(*) FROM diagnoses
UNION ALL SELECT 'raw', 'claims', count(*) FROM claims
UNION ALL SELECT 'staging', 'encounters', count(*) FROM staged
UNION ALL SELECT 'staging', 'diagnoses', count(*) FROM diagnoses
UNION ALL SELECT 'staging', 'claims', count(*) FROM claims""")

LENGTH_OF_STAY = _with("SELECT * FROM los")
COMPLETED_STAYS = _with("SELECT * FROM los WHERE length_of_stay_days IS NOT NULL")
PREVIOUS_DISCHARGE = _with("SELECT * FROM prev")
READMISSION_GAP = _with("SELECT * FROM gap")
READMISSION_RISK = _with("SELECT * FROM risk")
READMISSIONS_ONLY = _with("SELECT * FROM risk WHERE is_30_day_readmission")
READMISSION_COUNTS = _with(
    "SELECT count(*) AS total_encounters, count(*) FILTER (WHERE is_30_day_readmission) AS flagged_readmissions FROM risk")

READMISSION_EPISODES = _with("""
, walk AS (
  SELECT *, row_number() OVER w AS rn,
         sum(CASE WHEN is_30_day_readmission THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM risk WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date ASC NULLS FIRST, encounter_id))
SELECT patient_id, CAST(ep AS INTEGER) AS episode_number,
       first_value(encounter_id) OVER e AS first_encounter_id,
       first_value(admission_date) OVER e AS first_admission_date,
       last_value(discharge_date) OVER (e ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_discharge_date,
       count(*) OVER (PARTITION BY patient_id, ep) AS stays
FROM walk
WINDOW e AS (PARTITION BY patient_id, ep ORDER BY rn)
QUALIFY row_number() OVER e = 1""".replace("\n, walk", ", walk", 1))

CONTINUOUS_INPATIENT_SPELLS = _with("""
, s AS (
  SELECT patient_id, encounter_id, admission_date,
         greatest(coalesce(discharge_date, DATE '2026-01-01'), admission_date) AS e
  FROM los WHERE admission_date IS NOT NULL),
o AS (
  SELECT *, max(e) OVER (PARTITION BY patient_id ORDER BY admission_date, encounter_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end FROM s),
g AS (
  SELECT *, sum(CASE WHEN prior_end IS NULL OR datediff('day', prior_end, admission_date) > 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id ORDER BY admission_date, encounter_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM o)
SELECT patient_id, min(admission_date) AS spell_start, max(e) AS spell_end, count(*) AS stays
FROM g GROUP BY patient_id, spell""")

PRIOR_STAYS_LAST_YEAR = _with("""
SELECT encounter_id, patient_id, admission_date,
       count(*) OVER (PARTITION BY patient_id ORDER BY datediff('day', DATE '1970-01-01', admission_date)
                      RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS prior_stays_365d
FROM staged WHERE admission_date IS NOT NULL""")

DAILY_INPATIENT_CENSUS = _with("""
, days AS (SELECT CAST(d AS DATE) AS census_date
           FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
dated AS (SELECT * FROM los WHERE admission_date IS NOT NULL)
SELECT census_date,
  (SELECT count(*) FROM dated s WHERE s.admission_date <= census_date
     AND (s.discharge_date > census_date OR s.discharge_date IS NULL)) AS in_house,
  (SELECT count(*) FROM dated s WHERE s.admission_date = census_date) AS admissions,
  (SELECT count(*) FROM dated s WHERE s.discharge_date = census_date) AS discharges
FROM days""".replace("\n, days", ", days", 1))

OPEN_STAYS_REPORT = _with("""
SELECT l.encounter_id, l.patient_id, l.admission_date,
       CAST(datediff('day', l.admission_date, DATE '2026-01-01') AS INTEGER) AS days_open, s.attending_provider_id
FROM los l JOIN staged s ON l.encounter_id = s.encounter_id WHERE l.discharge_date IS NULL""")

PATIENT_UTILIZATION_SUMMARY = _with("""
, st AS (SELECT patient_id, count(*) AS stays, CAST(sum(length_of_stay_days) AS BIGINT) AS total_los_days,
                min(admission_date) AS first_admission, max(admission_date) AS last_admission
         FROM los GROUP BY patient_id),
cl AS (SELECT patient_id, count(*) AS claims, sum(billed_amount) AS total_billed FROM typed_claims GROUP BY patient_id)
SELECT st.*, coalesce(cl.claims, 0) AS claims, cl.total_billed FROM st LEFT JOIN cl USING (patient_id)"""
                                    .replace("\n, st", ", st", 1))

TOP_PATIENTS_BY_STAYS = _with("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, patient_id) AS INTEGER) AS rank, patient_id, count(*) AS stays
FROM staged GROUP BY patient_id ORDER BY stays DESC, patient_id LIMIT 100""")

PROVIDER_SCORECARD = _with("""
, per AS (SELECT s.attending_provider_id AS pid, count(*) AS stays,
                 count(*) FILTER (WHERE r.is_30_day_readmission) AS readmissions,
                 sum(l.length_of_stay_days) AS t, count(l.length_of_stay_days) AS n
          FROM staged s JOIN risk r USING (encounter_id) JOIN los l USING (encounter_id) GROUP BY 1),
pc AS (SELECT s.attending_provider_id AS pid, count(*) AS claims,
              count(*) FILTER (WHERE c.claim_status = 'Denied') AS denied_claims
       FROM claims c JOIN staged s USING (encounter_id) GROUP BY 1)
SELECT p.provider_id, p.specialty, p.department, coalesce(per.stays, 0) AS stays,
       coalesce(per.readmissions, 0) AS readmissions,
       CASE WHEN per.n > 0 THEN """ + _mean1("per.t", "per.n") + """ END AS avg_los_days,
       coalesce(pc.claims, 0) AS claims, coalesce(pc.denied_claims, 0) AS denied_claims
FROM providers p LEFT JOIN per ON p.provider_id = per.pid LEFT JOIN pc ON p.provider_id = pc.pid"""
                           .replace("\n, per", ", per", 1))

READMISSION_RATE_BY_DIAGNOSIS = _with("""
, codes AS (SELECT DISTINCT encounter_id, icd10_code FROM primary_dx)
SELECT c.icd10_code, count(*) AS encounters, count(*) FILTER (WHERE r.is_30_day_readmission) AS readmissions,
       CAST(count(*) FILTER (WHERE r.is_30_day_readmission) AS DOUBLE) / count(*) AS readmission_rate
FROM risk r LEFT JOIN codes c ON r.encounter_id = c.encounter_id GROUP BY c.icd10_code"""
                                      .replace("\n, codes", ", codes", 1))

READMISSION_RATE_BY_PROVIDER = _with("""
, agg AS (SELECT s.attending_provider_id, count(*) AS encounters,
                 count(*) FILTER (WHERE r.is_30_day_readmission) AS readmissions
          FROM risk r JOIN staged s USING (encounter_id) GROUP BY 1)
SELECT a.attending_provider_id, p.specialty, p.department, a.encounters, a.readmissions,
       CAST(a.readmissions AS DOUBLE) / a.encounters AS readmission_rate
FROM agg a LEFT JOIN providers p ON a.attending_provider_id = p.provider_id""".replace("\n, agg", ", agg", 1))

READMISSION_SAME_DIAGNOSIS = _with("""
, chain AS (SELECT encounter_id, patient_id, is_30_day_readmission,
                   lag(encounter_id) OVER (PARTITION BY patient_id ORDER BY admission_date ASC NULLS FIRST, encounter_id)
                     AS prev_encounter_id FROM risk),
codes AS (SELECT DISTINCT encounter_id, icd10_code FROM primary_dx)
SELECT c.encounter_id, c.patient_id, c.prev_encounter_id, min(a.icd10_code) AS shared_code, count(*) AS shared_codes
FROM chain c JOIN codes a ON a.encounter_id = c.encounter_id
JOIN codes b ON b.encounter_id = c.prev_encounter_id AND b.icd10_code = a.icd10_code
WHERE c.is_30_day_readmission GROUP BY 1, 2, 3""".replace("\n, chain", ", chain", 1))

PRIMARY_DIAGNOSES = "SELECT * FROM diagnoses WHERE is_primary = 'true'"
CLAIMS_WITH_DIAGNOSIS = _with("SELECT * FROM cwd")
STAYS_WITH_DIAGNOSIS = _with("SELECT * FROM swd")

DESCRIPTION_VARIANTS = """
WITH t AS (SELECT icd10_code, description, count(*) AS n FROM diagnoses GROUP BY 1, 2)
SELECT icd10_code, count(*) AS variants, sum(n) AS diagnosis_rows,
       arg_min(description, (-n, description)) AS main_description
FROM t GROUP BY icd10_code HAVING count(*) >= 2"""

DIAGNOSIS_COOCCURRENCE = """
WITH c AS (SELECT DISTINCT encounter_id, icd10_code FROM diagnoses)
SELECT a.icd10_code AS code_a, b.icd10_code AS code_b, count(*) AS encounters
FROM c a JOIN c b ON a.encounter_id = b.encounter_id AND a.icd10_code < b.icd10_code GROUP BY 1, 2"""

DIAGNOSES_PER_STAY_DISTRIBUTION = _with("""
, k AS (SELECT encounter_id, count(DISTINCT icd10_code) AS k FROM diagnoses GROUP BY 1)
SELECT CAST(coalesce(k.k, 0) AS INTEGER) AS n_codes, count(*) AS stays
FROM staged s LEFT JOIN k USING (encounter_id) GROUP BY 1""".replace("\n, k", ", k", 1))

LOS_BY_DIAGNOSIS = _with("""
SELECT icd10_code, description, admission_type,
       """ + _mean1("sum(length_of_stay_days)", "count(*)") + """ AS avg_length_of_stay_days
FROM swd WHERE length_of_stay_days IS NOT NULL GROUP BY 1, 2, 3""")

LOS_PERCENTILES_BY_DIAGNOSIS = _with("""
, r AS (SELECT icd10_code, length_of_stay_days AS v,
               row_number() OVER (PARTITION BY icd10_code ORDER BY length_of_stay_days) AS rn,
               count(*) OVER (PARTITION BY icd10_code) AS n
        FROM swd WHERE length_of_stay_days IS NOT NULL)
SELECT icd10_code, max(n) AS stays,
       CAST(min(v) FILTER (WHERE rn >= (n + 1) // 2) AS INTEGER) AS los_p50,
       CAST(min(v) FILTER (WHERE rn >= (9 * n + 9) // 10) AS INTEGER) AS los_p90
FROM r GROUP BY icd10_code""".replace("\n, r", ", r", 1))

LOS_BY_AGE_BAND = _with("""
, b AS (SELECT patient_id, any_value(""" + _parse("date_of_birth") + """) AS birth FROM patients GROUP BY 1),
a AS (SELECT l.admission_type, l.length_of_stay_days,
             CASE WHEN b.birth IS NULL THEN NULL WHEN b.birth > l.admission_date THEN -1
                  ELSE date_part('year', age(l.admission_date, b.birth)) END AS age
      FROM los l LEFT JOIN b USING (patient_id) WHERE l.length_of_stay_days IS NOT NULL),
c AS (SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN '0-17' WHEN age < 45 THEN '18-44'
                  WHEN age < 65 THEN '45-64' ELSE '65+' END AS age_band, admission_type, length_of_stay_days FROM a)
SELECT age_band, admission_type, count(*) AS stays,
       """ + _mean1("sum(length_of_stay_days)", "count(*)") + """ AS avg_los_days
FROM c GROUP BY 1, 2""".replace("\n, b", ", b", 1))

PROVIDER_LOS_OUTLIERS = _with("""
, codes AS (SELECT DISTINCT encounter_id, icd10_code FROM primary_dx WHERE icd10_code IS NOT NULL),
per AS (SELECT s.attending_provider_id, c.icd10_code, count(*) AS stays,
               CAST(sum(l.length_of_stay_days) AS HUGEINT) AS s,
               CAST(sum(CAST(l.length_of_stay_days AS HUGEINT) * l.length_of_stay_days) AS HUGEINT) AS q
        FROM staged s JOIN los l USING (encounter_id) JOIN codes c USING (encounter_id)
        WHERE l.length_of_stay_days IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT icd10_code, CAST(sum(stays) AS HUGEINT) AS cn, CAST(sum(s) AS HUGEINT) AS cs,
               CAST(sum(q) AS HUGEINT) AS cq FROM per GROUP BY 1),
z AS (SELECT p.*, t.cn, t.cs, t.cn * t.cq - t.cs * t.cs AS spread,
             CAST(t.cn * p.s - t.cs * p.stays AS DOUBLE)
               / sqrt(CAST(p.stays AS DOUBLE) * CAST(t.cn * t.cq - t.cs * t.cs AS DOUBLE)) AS z_score
      FROM per p JOIN tot t USING (icd10_code))
SELECT attending_provider_id, icd10_code, stays, """ + _mean1("s", "stays") + """ AS avg_los_days,
       cn AS code_stays, """ + _mean1("cs", "cn") + """ AS code_avg_los_days, z_score
FROM z WHERE attending_provider_id IS NOT NULL AND stays >= 5 AND spread > 0 AND z_score >= 3.0"""
                              .replace("\n, codes", ", codes", 1))

EPISODE_COST_BY_DIAGNOSIS = _with("""
, walk AS (
  SELECT *, sum(CASE WHEN is_30_day_readmission THEN 0 ELSE 1 END) OVER (
              PARTITION BY patient_id ORDER BY admission_date ASC NULLS FIRST, encounter_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM risk),
fp AS (SELECT encounter_id, arg_min(icd10_code, diagnosis_id) AS code FROM primary_dx GROUP BY 1),
opened AS (SELECT w.patient_id, w.ep, w.encounter_id AS first_id, fp.code FROM walk w LEFT JOIN fp USING (encounter_id)
           WHERE NOT w.is_30_day_readmission),
sizes AS (SELECT patient_id, ep, count(*) AS stays FROM walk GROUP BY 1, 2),
billed AS (SELECT o.code, sum(CASE WHEN c.encounter_id = o.first_id THEN c.billed_amount END) AS first,
                  sum(CASE WHEN c.encounter_id <> o.first_id THEN c.billed_amount END) AS others
           FROM typed_claims c JOIN walk w USING (encounter_id) JOIN opened o ON o.patient_id = w.patient_id AND o.ep = w.ep
           GROUP BY 1),
n AS (SELECT o.code, count(*) AS episodes, count_if(s.stays > 1)::BIGINT AS returned
      FROM opened o JOIN sizes s ON s.patient_id = o.patient_id AND s.ep = o.ep GROUP BY 1)
SELECT n.code AS icd10_code, episodes, returned AS episodes_with_return, coalesce(first, 0) AS first_stay_billed,
       coalesce(others, 0) AS return_billed
FROM n LEFT JOIN billed ON billed.code IS NOT DISTINCT FROM n.code""")

_RETURNS = """
, known AS (SELECT s.attending_provider_id, l.* FROM los l JOIN staged s USING (encounter_id)
            WHERE l.patient_id NOT IN (SELECT patient_id FROM patients WHERE lower(trim(last_name)) = 'unknown')),
done AS (SELECT k.*, (SELECT min(n.admission_date) FROM known n
                      WHERE n.patient_id = k.patient_id AND n.admission_date >= k.discharge_date
                        AND (n.admission_date > k.admission_date
                             OR n.admission_date = k.admission_date AND n.encounter_id > k.encounter_id)) AS return_date
         FROM known k WHERE k.length_of_stay_days IS NOT NULL)"""

RISK_ADJUSTED_READMISSIONS = _with(_RETURNS + """
, b AS (SELECT patient_id, any_value(""" + _parse("date_of_birth") + """) AS birth FROM patients GROUP BY 1),
fp AS (SELECT encounter_id, arg_min(icd10_code, diagnosis_id) AS code FROM primary_dx GROUP BY 1),
g AS (SELECT d.attending_provider_id, left(fp.code, 1) AS chapter, lower(trim(d.admission_type)) AS kind,
             CASE WHEN b.birth IS NULL OR b.birth > d.admission_date THEN 'unknown' ELSE
               CASE WHEN date_part('year', age(d.admission_date, b.birth)) < 18 THEN '0-17'
                    WHEN date_part('year', age(d.admission_date, b.birth)) < 45 THEN '18-44'
                    WHEN date_part('year', age(d.admission_date, b.birth)) < 65 THEN '45-64' ELSE '65+' END END AS band,
             coalesce(d.return_date - d.discharge_date <= 30, false) AS readmitted
      FROM done d LEFT JOIN b USING (patient_id) LEFT JOIN fp USING (encounter_id)
      WHERE d.discharge_date <= (SELECT max(admission_date) FROM staged) - 30),
r AS (SELECT *, avg(readmitted::INT) OVER (PARTITION BY chapter, kind, band) AS risk FROM g)
SELECT attending_provider_id, count(*) AS stays, count_if(readmitted)::BIGINT AS readmitted, sum(risk) AS expected,
       CASE WHEN sum(risk) > 0 THEN count_if(readmitted) / sum(risk) END AS ratio
FROM r GROUP BY 1""")

TIME_TO_READMISSION_CURVE = _with(_RETURNS + """
, latest AS (SELECT max(admission_date) AS day FROM staged),
w AS (SELECT lower(trim(admission_type)) AS admission_type, return_date IS NOT NULL AS came_back,
             coalesce(return_date, (SELECT day FROM latest)) - discharge_date AS time
      FROM done WHERE discharge_date <= (SELECT day FROM latest)),
c AS (SELECT k.admission_type, d.day, (SELECT count(*) FROM w WHERE w.admission_type = k.admission_type AND time >= d.day) AS at_risk,
             (SELECT count(*) FROM w WHERE w.admission_type = k.admission_type AND came_back AND time = d.day) AS returned
      FROM (SELECT DISTINCT admission_type FROM w) k, (SELECT unnest(range(91))::INT AS day) d)
SELECT *, 1 - product(CASE WHEN at_risk > 0 THEN 1 - returned / at_risk ELSE 1 END) OVER (
            PARTITION BY admission_type ORDER BY day) AS returned_share FROM c""")

CLAIMS_COST_SUMMARY = _with(f"""
SELECT icd10_code, description, insurance_provider, {_money('billed_amount')} AS total_billed,
       {_money('allowed_amount')} AS total_allowed, {_money('paid_amount')} AS total_paid
FROM cwd GROUP BY 1, 2, 3""")

RECONCILED_CLAIMS_COST_SUMMARY = _with(f"""
, one AS (SELECT encounter_id, arg_min(icd10_code, diagnosis_id) AS icd10_code,
                 arg_min(description, diagnosis_id) AS description FROM primary_dx GROUP BY 1)
SELECT o.icd10_code, o.description, c.insurance_provider, {_money('c.billed_amount')} AS total_billed,
       {_money('c.allowed_amount')} AS total_allowed, {_money('c.paid_amount')} AS total_paid
FROM typed_claims c LEFT JOIN one o USING (encounter_id) GROUP BY 1, 2, 3""".replace("\n, one", ", one", 1))

COST_ROLLUP_BY_CODE_INSURER = _with(f"""
SELECT 'code_insurer' AS level, icd10_code, insurance_provider, {_money('billed_amount')} AS total_billed,
       {_money('paid_amount')} AS total_paid FROM cwd GROUP BY 2, 3
UNION ALL SELECT 'code', icd10_code, NULL, {_money('billed_amount')}, {_money('paid_amount')} FROM cwd GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, {_money('billed_amount')}, {_money('paid_amount')} FROM cwd""")

TOP_DIAGNOSES_BY_COST = _with("""
, t AS (SELECT insurance_provider, icd10_code, sum(billed_amount) AS total
        FROM cwd WHERE icd10_code IS NOT NULL GROUP BY 1, 2)
SELECT insurance_provider, CAST(rank AS INTEGER) AS rank, icd10_code, CAST(total AS DOUBLE) AS total_billed FROM (
  SELECT *, row_number() OVER (PARTITION BY insurance_provider ORDER BY total DESC NULLS LAST, icd10_code) AS rank
  FROM t) WHERE rank <= 5""".replace("\n, t", ", t", 1))

CLAIMS_STATUS_SUMMARY = _with("""
SELECT insurance_provider, claim_status, count(*) AS claims, sum(billed_amount) AS total_billed,
       sum(allowed_amount) AS total_allowed, sum(paid_amount) AS total_paid
FROM typed_claims GROUP BY 1, 2""")

DENIAL_RATE_BY_INSURER = """
SELECT insurance_provider,
       count(*) FILTER (WHERE claim_status IN ('Paid', 'Denied', 'Partially Paid')) AS settled,
       count(*) FILTER (WHERE claim_status = 'Denied') AS denied,
       count(*) FILTER (WHERE claim_status = 'Pending') AS pending,
       CAST(count(*) FILTER (WHERE claim_status = 'Denied') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE claim_status IN ('Paid', 'Denied', 'Partially Paid')), 0) AS denial_rate
FROM claims GROUP BY 1"""

MONTHLY_COST_TREND = _with("""
, m AS (SELECT CAST(date_trunc('month', s.admission_date) AS DATE) AS month, c.insurance_provider,
               sum(c.billed_amount) AS total_billed
        FROM typed_claims c JOIN staged s USING (encounter_id) WHERE s.admission_date IS NOT NULL GROUP BY 1, 2)
SELECT month, insurance_provider, total_billed,
       CAST(sum(total_billed) OVER (PARTITION BY insurance_provider ORDER BY month) AS DECIMAL(22,2)) AS cumulative_billed
FROM m""".replace("\n, m", ", m", 1))

PENDING_CLAIMS_AGING = _with("""
, p AS (SELECT c.insurance_provider, c.billed_amount, l.discharge_date,
               datediff('day', l.discharge_date, DATE '2026-01-01') AS age
        FROM typed_claims c LEFT JOIN los l USING (encounter_id) WHERE c.claim_status = 'Pending')
SELECT insurance_provider,
       CASE WHEN discharge_date IS NULL THEN 'open' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_bucket,
       count(*) AS claims, sum(billed_amount) AS total_billed
FROM p GROUP BY 1, 2""".replace("\n, p", ", p", 1))

CLAIM_AMOUNT_ANOMALIES = _with("""
, r AS (
  SELECT claim_id, claim_status, 'billed_missing' AS rule FROM typed_claims WHERE billed_amount IS NULL OR billed_amount <= 0
  UNION ALL SELECT claim_id, claim_status, 'paid_over_allowed' FROM typed_claims WHERE paid_amount > allowed_amount
  UNION ALL SELECT claim_id, claim_status, 'allowed_over_billed' FROM typed_claims WHERE allowed_amount > billed_amount
  UNION ALL SELECT claim_id, claim_status, 'denied_with_amount' FROM typed_claims WHERE claim_status = 'Denied'
    AND (allowed_amount IS NULL OR allowed_amount <> 0 OR paid_amount IS NULL OR paid_amount <> 0)
  UNION ALL SELECT claim_id, claim_status, 'pending_with_amount' FROM typed_claims WHERE claim_status = 'Pending'
    AND (allowed_amount IS NOT NULL OR paid_amount IS NOT NULL)
  UNION ALL SELECT claim_id, claim_status, 'settled_without_amount' FROM typed_claims
    WHERE claim_status IN ('Paid', 'Partially Paid') AND (allowed_amount IS NULL OR paid_amount IS NULL))
SELECT claim_id, rule, claim_status FROM r""".replace("\n, r", ", r", 1))

PAYER_MIX_BY_DEPARTMENT = _with("""
, d AS (SELECT p.department, c.insurance_provider
        FROM claims c LEFT JOIN staged s ON c.encounter_id = s.encounter_id
        LEFT JOIN providers p ON p.provider_id = s.attending_provider_id),
g AS (SELECT department, insurance_provider, count(*) AS claims FROM d GROUP BY 1, 2)
SELECT department, insurance_provider, claims,
       CAST(claims AS DOUBLE) / sum(claims) OVER (PARTITION BY department) AS share FROM g""".replace("\n, d", ", d", 1))

CLAIM_LATEST_STATUS_AS_OF = """
WITH m AS (SELECT DISTINCT * FROM claim_updates WHERE received_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
l AS (SELECT claim_id, arg_max(update_id, (updated_at, update_id)) AS update_id,
             arg_max(claim_status, (updated_at, update_id)) AS status FROM m GROUP BY 1)
SELECT c.claim_id, CASE WHEN l.update_id IS NULL THEN c.claim_status ELSE l.status END AS claim_status,
       CASE WHEN l.update_id IS NULL THEN 'claim' ELSE 'update' END AS source, l.update_id
FROM claims c LEFT JOIN l USING (claim_id)"""

CLAIM_SETTLEMENT_LAG = _with("""
, f AS (SELECT claim_id, min(updated_at) AS first_settled_at FROM claim_updates WHERE claim_status <> 'Pending' GROUP BY 1)
SELECT c.claim_id, c.insurance_provider, f.first_settled_at, l.discharge_date,
       CAST(datediff('day', l.discharge_date, CAST(f.first_settled_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days
FROM claims c JOIN f USING (claim_id) LEFT JOIN los l ON l.encounter_id = c.encounter_id""".replace("\n, f", ", f", 1))

MERGE_CLAIM_UPDATES = _with("""
, m AS (SELECT DISTINCT * FROM claim_updates),
l AS (SELECT claim_id, arg_max(update_id, (updated_at, update_id)) AS uid FROM m GROUP BY 1),
lm AS (SELECT m.* FROM m JOIN l ON m.claim_id = l.claim_id AND m.update_id = l.uid)
SELECT c.claim_id, c.encounter_id, c.patient_id, c.billed_amount,
       CASE WHEN lm.update_id IS NULL THEN c.allowed_amount ELSE TRY_CAST(lm.allowed_amount AS DECIMAL(12,2)) END AS allowed_amount,
       CASE WHEN lm.update_id IS NULL THEN c.paid_amount ELSE TRY_CAST(lm.paid_amount AS DECIMAL(12,2)) END AS paid_amount,
       CASE WHEN lm.update_id IS NULL THEN c.claim_status ELSE lm.claim_status END AS claim_status,
       c.insurance_provider, lm.update_id AS last_update_id, lm.updated_at AS last_updated_at
FROM typed_claims c LEFT JOIN lm USING (claim_id)""".replace("\n, m", ", m", 1))

CLAIM_STATUS_HISTORY = """
WITH m AS (SELECT DISTINCT * FROM claim_updates WHERE claim_id IN (SELECT claim_id FROM claims))
SELECT claim_id, update_id, claim_status, TRY_CAST(allowed_amount AS DECIMAL(12,2)) AS allowed_amount,
       TRY_CAST(paid_amount AS DECIMAL(12,2)) AS paid_amount, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY claim_id ORDER BY updated_at, update_id) AS valid_to,
       lead(updated_at) OVER (PARTITION BY claim_id ORDER BY updated_at, update_id) IS NULL AS is_current
FROM m"""

STREAM_CLAIM_STATUS_LATEST = """
WITH m AS (SELECT DISTINCT * FROM claim_updates)
SELECT claim_id, arg_max(update_id, (updated_at, update_id)) AS update_id,
       arg_max(claim_status, (updated_at, update_id)) AS claim_status,
       TRY_CAST(arg_max(allowed_amount, (updated_at, update_id)) AS DECIMAL(12,2)) AS allowed_amount,
       TRY_CAST(arg_max(paid_amount, (updated_at, update_id)) AS DECIMAL(12,2)) AS paid_amount,
       max(updated_at) AS updated_at, count(DISTINCT update_id) AS messages
FROM m GROUP BY claim_id"""

STREAM_HOURLY_CLAIM_UPDATES = """
WITH m AS (SELECT DISTINCT update_id, claim_id, date_trunc('hour', updated_at AT TIME ZONE 'UTC') AS h FROM claim_updates)
SELECT h AS window_start, h + INTERVAL 1 HOUR AS window_end, count(DISTINCT update_id) AS messages,
       count(DISTINCT claim_id) AS claims FROM m GROUP BY h"""

STREAM_DAILY_ADMISSIONS = f"""
SELECT {_parse('admission_date')} AS admission_date, count(DISTINCT encounter_id) AS admissions
FROM encounters WHERE {_parse('admission_date')} IS NOT NULL GROUP BY 1"""

VALIDATE_RAW_TABLES = """
WITH pk AS (SELECT DISTINCT patient_id FROM patients),
pr AS (SELECT DISTINCT provider_id FROM providers),
ek AS (SELECT DISTINCT encounter_id FROM encounters),
typed AS (SELECT *, TRY_CAST(billed_amount AS DECIMAL(12,2)) AS b, TRY_CAST(allowed_amount AS DECIMAL(12,2)) AS a,
                 TRY_CAST(paid_amount AS DECIMAL(12,2)) AS p FROM claims),
npi AS (SELECT npi_number, count(*) AS n FROM providers GROUP BY 1)
SELECT 'patients' AS table_name, 'repeated_key' AS rule, count(*) - count(DISTINCT patient_id) AS violations FROM patients
UNION ALL SELECT 'encounters', 'repeated_key', count(*) - count(DISTINCT encounter_id) FROM encounters
UNION ALL SELECT 'encounters', 'bad_admission_date', count(*) FROM encounters WHERE """ + _parse("admission_date") + """ IS NULL
UNION ALL SELECT 'encounters', 'open_stay', count(*) FROM encounters WHERE discharge_date IS NULL OR discharge_date = ''
UNION ALL SELECT 'encounters', 'unknown_patient', count(*) FROM encounters e WHERE NOT EXISTS (SELECT 1 FROM pk WHERE pk.patient_id = e.patient_id)
UNION ALL SELECT 'encounters', 'unknown_provider', count(*) FROM encounters e WHERE attending_provider_id IS NULL
  OR NOT EXISTS (SELECT 1 FROM pr WHERE pr.provider_id = e.attending_provider_id)
UNION ALL SELECT 'diagnoses', 'unknown_encounter', count(*) FROM diagnoses d WHERE NOT EXISTS (SELECT 1 FROM ek WHERE ek.encounter_id = d.encounter_id)
UNION ALL SELECT 'diagnoses', 'bad_is_primary', count(*) FROM diagnoses WHERE is_primary IS NULL OR is_primary NOT IN ('true', 'false')
UNION ALL SELECT 'claims', 'unknown_encounter', count(*) FROM claims c WHERE NOT EXISTS (SELECT 1 FROM ek WHERE ek.encounter_id = c.encounter_id)
UNION ALL SELECT 'claims', 'bad_amount', count(*) FROM typed WHERE (billed_amount <> '' AND b IS NULL)
  OR (allowed_amount <> '' AND a IS NULL) OR (paid_amount <> '' AND p IS NULL)
UNION ALL SELECT 'claims', 'amount_order', count(*) FROM typed WHERE coalesce(p > a OR a > b, false)
UNION ALL SELECT 'providers', 'repeated_npi', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM npi"""

ORPHAN_REFERENCE_REPORT = """
SELECT DISTINCT 'encounter_patient' AS relation, encounter_id AS child_id, CAST(patient_id AS VARCHAR) AS missing_value
FROM encounters e WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id)
UNION ALL SELECT DISTINCT 'encounter_provider', encounter_id, attending_provider_id FROM encounters e
WHERE attending_provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = e.attending_provider_id)
UNION ALL SELECT DISTINCT 'diagnosis_encounter', diagnosis_id, CAST(encounter_id AS VARCHAR) FROM diagnoses d
WHERE encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = d.encounter_id)
UNION ALL SELECT DISTINCT 'claim_encounter', claim_id, CAST(encounter_id AS VARCHAR) FROM claims c
WHERE encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = c.encounter_id)
UNION ALL SELECT DISTINCT 'update_claim', update_id, CAST(claim_id AS VARCHAR) FROM claim_updates u
WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.claim_id = u.claim_id)"""

DUPLICATE_ENCOUNTER_REPORT = """
SELECT encounter_id, count(*) AS copies,
       count(DISTINCT (patient_id, admission_date, discharge_date, admission_type, discharge_disposition,
                       attending_provider_id)) = 1 AS identical
FROM encounters GROUP BY encounter_id HAVING count(*) > 1"""

QUARANTINE_BAD_ENCOUNTERS = f"""
WITH c AS (
  SELECT e.*, CASE WHEN {_parse('e.admission_date')} IS NULL THEN 'bad_admission_date'
    WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id) THEN 'unknown_patient'
    WHEN TRY_CAST(trim(e.discharge_date) AS DATE) < {_parse('e.admission_date')} THEN 'discharge_before_admission'
    END AS reason FROM encounters e)
SELECT * FROM c WHERE reason IS NOT NULL"""

ENCOUNTER_FACT_EXPORT = _with("""
, pi AS (SELECT patient_id, min(insurance_provider) AS patient_insurer FROM patients GROUP BY 1),
pr AS (SELECT provider_id, min({'specialty': specialty, 'department': department}) AS u FROM providers GROUP BY 1),
fp AS (SELECT encounter_id, arg_min(icd10_code, diagnosis_id) AS primary_code FROM primary_dx GROUP BY 1),
cb AS (SELECT encounter_id, count(*) AS claims, sum(billed_amount) AS total_billed FROM typed_claims GROUP BY 1)
SELECT r.encounter_id, r.patient_id, r.admission_date, r.discharge_date, l.length_of_stay_days, l.admission_type,
       s.attending_provider_id, p.u.specialty, p.u.department, pi.patient_insurer, fp.primary_code,
       coalesce(cb.claims, 0) AS claims, cb.total_billed, r.is_30_day_readmission
FROM risk r JOIN los l USING (encounter_id) JOIN staged s USING (encounter_id)
LEFT JOIN pi ON pi.patient_id = r.patient_id LEFT JOIN pr p ON p.provider_id = s.attending_provider_id
LEFT JOIN fp ON fp.encounter_id = r.encounter_id LEFT JOIN cb ON cb.encounter_id = r.encounter_id""".replace(
    "\n, pi", ", pi", 1))

DENSE_IDS = _with("""
SELECT encounter_id, admission_date,
       row_number() OVER (ORDER BY admission_date ASC NULLS FIRST, encounter_id) AS row_id FROM staged""")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query this module states."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and isinstance(sql, str) and not name.startswith("_") and not name.endswith("_CTE")}
