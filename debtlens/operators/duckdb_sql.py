"""Reference SQL, in DuckDB's dialect, for the queries whose result SQL can state.

Each constant is one self-contained SELECT over the raw tables registered as
views named ``income_forms``, ``debt_records`` and ``landed_files``. They are an
independent second formulation of the rules, used by the tests to check the
Spark jobs; the Spark jobs never run them.
"""

from __future__ import annotations

# Accented capitals folded in department names, and their plain letters.
_ACCENTS_FROM = "ÁÀÃÂÉÊÍÓÔÕÚÜÇ"
_ACCENTS_TO = "AAAAEEIOOOUUC"
# Accepted creditor categories.
_CREDITOR_TYPES = "'banco', 'cartao', 'varejo', 'servico_publico'"


def _clean_id(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def _money(c: str) -> str:
    bare = f"replace(replace({c}, 'R$', ''), ' ', '')"
    dotted = f"(CASE WHEN contains({bare}, ',') THEN replace(replace({bare}, '.', ''), ',', '.') ELSE {bare} END)"
    return (
        f"(CASE WHEN regexp_full_match({dotted}, '-?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({dotted}, '^(-?[0-9]+([.][0-9]{{1,2}})?)', 1) AS DECIMAL(18,2)) END)"
    )


# Every day of two centuries in each accepted spelling: a text is a date if it is in this table.
_CALENDAR = """(
  SELECT CAST(day AS DATE) AS day,
         unnest([y || '-' || m || '-' || d, d || '/' || m || '/' || y, y || '/' || m || '/' || d]) AS spelling
  FROM (SELECT day, CAST(year(day) AS VARCHAR) AS y, lpad(CAST(month(day) AS VARCHAR), 2, '0') AS m,
               lpad(CAST(day(day) AS VARCHAR), 2, '0') AS d
        FROM range(TIMESTAMP '1900-01-01', TIMESTAMP '2100-01-01', INTERVAL 1 DAY) AS days(day)))"""


def _period(c: str) -> str:
    return f"(SELECT any_value(calendar.day) FROM {_CALENDAR} AS calendar WHERE calendar.spelling = {c})"


def _department(c: str) -> str:
    return f"translate(upper(trim({c}, ' ')), '{_ACCENTS_FROM}', '{_ACCENTS_TO}')"


def _category(c: str) -> str:
    lowered = f"lower(trim({c}, ' '))"
    return f"(CASE WHEN {lowered} = 'cartão' THEN 'cartao' ELSE {lowered} END)"


def _int32(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


_LAYERS = f"""
typed_forms AS (
  SELECT source_file, {_clean_id('person_id')} AS person_id, {_period('period')} AS period,
         {_department('department')} AS department, {_money('net_income')} AS net_income,
         {_money('basic_expense')} AS basic_expense
  FROM income_forms
),
staged_forms AS (
  SELECT *, coalesce(person_id IS NOT NULL AND period IS NOT NULL AND net_income > 0
                     AND basic_expense >= 0, false) AS is_valid
  FROM typed_forms
),
typed_debts AS (
  SELECT source_file, {_clean_id('debt_id')} AS debt_id, {_clean_id('person_id')} AS person_id,
         trim(creditor, ' ') AS creditor, {_category('creditor_type')} AS creditor_type,
         {_money('balance')} AS balance, {_money('instalment')} AS instalment,
         {_int32('instalment_count')} AS instalment_count
  FROM debt_records
),
staged_debts AS (
  SELECT *, count(*) OVER (PARTITION BY debt_id) AS id_occurrences,
         coalesce(debt_id IS NOT NULL AND person_id IS NOT NULL AND balance > 0 AND instalment >= 0
                  AND creditor_type IN ({_CREDITOR_TYPES}), false) AS is_valid
  FROM typed_debts
),
valid_forms AS (
  SELECT source_file, person_id, period, department, net_income, basic_expense
  FROM staged_forms WHERE is_valid
),
admitted AS (
  SELECT source_file, debt_id, person_id, creditor, creditor_type, balance, instalment, instalment_count
  FROM staged_debts WHERE is_valid AND id_occurrences = 1
),
form_quarantine AS (
  SELECT *, CASE WHEN person_id IS NULL THEN 'servidor_id_ausente'
                 WHEN period IS NULL THEN 'mes_referencia_invalido'
                 WHEN net_income IS NULL OR net_income <= 0 THEN 'renda_invalida'
                 WHEN basic_expense IS NULL OR basic_expense < 0 THEN 'despesa_basica_invalida' END AS reason
  FROM staged_forms WHERE NOT is_valid
),
debt_quarantine AS (
  SELECT *, CASE WHEN debt_id IS NULL THEN 'divida_id_ausente'
                 WHEN person_id IS NULL THEN 'servidor_id_ausente'
                 WHEN id_occurrences > 1 THEN 'divida_id_duplicado'
                 WHEN balance IS NULL OR balance <= 0 THEN 'saldo_invalido'
                 WHEN instalment IS NULL OR instalment < 0 THEN 'parcela_invalida'
                 WHEN creditor_type IS NULL OR creditor_type NOT IN ({_CREDITOR_TYPES})
                   THEN 'tipo_credor_invalido' END AS reason
  FROM staged_debts WHERE NOT is_valid OR id_occurrences > 1
),
facts AS (
  SELECT d.debt_id, d.person_id, f.period, f.department, d.creditor, d.creditor_type, d.balance,
         d.instalment, f.net_income, f.basic_expense
  FROM admitted d JOIN valid_forms f ON d.person_id = f.person_id
),
orphans AS (
  SELECT a.* FROM admitted a WHERE NOT EXISTS (SELECT 1 FROM valid_forms f WHERE f.person_id = a.person_id)
)
"""


def _q(select: str) -> str:
    return "WITH " + _LAYERS.strip() + "\n" + select.strip()


STAGE_FORMS_SQL = _q("SELECT * FROM staged_forms")
STAGE_DEBTS_SQL = _q("SELECT * FROM staged_debts")
VALID_FORMS_SQL = _q("SELECT * FROM valid_forms")
ADMIT_DEBTS_SQL = _q("SELECT * FROM admitted")
QUARANTINE_FORMS_SQL = _q("SELECT * FROM form_quarantine")
QUARANTINE_DEBTS_SQL = _q("SELECT * FROM debt_quarantine")
DEBT_FACTS_SQL = _q("SELECT * FROM facts")
#: From here on, queries that name person_month, proposals or summary expect those derived tables as views.
FILTER_PERIOD_SQL = _q("SELECT * FROM summary WHERE period = DATE '2026-08-01'")
MONTHLY_REPORT_SQL = _q(
    "SELECT * FROM summary WHERE period = DATE '2026-08-01' ORDER BY department, band, creditor_type"
)
ORPHAN_DEBTS_SQL = _q("SELECT * FROM orphans")

NORMALIZE_IDS_SQL = f"""
SELECT raw_id, {_clean_id('raw_id')} AS id FROM (
  SELECT debt_id AS raw_id FROM debt_records UNION SELECT person_id FROM debt_records
  UNION SELECT person_id FROM income_forms)
"""
NORMALIZE_LABELS_SQL = "SELECT DISTINCT creditor AS raw_creditor, trim(creditor, ' ') AS creditor FROM debt_records"
NORMALIZE_MONEY_SQL = f"""
SELECT raw_text, {_money('raw_text')} AS amount FROM (
  SELECT balance AS raw_text FROM debt_records UNION SELECT instalment FROM debt_records
  UNION SELECT net_income FROM income_forms UNION SELECT basic_expense FROM income_forms)
"""
NORMALIZE_DATES_SQL = f"SELECT DISTINCT period AS raw_period, {_period('period')} AS period FROM income_forms"
NORMALIZE_DEPARTMENT_SQL = (
    f"SELECT DISTINCT department AS raw_department, {_department('department')} AS department FROM income_forms"
)
NORMALIZE_CATEGORY_SQL = (
    f"SELECT DISTINCT creditor_type AS raw_creditor_type, {_category('creditor_type')} AS creditor_type "
    "FROM debt_records"
)
NORMALIZE_INTEGERS_SQL = (
    f"SELECT DISTINCT instalment_count AS raw_instalment_count, {_int32('instalment_count')} AS instalment_count "
    "FROM debt_records"
)

DUPLICATE_DEBT_IDS_SQL = f"""
SELECT {_clean_id('debt_id')} AS debt_id, count(*) AS occurrences, count(DISTINCT source_file) AS files
FROM debt_records WHERE {_clean_id('debt_id')} IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""
REPEATED_DEBT_OBJECTS_SQL = """
SELECT source_file, debt_id, person_id, creditor, creditor_type, balance, instalment, instalment_count,
       count(*) AS copies
FROM debt_records GROUP BY ALL HAVING count(*) >= 2
"""
REPEATED_FORMS_SQL = _q("""
SELECT person_id, sum(n)::BIGINT AS forms, count(period) AS periods, max(n) >= 2 AS same_period
FROM (SELECT person_id, period, count(*) AS n FROM valid_forms GROUP BY ALL)
GROUP BY person_id HAVING sum(n) >= 2
""")
QUARANTINE_REASON_COUNTS_SQL = _q("""
SELECT 'forms' AS source, reason, count(*) AS rows FROM form_quarantine GROUP BY reason
UNION ALL
SELECT 'debts', reason, count(*) FROM debt_quarantine GROUP BY reason
""")
BATCH_QUALITY_PROFILE_SQL = _q("""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE is_valid AND id_occurrences = 1) AS admitted,
       count(*) FILTER (WHERE reason = 'divida_id_ausente') AS missing_debt_id,
       count(*) FILTER (WHERE reason = 'servidor_id_ausente') AS missing_person_id,
       count(*) FILTER (WHERE reason = 'divida_id_duplicado') AS duplicated_id,
       count(*) FILTER (WHERE reason = 'saldo_invalido') AS bad_balance,
       count(*) FILTER (WHERE reason = 'parcela_invalida') AS bad_instalment,
       count(*) FILTER (WHERE reason = 'tipo_credor_invalido') AS bad_creditor_type
FROM (SELECT source_file, is_valid, id_occurrences, NULL AS reason FROM staged_debts
      WHERE is_valid AND id_occurrences = 1
      UNION ALL SELECT source_file, is_valid, id_occurrences, reason FROM debt_quarantine)
GROUP BY source_file
""")
BAND_DISTRIBUTION_SQL = _q("""
SELECT period, band, count(*) AS people,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY period) AS share
FROM person_month GROUP BY period, band
""")
CAPACITY_OVERVIEW_SQL = _q("""
SELECT period, count(*) AS people, count(*) FILTER (WHERE capacity = 0) AS zero_capacity,
       count(*) FILTER (WHERE capacity > total_debt) AS capacity_above_debt,
       CAST(sum(least(capacity, total_debt)) AS DECIMAL(38,2)) AS proposed_total,
       CAST(sum(total_debt) AS DECIMAL(38,2)) AS debt_total
FROM person_month GROUP BY period
""")
SETTLEMENT_HORIZON_SQL = _q("""
SELECT person_id, period, department, total_debt, capacity,
       CAST(least(capacity, total_debt) AS DECIMAL(28,2)) AS monthly_payment,
       CASE WHEN capacity > 0 THEN CAST(ceil(total_debt / least(capacity, total_debt)) AS BIGINT) END
         AS months_to_settle
FROM person_month
""")
PERSON_DEBT_PROFILE_SQL = _q("""
SELECT person_id, period, department, count(*) AS debts, count(DISTINCT creditor_type) AS creditor_types,
       CAST(max(balance) AS DOUBLE) / CAST(sum(balance) AS DOUBLE) AS largest_share
FROM facts GROUP BY person_id, period, department
""")
DEPARTMENT_TREND_SQL = _q("""
SELECT *, CAST(total_debt - lag(total_debt) OVER (PARTITION BY department ORDER BY period) AS DECIMAL(38,2))
            AS debt_change
FROM (SELECT department, period, count(*) AS people, CAST(sum(total_debt) AS DECIMAL(38,2)) AS total_debt,
             CAST(sum(capacity) AS DECIMAL(38,2)) AS total_capacity, avg(commitment_pct) AS mean_commitment_pct
      FROM person_month GROUP BY department, period)
""")
PAYMENT_PLAN_PROJECTION_SQL = _q("""
SELECT department, CAST(m AS INTEGER) AS month_offset,
       count(*) FILTER (WHERE total_debt - m * least(capacity, total_debt) > 0) AS people_in_debt,
       CAST(sum(greatest(total_debt - m * least(capacity, total_debt), 0)) AS DECIMAL(38,2)) AS remaining_total
FROM person_month, range(1, 25) AS months(m)
WHERE period = DATE '2026-08-01' AND department IS NOT NULL
GROUP BY department, m
""")
CREDITOR_EXPOSURE_SQL = _q("""
SELECT creditor, count(*) AS debts, count(DISTINCT person_id) AS people,
       CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance, CAST(sum(instalment) AS DECIMAL(28,2)) AS total_instalment,
       count(DISTINCT creditor_type) AS creditor_types
FROM admitted GROUP BY creditor
""")
FILE_CAPTURE_AUDIT_SQL = """
SELECT l.file_name, l.kind, l.batch, l.landings, l.first_landed_at, l.last_landed_at,
       coalesce(CASE WHEN l.kind = 'debts' THEN d.n ELSE f.n END, 0) AS rows
FROM (SELECT file_name, min(kind) AS kind, min(batch) AS batch, count(*) AS landings,
             min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM landed_files GROUP BY file_name) l
LEFT JOIN (SELECT source_file, count(*) AS n FROM debt_records GROUP BY 1) d ON d.source_file = l.file_name
LEFT JOIN (SELECT source_file, count(*) AS n FROM income_forms GROUP BY 1) f ON f.source_file = l.file_name
"""
LATE_BATCHES_SQL = """
WITH files AS (
  SELECT file_name, min(batch) AS batch, min(landed_at) AS first_landed_at
  FROM landed_files WHERE kind = 'debts' GROUP BY file_name
)
SELECT f.file_name, f.batch, f.first_landed_at, l.later_landed_at
FROM files f
JOIN LATERAL (SELECT min(g.first_landed_at) AS later_landed_at FROM files g WHERE g.batch > f.batch) l ON true
WHERE f.first_landed_at > l.later_landed_at
"""
LATE_FORMS_SQL = _q("""
SELECT v.person_id, v.period, v.department, v.source_file, m.landing_month,
       CAST((year(strptime(m.landing_month, '%Y-%m')) * 12 + month(strptime(m.landing_month, '%Y-%m')))
            - (year(v.period) * 12 + month(v.period)) AS INTEGER) AS months_late
FROM valid_forms v
JOIN (SELECT file_name, min(batch) AS landing_month FROM landed_files WHERE kind = 'forms' GROUP BY 1) m
  ON m.file_name = v.source_file
WHERE (year(strptime(m.landing_month, '%Y-%m')) * 12 + month(strptime(m.landing_month, '%Y-%m')))
      - (year(v.period) * 12 + month(v.period)) >= 1
""")
CHECK_NOT_NULL_SQL = _q("""
SELECT 'debt_facts' AS model, 'debt_id' AS column_name, count(*) FILTER (WHERE debt_id IS NULL) AS failures FROM facts
UNION ALL SELECT 'debt_facts', 'person_id', count(*) FILTER (WHERE person_id IS NULL) FROM facts
UNION ALL SELECT 'debt_facts', 'period', count(*) FILTER (WHERE period IS NULL) FROM facts
UNION ALL SELECT 'person_month', 'person_id', count(*) FILTER (WHERE person_id IS NULL) FROM person_month
UNION ALL SELECT 'person_month', 'capacity', count(*) FILTER (WHERE capacity IS NULL) FROM person_month
UNION ALL SELECT 'settlement_summary', 'period', count(*) FILTER (WHERE period IS NULL) FROM summary
UNION ALL SELECT 'settlement_summary', 'proposed_instalment_total',
  count(*) FILTER (WHERE proposed_instalment_total IS NULL) FROM summary
""")
CHECK_UNIQUE_SQL = _q("""
SELECT 'debt_facts' AS model, 'debt_id' AS column_name, debt_id AS value, count(*) AS occurrences
FROM facts WHERE debt_id IS NOT NULL GROUP BY debt_id HAVING count(*) > 1
UNION ALL
SELECT 'person_month', 'person_id', person_id, count(*) FROM person_month
WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
""")
CHECK_ACCEPTED_VALUES_SQL = _q(f"""
SELECT 'debt_facts' AS model, 'creditor_type' AS column_name, creditor_type AS value, count(*) AS rows
FROM facts WHERE creditor_type NOT IN ({_CREDITOR_TYPES}) GROUP BY creditor_type
UNION ALL
SELECT 'person_month', 'band', band, count(*) FROM person_month
WHERE band NOT IN ('0-20%', '20-40%', '40-60%', 'acima de 60%') GROUP BY band
UNION ALL
SELECT 'settlement_summary', 'department', department, count(*) FROM summary
WHERE department NOT IN ('FINANCAS', 'SAUDE', 'EDUCACAO') GROUP BY department
""")
CHECK_RELATIONSHIPS_SQL = _q("""
SELECT debt_id, person_id FROM facts f
WHERE person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staged_forms s WHERE s.person_id = f.person_id)
""")
CHECK_QUARANTINE_DISJOINT_SQL = _q("""
SELECT f.debt_id FROM facts f JOIN debt_quarantine q ON f.debt_id = q.debt_id
""")
CONSERVATION_CHECK_SQL = _q("""
SELECT *, staged = quarantined + admitted AND admitted = orphans + fact_debts AS balanced FROM (
  SELECT (SELECT count(*) FROM staged_debts) AS staged, (SELECT count(*) FROM debt_quarantine) AS quarantined,
         (SELECT count(*) FROM admitted) AS admitted, (SELECT count(*) FROM orphans) AS orphans,
         (SELECT count(DISTINCT debt_id) FROM facts) AS fact_debts)
""")
MARKER_COUNT_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE debt_id = 'REC-TIME-TRAVEL') AS marker_rows FROM debt_records
"""

# Versioned capture: a debt row's round is the batch of its file; rounds in label order.
_ROUNDS = """
debt_files AS (SELECT file_name, min(batch) AS batch FROM landed_files WHERE kind = 'debts' GROUP BY file_name),
rounds AS (SELECT batch, row_number() OVER (ORDER BY batch) - 1 AS version FROM (SELECT DISTINCT batch FROM debt_files)),
debts_with_batch AS (
  SELECT d.source_file, d.debt_id, d.person_id, d.creditor, d.creditor_type, d.balance, d.instalment,
         d.instalment_count, f.batch, r.version AS round_version
  FROM debt_records d JOIN debt_files f ON f.file_name = d.source_file JOIN rounds r ON r.batch = f.batch
)
"""


def _r(select: str) -> str:
    return "WITH " + _ROUNDS.strip() + "\n" + select.strip()


_RAW_WITH_BATCH = (
    "source_file, debt_id, person_id, creditor, creditor_type, balance, instalment, instalment_count, batch"
)
SCAN_FORM_FILES_SQL = """
SELECT source_file, coalesce(person_id, '') AS person_id, coalesce(period, '') AS period,
       coalesce(department, '') AS department, coalesce(net_income, '') AS net_income,
       coalesce(basic_expense, '') AS basic_expense
FROM income_forms
"""
SCAN_DEBT_FILES_SQL = "SELECT * FROM debt_records"
PUBLISH_RAW_SQL = "SELECT * FROM debt_records"
SNAPSHOT_OVERWRITE_SQL = "SELECT * FROM income_forms"
SNAPSHOT_LATEST_SQL = _r(f"SELECT {_RAW_WITH_BATCH} FROM debts_with_batch")
REPLAY_FROM_SNAPSHOT_SQL = SNAPSHOT_LATEST_SQL
RESUME_CAPTURE_SQL = SNAPSHOT_LATEST_SQL
SNAPSHOT_AS_OF_SQL = _r(f"SELECT {_RAW_WITH_BATCH} FROM debts_with_batch WHERE round_version <= 0")
SNAPSHOT_APPEND_SQL = _r(f"SELECT {_RAW_WITH_BATCH} FROM debts_with_batch WHERE round_version <= 1")
CAPTURE_SOURCES_SQL = _r("""
SELECT 'debts' AS table_name, CAST(r.version AS BIGINT) AS version,
       CASE WHEN r.version = 0 THEN 'overwrite' ELSE 'append' END AS mode,
       (SELECT count(*) FROM debts_with_batch d WHERE d.round_version <= r.version) AS row_count
FROM rounds r
UNION ALL
SELECT 'forms', CAST(0 AS BIGINT), 'overwrite', (SELECT count(*) FROM income_forms)
""")
SNAPSHOT_HISTORY_SQL = _r("""
SELECT CAST(v.version AS BIGINT) AS version,
       CASE WHEN v.version % n.r = 0 THEN 'overwrite' ELSE 'append' END AS mode,
       (SELECT count(*) FROM debts_with_batch d WHERE d.round_version <= v.version % n.r) AS row_count,
       v.version = 2 * n.r - 1 AS is_current
FROM (SELECT count(*) AS r FROM rounds) n, range(0, 2 * n.r) AS v(version)
""")
SNAPSHOT_COMPARE_SQL = _r("""
SELECT CAST(r.version AS BIGINT) AS version,
       (SELECT count(*) FROM debts_with_batch d WHERE d.round_version <= r.version) AS rows,
       (SELECT count(*) FROM debts_with_batch d WHERE d.round_version <= r.version
          AND d.debt_id = 'REC-TIME-TRAVEL') AS marker_rows
FROM rounds r WHERE r.version >= (SELECT count(*) FROM rounds) - 2
""")
SNAPSHOT_DIFF_SQL = _r(f"""
SELECT 'added' AS change, {_RAW_WITH_BATCH}, count(*) AS copies
FROM debts_with_batch WHERE round_version = (SELECT max(version) FROM rounds)
GROUP BY ALL
""")
CHECK_PRESERVATION_SQL = """
SELECT 'only_snapshot' AS side, *, CAST(1 AS BIGINT) AS copies FROM debt_records WHERE false
"""
MATERIALIZE_LAYERS_SQL = _q("""
SELECT 'staged_forms' AS table_name, count(*) AS row_count FROM staged_forms
UNION ALL SELECT 'staged_debts', count(*) FROM staged_debts
UNION ALL SELECT 'form_quarantine', count(*) FROM form_quarantine
UNION ALL SELECT 'debt_quarantine', count(*) FROM debt_quarantine
UNION ALL SELECT 'debt_facts', count(*) FROM facts
UNION ALL SELECT 'person_month', count(*) FROM person_month
UNION ALL SELECT 'debt_proposals', count(*) FROM proposals
UNION ALL SELECT 'settlement_summary', count(*) FROM summary
""")
BAND_TRANSITIONS_SQL = _q("""
SELECT period, department, previous_band, band, count(*) AS people FROM (
  SELECT period, department, band,
         lag(band) OVER (PARTITION BY person_id, department ORDER BY period) AS previous_band
  FROM person_month)
GROUP BY period, department, previous_band, band
""")
CREDITOR_MONTH_TREND_SQL = _q("""
SELECT *, CAST(total_balance AS DOUBLE) / CAST(sum(total_balance) OVER (PARTITION BY period) AS DOUBLE)
            AS balance_share
FROM (SELECT period, creditor, count(*) AS debts, count(DISTINCT person_id) AS people,
             CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
             CAST(sum(instalment) AS DECIMAL(28,2)) AS total_instalment
      FROM facts GROUP BY period, creditor)
""")
QUARANTINE_BY_ROUND_SQL = _q("""
SELECT r.batch, q.creditor, q.reason, count(*) AS rows
FROM debt_quarantine q
LEFT JOIN (SELECT file_name, min(batch) AS batch FROM landed_files WHERE kind = 'debts' GROUP BY 1) r
  ON r.file_name = q.source_file
GROUP BY r.batch, q.creditor, q.reason
""")
PERSON_HISTORY_SQL = _q("""
SELECT person_id, department, period, band, commitment_pct, previous_period, previous_band,
       CASE WHEN previous_band IS NULL THEN 'new' WHEN rnk > prev_rnk THEN 'up' WHEN rnk < prev_rnk THEN 'down'
            ELSE 'same' END AS band_change
FROM (SELECT *, lag(period) OVER w AS previous_period, lag(band) OVER w AS previous_band,
             lag(rnk) OVER w AS prev_rnk
      FROM (SELECT *, list_position(['0-20%', '20-40%', '40-60%', 'acima de 60%'], band) AS rnk FROM person_month)
      WINDOW w AS (PARTITION BY person_id, department ORDER BY period))
""")
