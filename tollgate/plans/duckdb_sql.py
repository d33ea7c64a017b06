"""The results of the exact reports, stated as DuckDB SQL over the same tables
(registered as views under their table names). Tests run both and compare.

Each rule is written out independently of the Spark expressions: a verdict
is TRUE, FALSE or NULL (unknown); a check fails only when it is FALSE.
"""

from __future__ import annotations

RUN_YEAR = 2025

# Text read as a number: optional sign, digits, optional fraction and
# exponent, or NaN, with U+0020 spaces around; anything else is NULL.
_NUM_TEXT = (
    "CASE WHEN regexp_full_match({c}, ' *([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *') "
    "THEN CAST(trim({c}, ' ') AS DOUBLE) END"
)
_VALID_TS = (
    "({c} IS NOT NULL AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)


def _num(c: str, text: bool) -> str:
    return _NUM_TEXT.format(c=c) if text else c


def rule_sql(rule: str, c: str, text: bool) -> str:
    """SQL verdict of one rule on column ``c`` (``text``: numbers arrive as text)."""
    n = _num(c, text)
    return {
        "notNull": f"({c} IS NOT NULL)",
        "notEmpty": f"({c} IS NOT NULL AND trim(CAST({c} AS VARCHAR), ' ') <> '')",
        "positive": f"({c} IS NOT NULL AND ({n}) > 0)",
        "minAge18": f"({c} IS NOT NULL AND ({n}) >= 18)",
        "maxAge100": f"({c} IS NOT NULL AND ({n}) <= 100)",
        "validPlate": f"({c} IS NOT NULL AND regexp_full_match({c}, '[A-Z]{{2,3}}-[0-9]{{3}}\\n?'))",
        "validYear": f"({c} IS NOT NULL AND ({n}) >= 1886 AND ({n}) <= {RUN_YEAR})",
        "validPrice": f"({c} IS NOT NULL AND ({n}) >= 1.0)",
        "validCoverage": f"({c} IS NOT NULL AND {c} IN ('MTPL', 'Limited Casco', 'Casco'))",
        "validVariant": f"({c} IS NOT NULL AND {c} IN ('Compact', 'Basic', 'Comfort', 'Premium'))",
        "validDeductible": f"coalesce(({n}) IN (100, 200, 500), false)",
        "validMake": (
            f"({c} IS NOT NULL AND trim({c}, ' ') <> '' "
            f"AND regexp_full_match({c}, '[A-Za-z \\t\\n\\x0B\\f\\r-]+'))"
        ),
        "validDateFormat": _VALID_TS.format(c=c),
        "startBeforeEnd": (
            f"(CASE WHEN {c} IS NULL OR policy_end_date IS NULL THEN false "
            f"WHEN {_VALID_TS.format(c=c)} AND {_VALID_TS.format(c='policy_end_date')} "
            f"THEN {c} < policy_end_date END)"
        ),
    }[rule]


# The 25 checks of the policy intake (and of the broker and stream dataflows).
INTAKE_CHECKS = [
    ("policy_number", "notNull"), ("policy_number", "notEmpty"),
    ("plate_number", "notEmpty"), ("plate_number", "validPlate"),
    ("driver_age", "notNull"), ("driver_age", "positive"), ("driver_age", "minAge18"), ("driver_age", "maxAge100"),
    ("vehicle_make", "notNull"), ("vehicle_make", "validMake"),
    ("vehicle_year", "notNull"), ("vehicle_year", "validYear"),
    ("price", "notNull"), ("price", "validPrice"),
    ("coverage_type", "notNull"), ("coverage_type", "validCoverage"),
    ("variant", "notNull"), ("variant", "validVariant"),
    ("deductible", "notNull"), ("deductible", "validDeductible"),
    ("policy_start_date", "notNull"), ("policy_start_date", "validDateFormat"),
    ("policy_start_date", "startBeforeEnd"),
    ("policy_end_date", "notNull"), ("policy_end_date", "validDateFormat"),
]


def flagged(table: str, text: bool) -> str:
    """Every row of ``table`` with ``f1..f25`` (check i failed) and ``ko``."""
    fails = [f"coalesce(NOT {rule_sql(r, c, text)}, false) AS f{i}" for i, (c, r) in enumerate(INTAKE_CHECKS, 1)]
    any_fail = " OR ".join(f"f{i}" for i in range(1, len(INTAKE_CHECKS) + 1))
    return (
        f"(SELECT *, ({any_fail}) AS ko FROM (SELECT *, {', '.join(fails)} FROM {table}))"
    )


RECORDS_FLAGGED = flagged("policy_records", text=False)
DROPS_FLAGGED = flagged("policy_csv_drops", text=True)

VALIDATION_COUNTS_SQL = f"""
SELECT 'policy-intake' AS dataflow, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT ko) AS ok_rows, count(*) FILTER (WHERE ko) AS ko_rows
FROM {RECORDS_FLAGGED}
UNION ALL
SELECT 'broker-csv-ingestion', count(*), count(*) FILTER (WHERE NOT ko), count(*) FILTER (WHERE ko)
FROM {DROPS_FLAGGED}
"""

FAILURES_PER_CHECK_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS seq, '{c}' AS field, '{r}' AS rule, '{c}.{r}' AS check_key, "
    f"count(*) FILTER (WHERE f{i}) AS failures FROM {RECORDS_FLAGGED}"
    for i, (c, r) in enumerate(INTAKE_CHECKS, 1)
) + ")"

REJECTION_RATE_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE ko) AS ko_rows,
       count(*) FILTER (WHERE ko) / count(*) AS ko_ratio
FROM {RECORDS_FLAGGED} GROUP BY source_file
"""

REJECTION_BY_COVERAGE_VARIANT_SQL = f"""
SELECT coverage_type, variant, count(*) AS rows, count(*) FILTER (WHERE ko) AS ko_rows
FROM {RECORDS_FLAGGED} GROUP BY coverage_type, variant
"""

TOP_REJECTED_MAKES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ko_rows DESC, vehicle_make) AS INTEGER) AS rank,
       vehicle_make, ko_rows, rows
FROM (SELECT vehicle_make, count(*) FILTER (WHERE ko) AS ko_rows, count(*) AS rows
      FROM {RECORDS_FLAGGED} WHERE vehicle_make IS NOT NULL GROUP BY vehicle_make)
QUALIFY rank <= 10
"""

BROKER_QUALITY_RANKING_SQL = f"""
SELECT broker_code, rows, ko_rows, ko_ratio,
       CAST(dense_rank() OVER (ORDER BY ko_ratio DESC) AS INTEGER) AS rank
FROM (SELECT broker_code, count(*) AS rows, count(*) FILTER (WHERE ko) AS ko_rows,
             count(*) FILTER (WHERE ko) / count(*) AS ko_ratio
      FROM {DROPS_FLAGGED} GROUP BY broker_code)
"""

REJECTION_RATE_BY_BATCH_DATE_SQL = f"""
SELECT m.batch_date, count(DISTINCT r.source_file) AS files, count(*) AS rows,
       count(*) FILTER (WHERE r.ko) AS ko_rows
FROM {RECORDS_FLAGGED} r
LEFT JOIN (SELECT source_file, min(batch_date) AS batch_date FROM landing_files GROUP BY source_file) m
  ON r.source_file = m.source_file
GROUP BY m.batch_date
"""

FLEET_POLICY_SUMMARY_SQL = f"""
SELECT policy_number, count(DISTINCT plate_number) AS vehicles, count(*) AS accepted_rows,
       sum(price) AS premium_total, min(policy_start_date) AS first_start
FROM {RECORDS_FLAGGED} WHERE NOT ko
GROUP BY policy_number HAVING count(DISTINCT plate_number) >= 2
"""


def _profile(table: str, column: str, rule: str, text: bool) -> str:
    return (
        f"SELECT {column}, count(*) AS n_rows, {rule_sql(rule, column, text)} AS verdict "
        f"FROM {table} GROUP BY {column}"
    )


RULE_NOT_NULL_SQL = _profile("policy_records", "policy_number", "notNull", False)
RULE_NOT_EMPTY_SQL = _profile("policy_records", "vehicle_make", "notEmpty", False)
RULE_POSITIVE_SQL = _profile("policy_csv_drops", "driver_age", "positive", True)
RULE_MIN_AGE_SQL = _profile("policy_csv_drops", "driver_age", "minAge18", True)
RULE_MAX_AGE_SQL = _profile("policy_records", "driver_age", "maxAge100", False)
RULE_VALID_PLATE_SQL = _profile("policy_records", "plate_number", "validPlate", False)
RULE_VALID_YEAR_SQL = _profile("policy_csv_drops", "vehicle_year", "validYear", True)
RULE_VALID_PRICE_SQL = _profile("policy_csv_drops", "price", "validPrice", True)
RULE_VALID_COVERAGE_SQL = _profile("policy_records", "coverage_type", "validCoverage", False)
RULE_VALID_VARIANT_SQL = _profile("policy_records", "variant", "validVariant", False)
RULE_VALID_DEDUCTIBLE_SQL = _profile("policy_csv_drops", "deductible", "validDeductible", True)
RULE_VALID_MAKE_SQL = _profile("policy_records", "vehicle_make", "validMake", False)
RULE_VALID_DATE_FORMAT_SQL = _profile("policy_records", "policy_start_date", "validDateFormat", False)
RULE_START_BEFORE_END_SQL = (
    f"SELECT policy_start_date, policy_end_date, count(*) AS n_rows, "
    f"{rule_sql('startBeforeEnd', 'policy_start_date', False)} AS verdict "
    f"FROM policy_records GROUP BY policy_start_date, policy_end_date"
)

DUPLICATE_LINES_SQL = """
SELECT source_file, policy_number, plate_number, policy_start_date, count(*) AS copies
FROM policy_records
GROUP BY ALL_COLUMNS_PLACEHOLDER
HAVING count(*) >= 2
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "policy_number, plate_number, driver_age, vehicle_make, vehicle_year, price, coverage_type, variant, "
    "deductible, policy_start_date, policy_end_date, remarks, _corrupt_record, source_file, file_modified_at",
)

MANIFEST_RECONCILIATION_SQL = """
WITH actual AS (
  SELECT source_file, count(*) AS actual_records FROM (
    SELECT source_file FROM policy_records UNION ALL SELECT source_file FROM policy_csv_drops)
  GROUP BY source_file),
m AS (SELECT source_file, file_format, declared_records FROM landing_files)
SELECT coalesce(m.source_file, a.source_file) AS source_file, m.file_format, m.declared_records,
       coalesce(a.actual_records, 0) AS actual_records,
       CASE WHEN m.source_file IS NULL THEN 'unannounced'
            WHEN coalesce(a.actual_records, 0) = 0 THEN 'missing'
            WHEN m.declared_records IS NULL THEN 'undeclared'
            WHEN m.declared_records = a.actual_records THEN 'match'
            ELSE 'mismatch' END AS status
FROM m FULL OUTER JOIN actual a ON m.source_file = a.source_file
"""

LATE_FILES_SQL = """
SELECT file_id, source_file, batch_date, landed_at,
       CAST(date_diff('day', batch_date, CAST(landed_at AS DATE)) AS INTEGER) AS days_late
FROM landing_files WHERE CAST(landed_at AS DATE) > batch_date
"""

CHECK_SPEC_AUDIT_SQL = """
SELECT dataflow, seq, field, rule,
       CASE WHEN rule NOT IN ('notNull', 'notEmpty', 'positive', 'minAge18', 'maxAge100', 'validPlate',
                              'validYear', 'validPrice', 'validCoverage', 'validVariant', 'validDeductible',
                              'validMake', 'validDateFormat', 'startBeforeEnd') THEN 'unknown_rule'
            WHEN row_number() OVER (PARTITION BY dataflow, field, rule ORDER BY seq, spec_id) > 1
            THEN 'duplicate_check' END AS problem
FROM check_specs
QUALIFY problem IS NOT NULL
"""

_RECORD_COLUMNS = (
    "policy_number, plate_number, driver_age, vehicle_make, vehicle_year, price, coverage_type, variant, "
    "deductible, policy_start_date, policy_end_date, remarks, _corrupt_record, source_file, file_modified_at"
)

ACCEPTED_RECORDS_SQL = f"SELECT {_RECORD_COLUMNS} FROM {RECORDS_FLAGGED} WHERE NOT ko"

DISTINCT_RECORDS_ACCEPTED_SQL = f"SELECT DISTINCT {_RECORD_COLUMNS}, NOT ko AS accepted FROM {RECORDS_FLAGGED}"

FAILURE_DETAIL_SQL = " UNION ALL ".join(
    f"SELECT policy_number, source_file, '{c}.{r}' AS check_key, "
    f"'Field ''{c}'' failed rule ''{r}''' AS message FROM {RECORDS_FLAGGED} WHERE f{i}"
    for i, (c, r) in enumerate(INTAKE_CHECKS, 1)
)

_KEYED = sorted((f"{c}.{r}", i) for i, (c, r) in enumerate(INTAKE_CHECKS, 1))
CHECK_PAIRS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{a}' AS check_a, '{b}' AS check_b, count(*) FILTER (WHERE f{i} AND f{j}) AS rows "
    f"FROM {RECORDS_FLAGGED}"
    for n, (a, i) in enumerate(_KEYED)
    for b, j in _KEYED[n + 1:]
) + ") WHERE rows > 0"

_FIELDS = list(dict.fromkeys(c for c, _ in INTAKE_CHECKS))
FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {' OR '.join(f'f{i}' for i, (c, _) in enumerate(INTAKE_CHECKS, 1) if c == f)}) "
    f"AS failed_rows, count(DISTINCT {f}) AS distinct_values FROM {RECORDS_FLAGGED}"
    for f in _FIELDS
)

FAILURES_PER_BROKER_AND_CHECK_SQL = " UNION ALL ".join(
    f"SELECT broker_code, count(*) AS rows, CAST({i} AS INTEGER) AS seq, '{c}.{r}' AS check_key, "
    f"count(*) FILTER (WHERE f{i}) AS failures FROM {DROPS_FLAGGED} GROUP BY broker_code"
    for i, (c, r) in enumerate(INTAKE_CHECKS, 1)
)

ADD_FIELDS_SQL = """
SELECT policy_number, plate_number, driver_age, vehicle_make, vehicle_year, price, coverage_type, variant,
       deductible, policy_start_date, policy_end_date, DATE '2025-06-30' AS remarks, _corrupt_record,
       source_file, file_modified_at, '2025-06-30 12:00:00' AS ingestion_dt, DATE '2025-06-30' AS ingestion_date
FROM policy_records
"""

# 10:00 UTC shown in Europe/Belgrade (UTC+2 in summer).
STAMP_TIME_SQL = "SELECT policy_number, source_file, '2025-06-30 12:00:00' AS ingestion_dt FROM policy_csv_drops"
# 23:30 UTC on 30 June is already 1 July in Europe/Belgrade.
STAMP_DATE_SQL = "SELECT policy_number, source_file, DATE '2025-07-01' AS ingestion_date FROM policy_csv_drops"

LATEST_VERSION_SQL = f"""
SELECT policy_number, plate_number, file_modified_at, source_file, policy_start_date, policy_end_date,
       price, coverage_type, variant
FROM {RECORDS_FLAGGED} WHERE NOT ko
QUALIFY row_number() OVER (
  PARTITION BY policy_number, plate_number
  ORDER BY file_modified_at DESC NULLS LAST, source_file DESC NULLS LAST, policy_start_date DESC NULLS LAST,
           policy_end_date DESC NULLS LAST, price DESC NULLS LAST, coverage_type DESC NULLS LAST,
           variant DESC NULLS LAST) = 1
"""

HISTORY_VERSIONS_SQL = f"""
SELECT policy_number, plate_number, source_file, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM (SELECT policy_number, plate_number, source_file, min(file_modified_at) AS valid_from
      FROM {RECORDS_FLAGGED} WHERE NOT ko GROUP BY policy_number, plate_number, source_file)
WINDOW w AS (PARTITION BY policy_number, plate_number ORDER BY valid_from, source_file)
"""

INCREMENTAL_FILES_SQL = f"""
WITH files AS (
  SELECT source_file, min(batch_date) AS batch_date FROM landing_files
  WHERE upper(file_format) = 'JSON'
    AND landed_at > TIMESTAMP '2025-01-01 00:00:00' AND landed_at <= TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY source_file),
counts AS (
  SELECT source_file, count(*) AS rows_read, count(*) FILTER (WHERE NOT ko) AS ok_rows,
         count(*) FILTER (WHERE ko) AS ko_rows
  FROM {RECORDS_FLAGGED} GROUP BY source_file)
SELECT f.source_file, f.batch_date, coalesce(c.rows_read, 0) AS rows_read, coalesce(c.ok_rows, 0) AS ok_rows,
       coalesce(c.ko_rows, 0) AS ko_rows
FROM files f LEFT JOIN counts c ON f.source_file = c.source_file
"""

FIRST_DELIVERIES_SQL = """
SELECT min(msg_offset) AS msg_offset, msg_key, msg_value, arg_min(msg_ts, msg_offset) AS msg_ts,
       count(*) AS copies
FROM policy_messages GROUP BY msg_key, msg_value
"""

_SUBMITTED = (
    "CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' "
    "AND json_type(msg_value, '$.submitted_at') = 'VARCHAR' "
    "THEN json_extract_string(msg_value, '$.submitted_at') END"
)
LATE_ARRIVALS_SQL = f"""
SELECT msg_offset, msg_key, sub AS submitted_at, msg_ts,
       CAST(floor(epoch(msg_ts) - epoch(sub)) AS BIGINT) AS lag_seconds
FROM (SELECT *, CASE WHEN {_VALID_TS.format(c='s')} THEN CAST(strptime(s, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS sub
      FROM (SELECT *, {_SUBMITTED} AS s FROM policy_messages))
WHERE sub IS NOT NULL AND msg_ts > sub + INTERVAL 3600 SECOND
"""

PORTFOLIO_IN_FORCE_SQL = f"""
SELECT CAST(month AS DATE) AS month_start, coverage_type, count(*) AS policies, sum(price) AS annual_premium
FROM (SELECT *, strptime(policy_start_date, '%Y-%m-%d %H:%M:%S') AS s, strptime(policy_end_date, '%Y-%m-%d %H:%M:%S') AS e
      FROM ({LATEST_VERSION_SQL})) AS p,
     LATERAL (SELECT unnest(generate_series(date_trunc('month', p.s), p.e, INTERVAL 1 MONTH)) AS month)
WHERE s <= month AND month < e
GROUP BY ALL
"""

DOUBLE_INSURED_SQL = f"""
WITH cover AS (
  SELECT DISTINCT plate_number, policy_number, strptime(policy_start_date, '%Y-%m-%d %H:%M:%S') AS s,
         strptime(policy_end_date, '%Y-%m-%d %H:%M:%S') AS e
  FROM {RECORDS_FLAGGED} WHERE NOT ko),
cuts AS (
  SELECT plate_number, t, lead(t) OVER (PARTITION BY plate_number ORDER BY t) AS u
  FROM (SELECT plate_number, s AS t FROM cover UNION SELECT plate_number, e FROM cover)),
held AS (
  SELECT plate_number, t, u, list(DISTINCT policy_number) AS policies
  FROM cuts JOIN cover USING (plate_number) WHERE s <= t AND t < e GROUP BY ALL)
SELECT plate_number, len(list_distinct(flatten(list(policies)))) AS policies, min(t) AS first_overlap,
       CAST(sum(epoch(u) - epoch(t)) AS BIGINT) AS overlap_seconds
FROM held WHERE len(policies) >= 2 GROUP BY plate_number
"""

PREMIUM_OUTLIERS_SQL = f"""
WITH x AS (SELECT *, ln(price) AS x FROM {RECORDS_FLAGGED} WHERE NOT ko AND NOT isnan(price)),
m AS (SELECT *, median(x) OVER (PARTITION BY coverage_type, variant) AS m FROM x),
s AS (SELECT *, median(abs(x - m)) OVER (PARTITION BY coverage_type, variant) AS s FROM m)
SELECT source_file, policy_number, plate_number, coverage_type, variant, price, exp(m) AS typical_price,
       CASE WHEN s > 0 THEN (x - m) / s END AS deviation
FROM s WHERE abs(x - m) > 5 * s
"""

PREMIUM_DEVELOPMENT_SQL = f"""
WITH ok AS (SELECT * FROM {RECORDS_FLAGGED} WHERE NOT ko),
ends AS (SELECT unnest(generate_series(date_trunc('month', min(file_modified_at)) + INTERVAL 1 MONTH,
                                       date_trunc('month', max(file_modified_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS t FROM ok),
known AS (
  SELECT t, price, policy_start_date FROM ok JOIN ends ON file_modified_at < t
  QUALIFY row_number() OVER (
    PARTITION BY t, policy_number, plate_number
    ORDER BY file_modified_at DESC, source_file DESC, policy_start_date DESC, policy_end_date DESC, price DESC,
             coverage_type DESC, variant DESC) = 1)
SELECT CAST(t AS DATE) AS known_at, CAST(policy_start_date[:7] || '-01' AS DATE) AS start_month,
       count(*) AS policies, sum(price) AS premium
FROM known GROUP BY ALL
"""

LINKED_POLICIES_SQL = f"""
WITH RECURSIVE held AS (SELECT DISTINCT policy_number AS p, plate_number AS v FROM {RECORDS_FLAGGED} WHERE NOT ko),
links AS (SELECT DISTINCT a.p AS a, b.p AS b FROM held a JOIN held b USING (v) WHERE a.p <> b.p),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
root AS (SELECT a AS p, min(b) AS root FROM reach GROUP BY a)
SELECT p AS policy_number, root AS group_id, count(*) OVER (PARTITION BY root) AS group_policies, vehicles AS group_vehicles
FROM root JOIN (SELECT root, count(DISTINCT v) AS vehicles FROM root JOIN held USING (p) GROUP BY root) USING (root)
"""
