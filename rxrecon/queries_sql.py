"""Reference SQL for the ready-made jobs in ``rxrecon.queries``, written for DuckDB.

Each constant states, in plain SQL over the raw tables (registered as views named
``pharmacy_list``, ``claim_events`` and ``revert_events``), what one job returns. The test suite
runs both and compares the rows, so the Spark plans can be tuned freely without changing
results. Shared steps are SQL fragments composed into each statement.
"""

from __future__ import annotations

# Accepted number text and ISO 8601 timestamp text (see rxrecon.functions).
_NUMBER_RE = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_TS_RE = r"^(\d{4}-\d{2}-\d{2})(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?)?$"


def _number(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_NUMBER_RE}') "
        f"AND isfinite(TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) "
        f"THEN TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"
    )


def _ts_valid(col: str) -> str:
    return (
        f"(regexp_matches({col}, '{_TS_RE}') AND substr({col}, 1, 4) <> '0000' "
        f"AND try_strptime(substr({col}, 1, 10), '%Y-%m-%d') IS NOT NULL)"
    )


def _ts_canonical(col: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({col}, '{_TS_RE}', {i})"

    frac = f"rpad(left({g(5)}, 6), 6, '0')"
    off_digits = f"regexp_replace({g(6)}, '[^0-9]', '', 'g')"
    return (
        f"(CASE WHEN {_ts_valid(col)} THEN "
        f"{g(1)} || 'T' || coalesce(nullif({g(2)}, ''), '00') || ':' || coalesce(nullif({g(3)}, ''), '00') "
        f"|| ':' || coalesce(nullif({g(4)}, ''), '00') "
        f"|| CASE WHEN {g(5)} = '' OR {frac} = '000000' THEN '' ELSE '.' || {frac} END "
        f"|| CASE WHEN {g(6)} = '' THEN '' WHEN {g(6)} = 'Z' OR {off_digits} = '0000' THEN '+00:00' "
        f"ELSE left({g(6)}, 1) || substr({off_digits}, 1, 2) || ':' || substr({off_digits}, 3, 2) END "
        f"END)"
    )


def _epoch_us(canonical: str) -> str:
    """Epoch microseconds of canonical text: local time minus offset, no offset meaning UTC."""
    local = (
        f"epoch_us(make_timestamp(CAST(substr({canonical},1,4) AS BIGINT), CAST(substr({canonical},6,2) AS BIGINT), "
        f"CAST(substr({canonical},9,2) AS BIGINT), CAST(substr({canonical},12,2) AS BIGINT), "
        f"CAST(substr({canonical},15,2) AS BIGINT), CAST(substr({canonical},18,2) AS DOUBLE)))"
        f" + CASE WHEN substr({canonical},20,1) = '.' THEN CAST(substr({canonical},21,6) AS BIGINT) ELSE 0 END"
    )
    off = f"regexp_extract({canonical}, '([+-])(\\d{{2}}):(\\d{{2}})$', ['sign', 'h', 'm'])"
    return (
        f"({local} - CASE WHEN regexp_matches({canonical}, '[+-]\\d{{2}}:\\d{{2}}$') THEN "
        f"(CASE WHEN {off}.sign = '-' THEN -1 ELSE 1 END) * "
        f"(CAST({off}.h AS BIGINT) * 3600 + CAST({off}.m AS BIGINT) * 60) * 1000000 ELSE 0 END)"
    )


ANNOTATED_CLAIMS_SQL = f"""
SELECT *,
  CASE WHEN id IS NULL OR ndc IS NULL OR npi IS NULL OR quantity IS NULL OR price IS NULL OR timestamp IS NULL
         THEN 'missing_field'
       WHEN {_number('quantity')} IS NULL OR {_number('price')} IS NULL THEN 'bad_number'
       WHEN {_number('quantity')} <= 0 OR {_number('price')} < 0 THEN 'out_of_range'
       WHEN NOT {_ts_valid('timestamp')} THEN 'bad_timestamp'
  END AS reason,
  {_number('quantity')} AS q_num,
  {_number('price')} AS p_num,
  {_ts_canonical('timestamp')} AS ts_canon
FROM claim_events
"""

CLEAN_CLAIMS_SQL = f"""
SELECT id AS claim_id, ndc, npi, q_num AS quantity, p_num AS price, p_num / q_num AS unit_price,
       ts_canon AS timestamp
FROM ({ANNOTATED_CLAIMS_SQL}) WHERE reason IS NULL
"""

ANNOTATED_REVERTS_SQL = f"""
SELECT *,
  CASE WHEN id IS NULL OR claim_id IS NULL OR timestamp IS NULL THEN 'missing_field'
       WHEN NOT {_ts_valid('timestamp')} THEN 'bad_timestamp' END AS reason,
  {_ts_canonical('timestamp')} AS ts_canon
FROM revert_events
"""

CLEAN_REVERTS_SQL = f"""
SELECT id, claim_id, ts_canon AS timestamp FROM ({ANNOTATED_REVERTS_SQL}) WHERE reason IS NULL
"""

CLEAN_PHARMACIES_SQL = """
SELECT DISTINCT id AS npi, chain FROM pharmacy_list
WHERE id IS NOT NULL AND NOT regexp_full_match(id, '\\s*')
"""

CLAIMS_WITH_CHAIN_SQL = f"""
SELECT c.claim_id, c.ndc, c.npi, c.quantity, c.price, c.unit_price, c.timestamp, p.chain
FROM ({CLEAN_CLAIMS_SQL}) c JOIN ({CLEAN_PHARMACIES_SQL}) p ON c.npi = p.npi
"""

MATCHED_REVERTS_SQL = f"""
SELECT r.id, r.claim_id, r.timestamp, t.npi, t.chain
FROM ({CLEAN_REVERTS_SQL}) r
JOIN (SELECT DISTINCT claim_id, npi, chain FROM ({CLAIMS_WITH_CHAIN_SQL})) t ON r.claim_id = t.claim_id
"""

FLAGGED_CLAIMS_SQL = f"""
SELECT c.*, c.claim_id IN (SELECT claim_id FROM ({CLEAN_REVERTS_SQL})) AS is_reverted
FROM ({CLAIMS_WITH_CHAIN_SQL}) c
"""

ACTIVE_CLAIMS_SQL = f"""
SELECT claim_id, ndc, npi, quantity, price, unit_price, timestamp, chain
FROM ({FLAGGED_CLAIMS_SQL}) WHERE NOT is_reverted
"""

_METRICS = """
count(*)::BIGINT AS fills,
count(*) FILTER (WHERE is_reverted)::BIGINT AS reverted,
avg(unit_price) FILTER (WHERE NOT is_reverted) AS avg_price,
coalesce(sum(price) FILTER (WHERE NOT is_reverted), 0.0) AS total_price
"""

PHARMACY_DRUG_METRICS_SQL = f"""
SELECT npi, ndc, {_METRICS} FROM ({FLAGGED_CLAIMS_SQL}) GROUP BY npi, ndc
"""

METRICS_WITHOUT_REVERTS_SQL = f"""
SELECT npi, ndc, count(*)::BIGINT AS fills, 0::BIGINT AS reverted, avg(unit_price) AS avg_price,
       sum(price) AS total_price
FROM ({CLAIMS_WITH_CHAIN_SQL}) GROUP BY npi, ndc
"""

CHAIN_DRUG_PRICES_SQL = f"""
SELECT ndc, chain, count(*)::BIGINT AS claims, avg(unit_price) AS avg_price
FROM ({ACTIVE_CLAIMS_SQL}) WHERE chain IS NOT NULL GROUP BY ndc, chain
"""

CHEAPEST_CHAINS_FLAT_SQL = f"""
SELECT ndc, (rn - 1)::BIGINT AS position, chain AS name, CAST(printf('%.2f', avg_price) AS DOUBLE) AS avg_price
FROM (
  SELECT ndc, chain, avg_price,
         row_number() OVER (PARTITION BY ndc ORDER BY avg_price, chain COLLATE "C") AS rn
  FROM ({CHAIN_DRUG_PRICES_SQL})
) WHERE rn <= 2
"""

QUANTITY_COUNTS_SQL = f"""
SELECT ndc, quantity, count(*)::BIGINT AS claims FROM ({ACTIVE_CLAIMS_SQL}) GROUP BY ndc, quantity
"""

COMMON_QUANTITIES_FLAT_SQL = f"""
SELECT ndc, (rn - 1)::BIGINT AS position, quantity
FROM (
  SELECT ndc, quantity, row_number() OVER (PARTITION BY ndc ORDER BY claims DESC, quantity) AS rn
  FROM ({QUANTITY_COUNTS_SQL})
) WHERE rn <= 5
"""

CHEAPEST_CHAINS_SQL = f"""
SELECT ndc, list({{'name': name, 'avg_price': avg_price}} ORDER BY position) AS chain
FROM ({CHEAPEST_CHAINS_FLAT_SQL}) GROUP BY ndc
"""

COMMON_QUANTITIES_SQL = f"""
SELECT ndc, list(quantity ORDER BY position) AS most_prescribed_quantity
FROM ({COMMON_QUANTITIES_FLAT_SQL}) GROUP BY ndc
"""

# Analytic views.

DRUG_METRICS_SQL = f"SELECT ndc, {_METRICS} FROM ({FLAGGED_CLAIMS_SQL}) GROUP BY ndc"

CHAIN_DRUG_METRICS_SQL = f"SELECT chain, ndc, {_METRICS} FROM ({FLAGGED_CLAIMS_SQL}) GROUP BY chain, ndc"

CHAIN_REVERT_RATES_SQL = f"""
SELECT chain, count(*)::BIGINT AS fills, count(*) FILTER (WHERE is_reverted)::BIGINT AS reverted,
       (count(*) FILTER (WHERE is_reverted))::DOUBLE / count(*) AS revert_rate,
       count(DISTINCT npi)::BIGINT AS pharmacies
FROM ({FLAGGED_CLAIMS_SQL}) GROUP BY chain
"""

_REVENUE = """
count(*)::BIGINT AS fills,
count(*) FILTER (WHERE is_reverted)::BIGINT AS reverted,
coalesce(sum(price) FILTER (WHERE NOT is_reverted), 0.0) AS revenue
"""

PHARMACY_TOTALS_SQL = f"""
SELECT npi, {_REVENUE}, count(DISTINCT ndc)::BIGINT AS drugs FROM ({FLAGGED_CLAIMS_SQL}) GROUP BY npi
"""

DAILY_DRUG_ACTIVITY_SQL = f"""
SELECT CAST(substr(timestamp, 1, 10) AS DATE) AS day, ndc, {_REVENUE}
FROM ({FLAGGED_CLAIMS_SQL}) GROUP BY 1, 2
"""

MONTHLY_CHAIN_REVENUE_SQL = f"""
WITH m AS (
  SELECT chain, substr(timestamp, 1, 7) AS month, count(*)::BIGINT AS fills, sum(price) AS revenue,
         CAST(substr(timestamp, 1, 4) AS INTEGER) * 12 + CAST(substr(timestamp, 6, 2) AS INTEGER) AS idx
  FROM ({ACTIVE_CLAIMS_SQL}) WHERE chain IS NOT NULL GROUP BY 1, 2, 5
)
SELECT a.chain, a.month, a.fills, a.revenue, b.revenue AS prev_revenue, a.revenue - b.revenue AS change
FROM m a LEFT JOIN m b ON a.chain = b.chain AND b.idx = a.idx - 1
"""

_PAIRS_SQL = f"""
SELECT DISTINCT r.id AS revert_id, r.claim_id, {_epoch_us('r.timestamp')} AS r_us, {_epoch_us('c.timestamp')} AS c_us,
       c.chain
FROM ({CLEAN_REVERTS_SQL}) r JOIN ({CLAIMS_WITH_CHAIN_SQL}) c ON r.claim_id = c.claim_id
"""

REVERT_DELAY_BY_CHAIN_SQL = f"""
SELECT chain, count(*)::BIGINT AS pairs, avg((r_us - c_us) / 3600000000.0) AS avg_delay_hours,
       min((r_us - c_us) / 3600000000.0) AS min_delay_hours, max((r_us - c_us) / 3600000000.0) AS max_delay_hours
FROM ({_PAIRS_SQL}) GROUP BY chain
"""

REVERTS_BEFORE_CLAIM_SQL = f"""
SELECT revert_id, claim_id, make_timestamp(r_us) AS revert_time, make_timestamp(c_us) AS claim_time,
       (c_us - r_us) / 3600000000.0 AS lead_hours
FROM (SELECT DISTINCT revert_id, claim_id, r_us, c_us FROM ({_PAIRS_SQL})) WHERE r_us < c_us
"""

UNIT_PRICE_OUTLIERS_SQL = f"""
WITH a AS ({ACTIVE_CLAIMS_SQL}),
med AS (SELECT ndc, median(unit_price) AS m FROM a GROUP BY ndc)
SELECT a.claim_id, a.ndc, a.npi, a.chain, a.unit_price, med.m AS median_unit_price, a.unit_price / med.m AS ratio
FROM a JOIN med ON a.ndc = med.ndc WHERE med.m > 0 AND a.unit_price > 5 * med.m
"""

LATE_DELIVERIES_SQL = f"""
WITH v AS (
  SELECT file_time, epoch_us(file_time) - {_epoch_us('ts_canon')} AS lag_us, {_epoch_us('ts_canon')} AS ev_us
  FROM ({ANNOTATED_CLAIMS_SQL}) WHERE reason IS NULL
)
SELECT CAST(file_time AS DATE) AS delivery_date, count(*)::BIGINT AS late_rows,
       max(lag_us) / 86400000000.0 AS max_lag_days, CAST(make_timestamp(min(ev_us)) AS DATE) AS earliest_event
FROM v WHERE lag_us > 7 * 86400000000 GROUP BY 1
"""

TOP_PHARMACIES_PER_CHAIN_SQL = f"""
SELECT chain, rnk AS rank, npi, revenue, fills FROM (
  SELECT chain, npi, revenue, fills,
         row_number() OVER (PARTITION BY chain ORDER BY revenue DESC, npi COLLATE "C")::BIGINT AS rnk
  FROM (SELECT chain, npi, sum(price) AS revenue, count(*)::BIGINT AS fills
        FROM ({ACTIVE_CLAIMS_SQL}) WHERE chain IS NOT NULL GROUP BY chain, npi)
) WHERE rnk <= 10
"""

CHAIN_SHARE_BY_DRUG_SQL = f"""
SELECT ndc, chain, fills, fills::DOUBLE / sum(fills) OVER (PARTITION BY ndc) AS share
FROM (SELECT ndc, chain, count(*)::BIGINT AS fills FROM ({ACTIVE_CLAIMS_SQL}) GROUP BY ndc, chain)
"""

METRICS_ROLLUP_SQL = f"""
WITH f AS ({FLAGGED_CLAIMS_SQL})
SELECT 'npi_ndc' AS level, NULL::VARCHAR AS chain, npi, ndc, {_REVENUE} FROM f GROUP BY npi, ndc
UNION ALL SELECT 'npi', NULL, npi, NULL, {_REVENUE} FROM f GROUP BY npi
UNION ALL SELECT 'chain', chain, NULL, NULL, {_REVENUE} FROM f GROUP BY chain
UNION ALL SELECT 'total', NULL, NULL, NULL, {_REVENUE} FROM f
"""

# Audits.

REJECTED_CLAIMS_SQL = f"""
SELECT id, ndc, npi, quantity, price, timestamp, note, file_name, file_time, reason
FROM ({ANNOTATED_CLAIMS_SQL}) WHERE reason IS NOT NULL
"""

REJECTED_REVERTS_SQL = f"""
SELECT id, claim_id, timestamp, file_name, file_time, reason FROM ({ANNOTATED_REVERTS_SQL}) WHERE reason IS NOT NULL
"""

VALIDATION_COUNTS_SQL = f"""
SELECT 'pharmacy_rows' AS stage, (SELECT count(*) FROM pharmacy_list)::BIGINT AS row_count
UNION ALL SELECT 'pharmacies', (SELECT count(*) FROM ({CLEAN_PHARMACIES_SQL}))::BIGINT
UNION ALL SELECT 'claim_rows', (SELECT count(*) FROM claim_events)::BIGINT
UNION ALL SELECT 'claims_valid', (SELECT count(*) FROM ({CLEAN_CLAIMS_SQL}))::BIGINT
UNION ALL SELECT 'claims_joined', (SELECT count(*) FROM ({CLAIMS_WITH_CHAIN_SQL}))::BIGINT
UNION ALL SELECT 'claims_active', (SELECT count(*) FROM ({ACTIVE_CLAIMS_SQL}))::BIGINT
UNION ALL SELECT 'revert_rows', (SELECT count(*) FROM revert_events)::BIGINT
UNION ALL SELECT 'reverts_valid', (SELECT count(*) FROM ({CLEAN_REVERTS_SQL}))::BIGINT
UNION ALL SELECT 'reverts_matched', (SELECT count(*) FROM ({MATCHED_REVERTS_SQL}))::BIGINT
"""

DUPLICATE_CLAIM_IDS_SQL = f"""
SELECT claim_id, count(*)::BIGINT AS copies,
       count(DISTINCT (ndc, npi, quantity, price, timestamp))::BIGINT AS variants
FROM ({CLEAN_CLAIMS_SQL}) GROUP BY claim_id HAVING count(*) >= 2
"""

MULTI_CHAIN_PHARMACIES_SQL = f"""
SELECT npi, count(*)::BIGINT AS chains,
       coalesce(list_sort(list(chain) FILTER (WHERE chain IS NOT NULL)), []::VARCHAR[]) AS chain_names
FROM ({CLEAN_PHARMACIES_SQL}) GROUP BY npi HAVING count(*) >= 2
"""

NDC_FORMAT_ISSUES_SQL = f"""
SELECT ndc, count(*)::BIGINT AS claims,
       CASE WHEN length(regexp_replace(ndc, '[^0-9]', '', 'g')) < 11
            THEN lpad(regexp_replace(ndc, '[^0-9]', '', 'g'), 11, '0')
            ELSE regexp_replace(ndc, '[^0-9]', '', 'g') END AS digits
FROM ({CLEAN_CLAIMS_SQL}) WHERE NOT regexp_full_match(ndc, '[0-9]{{11}}') GROUP BY ndc
"""

UNKNOWN_PHARMACY_CLAIMS_SQL = f"""
SELECT * FROM ({CLEAN_CLAIMS_SQL}) c WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_PHARMACIES_SQL}) p WHERE p.npi = c.npi)
"""

ORPHAN_REVERTS_SQL = f"""
SELECT * FROM ({CLEAN_REVERTS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({CLAIMS_WITH_CHAIN_SQL}) c WHERE c.claim_id = r.claim_id)
"""

_AS_OF = "TIMESTAMP '2024-07-01 00:00:00'"
PHARMACY_DRUG_METRICS_AS_OF_SQL = PHARMACY_DRUG_METRICS_SQL.replace(
    "FROM claim_events", f"FROM (SELECT * FROM claim_events WHERE file_time < {_AS_OF})"
).replace("FROM revert_events", f"FROM (SELECT * FROM revert_events WHERE file_time < {_AS_OF})")

METRICS_RESTATEMENTS_SQL = f"""
SELECT coalesce(t.npi, n.npi) AS npi, coalesce(t.ndc, n.ndc) AS ndc,
       coalesce(t.fills, 0)::BIGINT AS fills_then, coalesce(n.fills, 0)::BIGINT AS fills_now,
       coalesce(t.reverted, 0)::BIGINT AS reverted_then, coalesce(n.reverted, 0)::BIGINT AS reverted_now,
       coalesce(t.total_price, 0.0) AS total_then, coalesce(n.total_price, 0.0) AS total_now
FROM ({PHARMACY_DRUG_METRICS_AS_OF_SQL}) t
FULL OUTER JOIN ({PHARMACY_DRUG_METRICS_SQL}) n ON t.npi = n.npi AND t.ndc = n.ndc
WHERE coalesce(t.fills, 0) <> coalesce(n.fills, 0) OR coalesce(t.reverted, 0) <> coalesce(n.reverted, 0)
   OR abs(coalesce(t.total_price, 0.0) - coalesce(n.total_price, 0.0))
      > 1e-9 * greatest(abs(coalesce(t.total_price, 0.0)), abs(coalesce(n.total_price, 0.0)))
"""

# Deliveries and whole jobs.

SKIPPED_FEED_FILES_SQL = """
WITH f AS (
  SELECT file_name, bool_and(regexp_full_match(line, '\\s*')) AS is_blank FROM feed_lines GROUP BY file_name
), p AS (
  SELECT file_name, is_blank, split_part(file_name, '/', 1) AS folder,
         substr(file_name, length(split_part(file_name, '/', 1)) + 2) AS rest
  FROM f
)
SELECT file_name, reason FROM (
  SELECT file_name,
    CASE WHEN NOT contains(file_name, '/') OR folder NOT IN ('claims', 'reverts', 'pharmacies') THEN 'folder'
         WHEN contains(rest, '/') THEN 'nested'
         WHEN NOT ends_with(file_name, CASE WHEN folder = 'pharmacies' THEN '.csv' ELSE '.json' END) THEN 'extension'
         WHEN is_blank THEN 'blank' END AS reason
  FROM p
) WHERE reason IS NOT NULL
"""

TABLE_REPORT_JOB_SQL = PHARMACY_DRUG_METRICS_SQL
WRITE_REPORT_FILES_SQL = PHARMACY_DRUG_METRICS_SQL

# Incremental maintenance: the final tables equal a one-shot computation.

INGEST_CLAIM_FILES_INCREMENTAL_SQL = f"""
SELECT id AS claim_id, ndc, npi, q_num AS quantity, p_num AS price, p_num / q_num AS unit_price,
       ts_canon AS timestamp, file_name
FROM ({ANNOTATED_CLAIMS_SQL}) WHERE reason IS NULL
"""

MERGE_LATE_REVERTS_SQL = f"""
WITH k AS (SELECT DISTINCT claim_id FROM ({CLAIMS_WITH_CHAIN_SQL})),
r AS (SELECT claim_id, min({_epoch_us('timestamp')}) AS us FROM ({CLEAN_REVERTS_SQL}) GROUP BY claim_id)
SELECT k.claim_id, r.claim_id IS NOT NULL AS reverted, make_timestamp(r.us) AS first_revert
FROM k LEFT JOIN r ON k.claim_id = r.claim_id
"""

REFRESH_PHARMACY_DIMENSION_SQL = CLEAN_PHARMACIES_SQL

PHARMACY_PRICE_INDEX_SQL = f"""
WITH a AS ({ACTIVE_CLAIMS_SQL}),
med AS (SELECT ndc, median(unit_price) AS m FROM a GROUP BY ndc HAVING median(unit_price) > 0)
SELECT a.npi, count(*)::BIGINT AS claims, count(DISTINCT a.ndc)::BIGINT AS drugs, avg(a.unit_price / med.m) AS index
FROM a JOIN med ON a.ndc = med.ndc GROUP BY a.npi
"""

# Stored claims and monthly accounts.

WITHDRAW_CLAIM_FILES_SQL = PHARMACY_DRUG_METRICS_SQL.replace(
    "FROM claim_events", "FROM (SELECT * FROM claim_events WHERE CAST(file_time AS DATE) <> DATE '2024-06-14')"
)

CLAIM_HISTORY_SQL = f"""
WITH contents AS (
  SELECT id AS claim_id, file_time,
         max({{'ndc': ndc, 'npi': npi, 'quantity': q_num, 'price': p_num, 'timestamp': ts_canon}}) AS content
  FROM ({ANNOTATED_CLAIMS_SQL}) WHERE reason IS NULL GROUP BY id, file_time
), starts AS (
  SELECT * FROM contents
  QUALIFY lag(content) OVER (PARTITION BY claim_id ORDER BY file_time) IS DISTINCT FROM content
)
SELECT claim_id, row_number() OVER in_time AS version, content.ndc, content.npi, content.quantity, content.price,
       content.timestamp, file_time AS valid_from, lead(file_time) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY claim_id ORDER BY file_time)
"""

FILL_MONTH_DEVELOPMENT_SQL = f"""
WITH claims AS (
  SELECT substr(ts_canon, 1, 7) AS fill_month, strftime(c.file_time, '%Y-%m') AS delivered, c.p_num AS price,
         (SELECT min(strftime(r.file_time, '%Y-%m')) FROM ({ANNOTATED_REVERTS_SQL}) r WHERE r.reason IS NULL AND r.claim_id = c.id) AS reverted
  FROM ({ANNOTATED_CLAIMS_SQL}) c JOIN ({CLEAN_PHARMACIES_SQL}) p ON c.npi = p.npi WHERE c.reason IS NULL
), months AS (
  SELECT DISTINCT strftime(file_time, '%Y-%m') AS known_month
  FROM (SELECT file_time FROM claim_events UNION ALL SELECT file_time FROM revert_events)
)
SELECT fill_month, known_month, count(*) AS fills, count(*) FILTER (WHERE reverted <= known_month) AS reverted,
       coalesce(sum(price) FILTER (WHERE reverted IS NULL OR reverted > known_month), 0.0) AS revenue
FROM claims JOIN months ON delivered <= known_month GROUP BY fill_month, known_month
"""

PHARMACY_STATEMENTS_SQL = f"""
WITH reverts AS (
  SELECT claim_id, min({_epoch_us('timestamp')}) AS moment FROM ({CLEAN_REVERTS_SQL}) GROUP BY claim_id
), entries AS (
  SELECT npi, {_epoch_us('timestamp')} AS moment, price AS charge, NULL AS credit FROM ({CLAIMS_WITH_CHAIN_SQL})
  UNION ALL
  SELECT npi, moment, NULL, price FROM ({CLAIMS_WITH_CHAIN_SQL}) JOIN reverts USING (claim_id)
), months AS (
  SELECT npi, strftime(make_timestamp(moment), '%Y-%m') AS month, count(charge) AS fills, count(credit) AS reversals,
         coalesce(sum(charge), 0.0) AS charged, coalesce(sum(credit), 0.0) AS credited
  FROM entries GROUP BY ALL
)
SELECT *, round(sum(charged - credited) OVER (PARTITION BY npi ORDER BY month), 2) + 0.0 AS balance FROM months
"""

CHAIN_REVENUE_DRIVERS_SQL = f"""
WITH spans AS (
  SELECT chain, ndc, substr(timestamp, 1, 7) >= '2024-07' AS later, sum(price) AS r, sum(quantity) AS u
  FROM ({ACTIVE_CLAIMS_SQL}) WHERE chain IS NOT NULL AND substr(timestamp, 1, 4) = '2024' GROUP BY ALL
), drugs AS (
  SELECT chain, o.r AS r1, o.u AS u1, n.r AS r2, n.u AS u2
  FROM (SELECT * FROM spans WHERE NOT later) o FULL OUTER JOIN (SELECT * FROM spans WHERE later) n USING (chain, ndc)
), chains AS (
  SELECT chain, coalesce(sum(r1), 0.0) AS revenue_before, coalesce(sum(r2), 0.0) AS revenue_after,
         coalesce(sum((u2 - u1) * r1 / u1), 0.0) AS volume, coalesce(sum((r2 / u2 - r1 / u1) * u2), 0.0) AS price,
         coalesce(sum(r2) FILTER (WHERE r1 IS NULL), 0.0) AS gained, coalesce(sum(r1) FILTER (WHERE r2 IS NULL), 0.0) AS lost
  FROM drugs GROUP BY chain
)
SELECT chain, revenue_before, revenue_after, CASE WHEN abs(volume) < 0.005 THEN 0.0 ELSE volume END AS volume_effect,
       CASE WHEN abs(price) < 0.005 THEN 0.0 ELSE price END AS price_effect, gained, lost
FROM chains
"""

CHEAPEST_CHAIN_SAVINGS_SQL = f"""
WITH active AS ({ACTIVE_CLAIMS_SQL}), cheapest AS (
  SELECT ndc, chain, avg(unit_price) AS unit_price FROM active WHERE chain IS NOT NULL GROUP BY ndc, chain
  QUALIFY row_number() OVER (PARTITION BY ndc ORDER BY avg(unit_price), chain) = 1
)
SELECT a.ndc, c.chain, c.unit_price, count(*) AS claims, sum(a.price) AS spend, sum(a.quantity * c.unit_price) AS cheapest_spend
FROM active a JOIN cheapest c ON a.ndc = c.ndc GROUP BY a.ndc, c.chain, c.unit_price
"""

PHARMACY_SILENCES_SQL = f"""
WITH fills AS (
  SELECT DISTINCT npi, CAST(substr(timestamp, 1, 10) AS DATE) AS day FROM ({CLEAN_CLAIMS_SQL})
), calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM fills), (SELECT max(day) FROM fills), INTERVAL 1 DAY)) AS DATE) AS day
), listed AS (
  SELECT DISTINCT npi FROM ({CLEAN_PHARMACIES_SQL})
), silent AS (
  SELECT npi, day, day - CAST(row_number() OVER (PARTITION BY npi ORDER BY day) AS INTEGER) AS run
  FROM (SELECT npi, day FROM listed, calendar EXCEPT SELECT npi, day FROM fills)
), longest AS (
  SELECT npi, min(day) AS silent_from, max(day) AS silent_to, count(*) AS silent_days FROM silent GROUP BY npi, run
  QUALIFY row_number() OVER (PARTITION BY npi ORDER BY count(*) DESC, min(day)) = 1
)
SELECT npi, silent_from, silent_to, coalesce(silent_days, 0) AS silent_days
FROM listed LEFT JOIN longest USING (npi) WHERE EXISTS (FROM fills)
"""

PHARMACY_ID_SUGGESTIONS_SQL = f"""
WITH unknown AS (
  SELECT npi, count(*) AS claims FROM ({UNKNOWN_PHARMACY_CLAIMS_SQL}) GROUP BY npi
), listed AS (
  SELECT DISTINCT npi AS suggested_npi FROM ({CLEAN_PHARMACIES_SQL})
)
SELECT npi, suggested_npi, levenshtein(npi, suggested_npi) AS distance, claims FROM unknown, listed
WHERE abs(length(npi) - length(suggested_npi)) <= 2 AND levenshtein(npi, suggested_npi) <= 2
QUALIFY levenshtein(npi, suggested_npi) = min(levenshtein(npi, suggested_npi)) OVER (PARTITION BY npi)
"""


def _delivered(statement: str, condition: str) -> str:
    """``statement`` over the claims and reverts whose file_time meets ``condition``."""
    for table in ("claim_events", "revert_events"):
        statement = statement.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE file_time {condition})")
    return statement


def _report_diff(report: str, statement: str, npi: str, fields: dict[str, str]) -> str:
    """Groups of one report that differ; ``fields`` gives each column's condition for being different."""
    earlier, later = _delivered(statement, "< TIMESTAMP '2024-10-01'"), _delivered(statement, ">= TIMESTAMP '2024-04-01'")
    keys = "o.ndc = n.ndc" + (" AND o.npi = n.npi" if npi != "NULL" else "")
    changed = ", ".join(f"CASE WHEN {condition} THEN '{name}' END" for name, condition in fields.items())
    return f"""
SELECT '{report}' AS report, {npi} AS npi, coalesce(o.ndc, n.ndc) AS ndc,
       CASE WHEN n.ndc IS NULL THEN 'removed' WHEN o.ndc IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN n.ndc IS NULL OR o.ndc IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{changed}], lambda x: x IS NOT NULL) END AS fields
FROM ({earlier}) o FULL OUTER JOIN ({later}) n ON {keys}
"""


def _other_number(name: str) -> str:
    far = f"abs(o.{name} - n.{name}) > 1e-9 * greatest(abs(o.{name}), abs(n.{name}))"
    return f"coalesce({far}, o.{name} IS DISTINCT FROM n.{name})"


REPORT_FILE_DIFF_SQL = f"""
SELECT * FROM (
{_report_diff("metrics_by_npi_ndc", PHARMACY_DRUG_METRICS_SQL, "coalesce(o.npi, n.npi)", {
    "fills": "o.fills <> n.fills", "reverted": "o.reverted <> n.reverted",
    "avg_price": _other_number("avg_price"), "total_price": _other_number("total_price")})}
UNION ALL {_report_diff("top2_chains_by_ndc", CHEAPEST_CHAINS_SQL, "NULL", {"chain": "o.chain IS DISTINCT FROM n.chain"})}
UNION ALL {_report_diff("most_common_quantities_by_ndc", COMMON_QUANTITIES_SQL, "NULL", {
    "most_prescribed_quantity": "o.most_prescribed_quantity IS DISTINCT FROM n.most_prescribed_quantity"})}
) WHERE change <> 'changed' OR len(fields) > 0
"""
