"""Reference SQL (DuckDB dialect) stating what the jobs return.

Tests run these over the same Parquet tables, registered as views under
their table names, and compare them with the Spark jobs. The statements
favour plainness over speed: history rules are correlated self-joins.
"""

from __future__ import annotations

from payguard.schema import DOUBLE_COLUMNS, TRANSACTION_COLUMNS


def _text_field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE json_type(j, {path}) WHEN 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN 'NULL' THEN NULL ELSE json_extract(j, {path})::VARCHAR END AS {name}"
    )


def _double_field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, {path})::DOUBLE "
        f"WHEN json_type(j, {path}) = 'VARCHAR' AND json_extract_string(j, {path}) = 'NaN' THEN 'NaN'::DOUBLE "
        f"END AS {name}"
    )


_FIELDS = ",\n    ".join(
    _double_field(c) if c in DOUBLE_COLUMNS else _text_field(c) for c in TRANSACTION_COLUMNS
)

# Every readable message value as the 17 transaction columns.
PARSE_JSON = f"""
WITH decoded AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM txn_messages
)
SELECT
    {_FIELDS}
FROM decoded
WHERE json_type(j) = 'OBJECT'
"""

# The parsed transactions: readable rows with an id.
PARSED = f"SELECT * FROM ({PARSE_JSON}) WHERE transaction_id IS NOT NULL"

EVENT_TIME_EXPR = (
    "CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?') "
    "THEN (try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\\d{2}:\\d{2})$') THEN timestamp ELSE timestamp || 'Z' END "
    "AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END"
)

# The rule layer, without the processing clock.
SCORED = f"""
WITH p AS ({PARSED}),
f AS (
  SELECT *, {EVENT_TIME_EXPR} AS event_time, 1 AS txn_count_5min,
    coalesce(channel = 'ATM' AND amount > 40000, false) OR coalesce(amount < 1, false) AS velocity_flag,
    coalesce(amount > CASE transaction_type WHEN 'PURCHASE' THEN 100000 WHEN 'WITHDRAWAL' THEN 50000
        WHEN 'TRANSFER' THEN 300000 WHEN 'PAYMENT' THEN 80000 WHEN 'REFUND' THEN 30000 END, false) AS high_amount_flag,
    coalesce(amount < 1, false) AS card_testing_flag,
    coalesce(location_country IN ('Russia', 'North Korea', 'Iran', 'Belarus'), false) AS geo_flag
  FROM p
)
SELECT *, high_amount_flag OR card_testing_flag AS amount_flag,
  velocity_flag OR high_amount_flag OR card_testing_flag OR geo_flag AS is_fraud_suspect,
  velocity_flag::INT + (high_amount_flag OR card_testing_flag)::INT + geo_flag::INT AS risk_score,
  CASE velocity_flag::INT + (high_amount_flag OR card_testing_flag)::INT + geo_flag::INT
    WHEN 0 THEN 'LOW' WHEN 1 THEN 'MEDIUM' WHEN 2 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level
FROM f
"""

SUSPECT_FILTER = f"SELECT * FROM ({SCORED}) WHERE is_fraud_suspect"

# Rows with a time and account get a numbered identity for self-joins.
_NUMBERED = f"""
WITH s AS (SELECT *, row_number() OVER () AS rid FROM ({SCORED}))
"""

VELOCITY_WINDOW = _NUMBERED + """
, c AS (
  SELECT a.rid, count(*) AS n FROM s a JOIN s b ON b.account_id = a.account_id
    AND b.event_time BETWEEN a.event_time - INTERVAL 300 SECOND AND a.event_time
  GROUP BY a.rid
)
SELECT s.transaction_id, s.account_id, s.event_time, c.n AS txn_count_window,
  coalesce(c.n > 5, false) AS high_velocity
FROM s LEFT JOIN c ON s.rid = c.rid
"""

GEO_IMPOSSIBLE = _NUMBERED + """
, o AS (
  SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(event_time) OVER w AS pt
  FROM s WHERE account_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY event_time, transaction_id NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST)
), d AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1,
      pow(sin(radians(latitude - plat) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))) AS dist,
    (epoch_us(event_time) - epoch_us(pt)) / 1e6 AS gap
  FROM o
)
SELECT transaction_id, account_id, event_time,
  CASE WHEN plat IS NOT NULL AND plon IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL THEN dist END AS distance_km,
  gap AS seconds_since_prev,
  coalesce(distance_km > 500 AND gap < 7200, false) AS geo_impossible
FROM d
UNION ALL
SELECT transaction_id, account_id, event_time, NULL, NULL, false FROM s WHERE account_id IS NULL OR event_time IS NULL
"""

AMOUNT_ZSCORE = _NUMBERED + """
, h AS (
  SELECT a.rid, count(b.rid) AS n, avg(b.amount) AS m, stddev_samp(b.amount) AS sd
  FROM s a LEFT JOIN s b ON b.account_id = a.account_id
    AND b.event_time >= a.event_time - INTERVAL 30 DAY AND b.event_time < a.event_time
    AND b.amount IS NOT NULL AND NOT isnan(b.amount)
  WHERE a.account_id IS NOT NULL AND a.event_time IS NOT NULL
  GROUP BY a.rid
)
SELECT s.transaction_id, s.account_id, s.event_time, s.amount,
  coalesce(h.n, 0) AS hist_count, CASE WHEN h.n > 0 THEN h.m END AS hist_mean,
  CASE WHEN h.n >= 2 THEN h.sd END AS hist_std,
  CASE WHEN h.n >= 2 AND h.sd > 0 AND s.amount IS NOT NULL AND NOT isnan(s.amount) THEN (s.amount - h.m) / h.sd END AS zscore,
  coalesce(zscore > 3.0, false) AS amount_anomaly
FROM s LEFT JOIN h ON s.rid = h.rid
"""

HOME_DISTANCE = f"""
WITH p AS ({PARSED}),
c AS (
  SELECT account_id, location_city, count(*) AS n,
    avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS lat,
    avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS lon
  FROM p WHERE account_id IS NOT NULL AND location_city IS NOT NULL GROUP BY ALL
),
h AS (
  SELECT account_id, location_city AS home_city, lat AS home_lat, lon AS home_lon FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, location_city) AS r FROM c) WHERE r = 1
)
SELECT p.transaction_id, p.account_id, h.home_city, h.home_lat, h.home_lon,
  CASE WHEN p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND h.home_lat IS NOT NULL AND h.home_lon IS NOT NULL THEN
  2 * 6371 * asin(sqrt(least(1, pow(sin(radians(h.home_lat - p.latitude) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(h.home_lat)) * pow(sin(radians(h.home_lon - p.longitude) / 2), 2)))) END AS home_km,
  coalesce(home_km > 500, false) AS far_from_home
FROM p LEFT JOIN h ON p.account_id = h.account_id
"""

# Event time, UTC date and money as the jobs define them.
_TIMED = f"SELECT *, {EVENT_TIME_EXPR} AS event_time FROM ({PARSED})"
_MONEY = "CASE WHEN amount IS NOT NULL AND NOT isnan(amount) THEN CAST(amount AS DECIMAL(28,2)) END"

REGULATORY_REPORTS = f"""
SELECT CAST(event_time AS DATE) AS report_date, location_country, currency,
  count(*)::BIGINT AS txn_count,
  CAST(coalesce(sum({_MONEY}), 0) AS DECIMAL(38,2)) AS total_amount,
  count_if(is_fraud_suspect)::BIGINT AS suspect_count,
  CAST(coalesce(sum(CASE WHEN is_fraud_suspect THEN {_MONEY} END), 0) AS DECIMAL(38,2)) AS suspect_amount
FROM ({SCORED}) GROUP BY ALL
"""

CUSTOMER_RISK_SCORES = f"""
WITH d AS (
  SELECT account_id, CAST(event_time AS DATE) AS as_of_date, count(*) AS n,
    count_if(is_fraud_suspect) AS s, sum(risk_score) AS r, max(risk_score) AS m
  FROM ({SCORED}) WHERE account_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT a.account_id, a.as_of_date, sum(b.n)::BIGINT AS txn_count_30d, sum(b.s)::BIGINT AS suspect_count_30d,
  sum(b.r) / sum(b.n) AS avg_risk_score_30d, max(b.m)::INT AS max_risk_score_30d
FROM d a JOIN d b ON a.account_id = b.account_id AND b.as_of_date BETWEEN a.as_of_date - 29 AND a.as_of_date
GROUP BY a.account_id, a.as_of_date
"""

CDC_INGEST = """
WITH c AS (
  SELECT DISTINCT lsn, op, ts_ms, before, after,
    CASE WHEN after IS NULL THEN before.transaction_id ELSE after.transaction_id END AS id
  FROM txn_changes
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) AS k FROM c WHERE id IS NOT NULL
)
SELECT after.transaction_id AS transaction_id, after.account_id AS account_id, after.amount AS amount,
  after.currency AS currency, after.transaction_type AS transaction_type, after.channel AS channel,
  after.timestamp AS timestamp, after.status AS status, op AS last_op, lsn AS last_lsn, ts_ms AS last_ts_ms
FROM r WHERE k = 1 AND op <> 'd'
"""

TRAINING_LABELS = """
SELECT transaction_id, arg_max(is_fraud, (reported_at, case_id)) AS is_fraud,
  max(reported_at) AS reported_at, arg_max(label_source, (reported_at, case_id)) AS label_source,
  count(*)::BIGINT AS case_count
FROM fraud_labels GROUP BY transaction_id
"""

FRAUD_DECISION = """
SELECT prediction_id, transaction_id, model_alias, fraud_score,
  fraud_score BETWEEN 0.4 AND 0.7 AS review_required, fraud_score > 0.7 AS is_fraud
FROM model_predictions
"""

DQ_UNIQUE = f"""
WITH k AS (SELECT transaction_id, count(*) AS n FROM ({PARSED}) GROUP BY ALL)
SELECT 'unique:transaction_id' AS "check", CAST(coalesce(sum(n - 1), 0) AS DOUBLE) AS observed,
  0.0::DOUBLE AS threshold, coalesce(sum(n - 1), 0) = 0 AS passed, count_if(n > 1)::BIGINT AS repeated_ids
FROM k
"""

DQ_REFERENTIAL = f"""
WITH p AS ({PARSED})
SELECT 'referential:account_id' AS "check",
  CAST(count_if(a.account_id IS NULL) AS DOUBLE) AS observed, 0.0::DOUBLE AS threshold,
  count_if(a.account_id IS NULL) = 0 AS passed,
  count(DISTINCT CASE WHEN a.account_id IS NULL THEN p.account_id END)::BIGINT AS missing_accounts
FROM p LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON p.account_id = a.account_id
"""

DQ_DOMAIN = f"""
WITH p AS ({PARSED}),
c AS (SELECT DISTINCT code FROM currency_codes WHERE withdrawn_on IS NULL),
v AS (
  SELECT count_if(amount IS NULL OR isnan(amount) OR NOT amount > 0) AS a,
    count_if(c.code IS NULL) AS cur
  FROM p LEFT JOIN c ON p.currency = c.code
)
SELECT 'domain:amount' AS "check", a::DOUBLE AS observed, 0.0::DOUBLE AS threshold, a = 0 AS passed FROM v
UNION ALL
SELECT 'domain:currency', cur::DOUBLE, 0.0::DOUBLE, cur = 0 FROM v
"""

MERCHANT_LOOKUP = f"""
SELECT p.transaction_id, p.merchant_name, m.merchant_id, m.merchant_category AS merchant_category_dim,
  m.mcc, m.place_id AS merchant_place_id, m.is_active AS merchant_active
FROM ({PARSED}) p LEFT JOIN merchants m ON p.merchant_name = m.merchant_name
"""

ACCOUNT_ERASURE = f"""
SELECT transaction_id, account_id, customer_name, amount, event_time FROM ({_TIMED}) p
WHERE account_id IS NULL OR account_id NOT IN (
  SELECT upper(trim(account_id)) FROM erasure_requests WHERE account_id IS NOT NULL)
"""

CATEGORY_RISK = f"""
WITH t AS (
  SELECT DISTINCT merchant_category, transaction_id FROM ({_TIMED})
  WHERE event_time >= TIMESTAMP '2024-11-17 00:00:00' AND event_time < TIMESTAMP '2025-11-17 00:00:00'
), l AS (
  SELECT transaction_id, arg_max(is_fraud, (reported_at, case_id)) AS f FROM fraud_labels
  WHERE reported_at < TIMESTAMPTZ '2025-11-17 00:00:00+00' GROUP BY ALL
)
SELECT merchant_category, count(*)::BIGINT AS txn_count, count_if(coalesce(l.f, false))::BIGINT AS fraud_count,
  count_if(coalesce(l.f, false)) / count(*) AS fraud_rate
FROM t LEFT JOIN l USING (transaction_id) GROUP BY merchant_category
"""

CHAMPION_CHALLENGER = """
WITH p AS (
  SELECT transaction_id, model_alias, arg_max(fraud_score, (scored_at, prediction_id)) AS s
  FROM model_predictions GROUP BY ALL
), l AS (
  SELECT transaction_id, arg_max(is_fraud, (reported_at, case_id)) AS f FROM fraud_labels GROUP BY ALL
), t AS (
  SELECT p.model_alias, p.s, coalesce(l.f, false) AS y FROM p LEFT JOIN l USING (transaction_id) WHERE p.s IS NOT NULL
), auc AS (
  SELECT a.model_alias,
    sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) / (count(*)) AS auc
  FROM t a JOIN t b ON a.model_alias = b.model_alias AND a.y AND NOT b.y GROUP BY ALL
)
SELECT t.model_alias, count(*)::BIGINT AS scored,
  count_if(s > 0.7 AND y)::BIGINT AS tp, count_if(s > 0.7 AND NOT y)::BIGINT AS fp,
  count_if(NOT s > 0.7 AND NOT y)::BIGINT AS tn, count_if(NOT s > 0.7 AND y)::BIGINT AS fn,
  CASE WHEN count_if(s > 0.7) > 0 THEN count_if(s > 0.7 AND y) / count_if(s > 0.7) END AS precision,
  CASE WHEN count_if(y) > 0 THEN count_if(s > 0.7 AND y) / count_if(y) END AS recall,
  any_value(auc.auc) AS auc
FROM t LEFT JOIN auc USING (model_alias) GROUP BY t.model_alias
"""

REVERSE_GEOCODE = f"""
WITH p AS (SELECT *, row_number() OVER () AS rid FROM ({PARSED})),
d AS (
  SELECT p.rid, pl.place_id, pl.city, pl.country, pl.region,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(pl.latitude - p.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(pl.latitude)) * pow(sin(radians(pl.longitude - p.longitude) / 2), 2)))) AS km
  FROM p JOIN places pl ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)
), b AS (
  SELECT rid, arg_min(struct_pack(place_id, city, country, region, km), (km, place_id)) AS x FROM d WHERE km <= 50 GROUP BY rid
)
SELECT p.transaction_id, p.latitude, p.longitude, b.x.place_id AS place_id, b.x.city AS geo_city,
  b.x.country AS geo_country, b.x.region AS region, b.x.km AS place_km
FROM p LEFT JOIN b USING (rid)
"""

FRAUD_AGGREGATES = f"""
WITH s AS (SELECT *, row_number() OVER () AS rid FROM ({SCORED})),
d AS (
  SELECT s.rid, pl.place_id, pl.region,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(pl.latitude - s.latitude) / 2), 2)
      + cos(radians(s.latitude)) * cos(radians(pl.latitude)) * pow(sin(radians(pl.longitude - s.longitude) / 2), 2)))) AS km
  FROM s JOIN places pl ON s.latitude IS NOT NULL AND s.longitude IS NOT NULL
    AND NOT isnan(s.latitude) AND NOT isnan(s.longitude)
), g AS (SELECT rid, arg_min(region, (km, place_id)) AS region FROM d WHERE km <= 50 GROUP BY rid)
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
  g.region, channel, merchant_category, count(*)::BIGINT AS txn_count, count_if(is_fraud_suspect)::BIGINT AS suspect_count
FROM s LEFT JOIN g USING (rid) WHERE event_time IS NOT NULL GROUP BY ALL
"""


def _null_rates() -> str:
    parts = [
        f"""SELECT 'null_rate:{c}' AS "check", CASE WHEN count(*) > 0 THEN count_if({c} IS NULL) / count(*) ELSE 0.0 END AS observed FROM p"""
        for c in TRANSACTION_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


DQ_NULL_RATE = f"""
WITH p AS ({PARSED}), r AS ({_null_rates()})
SELECT "check", observed::DOUBLE AS observed, 0.001::DOUBLE AS threshold, observed < 0.001 AS passed FROM r
"""

# Leading or trailing Unicode white space, as a RE2 class.
_EDGE_SPACE = r"'^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$'"


def _clean(c: str, upper: bool) -> str:
    e = f"nullif(regexp_replace({c}, {_EDGE_SPACE}, '', 'g'), '')"
    return f"upper({e}) AS {c}" if upper else f"{e} AS {c}"


_CLEAN_COLS = ", ".join(
    c if c == "transaction_id" or c in DOUBLE_COLUMNS else _clean(c, c in ("currency", "transaction_type", "channel", "status"))
    for c in TRANSACTION_COLUMNS
)

CLEANSE = f"""
WITH c AS (SELECT {_CLEAN_COLS} FROM ({PARSED}))
SELECT *, {EVENT_TIME_EXPR} AS event_time, CAST({EVENT_TIME_EXPR} AS DATE) AS transaction_date FROM c
"""

QUARANTINE_GATE = f"""
WITH c AS ({CLEANSE}),
k AS (SELECT DISTINCT code FROM currency_codes WHERE withdrawn_on IS NULL),
a AS (SELECT DISTINCT account_id AS acct FROM accounts)
SELECT transaction_id, account_id, amount, currency, event_time,
  list_filter([
    CASE WHEN event_time IS NULL THEN 'bad_event_time' END,
    CASE WHEN amount IS NULL OR isnan(amount) OR NOT amount > 0 THEN 'bad_amount' END,
    CASE WHEN k.code IS NULL THEN 'bad_currency' END,
    CASE WHEN a.acct IS NULL THEN 'unknown_account' END], lambda x: x IS NOT NULL) AS failed_checks,
  len(failed_checks) = 0 AS is_valid
FROM c LEFT JOIN k ON c.currency = k.code LEFT JOIN a ON c.account_id = a.acct
"""

STAR_SCHEMA_BUILD = f"""
SELECT account_id,
  arg_max(customer_name, (event_time IS NOT NULL, coalesce(event_time, TIMESTAMP '1970-01-01'), transaction_id)) AS customer_name,
  min(event_time) AS first_seen, max(event_time) AS last_seen, count(*)::BIGINT AS txn_count
FROM ({SCORED}) WHERE account_id IS NOT NULL GROUP BY account_id
"""

FRAUD_SUMMARY_VIEW = f"""
WITH f AS (SELECT CAST(event_time AS DATE) AS txn_date, risk_level, is_fraud_suspect FROM ({SCORED}) WHERE event_time IS NOT NULL)
SELECT CASE GROUPING(txn_date, risk_level) WHEN 0 THEN 'detail' WHEN 1 THEN 'day' ELSE 'all' END AS row_kind,
  txn_date, risk_level, count(*)::BIGINT AS txn_count, count_if(is_fraud_suspect)::BIGINT AS suspect_count,
  count_if(is_fraud_suspect) / count(*) AS suspect_rate
FROM f GROUP BY ROLLUP (txn_date, risk_level)
"""

DQ_RECONCILE = f"""
WITH src AS (
  SELECT CAST({EVENT_TIME_EXPR} AS DATE) AS txn_date, amount FROM ({CDC_INGEST})
), tgt AS (
  SELECT CAST(arg_max(event_time, (event_time IS NOT NULL, coalesce(event_time, TIMESTAMP '1970-01-01'))) AS DATE) AS txn_date,
    arg_max(amount, (event_time IS NOT NULL, coalesce(event_time, TIMESTAMP '1970-01-01'))) AS amount
  FROM ({_TIMED}) GROUP BY transaction_id
), s AS (SELECT txn_date, count(*) AS n, sum({_MONEY}) AS amt FROM src GROUP BY ALL),
t AS (SELECT txn_date, count(*) AS n, sum({_MONEY}) AS amt FROM tgt GROUP BY ALL)
SELECT coalesce(s.txn_date, t.txn_date) AS txn_date, coalesce(s.n, 0)::BIGINT AS source_count,
  coalesce(t.n, 0)::BIGINT AS target_count,
  CAST(coalesce(s.amt, 0) AS DECIMAL(38,2)) AS source_amount, CAST(coalesce(t.amt, 0) AS DECIMAL(38,2)) AS target_amount,
  source_count = target_count AND source_amount = target_amount AS matched
FROM s FULL JOIN t ON s.txn_date IS NOT DISTINCT FROM t.txn_date
"""

LATE_DATA_WATERMARK = f"""
WITH m AS (
  SELECT partition, "offset", timestamp AS arrived,
    CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM txn_messages
), p AS (
  SELECT partition, "offset", arrived, {_text_field("transaction_id")}, {_text_field("timestamp")}
  FROM m WHERE json_type(j) = 'OBJECT'
), e AS (
  SELECT partition, "offset", arrived, transaction_id, {EVENT_TIME_EXPR} AS event_time FROM p WHERE transaction_id IS NOT NULL
), k AS (
  SELECT arrived, partition, "offset", max(event_time) AS mx FROM e GROUP BY ALL
), r AS (
  SELECT arrived, partition, "offset",
    max(mx) OVER (ORDER BY arrived, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM k
)
SELECT e.partition, e."offset", e.transaction_id, e.event_time, r.max_seen,
  (epoch_us(r.max_seen) - epoch_us(e.event_time)) / 1e6 AS lateness_seconds,
  coalesce(lateness_seconds > 600, false) AS is_late
FROM e JOIN r USING (arrived, partition, "offset")
"""


def _wrong_number(c: str) -> str:
    path = f"'$.{c}'"
    return (
        f"(json_type(j, {path}) IS NOT NULL AND json_type(j, {path}) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') "
        f"AND NOT (json_type(j, {path}) = 'VARCHAR' AND json_extract_string(j, {path}) = 'NaN'))"
    )


def _missing(c: str) -> str:
    path = f"'$.{c}'"
    return f"(json_type(j, {path}) IS NULL OR json_type(j, {path}) = 'NULL')"


DQ_SCHEMA = f"""
WITH m AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM txn_messages
), f AS (
  SELECT coalesce(json_type(j) = 'OBJECT', false) AS ok,
    {" OR ".join(_wrong_number(c) for c in DOUBLE_COLUMNS)} AS wrong,
    {" OR ".join(_missing(c) for c in TRANSACTION_COLUMNS)} AS missing
  FROM m
), v AS (
  SELECT count_if(NOT ok) AS unreadable, count_if(ok AND wrong) AS wrong_type, count_if(ok AND missing) AS missing_required FROM f
)
SELECT 'unreadable' AS "check", unreadable::DOUBLE AS observed, 0.0::DOUBLE AS threshold, unreadable = 0 AS passed FROM v
UNION ALL SELECT 'wrong_type', wrong_type::DOUBLE, 0.0::DOUBLE, wrong_type = 0 FROM v
UNION ALL SELECT 'missing_required', missing_required::DOUBLE, 0.0::DOUBLE, missing_required = 0 FROM v
"""

DATA_FRESHNESS = f"""
WITH m AS (
  SELECT partition, timestamp AT TIME ZONE 'UTC' AS arrived,
    CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM txn_messages
), p AS (
  SELECT partition, arrived, {_text_field("transaction_id")}, {_text_field("timestamp")} FROM m WHERE json_type(j) = 'OBJECT'
), e AS (
  SELECT partition, max({EVENT_TIME_EXPR}) AS newest_event_time FROM p
  WHERE transaction_id IS NOT NULL AND arrived <= TIMESTAMP '2026-01-01 00:00:00' GROUP BY ALL
), a AS (
  SELECT partition, max(CASE WHEN arrived <= TIMESTAMP '2026-01-01 00:00:00' THEN arrived END) AS newest_arrival FROM m GROUP BY ALL
)
SELECT a.partition, a.newest_arrival, e.newest_event_time,
  (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(a.newest_arrival)) / 1e6 AS age_seconds,
  coalesce(age_seconds > 300, true) AS stale
FROM a LEFT JOIN e USING (partition)
"""

_AFTER = ", ".join(f"after.{c} AS {c}" for c in TRANSACTION_COLUMNS[1:])
_COLUMNS = ", ".join(TRANSACTION_COLUMNS)
_CHANGES = """
SELECT DISTINCT lsn, op, ts_ms, after,
  CASE WHEN after IS NULL THEN before.transaction_id ELSE after.transaction_id END AS id
FROM txn_changes
WHERE CASE WHEN after IS NULL THEN before.transaction_id ELSE after.transaction_id END IS NOT NULL
"""

LEDGER_HISTORY = f"""
WITH v AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, lsn) AS until FROM ({_CHANGES}))
SELECT lsn, id AS transaction_id, {_AFTER}, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to
FROM v WHERE op <> 'd'
"""

# The starting row of an id with several equally late messages is the one that arrived last.
CDC_APPLY_STREAM = f"""
WITH m AS (
  SELECT timestamp AS arrived, partition, "offset", CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM txn_messages
), p AS (
  SELECT arrived, partition, "offset", {_FIELDS} FROM m WHERE json_type(j) = 'OBJECT'
), t AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
    ORDER BY {EVENT_TIME_EXPR} DESC NULLS LAST, arrived DESC, partition DESC, "offset" DESC) AS k
  FROM p WHERE transaction_id IS NOT NULL
), c AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) AS k FROM ({_CHANGES})
)
SELECT {_COLUMNS}, NULL::BIGINT AS last_lsn FROM t WHERE k = 1 AND transaction_id NOT IN (SELECT id FROM c)
UNION ALL
SELECT id AS transaction_id, {_AFTER}, lsn AS last_lsn FROM c WHERE k = 1 AND op <> 'd'
"""

# Exact percentiles; the job may differ from them in hours of 1,000 rows and more.
DETECTION_LATENCY_STREAM = """
WITH l AS (
  SELECT date_trunc('hour', processed_at) AS hour_start, (epoch_us(processed_at) - epoch_us(event_time)) / 1e6 AS latency
  FROM alert_log WHERE event_time IS NOT NULL
)
SELECT hour_start, count(*) AS rows, quantile_disc(latency, 0.5) AS p50_seconds, quantile_disc(latency, 0.99) AS p99_seconds,
  quantile_disc(latency, 0.99) > 5 AS breach
FROM l GROUP BY hour_start
"""

ACCOUNT_VELOCITY_DAILY = f"""
SELECT account_id, event_time::DATE AS activity_date, max(txn_count_window) AS peak_count_5min
FROM ({VELOCITY_WINDOW}) WHERE account_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

_FRAUD = f"SELECT transaction_id FROM ({TRAINING_LABELS}) WHERE is_fraud"

COMPROMISE_POINTS = f"""
WITH t AS (SELECT * FROM ({_TIMED}) WHERE account_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT account_id, min(event_time) AS first FROM t WHERE transaction_id IN ({_FRAUD}) GROUP BY account_id)
SELECT merchant_name, count(DISTINCT account_id) AS accounts,
  count(DISTINCT CASE WHEN event_time >= first - INTERVAL 720 HOUR AND event_time < first THEN account_id END) AS defrauded_before,
  defrauded_before / accounts AS defrauded_share
FROM t LEFT JOIN f USING (account_id) WHERE merchant_name IS NOT NULL GROUP BY merchant_name
"""

RULE_BACKTEST = f"""
WITH fired AS (
  SELECT transaction_id, 'velocity_flag' AS rule FROM ({SCORED}) WHERE velocity_flag
  UNION SELECT transaction_id, 'amount_flag' FROM ({SCORED}) WHERE amount_flag
  UNION SELECT transaction_id, 'geo_flag' FROM ({SCORED}) WHERE geo_flag
  UNION SELECT transaction_id, 'HIGH_VELOCITY' FROM ({VELOCITY_WINDOW}) WHERE high_velocity
  UNION SELECT transaction_id, 'GEO_IMPOSSIBLE' FROM ({GEO_IMPOSSIBLE}) WHERE geo_impossible
  UNION SELECT transaction_id, 'AMOUNT_ANOMALY' FROM ({AMOUNT_ZSCORE}) WHERE amount_anomaly
), counted AS (
  SELECT *, transaction_id IN ({_FRAUD}) AS fraud, count(*) OVER (PARTITION BY transaction_id) AS rules FROM fired
), total AS (
  SELECT count(DISTINCT transaction_id) AS frauds FROM ({PARSED}) WHERE transaction_id IN ({_FRAUD})
), names AS (
  SELECT unnest(['velocity_flag', 'amount_flag', 'geo_flag', 'HIGH_VELOCITY', 'GEO_IMPOSSIBLE', 'AMOUNT_ANOMALY']) AS rule
)
SELECT rule, count(transaction_id) AS flagged, count_if(fraud) AS tp, count_if(fraud AND rules = 1) AS sole_tp,
  CASE WHEN count(transaction_id) > 0 THEN count_if(fraud) / count(transaction_id) END AS precision,
  CASE WHEN any_value(frauds) > 0 THEN count_if(fraud) / any_value(frauds) END AS recall
FROM names LEFT JOIN counted USING (rule), total GROUP BY rule
"""
