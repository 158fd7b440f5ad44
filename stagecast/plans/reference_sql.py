"""Independent DuckDB SQL for the jobs whose result can be stated exactly.

Each constant computes the same rows as the job of the same name in
``stagecast.plans.jobs`` (or ``plans.daily`` / ``streaming``), over views
named after the tables.  They are written from the definitions, not from
the Spark code, and serve as tests of it.  The as-of day is the newest
landed day of ``users`` and the lookback comes from the settings table,
as in the jobs.
"""

from __future__ import annotations

from stagecast import specs

AS_OF = "(SELECT max(day_of_data_capture) FROM users)"
LOOKBACK_DAYS = (
    "(SELECT CAST(trim(parameter_value) AS INTEGER) FROM config "
    "WHERE component = 'stage_prediction' AND parameter_name = 'days_prediction_interval')"
)
TRAINING_DAYS = (
    "(SELECT CAST(trim(parameter_value) AS INTEGER) FROM config "
    "WHERE component = 'stage_prediction' AND parameter_name = 'days_training_interval')"
)
IN_LOOKBACK = f"day_of_data_capture BETWEEN {AS_OF} - {LOOKBACK_DAYS} AND {AS_OF}"
UP_TO_AS_OF = f"day_of_data_capture <= {AS_OF}"
NUMBER = specs.DECIMAL_NUMBER_PATTERN
FIVE_STAGES = "('ALL_VISITS', 'PRODUCT_VIEW', 'ADD_TO_CART', 'CHECKOUT', 'TRANSACTION')"
SCORES = ", ".join(specs.OUTPUT_STAGES)


def _latest(table: str, where: str = "TRUE") -> str:
    key = ", ".join(specs.LANDING_KEYS[table])
    return (
        f"(SELECT * FROM {table} WHERE {where} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ingest_seq DESC) = 1)"
    )


def _paired(source: str) -> str:
    """Rows of ``source`` with ok / names / vals / pair_reason."""
    return f"""(
  SELECT *, CASE WHEN NOT ok THEN 'unparseable'
                 WHEN len(list_distinct(names)) < len(names) THEN 'duplicate_name'
                 WHEN len(names) <> len(vals) THEN 'length_mismatch' END AS pair_reason
  FROM (
    SELECT *, json_valid(json_meta) AND json_valid(json_data) AS ok,
      CASE WHEN json_valid(json_meta) THEN list_concat(json_extract_string(json_meta, '$.dimensions[*]'),
                                                       json_extract_string(json_meta, '$.metrics[*]')) END AS names,
      CASE WHEN json_valid(json_data) THEN list_concat(json_extract_string(json_data, '$.dimensions[*]'),
                                                       json_extract_string(json_data, '$.metrics[0].values[*]')) END AS vals
    FROM {source}))"""


def _value(name: str) -> str:
    return f"vals[coalesce(list_position(names, '{name}'), 0)]"


def _decoded(table: str, fields, where: str = IN_LOOKBACK) -> str:
    """Good decoded rows of a landing table: key columns plus typed fields."""
    missing = " OR ".join(f"coalesce(list_position(names, '{f.report_name}'), 0) = 0" for f in fields)
    bad_number = " OR ".join(
        f"NOT coalesce(regexp_matches({_value(f.report_name)}, '{NUMBER}'), FALSE)" for f in fields if f.numeric
    ) or "FALSE"
    cols = ", ".join(
        (f"TRY_CAST({_value(f.report_name)} AS DOUBLE) AS {f.column}" if f.numeric else f"{_value(f.report_name)} AS {f.column}")
        for f in fields
    )
    keep = {
        "users": "client_id, day_of_data_capture",
        "sessions": "client_id, day_of_data_capture, session_id",
        "hits": "client_id, day_of_data_capture, session_id, date_hour_minute",
        "product_info": "client_id, day_of_data_capture, session_id, date_hour_minute, product_name",
    }[table]
    return f"""(
  SELECT {keep}, {cols} FROM {_paired(_latest(table, where))}
  WHERE pair_reason IS NULL AND NOT ({missing}) AND NOT ({bad_number}))"""


USER_FEATURES = _decoded("users", specs.USER_FIELDS)
SESSION_FEATURES = _decoded("sessions", specs.SESSION_FIELDS)
HIT_FEATURES = _decoded("hits", specs.HIT_FIELDS)
PRODUCT_FEATURES = _decoded("product_info", specs.PRODUCT_FIELDS)
PRODUCT_COLS = ", ".join(specs.PRODUCT_METRICS)
SESSION_COLS = ", ".join(specs.SESSION_METRICS)

CANONICAL = """CASE WHEN list_contains(st, 'TRANSACTION') THEN 'TRANSACTION'
     WHEN array_to_string(list_sort(st), '|') = 'PRODUCT_VIEW' THEN 'ALL_VISITS|PRODUCT_VIEW'
     WHEN array_to_string(list_sort(st), '|') IN ('ALL_VISITS', 'ALL_VISITS|PRODUCT_VIEW',
          'ADD_TO_CART|ALL_VISITS|PRODUCT_VIEW', 'ADD_TO_CART|ALL_VISITS|CHECKOUT|PRODUCT_VIEW',
          'ALL_VISITS|CHECKOUT|PRODUCT_VIEW') THEN array_to_string(list_sort(st), '|')
     ELSE 'ALL_VISITS' END"""

STAGE_SETS = f"""(
  SELECT client_id, session_id, list_sort(st) AS stages, {CANONICAL} AS stage_label
  FROM (SELECT client_id, session_id, list_distinct(list(shopping_stage)) AS st FROM session_stages
        WHERE {UP_TO_AS_OF} AND shopping_stage IN {FIVE_STAGES} GROUP BY client_id, session_id))"""

INDEX_ROWS = _latest("session_index", UP_TO_AS_OF)

SESSION_COUNTS = f"(SELECT client_id, max(session_index) AS session_count FROM {INDEX_ROWS} GROUP BY client_id)"

SESSIONS_WITH_INDEX = f"""(
  SELECT s.*, i.session_index FROM {SESSION_FEATURES} s
  JOIN (SELECT client_id, session_id, session_index FROM {INDEX_ROWS}) i USING (client_id, session_id))"""

HITS_WITH_PRODUCTS = f"""(
  SELECT h.client_id, h.day_of_data_capture, h.session_id, h.date_hour_minute, h.time_on_page,
    {", ".join(f"coalesce(p.{c}, 0.0) AS {c}" for c in specs.PRODUCT_METRICS)}
  FROM {HIT_FEATURES} h LEFT JOIN {PRODUCT_FEATURES} p
  USING (client_id, session_id, day_of_data_capture, date_hour_minute))"""

COMPLETE_SESSIONS = f"""(
  SELECT client_id, session_id FROM {STAGE_SETS}
  WHERE (client_id, session_id) IN (SELECT client_id, session_id FROM {SESSIONS_WITH_INDEX})
    AND (client_id, session_id) IN (SELECT client_id, session_id FROM {HITS_WITH_PRODUCTS}))"""

USERS_WITH_SESSION_COUNT = f"(SELECT u.*, c.session_count FROM {USER_FEATURES} u JOIN {SESSION_COUNTS} c USING (client_id))"

USER_ROLLUP = f"""(
  SELECT client_id, arg_max_null(device_category, day_of_data_capture) AS device_category,
         arg_max_null(browser, day_of_data_capture) AS browser,
         sum(revenue_per_user) AS revenue_per_user, sum(transactions_per_user) AS transactions_per_user
  FROM {USER_FEATURES} GROUP BY client_id)"""

BRAND_ROLLUP = f"""(
  SELECT client_id, arg_max_null(mobile_device_branding, day_of_data_capture) AS mobile_device_branding
  FROM {_latest("users_mobile_brand", UP_TO_AS_OF)} GROUP BY client_id)"""

VALID_ID = "coalesce(regexp_matches(client_id, '^[a-zA-Z0-9.]+\\n?\\z'), FALSE)"

LOOKUP = f"""(
  SELECT r.*, p.client_id IS NOT NULL AS found, p.prediction_date,
    {", ".join(f"p.{s}" for s in specs.OUTPUT_STAGES)}
  FROM requests r LEFT JOIN prediction_store p ON r.client_id = p.client_id)"""

RESPONSES = f"""(
  SELECT request_id, CAST(CASE WHEN {VALID_ID} AND found THEN 1 ELSE 0 END AS INTEGER) AS status,
    CASE WHEN NOT {VALID_ID} THEN '{specs.INVALID_ID_MESSAGE}'
         WHEN NOT found THEN '{specs.NO_PREDICTION_MESSAGE}' END AS message,
    CASE WHEN {VALID_ID} AND found THEN prediction_date END AS prediction_date,
    {", ".join(f"CASE WHEN {VALID_ID} AND found THEN round({s}, 4) END AS {s}" for s in specs.OUTPUT_STAGES)}
  FROM {LOOKUP})"""


def _best(prefix: str = "") -> str:
    """Best stage over already rounded score columns: highest above 0.5, earliest on ties."""
    cases = []
    stages = list(specs.OUTPUT_STAGES)
    for i, s in enumerate(stages):
        beats = [f"{prefix}{s} > 0.5"]
        beats += [f"NOT coalesce({prefix}{o} > 0.5 AND {prefix}{o} >= {prefix}{s}, FALSE)" for o in stages[:i]]
        beats += [f"NOT coalesce({prefix}{o} > 0.5 AND {prefix}{o} > {prefix}{s}, FALSE)" for o in stages[i + 1:]]
        cases.append(f"WHEN {' AND '.join(beats)} THEN '{s}'")
    return "CASE " + " ".join(cases) + " ELSE 'n/a' END"


ROUNDED_STORE = f"(SELECT client_id, prediction_date, {', '.join(f'round({s}, 4) AS {s}' for s in specs.OUTPUT_STAGES)} FROM prediction_store)"
CART = "('add_to_cart', 'checkout_with_add_to_cart', 'checkout_without_add_to_cart', 'transaction')"


def _stage_one_hot(label: str) -> str:
    return "[" + ", ".join(f"CASE WHEN {label} = '{s}' THEN 1.0 ELSE 0.0 END" for s in specs.STAGE_INPUT_SLOTS) + "]"


def _scaled(col: str, lo: float, hi: float) -> str:
    x = f"(({col} - {lo}) / ({hi} - {lo}))"
    return f"CASE WHEN isnan({col}) THEN {col} WHEN {x} < 0 THEN 0.0 WHEN {x} > 1 THEN 1.0 ELSE {x} END"


SQL = {
    "session_count": f"SELECT client_id, CAST(session_count AS INTEGER) AS session_count FROM {SESSION_COUNTS}",
    "user_rollup": f"SELECT * FROM {USER_ROLLUP}",
    "brand_rollup": f"SELECT * FROM {BRAND_ROLLUP}",
    "session_stage_sets": f"SELECT * FROM {STAGE_SETS}",
    "canonical_stage": f"SELECT client_id, session_id, stage_label AS shopping_stage FROM {STAGE_SETS}",
    "stage_one_hot": f"SELECT client_id, session_id, {_stage_one_hot('stage_label')} AS one_hot FROM {STAGE_SETS}",
    "stage_sequences": f"""
        SELECT client_id, list({_stage_one_hot('stage_label')} ORDER BY session_id) AS stages
        FROM {STAGE_SETS} GROUP BY client_id""",
    "hits_with_products": f"SELECT * FROM {HITS_WITH_PRODUCTS}",
    "hits_per_session": f"""
        SELECT client_id, session_id, count(date_hour_minute) AS hits FROM {HITS_WITH_PRODUCTS}
        GROUP BY client_id, session_id""",
    "hit_count_sequences": f"""
        SELECT client_id, list(CAST(hits AS INTEGER) ORDER BY session_id) AS counts FROM (
          SELECT client_id, session_id, count(date_hour_minute) AS hits FROM {HITS_WITH_PRODUCTS}
          GROUP BY client_id, session_id) GROUP BY client_id""",
    "hit_vector": f"""
        SELECT client_id, session_id, date_hour_minute,
          [{", ".join(_scaled(c, lo, hi) for c, lo, hi in specs.HIT_BOUNDS)}] AS vec
        FROM {HITS_WITH_PRODUCTS}""",
    "prediction_stats": f"""
        SELECT prediction_date, count(*) AS total_predictions,
          {", ".join(f"count_if({s} > 0.5) AS {s}" for s in specs.OUTPUT_STAGES)}
        FROM prediction_store GROUP BY prediction_date""",
    "best_stage": f"""
        SELECT client_id, best_stage,
          CASE best_stage {" ".join(f"WHEN '{s}' THEN {s}" for s in specs.OUTPUT_STAGES)} END AS best_score
        FROM (SELECT *, {_best()} AS best_stage FROM {ROUNDED_STORE})""",
    "audience_export": f"""
        SELECT client_id, prediction_date, best_stage, targeted_stage,
          CASE WHEN targeted_stage <> 'n/a' THEN 'cart' ELSE 'general' END AS campaign
        FROM (SELECT *, CASE WHEN best_stage IN {CART} THEN best_stage ELSE 'n/a' END AS targeted_stage
              FROM (SELECT *, {_best()} AS best_stage FROM {ROUNDED_STORE}))""",
    "complete_sessions": f"SELECT * FROM {COMPLETE_SESSIONS}",
    "complete_clients": f"""
        SELECT DISTINCT client_id FROM {USERS_WITH_SESSION_COUNT}
        WHERE client_id IN (SELECT client_id FROM {COMPLETE_SESSIONS})""",
    "eligible_requests": """
        SELECT request_id, tstamp, ga_cookie, client_id, opted_out, variant FROM requests
        WHERE NOT coalesce(opted_out, FALSE) AND (variant IS NULL OR variant = 1)""",
    "json_schema_sample": """
        SELECT json_meta, count(*) AS rows,
          coalesce(json_valid(json_meta) AND json_type(json_meta, '$.dimensions') = 'ARRAY'
                   AND json_type(json_meta, '$.metrics') = 'ARRAY', FALSE) AS parses,
          CASE WHEN coalesce(json_valid(json_meta) AND json_type(json_meta, '$.dimensions') = 'ARRAY'
                   AND json_type(json_meta, '$.metrics') = 'ARRAY', FALSE)
               THEN list_concat(json_extract_string(json_meta, '$.dimensions[*]'),
                                json_extract_string(json_meta, '$.metrics[*]')) END AS names
        FROM sessions GROUP BY json_meta""",
    "parse_envelope": """
        SELECT client_id, day_of_data_capture, session_id, date_hour_minute, ingest_seq,
          CASE WHEN json_valid(json_meta) AND json_type(json_meta, '$.dimensions') = 'ARRAY'
               THEN json_extract_string(json_meta, '$.dimensions[*]') END AS meta_dimensions,
          CASE WHEN json_valid(json_meta) AND json_type(json_meta, '$.metrics') = 'ARRAY'
               THEN json_extract_string(json_meta, '$.metrics[*]') END AS meta_metrics,
          CASE WHEN json_valid(json_data) AND json_type(json_data, '$.dimensions') = 'ARRAY'
               THEN json_extract_string(json_data, '$.dimensions[*]') END AS data_dimensions,
          CASE WHEN json_valid(json_data) AND json_type(json_data, '$.metrics[0].values') = 'ARRAY'
               THEN json_extract_string(json_data, '$.metrics[0].values[*]') END AS data_metric_values
        FROM hits""",
    "cast_metrics": f"""
        SELECT * FROM {_decoded("sessions", [f for f in specs.SESSION_FIELDS
                                             if f.column in ("session_duration", "transaction_revenue")])}""",
    "user_features": f"SELECT * FROM {USER_FEATURES}",
    "session_features": f"SELECT * FROM {SESSION_FEATURES}",
    "hit_features": f"SELECT * FROM {HIT_FEATURES}",
    "product_features": f"""
        SELECT client_id, day_of_data_capture, session_id, date_hour_minute, product_name, {PRODUCT_COLS}
        FROM {PRODUCT_FEATURES}""",
    "product_funnel": f"""
        SELECT product_name, count(DISTINCT session_id) AS sessions, sum(product_detail_views) AS detail_views,
          sum(product_adds_to_cart) AS adds_to_cart, sum(product_checkouts) AS checkouts,
          sum(item_revenue) AS item_revenue
        FROM {PRODUCT_FEATURES} GROUP BY product_name""",
    "min_max_clip": f"""
        SELECT client_id, day_of_data_capture, session_id, date_hour_minute,
          {_scaled("time_on_page", 0.0, 1451.0)} AS time_on_page_scaled FROM {HIT_FEATURES}""",
    "search_one_hot": f"""
        SELECT client_id, day_of_data_capture, session_id,
          CASE WHEN search_used = '{specs.WITH_SEARCH}' THEN 1.0 ELSE 0.0 END AS with_search,
          CASE WHEN search_used = '{specs.WITHOUT_SEARCH}' THEN 1.0 ELSE 0.0 END AS without_search
        FROM {SESSION_FEATURES}""",
    "table_scan": f"SELECT * FROM hits WHERE {IN_LOOKBACK}",
    "lookback_filter": f"""
        SELECT client_id, day_of_data_capture, session_id, date_hour_minute, json_meta, json_data
        FROM {_latest("hits", IN_LOOKBACK)}""",
    "keyed_upsert": f"""
        SELECT client_id, day_of_data_capture, session_id, json_meta, json_data, ingest_seq
        FROM {_latest("sessions")}""",
    "config_lookup": """
        SELECT component, parameter_name, parameter_value,
          CASE WHEN regexp_matches(trim(parameter_value), '^[+-]?[0-9]+$')
               THEN TRY_CAST(trim(parameter_value) AS INTEGER) END AS value_int
        FROM config""",
    "segment_filter": f"""
        SELECT client_id, day_of_data_capture, session_id, substr(client_id, 1, 3) AS segment
        FROM {_latest("sessions")} WHERE regexp_matches(client_id, '^GA[1-9]')""",
    "stage_filter": f"""
        SELECT DISTINCT client_id, day_of_data_capture, session_id, shopping_stage FROM session_stages
        WHERE shopping_stage IN {FIVE_STAGES}""",
    "users_with_session_count": f"SELECT * FROM {USERS_WITH_SESSION_COUNT}",
    "sessions_with_index": f"""
        SELECT client_id, day_of_data_capture, session_id, session_index, session_duration, unique_page_views,
          transactions, transaction_revenue FROM {SESSIONS_WITH_INDEX}""",
    "visitor_one_hot": f"""
        SELECT client_id, day_of_data_capture, session_id,
          CASE WHEN session_index = 1 THEN 1.0 ELSE 0.0 END AS is_new,
          CASE WHEN session_index > 1 THEN 1.0 ELSE 0.0 END AS is_returning
        FROM {SESSIONS_WITH_INDEX}""",
    "keep_complete_sessions": f"""
        SELECT client_id, session_id, session_index, search_used, {SESSION_COLS} FROM {SESSIONS_WITH_INDEX}
        WHERE (client_id, session_id) IN (SELECT client_id, session_id FROM {COMPLETE_SESSIONS})""",
    "users_with_brand": f"""
        SELECT u.*, coalesce(b.mobile_device_branding, '(not set)') AS mobile_device_branding
        FROM {USER_ROLLUP} u LEFT JOIN {BRAND_ROLLUP} b USING (client_id)""",
    "device_one_hot": f"""
        SELECT client_id, {", ".join(f"CASE WHEN device_category = '{d}' THEN 1.0 ELSE 0.0 END AS is_{d}"
                                     for d in specs.DEVICE_ORDER)} FROM {USER_ROLLUP}""",
    "active_clients": f"""
        SELECT DISTINCT client_id FROM {_latest("users", f"day_of_data_capture = {AS_OF}")}
        WHERE json_valid(json_data)""",
    "lookup_predictions": f"SELECT request_id, client_id, found, prediction_date, {SCORES} FROM {LOOKUP}",
    "prediction_responses": f"SELECT * FROM {RESPONSES}",
    "streaming_lookups": f"SELECT * FROM {RESPONSES}",
    "access_log": f"""
        SELECT request_id, client_id, tstamp,
          {", ".join(f"CASE WHEN found THEN {s} ELSE -1.0 END AS {s}" for s in specs.OUTPUT_STAGES)}
        FROM {LOOKUP} WHERE {VALID_ID}""",
    "targeting": f"""
        SELECT request_id, best_stage, CASE WHEN best_stage IN {CART} THEN best_stage ELSE 'n/a' END AS targeted_stage,
          CASE WHEN best_stage IN {CART} THEN 'cart' ELSE 'general' END AS campaign
        FROM (SELECT request_id, CASE WHEN status = 1 THEN {_best()} ELSE 'n/a' END AS best_stage
              FROM {RESPONSES} WHERE request_id IN (SELECT request_id FROM requests
                                                    WHERE NOT coalesce(opted_out, FALSE)))""",
    "valid_client_id": f"SELECT request_id, client_id, {VALID_ID} AS is_valid FROM requests",
    "client_id_from_cookie": """
        SELECT request_id, ga_cookie,
          CASE WHEN len(string_split(ga_cookie, '.')) >= 2
               THEN 'GA' || string_split(ga_cookie, '.')[-2] || '.' || string_split(ga_cookie, '.')[-1] END
            AS derived_client_id
        FROM requests""",
    "validate_weights": f"""
        SELECT model_version, count(*) AS tensors, sum(len("values")) AS parameters,
          count(*) = 12 AND count(DISTINCT position) = 12 AND min(position) = 0 AND max(position) = 11
            AND bool_and(coalesce(shape = e.expected AND len("values") = list_reduce(shape, lambda a, b: a * b), FALSE))
            AS valid
        FROM weights w LEFT JOIN (SELECT unnest(range(12)) AS position,
                                         unnest([{", ".join(str(list(s)) for _, s in specs.MODEL_LAYOUT)}]) AS expected) e
          USING (position)
        GROUP BY model_version""",
    "window_split": f"""
        SELECT day_of_data_capture,
          CASE WHEN day_of_data_capture BETWEEN {AS_OF} + 1 - {LOOKBACK_DAYS} AND {AS_OF} THEN 'prediction'
               WHEN day_of_data_capture BETWEEN {AS_OF} + 1 - {LOOKBACK_DAYS} - {TRAINING_DAYS}
                                        AND {AS_OF} - {LOOKBACK_DAYS} THEN 'training'
               ELSE 'none' END AS "window",
          count(DISTINCT session_id) AS sessions
        FROM sessions GROUP BY day_of_data_capture""",
    "funnel_stage_daily": f"""
        SELECT day_of_data_capture, shopping_stage, count(*) AS sessions FROM (
          SELECT day_of_data_capture, {CANONICAL} AS shopping_stage FROM (
            SELECT day_of_data_capture, client_id, session_id, list_distinct(list(shopping_stage)) AS st
            FROM session_stages WHERE {IN_LOOKBACK} AND shopping_stage IN {FIVE_STAGES}
            GROUP BY day_of_data_capture, client_id, session_id))
        GROUP BY day_of_data_capture, shopping_stage""",
    "segment_funnel": f"""
        SELECT substr(client_id, 1, 3) AS segment, shopping_stage, count(*) AS sessions,
          count(DISTINCT client_id) AS visitors FROM (
          SELECT client_id, {CANONICAL} AS shopping_stage FROM (
            SELECT day_of_data_capture, client_id, session_id, list_distinct(list(shopping_stage)) AS st
            FROM session_stages WHERE {IN_LOOKBACK} AND shopping_stage IN {FIVE_STAGES}
            GROUP BY day_of_data_capture, client_id, session_id))
        WHERE regexp_matches(client_id, '^GA[1-9]')
        GROUP BY segment, shopping_stage""",
    "stage_transitions": f"""
        SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT client_id) AS visitors FROM (
          SELECT client_id, lag(stage_label) OVER (PARTITION BY client_id ORDER BY session_index, session_id)
                   AS from_stage, stage_label AS to_stage
          FROM {STAGE_SETS} JOIN (SELECT client_id, session_id, session_index FROM {INDEX_ROWS})
            USING (client_id, session_id))
        WHERE from_stage IS NOT NULL GROUP BY from_stage, to_stage""",
    "late_corrections": " UNION ALL ".join(
        f"""SELECT '{t}' AS source_table, day_of_data_capture, count(*) AS keys_corrected FROM (
              SELECT {", ".join(specs.LANDING_KEYS[t])} FROM {t} GROUP BY {", ".join(specs.LANDING_KEYS[t])}
              HAVING count(DISTINCT (json_meta, json_data)) > 1) GROUP BY day_of_data_capture"""
        for t in ("users", "sessions", "hits", "product_info")
    ),
    "report_query": f"""
        SELECT day_of_data_capture, product_name, count(*) AS rows,
          sum(CAST({_value("ga:itemRevenue")} AS DOUBLE)) AS item_revenue,
          sum(CAST({_value("ga:itemQuantity")} AS DOUBLE)) AS item_quantity,
          sum(CAST({_value("ga:productAddsToCart")} AS DOUBLE)) AS adds_to_cart,
          sum(CAST({_value("ga:productDetailViews")} AS DOUBLE)) AS detail_views
        FROM {_paired(_latest("product_info", f"day_of_data_capture BETWEEN {AS_OF} - 29 AND {AS_OF}"))}
        WHERE json_valid(json_data) AND len(json_extract_string(json_data, '$.dimensions[*]')) = 4
          AND len(json_extract_string(json_data, '$.metrics[0].values[*]')) = 7
          AND list_bool_and(list_transform(json_extract_string(json_data, '$.metrics[0].values[*]'),
                                           lambda v: coalesce(regexp_matches(v, '{NUMBER}'), FALSE)))
          AND regexp_matches(json_extract_string(json_data, '$.dimensions[0]'), '^GA[123]')
        GROUP BY day_of_data_capture, product_name""",
}


PAGE_ROWS = """(
  SELECT page_id, CAST(i - 1 AS INTEGER) AS row_pos, report_type, day_of_data_capture, segment, pulled_at,
    dimension_names, metric_names,
    json_extract_string(rows[i], '$.dimensions[*]') AS dimension_values,
    json_extract_string(rows[i], '$.metrics[0].values[*]') AS metric_values,
    json(rows[i]) AS row_json
  FROM (
    SELECT *, unnest(generate_series(1, len(rows))) AS i FROM (
      SELECT page_id, pulled_at, report_type, day_of_data_capture, segment,
        json_extract_string(body, '$.reports[0].columnHeader.dimensions[*]') AS dimension_names,
        json_extract_string(body, '$.reports[0].columnHeader.metricHeader.metricHeaderEntries[*].name') AS metric_names,
        json_extract(body, '$.reports[0].data.rows[*]') AS rows
      FROM report_pages WHERE json_valid(body))))"""

CLIENT = "CASE WHEN starts_with(dimension_values[1], 'GA') THEN dimension_values[1] ELSE 'UNKNOWN' END"
SESSION = (
    f"dimension_values[2] || '.' || {CLIENT} || '.' || "
    "CAST((day_of_data_capture - DATE '1970-01-01') * 86400 AS VARCHAR)"
)
SESSION_REPORT_TYPES = "('sessions', 'sessions_shopping_stages', 'hits', 'product_info', 'session_index')"

LANDED = f"""(
  SELECT page_id, row_pos, report_type, pulled_at, {CLIENT} AS client_id, day_of_data_capture,
    CASE WHEN report_type IN {SESSION_REPORT_TYPES} THEN {SESSION} END AS session_id,
    CASE WHEN report_type = 'users_mobile_brand' THEN dimension_values[2]
         WHEN report_type IN ('sessions_shopping_stages', 'hits', 'product_info', 'session_index')
         THEN dimension_values[3] END AS detail,
    CASE WHEN report_type = 'product_info' THEN dimension_values[4] END AS product_name,
    json_object('dimensions', dimension_names, 'metrics', metric_names) AS json_meta,
    row_json AS json_data
  FROM {PAGE_ROWS})"""


def _named(values: str, names: str, name: str) -> str:
    return f"{values}[coalesce(list_position({names}, '{name}'), 0)]"


def _num(expr: str) -> str:
    return f"CASE WHEN coalesce(regexp_matches({expr}, '{NUMBER}'), FALSE) THEN CAST({expr} AS DOUBLE) END"


def _report(report_type: str, key: str, extra: str = "") -> str:
    return f"""(
  SELECT *, {CLIENT} AS client_id, {SESSION} AS session_id {extra} FROM {PAGE_ROWS}
  WHERE report_type = '{report_type}'
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY pulled_at DESC, page_id DESC, row_pos DESC) = 1)"""


def _metric(name: str) -> str:
    return _num(_named("metric_values", "metric_names", name))


LATEST_LANDED = f"""(
  SELECT * FROM {LANDED}
  QUALIFY row_number() OVER (
    PARTITION BY report_type, client_id, day_of_data_capture,
                 CASE WHEN report_type <> 'users' THEN session_id END,
                 CASE WHEN report_type = 'product_info' THEN product_name
                      WHEN report_type <> 'users' THEN detail END
    ORDER BY pulled_at DESC, row_pos DESC, page_id DESC) = 1)"""

LANDING_OUTPUT = f"""
  SELECT report_type, client_id, day_of_data_capture, session_id,
    CASE WHEN report_type = 'product_info' THEN product_name ELSE detail END AS detail,
    CASE WHEN report_type IN ('hits', 'product_info') THEN detail END AS date_hour_minute,
    json_meta, json_data
  FROM {LATEST_LANDED}"""

SQL.update({
    "report_pages": f"""
        SELECT page_id, row_pos, report_type, day_of_data_capture, segment, pulled_at, dimension_names,
          metric_names, dimension_values, metric_values FROM {PAGE_ROWS}""",
    "landing_records": f"""
        SELECT page_id, row_pos, report_type, client_id, day_of_data_capture, session_id, detail, product_name,
          json_meta, json_data FROM {LANDED}""",
    "normalize_client_id": f"""
        SELECT page_id, row_pos, dimension_values[1] AS raw_client_id, {CLIENT} AS client_id FROM {PAGE_ROWS}""",
    "session_key": f"""
        SELECT page_id, row_pos, {SESSION} AS session_id FROM {PAGE_ROWS}
        WHERE report_type IN {SESSION_REPORT_TYPES}""",
    "report_users": f"""
        SELECT client_id, day_of_data_capture,
          {_named("dimension_values", "dimension_names", "ga:deviceCategory")} AS device_category,
          {_named("dimension_values", "dimension_names", "ga:browser")} AS browser,
          {_named("dimension_values", "dimension_names", "ga:city")} AS city,
          {_named("dimension_values", "dimension_names", "ga:country")} AS country,
          {_metric("ga:revenuePerUser")} AS revenue_per_user,
          {_metric("ga:transactionsPerUser")} AS transactions_per_user,
          CAST(trunc({_metric("ga:sessions")}) AS BIGINT) AS sessions
        FROM {_report("users", "client_id, day_of_data_capture")}""",
    "report_mobile_brand": f"""
        SELECT client_id, day_of_data_capture, dimension_values[2] AS mobile_device_branding
        FROM {_report("users_mobile_brand", "client_id, day_of_data_capture")}""",
    "report_sessions": f"""
        SELECT client_id, day_of_data_capture, session_id, dimension_values[3] AS search_used,
          {_num("dimension_values[4]")} AS days_since_last_session,
          {", ".join(f"{_metric(f.report_name)} AS {f.column}" for f in specs.SESSION_FIELDS
                     if f.numeric and f.column != "days_since_last_session")}
        FROM {_report("sessions", "client_id, day_of_data_capture, session_id")}""",
    "report_hits": f"""
        SELECT client_id, day_of_data_capture, session_id, dimension_values[3] AS date_hour_minute,
          {_metric("ga:timeOnPage")} AS time_on_page, {_metric("ga:pageviews")} AS pageviews
        FROM {_report("hits", "client_id, day_of_data_capture, session_id, dimension_values[3]")}""",
    "report_products": f"""
        SELECT client_id, day_of_data_capture, session_id, dimension_values[4] AS product_name,
          dimension_values[3] AS date_hour_minute,
          {", ".join(f"{_metric(f.report_name)} AS {f.column}" for f in specs.PRODUCT_FIELDS)}
        FROM {_report("product_info", "client_id, day_of_data_capture, session_id, dimension_values[4]")}""",
    "report_session_index": f"""
        SELECT client_id, day_of_data_capture, session_id,
          CASE WHEN regexp_matches(dimension_values[3], '^[+-]?[0-9]+$')
               THEN TRY_CAST(dimension_values[3] AS INTEGER) END AS session_index
        FROM {_report("session_index", "client_id, day_of_data_capture, session_id")}""",
    "daily_ingest": f"""
        SELECT * FROM ({LANDING_OUTPUT}) WHERE day_of_data_capture = (
          SELECT min(day_of_data_capture) FROM report_pages
          WHERE day_of_data_capture > (SELECT max(day_of_data_capture) FROM users))""",
    "incremental_ingest": LANDING_OUTPUT,
})
SQL["report_stages"] = f"""
    SELECT client_id, day_of_data_capture, session_id, dimension_values[3] AS shopping_stage FROM (
      SELECT *, {CLIENT} AS client_id, {SESSION} AS session_id FROM {PAGE_ROWS}
      WHERE report_type = 'sessions_shopping_stages' AND dimension_values[3] IN {FIVE_STAGES}
      QUALIFY row_number() OVER (PARTITION BY client_id, day_of_data_capture, session_id, dimension_values[3]
                                 ORDER BY pulled_at DESC, page_id DESC, row_pos DESC) = 1)"""


def _bad_rows(table: str, fields) -> str:
    """Latest rows of the lookback with their decode status."""
    missing = " OR ".join(f"coalesce(list_position(names, '{f.report_name}'), 0) = 0" for f in fields)
    bad_number = " OR ".join(
        f"NOT coalesce(regexp_matches({_value(f.report_name)}, '{NUMBER}'), FALSE)" for f in fields if f.numeric
    )
    return f"""(
  SELECT pair_reason IS NOT NULL OR ({missing}) OR ({bad_number}) AS bad
  FROM {_paired(_latest(table, IN_LOOKBACK))})"""


SERVED = f"""(
  SELECT request_id, tstamp,
    coalesce(client_id, CASE WHEN len(string_split(ga_cookie, '.')) >= 3
      THEN 'GA' || string_split(ga_cookie, '.')[-2] || '.' || string_split(ga_cookie, '.')[-1] END) AS client_id
  FROM requests WHERE NOT coalesce(opted_out, FALSE))"""

SQL.update({
    "zip_fields": f"""
        SELECT client_id, day_of_data_capture, session_id,
          CASE WHEN pair_reason IS NULL THEN map_from_entries(
            list_transform(list_zip(names, vals), lambda x: {{'k': x[1], 'v': x[2]}})) END AS fields,
          pair_reason AS reason
        FROM {_paired(_latest("sessions"))}""",
    "decode_typed_tables": " UNION ALL ".join(
        f"SELECT '{t}' AS source_table, count_if(NOT bad) AS typed_rows, count_if(bad) AS bad_rows "
        f"FROM {_bad_rows(t, fields)}"
        for t, fields in (("users", specs.USER_FIELDS), ("sessions", specs.SESSION_FIELDS),
                          ("hits", specs.HIT_FIELDS), ("product_info", specs.PRODUCT_FIELDS))
    ),
    "serve_lookups": f"""
        SELECT r.request_id, r.client_id,
          CAST(CASE WHEN {VALID_ID.replace("client_id", "r.client_id")} AND p.client_id IS NOT NULL THEN 1 ELSE 0 END
               AS INTEGER) AS status,
          CASE WHEN NOT {VALID_ID.replace("client_id", "r.client_id")} THEN '{specs.INVALID_ID_MESSAGE}'
               WHEN p.client_id IS NULL THEN '{specs.NO_PREDICTION_MESSAGE}' END AS message,
          CASE WHEN {VALID_ID.replace("client_id", "r.client_id")} THEN p.prediction_date END AS prediction_date,
          {", ".join(f"CASE WHEN {VALID_ID.replace('client_id', 'r.client_id')} THEN round(p.{s}, 4) END AS {s}"
                     for s in specs.OUTPUT_STAGES)}
        FROM {SERVED} r LEFT JOIN prediction_store p ON r.client_id = p.client_id""",
})


COMPLETE_CLIENTS = f"""(
  SELECT DISTINCT client_id FROM {USERS_WITH_SESSION_COUNT}
  WHERE client_id IN (SELECT client_id FROM {COMPLETE_SESSIONS}))"""

USERS_CLEAN = f"""(
  SELECT u.client_id, u.device_category, u.browser, u.revenue_per_user, u.transactions_per_user, u.session_count,
    coalesce(b.mobile_device_branding, '(not set)') AS mobile_device_branding
  FROM (SELECT client_id, arg_max_null(device_category, day_of_data_capture) AS device_category,
          arg_max_null(browser, day_of_data_capture) AS browser,
          sum(revenue_per_user) AS revenue_per_user, sum(transactions_per_user) AS transactions_per_user,
          arg_max_null(session_count, day_of_data_capture) AS session_count
        FROM {USERS_WITH_SESSION_COUNT} WHERE client_id IN (SELECT client_id FROM {COMPLETE_CLIENTS})
        GROUP BY client_id) u
  LEFT JOIN {BRAND_ROLLUP} b USING (client_id))"""

SESSIONS_CLEAN = f"""(
  SELECT client_id, session_id, session_index, search_used, {SESSION_COLS} FROM {SESSIONS_WITH_INDEX}
  WHERE (client_id, session_id) IN (SELECT client_id, session_id FROM {COMPLETE_SESSIONS})
    AND client_id IN (SELECT client_id FROM {COMPLETE_CLIENTS}))"""

COHORT_INPUTS = f"""(
  SELECT u.client_id, u.mobile_device_branding, u.browser, t.transactions, t.transaction_revenue
  FROM {USERS_CLEAN} u JOIN (SELECT client_id, sum(transactions) AS transactions,
                                    sum(transaction_revenue) AS transaction_revenue
                             FROM {SESSIONS_CLEAN} GROUP BY client_id) t USING (client_id))"""


def _cohorts(by: str, prefix: str) -> str:
    return f"""(
  SELECT {by}, sum(transaction_revenue) / (sum(transactions) + {specs.COHORT_EPSILON}) AS {prefix}_revenue_per_transaction,
    sum(transactions) / count(*) AS {prefix}_transactions_per_user
  FROM {COHORT_INPUTS} GROUP BY {by})"""


USERS_WITH_COHORTS = f"""(
  SELECT * FROM {USERS_CLEAN} JOIN {_cohorts("mobile_device_branding", "device")} USING (mobile_device_branding)
  JOIN {_cohorts("browser", "browser")} USING (browser))"""

SQL.update({
    "device_cohorts": f"SELECT * FROM {_cohorts('mobile_device_branding', 'device')}",
    "browser_cohorts": f"SELECT * FROM {_cohorts('browser', 'browser')}",
    "users_with_cohorts": f"SELECT * FROM {USERS_WITH_COHORTS}",
    "user_vector": f"""
        SELECT client_id, [{", ".join(_scaled(c, lo, hi) for c, lo, hi in specs.USER_BOUNDS)},
          {", ".join(f"CASE WHEN device_category = '{d}' THEN 1.0 ELSE 0.0 END" for d in specs.DEVICE_ORDER)}]
          AS user_features
        FROM {USERS_WITH_COHORTS}""",
    "session_vector": f"""
        SELECT client_id, session_id, [{", ".join(_scaled(c, lo, hi) for c, lo, hi in specs.SESSION_BOUNDS)},
          CASE WHEN search_used = '{specs.WITH_SEARCH}' THEN 1.0 ELSE 0.0 END,
          CASE WHEN search_used = '{specs.WITHOUT_SEARCH}' THEN 1.0 ELSE 0.0 END,
          CASE WHEN session_index = 1 THEN 1.0 ELSE 0.0 END,
          CASE WHEN session_index > 1 THEN 1.0 ELSE 0.0 END] AS vec
        FROM {SESSIONS_CLEAN}""",
})


HITS_CLEAN = f"""(
  SELECT * FROM {HITS_WITH_PRODUCTS}
  WHERE (client_id, session_id) IN (SELECT client_id, session_id FROM {COMPLETE_SESSIONS})
    AND client_id IN (SELECT client_id FROM {COMPLETE_CLIENTS}))"""

SQL["hit_sequences"] = f"""
    SELECT client_id, session_id, list(vec ORDER BY date_hour_minute, vec) AS hits,
      CAST(count(date_hour_minute) AS INTEGER) AS hit_count
    FROM (SELECT client_id, session_id, date_hour_minute,
            [{", ".join(_scaled(c, lo, hi) for c, lo, hi in specs.HIT_BOUNDS)}] AS vec FROM {HITS_CLEAN})
    GROUP BY client_id, session_id"""


def feature_bounds_sql() -> str:
    start = f"{AS_OF} + 1 - {LOOKBACK_DAYS} - {TRAINING_DAYS}"
    end = f"{AS_OF} - {LOOKBACK_DAYS}"
    window = f"day_of_data_capture BETWEEN {start} AND {end}"
    parts = []
    for table, fields in (("hits", specs.HIT_FIELDS), ("product_info", specs.PRODUCT_FIELDS),
                          ("sessions", specs.SESSION_FIELDS)):
        src = _decoded(table, fields, window)
        for f in fields:
            if f.numeric:
                parts.append(
                    f"SELECT '{f.column}' AS feature, min({f.column}) AS min_value, max({f.column}) AS max_value, "
                    f"count(*) AS rows FROM {src} WHERE {f.column} IS NOT NULL AND NOT isnan({f.column})"
                )
    return " UNION ALL ".join(parts)


SQL["feature_bounds"] = feature_bounds_sql()


PRODUCT = "regexp_replace(trim(lower(product_name), ' '), ' +', ' ', 'g')"
BASKETS = f"""(
  SELECT client_id, session_id, {PRODUCT} AS product, bool_or(item_quantity > 0 AND NOT isnan(item_quantity)) AS bought
  FROM {PRODUCT_FEATURES} GROUP BY ALL)"""
HAVING_PRODUCT = f"(SELECT product, count(*) AS n FROM {BASKETS} GROUP BY product)"
LABELLED_SESSIONS = f"""(
  SELECT client_id, session_id, session_index, day_of_data_capture, stage_label FROM {STAGE_SETS} JOIN {INDEX_ROWS} USING (client_id, session_id))"""
SCORE_LABELS = {
    "all_visits": "ALL_VISITS",
    "product_view": "ALL_VISITS|PRODUCT_VIEW",
    "add_to_cart": "ADD_TO_CART|ALL_VISITS|PRODUCT_VIEW",
    "checkout_with_add_to_cart": "ADD_TO_CART|ALL_VISITS|CHECKOUT|PRODUCT_VIEW",
    "checkout_without_add_to_cart": "ALL_VISITS|CHECKOUT|PRODUCT_VIEW",
    "transaction": "TRANSACTION",
}
NEXT_STAGES = f"""(
  SELECT p.*, s.stage_label AS outcome FROM prediction_store p JOIN {LABELLED_SESSIONS} s
  ON p.client_id = s.client_id AND s.day_of_data_capture > p.prediction_date
  QUALIFY row_number() OVER (PARTITION BY p.client_id ORDER BY s.session_index, s.session_id) = 1)"""
SPENT = "sum(CASE WHEN isnan(transaction_revenue) THEN 0 ELSE transaction_revenue END)"
BOUGHT = "coalesce(bool_or(transactions > 0 AND NOT isnan(transactions)), FALSE)"


def _drift_values(side: str, prefix: str, where: str) -> str:
    """Every value of the bounded features on one side, with the feature's bounds."""
    parts = []
    for table, fields, bounds in (
        ("sessions", specs.SESSION_FIELDS, specs.SESSION_BOUNDS),
        ("hits", specs.HIT_FIELDS, specs.HIT_BOUNDS[:1]),
        ("product_info", specs.PRODUCT_FIELDS, specs.HIT_BOUNDS[1:]),
    ):
        rows = _decoded(table, fields, where).replace(f"FROM {table} ", f"FROM {prefix}{table} ")
        parts += [f"SELECT '{c}' AS feature, '{side}' AS side, {c} AS v, {lo} AS lo, {hi} AS hi FROM {rows} WHERE NOT isnan({c})" for c, lo, hi in bounds]
    return " UNION ALL ".join(parts)


TRAINING_WINDOW = f"day_of_data_capture BETWEEN {AS_OF} + 1 - {LOOKBACK_DAYS} - {TRAINING_DAYS} AND {AS_OF} - {LOOKBACK_DAYS}"

SQL.update({
    "products_together": f"""
        SELECT a.product AS product_a, b.product AS product_b, count(*) AS sessions, count(*) FILTER (a.bought AND b.bought) AS purchases,
          count(*) * (SELECT count(DISTINCT (client_id, session_id)) FROM {BASKETS})::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
        FROM {BASKETS} a JOIN {BASKETS} b ON a.client_id = b.client_id AND a.session_id = b.session_id AND a.product < b.product
        JOIN {HAVING_PRODUCT} x ON x.product = a.product JOIN {HAVING_PRODUCT} y ON y.product = b.product
        GROUP BY 1, 2""",
    "abandoned_carts": f"""
        WITH p AS (SELECT *, {PRODUCT} AS product FROM {PRODUCT_FEATURES} WHERE client_id <> 'UNKNOWN')
        SELECT client_id, product, sum(quantity_added_to_cart) AS quantity, max(date_hour_minute) AS last_added
        FROM p WHERE quantity_added_to_cart > 0 AND NOT isnan(quantity_added_to_cart) AND NOT EXISTS (
          FROM p q WHERE q.client_id = p.client_id AND q.product = p.product AND q.item_quantity > 0 AND NOT isnan(q.item_quantity)
            AND q.date_hour_minute >= p.date_hour_minute)
        GROUP BY client_id, product""",
    "prediction_outcomes": " UNION ALL ".join(
        f"""SELECT '{score}' AS stage, count(*) AS outcomes, count(*) FILTER ({score} > 0.5 AND NOT isnan({score})) AS predicted,
          count(*) FILTER (outcome = '{label}') AS occurred,
          count(*) FILTER (outcome = '{label}' AND {score} > 0.5 AND NOT isnan({score})) AS correct,
          avg(({score} - CASE WHEN outcome = '{label}' THEN 1 ELSE 0 END) ** 2) AS brier_score FROM {NEXT_STAGES}"""
        for score, label in SCORE_LABELS.items()
    ),
    "experiment_results": f"""
        WITH enrolled AS (
          SELECT client_id, variant, CAST(tstamp AS DATE) AS since FROM requests
          WHERE {VALID_ID} AND variant IS NOT NULL AND opted_out IS NOT TRUE AND CAST(tstamp AS DATE) <= {AS_OF}
          QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY tstamp, request_id) = 1),
        visitors AS (
          SELECT e.client_id, any_value(variant) AS variant, {BOUGHT} AS buyer, coalesce({SPENT}, 0) AS revenue
          FROM enrolled e LEFT JOIN {SESSION_FEATURES} s ON s.client_id = e.client_id AND s.day_of_data_capture >= since GROUP BY 1)
        SELECT variant, count(*) AS visitors, count(*) FILTER (buyer) AS buyers, sum(revenue) AS revenue,
          count(*) FILTER (buyer) / count(*) AS conversion_rate FROM visitors GROUP BY variant""",
    "visitor_retention": f"""
        WITH firsts AS (
          SELECT client_id, min(day_of_data_capture) AS since, CAST(date_trunc('week', min(day_of_data_capture)) AS DATE) AS cohort_week
          FROM {INDEX_ROWS} WHERE session_index = 1 GROUP BY client_id),
        weekly AS (
          SELECT cohort_week, client_id, {BOUGHT} AS buyer, {SPENT} AS revenue,
            CAST((CAST(date_trunc('week', day_of_data_capture) AS DATE) - cohort_week) // 7 AS INTEGER) AS weeks_later
          FROM {SESSION_FEATURES} JOIN firsts USING (client_id) WHERE day_of_data_capture >= since GROUP BY cohort_week, client_id, weeks_later)
        SELECT cohort_week, weeks_later, (SELECT count(*) FROM firsts f WHERE f.cohort_week = w.cohort_week) AS cohort_size,
          count(*) AS visitors, count(*) FILTER (buyer) AS buyers, sum(revenue) AS revenue FROM weekly w GROUP BY cohort_week, weeks_later""",
    "session_dropouts": f"""
        SELECT day_of_data_capture, CASE
            WHEN (client_id, day_of_data_capture, session_id) NOT IN (SELECT (client_id, day_of_data_capture, session_id) FROM {SESSION_FEATURES})
              THEN 'bad_row'
            WHEN (client_id, session_id) NOT IN (SELECT (client_id, session_id) FROM {INDEX_ROWS}) THEN 'no_index'
            WHEN (client_id, session_id) NOT IN (SELECT (client_id, session_id) FROM {HIT_FEATURES}) THEN 'no_hits'
            WHEN (client_id, session_id) NOT IN (SELECT (client_id, session_id) FROM {STAGE_SETS}) THEN 'no_stages'
            WHEN client_id NOT IN (SELECT client_id FROM {USERS_WITH_SESSION_COUNT}) THEN 'no_user'
            WHEN client_id IN (SELECT client_id FROM {USER_ROLLUP} WHERE browser IS NULL) THEN 'no_browser'
            ELSE 'kept' END AS reason, count(*) AS sessions
        FROM (SELECT DISTINCT client_id, day_of_data_capture, session_id FROM sessions WHERE {IN_LOOKBACK}) GROUP BY ALL""",
    "pull_completeness": f"""
        WITH p AS (
          SELECT *, json_valid(body) AS valid,
            CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.reports[0].data.rows'), 0) END AS n_rows,
            CASE WHEN json_valid(body) THEN coalesce(CAST(json_extract_string(body, '$.reports[0].data.rowCount') AS BIGINT), 0) END AS row_count
          FROM report_pages),
        counted AS (
          SELECT * FROM p WHERE valid QUALIFY row_number() OVER (
            PARTITION BY day_of_data_capture, report_type, segment, page_token ORDER BY pulled_at DESC, page_id DESC) = 1),
        pulls AS (
          SELECT DISTINCT day_of_data_capture, t AS report_type, s AS segment FROM report_pages,
            unnest({list(specs.REPORT_TYPES)}) a(t), unnest({list(specs.SEGMENTS)}) b(s)
          UNION SELECT day_of_data_capture, report_type, segment FROM report_pages)
        SELECT day_of_data_capture, report_type, segment,
          (SELECT count(*) FROM p WHERE (p.day_of_data_capture, p.report_type, p.segment) = (x.day_of_data_capture, x.report_type, x.segment)) AS pages,
          (SELECT count(*) FROM p WHERE NOT valid
            AND (p.day_of_data_capture, p.report_type, p.segment) = (x.day_of_data_capture, x.report_type, x.segment)) AS broken_pages,
          coalesce(sum(n_rows), 0) AS received_rows, coalesce(max(row_count), 0) AS expected_rows,
          CASE WHEN count(page_id) = 0 THEN 'missing' WHEN sum(n_rows) < max(row_count) THEN 'incomplete' ELSE 'complete' END AS status
        FROM pulls x LEFT JOIN counted USING (day_of_data_capture, report_type, segment) GROUP BY ALL""",
    "feature_drift": f"""
        WITH v AS ({_drift_values('current', '', IN_LOOKBACK)} UNION ALL {_drift_values('training', 'training_', TRAINING_WINDOW)}),
        binned AS (SELECT *, greatest(0, least(9, floor(10 * (v - lo) / (hi - lo)))) AS bin FROM v),
        totals AS (
          SELECT feature, count(*) FILTER (side = 'current') AS c, count(*) FILTER (side = 'training') AS t,
            count(*) FILTER (side = 'current' AND (v < lo OR v > hi)) AS clipped FROM v GROUP BY feature),
        shares AS (
          SELECT feature, c, t, clipped, (count(*) FILTER (side = 'current' AND binned.bin = i) + 0.5) / (c + 5) AS p,
            (count(*) FILTER (side = 'training' AND binned.bin = i) + 0.5) / (t + 5) AS q
          FROM binned JOIN totals USING (feature), range(10) r(i) GROUP BY feature, c, t, clipped, i)
        SELECT feature, c AS current_values, t AS training_values, CASE WHEN c > 0 THEN clipped / c END AS clipped_share,
          sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY feature, c, t, clipped""",
})


def all_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return dict(SQL)
