"""Reference SQL (DuckDB dialect) stating what the analyses return, for testing.

Each constant is one query over views named like the tables (``readings``,
``narrow_lines``, ``wide_lines``, ``write_requests``) with the analyses'
default parameters: now = 2024-01-01 00:00:00 UTC, measure still_water,
factory plant-hq-0001. Gap fills are stated independently of the Spark plan:
the grid comes from ``generate_series`` and neighbours from ``ASOF`` joins.
Times are returned as UTC timestamps without zone; ``ROUND2`` mirrors
rounding half away from zero on the decimal value.
"""

from __future__ import annotations

NOW = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
NOW_US = 1_704_067_200_000_000


def _ts(us: str) -> str:
    return f"make_timestamp({us})"


def _round(x: str, places: int) -> str:
    return f"round(CAST({x} AS DECIMAL(38, 9)), {places})::DOUBLE"


def _recent(hours: int = 2, measure: str | None = "still_water", factory: str | None = None,
            require_factory: bool = False) -> str:
    cond = [f"time > {NOW} - INTERVAL {hours} HOUR", "measure_value_double IS NOT NULL"]
    if measure:
        cond.append(f"measure_name = '{measure}'")
    if factory:
        cond.append(f"factory = '{factory}'")
    elif require_factory:
        cond.append("factory IS NOT NULL")
    return "SELECT * FROM readings WHERE " + " AND ".join(cond)


SCAN_READINGS = f"""
SELECT region, province, factory, measure_name, {_ts('epoch_us(time)')} AS time, version, measure_value_double,
       measure_value_varchar, measure_value_bigint, measure_value_boolean
FROM readings
"""

BINNED_PERCENTILES = f"""
WITH r AS ({_recent(factory='plant-hq-0001')})
SELECT province, region, factory,
       {_ts('epoch_us(time) - (epoch_us(time) % 15000000)')} AS binned_timestamp,
       {_round('avg(measure_value_double)', 2)} AS avg_still_water,
       {_round('quantile_disc(measure_value_double, 0.9)', 2)} AS p90_still_water,
       {_round('quantile_disc(measure_value_double, 0.95)', 2)} AS p95_still_water,
       {_round('quantile_disc(measure_value_double, 0.99)', 2)} AS p99_still_water
FROM r GROUP BY ALL ORDER BY binned_timestamp
"""

BINNED_PERCENTILES_ALL = f"""
WITH r AS ({_recent(hours=24, measure=None)})
SELECT measure_name, province, region, factory,
       {_ts('epoch_us(time) - (epoch_us(time) % 15000000)')} AS binned_timestamp,
       {_round('avg(measure_value_double)', 2)} AS avg_value,
       {_round('quantile_disc(measure_value_double, 0.9)', 2)} AS p90_value,
       {_round('quantile_disc(measure_value_double, 0.95)', 2)} AS p95_value,
       {_round('quantile_disc(measure_value_double, 0.99)', 2)} AS p99_value
FROM r GROUP BY ALL
"""

ABOVE_FLEET = f"""
WITH r AS ({_recent()}),
fleet AS (SELECT avg(measure_value_double) AS fleet_avg_still_water FROM r),
g AS (SELECT province, region, factory, avg(measure_value_double) AS avg_still_water FROM r GROUP BY ALL)
SELECT province, region, factory, avg_still_water, fleet_avg_still_water
FROM g, fleet WHERE avg_still_water > 1.1 * fleet_avg_still_water ORDER BY avg_still_water DESC
"""

ABOVE_FLEET_BY_MEASURE = f"""
WITH r AS ({_recent(hours=24, measure=None)}),
fleet AS (SELECT measure_name, avg(measure_value_double) AS fleet_avg_value FROM r GROUP BY ALL),
g AS (SELECT measure_name, province, region, factory, avg(measure_value_double) AS avg_value FROM r GROUP BY ALL)
SELECT g.measure_name, province, region, factory, avg_value, fleet_avg_value
FROM g JOIN fleet USING (measure_name) WHERE avg_value > 1.1 * fleet_avg_value
"""

FLEET_FACTORY_COUNT = f"""
WITH r AS ({_recent()})
SELECT count(DISTINCT factory) AS total_host_count, avg(measure_value_double) AS fleet_avg_still_water FROM r
"""

BINNED_AVG = f"""
WITH r AS ({_recent(factory='plant-hq-0001')})
SELECT {_ts('epoch_us(time) - (epoch_us(time) % 30000000)')} AS binned_timestamp,
       {_round('avg(measure_value_double)', 2)} AS avg_still_water, factory
FROM r GROUP BY ALL ORDER BY binned_timestamp
"""

FLEET_DOWNSAMPLE = f"""
SELECT measure_name, province, region, factory,
       {_ts('epoch_us(time) - (epoch_us(time) % 30000000)')} AS binned_timestamp,
       count(*) AS n, avg(measure_value_double) AS avg_value, min(measure_value_double) AS min_value,
       max(measure_value_double) AS max_value
FROM readings WHERE measure_value_double IS NOT NULL GROUP BY ALL
"""

MEASURE_PERCENTILES = """
SELECT measure_name, count(*) AS n, avg(measure_value_double) AS avg_value,
       quantile_disc(measure_value_double, 0.9) AS p90_value, quantile_disc(measure_value_double, 0.95) AS p95_value,
       quantile_disc(measure_value_double, 0.99) AS p99_value
FROM readings WHERE measure_value_double IS NOT NULL GROUP BY ALL
"""

SERIES_TIME_BOUNDS = f"""
SELECT factory, measure_name, {_ts('min(epoch_us(time))')} AS first_time, {_ts('max(epoch_us(time))')} AS last_time,
       count(*) AS rows
FROM readings GROUP BY ALL
"""

RETENTION_TIERS = f"""
SELECT CAST({_ts('epoch_us(time)')} AS DATE) AS date,
       CASE WHEN {NOW_US} - epoch_us(time) <= 86400000000 THEN 'hot'
            WHEN {NOW_US} - epoch_us(time) <= 604800000000 THEN 'cold' ELSE 'expired' END AS tier,
       count(*) AS rows
FROM readings GROUP BY ALL
"""

RETENTION_SWEEP = f"""
SELECT region, province, factory, measure_name, {_ts('epoch_us(time)')} AS time, version, measure_value_double,
       measure_value_varchar, measure_value_bigint, measure_value_boolean
FROM readings WHERE {NOW_US} - epoch_us(time) <= 604800000000
"""

UNNEST_SERIES = f"""
SELECT factory, measure_name, {_ts('epoch_us(time)')} AS time, measure_value_double AS value
FROM ({_recent(hours=24, measure=None, require_factory=True)})
"""

COMPACT_READINGS = f"""
SELECT region, province, factory, measure_name, {_ts('epoch_us(time)')} AS time, version, measure_value_double,
       measure_value_varchar, measure_value_bigint, measure_value_boolean
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY region, province, factory, measure_name, time
      ORDER BY version DESC, measure_value_double DESC NULLS LAST, measure_value_bigint DESC NULLS LAST,
               measure_value_varchar DESC NULLS LAST, measure_value_boolean DESC NULLS LAST) AS rn
  FROM readings)
WHERE rn = 1
"""

STAMP_ORDINAL_TIME = f"""
SELECT 'narrow' AS source, file_name, line_no, {_ts(f'{NOW_US} - line_no * 50000')} AS time FROM narrow_lines
UNION ALL
SELECT 'wide' AS source, file_name, line_no, {_ts(f'{NOW_US} - line_no * 50000')} AS time FROM wide_lines
"""


def _grid_fill(points: str, keys: list[str], step_us: int, value: str) -> str:
    """Fill of ``points(keys..., t, v)`` on each series' grid; ``value`` uses p_t, p_v, n_t, n_v, gt."""
    k = ", ".join(keys)
    on_p = " AND ".join(f"g.{c} = p.{c}" for c in keys)
    on_n = " AND ".join(f"g.{c} = n.{c}" for c in keys)
    gk = ", ".join(f"g.{c}" for c in keys)
    return f"""
pts AS ({points}),
bounds AS (SELECT {k}, min(t) AS o, max(t) AS l FROM pts GROUP BY ALL),
grid AS (SELECT {k}, o, o + unnest(generate_series(0, (l - o) // {step_us})) * {step_us} AS gt FROM bounds),
prev AS (SELECT g.*, p.t AS p_t, p.v AS p_v FROM grid g ASOF JOIN pts p ON {on_p} AND g.gt >= p.t),
filled AS (SELECT {gk}, g.o, g.gt, {value} AS value
           FROM prev g ASOF LEFT JOIN (SELECT {k}, t AS n_t, v AS n_v FROM pts) n ON {on_n} AND g.gt <= n.n_t)
"""


_LINEAR = ("CASE WHEN g.p_t = g.gt THEN g.p_v "
           "ELSE g.p_v + (n.n_v - g.p_v) * ((g.gt - g.p_t)::DOUBLE / (n.n_t - g.p_t)::DOUBLE) END")
_LOCF = "g.p_v"
_CONSTANT = "CASE WHEN g.p_t = g.gt THEN g.p_v ELSE 10.0 END"


def _bins_points() -> str:
    return (
        f"SELECT factory, t, {_round('avg(v)', 2)} AS v FROM ("
        f"SELECT factory, epoch_us(time) - (epoch_us(time) % 30000000) AS t, measure_value_double AS v "
        f"FROM ({_recent(factory='plant-hq-0001')})) GROUP BY ALL"
    )


def _fill_bins(value: str) -> str:
    return (
        "WITH " + _grid_fill(_bins_points(), ["factory"], 15_000_000, value)
        + f"SELECT factory, {_ts('gt')} AS time, {_round('value', 2)} AS interpolated_still_water FROM filled"
    )


FILL_LINEAR_BINS = _fill_bins(_LINEAR)
FILL_LOCF_BINS = _fill_bins(_LOCF)
FILL_CONSTANT_BINS = _fill_bins(_CONSTANT)


def _raw_points(keys: list[str], hours: int, measure: str | None, factory: str | None, rounded: bool) -> str:
    v = _round("measure_value_double", 2) if rounded else "measure_value_double"
    k = ", ".join(keys)
    return (
        f"SELECT {k}, epoch_us(time) AS t, avg(v) AS v FROM (SELECT {k}, time, {v} AS v FROM "
        f"({_recent(hours=hours, measure=measure, factory=factory, require_factory=True)})) GROUP BY ALL"
    )


def _grid10(factory: str | None) -> str:
    return "WITH " + _grid_fill(_raw_points(["factory"], 2, "still_water", factory, True), ["factory"], 10_000_000,
                                _LINEAR)


SERIES_COUNT = _grid10("plant-hq-0001") + "SELECT factory, count(*)::DOUBLE AS count_still_water FROM filled GROUP BY ALL"
SERIES_AVG = _grid10("plant-hq-0001") + "SELECT factory, avg(value) AS avg_still_water FROM filled GROUP BY ALL"
SERIES_COUNT_ALL = _grid10(None) + "SELECT factory, count(*)::DOUBLE AS count_value FROM filled GROUP BY ALL"
SERIES_AVG_ALL = _grid10(None) + "SELECT factory, count(*) AS points, avg(value) AS avg_value FROM filled GROUP BY ALL"
THRESHOLD_FRACTION_ALL = _grid10(None) + (
    "SELECT factory, count(*) AS points, count(*) FILTER (WHERE value > 70.0) AS above, "
    + _round("count(*) FILTER (WHERE value > 70.0) / count(*)", 4) + " AS fraction FROM filled GROUP BY ALL"
)
POINTS_BELOW_ALL = _grid10(None) + (
    f"SELECT factory, {_ts('gt')} AS time, value FROM filled WHERE value < 75.0 AND gt > o + 60000000"
)

INTERPOLATED_AVG = "WITH " + _grid_fill(
    _raw_points(["factory"], 2, "still_water", None, False), ["factory"], 1_000_000, _LINEAR
) + "SELECT factory, avg(value) AS avg_still_water FROM filled GROUP BY ALL ORDER BY avg_still_water DESC"

INTERPOLATED_AVG_ALL_MEASURES = "WITH " + _grid_fill(
    _raw_points(["factory", "measure_name"], 2, None, None, False), ["factory", "measure_name"], 1_000_000, _LINEAR
) + "SELECT factory, measure_name, avg(value) AS avg_value FROM filled GROUP BY ALL"


def _fill_all(value: str, with_value: bool = True) -> str:
    keys = ["factory", "measure_name"]
    body = "WITH " + _grid_fill(_raw_points(keys, 24, None, None, False), keys, 15_000_000, value)
    cols = f"factory, measure_name, {_ts('gt')} AS time" + (", value" if with_value else "")
    return body + f"SELECT {cols} FROM filled"


TIME_GRID_ALL_SERIES = _fill_all(_LOCF, with_value=False)
FILL_LINEAR_ALL = _fill_all(_LINEAR)
FILL_LOCF_ALL = _fill_all(_LOCF)
FILL_CONSTANT_ALL = _fill_all(_CONSTANT)

# --- Narrow CSV lines ---------------------------------------------------------------------------------------------
# Split on every comma (1-based arrays): names at 1, 3, 5, values at 2, 4, 6, measure 7, value 8, tag 9.
# A decimal number and an integer, as the value rules define them (surrounding spaces ignored).
_DECIMAL_TEXT = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_INTEGER_TEXT = r"'^[+-]?[0-9]+$'"


def _converts(v: str, t: str) -> str:
    return f"""coalesce(CASE {t}
        WHEN 'DOUBLE' THEN regexp_matches(trim({v}), {_DECIMAL_TEXT})
                           AND isfinite(TRY_CAST(trim({v}) AS DOUBLE))
        WHEN 'BIGINT' THEN regexp_matches(trim({v}), {_INTEGER_TEXT}) AND TRY_CAST(trim({v}) AS BIGINT) IS NOT NULL
        WHEN 'BOOLEAN' THEN lower(trim({v})) IN ('true', 'false')
        WHEN 'VARCHAR' THEN length({v}) > 0
        ELSE false END, false)"""


_NARROW_FIELDS = """
SELECT file_name, line_no, len(f) AS n, f[1] AS k1, f[3] AS k2, f[5] AS k3, f[7] AS m, f[8] AS v, f[9] AS t
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM narrow_lines)
"""

NARROW_CSV_REJECTIONS = f"""
WITH g AS ({_NARROW_FIELDS}),
judged AS (
  SELECT file_name, line_no, CASE
    WHEN n < 9 OR k1 = '' OR k2 = '' OR k3 = '' OR m = '' THEN 'malformed_line'
    WHEN k1 = k2 OR k1 = k3 OR k2 = k3 THEN 'duplicate_dimension'
    WHEN t NOT IN ('DOUBLE', 'VARCHAR', 'BIGINT', 'BOOLEAN') THEN 'unknown_type'
    WHEN NOT ({_converts('v', 't')}) THEN 'bad_value'
  END AS reason
  FROM g
)
SELECT file_name, line_no, reason FROM judged WHERE reason IS NOT NULL
"""

CAST_MEASURES = f"""
WITH g AS ({_NARROW_FIELDS} ), c AS (
  SELECT file_name, line_no, t, v, {_converts('v', 't')} AS ok FROM g WHERE n >= 9
)
SELECT file_name, line_no, t AS measure_type,
       CASE WHEN t = 'DOUBLE' AND ok THEN CAST(trim(v) AS DOUBLE) END AS measure_value_double,
       CASE WHEN t = 'VARCHAR' AND ok THEN v END AS measure_value_varchar,
       CASE WHEN t = 'BIGINT' AND ok THEN CAST(trim(v) AS BIGINT) END AS measure_value_bigint,
       CASE WHEN t = 'BOOLEAN' AND ok THEN lower(trim(v)) = 'true' END AS measure_value_boolean,
       ok
FROM c
"""

_NARROW_PAIRS = """
SELECT file_name, line_no, f[1] AS k1, f[2] AS v1, f[3] AS k2, f[4] AS v2, f[5] AS k3, f[6] AS v3
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM narrow_lines)
"""


def _dimension(name: str) -> str:
    return f"CASE '{name}' WHEN p.k1 THEN p.v1 WHEN p.k2 THEN p.v2 WHEN p.k3 THEN p.v3 END AS {name}"


NARROW_CSV_INGEST = f"""
WITH refused AS ({NARROW_CSV_REJECTIONS}), typed AS ({CAST_MEASURES}), p AS ({_NARROW_PAIRS}),
m AS (SELECT file_name, line_no, string_split(line, ',')[7] AS measure_name FROM narrow_lines)
SELECT p.file_name, p.line_no, {_dimension('region')}, {_dimension('province')}, {_dimension('factory')},
       m.measure_name, {_ts(f'{NOW_US} - 50000 * p.line_no')} AS time,
       typed.measure_value_double, typed.measure_value_varchar, typed.measure_value_bigint, typed.measure_value_boolean
FROM p
JOIN m USING (file_name, line_no)
JOIN typed USING (file_name, line_no)
WHERE NOT EXISTS (SELECT 1 FROM refused r WHERE r.file_name = p.file_name AND r.line_no = p.line_no)
"""

# --- Write requests -----------------------------------------------------------------------------------------------

COMMON_ATTRIBUTES_EXPAND = """
SELECT seq, request_id,
       list_sort(list_concat(
           list_filter(coalesce(common.dimensions, []),
                       lambda d: NOT coalesce(list_contains(list_transform(coalesce(dimensions, []), lambda x: x.name),
                                                            d.name), false)),
           coalesce(dimensions, []))) AS dimensions,
       measure_name, measure_value,
       coalesce(measure_value_type, common.measure_value_type) AS measure_value_type,
       coalesce(time, common.time) AS time,
       coalesce(version, common.version, 1) AS version
FROM write_requests
"""

WRITE_REQUEST_VALIDATION = f"""
WITH c AS ({COMMON_ATTRIBUTES_EXPAND})
SELECT seq, request_id, CASE
    WHEN measure_name IS NULL OR measure_name = '' OR len(dimensions) = 0 OR measure_value_type IS NULL
         OR time IS NULL OR NOT regexp_matches(time, '^[0-9]+$') OR TRY_CAST(time AS BIGINT) IS NULL
      THEN 'malformed_record'
    WHEN len(list_distinct(list_transform(dimensions, lambda d: d.name))) < len(dimensions) THEN 'duplicate_dimension'
    WHEN measure_value_type NOT IN ('DOUBLE', 'VARCHAR', 'BIGINT', 'BOOLEAN') THEN 'unknown_type'
    WHEN NOT ({_converts('measure_value', 'measure_value_type')}) THEN 'bad_value'
  END AS reason
FROM c
"""


def _named(name: str) -> str:
    return f"list_filter(dimensions, lambda d: d.name = '{name}')[1].value AS {name}"


WIDEN_DIMENSIONS = f"""
WITH c AS ({COMMON_ATTRIBUTES_EXPAND}), v AS ({WRITE_REQUEST_VALIDATION})
SELECT c.seq, {_named('region')}, {_named('province')}, {_named('factory')}
FROM c JOIN v USING (seq) WHERE v.reason IS NULL
"""

# --- Appends and versioned upserts --------------------------------------------------------------------------------

_STORED = ("region, province, factory, measure_name, time, version, measure_value_double, measure_value_varchar, "
           "measure_value_bigint, measure_value_boolean")

# Valid records as stored rows (epoch milliseconds to a timestamp, the value in its type's slot), with seq.
VALID_RECORD_ROWS = f"""
WITH c AS ({COMMON_ATTRIBUTES_EXPAND}), v AS ({WRITE_REQUEST_VALIDATION}), w AS ({WIDEN_DIMENSIONS})
SELECT c.seq, c.request_id, w.region, w.province, w.factory, c.measure_name,
       {_ts('CAST(c.time AS BIGINT) * 1000')} AS time, c.version,
       CASE WHEN c.measure_value_type = 'DOUBLE' THEN CAST(trim(c.measure_value) AS DOUBLE) END AS measure_value_double,
       CASE WHEN c.measure_value_type = 'VARCHAR' THEN c.measure_value END AS measure_value_varchar,
       CASE WHEN c.measure_value_type = 'BIGINT' THEN CAST(trim(c.measure_value) AS BIGINT) END AS measure_value_bigint,
       CASE WHEN c.measure_value_type = 'BOOLEAN' THEN lower(trim(c.measure_value)) = 'true' END
         AS measure_value_boolean
FROM c JOIN v USING (seq) JOIN w USING (seq)
WHERE v.reason IS NULL
"""

APPEND_REQUESTS = f"""
SELECT {_STORED.replace('time,', f"{_ts('epoch_us(time)')} AS time,")} FROM readings
UNION ALL
SELECT {_STORED} FROM ({VALID_RECORD_ROWS})
"""

# Every candidate row of an identity with its arrival: compacted stored rows first (-1), then records by seq.
_ARRIVALS = f"""
SELECT {_STORED}, -1 AS arrival, NULL::BIGINT AS seq, NULL::BIGINT AS request_id FROM ({COMPACT_READINGS})
UNION ALL
SELECT {_STORED}, seq AS arrival, seq, request_id FROM ({VALID_RECORD_ROWS})
"""

# The current row of an identity is the first arrival that reached its highest version.
VERSIONED_UPSERT = f"""
SELECT {_STORED} FROM (
  SELECT *, row_number() OVER (PARTITION BY region, province, factory, measure_name, time
                               ORDER BY version DESC, arrival) AS pick
  FROM ({_ARRIVALS}))
WHERE pick = 1
"""

UPSERT_REJECTIONS = f"""
WITH a AS ({_ARRIVALS}),
b AS (
  SELECT *, max(version) OVER (PARTITION BY region, province, factory, measure_name, time ORDER BY arrival
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM a),
judged AS (
  SELECT b.seq, b.request_id, b.before_max, CASE
      WHEN b.before_max IS NULL OR b.version > b.before_max THEN NULL
      WHEN b.version < b.before_max THEN 'stale_version'
      WHEN (SELECT arg_min({{'d': p.measure_value_double, 'v': p.measure_value_varchar, 'b': p.measure_value_bigint,
                             'o': p.measure_value_boolean}}, p.arrival)
            FROM a p
            WHERE p.region IS NOT DISTINCT FROM b.region AND p.province IS NOT DISTINCT FROM b.province
              AND p.factory IS NOT DISTINCT FROM b.factory AND p.measure_name IS NOT DISTINCT FROM b.measure_name
              AND p.time = b.time AND p.arrival < b.arrival AND p.version = b.before_max)
           IS DISTINCT FROM {{'d': b.measure_value_double, 'v': b.measure_value_varchar, 'b': b.measure_value_bigint,
                             'o': b.measure_value_boolean}}
        THEN 'version_conflict'
    END AS reason
  FROM b WHERE b.arrival >= 0)
SELECT seq, request_id, reason, before_max AS existing_version FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT seq, request_id, reason, NULL::BIGINT AS existing_version FROM ({WRITE_REQUEST_VALIDATION}) WHERE reason IS NOT NULL
"""

# --- Wide CSV lines -----------------------------------------------------------------------------------------------
# A CSV field after a comma: a double-quoted run (a doubled quote inside is a quote) or text without commas.
_CSV_FIELD = r"""',("(?:[^"]|"")*"|[^,"]*)'"""

_WIDE_FIELDS = f"""
SELECT file_name, line_no,
       list_transform(regexp_extract_all(',' || line, {_CSV_FIELD}, 1),
                      lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
FROM wide_lines WHERE line_no <> 0 AND trim(line) <> ''
"""

_WIDE_JUDGED = f"""
SELECT file_name, line_no, f, CASE
    WHEN len(f) < 11 THEN 'malformed_line'
    WHEN f[8] = '' AND f[9] = '' AND f[10] = '' AND f[11] = '' THEN 'no_measures'
    WHEN f[11] <> '' AND NOT coalesce(regexp_matches(trim(f[11]), {_DECIMAL_TEXT})
                                      AND isfinite(TRY_CAST(trim(f[11]) AS DOUBLE)), false) THEN 'bad_value'
  END AS reason
FROM ({_WIDE_FIELDS})
"""

WIDE_CSV_REJECTIONS = f"SELECT file_name, line_no, reason FROM ({_WIDE_JUDGED}) WHERE reason IS NOT NULL"

WIDE_CSV_INGEST = f"""
SELECT file_name, line_no, f[1] AS store, f[2] AS country, f[3] AS channel, f[4] AS shopper, f[5] AS session,
       f[6] AS action, 'metrics' AS measure_name, {_ts(f'{NOW_US} - 50000 * line_no')} AS time,
       nullif(f[8], '') AS search_term, nullif(f[9], '') AS product, nullif(f[10], '') AS promo,
       CAST(nullif(trim(f[11]), '') AS DOUBLE) AS amount
FROM ({_WIDE_JUDGED}) WHERE reason IS NULL
"""

INGEST_FILE_COUNTS = f"""
WITH narrow AS (SELECT file_name, count(*) AS lines FROM narrow_lines GROUP BY ALL),
narrow_refused AS (SELECT file_name, count(*) AS rejected FROM ({NARROW_CSV_REJECTIONS}) GROUP BY ALL),
wide AS (SELECT file_name, count(*) AS lines FROM wide_lines GROUP BY ALL),
wide_judged AS (SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS accepted,
                       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
                FROM ({_WIDE_JUDGED}) GROUP BY ALL)
SELECT 'narrow' AS source, n.file_name, n.lines, n.lines - coalesce(r.rejected, 0) AS accepted,
       coalesce(r.rejected, 0) AS rejected
FROM narrow n LEFT JOIN narrow_refused r USING (file_name)
UNION ALL
SELECT 'wide' AS source, w.file_name, w.lines, coalesce(j.accepted, 0) AS accepted, coalesce(j.rejected, 0) AS rejected
FROM wide w LEFT JOIN wide_judged j USING (file_name)
"""

REJECTION_COUNTS = f"""
SELECT 'narrow' AS source, reason, count(*) AS rejected FROM ({NARROW_CSV_REJECTIONS}) GROUP BY ALL
UNION ALL
SELECT 'wide' AS source, reason, count(*) AS rejected FROM ({WIDE_CSV_REJECTIONS}) GROUP BY ALL
UNION ALL
SELECT 'write' AS source, reason, count(*) AS rejected FROM ({UPSERT_REJECTIONS}) GROUP BY ALL
"""

# The binned percentiles of still water over the rows the narrow ingest stores.
INGEST_THEN_BINNED_PERCENTILES = BINNED_PERCENTILES.replace("FROM readings", f"FROM ({NARROW_CSV_INGEST})")

# --- Exports ------------------------------------------------------------------------------------------------------


def _between_days(start_days: int, end_days: int) -> str:
    """Readings with now - start_days <= time <= now - end_days, bounds included."""
    cols = _STORED.replace("time,", f"{_ts('epoch_us(time)')} AS time,")
    return (f"SELECT {cols} FROM readings WHERE time >= {NOW} - INTERVAL {start_days} DAY "
            f"AND time <= {NOW} - INTERVAL {end_days} DAY")


EXPORT_RECENT = _between_days(2, 0)

UNION_EXPORT_PARTS = f"{_between_days(2, 0)}\nUNION ALL\n{_between_days(4, 2)}"

EXPORT_RECENT_PARQUET = f"""
SELECT *, CAST(time AS DATE) AS date FROM ({EXPORT_RECENT})
"""

EXPORT_METADATA = """
SELECT CAST(position AS INTEGER) AS position, name, type FROM (VALUES
  (0, 'region', 'string'), (1, 'province', 'string'), (2, 'factory', 'string'), (3, 'measure_name', 'string'),
  (4, 'time', 'timestamp'), (5, 'version', 'bigint'), (6, 'measure_value_double', 'double'),
  (7, 'measure_value_varchar', 'string'), (8, 'measure_value_bigint', 'bigint'), (9, 'measure_value_boolean', 'boolean')
) AS t(position, name, type)
"""

WIDE_INGEST_THEN_EXPORT = f"""
SELECT store, country, channel, shopper, session, action, measure_name, time, search_term, product, promo, amount
FROM ({WIDE_CSV_INGEST})
WHERE time >= {_ts(f'{NOW_US} - 2 * 86400000000')} AND time <= {_ts(str(NOW_US))}
"""

# --- Threshold series of one factory --------------------------------------------------------------------------


def _points_list(cond: str) -> str:
    return f"coalesce(list({{'time': {_ts('gt')}, 'value': value}} ORDER BY gt) FILTER (WHERE {cond}), [])"


ABOVE_THRESHOLD = _grid10("plant-hq-0001") + (
    f"SELECT factory, {_points_list('value > 70.0')} AS still_water_above_threshold, "
    "count(*) FILTER (WHERE value > 70.0) AS count_still_water_above_threshold, "
    + _round("count(*) FILTER (WHERE value > 70.0) / count(*)", 4)
    + " AS fraction_still_water_above_threshold FROM filled GROUP BY ALL"
)

BELOW_THRESHOLD = _grid10("plant-hq-0001") + (
    f"SELECT factory, {_points_list('value < 75.0 AND gt > o + 60000000')} AS below_threshold "
    "FROM filled GROUP BY ALL"
)

COLLECT_SERIES = f"""
SELECT factory, measure_name,
       list({{'time': {_ts('epoch_us(time)')}, 'value': measure_value_double}} ORDER BY time, measure_value_double)
         AS series
FROM ({_recent(hours=24, measure=None, require_factory=True)})
GROUP BY ALL
"""

SERIES_OUTAGES = f"""
SELECT factory, measure_name, {_ts('was')} AS gap_start, {_ts('t')} AS gap_end, (t - was) / 1e6 AS gap_seconds
FROM (
  SELECT *, lag(t) OVER (PARTITION BY factory, measure_name ORDER BY t) AS was
  FROM (
    SELECT DISTINCT factory, measure_name, epoch_us(time) AS t FROM readings
    WHERE factory IS NOT NULL AND (measure_value_double IS NOT NULL OR measure_value_varchar IS NOT NULL
      OR measure_value_bigint IS NOT NULL OR measure_value_boolean IS NOT NULL)))
WHERE t - was > 7200000000
"""

READINGS_TO_MULTI_MEASURE = f"""
SELECT region, province, factory, 'metrics' AS measure_name, time, max(version) AS version,
       max(measure_value_double) FILTER (measure_name = 'still_water') AS still_water,
       max(measure_value_double) FILTER (measure_name = 'sparkling_water') AS sparkling_water,
       max(measure_value_double) FILTER (measure_name = 'temperature') AS temperature,
       max(measure_value_bigint) FILTER (measure_name = 'bottles_capped') AS bottles_capped,
       max(measure_value_varchar) FILTER (measure_name = 'line_state') AS line_state,
       bool_or(measure_value_boolean) FILTER (measure_name = 'line_running') AS line_running
FROM ({COMPACT_READINGS})
WHERE CASE measure_name WHEN 'bottles_capped' THEN measure_value_bigint IS NOT NULL
  WHEN 'line_state' THEN measure_value_varchar IS NOT NULL WHEN 'line_running' THEN measure_value_boolean IS NOT NULL
  ELSE measure_value_double IS NOT NULL END
GROUP BY region, province, factory, time
"""

SHOP_FUNNEL_BY_STORE = """
SELECT store, count(DISTINCT session) AS sessions,
       count(DISTINCT session) FILTER (action = 'search') AS searched,
       count(DISTINCT session) FILTER (action = 'view') AS viewed,
       count(DISTINCT session) FILTER (action = 'add') AS added,
       count(DISTINCT session) FILTER (action = 'buy') AS bought,
       coalesce(sum(amount) FILTER (action = 'buy'), 0) AS revenue
FROM (SELECT DISTINCT * FROM metrics) WHERE session IS NOT NULL GROUP BY store
"""

EXPORT_BY_CHANNEL = f"""
SELECT * REPLACE ({_ts('epoch_us(time)')} AS time) FROM metrics WHERE time BETWEEN {NOW} - INTERVAL 2 DAY AND {NOW}
"""
