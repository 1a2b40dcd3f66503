"""DuckDB SQL fragments shared by the queries' SQL statements."""

VALID_TIME = "abs(time_s) < 1e12"
VALID_POSITION = "abs(x) <= 180 AND abs(y) <= 90"
HOUR = "floor(time_s / 3600)::BIGINT"
MOTION_ORDER = "time_s, x NULLS FIRST, y NULLS FIRST, speed NULLS FIRST"
DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def haversine_sql(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"""CASE WHEN isfinite({x1}) AND isfinite({y1}) AND isfinite({x2}) AND isfinite({y2})
        THEN 2 * 6371000 * asin(least(1, sqrt(abs(pow(sin(radians({y2} - {y1}) / 2), 2)
            + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2)))))
        END"""


def tracked_sql(table: str = "vehicle_samples", condition: str = "true") -> str:
    return f"""(SELECT *, trunc(time_s)::BIGINT AS tick FROM {table}
        WHERE id IS NOT NULL AND {VALID_TIME} AND {condition})"""


def steps(relation: str, order_by: str = MOTION_ORDER) -> str:
    """Build a subquery adding lagged values, distance, speed `error`, `is_gap` and `is_jump`."""
    return f"""(SELECT *, {haversine_sql("x", "y", "prev_x", "prev_y")} AS distance_m,
            CASE WHEN NOT isnan(speed) THEN abs(distance_m - speed) END AS error,
            coalesce(tick != prev_tick + 1, false) AS is_gap,
            coalesce(error > 10, false) AS is_jump
        FROM (SELECT *, row_number() OVER w AS step_no, lag(tick) OVER w AS prev_tick,
                lag(x) OVER w AS prev_x, lag(y) OVER w AS prev_y
            FROM {relation} WINDOW w AS (PARTITION BY id ORDER BY {order_by})))"""


def positions(relation: str, min_samples: int = 300, road: str = "lane") -> str:
    return f"""(SELECT id, x, y, {road}, count(*) AS n_samples,
            min(tick) AS first_tick, max(tick) AS last_tick
        FROM {relation} GROUP BY id, x, y, {road} HAVING count(*) >= {min_samples})"""


def gaps_sql(relation: str) -> str:
    return f"""(SELECT id, lag(tick) OVER (PARTITION BY id ORDER BY tick) AS prev_tick, tick
        FROM {relation} QUALIFY tick - prev_tick != 1)"""


def points(table: str = "vehicle_samples") -> str:
    return f"""(SELECT id, tick, x, y FROM {tracked_sql(table, VALID_POSITION)}
        QUALIFY row_number() OVER (PARTITION BY id, tick ORDER BY time_s, x, y) = 1)"""


def sessionize_sql(relation: str, partition_by: str, max_gap: int) -> str:
    """Build a subquery adding a `run_no` that increments at tick gaps larger than `max_gap`."""
    return f"""(SELECT *, sum(starts_run) OVER (PARTITION BY {partition_by} ORDER BY tick) AS run_no
        FROM (SELECT *, coalesce(tick - lag(tick) OVER (PARTITION BY {partition_by} ORDER BY tick)
            > {max_gap}, true)::INT AS starts_run FROM {relation}))"""


TRACKED = tracked_sql()
LOCATED = tracked_sql(condition=VALID_POSITION)
ON_LANES = tracked_sql(condition="lane != ''")
STEPS = steps(TRACKED)

MOVES = f"""(SELECT id, tick, lag(lane) OVER w AS from_lane, lane AS to_lane FROM {ON_LANES}
    WINDOW w AS (PARTITION BY id ORDER BY time_s, lane)
    QUALIFY tick = lag(tick) OVER w + 1 AND from_lane != to_lane)"""
