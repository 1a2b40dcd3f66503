"""Explicit schemas. The library never infers a schema from data.

A *sample* is the state of one vehicle or person at one time. `x` is longitude and `y` latitude,
in degrees; `speed` is metres per second; `pos` is metres along the lane; `time_s` is seconds.
"""

MEASURES = ("x", "y", "angle", "speed", "pos")

# Vehicles drive on lanes; persons walk along edges, the roads that lanes belong to.
ROAD_COLUMN_BY_KIND = {"vehicle": "lane", "person": "edge"}


def sample_columns(kind: str = "vehicle") -> list[str]:
    """Return the eight sample column names in CSV field order."""
    if kind not in ROAD_COLUMN_BY_KIND:
        raise ValueError(
            f"kind must be one of {sorted(ROAD_COLUMN_BY_KIND)}, not {kind!r}"
        )
    return ["id", *MEASURES, ROAD_COLUMN_BY_KIND[kind], "time_s"]


def is_numeric_field(name: str) -> bool:
    return name in MEASURES or name == "time_s"


def sample_schema(kind: str = "vehicle", raw: bool = False) -> str:
    """Return the sample schema as DDL. With `raw`, numeric fields remain unparsed strings."""
    return ", ".join(
        f"{name} {'double' if is_numeric_field(name) and not raw else 'string'}"
        for name in sample_columns(kind)
    )


TABLE_SCHEMAS = {
    "trace_lines": "trace_id bigint, line_no bigint, line string",
    "vehicle_csv_lines": "file_id bigint, line_no bigint, line string",
    "vehicle_samples": f"{sample_schema('vehicle')}, batch_no int",
    "person_samples": f"{sample_schema('person')}, batch_no int",
    "vehicle_resends": f"resend_id bigint, {sample_schema('vehicle')}",
    "road_lanes": (
        "lane string, edge string, from_node bigint, to_node bigint, road_class string, "
        "district string, length_m double, speed_limit double, "
        "x0 double, y0 double, x1 double, y1 double"
    ),
}
