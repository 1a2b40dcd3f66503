"""Builders for small input tables and files. All values are synthetic."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wheeltrack.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
}


def sample(vehicle: str | None, time_s: float | None, **overrides) -> dict:
    """Build a vehicle sample from valid defaults and the given overrides."""
    defaults = {
        "x": 6.1,
        "y": 49.6,
        "angle": 0.0,
        "speed": 0.0,
        "pos": 5.1,
        "lane": "e1_0",
    }
    return {"id": vehicle, **defaults, "time_s": time_s, "batch_no": 0, **overrides}


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: str = TABLE_SCHEMAS["vehicle_samples"],
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def vehicle_tag(
    vehicle: str, x: float = 6.1, y: float = 49.6, speed: float = 0.0, **text
) -> str:
    attrs = {"type": "car", "lane": "e1_0", **text}
    return (
        f'<vehicle id="{vehicle}" x="{x:.6f}" y="{y:.6f}" angle="0.00" type="{attrs["type"]}" '
        f'speed="{speed:.2f}" pos="5.10" lane="{attrs["lane"]}" slope="0.00"/>'
    )


def person_tag(person: str, x: float = 6.2) -> str:
    return (
        f'<person id="{person}" x="{x:.6f}" y="49.700000" angle="90.00" speed="1.20" pos="0.00" '
        'edge="e9" slope="0.00"/>'
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files under a directory, in path order."""
    parts = sorted(Path(output_dir).rglob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]
