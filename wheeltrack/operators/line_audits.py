"""The four audits that run on raw CSV lines.

Lines are split on every comma, with no quote handling. Each audit validates only the fields it
uses, so a line with an invalid speed is still included in the lanes, stuck and gaps audits.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, split, when

from wheeltrack.functions.columns import once
from wheeltrack.functions.numbers import parse_int, parse_number
from wheeltrack.operators.occupancy import lane_counts, stuck_vehicles
from wheeltrack.operators.trajectory import position_jumps, time_gaps
from wheeltrack.schemas import sample_columns

# Ticks in the text reports must fit in a 32-bit integer.
MAX_REPORT_TIME_S = 2e9


def _read_text_field(name: str) -> Column:
    return get("fields", sample_columns().index(name))


def _read_number_field(name: str) -> Column:
    return parse_number(_read_text_field(name))


def _read_integer_field(name: str) -> Column:
    return parse_int(_read_text_field(name))


def _read_counted_lane(name: str) -> Column:
    """Read the lane field, treating an empty lane as missing unless a non-empty field follows."""
    has_later_value = col("line").rlike(r"\A(?:[^,]*+,){6},*+[^,]")
    return when(
        (_read_text_field(name) != "") | has_later_value, _read_text_field(name)
    )


# Readers by field type. Each returns null if the field is missing or cannot be parsed.
_FIELD_READERS = {
    "text": _read_text_field,
    "number": _read_number_field,
    "integer": _read_integer_field,
    "counted": _read_counted_lane,
}


@dataclass(frozen=True)
class LineAudit:
    """An audit over CSV lines. `fields` maps each field required by `find` to its field type."""

    fields: dict[str, str]
    find: Callable[..., DataFrame]

    def problem(self) -> Column:
        """Return the rejection reason for a line from `parse_lines`, or null if it is valid."""
        values = self._values()
        errors = [
            when(values[name].isNull(), f"missing or bad {name}") for name in values
        ]
        if "time_s" in values:
            is_out_of_range = F.abs(values["time_s"]) >= MAX_REPORT_TIME_S
            errors.append(when(is_out_of_range, "time_s out of range"))
        return coalesce(*errors)

    def samples(self, parsed: DataFrame, *extra_cols: str) -> DataFrame:
        """Return `extra_cols` followed by the parsed fields for each valid line."""
        values = [value.alias(name) for name, value in self._values().items()]
        return parsed.filter(self.problem().isNull()).select(*extra_cols, *values)

    def rejects(self, parsed: DataFrame, *extra_cols: str) -> DataFrame:
        """Return `extra_cols`, `problem` and `line` for each rejected line."""
        rejected = parsed.filter(self.problem().isNotNull())
        return rejected.select(*extra_cols, self.problem().alias("problem"), "line")

    def _values(self) -> dict[str, Column]:
        return {
            name: col(f"{name}_{field_type}")
            for name, field_type in self.fields.items()
        }


LINE_AUDITS = {
    "lanes": LineAudit({"lane": "counted"}, lane_counts),
    "stuck": LineAudit(
        {"id": "text", "x": "text", "y": "text", "lane": "text", "time_s": "number"},
        partial(stuck_vehicles, compat=True),
    ),
    "gaps": LineAudit(
        {"id": "integer", "time_s": "number"}, partial(time_gaps, compat=True)
    ),
    "jumps": LineAudit(
        {
            "id": "integer",
            "x": "number",
            "y": "number",
            "speed": "number",
            "time_s": "number",
        },
        partial(position_jumps, compat=True),
    ),
}


def parse_lines(
    lines: DataFrame, audit_names: Iterable[str] = tuple(LINE_AUDITS)
) -> DataFrame:
    """Split each `line` once and add a column for each field and type the given audits use.

    The raw line is retained only if at least one of the audits rejects it.
    """
    audits = [LINE_AUDITS[audit_name] for audit_name in audit_names]
    fields = [field for audit in audits for field in audit.fields.items()]
    is_rejected = coalesce(*[audit.problem() for audit in audits]).isNotNull()
    return (
        lines.withColumn("fields", once(split("line", ",", len(sample_columns()) + 1)))
        .withColumns(
            {
                f"{name}_{field_type}": _FIELD_READERS[field_type](name)
                for name, field_type in fields
            }
        )
        .withColumn("line", when(is_rejected, col("line")))
        .drop("fields")
    )
