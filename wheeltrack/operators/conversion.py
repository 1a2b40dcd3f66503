"""Line-by-line conversion of XML traces to CSV records.

Unlike the XML reader, this keeps every intact line of a malformed timestep and preserves all
text verbatim. It only recognises tags in their standard single-line form.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from wheeltrack.functions.columns import full_match
from wheeltrack.functions.tags import extract_tag_values, extract_timestep_time
from wheeltrack.operators.sequences import SkewAwareWindow

# Placeholder time for samples that precede a trace's first timestep.
MISSING_TIME = "empty"

QUARANTINE = "quarantine"


def extract_trace_records(lines: DataFrame, window: SkewAwareWindow) -> DataFrame:
    """Filter to lines that produce a CSV record and add the `record` and `kind` columns.

    The kind is `vehicle`, `person` or `timestep`, or `quarantine` if a value contains a comma or
    a quote, which would shift the fields of an unquoted record. A quarantined record consists
    of the original kind and record, separated by a tab.
    """
    line = col("line")
    kinds = ("vehicle", "person", "timestep")
    has_tag = reduce(or_, [line.contains(f"<{name} ") for name in kinds])
    tags = lines.filter(has_tag).withColumns(
        {
            "vehicle": extract_tag_values(line, "vehicle"),
            "person": extract_tag_values(line, "person"),
            "timestep": extract_timestep_time(line),
        }
    )
    kind = coalesce(*[when(col(name).isNotNull(), name) for name in kinds])
    sample_record = concat(
        coalesce("vehicle", "person"), lit(","), coalesce("time", lit(MISSING_TIME))
    )
    record = coalesce("timestep", sample_record)
    field_pattern = '[^,"]*+'
    is_valid = coalesce(
        full_match("timestep", field_pattern),
        full_match(sample_record, ",".join([field_pattern] * 8)),
    )
    return (
        window.latest_before(tags.drop("line"), "time", col("timestep"))
        .filter(kind.isNotNull())
        .withColumns(
            {
                "kind": when(is_valid, kind).otherwise(QUARANTINE),
                "record": when(is_valid, record).otherwise(
                    concat_ws("\t", kind, record)
                ),
            }
        )
        .drop(*kinds, "time")
    )
