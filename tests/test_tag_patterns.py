"""Compare tag parsing with a greedy reference regex. The malformed lines are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, person_tag, vehicle_tag
from tests.compare import collect_rows
from wheeltrack.functions.tags import (
    TAG_ATTRIBUTES,
    tag_pattern,
    extract_tag_values,
    extract_timestep_time,
)


def collect_tag_values(spark, lines, kind):
    df = make_df(spark, [(line,) for line in lines], "line string")
    return [
        values
        for (values,) in collect_rows(df.select(extract_tag_values(col("line"), kind)))
    ]


def random_malformed_tag(rng):
    tags = [
        rng.choice([vehicle_tag, person_tag])(str(n), x=n)
        for n in range(rng.randint(1, 3))
    ]
    parts = re.split(r'("[^"]*")', "".join(tags))
    for _ in range(rng.randint(0, 3)):
        i = rng.randrange(len(parts))
        parts[i] = rng.choice(
            ["", '""', '"', "$1\\", " ", rng.choice(parts), parts[i] * 2]
        )
    return "".join(parts)


@pytest.mark.parametrize("kind", TAG_ATTRIBUTES)
def test_extracted_values_match_greedy_regex(spark, kind):
    rng = random.Random(7)
    lines = [random_malformed_tag(rng) for _ in range(3000)]
    matches = (re.search(tag_pattern(kind, ".+"), line, re.DOTALL) for line in lines)
    assert collect_tag_values(spark, lines, kind) == [
        match and ",".join(match.groups()) for match in matches
    ]


def test_line_is_not_rescanned_per_attribute(spark):
    lines = spark.range(1).select(col("id").cast("string").alias("line"))
    values = lines.select(extract_tag_values(col("line"), "vehicle").alias("values"))
    plan = values._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"(?i)\b(?:split|rlike|regexp_\w+)\(", plan)) <= 4


def test_long_run_of_malformed_tags_is_skipped(spark):
    line = vehicle_tag("1").replace("/>", " />") * 300
    assert collect_tag_values(spark, [line], "vehicle") == [None]
    [person_values] = collect_tag_values(spark, [person_tag("p") + line], "person")
    assert person_values == "p,6.200000,49.700000,90.00,1.20,0.00,e9"


def test_sample_tag_takes_precedence_over_timestep_on_same_line(spark):
    open_tag = '<timestep time="1.00">'
    lines = [
        open_tag,
        open_tag + person_tag("p"),
        open_tag + "<person/>",
        '<timestep time="1.00"/>',
    ]
    df = make_df(spark, [(line,) for line in lines], "line string")
    actual = [
        time for (time,) in collect_rows(df.select(extract_timestep_time(col("line"))))
    ]
    assert actual == ["1.00", None, "1.00", None]
