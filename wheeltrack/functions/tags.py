"""Regular expressions that match trace tags on a single line, without parsing XML."""

from pyspark.sql import Column
from pyspark.sql.functions import get, regexp_extract, regexp_replace, split, when

from wheeltrack.functions.columns import full_match

# Attributes of each sample tag, in the order they appear in trace files.
TAG_ATTRIBUTES = {
    "vehicle": ("id", "x", "y", "angle", "type", "speed", "pos", "lane", "slope"),
    "person": ("id", "x", "y", "angle", "speed", "pos", "edge", "slope"),
}
# Attributes that are required in a tag but omitted from CSV records.
UNRECORDED_ATTRIBUTES = ("type", "slope")
# Matches an opening timestep tag. Self-closing tags contain no samples and do not match.
TIMESTEP_TAG = r'(?s)<timestep time="(.+)">'


def tag_pattern(kind: str, value_pattern: str) -> str:
    """Build a regex for a sample tag whose attribute values all match `value_pattern`.

    Each attribute written to CSV gets a capture group.
    """
    attributes = " ".join(
        (
            f'{name}="{value_pattern}"'
            if name in UNRECORDED_ATTRIBUTES
            else f'{name}="({value_pattern})"'
        )
        for name in TAG_ATTRIBUTES[kind]
    )
    return f"<{kind} {attributes}/>"


def greedy_tag_pattern(kind: str) -> str:
    """Build a regex for a full line containing `tag_pattern(kind, ".+")`, with the same groups.

    That pattern causes catastrophic backtracking when it fails on a line with many tags. This one
    uses atomic groups to commit to the longest value that still lets the rest of the tag match.
    """
    names = TAG_ATTRIBUTES[kind]
    delimiters = [*(f'" {name}="' for name in names[1:]), '"/>']
    pattern = rf'(?s)\A(?>.*?<{kind} {names[0]}=")'
    for i, name in enumerate(names):
        value_pattern = ".+" if name in UNRECORDED_ATTRIBUTES else "(.+)"
        lookahead = "".join(f"(?>.+?{delimiter})" for delimiter in delimiters[i + 1 :])
        pattern += f"(?>{value_pattern}{delimiters[i]}(?={lookahead}))"
    return rf"{pattern}.*\z"


def is_single_tag(
    line: Column, kind: str, value_pattern: str = '[^"]++', padding: str = " "
) -> Column:
    """Check whether the line is exactly one sample tag, ignoring surrounding `padding`."""
    return full_match(
        line, f"[{padding}]*+{tag_pattern(kind, value_pattern)}[{padding}]*+"
    )


def single_tag_attribute(line: Column, kind: str, name: str) -> Column:
    """Extract an attribute value from a line with one standard tag and no other quotes."""
    return get(split(line, '"'), 2 * TAG_ATTRIBUTES[kind].index(name) + 1)


def extract_tag_values(line: Column, kind: str) -> Column:
    """Extract a sample tag's CSV attributes as a comma-separated string, or null if no tag matches.

    Values are matched greedily, so an unexpected attribute becomes part of the preceding value.
    Nearly every line has one standard tag and no other quotes. These lines take a fast path that
    matches each value up to the next quote, giving the same result several times faster.
    """
    tag_regex = tag_pattern(kind, '[^"]++')
    fast_regex = rf'\A[^"]*?{tag_regex}[^"]*+\z'
    greedy_regex = greedy_tag_pattern(kind)
    replacement = "$1,$2,$3,$4,$5,$6,$7"
    extracted = when(
        line.rlike(fast_regex), regexp_replace(line, fast_regex, replacement)
    ).when(line.rlike(greedy_regex), regexp_replace(line, greedy_regex, replacement))
    return when(line.contains(f"<{kind} "), extracted)


def extract_timestep_time(line: Column) -> Column:
    """Extract the time from a line that opens a timestep and has no sample tag, otherwise null."""
    is_timestep_start = line.contains("<timestep ") & line.rlike(TIMESTEP_TAG)
    for kind in TAG_ATTRIBUTES:
        is_timestep_start &= ~line.rlike(greedy_tag_pattern(kind))
    return when(is_timestep_start, regexp_extract(line, TIMESTEP_TAG, 1))
