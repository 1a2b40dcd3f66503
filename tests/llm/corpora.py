"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    key row score label found stripped stripped_key stripped_lines page lines digest set position
    ids rank count window training contaminated KEY_ a.b
""".split()


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate words of two to four syllables, sampled uniformly from `vocab_size` words."""
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu".split()

    def make_word(number: int) -> str:
        return syllables[number % 15] + (
            make_word(number // 15) if number >= 15 else ""
        )

    return " ".join(make_word(15 + rng.randrange(vocab_size)) for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


LONG_TEXT = "\n".join(
    f"{random_text(random.Random(line), 40).capitalize()}." for line in range(2500)
)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\r\n"),
    (904, LONG_TEXT),
    (905, "This row comes twice, with the same id and text."),
    (905, "This row comes twice, with the same id and text."),
    (None, "Nobody gave this text an id."),
    (None, None),
    (906, "ÉCOLE straße 漢字 😀 \x00 <|endoftext|> </s> it's"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, `extra_schema` columns and `CONFLICTING_COLUMNS`."""
    docs = make_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )
    return docs.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, label int")


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.columns == docs.columns
    table = result.toArrow()
    for name in CONFLICTING_COLUMNS:
        assert set(table[name].to_pylist()) == {f"own {name}"}
