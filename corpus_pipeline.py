"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve the input columns.
Every stage handles nulls in any column, duplicate rows, extra columns of any name and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wheeltrack.llm.boilerplate import drop_boilerplate
from wheeltrack.llm.decontamination import drop_contaminated
from wheeltrack.llm.inputs import in_fold, read_benchmark, read_documents, read_labels
from wheeltrack.llm.near_duplicates import drop_near_duplicates
from wheeltrack.llm.packing import assemble_sequences, pack_documents
from wheeltrack.llm.quality import drop_low_quality, train_quality_model
from wheeltrack.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    QUALITY_TEST_FOLD,
)
from wheeltrack.llm.tables import store
from wheeltrack.llm.tokenization import TokenizerFile
from wheeltrack.session import build_session
from wheeltrack.storage import release_materialized, save, resolve_save_mode


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier rejects or whose text is null or blank."""
    labels = read_labels(spark, sf_dir, "quality").filter(~in_fold(*QUALITY_TEST_FOLD))
    return drop_low_quality(docs, train_quality_model(docs, labels))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that contain only boilerplate."""
    return drop_boilerplate(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one lowest-id row per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even with different numbers, names or units."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the pieces with their token ids."""
    return pack_documents(
        docs, TokenizerFile.read(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write `sequences/` to train on, and `pieces/`, which says where each document went."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder to write")
    parser.add_argument("--replace", action="store_true", help="replace earlier output")
    args = parser.parse_args(argv)
    spark = build_session()
    mode = resolve_save_mode(spark, args.output, args.replace, args.input)
    pieces = run(spark, args.input)
    save(pieces.drop("ids"), f"{args.output}/pieces", mode)
    save(assemble_sequences(pieces), f"{args.output}/sequences", mode)


if __name__ == "__main__":
    main()
