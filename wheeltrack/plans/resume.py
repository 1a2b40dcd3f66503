"""Bind an output directory to its inputs, so a resumed job can safely skip completed stages."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from wheeltrack import storage

INPUT_MARKER_PREFIX = "_input-"


def bind_output_to_inputs(
    spark: SparkSession, sources: Sequence[str], output: str
) -> None:
    """Mark `output` with a fingerprint of the input files' paths, sizes and modification times.

    Raises `FileExistsError` if it is already marked with a different fingerprint.
    """
    for source in sources:
        storage.validate_input_path(spark, source, output)
    input_files = spark.read.load(list(sources), "binaryFile", recursiveFileLookup=True)
    fingerprint = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    marker = f"{INPUT_MARKER_PREFIX}{input_files.agg(fingerprint).first()[0]}"
    existing_names = storage.list_names(spark, output)
    if any(
        name.startswith(INPUT_MARKER_PREFIX) and name != marker
        for name in existing_names
    ):
        raise FileExistsError(
            f"{output} holds a run over other input; choose a new folder"
        )
    storage.make_folder(spark, f"{output}/{marker}")
