"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory, and processes the full output of the previous stage. All but the last filter ``docs``
and preserve its columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reknock.llm.jobs import read_table
from reknock.llm.language import fit_language_model, keep_known_languages
from reknock.llm.mixing import select_mixed_documents
from reknock.llm.packing import pack_documents, compute_piece_checksums
from reknock.llm.text_dedup import drop_near_duplicates
from reknock.llm.tokens import TokenEncoder
from reknock.llm.toxicity import drop_toxic, fit_toxicity_model
from reknock.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``labels`` and drop toxic documents. Null text is treated as empty."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop documents it cannot confidently classify.

    Text that is null, empty or has no letters is dropped. Rows with a null ``lang`` are
    classified like any other.
    """
    return keep_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster and deduplicate repeated rows."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources and downsample the largest. Null is treated as its own source."""
    return select_mixed_documents(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per document piece."""
    return compute_piece_checksums(pack_documents(docs, TokenEncoder(spark)))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
