"""Jobs that run each operator on a directory of ``documents``, ``labels`` and ``embeddings``.

Jobs that train a model exclude one fold of the documents from training and flag it as
``held_out``, so their output can also be used to evaluate the model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.llm.corpus import in_fold
from reknock.llm.embedding_dedup import near_duplicate_vectors
from reknock.llm.language import fit_language_model
from reknock.llm.licenses import scan_licenses
from reknock.llm.mixing import mix_sources
from reknock.llm.neighbours import build_index, search_index
from reknock.llm.packing import pack_documents, compute_piece_checksums
from reknock.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from reknock.llm.text_dedup import near_duplicate_groups
from reknock.llm.token_files import read_token_files, write_token_files
from reknock.llm.tokens import TokenEncoder
from reknock.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from reknock.operators.skew import repartition_single_file
from reknock.sources.scratch import create_scratch_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), model.predict().alias("found")
    ).select("doc_id", "held_out", "found.*")


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose ID is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0)
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors linked by a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a five-word shingle similarity of at least 0.8."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def export_token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum.

    If ``folder`` is omitted, the files go to a scratch directory deleted on application exit.
    """
    folder = folder or create_scratch_dir(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, TokenEncoder(spark)
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the labels and score the quality of every document."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, model.score(), QUALITY_THRESHOLD)


def schedule_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a data mix that downweights the largest sources."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "mix.*"
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    return compute_piece_checksums(pack_documents(documents, TokenEncoder(spark)))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and score the toxicity of every document."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, model.score(), TOXICITY_THRESHOLD)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_single_file(read_table(spark, data_dir, "documents"))


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
