"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory. All stages except the last
preserve their input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from roadpulse.llm.frames import materialise
from roadpulse.llm.language_id import UNDETERMINED_LANGUAGE, identify_languages
from roadpulse.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from roadpulse.llm.queries import fit_on_training_split, packed_pieces, read_table
from roadpulse.llm.simhash import deduplicate_by_component, simhash_components
from roadpulse.sources.storage import scratch_folder
from roadpulse.sources.tables import DataDir

# Bilingual text scores about 0.5 or higher, so a foreign-language footer never causes a document to be dropped.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: DataDir
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below `MIN_LANGUAGE_SCORE` in every language.

    The model is trained on the documents' existing labels, which are not modified. Without training labels,
    every document that contains a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    model = fit_on_training_split(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED_LANGUAGE)
        & (col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def drop_shared_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: DataDir
) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them in the last one, and recompute `n_chars`.

    No rows are dropped, even if they are duplicates or become empty. Null text stays null.
    """
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length=20, min_documents=3)
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: DataDir
) -> DataFrame:
    """Keep one row per SimHash cluster, the one with the smallest id. Null and empty texts count as duplicates."""
    return deduplicate_by_component(
        docs, simhash_components(docs, shingle_words=4, max_distance=4)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: DataDir) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the pieces with their token ids.

    Null or empty text yields only the end token id.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: DataDir) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materialising intermediate results as Parquet on shared storage."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch_dir:
        for stage_number, (_, stage) in enumerate(cleaning_stages, 1):
            docs = materialise(
                stage(spark, docs, sf_dir),
                scratch_dir if stage_number < len(cleaning_stages) else None,
            )
    return packing_stage(spark, docs, sf_dir)
