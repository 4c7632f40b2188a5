"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra columns with arbitrary names. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from spokehouse.llm.jobs import BYTE_TOKENIZER, production_scanner, read_table
from spokehouse.llm.language_id import (
    fit_language_model,
    has_letter,
    identify_languages,
)
from spokehouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from spokehouse.llm.packing import tokenize_and_chunk, pack_chunks
from spokehouse.llm.secret_scan import scan_secrets
from spokehouse.llm.tasks import alias_by_position
from spokehouse.llm.vocabulary import get_tokenizer_path
from spokehouse.sources import storage
from spokehouse.sources.tables import write_and_reload

# Below this score, the predicted language is more likely wrong than right.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Texts that are null, empty or have no letters are dropped. Duplicate rows and nulls in other
    columns are preserved, and the score threshold is inclusive. If there is no labelled text, all
    documents containing letters are kept.
    """
    model, (aliased_df, text_col) = fit_language_model(docs), _alias_input_columns(docs)
    is_known = (
        col("score") >= MIN_LANGUAGE_SCORE if model.languages else has_letter(text_col)
    )
    scored_df = identify_languages(aliased_df, model, text_col, keep=aliased_df.columns)
    return scored_df.filter(is_known).select(aliased_df.columns).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Null and empty texts form one cluster. Identical rows are deduplicated, but rows with a null id
    are always kept.
    """
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and update ``n_chars`` for redacted documents.

    All rows are preserved, including duplicates. Nulls and texts without secrets are unchanged.
    """
    aliased_df, text_col = _alias_input_columns(docs)
    scanned_df = scan_secrets(
        aliased_df, production_scanner(), text_col, keep=aliased_df.columns
    )
    updates = {"text": col("redacted"), "n_chars": length("redacted")}
    return scanned_df.select(
        [
            (coalesce(updates[name], alias) if name in updates else col(alias)).alias(
                name
            )
            for name, alias in zip(docs.columns, aliased_df.columns)
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields a chunk containing only the end-of-document token. Duplicate rows
    are packed separately, and chunks of equal length are packed in id order.
    """
    chunks = tokenize_and_chunk(docs, get_tokenizer_path(BYTE_TOKENIZER))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each.

    Each stage writes a Parquet table named after it under ``output_dir``. By default, the tables
    are written to the shared scratch folder and kept for the lifetime of the application.
    """
    output_dir = output_dir or storage.create_scratch_folder(spark, "stages")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(
            stage(spark, docs, sf_dir), storage.join(output_dir, name)
        )
    return docs


def _alias_input_columns(docs: DataFrame) -> tuple[DataFrame, str]:
    """Alias columns by position to avoid name collisions with operator output.

    Return the aliased DataFrame and the alias of the ``text`` column.
    """
    aliased_df = docs.select(alias_by_position(docs.columns))
    return aliased_df, aliased_df.columns[docs.columns.index("text")]
