"""Jobs that run each operator with production settings, called as ``job(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``embeddings.parquet`` and ``pages.parquet``. Tokenizer
files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spokehouse.llm.bpe import encode_texts
from spokehouse.llm.embedding_duplicates import cluster_embeddings
from spokehouse.llm.guess_cost import load_vocabulary_words
from spokehouse.llm.language_id import fit_language_model, identify_languages
from spokehouse.llm.main_text import extract_main_text
from spokehouse.llm.near_duplicates import cluster_near_duplicates
from spokehouse.llm.neighbours import find_nearest_neighbours
from spokehouse.llm.packing import tokenize_and_chunk, pack_chunks
from spokehouse.llm.secret_scan import BASE_KINDS, KINDS, SecretScanner, scan_secrets
from spokehouse.llm.token_counts import count_tokens_by_section, split_paragraphs
from spokehouse.llm.url_filter import (
    filter_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from spokehouse.llm.vocabulary import get_tokenizer_path
from spokehouse.sources import storage

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Crawl-specific site rules, as (verdict, host, path).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Fallback when no site rule matches: block gambling, adult, spam and tracking hosts by keyword,
# and block non-content pages.
_BLOCKED_HOST_WORDS = (
    "casino poker bets betting adult porn xxx pills viagra spam ads tracker"
)
_BLOCKED_PAGE_PATTERNS = (
    "/ads/ /login^ /wp-login.php /cart^ /checkout^ /search?*q= ^sessionid= .exe| .zip|"
)
PATTERN_RULES = (
    *(
        ("block", template.format(word))
        for word in _BLOCKED_HOST_WORDS.split()
        for template in ("||{}.", "||{}-", "-{}.*/")
    ),
    *(("block", pattern) for pattern in _BLOCKED_PAGE_PATTERNS.split()),
    ("allow", "||adult-education."),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def production_scanner() -> SecretScanner:
    """Build a secret scanner that uses the word tokenizer's vocabulary as its dictionary."""
    return SecretScanner(load_vocabulary_words(get_tokenizer_path(WORD_TOKENIZER)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag one per cluster to keep."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    For an assignment, the span covers the full match, from the key to the end of the value.
    """
    secrets_df = scan_secrets(
        read_table(spark, data_dir, "documents"), production_scanner()
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        start = coalesce(span.match_start, span.start)
        location = concat_ws(":", span.kind, start, span.end).alias("place")
        return struct(
            start, array_position(lit(list(KINDS)), span.kind), span.end, location
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_span))["place"], ",")

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_min("secrets.log_guesses").alias("weakest_log_guesses"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours in the corpus for each embedding with an id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests to verify both steps."""
    documents = read_table(spark, data_dir, "documents")
    return encode_texts(
        documents, get_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "lang_family"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, reporting the site ``rule`` or the fallback ``pattern``."""
    site_rules = compile_site_rules(
        _create_arrow_dataframe(spark, SITE_RULES, "verdict", "host", "path")
    )
    pattern_rules = compile_pattern_rules(
        _create_arrow_dataframe(spark, PATTERN_RULES, "verdict", "pattern")
    )
    is_site_rule = col("rule_kind") == "site"
    return filter_urls(
        read_table(spark, data_dir, "pages"), site_rules.union(pattern_rules)
    ).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in the lead sentence and each paragraph of every document."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens_by_section(
        documents, get_tokenizer_path(BYTE_TOKENIZER), split_paragraphs()
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence, with a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(documents, get_tokenizer_path(BYTE_TOKENIZER))
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at 0.98 cosine similarity and flag one per cluster to keep."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def _create_arrow_dataframe(
    spark: SparkSession, rows: tuple[tuple[str, ...], ...], *column_names: str
) -> DataFrame:
    """Create a DataFrame via Arrow to avoid the Python tasks that a plain list would launch."""
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=column_names))
