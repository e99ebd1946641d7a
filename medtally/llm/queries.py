"""Queries that run each corpus operator on a table in ``data_dir``, summarizing large outputs as counts and hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    when,
)

from medtally.llm.decontamination import find_contamination, flag_contaminated
from medtally.llm.inputs import (
    read_documents,
    load_piece_model,
    table,
    get_tokenizer_path,
)
from medtally.llm.jaccard import cluster_near_duplicates
from medtally.llm.languages import identify_languages, train_language_model
from medtally.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from medtally.llm.personal_data import find_personal_data
from medtally.llm.pieces import encode_pieces
from medtally.llm.repeats import remove_duplicate_substrings
from medtally.llm.token_files import read_tokens, write_tokens
from medtally.llm.url_filters import ALLOW, BLOCK, Rule, classify_urls, extract_path
from medtally.llm.vector_search import top_k_inner_products
from medtally.sources.staging import new_staging_path

END_OF_DOCUMENT = 2

# PII kinds that get their own count column.
COUNTED_KINDS = ("email", "ip", "card", "phone")

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal stats for duplicate 200-byte substrings, with and without keeping the first copy."""

    def span_bytes(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        )

    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes=200, keep_first=False
    ).select(
        "doc_id",
        (length("kept") + span_bytes("removed")).alias("n_bytes"),
        span_bytes("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        span_bytes("later_copies").alias("n_in_later_copies"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, token count and checksum."""
    output_dir = new_staging_path(spark, "tokens")
    write_tokens(
        table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
        END_OF_DOCUMENT,
    )
    tokens = read_tokens(spark, output_dir, as_bytes=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning the token count and hashes of both results."""
    return encode_pieces(
        read_documents(spark, data_dir), load_piece_model(), decode_again=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a hash for the most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely confirmed license, confirmed license families and unconfirmed notice count."""
    docs = read_documents(spark, data_dir)
    confirmed = F.filter("license_findings", lambda match: match.confirmed)
    best = array_max(
        transform(
            confirmed, lambda match: struct(match.probability, match.alias("found"))
        )
    ).found
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id",
        coalesce(best.family, lit(UNKNOWN)).alias("family"),
        *(
            best[name].alias(name)
            for name in ("license", "probability", "similarity", "line")
        ),
        array_join(array_sort(array_distinct(confirmed.family)), ",").alias("families"),
        (size("license_findings") - size(confirmed)).alias("n_unconfirmed"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched items and maximum item coverage."""
    docs = read_documents(spark, data_dir)
    flagged = flag_contaminated(
        docs, find_contamination(docs, table(spark, data_dir, "benchmark"))
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("item_ids").alias("n_items"),
        "coverage",
        "item_ids",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th vector by inner product, with components quantized to steps of 1/256."""

    def quantize(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(256 * component.cast("double"))
        )

    vectors = table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, skip_own_id=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to labels of pages with the same path template.

    A page is unwanted if its path ends in the id of a document labeled toxic or low quality.
    """
    doc_id = (
        regexp_extract(extract_path(col("url")), r"/([0-9]+)(?:\.html|/)?$", 1)
        .try_cast("bigint")
        .alias("doc_id")
    )
    labels = table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS unwanted"
    )
    pages = (
        table(spark, data_dir, "pages")
        .select("page_id", "url", doc_id)
        .join(labels, "doc_id", "left")
    )
    return classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster id and near-duplicate count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )
