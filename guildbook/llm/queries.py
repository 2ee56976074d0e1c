"""Queries that run each corpus operator on a folder of tables with production parameters.

The folder holds ``documents.parquet`` and, as needed, ``labels``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.functions.expressions import named_columns, is_in
from guildbook.llm.decontamination import find_contamination
from guildbook.llm.embedding_dedup import near_duplicate_vectors
from guildbook.llm.language_id import identify_languages, train_language_model
from guildbook.llm.license_templates import FAMILY_NAMES
from guildbook.llm.licenses import scan_licenses
from guildbook.llm.line_dedup import dedup_lines
from guildbook.llm.mixing import cyclic_weights, mix_sources
from guildbook.llm.near_dedup import near_duplicate_groups
from guildbook.llm.quality import resample_by_quality
from guildbook.llm.secret_rules import GENERIC_RULES
from guildbook.llm.secret_scan import scan_secrets
from guildbook.llm.sharding import assign_shards

N_SHARDS = 40


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe matches on the names of
    common license families. ``labels`` and the best ``score`` cover all templates.
    """
    is_family_name = is_in("m.template", [template.name for template in FAMILY_NAMES])
    labels_template = "array_join(array_sort(array_distinct({}.label)), ',')"
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select(
        "*", *named_columns(base=f"filter(matches, m -> {is_family_name})")
    ).select(
        "doc_id",
        "n_words",
        *named_columns(
            n_base="bigint(size(base))",
            first_word="array_min(base.first_word)",
            last_word="array_max(base.first_word)",
            base_labels=labels_template.format("base"),
            labels=labels_template.format("matches"),
            score="coalesce(array_max(matches.score), 0D)",
        ),
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs that share 80% of their four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document as ``spans`` of the form kind:start:end.

    The counts and ``base_sha256`` cover the generic rules only.
    """
    kinds = [rule.kind for rule in GENERIC_RULES]
    spans_template = (
        "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.`end`)), ',')"
    )
    generic_findings = f"filter(findings, f -> {is_in('f.kind', kinds)})"
    count_template = "bigint(size(filter(findings, f -> f.kind = '{}')))"
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *named_columns(
            **{f"n_{kind}": count_template.format(kind) for kind in kinds},
            base_sha256=f"sha2({spans_template.format(generic_findings)}, 256)",
            spans=spans_template.format("findings"),
        ),
    )


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of 40 shards with equal row counts, stratified by source.

    A document's ``size`` is its byte length plus 16 for framing. Shards are split by row count, not
    by key, so ``grown_shard`` (a row's assignment if one more shard were added) is always null.
    """
    return assign_shards(read_table(spark, folder, "documents"), N_SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each text the lines within edit distance 1 of an earlier line."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a network trained without the 25% ``held_out`` set."""
    held_out = "crc32(string(doc_id)) % 4 <=> 2"
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(f"NOT {held_out}"))
    return identify_languages(docs, model).select(
        "doc_id", *named_columns(held_out=held_out), "lang_pred", "score"
    )


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against high-quality text and whether it is kept."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return resample_by_quality(docs, labels).decisions()


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words ``taken`` from each document, cycling source weights through 1, 2 and 3."""
    docs = read_table(spark, folder, "documents")
    allocations = mix_sources(docs, cyclic_weights(docs)).allotments()
    return allocations.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate vectors, linking pairs with a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
