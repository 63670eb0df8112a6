"""The operators of this package applied to the tables of a data folder.

Each function takes (spark, root), where ``root`` holds ``documents.parquet`` and
the other tables, and returns a table that a monitoring job can compare between
runs: ids, counts and verdicts instead of texts.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.code_search import nearest_codes, sign_code
from wardlake.llm.language import identify_languages, language_profiles
from wardlake.llm.licenses import license_scan
from wardlake.llm.line_dedup import drop_repeated_lines
from wardlake.llm.manifest import fold_proof, leaf_digest, merkle_manifest, proof_digest
from wardlake.llm.mixing import mix_sources
from wardlake.llm.packing import pack_documents
from wardlake.llm.personal_data import KINDS, find_personal_data
from wardlake.llm.quality_model import quality_score, train_quality_model
from wardlake.llm.quality_rules import quality_signals
from wardlake.llm.simhash import near_duplicates
from wardlake.llm.url_filter import ListRule, filter_urls
from wardlake.llm.whitening import fit_whitening, whiten, whole_steps
from wardlake.sources.tables import table_path

URL_RULES = (
    ListRule("block", "net", "/"),
    ListRule("allow", "example.net", "/en/"),
    ListRule("block", "example.com", "/de/"),
    ListRule("allow", "org", "/fr/"),
)

GOOD_SCORE = 0.7

TOKENIZER_FILE = "word_bpe_49k.json"
DOCUMENT_END = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, with where the family phrases stand."""
    scanned = _table(spark, root, "documents").select("doc_id", license_scan("text").alias("scan"))
    found = F.col("scan.detections")
    phrases = F.filter(found, lambda d: d["pinned"])

    def labels(detections):
        return F.array_join(F.sort_array(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")
    return scanned.select(
        "doc_id", "scan.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda d: d["first_word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda d: d["first_word"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda d: d["weight"])), F.lit(0.0)).alias("score"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and symbol signals of every document and whether it is kept."""
    return _table(spark, root, "documents").select("doc_id", quality_signals("text").alias("signals")).select(
        "doc_id", "signals.*")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page's address, by list rules and by what the pages of its branch hold."""
    return filter_urls(_table(spark, root, "pages"), URL_RULES, html_col="html")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a document is of good quality, by a model that never saw a quarter of the labels.

    The held-out quarter, by checksum of the id, shows how well the model judges
    documents whose label it does not know.
    """
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_quality_model(docs, _table(spark, root, "labels").filter(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten rows whose sign codes are nearest, for every twentieth embedding."""
    codes = _table(spark, root, "embeddings").select("vec_id", sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.filter(F.col("vec_id") % 20 == 0), k=10, id_col="vec_id")


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that match an earlier line of the corpus."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, removed_col="removed_lines")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, with letter statistics learned from the documents."""
    return identify_languages(_table(spark, root, "pages"), language_profiles(_table(spark, root, "documents")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies among the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(_table(spark, root, "documents"), tokenizer, DOCUMENT_END, with_ids=False)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Digests that let anyone check a document against the whole table, with a trial of the check.

    For every fifth document, by checksum of its id, the trial presents a text whose
    capital letters were lost; ``verified`` tells whether the presented document still
    leads to the root.
    """
    docs = _table(spark, root, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    columns = ("doc_id", "source", "lang", "n_chars")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = leaf_digest([*columns, "text"])
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"),
                         F.when(altered, leaf_digest([*columns, lowered])).otherwise(leaf).alias("presented"))
    return merkle_manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"),
        fold_proof("presented", "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding in the four directions in which the table varies most, one row per direction.

    ``deviation`` is NULL where it is too large for a long, which takes millions of vectors.
    """
    vectors = _table(spark, root, "embeddings").select("vec_id", whole_steps("embedding").alias("steps")).filter(
        "steps is not null")
    model = fit_whitening(vectors)
    shares = [float(v / model.total_variance) for v in model.variances]
    found = whiten(vectors, model).select(
        "vec_id", F.col("whitened.deviation").try_cast("long").alias("deviation"),
        F.posexplode("whitened.scores").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds contact details, or words that give them away."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    spans = F.col("personal_data.spans")
    entities = F.filter(spans, lambda s: s["kind"] != "term")

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs, with_text=False).select(
        "doc_id", *map(number, KINDS),
        F.sha2(listed(entities), 256).alias("base_sha256"), listed(spans).alias("spans"))
