"""Predefined reports that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.llm.chat.formatting import format_conversations, audit_conversations
from clausegrid.llm.common.columns import in_fold, text_of, extract_words
from clausegrid.llm.decontamination import find_contamination
from clausegrid.llm.divergence.audit import audit_sources
from clausegrid.llm.licenses.scan import scan_licenses
from clausegrid.llm.mixing import Mix
from clausegrid.llm.quality.classifier import fit_quality_model, score_quality
from clausegrid.llm.quality.fertility import MEASURES
from clausegrid.llm.quality.rules import COUNT_COLUMNS, apply_quality_rules
from clausegrid.llm.scoring.documents import score_documents
from clausegrid.llm.simhash import near_duplicate_groups
from clausegrid.llm.substrings import remove_repeated_passages
from clausegrid.llm.toxicity.classifier import fit_toxicity_model, score_toxicity
from clausegrid.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from clausegrid.llm.whitening import Whitening, is_finite_vector
from clausegrid.operators.common.parallelism import repartition_if_small

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def build_standard_mix(docs: DataFrame) -> Mix:
    """Mix sources weighted 5, 2, 1, 5, ... in name order, with a 150% word budget and at most two epochs each."""
    return Mix(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licences detected in each document, either as licence text or as a declaration."""
    scanned = scan_licenses(read_table(spark, input_dir, "documents"))
    return scanned.select(
        "doc_id", "digest", "license_id", "licenses", "category", "exact", "filled_in"
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using URL_RULES, falling back to models trained on the URLs that the rules match."""
    verdicts = filter_urls(read_table(spark, input_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "score")


def mix_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    usage = build_standard_mix(read_table(spark, input_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which benchmark items each document contains."""
    contamination = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return contamination.select("doc_id", "contaminated", "containment", "item_ids")


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words 35-word passage deduplication removes per document, with a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, input_dir, "documents"), window=35
    )
    digest = F.sha2(F.array_join(extract_words(text_of()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and its near-duplicate group at Hamming distance <= 3."""
    groups = near_duplicate_groups(
        read_table(spark, input_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with one of five folds held out."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    scored = score_quality(
        repartition_if_small(docs.select("doc_id", "text")), model, threshold=0.3
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def audit_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template and audit each by parsing it back."""
    return audit_conversations(format_conversations(turns))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's log probability under language models trained with one of seven folds held out."""
    held_out = in_fold(2, 7)
    scored = score_documents(
        read_table(spark, input_dir, "documents"), ~held_out, baseline=True
    )
    baseline_columns = "n_tokens", "n_known", "train_tokens", "base_score"
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline_columns,
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def quality_rule_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's counts and tokenizer metrics, and whether it passes the quality rules."""
    results = apply_quality_rules(read_table(spark, input_dir, "documents"))
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "reason", "script", *MEASURES
    )


def source_divergence_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report pairwise source divergence within each language and each source's 50 most overrepresented terms."""
    return audit_sources(
        read_table(spark, input_dir, "documents"),
        min_documents=30,
        smoothing=5,
        top_terms=50,
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with one of five folds held out."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(
        repartition_if_small(docs.select("doc_id", "text")), model, threshold=0.5
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def whitened_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first 32 whitened components of each embedding, after quantizing it as floor(64 * x) + 1,000,000.

    `deviation` is exactly n^2 times the vector's squared distance from the mean, or null if that overflows a long.
    """
    finite_embeddings = read_table(spark, input_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantized = finite_embeddings.selectExpr(
        "vec_id",
        "transform(embedding, c -> try_add(floor(64 * double(c)), 1000000)) AS x",
    )
    whitening = Whitening(quantized, "x", components=32)
    moments = whitening.model.moments
    explained = F.lit(whitening.model.explained).cast("array<double>")

    n = F.lit(moments.weight).cast("long")
    origin, offsets = (
        F.lit(vector).try_cast("array<long>")
        for vector in (moments.origin, moments.offsets)
    )
    scaled = F.zip_with(
        "x", origin, lambda x, x0: F.try_multiply(n, F.try_subtract(x, x0))
    )
    centered = F.zip_with(scaled, offsets, lambda x, offset: F.try_subtract(x, offset))
    deviation = F.aggregate(
        centered,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    components = whitening.rows().select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return components.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(whitening.identity_error()).alias("identity_error"),
    )
