"""Queries that apply the corpus operators, with production settings, to full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import merkle, urls
from closebell.llm.bpe import Vocabulary, with_decoded_text, with_token_ids
from closebell.llm.collocations import score_collocations, top_collocations
from closebell.llm.decontamination import with_contamination
from closebell.llm.language_id import fit_language_model, with_language
from closebell.llm.ngram_model import LookupStrategy, fit_ngram_model, with_ngram_score
from closebell.llm.packing import pack_pieces
from closebell.llm.phrases import phrase_counts
from closebell.llm.quality_classifier import fit_quality_model, with_quality
from closebell.llm.quality_rules import BASE_RULES, first_rejection, with_rule_verdicts
from closebell.llm.sharding import document_size, with_shards, write_shards
from closebell.llm.simhash import cluster_near_duplicates
from closebell.llm.tokens import tokenize_into_pieces, tokenizer_file
from closebell.llm.unigrams import BASELINE_COLUMNS, unigram_baseline
from closebell.session import materialize, resolve_output_dir

ROW_GROUP_BYTES = 128 << 20
SHARDS = 24
SEQUENCE_TOKENS = 2_048
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``. A single file no larger than a row group is repartitioned to avoid running in one task."""
    docs = read_table(spark, data_dir, "documents")
    if (
        len(docs.inputFiles()) == 1
        and docs.filter(F.col("_metadata.file_size") > ROW_GROUP_BYTES).isEmpty()
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds``. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on ``labels.quality`` for three quarters of the documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    return with_quality(docs, model).select("doc_id", held_out(4), "score", "predicted")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to ``shards`` as 24 size-balanced shards and return metadata for each written row.

    The split dimensions are text length, line count and bytes per character. Unlike source or language label, these
    are always identical for duplicate texts, so duplicates share a shard.
    """
    char_count = F.length("text")
    newline_count = F.regexp_count("text", F.lit("\n"))
    dimensions = [
        F.log1p(char_count),
        F.log1p(newline_count),
        F.try_divide(F.octet_length("text"), char_count),
    ]
    sharded = with_shards(read_table(spark, data_dir, "documents"), dimensions, SHARDS)
    return write_shards(
        sharded, f"{resolve_output_dir(spark, output_dir)}/shards"
    ).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and plan how to pack their pieces into as few 2,048-token sequences as possible."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and split their token ids into pieces of at most ``SEQUENCE_TOKENS``."""
    return tokenize_into_pieces(
        docs, tokenizer_file(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a sequence. Token ids are replaced with a checksum to avoid shuffling them."""
    pieces = document_pieces(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document and their positions, allowing edits to 20% of an item's words."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    annotated = with_contamination(
        docs, read_table(spark, data_dir, "benchmark"), keep_text=False
    )
    return annotated.select(
        "doc_id", "contaminated", F.size("matches").alias("n_matches"), "matches"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, host_labels: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a classifier on the words in the URL.

    The lexicon is built from the pages' own text, and the model is trained on the hosts in ``host_labels``. Without
    that table, URLs with a blocklisted word in the host are labelled blocked, so it learns little beyond the blocklist.
    """
    pages = read_table(spark, data_dir, "pages")
    lexicon = urls.build_lexicon(
        pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    )
    segmented = materialize(
        urls.with_url_words(pages.select("page_id", "url"), lexicon)
    )
    if host_labels is None:
        model = urls.fit_url_model(segmented, urls.has_blocked_word())
    else:
        model = urls.fit_url_model(
            urls.with_host_labels(segmented, host_labels), F.col("blocked")
        )
    verdicts = urls.with_url_verdicts(segmented, URL_RULES, model)
    host_words = F.array_join("host_words", " ").alias("host_words")
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_score", host_words
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, route: LookupStrategy | None = None
) -> DataFrame:
    """Score every document with a bigram model and a unigram baseline, both trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    train_docs = docs.filter(~held_out(7))
    scored = unigram_baseline(
        with_ngram_score(docs, fit_ngram_model(train_docs), route), train_docs
    )
    return scored.select("doc_id", held_out(7), *BASELINE_COLUMNS, "score")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on ``lang`` for three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    predictions = with_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out(4)))
    )
    return predictions.select("doc_id", held_out(4), "lang_pred", "score")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's measures, whether it fails either base rule, and whether it passes the full cascade."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    base_rejection = first_rejection(
        BASE_RULES, {name: F.col(name) for name in REPORTED_MEASURES}
    )
    verdicts = with_rule_verdicts(docs, report=REPORTED_MEASURES)
    return verdicts.select(
        "doc_id",
        *REPORTED_MEASURES,
        base_rejection.isNotNull().alias("base_failed"),
        "kept",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two or three words, among those occurring at least 10 times."""
    top_phrases = top_collocations(
        score_collocations(phrase_counts(read_documents(spark, data_dir)))
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def manifest_audit(expected_docs: DataFrame, actual_docs: DataFrame) -> DataFrame:
    """Build a Merkle manifest of ``expected_docs`` and verify each document's copy in ``actual_docs`` against it."""
    audited = merkle.audit_documents(
        actual_docs, merkle.build_manifest(expected_docs)
    ).filter("leaf is not null")
    proof = merkle.proof_digest("proof").alias("proof_sha256")
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning hashes of the token ids and decoded text."""
    vocabulary = Vocabulary.read(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    encoded = with_token_ids(
        read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    return with_decoded_text(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
