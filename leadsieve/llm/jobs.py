"""Jobs that run each operator with its production settings over a directory of corpus tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.llm.decontamination import find_contamination
from leadsieve.llm.exact_dedup import find_exact_duplicates
from leadsieve.llm.mixing import plan_mix
from leadsieve.llm.near_dedup import find_near_duplicates
from leadsieve.llm.noisy_or import NoisyOrModel
from leadsieve.llm.surrogates import replace_personal_data
from leadsieve.llm.tables import read_corpus_table
from leadsieve.llm.token_counts import count_tokens
from leadsieve.llm.token_files import read_tokens, write_tokens
from leadsieve.llm.tokenizing import resolve_tokenizer_path
from leadsieve.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from leadsieve.llm.url_filter import apply_url_rules
from leadsieve.llm.warc import read_warc, write_warc
from leadsieve.sources.literals import create_literal_df
from leadsieve.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

SURROGATE_KEY_CONF = "spark.leadsieve.surrogates.secret"
DEMO_KEY = "for trials only"

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

SOURCE_WEIGHTS = (3, 1, 2)
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOKEN_COUNT_VOCABULARY = "piece_bpe_32k.model"


def personal_data_surrogates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Replace personal data in the documents with surrogates, using the session's `SURROGATE_KEY_CONF` key."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        logger.warning(
            "%s is not set, so surrogates are drawn with a publicly known key",
            SURROGATE_KEY_CONF,
        )
    return replace_personal_data(
        read_corpus_table(spark, corpus_dir, "documents"), (key or DEMO_KEY).encode()
    )


def warc_round_trip(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, corpus_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir, with_payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "file",
    )


def url_verdicts(
    spark: SparkSession, corpus_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by applying `URL_RULES` to its URL and its aliases."""
    rules = create_literal_df(
        spark, URL_RULES, "action string, host string, path string"
    )
    verdicts = apply_url_rules(
        read_corpus_table(spark, corpus_dir, "pages"), rules, redirects
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "inherited_rule"
    )


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_corpus_table(spark, corpus_dir, "documents"))


def plan_production_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size using `SOURCE_WEIGHTS`, sampling each document at most twice."""
    return plan_mix(documents, SOURCE_WEIGHTS, budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the production mix plan, with the number of words each document contributes in `taken`."""
    plan = plan_production_mix(read_corpus_table(spark, corpus_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether the document is retained."""
    return find_near_duplicates(read_corpus_table(spark, corpus_dir, "documents")).drop(
        "rows"
    )


def write_training_tokens(
    documents: DataFrame, output_dir: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Write the documents to token files, read them back and return each document's metadata."""
    spark = documents.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_tokens(
        documents,
        output_dir,
        resolve_tokenizer_path(tokenizer or TRAINING_TOKENIZER),
        END_ID,
    )
    return read_tokens(spark, output_dir, with_ids=False).drop("ids")


def token_file_round_trip(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Run `write_training_tokens` on all documents in the corpus."""
    return write_training_tokens(
        read_corpus_table(spark, corpus_dir, "documents"), output_dir, tokenizer
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_production_toxicity_model(
    documents: DataFrame, corpus_dir: str
) -> NoisyOrModel:
    """Fit the toxicity model on the documents using the labels in `corpus_dir`, excluding the holdout set."""
    return fit_toxicity(
        documents,
        read_corpus_table(documents.sparkSession, corpus_dir, "labels").filter(
            ~is_held_out()
        ),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    scored = score_toxicity(
        documents, fit_production_toxicity_model(documents, corpus_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "sentences"
    )


def unigram_token_counts(
    spark: SparkSession, corpus_dir: str, vocabulary: str = TOKEN_COUNT_VOCABULARY
) -> DataFrame:
    """Count the tokens in each document, using a SentencePiece file's pieces and scores as a unigram model."""
    return count_tokens(
        read_corpus_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_path(vocabulary),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a summary of the matched items and a contamination flag."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, corpus_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "spans",
    )
