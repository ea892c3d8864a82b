"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``benchmark`` as ``<name>.parquet``. Queries that can be
expressed in DuckDB SQL are followed by a reference query, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.llm.decontamination import find_contamination
from ridelog.llm.exact_dedup import find_exact_duplicates
from ridelog.llm.language import identify_languages, train_language_model
from ridelog.llm.line_dedup import drop_repeated_lines
from ridelog.llm.mixing import Curriculum, plan_mix
from ridelog.llm.segmentation import count_words
from ridelog.llm.sharding import assign_shards, record_bytes
from ridelog.llm.simhash import find_near_duplicates
from ridelog.llm.toxicity import score_toxicity, train_toxicity
from ridelog.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, extract_visible_text
from ridelog.sources.datasets import read_dataset

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
BENCHMARK = "benchmark"

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# Sources get average weights of 5, 2 and 1, round-robin. The mix starts more uniform and ends more concentrated.
CURRICULUM = Curriculum(
    schedules=[(4, 5, 6), (2, 2, 2), (1.5, 1, 0.5)], budget=1.0, max_epochs=3
)
NUM_SHARDS = 40
SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
WINDOW_WORDS = 10
MIN_LINE_LENGTH = 10


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five label folds from training."""
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    is_held_out = _assign_fold(5) == 0
    model = train_toxicity(
        docs, read_dataset(spark, data_dir, LABELS).filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_toxicity(docs.select("doc_id", "text"), model)
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in the group as kept."""
    return find_exact_duplicates(
        read_dataset(spark, data_dir, DOCUMENTS), keep="largest"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block decision per page, segmenting hostnames with a vocabulary built from the page text."""
    pages_df = read_dataset(spark, data_dir, PAGES)
    return filter_urls(
        pages_df.select("page_id", "url"),
        URL_RULES,
        count_words(pages_df, extract_visible_text("html")),
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions under the curriculum."""
    return plan_mix(read_dataset(spark, data_dir, DOCUMENTS), CURRICULUM)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are contiguous id ranges of roughly equal byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sizes_df = read_dataset(spark, data_dir, DOCUMENTS).select(
        "doc_id", record_bytes("text").alias("size"), checksum
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(sizes_df, NUM_SHARDS, "size", ["doc_id"]).select(
        *sizes_df.columns, strategy, "shard", "slot", grown_shard
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines against documents with smaller ids, returning line counts and a hash of the remaining text."""
    deduplicated_df = drop_repeated_lines(
        read_dataset(spark, data_dir, DOCUMENTS).select("doc_id", "text"),
        MIN_LINE_LENGTH,
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
judged AS (
    SELECT *, length(key) >= {MIN_LINE_LENGTH} AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of three folds from training."""
    docs = read_dataset(spark, data_dir, DOCUMENTS)
    is_held_out = _assign_fold(3) == 1
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_held_out))
    )
    n_segments = F.size("segments").alias("n_segments")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_segments
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    return find_near_duplicates(
        read_dataset(spark, data_dir, DOCUMENTS), SHINGLE_WORDS, HAMMING_RADIUS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matching items."""
    docs = read_dataset(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return find_contamination(
        docs, read_dataset(spark, data_dir, BENCHMARK), WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = rf"coalesce(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), {WINDOW_WORDS}) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, count(DISTINCT item) AS hit_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(hit_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit_words IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
