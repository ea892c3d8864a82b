"""URL filtering with allow/block rules, falling back to naive Bayes when no rule matches.

Host names are segmented into words, so what the model learns from ``casinoroyal`` generalises to ``bestcasino``. The
classifier is multinomial naive Bayes over host words and path tokens, trained on all URLs that match a rule or have a
label. Tokens are hashed into 2^20 buckets, which caps the broadcast model at 8 MB.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.rows import field, pack, unpack
from ridelog.llm.segmentation import segment_names
from ridelog.operators.skew import join_lookup
from ridelog.scratch import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

_NUM_BUCKETS = 1 << 20
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w{1,8};"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A ``verdict`` for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    word_counts: DataFrame,
    *,
    threshold: float = 0.5,
    smoothing: float = 1.0,
    url_col: str = "url",
    label_col: str | None = None,
) -> DataFrame:
    """Classify each row's URL as allowed or blocked, adding or replacing six columns:

    - ``host``: the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``.
    - ``path``: the text after the host up to ``?`` or ``#``. Host and path are empty if the URL is null or lacks ``://``.
    - ``rule``: host and path of the longest matching rule, or null. Ties go to the longer host, then to ``block``.
    - ``verdict``: the rule's verdict if any; otherwise ``block`` if ``block_score > threshold``, else ``allow``.
    - ``block_score``: the classifier's probability of ``block``.
    - ``host_words``: the words the host was segmented into.

    All rows are preserved, and duplicate rows each count as a training example. Unless both classes have examples,
    every score is 0.5.

    Args:
        word_counts: Vocabulary (``word``, ``count``) for host segmentation, as returned by ``count_words``.
        smoothing: Additive smoothing applied to the per-class count of every known token.
        label_col: Column of training labels (``allow``, ``block`` or null) that override rule-derived labels.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    url = F.coalesce(field(url_col), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )
    parsed = pack(pages).withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    hosts = segment_names(parsed.select(F.col("host").alias("name")), word_counts).toDF(
        "host", "host_words"
    )
    features_df = join_lookup(parsed, materialize_as_parquet(hosts), ["host"], "left")
    features_df = features_df.withColumns(
        {"fitting": _match_rule(rules), "tokens": _hashed_tokens()}
    )

    rule_verdict = F.col("fitting.verdict")
    label = F.coalesce(field(label_col), rule_verdict) if label_col else rule_verdict
    model = pages.sparkSession.sparkContext.broadcast(
        _fit_naive_bayes(features_df.select(label.alias("label"), "tokens"), smoothing)
    )

    @F.arrow_udf("double")
    def block_score(tokens: pa.Array) -> pa.Array:
        prior, weights = model.value
        row_ids = pc.list_parent_indices(tokens).to_numpy()
        buckets = tokens.flatten().to_numpy()
        return pa.array(
            np.exp(
                -np.logaddexp(
                    0, -prior - np.bincount(row_ids, weights[buckets], len(tokens))
                )
            )
        )

    scored = features_df.withColumn("block_score", block_score("tokens"))
    prediction = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {"rule": F.col("fitting.rule"), "verdict": F.coalesce(rule_verdict, prediction)}
    )
    return unpack(
        classified, "host", "path", "rule", "verdict", "block_score", "host_words"
    )


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles, tags and entities from HTML. The result is approximate but sufficient for word counts."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def _match_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _hashed_tokens() -> Column:
    """Hash host words and path tokens (runs of letters or digits) into buckets. All numbers map to the same token."""
    path_tokens = F.regexp_extract_all(
        F.regexp_replace(F.lower("path"), r"\d+", "0"), F.lit(r"\p{L}+|0"), 0
    )

    def hash_to_buckets(tokens: Column, namespace: str) -> Column:
        return F.transform(
            tokens,
            lambda token: F.pmod(
                F.xxhash64(F.lit(namespace), token), F.lit(_NUM_BUCKETS)
            ),
        )

    return F.concat(
        hash_to_buckets(F.col("host_words"), "host"),
        hash_to_buckets(path_tokens, "path"),
    )


def _fit_naive_bayes(examples: DataFrame, smoothing: float) -> tuple[float, np.ndarray]:
    """Return the prior log odds of ``block`` and each bucket's log-likelihood ratio, which is 0 for unseen buckets."""
    # Append a sentinel bucket to every example to get the class counts in the same pass.
    buckets = examples.filter(F.col("label").isin(ALLOW, BLOCK)).select(
        "label",
        F.explode(F.array_append("tokens", F.lit(_NUM_BUCKETS).cast("long"))).alias(
            "bucket"
        ),
    )
    count_exprs = [
        F.count_if(F.col("label") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    bucket_counts = (
        buckets.groupBy("bucket").agg(*count_exprs).toArrow().sort_by("bucket")
    )
    bucket_ids, allow_counts, block_counts = (
        column.to_numpy() for column in bucket_counts.columns
    )
    weights = np.zeros(_NUM_BUCKETS)
    if not (allow_counts.any() and block_counts.any()):
        return 0.0, weights
    smoothed_allow = allow_counts[:-1] + smoothing
    smoothed_block = block_counts[:-1] + smoothing
    weights[bucket_ids[:-1]] = np.log(smoothed_block / smoothed_block.sum()) - np.log(
        smoothed_allow / smoothed_allow.sum()
    )
    return float(np.log(block_counts[-1] / allow_counts[-1])), weights
