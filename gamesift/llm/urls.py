"""Filter pages by URL using allow and block rules, falling back to a trained model when no rule matches.

A URL's host runs from its first '://' to the next '/', '?' or '#', with A to Z lowercased, and its path from there to
the next '?' or '#'. Both are empty if the URL is null or has no '://'. Long URLs are not truncated.

A rule has a `host`, a `path` and a `verdict` of 'allow' or 'block'. It matches URLs on that host or its subdomains by
path prefix. The longest matching rule takes precedence, with ties broken by the longer host. A null rule path is
treated as empty, rules without a host or a valid verdict are ignored, and conflicting rules resolve to 'block'.
Matching uses equi-joins, so it scales to millions of rules.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.llm.documents import ascii_lower
from gamesift.llm.tasks import BATCH_SETTINGS, bounded_sample, workspace
from gamesift.llm.url_model import Features, UrlModel, fit_url_model
from gamesift.operators.frames import broadcast_if_small, with_column_evaluated_once
from gamesift.session import apply_default_settings
from gamesift.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
ADDRESS_COLUMNS = ["host", "path"]
BLOCK_THRESHOLD = 0.5


def train_url_model(labelled: DataFrame, max_examples: int = 20_000) -> UrlModel:
    """Train a model on `url` and `verdict` rows to predict the probability that a URL is blocked.

    At most `max_examples` distinct addresses are sampled by hash and collected. Rows without a host or a valid verdict
    are ignored, and the labels of duplicate addresses are averaged. With no examples, the model blocks nothing.
    """
    parsed = _parse_page_urls(
        labelled.select("url", "verdict").where(F.col("verdict").isin(ALLOW, BLOCK))
    )
    label = F.avg((F.col("row.verdict") == BLOCK).cast("double")).alias("label")
    addresses = parsed.where(F.col("host") != "").groupBy(*ADDRESS_COLUMNS).agg(label)
    examples = bounded_sample(addresses, ADDRESS_COLUMNS, max_examples).toArrow()
    features = Features.of(
        [examples[name].combine_chunks() for name in ADDRESS_COLUMNS]
    )
    return fit_url_model(features, np.asarray(examples["label"]))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel,
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matched `rule` (or null), `verdict` and `score`.

    If no rule matches, a URL is blocked when its model score is at least `threshold`. URLs without a host score 0.
    Null ids and duplicate rows are preserved, other columns are not read, and empty input produces no rows.
    """
    classified = _judged(pages.select("page_id", "url"), rules, model, threshold)
    return classified.select(
        "row.page_id", *ADDRESS_COLUMNS, "rule", "verdict", "score"
    )


def filter_allowed_pages(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel,
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return the rows that `classify_urls` allows, preserving all input columns regardless of their names."""
    return (
        _judged(pages, rules, model, threshold)
        .where(F.col("verdict") == ALLOW)
        .select("row.*")
    )


def _judged(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float
) -> DataFrame:
    apply_default_settings(pages.sparkSession, BATCH_SETTINGS)

    @F.arrow_udf("double")
    def score_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(Features.of([hosts, paths])))

    parsed = _parse_page_urls(pages)
    with_rules = parsed.join(
        _match_url_rules(parsed.select(*ADDRESS_COLUMNS), rules),
        ADDRESS_COLUMNS,
        "left",
    )
    scored = with_rules.withColumn(
        "score",
        F.when(F.col("host") != "", score_urls(*ADDRESS_COLUMNS)).otherwise(0.0),
    )
    model_verdict = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _parse_page_urls(pages: DataFrame) -> DataFrame:
    """Wrap each input row in a `row` struct and add the `host` and `path` parsed from its URL."""
    df = pages.select(F.struct("*").alias("row"))
    url = F.coalesce(F.col("row.url").cast("string"), F.lit(""))
    df = with_column_evaluated_once(
        df, "address", F.regexp_extract(url, "://([^?#]*+)", 1)
    )
    host = F.substring_index("address", "/", 1)
    return df.select(
        "row",
        ascii_lower(host).alias("host"),
        F.substr("address", F.length(host) + 1).alias("path"),
    )


def _match_url_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each distinct address that has a match.

    Each address is joined on its host and parent domains, with its path truncated to each domain's rule prefix lengths.
    """
    domain = ascii_lower(F.col("host")).alias("domain")
    prefix = F.coalesce("path", F.lit("")).alias("prefix")
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    strictest_verdict = (
        F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    with workspace(addresses.sparkSession, "url-rules") as scratch:
        rules = scratch.keep(
            valid_rules.groupBy(domain, prefix).agg(strictest_verdict), "rules"
        )
        max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
        prefix_lengths = broadcast_if_small(
            rules.select("domain", F.length("prefix").alias("length")).distinct()
        )
        label_indices = F.sequence(F.lit(-max_labels), F.lit(-1))
        host_suffixes = F.transform(
            label_indices,
            lambda idx: F.call_function(
                "substring_index", F.col("host"), F.lit("."), idx
            ),
        )
        matches = (
            addresses.withColumn("domain", F.explode(F.array_distinct(host_suffixes)))
            .join(prefix_lengths, "domain")
            .withColumn("prefix", F.left("path", "length"))
            .join(broadcast_if_small(rules), ["domain", "prefix"])
            .withColumn("rule", F.concat("domain", "prefix"))
        )
        longest_rule = F.max_by(
            F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("domain"))
        )
        best_matches = (
            matches.groupBy(*ADDRESS_COLUMNS)
            .agg(longest_rule.alias("ruling"))
            .select(*ADDRESS_COLUMNS, "ruling.*")
        )
        return materialize(best_matches, "url-rulings")
