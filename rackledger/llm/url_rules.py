"""Longest-match lookup of URL allow and block rules, from a short rule list or a blocklist of any size."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from rackledger.llm.frames import evaluate_once, checkpoint_to_table
from rackledger.operators.skew import skew_join


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


Rules = Sequence[UrlRule] | DataFrame


def match_url_rules(urls: DataFrame, rules: Rules) -> DataFrame:
    """Add a `fit` struct with the longest `rule` matching `host` and `path` and its `verdict`, or null if none matches.

    Block rules win ties. A sequence of rules is inlined in the query plan and needs no shuffle. Pass large rule sets
    as a DataFrame with the columns of `UrlRule`, which is joined. In that case a null path defaults to `/`, rows with
    a null host or verdict are dropped, and duplicate rows and extra columns are ignored.
    """
    if isinstance(rules, DataFrame):
        return skew_join(
            urls,
            _match_rules_by_join(urls.select("host", "path"), rules),
            ["host", "path"],
        )
    return urls.withColumn("fit", _match_literal_rules(rules))


def _match_literal_rules(rules: Sequence[UrlRule]) -> Column:
    match_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        match_exprs.append(
            when(
                is_match,
                struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `fit` struct for each distinct URL that matches a rule.

    A URL is never joined to every rule for its host. It looks up one path prefix per distinct prefix length among
    its domains' rules, so the join stays cheap even if one site has most of the pages and most of the rules.
    """
    prefix = coalesce("path", lit("/")).alias("prefix")
    rules = checkpoint_to_table(
        rules.select("verdict", col("host").alias("domain"), prefix)
        .dropna()
        .distinct(),
        "rules",
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    def get_domain_suffixes(labels: Column) -> Column:
        label_counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            label_counts, lambda count: array_join(F.slice(labels, -count, count), ".")
        )

    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    url_domains = urls.withColumn(
        "domain", explode(evaluate_once(split("host", r"\."), get_domain_suffixes))
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    candidates = skew_join(url_domains, prefix_lengths, "domain", "inner").withColumn(
        "length", explode(valid_lengths)
    )
    url_prefixes = candidates.select(
        "host", "path", "domain", left("path", "length").alias("prefix")
    )
    rule = concat("domain", "prefix")
    longest_match = max_by(
        struct(rule.alias("rule"), "verdict"),
        struct(F.length(rule), "verdict", "domain"),
    )
    return (
        skew_join(url_prefixes, rules, ["domain", "prefix"], "inner")
        .groupBy("host", "path")
        .agg(longest_match.alias("fit"))
    )
