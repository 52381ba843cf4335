"""Rule-based URL classification, falling back to naive Bayes over the words in the host and path."""

from collections.abc import Collection
from dataclasses import dataclass
from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    translate,
    unhex,
    when,
)

from rackledger.llm.frames import checkpoint_to_table
from rackledger.llm.segmentation import count_words, extract_letter_runs, segment_names
from rackledger.llm.url_rules import Rules, match_url_rules
from rackledger.operators.skew import skew_join

# Keywords that indicate gambling, drug, adult and advertising sites.
SPAM_WORDS = (
    "ads",
    "adserver",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "lottery",
    "payday",
    "pills",
    "poker",
    "porn",
    "roulette",
    "viagra",
    "warez",
    "xxx",
)


def url_host() -> Column:
    """Extract the host of `url`, from the first `://` to `/`, `?` or `#`, with A-Z lowercased; empty without `://`."""
    return translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Extract the path of `url`, from the end of the host to `?` or `#`; empty without `://`."""
    return _url_part(2)


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)


def _url_tokens() -> Column:
    return extract_letter_runs(concat_ws(" ", _url_part(1), _url_part(2)))


def count_page_words(pages: DataFrame) -> DataFrame:
    """Count words for segmentation, using the text of `html` and the hyphen-delimited words in `url`.

    Other URL tokens are excluded: they may be concatenated words, which would never be split once counted.
    """
    hyphenated = regexp_extract_all(
        "url", lit(r"(?<=-)\p{L}+|(?<!\p{L})\p{L}++(?=-)"), 0
    )
    return count_words(
        pages, concat_ws(" ", regexp_replace("html", "<[^<>]*>", " "), hyphenated)
    )


def label_by_keywords(
    pages: DataFrame, keywords: Collection[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled corpus: a `url` is `blocked` if any of its tokens is in `keywords`."""
    return pages.select(
        "url", arrays_overlap(_url_tokens(), lit(list(keywords))).alias("blocked")
    )


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes model: word counts for segmentation, a log-odds `weight` of blocking per `word`, and prior log odds."""

    word_counts: DataFrame
    weights: DataFrame
    prior: float


def train_url_model(
    labelled: DataFrame, word_counts: DataFrame, *, smoothing: float = 1.0
) -> UrlModel:
    """Fit a multinomial naive Bayes model on the `url` and `blocked` columns of all rows.

    Each class is smoothed towards the pooled word frequencies with a total pseudocount of `smoothing`; uniform additive
    smoothing would bias all rare words towards the minority class. Null labels are dropped, and duplicate rows all
    count. If no rows are labelled as blocked, the model blocks nothing.
    """
    word_counts = checkpoint_to_table(word_counts, "words")
    tokens = labelled.filter(isnotnull("blocked")).select(
        "blocked", explode(_url_tokens()).alias("name")
    )
    count_exprs = [
        count_if("blocked").alias("bad"),
        count_if(~col("blocked")).alias("good"),
    ]
    token_class_counts = checkpoint_to_table(
        tokens.groupBy("name").agg(*count_exprs), "names"
    )
    words = token_class_counts.join(
        segment_names(token_class_counts, word_counts), "name"
    ).withColumn("word", explode("words"))
    sum_exprs = [
        coalesce(F.sum(label), lit(0)).alias(label) for label in ("bad", "good")
    ]
    word_class_counts = checkpoint_to_table(
        words.groupBy("word").agg(*sum_exprs), "classes"
    )
    word_totals = word_class_counts.agg(*sum_exprs).first()
    url_totals = labelled.agg(*count_exprs).first()

    def log_likelihood(label: str) -> Column:
        pooled_frequency = (col("bad") + col("good")) / max(
            word_totals.bad + word_totals.good, 1
        )
        return F.log(
            (col(label) + smoothing * pooled_frequency)
            / (word_totals[label] + smoothing)
        )

    weight = (
        log_likelihood("bad") - log_likelihood("good") if url_totals.bad else lit(0.0)
    )
    return UrlModel(
        word_counts,
        word_class_counts.select("word", weight.alias("weight")),
        log((url_totals.bad + 1) / (url_totals.good + 1)),
    )


def classify_urls(pages: DataFrame, rules: Rules, model: UrlModel) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict`, and the model's `log_odds` of being blocked.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the model blocks when the
    log odds are above 0; out-of-vocabulary words are ignored. Each distinct token is segmented once and each distinct
    URL is scored once, so a heavily skewed host adds no cost beyond its row count.

    A null URL or one without `://` has an empty host and path, and gets the prior. Long URLs are not truncated.
    Duplicate rows and null ids are preserved. Other columns are ignored. Empty input gives an empty result.
    """
    urls = pages.select(
        "page_id",
        url_host().alias("host"),
        url_path().alias("path"),
        _url_tokens().alias("names"),
    )
    urls = checkpoint_to_table(
        urls.withColumn("digest", unhex(sha2(array_join("names", " "), 256))), "urls"
    )
    tokens = (
        urls.select("digest", "names")
        .distinct()
        .select("digest", explode("names").alias("name"))
    )
    words = segment_names(tokens, model.word_counts).select(
        "name", explode("words").alias("word")
    )
    # Sum the weights as decimals so that the result does not depend on aggregation order.
    word_weights = skew_join(words, model.weights, "word", "inner")
    token_weights = word_weights.groupBy("name").agg(
        F.sum(col("weight").cast("decimal(8, 5)")).alias("weight")
    )
    url_weights = (
        skew_join(tokens, token_weights, "name", "inner")
        .groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
    )

    log_odds = coalesce(col("weight").cast("double"), lit(0.0)) + model.prior
    scored = match_url_rules(skew_join(urls, url_weights, "digest"), rules).withColumn(
        "log_odds", log_odds
    )
    verdict = coalesce(
        "fit.verdict", when(col("log_odds") > 0, "block").otherwise("allow")
    ).alias("verdict")
    return scored.select("page_id", "host", "path", "fit.rule", verdict, "log_odds")
