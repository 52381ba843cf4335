"""Word segmentation of concatenated names such as `cheappills` using a unigram language model.

The model is an arbitrarily large table of word counts. It is joined to the substrings of the names and never broadcast.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from rackledger.llm.frames import map_rows
from rackledger.operators.skew import skew_join

# Letter runs longer than the 63-character DNS label limit are split into several names.
NAME = r"\p{L}{1,63}"
_UNKNOWN_LETTER_COST = log(10)


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return the `count` of each lowercased `word` in `text` across all rows."""
    return (
        df.select(explode(extract_letter_runs(text)).alias("word"))
        .groupBy("word")
        .count()
    )


def extract_letter_runs(text: Column) -> Column:
    """Extract lowercased runs of letters from `text`."""
    return regexp_extract_all(lower(text), lit(NAME), 0)


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct `name` into `words`. Out-of-vocabulary runs stay unsplit and are penalized by length."""
    total, max_word_length = word_counts.agg(
        F.sum("count"), F.max(F.length("word"))
    ).first()
    total, max_word_length = total or 1, max_word_length or 1
    starts = (
        names.select("name")
        .distinct()
        .withColumn("start", explode(sequence(lit(1), F.length("name"))))
    )
    lengths = sequence(
        lit(1), least(lit(max_word_length), F.length("name") - col("start") + 1)
    )
    substrings = transform(
        lengths, lambda length: substring("name", col("start"), length)
    )
    candidates = skew_join(
        starts.select("name", explode(substrings).alias("word")), word_counts, "word"
    )
    known_words = collect_set(when(isnotnull("count"), struct("word", "count"))).alias(
        "known"
    )

    def segment(name: str, words: list[str], counts: list[int]) -> tuple[list[str]]:
        return (viterbi_segment(name, dict(zip(words, counts)), total),)

    input_cols = ["name", "known.word", "known.count"]
    return map_rows(
        candidates.groupBy("name").agg(known_words),
        ["name"],
        input_cols,
        segment,
        "words array<string>",
    )


def word_cost(word: str, counts: dict[str, int], total: int) -> float:
    """Return a word's negative log probability. Out-of-vocabulary words are ten times less likely per letter."""
    return log(total + 1) + (
        -log(counts[word]) if word in counts else _UNKNOWN_LETTER_COST * len(word)
    )


def viterbi_segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Return the minimum-cost segmentation of `name` using the Viterbi algorithm."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end], counts, total), start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
