"""Cluster errors that match no repair rule into families and suggest a phrase for a new rule per family.

Template tokens are separated from variable tokens, such as identifiers, by frequency, as in Vaarandi,
"A Data Clustering Algorithm for Mining Patterns from Event Logs" (2003). Similar templates are then grouped
by a shared blocking key, which covers every message without pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    length,
    lit,
    max_by,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeferry.functions.failure_rules import (
    extract_static_fragments,
    match_repair_rule,
)
from lakeferry.operators.attempts import deduplicate_attempts, failed
from lakeferry.operators.graphs import connected_groups
from lakeferry.operators.skew import salted_join, with_group_aggregates
from lakeferry.workspace import materialize

# Two templates that differ by one word are linked only if they share at least this many other words.
MIN_SHARED_WORDS = 3
MAX_PHRASE_WORDS = 8


def cluster_errors(
    outcomes: DataFrame, max_phrase_words: int = MAX_PHRASE_WORDS
) -> DataFrame:
    """Return one row per error family, keyed by its lowest attempt ID, with its size and a suggested ``phrase``.

    Each full error message is reduced to its static fragments by removing paths and numbers. Messages that
    differ only in variable tokens and at most one other word each form a family. The suggested phrase is the
    n-gram of up to ``max_phrase_words`` words that best distinguishes the family from the others. ``coverage``
    is the fraction of the family's failures that contain the phrase, and ``precision`` is the fraction of
    unmatched failures containing it that belong to the family. A family with no static words has no phrase.
    """
    unmatched = outcomes.filter(failed() & (match_repair_rule("error_reason") == 0))
    attempts = materialize(
        deduplicate_attempts(
            unmatched,
            "full_name",
            extract_static_fragments("error_reason").alias("passages"),
        )
    )
    messages = attempts.groupBy("passages").agg(
        F.min("attempt_id").alias("wording"),
        count("*").alias("failures"),
        F.min("full_name").alias("first_table"),
        F.max("full_name").alias("last_table"),
    )
    components = connected_groups(
        _link_similar_templates(_normalize_messages(messages))
    ).toDF("wording", "group")
    members = materialize(
        messages.join(components, "wording", "left").select(
            coalesce("group", "wording").alias("family"), "passages", "failures"
        )
    )
    family_sizes = (
        salted_join(attempts, members.select("passages", "family"), ["passages"])
        .groupBy("family")
        .agg(count("*").alias("failures"), count_distinct("full_name").alias("tables"))
    )
    return family_sizes.join(
        _select_best_phrases(members, max_phrase_words), "family", "left"
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Return each message's template in ``message``: the hashes of its distinct words, excluding variable tokens.

    A word found in only one table's errors is treated as variable, unless such words make up half or more of the message.
    """
    distinct_words = array_distinct(
        flatten(transform("passages", lambda fragment: split(fragment, " ")))
    )
    words = messages.select(
        "wording", "first_table", "last_table", explode(distinct_words).alias("word")
    )
    is_common = (F.min("first_table") != F.max("last_table")).alias("is_common")
    word_hash = xxhash64("word")
    # Each list collects the words of a single message, so its size is bounded by the message length.
    all_words = collect_list(word_hash)
    common_words = collect_list(when(col("is_common"), word_hash))
    template = when(
        2 * F.size(common_words) > F.size(all_words), common_words
    ).otherwise(all_words)
    return (
        with_group_aggregates(words, ["word"], is_common)
        .groupBy("wording")
        .agg(template.alias("message"))
    )


def _link_similar_templates(templates: DataFrame) -> DataFrame:
    """Link each message to the first one with a matching template, allowing each side to drop one word."""
    full_hash = aggregate(
        "message",
        lit(0).cast("bigint"),
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
    )
    can_drop_word = F.size("message") > MIN_SHARED_WORDS
    leave_one_out_hashes = transform(
        "message", lambda word_hash: col("whole").bitwiseXOR(word_hash)
    )
    blocking_keys = array_append(
        when(can_drop_word, leave_one_out_hashes).otherwise(array()), col("whole")
    )
    keyed = materialize(
        templates.withColumn("whole", full_hash).select(
            "wording", explode(blocking_keys).alias("key")
        )
    )
    return with_group_aggregates(
        keyed, ["key"], F.min("wording").alias("first")
    ).select("wording", "first")


def _select_best_phrases(members: DataFrame, max_words: int) -> DataFrame:
    """Select each family's phrase with the highest F1 score of coverage and precision, preferring the longest on ties."""
    phrases = (
        members.select(
            "family",
            "failures",
            explode(_extract_phrases(col("passages"), max_words)).alias("phrase"),
        )
        .groupBy("family", "phrase")
        .agg(F.sum("failures").alias("hits"))
    )
    phrase_stats = salted_join(
        with_group_aggregates(phrases, ["phrase"], F.sum("hits").alias("all_hits")),
        members.groupBy("family").agg(F.sum("failures").alias("size")),
        ["family"],
        weigh=members,
    )
    hits = col("hits")
    size = col("size")
    all_hits = col("all_hits")
    candidate = struct(
        "phrase", (hits / size).alias("coverage"), (hits / all_hits).alias("precision")
    )
    rank_key = struct(hits / (size + all_hits), length("phrase"), "phrase")
    return (
        phrase_stats.groupBy("family")
        .agg(max_by(candidate, rank_key).alias("best"))
        .select("family", "best.*")
    )


def _extract_phrases(fragments: Column, max_words: int) -> Column:
    """Return the distinct n-grams of up to ``max_words`` words in the fragments."""
    text = array_join(fragments, "\n")
    # The lookahead allows overlapping matches: an n-gram starts at every word followed by enough words.
    patterns = (
        rf"(?<!\S)(?=(\S++(?: \S++){{{extra_words}}}))"
        for extra_words in range(max_words)
    )
    return array_distinct(
        concat(*(regexp_extract_all(text, lit(pattern), 1) for pattern in patterns))
    )
