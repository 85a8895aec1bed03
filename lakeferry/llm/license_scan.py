"""Licence notice detection with a positional inverted index, using only DataFrame functions.

Template words are weighted by their inverse document frequency (IDF) in the corpus, and each template is indexed by
its highest-IDF words. Each indexed word in a document yields one candidate start position per posting. Candidates
supported by enough words are scored and checked for the template's key phrases. The index is a literal in the query
plan, so each document is scanned within its own row, without a shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_union,
    col,
    concat_ws,
    explode_outer,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lakeferry.llm.documents import sanitize_text
from lakeferry.llm.license_templates import BASE_PHRASES, NOTICES, Template

# Non-alphanumeric ASCII characters delimit words. Listing them individually lets Java test them with a single lookup.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# The Kelvin sign is the only non-ASCII character that lowercases to a plain ASCII letter.
KELVIN_SIGN = "\N{KELVIN SIGN}"

POSTINGS_PER_TEMPLATE = 8
MIN_MATCHING_WORDS = 2

POSTINGS_TYPE = "map<string, array<struct<template: int, position: int>>>"
TEMPLATES_TYPE = """array<struct<
    label: string, words: array<string>, weights: array<double>, key_phrases: array<string>, agreeing: int, slack: int
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each row for licence notices, returning ``doc_id``, ``n_words`` and all ``matches`` in text order.

    Each match has a ``template`` index, a ``label``, a ``start`` (the zero-based word offset where the unmodified
    notice would begin) and a ``score`` (the fraction of the template's IDF weight matched, at least ``min_score``).
    Templates without key phrases require an exact match of consecutive words. Matching is case-insensitive for A-Z.
    Null or empty texts have no words and no matches. IDs are passed through, so they may be null or duplicated.
    """
    lowercase_text = lower(
        replace(sanitize_text(), lit(KELVIN_SIGN), lit("\N{REPLACEMENT CHARACTER}"))
    )
    tokenized_df = docs.select(
        "doc_id",
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )
    idf = _compute_idf(
        tokenized_df,
        {word for template in templates for word in _split_words(template.text)},
    )
    template_records = from_json(
        lit(json.dumps([_build_template_record(t, idf) for t in templates])),
        TEMPLATES_TYPE,
    )

    def has_enough_hits(candidate: Column, index: Column) -> Column:
        """Keep the first of each long enough run of identical candidates, which are adjacent after sorting."""
        last_index = index + template_records[candidate["template"]]["agreeing"] - 1
        return candidate.eqNullSafe(get("places", last_index)) & ~candidate.eqNullSafe(
            get("places", index - 1)
        )

    def is_distinct_match(match: Column, index: Column) -> Column:
        """Deduplicate nearby matches of a template, since one reworded notice can yield several start positions."""
        previous = get("verified", index - 1)
        is_close = (
            match["start"] - previous["start"]
            <= template_records[match["template"]]["slack"]
        )
        return ~(match["template"].eqNullSafe(previous["template"]) & is_close)

    candidates = transform(
        F.filter("places", has_enough_hits),
        lambda c: _verify_match(c, template_records[c["template"]]),
    )
    return (
        tokenized_df.withColumn(
            "places", _find_candidate_positions(_build_inverted_index(templates, idf))
        )
        .withColumn(
            "verified", F.filter(candidates, lambda match: match["score"] >= min_score)
        )
        .withColumn("matches", sort_array(F.filter("verified", is_distinct_match)))
        .select("doc_id", size("words").cast("long").alias("n_words"), "matches")
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _compute_idf(tokenized_df: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word in ``vocabulary``. An empty-string sentinel counts all documents."""
    terms = array_union(
        F.filter("words", lambda word: word.isin(*vocabulary)), lit([""])
    )
    doc_counts = dict(
        tokenized_df.select(explode_outer(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((doc_counts.get("", 0) + 2) / (doc_counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_template_record(template: Template, idf: dict[str, float]) -> dict:
    words = _split_words(template.text)
    return {
        "label": template.label,
        "words": words,
        "weights": [idf[word] / sum(map(idf.get, words)) for word in words],
        "key_phrases": [
            f" {' '.join(_split_words(phrase))} "
            for phrase in template.key_phrases or [template.text]
        ],
        "agreeing": min(MIN_MATCHING_WORDS, len(words)),
        # Maximum shift in word position allowed for insertions and deletions.
        "slack": len(words) // 2 if template.key_phrases else 0,
    }


def _build_inverted_index(
    templates: Sequence[Template], idf: dict[str, float]
) -> dict[str, list[dict]]:
    """Index each template by its rarest words, plus the rarest in its first key phrase, which every match contains."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = _split_words(template.text)
        rarest = sorted(words, key=idf.get, reverse=True)[:POSTINGS_PER_TEMPLATE]
        required = sorted(
            _split_words(" ".join(template.key_phrases[:1])), key=idf.get, reverse=True
        )[:MIN_MATCHING_WORDS]
        for position, word in enumerate(words):
            if word in rarest + required:
                postings[word].append({"template": template_id, "position": position})
    return postings


def _find_candidate_positions(postings: dict[str, list[dict]]) -> Column:
    """Return sorted (template, start) candidates, one per posting of each indexed word in a document."""
    index = from_json(lit(json.dumps(postings)), POSTINGS_TYPE)
    words = col("words")
    hits = array_compact(
        transform(words, lambda word, position: when(word.isin(*postings), position))
    )

    def get_candidates(hit: Column) -> Column:
        return transform(
            index[words[hit]],
            lambda posting: struct(
                posting["template"].alias("template"),
                (hit - posting["position"]).alias("start"),
            ),
        )

    return sort_array(flatten(transform(hits, get_candidates)))


def _verify_match(candidate: Column, template: Column) -> Column:
    """Score a candidate against its template and return a match struct. The score is null if a key phrase is missing."""
    start = greatest(candidate["start"] - template["slack"], lit(0))
    span = F.slice(
        "words",
        start + 1,
        candidate["start"] + size(template["words"]) + template["slack"] - start,
    )
    span_text = concat_ws(" ", lit(""), span, lit(""))
    matched_weights = zip_with(
        template["words"],
        template["weights"],
        lambda word, weight: weight * array_contains(span, word).cast("int"),
    )
    score = F.round(
        aggregate(matched_weights, lit(0.0), lambda acc, weight: acc + weight), 9
    )
    return struct(
        greatest(candidate["start"], lit(0)).cast("long").alias("start"),
        candidate["template"].alias("template"),
        template["label"].alias("label"),
        when(
            forall(template["key_phrases"], lambda phrase: span_text.contains(phrase)),
            score,
        ).alias("score"),
    )
