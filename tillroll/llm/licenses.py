"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import array_literal
from tillroll.llm.expressions import let
from tillroll.llm.license_rules import (
    LICENSE_LIST_PATTERN,
    LICENSE_KEYWORDS,
    NAMED_GRANT_PATTERN,
    RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_REPLACEMENTS,
    LICENSE_CATEGORIES,
    LicenseRule,
)
from tillroll.settings import validate_count

MAX_GAP = 2

_UNKNOWN_SENTENCE_ID = "?"
_KEYWORD_PATTERN = f"(?i){'|'.join(LICENSE_KEYWORDS)}"
# A full stop ends a sentence unless it follows "v" or a clause number. A line of only comment markers also ends one.
_SENTENCE_END_PATTERN = (
    r"[!?]\s|\.(?<!\b[vV]\.)(?<![\n*#/:][ \t]{0,8}[1-9]\.)\s|\n[ \t\r*#/;-]*+\n"
)


def scan_licenses(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Detect the licences in each row's full ``text``. Requires no shuffle and keeps all rows, including duplicates.

    Each sentence is normalised and matched against the known licence sentences. The rules are then applied in order to
    the sequence of sentence ids, allowing up to ``max_gap`` other sentences between consecutive sentences of a rule.
    Adds the following columns, replacing any with the same names:

    - ``license_sentences``: the ids of the recognised sentences, in order of appearance;
    - ``licenses``: the distinct licences in that order, as SPDX identifiers where the notice gives a version. Every
      licence in a list is included, whether or not the list offers a choice;
    - ``terms``: the strictest of their ``LICENSE_CATEGORIES``; 'reserved' if rights are reserved and no licence is
      granted; 'unclear' if there are licence sentences but no rule matches; otherwise 'none', including for null or
      empty text.
    """
    validate_count("max_gap", max_gap, 0)
    text = F.col("text").cast("string")
    sentences = F.when(
        text.rlike(_KEYWORD_PATTERN), F.split(text, _SENTENCE_END_PATTERN)
    ).otherwise(F.array().cast("array<string>"))
    sentence_ids = F.col("license_sentences")
    return (
        docs.withColumn(
            "license_sentences", F.flatten(F.transform(sentences, _identify_sentence))
        )
        .withColumn("licenses", _match_rules(sentence_ids, max_gap))
        .withColumn(
            "license_sentences", F.array_remove(sentence_ids, _UNKNOWN_SENTENCE_ID)
        )
        .withColumn("terms", _get_strictest_category(F.col("licenses"), sentence_ids))
    )


def normalise_sentence(sentence: Column) -> Column:
    """Lowercase a sentence, apply ``SPELLING_REPLACEMENTS``, and strip punctuation, comment markers and line breaks."""
    normalised = F.lower(sentence)
    for pattern, replacement in SPELLING_REPLACEMENTS.items():
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(normalised, r"(?<![0-9])\.|\.(?![0-9])", " "),
            "[^a-z0-9.]+",
            " ",
        )
    )


def _expand_license_lists(normalised: Column) -> Column:
    """Insert a grant phrase before each subsequent licence in a list such as "under MIT or GPL", so that all match."""
    expanded = F.regexp_replace(normalised, LICENSE_LIST_PATTERN, "$1 licensed under ")
    return F.when(normalised.rlike(NAMED_GRANT_PATTERN), expanded).otherwise(normalised)


def _identify_sentence(sentence: Column) -> Column:
    """Return the matching sentence ids. There may be several, because headers often run sentences together."""

    def match_patterns(normalised: Column) -> Column:
        positions = F.array(
            *(
                F.regexp_instr(normalised, F.lit(rf"\b(?:{pattern})\b"))
                for pattern in SENTENCE_PATTERNS.values()
            )
        )
        return let(positions, get_ordered_ids)

    def get_ordered_ids(positions: Column) -> Column:
        known_ids = array_literal(list(SENTENCE_PATTERNS), "string")
        match_positions = F.array_remove(F.array_distinct(positions), 0)
        matched_ids = F.transform(
            F.sort_array(match_positions),
            lambda pos: known_ids[F.array_position(positions, pos) - 1],
        )
        return F.when(F.size(match_positions) > 0, matched_ids)

    sentence_ids = let(
        let(normalise_sentence(sentence), _expand_license_lists), match_patterns
    )
    return F.coalesce(
        F.when(sentence.rlike(_KEYWORD_PATTERN), sentence_ids),
        F.lit([_UNKNOWN_SENTENCE_ID]),
    )


def _match_rules(sentence_ids: Column, max_gap: int) -> Column:
    """Find licences by serialising the ids as ``[a][?][b]`` and replacing each rule's matches with ``<licence>``."""

    def compile_rule(rule: LicenseRule) -> dict[str, str]:
        gap_pattern = rf"((?:\[[^\]]*\]){{0,{max_gap}}}?)"
        pattern = gap_pattern.join(
            re.escape(f"[{sentence_id}]") for sentence_id in rule.sentences
        )
        backreferences = "".join(f"${group}" for group in range(1, len(rule.sentences)))
        return {
            "first": f"[{rule.sentences[0]}]",
            "pattern": pattern,
            "replacement": f"<{rule.license}>{backreferences}",
        }

    def apply_rule(serialised: Column, rule: Column) -> Column:
        rewritten = F.regexp_replace(serialised, rule["pattern"], rule["replacement"])
        return F.when(serialised.contains(rule["first"]), rewritten).otherwise(
            serialised
        )

    rules = array_literal(
        [compile_rule(rule) for rule in RULES],
        "struct<first:string,pattern:string,replacement:string>",
    )
    serialised = F.concat(F.lit("["), F.array_join(sentence_ids, "]["), F.lit("]"))
    licenses = F.array_distinct(
        F.regexp_extract_all(
            F.aggregate(rules, serialised, apply_rule), F.lit("<([^>]*)>")
        )
    )
    return F.when(F.size(sentence_ids) > 0, licenses).otherwise(sentence_ids)


def _get_strictest_category(licenses: Column, sentence_ids: Column) -> Column:
    strictest = F.when(
        F.size(licenses) == 0,
        F.when(F.size(sentence_ids) > 0, "unclear").otherwise("none"),
    )
    for category in reversed(LICENSE_CATEGORIES):
        names = sorted({rule.license for rule in RULES if rule.terms == category})
        strictest = strictest.when(
            F.arrays_overlap(licenses, array_literal(names, "string")), category
        )
    return strictest.otherwise(RIGHTS_RESERVED)
