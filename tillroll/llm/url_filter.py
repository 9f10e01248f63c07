"""Allow or block URLs using explicit rules, falling back to learnt path templates when no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.literals import array_literal
from tillroll.llm.url_templates import TemplateTree
from tillroll.llm.urls import extract_host, extract_path

ALLOW, BLOCK = "allow", "block"
BLOCK_THRESHOLD = 0.7

# Keywords that indicate gambling, pharmacy, adult and link-farm pages.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict`` columns derived from ``url``.

    The longest matching rule applies; ties go to the longer host, then to 'block'. If no rule matches, a URL is blocked
    when its template's purity is at least ``block_threshold``. A null URL, or one without ``://``, gets an empty host
    and path and a null rule and purity, and is allowed, as are hosts not seen in training. Existing columns with the
    same names are overwritten, duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    url = F.col("url").cast("string")
    classified = tree.classify(
        pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    )
    model_verdict = F.when(F.col("purity") >= block_threshold, BLOCK).otherwise(ALLOW)
    return classified.withColumn(
        "rule", _find_longest_matching_rule(rules)
    ).withColumns(
        {
            "rule": F.concat("rule.host", "rule.path"),
            "verdict": F.coalesce("rule.verdict", model_verdict),
        }
    )


def label_by_words(pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Build training examples from unlabelled pages: ``url``, and ``bad``, true if ``html`` contains any keyword.

    These labels are noisy, so only templates with mostly bad pages are blocked. Null HTML gets a null label.
    """
    keyword_pattern = "|".join(rf"\Q{keyword}\E" for keyword in keywords) or "(?!)"
    return pages.select(
        "url", F.col("html").rlike(rf"(?i)\b(?:{keyword_pattern})\b").alias("bad")
    )


def _find_longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}, got {sorted(invalid_verdicts)}"
        )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_dicts = [
        rule._replace(host=rule.host.lower())._asdict() for rule in sorted_rules
    ]

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    return F.get(
        F.filter(
            array_literal(rule_dicts, "struct<verdict:string,host:string,path:string>"),
            matches_url,
        ),
        0,
    )
