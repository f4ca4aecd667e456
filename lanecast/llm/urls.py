"""Filter URLs by explicit rules and learned host reputation, using only Spark SQL functions.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on its registered
domain's rate, the domain's on its suffix's rate, and the suffix's on the global rate. Prior strengths are estimated
from the data (empirical Bayes): the more siblings vary beyond chance, the weaker their parent's prior. A host is
blocked only when the lower bound of its posterior exceeds the threshold, so a single bad page is not enough. Where
host rates correlate with their domains', a new host of a bad domain is blocked from the start.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from lanecast.llm.corpus import PAGES, ascii_lower, prevent_inlining, materialise


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host followed by the path, e.g. ``example.com/de/``."""
        return self.host + self.path


CRAWL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Public suffixes with two labels. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)
# Words that mark a page as gambling, drug or adult spam.
SPAM_TERMS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "viagra",
)

# Prior strength as a pseudo-count of pages: its bounds, and the default when there are no siblings to estimate it from.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 10.0
_HOST_LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return each ``host`` with its posterior bad-page rate (``bad_share``) and lower bound (``bad_share_bound``).

    ``is_bad`` is null for unlabelled pages. The bound approximates the beta quantile with the Wilson score interval.
    Pages without a host are excluded from both the estimates and the output.
    """
    label_counts = count("is_bad").alias("n"), count_if("is_bad").alias("bad")
    hosts = pages.filter(col("host") != "").groupBy("host").agg(*label_counts)
    nodes = materialise(
        hosts.withColumns(_host_hierarchy(col("host"), suffixes)).withColumn(
            "everything", lit("")
        )
    )

    # Bottom-up pass. Downweight counts so that even a very large child contributes no more than one exactly known rate.
    keys, levels = ["everything", *_HOST_LEVELS], []
    while len(keys) > 1:
        prior_strength = _estimate_prior_strength(nodes, keys[:-1])
        levels.append((nodes, keys, prior_strength))
        keys = keys[:-1]
        weight = (prior_strength + 1) / (prior_strength + col("n"))
        nodes = materialise(
            nodes.groupBy(*keys).agg(
                *(F.sum(weight * col(name)).alias(name) for name in ("n", "bad"))
            )
        )

    # Top-down pass, starting from a uniform prior on the global rate.
    posterior = nodes.select(
        "everything", ((col("bad") + 1) / (col("n") + 2)).alias("bad_share")
    )
    for nodes, keys, prior_strength in reversed(levels):
        effective_n = col("n") + prior_strength
        bad_rate = (col("bad") + prior_strength * col("bad_share")) / effective_n
        posterior = nodes.join(posterior, keys[:-1]).select(
            *keys, bad_rate.alias("bad_share"), effective_n.alias("evidence")
        )
    lower_bound = _wilson_lower_bound(col("bad_share"), col("evidence"), confidence)
    metrics = {"bad_share": col("bad_share"), "bad_share_bound": lower_bound}
    return posterior.select(
        "host", *(F.round(metric, 9).alias(name) for name, metric in metrics.items())
    )


def _host_hierarchy(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    is_ip_address = hostname.rlike(r"^(\[.*\]|[\d.]+)\z")
    last_one, last_two, last_three = (
        substring_index(hostname, ".", -n_labels) for n_labels in (1, 2, 3)
    )
    has_two_label_suffix = last_two.isin(*suffixes)
    return {
        "domain": when(is_ip_address, hostname)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
        "suffix": when(is_ip_address, "")
        .when(has_two_label_suffix, last_two)
        .otherwise(last_one),
    }


def _estimate_prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior's strength, in pages, from the ANOVA estimate of the intraclass correlation."""
    n = col("n").cast("double")
    bad = col("bad").cast("double")
    anova_terms = (
        nodes.filter(n > 0)
        .groupBy(*parent_keys)
        .agg(
            (count("*") - 1).alias("between_freedom"),
            (F.sum(bad * bad / n) - F.sum(bad) ** 2 / F.sum(n)).alias("between"),
            F.sum(n - 1).alias("within_freedom"),
            F.sum(bad - bad * bad / n).alias("within"),
            (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("size"),
        )
        .drop(*parent_keys)
    )
    sums = anova_terms.agg(
        *(F.sum(name).alias(name) for name in anova_terms.columns)
    ).first()
    if not sums.between_freedom or sums.within_freedom < 1:
        return _DEFAULT_PRIOR
    ms_between = sums.between / sums.between_freedom
    ms_within = sums.within / sums.within_freedom
    if ms_between <= ms_within + 1e-9:
        return _STRONGEST_PRIOR
    strength = sums.size / sums.between_freedom * ms_within / (ms_between - ms_within)
    return round(min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR), 6)


def _wilson_lower_bound(rate: Column, sample_size: Column, confidence: float) -> Column:
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / sample_size
    return (
        rate
        + z2_over_n / 2
        - sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    ) / (1 + z2_over_n)


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
    return matched_rule


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``, and ``is_bad``, which is null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` or null, the ``verdict``, and the host's
    reputation. Among rules of equal length, ``block`` takes precedence. If no rule matches, the verdict is ``block``
    when the host's bad-page rate exceeds ``max_bad_share`` with the given confidence, and ``allow`` otherwise.

    A null URL, or one without ``://``, has an empty host and path and no reputation, and is allowed. Null ids and
    duplicate rows are evaluated and counted like any other row, extra columns are ignored, and empty input gives
    empty output.
    """
    url = col("url")
    is_bad = col("is_bad").cast("boolean").alias("is_bad")
    parsed_pages = materialise(
        pages.select(
            "page_id", url_host(url).alias("host"), url_path(url).alias("path"), is_bad
        )
    )
    rule = _match_rule(col("host"), col("path"), rules)
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    return parsed_pages.join(
        materialise(host_reputation(parsed_pages, confidence)), "host", "left"
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def label_by_content(
    pages: DataFrame, spam_terms: Sequence[str] = SPAM_TERMS
) -> DataFrame:
    """Label an unlabelled crawl heuristically from each page's ``html``, returning ``page_id``, ``url`` and ``is_bad``.

    A page is bad if its visible text contains a spam term, or if more than 5% of that text is filler symbols.
    A page without visible text gets a null label.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
    visible_text = col("visible")
    has_spam = visible_text.rlike(
        rf"(?i)\b(?:{'|'.join(map(re.escape, spam_terms)) or '(?!)'})\b"
    )
    is_symbol_heavy = 20 * regexp_count(visible_text, lit(r"[#*$%&|!]")).cast(
        "long"
    ) > length(visible_text)
    return pages.select(
        "page_id",
        "url",
        prevent_inlining(regexp_replace("html", markup_pattern, " ")).alias("visible"),
    ).select(
        "page_id",
        "url",
        when(visible_text.rlike(r"\S"), has_spam | is_symbol_heavy).alias("is_bad"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the crawl rules, falling back to host reputation learned from page content."""
    return filter_urls(label_by_content(PAGES.read(spark, data_dir)), CRAWL_RULES)
