"""URL filtering with allow/block rules, falling back to host reputation.

A host's bad-page rate is estimated with hierarchical empirical Bayes. Its labelled pages update a beta prior
centred on the other hosts in its registered domain. That estimate is in turn shrunk towards the other
domains with the same suffix, and the suffix estimate towards the global rate. Each level's prior strength is
fitted from its between-group variance. A host is blocked only if its posterior lower bound exceeds the
threshold, so a few bad pages do not trigger a block, while an unseen host inherits its domain's reputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from coplay.llm.text import null_to_empty
from coplay.operators.joins import join_lookup
from coplay.sources.scratch import materialize

# Common second-level labels under country-code TLDs, as in ``co.uk``.
SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")

_LEVELS = ("suffix", "domain", "host")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

# Prior strength as a page pseudo-count: minimum, maximum, and the default when no two groups can be compared.
_WEAKEST, _STRONGEST, _UNFITTED = 2.0, 200.0, 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, got {self.verdict!r}")

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def url_host(url: Column | str = "url") -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        regexp_extract(null_to_empty(url), "://([^/?#]*)", 1),
        _LETTERS.upper(),
        _LETTERS,
    )


def url_path(url: Column | str = "url") -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def _with_domain_and_suffix(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and its ``suffix``. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip = hostname.rlike(r"^([\d.]+|\[.*\])$")
    has_two_part_suffix = hostname.rlike(
        rf"\.({'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}$"
    )

    def last_labels(n_labels: int) -> Column:
        return when(
            has_two_part_suffix, substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(substring_index(hostname, ".", -n_labels))

    return hosts.withColumns(
        {
            "domain": when(is_ip, hostname).otherwise(last_labels(2)),
            "suffix": when(is_ip, "").otherwise(last_labels(1)),
        }
    )


def _prior_strength(groups: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate a level's prior ``alpha + beta`` as ``1 / ICC - 1``, using the intraclass correlation within parents."""
    n = col("n").cast("double")
    bad = col("bad").cast("double")
    parent_stats = groups.groupBy(*parent_cols).agg(
        (F.sum(bad * bad / n) - F.sum(bad) ** 2 / F.sum(n)).alias("between"),
        (count("*") - 1).alias("between_freedom"),
        F.sum(bad - bad * bad / n).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("pages"),
    )
    sums = parent_stats.filter("between_freedom > 0").drop(*parent_cols)
    ss_between, dof_between, ss_within, dof_within, effective_n = sums.agg(
        *map(F.sum, sums.columns)
    ).first()
    if not dof_within:
        return _UNFITTED
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_n
    return (
        min(max(var_within / var_between, _WEAKEST), _STRONGEST)
        if var_between > 0
        else _STRONGEST
    )


def _beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a lower beta quantile with Paulson's method, treating the cube roots of two gamma variables as normal.

    Returns 0 when ``alpha`` is too small to bound the quantile away from zero.
    """
    z = NormalDist().inv_cdf(probability)
    # The approximation breaks down for beta < 0.5. Clamping beta can only lower the quantile.
    a = 1 / (9 * alpha)
    b = 1 / (9 * greatest(beta, lit(0.5)))
    margin = (1 - a) ** 2 - z * z * a
    odds = (
        (margin / ((1 - a) * (1 - b) - z * sqrt(b * margin + a * (1 - b) ** 2))) ** 3
        * b
        / a
    )
    return when((a < 1) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


class HostReputation:
    """Host reputation model fitted on pages with a ``url`` and a boolean ``bad`` label.

    Rows with a null ``bad`` are ignored, and duplicate rows are counted separately. With no labels, every
    host has a prior mean of 0.5 and none is blocked.
    """

    def __init__(self, page_labels: DataFrame) -> None:
        labelled = page_labels.select(
            url_host().alias("host"), col("bad").cast("boolean")
        ).filter("bad IS NOT NULL")
        host_counts = labelled.groupBy("host").agg(
            count("*").alias("n"), count_if("bad").alias("bad")
        )
        sums = F.sum("n").alias("n"), F.sum("bad").alias("bad")
        self._counts = {"host": materialize(_with_domain_and_suffix(host_counts))}
        self._counts["domain"] = materialize(
            self._counts["host"].groupBy("suffix", "domain").agg(*sums)
        )
        self._counts["suffix"] = materialize(
            self._counts["domain"].groupBy("suffix").agg(*sums)
        )
        n, bad = (value or 0 for value in self._counts["suffix"].agg(*sums).first())
        self.overall_rate = (bad + 0.5) / (n + 1)
        self.strengths = {
            level: _prior_strength(self._counts[level], _LEVELS[:i])
            for i, level in enumerate(_LEVELS)
        }

    def rate(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Return ``host, bad_rate, bad_rate_bound``: the posterior mean and its lower credible bound at ``confidence``."""
        if not 0.5 <= confidence < 1:
            raise ValueError(
                f"confidence must be at least 0.5 and below 1, got {confidence}"
            )
        host_stats = _with_domain_and_suffix(hosts.select("host"))
        for level in _LEVELS:
            counts = (
                self._counts[level]
                .select(level, "n", "bad")
                .toDF(level, f"{level}_n", f"{level}_bad")
            )
            host_stats = join_lookup(host_stats, counts, level, "left")
        host_stats = host_stats.fillna(0).withColumn("bad_rate", lit(self.overall_rate))
        for level, child in zip(_LEVELS, (*_LEVELS[1:], None)):
            # Count each page only at the most specific level it shares with the host.
            n, bad = (
                col(f"{level}_{x}") - (col(f"{child}_{x}") if child else 0)
                for x in ("n", "bad")
            )
            strength = self.strengths[level]
            host_stats = host_stats.withColumn(
                "bad_rate", (strength * col("bad_rate") + bad) / (strength + n)
            )

        mean = col("bad_rate")
        concentration = col("host_n") + self.strengths["host"]
        lower_bound = _beta_quantile(
            mean * concentration, (1 - mean) * concentration, 1 - confidence
        )
        return host_stats.select(
            "host", "bad_rate", lower_bound.alias("bad_rate_bound")
        )


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Classify each row by its ``url`` and return ``page, host, path, rule, verdict, bad_rate, bad_rate_bound``.

    ``page`` is the input row as a struct. The longest matching rule applies, with ``block`` taking precedence
    on ties. If no rule matches, a page is blocked when its host's bad-page rate exceeds
    ``max_bad_rate`` with the given ``confidence``. A null URL or one without ``://`` has an empty host
    and path. Duplicate rows are preserved, and empty input produces an empty result.
    """
    parsed = pages.select(
        struct("*").alias("page"), url_host().alias("host"), url_path().alias("path")
    )
    rates = materialize(
        reputation.rate(materialize(parsed.select("host").distinct()), confidence)
    )
    host, path = col("host"), col("path")
    rule_cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    ]
    matched_rule = coalesce(*rule_cases, lit(None).cast("array<string>"))
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return join_lookup(parsed, rates, "host").select(
        "page",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def filter_allowed_pages(classified: DataFrame) -> DataFrame:
    """Return the rows allowed by :func:`classify_urls`, with their original columns."""
    return classified.filter("verdict = 'allow'").select("page.*")
