"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on
the rest of its registered domain, the domain's on the rest of its suffix, and the suffix's on all
other pages. Each level's prior strength is estimated from the variance between its members. As a
result, hosts with few labels shrink towards their domain's rate and unseen hosts inherit it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from postlens.llm.tables import sanitize_text, temp_column_name
from postlens.operators.skew import join_dimension
from postlens.sources.workspace import materialize

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
        "com.br",
    ),
    *("com.cn", "com.mx", "com.tr", "github.io", "gov.uk", "org.uk"),
)
HOST_LEVELS = ("suffix", "domain", "site")
# Lower and upper bounds on prior strength, as pseudo-counts of labelled pages.
_WEAKEST, _STRONGEST = 2.0, 200.0


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host and its subdomains; ``path`` is a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(sanitize_text(url_col), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url_col: str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if absent."""
    return regexp_extract(sanitize_text(url_col), "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class HostReputation:
    """A posterior table (``alpha``, ``beta``) and a prior strength for each of ``HOST_LEVELS``."""

    posteriors: dict[str, DataFrame]
    strengths: dict[str, float]
    overall_rate: float
    suffixes: Sequence[str]

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES
    ) -> "HostReputation":
        """Fit the model to ``labelled_pages`` (``url``, ``bad``), ignoring null labels."""
        pages, bad = col("pages"), col("bad")
        sums = [
            zeroifnull(F.sum(pages)).alias("pages"),
            zeroifnull(F.sum(bad)).alias("bad"),
        ]
        by_host = labelled_pages.where(bad.isNotNull()).groupBy(
            extract_host("url").alias("host")
        )
        counts = by_host.agg(count("*").alias("pages"), count_if(bad).alias("bad"))
        counts = materialize(
            counts.withColumns(_split_host_levels(suffixes)), "host-outcomes"
        )
        total = counts.agg(*sums).first()
        posteriors, strengths = {}, {}
        for depth, level in enumerate(HOST_LEVELS):
            level_counts = counts.groupBy(*HOST_LEVELS[: depth + 1]).agg(*sums)
            if depth:
                parent = HOST_LEVELS[depth - 1]
                level_counts = join_dimension(
                    level_counts, posteriors[parent], parent, "inner", [level]
                )
            else:
                global_posterior = {
                    "alpha": total.bad + 1.0,
                    "beta": total.pages - total.bad + 1.0,
                }
                level_counts = level_counts.withColumns(
                    {name: lit(n) for name, n in global_posterior.items()}
                )
            # Exclude the member's own pages from the parent's rate to avoid double counting.
            prior_rate = (col("alpha") - bad) / (col("alpha") + col("beta") - pages)
            strength = strengths[level] = _estimate_prior_strength(
                level_counts, prior_rate
            )
            posterior = level_counts.select(
                level,
                (strength * prior_rate + bad).alias("alpha"),
                (strength * (1 - prior_rate) + pages - bad).alias("beta"),
            )
            posteriors[level] = materialize(posterior, "reputation")
        return cls(posteriors, strengths, (total.bad + 1) / (total.pages + 2), suffixes)

    def assess(self, hosts: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Return each ``host`` with its posterior mean ``bad_rate`` and lower ``bad_rate_bound``.

        Uses the Wilson bound on the posterior's pseudo-counts, which approximates the beta quantile.
        """
        rate, weight = col("bad_rate"), col("weight")
        scored = hosts.select("host", lit(self.overall_rate).alias("bad_rate"))
        scored = scored.withColumns(_split_host_levels(self.suffixes))
        for level in HOST_LEVELS:
            pseudo_count = col("alpha") + col("beta")
            scored = join_dimension(
                scored, self.posteriors[level], level, "left", ["host"]
            ).select(
                *("host", *HOST_LEVELS),
                coalesce(col("alpha") / pseudo_count, rate).alias("bad_rate"),
                coalesce(pseudo_count, lit(self.strengths[level])).alias("weight"),
            )
        z = NormalDist().inv_cdf(confidence)
        margin = z * sqrt(weight * rate * (1 - rate) + z**2 / 4)
        lower_bound = (weight * rate + z**2 / 2 - margin) / (weight + z**2)
        return scored.select("host", "bad_rate", lower_bound.alias("bad_rate_bound"))


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bad_rate``, ``bad_rate_bound`` and ``verdict``.

    The longest matching rule applies, with ties broken by rule order. If none matches, a URL is
    blocked when its host's ``bad_rate_bound`` exceeds ``max_bad_rate``. Null and malformed URLs get
    an empty host, which is scored like any other. With no labels, only rules block. Long URLs are
    never truncated, and duplicate rows get the same verdict.
    """
    host = col("host")
    path = col("path")
    match_col = temp_column_name()
    parsed = pages.withColumns(
        {"host": extract_host(url_col), "path": extract_path(url_col)}
    )
    host_scores = materialize(
        reputation.assess(parsed.select("host").distinct()), "hosts"
    )
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    unscored = parsed.drop("bad_rate", "bad_rate_bound")
    scored = join_dimension(unscored, host_scores, "host", spread_by=[url_col])
    classified = scored.withColumn(
        match_col, coalesce(*rule_matches, array(lit(None), reputation_verdict))
    )
    return classified.withColumns(
        {"rule": col(match_col)[0], "verdict": col(match_col)[1]}
    ).drop(match_col)


def propagate_labels_to_pages(
    pages: DataFrame, docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Propagate document quality labels to their source pages, returning ``url`` and ``bad``.

    Documents have no page id, so the join key is a hash of the longest paragraph. A page is bad if
    most of its matching labelled documents are. Pages with no labelled match are dropped.
    """

    def hash_longest_paragraph(text_col: str, delimiter_pattern: str) -> Column:
        # Strip entities and characters that HTML may escape, so both sides of the join agree.
        stripped = regexp_replace(sanitize_text(text_col), r"""&#?\w+;|[&"']""", "")
        sized_paragraphs = transform(
            split(stripped, delimiter_pattern),
            lambda part: struct(octet_length(part), part),
        )
        return xxhash64(array_max(sized_paragraphs)).alias("paragraph")

    doc_labels = (
        labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).dropna()
    )
    doc_keys = docs.where(col("text") != "").select(
        "doc_id", hash_longest_paragraph("text", "\n")
    )
    by_paragraph = doc_keys.join(doc_labels, "doc_id").groupBy("paragraph")
    paragraph_labels = materialize(
        by_paragraph.agg((avg("quality") < 0.5).alias("bad")), "paragraphs"
    )
    page_keys = materialize(
        pages.select("url", hash_longest_paragraph("html", "<[^<>]*>")), "paragraphs"
    )
    return join_dimension(page_keys, paragraph_labels, "paragraph", "inner").select(
        "url", "bad"
    )


def _split_host_levels(suffixes: Sequence[str]) -> dict[str, Column]:
    """Split ``host`` into ``HOST_LEVELS``, stripping userinfo, port and trailing dot.

    An IP address is treated as its own domain.
    """
    site = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")

    def last_labels(num_labels: Column | int) -> Column:
        return call_function("substring_index", site, lit("."), -lit(num_labels))

    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    suffix_length = coalesce(
        *(when(last_labels(n).isin(*suffixes), n) for n in lengths), lit(1)
    )
    is_ip_address = site.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    return {
        "suffix": when(is_ip_address, "").otherwise(last_labels(suffix_length)),
        "domain": when(is_ip_address, site).otherwise(last_labels(suffix_length + 1)),
        "site": site,
    }


def _estimate_prior_strength(level_counts: DataFrame, prior_rate: Column) -> float:
    """Estimate prior strength by the method of moments; more overdispersion gives a weaker prior."""
    pages = col("pages")
    variance = prior_rate * (1 - prior_rate)
    excess_variance = (col("bad") - pages * prior_rate) ** 2 / pages - variance
    correlation = try_divide(F.sum(excess_variance), F.sum((pages - 1) * variance))
    [correlation] = level_counts.where(pages > 1).agg(zeroifnull(correlation)).first()
    return (
        min(max(1 / correlation - 1, _WEAKEST), _STRONGEST)
        if correlation > 0
        else _STRONGEST
    )
