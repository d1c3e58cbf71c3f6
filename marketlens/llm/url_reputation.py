"""URL filter: explicit rules first, then the reputation of the host.

Reputation comes from pages with a known outcome (good or bad). A host's share of bad
pages is shrunk towards that of its registered domain, the domain's towards that of its
suffix, and the suffix's towards that of all pages, each by a beta prior that weighs as
much as ``PRIOR_PAGES`` pages. So a host with few known pages takes after its
neighbours. A page is blocked if even the lower bound of its host's posterior exceeds
the limit.

The registered domain is the last two labels of a host, its suffix the last label; a
list of public suffixes can be applied to the hosts beforehand where that matters.

Defined results: a NULL URL, or one without ``://``, has an empty host and path, fits no
rule, and is judged as a host of its own without a name. Repeated pages are judged alike. Outcomes
with a NULL label count as unknown.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PRIOR_PAGES = 20.0
MAX_BAD_RATE = 0.5
#: Standard deviations of the posterior between its mean and the lower bound.
BOUND_WIDTH = 1.64


class Rule(NamedTuple):
    """A verdict on the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, without query and fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or NULL."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(on_host & path.startswith(rule.path), found).otherwise(fitting)
    return fitting


def reputations(outcomes: DataFrame) -> DataFrame:
    """One row per host: ``host``, ``known`` pages, posterior ``bad_rate`` and its ``lower_bound``.

    ``outcomes`` has ``host`` and ``bad``: 1, 0, or NULL for a page without known outcome.
    """
    hosts = outcomes.groupBy("host").agg(
        F.coalesce(F.sum(F.col("bad").cast("double")), F.lit(0.0)).alias("bad"), F.count("bad").alias("known")
    )
    hosts = hosts.withColumns(
        {"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}
    )
    everywhere = hosts.agg((F.sum("bad") + 1) / (F.sum("known") + 2)).scalar()

    def shrunk(prior: Column) -> Column:
        return (F.col("bad") + PRIOR_PAGES * prior) / (F.col("known") + PRIOR_PAGES)

    totals = [F.sum("bad").alias("bad"), F.sum("known").alias("known")]
    domains = hosts.groupBy("domain", "suffix").agg(*totals)
    suffixes = domains.groupBy("suffix").agg(*totals).select("suffix", shrunk(everywhere).alias("of_suffix"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("of_suffix")).alias("of_domain"))
    rate = F.col("bad_rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("known") + PRIOR_PAGES + 1))
    return (
        hosts.join(domains, "domain")
        .select("host", "known", shrunk(F.col("of_domain")).alias("bad_rate"))
        .withColumn("lower_bound", F.greatest(F.lit(0.0), rate - BOUND_WIDTH * deviation))
    )


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bad_rate`` and ``verdict`` (allow or block) to pages.

    ``pages`` has a ``url``; ``outcomes`` has the ``url`` of pages with a known outcome and
    ``bad`` (0 or 1). Columns of ``pages`` named like an added one are replaced.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.drop("rule", "bad_rate", "verdict").withColumns({"host": host, "path": path})
    rows = rows.withColumn("_rule", match_rule(F.col("host"), F.col("path"), rules))
    seen = outcomes.select(host.alias("host"), "bad").union(rows.select("host", F.lit(None).cast("int")))
    hosts = reputations(seen).select(F.col("host").alias("_host"), "bad_rate", "lower_bound")
    by_reputation = F.when(F.col("lower_bound") > MAX_BAD_RATE, "block").otherwise("allow")
    return (
        rows.join(hosts, F.col("host") == F.col("_host"))
        .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(F.col("_rule.verdict"), by_reputation)})
        .drop("_rule", "_host", "lower_bound")
    )
