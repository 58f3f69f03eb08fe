"""Allow or block web addresses by glob rules, all of them tried at once.

An address is brought to one form, a dot, the host and the path, and read once
by an automaton that holds every rule in a few machine words
(:mod:`factorkit.llm.url_filter_kernel`).  No rule costs a pass of its own, no
row is shuffled, and only the address column is read.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorkit.llm import url_filter_kernel
from factorkit.operators._shipping import ship_by_value

ship_by_value(url_filter_kernel)

ALLOW, BLOCK = "allow", "block"
#: Addresses that rarely hold text worth training on: hosts by name, then paths.
UNWANTED = (
    "*spam*", "*casino*", "*gambling*", "*betting*", "*poker*", "*porn*", "*xxx*", "*escort*", "*warez*", "*torrent*",
    "**/login*", "**/signup*", "**/cart/**", "**/checkout/**", "**/wp-admin/**", "**/cgi-bin/**",
    "**/*.jpg", "**/*.jpeg", "**/*.png", "**/*.gif", "**/*.css", "**/*.js", "**/*.zip", "**/*.gz", "**/*.exe", "**/*.mp3", "**/*.mp4",
)


@dataclass(frozen=True)
class Rule:
    """``pattern`` decides ``verdict``.

    For a ``site`` rule the pattern is a host and the beginning of a path, as in
    ``example.org/blog/``; it fits the host and all its subdomains.  Any other
    pattern is a glob over host and path, or over the host alone if it has no slash.
    """

    pattern: str
    verdict: str
    site: bool = False

    def __post_init__(self):
        if self.site and "/" not in self.pattern:
            raise ValueError(f"a site rule needs a slash after its host: {self.pattern}")

    def globs(self) -> list[str]:
        if self.site:
            return [f"*.{self.pattern}**"]
        return [f".{self.pattern}"] if "/" in self.pattern else [f".{self.pattern}", f".{self.pattern}/**"]

    def weight(self) -> tuple[bool, int]:
        """Site rules win over globs, and longer patterns over shorter ones; wildcards don't count."""
        return self.site, len(self.pattern) - self.pattern.count("*")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of an address; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge(pages: DataFrame, rules: list[Rule], default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``by_site`` and ``verdict`` to rows with a ``url``.

    Of the rules that fit, the one of most :meth:`Rule.weight` decides, the
    first of equal ones.  An address that no rule fits gets the ``default``, with
    a null ``rule``; so does a null, empty or malformed one.  Columns named like
    the new ones are replaced.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.drop("host", "path", "rule", "by_site", "verdict").withColumns({"host": host, "path": path})
    ordered = [(g, r.pattern, r.verdict, r.site) for r in sorted(rules, key=Rule.weight, reverse=True) for g in r.globs()]
    schema = rows.select("*", F.lit("").alias("rule"), F.lit(True).alias("by_site"), F.lit("").alias("verdict")).schema
    schema["rule"].nullable = True
    return rows.mapInArrow(url_filter_kernel.judge_batches(ordered, default), schema)
