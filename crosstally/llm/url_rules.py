"""URL filtering by pattern rules, indexed by their rarest literal token.

A rule is the start of an address, host then path, where ``*`` stands for any text. It fits its host and all
subdomains. Every rule is filed under the one of its complete tokens that the fewest URLs hold; the tokens of a URL
fetch its candidate rules, and only those run as regular expressions. A rule without a complete token is filed under
the empty token, which every URL holds.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm.common import table

#: (verdict, address) of the rules that the page filter reports by name.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Addresses without prose, blocked wherever no site rule fits.
SERVICE_PATTERNS = ("*/login/", "*/logout/", "*/signup/", "*/cart/", "*/checkout/", "*/wp-admin/", "*/cgi-bin/")
#: Up to so many rules are sent to every executor; more are joined by a shuffle.
BROADCAST_RULES = 50_000

_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def rule_table(spark: SparkSession, site_rules=SITE_RULES, patterns=SERVICE_PATTERNS) -> DataFrame:
    """Rules as rows: ``address``, ``verdict`` and ``named``, which is true for site rules."""
    rows = [(address, verdict, True) for verdict, address in site_rules] + [(p, "block", False) for p in patterns]
    literals = [F.struct(F.lit(a).alias("address"), F.lit(v).alias("verdict"), F.lit(n).alias("named")) for a, v, n in rows]
    return spark.range(1).select(F.inline(F.array(*literals)))


def _indexed(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Each rule with its regular expression, under its complete token with the fewest URLs."""
    complete = F.regexp_extract_all("address", F.lit(rf"(?<![{_WORD}*])([{_WORD}]+)(?=[^{_WORD}*])"), F.lit(1))
    tokens = rules.select("*", F.explode(F.when(F.size(complete) > 0, complete).otherwise(F.array(F.lit("")))).alias("token"))
    counts = url_tokens.join(tokens.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    literal = F.regexp_replace("address", r"([\\.^$|?+()\[\]{}])", r"\\$1")
    regex = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.regexp_replace(literal, r"\*", ".*"))
    return (
        tokens.join(counts, "token", "left")
        .groupBy("address", "verdict", "named")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token"))["token"].alias("token"))
        .withColumn("regex", regex)
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` as the struct ``row``, with ``host``, ``path``, ``rule`` and ``verdict``.

    Of the rules that fit, named ones win over patterns, then the longest address wins; ``rule`` is null unless a
    named rule decided. A URL that no rule fits, also a null or malformed one, gets ``default``. Repeated rows and
    URLs are each kept; an empty rule table gives every URL the default.
    """
    rows = pages.select(F.struct(*(pages[c] for c in pages.columns)).alias("row"), pages[url_column].alias("url"))
    host, path = address_parts(F.col("url"))
    urls = rows.select("url").where("url is not null").distinct().select("url", F.concat(host, path).alias("site"))
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.split("site", f"[^{_WORD}]+")))
    url_tokens = urls.select("url", "site", F.explode(tokens).alias("token"))
    index = _indexed(rules, url_tokens.select("token"))
    if rules.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    best = F.max(F.struct("named", F.length("address").alias("length"), "address", "verdict")).alias("best")
    decided = url_tokens.join(index, "token").where(F.expr("site rlike regex")).groupBy("url").agg(best)
    return rows.join(decided, "url", "left").select(
        "row",
        host.alias("host"),
        path.alias("path"),
        F.when(F.col("best.named"), F.col("best.address")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page, with the site rule that decided it."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), rule_table(spark))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
