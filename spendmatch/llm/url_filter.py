"""Allow or block URLs by host and path rules, using only built-in Spark expressions.

Each URL is expanded into the lookup expressions a matching rule could have: a host suffix followed by a path
prefix. These are joined to the rules on a four-byte SHA-256 prefix, and matches are verified against the full
digest. This scales to a rule table of any size and avoids comparing URLs with rules that cannot match.
Path prefixes are generated only at the lengths used by that host's rules, so a large rule list does not increase
the fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmatch.llm.documents import ascii_lower
from spendmatch.operators.skew import skew_join
from spendmatch.sources.scratch import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4
VERDICTS = ("allow", "block")


def _digest(expression: Column | str) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _hash_prefix(digest: Column | str) -> Column:
    return F.substring(digest, 1, PREFIX_BYTES)


def build_rule_table(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules to one row per expression. "block" wins conflicts as it sorts after "allow"."""
    error = F.raise_error(
        F.concat_ws(
            " ", F.lit("A rule's verdict must be allow or block, not"), "verdict"
        )
    )
    rules = rules.select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(error)
        .alias("verdict"),
    )
    rules = rules.filter(
        F.col("host").rlike("^[^/]+$")
        & ((F.col("path") == "") | F.col("path").startswith("/"))
    )
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    return rules.select(
        F.concat("host", "path").alias("rule"),
        _digest(F.concat("host", "path")).alias("rule_digest"),
        _hash_prefix(_digest("host")).alias("host_hash"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        "verdict",
    )


def expand_site_expressions(
    sites: DataFrame, rules: DataFrame, label_counts: list[int]
) -> DataFrame:
    """Expand each ``site_host, site_path`` into one ``digest`` per expression that could match a rule.

    ``rules`` must be the output of ``build_rule_table``.
    """
    suffixes = F.transform(
        F.lit(label_counts),
        lambda n_labels: F.call_function(
            "substring_index", "site_host", F.lit("."), -n_labels
        ),
    )
    prefixes = F.transform("path_lengths", lambda length: F.left("site_path", length))
    hosts = sites.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    path_lengths_by_host = rules.groupBy("host_hash").agg(
        F.collect_set("path_length").alias("path_lengths")
    )
    return (
        skew_join(
            hosts.withColumn("host_hash", _hash_prefix(_digest("suffix"))),
            path_lengths_by_host,
            ["host_hash"],
        )
        .withColumn("prefix", F.explode(F.array_distinct(prefixes)))
        .select(*sites.columns, _digest(F.concat("suffix", "prefix")).alias("digest"))
    )


def _match_best_rules(
    sites: DataFrame, rules: DataFrame, label_counts: list[int]
) -> DataFrame:
    """Return the highest-precedence matching rule, if any, for each ``site_host, site_path``."""
    candidates = skew_join(
        expand_site_expressions(sites, rules, label_counts).withColumn(
            "hash_prefix", _hash_prefix("digest")
        ),
        rules.withColumn("hash_prefix", _hash_prefix("rule_digest")),
        ["hash_prefix"],
    )
    precedence = F.struct(
        F.length("rule").alias("length"),
        (-F.col("path_length")).alias("host"),
        "rule",
        "verdict",
    )
    verified_match = F.when(F.col("digest") == F.col("rule_digest"), precedence)
    return candidates.groupBy(*sites.columns).agg(F.max(verified_match).alias("best"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Apply ``host, path, verdict`` rules to ``page_id, url`` rows and return ``page_id, host, path, rule, verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from there
    to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, then the one with the longer host, then "block". If no rule matches, ``rule`` is
    null and ``default`` applies.

    A URL that is null or lacks ``://`` has an empty host and path; very long URLs generate no extra expressions.
    Null ids and duplicate rows are preserved. A rule without a path matches every path, and a rule without a host
    matches nothing. Other columns are ignored, and either input may be empty.
    """
    rules = materialize(build_rule_table(rules), "url-rules")
    # Expand only the label counts used by some rule. Their number is bounded by the length of the longest rule.
    rule_label_counts, max_path_length = rules.agg(
        F.collect_set("labels"), F.max("path_length")
    ).first()
    label_counts = rule_label_counts or [0]
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    # Truncate hosts and paths to the longest any rule uses, so that equivalent URLs are matched only once.
    site_keys = {
        "site_host": F.substring_index("host", ".", -max(label_counts)),
        "site_path": F.substring("path", 1, max_path_length or 0),
    }
    urls = urls.withColumns(site_keys)
    best_rules = _match_best_rules(
        urls.select(*site_keys).distinct(), rules, label_counts
    )
    return skew_join(urls, best_rules, list(site_keys), "left").select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
