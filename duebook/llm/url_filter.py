"""URL allowlists and blocklists, matched by hash prefix as in Safe Browsing.

Each URL is expanded into the lookup expressions that a matching rule could have: a host suffix
followed by a path prefix. These are joined to the rules on a prefix of their SHA-256 digest and
verified against the full digest. The rules table can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import lookup_join
from duebook.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, *, prefix_bytes: int = 4
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to each row, replacing columns of those names.

    The host runs from the first `://` of `url` to the next `/`, `?` or `#`, with ASCII letters
    lower-cased. The path runs from there to `?` or `#`. Both are empty for a null URL or one
    without `://`. Those rows, and any that match no rule, get the `default` verdict.

    Args:
        rules: Rows of `host`, `path` and `verdict`. A rule matches URLs on its host or a subdomain
            whose path starts with the rule's path, which must be empty, null or begin with a slash.
            The longest rule takes precedence; ties go to a block, then to the longer host. Rules
            without a host are ignored, and any other malformed rule fails the job.
        prefix_bytes: Digest bytes used as the join key, from 1 to 7. Affects performance only.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "the default is allow or block, and a hash prefix has 1 to 7 bytes"
        )
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": F.translate(host, _UPPER, _LOWER), "path": path}
    )
    with scratch_scope(pages.sparkSession) as materialize_result:
        prepared_rules = materialize(_prepare_rules(rules), "url-rules")
        urls = parsed.select("host", "path").distinct()
        best_matches = materialize_result(
            _match_rules(urls, prepared_rules, prefix_bytes), "url-verdicts"
        )
    # Force a sort-merge join: URLs compress so well that large tables can look broadcastable.
    joined = parsed.join(best_matches.hint("merge"), ["host", "path"], "left")
    page_columns = [parsed[f"`{name}`"] for name in parsed.columns]
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return joined.select(*page_columns, "rule", verdict)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules, deriving their expression, label count and path length."""
    host = F.translate("host", _UPPER, _LOWER)
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & path.rlike(r"^(/|\z)")
    )
    error = F.raise_error(F.concat(F.lit("malformed URL rule: "), rule))
    return (
        rules.where(F.col("host") != "")
        .select(
            rule.alias("rule"),
            F.when(is_valid, F.col("verdict")).otherwise(error).alias("verdict"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("characters"),
        )
        .distinct()
    )


def _match_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each matched `host` and `path`."""

    def with_hash_prefix(df: DataFrame, input_col: str, digest_col: str) -> DataFrame:
        prefix = F.conv(F.substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast(
            "bigint"
        )
        return df.withColumn(digest_col, F.sha2(input_col, 256)).withColumn(
            "hash_prefix", prefix
        )

    rule_lengths = rules.agg(F.collect_set(F.struct("labels", "characters"))).scalar()
    expressions = urls.withColumn("shapes", rule_lengths).select(
        "host", "path", _lookup_expressions(F.col("shapes")).alias("expressions")
    )
    probes = expressions.select(
        "host", "path", F.explode_outer("expressions").alias("expression")
    )
    candidates = lookup_join(
        with_hash_prefix(probes, "expression", "digest"),
        with_hash_prefix(rules, "rule", "rule_digest"),
        ["hash_prefix"],
        "inner",
        spread_by=["host", "path"],
    )
    precedence = F.struct(
        F.length("rule"),
        F.col("verdict") == BLOCK,
        -F.col("characters"),
        "rule",
        "verdict",
    )
    return (
        candidates.where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _lookup_expressions(rule_lengths: Column) -> Column:
    """Build a URL's lookup expressions, one per (host label count, path length) pair.

    Only pairs that occur in the rules are used, so no depth limit is needed.
    """
    host, path = F.col("host"), F.col("path")

    def build_expression(lengths: Column) -> Column:
        suffix = F.call_function(
            "substring_index", host, F.lit("."), -lengths["labels"]
        )
        return F.concat(suffix, F.left(path, lengths["characters"]))

    return F.array_distinct(F.transform(rule_lengths, build_expression))
