"""URL filtering with allow and block rules indexed by their rarest literal token.

A rule consists of a regular expression and the *tokens* (alphanumeric sequences) that every
matching URL must contain. Each rule is indexed by the token that occurs in the fewest URLs. URLs
are joined to the index on their tokens and tested only against those candidate rules, so a long
rule list costs little more than a short one. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import ascii_lower, broadcast_if_small, repeat_rows
from shoptrail.sources.scratch import materialize

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile ``host``, ``path`` and ``verdict`` rows into site rules.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null
    path is treated as empty, and rules without a host are ignored.
    """
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/?#]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex(path),
    )
    glob = F.concat(host, F.lit("^"), path, F.lit("*"))
    return _build_rules(sites, "site", F.concat(host, path), regex, glob)


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile Adblock-style ``pattern`` and ``verdict`` rows into pattern rules.

    Patterns are case-insensitive and can match anywhere after the scheme. ``*`` matches any text,
    and ``^`` matches the start, the end or a non-alphanumeric character. Null patterns are ignored.
    """
    pattern = F.col("pattern")
    regex = F.replace(_escape_regex(pattern), F.lit(r"\*"), F.lit(".*"))
    regex = F.replace(regex, F.lit(r"\^"), F.lit(r"(?:\A|[^a-z0-9]|\z)"))
    glob = F.concat(F.lit("*"), pattern, F.lit("*"))
    return _build_rules(
        patterns, "pattern", pattern, F.concat(F.lit("(?is)"), regex), glob
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Assign each ``url`` the verdict of its highest-precedence matching rule, or ``default``.

    Site rules take precedence over patterns; ties go to the longer rule, then to ``block``. A URL
    that is null or lacks ``://`` has an empty host and path and matches no rule. Every input row
    produces a result, even if its ``page_id`` is null or duplicated. Other columns are ignored.

    Args:
        rules: The output of :func:`compile_site_rules` or :func:`compile_pattern_rules`, or a
            union of their outputs.

    Returns:
        ``page_id``, ``host``, ``path``, the matched ``rule`` and its ``kind``, and ``verdict``.

    Raises:
        ValueError: If a rule has no complete literal token and would have to run on every URL.
    """
    host, path, suffix = (
        F.coalesce(F.regexp_extract("url", _URL_PARTS_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    address = F.concat("host", "path", "rest")
    tokens = F.array_distinct(
        F.regexp_extract_all(ascii_lower(address), F.lit("[a-z0-9]+"), 0)
    )
    # The empty sentinel token joins to no rule. It preserves and counts each page's input rows.
    url_tokens = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        suffix.alias("rest"),
    ).withColumn("token", F.explode(F.array_append(tokens, "")))
    precedence = F.struct(
        F.col("kind") == "site", F.length("rule"), F.col("verdict") == "block", "rule"
    )
    candidate = F.struct(precedence, "rule", "kind", "verdict")
    best_matches = (
        url_tokens.join(
            broadcast_if_small(index_rules(rules, url_tokens)), "token", "left"
        )
        .groupBy("page_id", "host", "path", "rest")
        .agg(
            F.max(F.when(F.regexp_instr(address, F.col("regex")) > 0, candidate)).alias(
                "best"
            ),
            F.count_if(F.col("token") == "").alias("rows"),
        )
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return repeat_rows(best_matches, "rows").select(
        "page_id", "host", "path", "best.rule", "best.kind", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token`` in the URLs, breaking ties by rarity in the rules."""
    if unindexable := rules.filter(F.size("tokens") == 0).first():
        raise ValueError(f"The rule {unindexable.rule!r} has no whole literal token")
    rule_tokens = rules.withColumn("token", F.explode("tokens"))
    rule_counts = materialize(
        rule_tokens.groupBy("token").agg(F.count("*").alias("rules"))
    )
    url_counts = url_tokens.join(broadcast_if_small(rule_counts), "token", "semi")
    url_counts = url_counts.groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "rules", "token")
    return materialize(
        rule_tokens.join(
            materialize(rule_counts.join(url_counts, "token", "left")), "token"
        )
        .groupBy("rule", "kind", "verdict", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _build_rules(
    df: DataFrame, kind: str, rule: Column, regex: Column, glob: Column
) -> DataFrame:
    """Build rule rows, omitting ``glob`` tokens that an adjacent wildcard could extend."""
    tokens = F.regexp_extract_all(
        ascii_lower(glob), F.lit("(?<![a-z0-9*])[a-z0-9]++(?![*])"), 0
    )
    return df.select(
        rule.alias("rule"),
        F.lit(kind).alias("kind"),
        "verdict",
        regex.alias("regex"),
        F.array_distinct(tokens).alias("tokens"),
    ).dropna()


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
