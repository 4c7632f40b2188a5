"""Allow or block URLs against rule sets of any size, using only built-in Spark functions.

Evaluating every rule against every URL does not scale. Instead, each rule is indexed by one token
that all matching URLs must contain, choosing the least frequent in the input. Joining URL tokens to
this inverted index yields a few candidate rules, and only their regexes are evaluated.

Rules are stored in a DataFrame, so lists with millions of rules stay distributed.
``compile_site_rules`` and ``compile_pattern_rules`` compile the two rule formats to the same
schema, so their results can be unioned.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from spokehouse.llm.tasks import column, repeat_rows
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.tables import materialize

# Added to every URL's tokens, and used as the index key for rules with no complete literal token.
_CATCH_ALL_TOKEN = ""
_SUBDOMAIN_PREFIX_PATTERN = "(?:[^/?]*?[.])??"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from the ``verdict``, ``host`` and ``path`` columns.

    A site rule matches its host and all subdomains when its path is a case-sensitive prefix of the
    URL's path. A null path is treated as empty and matches any path. Site rules take precedence
    over all pattern rules. Rules without a host or verdict are ignored.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(f"^{_SUBDOMAIN_PREFIX_PATTERN}"),
        _escape_regex(host),
        lit("(?![^/?])"),
        _escape_regex(path),
    )
    return rules.filter(col("verdict").isNotNull() & (col("host") != "")).select(
        concat(host, path).alias("rule"),
        lit("site").alias("rule_kind"),
        "verdict",
        regex.alias("regex"),
        _extract_complete_tokens(concat(lit("."), host, lit("/"), path)).alias(
            "tokens"
        ),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile Adblock-style rules from the ``verdict`` and ``pattern`` columns.

    Patterns are matched against the host, path and query, ignoring ASCII case. ``*`` matches any
    text and ``^`` matches a separator or the end. A leading ``||`` anchors to the start of the host
    or one of its labels, and a trailing ``|`` anchors to the end. Rules without a pattern or
    verdict are ignored.
    """
    pattern = col("pattern")
    body = _escape_regex(regexp_replace(pattern, r"^\|\||\|\z", ""))
    body = replace(body, lit(r"\^"), lit(r"(?:[^\w.%-]|\z)"))
    # Wrap each segment between wildcards in an atomic group to prevent catastrophic backtracking.
    body = replace(body, lit(r"\*"), lit(")(?>.*?"))
    prefix = when(pattern.startswith("||"), _SUBDOMAIN_PREFIX_PATTERN).otherwise(".*?")
    suffix = when(pattern.endswith("|"), r"\z)").otherwise(")")
    return rules.filter(col("verdict").isNotNull() & (pattern != "")).select(
        pattern.alias("rule"),
        lit("pattern").alias("rule_kind"),
        "verdict",
        concat(lit("(?is)^(?>"), prefix, body, suffix).alias("regex"),
        _extract_complete_tokens(pattern).alias("tokens"),
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``id_col``, ``host``, ``path``, ``rule``, ``rule_kind`` and ``verdict`` for each URL.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased.
    The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no
    ``://``. URLs are never truncated.

    When several rules match, site rules take precedence over patterns, then longer over shorter.
    Ties are broken by verdict and rule in descending order, so ``block`` overrides ``allow``. If no
    rule matches, the rule is null and the verdict is ``default``.

    The output has one row per input row, preserving duplicates and null IDs. Other columns are
    ignored, and empty input produces empty output.
    """
    urls = _parse_urls(
        pages.select(column(id_col).alias("id"), column(url_col).alias("url"))
    )
    # The null token matches no rule, so it appears exactly once per input row after the join.
    url_tokens = urls.withColumn(
        "token", explode(array_append(_tokenize_url(), lit(None)))
    )
    rule_index = materialize(index_rules(rules, url_tokens), "rule-index")
    candidates = lookup_join(url_tokens, rule_index, ["token"])

    is_site = col("rule_kind") == "site"
    priority = struct(is_site, length("rule"), "verdict", "rule", "rule_kind")
    best_match = F.max(when(regexp_like("target", "regex"), priority)).alias("best")
    verdicts = candidates.groupBy("id", "url").agg(
        best_match, count_if(isnull("token")).alias("rows")
    )
    return _parse_urls(repeat_rows(verdicts, col("rows"))).select(
        col("id").alias(id_col),
        "host",
        "path",
        "best.rule",
        "best.rule_kind",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent ``token`` in ``url_tokens``."""
    frequencies = url_tokens.groupBy("token").agg(count("*").alias("urls"))
    rule_tokens = rules.withColumn("token", explode_outer("tokens"))
    candidates = rule_tokens.join(frequencies, "token", "left")
    rarest_token = F.min(struct(coalesce("urls", lit(0)), -length("token"), "token"))[
        "token"
    ]
    return candidates.groupBy("rule", "rule_kind", "verdict", "regex").agg(
        coalesce(rarest_token, lit(_CATCH_ALL_TOKEN)).alias("token")
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the ``target`` that rules match against (host + path + query)."""
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", n) for n in (1, 2, 3)
    )
    parsed_urls = urls.withColumns({"host": _ascii_lower(host), "path": path})
    return parsed_urls.withColumn("target", concat("host", "path", query))


def _tokenize_url() -> Column:
    tokens = split(_ascii_lower(col("target")), "[^a-z0-9]+")
    return array_distinct(array_append(tokens, _CATCH_ALL_TOKEN))


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract alphanumeric tokens that are not adjacent to a wildcard or an unanchored end."""
    token_regex = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
    return regexp_extract_all(_ascii_lower(pattern), lit(token_regex), 0)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(literal: Column) -> Column:
    return regexp_replace(literal, r"(\p{Punct})", r"\\$1")
