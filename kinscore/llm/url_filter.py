"""Allow and block rules for URLs, indexed by their rarest literal token.

A URL can match a rule only if it contains every complete token in the rule. Each rule is therefore indexed by a
single token, the one that occurs in the fewest URLs. URLs are joined to candidate rules on that token, and regular
expressions are evaluated only for those candidates. The cost per URL is nearly independent of the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    translate,
    when,
)

from kinscore.llm.frames import materialize_with_row_ids, stored
from kinscore.operators.joins import join_dimension

VERDICTS = ("allow", "block")
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
_CATCH_ALL_TOKEN = ""
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Evaluate each page's ``url`` against ``rules_df``, a table of any size with the columns of ``RULE_SCHEMA``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's. Hosts are ASCII case-insensitive.
    ``*`` matches any characters within a host or path, a null host matches any host, and a null path matches any path.
    The longest matching rule takes precedence, and ties go to ``block``. A null URL or one without ``://`` has an empty
    host and path. Returns one row per input row: ``page_id``, ``host``, ``path``, the selected ``rule`` (its host and
    path concatenated, or null) and the ``verdict``, which is ``default`` if no rule matches.

    URLs may have any length and duplicate rows are allowed. Other columns are ignored, and empty input produces an
    empty result.
    """
    compiled_df = stored(compile_rules(rules_df))
    if (
        default not in VERDICTS
        or not compiled_df.filter(
            ~col("verdict").isin(*VERDICTS) | isnull("verdict")
        ).isEmpty()
    ):
        raise ValueError(f"a verdict must be one of {VERDICTS}")
    url = coalesce("url", lit(""))
    host = _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_PATH_PATTERN, 2)
    urls_df = materialize_with_row_ids(
        pages_df.select("page_id", host.alias("host"), path.alias("path"))
    )
    host_path = concat("host", "path")
    tokens_df = urls_df.withColumn(
        "token",
        explode(
            array_append(_extract_tokens(host_path, _TOKEN_PATTERN), _CATCH_ALL_TOKEN)
        ),
    )

    candidates_df = join_dimension(
        tokens_df,
        stored(index_rules(compiled_df, tokens_df.select("token"))),
        "token",
        "left",
    )
    precedence = struct(length("rule"), "verdict", "rule")
    return (
        candidates_df.groupBy(*urls_df.columns)
        .agg(F.max(when(rlike(host_path, "pattern"), precedence)).alias("winner"))
        .select(
            "page_id",
            "host",
            "path",
            "winner.rule",
            coalesce("winner.verdict", lit(default)).alias("verdict"),
        )
    )


def compile_rules(rules_df: DataFrame) -> DataFrame:
    """Compile each distinct rule into a regex ``pattern`` over host and path, and the ``tokens`` a match must contain.

    Tokens next to a wildcard or at the end of the path prefix are excluded, as they may be part of a longer token.
    """
    host = _lower_ascii(coalesce("host", lit("*")))
    path = coalesce("path", lit(""))
    pattern = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _glob_to_regex(path, ".*"),
    )
    return rules_df.select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        _extract_tokens(concat(host, lit("/"), path), _WHOLE_TOKEN_PATTERN).alias(
            "tokens"
        ),
    ).distinct()


def index_rules(compiled_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` across all URLs. Ties go to the longer token."""
    rule_tokens_df = compiled_df.select(
        "rule", "verdict", "pattern", explode_outer("tokens").alias("token")
    )
    matched_tokens_df = join_dimension(
        url_tokens_df, stored(rule_tokens_df.select("token").distinct()), "token"
    )
    token_counts_df = join_dimension(
        rule_tokens_df,
        stored(matched_tokens_df.groupBy("token").count()),
        "token",
        "left",
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rarest_token = coalesce(F.min(sort_key)["token"], lit(_CATCH_ALL_TOKEN))
    return token_counts_df.groupBy("rule", "verdict", "pattern").agg(
        rarest_token.alias("token")
    )


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(token_pattern), 0))


def _glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
