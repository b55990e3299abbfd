"""Allow or block URLs by pattern rules, using an inverted index to avoid testing every rule against every URL.

A token is a run of letters and digits in a host or a path. Each rule is indexed by the one of its literal tokens
that occurs in the fewest URLs. URLs are joined to the index on their tokens, and only the regular expressions of
those candidate rules are evaluated.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from roadpulse.llm.frames import ascii_lower, salt, materialise, hash_128
from roadpulse.sources.local import create_local_df

VERDICTS = ("allow", "block")

# A larger index is shuffled instead of broadcast.
MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 64

_TOKEN_PATTERN = "[A-Za-z0-9]++"
_WHOLE_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![*])"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `apply_url_rules` from a small list of (verdict, rule) pairs."""
    return create_local_df(spark, rules, "verdict string, rule string")


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct host tokens, path tokens (prefixed with "/") and the empty token shared by all URLs."""
    host_tokens = regexp_extract_all(host, lit(pattern), 0)
    path_tokens = transform(
        regexp_extract_all(path, lit(pattern), 0), lambda token: concat(lit("/"), token)
    )
    return array_distinct(concat(host_tokens, path_tokens, array(lit(""))))


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a `regex` over host and path, with one row per `token` that a matching URL must contain.

    A literal next to a wildcard or at the end of the path prefix may be part of a longer token, so it is excluded.
    """
    host = ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    error_message = concat(
        lit("the verdict must be allow or block in the rule "), "rule"
    )
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        raise_error(error_message)
    )
    # Paths match by prefix, so the first match of each literal is sufficient. Atomic groups prevent backtracking.
    host_regex = _wildcard_to_regex(host, "[^/]*")
    path_regex = _wildcard_to_regex(path, ")(?>.*?")
    regex = format_string(r"(?s)\A(?:[^/]*\.)?%s(?![^/])(?>%s)", host_regex, path_regex)
    tokens = _extract_tokens(host, concat(path, lit("*")), _WHOLE_TOKEN_PATTERN)
    return rules.filter("rule != ''").select(
        "rule",
        verdict.alias("verdict"),
        regex.alias("regex"),
        explode(tokens).alias("token"),
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Return `page_id`, the parsed `host` and `path`, and a hash of all three as `address`."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    return parsed.withColumn(
        "address", hash_128(struct(isnull("page_id"), *parsed.columns))
    )


def _explode_url_tokens(urls: DataFrame) -> DataFrame:
    """Return one row per token. Rows carry only the URL's hash, to avoid a size quadratic in the URL's length."""
    return urls.select(
        "address",
        explode(_extract_tokens(col("host"), col("path"), _TOKEN_PATTERN)).alias(
            "token"
        ),
    )


def build_rule_index(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Index `rule`, `verdict` and `regex` by each rule's rarest `token`, with that token's URL count in `n_urls`.

    Ties go to the longest token. Only rules without any literal token are indexed by the empty token.
    """
    token_counts = _explode_url_tokens(_parse_urls(pages)).groupBy("token").count()
    rule_tokens = _compile_rules(rules).join(token_counts, "token", "left")
    sort_key = struct(zeroifnull("count").alias("n_urls"), -length("token"), "token")
    rarest = rule_tokens.groupBy("rule", "verdict", "regex").agg(
        F.min(sort_key).alias("rarest")
    )
    return rarest.select("rarest.token", "rarest.n_urls", "rule", "verdict", "regex")


def _find_candidate_rules(tokens: DataFrame, index: DataFrame) -> DataFrame:
    """Join URL tokens to the rule index to get the candidate rules for each `address`."""
    index_bytes = index.agg(
        F.sum(octet_length(concat("token", "rule", "regex")) + _BYTES_PER_ENTRY)
    ).first()[0]
    if (index_bytes or 0) <= MAX_BROADCAST_BYTES:
        return tokens.join(broadcast(index), "token")
    # Common tokens such as "com" skew the join. Salt the key and replicate each token's rules to its observed salts.
    salted = tokens.withColumn("salt", salt("address"))
    return salted.join(
        index.join(salted.select("token", "salt").distinct(), "token"),
        ["token", "salt"],
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the winning `rule` and the `verdict` for each page's `url`.

    The host follows the first "://" up to "/", "?" or "#", with A to Z lower-cased; the path follows up to "?" or
    "#". `rules` has a `verdict`, allow or block, and a `rule` such as "example.com/en/" or "ads-*.net/*/banner".
    A rule matches its host and all subdomains, its path matches as a prefix, and "*" matches any characters.
    The longest matching rule wins. Ties go to a blocking rule, then to the last in lexicographic order.
    If no rule matches, `rule` is null and the verdict is `default`.

    A URL that is null or lacks "://" has an empty host and path. URLs are never truncated. Rows are deduplicated
    by id, host and path, with a null id treated as a regular value. Null, empty and duplicate rules have no
    effect. Other columns are ignored, and an empty `pages` gives an empty result.
    """
    if default not in VERDICTS:
        raise ValueError("the default verdict must be allow or block")
    index = materialise(build_rule_index(pages, rules).filter("n_urls > 0"))
    urls = _parse_urls(pages).dropDuplicates(["address"])
    candidates = _find_candidate_rules(
        _explode_url_tokens(urls), index
    ).withColumnRenamed("address", "fetched_by")
    is_match = regexp_instr(concat("host", "path"), col("regex")) > 0
    matches = urls.join(
        candidates, (col("address") == col("fetched_by")) & is_match, "left"
    )
    precedence = struct(length("rule"), "verdict", "rule")
    best_matches = matches.groupBy(*urls.columns).agg(F.max(precedence).alias("winner"))
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "winner.rule", verdict)
