"""Allow or block pages by URL, using pattern rules indexed by their rarest literal token.

An address is a URL's host followed by its path. Rules use the same format, such as `example.com/en/`. A rule
matches its host and all subdomains when the path starts with the rule's path. In both parts, `*` matches any text
and `^` matches a token boundary; a trailing `$` anchors the end of the path. A rule with no host matches any host.

A token is a run of ASCII letters and digits. Each rule is indexed by whichever of its complete tokens occurs in
the fewest addresses. Addresses are joined to the index on token and only those candidate rules are evaluated as
regexes, so the cost scales with the number of addresses rather than addresses times rules.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.shared import checkpoint_and_clean_shuffle, join_with_salt
from haulcast.session import create_lookup_table

RULE_SCHEMA = "pattern string, verdict string, priority int"
VERDICTS = ("allow", "block")

# Site-level allow and block rules for the corpus. These take priority over the blocklists below.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Host keywords that indicate adult, gambling or piracy sites, and paths that serve no prose content.
BLOCKED_HOST_KEYWORDS = (
    "adult",
    "porn",
    "xxx",
    "escort",
    "casino",
    "betting",
    "poker",
    "warez",
    "torrent",
)
BLOCKED_PATH_PATTERNS = (
    "/wp-admin/",
    "/cgi-bin/",
    "/*^login^",
    "/*^checkout^",
    "/*.exe$",
    "/*.zip$",
)

# A rule index larger than this uses a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 16 * 2**20

# Rules with no complete token are evaluated against every address, so their number is capped.
MAX_UNINDEXED_RULES = 100

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9]"
_TOKEN_BOUNDARY_PATTERN = f"(?:(?<!{_TOKEN_CHAR_PATTERN})|(?!{_TOKEN_CHAR_PATTERN}))"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL is null or has no `://`.

    The host includes any port or user name. The path excludes the query string and fragment.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*+)([^?#]*+)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _tokenize_url(host: Column, path: Column, token_regex: str) -> Column:
    """Return the distinct host and path tokens, then the empty token. Path tokens are prefixed with a slash."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(token_regex), 0) for part in (host, path)
    )
    return F.array_distinct(
        F.concat(
            host_tokens,
            F.transform(path_tokens, lambda token: F.concat(F.lit("/"), token)),
            F.lit([""]),
        )
    )


def _wildcard_segment_regexes(pattern: Column) -> Column:
    """Split a pattern on `*` wildcards and return a regex for each segment."""
    escaped = F.regexp_replace(pattern, r"([^A-Za-z0-9*^])", r"\\$1")
    return F.split(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN)), r"\*"
    )


def _build_sequential_regex(
    segments: Column, first: str, wildcard: str, last: Column
) -> Column:
    """Build a regex matching each segment at its earliest position. Atomic groups avoid catastrophic backtracking."""

    def to_atomic_group(segment: Column, position: Column) -> Column:
        suffix = F.when(position == F.size(segments) - 1, last).otherwise("")
        return F.concat(
            F.lit("(?>"),
            F.when(position == 0, first).otherwise(wildcard),
            segment,
            suffix,
            F.lit(")"),
        )

    return F.array_join(F.transform(segments, to_atomic_group), "")


def compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules and add each one's regex `expression` and the `tokens` any matching address must contain."""
    pattern = F.col("pattern")
    host = F.coalesce(
        F.nullif(_ascii_lower(F.substring_index(pattern, "/", 1)), F.lit("")),
        F.lit("*"),
    )
    path = F.regexp_extract(pattern, r"(?s)(/.*?)\$?\z", 1)
    is_anchored = pattern.rlike(r"(?s)/.*\$\z")
    expression = F.concat(
        F.lit(r"(?s)\A"),
        _build_sequential_regex(
            _wildcard_segment_regexes(host),
            r"[^/]*?(?<![^.])",
            "[^/]*?",
            F.lit("(?![^/])"),
        ),
        _build_sequential_regex(
            _wildcard_segment_regexes(path),
            "",
            ".*?",
            F.when(is_anchored, r"\z").otherwise(""),
        ),
    )
    path_glob = F.concat(path, F.when(is_anchored, "").otherwise("*"))
    tokens = _tokenize_url(
        host,
        path_glob,
        rf"(?<!{_TOKEN_CHAR_PATTERN})(?<!\*){_TOKEN_CHAR_PATTERN}++(?!\*)",
    )
    priority = F.zeroifnull("priority") if "priority" in rules.columns else F.lit(0)
    return (
        rules.filter(pattern != "")
        .select("pattern", "verdict", priority.alias("priority"))
        .distinct()
        .withColumns({"expression": expression, "tokens": tokens})
    )


def index_rules(rules: DataFrame, address_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest `token`, with `size` as the number of addresses that contain the token.

    `address_tokens` has one row per address and token.
    """
    address_counts = address_tokens.groupBy("token").agg(F.count("*").alias("size"))
    rule_tokens = (
        compile_rules(rules)
        .select("*", F.explode("tokens").alias("token"))
        .drop("tokens")
    )
    # The join key can be heavily skewed, since many rules may share a token such as `com`.
    rule_counts = rule_tokens.groupBy("token").agg(F.count("*").alias("size"))
    token_stats = rule_counts.join(
        address_counts.withColumnRenamed("size", "n_holders").hint("merge"),
        "token",
        "left",
    )
    rarest_token = F.min(
        F.struct(F.col("token") == "", F.zeroifnull("n_holders").alias("size"), "token")
    )
    return (
        join_with_salt(rule_tokens, checkpoint_and_clean_shuffle(token_stats), "token")
        .groupBy("pattern", "verdict", "priority", "expression")
        .agg(rarest_token.alias("rarest"))
        .select(
            "rarest.token",
            "rarest.size",
            "pattern",
            "verdict",
            "priority",
            "expression",
        )
    )


def join_candidate_rules(address_tokens: DataFrame, index: DataFrame) -> DataFrame:
    """Join each address to the rules indexed by its tokens. Expects `index` to be checkpointed."""
    n_bytes, n_unindexed, n_invalid = index.agg(
        F.zeroifnull(
            F.sum(F.octet_length(F.concat("token", "pattern", "expression")) + 64)
        ),
        F.count_if(F.col("token") == ""),
        F.count_if(~F.col("verdict").isin(*VERDICTS).eqNullSafe(True)),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} rules have a verdict other than {VERDICTS}")
    if n_unindexed > MAX_UNINDEXED_RULES:
        raise ValueError(
            f"{n_unindexed} rules have no whole token; mark the edges of a word with ^"
        )
    active_rules = index.filter(F.col("size") > 0)
    if n_bytes <= MAX_BROADCAST_BYTES:
        return address_tokens.join(F.broadcast(active_rules.drop("size")), "token")

    # Salt hot tokens to spread their addresses across tasks, and replicate the token's rules for every salt.
    n_salts = F.ceil(F.col("size") / 100_000)
    token_counts = checkpoint_and_clean_shuffle(
        active_rules.select("token", "size").distinct()
    )
    salted = join_with_salt(address_tokens, token_counts, "token").withColumn(
        "salt", F.pmod(F.xxhash64("address"), n_salts)
    )
    replicated_rules = active_rules.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("size")
        .join(replicated_rules.drop("size").hint("merge"), ["token", "salt"])
        .drop("salt")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row of `pages` with the `host` and `path` of its `url`, the winning `rule`, and its `verdict`.

    `rules` has a `pattern`, a `verdict` of allow or block, and an optional `priority`. Matching rules are ranked by
    highest priority, then longest pattern, then block over allow, then lexicographically greatest pattern. If none
    match, `rule` and `priority` are null and the verdict is `default`. Null and empty patterns are ignored.

    The input row is returned as the struct `page` to avoid column name collisions. Rows are shuffled once, so drop
    large unused columns first. Duplicate rows are preserved, and each distinct address is evaluated once. A null
    URL or one without `://` has an empty host and path. URLs are never truncated, and empty input produces no
    rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, got {default!r}")
    keyed_pages = pages.select(
        F.struct("*").alias("page"), F.concat(*split_url(F.col("url"))).alias("address")
    )
    host = F.substring_index("address", "/", 1)
    path = F.regexp_extract("address", "(?s)/.*", 0)
    addresses = checkpoint_and_clean_shuffle(
        keyed_pages.groupBy("address").agg(F.count("*").alias("size"))
    )
    address_tokens = addresses.select(
        "address",
        F.explode(_tokenize_url(host, path, f"{_TOKEN_CHAR_PATTERN}++")).alias("token"),
    )

    index = checkpoint_and_clean_shuffle(index_rules(rules, address_tokens))
    precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    matches = join_candidate_rules(address_tokens, index).filter(
        F.regexp_like("address", "expression")
    )
    best_matches = (
        addresses.unionByName(
            matches.select("address", precedence.alias("best")),
            allowMissingColumns=True,
        )
        .groupBy("address")
        .agg(F.max("size").alias("size"), F.max("best").alias("best"))
    )
    return join_with_salt(
        keyed_pages, checkpoint_and_clean_shuffle(best_matches), "address"
    ).select(
        "page",
        host.alias("host"),
        path.alias("path"),
        F.col("best.pattern").alias("rule"),
        "best.priority",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def build_corpus_rules(spark: SparkSession) -> DataFrame:
    """Build the rule table, with site rules at priority 1 and the host and path blocklists at priority 0."""
    patterns = [f"*^{keyword}^*" for keyword in BLOCKED_HOST_KEYWORDS] + list(
        BLOCKED_PATH_PATTERNS
    )
    rules = [(*rule, 1) for rule in SITE_RULES.items()] + [
        (pattern, "block", 0) for pattern in patterns
    ]
    return create_lookup_table(spark, rules, RULE_SCHEMA)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict. A winning site rule is reported in `rule`, a blocklist match in `pattern`."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    is_site_rule = F.col("priority") == 1
    return apply_url_rules(pages, build_corpus_rules(spark)).select(
        "page.page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )
