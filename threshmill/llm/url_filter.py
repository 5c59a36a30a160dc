"""Filter URLs by host and path rules, using only built-in Spark functions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These
candidates are equi-joined to the rules on a four-byte SHA-256 prefix. Matches are then verified
against the full digest, and the most specific rule applies. The cost per URL depends on the number
of distinct host depths and path lengths in the rules, not on the number of rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    url_decode,
    when,
)

from threshmill.llm.rows import create_literal_df
from threshmill.operators.joins import lookup
from threshmill.scratch import measure

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `apply_url_rules` from a short (verdict, host, path) list."""
    return create_literal_df(spark, rules, "verdict string, host string, path string")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    canonical: bool = False,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to the next ``?`` or ``#``. Both are empty if the URL
    is null or has no ``://``.

    With `canonical`, URLs are normalized so that alternative spellings cannot bypass a rule. User
    info, port and redundant dots are stripped from the host, percent-escapes are decoded once, and
    backslashes become slashes. The path starts with ``/`` and has no empty, ``.`` or ``..``
    segments. Rules must already be in this canonical form.

    `rules` has columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest host plus path takes
    precedence, then the longer host, then ``block``. If no rule matches, ``rule`` is null and the
    verdict is `default`. A rule with a null path matches every path. Rules with no host or an
    unknown verdict are ignored.

    Each input row produces exactly one output row, including duplicates. Existing columns with the
    four output names are overwritten, and all others are preserved. Empty input gives empty output.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes from 1 to 7."
        )
    hashed_rules = measure(_hash_rules(rules, prefix_bytes))
    # Safe to collect: the size of these sets is bounded by the length of the longest rule.
    depths, lengths = hashed_rules.rows.agg(
        collect_set("depth"), collect_set("length")
    ).first()

    parsed = _parse_urls(
        pages.drop("host", "path", "rule", "verdict"), canonical
    ).withColumns(
        {
            # Truncate to the maximum rule depth and length so equivalent URLs are evaluated once.
            "tail": substring_index("host", ".", -max(depths, default=0)),
            "head": substring("path", 1, max(lengths, default=0)),
        }
    )
    digests = _build_lookup_digests(
        parsed.select("tail", "head").distinct(), depths, lengths
    )
    candidates = digests.withColumn(
        "hash_prefix", _hash_prefix(col("digest"), prefix_bytes)
    )
    best_matches = (
        lookup(candidates, hashed_rules.drop("depth", "length"), ["hash_prefix"])
        # An equality check would be pushed into the join key, defeating the short hash prefix.
        .where(startswith("digest", "rule_digest"))
        .groupBy("tail", "head")
        .agg(F.max("ranked").alias("best"))
    )
    return lookup(parsed, best_matches, ["tail", "head"], "left").select(
        "page.*",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _parse_urls(pages: DataFrame, canonical: bool) -> DataFrame:
    """Return each row as a ``page`` struct, along with the ``host`` and ``path`` of its URL."""
    url = coalesce(col("url").cast("string"), lit(""))
    if canonical:
        url = translate(url, "\\", "/")
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    if canonical:
        host = _canonicalize_host(host)
        path = _canonicalize_path(path)
    return pages.select(
        struct("*").alias("page"), _ascii_lower(host).alias("host"), path.alias("path")
    )


def _canonicalize_host(host: Column) -> Column:
    hostname = _percent_decode(
        regexp_replace(substring_index(host, "@", -1), r":[0-9]*\z", "")
    )
    return btrim(regexp_replace(hostname, r"\.+", "."), lit("."))


def _canonicalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        """Apply one segment. `acc` has a trailing slash only after a directory segment."""
        directory = rtrim(acc, lit("/"))
        return (
            when(segment == "..", regexp_replace(directory, r"(?:^|/[^/]*)\z", "/"))
            .when(segment == ".", concat(directory, lit("/")))
            .otherwise(concat(directory, lit("/"), segment))
        )

    return aggregate(split(_percent_decode(path), "/"), lit(""), resolve_segment)


def _percent_decode(text: Column) -> Column:
    """Decode percent-escapes, leaving plus signs and malformed escapes unchanged."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    rule = concat(host, path).alias("rule")
    return (
        rules.where(verdict.isin(*VERDICTS) & (host != ""))
        .groupBy(
            _ascii_lower(host).alias("host"), coalesce(path, lit("")).alias("path")
        )
        .agg(F.max(verdict).alias("verdict"))
        .select(
            _hash_prefix(_host_path_digest(host, path), prefix_bytes).alias(
                "hash_prefix"
            ),
            _host_path_digest(host, path).alias("rule_digest"),
            struct(F.length(rule), F.length(host), verdict, rule).alias("ranked"),
            size(split(host, r"\.")).alias("depth"),
            F.length(path).alias("length"),
        )
    )


def _build_lookup_digests(
    urls: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Compute a ``digest`` per host suffix and path prefix pair at the given depths and lengths."""
    suffixes = array(*(substring_index("tail", ".", -depth) for depth in depths))
    prefixes = array(*(substring("head", 1, length) for length in lengths))
    return (
        urls.withColumn(
            "suffix", explode(array_distinct(suffixes.cast("array<string>")))
        )
        .withColumn("prefix", explode(array_distinct(prefixes.cast("array<string>"))))
        .select(
            "tail",
            "head",
            _host_path_digest(col("suffix"), col("prefix")).alias("digest"),
        )
    )


def _host_path_digest(host: Column, path: Column) -> Column:
    """Hash the host and path with SHA-256, delimited by ``#`` because neither contains it."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _hash_prefix(digest: Column, n_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, n_bytes)), 16, 10).cast("long")


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
