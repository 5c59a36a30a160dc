"""Host extraction and URL canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from threshmill.functions.common import bind

# Query parameters that identify a campaign or a referrer, not a page.
TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_|ref(?:=|\z))"

# scheme://[user@]host[:port][/path][?query][#fragment], with optional surrounding spaces.
_URL_PATTERN = (
    r"\A *+((?i:https?))://(?:[^\s/?#@]*+@)?([A-Za-z0-9-][A-Za-z0-9.-]*+)(:\d++)?"
    r"(/[^\s?#]*+)?(?:\?([^\s#]*+))?(?:#\S*+)? *+\z"
)
_SCHEME, _HOST, _PORT, _PATH, _QUERY = range(1, 6)


def normalize_host(hostname: Column) -> Column:
    """Lowercase a hostname and strip surrounding spaces and trailing dots; null if empty."""
    return nullif(rtrim(lower(trim(hostname)), lit(".")), lit(""))


def url_host(url: Column) -> Column:
    """Return the normalized host of an HTTP(S) URL, or null if the URL is invalid."""
    return normalize_host(regexp_extract(url, _URL_PATTERN, _HOST))


def canonical_url(url: Column, tracking: str = TRACKING_PARAM_PATTERN) -> Column:
    """Return the canonical form of a URL, or null if the URL is invalid.

    Removes user info, the default port, the fragment and query parameters matching `tracking`,
    then sorts the remaining parameters. The path is preserved and nothing is percent-decoded.
    """
    scheme, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group)
        for group in (_SCHEME, _PORT, _PATH, _QUERY)
    )
    scheme = lower(scheme)
    params = F.filter(
        split(query, "&"), lambda param: (param != "") & ~param.rlike(tracking)
    )
    origin = concat(
        scheme,
        lit("://"),
        url_host(url),
        when(concat(scheme, port).isin("http:80", "https:443"), "").otherwise(port),
    )
    return concat(
        origin,
        concat_ws(
            "?",
            coalesce(nullif(path, lit("")), lit("/")),
            nullif(array_join(sort_array(params), "&"), lit("")),
        ),
    )


def parent_domains(host: Column) -> Column:
    """Return the host and all of its parent domains, e.g. a.b.c gives c, b.c and a.b.c."""

    def suffixes(hostname: Column) -> Column:
        return transform(split(hostname, r"\."), lambda _, i: suffix(hostname, i + 1))

    def suffix(hostname: Column, n_labels: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -n_labels)

    return bind(host, suffixes)
