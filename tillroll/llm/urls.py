"""Column expressions for parsing and canonicalising URLs. All of them accept arbitrary text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.expressions import let

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = ("utm_[a-z_]+", "gclid", "fbclid", "msclkid")


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or else an empty string."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL (RFC 3986, section 6), or null if its scheme or host is missing.

    Lowercases the scheme and host; removes user info, default ports, dot segments, unnecessary percent-encoding,
    tracking parameters and the fragment; and sorts the remaining query parameters. URLs that differ in scheme, "www."
    prefix or path case remain distinct.
    """

    def build_canonical_url(full_url: Column) -> Column:
        origin = F.lower(
            F.regexp_extract(full_url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+", 0)
        )
        without_userinfo = F.regexp_replace(origin, "://.*@", "://")
        base_url = F.regexp_replace(
            without_userinfo,
            r"^(http://.*?)\.?(?::80|:)?$|^(https://.*?)\.?(?::443|:)?$",
            "$1$2",
        )
        parameters = F.filter(
            F.split(F.regexp_extract(full_url, r"^[^?#]*\?([^#]*)", 1), "&"),
            lambda parameter: ~parameter.rlike(
                f"(?i)^$|^(?:{'|'.join(TRACKING_PARAMETERS)})(?:=|$)"
            ),
        )
        query = F.regexp_replace(
            F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?"
        )
        return F.when(
            origin != "",
            F.concat(
                base_url, let(extract_path(full_url), _remove_dot_segments), query
            ),
        )

    return let(
        _normalise_percent_encoding(F.btrim(url, F.lit(" \t<>"))), build_canonical_url
    )


def _normalise_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded letters, digits and ``-._~``, and uppercase the hex digits of all other escapes."""

    def normalise_escape(chunk: Column) -> Column:
        hex_digits = F.upper(F.substring(chunk, 2, 2))
        is_unreserved = hex_digits.rlike(
            "^(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"
        )
        replacement = F.when(
            is_unreserved, F.unhex(hex_digits).cast("string")
        ).otherwise(F.concat(F.lit("%"), hex_digits))
        return F.when(
            chunk.rlike(r"^%\p{XDigit}{2}"),
            F.concat(replacement, F.substr(chunk, F.lit(4))),
        ).otherwise(chunk)

    return F.when(
        url.contains("%"),
        F.array_join(F.transform(F.split(url, "(?=%)"), normalise_escape), ""),
    ).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit("(/[^/]*)")
    )
    return (
        F.when(path.contains("/."), F.aggregate(segments, F.lit(""), resolve_segment))
        .when(path == "", "/")
        .otherwise(path)
    )
