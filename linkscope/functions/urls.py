"""URL splitting and registrable-domain reduction as Spark column expressions.

Everything here builds ``Column`` objects, so the work runs inside the JVM
(whole-stage code generation) on whichever DataFrame the caller applies it to.
The expensive step of each rule (one regular-expression pass, one
lower-casing) is exposed separately so callers can compute it once per row or
array element and derive the cheap parts from the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lenient absolute-URL grammar. Group 1 is the host exactly as written (user
# info and port removed, case kept), group 2 is path plus query, possibly empty.
# A string that does not match the whole pattern is not a usable http(s) URL.
URL_PATTERN = (
    r"(?is)\Ahttps?://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:@\[]+)"
    r"(?::[0-9]*)?((?:[/?][^#]*)?)(?:#.*)?\z"
)

# Leading and trailing runs of characters U+0000 to U+0020 (Java's String.trim set).
EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# A dotted IPv4 address of four decimal numbers.
IPV4_PATTERN = r"\A[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"

# Marker that starts a successful split; it can never start a trimmed URL.
_MARK = "\u0001"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edge_controls(col: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.regexp_replace(_col(col), F.lit(EDGE_CONTROLS), F.lit(""))


def split_url(col: Column | str) -> Column:
    """One regex pass: ``MARK host # path_query`` for a valid URL, else the trimmed text.

    Neither the host nor path_query can hold ``#``, and a trimmed URL never
    starts with the marker, so the parts can be read back with cheap string
    functions (:func:`split_host`, :func:`split_path_query`, :func:`split_valid`).
    """
    return F.regexp_replace(strip_edge_controls(col), F.lit(URL_PATTERN), F.lit(_MARK + "$1#$2"))


def split_valid(split: Column) -> Column:
    return split.startswith(_MARK)


def split_host(split: Column) -> Column:
    return F.when(split_valid(split), F.substring_index(F.substring(split, 2, 1 << 30), "#", 1))


def split_path_query(split: Column) -> Column:
    return F.when(split_valid(split), F.substring_index(split, "#", -1))


def url_parts(col: Column | str) -> tuple[Column, Column, Column]:
    """Return ``(host, path_query, is_valid)`` for a URL column.

    Host and path_query are null for invalid URLs; a null input gives null for
    all three. Use inside one projection (Spark eliminates the repeated split
    there); to filter on the parts, materialise :func:`split_url` first.
    """
    s = split_url(col)
    return split_host(s), split_path_query(s), split_valid(s)


def with_url_parts(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}host``, ``{prefix}path_query`` and ``{prefix}is_valid`` columns."""
    split = df.select("*", split_url(col).alias("__split"))
    s = F.col("__split")
    return split.select(
        *[F.col(f"`{c}`") for c in df.columns],
        split_host(s).alias(f"{prefix}host"),
        split_path_query(s).alias(f"{prefix}path_query"),
        split_valid(s).alias(f"{prefix}is_valid"),
    )


def suffixes_by_labels(rows: Iterable[tuple[str, int]]) -> dict[int, list[str]]:
    """Group ``(suffix, labels)`` pairs by label count, lower-casing each suffix."""
    grouped: dict[int, set[str]] = {}
    for suffix, labels in rows:
        if suffix is None:
            continue
        s = suffix.strip().lower()
        n = s.count(".") + 1 if labels is None else int(labels)
        grouped.setdefault(n, set()).add(s)
    return {k: sorted(v) for k, v in grouped.items()}


def domain_key(host: Column | str) -> Column:
    """Lower-case a host (Unicode default mapping, locale independent), drop one trailing dot."""
    return F.regexp_replace(F.lower(_col(host)), F.lit(r"\.\z"), F.lit(""))


def domain_from_key(key: Column, suffixes: Mapping[int, Iterable[str]]) -> Column:
    """Registrable domain of a host already passed through :func:`domain_key`.

    Bracketed IPv6 literals, dotted IPv4 addresses and names without a dot are
    their own domain. Otherwise the longest listed suffix the host ends in
    (after a dot) is kept with one more label; with no listed suffix the last
    two labels are kept, and a host equal to a suffix stays whole. Each group of
    suffixes with the same label count becomes one hash-set (``InSet``) test.
    """
    dots = F.length(key) - F.length(F.replace(key, F.lit("."), F.lit("")))
    own = key.startswith("[") | key.rlike(IPV4_PATTERN) | (dots == 0)
    result = F.when(key.isNull(), F.lit(None).cast("string")).when(own, key)
    for k, values in suffixes.items():
        if values and k > 1:
            result = result.when((dots == k - 1) & key.isin(list(values)), key)
    for k in sorted(suffixes, reverse=True):
        values = list(suffixes[k])
        if not values or k < 1:
            continue
        result = result.when(
            (dots >= k) & F.substring_index(key, ".", -k).isin(values),
            F.substring_index(key, ".", -(k + 1)),
        )
    return result.otherwise(F.substring_index(key, ".", -2))


def registrable_domain(host: Column | str, suffixes: Mapping[int, Iterable[str]]) -> Column:
    """Reduce a host to its registrable (paid-level) domain; see :func:`domain_from_key`."""
    return domain_from_key(domain_key(host), suffixes)
