"""URL resolution and canonical form, as a few DataFrame projection steps.

``canonicalize_url`` follows RFC 3986 reference resolution with the behaviour of the
directory tools that produced the data:

* values that are blank or start (any case) with ``javascript:``, ``mailto:``, ``tel:`` or
  ``#`` are rejected;
* a value with its own host is taken as it is; only host-less values are resolved against
  the base, and only then are '.' and '..' segments removed;
* the result must be http(s) with a host; scheme and host are lower-cased, user info,
  fragment, an empty '?' and port 0 are dropped, an empty path becomes '/', runs of '/'
  collapse; a bad port or malformed IPv6 brackets reject the value.

Most values are canonical already, or such a path below a plain base; one regular expression
tells them, and only the others go through these steps.

Stages are chained through lambda variables (see :func:`let`), so the expression grows
linearly and stays small wherever the optimizer copies it into a filter or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirloom.functions.text import col_of, strip_white_space

# Split into scheme, authority, path, query, fragment (RFC 3986 appendix B, with the
# scheme restricted to letters, digits, '+', '-' and '.').
URL_PARTS = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"
REJECTED_PREFIX = r"(?i)^(?:javascript:|mailto:|tel:|#)"
HEX4 = "[0-9A-Fa-f]{1,4}"
IPV4_TAIL = r"(?<=:)(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}$"
IPV6_FULL = rf"^{HEX4}(?::{HEX4}){{7}}$"
IPV6_SHORT = rf"^(?:{HEX4}(?::{HEX4})*)?::(?:{HEX4}(?::{HEX4})*)?$"
IPV_FUTURE = r"^v[0-9A-Fa-f]+\..+$"
# Addresses that are canonical already: a lower-case host without port, then a path of visible
# ASCII characters without empty, '.' and '..' segments, and a query if there is a '?'.
PLAIN_ORIGIN = r"^(https?://[a-z0-9.\-]+)"
PLAIN_PATH = r"""/(?:(?!\.\.?(?:[/?]|\z))[!"$-.0->@-~]++(?:/|(?=\?|\z)))*+(?:\?[!"$-~]++)?\z"""

def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines projected columns into every filter and join condition that uses
    them; a value referenced many times would be copied that many times. A lambda
    variable is a single reference, so chained stages keep the expression tree linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _split(src: Column) -> list[Column]:
    return [
        F.lower(F.regexp_extract(src, URL_PARTS, 1)).alias("scheme"),
        F.regexp_extract(src, URL_PARTS, 2).alias("netloc"),
        F.regexp_extract(src, URL_PARTS, 3).alias("path"),
        F.regexp_extract(src, URL_PARTS, 4).alias("query"),
        F.substring_index(src, "#", 1).contains("?").alias("has_query"),
    ]


def _remove_dot_segments(segs: Column) -> Column:
    stack = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(
            s == "..",
            F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc),
        )
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    return F.when(last.isin(".", ".."), F.concat(stack, F.array(F.lit("")))).otherwise(stack)


def _merged_segments(base_path: Column, ref_path: Column) -> Column:
    def merge(base_parts: Column) -> Column:
        base_dir = F.slice(base_parts, 1, F.size(base_parts) - 1)
        return F.concat(base_dir, F.split(ref_path, "/", -1))

    return F.when(ref_path.startswith("/"), F.split(ref_path, "/", -1)).otherwise(
        let(F.split(base_path, "/", -1), merge)
    )


def _resolve(p: Column) -> Column:
    """RFC 3986 resolution of the split value against the split base."""
    vs, vn, vp, vq = p["v"]["scheme"], p["v"]["netloc"], p["v"]["path"], p["v"]["query"]
    bs, bn, bp, bq = p["b"]["scheme"], p["b"]["netloc"], p["b"]["path"], p["b"]["query"]
    as_is = (vs != "") & (vs != bs)
    relative = ~as_is & (vn == "")
    return F.struct(
        p["ok"].alias("ok"),
        F.when(vs != "", vs).otherwise(bs).alias("scheme"),
        F.when(relative, bn).otherwise(vn).alias("netloc"),
        F.when(relative & (vp == ""), bp)
        .when(relative, F.array_join(_remove_dot_segments(_merged_segments(bp, vp)), "/"))
        .otherwise(vp)
        .alias("path"),
        F.when(relative & (vp == "") & ~p["v"]["has_query"], bq).otherwise(vq).alias("query"),
    )


def _authority(r: Column) -> Column:
    """Split the resolved authority into host and port, checking IPv6 brackets."""
    netloc = r["netloc"]
    hostinfo = F.substring_index(netloc, "@", -1)
    bracketed = hostinfo.contains("[")
    after_open = F.substring_index(hostinfo, "[", -1)
    return F.struct(
        r["ok"].alias("ok"),
        r["scheme"].alias("scheme"),
        r["path"].alias("path"),
        r["query"].alias("query"),
        (~netloc.rlike(r"[\[\]]") | netloc.rlike(r"^([^\[\]]*@)?\[[^\[\]]*\](:[^\[\]]*)?$")).alias("brackets_ok"),
        bracketed.alias("bracketed"),
        F.when(bracketed, F.substring_index(after_open, "]", 1))
        .otherwise(F.substring_index(hostinfo, ":", 1))
        .alias("hostname"),
        F.regexp_extract(
            F.when(bracketed, F.substring_index(after_open, "]", -1)).otherwise(hostinfo),
            r"(?s)^[^:]*:(.*)$",
            1,
        ).alias("port"),
    )


def _ipv6_ok(host: Column) -> Column:
    v6 = F.regexp_replace(F.substring_index(host, "%", 1), IPV4_TAIL, "0:0")
    zone_ok = ~host.contains("%") | (F.substring_index(host, "%", -1) != "")
    groups = F.size(F.filter(F.split(v6, ":", -1), lambda s: s != ""))
    v6_ok = v6.rlike(IPV6_FULL) | (v6.rlike(IPV6_SHORT) & (groups <= 7))
    return F.when(host.startswith("v"), host.rlike(IPV_FUTURE)).otherwise(zone_ok & v6_ok)


def _assemble(a: Column) -> Column:
    hostname, port, path, query = a["hostname"], a["port"], a["path"], a["query"]
    digits = F.regexp_replace(port, r"^0+(?=.)", "")
    port_ok = (port == "") | (
        port.rlike(r"^[0-9]+$") & (F.length(digits) <= 5) & (digits.try_cast("int") <= 65535)
    )
    port_text = F.when((port == "") | (digits == "0"), F.lit("")).otherwise(F.concat(F.lit(":"), digits))
    host_text = F.when(
        a["bracketed"], F.concat(F.lit("["), F.lower(hostname), F.lit("]"))
    ).otherwise(F.lower(hostname))
    host_ok = ~a["bracketed"] | _ipv6_ok(hostname)
    path = F.when(path.startswith("/") | (path == ""), path).otherwise(F.concat(F.lit("/"), path))
    path = F.regexp_replace(F.when(path == "", F.lit("/")).otherwise(path), r"/{2,}", "/")
    ok = (
        a["ok"]
        & a["scheme"].isin("http", "https")
        & a["brackets_ok"]
        & (hostname != "")
        & host_ok
        & port_ok
    )
    url = F.concat(
        a["scheme"],
        F.lit("://"),
        host_text,
        port_text,
        path,
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
    )
    return F.when(ok, url)


def canonical_url(value: Column | str, base: Column | str | None = None) -> Column:
    """Canonical http(s) form of ``value`` resolved against ``base``; NULL if rejected."""
    raw_base = F.lit("") if base is None else F.coalesce(col_of(base), F.lit(""))
    base_col = strip_white_space(raw_base)

    def split_both(raw: Column) -> Column:
        usable = raw.isNotNull() & (raw != "") & ~raw.rlike(REJECTED_PREFIX)
        cleaned = F.regexp_replace(F.regexp_replace(raw, r"[\t\r\n]", ""), r"^[\x00-\x20]+", "")
        return let(
            F.struct(usable.alias("ok"), F.coalesce(cleaned, F.lit("")).alias("v"), base_col.alias("b")),
            lambda s: F.struct(
                s["ok"].alias("ok"),
                F.struct(*_split(s["v"])).alias("v"),
                F.struct(*_split(s["b"])).alias("b"),
            ),
        )

    def in_steps(v: Column) -> Column:
        parts = let(strip_white_space(v), split_both)
        resolved = let(parts, _resolve)
        authority = let(resolved, _authority)
        return let(authority, _assemble)

    def shortest_way(v: Column) -> Column:
        known = F.when(v.rlike(PLAIN_ORIGIN + PLAIN_PATH), v)
        if base is not None:
            below = v.rlike(f"^{PLAIN_PATH}") & raw_base.rlike(rf"{PLAIN_ORIGIN}(?:[/?#]|\z)")
            known = known.when(below, F.concat(F.regexp_extract(raw_base, PLAIN_ORIGIN, 1), v))
        return known.otherwise(in_steps(v))

    return let(col_of(value), shortest_way)


def canonicalize_url(
    df: DataFrame,
    value: Column | str,
    base: Column | str | None,
    out: str,
) -> DataFrame:
    """Add column ``out`` with :func:`canonical_url` of ``value`` against ``base``."""
    return df.withColumn(out, canonical_url(value, base))


def url_host(url: Column | str) -> Column:
    """Host of a canonical URL (brackets kept for IPv6)."""
    return F.regexp_extract(col_of(url), r"^[a-z][a-z0-9+.\-]*://(\[[^\]]*\]|[^/:?#]*)", 1)


def bare_host(url: Column | str) -> Column:
    """Host of a canonical URL with one leading 'www.' removed."""
    return F.regexp_replace(url_host(url), r"^www\.", "")


def url_path(url: Column | str) -> Column:
    """Path component: after scheme and host, before '?' or '#'; a relative URL is its own path."""
    return F.regexp_extract(col_of(url), URL_PARTS, 3)


def strip_fragment(url: Column | str) -> Column:
    """The URL with any '#' fragment removed, otherwise unchanged."""
    return F.substring_index(col_of(url), "#", 1)
