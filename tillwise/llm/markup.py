"""Column expressions for parsing the HTML and URL of a web page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CODE = r"(?<code>script|style)(?=[\s/>]).*?(?:</\k<code>\s*>|\z)"
# A boilerplate element needs its own closing tag and may contain closed elements of the same name.
# Matching stops at an unclosed one, so pages with many unclosed tags still parse in linear time.
_INSIDE = r"[^<]++|<(?!/?\k<name>[\s/>])"
_END = r"</\k<name>\s*>"
_NESTED = rf"<\k<name>(?:{_INSIDE})*+{_END}"
_BOILERPLATE = rf"(?<name>nav|footer)(?=[\s/>])(?:{_INSIDE}|{_NESTED})*+{_END}"
# Everything except the page content: comments, scripts, styles, boilerplate, tags and entities.
_NON_TEXT = rf"(?is)<(?:!--.*?(?:-->|\z)|{_CODE}|{_BOILERPLATE}|[^<>]*>)|&#?\w+;"
# Language declarations in the <html> and <meta> tags. Group 1 is the primary subtag.
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]/]*\]|[^/?#:\s]*[^/?#:\s.])"
# Generic second-level country domains, such as co.uk, count as a suffix. Numeric hosts have none.
_SUFFIX = r"((?:(?:ac|co|com|edu|gov|net|org)\.(?=[a-z]{2}$))?[^.\d][^.]*)$"


def extract_visible_text(html: Column) -> Column:
    """Return the page text with markup and boilerplate removed."""
    return F.regexp_replace(html, _NON_TEXT, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the declared language code, lowercased and without region, or null if undeclared."""
    codes = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    )
    return F.lower(F.coalesce(*codes))


def extract_host(url: Column) -> Column:
    """Return the lowercased host without ``www``; empty if the URL is null or has no host."""
    return F.coalesce(F.regexp_extract(F.lower(url), _HOST, 1), F.lit(""))


def extract_public_suffix(host: Column) -> Column:
    """Return the public suffix of a host, such as ``fr`` or ``co.uk``; empty if there is none."""
    return F.regexp_extract(host, rf"\.{_SUFFIX}", 1)


def extract_domain(host: Column) -> Column:
    """Return the registrable domain (public suffix plus one label), falling back to the host."""
    domain = F.regexp_extract(host, rf"(?<![^.])[^.]+\.{_SUFFIX}", 0)
    return F.coalesce(F.nullif(domain, F.lit("")), host)
