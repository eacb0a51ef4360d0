"""Column expressions for parsing raw HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storemetrics.llm.text import ascii_lower

# Markup and site boilerplate: comments, script/style/nav/footer elements, tags and entities.
_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)(?=[\s>]).*?(?:</\1\s*>|\z)|<[a-z/!?][^<>]*+>|&#?\w{1,32};"
# HTML language declarations, in order of precedence.
_LANGUAGE_PATTERNS = (
    r"""(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta(?=[^<>]*?(?:content-language|og:locale["'\s]))[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# A top-level domain, or a generic second-level label plus a country code, such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.\d][^.]*)"


def visible_text(html: Column) -> Column:
    """Strip markup and boilerplate, tolerating malformed HTML. Approximate, but sufficient for language detection."""
    return F.regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def declared_language(html: Column) -> Column:
    """Extract the language declared in the HTML, or null if there is none."""
    return F.coalesce(
        *(_extract_or_null(html, pattern) for pattern in _LANGUAGE_PATTERNS)
    )


def extract_host(url: Column) -> Column:
    """Extract a URL's ASCII-lowercased host without user info, port or trailing dot; null if there is none."""
    return F.rtrim(_extract_or_null(ascii_lower(url), _HOST_PATTERN), F.lit("."))


def extract_suffix(host: Column) -> Column:
    """`de` for `shop.example.de` and `co.uk` for `example.co.uk`; null for a bare name or a number."""
    return _extract_or_null(host, rf"\.({_SUFFIX_PATTERN})$")


def extract_domain(host: Column) -> Column:
    """Extract the registrable domain (the suffix plus the preceding label); null if there is no suffix."""
    return _extract_or_null(host, rf"(?:^|\.)([^.]+\.{_SUFFIX_PATTERN})$")


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
