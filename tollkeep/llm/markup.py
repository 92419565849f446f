"""HTML extraction using Arrow's regular expressions, which run in linear time even on malformed markup."""

from html import unescape

import pyarrow as pa
import pyarrow.compute as pc

_NON_TEXT_PATTERN = r"(?is)<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)|<!--.*?(?:-->|$)|<[a-z!/?][^<>]*>"
_OVERLONG_CHAR_REF_PATTERN = r"&#[0-9]{9,}"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*(?P<code>[a-z]{2,3})[^a-z]""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?\s*(?P<code>[a-z]{2,3})[^a-z]""",
)


def extract_visible_text(html: pa.Array) -> pa.Array:
    """Replace scripts, styles, comments and tags with spaces, and unescape character references."""
    stripped = pc.replace_substring_regex(
        html, f"{_NON_TEXT_PATTERN}|{_OVERLONG_CHAR_REF_PATTERN}", " "
    )
    return pa.array(map(unescape, stripped.to_pylist()), pa.string())


def extract_declared_language(html: pa.Array) -> pa.Array:
    """Return the lower-case ``<html lang>`` code, falling back to a content-language meta tag, then to null."""
    codes = [
        pc.struct_field(pc.extract_regex(html, pattern), "code")
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    ]
    return pc.ascii_lower(pc.coalesce(*codes))
