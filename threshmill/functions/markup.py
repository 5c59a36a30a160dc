"""Extract the title and visible text from HTML pages.

Tags, comments and character references follow the tokenization rules of the HTML standard.
No DOM tree is built: a single pass over the tags is enough to identify the visible text.
"""

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from threshmill.functions.batches import slice_batches

# Boilerplate elements to drop, and block elements whose start and end tags break the line.
BOILERPLATE_TAGS = ("nav", "footer")
BLOCK_TAGS = frozenset(
    "p div br li tr td th h1 h2 h3 h4 h5 h6 header main section article nav footer".split()
)
# Elements whose content is treated as text up to the matching end tag, even if it contains markup.
_RAW_TEXT_ELEMENTS = "title textarea style xmp iframe noembed noframes".split()

_WS = r"\t\n\f\r "
_ATTRIBUTE_VALUE = rf""""[^"]*+"?|'[^']*+'?|[^{_WS}>]*+"""
_ATTRIBUTE = rf"[^{_WS}/>][^{_WS}/>=]*+(?:[{_WS}]*+=[{_WS}]*+(?:{_ATTRIBUTE_VALUE}))?"
_MARKUP_RE = re.compile(
    rf"<(?:(/?)([A-Za-z][^{_WS}/>]*+)(?:[{_WS}/]++|{_ATTRIBUTE})*+>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(?:[!?]|/(?=.))[^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_RES = {
    name: re.compile(rf"(?ai)</{name}[{_WS}/>]|\Z") for name in _RAW_TEXT_ELEMENTS
}
_RAW_TEXT_END_RES["plaintext"] = re.compile(r"\Z")
_SCRIPT_DELIMITER_RE = re.compile(rf"(?ai)<!(?=--)|-->|</?script(?=[{_WS}/>])")
_ENTITY_RE = re.compile(r"&(?:#0*([0-9]+)|#[xX]0*([0-9A-Fa-f]+)|[A-Za-z0-9]+);?")
_WHITESPACE_RE = re.compile(rf"[{_WS}\xa0]{{2,}}|[\t\n\f\r\xa0]")


def extract_page_content(markup: Column) -> Column:
    """Return a struct of each page's ``title`` and ``text``; both are null for null input."""

    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in slice_batches(batches):
            rows = [
                (None, None) if page is None else parse_html(page)
                for page in pages.to_pylist()
            ]
            yield pa.array(
                rows, pa.struct([("title", pages.type), ("text", pages.type)])
            )

    return arrow_udf(parse_pages, "title string, text string")(markup)


def parse_html(page: str) -> tuple[str | None, str]:
    """Return the first title and the non-empty lines, excluding scripts, styles and boilerplate."""
    titles, lines = [], [[]]
    boilerplate_depth = dict.fromkeys(BOILERPLATE_TAGS, 0)
    for kind, value in _tokenize_html(page):
        if kind == "title":
            titles.append(value)
        elif kind == "text":
            if not any(boilerplate_depth.values()):
                lines[-1].append(value)
        elif value in BLOCK_TAGS:
            lines.append([])
            if value in boilerplate_depth:
                boilerplate_depth[value] = max(
                    0, boilerplate_depth[value] + (1 if kind == "start" else -1)
                )
    normalized_lines = (
        _collapse_whitespace(fragments) for fragments in lines if fragments
    )
    return _collapse_whitespace(titles[:1]) or None, "\n".join(
        filter(None, normalized_lines)
    )


def _tokenize_html(page: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, value) tokens.

    The value is a tag name for ``start`` and ``end``, and content for ``text`` and ``title``.
    """
    position = 0
    while match := _MARKUP_RE.search(page, position):
        if match.start() > position:
            yield "text", _decode_entities(page[position : match.start()])
        position = match.end()
        closing, tag = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        yield "end" if closing else "start", tag
        if not closing and tag == "script":
            position = _find_script_end(page, position)
        elif not closing and tag in _RAW_TEXT_END_RES:
            end = _RAW_TEXT_END_RES[tag].search(page, position).start()
            raw = page[position:end].replace("\0", "�")
            position = end
            if tag == "title":
                yield "title", _decode_entities(raw)
            elif tag != "style":
                yield "text", _decode_entities(raw) if tag == "textarea" else raw
    yield "text", _decode_entities(page[position:])


def _find_script_end(page: str, position: int) -> int:
    """Return the offset at which the script content ends.

    Inside ``<!--``, a nested script tag consumes the next end tag.
    """
    in_comment = in_nested_script = False
    for match in _SCRIPT_DELIMITER_RE.finditer(page, position):
        delimiter = match.group().lower()
        if delimiter == "<!":
            in_comment = True
        elif delimiter == "-->":
            in_comment = in_nested_script = False
        elif delimiter == "<script":
            in_nested_script = in_comment
        elif in_nested_script:
            in_nested_script = False
        else:
            return match.start()
    return len(page)


def _decode_entities(text: str) -> str:
    return _ENTITY_RE.sub(_decode_entity, text) if "&" in text else text


def _decode_entity(found: re.Match) -> str:
    digits = found[1] or found[2]
    if not digits:
        return html.unescape(found[0])
    if len(digits) > 7:
        return "�"
    code_point = int(digits, 10 if found[1] else 16)
    # html.unescape drops control characters that the HTML standard preserves.
    return html.unescape(f"&#{code_point};") or chr(code_point)


def _collapse_whitespace(fragments: list[str]) -> str:
    return _WHITESPACE_RE.sub(" ", "".join(fragments)).strip(" ")
