"""Single-pass HTML parser for visible text, title, meta tags and links. Tolerates bad markup."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
# Maps each linking element to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|template|noscript)(?=[\s/>])({_INSIDE_TAG})>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_INSIDE_TAG})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass
class ParsedPage:
    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict] = field(default_factory=list)
    links: list[dict] = field(default_factory=list)


def parse_html(html: str) -> ParsedPage:
    """Parse a page. The text has one line per block and excludes scripts, styles and comments."""
    page, anchor_text = ParsedPage(), None
    tokens = _MARKUP.split(html)
    lines = [[tokens[0]]]
    for hidden_tag, hidden_attrs, content, tag, attrs, text in zip(
        *[iter(tokens[1:])] * 6
    ):
        name = (hidden_tag or tag or "").lower()
        if name.lstrip("/") in BLOCK_TAGS:
            lines.append([])
            anchor_text = None
        elif name == "/a":
            anchor_text = None
        elif name in LINK_ATTRIBUTES:
            if url := _parse_attributes(attrs or hidden_attrs).get(
                LINK_ATTRIBUTES[name]
            ):
                page.links.append(
                    {"path": f"{name.upper()}@/{LINK_ATTRIBUTES[name]}", "url": url}
                )
                if name == "a":
                    anchor_text = page.links[-1]["text"] = []
        elif name == "meta":
            page.metas.append(_parse_attributes(attrs))
        elif name == "title" and page.title is None:
            page.title = _normalize_text([content])
        elif name == "html":
            page.language = _parse_attributes(attrs).get("lang")
        if text:
            lines[-1].append(text)
            if anchor_text is not None:
                anchor_text.append(text)
    for link in page.links:
        if "text" in link:
            link["text"] = _normalize_text(link["text"])
    page.text = "\n".join(filter(None, map(_normalize_text, filter(None, lines))))
    return page


def _parse_attributes(raw_attrs: str | None) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(raw_attrs or "")
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


def _normalize_text(parts: list[str]) -> str:
    return " ".join(unescape("".join(parts)).split())
