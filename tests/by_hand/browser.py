"""Reference HTML parser and CSS selector engine, using the standard library's tokenizer and top-down matching."""

import re
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

VOID_TAGS = {"br", "img", "input", "meta"}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    **dict.fromkeys(
        ["p", "div", "ul", "table", "h1", "h2", "h3"], ({"p"}, {"div", "td"})
    ),
    "li": ({"li"}, {"ul"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr"}),
}


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Element("root")]

    def close_up_to(self, tags, boundary_tags=()):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in boundary_tags:
                return
            if self.stack[depth].tag in tags:
                del self.stack[depth:]
                return

    def handle_starttag(self, tag, attrs):
        if tag in IMPLIED_END_TAGS:
            self.close_up_to(*IMPLIED_END_TAGS[tag])
        if tag == "tr" and self.stack[-1].tag == "table":
            self.handle_starttag("tbody", [])
        element = SubElement(
            self.stack[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in VOID_TAGS:
            self.stack.append(element)

    def handle_endtag(self, tag):
        self.close_up_to({tag})

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            SubElement(self.stack[-1], "#text").text = data


@cache
def parse(html: str | None) -> Element:
    builder = _DomBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.stack[0]


def select(root: Element, selector: str) -> list[Element]:
    matches, children_only = [root], False
    for step in selector.split():
        if step == ">":
            children_only = True
            continue
        parents = (
            matches
            if children_only
            else [node for match in matches for node in match.iter()]
        )
        matches, children_only = [
            child for parent in parents for child in _select_children(parent, step)
        ], False
    matches = set(matches)
    return [element for element in root.iter() if element in matches]


def _select_children(parent: Element, step: str):
    for position, child in enumerate((c for c in parent if c.tag != "#text"), 1):
        simple_selectors = {child.tag, f"#{child.get('id')}", f":nth-child({position})"}
        simple_selectors.update(f".{name}" for name in child.get("class", "").split())
        if simple_selectors.issuperset(re.findall(r"[.#:]?[^.#:]+", step)):
            yield child


def value(element: Element, attr: str, base_url: str | None) -> str | None:
    if attr != "text":
        return element.get(attr) and urljoin(base_url or "", element.get(attr))
    raw_text = "".join(
        "\ue000" if node.tag == "br" else node.text or "" for node in element.iter()
    )
    return "\n".join(
        re.sub(r"\s+", " ", line).strip()
        for line in raw_text.split("\ue000")
        if line.strip()
    )
