"""Parse a stored page into an element tree, with browser-style error recovery for malformed HTML.

Spark's XPath functions require well-formed XML, which crawled pages are not. Recovery covers the
errors that change an element's parent: omitted end tags, omitted table sections, unmatched end tags,
misplaced content in tables, and formatting elements that are unclosed or misnested across a block.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.entities import html5


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing rules.
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_DOCUMENT_TAGS = _tag_set("html head body")
_HEAD_TAGS = _tag_set("base link meta script style title")
_HIDDEN_TAGS = _tag_set("script style template")
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_TABLE_SECTION_TAGS = _tag_set("tbody tfoot thead")
_TABLE_PART_TAGS = _TABLE_SECTION_TAGS | _tag_set("caption colgroup td th tr")
_TABLE_CONTEXT_TAGS = _TABLE_SECTION_TAGS | {"table", "tr"}
_ALLOWED_IN_TABLE = _TABLE_PART_TAGS | _HIDDEN_TAGS | {"col", "form"}
_BLOCK_TAGS = _HEADING_TAGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul"
)
_SCOPE_TAGS = _tag_set("body caption marquee object table td th")
_STRUCTURAL_TAGS = _BLOCK_TAGS | _TABLE_PART_TAGS | _SCOPE_TAGS | {"button", "select"}
_ITEM_SCOPE = _STRUCTURAL_TAGS - {"address", "div", "p"}
_PARAGRAPH_SCOPE = _STRUCTURAL_TAGS - {"p"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "option": ({"option"}, _STRUCTURAL_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
    "table": ({"table"}, _SCOPE_TAGS - {"marquee", "object"}),
}
# An end tag is ignored if one of these scope boundaries lies between it and its open element.
_END_TAG_SCOPES = {
    **dict.fromkeys(_STRUCTURAL_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(_TABLE_PART_TAGS | {"table"}, {"body", "table"}),
    "li": _SCOPE_TAGS | {"ol", "ul"},
    "p": _SCOPE_TAGS | {"button"},
}
# Table part -> (allowed parents, implied parent to insert if none is open).
_TABLE_PARENTS = {
    "td": ({"tr"}, "tr"),
    "th": ({"tr"}, "tr"),
    "tr": (_TABLE_SECTION_TAGS, "tbody"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+"""
_RAW_TEXT_TAGS = "(?i:script|style|template|textarea|title|iframe)"
# Matches text followed by a tag (with its content, for raw text elements), a comment or end of input.
_TOKEN = re.compile(
    rf"""( [^<]*+ (?: <(?![A-Za-z/!?]) [^<]*+ )*+ )
    (?: ( < (?: /[A-Za-z][^>]*+ | (?: ({_RAW_TEXT_TAGS})(?=[\s/>]) | [A-Za-z] ) {_ATTRIBUTES} ) > )
        (?(3) (.*?) (?: </(?i:\3)(?=[\s/>])[^>]*+>? | \Z ) )
      | <!--(?: -?> | .*?(?:--!?>|\Z) ) | <[!?/][^>]*+>? | <.* | \Z )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"<(/?)([^\s/>]+)(.*)>", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|\w+;|\w++(?!=))", re.ASCII)


@dataclass(slots=True)
class Tag:
    """A start or end tag. `marks` holds its simple CSS selectors: the name, `#id` and each `.class`."""

    name: str
    attributes: dict[str, str]
    marks: frozenset[str]
    is_end: bool
    closes_itself: bool


@lru_cache(maxsize=1024)
def _parse_tag(source: str) -> Tag:
    slash, name, attribute_text = _TAG.match(source).groups()
    attributes: dict[str, str] = {}
    for key, *value_groups in _ATTRIBUTE.findall(attribute_text):
        attributes.setdefault(
            key.lower(), _ENTITY.sub(_decode_complete_entity, "".join(value_groups))
        )
    classes = (f".{class_name}" for class_name in attributes.get("class", "").split())
    selectors = frozenset((name.lower(), f"#{attributes.get('id', '')}", *classes))
    return Tag(
        name.lower(), attributes, selectors, bool(slash), attribute_text.endswith("/")
    )


def _decode_complete_entity(match: re.Match) -> str:
    # In a URL, `&region=1` is a query parameter, not the entity `&reg`.
    return (
        _decode_entities(match[0])
        if match[1].startswith("#") or match[1] in html5
        else match[0]
    )


def _decode_entities(text: str) -> str:
    # Truncate to eight digits, already outside the Unicode range: `unescape` raises on thousands of digits.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


@dataclass(slots=True, eq=False)
class Element:
    """An element with its start tag, parent, 1-based position among its siblings and text range.

    During parsing, `nodes` holds the child elements and text nodes, and `opened_in` is the previously
    open element, which may differ from the parent after error recovery. After parsing, elements hold
    only upward references, so a page has no reference cycles and is freed without garbage collection.
    """

    name: str
    tag: Tag
    opened_in: "Element | None"
    nodes: "list[Element | str | None]"
    parent: "Element | None" = None
    depth: int = 0
    position: int = 1
    children: int = 0
    first_text: int = 0
    end_text: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


class Page:
    """A parsed HTML page, with its `elements` in document order and indexed by tag name in `by_name`."""

    def __init__(self, html: str):
        parent = _TreeBuilder(html).root
        self.elements = [parent]
        self.by_name: dict[str, list[Element]] = defaultdict(list, html=[parent])
        # Visible text nodes in document order; None marks a line break.
        self._texts: list[str | None] = []
        parent.nodes.reverse()
        while parent:
            if not parent.nodes:
                parent.end_text, parent = len(self._texts), parent.parent
            elif isinstance(node := parent.nodes.pop(), Element):
                parent.children += 1
                node.parent, node.position, node.first_text = (
                    parent,
                    parent.children,
                    len(self._texts),
                )
                self.elements.append(node)
                self.by_name[node.name].append(node)
                node.nodes.reverse()
                parent = node
            else:
                self._texts.append(node)

    def text_of(self, element: Element) -> str:
        """Return the visible text, with a line break per `br`, whitespace collapsed and empty lines dropped."""
        lines: list[list[str]] = [[]]
        for text in self._texts[element.first_text : element.end_text]:
            if text is None:
                lines.append([])
            else:
                lines[-1].append(_decode_entities(text))
        return "\n".join(
            filter(None, [" ".join("".join(line).split()) for line in lines])
        )


class _TreeBuilder:
    """Parses HTML into a tree of `nodes` under `root`."""

    def __init__(self, html: str):
        self.root = Element("html", _parse_tag("<html>"), None, [])
        # Implicitly closed formatting tags waiting to be reopened, and the count of pending end tags by name.
        self._styles: list[Tag] = []
        self._unended: Counter[str] = Counter()
        self._open, self._path, self._entered = (
            self.root,
            [self.root],
            defaultdict(list),
        )
        self._head = self._add(_parse_tag("<head>"), self.root)
        self._body = self._enter(self._add(_parse_tag("<body>"), self.root))
        for text, source, is_raw, raw_text in _TOKEN.findall(html):
            if text and (
                text.strip("\ufeff\t\n\f\r ")
                or self._body.nodes
                and self._open.name not in _TABLE_CONTEXT_TAGS
            ):
                if self._styles:
                    self._reopen_styles()
                self._insert(text, self._open)
            if not source:
                continue
            tag = _parse_tag(source)
            if tag.is_end:
                self._end(tag.name)
            elif is_raw:
                self._leaf(tag, raw_text)
            else:
                self._start(tag)

    @staticmethod
    def _insert(node: Element | str, parent: Element) -> None:
        """Append `node` to `parent`, moving content between table cells before the table (foster parenting)."""
        if parent.name not in _TABLE_CONTEXT_TAGS:
            parent.nodes.append(node)
            return
        while parent.name != "table":
            parent = parent.opened_in
        parent.opened_in.nodes.insert(-1, node)

    def _add(self, tag: Tag, parent: Element) -> Element:
        element = Element(tag.name, tag, parent, [])
        if tag.name in _ALLOWED_IN_TABLE or (
            tag.name == "input" and tag.attributes.get("type") == "hidden"
        ):
            parent.nodes.append(element)
        else:
            self._insert(element, parent)
        return element

    def _leaf(self, tag: Tag, text: str | None = None) -> None:
        element = self._add(
            tag,
            (
                self._head
                if tag.name in _HEAD_TAGS and not self._body.nodes
                else self._open
            ),
        )
        if tag.name == "br" or (text and tag.name not in _HIDDEN_TAGS):
            element.nodes.append(text)

    def _start(self, tag: Tag) -> None:
        name = tag.name
        if name in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[name])
        if name in _BLOCK_TAGS:
            if self._open.name not in _PARAGRAPH_SCOPE:
                self._close({"p"}, _PARAGRAPH_SCOPE)
            if name in _HEADING_TAGS and self._open.name in _HEADING_TAGS:
                self._open = self._open.opened_in
        elif name in _TABLE_PART_TAGS:
            if not self._enter_table(name):
                return
        elif name in _DOCUMENT_TAGS:
            {"html": self.root, "head": self._head, "body": self._body}[name].tag = tag
            return
        else:
            if name == "a":
                self._end("a")
            if self._styles:
                self._reopen_styles()
            if name in _FORMATTING_TAGS:
                self._unended[name] += 1
        is_empty = name in _VOID_TAGS or (
            name == "form" and self._open.name in _TABLE_CONTEXT_TAGS
        )
        if is_empty or (
            tag.closes_itself
            and (name == "svg" or self._find({"svg"}, _STRUCTURAL_TAGS))
        ):
            self._leaf(tag)
        else:
            self._enter(self._add(tag, self._open))

    def _end(self, name: str) -> None:
        if name in _FORMATTING_TAGS:
            if self._unended[name]:
                self._unended[name] -= self._end_style(name)
        elif name in _DOCUMENT_TAGS:
            return
        elif name == self._open.name:
            self._open = self._open.opened_in
        else:
            targets = _HEADING_TAGS if name in _HEADING_TAGS else {name}
            if not self._close(
                targets, _END_TAG_SCOPES.get(name, _STRUCTURAL_TAGS)
            ) and name in ("p", "br"):
                self._leaf(_parse_tag(f"<{name}>"))
        if self._styles and name in _TABLE_PART_TAGS:
            self._styles.clear()

    def _end_style(self, name: str) -> bool:
        """Close a formatting element if in scope, reparenting open blocks inside it and reapplying it within them."""
        if pending_tags := [tag for tag in self._styles if tag.name == name]:
            self._styles.remove(pending_tags[-1])
            return True
        if not (formatting_element := self._find({name}, _SCOPE_TAGS)):
            return False
        open_descendants = []
        while self._open is not formatting_element:
            open_descendants.append(self._open)
            self._open = self._open.opened_in
        new_parent = formatting_element.opened_in
        tags_to_reopen = []
        for element in reversed(open_descendants):
            if element.name not in _STRUCTURAL_TAGS:
                tags_to_reopen += [element.tag] * (element.name in _FORMATTING_TAGS)
                element.opened_in = self._open
                self._enter(element)
                continue
            self._open.nodes.pop()
            for tag in tags_to_reopen[-3:]:
                new_parent = self._enter(self._add(tag, new_parent))
            self._insert(element, new_parent)
            element.opened_in = new_parent
            new_parent = self._enter(element)
            tags_to_reopen = []
            element.nodes = [
                self._enter(
                    Element(name, formatting_element.tag, element, element.nodes)
                )
            ]
        return self._close({name}, _SCOPE_TAGS)

    def _enter(self, element: Element) -> Element:
        """Make `element` the current node. `_path` is the stack of open elements; deeper entries are stale."""
        self._open, element.depth = element, element.opened_in.depth + 1
        self._path[element.depth :] = [element]
        self._entered[element.name].append(element)
        return element

    def _depth_of(self, name: str) -> int:
        """Return the depth of the innermost open element with this name, or 0 if there is none."""
        stack = self._entered.get(name)
        while stack and (
            (top := stack[-1]).depth > self._open.depth
            or self._path[top.depth] is not top
        ):
            stack.pop()
        return stack[-1].depth if stack else 0

    def _find(
        self, targets: Collection[str], boundaries: Collection[str]
    ) -> Element | None:
        """Find the innermost open `targets` element with no `boundaries` open inside it. Cost is independent of depth."""
        if self._open.name in targets:
            return self._open
        depth = (
            0 if self._open.name in boundaries else max(map(self._depth_of, targets))
        )
        return (
            self._path[depth]
            if depth and depth >= max(map(self._depth_of, boundaries))
            else None
        )

    def _close(self, targets: Collection[str], boundaries: Collection[str]) -> bool:
        """Close the innermost open `targets` element, queuing formatting tags still open inside it for reopening."""
        element = self._find(targets, boundaries)
        if element is None:
            return False
        while self._open is not element:
            tag = self._open.tag
            if (
                tag.name in _FORMATTING_TAGS
                and element.name not in _SCOPE_TAGS
                and self._styles.count(tag) < 3
            ):
                self._styles.insert(0, tag)
            self._open = self._open.opened_in
        self._open = element.opened_in
        return True

    def _reopen_styles(self) -> None:
        for tag in self._styles:
            self._enter(self._add(tag, self._open))
        self._styles.clear()

    def _enter_table(self, name: str) -> bool:
        """Move to a table part's required parent, inserting it if omitted. Return False outside a table."""
        allowed_parents, implied_parent = _TABLE_PARENTS.get(name, ({"table"}, None))
        if parent := self._find(allowed_parents, {"body", "table"}):
            self._open = parent
        elif implied_parent and self._enter_table(implied_parent):
            self._enter(self._add(_parse_tag(f"<{implied_parent}>"), self._open))
        else:
            return False
        self._styles.clear()
        return True
