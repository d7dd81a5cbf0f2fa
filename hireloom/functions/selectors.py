"""The CSS selector subset used by field tables: tag, `#id`, `.class`, `:nth-child(n)`, `>` and space."""

import re
from dataclasses import dataclass

from hireloom.functions.markup import Element, Page

_ID_OR_CLASS = r"[#.]-?[^\W\d][\w-]*"
_STEP = re.compile(
    rf"(?P<link>\s*>\s*|\s*)(?P<step>(?P<name>\*|[A-Za-z][A-Za-z0-9-]*)?(?:{_ID_OR_CLASS})*"
    rf"(?::nth-child\(\s*(?P<position>[0-9]+)\s*\))?(?:{_ID_OR_CLASS})*)"
)


@dataclass(frozen=True, slots=True)
class Selector:
    """A compound selector for one element, linked to the selector its parent or an ancestor must match."""

    name: str | None
    marks: frozenset[str]
    position: int | None
    outer: "Selector | None"
    direct: bool

    def select(self, page: Page) -> list[Element]:
        """Return the matching elements in document order."""
        return list(
            filter(
                self.matches, page.by_name[self.name] if self.name else page.elements
            )
        )

    def matches(self, element: Element | None) -> bool:
        """Return whether `element` matches this selector."""
        step = self
        while element is not None and step.marks <= element.tag.marks:
            if step.position is not None and step.position != element.position:
                return False
            if step.outer is None:
                return True
            element = element.parent
            if element is not None and not step.direct:
                return any(map(step.outer.matches, element.lineage()))
            step = step.outer
        return False


def compile_selector(css: str) -> Selector:
    """Parse `css` into a `Selector`, raising ValueError on unsupported syntax."""
    selector, remaining = None, css.strip()
    while remaining or selector is None:
        match = _STEP.match(remaining)
        if not match["step"] or bool(match["link"]) != (selector is not None):
            raise ValueError(f"unsupported selector syntax at {remaining!r} in {css!r}")
        name = None if match["name"] in (None, "*") else match["name"].lower()
        simple_selectors = frozenset(
            filter(None, [name, *re.findall(_ID_OR_CLASS, match["step"])])
        )
        position = match["position"] and int(match["position"])
        selector = Selector(
            name,
            simple_selectors,
            position,
            outer=selector,
            direct=">" in match["link"],
        )
        remaining = remaining[match.end() :]
    return selector
