"""Resolve relative URLs per RFC 3986, section 5.2, without normalizing encoding or case."""

import re

# Scheme, authority, path, query and fragment, each with its delimiter.
_URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.S
)


def resolve_url(base: str | None, link: str) -> str:
    """Resolve `link` against `base`, or return it unchanged if neither has a scheme.

    `urllib.parse.urljoin` is unsuitable: it lowercases the scheme, drops empty segments and raises
    on malformed hosts.
    """
    scheme, host, path, query, fragment = _URL_PARTS.match(
        link.strip("\t\n\f\r ")
    ).groups("")
    if not scheme:
        scheme, base_host, base_path, base_query, _ = _URL_PARTS.match(
            base or ""
        ).groups("")
        if not scheme:
            return link
        if not host:
            host = base_host
            if not path:
                return scheme + host + base_path + (query or base_query) + fragment
            if not path.startswith("/"):
                path = (
                    base_path[: base_path.rfind("/") + 1] or ("/" if host else "")
                ) + path
    return scheme + host + _remove_dot_segments(path) + query + fragment


def _remove_dot_segments(path: str) -> str:
    if "/." not in path or not path.startswith("/"):
        return path
    output_segments: list[str] = []
    for segment in path.split("/")[1:]:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    if path.endswith(("/.", "/..")):
        output_segments.append("")
    return "/" + "/".join(output_segments)
