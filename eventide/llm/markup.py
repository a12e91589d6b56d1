"""What a reader sees of an HTML page, in one linear scan."""

from __future__ import annotations

import html
import re

#: Elements whose content is no text, and those that start a new line.
HIDDEN = ["script", "style", "template", "noscript"]
LINES = ["address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "figure",
         "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav",
         "ol", "p", "pre", "section", "table", "title", "tr", "ul"]

_TAG = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9-]*)")
_CLOSE = {name: re.compile(rf"</{name}", re.IGNORECASE) for name in HIDDEN}
#: A comment, or the attributes of the ``html`` element.
_ROOT = re.compile(r"<!--.*?(?:-->|\Z)|<html(?=[\s/>])([^>]*)", re.IGNORECASE | re.DOTALL)
_LANG = re.compile(r"(?<![\w-])lang\s*=\s*[\"']?([A-Za-z]{2,3})", re.IGNORECASE)


def visible_text(page: str) -> str:
    """Text outside tags, comments and scripts, its entities decoded and white space tidied."""
    out, at = [], 0
    while True:
        tag = page.find("<", at)
        if tag < 0:
            out.append(page[at:])
            break
        out.append(page[at:tag])
        named = _TAG.match(page, tag)
        if named:
            at = page.find(">", named.end()) + 1
            name = named[2].lower()
            if at and not named[1] and name in _CLOSE:
                close = _CLOSE[name].search(page, at)
                at = page.find(">", close.end()) + 1 if close else 0
            if name in LINES:
                out.append("\n")
        elif page.startswith("<!--", tag):
            end = page.find("-->", tag + 4)
            at = end + 3 if end >= 0 else 0
        elif page.startswith(("<!", "<?", "</"), tag):
            at = page.find(">", tag) + 1
        else:
            out.append("<")
            at = tag + 1
        if not at:
            break  # what is never closed runs to the end
    lines = (" ".join(line.split()) for line in html.unescape("".join(out)).split("\n"))
    return "\n".join(line for line in lines if line)


def declared_language(page: str) -> str | None:
    """Main part of the ``lang`` attribute of the first ``html`` element, in lower case."""
    root = next((m[1] for m in _ROOT.finditer(page) if m[1] is not None), "")
    found = _LANG.search(root)
    return found[1].lower() if found else None
