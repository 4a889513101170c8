"""A tolerant reader of HTML that yields the tree of block elements and the text they hold."""

from __future__ import annotations

import html
import re

import numpy as np

#: Elements that belong to the text around them and start no block of their own.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta nobr
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template title textarea iframe svg math object select".split())
#: An opening tag of the first kind ends an open element of the second.
ENDS = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"<]*"|'[^'<]*'|[^>])*+)(?:>|\Z)""",
                  re.DOTALL)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN_END = {tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in HIDDEN}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


class Page:
    """Block elements in page order, and runs of text, each owned by a block.

    ``tags``, ``names`` (words of class, id and role), ``parents`` and ``depths``
    describe the elements, ``ends`` is one past each one's last descendant, and
    ``marks`` keeps the attribute text of elements that carry ``data-main``.
    """

    def __init__(self, source: str):
        self.tags, self.names, self.parents, self.depths, self.ends = ["#page"], [()], [-1], [0], [0]
        self.marks: dict[int, str] = {}
        self.runs: list[tuple[int, str, int]] = []
        stack, text, linked, link = [0], [], 0, False
        at, size = 0, len(source)

        def flush() -> None:
            nonlocal linked
            if text:
                run = " ".join(html.unescape("".join(text)).split())
                if run:
                    self.runs.append((stack[-1], run, min(linked, len(run))))
                text.clear()
            linked = 0

        def close(depth: int) -> None:
            while len(stack) > depth:
                self.ends[stack.pop()] = len(self.tags)

        while at < size:
            found = _TAG.search(source, at)
            stop = found.start() if found else size
            if stop > at:
                text.append(source[at:stop])
                linked += (stop - at) * link
            if not found:
                break
            at = found.end()
            tag = found[2] and found[2].lower()
            if not tag:
                continue
            if tag in HIDDEN:
                at = at if found[1] else _HIDDEN_END[tag].search(source, at).start()
            elif tag == "br":
                text.append(" ")
            elif tag in INLINE:
                link = not found[1] if tag == "a" else link
            elif found[1]:
                flush()
                held = next((k for k in range(len(stack) - 1, 0, -1) if self.tags[stack[k]] == tag), 0)
                if held:
                    close(held)
            else:
                flush()
                ended = ENDS.get(tag)
                if self.tags[stack[-1]] == "p" or ended and self.tags[stack[-1]] in (tag, ended):
                    close(len(stack) - 1)
                if tag in VOID:
                    continue
                attributes = found[3]
                if "data-main" in attributes:
                    self.marks[len(self.tags)] = attributes
                self.tags.append(tag)
                self.names.append(tuple(w.lower() for m in _NAMED.finditer(attributes)
                                        for w in _WORD.findall(m[1] or m[2] or m[3] or "")) if "=" in attributes else ())
                self.parents.append(stack[-1])
                self.depths.append(len(stack))
                self.ends.append(0)
                stack.append(len(self.tags) - 1)
        flush()
        close(0)

    def own_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per element: characters of text, characters of link text, and runs of its own."""
        out = np.zeros((3, len(self.tags)))
        for node, run, linked in self.runs:
            out[0, node] += len(run)
            out[1, node] += linked
            out[2, node] += 1
        return out[0], out[1], out[2]
