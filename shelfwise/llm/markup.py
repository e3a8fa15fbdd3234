"""Reading HTML in one pass, however many tags a page leaves open."""

from __future__ import annotations

import re

_COMMENT = "!--"


class Hidden:
    """Takes comments and the named elements out of pages, with all they hold.

    An element that is never closed stays.  Once the rest of a page holds no
    end of some element, later starts of it aren't looked at, so the time
    grows with the page's length alone.
    """

    def __init__(self, *elements: str):
        self.start = re.compile(rf"<(?:({'|'.join(elements)})\b|{_COMMENT})", re.I)
        self.ends = {name: re.compile(rf"</{name}\s*>", re.I) for name in elements} | {_COMMENT: re.compile("-->")}

    def remove(self, page: str) -> str:
        """The page with a space in place of everything hidden."""
        kept, at, place, unclosed = [], 0, 0, set()
        while found := self.start.search(page, place):
            name = (found[1] or _COMMENT).lower()
            end = None if name in unclosed else self.ends[name].search(page, found.end())
            if end:
                kept.append(page[at : found.start()])
                at = place = end.end()
            else:
                unclosed.add(name)
                place = found.end()
        return " ".join([*kept, page[at:]])


def replace_tags(tag: re.Pattern[str], new: str, page: str) -> str:
    """Replace the tags that ``tag`` describes up to their ``>``; what follows the last ``>`` holds none."""
    end = page.rfind(">") + 1
    return tag.sub(new, page[:end]) + page[end:]
