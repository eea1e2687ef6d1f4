"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one per block element. Summed over a sliding
window of lines, the text length surges where a run of text begins and dives to
zero where it ends. What lies between such points is kept if its fullest window
holds enough text. Lines that are mostly links count as empty, and the edge of
an element that holds other blocks is a stretch of empty lines, so menus and
notices part from the article even where no name tells what they are.

Elements that by their tag or class hold no article text (menus, adverts, forms,
reader comments, ...) go beforehand, but never one around the page's article.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines of a window, and the characters in one that mark a run as article text.
WINDOW, LEAST_CHARS = 3, 86

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
    |<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>])*+)>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that end a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements without article text.
ASIDE = frozenset("aside button dialog footer form head header menu nav select".split())
#: Words in an element's class, id or role that say the same.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or how such an element is shown, not what it holds.
SHOWN_AS = frozenset(
    "area block bottom box clearfix container inner inline item large left list main middle right section site slot small "
    "top unit wrapper".split()
)
#: Words that say whether an element comes with such a part, as in ``with-sidebar``.
STATES = frozenset("closed disabled has hidden no off on open with without".split())
ARTICLE = frozenset(("article", "main"))
#: Elements whose edges part regions of a page, if they hold other blocks.
REGIONS = frozenset("div section main td".split())
#: Elements of running text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | {"p", "blockquote", "pre"}
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Line(NamedTuple):
    text: str
    size: int  # characters that count in the distribution
    prose: bool  # whether a paragraph or heading


GAP = [Line("", 0, False)] * WINDOW


def _says_aside(names: str) -> bool:
    """Whether every name that says something about the content says it is no article."""
    found = False
    for name in names.lower().split():
        words = {w for w in re.split(r"[_-]+", name) if w and not w.isdigit()}
        if not ASIDE_NAMES.isdisjoint(words) and STATES.isdisjoint(words):
            found = True
        elif not words <= SHOWN_AS:
            return False
    return found


def _holds_no_text(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if name in ("html", "body") or name in VOID or "=" not in attributes:
        return False
    return any(_says_aside("".join(found)) for found in NAMES.findall(attributes))


def _ends(name: str, html: str, at: int) -> bool:
    return re.compile(f"</{re.escape(name)}\\s*>", re.IGNORECASE).search(html, at) is not None


def _around_article(html: str) -> frozenset[int]:
    """Where the page's first article (else its ``main``) and the elements around it begin."""
    found: frozenset[int] = frozenset()
    if not re.search("<(?:article|main)\\b", html, re.IGNORECASE):
        return found
    opened: list[tuple[str, int]] = []
    held: dict[str, int] = {}
    for tag in MARKUP.finditer(html):
        name = (tag["name"] or "").lower()
        if not name or name in VOID or tag["rest"].endswith("/"):
            continue
        if not tag["close"]:
            opened.append((name, tag.start()))
            held[name] = held.get(name, 0) + 1
            if name == "article" or name == "main" and not found:
                found = frozenset(at for _, at in opened)
                if name == "article":
                    break
        elif held.get(name):
            closed = ""
            while closed != name:
                closed, _ = opened.pop()
                held[closed] -= 1
    return found


def page_lines(html: str) -> list[Line]:
    """The page's lines of text. Outside the article, a left-out element and the
    edge of a region leave ``WINDOW`` empty ones."""
    lines: list[Line] = []
    line: list[str] = []
    at = inside = depth = edges = linked = in_link = 0
    skipped = block = ""
    headed = False
    article = _around_article(html)

    def end_line() -> None:
        nonlocal edges, headed, linked
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            prose = bool(inside) or block in PROSE
            if edges > 1 and edges + prose + (not lines or lines[-1].prose) > 2 and not inside and not headed:
                lines.extend(GAP)  # edges of paragraphs alone part nothing, and a heading belongs to what follows
            size = len(text) if inside or 2 * linked < len(text) else 0
            lines.append(Line(text, size, prose))
            edges, headed = 0, block in HEADINGS
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = unescape(text) if "&" in text else text
        line.append(text)
        if in_link:
            linked += len(text)

    for tag in MARKUP.finditer(html):
        if not skipped:
            add(html[at : tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        opens = not tag["close"]
        if skipped:
            if name == skipped and not tag["rest"].endswith("/"):
                depth += 1 if opens else -1
                skipped = skipped if depth else ""
            continue
        if name == "br":
            line.append(" ")
        elif name == "a":
            in_link = opens
        elif name in BLOCKS:
            end_line()
            block = name if opens else ""
            edges += name in REGIONS
        if opens and tag.start() not in article and _holds_no_text(name, tag["rest"]) and _ends(name, html, at):
            end_line()
            skipped, depth = name, 1
            if not inside:
                lines.extend(GAP)
        elif name in ARTICLE:
            inside = max(0, inside + (1 if opens else -1))
    if not skipped:
        add(html[at:])
    end_line()
    return lines


def _without_menu(run: list[Line]) -> list[Line]:
    """The run from its surge on: ``WINDOW`` or more short lines ahead of it that
    are no prose are a menu, and so are links at its end."""
    while run and not run[-1].size:
        run = run[:-1]
    surge = next((i for i, line in enumerate(run) if line.prose or line.size >= LEAST_CHARS), 0)
    return run[surge:] if surge >= WINDOW else run


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if the page has no text.

    Short runs between two that hold enough text belong to the article. If no
    run of lines holds ``LEAST_CHARS`` in a window, the fullest one is the
    article (the first, if they tie), so short pages keep their text.
    """
    lines = page_lines(html or "")
    sums = [sum(line.size for line in lines[max(0, i - WINDOW + 1) : i + 1]) for i in range(len(lines))] + [0]
    runs, start = [], None
    for i, size in enumerate(sums):
        if size and start is None:
            start = i  # surge
        elif not size and start is not None:
            runs.append((max(sums[start:i]), start, i))  # dive
            start = None
    if not runs:
        return ""
    full = [i for i, run in enumerate(runs) if run[0] >= LEAST_CHARS]
    kept = runs[full[0] : full[-1] + 1] if full else [max(runs, key=lambda run: run[0])]
    return "\n".join(line.text for _, a, b in kept for line in _without_menu(lines[a:b]) if line.text)


def extract_main_text(html: Column | str) -> Column:
    """:func:`main_text` of each whole page; a null page gives an empty text."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    return texts(html)
