"""Main text of web pages by the consensus of each host's pages.

Each page is outlined: its containers (sections, divisions, articles ...) with
the text blocks that they hold, without menus, notices, forms and the like.
The container that best holds the page's text votes for its generalised path of
tags and classes. Spark counts the votes per host, and each page is extracted
again from the container at its host's winning path, so a page whose own text
is short or unusual follows its host's template.

Parts are left out by their tags, or by words in their names. Wrappers of whole
pages can have such words too (``has-sidebar``), so a part that turns out to hold
the article or most of the text is not judged by its name.
"""

from __future__ import annotations

import html as references
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanlens.llm.storage import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"([a-z:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|\bhidden\b", re.IGNORECASE)

# Tags that run within a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q
    ruby rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
# Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Blocks that hold text but are no containers of an article.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre figcaption caption summary address".split())
# Tags whose text is never part of an article.
ASIDE = frozenset("head nav footer aside form menu dialog button select object audio video canvas".split())
# Words in a class, id or role that mark a part as no article text.
ASIDE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments commentlist complementary consent contentinfo cookie cookies disqus footer form gdpr hidden login masthead
    menu modal nav navbar navigation newsletter notice notices notification pagination pager popup promo promotion
    related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    widgets""".split())
# Parts that hold an article are not judged by such words.
HOLDERS = frozenset("html body main article".split())
# Parts with these words can hold more text than the article, and articles of their own.
REPLIES = frozenset("comment comments commentlist disqus related replies respond".split())
NOT_SHOWN = "not shown"  # no name has a space
HEADERS = frozenset(("header", "banner", "masthead"))
ENOUGH = 0.8


@dataclass
class Container:
    tag: str
    path: str
    parent: int
    start: int
    stop: int = -1


@dataclass
class Part:
    """A part left out by its name (at ``place`` in the page), or an article in one, with its unlinked text."""

    place: int
    parent: int
    tag: str
    replies: bool
    text: int = 0
    title: bool = False


@dataclass
class Outline:
    """Text blocks in page order, and the containers with the blocks that each spans."""

    blocks: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)
    title_block: int = -1
    left_out: list[Part] = field(default_factory=list)


def _names(attributes: str) -> tuple[list[str], set[str]]:
    """The generalised classes, and the words in classes, id and role."""
    classes: list[str] = []
    words: set[str] = set()
    for found in ATTRIBUTE.finditer(attributes):
        name = (found[1] or "hidden").lower()
        value = found[2] or found[3] or found[4] or ""
        if name == "class":
            classes = sorted({re.sub(r"\d+", "#", part.lower()) for part in value.split()})
        if name in ("class", "id", "role"):
            words |= {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)}
        elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            words |= {"hidden", NOT_SHOWN}
    return classes, words


def outline(page: str) -> Outline:
    """Outline a page; markup that is cut off or never closed ends with the page."""
    out = _outline(page, frozenset())
    wrappers = _wrappers(out) if out.left_out else None
    return _outline(page, wrappers) if wrappers else out


def _wrappers(out: Outline) -> frozenset[int]:
    """The places of parts that were left out by their names, but hold the article or most of the text."""
    parts = out.left_out
    for part in reversed(parts):
        if part.parent >= 0:
            parts[part.parent].text += part.text
            parts[part.parent].title |= part.title
    kept = sum(map(len, out.blocks)) - sum(out.linked)
    total = kept + sum(part.text for part in parts if part.parent < 0)
    chosen = {number for number, part in enumerate(parts) if 2 * part.text > total}
    if not any(c.tag in ("article", "main") and c.stop > c.start for c in out.containers):
        articles = [number for number, part in enumerate(parts) if part.tag in ("article", "main") and part.text
                    and not _in_replies(parts, number, total)]
        number = max(articles, key=lambda number: parts[number].text, default=-1)
        while number >= 0:
            chosen.add(number)
            number = parts[number].parent
    return frozenset(parts[number].place for number in chosen if not _in_replies(parts, number, total))


def _in_replies(parts: list[Part], number: int, total: int) -> bool:
    """Whether a part is among replies or the like; one with a title or all of the page's text is a wrapper."""
    while number >= 0:
        if parts[number].replies and not parts[number].title and parts[number].text < total:
            return True
        number = parts[number].parent
    return False


def _outline(page: str, wrappers: frozenset[int]) -> Outline:
    """Outline a page without judging the elements at the places ``wrappers`` by their names."""
    out = Outline()
    out.containers.append(Container("", "", -1, 0))
    # Open elements: tag, container number or -1, whether their text is left out, and the innermost
    # part left out by its name (-1: none, -2: left out by a tag).
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, -1)]
    text: list[str] = []
    in_link = links = 0
    heading = False

    def end_block() -> None:
        nonlocal links
        block = " ".join(references.unescape("".join(text)).split())
        text.clear()
        if block:
            if heading and out.title_block < 0:
                out.title_block = len(out.blocks)
            out.blocks.append(block)
            out.linked.append(min(links, len(block)))
        links = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            _, number, _, _ = stack.pop()
            if number >= 0:
                out.containers[number].stop = len(out.blocks)

    def add(piece: str) -> None:
        nonlocal links
        if piece and not stack[-1][2]:
            text.append(piece)
            links += len(piece) if in_link else 0
        elif stack[-1][3] >= 0 and not in_link:
            out.left_out[stack[-1][3]].text += len(piece.strip())

    at = 0
    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        inline, left_out = tag in INLINE, stack[-1][2]
        if tag == "a":
            in_link = not found[2]
        if tag == "br":
            add(" ")
        if not inline:
            end_block()
            heading = tag == "h1" and not found[2]
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in VOID:
            continue
        if not inline and stack[-1][0] in LEAVES:
            close(len(stack) - 1)  # the next block ends an open paragraph
            left_out = stack[-1][2]
        if tag == "body":
            close(1)
            left_out = False
        classes, words = _names(found[4]) if found[4].strip() else ([], set())
        by_name = tag not in HOLDERS and found.start() not in wrappers
        aside = tag in ASIDE or by_name and bool(words & ASIDE_NAMES)
        if tag == "header" or words & HEADERS and by_name:
            aside = aside or not any(name in ("article", "main") for name, *_ in stack)
        if aside or left_out:
            part = stack[-1][3] if left_out else -1
            if tag in ASIDE or tag == "header" and aside or NOT_SHOWN in words:
                part = -2
            elif part != -2 and (words & ASIDE_NAMES or tag in ("article", "main")):
                out.left_out.append(Part(found.start(), part, tag, bool(words & REPLIES)))
                part = len(out.left_out) - 1
            if tag in ("h1", "main") and part >= 0:
                out.left_out[part].title = True
            stack.append((tag, -1, True, part))
        elif not inline and tag not in LEAVES:
            parent = next(number for _, number, *_ in reversed(stack) if number >= 0)
            name = ".".join((tag, *classes))
            out.containers.append(Container(tag, f"{out.containers[parent].path}/{name}", parent, len(out.blocks)))
            stack.append((tag, len(out.containers) - 1, False, -1))
    add(page[at:])
    end_block()
    close(0)
    return out


def best_container(out: Outline) -> Container:
    """The innermost container with most of the page's unlinked text, and with its title."""
    sums = [0]
    for block, linked in zip(out.blocks, out.linked):
        sums.append(sums[-1] + len(block) - linked)
    containers = out.containers
    best = max((c for c in containers if sums[c.stop] - sums[c.start] >= ENOUGH * sums[-1]),
               key=lambda c: (c.path.count("/"), sums[c.stop] - sums[c.start]))
    around = best
    while around.parent >= 0 and around.tag not in HOLDERS:
        around = containers[around.parent]
        if around.tag in ("article", "main") or around.tag != "body" and around.start <= out.title_block < best.start:
            best = around
    return best


def winning_path(page: str | None) -> str:
    return best_container(outline(page)).path if page else ""


def extract(page: str | None, path: str | None) -> str:
    """The blocks of the containers at ``path``, one a line; of the page's own best one if none is there."""
    if not page:
        return ""
    out = outline(page)
    chosen = [c for c in out.containers if c.path == path and c.stop > c.start] or [best_container(out)]
    blocks: list[str] = []
    end = 0
    for container in chosen:
        blocks += out.blocks[max(container.start, end):container.stop]
        end = max(end, container.stop)
    return "\n".join(blocks)


@F.arrow_udf(StringType())
def vote(pages: pa.Array) -> pa.Array:
    """The generalised path of each page's best container; empty for a page without text."""
    return pa.array([winning_path(page.as_py()) for page in pages], pa.string())


@F.arrow_udf(StringType())
def main_text(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([extract(page.as_py(), path.as_py()) for page, path in zip(pages, paths)], pa.string())


def host_paths(pages: DataFrame, host: Column, html: str = "html") -> DataFrame:
    """The winning path of every host: most votes, then the shortest, then the first by name."""
    votes = pages.select(host.alias("_host"), vote(html).alias("_path")).where("_path != ''")
    votes = votes.groupBy("_host", "_path").agg(F.count("*").alias("_votes"))
    order = F.struct(-F.col("_votes"), F.length("_path"), "_path")
    return votes.groupBy("_host").agg(F.min_by("_path", order).alias("_path"))


def extract_pages(pages: DataFrame, host: Column, html: str = "html", text: str = "text") -> DataFrame:
    """Every page with its main text in the column ``text``.

    A NULL or empty page has an empty text. Repeated pages vote each time and
    are all returned; an earlier column named as the text is replaced. Pages
    with a NULL host are extracted by their own best container. Columns named
    ``_of_host``, ``_host`` or ``_path`` are dropped.
    """
    pages = pages.drop("_of_host", "_host", "_path")
    # Stored, so that Spark knows its size and sends it to the pages if it is small.
    paths = stored(host_paths(pages, host, html), "paths")
    return (pages.withColumn("_of_host", host).join(paths, F.col("_of_host") == F.col("_host"), "left")
            .withColumn(text, main_text(html, "_path")).drop("_of_host", "_host", "_path"))
