"""Leaf blocks of HTML pages, and made-up labelled pages to learn from."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>|[^<]+|<""", re.S)
#: What follows the bracket of a tag or declaration.  One that is not complete never ends, and so no other does after it.
MARKUP = re.compile(r"/?[a-zA-Z]|[!?]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags inside a line of text; every other tag ends the block before it.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is not text of the page.
HIDDEN = frozenset("template select svg object".split())
#: The same for tags whose content is no markup either: only their end tag counts in it.
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style noscript title textarea iframe".split()}
#: What tells where a script ends.
SCRIPT_PARTS = re.compile(r"<!--(?!-?>)|-->|<script(?=[\s/>])|</script(?=[\s/>])", re.I)
#: A start tag that ends an open one of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # names of the tags around it, and their classes, ids and roles
    linked: int  # characters of the text inside links


def raw_end(page: str, tag: str, at: int) -> int:
    """Where the page goes on after the content of ``tag`` that starts at ``at``; its end where no end tag follows.

    Inside a comment in a script, a start and an end tag of a script belong together.
    """
    def after(found: re.Match | None) -> int:
        return (page.find(">", found.end()) + 1 if found else 0) or len(page)

    if tag != "script":
        return after(RAW_END[tag].search(page, at))
    comment = nested = False
    for m in SCRIPT_PARTS.finditer(page, at):
        part = m[0][:3].lower()
        if part == "</s" and not nested:
            return after(m)
        if part in ("<!-", "-->"):
            comment, nested = part == "<!-", nested and part == "<!-"
        else:
            nested = comment and part == "<sc"
    return len(page)


def leaf_blocks(page: str) -> list[Block]:
    """The visible text blocks of a page in order, with character references decoded and white space evened out."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, links, hidden = 0, 0, None

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(n for _, names in stack for n in names), linked))
        parts.clear()
        linked = 0

    at = 0
    while m := TOKEN.match(page, at):
        at = m.end()
        tag, text = m[2], m[0]
        if text == "<" and MARKUP.match(page, at):
            text, at = page[at - 1:], len(page)
        if tag is None:
            if hidden is None and (text[:2] not in ("<!", "<?") or at == len(page) and text[-1] != ">"):
                parts.append(text)
                linked += len(text.strip()) if links else 0
            continue
        tag, closing = tag.lower(), bool(m[1])
        if tag in RAW_END and hidden != "svg":
            if not closing and not m[3].endswith("/"):
                at = raw_end(page, tag, at)
            continue
        if hidden is not None:
            if closing and tag == hidden:
                hidden = None
            continue
        if tag in HIDDEN and not closing:
            hidden = None if m[3].endswith("/") else tag
            continue
        if tag in INLINE:
            links += (not closing) - closing if tag == "a" else 0
            links = max(links, 0)
            if tag == "br":
                parts.append(" ")
            continue
        end()
        links = 0
        if closing:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if opened is not None:
                del stack[opened:]
        elif tag not in VOID:
            if stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ())):
                stack.pop()
            names = " ".join(a or b or c for a, b, c in NAMES.findall(m[3])) if m[3] else ""
            stack.append((tag, (tag, *[f".{n.lower()}" for n in re.split(r"[\s_-]+", names) if n])))
    end()
    return blocks


#: Containers of text around an article, as pages name them.
AROUND = {
    "nav": ["nav", "div class=menu", "ul class=nav", "div id=navigation", "div class=breadcrumb", "div role=navigation"],
    "header": ["header", "div class=header", "div id=masthead", "div class=site-header"],
    "footer": ["footer", "div class=footer", "div id=footer", "div class=copyright"],
    "aside": ["aside", "div class=sidebar", "div id=sidebar", "div class=related", "div class=widget", "section class=related-posts"],
    "notice": ["div class=cookie-notice", "div id=cookie-banner", "div class=notice", "div class=newsletter", "div class=alert",
               "div class=popup", "div class=consent"],
    "advert": ["div class=ad", "div class=ads", "div class=advert", "div class=sponsored", "div id=ad-top", "div class=promo",
               "ins class=banner"],
    "form": ["form", "div class=search", "form class=login", "fieldset"],
    "comments": ["div class=comments", "section id=comments", "div class=comment", "ol class=comment-list", "section class=comments"],
    "share": ["div class=share", "div class=social", "div class=tags"],
}
CONTAINERS = ["article", "main", "div class=content", "div id=content", "div class=post", "div class=entry-content", "section class=story",
              "div class=article-body", "div role=main", "div"]


def labelled_pages(count: int, seed: int = 3) -> list[tuple[str, list[int]]]:
    """Made-up pages and, for each of their blocks, whether it belongs to the article.

    Layouts and words are drawn at random: what surrounds the article, how the
    parts are named, and paragraphs, lists, tables, quotations and headings in it.
    """
    random = np.random.default_rng(seed)
    pick = lambda options: options[random.integers(len(options))]

    def words(low: int, high: int) -> str:
        letters = random.integers(97, 123, size=(random.integers(low, high + 1), 9))
        text = [bytes(row[:random.integers(1, 10)].tolist()).decode() for row in letters]
        return " ".join(text).capitalize() + pick([".", ".", ".", "", "!", "?"])

    def boilerplate(kind: str) -> tuple[str, int]:
        box = pick(AROUND[kind])
        n = int(random.integers(1, 7))
        if kind in ("nav", "share"):
            body = "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(n))
            body = f"<ul>{body}</ul>"
        elif kind in ("comments", "aside"):
            body = "".join(f"<{t}>{words(3, 40)}</{t}>" for t in [pick(["p", "div", "li"]) for _ in range(n)])
        elif kind == "form":
            body = f"<label>{words(1, 4)}</label><input name=q><button>{words(1, 2)}</button>"
            n = 2
        else:
            body, n = pick([(words(3, 25), 1), (f"<p>{words(3, 25)}</p>", 1), (f"<div>{words(2, 9)}</div><p>{words(3, 30)}</p>", 2)])
        return f"<{box}>{body}</{box.split()[0]}>", n

    pages = []
    for _ in range(count):
        top = [boilerplate(k) for k in random.permutation(["nav", "header", "notice", "advert", "form"])[:random.integers(0, 5)]]
        bottom = [boilerplate(k) for k in random.permutation(["comments", "aside", "footer", "advert", "share", "notice"])[:random.integers(0, 5)]]
        body, labels = [f"<h1>{words(2, 12)}</h1>"], [1]
        for _ in range(random.integers(1, 12)):
            if random.random() < 0.08:
                part, n = boilerplate(pick(["advert", "aside", "share", "notice"]))
                body.append(part)
                labels += [0] * n
                continue
            tag = pick(["p"] * 8 + ["h2", "h3", "li", "blockquote", "td", "pre", "figcaption"])
            text = words(1, 6) if tag in ("h2", "h3") else words(1, 90)
            body.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(tag, f"<{tag}>{text}</{tag}>"))
            labels.append(1)
        box = pick(CONTAINERS)
        page = "".join(t for t, _ in top) + f"<{box}>{''.join(body)}</{box.split()[0]}>" + "".join(t for t, _ in bottom)
        marks = [0] * sum(n for _, n in top) + labels + [0] * sum(n for _, n in bottom)
        pages.append((f"<html><head><title>x</title></head><body>{page}</body></html>", marks))
    return pages
