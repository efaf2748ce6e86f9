"""Text blocks of an HTML page, with the tags around them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

#: Tags that do not end a block of text, those of formulas included.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s "
                   "samp small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub "
                   "msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is no text of the page.  Without an end tag, those of raw text
#: reach to the end of the page, as browsers have it; the others hide nothing.
RAW_TEXT = frozenset("script style title noscript template iframe textarea".split())
HIDDEN = RAW_TEXT | frozenset("svg object select canvas annotation annotation-xml".split())
#: A new one of these ends an open one.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                   "ol p pre section table ul".split())

#: No implied end reaches beyond these.
BOUNDS = frozenset("table ul ol div article section".split())
MARKS = BOUNDS.union(CLOSES, *CLOSES.values())

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
ATTRIBUTES = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
#: After so many tags with unpaired quotes, the next ``>`` ends a tag, quoted or not.
MOST_UNPAIRED = 50
#: Different words that are kept of the tags around a block.
PATH_WORDS = 256
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPLIT = re.compile(r"[^a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # different tags and words of their class, id and role; the innermost tag is last
    linked: float  # share of the characters inside links


def _inner(path: tuple[str, ...], tag: str, words: tuple[str, ...]) -> tuple[str, ...]:
    """``path`` with one more tag; the same object if that changes nothing."""
    new = dict.fromkeys((*words, tag))
    if path and path[-1] == tag and all(word in path for word in new):
        return path
    kept = [word for word in path if word != tag]
    return (*kept, *[word for word in new if word not in kept and word != tag][:max(0, PATH_WORDS - len(kept))], tag)


def blocks(html: str | None) -> list[Block]:
    """Blocks in page order; unclosed, crossed and broken tags are tolerated, and the
    time taken grows with the length of the page alone."""
    html = html or ""
    found: list[Block] = []
    tags: list[str] = []
    marks: list[int] = []  # places of the tags that matter for implied ends
    opened: Counter[str] = Counter()
    paths: list[tuple[str, ...]] = [()]
    pieces: list[str] = []
    unended: set[str] = set()
    linked = at = unpaired = 0
    size, last = len(html), html.rfind(">")

    def add_text(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text) if opened["a"] else 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            found.append(Block(text, paths[-1], min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def close(index: int) -> None:
        opened.subtract(tags[index:])
        del tags[index:], paths[index + 1:]
        while marks and marks[-1] >= index:
            marks.pop()

    while at < size:
        start = html.find("<", at)
        if start < 0 or start > last:  # no tag ends after this
            start = size
        add_text(html[at:start])
        if start == size:
            break
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else size
            continue
        if html.startswith(("<!", "<?"), start):
            at = html.index(">", start) + 1
            continue
        tag = TAG.match(html, start)
        if not tag:
            add_text("<")
            at = start + 1
            continue
        ended = ATTRIBUTES.match(html, tag.end()) if unpaired < MOST_UNPAIRED else None
        unpaired += not ended
        at = ended.end() if ended else html.index(">", tag.end()) + 1
        name, attributes = tag[2].lower(), html[tag.end():at - 1]
        if name not in INLINE:
            end_block()
        elif name == "br":
            pieces.append(" ")
        if tag[1]:
            if opened[name] > 0:
                index = len(tags) - 1
                while tags[index] != name:
                    index -= 1
                close(index)
            continue
        if name in HIDDEN:
            if not attributes.endswith("/") and name not in unended:
                ending = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at, last + 1)
                if ending:
                    at = ending.end()
                elif name in RAW_TEXT:
                    at = size
                else:
                    unended.add(name)
            continue
        if name in VOID:
            continue
        ends = CLOSES.get(name, set()) | ({"p"} if name in ENDS_P else set())
        for index in reversed(marks):
            if tags[index] in ends:
                close(index)
                break
            if tags[index] in BOUNDS:
                break
        words = ()
        if "=" in attributes and name not in INLINE:
            words = tuple(word for value in NAMES.findall(attributes)
                          for word in SPLIT.split("".join(value).lower()) if word)
        if name in MARKS:
            marks.append(len(tags))
        tags.append(name)
        opened[name] += 1
        paths.append(paths[-1] if name in INLINE else _inner(paths[-1], f"<{name}>", words))
    end_block()
    return found
