"""Page trees for content extraction: parsing, keys to align the blocks of many pages, and reading out the main text."""

from __future__ import annotations

import re
from collections.abc import Set
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

BLOCKS = frozenset(
    "html body main article section div header footer nav aside menu ul ol li dl dt dd p h1 h2 h3 h4 h5 h6 blockquote pre figure "
    "figcaption table caption thead tbody tfoot tr td th form fieldset details summary address dialog hr center".split())
CLOSED_BY_BLOCK = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"})
CLOSED_BY_SAME = frozenset({"li", "dt", "dd", "tr", "td", "th"})
SILENT = frozenset("script style noscript template head title svg iframe object select option button textarea canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id and role, that mark what is not the article.
ASIDE = frozenset("nav header footer aside menu form dialog".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|aside|header|masthead|footer|comments?|"
    r"disqus|replies|respond|cookies?|consent|notice|notices|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommended|widget|toolbar|pagination|pager|copyright|disclaimer|complementary|contentinfo|navigation)(?:$|[_-])", re.IGNORECASE)
# Names that say something else with one of these words: that a page has a sidebar, or where an article's title stands.
NO_ASIDE = re.compile(r"(?:has|with|without|no|is|not)[_-]|(?:entry|post|article|story|content)[_-](?:header|title)$", re.IGNORECASE)


def marks_aside(marks: str, text_only: bool) -> bool:
    """True if a class, id or role marks what is not the article; on a paragraph or a heading, all of them must."""
    names = [bool(ASIDE_WORDS.search(name)) and not NO_ASIDE.match(name) for name in marks.split()]
    return all(names) if text_only and names else any(names)


class Node:
    """A block element: its parts are texts and blocks in page order; inline markup leaves only its text."""

    __slots__ = ("tag", "parts", "aside", "constant")

    def __init__(self, tag: str, marks: str = ""):
        self.tag, self.parts, self.constant = tag, [], False
        self.aside = tag in ASIDE or marks_aside(marks, tag in CLOSED_BY_BLOCK)

    def blocks(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open, self.silent = [self.root], []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            elif self.silent[0] == "head" and tag == "body":
                self.silent.clear()
            else:
                return
        if tag in VOID:
            self.open[-1].parts.append(" ")
        elif tag in SILENT:
            if not self.silent:
                self.silent.append(tag)
        elif tag in BLOCKS and tag not in ("html", "body"):
            if self.open[-1].tag in CLOSED_BY_BLOCK or tag in CLOSED_BY_SAME and self.open[-1].tag == tag:
                self.open.pop()
            node = Node(tag, " ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
            self.open[-1].parts.append(node)
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag != "svg":  # elsewhere in HTML, a slash closes nothing
            self.handle_starttag(tag, attrs)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # browsers take any of these for a comment; the parser would stop at unknown ones

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
        elif tag in BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def block_keys(page: Node) -> dict[int, int]:
    """A key for every block with text, by the block's ``id()``: equal on two pages if path and text are equal."""
    order, todo = [], [(page, 0)]
    while todo:
        node, above = todo.pop()
        path = crc32(f"/{node.tag}".encode(), above)
        order.append((node, path))
        todo += [(b, path) for b in node.blocks()]
    keys: dict[int, int] = {}
    for node, path in reversed(order):  # inner blocks first, as their keys stand for their text
        content = " ".join("".join(p if isinstance(p, str) else f" \0{keys[id(p)]} " if id(p) in keys else " " for p in node.parts).split())
        if content:
            digest = blake2b(f"{path} {content}".encode("utf-8", "surrogatepass"), digest_size=8).digest()
            keys[id(node)] = int.from_bytes(digest, "big", signed=True)
    return keys


def mark_constant(page: Node, template: Set[int]) -> None:
    """Mark the blocks whose keys are in the template of the site."""
    keys, todo = block_keys(page) if template else {}, [page]
    while todo:
        node = todo.pop()
        node.constant = keys.get(id(node)) in template
        todo += node.blocks()


def _sizes(page: Node) -> dict[int, tuple[int, int]]:
    """For every block, by its ``id()``: characters of varying text outside asides, and of all text."""
    order, todo = [], [page]
    while todo:
        order.append(node := todo.pop())
        todo += node.blocks()
    sizes: dict[int, tuple[int, int]] = {}
    for node in reversed(order):
        parts = [sizes[id(p)] if isinstance(p, Node) else (len(p.strip()),) * 2 for p in node.parts]
        varying, whole = (sum(part[i] for part in parts) for i in range(2))
        sizes[id(node)] = 0 if node.constant or node.aside else varying, whole
    return sizes


def _outermost(page: Node, tag: str) -> list[Node]:
    """The elements of a name that are in no aside and in no other of them, in page order."""
    found, todo = [], [page]
    while todo:
        node = todo.pop()
        if node.tag == tag:
            found.append(node)
        else:
            todo += [b for b in reversed(node.blocks()) if not b.aside]
    return found


def main_text(page: Node, template: Set[int] = frozenset(), certain: Set[int] = frozenset()) -> str:
    """Blocks of the main content in page order: the article elements if there are any, else the block with most varying text.

    Of several article elements, those much shorter than the longest are teasers. Blocks of the template are left out. Inside
    an article element only the ``certain`` ones count as such, and none if nothing else would remain: then the article recurs.
    """
    marked = [n for n in _outermost(page, "article") if not n.aside] or [n for n in _outermost(page, "main") if not n.aside]
    mark_constant(page, certain if marked else template)
    sizes = _sizes(page)
    if marked:
        longest = max(sizes[id(n)] for n in marked)
        varies = longest[0] > 0
        return "\n\n".join(text for n in marked if 3 * sizes[id(n)][not varies] >= longest[not varies] for text in _read(n, varies))
    root = page
    while (inner := max(root.blocks(), key=lambda n: sizes[id(n)][0], default=None)) and sizes[id(inner)][0] > 0.8 * sizes[id(root)][0] > 0 \
            and inner.tag not in CLOSED_BY_BLOCK:
        root = inner
    return "\n\n".join(_read(root, True))


def _read(root: Node, drop_constant: bool) -> list[str]:
    """The texts of a block and those in it, with white space joined."""
    out, inline, todo = [], [], [iter(root.parts)]
    while todo:
        part = next(todo[-1], None)
        if isinstance(part, str):
            inline.append(part)
            continue
        if text := " ".join("".join(inline).split()):
            out.append(text)
        inline = []
        if part is None:
            todo.pop()
        elif not part.aside and not (drop_constant and part.constant):
            todo.append(iter(part.parts))
    return out
