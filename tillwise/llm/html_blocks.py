"""Cut HTML pages into text blocks and describe them for a labeller."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""",
    re.S,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# Elements whose content is not markup; only a title's is ever shown.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
    # Formulas
    "math", "maction", "menclose", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom",
    "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext",
    "mtr", "munder", "munderover", "none", "semantics", "annotation", "annotation-xml",
}
# An element of the first kind ends when one of the second kind starts.
CLOSED_BY = {
    "p": {"p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article", "aside",
          "header", "footer", "nav", "main", "form", "blockquote", "pre", "figure", "hr", "address", "details"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"},
}

DEEPEST = 256  # elements inside more than these count as part of the last one, as in browsers

PATHS, WORDS, SHAPES = 2048, 512, 16
FEATURES = PATHS + WORDS + SHAPES


@dataclass
class Block:
    """The text between two block boundaries and the elements around it."""

    path: tuple[tuple[str, str], ...]  # name and attributes, outermost first
    text: str
    linked: int = 0  # characters inside links
    features: list[int] = field(default_factory=list)


def blocks_of(page: str) -> list[Block]:
    """All non-empty text blocks in page order, with character references decoded
    and white space turned into single spaces."""
    result: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = links = deeper = 0
    # No tag ends after the last ">", so what follows is text, or an open comment.
    last = page.rfind(">") + 1
    comment = page.find("<!--", last)
    absent: set[str] = set()  # elements without an end tag in the rest of the page

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                result.append(Block(tuple(x for x in stack if x[0] not in INLINE), text, linked))
            parts.clear()
        linked = 0

    def after(name: str, at: int) -> int | None:
        end = None if name in absent else re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at, last)
        if not end:
            absent.add(name)
        return end.end() if end else None

    at = 0
    while at < len(page):
        token = _TOKEN.search(page, at, last)
        text = page[at : token.start() if token else comment if comment >= 0 else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not token:
            break
        at = token.end()
        closing, name, attributes = (token[1], token[2], token[3]) if token[2] else (token[4], token[5], token[6])
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name in ("br", "img", "wbr"):
                parts.append(" " if name == "br" else "")
            elif name == "a":
                links = 0 if closing else 1
            elif name.startswith("annotation") and not closing and not attributes.endswith("/"):
                at = after(name, at) or at  # the formula again in another notation, never shown
            continue
        flush()
        if closing and deeper and name not in RAW:
            deeper -= 1
            continue
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    links = 0
                    break
            continue
        for i in range(len(stack) - 1, -1, -1):
            if name in CLOSED_BY.get(stack[i][0], ()):
                del stack[i:]
                break
            if stack[i][0] in ("ul", "ol", "table", "dl", "div", "article", "section", "body"):
                break
        if name == "svg":  # may close itself; left open, it ends at the next HTML element
            at = at if attributes.endswith("/") else after(name, at) or at
        elif name in RAW:
            at = after(name, at) or len(page)
        elif name not in VOID and not attributes.endswith("/"):
            if len(stack) < DEEPEST:
                stack.append((name, attributes))
            else:
                deeper += 1
    flush()
    return result


def path_names(path: tuple[tuple[str, str], ...]) -> set[str]:
    """Element names and the words of class, id and role along a path."""
    names = set()
    for name, attributes in path:
        names.add("<" + name)
        for found in _NAMED.finditer(attributes) if attributes else ():
            names.update(part.lower() for part in _PARTS.findall(found[2] or found[3] or found[4] or ""))
    return names


def describe(block: Block, memo: dict[tuple, list[int]]) -> list[int]:
    """Indices of the block's features: its path, its words and its shape."""
    path = memo.get(block.path)
    if path is None:
        if len(memo) > 50_000:
            memo.clear()
        path = memo[block.path] = sorted({zlib.crc32(n.encode()) % PATHS for n in path_names(block.path)})
    words = {zlib.crc32(w) % WORDS for w in set(block.text.lower().encode().split())}
    size = min(7, len(block.text).bit_length() // 2)
    link = min(7, 8 * block.linked // (len(block.text) + 1))
    shape = PATHS + WORDS
    return [*path, *(PATHS + w for w in words), shape + size, shape + 8 + link]
