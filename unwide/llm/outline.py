"""Parse a web page into layout elements and text blocks, tolerating malformed HTML."""

from __future__ import annotations

import re
from html import unescape

from xxhash import xxh64_intdigest

# Element classification based on the markup alone. FURNITURE denotes boilerplate.
UNMARKED, ARTICLE, FURNITURE = range(3)

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption figure hgroup hr legend li p pre summary tbody "
    "tfoot th thead tr".split()
)
_TABLE_AND_LIST_TAGS = frozenset("dl ol table td ul".split())
_TABLE_AND_LIST_CHILD_TAGS = frozenset(
    "caption dd dt li tbody td tfoot th thead tr".split()
)
_BOILERPLATE_CONTAINER_TAGS = frozenset(
    "aside dialog footer form header menu nav".split()
)
_CONTAINER_TAGS = _BOILERPLATE_CONTAINER_TAGS | frozenset(
    "article center details div fieldset main section".split()
)
_BLOCK_TAGS = _FLOW_TAGS | _TABLE_AND_LIST_TAGS | _CONTAINER_TAGS
_WRAPPERS = frozenset("article div form section".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer masthead menu nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)

# Combined with one of these, a boilerplate word may only describe the overall page layout.
_LAYOUT_WORDS = frozenset("and enabled layout page site template with".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    r"|[!?][^>]*+>?"
    rf"|(script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMBER = re.compile("[0-9]+")

# Modifier classes such as "has-sidebar" and "tag-social" don't identify an element's role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")

# Short numbers, as in "col-2", are part of a name. Long ones, as in "post-4711", differ by page.
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|(?<![0-9])[0-9]{1,2}(?![0-9])")


class Element:
    """A layout element. Elements at the same position across a site's pages share a ``path``."""

    def __init__(
        self, number: int, parent: Element | None, path: int, mark: int
    ) -> None:
        self.number = number
        self.path = path
        self.mark = mark
        self.parent = parent.number if parent else -1
        self.in_article = mark == ARTICLE or parent is not None and parent.in_article
        self.children: dict[str, int] = {}
        self.chars = self.link_chars = 0
        self.may_wrap = False
        # Rows, cells and list items are grouped with their enclosing table or list.
        self.unit = number

    def add(self, number: int, label: str, mark: int) -> Element:
        sibling_index = self.children[label] = self.children.get(label, 0) + 1
        return Element(number, self, _hash(f"{label} {sibling_index}", self.path), mark)

    def style(self) -> int:
        """Return a hash of the element's layout: its child labels and their counts."""
        return _hash(str(self.children))


class Outline:
    """A parsed page: its ``elements`` (parents first), text ``blocks`` and their ``owners``.

    Text in paragraphs, headings and list items belongs to the enclosing element, unless a class or
    id distinguishes them. Line breaks are treated as whitespace.
    """

    def __init__(self, html: str, site: str) -> None:
        self.elements = [Element(0, None, _hash(site), UNMARKED)]
        self.blocks: list[str] = []
        self.owners: list[int] = []
        # Stack of open tags: (tag name, element, depth of the nearest block, whether its text is
        # visible).
        self._open = [("", self.elements[0], 0, True)]
        self._depths: dict[str, list[int]] = {"a": []}
        self._pending: list[str] = []
        self._main_text_found = False

        tokens = _MARKUP.split(html.removeprefix("\ufeff"))
        self._text(tokens[0])
        for tag, attributes, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        for element in self.elements[1:]:
            if not element.in_article and element.link_chars > 0.8 * element.chars:
                element.mark = element.mark if element.children else FURNITURE

    def figures(self) -> list[int | None]:
        """Return a hash of all numbers in each element's unit, or None outside the article."""
        in_article = {-1: False}
        for element in self.elements:
            in_article[element.number] = (
                in_article[element.parent] or element.mark == ARTICLE
            )
        hashes = [0] * len(self.elements)
        for text, owner in zip(self.blocks, self.owners):
            if in_article[owner] and (numbers := _NUMBER.findall(text)):
                unit = self.elements[owner].unit
                hashes[unit] = _hash(" ".join(numbers), hashes[unit])
        return [hashes[e.unit] if in_article[e.number] else None for e in self.elements]

    def _text(self, text: str) -> None:
        _, element, _, visible = self._open[-1]
        if visible:
            self._pending.append(_decode_entities(text) if "&" in text else text)
            if self._depths["a"]:
                element.link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                owner = self._open[-1][1]
                owner.chars += len(text)
                self.blocks.append(text)
                self.owners.append(owner.number)
            self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open[depth := self._open[-1][2]][0] in tags_to_close:
                self._close_to(depth)
        elif tag == "br":
            self._pending.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if attributes.endswith("/") and not is_block and tag != "a":
            return

        _, element, block_depth, visible = self._open[-1]
        names, hidden = _parse_attributes(attributes) if attributes else ((), False)
        if is_block:
            block_depth = len(self._open)
            element = self._element_for(tag, names, element)
        elif tag in _SKIPPED_TAGS or names and not self._in_code():
            hidden = (
                hidden
                or tag in _SKIPPED_TAGS
                or not _BOILERPLATE_WORDS.isdisjoint(names)
            )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, element, block_depth, visible and not hidden))

    def _in_code(self) -> bool:
        """Check for an open <pre> or <code>, where highlighters use classes such as "comment"."""
        return bool(self._depths.get("pre") or self._depths.get("code"))

    def _element_for(
        self, tag: str, names: tuple[str, ...], parent: Element
    ) -> Element:
        is_text_content = (
            tag in _FLOW_TAGS or tag in _TABLE_AND_LIST_TAGS and parent.in_article
        )
        if tag == "main" or tag == "h1" and self._depths.get("article"):
            self._found_main_text()
        if tag in _HEADING_TAGS or is_text_content and not names:
            return parent
        is_header = tag == "header" or "header" in names
        if tag == "main":
            mark = ARTICLE
        elif (
            not _BOILERPLATE_WORDS.isdisjoint(names)
            or tag in _BOILERPLATE_CONTAINER_TAGS
            and not is_header
        ):
            mark = FURNITURE
        elif is_header:
            is_article_header = parent.in_article or not {
                "article",
                "entry",
                "post",
            }.isdisjoint(names)
            mark = UNMARKED if is_article_header else FURNITURE
        else:
            mark = ARTICLE if tag == "article" else UNMARKED
        if mark == ARTICLE:
            # Some sites wrap the whole page in a form.
            for depth in self._depths.get("form", ())[:1]:
                self._open[depth][1].mark = UNMARKED
        element = parent.add(len(self.elements), " ".join((tag, *names)), mark)
        element.may_wrap = tag in _WRAPPERS and not _LAYOUT_WORDS.isdisjoint(names)
        if tag in _TABLE_AND_LIST_CHILD_TAGS:
            element.unit = parent.unit
        self.elements.append(element)
        return element

    def _found_main_text(self) -> None:
        """Clear the boilerplate mark on main content wrappers with classes like "layout-sidebar"."""
        if not self._main_text_found:
            for tag, element, _, _ in self._open:
                if element.may_wrap and element.mark == FURNITURE:
                    element.mark = ARTICLE if tag == "article" else UNMARKED
        self._main_text_found = True

    def _end(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in _BLOCK_TAGS:
            if depths or tag == "p":
                self._end_block()
        elif depths and depths[-1] < self._open[-1][2] and self._open[-1][3]:
            # An inline tag closed inside a nested block doesn't close that block.
            self._open[depths[-1]] = ("", *self._open[depths[-1]][1:])
            depths.pop()
            return
        if depths:
            self._close_to(depths[-1])

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            if tag := self._open.pop()[0]:
                self._depths[tag].pop()


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's class, id and role, and whether it is hidden."""
    names, hidden = [], False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            names += _NAME_WORD.findall(_MODIFIER_CLASS.sub("", "".join(values)))
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE.search("".join(values))
        ):
            hidden = True
    return tuple(map(str.lower, names)), hidden


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python won't parse integers with thousands of digits, which aren't valid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


def _hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1
