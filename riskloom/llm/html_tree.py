"""Parse possibly malformed HTML into text runs and an element tree with boilerplate flags."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that do not interrupt a block of text.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)

# Block elements that contain prose, as opposed to layout containers.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption li ol p pre ul".split()
)

# Elements without an end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as page text.
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id attribute.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

# Keyword false positives: class names and ids that denote a state, a topic or an article header.
IGNORED_CLASS_PATTERN = re.compile(
    r"(?i)(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]\S+"
    r"|(?:article|entry|post|story)[-_]*header)(?!\S)"
)

# Start tag -> (open tags it implicitly closes, barrier tags that prevent this if opened since).
IMPLIED_END_TAGS = {
    "a": ({"a"}, {"table"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Its subtree counts and densities are populated by ``html_text``."""

    tag: str
    parent: "Element | None" = None
    article: "Element | None" = None
    in_link: bool = False
    in_main: bool = False
    block_depth: int = 0
    is_unseen: bool = False
    is_clutter: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class Page(HTMLParser):
    """A parsed page with its ``elements`` (body first) and text ``runs``, both in page order.

    Each run is an ``(element, text)`` pair; a text of None marks a block boundary.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body")]
        self.runs: list[tuple[Element, str | None]] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        # Treat marked sections as comments, as browsers do; HTMLParser would reject most of them.
        self.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html.replace("<![", "<!?")))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.runs.append((self._open[-1], " " if tag == "br" else None))
            return
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self._close({"p"}, {"table", "svg", "select", "object", "template"})
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        element = _create_child_element(self._open[-1], tag, dict(attrs))
        element.block_depth = (
            element.parent.block_depth if tag in INLINE_TAGS else len(self._open)
        )
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if not element.is_unseen:
            self.elements.append(element)
        self._mark_boundary(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            # An inline end tag inside a nested block must not close that block.
            if self._open[-1].block_depth < self._depths[tag][-1]:
                self._close({tag})
        else:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self.runs.append((self._open[-1], data))

    def _close(self, tags: set[str], barriers: set[str] = frozenset()) -> None:
        depth = max(self._depths[tag][-1] for tag in tags)
        if depth and all(self._depths[tag][-1] < depth for tag in barriers):
            while len(self._open) > depth:
                element = self._open.pop()
                self._depths[element.tag].pop()
                self._mark_boundary(element)

    def _mark_boundary(self, element: Element) -> None:
        if element.tag not in INLINE_TAGS and not element.is_unseen:
            self.runs.append((element, None))


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    element = Element(tag, parent, parent.article, parent.in_link or tag == "a")
    element.in_main = (
        parent.in_main or tag == "main" or attributes.get("role") == "main"
    )
    element.is_unseen = parent.is_unseen or tag in NON_TEXT_TAGS
    indicators = {tag} & BOILERPLATE_TAGS
    if attributes:
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_hidden_by_css = "display:none" in style or "visibility:hidden" in style
        element.is_unseen |= "hidden" in attributes or is_hidden_by_css
        class_and_id = IGNORED_CLASS_PATTERN.sub(
            "", f"{attributes.get('class')} {attributes.get('id')}"
        )
        indicators |= BOILERPLATE_KEYWORDS & {
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", class_and_id)
        }
        indicators |= BOILERPLATE_ROLES & {attributes.get("role")}
    # A header inside an article or main element holds the headline, so it is not boilerplate.
    element.is_clutter = bool(
        indicators - {"header"} if parent.article or parent.in_main else indicators
    )
    if tag == "article" and not parent.article:
        element.article = element
    return element
