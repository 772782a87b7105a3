"""Extract the main text of web pages by scoring the HTML element tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from binatlas.llm.batches import map_text_batches
from binatlas.llm.tables import select_pages

# HTML tags by role: void, not rendered as text, boilerplate, inline formatting, single text
# blocks (headings and paragraphs), and all block-level elements including containers.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio canvas iframe noscript object script style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer label menu nav select".split())
_FORMATTING_TAGS = set("b big em font i s small strong tt u".split())
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup hr main menu nav ol section table tbody td tfoot thead tr ul".split()
)
# For elements with optional end tags, map each start tag to the open tags it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

# Keywords in a class, id or role attribute that indicate reader comments or other boilerplate.
_COMMENT_KEYWORDS = set(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog gdpr masthead modal "
    "navigation newsletter notice notification pagination popup promo recommended related share "
    "sharing signup social sponsor sponsored subscribe toolbar trending widget".split()
)
# Weaker signals: these often also appear on whole-page wrappers, e.g. "sidebar-left".
_LAYOUT_KEYWORDS = set("ads footer header menu nav navbar sidebar".split())
# Story keywords indicate a single story; article keywords also cover generic page content.
_STORY_KEYWORDS = {"article", "entry", "post", "story"}
_ARTICLE_KEYWORDS = _STORY_KEYWORDS | {"content", "main"}
_STATE_CLASS_PATTERN = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_]\S+|\bcomments[-_](?:open|closed|enabled)\b"
)
# Matches comment thread headings in English, German, French and Spanish.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?i)[\d ]*(?:readers?'? )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
    r"[\d ():]*"
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")

# Fraction of a paragraph's score propagated to its parent, grandparent and so on.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_ARTICLE_BONUS = 25
# Skip the unwrap fallback if the best container is marked as an article and has this much text.
_MIN_STORY_CHARACTERS = 140
# Thresholds for including a sibling: fraction of the best container's score, or paragraph length.
_SIBLING_SHARE, _SIBLING_CHARACTERS = 0.2, 50
# Containers above this link density are treated as menus. Paragraphs use higher thresholds.
_MENU_LINK_DENSITY = 0.5
_LINK_ROW_DENSITY, _LINK_ROW_LINKS = 0.75, 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Map each `(page_id, url, html)` row to `(page_id, url, text, n_chars)` without a shuffle.

    Paragraphs are scored by length and comma count. Scores propagate to ancestors, which are
    penalized for link density. The best container and its related siblings are kept, excluding
    menus, page headers and footers, sidebars, notices, adverts, forms, scripts and reader comments.
    An article inside a form or a wrapper with boilerplate keywords is used only if the page has no
    better candidate.

    Blocks are returned in document order, separated by blank lines, with whitespace collapsed. A
    single `<br>` becomes a space and two end a block. Malformed markup is parsed leniently at any
    nesting depth. Score ties go to the first element. Null, empty and textless pages produce an
    empty string. Null IDs, null URLs and duplicate rows are preserved, and other columns are
    ignored. Pages are never truncated, and empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = pa.array(
            [extract_page_text(html) for html in batch["html"].to_pylist()], pa.string()
        )
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    schema = "page_id long, url string, text string"
    extracted = map_text_batches(
        select_pages(pages), extract_batch, schema, column="html"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


class _BoilerplateLevel(IntEnum):
    """Confidence that an element contains no article text."""

    NONE = 0
    LAYOUT = 1
    NAMED = 2
    FURNITURE = 3
    UNSHOWN = 4


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and its scoring statistics.

    `block` is the element itself or its nearest block-level ancestor. The `in_*` flags and the
    boilerplate level (`doubt`) are inherited. Text is dropped at any level above `NONE`, unless an
    article marker overrides that level.
    """

    tag: str
    parent: "_Element | None" = None
    doubt: _BoilerplateLevel = _BoilerplateLevel.NONE
    is_article: bool = False
    in_article: bool = False
    in_story: bool = False
    in_link: bool = False
    names: set[str] = field(default_factory=set)
    block: "_Element | None" = None
    children: list["_Element"] = field(default_factory=list)
    blocks_before: int = 0
    characters: int = 0
    linked_characters: int = 0
    links: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(self.linked_characters / max(self.characters, 1), 1.0)

    @property
    def is_menu(self) -> bool:
        if self.tag in _PARAGRAPH_TAGS:
            return (
                self.links >= _LINK_ROW_LINKS and self.link_density > _LINK_ROW_DENSITY
            )
        return self.link_density > _MENU_LINK_DENSITY

    @property
    def earned(self) -> float:
        return self.points * (1 - self.link_density)

    @property
    def score(self) -> float:
        return (self.points + _ARTICLE_BONUS * self.is_article) * (
            1 - self.link_density
        )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    tree = _Tree(html)
    best = _find_best_container(tree)
    has_article_marker = best.is_article or best.in_article or best.in_story
    if tree.has_wrapped_article and not (
        has_article_marker and best.characters >= _MIN_STORY_CHARACTERS
    ):
        unwrapped_tree = _Tree(html, unwrap=True)
        if (candidate := _find_best_container(unwrapped_tree)).earned > best.earned:
            tree, best = unwrapped_tree, candidate
    if not best.earned:
        return ""
    content_elements = set(_include_related_siblings(best))
    for element in tree.elements[1:]:
        if element.parent.block in content_elements and not element.is_menu:
            content_elements.add(element)
    return "\n\n".join(text for block, text in tree.blocks if block in content_elements)


def _find_best_container(tree: "_Tree") -> _Element:
    """Score all elements and return the best, or the root if none has a positive content score."""
    for block, text in tree.blocks:
        text_score = 1 + text.count(",") + text.count("，") + min(len(text) / 100, 3)
        ancestor = block.parent.block if block.tag in _PARAGRAPH_TAGS else block
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            ancestor.points += text_score * weight
            if not ancestor.parent:
                break
            ancestor = ancestor.parent.block
    for element in reversed(tree.elements[1:]):
        element.parent.block.characters += element.characters
        element.parent.block.linked_characters += element.linked_characters
    candidates = (element for element in tree.elements if element.earned)
    return max(candidates, key=lambda element: element.score, default=tree.elements[0])


def _expand_container(best: _Element) -> _Element:
    """Expand through wrappers that add no text, and from a section to its enclosing article."""
    container = best
    while container.parent and container.tag != "article":
        parent = container.parent.block
        is_section = parent.in_article or (parent.in_story and not container.is_article)
        if not is_section and parent.characters > container.characters:
            break
        container = parent
    return container


def _include_related_siblings(best: _Element) -> list[_Element]:
    """Return the expanded best container, its related siblings and any siblings between them."""
    container = _expand_container(best)
    siblings = container.parent.block.children if container.parent else [container]
    siblings = [
        e for e in siblings if e is container or e.link_density <= _MENU_LINK_DENSITY
    ]
    if container.tag in ("article", "main"):
        return [
            e
            for e in siblings
            if e.tag == container.tag and e.earned >= _SIBLING_SHARE * container.earned
        ]
    container_idx = siblings.index(container)

    def is_related(idx: int, sibling: _Element) -> bool:
        if sibling.tag in _HEADING_TAGS:
            return idx < container_idx
        if sibling.tag in _PARAGRAPH_TAGS:
            return sibling.characters >= _SIBLING_CHARACTERS
        has_same_keywords = bool(container.names) and sibling.names == container.names
        return has_same_keywords or sibling.earned >= _SIBLING_SHARE * best.score

    indices = [
        container_idx,
        *(idx for idx, e in enumerate(siblings) if is_related(idx, e)),
    ]
    return siblings[min(indices) : max(indices) + 1]


class _Tree(HTMLParser):
    """Parse a page into block-level `elements` and `(element, text)` pairs in `blocks`.

    With `unwrap`, article markers override the boilerplate level inherited from enclosing forms
    and from keywords in ancestor attributes.
    """

    def __init__(self, html: str, unwrap: bool = False):
        super().__init__()
        self._unwrap = unwrap
        self.has_wrapped_article = False
        root = _Element("")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._pieces = []
        self._linked_characters = 0
        self._after_break = False
        # Older parsers raise on unknown marked sections, which browsers treat as comments.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._end_block()

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag("a")
            self._open[-1].block.links += 1
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            element = self._new_element(tag, dict(attributes))
            # Formatting tags are often closed inside a later block and must not split that block.
            if tag not in _FORMATTING_TAGS or element.doubt > element.parent.doubt:
                self._open.append(element)
                self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, text: str) -> None:
        if not self._open[-1].doubt:
            self._after_break &= text.isspace()
            self._pieces.append(text)
            self._linked_characters += (
                len(text.strip()) if self._open[-1].in_link else 0
            )

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        words = _extract_attribute_words(attributes)
        if parent.in_article or words & _STORY_KEYWORDS:
            words.discard("header")
        own_level = (
            _BoilerplateLevel.UNSHOWN
            if _is_hidden(attributes)
            else _get_boilerplate_level(tag, words, parent)
        )
        level = max(own_level, parent.doubt)
        overridable_level = _get_overridable_level(tag, words)
        if (
            "main" in (tag, attributes.get("role"))
            and level < _BoilerplateLevel.UNSHOWN
        ):
            # Main content is never part of boilerplate, so assume those tags were left unclosed.
            level = _BoilerplateLevel.NONE
        elif _BoilerplateLevel.NONE < level <= overridable_level and (
            tag == "article" or not own_level
        ):
            self.has_wrapped_article = True
            level = _BoilerplateLevel.NONE if self._unwrap else level
        element = _Element(
            tag,
            parent,
            level,
            is_article=bool(overridable_level),
            in_article=parent.in_article or tag == "article",
            in_story=parent.in_story or tag == "main" or bool(words & _STORY_KEYWORDS),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            names=words,
            block=parent.block,
            blocks_before=len(self.blocks),
        )
        if tag in _BLOCK_TAGS:
            element.block = element
            parent.block.children.append(element)
            self.elements.append(element)
        return element

    def _end_block(self) -> None:
        block = self._open[-1].block
        text = " ".join("".join(self._pieces).split())
        if block.tag in _HEADING_TAGS and self._opens_thread(block.parent.block, text):
            block.parent.block.doubt = _BoilerplateLevel.FURNITURE
        elif text:
            block.characters += len(text)
            block.linked_characters += self._linked_characters
            self.blocks.append((block, text))
        self._pieces, self._linked_characters, self._after_break = [], 0, False

    def _opens_thread(self, container: _Element, heading: str) -> bool:
        """Return whether the container starts with a comment thread heading.

        Inside an article, the heading must also include a count, e.g. "3 Comments".
        """
        is_first_block = 0 < container.blocks_before == len(self.blocks)
        if not (is_first_block and _COMMENT_HEADING_PATTERN.fullmatch(heading)):
            return False
        return not container.in_article or any(map(str.isdigit, heading))


def _get_boilerplate_level(
    tag: str, words: set[str], parent: _Element
) -> _BoilerplateLevel:
    if tag in _NON_TEXT_TAGS:
        return _BoilerplateLevel.UNSHOWN
    if (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and not parent.in_article)
        or words & _COMMENT_KEYWORDS
    ):
        return _BoilerplateLevel.FURNITURE
    if words & _BOILERPLATE_KEYWORDS:
        return _BoilerplateLevel.NAMED
    return (
        _BoilerplateLevel.LAYOUT
        if tag == "form" or words & _LAYOUT_KEYWORDS
        else _BoilerplateLevel.NONE
    )


def _get_overridable_level(tag: str, words: set[str]) -> _BoilerplateLevel:
    """Return the highest boilerplate level that the element's article markers can override."""
    if tag in ("article", "main") or words & _STORY_KEYWORDS:
        return _BoilerplateLevel.NAMED
    return (
        _BoilerplateLevel.LAYOUT
        if words & _ARTICLE_KEYWORDS
        else _BoilerplateLevel.NONE
    )


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    values = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return {
        word.lower()
        for word in _ATTRIBUTE_WORD_PATTERN.findall(
            _STATE_CLASS_PATTERN.sub("", values)
        )
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
        attributes["style"] or ""
    )
    return (
        bool(hidden_by_style)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
