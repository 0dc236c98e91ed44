"""Parse a web page into blocks of visible text, with features derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no content), inline, never rendered as text, and implicitly closed
# by the next start tag of the same name.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp script"
    " small span strike strong style sub sup svg time tt u var wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_OPTIONAL_END_TAGS = set("a dd dt li option td th tr".split())
# Blocks count as siblings even if these tags lie between them and their common container.
_TEXT_CONTAINER_TAGS = set("blockquote dl ol section ul".split())

# Tags and class, id or role keywords that identify page sections. Article markers map to a level:
# the higher the level, the more tightly the marker tends to enclose the article.
_ARTICLE_TAGS = {"main": 2, "article": 4}
_ARTICLE_KEYWORDS = {
    "content": 1,
    "main": 1,
    "article": 3,
    "entry": 3,
    "post": 3,
    "story": 3,
}
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot"
    " footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo recommended related replies reply search share side sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
_MIN_WORDS_AFTER_TITLE = 15
_MAX_SITE_NAME_WORDS = 3
_MAX_BYLINE_WORDS = 4
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMENTS_HEADING = re.compile(
    r"(?i)(\w+ )?(comments?|replies|responses)[\W\d]*|leave a \w+"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """The text between two block-level tags, with its features."""

    text: str
    words: int
    link_density: float
    in_furniture: (
        bool  # inside an element marked as boilerplate (menu, advert, comments, etc.)
    )
    in_article: bool
    beside_article: bool  # the page marks an article, and this block is outside it
    is_title: bool
    is_paragraph: bool
    follows_title: bool
    with_title: (
        bool  # inside the section enclosing the title, or the densest text if no title
    )
    sibling_share: (
        float  # fraction of the unlinked content words in this block and its siblings
    )
    is_title_sibling: bool
    siblings: int  # number of blocks in the same container, including this one
    link_like_siblings: (
        float  # fraction of those blocks that are short and linked, e.g. bylines
    )


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    _propagate_boilerplate(parser.elements, parser.runs)
    title = _find_title(parser.runs)
    content_runs = [run for run in parser.runs if not run.place.in_furniture]
    level = _detect_article_level(content_runs, title)
    content_runs = [run for run in content_runs if run.place.article_level >= level]
    word_counts = _count_words_by_container(content_runs)
    start = (
        title.place.parent
        if title
        else max(word_counts, key=word_counts.get, default=None)
    )
    section = _find_enclosing_section(
        start, parser.elements, [run for run in content_runs if run is not title]
    )
    word_counts = _count_words_by_container(
        [run for run in content_runs if level or run.place in section]
    )
    sibling_counts = Counter(run.place.holder for run in parser.runs)
    link_like_counts = Counter(
        run.place.holder for run in parser.runs if run.is_link_like
    )

    blocks = []
    follows_title = False
    total_words = max(word_counts.total(), 1)
    for run in parser.runs:
        follows_title |= run is title
        block = Block(
            run.text,
            run.words,
            link_density=1 - run.unlinked / run.words,
            in_furniture=run.place.in_furniture,
            in_article=0 < level <= run.place.article_level,
            beside_article=run.place.article_level < level,
            is_title=run is title,
            is_paragraph=run.place.tag == "p",
            follows_title=follows_title,
            with_title=run.place in section,
            sibling_share=word_counts[run.place.holder] / total_words,
            is_title_sibling=bool(title) and run.place.holder is title.place.holder,
            siblings=sibling_counts[run.place.holder],
            link_like_siblings=link_like_counts[run.place.holder]
            / sibling_counts[run.place.holder],
        )
        blocks.append(block)
    return blocks


class _Element:
    """An HTML element, including the properties inherited from its ancestors."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: _Element | None
    ):
        keywords = set()
        if attributes and tag not in _INLINE_TAGS and tag not in ("html", "body"):
            attr_values = (
                attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
            )
            keywords = {
                part.lower() for part in _NAME_PARTS.findall(" ".join(attr_values))
            }
        self.tag = tag
        self.parent = parent.container if parent else None
        self.container = self.parent if tag in _INLINE_TAGS else self
        in_text_container = self.parent and self.parent.tag in _TEXT_CONTAINER_TAGS
        self.holder = self.parent.holder if in_text_container else self.parent
        self.is_link = tag == "a" and "href" in attributes
        self.is_unseen = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        levels = [
            _ARTICLE_TAGS.get(tag, 0),
            *(_ARTICLE_KEYWORDS.get(word, 0) for word in keywords),
        ]
        self.article_level = max(levels)
        self.in_furniture = tag in _BOILERPLATE_TAGS or bool(
            keywords & _BOILERPLATE_KEYWORDS
        )
        self.comments_began = False
        if parent:
            self.is_link |= parent.is_link
            self.is_unseen |= parent.is_unseen
            self.in_furniture |= self.parent.comments_began
            self.article_level = max(self.article_level, parent.article_level)


class _TextRun(NamedTuple):
    text: str
    words: int
    unlinked: int
    place: _Element

    @property
    def is_link_like(self) -> bool:
        """Whether the run has a link and few unlinked words, as in a menu item or byline."""
        return self.unlinked < self.words and self.unlinked <= _MAX_BYLINE_WORDS


class _BlockParser(HTMLParser):
    """HTML parser that collects text ``runs`` and block-level ``elements`` (parents first)."""

    def __init__(self):
        super().__init__()
        self.runs: list[_TextRun] = []
        self.elements = [_Element("", {}, None)]
        self._open = self.elements.copy()
        self._num_open = Counter()
        self._pieces = []
        self._linked = 0
        self._place = None

    def handle_starttag(self, tag, attrs):
        if (
            tag not in _INLINE_TAGS
            and not self._open[-1].is_unseen
            or tag == self._open[-1].tag == "p"
        ):
            self.handle_endtag("p")
        if tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(_Element(tag, dict(attrs), self._open[-1]))
            self._num_open[tag] += 1
            if tag not in _INLINE_TAGS:
                self.elements.append(self._open[-1])

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS and not self._open[-1].is_unseen:
            self._end_run()
        while self._num_open[tag]:
            closed_tag = self._open.pop().tag
            self._num_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            self._place = self._place or element.container
            self._linked += len(data.split()) if element.is_link else 0

    def parse_marked_section(self, i, report=1):
        # Browsers parse "<![...>" as a comment, whereas the base class may raise an error.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_run()

    def _end_run(self):
        if words := "".join(self._pieces).split():
            text, element = " ".join(words), self._place
            self.runs.append(
                _TextRun(text, len(words), max(len(words) - self._linked, 0), element)
            )
            if element.tag in ("h2", "h3", "h4") and _COMMENTS_HEADING.fullmatch(text):
                element.in_furniture = element.parent.comments_began = True
        self._pieces, self._linked, self._place = [], 0, None


def _count_words_by_container(runs: list[_TextRun]) -> Counter:
    totals = Counter()
    for run in runs:
        totals[run.place.holder] += run.unlinked
    return totals


def _count_subtree_words(elements: list[_Element], runs: list[_TextRun]) -> Counter:
    totals = Counter()
    for run in runs:
        totals[run.place] += run.unlinked
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _propagate_boilerplate(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Propagate boilerplate flags to descendants, except from wrappers of a title and main text."""
    word_counts = _count_subtree_words(elements, runs)
    title_word_counts = _count_subtree_words(
        elements, [run for run in runs if run.place.tag == "h1"]
    )
    for element in elements[1:]:
        is_large = (
            element.tag in _ARTICLE_TAGS
            or 2 * word_counts[element] > word_counts[elements[0]]
        )
        is_wrapper = is_large and title_word_counts[element] and element.tag != "header"
        is_boilerplate = element.in_furniture and not is_wrapper
        element.in_furniture = is_boilerplate or element.parent.in_furniture


def _find_title(runs: list[_TextRun]) -> _TextRun | None:
    """Return the ``h1`` followed by the most unlinked content, or None if no heading qualifies.

    A heading that is short or followed by a menu may be the site name, so from that point only its
    siblings count towards its score.
    """
    scores = Counter()
    heading = None
    siblings_only = False
    for run in runs:
        if run.place.tag == "h1" and (
            run.place.article_level or not run.place.in_furniture
        ):
            heading = run
            siblings_only = run.words <= _MAX_SITE_NAME_WORDS
            scores[heading] = (
                _MIN_WORDS_AFTER_TITLE if run.place.article_level else run.unlinked
            )
        elif heading and not run.place.in_furniture:
            siblings_only |= not run.unlinked and not run.place.article_level
            if not siblings_only or run.place.holder is heading.place.holder:
                scores[heading] += run.unlinked
    best = max(scores, key=scores.get, default=None)
    return best if scores[best] >= _MIN_WORDS_AFTER_TITLE else None


def _find_enclosing_section(
    start: _Element | None, elements: list[_Element], runs: list[_TextRun]
) -> set:
    """Return the smallest subtree containing ``start`` and at least 10% of the unlinked words."""
    word_counts = _count_subtree_words(elements, runs)
    section_root = start or elements[0]
    while 10 * word_counts[section_root] < word_counts[elements[0]]:
        section_root = section_root.parent
    section = {section_root}
    for element in elements:
        if element.parent in section:
            section.add(element)
    return section


def _detect_article_level(content_runs: list[_TextRun], title: _TextRun | None) -> int:
    """Return the highest article level that covers at least 20% of the unlinked words.

    If the title is inside an ``<article>`` element, return that element's level instead.
    """
    if title and title.place.article_level == _ARTICLE_TAGS["article"]:
        return title.place.article_level
    total_words = sum(run.unlinked for run in content_runs)
    covered_words = 0
    for run in sorted(content_runs, key=lambda run: -run.place.article_level):
        covered_words += run.unlinked
        if 5 * covered_words >= total_words:
            return run.place.article_level
    return 0
