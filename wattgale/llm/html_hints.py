"""Markup heuristics that assign each line a weight from 0 to 1, applied to its text-to-tag ratio.

Only tags and roles that HTML defines as boilerplate get zero weight. Class names, ids and text patterns are often
misleading, so they only reduce the ratio, and sufficiently dense text is still extracted.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from functools import partial
from itertools import accumulate

import numpy as np

from wattgale.llm.html_lines import HEADING_TAGS, Element, Line, Page

LONG_LINE_CHARS = 80
# Minimum text length for an element to be treated as an article body.
_MIN_STORY_CHARS = 400

# Weights for possible boilerplate, lines outside the article, and likely boilerplate.
DOUBTFUL, _OUTSIDE, _UNLIKELY = 0.8, 0.2, 0.15

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog complementary contentinfo dialog menu navigation search".split()
)

# Class and id keywords: boilerplate markers, ambiguous words that could also name a topic, and layout-only words.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments "
    "disqus footer gdpr masthead nav navbar newsletter pager pagination popup sidebar signup toolbar topbar".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "advertising alert author banner bio byline consent cookie cookies copyright dialog discussion feedback menu meta "
    "modal navigation notice promo reactions recommended related replies reply respond responses share sharing social "
    "sponsor sponsored subscribe tags widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry global icons inner item items js left "
    "links list main page panel post posts primary reader right section site slot stories thread top user wrap "
    "wrapper".split()
)
# Modifiers that describe the surrounding page rather than the element, such as "has-sidebar" and "comments-open".
_PAGE_MODIFIER_PATTERN = re.compile(
    r"(^|[-_])(category|has|no|tag|with|without)[-_]|[-_](closed|enabled|free|open)$"
)
_HEADER_NAME_PATTERN = re.compile(
    r"(^|\s)((article|entry|main|page|post|section|site)[-_]*)?[hH]eader(\s|$)"
)
_BODY_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]*(body|content|text)", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Text patterns for end-of-article headings, comment bylines, usernames and legal notices.
_END_OF_ARTICLE_PATTERN = re.compile(
    r"(\d+ )?((reader|user)s?'? )?(comments?|replies)( \(\d+\))?:?|\d+ (comment|response|thought)s?( (on|to) .*)?"
    r"|leave a (comment|reply)|join the discussion|related (articles|posts|stories)|you (may|might) also like",
    re.IGNORECASE,
)
_COMMENT_BYLINE_PATTERN = re.compile(
    r".{1,60} (says|wrote|replied|commented):?|.{0,40}\b\d+ \w+ ago\b.{0,20}|reply"
    r"|\w.{0,40} (\d\d? \w+ \d{4}|\w+ \d\d?, \d{4}|\d{4}-\d\d-\d\d)\b[^.]{0,20}",
    re.IGNORECASE,
)
_USERNAME_PATTERN = re.compile(r"[\w.-]{1,20}( [\w.-]{1,20})?")
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|copyright (©|\(c\)|\d{4})|(we|this (web)?site) uses? cookies|.{0,120}\bour use of cookies",
    re.IGNORECASE,
)


def _words(text: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(text)}


def _name_weight(name: str) -> float:
    words = (
        set() if _PAGE_MODIFIER_PATTERN.search(name) else _words(name) - _LAYOUT_WORDS
    )
    if words & _BOILERPLATE_WORDS or (words and words <= _AMBIGUOUS_WORDS):
        return _UNLIKELY
    return DOUBTFUL if words & _AMBIGUOUS_WORDS else 1.0


def _is_topic_name(name: str, heading: str) -> bool:
    """Check whether a class or id contains a topic word, or an ambiguous word that also appears in the heading."""
    return bool(
        _words(name)
        - _LAYOUT_WORDS
        - _BOILERPLATE_WORDS
        - (_AMBIGUOUS_WORDS - _words(heading))
    )


def _combine_nested_weights(parent_weight: float, child_weight: float) -> float:
    """Combine parent and child weights. Nested boilerplate penalties multiply, but `DOUBTFUL` does not compound."""
    return (
        parent_weight * child_weight
        if child_weight < DOUBTFUL
        else min(parent_weight, child_weight)
    )


def _is_prose(line: Line) -> bool:
    return line.tag == "p" and line.own_chars >= LONG_LINE_CHARS


def _line_slice(element: Element) -> slice:
    return slice(element.first_line, element.end_line)


class ContentHints:
    """Per-line `weights` for a page, and an `in_article` mask of the lines inside its article or main elements.

    The story is the container of the first h1 in `titles`. `is_inset` flags story lines that are marked up as
    boilerplate, or are links in an element with a boilerplate class or id.
    """

    def __init__(self, page: Page):
        self._page, self._lines = page, page.lines
        self._chars = [0, *accumulate(line.own_chars for line in page.lines)]
        zones = self._zones()
        headings = [
            idx for idx, line in enumerate(page.lines) if line.tag in HEADING_TAGS
        ]
        headings = [idx for idx in headings if zones[idx] != "furniture"]
        self.titles = [idx for idx in headings if page.lines[idx].tag == "h1"]
        self._story = (
            page.lines[self.titles[0]].flow if self.titles else page.elements[0]
        )
        self._is_story_apart = self._story.tag == "article" or len(
            self._story.lines
        ) < len(page.lines)
        story_indices = (
            idx for idx in self._story.lines if page.lines[idx].flow is self._story
        )
        last_prose_idx = max(
            (idx for idx in story_indices if _is_prose(page.lines[idx])), default=0
        )
        self._midst = range(
            self._story.first_line, last_prose_idx if self._is_story_apart else 0
        )
        weight_of = {None: 1.0}
        for element in page.elements:
            is_main = "main" in (element.tag, element.role)
            weight_of[element] = (
                1.0
                if is_main
                else _combine_nested_weights(
                    weight_of[element.parent], self._own_weight(element)
                )
            )
        self.weights = np.array([weight_of[line.element] for line in page.lines])
        self.is_inset = self._insets()
        articles = self._articles(
            [element for element in page.elements if weight_of[element] >= DOUBTFUL]
        )
        self.in_article = np.zeros(len(page.lines), bool)
        for article in articles:
            self.in_article[_line_slice(article)] = True
        in_header = np.isin(zones, ("header", "furniture"))
        lead_paragraphs = [
            idx
            for idx, zone in enumerate(zones)
            if zone == "header" and _is_prose(page.lines[idx])
        ]
        in_header[headings + lead_paragraphs] = False
        for span in (
            in_header,
            *self._afterwords(),
            *self._threads(),
            *self._notices(),
            *self._appendage(),
        ):
            self.weights[span] = np.minimum(self.weights[span], _UNLIKELY)
        if articles:
            self.weights[~self.in_article] *= _OUTSIDE
        elif self.titles and 2 * self._chars[self.titles[0]] < self._chars[-1]:
            self.weights[: self.titles[0]] *= _OUTSIDE

    def _size(self, element: Element) -> int:
        return self._chars[element.end_line] - self._chars[element.first_line]

    def _insets(self) -> np.ndarray:
        is_links = np.array([line.is_links for line in self._lines])
        in_story = np.zeros(len(self._lines), bool)
        in_story[_line_slice(self._story)] = self._is_story_apart
        return in_story & ((self.weights == 0) | (is_links & (self.weights < DOUBTFUL)))

    def _zones(self) -> list[str]:
        """Label each line as `page`, `content`, `header` (content header) or `furniture` (site header, boilerplate)."""
        zone = {None: "page"}
        for element in self._page.elements:
            zone[element] = parent_zone = zone[element.parent]
            is_header = (
                element.tag == "header"
                or element.role == "banner"
                or _HEADER_NAME_PATTERN.search(element.names)
            )
            if element.tag in ("aside", "footer", "nav"):
                zone[element] = "furniture"
            elif (
                is_header
                and parent_zone != "furniture"
                and 2 * self._size(element) <= max(self._chars[-1], _MIN_STORY_CHARS)
            ):
                is_site_header = (
                    parent_zone == "page"
                    and self._chars[element.first_line] < _MIN_STORY_CHARS
                )
                zone[element] = "furniture" if is_site_header else "header"
            elif (
                element.tag in ("article", "main", "section") and parent_zone == "page"
            ):
                zone[element] = "content"
        return [zone[line.element] for line in self._lines]

    def _own_weight(self, element: Element) -> float:
        """Return the weight for an element's tag, role, classes and id, without inherited penalties."""
        if element.tag == "form" and 2 * self._size(element) > max(
            self._chars[-1], _MIN_STORY_CHARS
        ):
            return DOUBTFUL
        if element.tag in _BOILERPLATE_TAGS or element.role in _BOILERPLATE_ROLES:
            return 0.0
        weight = min(map(_name_weight, element.names.split()), default=1.0)
        return (
            DOUBTFUL if weight < DOUBTFUL and self._belies_its_name(element) else weight
        )

    def _belies_its_name(self, element: Element) -> bool:
        """Check whether a boilerplate class or id is likely a false positive.

        It is if the element is named after its topic, also has an article-body class or id, or wraps the title and a
        large share of the text.
        """
        if not element.lines:
            return False
        first = self._lines[element.first_line]
        names = element.names.split()
        if element.tag in HEADING_TAGS and _words(element.names) <= _words(first.text):
            return True
        if self._size(element) > _MIN_STORY_CHARS and any(
            map(_BODY_NAME_PATTERN.fullmatch, names)
        ):
            return True
        is_section = first.tag in HEADING_TAGS and (
            element.tag in ("section", first.tag) or self._is_chapter(element)
        )
        if is_section and all(
            _is_topic_name(name, first.text)
            for name in names
            if _name_weight(name) < DOUBTFUL
        ):
            return True
        contains_titles = (
            self.titles
            and self.titles[0] in element.lines
            and self.titles[-1] in element.lines
        )
        return bool(contains_titles) and 3 * self._size(element) > max(
            self._chars[-1], _MIN_STORY_CHARS
        )

    def _is_chapter(self, element: Element) -> bool:
        """Check whether the next sibling section has a same-level heading, prose and no penalised class or id."""
        if element.end_line + 1 not in element.parent.lines:
            return False
        heading, text = self._lines[element.end_line : element.end_line + 2]
        has_neutral_names = all(
            _name_weight(name) == 1 for name in heading.flow.names.split()
        )
        return (
            heading.tag == self._lines[element.first_line].tag
            and _is_prose(text)
            and has_neutral_names
        )

    def _is_sequel(self, article: Element, first_article: Element) -> bool:
        """Check whether `article` is a full-length sibling of `first_article` that starts with a non-link h2."""
        if (
            article.parent is not first_article.parent
            or self._size(article) <= _MIN_STORY_CHARS
        ):
            return False
        heading = self._lines[article.first_line]
        return heading.tag == "h2" and not heading.is_links

    def _articles(self, elements: list[Element]) -> list[Element]:
        """Select the article or main elements that hold the page's content.

        Prefer article elements that contain or directly follow a title, then main elements that do, then whichever
        type has an element with most of the text. If every title is a link (e.g. a logo), a page's only article
        element is accepted as long as it exceeds `_MIN_STORY_CHARS`.
        """
        groups = [
            [el for el in elements if kind in (el.tag, el.role)]
            for kind in ("article", "main")
        ]
        n_titles_before = partial(bisect_left, self.titles)
        for group in groups:
            if titled := [
                el
                for el in group
                if n_titles_before(el.end_line) > n_titles_before(el.first_line - 1)
            ]:
                return titled + [el for el in group if self._is_sequel(el, titled[0])]
        has_title = not all(self._lines[idx].is_links for idx in self.titles)
        if (
            not has_title
            and len(groups[0]) == 1
            and self._size(groups[0][0]) > _MIN_STORY_CHARS
        ):
            return groups[0]
        content_chars = sum(
            line.own_chars
            for line, weight in zip(self._lines, self.weights)
            if weight >= DOUBTFUL
        )
        return next(
            (
                group
                for group in groups
                if 2 * max(map(self._size, group), default=0) > content_chars
            ),
            [],
        )

    def _afterwords(self) -> list[slice]:
        """Find the sections under end-of-article headings such as "3 comments".

        Each extends to the end of its container or the next heading of the same or a higher level.
        """
        spans, end = [], 0
        for start, line in enumerate(self._lines):
            follows_text = start >= end and self._chars[start] >= LONG_LINE_CHARS
            if (
                follows_text
                and line.tag in HEADING_TAGS - {"h1"}
                and _END_OF_ARTICLE_PATTERN.fullmatch(line.text)
            ):
                end, limit = start + 1, line.flow.end_line
                while end < limit and not "h1" <= self._lines[end].tag <= line.tag:
                    end += 1
                spans.append(slice(start, end))
        return spans

    def _threads(self) -> list[slice]:
        """Find comment threads and teaser lists: two or more sibling elements that each have text and a marker line.

        Inside the story, the marker must be a byline, or the element must be a nested article. After the story's
        container, a username or linked heading is enough. Bylines are ignored if the story continues after them, as
        in a timeline or an interview.
        """
        threads, story = defaultdict(list), self._story
        story_end = (
            story.end_line if self._size(story) > _MIN_STORY_CHARS else len(self._lines)
        )
        for element in self._page.elements:
            if (
                element.tag in ("article", "div", "li")
                and element.end_line - 1 > element.first_line > story.first_line
            ):
                first = self._lines[element.first_line]
                last = self._lines[element.end_line - 1]
                edge_lines = () if element.first_line in self._midst else (first, last)
                has_byline = any(
                    _COMMENT_BYLINE_PATTERN.fullmatch(line.text)
                    for line in edge_lines
                    if line.tag not in HEADING_TAGS
                )
                is_nested = (
                    element.tag == story.tag == "article"
                    and first.tag not in HEADING_TAGS
                )
                is_teaser = first.tag in HEADING_TAGS and first.is_links
                has_weak_marker = is_teaser or (
                    first.tag == "div" and _USERNAME_PATTERN.fullmatch(first.text)
                )
                if (
                    has_byline
                    or is_nested
                    or (has_weak_marker and element.first_line >= story_end)
                ):
                    threads[element.parent].append(_line_slice(element))
        return [
            span for thread in threads.values() if len(thread) > 1 for span in thread
        ]

    def _notices(self) -> list[int]:
        def is_article_text(idx: int) -> bool:
            return self.in_article[idx] or (
                idx in self._midst and self._lines[idx].flow is self._story
            )

        return [
            idx
            for idx, line in enumerate(self._lines)
            if line.text in ("Advertisement", "ADVERTISEMENT")
            or (not is_article_text(idx) and _LEGAL_NOTICE_PATTERN.match(line.text))
        ]

    def _appendage(self) -> list[slice]:
        """Find a sibling without a heading directly after a complete article, where neither has a class or id.

        An article is complete if its title, a subheading and three long lines share one container.
        """
        if len(self.titles) != 1 or self.in_article.any():
            return []
        article = self._lines[self.titles[0]].flow
        article_lines = [
            line for line in self._lines[_line_slice(article)] if line.flow is article
        ]
        n_headings = sum(line.tag in HEADING_TAGS for line in article_lines)
        if (
            article.names
            or n_headings < 2
            or sum(line.own_chars >= LONG_LINE_CHARS for line in article_lines) < 3
        ):
            return []
        return [
            _line_slice(element)
            for element in self._page.elements
            if element.parent is article.parent
            and element.first_line == article.end_line
            and not element.names
            if not any(
                line.tag in HEADING_TAGS for line in self._lines[_line_slice(element)]
            )
        ]
