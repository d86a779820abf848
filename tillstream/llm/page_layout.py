"""Extract per-block classifier features from a page's DOM structure, tags and class/id/role names."""

import math
import re
from collections import Counter
from itertools import takewhile

import numpy as np

from tillstream.llm.html_blocks import HEADINGS, TEXT_TAGS, Block, Element, Page
from tillstream.tasks import register_pickle_by_value

FURNITURE, PLAIN, CONTENT, MAIN, ARTICLE = range(5)

# Tags and class/id/role keywords that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert announcement aside banner breadcrumb breadcrumbs "
    "colophon comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs dialog "
    "disclaimer discussion disqus feedback foot footer gdpr header legal login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notification overlay pager pagination paywall popular popup promo promoted promotion "
    "rail recommended related replies reply respond responses search share sharing side sidebar signup skip social "
    "sponsor sponsored subscribe subscription tags teaser toolbar topbar trending widget".split()
)
CONTENT_KEYWORDS = frozenset("article content entry main post prose story".split())
WRAPPER_TAGS = frozenset("article div form section".split())
# Class names with these prefixes describe a state or a topic, e.g. `has-sidebar`.
MODIFIER_PREFIXES = frozenset("category has is no tag with without".split())

# Odds multipliers for a container holding the main text: by role, when adjacent to the headline,
# and when it is an insert (a user comment or link list).
ROLE_ODDS = {PLAIN: 1, CONTENT: 2, MAIN: 3, ARTICLE: 5}
HEADLINE_ODDS = 4
INSERT_ODDS = 0.25
# Added to each container's text length so that a very short article can still be selected by position.
HEAD_START_CHARS = 200

# Maximum number of blocks in a user comment, and the exclusive length limit for its author line.
COMMENT_BLOCKS = 4
SIGNATURE_CHARS = 60

FEATURES = (
    "bias",
    "length",
    "link_share",
    "ends_sentence",
    "notice",
    "headline",
    "in_body",
    "like_body",
    "in_landmark",
    "furniture",
)

_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NOTICE_RE = re.compile(
    "©|all rights reserved|advertisement|cookies|privacy policy|sponsored|subscribe|sign up|log in"
)
_NOTICE_CHARS = 250


def _extract_name_tokens(element: Element) -> set[str]:
    tokenized_names = (
        [token.lower() for token in _NAME_TOKEN_RE.findall(name)]
        for name in element.names.split()
    )
    return {
        token
        for tokens in tokenized_names
        if tokens and tokens[0] not in MODIFIER_PREFIXES
        for token in tokens
    }


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


class PageLayout:
    """Locates the page body: the container that holds most of the running text.

    A block's container is its nearest enclosing layout element that also holds other blocks. When `use_names`
    is false, tags and names are not used to assign roles, so every element is `PLAIN`.
    """

    def __init__(self, page: Page, use_names: bool = True):
        self.page, root = page, page.elements[0]
        self._add_up()
        self._own_roles = {root: PLAIN}
        self.roles = {root: PLAIN}
        self._containers = {root: root}
        for element in page.elements[1:]:
            parent_role = self.roles[element.parent]
            own_role = (
                self._role(element, parent_role)
                if use_names and parent_role != FURNITURE
                else PLAIN
            )
            self._own_roles[element] = own_role
            self.roles[element] = (
                FURNITURE
                if FURNITURE in (own_role, parent_role)
                else max(own_role, parent_role)
            )
            groups_blocks = (
                element.box is element
                and element.tag not in TEXT_TAGS
                and self._blocks_in[element] > 1
            )
            self._containers[element] = (
                element
                if groups_blocks or own_role >= MAIN
                else self._containers[element.parent]
            )
        self._open_blocks = [
            block for block in page.blocks if self.roles[block.element] != FURNITURE
        ]
        self._members: dict[Element, list[Block]] = {
            node: [] for node, role in self._own_roles.items() if role >= MAIN
        }
        for block in self._open_blocks:
            self._members.setdefault(self._containers[block.element], []).append(block)
        self.headline = self._find_headline()
        self._inserts = self._find_inserts()
        self.body = self._find_body()

    def _add_up(self) -> None:
        """Aggregate block and character counts per subtree, and record the ancestors of h1 and main elements."""
        self._blocks_in, self._chars_in, self._unlinked_in = (
            dict.fromkeys(self.page.elements, 0) for _ in range(3)
        )
        self._leading = set()
        for block in self.page.blocks:
            self._blocks_in[block.element] += 1
            self._chars_in[block.element] += len(block.text)
            self._unlinked_in[block.element] += _count_non_link_chars(block)
        for element in self.page.elements[:0:-1]:
            for totals in (self._blocks_in, self._chars_in, self._unlinked_in):
                totals[element.parent] += totals[element]
            if element in self._leading or element.tag in ("h1", "main"):
                self._leading.add(element.parent)

    def _role(self, element: Element, parent_role: int) -> int:
        if (
            element.tag in ("html", "body")
            or not element.names
            and element.tag in TEXT_TAGS
        ):
            return PLAIN
        tokens = _extract_name_tokens(element)
        markers = tokens & BOILERPLATE_KEYWORDS | {element.tag} & BOILERPLATE_TAGS
        is_article_header = markers == {"header"} and (
            parent_role == ARTICLE or tokens & CONTENT_KEYWORDS - {"main"}
        )
        # A page-level wrapper is often named after one of its parts, e.g. `content-sidebar-wrap`.
        has_most_text = (
            2 * self._unlinked_in[element] > self._unlinked_in[self.page.elements[0]]
        )
        has_all_blocks = (
            self._blocks_in[element] == len(self.page.blocks) > COMMENT_BLOCKS
        )
        wraps_page = (
            has_all_blocks
            or element in self._leading
            and (has_most_text or "content" in tokens)
        )
        if element.tag == "main":
            return MAIN
        if (
            markers
            and not is_article_header
            and not (wraps_page and element.tag in WRAPPER_TAGS)
        ):
            return FURNITURE
        if element.tag == "article":
            # Per the HTML standard, a nested article is a comment on the outer one.
            return (
                FURNITURE
                if parent_role == ARTICLE and element not in self._leading
                else ARTICLE
            )
        return CONTENT if tokens & CONTENT_KEYWORDS else PLAIN

    def _find_headline(self) -> Block | None:
        def score(block: Block) -> tuple:
            in_title = block.text in self.page.title and 3 * len(block.text) > len(
                self.page.title
            )
            return (
                in_title + (block.element.box.tag == "h1") - (block.link_share > 0.5),
                self.roles[block.element],
            )

        best = max(
            (block for block in self._open_blocks if block.element.box.tag in HEADINGS),
            key=score,
            default=None,
        )
        return best if best and score(best)[0] > 0 else None

    def _is_signed_remark(self, container: Element, blocks: list[Block]) -> bool:
        """Check for a user comment: a few blocks starting with a short, distinctly styled, non-heading author line."""
        if len({block.element for block in blocks}) < 2 or len(blocks) > COMMENT_BLOCKS:
            return False
        if container in self._leading or self.roles[container] == ARTICLE:
            return False
        first = blocks[0].element
        longest = max(blocks, key=_count_non_link_chars).element.box
        has_distinct_style = (
            first.tag not in TEXT_TAGS
            or first.tag == longest.tag
            and first.names != longest.names
        )
        return (
            len(blocks[0].text) < SIGNATURE_CHARS
            and first.box.tag not in HEADINGS
            and has_distinct_style
        )

    def _find_inserts(self) -> set[Element]:
        """Return containers that look like user comments or link lists, or that hold only those and a caption."""
        inserts, insert_block_counts = set(), Counter()
        for element in self.page.elements[:0:-1]:
            if self._containers[element] is element and self._own_roles[element] < MAIN:
                blocks = self._members.get(element, [])
                wraps_inserts = (
                    insert_block_counts[element]
                    and self._blocks_in[element] - insert_block_counts[element] <= 1
                )
                is_link_list = 3 * self._unlinked_in[element] < self._chars_in[element]
                has_text = element in self._leading or any(
                    _count_non_link_chars(block) > SIGNATURE_CHARS for block in blocks
                )
                if (
                    (wraps_inserts or is_link_list)
                    and not has_text
                    or self._is_signed_remark(element, blocks)
                ):
                    inserts.add(element)
                    insert_block_counts[element] = self._blocks_in[element]
            insert_block_counts[element.parent] += insert_block_counts[element]
        return inserts

    def _beside_headline(self) -> set[Element]:
        """Return the headline's container, plus the next container if the first has little text after the headline."""
        if not self.headline:
            return set()
        container = self._containers[self.headline.element]
        following = self._open_blocks[self._open_blocks.index(self.headline) + 1 :]
        container_blocks = list(
            takewhile(
                lambda block: self._containers[block.element] is container, following
            )
        )
        if sum(map(_count_non_link_chars, container_blocks)) > HEAD_START_CHARS or len(
            container_blocks
        ) == len(following):
            return {container}
        return {container, self._containers[following[len(container_blocks)].element]}

    def _find_body(self) -> list[Element]:
        headline_containers = self._beside_headline()

        def score_container(container: Element) -> float:
            prior_odds = ROLE_ODDS[self.roles[container]] * (
                HEADLINE_ODDS if container in headline_containers else 1
            )
            smoothed_length = (
                sum(map(_count_non_link_chars, self._members[container]))
                + HEAD_START_CHARS
            )
            return (
                smoothed_length
                * prior_odds
                * (INSERT_ODDS if container in self._inserts else 1)
            )

        if not (body := max(self._members, key=score_container, default=None)):
            return []
        self._inserts.discard(body)
        while self.roles[body] == ARTICLE != self._own_roles[body]:
            body = body.parent
        # An article may be split across siblings with the same tag and names.
        is_section = body.tag == "section" or self.roles[body] == MAIN
        min_chars = (
            0 if is_section else max(self._unlinked_in[body] / 5, HEAD_START_CHARS)
        )
        siblings = [
            node
            for node in self.page.elements
            if node.parent is body.parent and (body.names or is_section)
        ]
        matching_siblings = (
            node
            for node in siblings
            if (node.tag, node.names) == (body.tag, body.names)
        )
        return [
            body,
            *(
                node
                for node in matching_siblings
                if self._unlinked_in[node] >= min_chars
            ),
        ]

    def _body_blocks(self) -> list[Block]:
        """Return the body's blocks, excluding inserts, preceded by any short lead-in starting at the headline."""
        body_elements = set(self.body) - self._inserts
        for element in self.page.elements:
            if element.parent in body_elements and element not in self._inserts:
                body_elements.add(element)
        blocks = [
            block for block in self._open_blocks if block.element in body_elements
        ]
        # A trailing heading belongs to the content after the body.
        while (
            blocks
            and blocks[-1].element.box.tag in HEADINGS
            and self.roles[blocks[-1].element] < ARTICLE
        ):
            if blocks[-1] is self.headline:
                break
            blocks.pop()
        if not blocks or not self.headline:
            return blocks
        lead_blocks = self._open_blocks[
            self._open_blocks.index(self.headline) : self._open_blocks.index(blocks[0])
        ]
        return lead_blocks + blocks if len(lead_blocks) <= COMMENT_BLOCKS else blocks

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per block and columns in `FEATURES` order."""
        body_blocks = dict.fromkeys(self._body_blocks())
        chars_by_style = Counter()
        for block in body_blocks:
            chars_by_style[
                block.element.box.tag, block.element.box.names
            ] += _count_non_link_chars(block)
        dominant_tag, _ = dominant_style = max(
            chars_by_style, key=chars_by_style.get, default=("", "")
        )
        is_landmark = bool(self.body) and self.roles[self.body[0]] >= MAIN
        # If the body spans the whole page, a matching tag is not enough: the names must match too.
        is_enclosed = bool(self.body) and self._blocks_in[self.body[0]] < len(
            self.page.blocks
        )

        def build_feature_row(block: Block) -> tuple:
            text = block.text
            box = block.element.box
            in_body = block in body_blocks
            matches_body_style = (
                box.tag == dominant_tag
                if is_enclosed
                else (box.tag, box.names) == dominant_style
            )
            return (
                1.0,
                math.log1p(min(len(text), 400) / 40),
                block.link_share,
                text[-1] in ".!?…。",
                len(text) < _NOTICE_CHARS and bool(_NOTICE_RE.search(text.lower())),
                in_body and block is self.headline,
                in_body,
                in_body
                and (
                    matches_body_style
                    or box.tag in TEXT_TAGS
                    or box.tag in ("td", "th")
                ),
                in_body and is_landmark,
                self.roles[block.element] == FURNITURE,
            )

        return np.array(
            [build_feature_row(block) for block in self.page.blocks], float
        ).reshape(-1, len(FEATURES))


register_pickle_by_value(__name__)
