"""Identify the main-content nodes of a page's tree using site-wide statistics.

Importance scoring follows Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data
Mining" (2003). Content importance is high when text blocks are unique to individual articles, and
presentation importance is high when a node's child sequence varies. Entropy cannot distinguish
reader comments from the article and gives no signal for single-page sites, so link text, comment
threads, and subtrees marked up as boilerplate (page furniture) get zero importance.
"""

import math
from dataclasses import dataclass, field

from spokehouse.llm.html_tree import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    HEADLINE,
    LISTING_TAGS,
    MAIN,
    PROSE,
    SUSPECT,
)

# Decay factor, per additional style, for the share of importance a node inherits from its children.
_ATTENUATION = 0.9
_MAX_COUNTED_STYLES = 4
# Lower bound that lets nodes be ranked by text length even when all pages of a site are identical.
_MIN_IMPORTANCE = 0.01
# Minimum ratio of weighted text, relative to another subtree, to count as substantial content.
_MIN_CONTENT_RATIO = 0.2
# Without a class or id, these tags are too generic to indicate that two siblings are related.
_LAYOUT_TAGS = {"div", "table", "tr", "td"}
_THREAD_TAGS = {"div", "section", "ol", "ul"}
# Text outside a paragraph with at most this many characters may be an author name or a date.
_MAX_BYLINE_LENGTH = 60


@dataclass(eq=False)
class StyleNode:
    """A node in a page's tree, with site-wide statistics for its path.

    Entropies are in nats, and character counts are averaged over the pages containing the node. On
    the root, ``articles`` is the site's article count after deduplication.
    """

    parent: int
    signature: str
    role: str
    articles: int
    styles: int
    style_entropy: float
    text_entropy: float
    characters: float
    link_characters: float
    children: list["StyleNode"] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The node's HTML tag name."""
        return self.signature.partition(" ")[0]

    def measure(self) -> None:
        """Aggregate character counts for the subtree. Children must be measured first.

        ``total`` counts all text, ``plain`` excludes link text, and ``unmarked`` also excludes
        containers known to be boilerplate.
        """
        self.own_plain = max(self.characters - self.link_characters, 0.0)
        self.total = self.characters + sum(child.total for child in self.children)
        self.plain = self.own_plain + sum(child.plain for child in self.children)
        self.is_headed = self.role in (HEADLINE, MAIN) or any(
            c.is_headed for c in self.children
        )
        may_be_article = self.role != FURNITURE and (
            self.role != SUSPECT or self.is_headed
        )
        self.unmarked = may_be_article * (
            self.own_plain + sum(c.unmarked for c in self.children)
        )

    def is_furniture(self, root: "StyleNode") -> bool:
        """Return whether the subtree is marked up as boilerplate and does not wrap the article."""
        if self.role not in (FURNITURE, SUSPECT):
            return False
        has_most_text = self.plain > root.plain / 2 or self.unmarked > root.unmarked / 2
        is_page_wrapper = (
            self.tag == "form" and self.total >= root.total and len(self.children) > 1
        )
        return not (self.is_headed and has_most_text or is_page_wrapper)

    def is_thread(self) -> bool:
        """Return whether the subtree has only headings and a variable number of bylined posts."""
        posts = [child for child in self.children if child.tag not in HEADING_TAGS]
        has_uniform_posts = len({post.signature for post in posts}) == 1 and all(
            map(_has_byline, posts)
        )
        is_container = (
            self.tag in _THREAD_TAGS and not self.is_headed and not self.own_plain
        )
        return is_container and has_uniform_posts and max(len(posts), self.styles) > 1

    def weigh(self, root: "StyleNode") -> None:
        """Compute ``importance`` and ``mass`` (weighted text length). Call on children first."""
        self.children = _drop_comment_threads(
            [c for c in self.children if not c.is_furniture(root)]
        )

        max_entropy = math.log(root.articles) or math.inf
        self.content = max(1 - self.text_entropy / max_entropy, _MIN_IMPORTANCE)
        self.own_mass = self.content * self.own_plain
        self.mass = self.own_mass + sum(child.mass for child in self.children)
        self.size = self.characters + sum(child.size for child in self.children)

        presentation_score = min(self.style_entropy / max_entropy, 1.0)
        weighted_sum = self.own_mass + sum(
            child.importance * child.size for child in self.children
        )
        text_weight = _ATTENUATION ** (min(self.styles, _MAX_COUNTED_STYLES) - 1)
        text_score = weighted_sum / (self.size or 1)
        # On a large site, a few styles give low normalized entropy, which must not penalize text.
        self.importance = max(
            (1 - text_weight) * presentation_score + text_weight * text_score,
            text_score,
        )
        own_headline = self.importance if self.role == HEADLINE else 0.0
        self.headline = max(
            [own_headline, *(child.headline for child in self.children)]
        )
        if self.children and self.plain < min(self.size / 2, _MAX_BYLINE_LENGTH):
            # Treat a short headline surrounded only by links as the site name.
            self.headline = 0.0


def flag_main_content_nodes(nodes: list[StyleNode], threshold: float) -> list[bool]:
    """Return whether to keep each node's text. Parents must precede their children.

    The content root is the highest-mass subtree marked up as an article, falling back to the
    smallest subtree containing most of the important text. Within it, subtrees are pruned if their
    importance is below ``threshold`` times that of the body text. An article's plain paragraphs,
    headings, lists and tables are always kept, so that duplicated pages do not lose their text.
    """
    _link_and_measure(nodes)
    for node in reversed(nodes):
        node.weigh(nodes[0])

    content_root = _find_article_node(nodes[0])
    cutoff = (
        threshold
        * max(_collect_subtree(content_root), key=lambda node: node.own_mass).content
    )
    while content_root.role != ARTICLE and (
        dominant_child := _find_dominant_child(content_root, cutoff)
    ):
        content_root = dominant_child

    def is_body_text(node: StyleNode) -> bool:
        is_listing = node.signature in LISTING_TAGS and node.plain > node.size / 2
        return content_root.role == ARTICLE and (
            node.role in (PROSE, HEADLINE) or is_listing
        )

    def should_keep(node: StyleNode) -> bool:
        return (
            is_body_text(node)
            or node.importance >= cutoff
            or node.mass > content_root.mass / 2
        )

    retained_nodes = [content_root]
    for node in retained_nodes:
        retained_nodes += filter(should_keep, node.children)
    content_nodes = {
        n for n in retained_nodes if n.role or is_body_text(n) or n.content >= cutoff
    }
    return [node in content_nodes for node in nodes]


def flag_distinctive_nodes(nodes: list[StyleNode]) -> list[bool]:
    """Flag the nodes of a single page whose text distinguishes its article from other articles.

    Boilerplate and links are excluded because they vary between duplicates. Text outside the
    article or main elements is also excluded, unless there is a headline outside them.
    """
    _link_and_measure(nodes)
    for node in nodes:
        node.children = [
            child for child in node.children if not child.is_furniture(nodes[0])
        ]
    subtree = _collect_subtree(nodes[0])
    distinctive_nodes = {
        node for node in subtree if node.own_plain > node.link_characters
    }
    headlines = {node for node in subtree if node.role == HEADLINE}
    for role in (ARTICLE, MAIN):
        enclosed_nodes = set()
        for node in subtree[1:]:
            if node.role == role or nodes[node.parent] in enclosed_nodes:
                enclosed_nodes.add(node)
        if distinctive_nodes & enclosed_nodes and headlines <= enclosed_nodes:
            distinctive_nodes &= enclosed_nodes
            break
    return [node in distinctive_nodes for node in nodes]


def _link_and_measure(nodes: list[StyleNode]) -> None:
    for node in nodes[1:]:
        nodes[node.parent].children.append(node)
    for node in reversed(nodes):
        node.measure()


def _drop_comment_threads(siblings: list[StyleNode]) -> list[StyleNode]:
    """Drop threads that follow a headline and body text, treating them as reader comments."""
    retained_nodes = []
    seen_headline = False
    preceding_mass = 0.0
    for node in siblings:
        if not (
            seen_headline and preceding_mass > _MAX_BYLINE_LENGTH and node.is_thread()
        ):
            retained_nodes.append(node)
            seen_headline |= node.is_headed
            preceding_mass += node.mass if node.role != HEADLINE else 0.0
    return retained_nodes


def _has_byline(post: StyleNode) -> bool:
    """Return whether a post has a byline, as its own text or first child, plus other content."""
    if not post.children or post.children[0].tag in HEADING_TAGS | LISTING_TAGS:
        return False
    first_child, *other_children = post.children
    byline_length = post.characters or (
        first_child.total if other_children and not first_child.role else 0.0
    )
    return 0 < byline_length <= _MAX_BYLINE_LENGTH


def _collect_subtree(root: StyleNode) -> list[StyleNode]:
    nodes = [root]
    for node in nodes:
        nodes += node.children
    return nodes


def _find_article_node(root: StyleNode) -> StyleNode:
    """Return the highest-mass article or main element that is not a teaser, or else the root."""
    for role in (ARTICLE, MAIN):
        candidates = [node for node in _collect_subtree(root) if node.role == role]
        with_headline = [node for node in candidates if node.headline >= root.headline]
        best = max(
            with_headline or candidates, key=lambda node: node.mass, default=None
        )
        if best and (with_headline or best.mass > root.mass / 2):
            return best
    return root


def _find_dominant_child(node: StyleNode, cutoff: float) -> StyleNode | None:
    """Return the child containing the main content, or None if no single child has all of it."""
    with_headline = [child for child in node.children if child.headline >= cutoff]
    best = max(
        with_headline or node.children, key=lambda child: child.mass, default=None
    )
    if not best or not (best.children or best.signature.startswith("td")):
        return None
    body_mass = best.mass - sum(
        child.mass for child in best.children if child.role == HEADLINE
    )
    if body_mass <= (_MIN_CONTENT_RATIO if with_headline else 0.5) * node.mass:
        return None

    # If the child has both a headline and a body, only substantial text counts as a continuation.
    substantial_mass = _MIN_CONTENT_RATIO * best.mass
    min_mass = substantial_mass if with_headline else 0.0

    def is_continuation(sibling: StyleNode) -> bool:
        if sibling.signature != best.signature:
            return bool(sibling.role) and sibling.mass > min_mass
        if sibling.signature not in _LAYOUT_TAGS:
            return True
        return (
            not with_headline
            and sibling.mass > substantial_mass
            and bool(_get_text_child_kinds(sibling) & _get_text_child_kinds(best))
        )

    siblings = (
        child
        for child in node.children
        if child is not best and child.importance >= cutoff
    )
    has_own_text = node.own_mass > min_mass and node.content >= cutoff
    return None if has_own_text or any(map(is_continuation, siblings)) else best


def _get_text_child_kinds(node: StyleNode) -> set[str]:
    """Return the child signatures, plus an empty string if the node has its own non-link text."""
    return {child.signature for child in node.children} | (
        {""} if node.own_mass else set()
    )
