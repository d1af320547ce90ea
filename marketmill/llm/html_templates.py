"""Extract the main text of web pages by inferring each host's template from token equivalence classes.

See Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (SIGMOD 2003). A token is an element or text
node at a given path, and its occurrence vector holds its count on each page of its host. Tokens that a template emits
together have equal vectors, which rarely happens by chance. Spark groups them into equivalence classes across all
pages, the classes are nested to form the host's template, and a page's remaining content fills the template's slots.
The article is the slot that holds most of the host's prose.

Vectors are compared by an order-independent hash that is partially aggregated before the shuffle, so even a host with a
third of all pages causes no skew. Only its frequent tokens, at most `1 / min_share` pages' worth, go to a single task.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Node,
    Page,
)
from marketmill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_bytes,
    materialize,
    whole_text,
)
from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join

# Text counts as template text only if it appears on at least this many pages and on at least half of its host's pages.
MIN_FIXED_TEXT_PAGES = 6

_BATCH_BYTES = 2**20
_TOKEN_SCHEMA = "host long, page long, token long, parent long, is_text boolean, position long, uses long, prose long"


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` of each full `html` page, with blocks joined by blank lines.

    A token belongs to a template if it appears on at least `min_pages` pages and `min_share` of its host's pages. A
    page without a template, such as one with a null `url`, is scored on its own prose. Elements marked as menus, ads,
    comments and the like are always excluded, as are blocks that contain only template text. Blocks keep their
    document order, and malformed markup is parsed much as a browser would parse it.

    Null or empty HTML yields empty text. Every row is returned, including duplicates and rows with a null `page_id`,
    and an article is kept however many of its host's pages repeat it. Other columns are ignored, and empty input
    yields no rows.
    """
    hostname = F.lower(
        F.regexp_extract(
            F.col("url").cast("string"),
            r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )
    keyed_pages = pages.select(
        "page_id",
        "url",
        *alias_columns(
            host=F.when(hostname != "", F.xxhash64(hostname)), html=whole_text("html")
        ),
    )
    templates = materialize(
        infer_templates(keyed_pages, min_pages, min_share), "templates"
    )

    def extract_texts(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "html", _BATCH_BYTES):
            sources = zip(batch["html"].to_pylist(), batch["template"].to_pylist())
            texts = [
                _extract_page_text(Page(source), _load_template(template_json or "[]"))
                for source, template_json in sources
            ]
            yield [batch["page_id"], batch["url"], texts]

    return map_batches(
        splittable_join(keyed_pages, templates, "host"),
        extract_texts,
        "page_id long, url string, text string",
    )


def infer_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return each `host` and its `template`: JSON of the nested classes with their ordered tokens and slot sizes."""
    keyed_pages = pages.where(F.col("host").isNotNull()).select(
        "host", F.xxhash64("page_id", "html").alias("page"), "html"
    )
    token_stats = summarize(
        map_batches(keyed_pages, _count_tokens, _TOKEN_SCHEMA),
        *["host", "token", "parent", "is_text"],
        vector=F.bit_xor(F.xxhash64("page", "uses")),
        pages=F.count("*"),
        uses=F.sum("uses"),
        position=F.sum("position"),
        prose=F.sum("prose"),
    )
    repeated_tokens = materialize(
        token_stats.where(F.col("pages") >= min_pages), "tokens"
    )
    host_page_counts = repeated_tokens.where(F.col("parent").isNull()).select(
        "host", F.col("pages").alias("host_pages")
    )
    page_share = F.col("pages") / F.col("host_pages")
    is_fixed_text = (page_share >= 0.5) & (F.col("pages") >= MIN_FIXED_TEXT_PAGES)
    is_frequent = F.when(F.col("is_text"), is_fixed_text).otherwise(
        page_share >= min_share
    )
    frequent_tokens = splittable_join(
        repeated_tokens, host_page_counts, "host", "inner"
    ).where(is_frequent)

    token_struct = F.struct(
        "position", "token", "parent", "is_text", "pages", "uses", "prose"
    )
    sorted_tokens = F.sort_array(F.collect_list(token_struct))
    classes = summarize(
        frequent_tokens,
        "host",
        "vector",
        "pages",
        "uses",
        tokens=sorted_tokens,
        only_text=F.every("is_text"),
    )
    # A class with text but no markup is prose shared by several articles, not part of the template.
    classes_by_host = summarize(
        classes.where(~F.col("only_text")),
        "host",
        classes=F.sort_array(F.collect_list("tokens")),
    )

    def build_templates(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield [
                batch["host"],
                [
                    json.dumps(_nest_equivalence_classes(classes.as_py()))
                    for classes in batch["classes"]
                ],
            ]

    return map_batches(classes_by_host, build_templates, "host long, template string")


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, "html", _BATCH_BYTES):
        rows = []
        for host, page, source in zip(*batch.to_pydict().values()):
            rows_by_token: dict[int, list] = {}
            for node in Page(source).nodes:
                if row := rows_by_token.get(node.token):
                    row[-2] += 1
                    row[-1] += node.prose
                elif node.tag or node.prose:
                    parent_token = node.parent and node.parent.token
                    rows_by_token[node.token] = [
                        host,
                        page,
                        node.token,
                        parent_token,
                        not node.tag,
                        node.index,
                        1,
                        node.prose,
                    ]
            rows += rows_by_token.values()
        yield list(zip(*rows))


def _nest_equivalence_classes(classes: list[list[dict]]) -> list[dict]:
    """Nest each equivalence class under one element of another class, returning outer classes first.

    A class whose tokens fall under several enclosing elements is invalid and is split by enclosing element. Each part
    records its `origin`: the page count and index of the original class. A token's slot size is the mean length of the
    non-template prose inside it.
    """
    child_classes: dict[int | None, list[list[dict]]] = {}
    origins = {}
    for class_index, tokens in enumerate(classes):
        container_by_token, tokens_by_container = {}, {}
        for token in tokens:
            origins[token["token"]] = (token["pages"], class_index)
            container_by_token[token["token"]] = container = container_by_token.get(
                token["parent"], token["parent"]
            )
            tokens_by_container.setdefault(container, []).append(token)
        for container, part in tokens_by_container.items():
            child_classes.setdefault(container, []).append(part)

    nested = [(None, part) for part in child_classes.get(None, [])]
    for class_index, (_, tokens) in enumerate(nested):
        nested.extend(
            (class_index, part)
            for token in tokens
            for part in child_classes.get(token["token"], [])
        )

    fixed_lengths = Counter()
    for token in reversed([token for _, tokens in nested for token in tokens]):
        if token["is_text"]:
            fixed_lengths[token["token"]] = token["prose"]
        fixed_lengths[token["parent"]] += min(
            fixed_lengths[token["token"]], token["prose"]
        )

    def compute_slot_size(token: dict) -> float:
        return max(token["prose"] - fixed_lengths[token["token"]], 0) / token["uses"]

    return [
        {
            "outer": outer_index,
            "origin": origins[tokens[0]["token"]],
            "slots": [(token["token"], compute_slot_size(token)) for token in tokens],
        }
        for outer_index, tokens in nested
    ]


class Template:
    """A host's page template, represented as nested equivalence classes."""

    def __init__(self, classes: list[dict]):
        self._classes = classes
        self._tokens = {
            token: (class_index, rank, (rank + 1) % len(token_class["slots"]))
            for class_index, token_class in enumerate(classes)
            for rank, (token, _) in enumerate(token_class["slots"])
        }

    def origin(self, token: int) -> tuple[int, int]:
        """Return the token's page count and the index of its original equivalence class."""
        return tuple(self._classes[self._tokens[token][0]]["origin"])

    def slots_on(self, page: Page) -> dict[int, float]:
        """Return slot sizes for tokens whose class is valid on the page: complete, ordered and inside a valid class."""
        expected_ranks, out_of_order = {}, set()
        for node in page.nodes:
            if entry := self._tokens.get(node.token):
                class_index, rank, next_rank = entry
                if expected_ranks.get(class_index, 0) != rank:
                    out_of_order.add(class_index)
                expected_ranks[class_index] = next_rank
        valid_classes, slots = {None}, {}
        for class_index in sorted(expected_ranks):
            if (
                not expected_ranks[class_index]
                and class_index not in out_of_order
                and self._classes[class_index]["outer"] in valid_classes
            ):
                valid_classes.add(class_index)
                slots.update(self._classes[class_index]["slots"])
        return slots


@lru_cache(maxsize=256)
def _load_template(template_json: str) -> Template:
    return Template(json.loads(template_json))


def _extract_page_text(page: Page, template: Template) -> str:
    slots = template.slots_on(page)
    if _is_duplicate_article(page, slots):
        slots = {}
    elif duplicated_tokens := _find_duplicated_article_tokens(page, template, slots):
        slots = _reclassify_as_content(page, slots, duplicated_tokens)
    regions = _find_article_nodes(page, slots)
    has_article_tag = any(region.tag == "article" for region in regions)
    # Keep template text that shares a block with page-specific prose, since it is part of a sentence.
    content_blocks = _find_content_blocks(page, slots)

    def is_excluded(node: Node) -> bool:
        if not node.tag:
            return node.token in slots and node.block not in content_blocks
        is_menu = (
            not has_article_tag
            and not node.prose
            and node.tag in BLOCK_TAGS
            and not node.has_headline
        )
        return node.is_furniture or (
            is_menu and node.tag != "p" and node.tag not in HEADING_TAGS
        )

    return "\n\n".join(
        block for region in regions for block in page.blocks(region, is_excluded)
    )


def _find_content_blocks(page: Page, slots: dict[int, float]) -> set[int]:
    return {
        node.block
        for node in page.nodes
        if not node.tag and node.prose and node.token not in slots
    }


def _is_duplicate_article(page: Page, slots: dict[int, float]) -> bool:
    """Return whether the host's pages are mostly duplicates of one article rather than distinct templated articles.

    If the page has its own headline, only the article is measured, since the surrounding boilerplate may be longer.
    """
    has_own_headline = any(
        page.nodes[block].tag == "h1" for block in _find_content_blocks(page, slots)
    )
    regions = _find_article_nodes(page, slots) if has_own_headline else [page.root]
    text_nodes = (
        node
        for region in regions
        for node in page.nodes[region.index : region.end]
        if not node.tag
    )
    return sum(node.prose for node in text_nodes if node.token in slots) > sum(
        slots.get(region.token, 0) for region in regions
    )


def _find_duplicated_article_tokens(
    page: Page, template: Template, slots: dict[int, float]
) -> set[int]:
    """Return template text tokens that belong to this page's article and are frequent only because it is duplicated.

    A class missing from other articles in the same slot is compared with this page alone, regardless of their length:
    it is a duplicate if it contains the headline or is longer than the page-specific prose. A class present in all of
    them is a duplicate only if the page has no other prose and the class exceeds the slot size. Rarer classes are
    checked first, so boilerplate inside a duplicated article is still excluded.
    """

    def has_article_markup(regions: list[Node]) -> bool:
        return any(region.has_headline or region.has_article for region in regions)

    # Duplicates in a dedicated container leave its slot empty, so the template-guided search would skip it.
    regions = max(
        _find_article_nodes(page, slots),
        _find_article_nodes(page, {}),
        key=has_article_markup,
    )
    content_length, nodes_by_class = 0, {}
    for text_node in (
        node
        for region in regions
        for node in page.nodes[region.index : region.end]
        if not node.tag and node.prose
    ):
        if text_node.token in slots:
            nodes_by_class.setdefault(template.origin(text_node.token), []).append(
                text_node
            )
        elif page.nodes[text_node.block].tag not in HEADING_TAGS:
            content_length += text_node.prose

    article_count = max(
        (
            template.origin(region.token)[0]
            for region in regions
            if region.token in slots
        ),
        default=0,
    )
    duplicated_tokens = set()
    for (page_count, _), text_nodes in sorted(nodes_by_class.items()):
        class_length = sum(text_node.prose for text_node in text_nodes)
        if page_count < article_count:
            is_duplicate = class_length > content_length or any(
                page.nodes[text_node.block].tag == "h1" for text_node in text_nodes
            )
        else:
            is_duplicate = not content_length and class_length > sum(
                slots.get(region.token, 0) for region in regions
            )
        if is_duplicate:
            duplicated_tokens.update(text_node.token for text_node in text_nodes)
            content_length += class_length
    return duplicated_tokens


def _reclassify_as_content(
    page: Page, slots: dict[int, float], text_tokens: set[int]
) -> dict[int, float]:
    """Return the slots without `text_tokens`, enlarging their ancestors' slots to fit that text."""
    slots, content_lengths = {
        token: size for token, size in slots.items() if token not in text_tokens
    }, Counter()
    for node in page.nodes[:0:-1]:
        if prose_length := (
            node.prose if node.token in text_tokens else content_lengths[node.index]
        ):
            content_lengths[node.parent.index] += prose_length
            if node.token in slots:
                slots[node.token] = max(slots[node.token], prose_length)
    return slots


def _find_article_nodes(page: Page, slots: dict[int, float]) -> list[Node]:
    """Descend to the node where the prose splits across blocks, and return it with any headlines passed on the way."""

    def get_size(node: Node) -> float:
        return slots.get(node.token, node.prose)

    region, headlines = page.root, []
    while region.tag != "article" and (
        candidates := [child for child in page.children(region) if get_size(child)]
    ):
        best = max(
            candidates,
            key=lambda child: (
                child.has_article and child.has_headline,
                get_size(child),
            ),
        )
        siblings = [child for child in candidates if child is not best]
        has_sibling_prose = any(
            sibling.tag not in CONTAINER_TAGS and not sibling.has_headline
            for sibling in siblings
        )
        is_dominant = (
            get_size(best) > 2 * sum(map(get_size, siblings)) and not has_sibling_prose
        )
        is_repeated = any(sibling.token == best.token for sibling in siblings)
        if is_repeated or not (
            best.has_article or (best.tag in CONTAINER_TAGS and is_dominant)
        ):
            break
        headlines += [
            sibling
            for sibling in siblings
            if sibling.has_headline and not best.has_headline
        ]
        region = best
    return sorted([*headlines, region], key=lambda node: node.index)
