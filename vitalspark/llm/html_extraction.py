"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Each block's features come from its text and from the tags and roles of its ancestors. The CRF combines them with the
labels of neighbouring blocks, so a short line inside an article is kept and a long one among adverts is dropped.
Training pages are labelled either by hand or automatically from their own semantic markup.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.crf import LinearChainCRF, fit_crf
from vitalspark.llm.html_blocks import CONTENT_ROLES, Block, Element, Page, parse_page
from vitalspark.llm.words import sanitize_text_sql

BLOCK_SEPARATOR = "\n\n"

# Ancestor tags used as features. Section tags indicate a region's purpose; structure tags only describe its layout.
_SECTION_TAGS = frozenset("article main section nav header footer aside form".split())
_STRUCTURE_TAGS = frozenset("ul ol dl table blockquote figure pre".split())

# Bonus for an h1 when scoring candidate article containers, in characters of non-link text.
_TITLE_WEIGHT = 300


@dataclass(frozen=True)
class TrainingLimits:
    """Training sample limits: at most ``max_pages`` pages, sampled by hash, each at most ``max_page_bytes`` long."""

    max_pages: int = 400
    max_page_bytes: int = 300_000


class _Ancestry(NamedTuple):
    """A block's ancestor tags and roles, and the non-link text length of its innermost boilerplate ancestor, if any."""

    tags: frozenset[str]
    roles: frozenset[str]
    clutter: int | None


def _compute_ancestries(page: Page) -> dict[Element, _Ancestry]:
    root = page.elements[0]
    ancestries = {root: _Ancestry(frozenset(), frozenset(), None)}
    for element in page.elements[1:]:
        tags, roles, boilerplate_chars = ancestries[element] = ancestries[
            element.parent
        ]
        if element.tag in _SECTION_TAGS or element.tag in _STRUCTURE_TAGS:
            tags |= {element.tag}
        elif not element.roles:
            continue
        # The wrapper around most of a page often has a misleading class such as "has-sidebar" or "tags-travel".
        has_most_text = 2 * element.prose > root.prose
        is_secondary = "comments" in roles | element.roles or "aside" in tags
        if element.tag == "main" or (
            element.tag == "article"
            and (element.titled or (has_most_text and not is_secondary))
        ):
            ancestries[element] = _Ancestry(
                tags, (roles | element.roles) & CONTENT_ROLES, None
            )
        elif not (
            has_most_text
            and element.titled
            and element.roles - CONTENT_ROLES - {"header"}
        ):
            boilerplate_chars = (
                element.prose if element.roles - CONTENT_ROLES else boilerplate_chars
            )
            ancestries[element] = _Ancestry(
                tags, roles | element.roles, boilerplate_chars
            )
    return ancestries


def _find_article_elements(
    page: Page, ancestries: dict[Element, _Ancestry]
) -> set[Element]:
    """Return the subtree of the likeliest article container: the one with the most non-link text in its children."""
    scores = dict.fromkeys(page.elements, 0)
    for text, link_chars, element in page.blocks:
        weight = len(text) - link_chars + _TITLE_WEIGHT * (element.tag == "h1")
        scores[element.parent or element] += (
            weight if ancestries[element].clutter is None else weight / 100
        )
    subtree = {max(scores, key=scores.get)}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def extract_block_features(page: Page, use_markup: bool = True) -> list[list[str]]:
    """Return the feature names for each block. If ``use_markup`` is false, treat every section as a plain ``div``."""
    empty_ancestry = _Ancestry(frozenset(), frozenset(), None)
    ancestries = _compute_ancestries(page)
    if not use_markup:
        ancestries = {
            element: empty_ancestry._replace(tags=anc.tags & _STRUCTURE_TAGS)
            for element, anc in ancestries.items()
        }
    article_elements = _find_article_elements(page, ancestries)
    total_chars = page.elements[0].prose + 1
    has_article = any(_is_article(ancestries[block.element]) for block in page.blocks)
    has_content = any(anc.roles and anc.clutter is None for anc in ancestries.values())
    has_non_boilerplate = any(
        len(text) > link_chars
        for text, link_chars, elem in page.blocks
        if ancestries[elem].clutter is None
    )
    features = []
    previous = page.elements[0]
    after_title = False
    for block in page.blocks:
        element, ancestry = block.element, ancestries[block.element]
        if _is_content_header(ancestry):
            region = "lead"
        elif ancestry.clutter is not None:
            region = (
                "clutter"
                if has_non_boilerplate or 2 * ancestry.clutter < total_chars
                else "wrapper"
            )
        elif has_article:
            region = "article" if _is_article(ancestry) else "beside-article"
        else:
            region = "beside-content" if has_content and not ancestry.roles else "open"
        tag = element.tag if use_markup or element.tag not in _SECTION_TAGS else "div"
        after_title = after_title or tag == "h1"
        base_features = [
            f"tag:{tag}",
            f"story:{element in article_elements}",
            f"after-title:{after_title}",
            f"sibling:{element.parent is previous.parent}",
            f"parent-prose:{4 * (element.parent or element).prose // total_chars}",
            *_extract_text_features(block),
        ]
        # Cross base features with the region, since their meaning depends on it: a short line is normal in an article.
        ancestor_features = [f"in:{name}" for name in ancestry.tags] + [
            f"role:{role}" for role in ancestry.roles
        ]
        features.append(
            [
                region,
                *[f"{region}&{feature}" for feature in base_features],
                *ancestor_features,
            ]
        )
        previous = element
    return features


def _is_article(ancestry: _Ancestry) -> bool:
    return ancestry.clutter is None and "article" in ancestry.tags


def _is_content_header(ancestry: _Ancestry) -> bool:
    """Return whether a block is in the content header rather than the site header."""
    return ancestry.roles - CONTENT_ROLES == {"header"} and len(ancestry.roles) > 1


def _extract_text_features(block: Block) -> list[str]:
    """Return language-independent features of a block's text."""
    text = block.text
    return [
        f"length:{min(len(text).bit_length(), 10)}",
        f"links:{-(-3 * block.linked // len(text))}",
        f"sentence:{text[-1] in '.!?。'}",
        f"signs:{'©' in text or '·' in text or '»' in text}",
    ]


def main_text(html: str, model: LinearChainCRF) -> str:
    """Return the blocks that the model classifies as main text, in document order and separated by blank lines."""
    page = parse_page(html)
    labels = model.decode(extract_block_features(page))
    return BLOCK_SEPARATOR.join(
        block.text for block, label in zip(page.blocks, labels, strict=True) if label
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, decoding character references.

    Null, empty and boilerplate-only pages produce an empty string. Pages are parsed in full regardless of length or
    nesting depth, row by row and without a shuffle. An existing ``text`` column is overwritten; all other columns are
    preserved.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array((main_text(html.as_py(), model) for html in htmls), pa.string())

    return pages.withColumn("text", extract(F.expr(sanitize_text_sql("html")))).drop(
        "html"
    )


def label_by_markup(
    pages: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> DataFrame:
    """Sample pages that have an ``article`` element and label them from it, returning ``html`` and ``main_text``.

    ``main_text`` is null if the markup is ambiguous: a headline or most of the non-link text lies outside the article
    without being marked as boilerplate.
    """

    @F.arrow_udf("string")
    def extract_marked(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_marked_text(parse_page(html.as_py())) for html in htmls),
            pa.string(),
        )

    sample = _sample_pages(
        pages.select("html").filter("html RLIKE '(?i)<article[ >]'"), limits
    )
    return sample.withColumn("main_text", extract_marked("html"))


def _extract_marked_text(page: Page) -> str | None:
    ancestries = _compute_ancestries(page)
    marked_texts = []
    unmarked_chars = 0
    for text, link_chars, element in page.blocks:
        ancestry = ancestries[element]
        if _is_article(ancestry) or (
            element.tag == "h1" and _is_content_header(ancestry)
        ):
            marked_texts.append(text)
        elif (ancestry.clutter is None or _is_content_header(ancestry)) and len(
            text
        ) > link_chars:
            if element.tag in ("h1", "h2") and not marked_texts:
                return None
            unmarked_chars += (
                0 if _is_content_header(ancestry) else len(text) - link_chars
            )
    return (
        BLOCK_SEPARATOR.join(marked_texts)
        if sum(map(len, marked_texts)) > unmarked_chars
        else None
    )


def _sample_pages(pages: DataFrame, limits: TrainingLimits) -> DataFrame:
    """Sample distinct pages within the limits. Selection uses only hashes, to avoid shuffling unselected pages."""
    hashed_pages = pages.filter(
        f"octet_length(html) <= {limits.max_page_bytes}"
    ).withColumn("draw", F.xxhash64("html"))
    sampled_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(limits.max_pages)
    )
    sample = hashed_pages.join(
        F.broadcast(sampled_hashes), "draw", "semi"
    ).dropDuplicates(["draw"])
    return sample.drop("draw").withColumn("html", F.expr(sanitize_text_sql("html")))


def train_extractor(
    labelled_pages: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> LinearChainCRF:
    """Train a CRF on pages with ``html`` and ``main_text``, the target blocks separated by blank lines.

    Each page is also included without its semantic markup, so the model generalizes to pages that have none. Rows with
    a null in either column are ignored and duplicate pages count once. Raises an error if no training blocks remain.
    """
    valid_pages = labelled_pages.selectExpr(
        "html", "make_valid_utf8(main_text) AS main_text"
    ).dropna()
    schema = "page bigint, features array<array<string>>, labels array<bigint>"
    examples = (
        _sample_pages(valid_pages, limits)
        .withColumn("page", F.xxhash64("html"))
        .mapInArrow(_build_training_examples, schema)
    )
    examples = examples.toArrow().sort_by("page")
    return fit_crf(examples["features"].to_pylist(), examples["labels"].to_pylist())


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            page = parse_page(row["html"])
            target_texts = [
                " ".join(text.split())
                for text in row["main_text"].split(BLOCK_SEPARATOR)
            ]
            labels = [0] * len(page.blocks)
            matcher = SequenceMatcher(
                None,
                [block.text for block in page.blocks],
                target_texts,
                autojunk=False,
            )
            for start, _, size in matcher.get_matching_blocks():
                labels[start : start + size] = [1] * size
            if labels:
                feature_variants = [
                    extract_block_features(page, use_markup)
                    for use_markup in (True, False)
                ]
                yield pa.record_batch(
                    {
                        "page": [row["page"]] * 2,
                        "features": feature_variants,
                        "labels": [labels] * 2,
                    }
                )
