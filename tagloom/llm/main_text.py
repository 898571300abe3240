"""Main text of web pages as the best-scoring run of words and tags.

Every word of a page scores positive and every tag negative.  The main text is
the run of tokens with the largest sum, found in one pass from left to right.
How much a tag costs is learned from labelled pages: those whose main text is
marked by an <article> or <main> element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import map_texts
from tagloom.sources.tables import read_table

SAMPLE = 2000        # labelled pages that weights are learned from, about

# Elements whose content is no prose, wherever they stand.
SILENT = {"script", "style", "noscript", "template", "svg", "math", "head", "iframe", "object", "canvas",
          "select", "button", "textarea", "audio", "video"}
# Elements that are furniture of a page, also inside an article.
FURNITURE = {"nav", "aside", "footer", "form", "dialog", "menu"}
# Names in class, id or role that mark furniture on any element: such a word, or
# several with words of place or form.  "no-sidebar" or "content-sidebar-wrap"
# name what holds the page, so other compounds do not count.
_WORD = (r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav[a-z]*|menu[a-z]*|breadcrumbs?|sidebar|side-bar|widget|"
         r"foot(?:er)?|masthead|site-?header|page-?header|topbar|toolbar|comments?|replies|disqus|respond|cookies?|consent|"
         r"notices?|alert|popup|modal|overlay|newsletter|subscri[a-z]+|signup|login|search|share|sharing|social|related|"
         r"recommend[a-z]*|pagination|pager|complementary|contentinfo|gdpr)")
_BESIDE = r"(?:site|page|main|primary|secondary|top|bottom|area|list|links|items?|box|bar|block|section|form|buttons?|posts|articles|\d+)"
MARKED = re.compile(rf"(?<!\S)(?:{_BESIDE}[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|{_BESIDE}))*(?!\S)", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line: their tags do not end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
RAW = {"script", "style", "textarea"}             # what they hold has no tags
OPTIONAL_END = {"p", "li", "dd", "dt", "tr", "td", "th", "option"}
LABEL = {"article", "main"}
DEAREST, UNSEEN = 2.0, 0.2                        # words that a tag costs at most; a tag never seen

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_ARTICLE = re.compile(r"<article[\s>]", re.I)


def tokens(page: str, holders: frozenset[str] = frozenset({"main"})) -> Iterator[tuple[str, str]]:
    """(tag, "") for each tag, as ``p`` or ``/p``, and ("", text) for each
    stretch of text; without what is in silent elements and in furniture.

    Outside the main text, an element that is or holds one of ``holders`` is no
    furniture, whatever its name.
    """
    at, skip, depth, inside = 0, "", 0, 0
    opened, kept = None, -1          # the tag that began the furniture; a tag that begins none
    m = _TOKEN.search(page)
    while m:
        if not depth and m.start() > at:
            yield "", page[at:m.start()]
        at = m.end()
        tag, closing = (m[2] or "").lower(), bool(m[1])
        if depth and tag in holders and not closing and not inside and skip not in SILENT:
            m, kept, depth = opened, opened.start(), 0  # read it again, as no furniture
            at = m.start()
            continue
        if depth and tag == skip:
            if closing or tag not in OPTIONAL_END:
                depth += -1 if closing else 1
                tag = ""
            else:
                depth = 0  # the next paragraph or item ends the one before
        if tag and not depth:
            if not closing and tag not in VOID and (tag in SILENT or m.start() != kept and not (
                    tag in holders and not inside) and _is_furniture(tag, m[3], inside)):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                if tag in RAW:
                    at = end.end() if end else len(page)
                elif end or tag in OPTIONAL_END:
                    skip, depth, opened = tag, 1, m
            if tag not in RAW and not depth:
                if tag in LABEL:
                    inside = max(0, inside + (-1 if closing else 1))
                yield m[1] + tag, ""
        m = _TOKEN.search(page, at)
    if not depth and at < len(page):
        yield "", page[at:]


def page_tokens(page: str) -> tuple[list[tuple[str, str]], bool]:
    """The tokens that compete for the main text, and whether the page marks it.

    Articles inside furniture are comments or teasers.  Only where a page marks
    no other text, the longest is the main text if all else has fewer words.
    """

    def words(found: list[tuple[str, str]]) -> int:
        return sum(len(text.split()) for _, text in found)

    found = list(tokens(page))
    marked = _marked(found)
    if not marked and _ARTICLE.search(page):
        held = list(tokens(page, frozenset(LABEL)))
        marked = max((held[slice(*x)] for x in _articles(held)), key=words, default=[])
        if words(marked) <= words(found):
            marked = []
    return marked or found, bool(marked)


def _marked(found: list[tuple[str, str]]) -> list[tuple[str, str]]:
    inside, parts = 0, []
    for tag, text in found:
        if tag in LABEL:
            inside += 1
        if inside:
            parts.append((tag, text))
        if tag[1:] in LABEL and tag[0] == "/":
            inside = max(0, inside - 1)
    return parts


def _articles(found: list[tuple[str, str]]) -> list[tuple[int, int]]:
    """First token and end of each outermost article, or of each main if there is none."""
    for label in ("article", "main"):
        inside, start, places = 0, 0, []
        for i, (tag, _) in enumerate(found):
            if tag == label:
                start = start if inside else i
                inside += 1
            elif tag == "/" + label and inside:
                inside -= 1
                if not inside:
                    places.append((start, i + 1))
        if inside:
            places.append((start, len(found)))
        if places:
            return places
    return []


def _is_furniture(tag: str, attributes: str, inside: int) -> bool:
    if tag in FURNITURE or tag == "header" and not inside:
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    return any(MARKED.search("".join(x)) for x in _NAMED.findall(attributes))


def learn_weights(pages: DataFrame, page: str = "html", key: str = "page_id",
                  sample: int = SAMPLE) -> dict[str, float]:
    """The cost of each tag, from about ``sample`` pages with a marked main text.

    A tag costs its log odds of standing outside the main text, in words.
    Furniture is left out here as well, so its tags cost nothing elsewhere.
    """
    marked = pages.filter(F.col(page).rlike("(?i)<(article|main)[\\s>]"))
    n = marked.count()
    if not n:
        return {}
    some = marked.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < min(1.0, sample / n) * (1 << 20))

    def count(text: str) -> tuple[list[str], list[int], list[int]]:
        inside, outside, within = Counter(), Counter(), 0
        for tag, _ in tokens(text):
            if tag.lstrip("/") in LABEL:
                within += -1 if tag[0] == "/" else 1
            elif tag:
                (inside if within > 0 else outside)[tag] += 1
        names = list(inside | outside)
        return names, [inside[x] for x in names], [outside[x] for x in names]

    found = map_texts(some, page, lambda: count, "tag array<string>, inside array<bigint>, outside array<bigint>", [key])
    sums = (found.select(F.explode(F.arrays_zip("result.tag", "result.inside", "result.outside")).alias("t"))
            .groupBy("t.tag").agg(F.sum("t.inside").alias("inside"), F.sum("t.outside").alias("outside")))
    # Names of elements are few; names that a page invents are not worth a weight.
    known = sums.orderBy(F.desc(F.col("inside") + F.col("outside")), "tag").limit(500).collect()
    return {tag: min(DEAREST, max(0.1, 1 + math.log((outside + 1) / (inside + 1)))) for tag, inside, outside in known}


def extractor(weights: dict[str, float]) -> Callable[[str], str]:
    """A function of a page: its main text, one blank between words and blocks.

    Where a page marks its main text, only marked parts compete, and an article
    that the best run touches is kept from its first block to its last.
    """

    def extract(page: str) -> str:
        found, marked = page_tokens(page)
        best, run, start, region = 0.0, 0.0, 0, (0, 0)
        for i, (tag, text) in enumerate(found):
            run += -weights.get(tag, UNSEEN) if tag else len(text.split())
            if run > best:
                best, region = run, (start, i + 1)
            if run <= 0:
                run, start = 0.0, i + 1
        if marked and best:
            touched = [x for x in _articles(found) if x[0] < region[1] and x[1] > region[0]]
            region = min([region[0], *(x[0] for x in touched)]), max([region[1], *(x[1] for x in touched)])
        parts = (text or ("" if tag.lstrip("/") in INLINE else "\n") for tag, text in found[slice(*region)])
        return _SPACE.sub(" ", html.unescape("".join(parts))).strip()

    return extract


def extract_main_text(pages: DataFrame, weights: dict[str, float], page: str = "html",
                      keep: list[str] | None = None, result: str = "result") -> DataFrame:
    """``keep`` and a struct ``result`` with the main ``text`` of each page."""

    def make():
        extract = extractor(weights)
        return lambda text: (extract(text),)

    return map_texts(pages, page, make, "text string", keep, result)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, learn_weights(pages), keep=["page_id", "url"]).select(
        "page_id", "url", "result.text", F.length("result.text").cast("long").alias("n_chars"))
