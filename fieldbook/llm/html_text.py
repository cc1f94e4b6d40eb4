"""Main text of web pages from a style tree of each site.

The pages of a host are merged into one tree, which notes for every branch how its
content varies over the pages, and for every text inside an article how the articles
around it vary. A branch that has the same words again and again is template, and so
is a text that stands in ever different articles, such as an invitation to sign up.
Both are removed from each page, together with elements whose tag or name says that
they are navigation, notices, adverts, forms or comments. A copied article has its
texts always in the same surroundings and stays whole.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.session import fresh_folder

TOKEN = re.compile(
    # possessive, so that broken markup is given up at once instead of being tried in every way
    r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^\"'<>])*+)>|<[!?/][^<>]*+>|[^<]+|<", re.S
)
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SPACE = re.compile(r"\s+")

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text: everything up to the end tag is skipped.
RAW = set("script style noscript template textarea title svg iframe object select".split())
# Elements that never hold the main text.
APART = set("nav footer aside form button head dialog menu".split())
# Elements inside a line; any other element starts a new block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that end an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
    "section table ul".split()
)
# Elements that end an open element of the same kind.
ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
ENDS_SAME["th"] = ENDS_SAME["td"]
# Words in a class, id or role that name something beside the main text.
BESIDE = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login masthead menu nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = {"article", "main"}
# Of these, words that name something else as part of a longer name, such as share-price.
PARTLY = set("banner login menu notice related search share social".split())
HEADINGS_AND_PARAGRAPHS = set("h1 h2 h3 h4 h5 h6 p".split())
# Elements named by these words may hold articles of their own, which are not the main text.
OF_READERS = set("comment comments disqus related replies".split())


def _names(attributes: str) -> tuple[list[str], set[str]]:
    """The words of an element's class, id and role, and the whole names."""
    found = " ".join(unescape(m.strip("\"'")) for m in NAME.findall(attributes))
    words = re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", found).lower())
    return sorted(set(words) - {""}), set(found.lower().split())


def _beside(tag: str, names: list[str], whole: set[str], in_article: bool) -> int:
    """0 for an element that may hold main text, 2 for one that never does, 1 for one that may yet hold the article.

    A form or a wrapper around the whole page is of the last kind.
    """
    if tag in APART or (tag == "header" and not in_article):
        return 1 if tag == "form" else 2
    words = BESIDE.intersection(names)
    if in_article and tag in HEADINGS_AND_PARAGRAPHS:
        words -= PARTLY - whole
    if not words or tag in ("html", "body", *ARTICLE):
        return 0
    return 2 if words & (whole | OF_READERS) else 1


def page_blocks(html: str | None) -> list[tuple[str, bool, str]]:
    """The text blocks of a page in order: element path, whether it lies in the article, text.

    Elements that never hold main text are left out. White space inside a block
    becomes one space; a block without text is none.
    """
    blocks: list[tuple[str, bool, str]] = []
    open_elements: list[tuple[str, str, bool, int]] = []  # tag, path, in article, beside the main text
    open_tags: Counter[str] = Counter()  # saves searching deeply nested elements in vain
    pieces: list[str] = []

    def flush() -> None:
        if pieces:
            text = SPACE.sub(" ", unescape("".join(pieces))).strip()
            pieces.clear()
            if text:
                where = next((e for e in reversed(open_elements) if e[0] not in INLINE), ("", "", False, 0))
                blocks.append((where[1], where[2], text))

    def close(upto: int) -> None:
        if any(e[0] not in INLINE for e in open_elements[upto:]):
            flush()
        open_tags.subtract(e[0] for e in open_elements[upto:])
        del open_elements[upto:]

    html, skip_to = html or "", 0
    for token in TOKEN.finditer(html):
        if token.start() < skip_to:
            continue
        tag = token[2]
        if tag is None:
            text = token[0]
            if not text.startswith("<") or text == "<":
                if not (open_elements and open_elements[-1][3]):
                    pieces.append(text)
            continue
        tag = tag.lower()
        if token[1]:
            if not open_tags[tag]:
                continue
            at = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == tag), None)
            # an inline end tag does not close the block around it
            if at is not None and not (tag in INLINE and any(e[0] not in INLINE for e in open_elements[at + 1 :])):
                close(at)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, token.end())
            skip_to = end.end() if end else len(html)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag in VOID:
            if tag == "hr":
                flush()
            continue
        if tag in ENDS_PARAGRAPH and open_tags["p"]:
            at = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == "p"), None)
            if at is not None:
                close(at)
        if any(open_tags[t] for t in ENDS_SAME.get(tag, ())):
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] in ENDS_SAME[tag]:
                    close(i)
                elif open_elements[i][0] in ("ul", "ol", "dl", "table"):
                    break
        if tag not in INLINE:
            flush()
        names, whole = _names(token[3])
        _, path, in_article, apart = open_elements[-1] if open_elements else ("", "", False, 0)
        if tag in ARTICLE and apart == 1:
            apart = 0
        in_article = in_article or tag in ARTICLE
        apart = max(apart, _beside(tag, names, whole, in_article))
        path = path if tag in INLINE else f"{path}/{tag}" + "".join(f".{n}" for n in names if not n.isdigit())
        if not token[3].rstrip().endswith("/") or tag in ENDS_PARAGRAPH:
            open_elements.append((tag, path, in_article, apart))
            open_tags[tag] += 1
    flush()
    return blocks


def _branches(path: str) -> list[str]:
    steps = path.split("/")[1:]
    return ["/" + "/".join(steps[: i + 1]) for i in range(len(steps))]


def _text_node(path: str, text: str) -> str:
    return f"#{crc32(text.encode('utf-8', 'replace'))}{path}"


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))


def site_templates(pages: DataFrame, *, min_pages: int = 5, min_share: float = 0.3, keep_from: float = 0.5) -> DataFrame:
    """host and branches: the element paths of each site that hold template text.

    The importance of a branch is one minus the entropy of where its content occurs:
    1 if every page has content of its own, 0 if all pages have the same. The importance
    of a text in an article is 1 if it always comes with the same first text, the title,
    and 0 if every time with another. What is on ``min_pages`` pages and ``min_share`` of
    its host's, with an importance below ``keep_from``, is template. As each needs that
    share of the pages, a host has few.
    """

    @F.udf("array<struct<branch:string,content:long>>", useArrow=True)
    def contents(html):
        found: dict[str, int] = {}
        blocks = page_blocks(html)
        article = [(path, text) for path, in_article, text in blocks if in_article]
        for path, text in article[1:]:
            found[_text_node(path, text)] = crc32(article[0][1].encode("utf-8", "replace"))
        for path, in_article, text in blocks:
            for branch in () if in_article else _branches(path):
                found[branch] = crc32(text.encode("utf-8", "replace"), found.get(branch, 0))
        return list(found.items())

    site = pages.select(_host("url").alias("host"), F.explode(contents("html")).alias("b"))
    sizes = pages.groupBy(_host("url").alias("host")).agg(F.count("*").alias("host_pages"))
    copies = site.groupBy("host", "b.branch", "b.content").agg(F.count("*").alias("n"))
    # log2 of the copies of a page's content, averaged over pages, against that of all pages
    shared = F.sum(F.col("n") * F.log2("n")) / F.sum("n") / F.log2(F.greatest(F.sum("n"), F.lit(2)))
    nodes = copies.groupBy("host", "branch").agg(F.sum("n").alias("on_pages"), shared.alias("shared"))
    of_text = F.col("branch").startswith("#")
    branches = nodes.withColumn("importance", F.when(of_text, F.col("shared")).otherwise(1 - F.col("shared")))
    template = (F.col("on_pages") >= F.greatest(F.lit(min_pages), min_share * F.col("host_pages"))) & (
        F.col("importance") < keep_from
    )
    return branches.join(sizes, "host").where(template).groupBy("host").agg(F.collect_set("branch").alias("branches"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line. A null or empty page, and one that is all
    template, has the text "". Pages without a usable url form one site.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "site-templates")
    site_templates(pages).withColumnRenamed("host", "site").write.parquet(folder)
    templates = spark.read.schema("site string, branches array<string>").parquet(folder)

    @F.udf("string", useArrow=True)
    def main_text(html, branches):
        template = set(branches if branches is not None else ())
        return "\n\n".join(
            text
            for path, in_article, text in page_blocks(html)
            if not template or template.isdisjoint([_text_node(path, text)] if in_article else _branches(path))
        )

    known = pages.select("page_id", "url", "html").join(templates, _host("url") == F.col("site"), "left")
    return known.select("page_id", "url", main_text("html", "branches").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
