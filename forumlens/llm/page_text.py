"""Main text of web pages, with each site's template taken out.

Pages of one site repeat their menus, notices and other furniture.  Every
element of a page is hashed with all it holds, the hashes are counted per host,
and elements that recur on several pages of a host are deleted with their content.
Pages are dealt into blocks, and a block learns only about elements it holds.
What HTML itself names as furniture (navigation, footers, forms and so on) goes
as well, so small sites are cleaned too; a form around most of the page stays.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forumlens.llm.blocks import BLOCK_BYTES
from forumlens.llm.url_filter import url_parts

#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that are never part of the main text.
FURNITURE = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "title",
             "button", "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
#: Elements that flow within a line; all others begin and end a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form",
                  "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre",
                  "section", "table", "ul"}
#: Elements that end an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold an article's own prose, which two articles may share; template counts don't delete them.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li", "td", "th", "dt", "dd", "figcaption"}
#: Prose and table rows of fewer characters, such as a heading "Introduction", recur on a large site by chance.
BRIEF = 30
#: A class, id or role that marks furniture.  The whole name must match: "comments-open" or "no-sidebar" tells of a layout.
MARKS = re.compile(r"(?:(?:site|page|post|entry|article|blog|main|global|top|bottom|left|right|primary|secondary|mobile|js|wp|user|reader)[-_]?)*"
                   r"(?:ads?|adsense|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|"
                   r"navigation|newsletter|notices?|outbrain|pager|pagination|popup|promo|promotion|promoted|related|replies|respond|share|sharing|sidebar|"
                   r"skip|social|sponsor|sponsored|subscribe|taboola|toolbar|widget)"
                   r"(?:[-_]?(?:\d+|area|banner|bar|block|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|media|menu|nav|notice|outer|"
                   r"posts?|right|section|slot|thread|top|unit|wrap|wrapper))*")
#: A page of which less than this share is left without its site's template is a copy of other pages, so all of it stays.
COPY_SHARE = 0.2


#: Parts of a page.  Comments, elements whose content isn't text, and furniture without an element of its own kind
#: inside are skipped whole.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <(?P<raw>script|style|noscript|template|textarea|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
                   | <(?P<part>head|nav|header|footer|aside)\b[^>]*+>(?:[^<]++|<(?!/?(?P=part)\b))*+</(?P=part)\s*>
                   | <(?P<start>[a-z][^\s/>]*+)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+)> | </(?P<end>[a-z][^\s/>]*+)[^>]*+>
                   | <[!?/a-z][^>]*+> | (?P<text>[^<]++|<)""", re.S | re.I | re.X)
#: Values of the attributes that name an element's role.
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Element:
    """An element of a page: blocks of text and elements in order."""

    __slots__ = ("tag", "content", "marked", "digest", "size")

    def __init__(self, tag: str, marked: bool):
        self.tag, self.marked, self.content, self.digest, self.size = tag, marked, [], 0, 0


class Page:
    """Reads a page into elements, closing those that authors leave open."""

    def __init__(self, html: str):
        self.root = Element("html", False)
        self.open = [self.root]
        for token in TOKEN.finditer(html):
            kind = token.lastgroup
            if kind == "text":
                text = token["text"]
                self.open[-1].content.append(unescape(text) if "&" in text else text)
            elif kind == "attributes":
                self._start(token["start"].lower(), token["attributes"])
            elif kind == "end":
                tag = token["end"].lower()
                if tag not in INLINE:
                    self._end({tag}, set())

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.open[-1].content.append(" ")
        if tag in INLINE or tag in VOID or tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, ENDS_PARAGRAPH - {"p"})
        elif tag in SIBLINGS:
            self._end(SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"})
        names = " ".join(n.strip("\"'") for n in NAMES.findall(attributes)).lower().split() if attributes else []
        element = Element(tag, any(map(MARKS.fullmatch, names)))
        self.open[-1].content.append(element)
        self.open.append(element)

    def _end(self, tags: set[str], barrier: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless a barrier is met first."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in barrier:
                return


def _walk(page: Page) -> list[Element]:
    """All elements, outer ones first."""
    found = [page.root]
    for element in found:
        found.extend(x for x in element.content if isinstance(x, Element))
    return found


def _hashed(page: Page) -> list[Element]:
    """Elements with text in them, hashed with all they hold."""
    elements = _walk(page)
    for element in reversed(elements):
        parts = [x if isinstance(x, str) else f"<{x.tag} {x.digest}>" for x in element.content]
        text = " ".join("".join(parts).split())
        element.size = sum(len(x.strip()) if isinstance(x, str) else x.size for x in element.content)
        element.digest = xxh3_64_intdigest(f"{element.tag}:{text}") - (1 << 63) if text else 0
    return [e for e in elements[1:] if e.digest]


def _blocks(page: Page, template: set[int], articles: bool) -> list[tuple[str, bool]]:
    """Blocks of text outside furniture and templates, each with whether it stands in an article.

    Without ``articles``, elements that call themselves so are read like any other.
    """
    blocks: list[tuple[str, bool]] = []
    line: list[str] = []
    in_line = False

    def end_block() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            blocks.append((text, in_line))

    todo: list[tuple] = [(page.root, False)]
    while todo:
        item, in_article = todo.pop()
        if isinstance(item, str):
            line.append(item)
            in_line = in_article
            continue
        end_block()
        if item is None or item.marked or item.tag in FURNITURE and not (item.tag == "form" and 2 * item.size > page.root.size):
            continue
        own = articles and item.tag in ("article", "main")
        if item.digest in template and not own and not (in_article and item.tag in PROSE):
            continue
        todo.append((None, False))
        todo.extend((x, in_article or own) for x in reversed(item.content))
    end_block()
    return blocks


def _main_text(page: Page, template: set[int]) -> str:
    """Text of a hashed page without the site's ``template``, unless hardly any is left."""
    text = _text(page, template)
    whole = _text(page, set()) if template else text
    return text if len(text) >= COPY_SHARE * len(whole) else whole


def _text(page: Page, template: set[int]) -> str:
    """Text of a hashed page: blocks of the articles where these hold most of the text, or else of the whole page, joined by line breaks.

    Teasers of other pages often call themselves articles too, beside a text that doesn't.
    """
    blocks = _blocks(page, template, True)
    inside = [text for text, in_article in blocks if in_article]
    if 2 * sum(map(len, inside)) > sum(len(text) for text, _ in blocks):
        return "\n".join(inside)
    return "\n".join(text for text, _ in (_blocks(page, template, False) if inside else blocks))


def _key(host: str, digest: int) -> int:
    """An element of a host; digest 0 stands for the host itself."""
    return xxh3_64_intdigest(f"{host} {digest}") - (1 << 63)


def main_texts(pages: DataFrame, min_pages: int = 5, min_share: float = 0.05) -> DataFrame:
    """The main text of every page of ``pages`` (url, html) in a new column ``text``.

    An element belongs to the template of its host where it recurs on at least
    ``min_pages`` different pages, however many the host has.  Brief prose recurs
    by chance too, so it must also stand on ``min_share`` of the host's pages.
    Paragraphs and the like inside an article stay, since articles may quote
    the same words, and so does a page served under many addresses.  Character references are decoded, white space inside a
    block becomes one space, and blocks are joined by line breaks.  A null or
    empty page has an empty text; pages without a host count as one host.
    Repeated pages count once towards ``min_pages``.  Other columns are returned as they are.
    """
    pages = pages.drop("text")
    names = pages.columns
    n = int((pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // BLOCK_BYTES) + 1
    block = F.pmod(F.xxhash64("url", F.octet_length("html")), F.lit(n)).cast("int")
    groups = (pages.withColumns({"_host": url_parts(F.col("url"))[0], "_block": block})
              .withColumn("_host", F.coalesce("_host", F.lit(""))).repartition(n, "_block").groupBy("_block"))

    def count(table: pa.Table) -> pa.Table:
        """Elements of a block with up to ``min_pages`` of their pages; the first row has the number of all."""
        found = defaultdict(set)
        for host, html in set(zip(table["_host"].to_pylist(), table["html"].to_pylist(), strict=True)):
            page = xxh3_64_intdigest(html or "") - (1 << 63)
            for digest in {0, *(e.digest for e in _hashed(Page(html or "")))}:
                found[_key(host, digest)].add(page)
        rows = [(key, page, 0 if k else len(on)) for key, on in found.items() for k, page in enumerate(sorted(on)[:min_pages])]
        keys, on, counts = zip(*rows, strict=True)
        return pa.table({"_block": pa.array([table["_block"][0].as_py()] * len(rows), pa.int32()), "key": pa.array(keys, pa.int64()),
                         "page": pa.array(on, pa.int64()), "n": pa.array(counts, pa.int64())})

    def extract(table: pa.Table, template: pa.Table) -> pa.Table:
        known = dict(zip(template["key"].to_pylist(), template["n"].to_pylist(), strict=True))
        texts = []
        for host, html in zip(table["_host"].to_pylist(), table["html"].to_pylist(), strict=True):
            page = Page(html or "")
            least = known.get(_key(host, 0), 0) * min_share
            recurring = {e.digest for e in _hashed(page) if (on := known.get(_key(host, e.digest)))
                         and (on >= least or e.size >= BRIEF or e.tag not in PROSE | {"tr"})}
            texts.append(_main_text(page, recurring))
        return table.select(names).append_column("text", pa.array(texts, pa.string()))

    template = (groups.applyInArrow(count, "_block int, key long, page long, n long").groupBy("key")
                .agg(F.sum("n").alias("n"), F.collect_set("page").alias("pages"), F.collect_set("_block").alias("blocks"))
                .where(F.size("pages") >= min_pages).select(F.explode("blocks").alias("_block"), "key", "n").repartition(n, "_block"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields)
    return groups.cogroup(template.groupBy("_block")).applyInArrow(extract, f"{schema}, text string")
