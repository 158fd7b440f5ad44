"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree: a node is a path of block elements with their
classes, and knows which texts and how many kinds of child sequences occur there.  A node where
nearly every page says the same carries no information: menus, notices and slogans
repeat, articles don't.  Branches of low importance are cut from every page of the host.
Elements that say what they are, such as ``nav`` or ``article``, are believed.
"""

from __future__ import annotations

import html as entities
import re
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast.llm.shared import free_name, stored, texts_of
from stagecast.llm.url_rules import host_of

# Elements whose content is never text of the page, nor is any markup in them.
RAW = ("script", "style", "noscript", "template", "textarea", "iframe", "svg", "math", "title", "select", "object", "canvas")
# Elements that are never part of the main text.
ASIDE = ("nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head")
# Words in a class, id or role that say the same.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|sidebar|"
    r"side|widget|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|comments?|disqus|replies|respond|share|sharing|"
    r"social|related|login|search|form|complementary|contentinfo|dialog)(?:$|[\s_-])",
    re.I,
)
# Words of those that also begin names of topics, such as side-effects or form-and-function: only these endings make them a part of the layout.
TOPIC_NAMES = re.compile(
    r"(?<!\S)(?:side|form|search|share|social|related|notice|alert|header|login|replies|promo\w*|banner|menu)"
    r"[_-](?!(?:bar|box|nav|menu|area|wrap|wrapper|container|block|links?|list|items?|icons?|buttons?|widget|section|panel|content|inner|top|bottom|left|right|main|site|\d+)(?![a-z]))\S*",
    re.I,
)
# What an article's own class may say against it. Its other words are topics and states, as in category-social or comment-open.
ATTACHED_NAMES = re.compile(r"(?<!\S)(?:comment|comment-body|reply|ads?|advert\w*|sponsored|promo|teaser)(?!\S)", re.I)
# Inline elements with such a class are left out of the text around them.
ADVERT_NAMES = re.compile(r"(?<!\S)(?:ads?|advert\w*|sponsored)(?!\S)", re.I)
INLINE = ("span", "a", "b", "i", "em", "strong", "small", "ins", "font", "label", "mark")
# Class names that tell what else a layout has, such as has-sidebar, say nothing about the element's own text.
LAYOUT_NAMES = re.compile(r"(?<![^\s_-])(?:(?:has|have|with|without|no)[_-]|content[_-]+sidebar|sidebar[_-]+content)\S*", re.I)
# Elements that hold the main text, also inside a branch that declares something else.
MAIN = ("article", "main")
# Elements that end the block of text before them. Those that can't nest end an open one of their kind.
BLOCKS = (
    "html body div p section article main h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption hr address details summary fieldset center " + " ".join(ASIDE)
).split()
ENDED_BY = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}
ENDS_PARAGRAPH = frozenset(BLOCKS) - {"html", "body"}
VOID = ("hr", "br", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track", "param")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>%s)\b[^>]*(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>"
    % "|".join(RAW),
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


_NUMBER = re.compile(r"\d+")


def _names(attributes: str | None) -> str:
    """The classes, id and role of an element."""
    return " ".join(sorted(n.strip("\"'") for n in _NAMES.findall(attributes or "")))


class Block(NamedTuple):
    """A block of text, the path of elements it stands in, and what those say: True main text, False not, None nothing."""

    path: str
    declared: bool | None
    text: str


def _is_attached(open_: list[tuple[str, str, bool | None]]) -> bool:
    """Whether an article here belongs to something else: a teaser in a menu or footer, or a comment below another article."""
    return open_[-1][2] is False and any(tag == "article" or (tag in ASIDE and tag != "form") for tag, *_ in open_)


def blocks(html: str) -> list[Block]:
    """The blocks of text of a page in order, with unclosed and crossed tags read as browsers do.

    Character references are decoded and white space becomes single spaces. Blocks without text are left out.
    """
    found: list[Block] = []
    open_: list[tuple[str, str, bool | None]] = [("", "", None)]  # tag, path, declared
    pending: list[str] = []

    def flush() -> None:
        text = " ".join(entities.unescape("".join(pending)).split())
        if text:
            found.append(Block(open_[-1][1], open_[-1][2], text))
        pending.clear()

    def close(tag: str, within: tuple[str, ...] = ()) -> None:
        for i in range(len(open_) - 1, 0, -1):
            if open_[i][0] == tag:
                del open_[i:]
                return
            if open_[i][0] in within:
                return

    def declares_aside(tag: str, names: str) -> bool:
        if tag == "article":
            return bool(ATTACHED_NAMES.search(names))
        return tag not in ("html", "body", "main") and bool(ASIDE_NAMES.search(TOPIC_NAMES.sub("", LAYOUT_NAMES.sub("", names))))

    at = 0
    advert, depth = "", 0  # the inline element that is left out, and how many of its kind are open in it
    for token in _TOKEN.finditer(html):
        if not advert:
            pending.append(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if advert and tag == advert:
            depth += -1 if token["end"] else 1
            advert = advert if depth else ""
            continue
        if tag in INLINE and not (advert or token["end"]) and ADVERT_NAMES.search(_names(token["attributes"])):
            advert, depth = tag, 1
            continue
        if tag in BLOCKS:
            advert = ""  # it was never closed
        if tag == "br":
            pending.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if token["end"]:
            close(tag)
            continue
        if tag in ENDS_PARAGRAPH:
            close("p", ("article", "section", "div", "td", "li", "blockquote"))
        if tag in ENDED_BY:
            close(tag, ENDED_BY[tag])
        names = _names(token["attributes"])
        declared = open_[-1][2]
        if tag in ASIDE or (names and declares_aside(tag, names)):
            declared = False
        elif tag == "main" or (tag == "article" and not _is_attached(open_)):
            declared = True
        if tag not in VOID:
            # Numbers in names are those of pages and posts, and what the page's body is called differs as well.
            style = "" if tag in ("html", "body") else _NUMBER.sub("0", names)
            open_.append((tag, f"{open_[-1][1]}/{tag}" + (f"[{style}]" if style else ""), declared))
    pending.append("" if advert else html[at:])
    flush()
    return found


_READ = pa.struct(
    [
        ("blocks", pa.list_(pa.struct([("path", pa.string()), ("declared", pa.bool_()), ("text", pa.string())]))),
        ("nodes", pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string()), ("value", pa.int64())]))),
    ]
)
READ_TYPE = (
    "struct<blocks:array<struct<path:string,declared:boolean,text:string>>,nodes:array<struct<path:string,kind:string,value:long>>>"
)


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def _read_page(html: str) -> dict:
    """A page's blocks that may be main text, and what the tree is to know of those that don't declare it."""
    kept = [block for block in blocks(html) if block.declared is not False]
    open_ = [block for block in kept if block.declared is None]
    nodes = [{"path": block.path, "kind": "content", "value": _digest(block.text)} for block in open_]
    children: dict[str, list[str]] = {}
    for block in open_:
        parent, _, element = block.path.rpartition("/")
        children.setdefault(parent, []).append(element)
    nodes += [{"path": path, "kind": "style", "value": _digest("/".join(below))} for path, below in children.items()]
    return {"blocks": [block._asdict() for block in kept], "nodes": nodes}


def _importance(read: DataFrame, host: str, page: str, doubt: float, style_weight: float) -> DataFrame:
    """Importance from 0 to 1 of each content node of each host.

    It is the entropy of the node's texts over its pages, 1 if they all differ and 0
    if they are all the same, mixed with that of the child sequences of the element
    around it.  Copies of a page count once.  Few pages tell little, so the entropy is mixed with
    ``doubt`` more pages that all differ.
    """
    seen = read.select(host, page, F.explode("read.nodes").alias("node")).select(host, page, "node.*").distinct()
    values = seen.groupBy(host, "path", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    spread = values.groupBy(host, "path", "kind").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.ln("n")).alias("n_log_n"))
    entropy = F.when(F.col("n") > 1, (F.ln("n") - F.col("n_log_n") / F.col("n")) / F.ln("n")).otherwise(1.0)
    spread = spread.withColumn("entropy", (F.col("n") * entropy + doubt) / (F.col("n") + doubt))
    content = spread.where("kind = 'content'").select(host, "path", F.col("entropy").alias("content"))
    content = content.withColumn("parent", F.regexp_replace("path", "/[^/]*$", ""))
    style = spread.where("kind = 'style'").select(host, F.col("path").alias("parent"), F.col("entropy").alias("style"))
    both = content.join(style, [host, "parent"], "left")
    mixed = (1 - style_weight) * F.col("content") + style_weight * F.coalesce("style", "content")
    return both.select(host, "path", mixed.alias("importance"))


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    url: str = "url",
    least_importance: float = 0.4,
    doubt: float = 2.0,
    style_weight: float = 0.2,
) -> DataFrame:
    """``pages`` without ``html`` and with ``text``: the main text, its blocks in page order with an empty line between them.

    Null and empty pages, and pages with nothing but menus and the like, have an
    empty text.  The fewer pages a host has, the more alike they must be for a branch to go: with the
    given ``doubt``, a text goes that is the same on four pages.  Pages without a host share one tree.  An input column named ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c != html and c.lower() != "text"]
    host, page, cut = free_name(pages, "site"), free_name(pages, "page_hash"), free_name(pages, "cut")

    @F.arrow_udf(READ_TYPE)
    def read_pages(texts: pa.Array) -> pa.Array:
        return pa.array([_read_page(t) for t in texts_of(texts)], _READ)

    columns = [F.struct(*rest).alias("page"), host_of(F.col(url)).alias(host), F.xxhash64(html).alias(page)]
    read = stored(pages.select(*columns, read_pages(F.col(html)).alias("read")), "pages-read")
    unimportant = _importance(read, host, page, doubt, style_weight).where(F.col("importance") < least_importance)
    # The list of a host is its page template, not its pages.  Written first, so that the planner knows its size.
    unimportant = stored(unimportant.groupBy(host).agg(F.collect_set("path").alias(cut)), "branches-cut")
    joined = read.join(unimportant, host, "left")
    is_main = lambda b: b["declared"].isNotNull() | F.col(cut).isNull() | ~F.array_contains(F.col(cut), b["path"])
    text = F.array_join(F.transform(F.filter("read.blocks", is_main), lambda b: b["text"]), "\n\n")
    return joined.select("page.*", text.alias("text"))
