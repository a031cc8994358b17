"""Main text of web pages, by the template that pages of one host share.

A page's containers (sections, sidebars, articles; not paragraphs or inline markup) are the tokens, each
told by its name and its place among others. Over all pages of a host, tokens that occur in the same pages have the same
occurrence vector and form an equivalence class. A container is valid if its opening and its closing
token are in one class. A class is part of the host's template if some text in it varies from page to page,
or if it is on at least half of the pages. Containers keep their place within each other.

The text directly in a container is a slot. Slots that never vary within the template are what the site
repeats, and all others are the main text: those in articles if a page has any, else all of them. Menus,
headers, footers, sidebars, notices, adverts, forms and comments are never part of it.

Fewer than three pages say nothing about what a site repeats. Nor does a text that is longer
than the rest of a usual page of the host: it is an article with copies. A page that would have no text left keeps what is repeated.

An occurrence vector is kept as one number, the sum of a hash for each page, so hosts of any
size are counted by plain aggregation. Null and empty pages have no text. Pages without a host in their URL
share a template.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.batches import slices
from loglens.sources.workspace import fresh_dir

# A comment, the whole of an element whose content is no markup, or a tag with its attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<svg(?:\s[^>]*)?/>
    |<(?P<raw>script|style|template|noscript|textarea|svg|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?(?P<broken>[a-z])[^>]*>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
FORMATTING = INLINE | set("p br hr h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
                          "blockquote pre figure figcaption picture source col colgroup center address".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Containers, and words in their classes, ids and roles, that never hold the main text.
ASIDE_TAGS = set("head nav header footer aside form button select dialog menu iframe object".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo related replies reply respond search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Names with one of these words tell how a page is laid out, as in "no-sidebar" or "comments-open".
STATE_WORDS = set("has no with without open closed".split())
MAIN_TAGS = {"article": 3, "main": 2}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be left out before the next one.
ENDED_BY_NEXT = set("p li dt dd tr td th".split())
# Pages that must hold a text before it counts as repeated.
LEAST_PAGES = 3


def number(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class Page:
    """A page's containers and text blocks.

    ``places`` and ``parents`` describe the containers in order, ``closed`` whether their end was found,
    ``aside`` whether they and all they hold are no main text, and ``rank`` how surely they are it;
    ``blocks`` holds the container and the text of each block.
    """

    def __init__(self, source: str):
        self.places, self.parents, self.closed, self.aside, self.rank = [0], [0], [True], [False], [0]
        self.doubtful = [False]
        self.blocks: list[tuple[int, str]] = []
        # Tag and container of every open element that is kept track of, and whether it is that container.
        stack = [("", 0, True)]
        alike: Counter = Counter()  # containers of one name in the same container
        text: list[str] = []
        position = 0

        def end_block() -> None:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                self.blocks.append((stack[-1][1], words))
            text.clear()

        for found in MARKUP.finditer(source):
            text.append(source[position:found.start()])
            position = found.end()
            tag = (found["tag"] or "").lower()
            if not tag:
                if found["raw"] or found["broken"]:
                    end_block()
                continue
            if found["end"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if tag not in INLINE or depth and stack[depth][2]:
                    end_block()
                if depth:
                    if stack[depth][2]:
                        self.closed[stack[depth][1]] = True
                    del stack[depth:]
                continue
            in_main = any(self.rank[at] for _, at, _ in stack)
            marks, names = [], []
            for kind, *values in ATTRIBUTE.findall(found["attributes"]):
                marks.append("".join(values))
                own = [set(re.split(r"[\W_]+", name)) - {""} for name in marks[-1].lower().split()]
                # Within an article, an id such as "related-work" is a place to link to.
                if not in_main or tag not in HEADINGS and (kind.lower() != "id" or all(n <= ASIDE_WORDS for n in own)):
                    names += own
            words = set().union(*(name for name in names if not name & STATE_WORDS))
            aside = tag in ASIDE_TAGS or tag not in ("html", "body") and bool(words & ASIDE_WORDS)
            if tag == "header" and in_main:
                aside = bool(words & (ASIDE_WORDS - {"header"}))  # an article's own heading
            if tag not in INLINE or aside:
                end_block()
                if stack[-1][0] == "p" and tag not in INLINE:
                    stack.pop()  # a paragraph ends where the next block begins
            if tag in ENDED_BY_NEXT and stack[-1][0] == tag:
                stack.pop()
            within = stack[-1][1]
            if tag in VOID or tag in FORMATTING and not aside:
                if tag not in VOID and any(open_tag == tag for open_tag, _, _ in stack):
                    stack.append((tag, within, False))  # else its end would be taken for that of the outer one
                continue
            stack.append((tag, len(self.places), True))
            name = re.sub(r"\d+", "0", ".".join([tag, *" ".join(marks).split()]))
            alike[within, name] += 1
            self.places.append(number(f"{self.places[within]}/{name}/{alike[within, name]}"))
            self.parents.append(within)
            self.closed.append(False)
            self.aside.append(aside)
            # Forms may wrap a page, and "page sidebar-right" isn't a sidebar.
            self.doubtful.append(tag == "form" or tag not in ASIDE_TAGS and not any(
                len(name) == 1 and name <= ASIDE_WORDS for name in names))
            self.rank.append(MAIN_TAGS.get(tag, 2 if words & {"articlebody", "main"} else 0))
        text.append(source[position:])
        end_block()
        self.show_main()
        for i, parent in enumerate(self.parents):
            self.aside[i] |= self.aside[parent]
            self.rank[i] = max(self.rank[i], self.rank[parent])

    def show_main(self) -> None:
        """Take no container for an aside that is or holds the main article."""
        size, hidden = [0] * len(self.places), self.aside.copy()
        for at, text in self.blocks:
            size[at] += len(text)
        for i in range(1, len(size)):
            hidden[i] |= hidden[self.parents[i]]
        for i in range(len(size) - 1, 0, -1):
            if not self.aside[i]:
                size[self.parents[i]] += size[i]
        if any(rank == 3 and not aside and n for rank, aside, n in zip(self.rank, hidden, size)):
            return
        # An article, or a container that may be no aside, is or holds the main one if it outweighs all that is shown.
        best = max((i for i in range(len(size)) if hidden[i] and (self.rank[i] or self.doubtful[i])),
                   key=size.__getitem__, default=0)
        if size[best] > size[0]:
            while best:
                self.aside[best] = False
                best = self.parents[best]

    def slots(self) -> list[dict]:
        """Every container that can hold main text, with the length and a hash of the text directly in it."""
        own = defaultdict(list)
        for at, text in self.blocks:
            own[at].append(text)
        return [{"place": place, "closed": closed, "size": sum(map(len, own[i])),
                 "said": number(" ".join(own[i])) if own[i] else None}
                for i, (place, closed, aside) in enumerate(zip(self.places, self.closed, self.aside)) if not aside]

    def text(self, repeated: Collection[int] | None = None) -> str:
        """The main text, without the slots at the places that the site repeats."""
        repeated = set(repeated or ())
        blocks = [(at, text) for at, text in self.blocks if not self.aside[at]]
        blocks = [(at, text) for at, text in blocks if self.places[at] not in repeated] or blocks
        rank = max((self.rank[at] for at, _ in blocks), default=0)
        return " ".join(text for at, text in blocks if self.rank[at] == rank)


def _pages(sources: pa.Array) -> Iterator[Page]:
    for part in slices(sources):
        yield from map(Page, part.to_pylist())


def slots(source: Column) -> Column:
    """The slots of a page."""

    def of_batch(sources: pa.Array) -> pa.Array:
        return pa.array([page.slots() for page in _pages(sources)], pa.list_(pa.struct(
            [("place", pa.int64()), ("closed", pa.bool_()), ("size", pa.int64()), ("said", pa.int64())])))

    of_batch.__annotations__ = {"sources": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "array<struct<place:long,closed:boolean,size:long,said:long>>")(source)


def templates(pages: DataFrame) -> DataFrame:
    """``host, repeated`` for each host: places of the slots that never vary, from columns ``host, html``."""
    page = F.xxhash64("html").cast("decimal(20,0)")
    token = pages.select("host", page.alias("page"), F.explode(slots(F.col("html"))).alias("slot"))
    tokens = token.groupBy("host", "slot.place").agg(
        F.sum("page").alias("opening"), F.sum(F.when(F.col("slot.closed"), F.col("page"))).alias("closing"),
        F.count("*").alias("pages"), F.count("slot.said").alias("filled"), F.avg("slot.size").alias("size"),
        (F.min("slot.said") < F.max("slot.said")).alias("varies"))
    same = (F.col("opening") == F.col("closing")) & ~F.col("varies") & (F.col("filled") >= LEAST_PAGES)
    classes = tokens.groupBy("host", "opening").agg(
        F.max("pages").alias("pages"), F.coalesce(F.max("varies"), F.lit(False)).alias("varies"),
        F.sum(F.when(same, 0).otherwise(F.col("size") * F.col("pages"))).alias("rest"),
        F.collect_list(F.when(same, F.struct("place", "size"))).alias("same"))
    hosts = classes.groupBy("host").agg(
        F.max("pages").alias("pages"), (F.sum("rest") / F.max("pages")).alias("rest"),
        F.collect_list(F.when(F.size("same") > 0, F.struct("pages", "varies", "same"))).alias("classes"))
    template = F.filter("classes", lambda c: c["varies"] | (2 * c["pages"] >= F.col("pages")))
    repeated = F.filter(F.flatten(F.transform(template, lambda c: c["same"])), lambda s: s["size"] <= F.col("rest"))
    return hosts.select("host", F.transform(repeated, lambda s: s["place"]).alias("repeated"))


def main_text(source: Column, repeated: Column) -> Column:
    """The main text of a page, given the places of what its site repeats."""

    def of_batch(sources: pa.Array, repeated: pa.Array) -> pa.Array:
        return pa.array([page.text(places.as_py()) for page, places in zip(_pages(sources), repeated)], pa.string())

    of_batch.__annotations__ = {"sources": pa.Array, "repeated": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "string")(source, repeated)


def extract(pages: DataFrame, url_column: str = "url", html_column: str = "html",
            result: str = "text") -> DataFrame:
    """``pages`` with their main text in a new column ``result``, which replaces one of that name."""
    spark = pages.sparkSession
    url = F.coalesce(F.col(f"`{url_column}`"), F.lit(""))
    source = F.coalesce(F.col(f"`{html_column}`"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][^:/]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    # Stored, so that Spark knows its size: few hosts are broadcast, many are joined by shuffle.
    stored = fresh_dir(spark, "templates")
    templates(pages.select(host.alias("host"), source.alias("html"))).write.parquet(stored)
    known = spark.read.parquet(stored).select(F.col("host").alias("__host"), F.col("repeated").alias("__repeated"))
    return (pages.withColumn("__of", host).join(known, F.col("__of") == F.col("__host"), "left")
            .withColumn(result, main_text(source, F.col("__repeated"))).drop("__of", "__host", "__repeated"))
