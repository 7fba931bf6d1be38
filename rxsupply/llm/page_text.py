"""Extract the main text of web pages.

Where a page marks its article (``article`` or ``main``), that is the main text, without the
parts that its tags, classes or roles name as menus, adverts, notices, forms or comments. An
article that stands only inside such a part, as where a form wraps the whole page, is still the
main text if it is longer than what the page says outside.
What a page says outside any marked part is undecided: templates put the same sentences on
all pages of a host, while an article is there once. The words outside articles of all pages
of a host form one stream, whose suffixes, cut at ``RUN`` words, are brought together by
Spark. A suffix that occurs on pages that differ starts a repeated run. Templates repeat blocks,
while articles share phrases: words in repeated runs go where such runs make up at least half of
their block, and pages without a marked article keep the undecided words that are left.

Pages that say the same under several addresses count once. A page that would keep less than
one word in ``OWN`` is a copy of an article among other menus, as a print version is: it loses
only runs that also occur on two pages with words of their own.

Repetition decides nothing about marked parts: adverts differ from page to page and must go,
and an article copied to two pages must stay on both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.llm.words import word_hashes
from rxsupply.session import checkpoint_root

RUN = 6
#: Stands between blocks while a page is read; like any white space, it splits words.
BORDER = "\x1e"
OWN = 10
ARTICLES = {"article", "main"}
#: Elements that never hold main text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "iframe", "object"}
#: Classes, ids and roles that say the same, alone or joined ("cookie-banner").
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disclaimer", "disqus", "footer", "header",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*)([^>]*+)(?:>|\Z)", re.I | re.S
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


def _named_aside(attributes: str) -> bool:
    for name, double, single, bare in _ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden":
            return True
        if name.lower() in ("class", "id", "role") and any(ASIDE_NAMES.issuperset(re.split("[-_]+", own)) for own in (double or single or bare).lower().split()):
            return True
    return False


def page_parts(html: str, wrappers: bool = True) -> tuple[str | None, str, str]:
    """The marked article's text (None without one), the undecided text, and that of other parts.

    The undecided text has a line per block.
    Without ``wrappers``, only what stands inside an article can be one of the other parts.
    """
    texts: tuple[list[str], list[str], list[str]] = ([], [], [])
    inside, aside, nested, marked, at = 0, "", 0, False, 0
    aside_within, wrapped = 0, False

    def say(end: int) -> None:
        if end > at:
            texts[2 if aside else 0 if inside else 1].append(unescape(html[at:end]))

    for part in _PART.finditer(html):
        say(part.start())
        at = part.end()
        name = (part[3] or part[6] or "").lower()
        if not name:
            continue
        closes = bool(part[2] or part[5])
        if name not in INLINE:
            for text in texts:
                text.append(BORDER)
        if aside:
            if name == aside:
                nested += -1 if closes else 1
            ended = nested == 0
            wrapped = wrapped or (name in ARTICLES and not closes and not (name == "article" and _named_aside(part[4] or part[7] or "")))
            if ended or (closes and name in ARTICLES and inside and inside == aside_within) or name == "body":
                aside = ""
            if ended or name not in ARTICLES or aside:
                continue
        if name in ARTICLES:
            if not closes and name == "article" and _named_aside(part[4] or part[7] or ""):
                aside, nested, aside_within = name, 1, -1
                continue
            marked = marked or not closes
            inside = max(0, inside + (-1 if closes else 1))
        elif (wrappers or inside) and not closes and name not in VOID and name not in ("html", "body") and (name in ASIDE or _named_aside(part[4] or part[7] or "")):
            aside, nested, aside_within = name, 1, inside
    say(len(html))
    clean = [" ".join("".join(text).split()) for text in texts]
    clean[1] = "\n".join(" ".join(block.split()) for block in "".join(texts[1]).split(BORDER) if block.strip())
    if wrapped and wrappers and not marked:
        again = page_parts(html, wrappers=False)
        if len(again[0] or "") > len(clean[1]):
            return again
    return clean[0] if marked else None, clean[1], clean[2]


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per word outside articles: the hash of the ``RUN`` words that start there, and what tells the page's text from others."""
    for batch in batches:
        runs, rows, places, contents, sizes = [], [], [], [], []
        for row, html in enumerate(batch.column("html")):
            article, free, other = page_parts(html.as_py() or "")
            content = int.from_bytes(blake2b(" ".join(f"{article}\0{free}".split()).encode(), digest_size=8).digest(), "little", signed=True)
            for text, place in ((free, 0), (other, -1)):
                data = np.frombuffer(text.encode(), np.uint8)
                words = word_hashes(data, np.array([0, len(data)]))[0]
                n = len(words) - RUN + 1
                if n < 1:
                    continue
                run = np.zeros(n, np.uint64)
                for i in range(RUN):
                    run = run * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
                runs.append(run.view(np.int64)), rows.append(np.full(n, row)), contents.append(np.full(n, content)), sizes.append(np.full(n, len(words), np.int32))
                places.append(np.arange(n) if place == 0 and article is None else np.full(n, -1))
        if runs:
            own = pa.array(np.concatenate(rows))
            columns = [pa.array(np.concatenate(c)) for c in (runs, contents, sizes)]
            yield pa.RecordBatch.from_arrays([batch.column("host").take(own), batch.column("page").take(own), *columns, pa.array(np.concatenate(places).astype(np.int32))], names=["host", "page", "run", "content", "size", "place"])


def _own_words(free: str, places: list[int]) -> str:
    """The undecided text without the repeated runs that start at ``places``, where they make up half a block or more."""
    words = free.split()
    repeated = np.zeros(len(words) + RUN, bool)
    for place in places:
        repeated[place : place + RUN] = True
    own, at = [], 0
    for block in free.split("\n"):
        end = at + len(block.split())
        template = 2 * repeated[at:end].sum() >= end - at
        own += [word for word, again in zip(words[at:end], repeated[at:end], strict=True) if not (template and again)]
        at = end
    return " ".join(own)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for html, places in zip(batch.column("html"), batch.column("places"), strict=True):
            article, free, _ = page_parts(html.as_py() or "")
            if article is None:
                article = _own_words(free, places.as_py() or [])
            out.append(article)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(out, pa.string()), pa.array([len(t) for t in out], pa.int64())], names=["id", "url", "text", "n_chars"])


def _repeated_places(runs: DataFrame) -> DataFrame:
    """``page, places``: where runs start that an undecided page loses."""
    key = ["host", "run"]
    found = runs.groupBy(key).agg(F.min("content").alias("one"), F.max("content").alias("other"), F.count("*").alias("times")).where("one <> other").select(*key, "times")
    shared = runs.where("place >= 0").select(*key, "page", "size", "place").join(found, key).checkpoint()
    places = shared.groupBy("page").agg(F.array_sort(F.collect_set("place")).alias("at"), F.max("size").alias("size"))
    gaps = F.zip_with(F.expr("slice(at, 2, size(at) - 1)"), F.expr("slice(at, 1, size(at) - 1)"), lambda after, before: F.least(after - before, F.lit(RUN)))
    copies = places.where((F.col("size") - F.aggregate(gaps, F.lit(RUN), lambda a, b: a + b)) * OWN < F.col("size")).select("page", F.lit(True).alias("copy"))
    marked = shared.join(copies, "page", "left")
    only_copied = marked.where("copy").groupBy(*key, "times").count().where("times - count < 2").select(*key, F.lit(True).alias("copy"), F.lit(True).alias("stays"))
    return marked.join(only_copied, [*key, "copy"], "left").where("stays is null").groupBy("page").agg(F.collect_set("place").alias("places"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page ``id, url, text, n_chars``; the text is empty where a page has none or is null.

    Character references are decoded, white space inside a block becomes one space and blocks
    are joined by one. Rows that repeat a page count as that page, not as further ones.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    rows = rows.withColumn("page", F.xxhash64("id", "url", "html"))
    host = F.xxhash64(F.lower(F.regexp_extract("url", r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/:?#]*)", 1)))
    runs = rows.select(host.alias("host"), "page", "html").mapInArrow(_streams, "host bigint, page bigint, run bigint, content bigint, size int, place int")
    return rows.join(_repeated_places(runs), "page", "left").select("id", "url", "html", "places").mapInArrow(_texts, "id bigint, url string, text string, n_chars bigint")
