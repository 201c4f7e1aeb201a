"""Main text of web pages by line-block distribution.

Markup is stripped into blocks, one line each. A line weighs as many
characters as it has outside links; lines of menus, adverts, forms, comments
and the like weigh nothing. The weights are summed over a sliding window of
lines. Where the sum surges, the article starts; where it dives to nothing, the
article ends. Short lines that lead into the surge, such as title and byline,
belong to it, and so do linked lines between weighing ones. On a page that marks
its article (``article``, ``main``), only lines inside weigh, and any text there
is a surge; elsewhere a surge takes ``SURGE`` characters, or half the largest sum
of the page if that is less, so that short articles are found too.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import arrow_function, whole_text
from tidemark.sources.tables import read_table

WINDOW = 3
SURGE = 80

# Elements whose content is never text to read.
UNREAD = frozenset("script style noscript template svg math canvas iframe object select textarea button title head"
                   .split())
# Elements that start and end a block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
ARTICLE = frozenset({"article", "main"})
AROUND = frozenset("nav footer aside form menu dialog".split())
# Names of what surrounds an article, in class, id or role.
AROUND_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disclaimer disqus footer form login menu modal nav navbar navigation newsletter notice notices
popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar
widget""".split())
# Page headers surround the article; a header inside the article holds its headline.
HEADERS = frozenset({"header", "masthead"})

# Words that such a name may be joined with, as in cookie-notice-box; cookie-recipes is the name of an article.
JOINED = frozenset("""area bar block body bottom box button container content group header inner item items left links list
main outer page panel right section site text title top wrap wrapper""".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^"'<>]|"[^"]*"|'[^']*')*+)>""", re.DOTALL)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _surrounds(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds page furniture rather than article text."""
    if tag in AROUND or (tag in HEADERS and not in_article):
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    furniture = AROUND_NAMES if in_article else AROUND_NAMES | HEADERS
    for value in _NAMED.findall(attributes):
        for name in value.strip("\"'").split():
            words = {word.lower() for word in _WORD.findall(name)}
            if words & furniture and words <= furniture | JOINED:
                return True
    return False


def page_lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """Blocks in page order: (text, characters that weigh, inside an article, inside page furniture)."""
    lines: list[tuple[str, int, bool, bool]] = []
    text: list[str] = []
    linked: list[str] = []
    opened: list[tuple[str, bool, bool]] = []  # tag, inside an article, inside page furniture
    in_article = around = in_link = False
    at = 0

    def close_line() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            links = len(" ".join(html.unescape("".join(linked)).split()))
            lines.append((words, 0 if around else max(len(words) - links, int(in_article)), in_article, around))
        text.clear()
        linked.clear()

    while True:
        mark = _MARKUP.search(page, at)
        piece = page[at:mark.start() if mark else len(page)]
        text.append(piece)
        if in_link:
            linked.append(piece)
        if not mark:
            break
        at = mark.end()
        if mark[2] is None:
            continue
        tag, closing = mark[2].lower(), bool(mark[1])
        if tag in UNREAD and not closing:
            if not mark[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            close_line()
            in_link = False
            if closing:
                for i in range(len(opened) - 1, -1, -1):
                    if opened[i][0] == tag:
                        del opened[i:]
                        break
            else:
                while opened and opened[-1][0] == "p" or tag == "li" and opened and opened[-1][0] == "li":
                    opened.pop()
                _, in_article, around = opened[-1] if opened else ("", False, False)
                if tag in ARTICLE:
                    in_article, around = True, around and in_article
                around = around or _surrounds(tag, mark[3], in_article)
                if tag != "hr":
                    opened.append((tag, in_article, around))
            _, in_article, around = opened[-1] if opened else ("", False, False)
    close_line()
    return lines


def main_text(page: str) -> str:
    """Main text of one page, one block per line; empty if there is none."""
    lines = page_lines(page)
    marked = any(weight and inside for _, weight, inside, _ in lines)
    weights = [weight if inside or not marked else 0 for _, weight, inside, _ in lines]
    total = [0, *accumulate(weights + [0] * WINDOW)]
    sums = [total[i + WINDOW] - total[i] for i in range(len(lines))]
    surge = 0 if marked else min(SURGE, max(sums, default=0) / 2)
    kept: list[str] = []
    short: list[str] = []  # weighing lines just before, which a surge takes in
    linked: list[str] = []  # lines that stay if a weighing one follows
    reading = begun = False
    for (text, _, _, around), weight, ahead in zip(lines, weights, sums):
        reading = ahead > 0 if reading else ahead > surge
        if reading and weight:
            kept += [*short, *linked, text]
            short, linked, begun = [], [], True
        elif reading and begun:
            linked += [] if around or marked else [text]
        else:
            if weight:
                short.append(text)
            else:
                short = []
            linked, begun = [], False
    return "\n".join(kept)


def with_main_text(df: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``df`` with ``text``, the main text of each whole page.

    Null and empty pages, and pages without an article, have the empty text.
    All rows and other columns are kept; a column named ``text`` is replaced.
    """
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return df.withColumn(text, arrow_function(run, "string")(whole_text(page)))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page. Columns: page_id, url, text, n_chars (code points)."""
    pages = with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
