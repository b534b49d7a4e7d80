"""Main text of web pages, with the help of a style tree for each site.

Pages of one host are merged into a tree of branches: the chain of containers
around a text, with their classes. The importance of a branch is the normalised
entropy of what it holds, its layout and all text within, on the host's pages: articles
differ from page to page, menus and notices repeat. Branches of low importance are
cut from every page of the host, inside articles too. A heading goes with the text that
it heads, so one that recurs in every article stays while that text differs.

Containers are also cut if their element or class names them as menus, adverts and the
like, since those can change with every page. A class doesn't cut what holds the
page's article or most of its text: themes name whole pages after their sidebars.
The tree is small, so the pages themselves are never shuffled for it.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import materialize, read_table
from deliveryaudit.llm.words import slices
from deliveryaudit.session import broadcast_if_small

# Fewer different pages can't show that something repeats.
LEAST_PAGES = 3
LEAST_IMPORTANCE = 0.5

BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
CONTAINERS = set("article aside body details dialog div fieldset footer form header main menu nav section table ul ol dl".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
UNREAD = set("canvas head iframe math noscript object script select style svg template textarea title".split())
NOISE_ELEMENTS = set("aside button dialog footer form menu nav".split())
NOISE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|adsense|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|feedback|footer|gdpr|login|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|paywall|popup|promo|promotion|recommended|related|replies|respond|search|share|sharing|sidebar|signup|skip|social|"
    r"sponsor|sponsored|subscribe|subscription|tags|toolbar|widget)(?![a-z])")
HEADER_NAMES = re.compile(r"(?<![a-z])(?:header|masthead|topbar)(?![a-z])")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)

_MARKUP = re.compile(r"<!--(?:.*?--!?>|>|->|.*\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# An element that closes others left open: which ones, and what it doesn't look behind.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
           "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select"})}
_ENDS_PARAGRAPH = BLOCKS - {"body", "html", "tr", "tbody", "thead", "tfoot", "caption"}


def page_blocks(source: str) -> list[tuple[tuple[str, ...], str, bool, bool]]:
    """Text blocks of a page in order: the branches around it, text, whether one is named as noise, and whether it is in an article or main element."""
    # Elements named as noise: the one around each, whether only a class or id names it, and the characters in it outside links. The first stands for none.
    around, by_class, size = [0], [True], [0]
    # Outermost article and main elements: characters, and the innermost noise around. The first stands for none.
    articles = [[-1, 0]]
    # Each open element: name, branches from the outermost in, innermost noise, article, whether it is to be left out of its block, in a link, in a heading.
    stack: list[tuple[str, tuple[str, ...], int, int, bool, bool, bool]] = [("", (), 0, 0, False, False, False)]
    blocks: list[tuple[tuple[str, ...], str, int, int, bool]] = []
    pending: list[str] = []
    where = stack[0]

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        if text:
            blocks.append((where[1], text, where[2], where[3], where[6]))
        pending.clear()

    def close(names: set[str], fence: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in names:
                del stack[k:]
                return
            if stack[k][0] in fence:
                return

    at = 0
    while True:
        m = _MARKUP.search(source, at)
        text = source[at:m.start() if m else len(source)]
        if text and not stack[-1][4]:
            if not pending:
                where = stack[-1]
            pending.append(text)
            if not stack[-1][5]:
                size[stack[-1][2]] += len(text.strip())
                articles[stack[-1][3]][0] += len(text.strip()) if stack[-1][3] else 0
        if m is None:
            break
        at = m.end()
        if m[2] is None:
            continue
        name, rest = m[2].lower(), m[3]
        if name in BLOCKS:
            flush()
        elif pending and name in ("br", "td", "th"):
            pending.append(" ")
        if m[1]:
            close({name}, set() if name in BLOCKS else BLOCKS)
            continue
        if name in UNREAD and not rest.endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>|\Z" if name != "head" else r"</head\b[^>]*>|(?=<body\b)|\Z", re.IGNORECASE).search(source, at)
            at = end.end()
            continue
        if name in VOID:
            continue
        if name in _ENDS_PARAGRAPH:
            close({"p"}, CONTAINERS)
        if name in _CLOSES:
            close(*_CLOSES[name])
        _, branches, noise, article, left_out, link, heading = stack[-1]
        found = [(kind.lower(), x) for kind, *values in _NAMES.findall(rest) for x in values if x]
        names = " ".join(x for _, x in found).lower()
        by_element = name in NOISE_ELEMENTS or bool(rest and HIDDEN.search(rest)) or (name == "header" and not article)
        named = by_element
        if name in CONTAINERS and not named:
            # The sections of an article have ids to link to, which say what they are about.
            telling = " ".join(x for kind, x in found if kind != "id").lower() if article and name == "section" else names
            named = bool(NOISE_NAMES.search(telling)) or (not article and bool(HEADER_NAMES.search(telling)))
        if name in ("body", "html"):
            noise, named = 0, False
        if named:
            around.append(noise)
            # Some sites put a form around the whole page.
            by_class.append(not by_element or name == "form")
            size.append(0)
            noise = len(around) - 1
        if name in BLOCKS:
            if name in CONTAINERS:
                outer = branches[-1] if branches else ""
                branches += (f"{outer}>{name}" + (f".{re.sub(r'[0-9]+', '0', names)}" if names else ""),)
            if name in ("article", "main") and not article:
                articles.append([0, noise])
                article = len(articles) - 1
            stack.append((name, branches, noise, article, False, link, heading or name in HEADINGS))
        else:
            stack.append((name, branches, noise, article, left_out or named, link or name == "a", heading))
    flush()

    for k in range(len(size) - 1, 0, -1):
        size[around[k]] += size[k]
    holds_article, k = set(), max(articles, key=lambda x: x[0])[1]
    while k:
        holds_article.add(k)
        k = around[k]
    cut = [False]
    for k in range(1, len(size)):
        cut.append(cut[around[k]] or not (by_class[k] and (k in holds_article or 2 * size[k] > size[0])))
    out, headed = [], None
    for branches, text, noise, article, heading in reversed(blocks):
        if not heading and not cut[noise]:
            headed = branches
        out.append((headed if heading and headed else branches, text, cut[noise], article > 0))
    return out[::-1]


def _number(text: str) -> int:
    """A 64-bit hash, the same in every task."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def _signed(x: int) -> int:
    return (x & 2**64 - 1) - (x & 2**63) * 2


def page_tree(blocks: list[tuple[tuple[str, ...], str, bool, bool]]) -> dict[int, int]:
    """What each branch of a page holds, both as hashes. The entry 0 stands for the whole page."""
    held: dict[int, int] = {}
    known: dict[str, int] = {}
    for branches, text, noise, _ in blocks:
        if noise:
            continue
        said = _number(text)
        for branch in ("", *branches):
            key = known.setdefault(branch, _number(branch) if branch else 0)
            held[key] = (held.get(key, 1) * 0x9E3779B97F4A7C15 + said) & 2**64 - 1
            said = said * 31 + key
    return held


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            host, page, branch, content = [], [], [], []
            for name, source in zip(part.column(0), part.column(1)):
                tree = page_tree(page_blocks(source.as_py() or ""))
                whole = _signed(tree.pop(0, 0))
                host += [name.as_py()] * len(tree)
                page += [whole] * len(tree)
                branch += map(_signed, tree)
                content += map(_signed, tree.values())
            yield pa.record_batch({"host": pa.array(host, pa.string()), **{k: pa.array(v, pa.int64()) for k, v in (("page", page), ("branch", branch), ("content", content))}})


def unimportant_branches(trees: DataFrame) -> DataFrame:
    """Branches of each host (``host``, ``branch``) that hold the same on most of its pages.

    Takes one row for each ``host``, ``page`` and ``branch`` with ``content``, a hash of what it holds; equal rows count once.
    """
    said = trees.distinct().groupBy("host", "branch", "content").agg(F.count(F.lit(1)).alias("pages"))
    tree = said.groupBy("host", "branch").agg(F.sum("pages").alias("n"), F.sum(F.col("pages") * F.log("pages")).alias("repeated"))
    importance = (F.log("n") - F.col("repeated") / F.col("n")) / F.log("n")
    return tree.where((F.col("n") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE)).select("host", "branch")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            texts = []
            for source, cut in zip(part.column(2), part.column(3)):
                away = set(cut.as_py() or ())
                kept = [text for branches, text, noise, _ in page_blocks(source.as_py() or "")
                        if not noise and not (away and any(_signed(_number(x)) in away for x in branches))]
                texts.append("\n".join(kept))
            yield pa.record_batch({"page_id": part.column(0), "url": part.column(1), "text": pa.array(texts, pa.string())})


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns one row per input row:
    ``page_id``, ``url``, ``text`` and ``n_chars``. Blocks such as paragraphs and
    headings stand on lines of their own. A null or empty page has an empty text;
    pages without a url count as one host; repeated rows give equal results; other
    columns are ignored. Pages that say the same throughout count once when branches
    are judged, since a site can hold copies of an article.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).withColumn("host", host)
    trees = rows.select("host", "html").mapInArrow(_trees, "host string, page long, branch long, content long")
    cut = materialize(unimportant_branches(trees), "unimportant-branches")
    by_host = cut.groupBy("host").agg(F.collect_list("branch").alias("cut"))
    texts = (rows.join(broadcast_if_small(by_host, size_source=cut), "host", "left").select("page_id", "url", "html", "cut")
             .mapInArrow(_texts, "page_id long, url string, text string"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return main_text(read_table(spark, tables_dir, "pages"))
