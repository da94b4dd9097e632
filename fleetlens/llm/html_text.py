"""Main text of web pages by equivalence classes of template tokens.

A site prints its pages from templates.  Tokens (elements by their path, and
text blocks) that occur equally often on the same pages of a host form an
equivalence class.  Large, frequent classes that nest around the page skeleton
are the template; its fixed texts are dropped, and the slots that remain are
read unless their element is a menu, advert, form or the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root

FEWEST_PAGES = 8
LEAST_SHARE = 0.5
SMALLEST_CLASS = 3
BROADCAST_TOKENS = 200_000
APART, SCATTERED, BROKEN = -1, -2, -3

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
IMPLIED_END = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
OUTSIDE = RAW | set("head nav footer aside form button select menu dialog object".split())
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side-bar|footer|cookies?|consent|"
    r"notices?|alert|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|comments?|respond|disqus|"
    r"login|search|pagination|pager|widget|complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
# Names of columns and boxes that may as well hold the post.
BOX_NAMES = re.compile(r"(?<![^\s_-])(?:side-?bar|widget)(?![^\s_-])", re.I)
MAIN = {"article", "main"}
# Elements that name what follows them, and those that may lie between both.
HEADING = re.compile(r"(.*)/(?:h[1-6]|dt|th|caption|legend|summary)(?:\.[^/]*)?")
LISTED = re.compile(r"(?:/(?:ul|ol|dl|table|thead|tbody|tr|blockquote|figure|pre)(?:\.[^/]*)?)*/[^/]+")
BOX, NAMED, SECTION = range(3)


def text_blocks(page: str) -> Iterator[tuple[str, tuple, tuple, str]]:
    """Element path, the elements around it that look like a menu or the like,
    the main elements around it, and text of every block, in page order.

    The former are (position, kind), the latter (position, the former around it).
    """
    stack: list[tuple[str, str, tuple, tuple]] = [("", "", (), ())]
    held: list[str] = []
    at, end = 0, len(page)

    def block():
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        return (*stack[-1][1:], text) if text else None

    while at < end:
        tag = MARKUP.search(page, at)
        held.append(page[at:tag.start() if tag else end])
        if tag is None:
            break
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name == "br":
            held.append(" ")
        if name in INLINE or name == "br":
            continue
        if done := block():
            yield done
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name in VOID:
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        while stack[-1][0] in IMPLIED_END.get(name, ()):
            stack.pop()
        names = " ".join(next(filter(None, m), "") for m in NAMES.findall(attributes)).replace("/", "|")
        _, path, marks, mains = stack[-1]
        if name in OUTSIDE - {"form"} or (name == "header" and not mains):
            marks += ((at, SECTION),)
        elif name not in ("html", "body") and (name == "form" or OUTSIDE_NAMES.search(names)):
            marks += ((at, NAMED if OUTSIDE_NAMES.search(BOX_NAMES.sub("", names)) else BOX),)
        if name in MAIN or "main" in names.split():
            mains += ((at, marks),)
        stack.append((name, f"{path}/{name}.{names}" if names else f"{path}/{name}", marks, mains))
    if done := block():
        yield done


def readable_blocks(page: str) -> list[tuple[str, bool, str]]:
    """Element path, whether the main element holds it, and text of every block
    outside menus and the like.

    An element around the page's main text is no menu, whatever its name: one
    that holds the longest main element, or nearly all text where there is none,
    and a form, column or box that holds most of the text.
    """
    blocks = list(text_blocks(page))
    held: Counter[tuple] = Counter()
    for _, marks, mains, text in blocks:
        held.update(dict.fromkeys(marks + mains, len(text)))
    total = sum(len(text) for *_, text in blocks)
    free = sum(len(text) for _, marks, _, text in blocks if not marks)
    longest = max({m for _, _, mains, _ in blocks for m in mains}, key=lambda m: (held[m], -m[0]), default=None)
    marked = {m for _, marks, _, _ in blocks for m in marks}
    if longest is None:
        around = {m for m in marked if 10 * held[m] > 9 * total}
    else:
        around = set(longest[1]) if held[longest] >= free else set()
    most = {m for m in marked if 2 * held[m] > total}
    lifted = {m for m in marked if (m in around and (m in most or m[1] != SECTION)) or (m in most and m[1] == BOX)}
    return [(path, bool(mains), text) for path, marks, mains, text in blocks if lifted.issuperset(marks)]


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\x1f".join(parts)) - (1 << 63)


def _small(table: DataFrame, size: Column) -> DataFrame:
    """The table, marked for a broadcast unless it is too large for one."""
    return F.broadcast(table) if (table.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_TOKENS else table


def _nesting(tokens: list[int], classes: dict[int, tuple[int, int, int]]) -> tuple[set[int], set[tuple[int, int, int]]]:
    """How the classes lie on one page.

    ``classes`` has the class, rank and class size of each token.  Returns the
    classes that break their order or cross the end of a slot, and for each
    pair of the others (class, outer class, slot): ``APART`` if it is outside,
    ``SCATTERED`` if its occurrences are not all in one slot.
    """
    broken: set[int] = set()
    times: Counter[int] = Counter()
    inside: Counter[tuple[int, int, int]] = Counter()
    open_: list[list[int]] = []
    for token in tokens:
        name, rank, size = classes.get(token, (None, 0, 0))
        if name is None or name in broken:
            continue
        depth = next((k for k, o in enumerate(open_) if o[0] == name), None)
        if rank != (0 if depth is None else open_[depth][1]):
            broken.add(name)
            open_ = [o for o in open_ if o[0] != name]
            continue
        if depth is None:
            times[name] += 1
            inside.update((name, outer, slot) for outer, slot in open_)
            open_.append([name, 1])
        else:
            # What began in this slot has to end in it.
            broken.update(o[0] for o in open_[depth + 1:])
            del open_[depth + 1:]
            open_[depth][1] += 1
        if open_[-1][1] == size:
            open_.pop()
    broken.update(o[0] for o in open_)
    places = {(name, outer): slot if n == times[name] else SCATTERED for (name, outer, slot), n in inside.items()}
    whole = [name for name in times if name not in broken]
    return broken, {(a, b, places.get((a, b), APART)) for a in whole for b in whole if a != b}


def template_tokens(pages: DataFrame) -> DataFrame:
    """Fixed texts of each host's template (columns ``host``, ``token``).

    An occurrence vector is known by the sum of one hash per page and count,
    so no task holds the pages of a host together.  Tokens of a class that
    keep one order on every page have it in their summed first positions too;
    a second reading drops the classes that do not keep it, and those that are
    not in the same slot of another class, or outside it, on all pages with both.
    """
    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[int, int, bool], list[int]] = {}
            for host, page, source in zip(batch["host"], batch["page"], batch["html"]):
                counts: Counter[tuple[int, bool]] = Counter()
                for path, _, _, text in text_blocks(source):
                    counts[_token(path), False] += 1
                    counts[_token(path, text), True] += 1
                counts[0, False] += 1
                for position, ((token, fixed), n) in enumerate(counts.items()):
                    total = seen.setdefault((host, token, fixed), [0, 0, 0])
                    total[0] += 1
                    total[1] += xxhash.xxh64_intdigest(f"{page}:{n}") >> 24
                    total[2] += position
            yield pd.DataFrame([(*k, *v) for k, v in seen.items()],
                               columns=["host", "token", "fixed", "pages", "vector", "position"])

    found = (pages.mapInPandas(occurrences, "host bigint, token bigint, fixed boolean, pages bigint, vector bigint, position bigint")
             .groupBy("host", "token", "fixed")
             .agg(F.sum("pages").alias("pages"), F.sum("vector").alias("vector"), F.sum("position").alias("position"))
             .filter(F.col("pages") >= FEWEST_PAGES)).checkpoint()
    hosts = found.filter("token = 0").select("host", F.col("pages").alias("all_pages"))
    frequent = found.filter("token != 0").join(hosts, "host").filter(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
    members = F.array_sort(F.collect_list(F.struct("position", "token", "fixed")))
    classes = (frequent.groupBy("host", "vector").agg(members.alias("members"))
               .filter(F.size("members") >= SMALLEST_CLASS)).checkpoint()
    name = F.transform("members", lambda m: F.col("vector"))
    known = (classes.groupBy("host").agg(F.collect_list(F.struct(name.alias("names"), F.col("members.token").alias("tokens"))).alias("c"))
             .select("host", F.flatten("c.names").alias("names"), F.flatten("c.tokens").alias("tokens")))

    def nestings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranked: dict[int, dict[int, tuple[int, int, int]]] = {}
        for batch in batches:
            seen: set[tuple[int, int, int, int]] = set()
            for host, source, names, tokens in zip(batch["host"], batch["html"], batch["names"], batch["tokens"]):
                if host not in ranked:
                    sizes, ranks = Counter(names.tolist()), Counter()
                    ranked[host] = {}
                    for name, token in zip(names.tolist(), tokens.tolist()):
                        ranked[host][token] = name, ranks[name], sizes[name]
                        ranks[name] += 1
                page = [t for path, _, _, text in text_blocks(source) for t in (_token(path), _token(path, text))]
                broken, places = _nesting(page, ranked[host])
                seen.update((host, name, 0, BROKEN) for name in broken)
                seen.update((host, *place) for place in places)
            yield pd.DataFrame(list(seen), columns=["host", "vector", "outer", "slot"])

    placed = (pages.select("host", "html").join(_small(known, F.size("tokens")), "host").select("host", "html", "names", "tokens")
              .mapInPandas(nestings, "host bigint, vector bigint, outer bigint, slot int").distinct()).checkpoint()
    broken = placed.filter(F.col("slot") == BROKEN).select("host", "vector")
    astray = (placed.filter(F.col("slot") != BROKEN)
              .join(broken.withColumnRenamed("vector", "outer"), ["host", "outer"], "left_anti")
              .groupBy("host", "vector", "outer").agg(F.min("slot").alias("least"), F.max("slot").alias("most"))
              .filter((F.col("least") != F.col("most")) | (F.col("least") == SCATTERED)).select("host", "vector"))
    return (classes.join(broken.union(astray), ["host", "vector"], "left_anti")
            .select("host", F.explode("members").alias("m")).filter("m.fixed").select("host", "m.token"))


def own_headings(blocks: list[tuple[str, bool, bool, str]]) -> list[tuple[bool, bool, str]]:
    """(In the main element, fixed by the template, text) of every block.

    ``blocks`` have their path in front.  A heading that all pages print, such
    as "Ingredients", is no fixed text if the page's own text follows it in the
    main element or in the same container.
    """
    out = []
    own = None
    for path, inside, fixed, text in reversed(blocks):
        heading = HEADING.fullmatch(path)
        if fixed and heading and own:
            below = own[0].startswith(heading[1]) and LISTED.fullmatch(own[0], len(heading[1]))
            fixed = not (below or (inside and own[1]))
        if not fixed and not (heading and own):
            own = path, inside
        elif fixed and not heading:
            own = None
        out.append((inside, fixed, text))
    return out[::-1]


def _chosen(slots: list[tuple[bool, bool, str]]) -> list[str]:
    """Main texts among (in the main element, fixed by the template, text).

    Where the template fixes most of a main element, its pages are copies of
    each other, and the text is kept.  The main element is read alone only if
    it holds most of what the slots hold.
    """
    size = lambda texts: sum(map(len, texts))
    main = [text for inside, _, text in slots if inside]
    own = [text for inside, fixed, text in slots if inside and not fixed]
    if 2 * size(own) < size(main):
        own = main
    copied = own is main
    free = [text for inside, fixed, text in slots if not fixed or (inside and copied)]
    if own and 2 * size(own) >= size(free):
        return own
    return free or [text for _, _, text in slots]


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every whole page: ``id_col``, ``url_col``, ``text``, ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by one blank in page order.  Texts of the host's
    template are left out, also inside an article or main element, but for
    headings of the page's own text; such an element is read alone where it
    holds most of the rest.  Null and empty
    pages give an empty text; pages without a readable host share one host.
    Rows stay as they are, further columns are left out.
    """
    checkpoint_root(pages.sparkSession)
    source = F.coalesce(F.col(html_col), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.xxhash64(host).alias("host"), source.alias("html"))
    fixed = (template_tokens(rows.select("host", F.xxhash64("id", "url").alias("page"), "html"))
             .groupBy("host").agg(F.collect_set("token").alias("tokens"))).checkpoint()
    kind = rows.schema["id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, tokens in zip(batch["html"], batch["tokens"]):
                known = set(tokens.as_py() or ())
                texts.append(" ".join(_chosen(own_headings([(path, main, bool(known) and _token(path, text) in known, text)
                                                            for path, main, text in readable_blocks(source.as_py())]))))
            # Ids stay in Arrow: pandas would round large ones beside a null.
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"])

    joined = rows.join(_small(fixed, F.size("tokens") + 1), "host", "left")
    out = joined.select("id", "url", "html", "tokens").mapInArrow(extract, f"id {kind}, url string, text string, n_chars bigint")
    return out.withColumnsRenamed({"id": id_col, "url": url_col})
