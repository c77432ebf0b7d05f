"""Main text of web pages, by wrappers that are inferred from the pages of each host.

Pages of one host come from a few templates. Their streams of tags and texts are aligned, one
after the other, into a regular expression without alternatives, the template's wrapper: what
some pages lack becomes optional, what recurs becomes a repeated group, and texts that differ
become slots. Wrappers align with each other in the same way, so each task infers its own and
only these are brought together. A wrapper tells a template's own words from a page's content.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.session import checkpoint_dir
from txnscope.sources.tables import read_table

PARTS = re.compile(
    r"""<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*(?:>.*?(?:</(?P=raw)[^>]*(?:>|$)|$)|$)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|$)|<[!?/][^>]*(?:>|$)|(?P<text>[^<]+|<)""",
    re.I | re.S,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr img".split())
CONTENT = frozenset(("article", "main"))
# Marks of these elements tell of the page's layout ("no-sidebar"), not of what they hold.
WHOLE = frozenset(("html", "body"))
BOILERPLATE = frozenset("head nav footer aside form button select dialog menu".split())
BOILERPLATE_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav\w*|newsletter|notice|"
    r"pager|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# Marks that tell of a page's layout or of what readers may do: "has-sidebar", "comments-open".
LAYOUT_MARKS = re.compile(r"(?:^|(?<=\s))(?:(?:has|no|with|without|is)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled|active|layout|left|right))(?=\s|$)", re.I)
CONTAINERS = r"""(?i)<(?:body|div|section|main)\b[^<>]*?\sclass\s*=\s*["']?([^"'<>\s]+)"""
# Longest group of tags and texts that is recognised when it recurs.
GROUP = 12
# A text that never changes is the template's own once so many different pages of a host showed it.
MIN_PAGES = 3
# So many of its longest texts tell one story from another.
STORY_TEXTS = 5
# Wrappers up to this many bytes together are sent to all tasks; more are joined by host.
MAX_BROADCAST_BYTES = 32_000_000
# Most pairs of token streams whose alignment a task keeps.
MAX_ALIGNMENTS = 2000
# Most hosts whose wrappers a task holds before it passes them on.
MAX_HOSTS = 5000


def parse(page: str) -> list[tuple[str, str, str, int]]:
    """A page as ``(token, text, region, block)``: tags with their marks, and texts as ``#``.

    ``region`` is ``content``, ``boilerplate``, ``form`` or empty, by the elements around a text. Some pages
    are a form as a whole, so an article in a form is content. Texts of one ``block`` are one paragraph. Tags that are cut off at the end of a page count no more.
    """
    result, block = [], 0
    stack: list[tuple[str, str]] = [("", "")]
    for part in PARTS.finditer(page):
        if part["text"] is not None:
            result.append(("#", part["text"], stack[-1][1], block))
        elif part["name"]:
            name = part["name"].lower()
            if name not in INLINE and name != "br":
                block += 1
            if name == "br":
                result.append(("<br>", " ", stack[-1][1], block))
            elif part["close"]:
                if any(name == opened for opened, _ in stack):
                    while stack.pop()[0] != name:
                        pass
                result.append((f"</{name}>", "", "", block))
            else:
                marks = " ".join(a or b or c for a, b, c in MARKS.findall(part["rest"]))
                region = stack[-1][1]
                if name == "form" and region != "boilerplate":
                    region = "form"
                elif name in BOILERPLATE or name == "header" and region != "content" or name not in WHOLE and BOILERPLATE_MARKS.search(LAYOUT_MARKS.sub("", marks)):
                    region = "boilerplate"
                elif region != "boilerplate" and (name in CONTENT or marks == "main"):
                    region = "content"
                result.append((f"<{name} {marks}>" if marks else f"<{name}>", "", "", block))
                if name not in VOID and not part["rest"].endswith("/"):
                    stack.append((name, region))
    return result


def fold(tokens: list[str]) -> tuple[list[str], list[int], list[tuple[int, int]]]:
    """A stream with recurring groups written once: its tokens, each old token's place, the groups."""
    folded: list[str] = []
    places: list[int] = []
    groups: set[tuple[int, int]] = set()
    for token in tokens:
        places.append(len(folded))
        folded.append(token)
        for size in range(1, min(GROUP, len(folded) // 2) + 1):
            if folded[-1 - size] == token and folded[-size:] == folded[-2 * size : -size]:
                del folded[-size:]
                places[-size:] = [place - size for place in places[-size:]]
                groups.add((len(folded) - size, size))
                break
    return folded, places, sorted(groups)


def shortened(text: str) -> str:
    """A text as wrappers compare it: a long one by its beginning and a hash of the whole."""
    text = " ".join(text.split())
    return text if len(text) <= 80 else f"{text[:40]}... {hashlib.blake2b(text.encode(), digest_size=12).hexdigest()}"


def different(pages: list[list[int]], others: list[list[int]]) -> list[list[int]]:
    """The different pages of two lists; more than ``MIN_PAGES`` are not needed.

    Pages that share more than half of their marks are the same.
    """
    found = list(pages)
    for page in others:
        if len(found) >= MIN_PAGES:
            break
        if all(2 * len(set(page).intersection(known)) <= max(len(page), len(known)) for known in found):
            found.append(page)
    return found


class Wrapper:
    """A template: tokens, which of them are optional, the words of each text that never changes, and groups.

    ``shown`` has, for each of these texts, the marks of different pages that showed it, up to ``MIN_PAGES``.
    """

    def __init__(self, tokens: list[str], optional: list[bool], words: list[str | None], groups: list, shown: list[list[list[int]]]):
        self.tokens, self.optional, self.words, self.groups = tokens, optional, words, [tuple(g) for g in groups]
        self.shown = shown

    @classmethod
    def of_page(cls, parts: list[tuple[str, str, str, int]]) -> Wrapper:
        tokens, places, groups = fold([part[0] for part in parts])
        words: list[str | None] = [""] * len(tokens)
        seen = set()
        shown: list[list[list[int]]] = [[] for _ in tokens]
        # Copies of a page with other menus or adverts are the same page. For texts in an article or main element,
        # which are likely content, edited versions of a story are, too: they share most of its longest texts.
        page = [zlib.crc32("\n".join(shortened(text) for _, text, region, _ in parts if region not in ("boilerplate", "form")).encode())]
        longest = sorted({text.strip() for _, text, region, _ in parts if region == "content"}, key=lambda t: (-len(t), t))
        story = [zlib.crc32(shortened(text).encode()) for text in longest[:STORY_TEXTS]]
        for place, part in zip(places, parts):
            if part[0] == "#":
                text = shortened(part[1])
                words[place] = text if place not in seen or words[place] == text else None
                shown[place] = [story if part[2] == "content" else page] if words[place] else []
                seen.add(place)
        return cls(tokens, [False] * len(tokens), words, groups, shown)

    def merge(self, other: Wrapper, alignments: Alignments) -> Wrapper:
        """The wrapper that both wrappers' pages match."""
        tokens, optional, words, shown, moved = [], [], [], [], ({}, {})
        for kind, a, b, c, d in alignments[tuple(self.tokens), tuple(other.tokens)]:
            for i in range(b - a) if kind == "equal" else ():
                moved[0][a + i] = moved[1][c + i] = len(tokens)
                tokens.append(self.tokens[a + i])
                optional.append(self.optional[a + i] or other.optional[c + i])
                same = self.words[a + i] == other.words[c + i]
                words.append(self.words[a + i] if same else None)
                shown.append(different(self.shown[a + i], other.shown[c + i]) if same else [])
            for side, wrapper, span in ((0, self, range(a, b)), (1, other, range(c, d))) if kind != "equal" else ():
                for i in span:
                    moved[side][i] = len(tokens)
                    tokens.append(wrapper.tokens[i])
                    optional.append(True)
                    words.append(wrapper.words[i])
                    shown.append(wrapper.shown[i])
        groups = {(m[at], m[at + size - 1] - m[at] + 1) for m, w in zip(moved, (self, other)) for at, size in w.groups}
        return Wrapper(tokens, optional, words, sorted(groups), shown)

    @cached_property
    def own(self) -> list[str | None]:
        """For each token: the template's own words there, or None for a slot."""
        return [words if len(pages) >= MIN_PAGES else None for words, pages in zip(self.words, self.shown)]

    def own_words(self, parts: list[tuple[str, str, str, int]], alignments: Alignments) -> list[str | None]:
        """For each part of a page: the template's own words there, or None for a slot."""
        if not set(self.own).intersection(shortened(text) for token, text, _, _ in parts if token == "#"):
            return [None] * len(parts)
        tokens, places, _ = fold([part[0] for part in parts])
        result: list[str | None] = [None] * len(tokens)
        for kind, a, b, c, _ in alignments[tuple(self.tokens), tuple(tokens)]:
            if kind == "equal":
                result[c : c + b - a] = self.own[a:b]
        return [result[place] for place in places]

    def expression(self) -> str:
        """The wrapper as a regular expression; ``#`` is a text slot."""
        starts = [at for at, _ in self.groups]
        ends = [at + size - 1 for at, size in self.groups]
        shown = [t if t != "#" or w is None else w for t, w in zip(self.tokens, self.words)]
        return " ".join(
            "( " * starts.count(i) + (f"( {token} )?" if optional else token) + " )+" * ends.count(i)
            for i, (token, optional) in enumerate(zip(shown, self.optional))
        )

    def dump(self) -> str:
        return json.dumps([self.tokens, self.optional, self.words, self.groups, self.shown])

    @classmethod
    def load(cls, dumped: str) -> Wrapper:
        return cls(*json.loads(dumped))


class Alignments(dict):
    """How two streams of tokens correspond, kept for the last pairs that a task compared."""

    def __missing__(self, pair: tuple[tuple[str, ...], tuple[str, ...]]) -> list[tuple[str, int, int, int, int]]:
        if len(self) >= MAX_ALIGNMENTS:
            self.clear()
        a, b = pair
        self[pair] = [("equal", 0, len(a), 0, len(b))] if a == b else SequenceMatcher(None, a, b, autojunk=False).get_opcodes()
        return self[pair]


def main_text(page: str, wrapper: Wrapper, alignments: Alignments) -> str:
    """Paragraphs of a page's content, joined by an empty line.

    That is what stands in an article or main element and in the slots of the host's wrapper, but for menus,
    notices, adverts, forms, comments and the like.
    """
    parts = parse(page)
    own = wrapper.own_words(parts, alignments)
    kept = [region == "content" or not region and words != shortened(text) for words, (_, text, region, _) in zip(own, parts)]
    blocks: dict[int, list[str]] = {}
    for keep, (_, text, _, block) in zip(kept, parts):
        if keep:
            blocks.setdefault(block, []).append(text)
    paragraphs = (" ".join(html.unescape("".join(texts)).split()) for texts in blocks.values())
    return "\n\n".join(paragraph for paragraph in paragraphs if paragraph)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper``: the wrapper of every host, from all of its pages (``host, html``).

    A host with several templates is best given as one host for each.
    """

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Wrapper] = {}
        alignments = Alignments()
        for batch in batches:
            for host, text in zip(batch["host"].to_pylist(), batch["html"]):
                new = Wrapper.of_page(parse(text.as_py()))
                held[host] = held[host].merge(new, alignments) if host in held else new
            if len(held) > MAX_HOSTS:
                yield passed_on(held)
                held = {}
        yield passed_on(held)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, held, alignments = None, None, Alignments()
        for batch in batches:
            done = {}
            for name, dumped in zip(batch["host"].to_pylist(), batch["wrapper"]):
                new = Wrapper.load(dumped.as_py())
                if name == host:
                    held = held.merge(new, alignments)
                else:
                    if held:
                        done[host] = held
                    host, held = name, new
            yield passed_on(done)
        yield passed_on({host: held} if held else {})

    def passed_on(held: dict[str, Wrapper]) -> pa.RecordBatch:
        columns = [pa.array(list(held), pa.string()), pa.array([w.dump() for w in held.values()], pa.string())]
        return pa.record_batch(columns, ["host", "wrapper"])

    partial = pages.select("host", "html").mapInArrow(infer, "host string, wrapper string")
    return partial.distinct().repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(join, "host string, wrapper string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page; a page without main text, or a null one, gives an empty text.

    Pages without a URL are treated as pages of one host. Repeated rows give repeated results.
    """
    checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    # Pages of one template have the same kinds of containers, by the first class of each. Numbers tell pages apart.
    classes = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(CONTAINERS), F.lit(1))
    template = F.hex(F.xxhash64(F.array_sort(F.array_distinct(F.transform(classes, lambda name: F.regexp_replace(name, "[0-9]+", ""))))))
    pages = pages.select("page_id", "url", F.concat_ws(" ", host, template).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = infer_wrappers(pages).checkpoint()
    size = wrappers.agg(F.sum(F.octet_length("wrapper") + F.octet_length("host"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignments, load = Alignments(), lru_cache(1000)(Wrapper.load)
        for batch in batches:
            texts = [main_text(page.as_py(), load(w.as_py()), alignments) for page, w in zip(batch["html"], batch["wrapper"])]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    with_wrapper = pages.join(F.broadcast(wrappers) if size <= MAX_BROADCAST_BYTES else wrappers, "host")
    return with_wrapper.select(F.col("page_id").cast("long"), "url", "html", "wrapper").mapInArrow(
        run, "page_id long, url string, text string"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
