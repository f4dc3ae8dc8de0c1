"""Main text of web pages.

Markup names the candidates: the blocks of the article, or all outside menus and
other furniture if no article is marked.  Of these, blocks made of long word
strings that many pages of the same host repeat are furniture too.  A suffix
array over the pages of a host finds such strings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.session import materialize

#: Elements that never hold main text.
ASIDE = frozenset("head title script style noscript template nav footer aside form button select option textarea "
                  "iframe object canvas svg audio video dialog menu".split())
MAIN = frozenset(("article", "main"))
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary "
                   "table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark page furniture.
FURNITURE = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                      "contentinfo complementary consent disqus footer masthead menu nav navbar navigation newsletter notice "
                      "notices popup promo related respond search share sharing sidebar signup social sponsor sponsored "
                      "subscribe toolbar widget".split())
#: Words that stand beside them in names of furniture, such as share-buttons; share-price names something else.
BESIDE = frozenset("area bar block body bottom box btn button buttons col column container content footer form group header icon icons "
                   "inner item items left link links list main module outer page primary right secondary section site slot "
                   "thread top wrap wrapper".split())
COMMENTS = frozenset(("comment", "comments", "disqus", "respond"))
PART_CHARS = 6_000_000   # of html of a host whose texts one suffix array covers
#: A string in marked articles is furniture on this many distinct pages and this share of the host; on fewer it may be a quotation.
ARTICLE_PAGES, ARTICLE_SHARE = 5, 0.8
PAGE = pa.struct({"texts": pa.list_(pa.string()), "named": pa.bool_(), "content": pa.int64()})
PLACES = "host string, part long, content long, block int, first int, string long, pages long"


def _names_furniture(name: str) -> bool:
    """Whether a class, id or role is made of furniture words and the words that stand beside them."""
    words = {w for w in re.split(r"[^a-z]+", name.lower()) if w}
    return not words.isdisjoint(FURNITURE) and words <= FURNITURE | BESIDE


class _Reader(HTMLParser):
    """Collects the text blocks of a page, with whether they lie in its article.

    An article inside an element that only its name marks as furniture is
    kept aside as `wrapped`: names of page-wide wrappers often mention a sidebar.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.count, self.skipped, self.main, self.pieces, self.blocks = [], Counter(), 0, 0, [], []
        self.named = self.around = 0  # open elements named as furniture, and those of them around the article

    def _end_block(self):
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append({"text": text, "main": self.main > 0, "wrapped": self.around > 0})
        self.pieces = []

    def _close(self, count: int):
        """Close the innermost `count` elements."""
        for _ in range(count):
            tag, skipped, named = self.open[-1]
            if tag in BLOCKS:
                self._end_block()
            self.open.pop()
            self.count[tag] -= 1
            self.skipped -= skipped
            self.named -= named
            self.main -= tag in MAIN
            self.around = self.around if self.main else 0

    def _close_within(self, tag: str, bounds: frozenset | tuple):
        """Close the innermost open `tag`, unless one of `bounds` lies between."""
        if not self.count[tag]:
            return None
        for i, (name, _, _) in enumerate(reversed(self.open), 1):
            if name == tag:
                return self._close(i)
            if name in bounds:
                return None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._close_within("p", ())
            if tag in ("li", "dd", "dt", "td", "th", "tr"):
                self._close_within(tag, ("ul", "ol", "dl", "table"))
            self._end_block()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()]
        comments = any(_names_furniture(n) and not COMMENTS.isdisjoint(re.split(r"[^a-z]+", n.lower())) for n in names)
        # an article in a section of another one is a reader's comment on it
        comments = comments or (tag == "article" and self.count["article"] > 0 and "section" in self._inside("article"))
        skipped = (tag in ASIDE or any(k == "hidden" for k, _ in attrs) or (tag == "header" and not self.main)
                   or (comments and tag not in ("html", "body")))
        named = tag not in MAIN and tag not in ("html", "body") and any(map(_names_furniture, names))
        if tag in MAIN and not self.main:
            self.around = self.named
        self.open.append((tag, skipped, named))
        self.count[tag] += 1
        self.skipped += skipped
        self.named += named
        self.main += tag in MAIN

    def _inside(self, tag: str) -> list[str]:
        """The open elements within the innermost open `tag`."""
        names = [name for name, _, _ in self.open]
        return names[len(names) - names[::-1].index(tag):]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close_within(tag, ())

    def handle_data(self, data):
        if not self.skipped and self.named == self.around:
            self.pieces.append(data)


def page_blocks(html: str | None) -> list[dict]:
    """The text blocks of a page outside menus, forms and other furniture, in order."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    article = [b for b in reader.blocks if b["main"]]
    plain = [b for b in article if not b["wrapped"]]
    return [{"text": b["text"], "main": b["main"]} for b in plain or article or reader.blocks]


def read_pages(html: pa.Array) -> pa.Array:
    """The texts of the blocks of every page, whether markup names them as its article, and a hash of both."""
    def read(page: str | None) -> dict:
        blocks = page_blocks(page)
        texts, named = [b["text"] for b in blocks], any(b["main"] for b in blocks)
        digest = xxhash.xxh64_digest("\n".join(texts).encode("utf-8", "surrogatepass"), seed=named)
        return {"texts": texts, "named": named, "content": int.from_bytes(digest, "big", signed=True)}
    return pa.array((read(h.as_py()) for h in html), PAGE)


def pages_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, parts, content, texts) of pages given with their html; empty ones are left out, copies within a task passed on once."""
    seen = set()
    for batch in batches:
        pages, fresh = read_pages(batch["html"]), []
        sizes = pc.list_value_length(pages.field("texts")).to_pylist()
        for i, key in enumerate(zip(batch["host"].to_pylist(), pages.field("content").to_pylist())):
            if sizes[i] and key not in seen:
                seen.add(key)
                fresh.append(i)
        at = pa.array(fresh, pa.int64())
        yield pa.RecordBatch.from_arrays([c.take(at) for c in (batch["host"], batch["parts"], pages.field("content"), pages.field("texts"))],
                                         ["host", "parts", "content", "texts"])


def suffix_order(tokens: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of `tokens`, which are numbers below their count, and where in it the first `words` tokens differ from those of the suffix before.

    Suffixes are ordered by their first `words` tokens, by prefix doubling:
    ranks of two shorter strings that lie or overlap in a longer one order that one.
    """
    ranks, size = tokens + 1, 1
    while True:
        step = min(size, words - size)
        later = np.zeros_like(ranks)
        later[:max(len(ranks) - step, 0)] = ranks[step:]
        keys = ranks * (len(ranks) + 1) + later
        order = np.argsort(keys, kind="stable")
        differs = np.diff(keys[order], prepend=-1) != 0
        size += step
        if size >= words:
            return order, differs
        ranks[order] = np.cumsum(differs)


def repeats_in_part(pages: pa.Table, words: int, pages_needed: int, share: float) -> pa.Table:
    """The places where strings of `words` words begin that enough of these distinct pages of a host hold."""
    texts = pages["texts"].combine_chunks()
    blocks = pc.list_value_length(texts).to_numpy(zero_copy_only=False)
    split = pc.split_pattern(texts.flatten(), " ")
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    coded = split.flatten().dictionary_encode()
    tokens, page = coded.indices.to_numpy(zero_copy_only=False), np.repeat(np.arange(len(blocks)), blocks)
    block, begins = np.arange(len(page)) - np.repeat(np.cumsum(blocks) - blocks, blocks), np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)

    order, differs = suffix_order(tokens.astype(np.int64), words)
    run = np.cumsum(differs) - 1
    whole = order + words <= (begins + sizes)[owner[order]]  # the string ends within its block
    order, run = order[whole], run[whole]
    holders = np.unique(run * len(blocks) + page[owner[order]]) // len(blocks)
    count = np.bincount(holders, minlength=len(differs))
    often = count[run] >= max(pages_needed, share * len(blocks))
    order, run = order[often], run[often]

    _, first, which = np.unique(run, return_index=True, return_inverse=True)
    strings = [xxhash.xxh64_intdigest(" ".join(coded.dictionary.take(pa.array(tokens[at:at + words])).to_pylist()))
               for at in order[first].tolist()]
    at = owner[order]
    return pa.table({
        "host": pages["host"].take(pa.array(page[at])), "part": pages["part"].take(pa.array(page[at])),
        "content": pages["content"].take(pa.array(page[at])), "block": pa.array(block[at], pa.int32()),
        "first": pa.array(order - begins[at], pa.int32()),
        "string": pa.array(np.array(strings, np.uint64).view(np.int64)[which]), "pages": pa.array(count[run], pa.int64())})


def repeated_strings(pages: DataFrame, words: int = 8, pages_needed: int = 2, share: float = 0.3) -> DataFrame:
    """(host, content, block, first, pages, share): where strings of `words` words begin that many distinct pages of a host hold.

    They are on at least `pages_needed` and `share` of the host's distinct pages; the result says on how many.
    Takes (host, parts, content, texts); pages of equal content are copies and count
    once, so that they don't repeat each other.  The pages of a host are dealt
    out at random into `parts` parts with a suffix array each.  If there are several, each
    reports the strings on half the share of its pages, and the host's count is the sum over them.
    """
    dealt = pages.withColumn("part", F.pmod("content", F.col("parts"))).repartition("host", "part")
    distinct = dealt.dropDuplicates(["host", "part", "content"])

    def search(part: pa.Table) -> pa.Table:
        alone, size = part["parts"][0].as_py() == 1, part.slice(0, 1).select(["host", "part"])
        found = repeats_in_part(part, words, pages_needed if alone else 1, share if alone else share / 2)
        # a row without a string tells how many pages the part has
        return pa.concat_tables([found, size.append_column("pages", pa.array([len(part)], pa.int64()))], promote_options="default")

    found = materialize(distinct.groupBy("host", "part").applyInArrow(search, PLACES))
    hosts = found.where("string is null").groupBy("host").agg(F.sum("pages").alias("distinct_pages"))
    places = found.where("string is not null")
    often = places.select("host", "part", "string", "pages").distinct().groupBy("host", "string").agg(F.sum("pages").alias("pages")).join(
        hosts, "host").select("host", "string", "pages", (F.col("pages") / F.col("distinct_pages")).alias("share")).where(
        (F.col("pages") >= pages_needed) & (F.col("share") >= share))
    return places.drop("pages").join(often, ["host", "string"]).select("host", "content", "block", "first", "pages", "share")


def own_text(texts: list[str], named: bool, places: list[dict], words: int) -> str:
    """The text of a page without the blocks that consist of the repeated strings of `words` words at `places`.

    Few words of such a block's own stay; a block with more than a quarter of its own words stays whole.
    In a marked article only strings on most pages count; if it would lose over half of its words, it is a version of others and stays whole.
    """
    split, repeated = [t.split(" ") for t in texts], [set() for _ in texts]
    for p in places:
        if not named or (p["pages"] >= ARTICLE_PAGES and p["share"] >= ARTICLE_SHARE):
            repeated[p["block"]].update(range(p["first"], p["first"] + words))
    left = [[w for i, w in enumerate(ws) if i not in r] for ws, r in zip(split, repeated)]
    left = [own if 4 * len(own) <= len(ws) else ws for own, ws in zip(left, split)]
    if named and 2 * sum(map(len, left)) < sum(map(len, split)):
        left = split
    return "\n".join(" ".join(ws) for ws in left if ws)


def extract_main_text(pages: DataFrame, words: int = 8) -> DataFrame:
    """Replace html by text and n_chars (code points).

    Blocks are joined by a line feed; white space inside them is one space.
    The candidates are the blocks inside article or main elements, if the page has any.
    Those that consist of strings of `words` words that many
    distinct pages of the host hold are left out, but for the few words of
    their own; a block with more than a quarter of its own words stays whole.
    In marked articles most pages of the host must hold them, as less may be
    a quotation, and an article that is mostly repeated stays whole.
    A null or empty page has an empty text.  Columns named text or n_chars are
    replaced; all others stay.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    host = F.lower(F.coalesce(F.regexp_extract("row.url", r"^[^:/]+://([^/:?#]+)", 1), F.lit("")))
    rows = pages.select(F.struct(*kept).alias("row"), "html").withColumn("host", host)
    hosts = materialize(rows.groupBy("host").agg(F.greatest(F.ceil(F.sum(F.length("html")) / PART_CHARS), F.lit(1)).alias("parts")))
    once = rows.join(hosts, "host").select("host", "parts", "html").mapInArrow(
        pages_once, "host string, parts long, content long, texts array<string>")
    places = materialize(repeated_strings(once, words).groupBy("host", "content").agg(
        F.collect_list(F.struct("block", "first", "pages", "share")).alias("places")))
    # pages are read again here, which is cheaper than to keep a copy of all texts meanwhile
    read = F.arrow_udf(lambda html: read_pages(html), "texts array<string>, named boolean, content long")
    cut = F.arrow_udf(lambda *columns: pa.array([None if page[0] is None else own_text(*page, words) for page in zip(
        *(c.to_pylist() for c in columns))], pa.string()), "string")
    found = rows.select("row", "host", read("html").alias("page")).select("row", "host", "page.*").join(places, ["host", "content"], "left")
    text = F.coalesce(cut(F.when(F.col("places").isNotNull(), F.col("texts")), "named", "places"), F.array_join("texts", "\n"))
    return found.select("row", text.alias("text")).select("row.*", "text").withColumn("n_chars", F.char_length("text").cast("long"))
