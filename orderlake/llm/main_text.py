"""Extract the main text of web pages by two passes over their blocks.

The first pass decides blocks by stop-word density, length, link density and the region of
the page they are in. Short blocks that this leaves open take the label of their nearest
decided neighbours in the second pass.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import map_frames, read_table

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she
that the their there they this to was we were which who will with you
als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist
mit nach nicht oder sich sie sind so und von war werden wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous
ont ou par pas plus pour que qui sa se ses son sont sur un une vous
al como con del el ella ellos era eran esta este fue ha las lo los más me muy no nos o para
pero por porque sin sobre su sus también y ya
""".split())

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|svg|math|iframe|object|canvas|audio|video|title|textarea"
#: Elements that begin and end blocks.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
option p pre search section select summary table tbody td tfoot th thead tr ul
""".split())
#: Elements that can't have an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no main text.
ASIDE = frozenset("aside button dialog footer form head menu nav search select".split())
#: Words in class, id and role that mark such regions.
ASIDE_WORDS = re.compile(r"""(?xi)(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|
    breadcrumbs?|captcha|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|
    login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|pagination|
    popup|promos?|promoted|promotion|recommended|related|replies|respond|share|sharing|sidebar|
    signup|skip|social|sponsor|sponsored|subscribe|subscription|toolbar|widgets?)(?=$|[\s_-])""")
#: Class names that tell what a region has or lacks, not what it is.
TRAITS = re.compile(r"(?i)(?<![\w-])(?:has|no|with|without)-[\w-]+")
MAIN = frozenset(("article", "main"))
#: A region with this share of the page's good text is a wrapper of the page, not set aside.
WRAPPER = 0.9

#: A block with this many characters can be decided by its words.
SHORT, LONG = 70, 200
LOW_STOPS, HIGH_STOPS = 0.15, 0.3
MOST_LINKS = 0.5

#: Quotes part a value from the rest of the tag only directly after the equals sign.
VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')?+"""
MARKUP = re.compile(rf"""(?xis)
    <!--.*?(?:-->|\Z) | <!\[CDATA\[.*?(?:\]\]>|\Z) | <[!?][^>]*>? |
    <(?:svg|math)\b(?:[^>=/]++|{VALUE}|/(?!>))*+/> |
    <({SILENT})\b(?:[^>=]++|{VALUE})*+>.*?(?:</\1\s*>|\Z) |
    <(/?)([a-z][^\s/>]*)((?:[^>=]++|{VALUE})*+)> """)
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
SPACE = re.compile(r"\s+")

GOOD, BAD, OPEN = 1, -1, 0


@dataclass
class Block:
    text: str
    linked: int
    aside: tuple[int, ...]  # numbers of the regions set aside that it is in
    main: int  # number of the main region it is in, 0 outside of any
    heading: bool


def split_blocks(page: str) -> list[Block]:
    """Blocks of text in page order, white space folded, character references decoded."""
    blocks: list[Block] = []
    # Open elements: name, regions set aside and the main region they are in.
    stack: list[tuple[str, tuple[int, ...], int]] = []
    words: list[str] = []
    linked = regions = links = 0

    def close(heading: bool = False) -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(words))).strip()
        if text:
            _, aside, main = stack[-1] if stack else ("", (), 0)
            blocks.append(Block(text, linked, aside, main, heading))
        words.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            words.append(text)
            if links:
                linked += len(text.strip())

    last = 0
    for tag in MARKUP.finditer(page):
        add(page[last:tag.start()])
        last = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            words.append(" ")
        elif name == "a":
            links = 0 if tag[2] else 1
        if name not in BLOCKS:
            continue
        close(name[0] == "h" and name[1:].isdigit() and bool(tag[2]))
        links = 0
        if tag[2]:
            if any(name == held[0] for held in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID:
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()  # its end tag may be left out
            _, aside, main = stack[-1] if stack else ("", (), 0)
            marks = " ".join("".join(m) for m in NAMES.findall(tag[4] or ""))
            if name in MAIN and not main:
                regions += 1
                main = regions
                if main == 1:  # later ones may be comments or teasers
                    aside = ()
            # A header is part of an article, but stands apart elsewhere.
            if name in ASIDE or name == "header" and not main or (
                    name not in ("html", "body", *MAIN) and ASIDE_WORDS.search(TRAITS.sub("", marks))):
                aside = (*aside, tag.start())
            stack.append((name, aside, main))
    add(page[last:] if not page[last:].lstrip().startswith("<") else "")
    close()
    return blocks


def free_wrappers(blocks: list[Block]) -> None:
    """Take back the mark of regions that hold nearly all good text of a page without an article."""
    if any(b.main for b in blocks) or not any(b.aside for b in blocks):
        return
    held: Counter[int] = Counter()
    total = 0
    for block in blocks:
        if judge(replace(block, aside=())) == GOOD:
            total += len(block.text)
            held.update(dict.fromkeys(block.aside, len(block.text)))
    for block in blocks:
        block.aside = tuple(r for r in block.aside if not total or held[r] < WRAPPER * total)


def judge(block: Block) -> int:
    """First pass: good, bad or still open."""
    size = len(block.text)
    if block.aside or block.linked > MOST_LINKS * size:
        return BAD
    words = block.text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    if size >= SHORT and stops >= HIGH_STOPS or size >= LONG and stops >= LOW_STOPS:
        return GOOD
    return OPEN


def main_text(page: str | None) -> str:
    """The main text of a page, blocks parted by an empty line; empty if there is none."""
    blocks = split_blocks(page or "")
    free_wrappers(blocks)
    labels = [judge(b) for b in blocks]
    if GOOD not in labels:  # a language whose stop words aren't known: length and links decide
        labels = [GOOD if label == OPEN and len(b.text) >= SHORT else label for b, label in zip(blocks, labels)]
    kept = []
    for k, block in enumerate(blocks):
        label = labels[k]
        if label == OPEN and block.main:
            label = GOOD  # nothing but what the first pass rejected is foreign to an article
        elif label == OPEN:
            before = next((n for n in range(k - 1, -1, -1) if labels[n] and not blocks[n].aside), None)
            after = next((n for n in range(k + 1, len(blocks)) if labels[n] and not blocks[n].aside), None)
            if block.heading:  # a heading belongs to what follows
                label = labels[after] if after is not None else BAD
            elif before is None or after is None:
                near = after if before is None else before
                label = BAD if near is None else labels[near]
            elif labels[before] == labels[after]:
                label = labels[before]
            else:
                label = labels[before] if k - before <= after - k else labels[after]
        if label == GOOD:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text to ``pages`` and drop the markup. Null markup gives an empty text."""
    kept = [c for c in pages.columns if c.lower() not in (html_column.lower(), text_column.lower())]

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page) for page in frame[html_column]]
            yield frame[kept].assign(**{text_column: texts})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema]
    return map_frames(pages.select(*kept, html_column), extract,
                      ", ".join([*fields, f"`{text_column}` string"]))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text",
                                           F.length("text").cast("long").alias("n_chars"))
