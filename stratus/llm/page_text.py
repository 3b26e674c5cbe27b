"""Extracting the main text of web pages with a linear-chain conditional random field.

A page is the sequence of its leaf blocks: the texts between the tags that start
a new line. The field labels them as main text or not by their ancestors' tags,
class and id words, by the text itself, and by the label of the block before.
It is trained on labelled pages and decoded by Viterbi.

The labelled pages are laid out here from common page parts around made-up words,
so that training depends on no language and no site.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import read_corpus_table

# Elements that don't break a line; those of formulas are in the second part.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark object q s samp small span strong sub sup time tt u var wbr".split())
INLINE |= set("math annotation maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text of the page.
HIDDEN = set("head script style noscript template textarea select button svg iframe title option".split())
# Those of them whose text runs to the end tag, whatever tags it seems to hold.
RAW = set("script style title textarea iframe".split())
# Elements that end an open paragraph, and a drawing that was left open.
BLOCKS = set("address article aside blockquote center details dialog div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split())
# Elements whose start ends an open one of the first tags, but not beyond one of the second.
NEXT_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
}
TABLE_PARTS = set("caption colgroup thead tbody tfoot tr td th".split())
# Elements that a tag of something outside them can't end.
ENCLOSING = set("table caption td th object button template".split())
LABEL = "data-main"

# Words in class names and ids of parts that aren't main text, and of those that are.
OTHER_PARTS = "ad ads advert advertisement banner promo sponsor sponsored cookie consent notice alert popup modal menu nav navbar navigation breadcrumb breadcrumbs sidebar widget footer header masthead comment comments reply disqus share social related recommended newsletter subscribe signup login search form pagination copyright legal".split()
MAIN_PARTS = "content article post entry story main body text page".split()
# Names that only tell where a part stands.
PLAIN_NAMES = "col row wrap wrapper box inner outer left right block grid container".split()
# Words of notices, legal lines and invitations in English, German, French and Spanish.
NOTICE_WORDS = "© copyright rights reserved privacy policy terms cookie cookies accept subscribe newsletter advertisement sponsored login signup share follow comments rechte vorbehalten datenschutz impressum kommentare droits réservés confidentialité commentaires derechos reservados privacidad comentarios".split()
NOTICES = frozenset(NOTICE_WORDS)
OTHERS = frozenset(OTHER_PARTS)
TELLING = OTHERS.union(MAIN_PARTS)


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page; unclosed and stray tags are taken as browsers take them, roughly."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str], bool | None, bool]] = []  # tag, names, label, whether it hides its text
        self.blocks: list[Block] = []
        self.words: list[str] = []
        self.linked = self.hidden = 0
        self.ends_ahead = Counter(tag.lower() for tag in re.findall(r"</([a-zA-Z]+)", html))
        self.feed(html)
        self.close()
        self.flush()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self.flush()
        if tag in BLOCKS:
            self.end({"p"}, ENCLOSING)
            self.end({"svg"}, {"foreignobject"})
        if tag in NEXT_ENDS:
            self.end(*NEXT_ENDS[tag])
        if tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        values = dict(attrs)
        names = re.findall(r"[a-z]+", f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower())
        label = values.get(LABEL)
        hides = tag in RAW or (tag in HIDDEN and self.ends_ahead[tag] > 0)  # one that never ends would hide the whole rest
        self.open.append((tag, names, None if label is None else label == "1", hides))
        self.hidden += hides

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.end({tag}, set())

    def handle_endtag(self, tag: str) -> None:
        self.ends_ahead[tag] -= 1
        if tag in INLINE:
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
            if at is not None:
                del self.open[at]
            return
        self.flush()
        self.end({tag}, {"table"} if tag in TABLE_PARTS else set() if tag == "table" else ENCLOSING)

    def end(self, tags: set[str], limits: set[str]) -> None:
        """Closes the innermost open element of ``tags`` and all in it, unless one of ``limits`` lies between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.hidden -= sum(hides for *_, hides in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in limits:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)
            if any(t == "a" for t, *_ in self.open[-4:]):
                self.linked += len(data)

    def flush(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            share = self.linked / max(sum(map(len, self.words)), 1)
            inner = next((t for t, *_ in reversed(self.open) if t not in INLINE), "")
            own = {f"tag {t}" for t, *_ in self.open if t not in INLINE} | {f"name {n}" for _, names, *_ in self.open for n in names}
            own |= {f"in {inner}", f"links {round(2 * share)}", f"length {min(len(text).bit_length(), 10)}", f"sentence {text[-1] in '.!?:;'}"}
            spoken = re.findall(r"©|\w+", text.lower())
            notice = min(round(8 * sum(w in NOTICES for w in spoken) / max(len(spoken), 1)), 3)
            told = next((n in OTHERS for _, names, *_ in reversed(self.open) for n in names if n in TELLING), None)
            own |= {f"other part {told}", f"notice {notice} article {any(t in ('article', 'main') for t, *_ in self.open)}"}
            labels = [label for _, _, label, _ in self.open if label is not None]
            self.blocks.append(Block(text, sorted(own), bool(labels and labels[-1])))
        self.words, self.linked = [], 0


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page in order; scripts, styles and other text that isn't shown are left out."""
    return _Blocks(html).blocks


def labelled_pages(count: int = 200, seed: int = 1) -> list[str]:
    """Made-up pages whose parts carry the attribute ``data-main``, 1 for main text."""
    rng = random.Random(seed)

    def words(low: int, high: int, end: str = "") -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))).capitalize() + end

    def texts(low: int, high: int) -> str:
        return "".join(f"<p>{words(2, 60, rng.choice(['.', '.', '.', '!', '']))}</p>" for _ in range(rng.randint(low, high)))

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"

    def notice() -> str:
        said = rng.sample(NOTICE_WORDS, rng.randint(1, 4)) + words(0, 8).split()
        text = " ".join(rng.sample(said, len(said))).capitalize() + rng.choice([".", ""])
        return rng.choice([text, f"<p>{text}</p>"])

    def other(told: float = 0.5) -> str:
        if rng.random() > told:  # nothing but the text tells
            return f'<div class="{rng.choice(PLAIN_NAMES)}" {LABEL}="0">{rng.choice([links, notice, notice])()}</div>'
        body = rng.choice([links, lambda: texts(1, 3), notice, lambda: words(1, 25, "."), lambda: words(1, 6)])()
        name = rng.choice(OTHER_PARTS)
        where = rng.choice([f'div class="{name}"', f'section id="{name}"', "nav", "footer", "header", "aside", "form", f'div class="{name}-box"', f'article class="{name}"' if name in ("comment", "reply") else "aside"])
        return f'<{where} {LABEL}="0">{body}</{where.split(" ")[0]}>'

    def main() -> str:
        name = rng.choice(MAIN_PARTS)
        where = rng.choice(["article", "article", "main", f'div class="{name}"', f'div id="{name}"', f'article class="{name}"', f'div class="{rng.choice(PLAIN_NAMES)}"', "div"])
        parts = [f"<h1>{words(2, 10)}</h1>", texts(1, 8)]
        parts += [p for p in (f"<h2>{words(1, 6)}</h2>{texts(1, 4)}", f"<ul><li>{words(1, 12)}</li><li>{words(1, 12)}</li></ul>", f"<blockquote>{words(3, 30, '.')}</blockquote>", f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>", other(1), other(1), words(2, 30, ".")) if rng.random() < 0.25]
        if where.startswith(("article", "main")) and rng.random() < 0.4:  # an article may state its own licence
            parts.append(notice())
        return f'<{where} {LABEL}="1">{"".join(parts)}</{where.split(" ")[0]}>'

    return ["<html><body>" + "".join(other() for _ in range(rng.randint(0, 4))) + main() + "".join(other() for _ in range(rng.randint(0, 4))) + "</body></html>" for _ in range(count)]


@dataclass(frozen=True)
class BlockField:
    """``weights``: for each feature how much it speaks for labels 0 and 1; ``steps``: for each label after another."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.weights.get(f, none) for f in b.features), none) for b in blocks])

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together."""
        if not blocks:
            return []
        scores = self.scores(blocks)
        best, back = scores[0], []
        for own in scores[1:]:
            both = best[:, None] + self.steps
            back.append(both.argmax(axis=0))
            best = both.max(axis=0) + own
        labels = [int(best.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return [bool(x) for x in reversed(labels)]


def train_field(pages: list[str], updates: int = 400, parts: int = 20, rate: float = 0.5) -> BlockField:
    """Fits the field to labelled pages by gradient steps on the likelihood of whole label sequences, each over one of ``parts`` of them."""
    sequences = [b for b in map(leaf_blocks, pages) if b]
    names = sorted({f for blocks in sequences for b in blocks for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    weights, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    squares, step_squares = np.full(weights.shape, 1e-6), np.full((2, 2), 1e-6)
    coded = [([[number[f] for f in b.features] for b in blocks], np.array([int(b.main) for b in blocks])) for blocks in sequences]
    for step in range(updates):
        slope, step_slope = -0.001 * weights, -0.001 * steps
        for features, labels in coded[step % parts :: parts]:
            own = np.array([weights[f].sum(axis=0) for f in features])
            ahead, behind = own.copy(), np.zeros_like(own)
            for i in range(1, len(own)):
                ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + steps))
                behind[-i - 1] = np.logaddexp(*(steps + own[-i] + behind[-i]).T)
            total = np.logaddexp(*ahead[-1])
            missing = np.eye(2)[labels] - np.exp(ahead + behind - total)
            for f, gap in zip(features, missing, strict=True):
                slope[f] += gap
            if len(own) > 1:
                pairs = np.exp(ahead[:-1, :, None] + steps + (own + behind)[1:, None, :] - total).sum(axis=0)
                np.add.at(step_slope, (labels[:-1], labels[1:]), 1)
                step_slope -= pairs
        squares += slope**2
        step_squares += step_slope**2
        weights += rate * slope / np.sqrt(squares)
        steps += rate * step_slope / np.sqrt(step_squares)
    return BlockField(dict(zip(names, weights, strict=True)), steps)


@lru_cache(maxsize=1)
def default_field() -> BlockField:
    """The field trained on ``labelled_pages()``."""
    return train_field(labelled_pages())


def main_text(html: str | None, field: BlockField) -> str:
    """The main blocks of a page joined by single spaces; empty for null and for pages without any."""
    blocks = leaf_blocks(html or "")
    return " ".join(b.text for b, main in zip(blocks, field.decode(blocks), strict=True) if main)


def extract_text(html: Column, field: BlockField | None = None) -> Column:
    """``main_text`` of a column of pages."""
    trained = field or default_field()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda page: main_text(page, trained), na_action=None)

    return extract(html)


def page_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_corpus_table(spark, tables, "pages")
    found = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
