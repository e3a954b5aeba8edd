"""Main text of web pages, chosen by boosted trees over the page's elements.

Every block element and every run of text is a node with features: how dense its subtree is in text and
links, which tokens its attributes hold, how deep it lies and how its siblings look.  Gradient-boosted
trees give the chance that a node holds main text.  Decoding goes over the tree: a dropped element
drops all below it, and the most likely choice that respects this is taken.

The trees are trained on the elements of a bounded sample of the pages.  Sections that the markup
itself declares (article, main) say what is main text there; the same texts are also laid out anew with
other elements and attributes, so that the model doesn't depend on one site's markup.
"""

from __future__ import annotations

import html as entities
import math
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm.tables import table, text_or_empty, written
from courtlake.session import new_run_dir

#: Pages used for training, layouts made from each, and the size of the model.
TRAINING_PAGES = 500
LAYOUTS = 6
TREES, TREE_DEPTH = 25, 5

BLOCKS = set("""address article aside blockquote button dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr label legend li main menu nav ol option p pre section select summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements whose content is never shown as text, or is typed into.
UNSEEN = {"iframe", "noscript", "object", "script", "style", "svg", "template", "textarea", "title"}
#: Elements that end when one of the named ones starts inside the same parent.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
MAIN_TAGS = {"article", "main"}
TAG_GROUPS = [MAIN_TAGS, {"nav", "menu"}, {"footer"}, {"header"}, {"aside"}, {"form", "button", "select", "fieldset"},
              {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol"}, {"#text"}]
ATTRIBUTE_GROUPS = [
    {"article", "body", "content", "entry", "main", "post", "story", "text"},
    {"breadcrumb", "breadcrumbs", "menu", "nav", "navbar", "navigation", "pagination", "toolbar", "tabs"},
    {"ad", "ads", "advert", "advertisement", "banner", "promo", "promotion", "sponsor", "sponsored"},
    {"comment", "comments", "discussion", "disqus", "replies", "reply", "respond"},
    {"aside", "related", "recommended", "sidebar", "widget", "popular", "more"},
    {"alert", "consent", "cookie", "cookies", "gdpr", "modal", "notice", "popup", "warning"},
    {"footer", "header", "copyright", "masthead", "legal", "site"},
    {"login", "newsletter", "search", "share", "sharing", "signup", "social", "subscribe", "form"}]
#: A comment, a declaration or a tag; a quote counts only where it opens an attribute's value.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|data-training-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: An attribute's value; a slash that ends an unquoted one belongs to it.
VALUE = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"']\S*)""")
ATTRIBUTE_TOKENS = re.compile(r"[a-z]+")
SENTENCE_MARKS = re.compile(r"[.,;:!?]")


class Page:
    """The block elements and texts of a page, each node after its parent."""

    def __init__(self, source: str):
        self.tags, self.parents, self.tokens, self.marks = ["body"], [-1], [frozenset()], [None]
        self.texts: dict[int, str] = {}
        self.linked: dict[int, int] = {}
        self.open, self.in_link, self.link_chars = [0], False, 0
        self.pending: list[str] = []
        at, last = 0, source.rfind(">") + 1  # no tag ends after the last bracket, so none is sought there
        while found := MARKUP.search(source, at, last):
            self.add_text(source[at:found.start()])
            at = found.end()
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(source)  # a comment without an end hides the rest
            if tag := found[2]:
                tag = tag.lower()
                if found[1]:
                    self.end(tag)
                elif tag == "svg" and VALUE.sub("", found[3]).endswith("/"):
                    continue  # the only one of UNSEEN that a slash closes
                elif tag in UNSEEN:
                    closing = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(source, at)
                    at = closing.end() if closing else len(source)
                else:
                    self.start(tag, found[3])
        self.add_text(source[at:].partition("<!--")[0])
        self.end_text()

    def add(self, tag: str, tokens: frozenset, mark: str | None = None) -> int:
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.tokens.append(tokens)
        self.marks.append(mark)
        return len(self.tags) - 1

    def add_text(self, text: str) -> None:
        if text:
            self.pending.append(text)
            if self.in_link:
                self.link_chars += len(text.strip())

    def end_text(self) -> None:
        if self.pending:
            text = " ".join(entities.unescape("".join(self.pending)).split())
            if text:
                node = self.add("#text", frozenset())
                self.texts[node], self.linked[node] = text, min(self.link_chars, len(text))
            self.pending, self.link_chars = [], 0

    def close_from(self, place: int) -> None:
        self.end_text()
        del self.open[place:]

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pending.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCKS:
            self.end_text()
            last = self.tags[self.open[-1]]
            if last == "p" or tag in ENDED_BY.get(last, ()):
                self.close_from(len(self.open) - 1)
            tokens, mark = frozenset(), None
            if attributes:
                values = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
                mark = values.pop("data-training-label", None)
                tokens = frozenset(ATTRIBUTE_TOKENS.findall(" ".join(values.values()).lower()))
            node = self.add(tag, tokens, mark)
            if tag != "hr":
                self.open.append(node)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            for place in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[place]] == tag:
                    self.close_from(place)
                    break


def node_features(page: Page) -> np.ndarray:
    """One row of features for each node of ``page``."""
    count = len(page.tags)
    chars, links, marks, texts, depth = ([0] * count for _ in range(5))
    children: list[list[int]] = [[] for _ in range(count)]
    for node, text in page.texts.items():
        chars[node], links[node], texts[node] = len(text), page.linked[node], 1
        marks[node] = len(SENTENCE_MARKS.findall(text))
    for node in range(count - 1, 0, -1):
        parent = page.parents[node]
        for sums in (chars, links, marks, texts):
            sums[parent] += sums[node]
        children[parent].append(node)
    tag_flags = {tag: [float(tag in group) for group in TAG_GROUPS] for tag in set(page.tags)}
    token_flags = {tokens: [float(not group.isdisjoint(tokens)) for group in ATTRIBUTE_GROUPS] for tokens in set(page.tokens)}
    nothing = [0.0] * len(ATTRIBUTE_GROUPS)
    above_tags, above_tokens = [[0.0] * 6] * count, [nothing] * count
    place, around = [0] * count, [1] * count
    for same in children:
        same.reverse()
        for at, node in enumerate(same):
            place[node], around[node] = at, len(same)
    log, whole, rows = math.log1p, max(chars[0], 1), []
    for node in range(count):
        parent = page.parents[node]
        own_tag, own_tokens = tag_flags[page.tags[node]], token_flags[page.tokens[node]]
        before = after = 0
        if node:
            depth[node] = depth[parent] + 1
            above_tags[node], above_tokens[node] = above_tags[parent], above_tokens[parent]
            same, at = children[parent], place[node]
            before = chars[same[at - 1]] if at else 0
            after = chars[same[at + 1]] if at + 1 < len(same) else 0
        size = max(chars[node], 1)
        rows.append([depth[node], log(chars[node]), links[node] / size, marks[node] / size, log(texts[node]),
                     log(chars[node] / max(texts[node], 1)), chars[node] / whole, place[node] / around[node], log(around[node]),
                     log(before), log(after), *own_tag, *own_tokens, *above_tags[node], *above_tokens[node]])
        if any(own_tag[:6]):
            above_tags[node] = [max(pair) for pair in zip(above_tags[node], own_tag)]
        if any(own_tokens):
            above_tokens[node] = [max(pair) for pair in zip(above_tokens[node], own_tokens)]
    return np.array(rows, dtype=float)


def node_labels(page: Page) -> np.ndarray:
    """1 for each node with main text in it, as the markup or a made layout declares it."""
    inside, labels = [False] * len(page.tags), np.zeros(len(page.tags))
    for node in range(1, len(page.tags)):
        mark = page.marks[node]
        inside[node] = mark == "main" or (mark != "other" and (
            page.tags[node] in MAIN_TAGS and mark is None or inside[page.parents[node]]))
        if inside[node] and node in page.texts:
            at = node
            while at >= 0 and not labels[at]:
                labels[at], at = 1, page.parents[at]
    return labels


def lay_out(main: list[str], other: list[str], chance: random.Random) -> str:
    """A made-up page: ``main`` as its article, words of ``main`` and ``other`` as everything around it."""
    words = " ".join(main + other).split() or ["text"]
    some = lambda low, high: entities.escape(" ".join(chance.choices(words, k=chance.randint(low, high))))
    links = lambda n: "".join(f'<li><a href="#">{some(1, 3)}</a></li>' for _ in range(n))
    paragraphs = lambda n, low, high: "".join(f"<p>{some(low, high)}</p>" for _ in range(n))

    def box(tags: str, names: str, inner: str) -> str:
        tag = chance.choice(tags.split())
        name = f' {chance.choice(("class", "id"))}="{chance.choice(names.split())}"' if tag in ("div", "section") or chance.random() < 0.5 else ""
        return f'<{tag}{name} data-training-label="other">{inner}</{tag}>'

    around = [
        lambda: box("nav div", "menu nav main-nav navbar breadcrumb", f"<ul>{links(chance.randint(3, 9))}</ul>"),
        lambda: box("header div", "header site-header masthead", f"<h2>{some(1, 4)}</h2><p>{some(2, 9)}</p>"),
        lambda: box("aside div", "sidebar widget related", f"<h3>{some(1, 3)}</h3>{paragraphs(chance.randint(1, 3), 5, 40)}"),
        lambda: box("div section", "ad ads advert promo sponsored banner", some(3, 30)),
        lambda: box("div section", "cookie-notice notice consent alert popup", f"<p>{some(5, 30)}</p>"),
        lambda: box("form div", "newsletter search-form subscribe login", f"<label>{some(1, 4)}</label><button>{some(1, 2)}</button>"),
        lambda: box("div section", "share social related recommended", f"<ul>{links(chance.randint(2, 6))}</ul>")]
    ending = [
        lambda: box("section div", "comments comment-list discussion replies",
                    "".join(f'<div class="comment">{paragraphs(1, 4, 60)}</div>' for _ in range(chance.randint(1, 5)))),
        lambda: box("footer div", "footer site-footer copyright", f"<p>{some(3, 25)}</p>"), *around[2:]]
    pick = lambda choices, n: [make() for make in chance.sample(choices, chance.randint(0, n))]
    wrap = lambda text: chance.choice(["<p>{}</p>"] * 7 + ["<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<h2>{}</h2>", "<div>{}</div>"]).format(text)
    short = chance.random() < 0.3
    body = [wrap(some(1, 9) if short or chance.random() < 0.15 else entities.escape(text)) for text in main] or [paragraphs(2, 1, 60)]
    body[0] = f"<h1>{some(2, 9)}</h1>{body[0]}"
    for extra in pick(around[2:], 2):
        body.insert(chance.randint(1, len(body)), extra)
    tag, name = chance.choice([("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"), ("section", "story"),
                               ("div", "main-content"), ("div", "entry text"), ("div", "")])
    inner = "".join(body + (pick(ending[:1], 1)))
    article = f'<{tag} class="{name}" data-training-label="main">{inner}</{tag}>'
    return "<body>" + "".join([*pick(around, 4), article, *pick(ending, 4)]) + "</body>"


def training_nodes(pages: DataFrame) -> DataFrame:
    """Features and label of the nodes of a sample of ``pages`` and of layouts made from it."""
    def examples(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for key, source in zip(part["place"], part["source"]):
                page = Page(source)
                labels, chance = node_labels(page), random.Random(int(key))
                main = [text for node, text in page.texts.items() if labels[node]]
                other = [text for node, text in page.texts.items() if not labels[node]]
                made = [Page(lay_out(chance.sample(main, min(len(main), chance.randint(1, chance.choice((2, 12))))), other, chance)) for _ in range(LAYOUTS)]
                for each in ([page] if main else []) + made:
                    yield pd.DataFrame({"features": list(node_features(each)), "label": node_labels(each)})

    sample = (pages.select(F.xxhash64("page_id").alias("place"), text_or_empty("html").alias("source"))
              .orderBy("place", "source").limit(TRAINING_PAGES))
    return sample.repartition(8, "place").mapInPandas(examples, "features array<double>, label double")


class Trees:
    """Boosted trees as arrays, applied to many nodes at once."""

    def __init__(self, nodes: pd.DataFrame, weights: dict[int, float]):
        self.trees = []
        for tree, rows in nodes.groupby("treeID"):
            rows = rows.sort_values("id")
            self.trees.append((weights[tree], *(rows[name].to_numpy() for name in ("feature", "threshold", "left", "right", "prediction"))))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(features)), np.arange(len(features))
        for weight, feature, threshold, left, right, prediction in self.trees:
            at = np.zeros(len(features), int)
            for _ in range(TREE_DEPTH):
                inner = left[at] >= 0
                lower = features[every, np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(inner, np.where(lower, left[at], right[at]), at)
            total += weight * prediction[at]
        return 2 * total


def fit(pages: DataFrame) -> Trees:
    """Train on a sample of ``pages`` (page_id, html) and read the trees back from the saved model.

    Without a page that has text there is nothing to learn from, and the model has no trees.
    """
    spark = pages.sparkSession
    nodes = written(training_nodes(pages), "html-nodes").select(array_to_vector("features").alias("features"), "label")
    if nodes.isEmpty():
        return Trees(pd.DataFrame({"treeID": []}), {})
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=7).fit(nodes)
    path = new_run_dir(spark, "html-model")
    model.save(path)
    saved = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", F.col("nodeData.split.featureIndex").alias("feature"),
        F.expr("try_element_at(nodeData.split.leftCategoriesOrThreshold, 1)").alias("threshold"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"), "nodeData.prediction")
    return Trees(saved.toPandas(), dict(enumerate(model.treeWeights)))


def main_texts(page: Page, log_odds: np.ndarray) -> list[str]:
    """The texts of the most likely choice of nodes that doesn't contradict itself.

    Nothing is kept below a dropped element, and a kept element keeps at least one text.
    """
    odds = log_odds.tolist()
    below, best, best_child = [0.0] * len(odds), [-math.inf] * len(odds), [0] * len(odds)
    for node in range(len(odds) - 1, -1, -1):
        if node not in page.texts:  # with the best choice below it, against dropping it all
            odds[node] += below[node] or best[node]
        parent = page.parents[node]
        if node and odds[node] > 0:
            below[parent] += odds[node]
        if node and odds[node] >= best[parent]:
            best[parent], best_child[parent] = odds[node], node
    kept = [odds[0] > 0] * len(odds)
    for node in range(1, len(odds)):
        parent = page.parents[node]
        kept[node] = kept[parent] and (odds[node] > 0 or not below[parent] and node == best_child[parent])
    return [text for node, text in page.texts.items() if kept[node]]


def with_main_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """``pages`` with ``text``: its main blocks in page order, two line breaks apart.

    Null, empty and boilerplate-only pages have empty text.
    """
    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            found = []
            for start in range(0, len(part), 200):
                parsed = [Page(source or "") for source in part.iloc[start:start + 200]]
                ends = np.cumsum([len(page.tags) for page in parsed])
                odds = trees.log_odds(np.concatenate([node_features(page) for page in parsed]))
                found += ["\n\n".join(main_texts(page, some)) for page, some in zip(parsed, np.split(odds, ends[:-1]))]
            yield pd.Series(found, dtype=object)

    return pages.withColumn("text", extract(F.col("html")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return (with_main_text(pages, fit(pages))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
