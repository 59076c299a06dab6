"""Extract the main text of web pages with a recurrent block labeller.

A page becomes a sequence of text blocks.  A bidirectional LSTM in numpy reads
each block's tag path and words, so that every block is judged in the light of
all others, and keeps those that belong to the article.

No page comes with labels.  The labeller is trained on pages composed for the
purpose: texts of a bounded sample of the table's own pages are laid out anew in
many common designs, where it is known which part is the article.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.html_blocks import FEATURES, PATHS, WORDS, Block, blocks_of, describe
from tillwise.llm.words import text_batches
from tillwise.session import ship_code

SAMPLE = 300  # pages whose texts are laid out anew for training
COMPOSED = 3000  # pages composed from them
HIDDEN = 12

# Openings of an article's element, as found in common page designs.
ARTICLES = (
    "<article>", "<article>", "<article>", '<article class="post">', "<main>", '<main id="content">', '<div class="content">',
    '<div id="main-content">', '<div class="post-body">', '<div class="entry-content">', '<section class="article-text">',
    '<div class="story">', '<div id="article">', '<div role="main">', '<div class="page-text">',
)
# Openings of everything else: menus, headers, footers, sidebars, notices, adverts, forms and comments.
OTHERS = (
    "<nav>", '<nav class="menu">', '<div class="nav">', '<ul class="menu">', '<div id="navigation">', '<div class="breadcrumbs">',
    "<header>", '<header class="site-header">', '<div class="header">', '<div id="top-bar">', '<div class="masthead">',
    "<footer>", '<footer class="site-footer">', '<div class="footer">', '<div id="copyright">', '<div class="legal">',
    "<aside>", '<aside class="sidebar">', '<div class="sidebar">', '<div id="related">', '<div class="widget">', '<div class="recommended">',
    '<div class="cookie-notice">', '<div class="notice">', '<div id="consent-banner">', '<div class="alert">', '<div role="alert">', '<div class="popup modal">',
    '<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="banner">', '<div class="sponsored">', '<div class="promo">',
    "<form>", '<form class="search">', '<form class="newsletter subscribe">', '<div class="newsletter">', '<div class="sign-up">', '<div class="login">', '<div class="share social">',
    '<div class="comments">', '<section id="comments">', '<section class="comments">', '<ol class="comment-list">', '<div class="comment">', '<div class="discussion replies">',
)
KEEP = " data-keep"


def _closed(opening: str) -> str:
    return "</" + opening[1:].split()[0].rstrip(">") + ">"


def compose(texts: list[str], rng: random.Random) -> str:
    """A page in a random design; the article's element carries ``KEEP``."""

    def passage(short: bool) -> str:
        words = rng.choice(texts).split()
        return " ".join(words[: rng.randint(1, 6) if short else rng.randint(1, 80)])

    def other() -> str:
        opening = rng.choice(OTHERS)
        n, style = rng.randint(1, 5), rng.random()
        if opening.startswith(("<nav", "<ul", "<ol")) or style < 0.2:
            inner = "".join(f'<li><a href="/x">{passage(True)}</a></li>' for _ in range(n))
            inner = inner if opening.startswith(("<ul", "<ol")) else f"<ul>{inner}</ul>"
        elif opening.startswith("<form"):
            inner = f"<label>{passage(True)}</label><input><button>{passage(True)}</button>"
        elif style < 0.6:
            inner = passage(style < 0.4)
        else:
            inner = "".join(f"<p>{passage(False)}</p>" for _ in range(n))
        return opening + inner + _closed(opening)

    opening = rng.choice(ARTICLES)
    body = [f"<{(h := rng.choice(('h1', 'h1', 'h2')))}>{passage(True)}</{h}>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.8:
            body.append(f"<p>{passage(kind < 0.15)}</p>")
        elif kind < 0.88:
            body.append("<ul>" + "".join(f"<li>{passage(kind < 0.85)}</li>" for _ in range(3)) + "</ul>")
        else:
            body.append(rng.choice(("<blockquote>{}</blockquote>", "<h3>{}</h3>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<div>{}</div>")).format(passage(kind < 0.94)))
    if rng.random() < 0.35:
        body.insert(rng.randint(0, len(body)), other())
    article = opening[:-1] + KEEP + ">" + "".join(body) + _closed(opening)
    before, after = ("".join(other() for _ in range(rng.randint(0, 4))) for _ in range(2))
    if rng.random() < 0.08:  # an old design: a table with the menu in one cell and the article in another
        links = rng.choice(("", "<br>", " | ")).join(f'<a href="/x">{passage(True)}</a>' for _ in range(rng.randint(1, 6)))
        article = f"<table><tr><td>{links}</td><td{KEEP}>{''.join(body)}</td></tr></table>"
    page = before + article + after
    return f'<body><div class="{rng.choice(("wrapper", "container", "page", "site"))}">{page}</div>' if rng.random() < 0.4 else f"<body>{page}"


def labelled(page: str) -> tuple[list[Block], list[int]]:
    """Blocks of a composed page, and 1 for those of the article.

    The marks are taken out of the paths, so the labeller never sees them.
    """
    blocks, labels = blocks_of(page), []
    others = {tuple(o[1:-1].split(" ", 1)) if " " in o else (o[1:-1], "") for o in OTHERS}
    for block in blocks:
        names = [(n, a.strip()) for n, a in block.path]
        at = next((i for i, (_, a) in enumerate(names) if a.endswith(KEEP.strip())), None)
        labels.append(int(at is not None and not any(x in others and x != ("ul", "") for x in names[at + 1 :])))
        block.path = tuple((n, a.replace(KEEP, "")) for n, a in block.path)
    return blocks, labels


class Labeller:
    """A bidirectional LSTM over the blocks of a page."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.p = {
            "inputs": rng.normal(0, 0.1, (FEATURES, 8 * h)), "bias": np.zeros(8 * h),
            "ahead": rng.normal(0, 0.2, (h, 4 * h)), "back": rng.normal(0, 0.2, (h, 4 * h)),
            "out": rng.normal(0, 0.3, 2 * h), "level": np.zeros(1),
        }
        self.p["bias"][h : 2 * h] = self.p["bias"][5 * h : 6 * h] = 1.0  # remember at first

    @staticmethod
    def padded(pages: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Features, their values, and the page and place of each block."""
        flat = [f for page in pages for f in page]
        features = np.concatenate([np.asarray(f, np.int64) for f in flat])
        sizes = np.array([len(f) for f in flat])
        is_word = (features >= PATHS) & (features < PATHS + WORDS)
        starts = np.append(0, np.cumsum(sizes))[:-1]
        words = np.maximum(1, np.add.reduceat(is_word.astype(float), starts))
        values = np.where(is_word, np.repeat(1 / words, sizes), 1.0)
        page = np.repeat(np.arange(len(pages)), [len(p) for p in pages])
        place = np.concatenate([np.arange(len(p)) for p in pages])
        return features, values, np.stack([page, place]), starts

    def _run(self, x: np.ndarray, mask: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """States along the first axis of ``x`` (places, pages, gates)."""
        h = c = np.zeros((x.shape[1], HIDDEN))
        steps = []
        for t in range(len(x)):
            z = x[t] + h @ weights
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            new = m * (f * c + i * g)
            tanh = np.tanh(new)
            steps.append((h, c, i, f, o, g, tanh, m))
            h, c = m * o * tanh, new
        steps.append((h,))
        return steps

    def forward(self, pages: list[list[list[int]]]):
        features, values, (page, place), starts = self.padded(pages)
        summed = np.add.reduceat(self.p["inputs"][features] * values[:, None], starts) + self.p["bias"]
        x = np.zeros((place.max() + 1, len(pages), 8 * HIDDEN))
        mask = np.zeros(x.shape[:2])
        x[place, page], mask[place, page] = summed, 1.0
        ahead = self._run(x[:, :, : 4 * HIDDEN], mask, self.p["ahead"])
        back = self._run(x[::-1, :, 4 * HIDDEN :], mask[::-1], self.p["back"])
        states = np.concatenate([np.stack([s[0] for s in ahead[1:]]), np.stack([s[0] for s in back[1:]])[::-1]], axis=2)
        scores = states[place, page] @ self.p["out"] + self.p["level"]
        return scores, (features, values, page, place, starts, ahead, back, states, x.shape)

    def _slopes(self, steps: list, of_state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dx, dw = np.zeros((len(of_state), of_state.shape[1], 4 * HIDDEN)), np.zeros_like(weights)
        dh = dc = np.zeros(of_state.shape[1:])
        for t in range(len(of_state) - 1, -1, -1):
            h, c, i, f, o, g, tanh, m = steps[t]
            dh = (dh + of_state[t]) * m
            dc = (dc + dh * o * (1 - tanh**2)) * m
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            dx[t], dw = dz, dw + h.T @ dz
            dh, dc = dz @ weights.T, dc * f
        return dx, dw

    def gradient(self, pages: list[list[list[int]]], labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        scores, (features, values, page, place, starts, ahead, back, states, shape) = self.forward(pages)
        chance = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        loss = float(np.mean(np.logaddexp(0, scores) - labels * scores))
        slope = (chance - labels) / len(labels)
        of_state = np.zeros_like(states)
        of_state[place, page] = slope[:, None] * self.p["out"]
        dx = np.zeros(shape)
        dx[:, :, : 4 * HIDDEN], d_ahead = self._slopes(ahead, of_state[:, :, :HIDDEN], self.p["ahead"])
        turned, d_back = self._slopes(back, of_state[::-1, :, HIDDEN:], self.p["back"])
        dx[:, :, 4 * HIDDEN :] = turned[::-1]
        per_block = dx[place, page]
        inputs = np.zeros_like(self.p["inputs"])
        np.add.at(inputs, features, np.repeat(per_block, np.diff(np.append(starts, len(features))), axis=0) * values[:, None])
        return loss, {
            "inputs": inputs, "bias": per_block.sum(axis=0), "ahead": d_ahead, "back": d_back,
            "out": slope @ states[place, page], "level": slope.sum(keepdims=True),
        }

    def fit(self, pages: list[tuple[list[list[int]], list[int]]], batch: int = 50, rounds: int = 4, rate: float = 0.02) -> float:
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step, loss = 0, 0.0
        for _ in range(rounds):
            for i in range(0, len(pages), batch):
                part = [p for p in pages[i : i + batch] if p[0]]
                step += 1
                loss, slopes = self.gradient([p for p, _ in part], np.concatenate([y for _, y in part]).astype(float))
                for k, g in slopes.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return loss

    def keeps(self, pages: list[list[list[int]]]) -> list[np.ndarray]:
        """Per page, which blocks belong to the article."""
        result: list[np.ndarray] = [np.empty(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:  # pages of similar length together
            group = order[: max(1, min(200, 20_000 // len(pages[order[min(len(order), 200) - 1]])))]
            order = order[len(group) :]
            scores, _ = self.forward([pages[i] for i in group])
            ends = np.cumsum([len(pages[i]) for i in group])
            for i, part in zip(group, np.split(scores > 0, ends[:-1])):
                result[i] = part
        return result


def train(pages: DataFrame, html: str = "html", key: str = "page_id", sample: int = SAMPLE, composed: int = COMPOSED) -> Labeller:
    """A labeller trained on ``composed`` pages with texts of ``sample`` real ones."""
    # Keys are sampled first, so that only the pages of the sample reach the driver.
    rows, order = pages.where(F.col(html).isNotNull()), F.xxhash64(key)
    last = rows.select(order.alias("order")).orderBy("order").limit(sample).agg(F.max("order")).scalar()
    rows = rows.where(order <= last).orderBy(order, key).select(html).limit(sample).collect()
    texts = sorted({block.text for row in rows for block in blocks_of(row[0])}) or ["text"]
    rng, memo = random.Random(0), {}
    data = []
    for _ in range(composed):
        blocks, labels = labelled(compose(texts, rng))
        data.append(([describe(b, memo) for b in blocks], labels))
    labeller = Labeller()
    labeller.fit(data)
    labeller.p = {k: v.astype(np.float32) for k, v in labeller.p.items()}
    return labeller


def main_text(pages: DataFrame, labeller: Labeller, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row of ``pages``: page_id, url, text (kept blocks, one a line) and n_chars.

    Null and empty pages have an empty text.
    """
    ship_code(pages.sparkSession)
    text_batches(pages.sparkSession, 500)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict = {}
        for batch in batches:
            found = [blocks_of(page or "") for page in batch.column(2).to_pylist()]
            kept = labeller.keeps([[describe(b, memo) for b in blocks] for blocks in found])
            texts = ["\n".join(b.text for b, keep in zip(blocks, keeps) if keep) for blocks, keeps in zip(found, kept)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    columns = F.col(key).cast("long"), F.col(url).cast("string"), F.col(html).cast("string")
    return pages.select(*columns).mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return main_text(pages, train(pages))
