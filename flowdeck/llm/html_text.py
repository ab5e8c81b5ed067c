"""Main text of web pages, with a recurrent labeller of page blocks.

A page is split into its text blocks in order, each with the path of tags,
classes and ids above it.  A bidirectional LSTM reads the whole sequence and
labels every block as main text or not, so a block is judged with all that
comes before and after it.  Each block is a vector of hashed path names,
hashed words and a few figures (length, share of link text).

The network is small and is trained in seconds on pages built from labelled
parts: menus, headers, notices, adverts, forms, comments, sidebars and footers
around articles, in the mark-up that sites commonly use.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.llm.words import text_slices

PATH_SIZE, WORD_SIZE, FIGURES, HIDDEN = 160, 32, 5, 16
#: Blocks read at once; a longer page is read in stretches of so many, each from the state that the one before it left.
STRETCH = 4096

#: Comments, tags and declarations.  A quote opens a value after an equals sign only.  What is never closed ends with the page, so no character is looked at twice.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe")}
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that a new tag of the same group ends when they were left open.
_ENDED_BY = {name: frozenset(group.split()) for group in ("p h1 h2 h3 h4 h5 h6", "li", "td th", "tr", "dt dd", "option") for name in group.split()}


def _bucket(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def blocks(page: str | None) -> list[tuple[str, tuple[str, ...], int]]:
    """(text, names above it, characters inside links) of each block with text, in page order.

    Character references are decoded, white space runs become one space.
    """
    page = page or ""
    out: list[tuple[str, tuple[str, ...], int]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = in_link = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, tuple(name for tag, names in stack for name in (tag, *names)), min(linked, len(text))))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    while match := _TOKEN.search(page, at):
        take(page[at : match.start()])
        at = match.end()
        ending, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "svg" and attributes.endswith("/"):  # a drawing without content
            continue
        if tag in _RAW and not ending:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in _INLINE:
            in_link = 0 if tag == "a" and ending else 1 if tag == "a" else in_link
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        in_link = 0
        if ending:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in _VOID:
            if stack and stack[-1][0] in _ENDED_BY.get(tag, ()) or stack and stack[-1][0] == "p":
                stack.pop()
            names = tuple(f".{word}" for found in _NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower()) if word) if attributes else ()
            stack.append((tag, names))
    take(page[at:])
    close()
    return out


def vectors(page: list[tuple[str, tuple[str, ...], int]]) -> np.ndarray:
    """One row for each block: hashed path names, hashed words, figures."""
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + FIGURES), dtype=np.float32)
    seen: dict[tuple[str, ...], list[int]] = {}
    for row, (text, path, linked) in enumerate(page):
        if path not in seen:
            seen[path] = [_bucket(name, PATH_SIZE) for name in path if name not in ("html", "body")]
        out[row, seen[path]] = 1
        words = [_bucket(word, WORD_SIZE) for word in text.lower().split(" ")]
        # Many words weigh less each, so that long blocks do not drown the other features.
        out[row, PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(words, minlength=WORD_SIZE) * (0.3 * min(1, (12 / len(words)) ** 0.5))
        size = len(text)
        out[row, -FIGURES:] = min(np.log1p(size) / 6, 2), linked / size, size < 25, text[-1] in ".!?", 1
    return out


class Labeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, rng: np.random.Generator) -> None:
        size = PATH_SIZE + WORD_SIZE + FIGURES
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            f"{name}{way}": value for way in (0, 1) for name, value in (("x", scale(size, 4 * HIDDEN)), ("h", scale(HIDDEN, 4 * HIDDEN)), ("b", np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)))
        } | {"out": scale(2 * HIDDEN, 1)[:, 0], "bias": np.zeros(1, dtype=np.float32)}

    def _pass(self, x: np.ndarray, real: np.ndarray, way: int, start: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, list, tuple[np.ndarray, np.ndarray]]:
        """States along one direction, what the slopes need, and the state at the end; padding keeps the state at zero."""
        steps, rows, _ = x.shape
        gates_in = x @ self.weights[f"x{way}"] + self.weights[f"b{way}"]
        h, c = start or (np.zeros((rows, HIDDEN), dtype=np.float32),) * 2
        states, kept = np.zeros((steps, rows, HIDDEN), dtype=np.float32), []
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            z = gates_in[t] + h @ self.weights[f"h{way}"]
            sig = 1 / (1 + np.exp(-np.clip(z[:, : 3 * HIDDEN], -30, 30)))
            i, f, o = np.split(sig, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            before, c = c, (f * c + i * g) * real[t][:, None]
            squashed = np.tanh(c)
            kept.append((t, h, before, i, f, o, g, squashed))
            h = o * squashed * real[t][:, None]
            states[t] = h
        return states, kept, (h, c)

    def scores(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        """P(main text) for blocks (steps, pages, features); ``real`` marks those that are no padding."""
        both = np.concatenate([self._pass(x, real, way)[0] for way in (0, 1)], axis=2)
        return 1 / (1 + np.exp(-np.clip(both @ self.weights["out"] + self.weights["bias"], -30, 30)))

    def page_scores(self, page: list[tuple[str, tuple[str, ...], int]]) -> np.ndarray:
        """P(main text) for the blocks of one page of any length."""
        raw = np.full(len(page), self.weights["bias"][0])
        for way in (0, 1):
            state = None
            for at in range(0, len(page), STRETCH)[:: 1 - 2 * way]:
                x = vectors(page[at : at + STRETCH])[:, None]
                states, _, state = self._pass(x, np.ones(x.shape[:2], dtype=np.float32), way, state)
                raw[at : at + len(x)] += states[:, 0] @ self.weights["out"][way * HIDDEN : (way + 1) * HIDDEN]
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log-loss."""
        passes = [self._pass(x, real, way) for way in (0, 1)]
        both = np.concatenate([states for states, _, _ in passes], axis=2)
        p = 1 / (1 + np.exp(-np.clip(both @ self.weights["out"] + self.weights["bias"], -30, 30)))
        error = (p - labels) * real / real.sum()
        slopes = {"out": np.einsum("tr,trh->h", error, both), "bias": error.sum(keepdims=True).reshape(1)}
        for way, (_, kept, _) in enumerate(passes):
            by_state = error[:, :, None] * self.weights["out"][way * HIDDEN : (way + 1) * HIDDEN]
            recurrent = self.weights[f"h{way}"]
            dh = dc = np.zeros_like(by_state[0])
            by_gate, by_h = np.zeros((*x.shape[:2], 4 * HIDDEN), dtype=np.float32), np.zeros_like(recurrent)
            for t, h, before, i, f, o, g, squashed in reversed(kept):
                dh = (dh + by_state[t]) * real[t][:, None]
                dc = (dc + dh * o * (1 - squashed**2)) * real[t][:, None]
                dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                by_gate[t] = dz
                by_h += h.T @ dz
                dh, dc = dz @ recurrent.T, dc * f
            slopes |= {f"x{way}": np.einsum("trd,trg->dg", x, by_gate, optimize=True), f"h{way}": by_h, f"b{way}": by_gate.sum(axis=(0, 1))}
        return slopes


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(len(p) for p in pages)
    x = np.zeros((steps, len(pages), pages[0].shape[1]), dtype=np.float32)
    real = np.zeros((steps, len(pages)), dtype=np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], real[: len(page), k] = page, 1
    return x, real


#: Parts around an article: tags and names that mark them, and phrases found in them.
SURROUNDINGS = {
    "menu": ("nav|ul.menu|div.navigation|div.navbar|ul.nav|div.breadcrumb|div.topnav|div#menu", "Home|About us|Contact|News|Products|Log in|Sitemap"),
    "header": ("header|div.header|div#header|div.masthead|div.site-header|div.branding|div.top-bar", "Welcome|Search|The daily site|Sign in"),
    "notice": ("div.cookie-notice|div.cookie-banner|div.consent|div.notice|div.gdpr|div.alert|div.popup|section.notice", "We use cookies to improve this site.|Accept all|By going on you agree to our terms.|Please turn off your ad blocker."),
    "advert": ("div.ad|div.ads|div.advert|div.advertisement|div.sponsored|div.promo|div.banner|aside.ad|div#ad-slot|ins.adsbygoogle", "Buy now|Advertisement|Best price today.|Sponsored|Click here to win."),
    "form": ("form|form.newsletter|div.subscribe|form.search|div.signup|form#login|div.newsletter", "Subscribe to our newsletter|Your email|Send|Enter your name|I agree"),
    "sidebar": ("aside|div.sidebar|div#sidebar|div.widget|div.related|aside.related-posts|div.recommended|div.share|div.social|div.tags|section.related", "Related articles|Most read|Share this|Popular posts|Tags"),
    "comments": ("div.comments|section.comments|div#comments|ol.comment-list|div.comment|div#disqus-thread|section.responses|div.replies", "Great article, thanks for sharing!|Reply|I do not agree with this at all.|3 comments|Posted by a reader"),
    "footer": ("footer|div.footer|div#footer|div.site-footer|footer.bottom|div.copyright|div.legal", "Copyright 2024|All rights reserved.|Privacy policy|Imprint|&copy; The site"),
}
#: What holds an article.
CONTAINERS = "article|main|div.content|div.article|div.post|div.entry-content|div.post-content|div.story|div#content|div.article-body|section.article|article.post|main#main|div.text|body"


def example_page(rng: np.random.Generator) -> tuple[str, list[bool]]:
    """An invented page and, for each of its blocks, whether it is main text."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    word = lambda: "".join(pick("bcdfghlmnprstv") + pick("aeiou") for _ in range(rng.integers(1, 5)))
    prose = lambda low, high: " ".join(word() for _ in range(rng.integers(low, high))).capitalize() + pick([".", ".", ".", "!", "?", ""])
    markup, labels = ["<html><head><title>Page</title></head><body>"], []

    def element(kind: str) -> tuple[str, str]:
        tag, sign, name = re.fullmatch(r"(\w+)([.#]?)(.*)", kind).groups()
        return (f'<{tag} {"id" if sign == "#" else "class"}="{name}">' if sign else f"<{tag}>"), f"</{tag}>"

    def around(kind: str) -> None:
        places, phrases = (x.split("|") for x in SURROUNDINGS[kind])
        start, end = element(pick(places))
        markup.append(start)
        for _ in range(rng.integers(1, 9 if kind in ("menu", "comments", "sidebar") else 4)):
            text = pick(phrases) if rng.random() < 0.4 else prose(1, 4) if kind == "menu" else prose(2, 30)
            inner = pick(["li", "li", "div", "p"]) if kind in ("menu", "sidebar", "footer") else pick(["p", "div", "span", "h3"])
            text = f'<a href="/x">{text}</a>' if rng.random() < (0.9 if kind == "menu" else 0.3) else text
            markup.append(f"<div><{inner}>{text}</{inner}></div>" if inner == "span" else f"<{inner}>{text}</{inner}>")
            labels.append(False)
        markup.append(end)

    before = [k for k in ("header", "menu", "notice", "advert", "sidebar", "form") if rng.random() < 0.5]
    after = [k for k in ("advert", "sidebar", "comments", "form", "notice", "menu", "footer") if rng.random() < 0.5]
    for kind in before:
        around(kind)
    container = pick(CONTAINERS.split("|"))
    start, end = ("", "") if container == "body" else element(container)
    markup.append(start)
    for k in range(rng.integers(1, 20)):
        tag = pick(["h1", "h2"]) if k == 0 and rng.random() < 0.8 else pick(["p"] * 12 + ["h2", "li", "blockquote", "pre", "div"])
        text = prose(2, 9) if tag[0] == "h" else prose(1, 6) if rng.random() < 0.25 else prose(6, 90)
        text = f'<a href="/y">{text}</a>' if rng.random() < 0.04 else f"<b>{text}" if rng.random() < 0.1 else text
        markup.append(f"<{tag}>{text}" + (f"</{tag}>" if tag != "p" or rng.random() < 0.9 else ""))
        labels.append(True)
        if rng.random() < 0.04:
            around(pick(["advert", "sidebar", "form"]))
    markup.append(end)
    for kind in after:
        around(kind)
    return "".join(markup), labels


def train(pages: int = 800, rounds: int = 7, seed: int = 3) -> Labeller:
    """A labeller fitted to invented example pages (Adam on the log-loss)."""
    rng = np.random.default_rng(seed)
    examples = []
    for _ in range(pages):
        page, labels = example_page(rng)
        found = blocks(page)
        if len(found) == len(labels):
            examples.append((vectors(found), np.array(labels, dtype=np.float32)))
    model = Labeller(rng)
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(examples))
        for part in np.array_split(order, len(order) // 32 + 1):
            chosen = [examples[k] for k in part]
            x, real = _batch([v for v, _ in chosen])
            labels = np.zeros_like(real)
            for k, (_, y) in enumerate(chosen):
                labels[: len(y), k] = y
            step += 1
            for name, slope in model.gradients(x, real, labels).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                model.weights[name] = model.weights[name] - 0.01 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)
    return model


def main_texts(model: Labeller, pages: list[str | None], most_cells: int = 40_000) -> list[str]:
    """The main text of each page: its main blocks, joined by line breaks."""
    split = [blocks(page) for page in pages]
    main = [model.page_scores(found) >= 0.5 if len(found) > STRETCH else np.zeros(len(found), dtype=bool) for found in split]
    waiting = sorted(((len(found), k) for k, found in enumerate(split) if 0 < len(found) <= STRETCH), reverse=True)
    while waiting:
        together = max(1, most_cells // waiting[0][0])
        chosen, waiting = waiting[:together], waiting[together:]
        scores = model.scores(*_batch([vectors(split[k]) for _, k in chosen]))
        for column, (n, k) in enumerate(chosen):
            main[k] = scores[:n, column] >= 0.5
    return ["\n".join(text for (text, _, _), keep in zip(found, kept, strict=True) if keep) for found, kept in zip(split, main, strict=True)]


def extract_text(pages: DataFrame, html_col: str = "html", carry: tuple[str, ...] = ("page_id", "url"), model: Labeller | None = None) -> DataFrame:
    """The ``carry`` columns of each page with ``text``, its main text (empty if none).

    A null or empty page has no text.  Repeated rows are pages of their own.
    """
    model = model or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = main_texts(model, batch.column("html").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = pages.select(F.struct(*[F.col(c) for c in carry]).alias("row"), F.col(html_col).alias("html"))
    found = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return found.select(*[F.col("row")[c].alias(c) for c in carry], "text")
