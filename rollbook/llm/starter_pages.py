"""Synthetic labelled web pages, used as training data when no hand-labelled pages are available.

Pages follow common layouts and are filled with random words, since the classifier does not use
vocabulary features. Sections are marked with semantic elements, with class names, or not at all.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def generate_synthetic_pages(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages, each with its ``html`` and expected ``main_text``."""
    rng = random.Random(seed)
    html, main_text = zip(*(_PageGenerator(rng).page() for _ in range(count)))
    return spark.createDataFrame(pa.table({"html": html, "main_text": main_text}))


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._marks_furniture = rng.random() < 0.6
        self._marks_article = rng.random() < 0.5
        self._content: list[str] = []

    def page(self) -> tuple[str, str]:
        before = self._some(
            self._masthead, self._menu, self._notice, self._advert, self._sidebar
        )
        article = self._article()
        after = self._some(
            self._comments, self._sidebar, self._advert, self._form, self._footer
        )
        before, after = (
            part if self._chance.random() < 0.85 else "" for part in (before, after)
        )
        return f"<html><body>{before}{article}{after}</body></html>", "\n".join(
            self._content
        )

    def _some(self, *builders) -> str:
        return "".join(build() for build in builders if self._chance.random() < 0.6)

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._chance.random())
        letters = "".join(self._chance.choices(string.ascii_lowercase, k=4 * count))
        return " ".join(letters[i : i + 4] for i in range(0, len(letters), 4))

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self._link(min_words, max_words)}"
            for _ in range(self._chance.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _text(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self._content.append(" ".join(words))
        num_linked = self._chance.randint(0, min(len(words) // 2, 6)) * (
            self._chance.random() < 0.25
        )
        link_text = " ".join(words[:num_linked])
        plain_text = " ".join(words[num_linked:])
        return f'<{tag}><a href="/">{link_text}</a> {plain_text}</{tag}>'

    def _passage(self) -> str:
        block_specs = [
            ("p", 15, 250),
            ("p", 1, 30),
            ("h2", 1, 8),
            ("div", 1, 150),
            ("li", 1, 25),
        ]
        (spec,) = self._chance.choices(block_specs, [6, 3, 1, 2, 1])
        if spec[0] == "li":
            return f"<ul>{''.join(self._text(*spec) for _ in range(3))}</ul>"
        return self._text(*spec)

    def _article(self) -> str:
        if self._chance.random() < 0.04:
            return ""
        parts = [self._text("h1", 1, 16)] if self._chance.random() < 0.85 else []
        if parts and self._marks_article and self._chance.random() < 0.25:
            parts = [f"<header>{parts[0]}<div>{self._words(2, 6)}</div></header>"]
        wrapper = self._chance.choice(["{}", "{}", "{}", "<section>{}</section>"])
        for _ in range(self._chance.choice([1, 2, 3, 5, 8, 13])):
            parts.append(wrapper.format(self._passage()))
            if self._chance.random() < 0.12:
                boilerplate = [
                    self._advert,
                    self._form,
                    self._comments,
                ] * self._marks_furniture
                parts.append(self._chance.choice([self._menu, *boilerplate])())
        nested = f"{parts[0]}<div>{''.join(parts[1:])}</div>"
        body = nested if self._chance.random() < 0.25 else "".join(parts)
        marked = [f"<article>{body}</article>", f'<div class="post">{body}</div>']
        unmarked = [f"<div>{body}</div>"] * 4 + [body]
        return self._chance.choice(marked if self._marks_article else unmarked)

    def _furniture(self, css_class: str, body: str) -> str:
        return (
            f'<div class="{css_class if self._marks_furniture else "box"}">{body}</div>'
        )

    def _masthead(self) -> str:
        tag = self._chance.choice(["h1", "div", "div"])
        name = self._chance.choice([self._link, self._words])(1, 3)
        return self._furniture(
            "header", f"<{tag}>{name}</{tag}><div>{self._words(2, 9)}</div>"
        )

    def _menu(self) -> str:
        inline_links = " | ".join(self._link(1, 3) for _ in range(5))
        return self._furniture(
            "menu", self._chance.choice([self._links(1, 3), inline_links])
        )

    def _notice(self) -> str:
        tag = self._chance.choice(["p", "div"])
        return self._furniture(
            "notice", f"<{tag}>{self._words(6, 35)} {self._link(1, 3)}</{tag}>"
        )

    def _advert(self) -> str:
        return self._furniture(
            "advert", self._chance.choice([self._words, self._link])(3, 20)
        )

    def _sidebar(self) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>"
        blurb = f"<p>{self._words(10, 80)}</p>"
        return self._furniture(
            "sidebar", heading + self._links(2, 10) + self._some(lambda: blurb)
        )

    def _comments(self) -> str:
        posts = (
            f"<div>{self._link(1, 2)} {self._words(1, 4)}</div><p>{self._words(4, 120)}</p>"
            for _ in range(self._chance.randint(1, 3))
        )
        heading = self._some(lambda: f"<h3>{self._words(1, 6)}</h3>")
        return self._furniture("comments", heading + "".join(posts))

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 25)}</p><label>{self._words(1, 2)}</label><input></form>"

    def _footer(self) -> str:
        tag = self._chance.choice(["p", "div"])
        footer_text = f"<{tag}>{self._words(3, 40)}</{tag}>"
        return self._furniture("footer", self._some(self._menu) + footer_text)
