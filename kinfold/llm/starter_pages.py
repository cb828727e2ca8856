"""Synthetic labelled pages for bootstrapping a content model when no labelled data is available yet.

Each page wraps a known article in a random layout that uses semantic tags, descriptive class names, both or neither.
The text is filler because the model ignores the actual words, apart from a few boilerplate phrases.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinfold.llm.main_text import BLOCK_SEPARATOR
from kinfold.llm.page_features import ARTICLE_KEYWORDS, BOILERPLATE_KEYWORDS

_KEYWORDS_BY_SECTION = {
    **BOILERPLATE_KEYWORDS,
    "article": ARTICLE_KEYWORDS,
    "frame": "columns container content grid layout main page wrapper",
}
_SEMANTIC_TAGS = {
    "comments": "section div aside",
    "advert": "div div aside p",
    "notice": "div div dialog p section",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "article": "article article main section",
    "frame": "div div main",
}
_WORDS = "a an el de la of to und lorem ipsum dolor amet tempor aliqua veniam nostrud voluptate consectetur".split()


def generate_synthetic_pages(
    spark: SparkSession, n_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate `n_rows` HTML pages, each labelled with its main text."""
    pages = [
        _PageGenerator(Random(f"{seed} {index}")).page() for index in range(n_rows)
    ]
    return spark.createDataFrame(pa.table(list(zip(*pages)), ["html", "text"]))


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self._chance = rng
        self._semantic, self._named = rng.choice(
            [(1, 0), (1, 1), (0, 1), (0, 0), (0.5, 0.5)]
        )
        self._clutter = rng.choice([0.15, 0.4, 0.7])
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        if self._happens(0.02):
            return self._several(
                lambda: self._content("", 60), 2
            ), BLOCK_SEPARATOR.join(self._main_text)
        is_table_layout = self._happens(0.12)
        article = (
            self._article(boxed=self._happens(0.3 if is_table_layout else 0.92))
            if self._happens(0.95)
            else ""
        )
        main_column = (
            self._some(self._menu, self._advert)
            + article
            + self._some(self._links, self._comments, self._form)
        )
        columns = [
            self._some(self._sidebar),
            self._maybe_box("frame", main_column),
            self._some(self._sidebar),
        ]
        if is_table_layout:
            cells = [self._pick(columns[0], self._several(self._link, 8)), *columns[1:]]
            footer_row = self._pick("", f"<tr><td>{self._words(12, '&copy;')}")
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in cells),
                footer_row,
                "</table>",
            ]
        top = (
            self._some(self._notice)
            + self._pick(self._header, self._menu)()
            + self._some(self._advert, self._form)
        )
        bottom = self._some(
            self._advert, self._comments
        ) + self._footer() * self._happens(0.9)
        bottom += self._some(self._notice)
        body = self._maybe_box(
            "frame", top + self._maybe_box("frame", "".join(columns)) + bottom
        )
        body = self._pick(
            *[body] * 15,
            "".join(columns),
            "".join(columns),
            article,
            f"<form>{body}</form>",
            f'<div class="sidebar-layout">{body}</div>',
        )
        return f"<html><body>{body}</body></html>", BLOCK_SEPARATOR.join(
            self._main_text
        )

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _pick(self, *options):
        return self._chance.choice(options)

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self._happens(self._clutter)
        )

    def _several(self, builder: Callable[[], str], max_repeats: int) -> str:
        return "".join(builder() for _ in range(self._chance.randint(1, max_repeats)))

    def _words(self, max_words: int, prefix: str = "") -> str:
        words = " ".join(
            self._chance.choices(_WORDS, k=self._chance.randint(1, max_words))
        )
        return f"{prefix} {words}" if prefix and self._happens(0.5) else words

    def _box(self, section: str, inner_html: str, *, named: bool = False) -> str:
        tag = (
            self._pick(*_SEMANTIC_TAGS[section].split())
            if self._happens(self._semantic)
            else "div"
        )
        tag = "div" if tag == "p" and "<p" in inner_html else tag
        css_class = (
            self._pick(*_KEYWORDS_BY_SECTION[section].split())
            if named or self._happens(self._named)
            else "x7"
        )
        return f'<{tag} class="{css_class}{self._pick("", "", "", "-box", "-content" * (css_class != "x7"))}">{inner_html}</{tag}>'

    def _maybe_box(self, section: str, inner_html: str) -> str:
        return self._box(section, inner_html) if self._happens(0.4) else inner_html

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(max_words)}</a> '

    def _link_list(self, max_words: int) -> str:
        return (
            "<ul>"
            + self._several(lambda: f"<li>{self._link(max_words)}</li>", 7)
            + "</ul>"
        )

    def _prose(self, max_words: int, prefix: str = "") -> str:
        return self._pick("{}", "<p>{}</p>").format(self._words(max_words, prefix))

    def _menu(self) -> str:
        return self._box(
            "menu", self._pick(self._link_list(2), self._several(self._link, 8))
        )

    def _links(self) -> str:
        title = self._pick(
            "", f"<h3>{self._words(2, self._pick('Related', 'Share'))}</h3>"
        )
        return self._box(
            "sidebar",
            title + self._pick(self._link_list(9), self._several(self._link, 5)),
        )

    def _header(self) -> str:
        site_name = self._pick("<h1>{}</h1>", "<div>{}</div>", "{}").format(
            self._pick(self._link(), self._words(3))
        )
        return self._box(
            "header",
            site_name + self._some(lambda: self._prose(12), self._form) + self._menu(),
        )

    def _footer(self) -> str:
        return self._box(
            "footer",
            self._some(self._menu)
            + self._several(lambda: self._prose(30, "&copy;"), 2),
        )

    def _advert(self, *, named: bool = False) -> str:
        return self._box(
            "advert",
            self._pick(self._prose(30), self._prose(9, "Sponsored"), self._link(9)),
            named=named,
        )

    def _notice(self, *, named: bool = False) -> str:
        return self._box(
            "notice",
            self._prose(40, "cookies") + self._pick("", "<button>OK</button>"),
            named=named,
        )

    def _form(self) -> str:
        return f"<form>{self._prose(20, 'Subscribe')}<label>Name</label><input><button>Send</button></form>"

    def _sidebar(self) -> str:
        def build_widget() -> str:
            return f"<h3>{self._words(3)}</h3>" + self._pick(
                self._link_list(8), self._prose(50) + self._link()
            )

        return self._box(
            "sidebar",
            self._several(lambda: self._maybe_box("sidebar", build_widget()), 3),
        )

    def _comments(self, *, named: bool = False) -> str:
        comment_template = self._pick(
            "<div>{}</div>",
            "<article>{}</article>",
            "<li>{}</li>",
            self._box("comments", "<p>{}"),
        )
        author_template = self._pick(
            "<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", '<a href="/">{}</a>'
        )

        def build_comment() -> str:
            return comment_template.format(
                author_template.format(self._words(2))
                + self._several(lambda: f"<p>{self._words(70)}</p>", 2)
            )

        title = self._pick(
            "",
            f"<h2>{self._words(2, 'Comments')}</h2>",
            f"<h3>{self._words(2, 'Comments')}</h3>",
        )
        return self._box(
            "comments", title + self._several(build_comment, 7), named=named
        )

    def _content(self, tag: str, max_words: int) -> str:
        """Generate and record a main text block, occasionally including a link or a boilerplate phrase."""
        text = self._words(max_words, "share" * self._happens(0.05))
        link_text = self._words(4) * self._happens(0.12)
        self._main_text.append(f"{text} {link_text}".strip())
        inner_html = text + f' <a href="/">{link_text}</a>' * bool(link_text)
        return f"<{tag}>{inner_html}</{tag}>" if tag else f"{inner_html}<hr>"

    def _article(self, *, boxed: bool) -> str:
        paragraph_tag = self._pick(*["p"] * 8, "div", "")
        max_words = self._pick(4, 30, 90, 90, 200)

        def build_boilerplate() -> str:
            banner = self._pick(self._advert, self._advert, self._notice)(named=True)
            return self._pick(
                banner,
                banner,
                self._links(),
                self._form(),
                f"<aside>{self._prose(40)}</aside>",
            )

        def build_table_row() -> str:
            return (
                "<tr>"
                + self._several(
                    lambda: self._content(self._pick("td", "td", "th"), 4), 3
                )
                + "</tr>"
            )

        def build_block() -> str:
            return self._pick(
                *[lambda: self._content(paragraph_tag, max_words)] * 14,
                *[
                    lambda: self._content(
                        self._pick("h2", "h2", "h3", "h4", "pre", "blockquote"), 9
                    )
                ]
                * 3,
                lambda: "<{0}>{1}</{0}>".format(
                    self._pick("ul", "ol"),
                    self._several(lambda: self._content("li", 14), 5),
                ),
                lambda: f"<blockquote>{self._content('p', 40)}</blockquote>",
                lambda: f"<figure><img>{self._content('figcaption', 12)}</figure>",
                lambda: f"<table>{self._several(build_table_row, 3)}</table>",
                lambda: f"<dl>{self._content('dt', 3)}{self._content('dd', 20)}</dl>",
                *[lambda: self._some(build_boilerplate)] * 4,
            )()

        def build_section(depth: int) -> str:
            heading = self._content(f"h{depth + 2}", 6) if has_headings else ""
            subsections = (
                self._several(lambda: build_section(depth + 1), 6)
                if not depth and self._happens(0.15)
                else ""
            )
            return section_template.format(
                heading + (subsections or self._several(build_block, 4))
            )

        title = (
            self._content(self._pick(*["h1"] * 6, "h2"), 12)
            if self._happens(0.9)
            else ""
        )
        title = self._box("header", title) if title and self._happens(0.2) else title
        section_template = self._pick(
            "{}", "{}", "<section>{}</section>", "<div>{}</div>"
        )
        has_headings = self._happens(0.5)
        has_sections = self._happens(0.85)
        body = (
            self._content(paragraph_tag, max_words)
            if not has_sections or self._happens(0.8)
            else ""
        )
        body += self._several(lambda: build_section(0), 5) if has_sections else ""
        body = self._box("article", body) if self._happens(0.25) else body
        footer = (
            self._some(self._footer, lambda: self._comments(named=True))
            if self._happens(0.3)
            else ""
        )
        return (
            self._box("article", title + body + footer)
            if boxed
            else title + body + footer
        )
