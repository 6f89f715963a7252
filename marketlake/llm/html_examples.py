"""A small labeled dataset of synthetic pages, used when the user provides no training data.

The classifier uses only page structure, so the text is filler. The pages combine the usual components of a news or
blog page in three markup styles: semantic elements, named ``div`` elements, and unnamed ``div`` elements. Some pages
in the last style also have no wrapper around the article, so only word counts and link densities identify it.
"""

from itertools import count
from random import Random

# The opening tag of each page component in each of the three markup styles.
_OPENING_TAGS = {
    "header": ("header", 'div id="header"', "div"),
    "menu": ("nav", 'div class="menu"', "div"),
    "notice": ('div role="dialog"', 'div class="cookie-notice"', "div"),
    "advert": ('div class="ad"', 'div class="sponsored"', "div"),
    "column": ("main", 'div id="content"', "div"),
    "article": ("article", 'div class="post"', "div"),
    "share": ('div class="share"', 'div class="social"', "div"),
    "comments": ('section id="comments"', 'div class="comments"', "div"),
    "sidebar": ("aside", 'div class="sidebar"', "div"),
    "form": ("form", "form", "form"),
    "footer": ("footer", 'div class="footer"', "div"),
}
_UNNAMED_STYLE = 2


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._markup = seed % 3
        self._serial = count()
        self._flat = self._markup == _UNNAMED_STYLE and self._random.random() < 0.4
        self._main: list[str] = []
        self.html = f"<html><body>{self._body()}</body></html>"
        self.main_text = "\n".join(self._main)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [
                f"w{next(self._serial)}",
                *["word"] * (self._random.randint(min_words, max_words) - 1),
            ]
        )

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""

    def _part(self, name: str, content: str, unnamed_probability: float = 0.1) -> str:
        if self._flat and name in ("article", "column"):
            return content
        opening_tag = _OPENING_TAGS[name][
            (
                _UNNAMED_STYLE
                if self._random.random() < unnamed_probability
                else self._markup
            )
        ]
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        return self._random.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _remark(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words) + self._maybe(0.3, f" {self._link(3)}")
        return self._random.choice([text, f"<p>{text}</p>"])

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        text = html = self._words(min_words, max_words)
        if tag in ("p", "li") and self._random.random() < 0.2:
            link_text = self._words(1, 5)
            text = f"{text} {link_text}"
            html = f'{html} <a href="/">{link_text}</a>'
        elif tag in ("p", "h2") and max_words < 15 and self._random.random() < 0.1:
            html = f'<a href="/">{html}</a>'
        self._main.append(text)
        return f"<{tag}>{html}</{tag}>"

    def _article(self) -> str:
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        builder_weights = {
            lambda: self._kept(paragraph_tag, 15, 120): 10,
            lambda: self._kept(paragraph_tag, 1, 14): 5,
            lambda: self._kept("h2", 1, 8): 1,
            lambda: self._kept(self._random.choice(["blockquote", "pre"]), 3, 40): 1,
            lambda: f"<ul>{''.join(self._kept('li', 1, 15) for _ in range(3))}</ul>": 1,
            lambda: (
                self._part("advert", self._remark(1, 25), 0)
                if self._markup != _UNNAMED_STYLE
                else ""
            ): 1,
            lambda: self._part("share", self._links(6), 0.5): 1,
        }
        headline = self._kept("h1", 1, 14) if self._random.random() < 0.9 else ""
        if headline and self._random.random() < 0.2:
            headline = f"<div>{headline}{self._kept('p', 8, 30)}</div>"

        def build_section() -> str:
            first_paragraph = self._kept(paragraph_tag, 1 if headline else 30, 80)
            builders = self._random.choices(
                list(builder_weights),
                list(builder_weights.values()),
                k=self._random.choice([0, 1, 3, 6, 12]),
            )
            return first_paragraph + "".join(builder() for builder in builders)

        sections = "".join(
            f"<div>{build_section()}</div>"
            for _ in range(self._random.choice([0, 0, 0, 1, 3]))
        )
        return self._part("article", headline + (sections or build_section()))

    def _comments(self) -> str:
        entries = (
            f"<div><div>{self._random.choice([self._link(2), self._words(1, 5)])}</div>{self._remark(2, 60)}</div>"
            for _ in range(self._random.randint(1, 4))
        )
        return self._part(
            "comments",
            self._maybe(0.7, f"<h3>{self._words(1, 3)}</h3>") + "".join(entries),
        )

    def _body(self) -> str:
        def build_ad() -> str:
            return self._maybe(0.4, self._part("advert", self._remark(1, 25)))

        main_column = (
            build_ad()
            + self._article()
            + build_ad()
            + self._maybe(0.5, self._comments())
        )
        sidebar = f"<h3>{self._words(1, 3)}</h3>{self._links(9)}{self._maybe(0.5, self._remark(10, 50))}"
        columns = [
            self._part("column", main_column, 0.5),
            self._maybe(0.6, self._part("sidebar", sidebar)),
        ]
        self._random.shuffle(columns)
        site_name = self._maybe(0.3, f"<h1>{self._words(1, 4)}</h1>")
        parts = [
            self._maybe(0.6, self._part("header", site_name + self._remark(1, 10))),
            self._maybe(0.9, self._part("menu", self._links(2))),
            *columns,
            self._maybe(0.3, self._part("form", self._remark(2, 25))),
            self._maybe(
                0.9,
                self._part(
                    "footer", self._maybe(0.5, self._links(3)) + self._remark(3, 40)
                ),
            ),
        ]
        parts.insert(
            self._random.choice([0, len(parts)]),
            self._maybe(0.4, self._part("notice", self._remark(8, 50))),
        )
        return "".join(parts)


def generate_example_pages(num_pages: int = 900) -> list[tuple[str, str]]:
    """Generate a deterministic list of ``(html, main_text)`` rows."""
    return [
        (page.html, page.main_text) for page in map(_PageGenerator, range(num_pages))
    ]
