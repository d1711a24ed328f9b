"""Synthetic web pages with known main text, used to train the default extractor.

Each page is an article surrounded by typical boilerplate. Sites differ in how informative their
markup is, so each page samples its rates of semantic tags and descriptive class names, which can
be zero.
"""

from collections.abc import Callable, Iterator
from random import Random
from string import ascii_lowercase

# The semantic tag and common class names for each page component.
_PAGE_COMPONENTS = {
    "article": ("article", "post entry story article main-content post-item content"),
    "body": ("div", "entry-content article-body post-text story-body prose"),
    "title": ("header", "entry-header article-head post-header"),
    "main": ("main", "main content main-column page-content"),
    "wrapper": (
        "div",
        "page wrapper container layout site-content has-sidebar with-ads",
    ),
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs pagination"),
    "header": ("header", "header site-header masthead topbar"),
    "footer": ("footer", "footer site-footer bottom copyright legal"),
    "sidebar": ("aside", "sidebar rail widget related-posts popular side-content"),
    "advert": ("div", "ad ads advert banner sponsored promo ad-text"),
    "notice": ("div", "cookie-notice consent alert popup notice disclaimer"),
    "form": ("form", "newsletter subscribe search login signup"),
    "comments": ("section", "comments discussion replies post-comments responses"),
    "comment": ("article", "comment reply comment-body"),
    "tools": ("footer", "share social tags entry-meta byline related"),
}
# (container, item) markup templates for article blocks other than plain paragraphs.
_INSET_TEMPLATES = (
    ("{}", "<h2>{}</h2>"),
    ("{}", "<pre>{}</pre>"),
    ("{}", "<div>{}</div>"),
    ("{}", "<p><a>{}</a></p>"),
    ("<div>{}</div>", "<p>{}</p>"),
    ("<ul>{}</ul>", "<li>{}</li>"),
    ("<ol>{}</ol>", "<li><p>{}</p></li>"),
    ("<blockquote>{}</blockquote>", "<p>{}</p>"),
    ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>"),
    ("<table><tr>{}</tr></table>", "<td>{}</td>"),
    ("<table><tbody>{}</tbody></table>", "<tr><td>{}</td></tr>"),
)


def generate_synthetic_pages(
    num_pages: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Generate `num_pages` pages as (HTML, main text) pairs."""
    rng = Random(seed)
    vocabulary = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(5000)
    ]
    return (_PageGenerator(rng, vocabulary).compose() for _ in range(num_pages))


class _PageGenerator:
    def __init__(self, rng: Random, vocabulary: list[str]):
        self.random, self.vocabulary = rng, vocabulary
        self.semantic, self.named = rng.choice(
            [(1, 1), (1, 0.3), (0.5, 0.7), (0, 1), (0, 0)]
        )
        self.stop = rng.choice([".", ".", ".", ",", ""])
        self.paragraph_words = rng.choice([4, 20, 60, 60, 150, 400])
        self.paragraph = rng.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [15, 4, 1]
        )[0]
        self.main_text: list[str] = []

    def compose(self) -> tuple[str, str]:
        sample = self._some
        column = sample(0.15, self._menu, self._advert) + sample(0.95, self._article)
        column += sample(0.2, self._sidebar, self._advert, self._form) + sample(
            0.35, self._comments
        )
        columns = [self._part("main", column) if self._chance(0.5) else column]
        columns.insert(self.random.randrange(2), sample(0.4, self._sidebar))
        if self._chance(0.08):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        page = sample(0.5, self._header, self._menu, self._advert, self._notice)
        page += self._wrapped("".join(columns))
        page += sample(0.15, self._comments, self._form, self._advert)
        page += sample(0.85, self._footer) + sample(0.15, self._notice)
        page = (
            f"<form><input>{page}</form>" if self._chance(0.03) else self._wrapped(page)
        )
        return page, " ".join(self.main_text)

    def _article(self) -> str:
        tag = self.random.choice(["h1", "h1", "h1", "h1", "h2", ""])
        title = tag and f"<{tag}>{self._main(self._words(1, 14))}</{tag}>"
        if title and self._chance(0.25):
            title = self._part("title", title + self._some(0.4, self._tools))
        paragraphs_only = self._chance(0.4)
        num_blocks = self.random.choice([1, 1, 2, 3, 5, 8, 12, 20, 45])
        blocks = [
            self._paragraph() if paragraphs_only else self._block()
            for _ in range(num_blocks)
        ]
        if self._chance(0.12):
            sections = (
                "".join(blocks[start : start + 3]) for start in range(0, num_blocks, 3)
            )
            blocks = [f"<section>{section}</section>" for section in sections]
        body = (
            self._part("body", "".join(blocks))
            if self._chance(0.35)
            else "".join(blocks)
        )
        footer = self._some(0.25, self._tools) + self._some(
            0.12, lambda: self._comments(True)
        )
        content = title + self._some(0.1, self._tools) + body + footer
        return self._part("article", content) if self._chance(0.92) else content

    def _block(self) -> str:
        if self._chance(0.55):
            return self._paragraph()
        if self._chance(0.25):
            boilerplate = (
                self._advert,
                self._sidebar,
                self._notice,
                self._form,
                self._menu,
            )
            return self.random.choice(boilerplate)(True)
        outer, inner = self.random.choice(_INSET_TEMPLATES)
        max_words = self.random.choice([3, 9, 40, 150])
        count = self.random.choice([1, 1, 2, 4])
        entries = (self._main(self._prose(max_words)) for _ in range(count))
        return outer.format("".join(map(inner.format, entries)))

    def _paragraph(self) -> str:
        text = self._main(self._prose(self.paragraph_words))
        while self._chance(0.2):
            text += (
                f" <a>{self._main(self._words(1, 4))}</a> {self._main(self._prose(20))}"
            )
        if self._chance(0.02):
            text += f' <span class="ad">{self._prose(8)}</span> {self._main(self._prose(20))}'
        return self.paragraph.format(text)

    def _menu(self, identifiable: bool = False) -> str:
        return self._part("menu", self._links(2), identifiable)

    def _header(self) -> str:
        tag = self.random.choice(["div", "p", "a", "h2", "h1"])
        content = f"<{tag}>{self._words(1, 4)}</{tag}>" + self._some(
            0.4, self._menu, self._blurb
        )
        return self._part("header", content)

    def _footer(self) -> str:
        return self._part(
            "footer", self._blurb() + self._some(0.3, self._menu, self._blurb)
        )

    def _sidebar(self, identifiable: bool = False) -> str:
        def build_widget() -> str:
            content = self._links(9) if self._chance(0.6) else self._blurb(80)
            content = self._some(0.6, self._heading) + content
            return f"<div>{content}</div>" if self._chance(0.4) else content

        return self._part(
            "sidebar",
            build_widget() + self._some(0.4, build_widget, build_widget),
            identifiable,
        )

    def _advert(self, identifiable: bool = False) -> str:
        content = f"<a>{self._prose(12)}</a>" if self._chance(0.4) else self._blurb(60)
        return self._part("advert", content, identifiable)

    def _notice(self, identifiable: bool = False) -> str:
        action = self.random.choice(
            ["", "<button>ok</button>", f"<a>{self._words(1, 2)}</a>"]
        )
        return self._part("notice", self._blurb() + action, identifiable)

    def _form(self, identifiable: bool = False) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input>"
        return self._part(
            "form", self._some(0.5, self._heading, self._blurb) + fields, identifiable
        )

    def _tools(self) -> str:
        return self._part(
            "tools", self._links(2) if self._chance(0.6) else self._words(2, 8), True
        )

    def _comments(self, identifiable: bool = False) -> str:
        author = self.random.choice(
            ["", "<a>{}</a>", "<b>{}</b>", "<div>{}</div>", "<h4>{}</h4>"]
        )
        omit_container = self._chance(0.2)
        comments = [
            self._part(
                "comment",
                author.format(self._words(1, 4)) + self._blurb(120),
                omit_container,
            )
            for _ in range(self.random.choice([1, 2, 3, 6, 15]))
        ]
        if omit_container:
            return "".join(comments)
        content = (
            self._some(0.6, self._heading)
            + "".join(comments)
            + self._some(0.3, self._form)
        )
        return self._part("comments", content, identifiable)

    def _part(self, component: str, content: str, identifiable: bool = False) -> str:
        """Render a page component as an HTML element.

        `identifiable` forces a descriptive tag or class name. It is always set for boilerplate
        inside an article.
        """
        tag, class_names = _PAGE_COMPONENTS[component]
        tag = tag if self._chance(self.semantic) else "div"
        if self._chance(self.named) or (
            identifiable and tag in ("div", "section", "article")
        ):
            tag = (
                "p"
                if identifiable and "<" not in content and self._chance(0.5)
                else tag
            )
            return f'<{tag} class="{self.random.choice(class_names.split())}">{content}</{tag}>'
        return f"<{tag}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        return (
            self._wrapped(self._part("wrapper", content))
            if self._chance(0.3)
            else content
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self.random.randint(1, 9))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _blurb(self, max_words: int = 35) -> str:
        return self.random.choice(["{}", "<p>{}</p>"]).format(self._prose(max_words))

    def _prose(self, max_words: int) -> str:
        sentences = range(self.random.randint(1, 1 + max_words // 10))
        return " ".join(
            self._words(1, min(max_words, 19)) + self.stop for _ in sentences
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                self.vocabulary, k=self.random.randint(min_words, max_words)
            )
        )

    def _main(self, text: str) -> str:
        """Uppercase `text`, record it as main text and return it.

        Case does not affect the features, and it distinguishes main text from boilerplate.
        """
        self.main_text.append(text.upper())
        return text.upper()

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self.random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
