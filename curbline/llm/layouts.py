"""Generate synthetic labelled pages for training an extractor without annotated data.

Each page wraps an article of filler words in a random layout, so its main text is known. Layouts
use semantic markup, descriptive class names or generic divs. The extractor's features use only
lengths, links, periods and markup, so the words themselves do not matter.
"""

from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbline.llm.dom import HINTS

_SEMANTIC_TAGS = {
    "content": "article",
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_WRAPPER_CLASSES = (
    "wrap",
    "container",
    "row",
    "page",
    "grid",
    "sidebar-left",
    "menu-closed",
)


def generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    """Generate ``num_pages`` deterministic pages with ``html`` and ``main_blocks`` columns."""

    def build_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, blocks = zip(*map(compose_page, batch["id"].to_pylist()), strict=True)
            yield pa.record_batch({"html": html, "main_blocks": blocks})

    return spark.range(num_pages).mapInArrow(
        build_pages, "html string, main_blocks array<string>"
    )


def compose_page(seed: int) -> tuple[str, list[str]]:
    """Generate one page and return its HTML and main text blocks."""
    generator = _LayoutGenerator(Random(seed))
    return generator.page(), generator.main_blocks


class _LayoutGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice(["semantic", "semantic", "named", "named", "bare"])
        self._stops = rng.random() < 0.85
        self._in_article = False
        self.main_blocks: list[str] = []

    def page(self) -> str:
        top = self._some("notice", "header", "navigation", "advert", "hidden")
        main = self._wrapped(self._article()) + self._some(
            "sharing", "comments", "form", "advert"
        )
        if self._style != "bare" and self._chance(0.3):
            main = self._box(
                "content", main, "main" if self._style == "semantic" else "div"
            )
        columns = [self._wrapped(main), self._some("sidebar")]
        self._random.shuffle(columns)
        body = top + self._wrapped("".join(columns)) + self._some("footer", "notice")
        return f"<html><body>{self._wrapped(body)}</body></html>"

    def _article(self) -> str:
        is_bare, parts = self._style == "bare", []
        self._in_article = True
        if self._chance(0.85):
            text = self._main(1, 14)
            inner = (
                f"<a href=/>{text}</a>" if not is_bare and self._chance(0.15) else text
            )
            title = self._heading(inner, top_level=0.75)
            parts.append(self._box("header", title) if self._chance(0.2) else title)
        count = self._random.choice([2, 3, 5, 8] if is_bare else [1, 1, 2, 3, 5, 8, 20])
        body = [f"<p>{self._main(30 if is_bare else 1, 250)}</p>" for _ in range(count)]
        if not is_bare and self._chance(0.15):
            body = [self._wrapped(f"<div>{paragraph}</div>") for paragraph in body]
        for builder in (
            self._subheading,
            self._list,
            self._quote,
            self._loose_text,
            self._inset,
        ):
            if self._chance(0.2):
                body.insert(self._random.randint(1, len(body)), builder())
        parts += (
            [self._box("content", "".join(body), "div")] if self._chance(0.25) else body
        )
        if not is_bare and self._chance(0.25):
            parts.append(self._some("sharing", "footer", "comments"))
        self._in_article = False
        return self._box("content", "".join(parts))

    def _heading(self, text: str, top_level: float) -> str:
        return f"<h1>{text}</h1>" if self._chance(top_level) else f"<h2>{text}</h2>"

    def _subheading(self) -> str:
        section = f"<h2>{self._main(1, 8)}</h2><p>{self._main(5, 150)}</p>"
        return f"<section>{section}</section>" if self._chance(0.3) else section

    def _list(self) -> str:
        items = [self._main(1, 20) for _ in range(self._random.randint(2, 5))]
        if self._chance(0.3):
            return f"<table><tr><td>{'<td>'.join(items)}</table>"
        return f"<ul><li>{'<li>'.join(items)}</ul>"

    def _quote(self) -> str:
        return f"<blockquote><p>{self._main(4, 60)}</p></blockquote>"

    def _loose_text(self) -> str:
        return (
            f"<div>{self._main(4, 120)}</div>"
            if self._chance(0.5)
            else self._main(4, 120)
        )

    def _inset(self) -> str:
        if self._style == "bare":
            return f"<div>{self._links(1, 4, 6)}</div>"
        role = self._random.choice(["advert", "sidebar", "form", "notice", "hidden"])
        return self._wrapped(self._part(role))

    def _some(self, *roles: str) -> str:
        return "".join(self._part(role) for role in roles if self._chance(0.5))

    def _part(self, role: str) -> str:
        is_bare = self._style == "bare"
        text = self._text(2, 40 if is_bare else 150)
        passage = f"<p>{text}</p>" if self._chance(0.5) else text
        match role:
            case "navigation" | "sharing":
                inner = self._links(2, 7, 2)
            case "header":
                tag = "h1" if self._chance(0.2) else "div"
                inner = f"<{tag}><a href=/>{self._text(1, 3)}</a></{tag}>{self._some('navigation')}"
                inner += passage if self._chance(0.3) else ""
            case "notice" if not is_bare and self._chance(0.3):
                title = self._heading(self._text(1, 5), top_level=0.5)
                inner = title + self._box("content", passage, "div")
            case "sidebar" if not is_bare and self._chance(0.3):
                inner = "".join(
                    self._teaser() for _ in range(self._random.randint(1, 3))
                )
            case "sidebar":
                inner = f"<h3>{self._text(1, 3)}</h3>{self._links(0, 5, 9)}{passage}"
            case "form":
                inner = f"{passage}<label>{self._text(1, 3)}</label><button>go</button>"
            case "comments":
                inner = "".join(
                    self._comment() for _ in range(self._random.randint(1, 4))
                )
            case _:
                inner = passage + (self._links(1, 3, 3) if self._chance(0.4) else "")
        # A container outside <article> needs no role hint to be distinguished from the main text.
        needs_hint = (
            self._style != "semantic" or self._in_article or "<article" in inner
        )
        return (
            self._box(role, inner)
            if needs_hint or self._chance(0.85)
            else f"<div>{inner}</div>"
        )

    def _teaser(self) -> str:
        inner = f"<h3><a href=/>{self._text(1, 8)}</a></h3><p>{self._text(5, 90)}</p>"
        return self._box("content", inner)

    def _comment(self) -> str:
        inner = f"<div><a href=/>{self._text(1, 2)}</a></div><p>{self._text(3, 90)}</p>"
        return self._box(
            self._random.choice(["comments", "comments", "content"]), inner
        )

    def _links(self, min_links: int, max_links: int, max_words: int) -> str:
        count = self._random.randint(min_links, max_links)
        links = [f"<a href=/>{self._text(1, max_words)}</a>" for _ in range(count)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _box(self, role: str, inner: str, tag: str | None = None) -> str:
        tag = tag or (
            _SEMANTIC_TAGS.get(role, "div") if self._style == "semantic" else "div"
        )
        use_generic_class = self._style == "bare" or tag != "div"
        class_name = (
            "box" if use_generic_class else self._random.choice(HINTS[role].split())
        )
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.25):
            inner = (
                f'<div class="{self._random.choice(_WRAPPER_CLASSES)}">{inner}</div>'
            )
        return inner

    def _main(self, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        self.main_blocks.append(text)
        first, _, rest = text.partition(" ")
        return f"<a href=/>{first}</a> {rest}" if rest and self._chance(0.15) else text

    def _text(self, min_words: int, max_words: int) -> str:
        """Generate filler text with a log-uniformly distributed word count."""
        rng = self._random
        count = round(min_words * (max_words / min_words) ** rng.random())
        words = [f"{rng.getrandbits(rng.randint(12, 36)):x}" for _ in range(count)]
        punctuated = (
            word + "." * (self._stops and self._chance(0.1)) for word in words
        )
        return " ".join(punctuated)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
