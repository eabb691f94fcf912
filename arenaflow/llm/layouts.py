"""Made-up labelled pages, from which the classifier of page elements learns.

Layouts vary as those of real sites do: parts are marked by an element, by a class or id, or not at
all. Main text carries the attribute `keep`, which is a label and never a feature.
"""

from __future__ import annotations

import random

from arenaflow.llm.dom import NAMES

SHAPES = {  # elements that may hold each part; a div stands for it as well
    "menu": ["nav"], "edge": ["header", "footer"], "side": ["aside"], "advert": ["aside", "section"], "notice": ["section"],
    "comments": ["section"], "form": ["form", "section"], "social": ["section", "aside"], "main": ["article", "main", "section"],
}


class Layout:
    """Writes one random page."""

    def __init__(self, rng: random.Random):
        self.rng = rng

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        text = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))
        return "".join(c + rng.choice(["", "", "", "", ",", "."]) if c == " " else c for c in text).replace(" ,", ", ").replace(" .", ". ") + rng.choice([".", ".", ""])

    def part(self, kind: str, inner: str, plain: float = 0.1) -> str:
        """inner in an element that tells its kind by tag, by name or, now and then, not at all."""
        rng = self.rng
        tag, name = rng.choice([*SHAPES[kind], "div", "div"]), ""
        if rng.random() > plain and (tag in ("div", "section") or rng.random() < 0.5):
            words = rng.sample(NAMES[kind].split(), rng.choice([1, 1, 2]))
            name = f' {rng.choice(["class", "class", "id"])}="{rng.choice([" ", "-"]).join(words)}"'
        return f"<{tag}{name}>{inner}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.rng.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.rng.random() < 0.7 else " ".join(items)

    def boilerplate(self, kind: str) -> str:
        rng = self.rng
        text = rng.choice(["{}", "<p>{}</p>", "<span>{}</span>", "<h3>{}</h3>"]).format(self.words(2, 40))
        inner = {
            "menu": lambda: self.links(3, 9), "edge": lambda: rng.choice(["", self.links(1, 5)]) + text, "side": lambda: text + self.links(2, 8),
            "advert": lambda: text + rng.choice(["", '<a href="/x">' + self.words(1, 6) + "</a>"]), "notice": lambda: text + "<a href='/x'>ok</a>" * rng.randint(0, 1),
            "comments": lambda: "<h3>" + self.words(1, 3) + "</h3>" + "".join(
                self.part("comments", f"<p>{self.words(3, 70)}</p>") for _ in range(rng.randint(1, 6))),
            "form": lambda: f"<label>{self.words(1, 5)}</label><input name='q'>" + text, "social": lambda: text + self.links(2, 6),
        }[kind]()
        return self.part(kind, inner, 0.03)

    def block(self) -> str:
        rng = self.rng
        return rng.choices([
            lambda: f"<p keep>{self.words(1, 120)}</p>", lambda: f"<p keep><b>{self.words(1, 30)}</b>{self.words(1, 60)}<br>{self.words(1, 30)}",
            lambda: f"<h2 keep>{self.words(1, 9)}</h2>", lambda: "<ul keep>" + "".join(f"<li>{self.words(1, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>",
            lambda: f"<blockquote keep><p>{self.words(5, 50)}</p></blockquote>", lambda: f"<pre keep>{self.words(5, 40)}</pre>",
            lambda: "<table keep>" + "".join(f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr>" for _ in range(rng.randint(2, 5))) + "</table>",
            lambda: f"<div keep>{self.words(5, 90)}</div>", lambda: f'<p keep>{self.words(5, 60)} <a href="/x">{self.words(1, 5)}</a> {self.words(1, 30)}</p>',
        ], [8, 2, 2, 1, 1, 0.5, 0.7, 1, 2])[0]()

    def page(self) -> str:
        rng = self.rng
        some = lambda kinds, chance: "".join(self.boilerplate(k) for k in kinds.split() if rng.random() < chance)
        title = rng.choice(["", f"<h1 keep>{self.words(1, 12)}</h1>", f"<header><h1 keep>{self.words(1, 12)}</h1></header>"])
        blocks = [self.block() for _ in range(rng.choice([1, 2, 3, 5, 8, 14]))]
        if rng.random() < 0.35:
            blocks.insert(rng.randint(0, len(blocks)), some("advert social form notice", 0.4))
        article = self.part("main", title + "".join(blocks) + some("comments social", 0.2), 0.15)
        if rng.random() < 0.4:
            article = self.part("main", article + some("side comments advert", 0.3), 0.3)
        return ("<html><body>" + some("notice edge menu advert", 0.5) + article
                + some("social comments side form advert notice", 0.3) + some("edge", 0.8) + "</body></html>")


def labelled_pages(count: int, seed: int = 7) -> list[str]:
    """count made-up pages, always the same for a seed."""
    layout = Layout(random.Random(seed))
    return [layout.page() for _ in range(count)]
