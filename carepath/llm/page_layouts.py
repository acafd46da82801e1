"""Made-up web pages with known main text, from which the block labeller learns.

Every page is drawn from common ways to lay out a site: which parts it has, in which
order, and which tags, classes and phrases mark them. Most words are invented, so that
the labeller learns the build of pages and not their topics.
"""

from __future__ import annotations

import random

_SYLLABLES = "an ba ce da en fi go ha in ko la me no or pa qui re sta ti un ver wo xa ys zu é ö ñ 中 да".split()

#: Ways to mark each part of a page, and phrases that are typical of it.
PARTS = {
    "head": ("header|div.header|div#masthead|div.top-bar|div.banner", "Daily News|Welcome|Site title|Your source for news|Search this site"),
    "menu": ("nav|div.nav|div.menu|div#navigation|div.navbar|div.breadcrumbs|ul.menu", "Home|About|Contact|News|Log in|Sports|Next|Categories|Archive"),
    "advert": ("div.ad|div.ads|div.advert|div.advertisement|aside.promo|div.sponsored|div.banner-ad|div.adsbygoogle", "Advertisement|Buy now|Sponsored|Limited offer|Save 50%"),
    "side": ("aside|div.sidebar|div#sidebar|div.widget|section.related|div.related-posts|div.recommended", "Related articles|Most read|Popular|You may also like|Tags|Follow us"),
    "notice": ("div.cookie-notice|div#cookie-banner|div.notice|div.consent|div.popup|div.modal|div.alert", "We use cookies to improve your visit.|Accept all|By continuing you agree to our privacy policy.|Close"),
    "form": ("form|form.newsletter|div.subscribe|form#search|div.signup", "Email address|Subscribe to our newsletter|Send|Your name|Search|Password"),
    "comments": ("section.comments|div#comments|div.comments|ol.commentlist|div#disqus_thread|section#respond", "Reply|Comments|Leave a comment|Posted by guest|3 comments|Report"),
    "foot": ("footer|div.footer|div#footer|div.copyright|div.site-info", "© 2024|All rights reserved.|Privacy policy|Terms of use|Contact us|Imprint"),
}
MAIN = "article|article|article.post|main|div.content|div#content|div.article-body|div.post-content|div.entry-content|div.story|section.main-text|div.text"
WRAPPERS = "|div|div.container|div#page|div.wrapper|div.row"


class _Page:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.words = ["".join(self.draw.choices(_SYLLABLES, k=self.draw.randint(1, 4))) for _ in range(80)]
        self.html, self.labels = [], []

    def pick(self, choices: str) -> str:
        return self.draw.choice(choices.split("|"))

    def prose(self, most: int) -> str:
        text = " ".join(self.draw.choices(self.words, k=self.draw.randint(1, most))).capitalize()
        return text + self.pick(".|.|.|.|?|!|,|| %%%| &amp;&amp;")

    def block(self, tag: str, text: str, main: bool) -> None:
        self.html.append(f"<{tag}>{text}" + ("" if tag in ("p", "li") and self.draw.random() < 0.1 else f"</{tag.split()[0]}>"))
        self.labels.append(main)

    def open(self, mark: str) -> str:
        """Open an element written like ``tag.class`` or ``tag#id``; returns what closes it."""
        if not mark:
            return ""
        tag = mark.replace("#", ".").split(".")[0]
        name = mark[len(tag) + 1 :]
        self.html.append(f"<{tag}>" if not name else f'<{tag} {"id" if "#" in mark else "class"}="{name}">')
        return f"</{tag}>"

    def part(self, kind: str) -> None:
        marks, phrases = PARTS[kind]
        end = self.open(self.pick(marks))
        text = lambda most: self.pick(phrases) if self.draw.random() < 0.4 else self.prose(most)
        for _ in range(self.draw.choice((1, 1, 2, 4, 8))):
            if kind == "menu" or self.draw.random() < 0.2:
                self.block("li", f'<a href="/{self.draw.choice(self.words)}">{text(3)}</a>', False)
            else:
                self.html.append("<hr>")
                self.block(self.pick("p|div|h3|span|p"), text(60 if kind in ("comments", "side", "advert") else 15), False)
                self.html.append("<hr>")
        self.html.append(end)

    def main(self) -> None:
        end = self.open(self.pick(MAIN))
        if self.draw.random() < 0.8:
            self.block("h1", self.prose(12), True)
        for _ in range(self.draw.choice((1, 2, 4, 8, 16, 30))):
            chance = self.draw.random()
            if chance < 0.04:
                self.part(self.pick("advert|side|form"))
            elif chance < 0.12:
                self.html.append("<ul>")
                for _ in range(self.draw.randint(1, 6)):
                    self.block("li", self.prose(15), True)
                self.html.append("</ul>")
            elif chance < 0.2:
                self.block("p", f"<b>{self.prose(80)}<br>", True)
            else:
                link = f' <a href="/x">{self.prose(3)}</a> ' if self.draw.random() < 0.1 else ""
                self.block(self.pick("p|p|p|p|p|p|p|p|h2|h3|blockquote|pre|div"), self.prose(self.draw.choice((2, 10, 60, 150))) + link, True)
        self.html.append(end)


def made_up_page(seed: int) -> tuple[str, list[bool]]:
    """A page's html, and for each of its blocks in order whether it is main text."""
    page = _Page(seed)
    before = [k for k in ("notice", "head", "menu", "advert", "side", "form") if page.draw.random() < 0.45]
    after = [k for k in ("side", "advert", "form", "comments", "menu", "notice", "foot") if page.draw.random() < 0.45]
    page.html.append("<!DOCTYPE html><html><head><title>x</title></head><body>")
    wrapper = page.open(page.pick(WRAPPERS))
    for kind in before:
        page.part(kind)
    if page.draw.random() < 0.95:
        page.main()
    for kind in after:
        page.part(kind)
    page.html.append(f"{wrapper}</body></html>")
    return "".join(page.html), page.labels
