"""Made-up pages in common layouts, whose main text is marked, to train the extraction on."""

from __future__ import annotations

import random

_BESIDE = [
    '<nav>{links}</nav>', '<div class="menu">{links}</div>', '<div id="navbar">{links}</div>', '<ul class="breadcrumb">{items}</ul>',
    '<header><h1>{few}</h1>{links}</header>', '<div class="header"><p>{few}</p></div>', '<aside><h3>{few}</h3>{links}<p>{some}</p></aside>',
    '<div class="sidebar"><h3>{few}</h3><p>{some}</p></div>', '<div class="cookie-notice"><p>{some}</p><button>{few}</button></div>',
    '<div class="ad">{some}</div>', '<div class="sponsored"><h4>{few}</h4><p>{some}</p></div>', '<form><label>{few}</label><p>{some}</p><button>{few}</button></form>',
    '<div class="newsletter"><p>{some}</p></div>', '<div class="banner">{few}</div>', '<table><tr><td>{link}</td><td>{link}</td></tr></table>',
]
_AFTER = [
    '<section class="comments"><h2>{few}</h2><div class="comment"><p>{some}</p></div><div><p>{many}</p></div></section>',
    '<div id="comments"><h3>{few}</h3><ul><li>{some}</li><li><p>{many}</p></li></ul></div>', '<div class="related"><h3>{few}</h3>{links}</div>',
    '<footer>&copy; {few} {some}</footer>', '<div class="footer"><p>{few}</p>{links}</div>', '<footer><p>{some}</p>{links}</footer>', '<p>&copy; {few}</p>',
]
_INSIDE = ['<div class="ad">{some}</div>', '<div class="share">{links}</div>', '<aside><p>{some}</p></aside>', '<div class="related"><p>{few}</p>{links}</div>', '<form><p>{some}</p></form>']
_MAIN = [
    '<p data-main>{many}</p>', '<p data-main>{many}</p>', '<p data-main>{some}</p>', '<p data-main>{few}</p>', '<h2 data-main>{few}</h2>', '<p data-main><b>{few}</b></p>',
    '<ul data-main><li data-main>{some}</li><li data-main>{few}</li></ul>', '<blockquote data-main>{many}</blockquote>', '<pre data-main>{some}</pre>',
    '<p data-main>{some} {link} {many}</p>', '<table data-main><tr data-main><td data-main>{few}</td><td data-main>{some}</td></tr></table>', '<div data-main>{many}</div>',
]
_AROUND = [
    "<article data-main>{}</article>", "<article data-main>{}</article>", "<main data-main>{}</main>", '<div class="content" data-main>{}</div>', '<div id="post" data-main>{}</div>',
    '<div class="entry-content" data-main>{}</div>', "<main data-main><article data-main>{}</article></main>", "<div>{}</div>", "<section>{}</section>", "{}",
]


def labelled_pages(n: int = 400) -> list[str]:
    """`n` pages; every element of the main text has the attribute data-main."""
    pick, pages = random.Random(20), []
    words = lambda least, most: " ".join("".join(pick.choice("aeioulnrst") for _ in range(pick.randrange(2, 9))) for _ in range(pick.randrange(least, most))).capitalize() + pick.choice([".", ".", "", "!"])

    def filled(parts: list[str], count: int) -> str:
        out = []
        for _ in range(count):
            link = lambda: f'<a href="/x">{words(1, 4)}</a>'
            items = "".join(f"<li>{link()}</li>" for _ in range(pick.randrange(2, 7)))
            links = f"<ul>{items}</ul>" if pick.random() < 0.7 else " ".join(link() for _ in range(4))
            out.append(pick.choice(parts).format(few=words(1, 7), some=words(4, 25), many=words(15, 150), link=link(), links=links, items=items))
        return "".join(out)

    for _ in range(n):
        title = pick.choice(["<h1 data-main>{}</h1>", "<header data-main><h1 data-main>{}</h1></header>", ""]).format(words(2, 12))
        parts = _MAIN if pick.random() < 0.8 else ["<p data-main>{few}</p>"]
        text = title + filled(parts, pick.randrange(0 if title else 1, pick.choice([10, 10, 30])))
        if pick.random() < 0.4:
            text += filled(_INSIDE, 1) + filled(_MAIN, pick.randrange(3))
        body = filled(_BESIDE, pick.randrange(5)) + pick.choice(_AROUND).format(text) + filled(_BESIDE, pick.randrange(2)) + filled(_AFTER, pick.randrange(4))
        pages.append(f"<html><body>{pick.choice(['{}', '{}', '<div class=wrapper>{}</div>']).format(body)}</body></html>")
    return pages
