"""A synthetic article rendered in several handwritten HTML layouts."""

from __future__ import annotations

from tests.llm.corpus import generate_text

ARTICLE = [
    generate_text(7, 0),
    generate_text(70, 1),
    generate_text(4, 2),
    generate_text(120, 3),
    generate_text(35, 4),
]
_TITLE, *_BODY = ARTICLE
_PARAGRAPHS = "".join(f"<p>{block}</p>\n" for block in _BODY)
_LINKS = "".join(
    f'<li><a href="/{i}">{generate_text(2, i)}</a></li>' for i in range(10, 17)
)
_NOTICE, _ABOUT, _ADVERT, _LEGAL = (
    generate_text(n_words, n_words) for n_words in (28, 45, 12, 16)
)
_COMMENTS = [generate_text(n_words, n_words) for n_words in (90, 14, 160)]


def _comments(template: str) -> str:
    return "".join(template.format(text=text) for text in _COMMENTS)


LAYOUTS = {
    "semantic": f"""<!doctype html><html><head><title>{_TITLE}</title></head><body>
        <header><a href="/">Site</a><p>{_ADVERT}</p><nav><ul>{_LINKS}</ul></nav></header>
        <main><article><h1>{_TITLE}</h1>{_PARAGRAPHS}<footer>{_LEGAL}</footer></article>
        <section id="comments"><h2>3 comments</h2>
        {_comments("<article><b>ann</b><p>{text}</p></article>")}</section></main>
        <aside><h3>About</h3><p>{_ABOUT}</p></aside><footer><p>{_LEGAL}</p></footer>""",
    "named divisions": f"""<body class="has-sidebar"><div id="cookieBar">{_NOTICE}
        <button>OK</button></div><div id="page"><div class="top-menu"><ul>{_LINKS}</ul></div>
        <div class="layout with-sidebar"><div class="sidebar"><p>{_ABOUT}</p><ul>{_LINKS}</ul></div>
        <div class="post"><h1>{_TITLE}</h1><div class="entry-content">{_PARAGRAPHS}</div>
        <div class="share"><a href="#">Share</a> <a href="#">Mail</a></div></div>
        <div class="comments">{_comments('<div class="comment"><p>{text}</p></div>')}</div></div>
        <div class="site-footer">{_LEGAL}</div></div>""",
    "nameless divisions": f"""<body><div class="x1"><ul>{_LINKS}</ul></div>
        <div class="x2">{_ADVERT}</div><div class="x3"><div class="x4"><h1>{_TITLE}</h1>
        {_PARAGRAPHS}</div><div class="x5"><h3>More</h3><ul>{_LINKS}</ul></div></div>
        <div class="x6">{_LEGAL}</div>""",
    "nameless comments": f"""<body><div><ul>{_LINKS}</ul></div>
        <div><h1>{_TITLE}</h1>{_PARAGRAPHS}</div><div><h3>Comments</h3>
        {_comments('<div><a href="/u">ann</a><p>{text}</p></div>')}</div><div>{_LEGAL}</div>""",
    "table": f"""<body><table><tr><td colspan=2><a href="/">Home</a> <a href="/a">About</a>
        <tr><td><ul>{_LINKS}</ul><td><h1>{_TITLE}</h1>{_PARAGRAPHS}
        <tr><td colspan=2 class=foot>{_LEGAL}</table>""",
    "interrupted": f"""<body><nav><ul>{_LINKS}</ul></nav><article><h1>{_TITLE}</h1><p>{_BODY[0]}
        <div class="ad-slot">{_ADVERT}</div><h2>{_BODY[1]}</h2><aside><p>{_ABOUT}</p></aside>
        <blockquote>{_BODY[2]}</blockquote><div style="display: none">{_NOTICE}</div>
        <form><p>{_NOTICE}</p><label>Mail</label><input><button>Join</button></form>
        <ul><li>{_BODY[3]}</ul><div id="comments">{_comments("<p>{text}</p>")}</div></article>""",
    "inside a form": f"""<body><form id="all"><div class="menu"><ul>{_LINKS}</ul></div>
        <div id="content"><h1>{_TITLE}</h1>{_PARAGRAPHS}</div>
        <div id="footer">{_LEGAL}</div></form>""",
    "linked paragraph": f"""<body><nav><ul>{_LINKS}</ul></nav><article><h1>{_TITLE}</h1>
        <p>{_BODY[0]}<p><a href="/source">{_BODY[1]}</a><p>{_BODY[2]}<p>{_BODY[3]}</article>""",
    "title in a header": f"""<body><header><h1>Site</h1><nav><ul>{_LINKS}</ul></nav></header>
        <article class="post tag-social category-ads has-comments"><header class="entry-header">
        <h1>{_TITLE}</h1><span class="byline">ann, today</span></header>{_PARAGRAPHS}</article>""",
    "inline boxes": f"""<body><nav><ul>{_LINKS}</ul></nav><article><h1>{_TITLE}</h1>
        <p>{_BODY[0]}<span hidden>{_NOTICE}</span></p><ins class="adsbygoogle">{_ADVERT}</ins>
        <h2 id="search-and-links">{_BODY[1]}</h2><p>{_BODY[2]}</p>
        <span class="ad"><span>Ad</span> {_ADVERT}</span><p>{_BODY[3]}</p></article>""",
    "joined names": f"""<body><site-nav><ul>{_LINKS}</ul></site-nav><article><h1>{_TITLE}</h1>
        <div class=adbox data-src=/ads/>{_ADVERT}</div><div id="cookiebanner">{_NOTICE}</div>
        {_PARAGRAPHS}<div aria-hidden="true">{_ABOUT}</div>
        <div class="usercomments">{_comments("<p>{text}</p>")}</div></article>""",
    "teasers": f"""<body><nav><ul>{_LINKS}</ul></nav><article><h1>{_TITLE}</h1>{_PARAGRAPHS}
        </article><div>{3 * f'<article><h3><a href="/">Next</a></h3><p>{_NOTICE}</p></article>'}
        </div><footer>{_LEGAL}</footer>""",
    "bare": f"<h1>{_TITLE}</h1>{_PARAGRAPHS}",
}
