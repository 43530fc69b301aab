"""Small labelled pages that the content model is trained on.

The pages are made up. Each shows one common layout; ``data-main`` marks an
element that is main content, ``data-rest`` one inside it that is not, and
``data-comments`` what readers wrote, wherever it stands. The marks serve as
labels only and are never features.
"""

from __future__ import annotations

PROSE = ("The council met on Tuesday to discuss the new bridge, which has been planned for years. "
         "Several members asked how long the work would take and what it would cost.")
SHORT = "Work starts in spring."
LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("news", "sport", "travel", "about us"))
TEXT = f"<h1>New bridge</h1><p>{PROSE}</p><p>{SHORT}</p><h2>Costs</h2><p><b>{PROSE}</b></p><ul><li>{SHORT}</li></ul>"
HEAD = "<head><title>New bridge</title><style>p{}</style><script>track()</script></head>"
NAV = f"<nav><ul>{LINKS}</ul></nav>"
FOOT = f"<footer><p>&copy; 2024 example.com</p><p>{SHORT}</p></footer>"
QUOTE = f"<blockquote><p>{PROSE}</p></blockquote><pre>x = 1</pre><table><tr><th>Year</th><td>2024</td></tr></table>"


def _page(body: str) -> str:
    return f"<html>{HEAD}<body>{body}</body></html>"


LABELLED_PAGES = [
    _page(f'{NAV}<div class="ad">{SHORT}</div><article data-main>{TEXT}</article>{FOOT}'),
    _page(f'<header><h1>Example Times</h1>{NAV}</header><main><article data-main>{TEXT}{QUOTE}</article></main>'
          f'<aside class="sidebar"><h2>Popular</h2><ul>{LINKS}</ul><p>{SHORT}</p></aside>{FOOT}'),
    _page(f'{NAV}<article data-main>{TEXT}<div class="ad advert" data-rest><p>{SHORT}</p></div><p>{PROSE}</p></article>'
          f'<section class="comments" id="comments" data-comments><h2>Comments</h2><div class="comment"><p>{PROSE}</p></div></section>'),
    _page(f'<div id="cookie-notice" class="notice banner"><p>{PROSE}</p><button>Accept</button></div>{NAV}'
          f'<div id="content" class="content" data-main>{TEXT}</div><div class="sidebar"><ul>{LINKS}</ul></div>{FOOT}'),
    _page(f'<div id="header"><p>{SHORT}</p></div><div id="menu" class="menu"><ul>{LINKS}</ul></div>'
          f'<div class="post entry" data-main>{TEXT}</div><div class="related"><h3>Related</h3><ul>{LINKS}</ul></div>'
          f'<div id="footer" class="footer"><p>{SHORT}</p></div>'),
    _page(f'<main data-main>{TEXT}<form class="newsletter" data-rest><label>Mail</label><input><button>Send</button></form>'
          f'<p>{PROSE}</p><aside data-rest><p>{PROSE}</p></aside></main>{FOOT}'),
    _page(f'{NAV}<article data-main>{TEXT}<nav data-rest><ul>{LINKS}</ul></nav><footer data-rest><p>{SHORT}</p></footer>'
          f'<section class="comments" data-comments><article class="comment"><p>{PROSE}</p></article></section></article>'),
    _page(f'<div class="wrapper"><div class="nav"><a href="/">home</a></div><div class="main article" data-main>{TEXT}'
          f'<div class="share social" data-rest><a href="/s">share</a></div></div><div class="widget promo">{SHORT}</div></div>'),
    _page(f'{NAV}<article data-main>{TEXT}<section id="comments" class="comments" data-comments><h3>Comments</h3>'
          f'<p>{PROSE}</p><p>{PROSE}</p></section></article>'),
    _page(f'{NAV}<article data-main>{TEXT}<aside class="notice" data-rest><h3>Note</h3><p>{PROSE}</p></aside><p>{PROSE}</p>'
          f'<div class="comments" data-comments><div class="comment"><p>{SHORT}</p></div></div></article>'),
    _page(f"{NAV}<section data-main>{TEXT}{QUOTE}</section>{FOOT}"),
    _page(f"<h1 data-main>New bridge</h1><p data-main>{PROSE}</p><p data-main>{PROSE}</p><p data-main>{SHORT}</p>{FOOT}"),
    _page(f'<form class="login"><p>{SHORT}</p><input></form><article data-main><header><h1>New bridge</h1></header>'
          f'<section><p>{PROSE}</p><figure><figcaption>{SHORT}</figcaption></figure></section></article>'
          f'<div class="comments" data-comments><form><textarea></textarea></form><ol><li>{PROSE}</li></ol></div>'),
    _page(f"{NAV}<h1 data-main>New bridge</h1><p data-main>{SHORT}</p><p data-main>{PROSE}</p><p data-main>{SHORT}</p>{FOOT}"),
    _page(f'<form id="form" class="form">{NAV}<div class="content" data-main>{TEXT}</div>{FOOT}</form>'),
    _page(f'<form id="form"><input>{NAV}<article data-main>{TEXT}</article><div class="sidebar"><ul>{LINKS}</ul></div></form>'),
    _page(f'<form><h1 data-main>New bridge</h1><p data-main>{SHORT}</p><p data-main>{PROSE}</p>'
          f'<p data-main>{SHORT}</p>{FOOT}</form>'),
    *(_page(f'<div class="cookie notice"><p>{PROSE}</p></div>{NAV}<div class="ad">{SHORT}</div><div class="post" data-main>'
            f'{TEXT}<div class="ad" data-rest>{SHORT}</div><aside data-rest><h3>Note</h3><p>{PROSE}</p></aside><p>{PROSE}</p>'
            f'<div class="{many}" data-comments><h3>{SHORT}</h3><div class="{one}"><p>{PROSE}</p></div></div></div>{FOOT}')
      for many, one in (("comments", "comment"), ("commentlist", "comment"), ("replies", "reply"), ("responses", "response"),
                        ("discussion", "comment"), ("disqus thread", "reply"))),
]
