"""Synthetic HTML templates modelled on common site builders.

``{title}``, ``{a}`` and ``{b}`` are the main text, in that order. ``{x}`` and ``{y}`` are
boilerplate.
"""

TEMPLATES = {
    "page_in_a_form": """<form id="pageForm"><div id="menu"><a href="/">Home</a></div>
        <div id="content"><h1>{title}</h1><p>{a}</p><p>{b}</p></div><div id="footer">{x}</div>""",
    "article_with_topic_classes": """<nav><a href="/">Home</a></nav><main>
        <article class="post category-legal tag-social has-comments"><h1>{title}</h1>
        <div class="entry-content"><p>{a}</p><p>{b}</p></div></article></main><aside>{x}</aside>""",
    "title_in_a_header": """<header><h1><a href="/">Site</a></h1><p>{x}</p></header><article>
        <header class="entry-header"><h2 class="entry-title">{title}</h2></header>
        <p>{a}</p><p>{b}</p></article><footer>{y}</footer>""",
    "linked_title": """<main><article><h2><a href="/post">{title}</a></h2><p>{a}</p><p>{b}</p>
        </article><section class="related"><p>{x}</p></section></main><footer>{y}</footer>""",
    "long_discussion": """<article><h1>{title}</h1><p>{a}</p><p>{b}</p></article>
        <div id="comments"><h2>Replies</h2><ol><li><article class="comment-body">
        <div class="comment-content"><p>{x} {y} {x}</p><p>{y} {x} {y}</p></div></article>
        <li><article><p>{y} {x} {y}</p><p>{x} {y} {x}</p></article></ol></div>""",
    "discussion_in_the_article": """<article><h1>{title}</h1><p>{a}</p><p>{b}</p>
        <section class="comments"><article><p>{x} {y} {x}</p></article>
        <article><p>{y} {x} {y}</p></article></section></article>""",
    "teasers_beside": """<main><article><h1>{title}</h1><p>{a}</p><p>{b}</p></article></main>
        <aside><article><h3><a href="/1">One</a></h3><p>{x}</p></article>
        <article><h3><a href="/2">Two</a></h3><p>{y}</p></article></aside>""",
    "table_layout": """<table><tr><td class="menu"><a href="/">Home</a><br><a href="/a">About</a>
        <td><h1>{title}</h1><p>{a}<p>{b}<tr><td colspan="2" class="copyright">{x}</table>""",
    "line_breaks_only": """<div class="topbar">{x}</div>
        <div class="story"><h2>{title}</h2>{a}<br><br>{b}</div><div class="ads">{y}</div>""",
    "titled_dialog": """<div role="dialog"><h1>Privacy</h1><div class="modal-content"><p>{x}</p>
        </div></div><main><h1>{title}</h1><p>{a}</p><p>{b}</p></main>""",
    "box_for_each_paragraph": """<nav><a href="/">Home</a></nav><article><div><h1>{title}</h1></div>
        <div><div><p>{a}</p></div></div><div><div class="advert"><p>{x}</p></div></div>
        <div><div><p>{b}</p></div></div></article><footer><p>{y}</p></footer>""",
    "unnamed_boxes_around": """<div class="c1"><p>{x}</p></div>
        <article><h1>{title}</h1><p>{a}</p><p>{b}</p></article><div class="c2"><p>{y}</p></div>""",
    "state_on_the_wrapper": """<div class="site menu-closed sticky-header"><nav><a href="/">Home</a>
        </nav><article><h2>{title}</h2><p>{a}</p><p>{b}</p></article><footer>{x}</footer></div>""",
}
