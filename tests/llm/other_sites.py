"""Synthetic pages modelled on common site builders. Held out to evaluate the extractor; never used for tuning.

Each template wraps the article "Title {first} {second}" in boilerplate, with `{noise}` as the boilerplate text.
"""

SITE_TEMPLATES = {
    "blog engine": """<div id="page" class="site"><header id="masthead"><p class="site-title"><a href="/">Site</a></p>
        </header><div id="primary" class="content-area"><article class="post-12 post type-post hentry">
        <header class="entry-header"><h1 class="entry-title">Title</h1></header><div class="entry-content">
        <p>{first}</p><p>{second}</p><div class="sharedaddy"><h3>Share</h3>{menu}</div></div></article>
        <div id="comments" class="comments-area"><ol class="commentlist"><li><p>{noise}</p></ol></div></div>
        <div id="secondary" class="widget-area"><p>{noise}</p></div></div>""",
    "wiki": """<div id="mw-navigation">{menu}</div><div id="content" class="mw-body"><h1 id="firstHeading">Title</h1>
        <div id="bodyContent"><div class="mw-parser-output"><p>{first}</p><p>{second}</p></div>
        <div id="catlinks">{menu}</div></div></div><div id="footer"><ul><li>{noise}</ul></div>""",
    "documentation": """<nav class="wy-nav-side">{menu}</nav><div class="document"><div role="main">
        <section id="getting-started"><h1>Title</h1><p>{first}</p><section id="search-options"><p>{second}</p>
        </section></section></div></div><footer><p>{noise}</p></footer>""",
    "utility classes": """<div class="flex h-16 items-center">{menu}</div><main class="mx-auto max-w-3xl">
        <h1 class="text-3xl font-bold">Title</h1><div class="prose mt-4"><p>{first}</p><p>{second}</p></div></main>
        <div class="border-t py-8 text-sm">{menu}</div>""",
    "generated classes": """<div id="root"><div class="css-1x9k2"><div class="css-77a">{menu}</div><article>
        <h1 class="css-u8">Title</h1><section class="css-9p"><div><p>{first}</p></div><div><p>{second}</p></div>
        </section></article><div class="css-3z"><p>{noise}</p>{menu}</div></div></div>""",
    "news": """<div class="topbar">{menu}</div><div class="story"><h1 class="headline">Title</h1>
        <div itemprop="articleBody"><p>{first}</p><div class="adcontainer">Advertisement</div><p>{second}</p></div>
        <div class="newsletterSignup"><p>{noise}</p></div></div><div class="mostRead"><h2>Top</h2>{menu}</div>""",
    "german": """<div id="kopf">{menu}</div><div id="inhalt"><h1>Title</h1><p>{first}</p><p>{second}</p></div>
        <div class="werbung"><p>{noise}</p></div><div id="fuss">{menu}</div>""",
    "french": """<div class="menuhaut">{menu}</div><div id="contenu"><h1>Title</h1><p>{first}</p><p>{second}</p></div>
        <div class="commentaires"><p>{noise}</p></div><div id="pied">{menu}</div>""",
    "grid": """<div class="navbar navbar-dark">{menu}</div><div class="container"><div class="row">
        <div class="col-md-8"><h1>Title</h1><p class="lead">{first}</p><p>{second}</p></div>
        <div class="col-md-4"><div class="card"><h5>About</h5><p>{noise}</p></div></div></div></div>""",
    "font tags": """<center>{menu}</center><hr><h1>Title</h1><font face="Arial">{first}<br><br>{second}</font><hr>
        <center>{menu}</center>""",
}
