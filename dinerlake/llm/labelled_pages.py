"""Small hand-labelled pages that teach which parts of a page are its main text.

All pages are made up. ``data-main`` marks an element as main text (1) or as
something else (0); what lies inside takes the mark of the nearest one around it.
"""

_LONG = "The council met on Tuesday to discuss the new bridge, and after two hours of debate most members agreed on the plan. "
_MORE = "Work is due to begin in spring, said the engineer in charge, who expects the road to stay open at night. "
_SHORT = "A new bridge for the town"
_LINKS = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'
_BODY = f"<h1>{_SHORT}</h1><p>{_LONG}{_MORE}</p><h2>Costs</h2><p>{_LONG}</p><ul><li>Steel and stone</li><li>{_MORE}</li></ul><blockquote>{_MORE}</blockquote><p>See also <a href='/x'>the plan</a>.</p>"
_NOTICE = "We use cookies to improve this site. By going on you accept our policy."
_REMARK = "Great news, I have waited for this bridge since my school days and hope it opens soon."
# Another article, in elements whose names say nothing.
_PLAIN = "Bees returned to the roof of the library this year, where two pupils now count them every morning before school. "
_PLAIN_MORE = "Their teacher hopes for ten jars of honey by autumn, though a wet summer could still halve that number, she warned. "
_BARE_LINKS = "<a href='/'>Start</a> <a href='/shop'>Shop</a> <a href='/help'>Help</a>"

LABELLED_PAGES = [
    f"<html><body><header>{_SHORT}<nav>{_LINKS}</nav></header><main data-main=1>{_BODY}</main><aside>{_LINKS}<p>{_MORE}</p></aside><footer><p>All rights reserved. {_NOTICE}</p></footer></body></html>",
    f"<html><body><nav>{_LINKS}</nav><div class='ad'>{_MORE}</div><article data-main=1>{_BODY}<p>All rights reserved.</p><aside data-main=0 class='related'>{_LINKS}</aside></article><footer>{_LONG}</footer></body></html>",
    f"<html><body><div id='header'><div class='menu'>{_LINKS}</div></div><div id='content' data-main=1>{_BODY}</div><div id='sidebar' class='widget'><h3>Latest</h3>{_LINKS}</div><div id='footer'>{_NOTICE}</div></body></html>",
    f"<html><body><div class='cookie notice'><p>{_NOTICE}</p><button>Accept</button></div><div class='post entry'><div class='post body text' data-main=1>{_BODY}</div><div class='share social'>{_LINKS}</div></div><section id='comments' class='comment list'><h3>Comments</h3><div class='comment'><p>{_REMARK}</p></div><div class='comment'><p>{_REMARK}{_MORE}</p></div></section></body></html>",
    f"<html><body><div class='banner promo advert sponsored'><p>{_LONG}</p></div><div class='wrapper container'><div class='article story content' data-main=1>{_BODY}</div><form><label>Your mail</label><p>{_NOTICE}</p><button>Subscribe</button></form></div><div class='newsletter popup modal'><p>{_MORE}</p></div></body></html>",
    f"<html><body><table><tr><td class='nav'>{_LINKS}</td><td data-main=1 class='main'>{_BODY}</td></tr></table><div class='copyright legal'>{_SHORT}</div></body></html>",
    f"<html><body><div class='page'><div class='top breadcrumb navigation'>{_LINKS}</div><section class='article content' data-main=1>{_BODY}<figure><figcaption>{_SHORT}</figcaption></figure></section><div class='ads'><p>{_MORE}</p></div><ol class='comments replies'><li><p>{_REMARK}</p></li><li><p>{_REMARK}</p></li></ol></div></body></html>",
    f"<html><body><header class='site'><h1>{_SHORT}</h1></header><article data-main=1><header><h1>{_SHORT}</h1></header>{_BODY}<table><tr><th>Year</th><td>1,200</td></tr></table><pre>a = b</pre></article><aside class='sidebar'><p>{_LONG}</p></aside><div class='alert notice gdpr consent'>{_NOTICE}</div><footer class='site'>{_LINKS}</footer></body></html>",
    f"<html><body><h1 data-main=1>{_SHORT}</h1><p data-main=1>{_LONG}</p><p data-main=1>{_MORE}</p><p data-main=1>{_LONG}{_MORE}</p><div role='navigation'>{_LINKS}</div></body></html>",
    f"<html><body><div role='banner'>{_SHORT}</div><div role='main' data-main=1>{_BODY}</div><div role='complementary'><p>{_LONG}</p></div><div id='disqus thread discussion'><p>{_REMARK}</p><p>{_REMARK}</p></div><div role='contentinfo'>{_NOTICE}</div></body></html>",
    f"<html><body><div>{_BARE_LINKS}</div><div data-main=1><div>{_PLAIN}</div><div>{_PLAIN_MORE}</div><div>{_PLAIN}{_PLAIN_MORE}</div></div><div>{_BARE_LINKS}</div></body></html>",
    f"<html><body><div data-main=1>{_PLAIN}</div><div data-main=1>{_PLAIN_MORE}</div><div data-main=1>{_PLAIN_MORE}{_PLAIN}</div><div>{_BARE_LINKS}</div></body></html>",
    f"<html><body><div><div>{_BARE_LINKS}</div></div><div data-main=1><div><div>{_PLAIN}</div></div><div><div>{_PLAIN_MORE}{_PLAIN}</div></div></div></body></html>",
]
