"""Made-up pages that show where the main text of common page layouts stands.

Elements with the attribute ``keep`` hold main text; everything else on these
pages is menus, headers, notices, adverts, forms, comments and the like.
"""

LABELLED_PAGES = [
    # An article element between a menu and a footer.
    """<body><nav><ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul></nav>
    <div class="ad">Buy two lamps and get a third one free this week.</div>
    <article><h1 keep>The lighthouse is lit again</h1><p keep>After eleven years the lamp on the northern cliff burns once more.
    Fishermen had asked for it since the storm.</p><p keep>Yes.</p><p keep>The lamp was <b>cleaned</b> by hand, lens by lens, and then
    carried up the stairs by four people.</p><div class="ad">Holiday flats by the sea, from 40 a night.</div>
    <p keep>It will be switched on at dusk.</p></article><footer>&copy; Coast News. All rights reserved.</footer></body>""",
    # The same without closing tags, and with short paragraphs.
    """<body><nav><a href=/a>Start</a> <a href=/b>Archive</a></nav><article><h1 keep>Bread</h1><p keep><b>Flour, water and salt are all it takes.<br>
    <p keep>Mix.<p keep>Wait a night<p keep>Bake the loaf until it sounds hollow, then let it cool on a rack for an hour.</article>
    <footer>&copy; bread.example.com &middot; Written with love in a small kitchen by the river.</footer>""",
    # Header, main and aside elements, with a cookie notice and reader comments.
    """<body><div id="cookie-banner" class="notice"><p>We use cookies to make this site better. By going on you agree to them.</p>
    <button>OK</button></div><header class="site-header"><h1>The Daily Post</h1><p>News for everyone, every day of the week.</p></header>
    <main><article><header><h1 keep>Council votes for new bridge</h1></header><p keep>The town council voted on Monday to replace the old
    bridge, which has been closed to lorries since spring.</p><h2 keep>What it will cost</h2><p keep>The mayor spoke of nine million,
    half of which the state will pay.</p><aside class="related"><h3>Read more</h3><ul><li><a href=/1>Why the old bridge rusts</a></li>
    <li><a href=/2>A history of ferries</a></li></ul></aside><p keep>Work begins in May.</p></article>
    <section id="comments" class="comments"><h3>3 comments</h3><div class="comment"><p>I have waited for this since I was a child, well done.</p></div>
    <div class="comment"><p>Who is going to pay for all that? Nobody asked us.</p></div><form><label>Your comment</label><input></form></section></main>
    <aside class="sidebar"><h3>Most read</h3><p>Ten ways to clean a copper kettle without scratching it.</p></aside>
    <footer><p>Contact, imprint and privacy. Printed on paper since 1902.</p></footer></body>""",
    # Only div elements with telling classes.
    """<body><div class="header top"><div class="logo">Garden Forum</div><div class="menu"><a href=/>Home</a><a href=/x>Tools</a></div></div>
    <div class="wrapper"><div class="content post-content entry"><h2 keep>How to prune an apple tree</h2><p keep>Choose a dry day in late winter,
    when the buds still sleep. Sharp tools leave clean cuts.</p><ul><li keep>Take out dead wood first.</li><li keep>Then open up the crown.</li></ul>
    <p keep>Never cut more than a third.</p><div class="share social">Share this on: <a href=/f>Friends</a> <a href=/m>Mail</a></div></div>
    <div class="sidebar widget"><h4>Newsletter</h4><p>Get our tips in your inbox every Sunday morning, free of charge.</p>
    <form class="subscribe"><p>Your address</p></form></div></div><div class="footer bottom">Imprint. All texts may be copied with our name.</div></body>""",
    # No telling markup at all: length, links and punctuation must decide.
    """<body><div><a href=/>Home</a> | <a href=/c>Contact</a> | <a href=/s>Site map</a></div><div><h1 keep>Notes on a walk through the marsh</h1></div>
    <div keep>We set out at six, while the fog still lay on the reeds, and heard the first heron before we saw it. The path had been mended.</div>
    <div keep>At noon we reached the old mill, whose wheel has not turned since the war, and ate our bread on its steps.</div>
    <div><a href=/p>Previous</a> <a href=/n>Next</a></div><div>&copy; 2019</div></body>""",
    """<body><table><tr><td><a href=/1>Products</a><td><a href=/2>Prices</a></tr></table><p keep>The pump moves forty litres a minute and runs on any
    car battery. It is made of brass and can be taken apart without tools.</p><p keep>Spare seals are kept in stock for twenty years.</p>
    <p><a href=/order>Order now</a></p></body>""",
    # A blog with its date line, tags, an author box and promoted posts.
    """<body><div role="navigation" class="navbar"><ul><li><a href=/>Blog</a></li><li><a href=/me>Me</a></li></ul></div><div role="main" id="main">
    <div class="post"><h1 class="title" keep>Learning to weave</h1><div class="meta byline">Posted on 3 May by Ann</div><div class="entry-content text body">
    <p keep>My first scarf took three weeks and looked like a fishing net.</p><blockquote><p keep>Patience is the warp of every cloth, my teacher says.</p></blockquote>
    <p keep>The second one took four days, and somebody even asked where I had bought it.</p><pre keep>over under over under</pre></div>
    <div class="tags">Tagged: <a href=/t>craft</a>, <a href=/u>wool</a></div><div class="author-box"><p>Ann lives in a village and writes about slow things.</p></div>
    <div class="promo sponsored advert"><p>Our sponsor sells looms that fold away in seconds. Try one at home.</p></div></div>
    <div class="comments-area" id="respond"><h3>Leave a reply</h3><p>Lovely, I started last year and cannot stop any more.</p></div></div>
    <div id="footer"><p>Made by hand.</p></div></body>""",
    # Notices, forms and adverts inside the article element.
    """<body><header><a href=/>Science Weekly</a><p>Research explained for people who are curious.</p></header><article class="article story">
    <div class="alert notice warning"><p>This article is more than five years old and may be out of date.</p></div>
    <h1 keep>Why ice floats</h1><p keep>Water is densest at four degrees, so colder water rises and freezes from the top.</p>
    <figure><img src=i><figcaption keep>Ice on a lake in January.</figcaption></figure>
    <form class="signup newsletter"><p>Sign up for one story a week. You can leave at any time.</p><input></form>
    <p keep>Fish survive the winter below.</p><div class="advertisement banner ads"><p>Warm socks for cold days, now with ten per cent off.</p></div>
    <table><tr><th keep>Degrees</th><th keep>Density</th></tr><tr><td keep>0</td><td keep>0.9998</td></tr></table>
    <p keep>That is why lakes do not freeze to the ground.</p><footer class="article-footer">Filed under physics.</footer>
    <section class="comments discussion"><p>Great read, thank you. My children loved the part about the fish.</p><p>First!</p></section></article>
    <aside id="sidebar" class="side"><p>Popular this week: the moon, and what it does to us.</p></aside><footer>&copy; Science Weekly, all rights reserved.</footer></body>""",
    # A manual page with a table of contents, and a login form in the header.
    """<body><div class="topbar"><form id="login"><label>Name</label><label>Password</label><button>Log in</button></form></div>
    <div id="toc" class="toc"><ul><li><a href=#1>Setting up</a></li><li><a href=#2>First steps</a></li></ul></div>
    <section id="content" class="main-content"><h1 keep>Manual</h1><h2 keep>Setting up</h2><p keep>Put the scale on firm ground and press the button for three seconds.</p>
    <ol><li keep>Wait for the zero.</li><li keep>Step on it with bare feet.</li></ol><h2 keep>First steps</h2><p keep>The scale remembers
    <a href=/u>eight people</a> by their weight.</p></section><div class="breadcrumb"><a href=/>Home</a> &gt; <a href=/m>Manuals</a></div>
    <div class="popup modal overlay"><p>Wait! Before you go, take this coupon for your next order.</p></div><footer class="site-footer"><p>Service line: 0800 12 34, daily from nine.</p></footer></body>""",
    # The whole page lies in a form, as some servers write it; a paragraph and list items that are links belong to the text.
    """<body><form id="page-form" method="post"><div class="menu"><a href=/>Start</a> <a href=/k>Catalogue</a></div><div><h1 keep>Opening of the reading room</h1>
    <p keep>The library on Mill Lane opens its new reading room on the first of June, with eighty seats and a view of the river.</p>
    <p keep>Entry is free.</p><p keep><a href=/plan>Floor plan of the new rooms</a></p><p keep>Please leave bags at the desk. Lockers take a coin.</p>
    <p keep>Groups of more than ten should write to us two weeks ahead, so that somebody can show them around.</p></div>
    <div class="footer">&copy; Town Library</div></form></body>""",
    """<body class="with-sidebar two-columns"><div class="header"><a href=/>The Kiln</a></div><div class="sidebar-container layout-sidebar"><article>
    <h1 keep>Glazes for beginners</h1><p keep>A glaze is glass that melts onto the clay. Three powders are enough for a first try.</p><ul><li keep><a href=/q>Quartz</a></li>
    <li keep><a href=/f>Feldspar from the north</a></li><li keep>Chalk</li></ul><p keep>Weigh them dry</p><p keep>Stir the powders into water and let them stand overnight before you dip the first bowl.</p>
    <p keep><a href=/t>Table of firing temperatures</a></p></article><div class="sidebar"><h3>Courses</h3><p>Learn to throw pots in a weekend, tea and clay included.</p>
    <ul><li><a href=/c1>Spring course</a></li><li><a href=/c2>Summer course</a></li></ul></div></div><div class="footer">Imprint</div></body>""",
    # Plain div elements with short paragraphs between long ones.
    """<body><div><a href=/>Home</a> <a href=/w>Weather</a> <a href=/s>Sport</a></div><div><h1 keep>Snow closes the pass</h1><div keep>Forty centimetres fell in one night, and the
    ploughs gave up at three in the morning.</div><div keep>Nobody was hurt.</div><div keep>Two lorries had to be left at the summit.</div><div keep>The road service hopes to clear
    one lane by Thursday, if the wind drops as forecast.</div><div keep>Chains are required.</div></div><div>&copy; 2021 Valley News</div></body>""",
    """<body><div><a href=/>Index</a> <a href=/b>Back</a></div><div><h1 keep>My grandmother's clock</h1><p keep>It stood in the hall and was always seven minutes slow.</p>
    <p keep>We never set it.</p><p keep>Guests who did not know missed their trains, and had to stay for supper, which was perhaps the point.</p><p keep>It ticks in my kitchen now</p>
    <p keep>Still slow.</p></div><div><a href=/p>Older</a> <a href=/n>Newer</a></div><div>&copy; 2018 Ida</div></body>""",
    """<body><form action="/default"><header><a href=/>Rowing Club</a></header><div class="page sidebar-right"><main><h1 keep>Results of the regatta</h1>
    <p keep>Eleven crews started in rain and a strong wind from the west.</p><p keep>Two sank.</p><ol><li keep>Old Bridge</li><li keep><a href=/u>University eight</a></li><li keep>Mill Lane</li></ol>
    <p keep>The cup stays with Old Bridge for the third year, and the party lasted until the ferry left.</p></main><aside class="sidebar"><p>Become a member and row for free in your first month.</p></aside></div>
    <footer>&copy; Rowing Club, all rights reserved.</footer></form></body>""",
    """<body><nav><a href=/>Home</a> <a href=/j>Journal</a></nav><article><h1 keep>Seeds to sow in April</h1><p keep>The soil is warm enough when you can sit on it.</p>
    <p keep><a href=/peas>How to sow peas in rows</a></p><p keep>Beans must wait until May, whatever the packet says.</p><ul><li keep><a href=/l>Lettuce</a></li><li keep><a href=/r>Radishes for the impatient</a></li></ul>
    <p keep><a href=/m>Moon calendar</a></p></article><footer>&copy; Garden Journal. We answer letters in winter, when the ground is frozen and there is time.</footer></body>""",
    # Articles with much between their paragraphs that is not theirs.
    """<body><header class="header"><a href=/>Bird Post</a><p>All about birds, every Friday.</p></header><main class="main"><article class="post"><h1 keep>The swifts are back</h1>
    <div class="meta byline author">Posted by Karl on 4 May</div><p keep>They came on the second of May, as they do each year, and screamed around the church tower.</p>
    <div class="ad advertisement">Binoculars at half price until Sunday.</div><p keep>They sleep on the wing.</p><div class="newsletter subscribe"><p>Never miss a bird. Our letter comes every Friday.</p></div>
    <p keep>A nest box costs little and lasts for twenty years, if it hangs in the shade.</p><aside class="related"><h3>Read more</h3><ul><li><a href=/o>Owls in the attic</a></li><li><a href=/s>Do storks return?</a></li></ul></aside>
    <div class="share social">Tell your friends: <a href=/m>Mail</a></div><div class="tags">Tagged: <a href=/b>birds</a></div></article>
    <section class="comments"><h3>2 comments</h3><p>Mine came a day later, but there are more of them this year.</p><p>Lovely.</p></section></main><footer>&copy; Bird Post &middot; Written by people who get up early, and printed in a barn between two lakes.</footer></body>""",
    """<body><div class="notice cookie-notice"><p>This site stores cookies on your device. Is that fine with you?</p></div><div class="navigation menu"><ul><li><a href=/>Home</a></li><li><a href=/k>Kitchen</a></li></ul></div>
    <article class="entry"><h1 keep>Soup from stale bread</h1><div class="alert notice"><p>This recipe was changed last week, after a reader found a mistake.</p></div><p keep>Cut the bread into cubes and roast them in butter until they smell of nuts.</p>
    <div class="promo sponsored"><p>Our partner sells pots that never burn. Order one today.</p></div><p keep>Add broth.</p><ul><li keep>Salt</li><li keep>Nutmeg, freshly grated</li></ul><p keep>Serve it at once, since it thickens within minutes.</p>
    <div class="banner advert"><p>Knives, sharpened while you wait.</p></div><div class="author-box author"><p>Mia cooks for six people every day and has never thrown bread away.</p></div><footer class="article-footer">Filed under soups.</footer></article>
    <div class="discussion comments" id="comments"><div class="comment"><p>I used rye bread and it was even better, thank you.</p></div></div><div class="sidebar widget related"><h4>Popular</h4><p>Nine things to do with cold potatoes.</p></div><footer>Nothing here may be sold, but all of it may be cooked, eaten and passed on to friends.</footer></body>""",
    """<body><table><tr><td><a href=/1>Engines</a><td><a href=/2>Parts</a></tr></table><h1 keep>Changing the belt</h1><p keep>Switch the engine off and let it cool for an hour.</p><p keep>Loosen both screws.</p>
    <div class="ads sponsor"><p>Belts for all engines, sent on the same day.</p></div><p keep>The new belt should give way by a thumb's width when you press it in the middle.</p><p><a href=/o>Order a belt</a></p><div>&copy; 2016</div></body>""",
]
