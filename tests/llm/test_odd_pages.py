"""Pages that real crawls hold: broken or deep markup, and class names that only look like page furniture."""

import pytest

from recordgraph.llm.dom import main_text, parse

PAGES = [
    ("<div>" * 5_000 + "deep text" + "</div>" * 5_000, "deep text"),
    ("<article>" + "<blockquote>" * 3_000 + "deep text", "deep text"),
    ("<article><p>a</p><![foo[x]]><p>b</p><![CDATA[c]]></article>", "a\n\nb"),
    ("<article><p>a<!unknown b<p>c", "ac"),
    ('<article class="post has-sidebar"><p>text</p></article>', "text"),
    ('<div class="content with-sidebar"><p>text</p></div>', "text"),
    ('<article><div class="entry-header"><h1>Title</h1></div><p class="share price">It rose.</p><p class="share">Tell friends</p></article>', "Title\n\nIt rose."),
    ("<article><p>One story of some length.</p></article><article><p>Another story, as long.</p></article><article>More</article>",
     "One story of some length.\n\nAnother story, as long."),
    ('<article><p>a</p><svg/><p>b</p><svg><text>c</text></svg></article>', "a\n\nb"),
    ('<div class="site-header">x</div><div class="main"><p>text</p></div><div id="sidebar">y</div>', "text"),
    ("", ""), ("<", "<"), ("</div></p>", ""),
]


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_odd_pages_are_read(number):
    html, text = PAGES[number]
    assert main_text(parse(html)) == text
