"""Main text of made-up pages with misleading names, unusual elements and broken markup."""

import time

import pytest

from planetsift.llm import main_text

MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
BODY = (
    "<h1>Title</h1><p>One two three, four five six seven eight nine ten.</p><p><a href=x>Only a link here</a></p>"
    "<p>The mass <math><mi>m</mi><mo>=</mo><mn>3</mn></math> and <svg><text>label</text></svg> count, as said before.</p>"
)
TEXT = "Title\nOne two three, four five six seven eight nine ten.\nOnly a link here\nThe mass m=3 and label count, as said before."


@pytest.mark.parametrize(
    "tag, names", [("article", "story tags-politics"), ("div", "post-form-content"), ("main", "has-sidebar"), ("div", "comments-open single-post content")]
)
def test_articles_keep_their_text_whatever_their_names_say(tag, names):
    page = f'<html><body>{MENU}<{tag} class="{names}">{BODY}</{tag}><div class="sidebar"><p>Other news, read on.</p></div><footer><p>About us.</p></footer>'
    assert main_text.extract([page], main_text.model()) == [TEXT]


@pytest.mark.parametrize(
    "page",
    ["<a " * 300_000, "<b>" * 150_000 + "</i>" * 150_000, '<a b="' * 150_000, "<li><ul>" + "<b>" * 9000 + "<li></li>" * 60_000, "<script>" + "</script " * 100_000],
    ids=["unclosed tags", "deep nesting", "unclosed quotes", "items in lists", "unclosed script"],
)
def test_a_megabyte_of_broken_markup_takes_no_time(page):
    start = time.process_time()
    main_text.extract([page], main_text.model())
    assert time.process_time() - start < 15


def test_text_around_broken_tags_stays():
    page = main_text.Page('<p>One <a title="x>y">two</a> <i class="a>three</i> four</p><p>five <b')
    assert [c for n in page.nodes for c in n.children if isinstance(c, str)] == ["One ", " ", " four", "two", "three", "five "]
