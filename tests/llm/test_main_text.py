"""Main text of web pages that are unusual in form. All pages are made up for the tests."""

import time

import numpy as np
import pytest

from payguard.llm import main_text as module
from payguard.llm.main_text import main_text

PARAGRAPHS = ["The harbour was quiet when the first boats came back. " * n for n in (3, 30, 2)]
BLOCKS = ["Boats return", *[p.strip() for p in PARAGRAPHS], "Short end."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{text}</p>" for text in BLOCKS[1:])
MENU = "<div><ul>" + "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(12)) + "</ul></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<form><article>{BODY}</article></form>",
        f"<div class='has-sidebar'><main>{BODY}</main><div class='sidebar'>Weather today</div></div>",
        f"<form id=page><div>{BODY}</div></form><footer>About us</footer>",
        f"<div>{BODY}</div>",
        f"<div><div>{BODY}</div></div>{MENU}",
    ],
    ids=["form", "named wrapper", "form without article", "no article", "unnamed menu"],
)
def test_whole_article_is_found(page):
    assert main_text(f"<html><body>{page}</body></html>") == "\n\n".join(BLOCKS)


def test_ratios_tell_a_link_in_prose_from_a_menu(monkeypatch):
    link = "<p><a href='/more'>Read the harbour report</a></p>"
    text = "<p>The harbour was quiet when the first boats came back to the pier.</p>" * 3
    page = f"<article>{text}{link}{text}{MENU}</article>"
    found = main_text(page)
    assert "Read the harbour report" in found and "Topic" not in found and found.count("quiet") == 6
    monkeypatch.setattr(module, "smoothed_ratios", lambda lengths, tags: np.random.default_rng(1).random(len(lengths)))
    assert main_text(page) != found


def test_deep_nesting_takes_linear_time():
    start = time.monotonic()
    assert main_text("<div>" * 16_000 + "deep" + "</p>" * 16_000) == "deep"
    assert time.monotonic() - start < 2


def test_menus_and_comments_alone_give_nothing():
    assert main_text("<nav><a>Home</a></nav><div class=comments><p>A made-up comment of some length.</p></div>") == ""
