"""Pages whose content lies in an element named like something else."""

import pytest

from orderlake.llm import main_text

TEXT = "<h2>Title</h2><p>One two three four five six seven eight.</p><p>Nine ten.</p>"
WANT = "Title\nOne two three four five six seven eight.\nNine ten."


@pytest.mark.parametrize("start, end", [("<div class='content has-sidebar'>", "</div>"), ("<div class=no-sidebar>", "</div>"), ("<form>", "</form>")])
@pytest.mark.parametrize("text", [f"<article>{TEXT}</article>", f"<div>{TEXT}</div>"])
def test_wrappers_of_the_page_keep_their_text(start, end, text):
    page = f"<body><nav>Home</nav>{start}{text}<div class=sidebar>Buy now</div>{end}<footer>End</footer></body>"
    assert main_text.main_text(page, main_text.USUAL) == WANT


def test_articles_in_comments_do_not_keep_the_comments():
    page = f"<body><article>{TEXT}</article><div class=comments><article>Nice one!</article></div></body>"
    assert main_text.main_text(page, main_text.USUAL) == WANT


@pytest.mark.parametrize(
    "part, text",
    [
        ("<section id='discussion'><p>We talk about it.</p></section>", "We talk about it."),
        ("<h2 id='related-work'>Related work</h2>", "Related work"),
        ("<h2 id='search-trees'>Search trees</h2>", "Search trees"),
        ("<p>Press <span class='menu-item'>File</span> to save</p>", "Press File to save"),
        ("<div class='section' id='copyright-law'><p>Law.</p></div>", "Law."),
        ("<section id='comments'><p>Nice one!</p></section>", ""),
        ("<div class='related-posts'><p>Read on</p></div>", ""),
        ("<p><span class='ad'>Buy</span></p>", ""),
    ],
)
@pytest.mark.parametrize("article", ["article", "main"])
def test_ids_that_repeat_a_title_do_not_cost_the_text(part, text, article):
    page = f"<body><{article}>{TEXT}{part}</{article}></body>"
    assert main_text.main_text(page, main_text.USUAL) == "\n".join(filter(None, [WANT, text]))


def test_learned_weights_find_the_text_of_a_page_that_marks_nothing(spark):
    links = "<div>" + "<a href=/x>More of this</a> " * 6 + "</div>"
    labelled = spark.createDataFrame([(i, f"<body>{links}<article>{TEXT}</article>{links}</body>") for i in range(5)], "page_id long, html string")
    page = f"<body>{links}<div>{TEXT}</div>{links}</body>"
    assert main_text.main_text(page, main_text.learn_weights(labelled)) == WANT
    assert main_text.main_text(page, main_text.USUAL) != WANT
