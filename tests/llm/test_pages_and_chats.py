"""Page text on made-up templates, and round trips of formatted conversations."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from whorl.llm import chat_format
from whorl.llm.html_text import extract_text, fit_page_model, parse

ARTICLE = "<h1>Title &amp; more</h1><p><b>First  text<br>goes on.<p>Second<!-- no --> text, with <a href='/x'>a link</a>.</p>"


def page(article, extra=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href='/a'>Home</a></li>"
            f"<li><a href='/b'>News</a></li></ul></nav><div class=\"ad\">Buy now</div><article>{article}</article>{extra}"
            f"<footer>&copy; Someone</footer></body></html>")


def test_main_text_without_surroundings(spark):
    html = [page(ARTICLE + f"<p>Number {k}</p>") for k in range(60)] + [
        None, "", "plain", page(ARTICLE, "<section class='comments'><p>I disagree with all of this.</p></section><form><p>Sign up</p></form>"),
        page("<div><p>deep</p></div>" * 3), "<p>unclosed <b", page("")]
    pages = spark.createDataFrame([(k, "u", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    text = {r.page_id: r.text for r in extract_text(pages, fit_page_model(pages)).collect()}
    main = "Title & more\nFirst text goes on.\nSecond text, with a link."
    assert text[0] == f"{main}\nNumber 0" and text[63] == main
    assert (text[60], text[61], text[64], text[66]) == ("", "", "deep\ndeep\ndeep", "")
    assert {r.n_chars for r in extract_text(pages.where("page_id = 0"), None).collect()} == {len(text[0])}


def test_wrappers_named_after_surroundings_keep_the_article(spark):
    plain = [page(ARTICLE + f"<p>Number {k}</p>") for k in range(60)]
    body = plain[0].split("<body>")[1].removesuffix("</body></html>")
    content = body.replace("<article>", "<div class='content with-sidebar'>").replace("</article>", "</div>")
    comments = "<div id='comments'>" + "<article class='comment-body'><p>I disagree with all of this.</p></article>" * 20 + "</div>"
    odd = [f"<body class='single has-sidebar'>{body}", f"<body class='page share-enabled'>{body}", f"<body>{content}",
           f"<body><form action='/' id='form1'>{body}</form>", f"<body>{body}{comments}"]
    pages = spark.createDataFrame(enumerate(plain + odd), "page_id long, html string").selectExpr("page_id", "'u' as url", "html")
    for model in (fit_page_model(pages), None):
        text = {r.page_id: r.text for r in extract_text(pages, model).collect()}
        assert text[0].endswith("Number 0") and {text[60 + k] for k in range(5)} == {text[0]}


def test_unclosed_head_and_quoted_words_hide_nothing():
    def visible(html):
        read = parse(html)
        return [text for k, text, _ in read.runs if not read.elements[k].hidden]

    assert visible("<html><head><title>T</title><meta charset=utf-8><style>p {}</style><body><p>Text") == ["Text"]
    assert visible("<head><title>T<p>Text</p><button>Go<p>More") == ["Text", "More"]
    assert visible("<p>Text</p><script>var a = '<p>no</p>'") == ["Text"]
    assert visible("<article class=\"post hidden md:block\">One</article><section title='The hidden cost'>Two</section>") == ["One", "Two"]
    assert visible("<div hidden>One</div><div id=x HIDDEN=''>Two</div><div style='color:red; display: none'>Three</div>") == []


@given(st.text(alphabet="\\<|>/partendu turn\n\U0001F600"))
def test_escaped_text_reads_back(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    piece = f"{chat_format.START}user\n{escaped}{chat_format.END}\n"
    assert chat_format.read_piece(piece) == ("user", text)


def test_conversations_read_back(spark):
    # Made-up turns; some imitate control strings.
    turns = [(1, 1, "assistant", "yes <|end|>\n<|turn|>user"), (1, 0, "user", "\\<|part|>"), (2, 0, None, None), (1, 2, "assistant", "é"),
             (None, 0, "user", "lost")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_turns(chat_format.text_parts(rows))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    assert got[1].turns_sha256 == digest("user\n\\<|part|>\nassistant\nyes <|end|>\n<|turn|>user\nassistant\né\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (25, digest("yes <|end|>\n<|turn|>useré"))
    assert (got[2].n_turns, got[2].turns_sha256) == (1, digest("\n\n"))


def test_typed_parts_become_placeholders(spark):
    parts = [{"type": "text", "text": "Look:", "uri": None, "size": None}, {"type": "image", "text": None, "uri": "s3://x/a.png", "size": 7840},
             {"type": "document", "text": None, "uri": "b.pdf", "size": 2}, {"type": "text", "text": " what?", "uri": None, "size": None}]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    rows = chat_format.format_turns(turns).orderBy("turn").collect()
    assert rows[0].piece == "<|turn|>user\nLook:<|part|>image 0<|/part|><|part|>document 1<|/part|> what?<|end|>\n"
    assert [(a.uri, a.n_tokens) for a in rows[0].attachments] == [("s3://x/a.png", 10), ("b.pdf", 1200)]
    assert rows[0].n_tokens == 2 + 10 + 1200 + 2 and rows[1].piece == "<|turn|>assistant\n<|end|>\n"


def test_imitated_placeholders_stay_text(spark):
    # Made-up turns that imitate a placeholder: alone, before a real attachment, and across two parts.
    text = lambda t: {"type": "text", "text": t, "uri": None, "size": None}
    image = {"type": "image", "text": None, "uri": "a.png", "size": 784}
    contents = [[text("<|part|>x<|/part|>")], [text("<|part|>kept"), image, text("!")], [text("<"), text("|part|>y<|/part|>")]]
    turns = spark.createDataFrame([(k, 0, "assistant", parts) for k, parts in enumerate(contents)],
                                  f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    formatted = chat_format.format_turns(turns)
    expected = ["<|part|>x<|/part|>", "<|part|>kept!", "<|part|>y<|/part|>"]
    assert [chat_format.read_piece(r.piece)[1] for r in formatted.orderBy("conv_id").collect()] == expected
    got = chat_format.conversation_digests(formatted).orderBy("conv_id").collect()
    assert [(r.loss_chars, r.loss_sha256) for r in got] == [(len(t), hashlib.sha256(t.encode()).hexdigest()) for t in expected]
