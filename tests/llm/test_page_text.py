"""Main text of made-up web pages."""

from salescast.llm.page_text import main_texts, read_page

HEAD = "<!DOCTYPE html><html><head><title>{0}</title><style>p{{x}}</style><script>var t='</p>';</script></head><body>"


def text_of(html):
    return " ".join(text for text, _ in read_page(html)[1])


def test_parts_that_name_their_purpose_are_left_out():
    page = (HEAD.format("T") + "<nav><ul><li><a href='/'>Home</a></li></ul></nav><!-- note --><div class='ad'>Buy</div>"
            "<article><header><h1>A &amp;\n  title</h1></header><p><b>Bold.<br><p>Caf&eacute; <i>in</i>side it &amp<p>a < b"
            "<section class='comments'><p>First!</p></section><div id=\"cookie-notice\">OK?</div></article>"
            "<form>Mail</form><footer>&copy; me</footer></body></html>")
    assert text_of(page) == "A & title Bold. Café inside it & a < b"
    assert text_of("<body class='has-sidebar'><div class='sidebar-left'>x</div><main><p>one</p>two</main>three") == "one two"
    assert text_of("plain text") == "plain text"
    assert text_of("<article><p>cut off in the midd") == "cut off in the midd"
    assert text_of(None) == text_of("") == text_of("<script>x</script>") == ""


def test_recurring_elements_are_removed_per_host(spark):
    shared = "<div><p>Call us day and night.</p></div>"
    rows = []
    for i in range(12):
        rows.append((i, f"https://one.example/{i}", HEAD.format(i) + f"{shared}<div><p>Story {i}</p></div><div>Quote {i % 6}</div>"))
        rows.append((100 + i, f"https://two{i}.example/", HEAD.format(i) + f"{shared}<p>Other {i}</p>"))
        # Copies under one title are no template, nor is a sentence that many marked articles share.
        rows.append((200 + i, f"https://three.example/{i}", HEAD.format("same") + "<p>A copy</p>"))
        rows.append((300 + i, f"https://four.example/{i}", HEAD.format(i) + f"<article><p>Shared</p><p>Own {i}</p>"
                                                                             "<div class='tools'>Print this</div></article>"))
    rows += [(400, None, None), (401, "x", ""), (402, None, shared), (0, "https://one.example/0", rows[0][2])]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, title int").repartition(4)
    found = main_texts(frame).collect()
    assert len(found) == len(rows)
    texts = {r["page_id"]: r["text"] for r in found}
    for i in range(12):
        assert texts[i] == f"Story {i} Quote {i % 6}"
        assert texts[100 + i] == f"Call us day and night. Other {i}"
        assert texts[200 + i] == "A copy"
        assert texts[300 + i] == f"Shared Own {i}"
    assert texts[400] == texts[401] == "" and texts[402] == "Call us day and night."
    assert not main_texts(frame.limit(0)).collect()
