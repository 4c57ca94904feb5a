"""Quality, language, page text and fingerprints: held-out accuracy, exact cases and odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import fingerprints, html_text, language, quality
from ledgerline.llm.common import read_table
from tests.llm.rows import no_documents, odd_documents, words


def test_quality_on_held_out_documents(spark, tables):
    labels = read_table(spark, tables, "labels")
    judged = quality.document_quality(spark, tables).join(labels, "doc_id").where("held_out")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.9


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    model = quality.train_quality(docs, spark.createDataFrame([(5, 1), (10, 0), (None, 1), (4, None), (6, 7)],
                                                              "doc_id long, quality int"))
    scored = quality.with_quality(docs, model, "p").collect()
    assert len(scored) == 13 and all(0 <= r["p"] <= 1 for r in scored)
    assert quality.keep_good(docs, model).columns == docs.columns
    untrained = quality.train_quality(no_documents(spark), spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.with_quality(docs, untrained).count() == 13


def test_languages_on_held_out_documents(spark, tables):
    docs = read_table(spark, tables, "documents").select("doc_id", "lang").where("lang is not null")
    judged = language.document_languages(spark, tables).where("held_out").join(docs, "doc_id")
    assert judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


def test_unseen_words_back_off_to_letters(spark):
    docs = spark.createDataFrame([(1, "the thing thinks", "en"), (2, "das ding dachte", "de"), (3, None, "en"), (4, "x", None)],
                                 "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    assert model.predict("thinking")[0] == "en" and model.predict("dachtes")[0] == "de"
    assert model.predict("12 + ...") == model.predict(None) == ("und", 0.0)
    odd = language.identify_languages(odd_documents(spark), model).collect()
    assert len(odd) == 13 and all(0 <= r["score"] <= 1 for r in odd)
    assert language.train_language_model(no_documents(spark)).predict("the") == ("und", 0.0)


# A page made up for the test, with unclosed tags and parts that are not the article.
PAGE = """<html><body class="has-sidebar"><header><a href=/>Home</a></header><div class="cookie-notice">We use cookies.</div>
<article><header><h1>Title &amp; more</h1></header><p>First <a href=b>link</a> para<br>graph&nbsp;x.<script>"</p>"</script>
<p>Second<div class="related">See this story</div><p>Third.</p><form><label>Mail</label></form></article>
<div id="comments"><p>Nice article, I liked it.</p></div><footer>Imprint</footer>"""


def test_main_text_of_pages(spark):
    assert html_text.main_text(PAGE) == "Title & more First link para graph x. Second Third."
    body = "word " * 200
    plain = f"<div><a href=1>Home</a> <a href=2>News</a></div><p>{body}</p><p>Short.</p><p>{body}</p>"
    assert html_text.main_text(plain) == f"{body}Short. {body}".strip()
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<p", "x"), (4, "u", PAGE, "x"), (4, "u", PAGE, "x")],
                                  "page_id long, url string, html string, text string")
    got = html_text.extract_text(pages).collect()
    assert Counter(r["n_chars"] for r in got) == {0: 3, 51: 2}
    assert html_text.extract_text(pages.limit(0)).isEmpty()


def test_wrappers_named_like_side_parts_keep_the_article():
    # Pages made up for the test.
    body = "word " * 60
    inner = f"<h1>Title</h1><p>{body}</p><p>Last.</p>"
    article = f"Title {body}Last."
    noise = '<nav><a href=/>Home</a></nav>{}<div id="comments"><article><p>' + "I agree. " * 90 + "</p></article></div>"
    for wrapper in ('form id="aspnetForm"', 'div class="content-sidebar-wrap"', 'div class="page has-sidebar"',
                    'div class="sidebar-layout"', 'section class="elementor-widget"', 'div class="widget"'):
        end = f"</{wrapper.split()[0]}>"
        for page in (f"<{wrapper}><article>{inner}</article>{end}", f"<{wrapper}><main>{inner}</main>{end}",
                     f"<{wrapper}><div>{inner}</div>{end}"):
            assert html_text.main_text(noise.format(page)) == article, page
    small = f'<article>{inner}</article><form>{body}</form><div class="site-footer">{body}</div>'
    assert html_text.main_text(noise.format(small)) == article
    assert html_text.main_text(f'<div hidden><article>{inner}</article></div>') == ""


def test_signature_estimates_weighted_jaccard():
    rng, errors = np.random.default_rng(3), []
    for _ in range(150):
        hashes = np.sort(rng.integers(0, 1 << 63, 200, dtype=np.uint64))
        a = rng.integers(0, 5, 200)
        b = np.where(rng.random(200) < 0.6, a, rng.integers(0, 5, 200))
        true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        errors.append(fingerprints.likeness(fingerprints.signature(hashes[a > 0], a[a > 0]),
                                            fingerprints.signature(hashes[b > 0], b[b > 0])) - true)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_edited_texts_follow_the_next_document(spark):
    docs = spark.createDataFrame([(i, None if i == 3 else words(i, 5 * i), "x") for i in range(40)],
                                 "doc_id long, text string, fingerprint string")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = {r["doc_id"]: r for r in fingerprints.compare_edited(docs).collect()}
    assert len(got) == 40
    for i, text in texts.items():
        following, cut = texts[i - 1 if i else 39], len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert got[i]["edited_fingerprint"] == fingerprints.fingerprint(edited).tobytes().hex()
        assert got[i]["n_chars"] == len(text)
    assert fingerprints.compare_edited(odd_documents(spark)).count() == 13
    assert fingerprints.compare_edited(no_documents(spark)).isEmpty()


def test_rare_languages_are_learned_in_full(spark):
    # Made-up words: one language has 400 documents, the other three.
    common = [(i, f"kato mirelo {'abcdefghij'[i % 10] * 3}ta", "aa") for i in range(400)]
    rare = [(1000 + i, "wuzzig brunf xolt", "bb") for i in range(3)]
    docs = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    model = language.train_language_model(docs, max_docs=50, max_words=3)
    assert model.predict("brunf wuzzig")[0] == "bb"
    assert set(model.words) >= {"wuzzig", "brunf", "xolt"}
    # An unseen word is judged by letters that all sampled words were counted for.
    assert model.predict("mireta")[0] == "aa"
